"""Integer ``yyyymmdd`` date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_to_date(key: Column | str) -> Column:
    """The date a ``yyyymmdd`` key denotes; null for a null or impossible key."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.lpad(k.cast("string"), 8, "0")
    valid_shape = k.isNotNull() & (k >= 10000101) & (k <= 99991231)
    return F.when(valid_shape, F.try_to_date(text, "yyyyMMdd"))


def date_to_key(d: Column | str) -> Column:
    """The ``yyyymmdd`` integer key of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def add_days_to_key(key: Column | str, days: Column | str) -> Column:
    """Key of the date ``days`` after the date of ``key`` (null if the key is not a date)."""
    n = F.col(days) if isinstance(days, str) else days
    return date_to_key(F.date_add(key_to_date(key), n.cast("int")))


def keys_in_years(key: Column | str, years) -> Column:
    """``key`` lies in ``[y0101, y1231]`` for one of ``years``: a range test the
    Parquet scan can use to skip row groups.  Every day of year ``y`` has its
    key in that range, so the test never drops a row of those years."""
    k = F.col(key) if isinstance(key, str) else key
    cond = None
    for y in sorted({int(y) for y in years}):
        c = k.between(y * 10000 + 101, y * 10000 + 1231)
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)
