"""Row validation against the declared schemas.

Validation never drops a row silently: each row gets ``_bad``, the array of
its failing column names in table order, and the caller splits valid rows
(empty array) from the quarantine.  All checks are column expressions, so a
table is validated in one pass inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.functions.dates import key_to_date
from salesstar.sources.schemas import TABLES, Col

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{0,2})?$"
_INT_TYPES = {"long": "bigint", "int": "int", "short": "smallint"}


def typed_failure(col: Col) -> Column:
    """True when a typed value breaks its declaration (null, length, range)."""
    c = F.col(col.name)
    bad = c.isNull()
    if col.max_len is not None:
        bad = bad | (F.char_length(c) > col.max_len)
    if col.kind == "byte255":
        bad = bad | (c < 0) | (c > 255)
    return bad


def tag_typed(df: DataFrame, table: str) -> DataFrame:
    """``df`` with ``_bad``: the declared columns it fails, in table order."""
    cols = TABLES[table]
    return df.withColumn("_bad", F.array_compact(F.array(
        *[F.when(typed_failure(c), F.lit(c.name)) for c in cols])))


# White space removed around raw text fields: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def clean_text_field(name: str) -> Column:
    """A raw text field with outer white space removed; empty becomes null.

    A character-set trim, not a regular expression: it runs on every field
    of every feed line.
    """
    v = F.trim(F.col(name), F.lit(WHITESPACE))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def text_value(col: Col, value: Column) -> Column:
    """Cleaned text converted to the column's declared type; null when it
    does not convert."""
    if col.kind == "byte255":
        return value.try_cast("smallint")
    if col.kind == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if col.kind == "boolean":
        return F.when(value.isin("1", "true", "True"), F.lit(True)).when(
            value.isin("0", "false", "False"), F.lit(False))
    if col.kind == "text":
        return value
    return value.try_cast(col.spark_type)


def text_failure(col: Col, value: Column, typed: Column) -> Column:
    """True when cleaned text ``value`` (converted: ``typed``) is not a valid
    ``col`` value.

    Integers are an optional sign and digits fitting the column's width, counts
    not below 0, date keys ``yyyymmdd`` of a real date;
    decimals an optional sign, digits and at most two fraction digits,
    fitting the declared precision.  Thousands separators, exponents and
    NaN fail; text longer than the declared length fails.
    """
    if col.kind in _INT_TYPES:
        ok = value.rlike(_INTEGER) & typed.isNotNull()
    elif col.kind in ("byte255", "count"):
        ok = value.rlike(_INTEGER) & typed.isNotNull() & (typed >= 0)
        ok = ok & (typed <= 255) if col.kind == "byte255" else ok
    elif col.kind == "date_key":
        ok = value.rlike(_INTEGER) & key_to_date(typed).isNotNull()
    elif col.kind.startswith("decimal"):
        ok = value.rlike(_DECIMAL) & typed.isNotNull()
    elif col.kind == "text":
        ok = F.lit(True) if col.max_len is None else F.char_length(value) <= col.max_len
    elif col.kind in ("date", "boolean"):
        ok = typed.isNotNull()
    else:
        raise ValueError(col.kind)
    return value.isNull() | ~F.coalesce(ok, F.lit(False))


def parse_text(df: DataFrame, cols, keep=(), trim_text: bool = True) -> DataFrame:
    """Validate and type raw text columns.

    Outer white space never counts in numbers, dates and booleans; in text
    columns it is removed only with ``trim_text``.

    Returns ``keep`` columns, the typed ``cols`` and ``_bad``, the failing
    column names in ``cols`` order; only rows with an empty ``_bad`` are
    valid (a value may convert yet break a rule, such as ``1e3``).  Each field is
    cleaned and converted once; the checks read both forms.
    """
    cleaned = df.select(*keep, *[
        (clean_text_field(c.name) if trim_text or c.kind != "text" else F.col(c.name)).alias(f"_raw_{c.name}")
        for c in cols])
    typed = cleaned.select(*keep, *[F.col(f"_raw_{c.name}") for c in cols],
                           *[text_value(c, F.col(f"_raw_{c.name}")).alias(c.name) for c in cols])
    bad = F.array_compact(F.array(*[
        F.when(text_failure(c, F.col(f"_raw_{c.name}"), F.col(c.name)), F.lit(c.name)) for c in cols]))
    return typed.select(*keep, *[c.name for c in cols], bad.alias("_bad"))
