"""Calendar spines: the months of the calendar as a small table.

Time comparisons (prior month, prior year, year to date, running totals)
are taken over calendar months, including months without sales.  The spine
is derived from ``dim_date``, whose size is bounded by the calendar span,
so it is always small next to the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_index(year="year", month="month"):
    """Consecutive integer per calendar month (``year * 12 + month - 1``)."""
    return F.col(year).cast("int") * 12 + F.col(month).cast("int") - 1


def calendar_months(date_dim: DataFrame) -> DataFrame:
    """One row per (year, quarter, month) of the calendar with ``month_idx``."""
    return (date_dim.select("year", "quarter", "month").distinct()
            .withColumn("month_idx", month_index()))


def with_constant_key(df: DataFrame) -> DataFrame:
    """Adds ``_one = 1`` so a one-row summary can be joined onto every row by key."""
    return df.withColumn("_one", F.lit(1))


def attach_totals(df: DataFrame, *aggs) -> DataFrame:
    """``df`` with the one-row aggregate ``aggs`` over all of ``df`` on every row.

    The aggregate runs distributed (partial sums per partition), and its
    single row is broadcast, so no step holds all rows in one task.
    """
    totals = F.broadcast(with_constant_key(df.agg(*aggs)))
    return with_constant_key(df).join(totals, "_one").drop("_one")
