"""Exact distinct order counts without row expansion.

Report measures count distinct orders under several conditions at once
(all orders, orders with a high discount, a late line, a losing line).
Spark evaluates each ``count(DISTINCT ...)`` with its own copy of every row
(an ``Expand``), so k conditions shuffle about k + 1 times the input.  All
these counts are over the same column, so they are computed in two levels
instead: first one row per (grouping keys, order id), holding the order's
partial sums and a flag per condition, then the flags are summed per group.
The first shuffle is keyed by order id as well, so a hot group spreads over
all tasks; told the number of rows, it comes before any grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one task groups at most, if their keys are spread evenly.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, keys, rows: int) -> DataFrame:
    """``df`` of about ``rows`` rows dealt by ``keys`` for grouping by them (or by more).

    Where nearly every row has its own key, grouping before the shuffle saves nothing and holds
    all rows of a task in memory.  Here rows are shuffled first, to tasks whose number
    goes by the rows, so that the memory of each stays the same however many there are.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def order_level_aggregate(df: DataFrame, by, order_flags: dict, sums: dict | None = None,
                          counts: dict | None = None, order_id: str = "order_id", rows: int | None = None,
                          one_line_per_order: bool = False) -> DataFrame:
    """Per group: distinct non-null orders (``total_orders``), distinct orders
    meeting each condition in ``order_flags`` ({name: condition}), sums
    ({name: column}) and non-null counts ({name: column}) of the rows.

    ``rows``, about the number of rows in ``df``, sets the number of tasks
    that group orders (see :func:`spread`).  If ``df`` is known to have ``one_line_per_order``,
    its rows are summed at once, and none is shuffled by its order.
    """
    by = list(by)
    sums = sums or {}
    counts = counts or {}
    df = df.select(*by, order_id, *[F.coalesce(cond, F.lit(False)).alias(f"_f_{name}") for name, cond in order_flags.items()],
                   *[col.alias(f"_s_{name}") for name, col in sums.items()],
                   *[col.isNotNull().alias(f"_c_{name}") for name, col in counts.items()])
    if rows is not None and not one_line_per_order:
        df = spread(df, [*by, order_id], rows)
    level1 = [F.max(F.col(f"_f_{name}").cast("int")).alias(f"_f_{name}") for name in order_flags]
    level1 += [F.sum(f"_s_{name}").alias(f"_s_{name}") for name in sums]
    level1 += [F.count_if(f"_c_{name}").alias(f"_c_{name}") for name in counts]
    orders = df.groupBy(*by, order_id).agg(*level1) if level1 else df.select(*by, order_id).distinct()
    # Sums keep the type a single-level sum would have (decimal(p + 10, s), bigint).
    kinds = {name: orders.schema[f"_s_{name}"].dataType for name in sums}
    if one_line_per_order:
        orders = df.withColumns({c: F.col(c).cast("int") for c in df.columns if c.startswith(("_f_", "_c_"))})
    known = F.col(order_id).isNotNull()
    level2 = [F.count(order_id).alias("total_orders")]
    level2 += [F.coalesce(F.sum(F.when(known, F.col(f"_f_{name}"))), F.lit(0)).cast("long").alias(name)
               for name in order_flags]
    level2 += [F.sum(f"_s_{name}").cast(kinds[name]).alias(name) for name in sums]
    level2 += [F.coalesce(F.sum(f"_c_{name}"), F.lit(0)).cast("long").alias(name) for name in counts]
    return orders.groupBy(*by).agg(*level2) if by else orders.agg(*level2)


def distinct_count(df: DataFrame, by, column: str, name: str) -> DataFrame:
    """Per group, the number of distinct non-null values of ``column``, a whole number.

    Values are kept as bits, 64 neighbours to a row, so that keys handed out one after the
    other take a fraction of the memory and the shuffle that a row for each would take.
    """
    key = F.col(column).cast("bigint")
    bits = (df.where(key.isNotNull()).select(*by, F.shiftright(key, 6).alias("_bucket"), key.bitwiseAND(63).cast("int").alias("_bit"))
            .groupBy(*by, "_bucket").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    return bits.groupBy(*by).agg(F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0)).alias(name))


def join_on_keys(left: DataFrame, right: DataFrame, by, how: str = "left") -> DataFrame:
    """Join two per-group results on their (nullable) group keys.

    ``how="full"`` keeps groups found on either side, with the keys taken
    from whichever side has them.
    """
    by = list(by)
    if not by:
        # Two one-row results.
        return left.withColumn("_one", F.lit(1)).join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one") \
            .drop("_one")
    r = right.select(*[F.col(b).alias(f"_r_{b}") for b in by], *[c for c in right.columns if c not in by])
    cond = None
    for b in by:
        c = left[b].eqNullSafe(r[f"_r_{b}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how == "full":
        rest = [c for c in joined.columns if c not in by and not c.startswith("_r_")]
        return joined.select(*[F.coalesce(left[b], r[f"_r_{b}"]).alias(b) for b in by], *rest)
    return joined.drop(*[f"_r_{b}" for b in by])


def sums_by_key(fact: DataFrame, key: str, sums: dict) -> DataFrame:
    """Per value of ``key`` (nulls included): the sums ``{name: column}``.

    Used before joining a dimension whose size is not bounded: the fact is
    collapsed to one row per key (after per-task partial aggregation), the
    result is already partitioned by the join key, and only the dimension
    side of the join is shuffled.
    """
    return fact.groupBy(key).agg(*[F.sum(col).alias(name) for name, col in sums.items()])


def resum(name: str, dtype: str = "decimal(22,2)") -> Column:
    """Sum of per-key partial sums, typed as a single-level sum of the original column."""
    return F.sum(name).cast(dtype).alias(name)
