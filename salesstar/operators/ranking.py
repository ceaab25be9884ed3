"""Exact ranks over groups of any size.

A window ``dense_rank().over(partitionBy(group).orderBy(value))`` sorts each
group inside one task, which does not scale when a group (a category with
millions of products) is large.  Here the ranks are found in a distributed way:

1. take the distinct ``(group, value)`` pairs with their weights and
   range-partition them, so each partition holds one contiguous slice of each
   group's ordered values (equal values always land in the same partition);
2. add up the weights before each value within its slice;
3. add up the weights per (partition, group), and turn them into offsets with
   a running sum over partitions - at most partitions x groups rows;
4. offset of the slice + sum within it = weight before the value.

The distinct pairs with their slices are checkpointed once (an eager job).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.session import checkpoint_root


def _with_weight_before(df: DataFrame, group: list, value: str, weight: Column, name: str, descending: bool,
                        partitions: int | None) -> DataFrame:
    """``df`` with ``name``: the ``weight`` of the values before its own within ``group``; nulls come last."""
    checkpoint_root(df.sparkSession)
    order = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = (df.groupBy(*group, value).agg(weight.alias("_n"))
              .repartitionByRange(n, *[F.asc_nulls_first(g) for g in group], order)
              .withColumn("_slice", F.spark_partition_id()))
    earlier = (Window.unboundedPreceding, -1)
    within = Window.partitionBy("_slice", *group).orderBy(order).rowsBetween(*earlier)
    # Range bounds come from sampling: the slices are checkpointed (in the
    # shared checkpoint folder) so the sums within slices and the offsets read
    # the very same assignment.
    local = values.withColumn("_local", F.coalesce(F.sum("_n").over(within), F.lit(0))).checkpoint()
    slices = Window.partitionBy(*group).orderBy("_slice").rowsBetween(*earlier)
    offsets = local.groupBy("_slice", *group).agg(F.sum("_n").alias("_n")).select(
        F.col("_slice").alias("_o_slice"), *[F.col(g).alias(f"_o_{g}") for g in group],
        F.coalesce(F.sum("_n").over(slices), F.lit(0)).alias("_offset"))
    same = [local["_slice"] == offsets["_o_slice"], *[local[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group]]
    before = local.join(offsets, reduce(and_, same)).select(
        *[F.col(c).alias(f"_b_{c}") for c in (*group, value)], (F.col("_offset") + F.col("_local")).alias(name))
    own = [df[c].eqNullSafe(before[f"_b_{c}"]) for c in (*group, value)]
    return df.join(before, reduce(and_, own)).drop(*[f"_b_{c}" for c in (*group, value)])


def dense_rank_by(df: DataFrame, group: str | list, value: str, name: str, descending: bool = True,
                  partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: the dense rank of ``value`` within ``group``
    (1 for the largest when ``descending``; nulls rank last)."""
    ranked = _with_weight_before(df, [group] if isinstance(group, str) else group, value, F.max(F.lit(1)), name, descending, partitions)
    return ranked.withColumn(name, (F.col(name) + 1).cast("int"))


def rows_before(df: DataFrame, value: str, name: str, descending: bool = False,
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: the number of its rows with a strictly smaller
    ``value`` (greater when ``descending``)."""
    return _with_weight_before(df, [], value, F.count(F.lit(1)), name, descending, partitions)
