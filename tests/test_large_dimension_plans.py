"""The queries give the same rows when product and customer dimensions are
too large to broadcast (sort-merge joins with adaptive skew handling), as on
a large cluster."""

import pytest

from tests.conftest import data_dir

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}


@pytest.fixture()
def large_dimension_session(spark):
    before = {k: spark.conf.get(k, None) for k in NO_BROADCAST}
    for k, v in NO_BROADCAST.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_customer_is_split_and_results_unchanged(spark):
    from pyspark.sql import functions as F
    from salesstar.plans import breakdowns
    from salesstar.star import Star, read_star
    odd = read_star(spark, data_dir("odd"))
    # Made-up lines: every third line belongs to customer 1, the rest spread over 1,500 customers.
    n = 60000
    fact = (spark.range(n).select(
        F.col("id").alias("order_id"),
        F.lit(20240115).cast("int").alias("order_date_key"), F.lit(20240118).cast("int").alias("ship_date_key"),
        (F.col("id") % 200 + 1).alias("product_key"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 1500 + 1).cast("long").alias("customer_key"),
        F.lit("Ground").alias("ship_mode"), F.lit("Card").alias("payment_method"),
        F.lit(1).cast("smallint").alias("quantity"), F.lit("10.00").cast("decimal(10,2)").alias("unit_price"),
        F.lit(0).cast("smallint").alias("discount_pct"), F.lit("0.00").cast("decimal(10,2)").alias("discount_amount"),
        F.lit("10.00").cast("decimal(12,2)").alias("sales_amount"), F.lit("6.00").cast("decimal(12,2)").alias("cost_amount"),
        F.lit("4.00").cast("decimal(12,2)").alias("profit"), (F.col("id") % 9).cast("smallint").alias("ship_days"))
        .repartition(8))
    star = Star(fact, odd.date, odd.product, odd.customer)
    expected = sorted(map(tuple, breakdowns.late_shipment_rate_by_mode_region(star).collect()), key=repr)
    settings = dict(NO_BROADCAST, **{"spark.sql.shuffle.partitions": "32"})
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = breakdowns.late_shipment_rate_by_mode_region(star)
        got = sorted(map(tuple, df.collect()), key=repr)
        final_plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert got == expected
    assert "SortMergeJoin" in final_plan and "skew=true" in final_plan.replace(" ", "").lower()
