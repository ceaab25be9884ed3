"""Invariants that hold on any data: idempotence, totals, shares."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesstar.plans import breakdowns, loading, measures
from salesstar.star import read_star
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return read_star(spark, data_dir("odd"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleansing_is_idempotent_and_keeps_rows(spark, odd):
    once = loading.cleanse_customer(odd.customer)
    assert rows(loading.cleanse_customer(once)) == rows(once)
    assert once.count() == odd.customer.count()
    p = loading.cleanse_product(odd.product)
    assert rows(loading.cleanse_product(p)) == rows(p)


def test_deduplication_is_idempotent(spark, odd):
    kept, nulls = loading.deduplicate_fact(odd)
    again, _ = loading.deduplicate_fact(odd.with_fact(kept))
    assert rows(again) == rows(kept)
    assert kept.select("order_id").distinct().count() == kept.count()
    assert kept.count() + nulls.count() <= odd.fact.count()
    assert kept.exceptAll(odd.fact).count() == 0


def test_rollup_grand_total_equals_level_zero_sum(odd):
    df = breakdowns.segment_rollup(odd)
    total = df.where("grouping_level = 2").collect()[0]["total_sales"]
    level0 = df.where("grouping_level = 0").agg(F.sum("total_sales")).collect()[0][0]
    assert total == level0


def test_shares_add_up(odd):
    s = breakdowns.sales_intensity(odd).groupBy("category").agg(F.sum("sales_intensity").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in s)
    m = breakdowns.category_mix_by_region(odd).groupBy("region").agg(F.sum("category_mix_pct").alias("s")).collect()
    assert all(abs(r["s"] - 100) < 1e-9 for r in m)
    c = breakdowns.sales_by_category(odd).agg(F.sum("pct_of_total")).collect()[0][0]
    assert abs(c - 100) < 1e-9


def test_daily_aggregate_preserves_total(odd):
    from salesstar.plans.publish import daily_category_region_sales
    daily = daily_category_region_sales(odd).agg(F.sum("total_sales")).collect()[0][0]
    assert daily == odd.fact.agg(F.sum("sales_amount")).collect()[0][0]


def test_core_measures_total_matches_fact(odd):
    by_year = measures.core_measures_by_year(odd).agg(F.sum("total_sales")).collect()[0][0]
    assert by_year == odd.fact.agg(F.sum("sales_amount")).collect()[0][0]
    assert isinstance(by_year, Decimal)


def test_two_level_order_counts_equal_direct_distinct_counts(odd):
    from salesstar.operators.dimensions import with_customer
    asked = ["total_sales", "total_orders", "total_customers", "high_discount_orders", "late_shipments",
             "loss_orders", "avg_discount_pct", "avg_ship_days", "total_units_sold"]
    got = measures.evaluate(odd, asked, by=["region"])
    rows_ = with_customer(odd, odd.fact, ("region",), how="left")
    oid = F.col("order_id")
    direct = rows_.groupBy("region").agg(
        F.sum("sales_amount").alias("total_sales"), F.count_distinct(oid).alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.count_distinct(F.when(F.col("discount_pct") > 15, oid)).alias("high_discount_orders"),
        F.count_distinct(F.when(F.col("ship_days") > 5, oid)).alias("late_shipments"),
        F.count_distinct(F.when(F.col("profit") < 0, oid)).alias("loss_orders"),
        F.avg("discount_pct").alias("avg_discount_pct"), F.avg("ship_days").alias("avg_ship_days"),
        F.sum("quantity").alias("total_units_sold"))
    assert got.schema["total_sales"].dataType == direct.schema["total_sales"].dataType
    a = {r["region"]: r for r in got.collect()}
    b = {r["region"]: r for r in direct.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for m in asked:
            x, y = a[k][m], b[k][m]
            assert (abs(x - y) < 1e-9) if isinstance(x, float) else x == y, (k, m, x, y)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_distributed_dense_rank_equals_window_rank(spark, partitions):
    from pyspark.sql import Window
    from salesstar.operators.ranking import dense_rank_by
    # Made-up groups with ties, nulls and one large group.
    data = [("a", v % 7) for v in range(200)] + [("b", 5), ("b", 5), ("b", None), (None, 1), (None, 3)]
    df = spark.createDataFrame(data, "g string, v int")
    got = dense_rank_by(df, "g", "v", "r", partitions=partitions)
    want = df.withColumn("r", F.dense_rank().over(Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_region_vs_average_forms_agree(odd):
    a = breakdowns.region_vs_average(odd)
    b = breakdowns.region_vs_average_window(odd)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_derived_line_amounts_pass_the_line_checks(spark, odd):
    from salesstar.functions import line_amounts
    from salesstar.plans.quality import line_amount_check
    from salesstar.star import Star
    base = odd.fact.where("unit_price IS NOT NULL AND quantity IS NOT NULL")
    derived = base.withColumns(line_amounts(F.lit("0.75").cast("decimal(3,2)")))
    assert line_amount_check(Star(derived, odd.date, odd.product, odd.customer)).count() == 0


def test_drill_through_keeps_only_the_region(odd):
    from salesstar.plans.measures import drill_through
    from salesstar.operators.dimensions import with_customer
    rows = with_customer(odd, drill_through(odd, "North", {"year": [2024]}), ("region",), how="left")
    assert {r["region"] for r in rows.select("region").distinct().collect()} == {"North"}


@pytest.mark.parametrize("by", [["category"], ["region", "segment"], ["year", "category", "ship_mode"], ["city"]])
def test_additive_measures_summed_before_joins_equal_direct(odd, by):
    from salesstar.plans.measures import attach_attributes
    asked = ["total_sales", "total_profit", "total_units_sold", "avg_discount_pct", "avg_ship_days"]
    got = measures.evaluate(odd, asked, by=by, filters={"region": ["North", "South"]})
    rows_ = attach_attributes(odd, measures.select_fact(odd, {"region": ["North", "South"]}), by)
    direct = rows_.groupBy(*by).agg(
        F.sum("sales_amount").alias("total_sales"), F.sum("profit").alias("total_profit"),
        F.sum("quantity").alias("total_units_sold"), F.avg("discount_pct").alias("avg_discount_pct"),
        F.avg("ship_days").alias("avg_ship_days"))
    assert [f.dataType for f in got.schema] == [f.dataType for f in direct.schema]
    a = {tuple(r[b] for b in by): r for r in got.collect()}
    b = {tuple(r[x] for x in by): r for r in direct.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for m in asked:
            x, y = a[k][m], b[k][m]
            assert (x is None and y is None) or (abs(x - y) < 1e-9 if isinstance(x, float) else x == y), (k, m)


def test_built_calendar_equals_delivered_calendar(spark, odd):
    from salesstar.plans.quality import build_calendar
    built = build_calendar(spark, "2021-01-01", "2025-12-31")
    assert [(f.name, f.dataType) for f in built.schema] == [(f.name, f.dataType) for f in odd.date.schema]
    assert built.exceptAll(odd.date).count() == 0 and odd.date.exceptAll(built).count() == 0
    leap = built.where("date_key = 20240229").collect()[0]
    assert (leap["day_name"], leap["month_name"], leap["is_weekday"], leap["quarter"]) == \
        ("Thursday", "February", True, 1)
