"""Approximate aggregates stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from salesstar.operators.dimensions import with_date, with_product
from salesstar.plans import approximate
from salesstar.star import read_star
from tests.conftest import data_dir


def test_distinct_customers_within_five_percent(spark):
    star = read_star(spark, data_dir("sf0.01"))
    approx = {(r["year"], r["month"]): r["approx_customers"] for r in approximate.approx_monthly_customers(star).collect()}
    exact_df = with_date(star, star.fact, ("year", "month")).groupBy("year", "month").agg(
        F.count_distinct("customer_key").alias("n"))
    exact = {(r["year"], r["month"]): r["n"] for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_percentiles_are_values_near_their_rank(spark):
    star = read_star(spark, data_dir("sf0.01"))
    got = {r["category"]: r for r in approximate.approx_sales_percentiles(star).collect()}
    values = (with_product(star, star.fact.where("sales_amount IS NOT NULL"), ("category",))
              .groupBy("category").agg(F.sort_array(F.collect_list("sales_amount")).alias("v")).collect())
    for r in values:
        v, n = r["v"], len(r["v"])
        row = got[r["category"]]
        assert row["lines"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == row[name]]
            assert positions and min(abs(p - exact) for p in positions) <= 0.01 * n


def test_frequent_products_threshold(spark):
    star = read_star(spark, data_dir("sf0.01"))
    got = {r["product_key"]: r["approx_lines"] for r in approximate.approx_frequent_products(star).collect()}
    counts = star.fact.where("product_key IS NOT NULL").groupBy("product_key").count().collect()
    n = sum(r["count"] for r in counts)
    must = {r["product_key"] for r in counts if r["count"] >= 0.01 * n}
    may = {r["product_key"] for r in counts if r["count"] >= 0.009 * n}
    assert must <= set(got) <= may
    exact = {r["product_key"]: r["count"] for r in counts}
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
