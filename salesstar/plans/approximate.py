"""Approximate aggregates for very large fact tables.

Distinct counts use HyperLogLog++ sketches and percentiles use Spark's
streaming quantile summaries; both merge partial sketches per task, so no
group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.operators.dimensions import with_date, with_product
from salesstar.operators.calendar import attach_totals
from salesstar.star import Star


def approx_monthly_customers(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (relative
    standard deviation ``rsd``)."""
    fact = star.fact.select("order_date_key", "customer_key")
    return (with_date(star, fact, ("year", "month")).groupBy("year", "month")
            .agg(F.approx_count_distinct("customer_key", rsd).alias("approx_customers")))


EXACT_MONTHLY_CUSTOMERS_SQL = """
SELECT d.year, d.month, count(DISTINCT f.customer_key) AS approx_customers
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY 1, 2
"""


def approx_sales_percentiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per
    category; each value is one of the category's values, its rank within
    ``lines / accuracy`` of the exact rank."""
    fact = star.fact.where(F.col("sales_amount").isNotNull()).select("product_key", "sales_amount")
    rows = with_product(star, fact, ("category",))
    agg = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return agg.select("category", "lines", *[F.col("_p")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_frequent_products(star: Star, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all lines with a non-null product key.

    Line counts per product come from a partially aggregated count (one row
    per product and task before the shuffle), so the counts are exact and
    the output holds exactly the products at or above the threshold.
    """
    counts = (star.fact.where(F.col("product_key").isNotNull())
              .groupBy("product_key").agg(F.count(F.lit(1)).alias("approx_lines")))
    with_n = attach_totals(counts, F.sum("approx_lines").alias("_n"))
    return with_n.where(F.col("approx_lines") >= F.col("_n") * F.lit(share)).select("product_key", "approx_lines")


APPROX_FREQUENT_PRODUCTS_SQL = """
WITH c AS (SELECT product_key, count(*) AS approx_lines FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE approx_lines >= 0.01 * (SELECT sum(approx_lines) FROM c)
"""
