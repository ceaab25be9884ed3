"""Published row-level views of the star and their previews.

Row-level views join the fact to its dimensions; dimensions of proven
small size are broadcast so the fact streams through without a shuffle.
Inner joins drop fact rows whose keys are null or unmatched, as the
published views define.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions import margin_pct, risk_flag
from salesstar.operators.aggregates import order_level_aggregate
from salesstar.operators.dimensions import semi_join, with_customer, with_date, with_product
from salesstar.plans.breakdowns import SEGMENT_SQL
from salesstar.plans.measures import select_fact
from salesstar.plans.sqltext import exact_round
from salesstar.star import Star

FACT_COLUMNS = ("order_id", "order_date_key", "ship_date_key", "product_key", "customer_key", "ship_mode",
                "payment_method", "quantity", "unit_price", "discount_pct", "discount_amount", "sales_amount",
                "cost_amount", "profit", "ship_days")

RISK_COLUMNS = ("order_id", "order_date_key", "category", "product_name", "region", "segment", "sales_amount",
                "profit", "discount_pct", "ship_days", "risk_flag", "profit_margin_pct")

SUMMARY_COLUMNS = ("order_id", "order_date", "year", "quarter", "month", "month_name", "category", "product_name",
                   "customer_name", "segment", "region", "city", "ship_mode", "payment_method", "quantity",
                   "unit_price", "discount_pct", "discount_amount", "sales_amount", "cost_amount", "profit",
                   "ship_days", "profit_margin_pct")


def order_lines(star: Star) -> DataFrame:
    """Every order line with its product and customer attributes, null if it has none.

    Stored once, it spares the views and aggregates that take ``lines`` their joins.
    ``has_product`` and ``has_customer`` are true for lines whose key is known.
    """
    known = replace(star, product=star.product.withColumn("has_product", F.lit(True)),
                    customer=star.customer.withColumn("has_customer", F.lit(True)))
    fact = star.fact.select(*(c for c in FACT_COLUMNS if c != "ship_date_key"))
    # Products last: if they are few enough to broadcast, no shuffle has to carry their columns.
    rows = with_customer(known, fact, ("customer_name", "segment", "region", "city", "has_customer"), how="left")
    return with_product(known, rows, ("category", "product_name", "has_product"), how="left")


def _matched(lines: DataFrame) -> DataFrame:
    return lines.where("has_product AND has_customer")


def sales_risk_flags(star: Star, discount_at_least: int = 20, late_days_at_least: int = 6,
                     lines: DataFrame | None = None) -> DataFrame:
    """Order lines with product and customer attributes, one exclusive risk
    flag and a line margin (0 on zero sales, 2 places).  ``lines``: stored :func:`order_lines`."""
    if lines is None:
        fact = star.fact.select("order_id", "order_date_key", "product_key", "customer_key", "sales_amount",
                                "profit", "discount_pct", "ship_days")
        rows = with_customer(star, with_product(star, fact, ("category", "product_name")), ("region", "segment"))
    else:
        rows = _matched(lines)
    return rows.select(*RISK_COLUMNS[:10],
                       risk_flag(discount_at_least, late_days_at_least).alias("risk_flag"),
                       margin_pct(0.0).alias("profit_margin_pct"))


_RISK_FLAG_SQL = """CASE WHEN f.discount_pct >= 20 THEN 'High Discount Risk' WHEN f.profit < 0 THEN 'Loss Order'
       WHEN f.ship_days >= 6 THEN 'Late Shipment Risk' ELSE 'Normal' END"""

_LINE_MARGIN_SQL = exact_round("f.profit", "f.sales_amount", 2, 100)

SALES_RISK_FLAGS_SQL = f"""
SELECT f.order_id, f.order_date_key, trim(p.category, ' ') AS category, trim(p.product_name, ' ') AS product_name,
       trim(c.region, ' ') AS region, {SEGMENT_SQL} AS segment, f.sales_amount, f.profit, f.discount_pct,
       f.ship_days, {_RISK_FLAG_SQL} AS risk_flag,
       CASE WHEN f.sales_amount IS NULL THEN NULL WHEN f.sales_amount = 0 THEN 0.0
            ELSE {_LINE_MARGIN_SQL} END AS profit_margin_pct
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_customer c ON f.customer_key = c.customer_key
"""


def executive_summary(star: Star, lines: DataFrame | None = None) -> DataFrame:
    """The wide order-line view: fact joined to order date, product and
    customer, with the fact's own price and a line margin (null on zero sales).
    ``lines``: stored :func:`order_lines`."""
    if lines is None:
        fact = star.fact.select("order_id", "order_date_key", "product_key", "customer_key", "ship_mode",
                                "payment_method", "quantity", "unit_price", "discount_pct", "discount_amount",
                                "sales_amount", "cost_amount", "profit", "ship_days")
        rows = with_product(star, fact, ("category", "product_name"))
        rows = with_customer(star, rows, ("customer_name", "segment", "region", "city"))
    else:
        rows = _matched(lines)
    # The calendar last: it is never shuffled for, so no shuffle has to carry its columns.
    rows = with_date(star, rows, ("full_date", "year", "quarter", "month", "month_name"))
    return rows.withColumnRenamed("full_date", "order_date").select(
        *SUMMARY_COLUMNS[:-1], margin_pct(None).alias("profit_margin_pct"))


EXECUTIVE_SUMMARY_SQL = f"""
SELECT f.order_id, d.full_date AS order_date, d.year, d.quarter, d.month, d.month_name,
       trim(p.category, ' ') AS category, trim(p.product_name, ' ') AS product_name,
       trim(c.customer_name, ' ') AS customer_name, {SEGMENT_SQL} AS segment, trim(c.region, ' ') AS region,
       trim(c.city, ' ') AS city, f.ship_mode, f.payment_method, f.quantity, f.unit_price, f.discount_pct,
       f.discount_amount, f.sales_amount, f.cost_amount, f.profit, f.ship_days,
       CASE WHEN f.sales_amount IS NULL OR f.sales_amount = 0 THEN NULL ELSE {_LINE_MARGIN_SQL} END AS profit_margin_pct
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_customer c ON f.customer_key = c.customer_key
"""


def register_views(star: Star) -> None:
    """Register the two published row-level views over the (lazy) star, so
    SQL can query ``v_sales_risk_flags`` and ``v_executive_summary``."""
    sales_risk_flags(star).createOrReplaceTempView("v_sales_risk_flags")
    executive_summary(star).createOrReplaceTempView("v_executive_summary")


def _lines_of_first(star: Star, lead: dict, dimensions: dict, n: int) -> Star:
    """``star`` with only the order lines that can be among the first ``n`` of a view sorted by ``lead``.

    ``lead`` names the columns that sort the view first, taken from the fact alone; ``dimensions``
    maps those that a line must match to their fact and dimension keys.  Only these few
    columns of all lines meet the dimensions, and no wide line that the preview won't show.
    """
    lines = star.fact.select(*(keys[0] for keys in dimensions.values()), *(c.alias(f"_{name}") for name, c in lead.items()))
    for dimension, keys in dimensions.items():
        lines = semi_join(star, lines, dimension, *keys)
    first = lines.select(*(f"_{name}" for name in lead)).orderBy(*(F.asc_nulls_last(f"_{name}") for name in lead)).limit(n)
    same = reduce(and_, [column.eqNullSafe(F.col(f"_{name}")) for name, column in lead.items()])
    return star.with_fact(star.fact.join(F.broadcast(first.distinct()), same, "left_semi"))


def risk_preview(star: Star, n: int = 10) -> DataFrame:
    """The first ``n`` risk-view rows by flag text (alphabetical), then order id."""
    view = sales_risk_flags(_lines_of_first(star, {"risk_flag": risk_flag(), "order_id": F.col("order_id")},
                                            {"product": ("product_key",) * 2, "customer": ("customer_key",) * 2}, n))
    order = [F.asc("risk_flag"), F.asc_nulls_last("order_id")] + \
            [F.asc_nulls_last(c) for c in RISK_COLUMNS if c not in ("risk_flag", "order_id")]
    return view.orderBy(*order).limit(n)


RISK_PREVIEW_SQL = f"""
SELECT * FROM ({SALES_RISK_FLAGS_SQL})
ORDER BY risk_flag, order_id NULLS LAST, order_date_key NULLS LAST, category NULLS LAST, product_name NULLS LAST,
         region NULLS LAST, segment NULLS LAST, sales_amount NULLS LAST, profit NULLS LAST, discount_pct NULLS LAST,
         ship_days NULLS LAST, profit_margin_pct NULLS LAST
LIMIT 10
"""


def summary_preview(star: Star, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the wide view by order id."""
    view = executive_summary(_lines_of_first(star, {"order_id": F.col("order_id")}, {
        "date": ("order_date_key", "date_key"), "product": ("product_key",) * 2, "customer": ("customer_key",) * 2}, n))
    order = [F.asc_nulls_last(c) for c in SUMMARY_COLUMNS]
    return view.orderBy(*order).limit(n)


SUMMARY_PREVIEW_SQL = f"""
SELECT * FROM ({EXECUTIVE_SUMMARY_SQL})
ORDER BY {", ".join(c + " NULLS LAST" for c in SUMMARY_COLUMNS)}
LIMIT 5
"""


def risk_exceptions(star: Star, lines: DataFrame | None = None) -> DataFrame:
    """Every flagged line of the risk view with its order date, worst profit first.
    ``lines``: stored :func:`order_lines`."""
    flagged = sales_risk_flags(star, lines=lines).where(F.col("risk_flag") != "Normal")
    dated = with_date(star, flagged, ("full_date",))
    return (dated.select("order_id", F.col("full_date").alias("order_date"), "category", "product_name", "region",
                         "sales_amount", "profit", "discount_pct", "ship_days", "risk_flag")
            .orderBy(F.asc_nulls_last("profit"), F.asc_nulls_last("order_id")))


RISK_EXCEPTIONS_SQL = f"""
SELECT r.order_id, d.full_date AS order_date, r.category, r.product_name, r.region, r.sales_amount, r.profit,
       r.discount_pct, r.ship_days, r.risk_flag
FROM ({SALES_RISK_FLAGS_SQL}) r JOIN dim_date d ON r.order_date_key = d.date_key
WHERE r.risk_flag <> 'Normal'
"""


def risk_distribution(star: Star) -> DataFrame:
    """Lines per risk flag (Normal included), counting non-null order ids."""
    return sales_risk_flags(star).groupBy("risk_flag").agg(F.count("order_id").alias("order_count"))


RISK_DISTRIBUTION_SQL = f"""
SELECT risk_flag, count(order_id) AS order_count FROM ({SALES_RISK_FLAGS_SQL}) GROUP BY 1
"""


def filtered_fact_slice(star: Star, years=(2025,), regions=("North", "East"),
                        segments=("Consumer", "Small Business"), categories=()) -> DataFrame:
    """Fact rows inside a slicer selection; all fifteen columns unchanged."""
    filters = {"year": list(years), "region": list(regions), "segment": list(segments),
               "category": list(categories)}
    return select_fact(star, filters).select(*FACT_COLUMNS)


FILTERED_FACT_SLICE_SQL = f"""
SELECT f.* FROM fact_sales f
WHERE f.order_date_key IN (SELECT date_key FROM dim_date WHERE year IN (2025))
  AND f.customer_key IN (SELECT c.customer_key FROM dim_customer c WHERE trim(c.region, ' ') IN ('North', 'East'))
  AND f.customer_key IN (SELECT c.customer_key FROM dim_customer c WHERE {SEGMENT_SQL} IN ('Consumer', 'Small Business'))
"""


def daily_category_region_sales(star: Star, lines: DataFrame | None = None, one_line_per_order: bool = False) -> DataFrame:
    """The daily aggregate by (order date, category, region, segment) that
    report measures and time comparisons start from; unmatched keys under null.
    ``lines``: stored :func:`order_lines`, possibly known to have ``one_line_per_order``."""
    rows = lines
    if lines is None:
        fact = star.fact.select("order_date_key", "product_key", "customer_key", "order_id", "sales_amount",
                                "profit", "quantity")
        rows = with_product(star, fact, ("category",), how="left")
        rows = with_customer(star, rows, ("region", "segment"), how="left")
    rows = with_date(star, rows, ("full_date",), how="left").withColumnRenamed("full_date", "order_date")
    by = ["order_date", "category", "region", "segment"]
    sums = {"total_sales": F.col("sales_amount"), "total_profit": F.col("profit"), "units": F.col("quantity")}
    cells = order_level_aggregate(rows, by, {}, sums, {"lines": F.lit(1)}, rows=star.fact.count(),
                                  one_line_per_order=one_line_per_order)
    return cells.select(*by, "lines", F.col("total_orders").alias("orders"), *sums)


DAILY_CATEGORY_REGION_SALES_SQL = f"""
SELECT d.full_date AS order_date, trim(p.category, ' ') AS category, trim(c.region, ' ') AS region,
       {SEGMENT_SQL} AS segment, count(*) AS lines, count(DISTINCT f.order_id) AS orders,
       sum(f.sales_amount) AS total_sales, sum(f.profit) AS total_profit, sum(f.quantity) AS units
FROM fact_sales f LEFT JOIN dim_date d ON f.order_date_key = d.date_key
LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3, 4
"""
