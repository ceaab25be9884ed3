"""Datasets behind the three report pages: executive, regional drill-through
and risk.  Each is a small aggregate of the star for one selection."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions import keys_in_years, safe_ratio, strip_spaces
from salesstar.operators.aggregates import order_level_aggregate
from salesstar.operators.dimensions import semi_join, with_date, with_product
from salesstar.star import Star

DEFAULT_AS_OF = _dt.date(2026, 1, 15)


def executive_kpis(star: Star, year: int = 2025) -> DataFrame:
    """The executive page's KPI cards for one order year, with alerts.

    Only rows of the year and the year before are read; the prior year
    feeds ``sales_py`` alone.  Growth counts a missing current total as 0 and
    is 0 on a missing or zero prior total; ratios fall back to 0.
    """
    fact = (star.fact.select("order_date_key", "order_id", "sales_amount", "profit")
            .where(keys_in_years("order_date_key", (year - 1, year))))
    cal = star.date.where(F.col("year").isin(year, year - 1)).select(F.col("date_key").alias("_dk"), "year")
    rows = fact.join(star.small("date", cal), fact["order_date_key"] == F.col("_dk"))
    cur = F.col("year") == year
    agg = rows.agg(F.sum(F.when(cur, F.col("sales_amount"))).alias("total_sales"),
                   F.sum(F.when(cur, F.col("profit"))).alias("total_profit"),
                   F.count_distinct(F.when(cur, F.col("order_id"))).alias("total_orders"),
                   F.sum(F.when(~cur, F.col("sales_amount"))).alias("sales_py"))
    return executive_cards(agg)


def executive_cards(agg: DataFrame) -> DataFrame:
    """The executive page's cards from the totals of a year and the sales of the year before."""
    margin = safe_ratio(F.col("total_profit"), F.col("total_sales"), scale=100.0)
    growth = safe_ratio(F.coalesce(F.col("total_sales"), F.lit(0)) - F.col("sales_py"), F.col("sales_py"),
                        scale=100.0)
    return agg.select("total_sales", "total_profit", margin.alias("profit_margin_pct"), "total_orders",
                      "sales_py", growth.alias("yoy_growth_pct"),
                      safe_ratio(F.col("total_sales"), F.col("total_orders")).alias("avg_order_value"),
                      (F.col("total_profit") < 0).alias("profit_alert"), (margin < 10).alias("margin_alert"),
                      (growth < 0).alias("growth_negative"))


EXECUTIVE_KPIS_SQL = """
WITH r AS (SELECT d.year, f.* FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
           WHERE d.year IN (2024, 2025)),
a AS (SELECT sum(sales_amount) FILTER (WHERE year = 2025) AS total_sales,
             sum(profit) FILTER (WHERE year = 2025) AS total_profit,
             count(DISTINCT order_id) FILTER (WHERE year = 2025) AS total_orders,
             sum(sales_amount) FILTER (WHERE year = 2024) AS sales_py FROM r),
m AS (SELECT *, CASE WHEN coalesce(total_sales, 0) = 0 THEN 0.0 ELSE total_profit / total_sales * 100 END AS pm,
             CASE WHEN coalesce(sales_py, 0) = 0 THEN 0.0 ELSE (coalesce(total_sales, 0) - sales_py) / sales_py * 100 END AS g
      FROM a)
SELECT total_sales, total_profit, pm AS profit_margin_pct, total_orders, sales_py, g AS yoy_growth_pct,
       CASE WHEN coalesce(total_orders, 0) = 0 THEN 0.0 ELSE total_sales / total_orders END AS avg_order_value,
       total_profit < 0 AS profit_alert, pm < 10 AS margin_alert, g < 0 AS growth_negative
FROM m
"""


def _region_rows(star: Star, fact: DataFrame, region: str) -> DataFrame:
    return semi_join(star, fact, "customer", "customer_key", "customer_key", strip_spaces("region") == region)


def regional_kpis(star: Star, region: str = "North", late_above: int = 5) -> DataFrame:
    """KPI cards of the drill-through page for one region."""
    fact = star.fact.select("customer_key", "order_id", "sales_amount", "profit", "ship_days")
    agg = order_level_aggregate(_region_rows(star, fact, region), [],
                                {"late_shipments": F.col("ship_days") > late_above},
                                {"total_sales": F.col("sales_amount"), "total_profit": F.col("profit")})
    return regional_cards(agg, region)


def regional_cards(agg: DataFrame, region: str) -> DataFrame:
    """The drill-through page's cards from a region's totals."""
    return agg.select(F.lit(region).alias("region"), "total_sales", "total_orders",
                      safe_ratio(F.col("total_profit"), F.col("total_sales"), scale=100.0).alias("profit_margin_pct"),
                      safe_ratio(F.col("late_shipments"), F.col("total_orders"), scale=100.0).alias("late_shipment_pct"))


REGIONAL_KPIS_SQL = """
WITH r AS (SELECT f.* FROM fact_sales f WHERE f.customer_key IN
           (SELECT customer_key FROM dim_customer WHERE trim(region, ' ') = 'North'))
SELECT 'North' AS region, sum(sales_amount) AS total_sales, count(DISTINCT order_id) AS total_orders,
       CASE WHEN coalesce(sum(sales_amount), 0) = 0 THEN 0.0 ELSE sum(profit) / sum(sales_amount) * 100 END AS profit_margin_pct,
       CASE WHEN count(DISTINCT order_id) = 0 THEN 0.0 ELSE
         count(DISTINCT CASE WHEN ship_days > 5 THEN order_id END) * 100.0 / count(DISTINCT order_id) END AS late_shipment_pct
FROM r
"""


def monthly_category_sales(star: Star, region: str = "North") -> DataFrame:
    """Sales per month name and category for one region, all years pooled."""
    fact = star.fact.select("customer_key", "order_date_key", "product_key", "sales_amount")
    rows = with_date(star, _region_rows(star, fact, region), ("month", "month_name"), how="left")
    # Collapsed per (product, month) before the product join.
    per_product = rows.groupBy("product_key", "month", "month_name").agg(F.sum("sales_amount").alias("_s"))
    named = with_product(star, per_product, ("category",), how="left")
    return by_month(named.groupBy("month", "month_name", "category")
                    .agg(F.sum("_s").cast("decimal(22,2)").alias("total_sales")))


def by_month(sales: DataFrame) -> DataFrame:
    return sales.orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("category"))


MONTHLY_CATEGORY_SALES_SQL = """
SELECT d.month, d.month_name, trim(p.category, ' ') AS category, sum(f.sales_amount) AS total_sales
FROM fact_sales f LEFT JOIN dim_date d ON f.order_date_key = d.date_key
LEFT JOIN dim_product p ON f.product_key = p.product_key
WHERE f.customer_key IN (SELECT customer_key FROM dim_customer WHERE trim(region, ' ') = 'North')
GROUP BY 1, 2, 3
"""


def city_performance(star: Star, region: str = "North") -> DataFrame:
    """Sales, profit and distinct orders per city for one region."""
    fact = star.fact.select("customer_key", "order_id", "sales_amount", "profit")
    cust = star.customer.where(strip_spaces("region") == region).select(
        F.col("customer_key").alias("_ck"), strip_spaces("city").alias("city"))
    rows = fact.join(star.small("customer", cust), fact["customer_key"] == F.col("_ck"))
    return rows.groupBy("city").agg(F.sum("sales_amount").alias("total_sales"),
                                    F.sum("profit").alias("total_profit"),
                                    F.count_distinct("order_id").alias("total_orders"))


CITY_PERFORMANCE_SQL = """
SELECT trim(c.city, ' ') AS city, sum(f.sales_amount) AS total_sales, sum(f.profit) AS total_profit,
       count(DISTINCT f.order_id) AS total_orders
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
WHERE trim(c.region, ' ') = 'North' GROUP BY 1
"""


def risk_kpis(star: Star, high_discount_above: int = 15, late_above: int = 5,
              alert_above_pct: float = 15.0) -> DataFrame:
    """The risk page's cards: overlapping distinct-order counts and the late alert."""
    fact = star.fact.select("order_id", "discount_pct", "profit", "ship_days")
    agg = order_level_aggregate(fact, [], {
        "high_discount_orders": F.col("discount_pct") > high_discount_above,
        "loss_orders": F.col("profit") < 0,
        "late_shipments": F.col("ship_days") > late_above})
    return risk_cards(agg, alert_above_pct)


def risk_cards(agg: DataFrame, alert_above_pct: float = 15.0) -> DataFrame:
    """The risk page's cards from its counts of orders."""
    pct = safe_ratio(F.col("late_shipments"), F.col("total_orders"), scale=100.0)
    return agg.select("total_orders", "high_discount_orders", "loss_orders", "late_shipments",
                      pct.alias("late_shipment_pct"), (pct > alert_above_pct).alias("late_alert"))


RISK_KPIS_SQL = """
WITH a AS (SELECT count(DISTINCT order_id) AS total_orders,
                  count(DISTINCT CASE WHEN discount_pct > 15 THEN order_id END) AS high_discount_orders,
                  count(DISTINCT CASE WHEN profit < 0 THEN order_id END) AS loss_orders,
                  count(DISTINCT CASE WHEN ship_days > 5 THEN order_id END) AS late_shipments FROM fact_sales),
p AS (SELECT *, CASE WHEN total_orders = 0 THEN 0.0 ELSE late_shipments * 100.0 / total_orders END AS late_shipment_pct FROM a)
SELECT *, late_shipment_pct > 15 AS late_alert FROM p
"""


def report_header(star: Star, regions=("North",), as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Page title naming the region when exactly one remains selected, and
    the refresh label (``Last Refreshed: yyyy-MM-dd``)."""
    cust = star.customer.select(strip_spaces("region").alias("region"))
    if regions:
        cust = cust.where(F.col("region").isin(list(regions)))
    agg = cust.agg(F.count_distinct("region").alias("_n"), F.max("region").alias("_r"))
    title = F.concat(F.lit("Regional Analysis: "),
                     F.when(F.col("_n") == 1, F.col("_r")).otherwise(F.lit("All Regions")))
    label = F.concat(F.lit("Last Refreshed: "), F.date_format(F.lit(as_of), "yyyy-MM-dd"))
    return agg.select(title.alias("title"), label.alias("refreshed_label"))


REPORT_HEADER_SQL = """
WITH s AS (SELECT trim(region, ' ') AS region FROM dim_customer WHERE trim(region, ' ') IN ('North'))
SELECT 'Regional Analysis: ' || CASE WHEN count(DISTINCT region) = 1 THEN max(region) ELSE 'All Regions' END AS title,
       'Last Refreshed: 2026-01-15' AS refreshed_label
FROM s
"""


def executive_summary_text(star: Star, year: int = 2025, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One-sentence narrative of :func:`executive_kpis`."""
    return summary_sentence(executive_kpis(star, year), as_of)


def summary_sentence(k: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One sentence from the executive page's cards: as-of month, sales in rupees (whole, with
    thousands separators), orders, margin and signed growth to 1 place."""
    sales = F.format_number(F.round(F.coalesce(F.col("total_sales"), F.lit(0)), 0), 0)
    orders = F.format_number(F.col("total_orders"), 0)
    margin = F.format_number(F.round(F.col("profit_margin_pct"), 1), 1)
    growth = F.col("yoy_growth_pct")
    signed = F.concat(F.when(growth < 0, F.lit("-")).otherwise(F.lit("+")),
                      F.format_number(F.round(F.abs(growth), 1), 1))
    text = F.concat(F.lit("As of "), F.date_format(F.lit(as_of), "MMM yyyy"),
                    F.lit(", total sales stand at ₹"), sales, F.lit(" across "), orders,
                    F.lit(" orders. Profit margin is "), margin, F.lit("%. YoY growth is "), signed, F.lit("%."))
    return k.select(text.alias("summary_text"))
