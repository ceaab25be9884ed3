"""Sales broken down by region, segment, category, ship mode, payment
method and discount.

All breakdowns aggregate the fact with partial (map-side) aggregation
before any shuffle, so a hot key (a bulk buyer, a best-selling product)
collapses to one partial row per task.  Shares of a total are taken over
the aggregated groups, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions import pct_change, round_div, round_pct, safe_ratio, ship_speed_bucket, strip_spaces
from salesstar.operators.aggregates import (distinct_count, join_on_keys, order_level_aggregate, resum,
                                            sums_by_key)
from salesstar.operators.calendar import attach_totals
from salesstar.operators.dimensions import semi_join, with_customer, with_date, with_product
from salesstar.plans.sqltext import exact_round
from salesstar.star import Star

SEGMENT_SQL = """CASE upper(trim(c.segment, ' '))
  WHEN 'CONSUMER' THEN 'Consumer' WHEN 'CORPORATE' THEN 'Corporate'
  WHEN 'HOME OFFICE' THEN 'Home Office' WHEN 'SMALL BUSINESS' THEN 'Small Business'
  ELSE trim(c.segment, ' ') END"""


def region_vs_average(star: Star) -> DataFrame:
    """Each region's sales against the mean of all regions' totals.

    ``vs_national_avg_pct`` is computed exactly as
    ``(sales * n - S) / S * 100`` (``S`` the sum and ``n`` the number of
    regions), which equals the difference from the mean in percent without
    rounding the mean first; ``performance_status`` compares the same exact
    quantities.
    """
    fact = star.fact.select("customer_key", "order_id", "sales_amount", "profit")
    regions = (with_customer(star, fact, ("region",))
               .groupBy("region")
               .agg(F.sum("sales_amount").alias("region_sales"),
                    F.sum("profit").alias("region_profit"),
                    F.count_distinct("order_id").alias("total_orders"),
                    F.sum("sales_amount").alias("_s"), F.count("sales_amount").alias("_n")))
    both = attach_totals(regions, F.sum("region_sales").alias("_all"), F.count(F.lit(1)).alias("_regions"))
    diff = F.col("region_sales") * F.col("_regions") - F.col("_all")
    return both.select(
        "region", "region_sales", "region_profit", "total_orders",
        round_div(F.col("_s"), F.col("_n"), 2).alias("avg_order_value"),
        (F.col("_all").cast("double") / F.col("_regions")).alias("nat_avg_sales"),
        round_pct(diff, F.col("_all"), 2).alias("vs_national_avg_pct"),
        F.when(diff > 0, "Above Average").when(diff < 0, "Below Average").otherwise("At Average")
        .alias("performance_status"),
    ).orderBy(F.desc_nulls_last("region_sales"), F.asc_nulls_last("region"))


def region_vs_average_window(star: Star) -> DataFrame:
    """The same rows as :func:`region_vs_average`, with the mean of the region
    totals taken by a window over the (few) aggregated regions instead of a
    joined one-row total.  Kept as the window formulation of the comparison;
    the region count bounds the window's single partition."""
    fact = star.fact.select("customer_key", "order_id", "sales_amount", "profit")
    regions = (with_customer(star, fact, ("region",)).groupBy("region")
               .agg(F.sum("sales_amount").alias("region_sales"), F.sum("profit").alias("region_profit"),
                    F.count_distinct("order_id").alias("total_orders"),
                    F.sum("sales_amount").alias("_s"), F.count("sales_amount").alias("_n")))
    everything = Window.partitionBy()
    with_all = regions.withColumn("_all", F.sum("region_sales").over(everything)) \
        .withColumn("_regions", F.count(F.lit(1)).over(everything))
    diff = F.col("region_sales") * F.col("_regions") - F.col("_all")
    return with_all.select(
        "region", "region_sales", "region_profit", "total_orders",
        round_div(F.col("_s"), F.col("_n"), 2).alias("avg_order_value"),
        (F.col("_all").cast("double") / F.col("_regions")).alias("nat_avg_sales"),
        round_pct(diff, F.col("_all"), 2).alias("vs_national_avg_pct"),
        F.when(diff > 0, "Above Average").when(diff < 0, "Below Average").otherwise("At Average")
        .alias("performance_status"),
    ).orderBy(F.desc_nulls_last("region_sales"), F.asc_nulls_last("region"))


REGION_VS_AVERAGE_SQL = f"""
WITH r AS (
  SELECT trim(c.region, ' ') AS region, sum(f.sales_amount) AS region_sales, sum(f.profit) AS region_profit,
         count(DISTINCT f.order_id) AS total_orders,
         {exact_round("sum(f.sales_amount)", "count(f.sales_amount)")} AS avg_order_value
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY 1),
a AS (SELECT sum(region_sales) AS s, count(*) AS n FROM r)
SELECT region, region_sales, region_profit, total_orders, avg_order_value, s / n AS nat_avg_sales,
       CASE WHEN s = 0 THEN NULL ELSE {exact_round("region_sales * n - s", "s", 2, 100)} END AS vs_national_avg_pct,
       CASE WHEN region_sales * n > s THEN 'Above Average' WHEN region_sales * n < s THEN 'Below Average'
            ELSE 'At Average' END AS performance_status
FROM r, a
"""


def segment_rollup(star: Star) -> DataFrame:
    """Orders, customers, sales, profit, margin and revenue per customer by
    (segment, region), with segment subtotals and a grand total
    (``grouping_level`` 0, 1 and 2); the grand total is there without sales too.

    A customer has one segment and region, so money and customers are summed
    per customer first and then added up over the levels.  Only orders can
    span customers: each order's few (segment, region) pairs are gathered, and
    it counts once per level.
    """
    fact = star.fact.select("customer_key", "order_id", "sales_amount", "profit")
    text, keys = F.lit(None).cast("string"), ["segment", "region", "grouping_level"]

    def levels(segment, region):
        return [F.struct(s.alias("segment"), r.alias("region"), F.lit(n).alias("grouping_level"))
                for n, (s, r) in enumerate([(segment, region), (segment, text), (text, text)])]

    money = sums_by_key(fact, "customer_key", {"_sales": F.col("sales_amount"), "_profit": F.col("profit")})
    cells = with_customer(star, money, ("segment", "region")).groupBy("segment", "region").agg(
        F.count("*").alias("_customers"), F.sum("_sales").alias("_sales"), F.sum("_profit").alias("_profit"))
    cells = cells.select(F.inline(F.array(*levels(F.col("segment"), F.col("region")))), "_customers", "_sales", "_profit")
    grand_total = fact.sparkSession.range(1).select(
        text.alias("segment"), text.alias("region"), F.lit(2).alias("grouping_level"), F.lit(0).alias("_customers"))
    sums = cells.unionByName(grand_total, allowMissingColumns=True).groupBy(*keys).agg(
        F.sum("_customers").alias("unique_customers"), resum("_sales").alias("total_sales"),
        resum("_profit").alias("total_profit"))

    ordered = fact.select("customer_key", "order_id").where(F.col("order_id").isNotNull()).distinct()
    places = (with_customer(star, ordered, ("segment", "region")).groupBy("order_id")
              .agg(F.collect_set(F.struct("segment", "region")).alias("_places")))
    counted = F.flatten(F.transform("_places", lambda p: F.array(*levels(p["segment"], p["region"]))))
    orders = places.select(F.inline(F.array_distinct(counted))).groupBy(*keys).agg(F.count("*").alias("orders"))
    return join_on_keys(sums, orders, keys).select(
        *keys, F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "unique_customers",
        "total_sales", "total_profit",
        round_pct(F.col("total_profit"), F.col("total_sales"), 2).alias("profit_margin_pct"),
        F.when(F.col("unique_customers") == 0, F.lit(0.0))
        .otherwise(round_div(F.col("total_sales"), F.col("unique_customers"), 2)).alias("revenue_per_customer"),
    ).orderBy(F.asc_nulls_first("segment"), F.asc_nulls_first("region"), "grouping_level")


SEGMENT_ROLLUP_SQL = f"""
WITH j AS (SELECT {SEGMENT_SQL} AS segment, trim(c.region, ' ') AS region, f.order_id, f.customer_key,
                  f.sales_amount, f.profit
           FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key),
g AS (
  SELECT segment, region, 0 AS grouping_level, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_key) AS unique_customers, sum(sales_amount) AS total_sales, sum(profit) AS total_profit
  FROM j GROUP BY segment, region
  UNION ALL
  SELECT segment, NULL, 1, count(DISTINCT order_id), count(DISTINCT customer_key), sum(sales_amount), sum(profit)
  FROM j GROUP BY segment
  UNION ALL
  SELECT NULL, NULL, 2, count(DISTINCT order_id), count(DISTINCT customer_key), sum(sales_amount), sum(profit)
  FROM j)
SELECT segment, region, grouping_level, orders, unique_customers, total_sales, total_profit,
       CASE WHEN total_sales = 0 THEN NULL ELSE {exact_round("total_profit", "total_sales", 2, 100)} END AS profit_margin_pct,
       CASE WHEN unique_customers = 0 THEN 0.0 ELSE {exact_round("total_sales", "unique_customers")} END AS revenue_per_customer
FROM g
"""


def shipping_performance(star: Star) -> DataFrame:
    """Per stored ship mode and speed bucket: lines, the integer part of the
    mean shipping days, sales, and the share of the mode's lines (2 places).
    Rows whose customer key has no customer are left out."""
    fact = star.fact.select("customer_key", "ship_mode", "ship_days", "sales_amount")
    rows = semi_join(star, fact, "customer", "customer_key", "customer_key")
    agg = (rows.groupBy("ship_mode", ship_speed_bucket().alias("ship_speed_bucket"))
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum("ship_days").alias("_days"), F.count("ship_days").alias("_n"),
                F.sum("sales_amount").alias("total_sales")))
    # At most four buckets per mode: the per-mode window is tiny.
    mode_rows = F.sum("order_count").over(Window.partitionBy("ship_mode"))
    mean = F.col("_days").cast("double") / F.col("_n")
    return agg.select(
        "ship_mode", "ship_speed_bucket", "order_count",
        F.when(mean >= 0, F.floor(mean)).otherwise(F.ceil(mean)).cast("int").alias("avg_ship_days"),
        "total_sales",
        round_pct(F.col("order_count"), mode_rows, 2).alias("pct_of_mode"),
    ).orderBy("ship_mode", "avg_ship_days")


SHIPPING_PERFORMANCE_SQL = f"""
WITH j AS (
  SELECT f.ship_mode,
         CASE WHEN f.ship_days <= 2 THEN 'Fast  (1-2 days)' WHEN f.ship_days <= 4 THEN 'Normal (3-4 days)'
              WHEN f.ship_days <= 6 THEN 'Slow   (5-6 days)' ELSE 'Very Slow (7+ days)' END AS ship_speed_bucket,
         f.ship_days, f.sales_amount
  FROM fact_sales f WHERE f.customer_key IN (SELECT customer_key FROM dim_customer)),
g AS (SELECT ship_mode, ship_speed_bucket, count(*) AS order_count,
             CAST(trunc(avg(ship_days)) AS INTEGER) AS avg_ship_days, sum(sales_amount) AS total_sales
      FROM j GROUP BY 1, 2)
SELECT *, {exact_round("order_count", "sum(order_count) OVER (PARTITION BY ship_mode)", 2, 100)} AS pct_of_mode FROM g
"""


def yearly_category_pivot(star: Star, years=(2023, 2024, 2025)) -> DataFrame:
    """Category sales for the given order years side by side (0 when none)
    with year-over-year growth in percent to 1 place (null on a zero base).

    Every category with joined rows in any year appears, so the years are
    selected by conditional sums rather than a filter.
    """
    fact = star.fact.select("order_date_key", "product_key", "sales_amount")
    per_product = (with_date(star, fact, ("year",)).groupBy("product_key", "year")
                   .agg(F.sum("sales_amount").alias("_s")))
    rows = with_product(star, per_product, ("category",))
    sums = [F.coalesce(F.sum(F.when(F.col("year") == y, F.col("_s"))).cast("decimal(22,2)"),
                       F.lit(0).cast("decimal(22,2)")).alias(f"sales_{y}") for y in years]
    agg = rows.groupBy("category").agg(*sums)
    growth = []
    for a, b in zip(years, years[1:]):
        growth.append(pct_change(F.col(f"sales_{b}"), F.col(f"sales_{a}"), places=1)
                      .alias(f"yoy_growth_{a % 100:02d}_{b % 100:02d}_pct"))
    return agg.select("category", *[f"sales_{y}" for y in years], *growth) \
        .orderBy(F.desc(f"sales_{years[-1]}"), F.asc_nulls_last("category"))


YEARLY_CATEGORY_PIVOT_SQL = """
WITH g AS (
  SELECT trim(p.category, ' ') AS category,
         coalesce(sum(CASE WHEN d.year = 2023 THEN f.sales_amount END), 0) AS sales_2023,
         coalesce(sum(CASE WHEN d.year = 2024 THEN f.sales_amount END), 0) AS sales_2024,
         coalesce(sum(CASE WHEN d.year = 2025 THEN f.sales_amount END), 0) AS sales_2025
  FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1)
SELECT category, sales_2023, sales_2024, sales_2025,
       CASE WHEN sales_2023 = 0 THEN NULL ELSE round((sales_2024 - sales_2023) / sales_2023 * 100, 1) END AS yoy_growth_23_24_pct,
       CASE WHEN sales_2024 = 0 THEN NULL ELSE round((sales_2025 - sales_2024) / sales_2024 * 100, 1) END AS yoy_growth_24_25_pct
FROM g
"""


def _region_category(star: Star) -> DataFrame:
    """Sales per (region, category), aggregating before each dimension join:
    fact -> (customer, product) pairs -> (region, product) -> (region, category)."""
    pairs = star.fact.groupBy("customer_key", "product_key").agg(F.sum("sales_amount").alias("_s"))
    by_region = (with_customer(star, pairs, ("region",), how="left")
                 .groupBy("region", "product_key").agg(F.sum("_s").alias("_s")))
    return (with_product(star, by_region, ("category",), how="left")
            .groupBy("region", "category").agg(F.sum("_s").cast("decimal(22,2)").alias("total_sales")))


def sales_intensity(star: Star) -> DataFrame:
    """Each (region, category) cell's share of its category's sales across
    all regions, as a fraction (0 when the category total is 0 or null)."""
    return intensity(_region_category(star))


def intensity(cells: DataFrame) -> DataFrame:
    w = Window.partitionBy("category")
    return cells.select("region", "category", "total_sales",
                        safe_ratio(F.col("total_sales"), F.sum("total_sales").over(w)).alias("sales_intensity"))


SALES_INTENSITY_SQL = """
WITH g AS (SELECT trim(c.region, ' ') AS region, trim(p.category, ' ') AS category, sum(f.sales_amount) AS total_sales
           FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
           LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2),
t AS (SELECT *, sum(total_sales) OVER (PARTITION BY category) AS cat_total FROM g)
SELECT region, category, total_sales,
       CASE WHEN coalesce(cat_total, 0) = 0 THEN 0.0 ELSE total_sales / cat_total END AS sales_intensity
FROM t
"""


def category_mix_by_region(star: Star) -> DataFrame:
    """Each category's percentage of its region's sales across all categories."""
    return category_mix(_region_category(star))


def category_mix(cells: DataFrame) -> DataFrame:
    w = Window.partitionBy("region")
    return cells.select("region", "category", "total_sales",
                        safe_ratio(F.col("total_sales"), F.sum("total_sales").over(w), scale=100.0)
                        .alias("category_mix_pct"))


CATEGORY_MIX_BY_REGION_SQL = """
WITH g AS (SELECT trim(c.region, ' ') AS region, trim(p.category, ' ') AS category, sum(f.sales_amount) AS total_sales
           FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
           LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2),
t AS (SELECT *, sum(total_sales) OVER (PARTITION BY region) AS reg_total FROM g)
SELECT region, category, total_sales,
       CASE WHEN coalesce(reg_total, 0) = 0 THEN 0.0 ELSE total_sales / reg_total * 100 END AS category_mix_pct
FROM t
"""


def late_shipment_rate_by_mode_region(star: Star, late_above: int = 5) -> DataFrame:
    """Per stored ship mode and customer region: distinct orders, those with
    a line shipping in more than ``late_above`` days, and their share (2 places)."""
    fact = star.fact.select("customer_key", "ship_mode", "ship_days", "order_id")
    rows = with_customer(star, fact, ("region",))
    agg = order_level_aggregate(rows, ["ship_mode", "region"], {"late_shipments": F.col("ship_days") > late_above})
    return agg.select("ship_mode", "region", "total_orders", "late_shipments",
                      round_pct(F.col("late_shipments"), F.col("total_orders"), 2, on_zero=0.0)
                      .alias("late_shipment_pct"))


LATE_SHIPMENT_RATE_BY_MODE_REGION_SQL = f"""
SELECT f.ship_mode, trim(c.region, ' ') AS region, count(DISTINCT f.order_id) AS total_orders,
       count(DISTINCT CASE WHEN f.ship_days > 5 THEN f.order_id END) AS late_shipments,
       CASE WHEN count(DISTINCT f.order_id) = 0 THEN 0.0 ELSE
         {exact_round("count(DISTINCT CASE WHEN f.ship_days > 5 THEN f.order_id END)", "count(DISTINCT f.order_id)", 2, 100)} END AS late_shipment_pct
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY 1, 2
"""


def sales_by_region(star: Star) -> DataFrame:
    """Sales per customer region, largest first; unmatched rows under null."""
    per_customer = sums_by_key(star.fact, "customer_key", {"total_sales": F.col("sales_amount")})
    return largest_first(with_customer(star, per_customer, ("region",), how="left")
                         .groupBy("region").agg(resum("total_sales")), "region")


def largest_first(sales: DataFrame, name: str) -> DataFrame:
    return sales.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last(name))


SALES_BY_REGION_SQL = """
SELECT trim(c.region, ' ') AS region, sum(f.sales_amount) AS total_sales
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY 1
"""


def sales_by_category(star: Star) -> DataFrame:
    """Sales per product category and its percentage of all selected sales."""
    per_product = sums_by_key(star.fact, "product_key", {"total_sales": F.col("sales_amount")})
    cats = (with_product(star, per_product, ("category",), how="left")
            .groupBy("category").agg(resum("total_sales")))
    return category_shares(cats)


def category_shares(cats: DataFrame) -> DataFrame:
    both = attach_totals(cats, F.sum("total_sales").alias("_all"))
    return both.select("category", "total_sales",
                       safe_ratio(F.col("total_sales"), F.col("_all"), scale=100.0).alias("pct_of_total"))


SALES_BY_CATEGORY_SQL = """
WITH g AS (SELECT trim(p.category, ' ') AS category, sum(f.sales_amount) AS total_sales
           FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1),
t AS (SELECT sum(total_sales) AS s FROM g)
SELECT category, total_sales, CASE WHEN coalesce(s, 0) = 0 THEN 0.0 ELSE total_sales * 100 / s END AS pct_of_total
FROM g, t
"""


def payment_method_mix_by_year(star: Star) -> DataFrame:
    """Sales per order year and stored payment method with the method's
    share of the year's sales (2 places; null on a zero year)."""
    fact = star.fact.select("order_date_key", "payment_method", "sales_amount")
    agg = (with_date(star, fact, ("year",))
           .groupBy("year", "payment_method").agg(F.sum("sales_amount").alias("total_sales")))
    year_total = F.sum("total_sales").over(Window.partitionBy("year"))
    return agg.select("year", "payment_method", "total_sales",
                      round_pct(F.col("total_sales"), year_total, 2).alias("share_pct"))


PAYMENT_METHOD_MIX_BY_YEAR_SQL = f"""
WITH g AS (SELECT d.year, f.payment_method, sum(f.sales_amount) AS total_sales
           FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY 1, 2),
t AS (SELECT *, sum(total_sales) OVER (PARTITION BY year) AS yt FROM g)
SELECT year, payment_method, total_sales,
       CASE WHEN coalesce(yt, 0) = 0 THEN NULL ELSE {exact_round("total_sales", "yt", 2, 100)} END AS share_pct
FROM t
"""


def discount_band_profitability(star: Star) -> DataFrame:
    """Per discount percentage: lines, distinct orders, sales, profit, margin
    (2 places, null on no sales) and loss-making lines."""
    agg = star.fact.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("sales_amount").alias("total_sales"), F.sum("profit").alias("total_profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"))
    return agg.select("discount_pct", "lines", "orders", "total_sales", "total_profit",
                      round_pct(F.col("total_profit"), F.col("total_sales"), 2).alias("profit_margin_pct"),
                      "loss_lines")


DISCOUNT_BAND_PROFITABILITY_SQL = f"""
SELECT discount_pct, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(sales_amount) AS total_sales,
       sum(profit) AS total_profit,
       CASE WHEN coalesce(sum(sales_amount), 0) = 0 THEN NULL ELSE {exact_round("sum(profit)", "sum(sales_amount)", 2, 100)} END AS profit_margin_pct,
       count(*) FILTER (WHERE profit < 0) AS loss_lines
FROM fact_sales GROUP BY 1
"""


def customer_sales_summary(star: Star) -> DataFrame:
    """Per customer key of the fact (orphans included): name, distinct
    orders, lines, sales, profit, and first and last order dates."""
    fact = star.fact.where(F.col("customer_key").isNotNull()).select(
        "customer_key", "order_date_key", "order_id", "sales_amount", "profit")
    dated = with_date(star, fact, ("full_date",), how="left")
    agg = dated.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("total_sales"), F.sum("profit").alias("total_profit"),
        F.min("full_date").alias("first_order_date"), F.max("full_date").alias("last_order_date"))
    # Names are joined after aggregation: one row per customer instead of per line.
    named = with_customer(star, agg, ("customer_name",), how="left")
    return named.select("customer_key", "customer_name", "orders", "lines", "total_sales", "total_profit",
                        "first_order_date", "last_order_date")


CUSTOMER_SALES_SUMMARY_SQL = """
SELECT f.customer_key, any_value(trim(c.customer_name, ' ')) AS customer_name, count(DISTINCT f.order_id) AS orders,
       count(*) AS lines, sum(f.sales_amount) AS total_sales, sum(f.profit) AS total_profit,
       min(d.full_date) AS first_order_date, max(d.full_date) AS last_order_date
FROM fact_sales f LEFT JOIN dim_date d ON f.order_date_key = d.date_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
WHERE f.customer_key IS NOT NULL GROUP BY 1
"""


def city_category_matrix(star: Star, region: str = "North", categories=None) -> DataFrame:
    """Sales for one region with cities as rows and product categories as
    columns; a city without sales in a category keeps a null cell.  Sales of
    products without a category stand under ``No category``.

    ``categories`` fixes the columns (and spares Spark a pass to find them);
    by default every category with sales in the region becomes a
    column, so the category list must stay small, as for any wide report.
    """
    fact = star.fact.select("customer_key", "product_key", "sales_amount")
    cust = star.customer.where(strip_spaces("region") == region).select(
        F.col("customer_key").alias("_ck"), strip_spaces("city").alias("city"))
    rows = fact.join(star.small("customer", cust), fact["customer_key"] == F.col("_ck"))
    rows = with_product(star, rows, ("category",), how="left").fillna("No category", ["category"])
    return city_matrix(rows.groupBy("city", "category").agg(F.sum("sales_amount").alias("total_sales")), categories)


def city_matrix(cells: DataFrame, categories=None) -> DataFrame:
    values = sorted(categories) if categories is not None else None
    return (cells.groupBy("city").pivot("category", values).agg(F.first("total_sales"))
            .orderBy(F.asc_nulls_last("city")))


def sales_by_ship_mode_month(star: Star) -> DataFrame:
    """Per stored ship mode and order month: lines, sales and the mean
    shipping days (unrounded), to follow shipping volume over time.  Rows
    whose order date key is null or outside the calendar are left out."""
    fact = star.fact.select("order_date_key", "ship_mode", "sales_amount", "ship_days")
    return (with_date(star, fact, ("year", "month"))
            .groupBy("ship_mode", "year", "month")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("total_sales"),
                 F.avg(F.col("ship_days").cast("double")).alias("avg_ship_days")))


SALES_BY_SHIP_MODE_MONTH_SQL = """
SELECT f.ship_mode, d.year, d.month, count(*) AS lines, sum(f.sales_amount) AS total_sales,
       avg(f.ship_days) AS avg_ship_days
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY 1, 2, 3
"""
