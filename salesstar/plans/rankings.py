"""Product and customer rankings.

Ranks are taken over aggregated names within each category, never over
fact rows.  Rank filters (``rank <= n``) sit directly on the window, which
Spark turns into a per-partition group limit before the shuffle; the global
top-k tables use ``orderBy(...).limit(k)``, which keeps only k rows per task
before merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions import keys_in_years, margin_band, round_pct, safe_ratio, strip_spaces
from salesstar.operators.aggregates import join_on_keys, resum, sums_by_key
from salesstar.operators.dimensions import with_customer, with_date, with_product
from salesstar.operators.ranking import dense_rank_by
from salesstar.plans.measures import select_fact
from salesstar.plans.sqltext import exact_round
from salesstar.session import checkpoint_root
from salesstar.star import Star


def _per_product(star: Star) -> DataFrame:
    return sums_by_key(star.fact, "product_key", {"_sales": F.col("sales_amount"), "_profit": F.col("profit"),
                                                  "_units": F.col("quantity")})


def _by_category_name(star: Star, how: str = "inner", attrs=("category", "product_name")) -> DataFrame:
    """Sales, profit and units per (category, product name), aggregated per
    product key before the product join."""
    rows = with_product(star, _per_product(star), attrs, how=how)
    return rows.groupBy(*attrs).agg(resum("_sales").alias("total_sales"), resum("_profit").alias("total_profit"),
                                    resum("_units", "bigint").alias("units_sold"))


def top_products_per_category(star: Star, n: int = 5) -> DataFrame:
    """The top ``n`` product names by revenue in each category; ties share a
    rank and leave gaps, so more than ``n`` rows can appear on ties."""
    agg = _by_category_name(star).withColumnRenamed("total_sales", "total_revenue")
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("total_revenue"))
    return (agg.withColumn("revenue_rank", F.rank().over(w))
            .where(F.col("revenue_rank") <= n)
            .orderBy(F.asc_nulls_last("category"), "revenue_rank", "product_name"))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH g AS (SELECT trim(p.category, ' ') AS category, trim(p.product_name, ' ') AS product_name,
                  sum(f.sales_amount) AS total_revenue, sum(f.profit) AS total_profit, sum(f.quantity) AS units_sold
           FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM g)
SELECT * FROM r WHERE revenue_rank <= 5
"""


def product_sales_rank(star: Star, top: int = 5) -> DataFrame:
    """Dense sales rank of product names within each category with a top-``top`` flag.

    Every name is ranked, so a category's names are never sorted in a single
    task: the ranks come from a range-partitioned distributed dense rank.
    """
    agg = _by_category_name(star).select("category", "product_name", "total_sales")
    ranked = dense_rank_by(agg, "category", "total_sales", "sales_rank")
    return ranked.select("category", "product_name", "total_sales", "sales_rank",
                         (F.col("sales_rank") <= top).cast("int").alias("is_top5"))


PRODUCT_SALES_RANK_SQL = """
WITH g AS (SELECT trim(p.category, ' ') AS category, trim(p.product_name, ' ') AS product_name,
                  sum(f.sales_amount) AS total_sales
           FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank FROM g)
SELECT category, product_name, total_sales, sales_rank, CASE WHEN sales_rank <= 5 THEN 1 ELSE 0 END AS is_top5 FROM r
"""


def top_n_sales(star: Star, n: int = 10) -> DataFrame:
    """Per category, the combined sales of its ``n`` best product names,
    every name tied at the cut included."""
    agg = _by_category_name(star).select("category", "product_name", "total_sales")
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("total_sales"))
    return (agg.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= n)
            .groupBy("category").agg(F.sum("total_sales").cast("decimal(22,2)").alias("top_n_sales")))


TOP_N_SALES_SQL = """
WITH g AS (SELECT trim(p.category, ' ') AS category, trim(p.product_name, ' ') AS product_name,
                  sum(f.sales_amount) AS total_sales
           FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST) AS rk FROM g)
SELECT category, sum(total_sales) AS top_n_sales FROM r WHERE rk <= 10 GROUP BY 1
"""


def top_products(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` best-selling (product name, category) groups with profit,
    unrounded margin and a Green / Yellow / Red margin band.  Fact rows with
    an unmatched product form one group with null name and category."""
    return best_products(_by_category_name(star, how="left", attrs=("product_name", "category")), n)


def best_products(agg: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` groups of ``agg`` with the most sales, with margin and margin band."""
    margin = safe_ratio(F.col("total_profit"), F.col("total_sales"), scale=100.0)
    return (agg.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("product_name"),
                        F.asc_nulls_last("category")).limit(n)
            .select("product_name", "category", "total_sales", "total_profit",
                    margin.alias("profit_margin_pct"), margin_band(margin).alias("margin_band")))


TOP_PRODUCTS_SQL = """
WITH g AS (SELECT trim(p.product_name, ' ') AS product_name, trim(p.category, ' ') AS category,
                  sum(f.sales_amount) AS total_sales, sum(f.profit) AS total_profit
           FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2),
t AS (SELECT *, CASE WHEN coalesce(total_sales, 0) = 0 THEN 0.0 ELSE total_profit / total_sales * 100 END AS profit_margin_pct
      FROM g ORDER BY total_sales DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST LIMIT 10)
SELECT *, CASE WHEN profit_margin_pct > 20 THEN 'Green' WHEN profit_margin_pct >= 10 THEN 'Yellow' ELSE 'Red' END AS margin_band
FROM t
"""


def customer_concentration(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` largest customers by sales with their share and cumulative
    share of all sales (2 places, from exact values)."""
    # One aggregate serves both the ranking and the grand total (which also
    # counts lines without a customer), so the fact is scanned once.
    per_key = star.fact.groupBy("customer_key").agg(F.sum("sales_amount").alias("total_sales"))
    # The group of lines without a customer is dropped after taking n + 1
    # groups (it can hold at most one place), so the filter is not pushed
    # below the shared aggregate.
    order = [F.desc_nulls_last("total_sales"), F.asc_nulls_last("customer_key")]
    top = (per_key.orderBy(*order).limit(n + 1).where(F.col("customer_key").isNotNull())
           .orderBy(*order).limit(n))
    # The window below runs over the n rows of the top list only.
    w = Window.orderBy(F.desc_nulls_last("total_sales"), "customer_key")
    ranked = top.select("customer_key", "total_sales", F.row_number().over(w).alias("sales_rank"),
                        F.sum("total_sales").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                        .alias("_cum"))
    grand = F.broadcast(per_key.agg(F.sum("total_sales").alias("_all")).withColumn("_one", F.lit(1)))
    with_total = ranked.withColumn("_one", F.lit(1)).join(grand, "_one")
    # Only the n listed customers are looked up: the n keys (bounded by n) are
    # broadcast into a semi-join, so a large customer table is filtered, not shuffled.
    listed = F.broadcast(top.select(F.col("customer_key").alias("_ck")))
    names = (star.customer.join(listed, star.customer["customer_key"] == listed["_ck"], "left_semi")
             .select(F.col("customer_key").alias("_nk"), strip_spaces("customer_name").alias("customer_name")))
    named = with_total.join(F.broadcast(names), with_total["customer_key"] == names["_nk"], "left")
    return named.select(
        "sales_rank", "customer_key", "customer_name", "total_sales",
        round_pct(F.col("total_sales"), F.col("_all"), 2, on_zero=0.0).alias("share_pct"),
        round_pct(F.col("_cum"), F.col("_all"), 2, on_zero=0.0).alias("cumulative_share_pct"),
    ).orderBy("sales_rank")


CUSTOMER_CONCENTRATION_SQL = f"""
WITH g AS (SELECT customer_key, sum(sales_amount) AS total_sales FROM fact_sales
           WHERE customer_key IS NOT NULL GROUP BY 1),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_key) AS INTEGER) AS sales_rank FROM g),
a AS (SELECT sum(sales_amount) AS s FROM fact_sales)
SELECT t.sales_rank, t.customer_key, trim(c.customer_name, ' ') AS customer_name, t.total_sales,
       {exact_round("t.total_sales", "a.s", 2, 100)} AS share_pct,
       {exact_round("sum(t.total_sales) OVER (ORDER BY t.sales_rank)", "a.s", 2, 100)} AS cumulative_share_pct
FROM t CROSS JOIN a LEFT JOIN dim_customer c ON t.customer_key = c.customer_key
WHERE t.sales_rank <= 10
"""


def profit_status_by_product(star: Star) -> DataFrame:
    """Total profit per product name with a Profitable / Loss status."""
    agg = _by_category_name(star, attrs=("product_name",))
    return agg.select("product_name", "total_profit",
                      F.when(F.coalesce(F.col("total_profit"), F.lit(0)) >= 0, "Profitable")
                      .otherwise("Loss").alias("profit_status"))


PROFIT_STATUS_BY_PRODUCT_SQL = """
SELECT trim(p.product_name, ' ') AS product_name, sum(f.profit) AS total_profit,
       CASE WHEN coalesce(sum(f.profit), 0) >= 0 THEN 'Profitable' ELSE 'Loss' END AS profit_status
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1
"""


def product_rank_movement(star: Star, year: int = 2025, top: int = 5) -> DataFrame:
    """Each region's products ranked by sales in ``year`` and the year before,
    with the places gained and a flag for the ``top`` ranks.

    Ties share a rank without gaps; products without sales in a year have no
    rank in it.  Customers without a region form a region of their own.
    """
    fact = (star.fact.select("order_date_key", "product_key", "customer_key", "sales_amount")
            .where(keys_in_years("order_date_key", (year - 1, year))))
    dated = with_date(star, fact, ("year",)).where(F.col("year").isin(year - 1, year))
    in_year = {"total_sales": year, "prior_sales": year - 1}
    # Collapsed per key before the joins of dimensions that may be large.
    sums = dated.groupBy("product_key", "customer_key").agg(
        *[F.sum(F.when(F.col("year") == y, F.col("sales_amount"))).alias(name) for name, y in in_year.items()])
    named = with_customer(star, with_product(star, sums, ("product_name",)), ("region",), how="left")
    sold = named.groupBy("region", "product_name").agg(
        *[F.sum(name).cast("decimal(22,2)").alias(name) for name in in_year])
    checkpoint_root(fact.sparkSession)
    sold = sold.checkpoint()
    ranked = dense_rank_by(sold, "region", "total_sales", "_now")
    ranked = dense_rank_by(ranked, "region", "prior_sales", "_before")
    now = F.when(F.col("total_sales").isNotNull(), F.col("_now"))
    before = F.when(F.col("prior_sales").isNotNull(), F.col("_before"))
    return (ranked.where(F.coalesce("total_sales", "prior_sales").isNotNull())
            .select("region", "product_name", "total_sales", "prior_sales", now.alias("sales_rank"),
                    before.alias("prior_rank"), (before - now).alias("rank_change"),
                    F.coalesce((now <= top).cast("int"), F.lit(0)).alias("is_top5")))


PRODUCT_RANK_MOVEMENT_SQL = """
WITH g AS (SELECT trim(c.region, ' ') AS region, trim(p.product_name, ' ') AS product_name,
                  sum(f.sales_amount) FILTER (WHERE d.year = 2025) AS total_sales,
                  sum(f.sales_amount) FILTER (WHERE d.year = 2024) AS prior_sales
           FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
           JOIN dim_product p ON f.product_key = p.product_key
           LEFT JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY 1, 2),
r AS (SELECT *,
        CASE WHEN total_sales IS NOT NULL THEN dense_rank() OVER (PARTITION BY region ORDER BY total_sales DESC NULLS LAST) END AS sales_rank,
        CASE WHEN prior_sales IS NOT NULL THEN dense_rank() OVER (PARTITION BY region ORDER BY prior_sales DESC NULLS LAST) END AS prior_rank
      FROM g)
SELECT *, prior_rank - sales_rank AS rank_change, CASE WHEN sales_rank <= 5 THEN 1 ELSE 0 END AS is_top5
FROM r WHERE sales_rank IS NOT NULL OR prior_rank IS NOT NULL
"""


def top_n_sales_ignoring_name_filter(star: Star, name_part: str = "Nordic", year: int = 2025, region: str = "North",
                                     n: int = 10) -> DataFrame:
    """Per category, the combined sales of its ``n`` best product names next to
    the sales of the names that a slicer selects (those holding ``name_part``).

    The name slicer changes ``total_sales`` alone; year and region select for both.
    """
    fact = select_fact(star, {"year": [year], "region": [region]}).select("product_key", "sales_amount")
    names = (with_product(star, fact, ("category", "product_name")).groupBy("category", "product_name")
             .agg(F.sum("sales_amount").alias("_sales")))
    # Spark keeps the first n ranks of each task before the shuffle only for a
    # filtered rank, so the selected names are summed in a branch of their own.
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("_sales"))
    best = (names.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= n)
            .groupBy("category").agg(F.sum("_sales").cast("decimal(22,2)").alias("top_n_sales")))
    chosen = (names.where(F.col("product_name").contains(name_part))
              .groupBy("category").agg(F.sum("_sales").cast("decimal(22,2)").alias("total_sales")))
    return join_on_keys(best, chosen, ["category"])


TOP_N_SALES_IGNORING_NAME_FILTER_SQL = """
WITH g AS (SELECT trim(p.category, ' ') AS category, trim(p.product_name, ' ') AS name, sum(f.sales_amount) AS s
           FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
           JOIN dim_product p ON f.product_key = p.product_key JOIN dim_customer c ON f.customer_key = c.customer_key
           WHERE d.year = 2025 AND trim(c.region, ' ') = 'North' GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY s DESC NULLS LAST) AS rk FROM g)
SELECT category, sum(s) FILTER (WHERE rk <= 10) AS top_n_sales,
       sum(s) FILTER (WHERE contains(name, 'Nordic')) AS total_sales FROM r GROUP BY 1
"""
