"""Customer analyses: retention by cohort, scores for recency, frequency and
money, and products bought by the same customers.

Only the fact decides who is a customer; keys missing from the customer
dimension count like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.operators.aggregates import order_level_aggregate
from salesstar.operators.calendar import attach_totals, with_constant_key
from salesstar.operators.dimensions import with_date, with_product
from salesstar.operators.ranking import rows_before
from salesstar.session import checkpoint_root
from salesstar.star import Star


def customer_retention_by_cohort(star: Star) -> DataFrame:
    """Share of the customers won in each month that buy again in the months after.

    A customer's cohort is the month of their first order.  Each customer's
    months are gathered as a set, which the calendar bounds, so repeated
    lines of a bulk buyer collapse before the shuffle.
    """
    fact = star.fact.select("customer_key", "order_date_key").where(F.col("customer_key").isNotNull())
    months = (with_date(star, fact, ("full_date",)).groupBy("customer_key")
              .agg(F.collect_set(F.trunc("full_date", "month")).alias("months")))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("_month"))
    since = F.months_between("_month", "cohort_month").cast("int")
    counted = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_customers"))
    # All customers of a cohort are active in its first month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "months_since", size.alias("cohort_customers"), "active_customers",
                          (F.col("active_customers") * 100 / size).alias("retention_pct"))


CUSTOMER_RETENTION_BY_COHORT_SQL = """
WITH a AS (SELECT DISTINCT f.customer_key, date_trunc('month', d.full_date)::DATE AS m
           FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key WHERE f.customer_key IS NOT NULL),
c AS (SELECT customer_key, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since, any_value(cohort_customers) AS cohort_customers,
       count(*) AS active_customers, count(*) * 100.0 / any_value(cohort_customers) AS retention_pct
FROM a JOIN c USING (customer_key) JOIN s USING (cohort_month) GROUP BY 1, 2
"""


def customer_rfm_scores(star: Star) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how
    much they bought, by the share of customers who did worse.

    The customers doing worse are counted over range-partitioned distinct
    values, so no task sorts all customers.
    """
    checkpoint_root(star.fact.sparkSession)
    fact = (star.fact.select("customer_key", "order_id", "order_date_key", "sales_amount")
            .where(F.col("customer_key").isNotNull()))
    lines = with_date(star, fact, ("full_date",)).withColumn("_day", F.unix_date("full_date"))
    last = lines.groupBy("customer_key").agg(F.max("_day").alias("_last"))
    bought = order_level_aggregate(lines, ["customer_key"], {}, {"total_sales": F.col("sales_amount")})
    customers = attach_totals(bought.join(last, "customer_key"), F.max("_last").alias("_today"),
                              F.count("*").alias("_customers"))
    customers = customers.select("customer_key", (F.col("_today") - F.col("_last")).alias("recency_days"),
                                 F.col("total_orders").alias("orders"),
                                 F.coalesce("total_sales", F.lit(0)).cast("decimal(22,2)").alias("total_sales"),
                                 "_customers").checkpoint()
    scores = []
    for value, name, descending in (("recency_days", "recency_score", True), ("orders", "frequency_score", False),
                                    ("total_sales", "monetary_score", False)):
        customers = rows_before(customers, value, f"_worse_{value}", descending)
        scores.append((1 + F.floor(5 * F.col(f"_worse_{value}") / F.col("_customers"))).cast("int").alias(name))
    return customers.select("customer_key", "recency_days", "orders", "total_sales", *scores)


CUSTOMER_RFM_SCORES_SQL = """
WITH j AS (SELECT f.*, d.full_date FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
           WHERE f.customer_key IS NOT NULL),
c AS (SELECT customer_key, date_diff('day', max(full_date), (SELECT max(full_date) FROM j)) AS recency_days,
             count(DISTINCT order_id) AS orders, coalesce(sum(sales_amount), 0) AS total_sales FROM j GROUP BY 1)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS monetary_score
FROM c
"""


def cross_sell_pairs(star: Star, least_pct: int = 1) -> DataFrame:
    """Pairs of products that at least ``least_pct`` percent of customers bought
    both of, with how much more often than by chance (``lift``).

    A pair can only be that frequent if both products are, so rarer products
    go first.  What is left per customer is a set of frequent names; its pairs
    are counted within tasks before the shuffle.
    """
    checkpoint_root(star.fact.sparkSession)
    fact = star.fact.select("customer_key", "product_key").where(F.col("customer_key").isNotNull()).distinct()
    bought = with_product(star, fact, ("product_name",)).select("customer_key", "product_name").distinct().checkpoint()
    customers = F.broadcast(with_constant_key(bought.agg(F.count_distinct("customer_key").alias("customers"))))
    buyers = bought.groupBy("product_name").agg(F.count("*").alias("buyers"))
    frequent = (with_constant_key(buyers).join(customers, "_one")
                .where(F.col("buyers") * 100 >= F.col("customers") * least_pct))
    baskets = (bought.join(frequent.select("product_name"), "product_name").groupBy("customer_key")
               .agg(F.sort_array(F.collect_list("product_name")).alias("names")))
    firsts = baskets.select("names", F.posexplode("names").alias("place", "product_a"))
    pairs = (firsts.select("product_a", F.explode(F.expr("slice(names, place + 2, size(names))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("customers_both")))
    a = frequent.select(F.col("product_name").alias("product_a"), F.col("buyers").alias("customers_a"), "customers")
    b = frequent.select(F.col("product_name").alias("product_b"), F.col("buyers").alias("customers_b"))
    both = F.col("customers_both")
    lift = both * F.col("customers") / (F.col("customers_a") * F.col("customers_b"))
    return (pairs.join(a, "product_a").where(both * 100 >= F.col("customers") * least_pct).join(b, "product_b")
            .select("product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift")))


CROSS_SELL_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT f.customer_key, trim(p.product_name, ' ') AS n
           FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key WHERE f.customer_key IS NOT NULL),
t AS (SELECT count(DISTINCT customer_key) AS customers FROM b),
c AS (SELECT n, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.n AS product_a, y.n AS product_b, count(*) AS customers_both
      FROM b x JOIN b y ON x.customer_key = y.customer_key AND x.n < y.n GROUP BY 1, 2)
SELECT product_a, product_b, a.buyers AS customers_a, d.buyers AS customers_b, customers_both,
       customers_both * customers / (a.buyers * d.buyers) AS lift
FROM p JOIN c a ON a.n = product_a JOIN c d ON d.n = product_b, t WHERE customers_both * 100 >= customers
"""
