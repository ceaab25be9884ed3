"""Data-quality checks of a loaded star.

Checks report counts and offending keys without stopping anything.  Key
checks aggregate the fact by key first (partial aggregation leaves one row
per distinct key and task) and only then compare with the dimension, so the
work that crosses the network grows with the number of distinct keys, not
with the number of fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions import add_days_to_key, date_to_key, key_to_date
from salesstar.plans.sqltext import exact_round
from salesstar.operators.aggregates import spread
from salesstar.operators.calendar import with_constant_key
from salesstar.star import Star

# Fact columns whose nulls the profile counts, with the profile's column names.
NULL_PROFILE = (("order_id", "null_order_id"), ("order_date_key", "null_order_date"),
                ("product_key", "null_product_key"), ("customer_key", "null_customer_key"),
                ("sales_amount", "null_sales_amount"), ("quantity", "null_quantity"))

# Anomaly labels as published.
ANOMALY_SALES = "Negative or Zero SalesAmount"
ANOMALY_PROFIT = "Negative Profit (potential loss orders)"
ANOMALY_SHIP = "ShipDate before OrderDate"

# The fact's declared foreign keys: name, fact column, dimension, dimension key.
FOREIGN_KEYS = (("FK_Sales_OrderDate", "order_date_key", "date", "date_key"),
                ("FK_Sales_ShipDate", "ship_date_key", "date", "date_key"),
                ("FK_Sales_Product", "product_key", "product", "product_key"),
                ("FK_Sales_Customer", "customer_key", "customer", "customer_key"))


def fact_null_profile(star: Star) -> DataFrame:
    """One row of null counts for the fact's six critical columns (null on an empty fact)."""
    return star.fact.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(name) for c, name in NULL_PROFILE])


FACT_NULL_PROFILE_SQL = """
SELECT CAST(sum(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_order_id,
       CAST(sum(CASE WHEN order_date_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_order_date,
       CAST(sum(CASE WHEN product_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_product_key,
       CAST(sum(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_customer_key,
       CAST(sum(CASE WHEN sales_amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sales_amount,
       CAST(sum(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_quantity
FROM fact_sales
"""


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Key values found on two or more rows, with ``dupe_count`` (nulls form one group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("dupe_count")).where(F.col("dupe_count") > 1)


def duplicate_order_ids(star: Star) -> DataFrame:
    """Order ids on two or more fact rows with their row count (nulls form one group)."""
    return duplicate_keys(spread(star.fact.select("order_id"), ["order_id"], star.fact.count()), ["order_id"])


DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS dupe_count FROM fact_sales GROUP BY order_id HAVING count(*) > 1
"""


def _anomaly_aggs():
    return [F.count_if(F.col("sales_amount") <= 0).alias("_sales"),
            F.count_if(F.col("profit") < 0).alias("_profit"),
            F.count_if(F.col("ship_date_key") < F.col("order_date_key")).alias("_ship")]


def _anomaly_rows(agg: DataFrame) -> DataFrame:
    rows = F.array(*[F.struct(F.col(c).alias("anomaly_count"), F.lit(label).alias("issue"))
                     for c, label in (("_sales", ANOMALY_SALES), ("_profit", ANOMALY_PROFIT),
                                      ("_ship", ANOMALY_SHIP))])
    return agg.select(F.inline(rows))


def fact_anomaly_counts(star: Star) -> DataFrame:
    """Always three rows: non-positive sales, negative profit, ship before order."""
    return _anomaly_rows(star.fact.agg(*_anomaly_aggs()))


FACT_ANOMALY_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE sales_amount <= 0) AS anomaly_count, '{ANOMALY_SALES}' AS issue FROM fact_sales
UNION ALL SELECT count(*) FILTER (WHERE profit < 0), '{ANOMALY_PROFIT}' FROM fact_sales
UNION ALL SELECT count(*) FILTER (WHERE ship_date_key < order_date_key), '{ANOMALY_SHIP}' FROM fact_sales
"""


# The fact's key columns, and the dimension key each must match.
KEY_SUBJECTS = {"order_date_key": ("date", "date_key"), "ship_date_key": ("date", "date_key"),
                "product_key": ("product", "product_key"), "customer_key": ("customer", "customer_key")}


def missing_keys(star: Star, subjects=tuple(KEY_SUBJECTS)) -> DataFrame:
    """Distinct fact values of the key columns ``subjects`` with no dimension row: ``(subject, key, rows)``.

    A null key never has one.  The fact is read once.  Its keys and those of the dimensions meet
    in one grouping, reduced in each task before the shuffle: a join would sort both sides as well,
    and hold several times the memory for each key.
    """
    place = lambda subject: F.lit(subjects.index(subject)).cast("tinyint").alias("place")
    pairs = F.array(*[F.struct(place(c), F.col(c).cast("long").alias("key")) for c in subjects])
    keys = star.fact.select(F.inline(pairs)).withColumn("used", F.lit(True))
    for subject in subjects:
        dim, key = KEY_SUBJECTS[subject]
        keys = keys.unionByName(getattr(star, dim).select(place(subject), F.col(key).cast("long").alias("key"),
                                                          F.lit(False).alias("used")))
    return (keys.groupBy("place", "key").agg(F.count_if("used").alias("rows"), F.bool_and("used").alias("unknown"))
            .where("rows > 0 AND (unknown OR key IS NULL)")
            .select(F.get(F.lit(list(subjects)), F.col("place").cast("int")).alias("subject"), "key", "rows"))


def orphan_keys(star: Star, fact_key: str) -> DataFrame:
    """Distinct fact values of ``fact_key`` with no dimension row; a null key is reported once."""
    return missing_keys(star, (fact_key,)).select(F.col("key").alias(fact_key))


def orphan_product_keys(star: Star) -> DataFrame:
    return orphan_keys(star, "product_key")


def orphan_customer_keys(star: Star) -> DataFrame:
    return orphan_keys(star, "customer_key")


ORPHAN_PRODUCT_KEYS_SQL = """
SELECT DISTINCT f.product_key FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = f.product_key)
"""

ORPHAN_CUSTOMER_KEYS_SQL = """
SELECT DISTINCT f.customer_key FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = f.customer_key)
"""


def foreign_key_violations(star: Star) -> DataFrame:
    """Always four rows: fact rows whose non-null key has no dimension row, per foreign key."""
    of = lambda key: F.coalesce(F.sum(F.when(F.col("subject") == key, F.col("rows"))), F.lit(0))
    counts = missing_keys(star).where("key IS NOT NULL").agg(*[of(key).alias(name) for name, key, _, _ in FOREIGN_KEYS])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(name).alias("constraint_name"), F.col(name).alias("violating_rows"))
                                            for name, *_ in FOREIGN_KEYS])))


FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'FK_Sales_OrderDate' AS constraint_name, count(*) AS violating_rows FROM fact_sales f
 WHERE f.order_date_key IS NOT NULL AND f.order_date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL SELECT 'FK_Sales_ShipDate', count(*) FROM fact_sales f
 WHERE f.ship_date_key IS NOT NULL AND f.ship_date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL SELECT 'FK_Sales_Product', count(*) FROM fact_sales f
 WHERE f.product_key IS NOT NULL AND f.product_key NOT IN (SELECT product_key FROM dim_product)
UNION ALL SELECT 'FK_Sales_Customer', count(*) FROM fact_sales f
 WHERE f.customer_key IS NOT NULL AND f.customer_key NOT IN (SELECT customer_key FROM dim_customer)
"""


def data_quality_checks(star: Star) -> DataFrame:
    """All checks as one report of 16 ``(check, subject, issue_count)`` rows.

    Three scans of the fact: one aggregate gives the null and anomaly counts,
    one count per order id the duplicates, and one grouping of all keys the
    orphans and foreign-key violations.  Zero counts are reported.
    """
    one = star.fact.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c, _ in NULL_PROFILE],
                        *_anomaly_aggs())
    rows = [F.struct(F.lit("null").alias("check"), F.lit(c).alias("subject"),
                     F.col(f"_n_{c}").alias("issue_count")) for c, _ in NULL_PROFILE]
    rows += [F.struct(F.lit("anomaly").alias("check"), F.lit(label).alias("subject"),
                      F.col(c).alias("issue_count"))
             for c, label in (("_sales", ANOMALY_SALES), ("_profit", ANOMALY_PROFIT), ("_ship", ANOMALY_SHIP))]
    report = one.select(F.inline(F.array(*rows)))

    dupes = duplicate_order_ids(star).agg(F.count(F.lit(1)).alias("dupes")).withColumn("subject", F.lit("order_id"))
    orphans = missing_keys(star).groupBy("subject").agg(
        F.count(F.lit(1)).alias("orphans"),
        F.sum(F.when(F.col("key").isNotNull(), F.col("rows"))).alias("violations"))
    per_subject = dupes.unionByName(orphans, allowMissingColumns=True).groupBy("subject").agg(
        F.max("dupes").alias("dupes"), F.max("orphans").alias("orphans"), F.max("violations").alias("violations"))
    # The fixed list of key checks: (check, reported subject, key column, count).
    names = {fk[1]: fk[0] for fk in FOREIGN_KEYS}
    checks = [("duplicate", "order_id", "order_id", "dupes"),
              ("orphan", "product_key", "product_key", "orphans"),
              ("orphan", "customer_key", "customer_key", "orphans")]
    checks += [("foreign_key", names[k], k, "violations")
               for k in ("order_date_key", "ship_date_key", "product_key", "customer_key")]
    spark = star.fact.sparkSession
    wanted = spark.createDataFrame(checks, "check string, label string, subject string, measure string")
    counts = wanted.join(F.broadcast(per_subject), "subject", "left")
    value = (F.when(F.col("measure") == "dupes", F.col("dupes"))
             .when(F.col("measure") == "orphans", F.col("orphans")).otherwise(F.col("violations")))
    counted = counts.select("check", F.col("label").alias("subject"),
                            F.coalesce(value, F.lit(0)).cast("long").alias("issue_count"))
    return report.unionByName(counted)


DATA_QUALITY_CHECKS_SQL = f"""
SELECT 'null' AS "check", 'order_id' AS subject, count(*) FILTER (WHERE order_id IS NULL) AS issue_count FROM fact_sales
UNION ALL SELECT 'null', 'order_date_key', count(*) FILTER (WHERE order_date_key IS NULL) FROM fact_sales
UNION ALL SELECT 'null', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM fact_sales
UNION ALL SELECT 'null', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL) FROM fact_sales
UNION ALL SELECT 'null', 'sales_amount', count(*) FILTER (WHERE sales_amount IS NULL) FROM fact_sales
UNION ALL SELECT 'null', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM fact_sales
UNION ALL SELECT 'anomaly', issue, anomaly_count FROM ({FACT_ANOMALY_COUNTS_SQL})
UNION ALL SELECT 'duplicate', 'order_id', count(*) FROM ({DUPLICATE_ORDER_IDS_SQL})
UNION ALL SELECT 'orphan', 'product_key', count(*) FROM ({ORPHAN_PRODUCT_KEYS_SQL})
UNION ALL SELECT 'orphan', 'customer_key', count(*) FROM ({ORPHAN_CUSTOMER_KEYS_SQL})
UNION ALL SELECT 'foreign_key', constraint_name, violating_rows FROM ({FOREIGN_KEY_VIOLATIONS_SQL})
"""


def line_amount_check(star: Star) -> DataFrame:
    """Fact rows whose stored discount, sales or profit disagree with the line
    amount rules (exact decimals), with the names of the failing rules."""
    f = F.col
    expected_discount = F.round(f("unit_price") * f("discount_pct") / F.lit(100), 2)
    expected_sales = (f("unit_price") - f("discount_amount")) * f("quantity")
    expected_profit = f("sales_amount") - f("cost_amount")

    def fails(target, expected, inputs):
        known = f(target).isNotNull()
        for i in inputs:
            known = known & f(i).isNotNull()
        return F.when(known & (f(target) != expected), F.lit(target))

    rules = F.array_compact(F.array(
        fails("discount_amount", expected_discount, ("unit_price", "discount_pct")),
        fails("sales_amount", expected_sales, ("unit_price", "discount_amount", "quantity")),
        fails("profit", expected_profit, ("sales_amount", "cost_amount"))))
    return (star.fact.select("order_id", "unit_price", "discount_pct", "discount_amount", "quantity",
                             "sales_amount", "cost_amount", "profit", rules.alias("failed_rules"))
            .where(F.size("failed_rules") > 0))


LINE_AMOUNT_CHECK_SQL = f"""
WITH r AS (
  SELECT order_id, unit_price, discount_pct, discount_amount, quantity, sales_amount, cost_amount, profit,
    list_filter([
      CASE WHEN discount_amount <> {exact_round('unit_price * discount_pct', '100')} THEN 'discount_amount' END,
      CASE WHEN sales_amount <> (unit_price - discount_amount) * quantity THEN 'sales_amount' END,
      CASE WHEN profit <> sales_amount - cost_amount THEN 'profit' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM fact_sales)
SELECT * FROM r WHERE len(failed_rules) > 0
"""


def ship_date_key_check(star: Star) -> DataFrame:
    """Rows whose ship date key is not the order date plus the shipping days."""
    expected = add_days_to_key("order_date_key", "ship_days")
    return (star.fact.where(key_to_date("order_date_key").isNotNull() & F.col("ship_days").isNotNull())
            .select("order_id", "order_date_key", "ship_date_key", "ship_days",
                    expected.alias("expected_ship_date_key"))
            .where(~F.col("ship_date_key").eqNullSafe(F.col("expected_ship_date_key"))))


SHIP_DATE_KEY_CHECK_SQL = """
WITH v AS (
  SELECT order_id, order_date_key, ship_date_key, ship_days,
         try_strptime(lpad(CAST(order_date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS od
  FROM fact_sales WHERE order_date_key BETWEEN 10000101 AND 99991231),
e AS (SELECT order_id, order_date_key, ship_date_key, ship_days,
             CAST(strftime(od + to_days(CAST(ship_days AS INTEGER)), '%Y%m%d') AS INTEGER) AS expected_ship_date_key
      FROM v WHERE od IS NOT NULL AND ship_days IS NOT NULL)
SELECT * FROM e WHERE ship_date_key IS DISTINCT FROM expected_ship_date_key
"""


def product_price_drift(star: Star) -> DataFrame:
    """Products charged at a price other than their list price on some line.

    The fact is first collapsed to (product, charged price) pairs with
    their line counts; only those pairs meet the product dimension.
    """
    prices = (star.fact.where(F.col("product_key").isNotNull())
              .groupBy("product_key", "unit_price").agg(F.count(F.lit(1)).alias("_n")))
    listed = star.product.where(F.col("unit_price").isNotNull()).select(
        F.col("product_key").alias("_pk"), F.col("unit_price").alias("list_price"))
    joined = prices.join(star.small("product", listed), prices["product_key"] == F.col("_pk"))
    agg = joined.groupBy("product_key", "list_price").agg(
        F.sum("_n").alias("lines"),
        F.coalesce(F.sum(F.when(~F.col("unit_price").eqNullSafe(F.col("list_price")), F.col("_n"))),
                   F.lit(0)).cast("long").alias("drifted_lines"),
        F.min("unit_price").alias("min_charged"), F.max("unit_price").alias("max_charged"))
    return agg.where(F.col("drifted_lines") > 0)


PRODUCT_PRICE_DRIFT_SQL = """
SELECT p.product_key, p.unit_price AS list_price, count(*) AS lines,
       count(*) FILTER (WHERE f.unit_price IS DISTINCT FROM p.unit_price) AS drifted_lines,
       min(f.unit_price) AS min_charged, max(f.unit_price) AS max_charged
FROM dim_product p JOIN fact_sales f ON f.product_key = p.product_key
WHERE p.unit_price IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE f.unit_price IS DISTINCT FROM p.unit_price) > 0
"""


# ----------------------------------------------------------------- calendar

def calendar_rows(dates: DataFrame, column: str = "full_date") -> DataFrame:
    """Full ``dim_date`` rows for the dates in ``column``: key, parts,
    English month and day names, and Monday-Friday weekday flag."""
    d = F.col(column)
    return dates.select(
        date_to_key(d).alias("date_key"), d.alias("full_date"),
        F.dayofmonth(d).cast("smallint").alias("day"), F.month(d).cast("smallint").alias("month"),
        F.year(d).cast("smallint").alias("year"), F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"), F.quarter(d).cast("smallint").alias("quarter"),
        (F.weekday(d) < 5).alias("is_weekday"))


def build_calendar(spark, start: str, end: str) -> DataFrame:
    """A calendar with one row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
                                 .alias("full_date"))
    return calendar_rows(days)


_CAL_ATTRS = ("date_key", "day", "month", "year", "quarter", "month_name", "day_name", "is_weekday")


def _calendar_issues(star: Star):
    cal = star.date
    expected = calendar_rows(cal.select("full_date")).select(
        "full_date", *[F.col(a).alias(f"_exp_{a}") for a in _CAL_ATTRS])
    checked = cal.join(expected, "full_date")
    differs = None
    for a in _CAL_ATTRS:
        d = ~F.col(a).eqNullSafe(F.col(f"_exp_{a}"))
        differs = d if differs is None else differs | d
    wrong = checked.where(differs).select("date_key", F.lit("wrong attributes").alias("issue"))

    bounds = cal.agg(F.min("full_date").alias("_lo"), F.max("full_date").alias("_hi"))
    # The span between the calendar's ends; bounded by the calendar's size.
    span = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("full_date"))
    missing_days = span.join(cal.select("full_date"), "full_date", "left_anti")
    gaps = missing_days.select(date_to_key("full_date").alias("date_key"), F.lit("gap").alias("issue"))

    keys = (star.fact.select(F.col("order_date_key").alias("k"))
            .unionByName(star.fact.select(F.col("ship_date_key").alias("k")))
            .where(F.col("k").isNotNull()).distinct()
            .withColumn("_d", key_to_date("k")).where(F.col("_d").isNotNull()))
    outside = keys.join(F.broadcast(bounds), (F.col("_d") < F.col("_lo")) | (F.col("_d") > F.col("_hi")))
    uncovered = outside.join(star.small("date", cal.select(F.col("date_key").alias("k"))), "k", "left_anti")
    not_covered = uncovered.select(F.col("k").cast("int").alias("date_key"), F.lit("not covered").alias("issue"))
    return wrong, gaps, not_covered, missing_days, uncovered.select(F.col("_d").alias("full_date"))


def calendar_check(star: Star) -> DataFrame:
    """Calendar problems as ``(date_key, issue)``: rows whose attributes do
    not follow from ``full_date`` ('wrong attributes'), days missing inside
    the calendar's span ('gap'), and valid fact order or ship dates outside
    the span with no row ('not covered')."""
    wrong, gaps, not_covered, _, _ = _calendar_issues(star)
    return wrong.unionByName(gaps).unionByName(not_covered).distinct()


def extended_calendar(star: Star, most_days_beyond: int | None = None) -> DataFrame:
    """The calendar plus one full row per missing or uncovered date.

    Dates more than ``most_days_beyond`` days outside the calendar are taken
    for errors and left out: running totals would otherwise go on to them.
    """
    _, _, _, missing_days, uncovered = _calendar_issues(star)
    if most_days_beyond is not None:
        ends = with_constant_key(star.date.agg(F.date_sub(F.min("full_date"), most_days_beyond).alias("_from"),
                                               F.date_add(F.max("full_date"), most_days_beyond).alias("_to")))
        uncovered = (with_constant_key(uncovered).join(F.broadcast(ends), "_one")
                     .where("full_date between _from and _to").select("full_date"))
    added = calendar_rows(missing_days.unionByName(uncovered).distinct())
    return star.date.unionByName(added)


CALENDAR_CHECK_SQL = """
WITH b AS (SELECT min(full_date) AS lo, max(full_date) AS hi FROM dim_date),
wrong AS (
  SELECT date_key, 'wrong attributes' AS issue FROM dim_date
  WHERE date_key IS DISTINCT FROM CAST(strftime(full_date, '%Y%m%d') AS INTEGER)
     OR day IS DISTINCT FROM day(full_date) OR month IS DISTINCT FROM month(full_date)
     OR year IS DISTINCT FROM year(full_date) OR quarter IS DISTINCT FROM quarter(full_date)
     OR month_name IS DISTINCT FROM strftime(full_date, '%B') OR day_name IS DISTINCT FROM strftime(full_date, '%A')
     OR is_weekday IS DISTINCT FROM (isodow(full_date) <= 5)),
gaps AS (
  SELECT CAST(strftime(g.d, '%Y%m%d') AS INTEGER) AS date_key, 'gap' AS issue
  FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b) g
  WHERE g.d NOT IN (SELECT full_date FROM dim_date)),
k AS (SELECT order_date_key AS k FROM fact_sales UNION SELECT ship_date_key FROM fact_sales),
kd AS (SELECT k, CAST(try_strptime(lpad(CAST(k AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
       FROM k WHERE k BETWEEN 10000101 AND 99991231),
nc AS (SELECT k AS date_key, 'not covered' AS issue FROM kd, b
       WHERE d IS NOT NULL AND (d < lo OR d > hi) AND k NOT IN (SELECT date_key FROM dim_date))
SELECT * FROM wrong UNION SELECT * FROM gaps UNION SELECT * FROM nc
"""
