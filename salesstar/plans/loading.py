"""Loading, cleansing and publishing the star.

The load admits only rows that satisfy the declared schema and quarantines
the rest with the names of their failing columns.  Cleansing trims
dimension text and standardises segment spellings before the first write
(stored Parquet tables are replaced whole, never updated in place).
Deduplication keeps one row per order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesstar.functions import canonical_segment, strip_spaces
from salesstar.sources.schemas import FACT_COLUMNS, LOAD_ORDER, TABLES, schema_of
from salesstar.sources.store import (PARTITION_COLUMN, read_stored_star, stored_schema, with_order_year, write_fact,
                                     write_table)
from salesstar.sources.validate import tag_typed
from salesstar.star import Star

FACT_NAMES = tuple(c.name for c in FACT_COLUMNS)
QUARANTINE = "_quarantine"


def read_source(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A delivered source ``{path}/{table}.parquet`` read with its declared column types."""
    return spark.read.schema(schema_of(table)).parquet(f"{path.rstrip('/')}/{table}.parquet")


def split_valid(df: DataFrame, table: str):
    """(valid rows unchanged, invalid rows with ``bad_columns``)."""
    tagged = tag_typed(df, table)
    valid = tagged.where(F.size("_bad") == 0).drop("_bad")
    rejected = tagged.where(F.size("_bad") > 0).withColumnRenamed("_bad", "bad_columns")
    return valid, rejected


def load_star(spark: SparkSession, source: str, target: str, source_format: str = "parquet",
              file_names: dict | None = None, line_breaks: bool = False, by_year: bool = True) -> DataFrame:
    """Load the five delivered sources into ``target``.

    Sources are ``{source}/{table}.parquet`` (typed) or, with
    ``source_format="csv"``, ``{source}/{table}.csv`` text files (names can
    be overridden per table with ``file_names``; ``line_breaks`` allows them within
    quoted text).  Valid rows are written
    unchanged (the fact partitioned by order year, or without ``by_year`` as it comes, which
    takes no shuffle), invalid rows to
    ``target/_quarantine/{table}`` with their failing columns.  Returns one
    row per source with loaded and rejected row counts, read from the
    written tables.
    """
    from salesstar.sources.csv import load_csv
    counts = []
    for table in LOAD_ORDER:
        if source_format == "csv":
            name = (file_names or {}).get(table, f"{table}.csv")
            valid, rejected = load_csv(spark, f"{source.rstrip('/')}/{name}", table, line_breaks,
                                       staging=f"{target.rstrip('/')}/_staging")
        else:
            valid, rejected = split_valid(read_source(spark, source, table), table)
        if table == "fact_sales" and by_year:
            loaded_path = write_fact(valid, target)
        else:
            loaded_path = write_table(valid, target, table)
        rejected_path = write_table(rejected, f"{target.rstrip('/')}/{QUARANTINE}", table)
        loaded = spark.read.schema(stored_schema(table)).parquet(loaded_path).agg(F.count(F.lit(1)).alias("loaded_rows"))
        rej = spark.read.parquet(rejected_path).agg(F.count(F.lit(1)).alias("rejected_rows"))
        counts.append(loaded.withColumn("_one", F.lit(1)).join(rej.withColumn("_one", F.lit(1)), "_one")
                      .select(F.lit(table).alias("table_name"), "loaded_rows", "rejected_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _bad_sql(table: str) -> str:
    conds = []
    for c in TABLES[table]:
        cond = f"{c.name} IS NULL"
        if c.max_len:
            cond += f" OR length({c.name}) > {c.max_len}"
        if c.kind == "byte255":
            cond += f" OR {c.name} NOT BETWEEN 0 AND 255"
        conds.append(f"({cond})")
    return " OR ".join(conds)


LOAD_STAR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE NOT ({_bad_sql(t)})) AS loaded_rows, "
    f"count(*) FILTER (WHERE {_bad_sql(t)}) AS rejected_rows FROM {t}" for t in LOAD_ORDER)


def cleanse_customer(customer: DataFrame) -> DataFrame:
    """Trim name, segment, region and city (U+0020 only) and standardise
    segment spellings; idempotent and row-preserving."""
    return customer.select("customer_key", strip_spaces("customer_name").alias("customer_name"),
                           canonical_segment("segment").alias("segment"), strip_spaces("region").alias("region"),
                           strip_spaces("city").alias("city"))


def cleanse_product(product: DataFrame) -> DataFrame:
    """Trim product name and category (U+0020 only); idempotent and row-preserving."""
    return product.select("product_key", strip_spaces("product_name").alias("product_name"),
                          strip_spaces("category").alias("category"), "unit_price")


def cleanse_customer_dim(star: Star) -> DataFrame:
    return cleanse_customer(star.customer)


def cleanse_product_dim(star: Star) -> DataFrame:
    return cleanse_product(star.product)


CLEANSE_CUSTOMER_DIM_SQL = """
SELECT customer_key, trim(customer_name, ' ') AS customer_name,
       CASE upper(trim(segment, ' ')) WHEN 'CONSUMER' THEN 'Consumer' WHEN 'CORPORATE' THEN 'Corporate'
         WHEN 'HOME OFFICE' THEN 'Home Office' WHEN 'SMALL BUSINESS' THEN 'Small Business'
         ELSE trim(segment, ' ') END AS segment,
       trim(region, ' ') AS region, trim(city, ' ') AS city
FROM dim_customer
"""

CLEANSE_PRODUCT_DIM_SQL = """
SELECT product_key, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category, unit_price
FROM dim_product
"""


def build_lookup_dim(df: DataFrame, column: str, key: str) -> DataFrame:
    """A lookup dimension of the distinct non-null labels of ``column``
    (outer spaces removed, case kept) with surrogate keys 1, 2, ... in
    code-point order of the label.  Meant for low-cardinality labels: the
    numbering window runs over the distinct labels in one task."""
    labels = df.select(strip_spaces(column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return labels.select(F.row_number().over(Window.orderBy(column)).cast("int").alias(key), column)


def build_ship_mode_dim(star: Star) -> DataFrame:
    """Ship-mode lookup from the modes in the fact: trimmed, case kept,
    keys 1, 2, ... in code-point order of the label."""
    return build_lookup_dim(star.fact, "ship_mode", "ship_mode_key")


BUILD_SHIP_MODE_DIM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY m COLLATE "C") AS INTEGER) AS ship_mode_key, m AS ship_mode
FROM (SELECT DISTINCT trim(ship_mode, ' ') AS m FROM fact_sales WHERE ship_mode IS NOT NULL)
"""


def table_row_counts(star: Star) -> DataFrame:
    """Stored rows of each of the five star tables (always five rows)."""
    parts = [(name, getattr(star, attr)) for name, attr in
             (("dim_product", "product"), ("dim_customer", "customer"), ("dim_date", "date"),
              ("dim_ship_mode", "ship_mode"), ("fact_sales", "fact"))]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_ship_mode', count(*) FROM dim_ship_mode
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""


def deduplicate_fact(star: Star):
    """(one row per non-null order id, rows with a null order id).

    Ids that occur once, nearly all, pass through as they are: repeated ones are found by
    a count over the id column alone.  Of their rows, the least by all fifteen columns in
    table order is kept, each ascending with nulls last.  It is found with ``min`` over a
    struct of (is-null flag, value) pairs: an aggregate Spark pre-aggregates in every
    task, so an order id delivered many times never lands whole in one task.
    """
    fact = star.fact
    key = []
    for c in FACT_NAMES[1:]:
        key += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    known = fact.where(F.col("order_id").isNotNull()).select(*FACT_NAMES)
    repeated = known.groupBy("order_id").count().where("count > 1").select("order_id")
    chosen = (known.join(repeated, "order_id", "left_semi")
              .groupBy("order_id").agg(F.min(F.struct(*key)).alias("_k"))
              .select("order_id", *[F.col(f"_k.{c}").alias(c) for c in FACT_NAMES[1:]]))
    kept = known.join(repeated, "order_id", "left_anti").unionByName(chosen)
    return kept, fact.where(F.col("order_id").isNull())


DEDUPLICATE_FACT_SQL = f"""
SELECT {", ".join(FACT_NAMES)} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
    {", ".join(c + " NULLS LAST" for c in FACT_NAMES[1:])}) AS rn
  FROM fact_sales WHERE order_id IS NOT NULL) WHERE rn = 1
"""


def refresh_star(spark: SparkSession, source: str, target: str, extend_calendar: bool = True,
                 feed: DataFrame | None = None) -> Star:
    """Rebuild a clean star under ``target/star`` from the delivered ``source``.

    Steps, each written before the next reads it (stored tables cut the
    lineage, so a lost executor repeats one step, not the whole chain):
    load and quarantine; merge the raw order ``feed`` if given (rejected
    lines quarantined, latest delivery per order id wins) and, in the same
    shuffle by order id, deduplicate the fact (null order ids quarantined); cleanse the dimensions; derive the
    ship-mode dimension from the stored fact; extend the calendar to the
    dates the fact uses within a year of its ends.
    """
    from salesstar.plans import feed as feed_plans
    from salesstar.plans.quality import extended_calendar
    base = target.rstrip("/")
    load_star(spark, source, f"{base}/loaded", by_year=False).collect()
    loaded = read_stored_star(spark, f"{base}/loaded")
    if feed is not None:
        staged = spark.read.parquet(write_table(feed_plans.staged_feed(feed), f"{base}/_staging",
                                                "fact_sales_feed"))
        write_table(feed_plans.rejects_from_staged(staged), f"{base}/{QUARANTINE}", "fact_sales_feed")
        valid = staged.where(F.size("bad_columns") == 0).drop("bad_columns")
        loaded = loaded.with_fact(feed_plans.merge_valid_lines(loaded, valid))
    kept, null_ids = deduplicate_fact(loaded)
    write_table(null_ids.select(*FACT_NAMES), f"{base}/{QUARANTINE}", "fact_sales_null_order_id")
    # Dealt by order id already: written from there, without another shuffle by year.
    write_table(with_order_year(kept), f"{base}/star", "fact_sales", PARTITION_COLUMN)
    write_table(cleanse_product(loaded.product), f"{base}/star", "dim_product")
    write_table(cleanse_customer(loaded.customer), f"{base}/star", "dim_customer")
    fact = spark.read.schema(stored_schema("fact_sales")).parquet(f"{base}/star/fact_sales")
    partial = Star(fact=fact, date=loaded.date, product=loaded.product, customer=loaded.customer,
                   small_dimensions=loaded.small_dimensions)
    write_table(build_ship_mode_dim(partial), f"{base}/star", "dim_ship_mode")
    calendar = extended_calendar(partial, most_days_beyond=366) if extend_calendar else loaded.date
    write_table(calendar, f"{base}/star", "dim_date")
    return read_stored_star(spark, f"{base}/star", loaded.small_dimensions)
