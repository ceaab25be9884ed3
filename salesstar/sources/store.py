"""Writing and reading a stored star.

A fact that is replaced while others read it (:func:`replace_fact`) lies in
one folder per version; the list of versions names a version only once it is
written whole, and readers take the last one named.

Tables are Parquet folders ``{root}/{table}``.  The fact is partitioned by
order year (``order_year``, derived from the order date key), so reports
filtered on years read only those partitions.  Writes replace a table
whole, so rerunning a stopped job writes the same tables again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.sources.schemas import schema_of
from salesstar.star import BOUNDED_DIMENSIONS, Star

PARTITION_COLUMN = "order_year"


def with_order_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn(PARTITION_COLUMN, (F.col("order_date_key") / 10000).cast("int"))


def write_table(df: DataFrame, root: str, table: str, partition_by=None) -> str:
    path = f"{root.rstrip('/')}/{table}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def write_fact(fact: DataFrame, root: str, table: str = "fact_sales") -> str:
    """Write a fact partitioned by order year, in files whose number goes by size, not by tasks."""
    return write_table(with_order_year(fact).hint("rebalance", PARTITION_COLUMN), root, table, PARTITION_COLUMN)


def stored_schema(table: str):
    """The declared columns of a stored table: read with these, a table without rows is no error."""
    schema = schema_of(table)
    return schema.add(PARTITION_COLUMN, "integer") if table == "fact_sales" else schema


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen fact columns of the fact that :func:`write_fact` wrote under ``root``."""
    return spark.read.schema(stored_schema("fact_sales")).parquet(f"{root}/fact_sales").drop(PARTITION_COLUMN)


def replace_fact(fact: DataFrame, root: str) -> str:
    """Put ``fact`` in place of the fact stored under ``root``; returns its path.

    The new version is written beside the old one and then named in the list
    of versions, by one file.  A stop before that leaves the old fact in
    place; earlier versions stay readable for those still at them.
    """
    spark = fact.sparkSession
    path = write_fact(fact, f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}")
    (spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("since")).coalesce(1)
     .write.mode("append").parquet(f"{root.rstrip('/')}/version_list"))
    return path


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact last put under ``root`` by :func:`replace_fact`."""
    listed = spark.read.schema("path string, since timestamp").parquet(f"{root.rstrip('/')}/version_list")
    last = listed.orderBy(F.desc("since")).first()
    return spark.read.schema(stored_schema("fact_sales")).parquet(last["path"]).drop(PARTITION_COLUMN)


def replace_table(df: DataFrame, root: str, table: str) -> None:
    """Put ``df`` in place of the table stored under ``root``, as :func:`replace_fact` does with a fact."""
    path = write_table(df, f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}", table)
    (df.sparkSession.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("since")).coalesce(1)
     .write.mode("append").parquet(f"{root.rstrip('/')}/{table}_versions"))


def current_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table last put under ``root`` by :func:`replace_table`."""
    listed = spark.read.schema("path string, since timestamp").parquet(f"{root.rstrip('/')}/{table}_versions")
    return spark.read.schema(schema_of(table)).parquet(listed.orderBy(F.desc("since")).first()["path"])


def write_star(star: Star, root: str) -> dict:
    """Write the five star tables under ``root``; returns their paths."""
    paths = {"dim_product": write_table(star.product, root, "dim_product"),
             "dim_customer": write_table(star.customer, root, "dim_customer"),
             "dim_date": write_table(star.date, root, "dim_date")}
    if star.ship_mode is not None:
        paths["dim_ship_mode"] = write_table(star.ship_mode, root, "dim_ship_mode")
    paths["fact_sales"] = write_fact(star.fact, root)
    return paths


def read_stored_star(spark: SparkSession, root: str, small_dimensions=BOUNDED_DIMENSIONS) -> Star:
    """Read a star written by :func:`write_star`.

    The fact keeps its ``order_year`` partition column, so selections on
    order years prune partitions instead of reading the whole fact.
    """
    base = root.rstrip("/")

    def read(name):
        return spark.read.schema(stored_schema(name)).parquet(f"{base}/{name}")

    return Star(fact=read("fact_sales"), date=read("dim_date"),
                product=read("dim_product"), customer=read("dim_customer"), ship_mode=read("dim_ship_mode"),
                small_dimensions=frozenset(small_dimensions))


def publish_view(spark: SparkSession, df: DataFrame, root: str, name: str, view: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` under ``root``, register ``view`` over
    the stored table, and return the stored table."""
    path = write_table(df, root, name)
    stored = spark.read.parquet(path)
    if view:
        stored.createOrReplaceTempView(view)
    return stored


def write_star_tables(spark: SparkSession, star: Star, database: str, location: str | None = None) -> list:
    """Write the star as catalog tables of ``database`` (created if missing,
    optionally at ``location``), replacing earlier contents; the fact is
    partitioned by order year.  Returns the qualified table names."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    tables = {"dim_product": star.product, "dim_customer": star.customer, "dim_date": star.date,
              "dim_ship_mode": star.ship_mode, "fact_sales": with_order_year(star.fact)}
    names = []
    for name, df in tables.items():
        if df is None:
            continue
        writer = df.write.mode("overwrite").format("parquet")
        if name == "fact_sales":
            writer = writer.partitionBy(PARTITION_COLUMN)
        writer.saveAsTable(f"{database}.{name}")
        names.append(f"{database}.{name}")
    return names


def read_star_tables(spark: SparkSession, database: str, small_dimensions=BOUNDED_DIMENSIONS) -> Star:
    """Read a star written by :func:`write_star_tables`."""
    def table(name):
        return spark.table(f"{database}.{name}")

    return Star(fact=table("fact_sales"), date=table("dim_date"), product=table("dim_product"),
                customer=table("dim_customer"), ship_mode=table("dim_ship_mode"),
                small_dimensions=frozenset(small_dimensions))
