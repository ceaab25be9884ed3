"""The order star: one fact of order lines and four dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAR_TABLES = ("dim_date", "dim_ship_mode", "dim_product", "dim_customer", "fact_sales")
FEED_TABLE = "fact_sales_feed"

# Dimensions broadcast to the fact's partitions without a runtime check.
# The calendar qualifies by construction: one row per day, so even a span of
# several centuries stays far below a million rows.  Product and customer
# dimensions grow with the business; they are joined without a hint, so
# Spark broadcasts them only when its size estimate is under
# ``spark.sql.autoBroadcastJoinThreshold`` or adaptive execution measures the
# shuffled side under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and
# otherwise sort-merge joins them, splitting partitions of hot keys (a bulk
# buyer holding many lines) with adaptive skew-join handling.
BOUNDED_DIMENSIONS = frozenset({"date"})


@dataclass
class Star:
    """Lazy DataFrames of the five star tables.

    ``small_dimensions`` names the dimensions that may be broadcast
    unconditionally (their size is bounded by construction or known to the
    caller); others are left to Spark's size-checked join selection.
    """

    fact: DataFrame
    date: DataFrame
    product: DataFrame
    customer: DataFrame
    ship_mode: DataFrame | None = None
    small_dimensions: frozenset = BOUNDED_DIMENSIONS

    def small(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, derived row for row (or fewer) from dimension ``name``,
        hinted for broadcast when that dimension's size is bounded."""
        return F.broadcast(df) if name in self.small_dimensions else df

    def with_fact(self, fact: DataFrame) -> "Star":
        return Star(fact, self.date, self.product, self.customer, self.ship_mode, self.small_dimensions)



def read_star(spark: SparkSession, path: str, small_dimensions=BOUNDED_DIMENSIONS) -> Star:
    """Read the star tables stored as ``{path}/{table}.parquet``.

    Tables are read with their declared schemas, so no file footer has to be
    opened to plan a query.
    """
    from salesstar.sources.schemas import schema_of
    base = path.rstrip("/")

    def read(name):
        return spark.read.schema(schema_of(name)).parquet(f"{base}/{name}.parquet")

    return Star(fact=read("fact_sales"), date=read("dim_date"), product=read("dim_product"),
                customer=read("dim_customer"), ship_mode=read("dim_ship_mode"),
                small_dimensions=frozenset(small_dimensions))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text order feed stored as ``{path}/fact_sales_feed.parquet``."""
    from salesstar.streaming.feed_stream import FEED_SCHEMA
    return spark.read.schema(FEED_SCHEMA).parquet(f"{path.rstrip('/')}/{FEED_TABLE}.parquet")
