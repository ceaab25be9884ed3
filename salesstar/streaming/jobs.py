"""Streaming entry points taking ``(spark, star_path)``.

Each streams ``{star_path}/fact_sales_feed.parquet`` until every available
line is processed (``availableNow``), keeping its checkpoint and tables in
a fresh folder under the session's shared checkpoint root, and returns the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesstar.session import run_folder
from salesstar.star import FEED_TABLE
from salesstar.streaming import feed_stream as fs


def _source(path: str) -> str:
    return f"{path.rstrip('/')}/{FEED_TABLE}.parquet"


def stream_sales_feed(spark: SparkSession, path: str) -> DataFrame:
    root = run_folder(spark, "stream_sales_feed")
    q = fs.start_current_lines(spark, fs.read_feed_stream(spark, _source(path)), root, f"{root}/_checkpoint")
    q.awaitTermination()
    return fs.current_lines(spark, f"{root}/current")


def stream_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    root = run_folder(spark, "stream_daily_sales")
    q = fs.start_current_lines(spark, fs.read_feed_stream(spark, _source(path)), root, f"{root}/_checkpoint",
                               daily=True)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/daily_sales")


def stream_risk_alerts(spark: SparkSession, path: str) -> DataFrame:
    root = run_folder(spark, "stream_risk_alerts")
    q = fs.start_risk_alerts(fs.read_feed_stream(spark, _source(path)), f"{root}/alerts", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/alerts")


def stream_feed_file_counts(spark: SparkSession, path: str) -> DataFrame:
    root = run_folder(spark, "stream_feed_file_counts")
    q = fs.start_file_counts(spark, fs.read_feed_stream(spark, _source(path)), root, f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/file_counts")
