"""Streaming ingestion of the text order feed.

* :func:`start_current_lines` keeps a *current* table of order lines, one per
  order id (the line received last wins), and optionally the daily sales
  totals, maintained from per-batch deltas (replaced lines out, new lines in).  Each micro-batch is upserted with
  ``foreachBatch``: the batch's winners meet only the stored rows of the
  hash buckets they touch, the merged buckets are checkpointed (cutting the
  lineage to the files being replaced) and written back with dynamic
  partition overwrite.  "Latest wins" is idempotent, so replaying a batch
  after a failure gives the same table.
* :func:`start_risk_alerts` appends one alert per flagged line; lines are
  deduplicated with streaming state and the file sink commits exactly once.
* :func:`start_file_counts` keeps per-file line, reject and arrival counts
  with streaming deduplication and aggregation state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesstar.functions import key_to_date, risk_flag
from salesstar.plans.feed import (FACT_NAMES, FEED_WINNERS_SQL, LINE_ID, _feed_checks_sql, _typed_feed_sql,
                                  latest_per_order, parse_feed)
from salesstar.session import checkpoint_root
from salesstar.sources.schemas import schema_of
from salesstar.sources.store import write_table

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FACT_NAMES]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
       T.StructField("received_at", T.TimestampNTZType())])

BUCKET = "bucket"
CURRENT_COLUMNS = (*FACT_NAMES, "received_at")


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files under ``source`` (a folder,
    glob or single file of feed lines)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if source.endswith(".parquet"):
        # A single delivered file is named as a one-file glob pattern: the
        # file source resolves partitions from the folder of a glob, while a
        # plain file path would be taken as the folder itself.
        folder, name = source.rsplit("/", 1)
        source = f"{folder}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder ``path``.  Errors of the storage surface."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write of a whole table to ``path`` has completed."""
    return _exists(spark, f"{path}/_SUCCESS")


def upsert_current(spark: SparkSession, batch: DataFrame, current: str, quarantine: str, batch_id: int,
                   buckets: int = 64, deltas: str | None = None) -> DataFrame:
    """Merge one micro-batch of raw feed lines into the current-lines table.

    Rejected lines go to ``quarantine/batch=<id>`` (replaced on replay).
    With ``deltas``, the batch's change to the daily totals (its new winning
    lines in, the lines they replace out) is stored as ``deltas/batch=<id>``
    *before* the current table changes; a replay of the batch finds it and
    does not recompute it from the already updated table.  Returns the
    batch's winning lines.
    """
    checkpoint_root(spark)
    parsed = parse_feed(batch)
    rejected = parsed.where(F.size("_bad") > 0).select(*LINE_ID, "received_at",
                                                       F.col("_bad").alias("bad_columns"))
    write_table(rejected, quarantine, f"batch={batch_id}")
    valid = parsed.where(F.size("_bad") == 0).drop("_bad")
    winners = latest_per_order(valid).withColumn(BUCKET, F.pmod(F.xxhash64("order_id"), F.lit(buckets)))
    winners = winners.checkpoint()
    merged_path = f"{current}_merged"
    if _is_committed(spark, merged_path) and (staged := spark.read.parquet(merged_path)).where(
            F.col("_batch") == batch_id).limit(1).count():
        # A replay: the table may have been stopped halfway through the overwrite below.
        staged.drop("_batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            BUCKET).parquet(current)
        return winners
    if _exists(spark, current):
        touched = [r[0] for r in winners.select(BUCKET).distinct().collect()]
        stored = spark.read.parquet(current).where(F.col(BUCKET).isin(touched))
        merged = latest_per_order(stored.unionByName(winners.select(*stored.columns)))
        merged = merged.withColumn(BUCKET, F.pmod(F.xxhash64("order_id"), F.lit(buckets)))
    else:
        stored = None
        merged = winners
    # The replaced buckets are complete in checkpointed form before anything changes.
    merged = merged.checkpoint()
    delta_path = f"{deltas}/batch={batch_id}" if deltas else None
    if delta_path and not _is_committed(spark, delta_path):
        ids = winners.select("order_id")
        new = merged.join(ids, "order_id", "left_semi")
        old = stored.join(ids, "order_id", "left_semi") if stored is not None else None
        write_table(daily_delta(new, old), deltas, f"batch={batch_id}")
    merged.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").parquet(merged_path)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(current))
    return winners


def _day_contributions(lines: DataFrame, sign: int) -> DataFrame:
    dated = lines.withColumn("order_date", key_to_date("order_date_key")).where(F.col("order_date").isNotNull())
    return dated.select("order_date", F.lit(sign).cast("long").alias("lines"),
                        (F.col("sales_amount") * sign).alias("total_sales"),
                        (F.col("profit") * sign).alias("total_profit"))


def daily_delta(new_lines: DataFrame, old_lines: DataFrame | None) -> DataFrame:
    """Per order date, the change in lines, sales and profit when ``old_lines``
    are replaced by ``new_lines`` in the current table."""
    parts = _day_contributions(new_lines, 1)
    if old_lines is not None:
        parts = parts.unionByName(_day_contributions(old_lines, -1))
    return parts.groupBy("order_date").agg(F.sum("lines").alias("lines"),
                                           F.sum("total_sales").cast("decimal(22,2)").alias("total_sales"),
                                           F.sum("total_profit").cast("decimal(22,2)").alias("total_profit"))


def daily_from_deltas(spark: SparkSession, deltas: str) -> DataFrame:
    """Daily totals as the sum of every batch's stored delta (dates whose
    lines cancel out are left out)."""
    d = spark.read.parquet(deltas)
    return (d.groupBy("order_date").agg(F.sum("lines").cast("long").alias("lines"),
                                        F.sum("total_sales").cast("decimal(22,2)").alias("total_sales"),
                                        F.sum("total_profit").cast("decimal(22,2)").alias("total_profit"))
            .where(F.col("lines") != 0))


def current_lines(spark: SparkSession, current: str) -> DataFrame:
    """The current table: one row per order id with its fifteen fields and arrival time."""
    types = {f.name: f for f in (*FEED_SCHEMA.fields, *schema_of("fact_sales").fields)}
    schema = T.StructType([types[c] for c in CURRENT_COLUMNS])
    return spark.read.schema(schema).parquet(current).select(*CURRENT_COLUMNS)


def daily_sales(lines: DataFrame) -> DataFrame:
    """Daily totals of current order lines whose order date key is a real date."""
    dated = lines.withColumn("order_date", key_to_date("order_date_key")).where(F.col("order_date").isNotNull())
    return dated.groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"),
                                           F.sum("sales_amount").alias("total_sales"),
                                           F.sum("profit").alias("total_profit"))


def start_current_lines(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                        daily: bool = False, buckets: int = 64, available_now: bool = True):
    """Start the upserting stream; tables live under ``root``:
    ``current`` (bucketed by order id), ``_quarantine`` and, with ``daily``,
    ``daily_sales`` rewritten after every batch from the per-batch deltas.
    ``buckets`` must stay the same for the life of a current table; size it
    so one bucket of the table is a comfortable task (a few hundred MB)."""
    current = f"{root}/current"
    quarantine = f"{root}/_quarantine"

    deltas = f"{root}/_daily_deltas" if daily else None

    def each_batch(batch: DataFrame, batch_id: int):
        upsert_current(spark, batch, current, quarantine, batch_id, buckets, deltas)
        if daily:
            # The deltas hold at most one row per date and batch: summing them
            # all stays small, unlike re-aggregating the current table.
            write_table(daily_from_deltas(spark, deltas).checkpoint(), root, "daily_sales")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def risk_alerts(stream: DataFrame, discount_at_least: int = 20, late_days_at_least: int = 6) -> DataFrame:
    """Flagged valid lines of the stream, each line once."""
    valid = parse_feed(stream).where(F.size("_bad") == 0)
    flagged = valid.select(*LINE_ID, "order_id", "received_at",
                           risk_flag(discount_at_least, late_days_at_least).alias("risk_flag"))
    return flagged.where(F.col("risk_flag") != "Normal").dropDuplicates(list(LINE_ID))


def start_risk_alerts(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append alerts to the Parquet sink ``sink`` (exactly once with ``checkpoint``)."""
    writer = (risk_alerts(stream).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def file_counts(stream: DataFrame) -> DataFrame:
    """Per feed file: distinct lines, rejected lines, first and last arrival."""
    parsed = parse_feed(stream).select(*LINE_ID, "received_at", (F.size("_bad") > 0).alias("_rejected"))
    lines = parsed.dropDuplicates(list(LINE_ID))
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"),
                                          F.count_if("_rejected").alias("rejected_lines"),
                                          F.min("received_at").alias("first_received_at"),
                                          F.max("received_at").alias("last_received_at"))


def start_file_counts(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                      available_now: bool = True):
    """Keep ``root/file_counts`` equal to the per-file counts after each batch."""

    def each_batch(batch: DataFrame, batch_id: int):
        write_table(batch, root, "file_counts")

    writer = (file_counts(stream).writeStream.outputMode("complete").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL of each stream's final table once the whole feed has streamed.
STREAM_SALES_FEED_SQL = f"SELECT {', '.join(CURRENT_COLUMNS)} FROM ({FEED_WINNERS_SQL})"

STREAM_DAILY_SALES_SQL = f"""
WITH w AS ({FEED_WINNERS_SQL}),
d AS (SELECT CAST(try_strptime(lpad(CAST(order_date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS order_date,
             sales_amount, profit FROM w WHERE order_date_key BETWEEN 10000101 AND 99991231)
SELECT order_date, count(*) AS lines, sum(sales_amount) AS total_sales, sum(profit) AS total_profit
FROM d WHERE order_date IS NOT NULL GROUP BY 1
"""

STREAM_RISK_ALERTS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM fact_sales_feed f WHERE len({_feed_checks_sql()}) = 0),
t AS (SELECT {_typed_feed_sql()}, received_at, file_name, line_no FROM v),
r AS (SELECT file_name, line_no, order_id, received_at,
             CASE WHEN discount_pct >= 20 THEN 'High Discount Risk' WHEN profit < 0 THEN 'Loss Order'
                  WHEN ship_days >= 6 THEN 'Late Shipment Risk' ELSE 'Normal' END AS risk_flag FROM t)
SELECT * FROM r WHERE risk_flag <> 'Normal'
"""

STREAM_FEED_FILE_COUNTS_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, line_no, received_at, len({_feed_checks_sql()}) > 0 AS rejected
           FROM fact_sales_feed f)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE rejected) AS rejected_lines,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM l GROUP BY 1
"""
