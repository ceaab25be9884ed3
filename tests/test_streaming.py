"""Streams give the batch answer however the feed is cut into micro-batches
and across a stop and restart."""

import os

import pyarrow.parquet as pq

from salesstar.plans.feed import latest_per_order, valid_lines
from salesstar.streaming import feed_stream as fs
from tests.conftest import data_dir


def split_feed(landing: str, parts: int = 4):
    """Write the small feed as ``parts`` files grouped by feed file name;
    returns the paths, not yet visible to the stream (kept in ``landing/_hold``)."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "fact_sales_feed.parquet")).to_pandas()
    names = sorted(table["file_name"].unique())
    hold = os.path.join(landing, "_hold")
    os.makedirs(hold)
    paths = []
    for i in range(parts):
        chunk = table[table["file_name"].isin(names[i::parts])]
        path = os.path.join(hold, f"part-{i}.parquet")
        chunk.to_parquet(path, index=False)
        paths.append(path)
    return table, paths


def publish(path: str, landing: str, name: str):
    with open(path, "rb") as src, open(os.path.join(landing, name), "wb") as dst:
        dst.write(src.read())


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_streams_survive_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table, parts = split_feed(landing)
    publish(parts[0], landing, "p0.parquet")
    publish(parts[1], landing, "p1.parquet")

    def run():
        src = lambda: fs.read_feed_stream(spark, landing, max_files_per_trigger=1)
        for q in (fs.start_current_lines(spark, src(), f"{scratch}/cur", f"{scratch}/ck_cur", daily=True),
                  fs.start_risk_alerts(src(), f"{scratch}/alerts", f"{scratch}/ck_alerts"),
                  fs.start_file_counts(spark, src(), f"{scratch}/files", f"{scratch}/ck_files")):
            q.awaitTermination()

    run()
    publish(parts[2], landing, "p2.parquet")
    publish(parts[3], landing, "p3.parquet")
    publish(parts[1], landing, "p1-again.parquet")
    run()

    batch = spark.read.parquet(*[os.path.join(landing, f) for f in os.listdir(landing) if f.endswith(".parquet")])
    batch = batch.select(*fs.FEED_SCHEMA.fieldNames())
    current = latest_per_order(valid_lines(batch)).select(*fs.CURRENT_COLUMNS)
    assert rows(fs.current_lines(spark, f"{scratch}/cur/current"), fs.CURRENT_COLUMNS) == \
        rows(current, fs.CURRENT_COLUMNS)
    daily_cols = ["order_date", "lines", "total_sales", "total_profit"]
    assert rows(spark.read.parquet(f"{scratch}/cur/daily_sales"), daily_cols) == \
        rows(fs.daily_sales(current), daily_cols)
    alert_cols = ["file_name", "line_no", "order_id", "received_at", "risk_flag"]
    assert rows(spark.read.parquet(f"{scratch}/alerts"), alert_cols) == rows(fs.risk_alerts(batch), alert_cols)
    count_cols = ["file_name", "lines", "rejected_lines", "first_received_at", "last_received_at"]
    assert rows(spark.read.parquet(f"{scratch}/files/file_counts"), count_cols) == \
        rows(fs.file_counts(batch), count_cols)
    assert len(table) > 0


def test_replayed_batch_changes_nothing(spark, scratch):
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "fact_sales_feed.parquet"))
    files = sorted(r[0] for r in feed.select("file_name").distinct().collect())
    first = feed.where(feed.file_name.isin(files[: len(files) // 2]))
    second = feed.where(~feed.file_name.isin(files[: len(files) // 2]))
    cur, quar, deltas = f"{scratch}/current", f"{scratch}/q", f"{scratch}/deltas"
    fs.upsert_current(spark, first, cur, quar, 0, buckets=8, deltas=deltas)
    fs.upsert_current(spark, second, cur, quar, 1, buckets=8, deltas=deltas)
    cols = ["order_date", "lines", "total_sales", "total_profit"]
    once_daily = rows(fs.daily_from_deltas(spark, deltas), cols)
    once_current = rows(fs.current_lines(spark, cur), fs.CURRENT_COLUMNS)
    # The same batch again, as after a failure before its commit was recorded.
    fs.upsert_current(spark, second, cur, quar, 1, buckets=8, deltas=deltas)
    assert rows(fs.daily_from_deltas(spark, deltas), cols) == once_daily
    assert rows(fs.current_lines(spark, cur), fs.CURRENT_COLUMNS) == once_current
    assert once_daily == rows(fs.daily_sales(fs.current_lines(spark, cur)), cols)


def test_replay_restores_a_bucket_lost_in_a_stopped_overwrite(spark, scratch):
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "fact_sales_feed.parquet"))
    files = sorted(r[0] for r in feed.select("file_name").distinct().collect())
    first = feed.where(feed.file_name.isin(files[: len(files) // 2]))
    second = feed.where(~feed.file_name.isin(files[: len(files) // 2]))
    cur, quar, deltas = f"{scratch}/current", f"{scratch}/q", f"{scratch}/deltas"
    fs.upsert_current(spark, first, cur, quar, 0, buckets=8, deltas=deltas)
    fs.upsert_current(spark, second, cur, quar, 1, buckets=8, deltas=deltas)
    lines = lambda: sorted(map(tuple, spark.read.parquet(cur).select("order_id", "received_at").collect()))
    complete = lines()
    # As if the overwrite had stopped between removing a bucket and moving its replacement in.
    stored = sorted(name for name in os.listdir(cur) if "=" in name)
    os.rename(os.path.join(cur, stored[0]), os.path.join(scratch, "lost"))
    assert len(lines()) < len(complete)
    fs.upsert_current(spark, second, cur, quar, 1, buckets=8, deltas=deltas)
    assert lines() == complete
