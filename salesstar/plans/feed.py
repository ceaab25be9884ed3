"""The raw text order feed: validation, typing and merging into the fact.

Feed lines arrive as text in hourly files.  A line is valid when all
fifteen order fields denote values of the fact's declared types (after
removing outer white space), date keys are real dates and the quantity is not
negative.  Repeated deliveries of a line (same file and
line number) are copies.  Per order id the line received last wins (ties:
greatest file name, then line number).

The winner per order id is a ``max`` over a struct ordered by
(received_at, file_name, line_no): an ordinary aggregate that Spark
pre-aggregates in every task, so a hot order id or a file read twice never
concentrates rows in one task, and copies collapse by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions.dates import key_to_date
from salesstar.sources.schemas import FACT_COLUMNS, FEED_COLUMNS
from salesstar.sources.validate import parse_text
from salesstar.star import Star

FACT_NAMES = tuple(c.name for c in FACT_COLUMNS)
LINE_ID = ("file_name", "line_no")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Feed lines with typed order fields and ``_bad`` (failing field names
    in the feed's column order; empty for a valid line)."""
    return parse_text(feed, FEED_COLUMNS, keep=("file_name", "line_no", "received_at"))


def feed_schema_rejects(feed: DataFrame) -> DataFrame:
    """One row per distinct failing line (file, line number) with its
    arrival time and failing field names."""
    parsed = parse_feed(feed)
    return (parsed.where(F.size("_bad") > 0)
            .select("file_name", "line_no", "received_at", F.col("_bad").alias("bad_columns"))
            .dropDuplicates(list(LINE_ID)))


def valid_lines(feed: DataFrame) -> DataFrame:
    """Valid feed lines, typed, with their arrival columns (copies not yet collapsed)."""
    return parse_feed(feed).where(F.size("_bad") == 0).drop("_bad")


def latest_per_order(lines: DataFrame, extra=()) -> DataFrame:
    """The winning line per order id among typed valid ``lines``."""
    payload = [c for c in FACT_NAMES if c != "order_id"] + list(extra)
    latest = F.max(F.struct("received_at", "file_name", "line_no", *payload)).alias("_w")
    return lines.groupBy("order_id").agg(latest).select(
        "order_id", *[F.col(f"_w.{c}").alias(c) for c in ("received_at", "file_name", "line_no", *payload)])


def merge_feed(star: Star, feed: DataFrame) -> DataFrame:
    """The fact after upserting the feed's winning lines by order id.

    Fact rows whose order id is null or has no winning line stay unchanged
    (repeats included); all rows of an order id with a winner are replaced
    by that single line; new order ids are added.  Merging the same feed
    into the result again changes nothing.
    """
    return merge_valid_lines(star, valid_lines(feed))


def staged_feed(feed: DataFrame) -> DataFrame:
    """Every feed line parsed once: typed fields, arrival columns and
    ``bad_columns`` (empty for a valid line).  Written as a staging table,
    it feeds both the quarantine and the merge without parsing twice."""
    return parse_feed(feed).withColumnRenamed("_bad", "bad_columns")


def rejects_from_staged(staged: DataFrame) -> DataFrame:
    return (staged.where(F.size("bad_columns") > 0)
            .select("file_name", "line_no", "received_at", "bad_columns").dropDuplicates(list(LINE_ID)))


def merge_valid_lines(star: Star, valid: DataFrame) -> DataFrame:
    """The fact after upserting typed valid feed lines (see :func:`merge_feed`)."""
    winners = latest_per_order(valid).select(*FACT_NAMES)
    ids = winners.select(F.col("order_id").alias("_oid"))
    # The winners hold one row per order id of the feed; they are joined by
    # shuffle unless the feed is small enough to broadcast.
    kept = star.fact.join(ids, star.fact["order_id"] == F.col("_oid"), "left_anti")
    return kept.select(*FACT_NAMES).unionByName(winners)


_FEED_TRIM = "nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _feed_checks_sql() -> str:
    keys = ("order_id", "product_key", "customer_key")
    parts = []
    for col in FACT_COLUMNS:
        v = _FEED_TRIM.format(c=col.name)
        if col.name in keys:
            ok = f"(regexp_full_match({v}, '[+-]?[0-9]+') AND try_cast({v} AS BIGINT) IS NOT NULL)"
        elif col.name in ("order_date_key", "ship_date_key"):
            ok = (f"(regexp_full_match({v}, '[+]?0*[1-9][0-9]{{7}}') AND "
                  f"try_strptime(right({v}, 8), '%Y%m%d') IS NOT NULL)")
        elif col.name == "quantity":
            ok = f"(regexp_full_match({v}, '[+-]?[0-9]+') AND try_cast({v} AS INTEGER) BETWEEN 0 AND 32767)"
        elif col.kind == "byte255":
            ok = f"(regexp_full_match({v}, '[+-]?[0-9]+') AND try_cast({v} AS INTEGER) BETWEEN 0 AND 255)"
        elif col.kind.startswith("decimal"):
            p, s = col.kind[8:-1].split(",")
            ok = (f"(regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]{{0,2}})?') AND "
                  f"abs(try_cast({v} AS DOUBLE)) < {10 ** (int(p) - int(s))})")
        else:
            ok = f"(length({v}) <= {col.max_len})"
        parts.append(f"CASE WHEN {v} IS NULL OR NOT coalesce({ok}, false) THEN '{col.name}' END")
    return "list_filter([" + ",\n  ".join(parts) + "], lambda x: x IS NOT NULL)"


FEED_SCHEMA_REJECTS_SQL = f"""
WITH c AS (SELECT DISTINCT file_name, line_no, received_at, {_feed_checks_sql()} AS bad_columns
           FROM fact_sales_feed)
SELECT * FROM c WHERE len(bad_columns) > 0
"""


def _typed_feed_sql() -> str:
    casts = []
    for col in FACT_COLUMNS:
        v = _FEED_TRIM.format(c=col.name)
        t = {"long": "BIGINT", "int": "INTEGER", "short": "SMALLINT", "byte255": "SMALLINT",
             "text": "VARCHAR"}.get(col.kind, col.kind.upper())
        casts.append(f"CAST({v} AS {t}) AS {col.name}")
    return ", ".join(casts)


FEED_WINNERS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM fact_sales_feed f
           WHERE len({_feed_checks_sql()}) = 0),
t AS (SELECT {_typed_feed_sql()}, received_at, file_name, line_no FROM v)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn FROM t) WHERE rn = 1
"""

INGEST_SALES_FEED_SQL = f"""
WITH w AS ({FEED_WINNERS_SQL})
SELECT {", ".join(FACT_NAMES)} FROM fact_sales f
WHERE f.order_id IS NULL OR f.order_id NOT IN (SELECT order_id FROM w)
UNION ALL
SELECT {", ".join(FACT_NAMES)} FROM w
"""


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Order days whose number of lines, sales or profit differ between two
    facts, with both sides' totals.  Keys that are no real date form the null day."""
    sides = [fact.select(key_to_date("order_date_key").alias("order_date"), F.lit(side).alias("_side"),
                         "sales_amount", "profit") for side, fact in (("before", before), ("after", after))]
    totals = []
    for name, column in (("lines", None), ("sales", "sales_amount"), ("profit", "profit")):
        for side in ("before", "after"):
            value = F.when(F.col("_side") == side, F.lit(1) if column is None else F.col(column))
            kind = "bigint" if column is None else "decimal(22,2)"
            totals.append(F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(f"{name}_{side}"))
    return (sides[0].union(sides[1]).groupBy("order_date").agg(*totals)
            .where("lines_before <> lines_after or sales_before <> sales_after or profit_before <> profit_after"))


RESTATE_SALES_FROM_FEED_SQL = f"""
WITH a AS ({INGEST_SALES_FEED_SQL}),
u AS (SELECT order_date_key AS k, 1 AS lb, 0 AS la, sales_amount AS sb, 0 AS sa, profit AS pb, 0 AS pa FROM fact_sales
      UNION ALL SELECT order_date_key, 0, 1, 0, sales_amount, 0, profit FROM a),
t AS (SELECT try_strptime(CAST(k AS VARCHAR), '%Y%m%d')::DATE AS order_date, sum(lb) AS lines_before,
             sum(la) AS lines_after, coalesce(sum(sb), 0) AS sales_before, coalesce(sum(sa), 0) AS sales_after,
             coalesce(sum(pb), 0) AS profit_before, coalesce(sum(pa), 0) AS profit_after FROM u GROUP BY 1)
SELECT * FROM t WHERE lines_before <> lines_after OR sales_before <> sales_after OR profit_before <> profit_after
"""
