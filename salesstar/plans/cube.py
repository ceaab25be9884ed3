"""Report measures from a stored daily cube instead of the fact.

The cube has one cell per order day, product category, customer region and segment.
Sums add up over any cells, distinct counts don't: an order or a customer may occur in
many.  So each cell keeps its orders and customers as bitmaps, one bit per key in
buckets of 64 keys next to each other.  Bitmaps of any cells are merged by OR and then
counted, which gives exact distinct counts at every grouping and selection.  A bucket is one
number, so a cell whose keys lie far apart takes no more room than their list.
New order lines are added by appending their own cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.operators.aggregates import join_on_keys, spread
from salesstar.plans.measures import (CORE_MEASURES, DATE_ATTRS, MEASURES, attach_attributes, chosen_values, select_fact)
from salesstar.sources.store import PARTITION_COLUMN, with_order_year
from salesstar.star import Star

CELL_ATTRS = ("category", "region", "segment")
CELL = ("order_date_key", *CELL_ATTRS)
SUMS = {"sales": "sales_amount", "profit": "profit", "units": "quantity", "discount": "discount_pct", "days": "ship_days"}
# What each distinct count counts: a key, for the order lines that meet a condition.
COUNTED = {"total_orders": ("order_id", "true"), "high_discount_orders": ("order_id", "discount_pct > 15"),
           "late_shipments": ("order_id", "ship_days > 5"), "loss_orders": ("order_id", "profit < 0"),
           "total_customers": ("customer_key", "true")}
KEYS = tuple(dict.fromkeys(column for column, _ in COUNTED.values()))


def add_to_cube(star: Star, root: str) -> None:
    """Write the cells of the star's order lines to the cube under ``root``, beside those it has."""
    placed = attach_attributes(star, star.fact, CELL_ATTRS)
    sums = [f(column).alias(f"{name}{end}") for name, column in SUMS.items() for f, end in ((F.sum, ""), (F.count, "_n"))]
    cells = placed.groupBy(*CELL).agg(*sums)
    keys = F.array(*(F.struct(F.lit(column).alias("key_of"), F.col(column).cast("bigint").alias("key")) for column in KEYS))
    lines = placed.select(*CELL, "discount_pct", "ship_days", "profit", F.inline(keys)).where("key IS NOT NULL")
    placed_keys = lines.select(
        *CELL, "key_of", F.shiftright("key", 6).alias("bucket"), F.expr("cast(key & 63 AS int) AS bit"),
        *(((F.col("key_of") == column) & F.expr(condition)).alias(name) for name, (column, condition) in COUNTED.items()))
    buckets = [*CELL, "key_of", "bucket"]
    members = (spread(placed_keys, buckets, len(KEYS) * star.fact.count()).groupBy(*buckets)
               .agg(*(F.bit_or(F.when(F.col(name), F.expr("shiftleft(1L, bit)"))).alias(name) for name in COUNTED)))
    for name, table in (("cells", cells), ("members", members)):
        (with_order_year(table).hint("rebalance", PARTITION_COLUMN).write.mode("append")
         .partitionBy(PARTITION_COLUMN).parquet(f"{root}/{name}"))


def evaluate_cube(star: Star, root: str, measures, by=(), filters: dict | None = None) -> DataFrame:
    """``measures`` grouped ``by`` under ``filters``, as :func:`salesstar.plans.measures.evaluate` gives
    them, from the cube under ``root``.  Of the star only the calendar is read.

    Groupings and selections may use category, region, segment and all calendar attributes.
    """
    by, filters = list(by), {name: values for name, values in (filters or {}).items() if values}
    if unknown := {*by, *filters} - {*DATE_ATTRS, *CELL_ATTRS}:
        raise ValueError(f"the cube has no {sorted(unknown)}")

    def chosen(name: str) -> DataFrame:
        table = star.fact.sparkSession.read.parquet(f"{root}/{name}")
        rows = select_fact(star.with_fact(table), {a: v for a, v in filters.items() if a in DATE_ATTRS})
        for attr in filters.keys() & set(CELL_ATTRS):
            rows = rows.where(chosen_values(F.col(attr), filters[attr]))
        return attach_attributes(star, rows, [b for b in by if b in DATE_ATTRS])

    mean = lambda name: F.sum(name).cast("double") / F.nullif(F.sum(f"{name}_n"), F.lit(0))
    grouped = chosen("cells").groupBy(*by).agg(
        F.sum("sales").cast("decimal(22,2)").alias("total_sales"), F.sum("profit").cast("decimal(22,2)").alias("total_profit"),
        F.sum("units").alias("total_units_sold"), mean("discount").alias("avg_discount_pct"), mean("days").alias("avg_ship_days"))
    needed = [name for name in COUNTED if any(name in MEASURES[m].needs for m in measures)]
    if needed:
        rows = chosen("members").where(F.col("key_of").isin([COUNTED[name][0] for name in needed]))
        merged = rows.groupBy(*by, "key_of", "bucket").agg(*(F.bit_count(F.bit_or(name)).alias(name) for name in needed))
        counts = merged.groupBy(*by).agg(*(F.sum(name).alias(name) for name in needed))
        grouped = join_on_keys(grouped, counts, by).withColumns({n: F.coalesce(n, F.lit(0)).cast("bigint") for n in needed})
    return grouped.select(*by, *(MEASURES[m].value().alias(m) for m in measures))


CUBE_MEASURES = (*CORE_MEASURES, "high_discount_orders", "late_shipments", "loss_orders")


def measures_from_cube(star: Star, root: str, segments=("Consumer", "Corporate")) -> DataFrame:
    """Core and risk measures per order year and customer region for some segments, from a cube built under ``root``."""
    add_to_cube(star, root)
    return evaluate_cube(star, root, CUBE_MEASURES, by=["year", "region"], filters={"segment": list(segments)})


MEASURES_FROM_CUBE_SQL = """
SELECT d.year, trim(c.region, ' ') AS region, sum(f.sales_amount) AS total_sales, sum(f.profit) AS total_profit,
  count(DISTINCT f.order_id) AS total_orders, sum(f.quantity) AS total_units_sold,
  count(DISTINCT f.customer_key) AS total_customers,
  coalesce(sum(f.sales_amount) / nullif(count(DISTINCT f.order_id), 0), 0) AS avg_order_value,
  coalesce(sum(f.profit) / nullif(sum(f.sales_amount), 0) * 100, 0) AS profit_margin_pct,
  avg(f.discount_pct) AS avg_discount_pct, avg(f.ship_days) AS avg_ship_days,
  count(DISTINCT f.order_id) FILTER (WHERE f.discount_pct > 15) AS high_discount_orders,
  count(DISTINCT f.order_id) FILTER (WHERE f.ship_days > 5) AS late_shipments,
  count(DISTINCT f.order_id) FILTER (WHERE f.profit < 0) AS loss_orders
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_date d ON f.order_date_key = d.date_key
WHERE upper(trim(c.segment, ' ')) IN ('CONSUMER', 'CORPORATE') GROUP BY 1, 2
"""
