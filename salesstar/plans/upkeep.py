"""Keeping the stored star in order: repaired amounts, lasting lookup keys, a layout for selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions import strip_spaces
from salesstar.plans.measures import attach_attributes
from salesstar.plans.sqltext import exact_round
from salesstar.sources.schemas import FACT_COLUMNS
from salesstar.star import Star

FACT_NAMES = tuple(c.name for c in FACT_COLUMNS)


def repair_line_amounts(fact: DataFrame) -> DataFrame:
    """``fact`` with discount, sales and profit recomputed by the amount rules, each from the ones before.

    An amount stays as stored if one of its inputs is null or the result does not
    fit its column.  Prices, discount percentages, quantities and costs are taken to
    be right.  Repaired rows are not changed again.
    """
    c = F.col
    rules = {"discount_amount": F.round(c("unit_price") * c("discount_pct") / 100, 2),
             "sales_amount": (c("unit_price") - c("discount_amount")) * c("quantity"),
             "profit": c("sales_amount") - c("cost_amount")}
    for name, amount in rules.items():
        fact = fact.withColumn(name, F.coalesce(amount.try_cast(fact.schema[name].dataType), c(name)))
    return fact


REPAIR_LINE_AMOUNTS_SQL = f"""
WITH d AS (SELECT * REPLACE (coalesce(try_cast({exact_round('unit_price * discount_pct', '100')} AS DECIMAL(10,2)),
                                      discount_amount) AS discount_amount) FROM fact_sales),
s AS (SELECT * REPLACE (coalesce(try_cast((unit_price - discount_amount) * quantity AS DECIMAL(12,2)), sales_amount)
                        AS sales_amount) FROM d)
SELECT * REPLACE (coalesce(try_cast(sales_amount - cost_amount AS DECIMAL(12,2)), profit) AS profit) FROM s
"""

NUMBERED_PARTS = 256


def extend_lookup_dim(known: DataFrame, labels: DataFrame, column: str, key: str) -> DataFrame:
    """``known`` and one row for each label of ``labels`` that it lacks.

    Labels are compared and added without outer spaces; null and empty ones are not
    added.  Known rows keep their keys.  New labels are numbered from the greatest
    known key on: within parts picked by hash, each part after the ones before it, so
    that no task has to see all of them.
    """
    label = strip_spaces(column)
    new = (labels.select(label.alias(column)).where(F.col(column) != "").distinct()
           .join(known.select(label.alias(column)).distinct(), column, "left_anti")
           .withColumn("part", F.pmod(F.xxhash64(column), F.lit(NUMBERED_PARTS))))
    parts = (new.groupBy("part").count()
             .select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")))
    greatest = known.agg(F.coalesce(F.max(key), F.lit(0)).alias("greatest"))
    numbered = (new.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy(column)))
                .join(F.broadcast(parts), "part").crossJoin(F.broadcast(greatest)))
    number = (F.col("greatest") + F.col("before") + F.col("place")).cast(known.schema[key].dataType)
    return known.unionByName(numbered.select(number.alias(key), column))


# ------------------------------------------------------------ a layout for selections

SELECTED = ("order_year", "region", "category")


def laid_out(star: Star) -> DataFrame:
    """The fact with its order year, region and category, so grouped that a task holds whole selections."""
    placed = attach_attributes(star, star.fact, ("year", "region", "category")).withColumnRenamed("year", "order_year")
    return placed.select(*FACT_NAMES, *SELECTED).hint("rebalance", *SELECTED)


def rows_read_per_selection(stored: DataFrame) -> DataFrame:
    """For each year, region and category that occur: its rows, and those of all files that readers
    cannot skip by the least and greatest value of each column in them."""
    ends = [f(c).alias(f"{end}_{c}") for c in SELECTED for f, end in ((F.min, "least"), (F.max, "greatest"))]
    files = stored.groupBy("_metadata.file_path").agg(F.count("*").alias("rows"), *ends)
    chosen = stored.groupBy(*SELECTED).agg(F.count("*").alias("selected_rows")).dropna()
    inside = " and ".join(f"{c} between least_{c} and greatest_{c}" for c in SELECTED)
    # Selections are few: years times regions times categories.
    read = files.join(F.broadcast(chosen), F.expr(inside)).groupBy(*SELECTED, "selected_rows").agg(F.sum("rows").alias("rows_read"))
    return read.crossJoin(F.broadcast(stored.agg(F.count("*").alias("stored_rows")))).select(
        *SELECTED, "selected_rows", "rows_read", "stored_rows")


ROWS_PER_SELECTION_SQL = """
SELECT d.year AS order_year, trim(c.region, ' ') AS region, trim(p.category, ' ') AS category, count(*) AS selected_rows
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key JOIN dim_customer c ON f.customer_key = c.customer_key
JOIN dim_product p ON f.product_key = p.product_key
WHERE c.region IS NOT NULL AND p.category IS NOT NULL GROUP BY 1, 2, 3
"""
