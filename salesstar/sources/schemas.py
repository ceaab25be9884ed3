"""Declared schemas of the star tables.

Each column has a Spark type and, where the declaration limits it, a
maximum text length (characters) or a numeric range.  Every column is
required.  ``order_year`` is the storage partition column of the fact.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    kind: str               # long, int, date_key, short, count, byte255, decimal(p,s), text, date, boolean
    max_len: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == "long":
            return T.LongType()
        if self.kind in ("int", "date_key"):
            return T.IntegerType()
        if self.kind in ("short", "count", "byte255"):
            return T.ShortType()
        if self.kind.startswith("decimal"):
            p, s = self.kind[8:-1].split(",")
            return T.DecimalType(int(p), int(s))
        if self.kind == "text":
            return T.StringType()
        if self.kind == "date":
            return T.DateType()
        if self.kind == "boolean":
            return T.BooleanType()
        raise ValueError(self.kind)


FACT_COLUMNS = (
    Col("order_id", "long"), Col("order_date_key", "int"), Col("ship_date_key", "int"),
    Col("product_key", "long"), Col("customer_key", "long"), Col("ship_mode", "text", 30),
    Col("payment_method", "text", 20), Col("quantity", "short"), Col("unit_price", "decimal(10,2)"),
    Col("discount_pct", "byte255"), Col("discount_amount", "decimal(10,2)"),
    Col("sales_amount", "decimal(12,2)"), Col("cost_amount", "decimal(12,2)"), Col("profit", "decimal(12,2)"),
    Col("ship_days", "byte255"),
)

# Raw feed lines are held to more: date keys denote real dates, quantities are not negative.
FEED_KINDS = {"order_date_key": "date_key", "ship_date_key": "date_key", "quantity": "count"}
FEED_COLUMNS = tuple(replace(c, kind=FEED_KINDS.get(c.name, c.kind)) for c in FACT_COLUMNS)

TABLES = {
    "dim_product": (Col("product_key", "long"), Col("product_name", "text", 100), Col("category", "text", 50),
                    Col("unit_price", "decimal(10,2)")),
    "dim_customer": (Col("customer_key", "long"), Col("customer_name", "text", 100), Col("segment", "text", 50),
                     Col("region", "text", 50), Col("city", "text", 50)),
    "dim_date": (Col("date_key", "int"), Col("full_date", "date"), Col("day", "byte255"),
                 Col("month", "byte255"), Col("year", "short"), Col("month_name", "text", 15),
                 Col("day_name", "text", 10), Col("quarter", "byte255"), Col("is_weekday", "boolean")),
    "dim_ship_mode": (Col("ship_mode_key", "int"), Col("ship_mode", "text", 30)),
    "fact_sales": FACT_COLUMNS,
}

# Load order: dimensions before the fact that references them.
LOAD_ORDER = ("dim_product", "dim_customer", "dim_date", "dim_ship_mode", "fact_sales")


def schema_of(table: str) -> T.StructType:
    return T.StructType([T.StructField(c.name, c.spark_type, True) for c in TABLES[table]])
