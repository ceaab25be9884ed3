"""Comparison of Spark results with DuckDB reference SQL over the same files."""

import decimal
import math

import duckdb

TABLES = ("fact_sales", "dim_date", "dim_product", "dim_customer", "dim_ship_mode", "fact_sales_feed")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return float(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else ((1, round(x, 3)) if isinstance(x, float) else (2, str(x)))
                 for x in row)


def rows_equal(spark_rows, duck_rows):
    """None when the two row multisets agree (floats to 1e-9 relative), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"width {x} != {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None
