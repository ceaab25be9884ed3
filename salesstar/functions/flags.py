"""Row-level business flags and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk flag labels, most severe rule first.
RISK_FLAGS = ("High Discount Risk", "Loss Order", "Late Shipment Risk", "Normal")

# Ship speed labels; the uneven spacing is part of the published labels.
SPEED_FAST = "Fast  (1-2 days)"
SPEED_NORMAL = "Normal (3-4 days)"
SPEED_SLOW = "Slow   (5-6 days)"
SPEED_VERY_SLOW = "Very Slow (7+ days)"


def risk_flag(discount_at_least: int = 20, late_days_at_least: int = 6,
              discount="discount_pct", profit="profit", ship_days="ship_days") -> Column:
    """One exclusive flag per line: the first rule that applies wins."""
    return (F.when(F.col(discount) >= discount_at_least, F.lit(RISK_FLAGS[0]))
            .when(F.col(profit) < 0, F.lit(RISK_FLAGS[1]))
            .when(F.col(ship_days) >= late_days_at_least, F.lit(RISK_FLAGS[2]))
            .otherwise(F.lit(RISK_FLAGS[3])))


def margin_pct(on_zero_sales, profit="profit", sales="sales_amount", places: int = 2) -> Column:
    """Line margin ``profit / sales * 100`` rounded half away from zero.

    ``on_zero_sales`` is the value for zero sales (the risk view shows 0,
    the wide view null); null sales give null.
    """
    p, s = F.col(profit), F.col(sales)
    exact = p / s * F.lit(100).cast("decimal(3,0)")
    zero = F.lit(on_zero_sales).cast("double") if on_zero_sales is not None else F.lit(None).cast("double")
    return (F.when(s.isNull(), F.lit(None).cast("double"))
            .when(s == 0, zero)
            .otherwise(F.round(exact, places).cast("double")))


def ship_speed_bucket(ship_days="ship_days") -> Column:
    d = F.col(ship_days)
    return (F.when(d <= 2, F.lit(SPEED_FAST))
            .when(d <= 4, F.lit(SPEED_NORMAL))
            .when(d <= 6, F.lit(SPEED_SLOW))
            .otherwise(F.lit(SPEED_VERY_SLOW)))


def margin_band(margin: Column) -> Column:
    """Traffic light for a margin in percent: Green above 20, Yellow 10-20, else Red."""
    return (F.when(margin > 20, F.lit("Green"))
            .when((margin >= 10) & (margin <= 20), F.lit("Yellow"))
            .otherwise(F.lit("Red")))


def line_amounts(cost_ratio: Column, price="unit_price", pct="discount_pct", qty="quantity") -> dict:
    """The derived money columns of an order line, each rounded to 2 places
    half away from zero: per-unit discount = price x pct / 100; sales =
    (price - discount) x quantity; cost = price x quantity x ``cost_ratio``;
    profit = sales - cost.  Returns ``{column: expression}``."""
    discount = F.round(F.col(price) * F.col(pct) / F.lit(100), 2).cast("decimal(10,2)")
    sales = F.round((F.col(price) - discount) * F.col(qty), 2).cast("decimal(12,2)")
    cost = F.round(F.col(price) * F.col(qty) * cost_ratio, 2).cast("decimal(12,2)")
    return {"discount_amount": discount, "sales_amount": sales, "cost_amount": cost,
            "profit": (sales - cost).cast("decimal(12,2)")}
