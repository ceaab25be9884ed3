"""Ratio and percentage expressions with the report's blank rules.

Money stays decimal until the final ratio.  Rounded results are rounded in
decimal arithmetic, half away from zero, and only then turned into doubles,
so a value that lies exactly on a half rounds as exact arithmetic says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONEY = "decimal(24,2)"


def _hundred() -> Column:
    return F.lit(100).cast("decimal(3,0)")


def to_double(c: Column) -> Column:
    return c.cast("double")


def safe_ratio(num: Column, den: Column, on_zero=0.0, scale: float = 1.0) -> Column:
    """``num / den * scale`` as a double; ``on_zero`` when ``den`` is 0 or null.

    A null numerator gives null unless the denominator already decided.
    """
    value = num.cast("double") / den.cast("double")
    if scale != 1.0:
        value = value * F.lit(scale)
    fallback = F.lit(on_zero).cast("double") if on_zero is not None else F.lit(None).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(value)


def round_div(num: Column, den: Column, places: int = 2, on_zero=None) -> Column:
    """``num / den`` rounded half away from zero from the exact decimal value."""
    fallback = F.lit(on_zero).cast("double") if on_zero is not None else F.lit(None).cast("double")
    exact = num.cast(_MONEY) / den.cast(_MONEY)
    return F.when(den.isNull() | (den == 0), fallback).otherwise(F.round(exact, places).cast("double"))


def round_pct(num: Column, den: Column, places: int = 2, on_zero=None) -> Column:
    """``num / den * 100`` rounded half away from zero from the exact decimal value.

    Inputs are money (2 places) or counts.  Both sides are brought to
    ``decimal(24,2)`` and divided before the scaling by 100, so Spark's
    decimal quotient keeps 14 fractional digits for the rounding (wider
    inputs, such as sums of sums, would leave only 6 and round twice).
    """
    exact = num.cast(_MONEY) / den.cast(_MONEY) * _hundred()
    fallback = F.lit(on_zero).cast("double") if on_zero is not None else F.lit(None).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(
        F.round(exact, places).cast("double"))


def pct_change(cur: Column, prev: Column, places: int | None = 2,
               null_current_as_zero: bool = False, on_zero=None) -> Column:
    """Growth of ``cur`` over ``prev`` in percent.

    ``places`` rounds half away from zero from the exact value (``None``
    leaves it unrounded).  ``on_zero`` is returned when ``prev`` is null or 0.
    With ``null_current_as_zero`` a missing current value counts as 0, so a
    period with only a prior value reads -100.
    """
    c = F.coalesce(cur, F.lit(0)) if null_current_as_zero else cur
    if places is None:
        return safe_ratio(c - prev, prev, on_zero=on_zero, scale=100.0)
    return round_pct(c - prev, prev, places, on_zero=on_zero)


def share_pct(part: Column, whole: Column, places: int | None = None, on_zero=0.0) -> Column:
    """``part * 100 / whole``; rounded when ``places`` is given."""
    if places is None:
        return safe_ratio(part, whole, on_zero=on_zero, scale=100.0)
    return round_pct(part, whole, places, on_zero=on_zero)
