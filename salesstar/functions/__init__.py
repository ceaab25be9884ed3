"""Column expressions shared by the queries.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from salesstar.functions.text import strip_spaces, canonical_segment, CANONICAL_SEGMENTS
from salesstar.functions.numeric import (
    safe_ratio, pct_change, round_pct, round_div, share_pct, to_double,
)
from salesstar.functions.dates import key_to_date, date_to_key, add_days_to_key, keys_in_years
from salesstar.functions.flags import (
    risk_flag, margin_pct, ship_speed_bucket, margin_band, line_amounts, RISK_FLAGS,
)

__all__ = [
    "strip_spaces", "canonical_segment", "CANONICAL_SEGMENTS",
    "safe_ratio", "pct_change", "round_pct", "round_div", "share_pct", "to_double",
    "key_to_date", "date_to_key", "add_days_to_key", "keys_in_years",
    "risk_flag", "margin_pct", "ship_speed_bucket", "margin_band", "line_amounts", "RISK_FLAGS",
]
