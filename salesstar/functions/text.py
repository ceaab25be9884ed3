"""Text cleansing expressions for dimension attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four customer segments the report knows, in their one accepted spelling.
CANONICAL_SEGMENTS = ("Consumer", "Corporate", "Home Office", "Small Business")


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only.

    Tabs, no-break spaces and inner spaces stay, as do accents and case.
    Spark's ``trim`` strips exactly the ASCII space, which is the rule here.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def canonical_segment(col: Column | str, canonical=CANONICAL_SEGMENTS) -> Column:
    """Trim, then map any casing of a canonical segment to its spelling.

    Values outside the list (for example ``Government``) pass through trimmed
    and otherwise unchanged; nulls stay null.
    """
    trimmed = strip_spaces(col)
    expr = None
    for label in canonical:
        cond = F.upper(trimmed) == F.lit(label.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(trimmed) if expr is not None else trimmed
