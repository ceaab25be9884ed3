"""Joining cleansed dimension attributes onto fact rows.

Each helper projects the dimension to the key and the attributes a query
needs (so the Parquet scan reads only those columns), cleanses the text
once on the small side, and joins on the key.  ``how="inner"`` drops fact
rows with a null or unmatched key; ``how="left"`` keeps them with null
attributes (the blank member of a report).  Dimensions whose size was
proven small are broadcast, so the fact is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.functions import canonical_segment, strip_spaces
from salesstar.star import Star

_TRIMMED = ("category", "product_name", "customer_name", "region", "city")


def cleansed(attr: str) -> Column:
    """Dimension attribute as the reports show it: outer spaces removed,
    segment in its canonical spelling, other columns unchanged."""
    if attr == "segment":
        return canonical_segment(attr).alias(attr)
    if attr in _TRIMMED:
        return strip_spaces(attr).alias(attr)
    return F.col(attr)


def _join(star: Star, name: str, fact: DataFrame, fact_key: str, dim_key: str,
          attrs, how: str) -> DataFrame:
    dim = getattr(star, name).select(F.col(dim_key).alias("_dim_key"), *(cleansed(a) for a in attrs))
    dim = star.small(name, dim)
    return fact.join(dim, fact[fact_key] == dim["_dim_key"], how).drop("_dim_key")


def with_product(star: Star, fact: DataFrame, attrs=("category",), how="inner") -> DataFrame:
    return _join(star, "product", fact, "product_key", "product_key", attrs, how)


def with_customer(star: Star, fact: DataFrame, attrs=("region",), how="inner") -> DataFrame:
    return _join(star, "customer", fact, "customer_key", "customer_key", attrs, how)


def with_date(star: Star, fact: DataFrame, attrs=("year", "month"), how="inner",
              key: str = "order_date_key") -> DataFrame:
    """Calendar attributes of the fact's ``key`` (order date by default, or ship date)."""
    return _join(star, "date", fact, key, "date_key", attrs, how)


def semi_join(star: Star, fact: DataFrame, name: str, fact_key: str, dim_key: str,
              condition: Column | None = None) -> DataFrame:
    """Fact rows whose key matches a dimension row satisfying ``condition``."""
    dim = getattr(star, name)
    if condition is not None:
        dim = dim.where(condition)
    dim = star.small(name, dim.select(F.col(dim_key).alias("_dim_key")))
    return fact.join(dim, fact[fact_key] == dim["_dim_key"], "left_semi")
