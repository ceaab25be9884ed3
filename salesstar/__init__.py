"""salesstar: retail order star-schema analytics on Apache Spark.

The package loads, validates and cleanses a star of order lines
(``fact_sales``) and its dimensions (``dim_date``, ``dim_product``,
``dim_customer``, ``dim_ship_mode``), ingests a raw text order feed in batch
or as a stream, and computes the analytical queries, report measures and
report datasets built on that star.  Every operation is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
plans, prunes and pushes down the whole job.

Layout:

* ``functions``  column expressions (text cleansing, flags, safe ratios, dates)
* ``sources``    reading and writing the star and the feed, schema enforcement
* ``operators``  reusable relational building blocks (size-checked dimension
                 joins, deduplication, calendar spines, approximate aggregates)
* ``plans``      the analytical queries and report datasets
* ``streaming``  Structured Streaming jobs over the order feed
* ``jobs``       entry points taking ``(spark, star_path)``
"""

from salesstar.star import Star, read_star

__all__ = ["Star", "read_star"]
