"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.session import checkpoint_root


def _lower_links(pairs: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``u`` to its smaller node ``v``."""
    return (pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .filter("u != v").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return _lower_links(both.filter("v > u").join(least, "u")
                        .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return _lower_links(links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .union(least.select("u", F.col("m").alias("v"))))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``u``, ``v`` bigint) but the roots.

    ``root`` is the smallest node that can be reached.  Links alternate
    between stars over larger and over smaller neighbours until they no longer
    change, in a number of steps that grows with the logarithm of the largest
    component.  Each step is checkpointed, so a lost executor repeats at most
    one step.  No links give no rows.
    """
    checkpoint_root(links.sparkSession)
    state = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).alias("state")
    links = _lower_links(links).checkpoint()
    seen = links.agg(state).first()["state"]
    while seen["n"]:
        links = _small_star(_large_star(links)).checkpoint()
        now = links.agg(state).first()["state"]
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
