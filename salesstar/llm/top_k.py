"""Exact search for the largest inner products.

Vectors are dealt into shards of bounded size, and each shard keeps its vectors
in a ball tree.  A query's inner product with any vector of a ball is at most
its product with the centre plus its length times the radius.  Queries go down
the tree together, more promising balls first, and leave where this bound is
below their current k-th score.  A first pass over one shard finds a k-th
score for each query; the search of all other shards starts from it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesstar.session import checkpoint_root

LEAF = 128
SHARD_ROWS = 20_000
QUERY_ROWS = 5_000
NONE = np.iinfo(np.int64).min


class Ball:
    """A ball around ``rows`` of ``vectors``, halved until few rows are left."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        own = vectors[rows]
        self.centre = own.mean(0)
        self.radius = float(np.sqrt(((own - self.centre) ** 2).sum(1).max()))
        self.rows, self.halves = rows, []
        if len(rows) > LEAF:
            # Halve between two far points.
            one = own[((own - self.centre) ** 2).sum(1).argmax()]
            other = own[((own - one) ** 2).sum(1).argmax()]
            along = np.argsort(own @ (other - one), kind="stable")
            middle = len(rows) // 2
            self.halves = [Ball(vectors, rows[along[:middle]]), Ball(vectors, rows[along[middle:]])]


class Search:
    """The k best candidates of each query so far."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray):
        """``least``: a score that the k-th best is known to reach, per query."""
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
        self.least = least.astype(np.float64)
        self.scores = np.full((len(queries), k), NONE, np.int64)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max, np.int64)

    def bound(self, ball: Ball, active: np.ndarray) -> np.ndarray:
        reach = self.queries[active] @ ball.centre + self.lengths[active] * ball.radius
        return reach + 1e-9 * np.abs(reach) + 1e-6  # rounding never hides a candidate

    def visit(self, ball: Ball, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        active = active[self.bound(ball, active) >= self.least[active]]
        if not len(active):
            return
        for half in sorted(ball.halves, key=lambda h: -self.bound(h, active).sum()):
            self.visit(half, active, ids, vectors)
        if not ball.halves:
            self._score(active, ids[ball.rows], vectors[ball.rows])

    def _score(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        products = (self.queries[active] @ vectors.T).astype(np.int64)
        products[self.query_ids[active][:, None] == ids[None, :]] = NONE
        scores = np.concatenate((self.scores[active], products), 1)
        named = np.concatenate((self.ids[active], np.broadcast_to(ids, products.shape)), 1)
        order = np.lexsort((named, ~scores), axis=-1)[:, :self.k]
        self.scores[active] = np.take_along_axis(scores, order, 1)
        self.ids[active] = np.take_along_axis(named, order, 1)
        kth = self.scores[active, -1]
        self.least[active] = np.maximum(self.least[active], np.where(kth == NONE, -np.inf, kth.astype(np.float64)))


def _search_shard(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        # Products of whole numbers are exact in double precision below 2**53.
        vectors = np.stack(shard["vector"].to_numpy()).astype(np.float64)
        asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        search = Search(queries["id"].to_numpy(), asked, k, queries["least"].fillna(-np.inf).to_numpy(np.float64))
        search.visit(Ball(vectors, np.arange(len(vectors))), np.arange(len(asked)), shard["id"].to_numpy(), vectors)
        row, place = np.nonzero(search.scores != NONE)
        return pd.DataFrame({"query_id": search.query_ids[row], "vec_id": search.ids[row, place],
                             "score": search.scores[row, place]})
    return run


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` holds ``id`` (bigint) and ``vector`` (array<bigint>, inner
    products below 2**53); rows for which the expression ``is_query`` is true
    are queries, and every row but the query's own is a candidate.  Ties go to
    the smaller id; fewer candidates than ``k`` are all returned.  Rows with a
    null id or vector, and empty vectors, take no part; of several rows with one
    id the smallest vector counts; vectors of different lengths are not compared.
    """
    checkpoint_root(vectors.sparkSession)
    known = (vectors.filter("id is not null and size(vector) > 0").groupBy("id").agg(F.min("vector").alias("vector"))
             .withColumn("size", F.size("vector")).checkpoint())
    counts = known.agg(F.count("*").alias("n"), F.count_if(F.expr(is_query)).alias("queries")).first()
    n_shards, n_blocks = counts["n"] // SHARD_ROWS + 1, counts["queries"] // QUERY_ROWS + 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    keys = ["size", "shard", "block"]
    shards = known.select("id", "vector", "size", dealt(n_shards).alias("shard"),
                          F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    queries = known.filter(is_query).withColumn("block", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(n_blocks)).cast("int"))
    first = F.col("block") % n_shards
    result = "query_id bigint, vec_id bigint, score bigint"

    def search(asked: DataFrame) -> DataFrame:
        # New names for the same columns: both sides come from one table.
        asked = asked.select(*(F.col(c).alias(c) for c in ("id", "vector", "least", *keys)))
        return shards.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search_shard(k), result)

    near = search(queries.withColumn("least", F.lit(None).cast("double")).withColumn("shard", first))
    if n_shards > 1:
        near = near.checkpoint()
        reached = near.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") == k, F.min("score")).cast("double").alias("least"))
        others = F.filter(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda shard: shard != first)
        near = near.union(search(queries.join(reached, "id", "left").withColumn("shard", F.explode(others))))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
