"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is summed up by the tasks in whole numbers, so it is exact and the
same on every run.  Its eigenvectors are first found in single precision, then
corrected by the iteration of Ogita and Aishima: a few matrix products in extended
precision, each of which about doubles the right digits.  Eigenvalues too close for
that iteration are told apart by solving again within the space they share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.columns import add_columns
from salesstar.session import run_folder

MOST_CORRECTIONS = 30
# Corrections below this no longer show in double precision.
FINE = 1e-18


# ------------------------------------------------------------ eigenvectors

def _separated(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, apart: float) -> np.ndarray:
    """``vectors`` turned within each run of eigenvalues less than ``apart`` from the next,
    so that they fit the matrix there too."""
    turned = vectors.copy()
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > apart) + 1):
        if len(cluster) > 1:
            own = vectors[:, cluster]
            # Without their common size, small differences between the values keep all digits.
            small = own.T @ (matrix @ own - values[cluster].mean() * own)
            scale = np.abs(small).max() or 1
            turned[:, cluster] = own @ np.linalg.eigh((small / scale).astype(np.float64))[1].astype(own.dtype)
    return turned


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns,
    both to the precision of ``float64``."""
    scale = np.abs(matrix).max(initial=0) or 1
    matrix = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    unit, last = np.eye(len(matrix), dtype=np.longdouble), np.inf
    for step in range(MOST_CORRECTIONS):
        skew = unit - vectors.T @ vectors
        turned = vectors.T @ (matrix @ vectors)
        values = np.diag(turned) / (1 - np.diag(skew))
        wrong = np.linalg.norm((turned - np.diag(values)).astype(np.float64)) + np.linalg.norm(skew.astype(np.float64))
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= 2 * wrong
        change = np.where(near, skew / 2, (turned + values[None, :] * skew) / np.where(near, 1, gaps))
        vectors = vectors + vectors @ change
        moved = np.abs(change).max(initial=0)
        if moved < FINE or step > 2 and moved > last / 2:
            break
        last = moved
        vectors = _separated(matrix, vectors, values, 2 * wrong)
    for _ in range(2):  # large corrections between close values leave angles a little off
        vectors = vectors + vectors @ (unit - vectors.T @ vectors) / 2
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), vectors[:, order].astype(np.float64)


# ------------------------------------------------------------ sums over all tasks

def _total(vectors: DataFrame, number: str, make: Callable[[np.ndarray], np.ndarray], rows: int) -> np.ndarray:
    """The sum of the matrices that ``make`` gives for blocks of vectors.

    ``number`` is bigint or double.  Each task adds up its own; rows of the matrix are
    summed over the tasks apart from each other, and only the total reaches the driver.
    """
    kind = np.int64 if number == "bigint" else np.float64

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for batch in batches:
            if len(batch):
                block = make(batch.column(0).flatten().to_numpy().reshape(len(batch), -1)).astype(kind)
                total = block if total is None else total + block
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(rows), pa.int32()), pa.array(list(total))], ["row", "sums"])

    def join(parts: pa.Table) -> pa.Table:
        total = parts.column("sums").combine_chunks().flatten().to_numpy().reshape(len(parts), -1).sum(0)
        return pa.table({"row": parts.column("row")[:1], "sums": pa.array([total])})

    fields = f"row int, sums array<{number}>"
    summed = vectors.select("vector").mapInArrow(add_up, fields).groupBy("row").applyInArrow(join, fields).collect()
    return np.array([row["sums"] for row in sorted(summed, key=lambda row: row["row"])], kind)


@dataclass
class Whitening:
    """How to whiten vectors, as found from ``n`` distinct ones with the sums ``sums``."""
    n: int
    sums: np.ndarray
    variances: np.ndarray       # of the components, falling
    components: np.ndarray      # one per column
    total_variance: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` less their mean; the difference is taken in whole numbers and rounded once."""
        whole, rest = self.sums // self.n, self.sums % self.n
        return ((vectors - whole) * self.n - rest) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def fit(vectors: DataFrame, most_components: int = 16) -> Whitening | None:
    """The whitening of the distinct vectors in column ``vector`` (array<bigint>).

    Vectors of fractions are scaled and rounded beforehand.  Null and empty vectors and
    those with nulls take no part, nor do those of another length than most distinct
    ones.  Components without variance are left out; null if none is left.
    """
    stored = f"{run_folder(vectors.sparkSession, 'whitening')}/distinct"
    (vectors.select("vector").filter("size(vector) > 0 and forall(vector, x -> x is not null)").distinct()
     .write.parquet(stored))
    distinct = vectors.sparkSession.read.parquet(stored)
    lengths = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    n, size = lengths["count"], lengths["size"]
    distinct = distinct.filter(F.size("vector") == size)
    sums = _total(distinct, "bigint", lambda block: block.sum(0, keepdims=True), 1)[0]
    whole, rest = sums // n, (sums % n).astype(np.longdouble) / n

    def products(block: np.ndarray) -> np.ndarray:
        # Whole numbers: exact in double precision as long as a block's sums stay below 2**53.
        own = (block - whole).astype(np.float64)
        return own.T @ own

    covariance = _total(distinct, "bigint", products, size).astype(np.longdouble) / n - np.outer(rest, rest)
    variances, components = eigenvectors(covariance)
    kept = min(most_components, int((variances > variances[0] * size * np.finfo(np.float64).eps).sum()))
    if not kept:
        return None
    found = Whitening(n, sums, variances[:kept], components[:, :kept], float(np.trace(covariance)))

    def whitened_products(block: np.ndarray) -> np.ndarray:
        own = found.whitened(block)
        return own.T @ own

    found.identity_error = float(np.abs(_total(distinct, "double", whitened_products, kept) / n - np.eye(kept)).max())
    return found


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` (array<double>, one number per component) for column ``vector``.

    It is null where the vector is null, holds nulls or has another length than
    those fitted.  A column of that name is replaced, all others stay.
    """
    size = len(whitening.sums)

    def make() -> Callable[[list], dict[str, pa.Array]]:
        def run(rows: list) -> dict[str, pa.Array]:
            sound = [i for i, row in enumerate(rows) if row is not None and len(row) == size and None not in row]
            made: list = [None] * len(rows)
            if sound:
                for i, row in zip(sound, whitening.whitened(np.array([rows[i] for i in sound], np.int64))):
                    made[i] = row
            return {"whitened": pa.array(made, pa.list_(pa.float64()))}
        return run

    return add_columns(vectors, "vector", "whitened array<double>", make)
