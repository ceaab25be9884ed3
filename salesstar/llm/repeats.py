"""Byte strings that occur more than once in a corpus.

The question a suffix array answers - which positions start a string of
``length`` bytes that starts elsewhere too - is answered one suffix bucket at a
time, without all suffixes ever lying side by side:

* A cover sample of positions is chosen by content: in every window of
  ``length`` bytes, the ``GRAM``-byte string with the least hash.  Equal windows
  contain a sampled position at the same offset, which is what a difference
  cover provides, at under 2 % of all positions.
* Sampled positions are dealt into buckets by the rank (hash) of the string
  there, and each bucket is sorted by the whole stretch of text whose windows
  are covered by the position.  Neighbours that agree settle all windows of the
  stretch; positions alone in their bucket settle them too.
* What is left lies at the edges of repeated passages.  Only its windows are
  sorted one by one.

Sorted buckets are read as streams, so memory does not depend on their size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.columns import add_columns
from salesstar.llm.decontaminate import merged_runs
from salesstar.session import checkpoint_root

GRAM = 64
GROUP_BYTES = 1_000_000
BASES = (0x9E3779B97F4A7C15 | 5, 0xD1B54A32D192ED03 | 5)  # odd, so that they have inverses mod 2**64
SETTLED, EDGE, BOTH = 1, 2, 3


class RollingHash:
    """Hashes of any substrings of a text, from running sums mod 2**64."""

    def __init__(self, base: int):
        self.letters = np.random.default_rng(base & 0xFFFF).integers(1, 2**63, 256, dtype=np.uint64)
        self.steps = np.array([base, pow(base, -1, 2**64)], np.uint64)
        self.powers = np.ones((2, 1), np.uint64)

    def sums(self, text: np.ndarray) -> np.ndarray:
        while self.powers.shape[1] <= len(text):
            # Double the table: the second half is the first times one more power.
            factor = self.powers[:, -1:] * self.steps[:, None]
            self.powers = np.concatenate((self.powers, self.powers * factor), 1)
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.letters[text] * self.powers[0, :len(text)])))

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (sums[end] - sums[start]) * self.powers[1, start]
        return scramble(raw)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def cover(texts: list[bytes], length: int, hashing: RollingHash) -> tuple[np.ndarray, ...]:
    """Sampled positions of some texts: number of the text, bucket, stretch, first and last window covered."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    n_windows = len(text) - length + 1
    if n_windows < 1:
        return tuple(np.zeros((5, 0), np.int64))
    sums = hashing.sums(text)
    n = len(text) - GRAM + 1
    grams = scramble((sums[GRAM:] - sums[:n]) * hashing.powers[1, :n])
    # Hash above, position below: the least is the leftmost of the lowest hashes.
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n_windows], least[width - span:][:n_windows])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # The last windows of each text would run into the next one.
    inside = np.zeros(n_windows + 1, np.int32)
    whole = sizes >= length
    np.add.at(inside, offsets[:-1][whole], 1)
    np.add.at(inside, (offsets[1:] - length + 1)[whole], -1)
    inside = np.cumsum(inside[:-1]) > 0
    change = np.concatenate(([True], at[1:] != at[:-1]))
    before = np.concatenate(([False], inside[:-1]))
    first = np.flatnonzero(inside & (change | ~before))
    after = np.concatenate((inside[1:], [False]))
    last = np.flatnonzero(inside & (np.concatenate((change[1:], [True])) | ~after))
    stretch = hashing.of(sums, first, last + length) + (at[first] - first).astype(np.uint64)
    number = np.searchsorted(offsets, first, "right") - 1
    return number, grams[at[first]], stretch, first - offsets[number], last - offsets[number]


def _grouped(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of a batch as bytes, in groups of about ``GROUP_BYTES``, with the number of the first."""
    group, held, first = [], 0, 0
    for i, text in enumerate(batch.column(column).to_pylist()):
        group.append((text or "").encode("utf-8", "surrogatepass"))
        held += len(group[-1])
        if held >= GROUP_BYTES:
            yield first, group
            group, held, first = [], 0, i + 1
    if group:
        yield first, group


def _sample(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = RollingHash(BASES[0])
        for batch in batches:
            documents = batch.column(0).to_numpy(zero_copy_only=False)
            for start, texts in _grouped(batch, 1):
                number, bucket, stretch, first, last = cover(texts, length, hashing)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(stretch.view(np.int64)),
                     pa.array(documents[start + number]), pa.array(first << 8 | (last - first))],
                    ["bucket", "stretch", "document", "place"])
    return run


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows sorted by their first two columns, with flags that compare each row with those around it.

    Yields the columns and: shares a bucket, equals a neighbour, is the last of
    its equals, has other content in its bucket.
    """
    held, previous, opening = None, None, None
    for batch in batches:
        columns = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        held = columns if held is None else np.concatenate((held, columns), 1)
        if held.shape[1] > 1:
            # The last row waits for the one after it.
            yield _compare(held[:, :-1], previous, held[:, -1], opening)
            opening = _opening(held[:, :-1], previous, opening)
            previous, held = held[:, -2], held[:, -1:]
    if held is not None and held.shape[1]:
        yield _compare(held, previous, None, opening)


def _opening(rows: np.ndarray, previous: np.ndarray | None, opening: int | None) -> int:
    """Second column of the first row of the bucket that the last row is in."""
    start = np.searchsorted(rows[0], rows[0, -1])
    return opening if start == 0 and previous is not None and previous[0] == rows[0, 0] else rows[1, start]


def _compare(rows: np.ndarray, previous: np.ndarray | None, following: np.ndarray | None, opening: int | None):
    bucket, content = rows[0], rows[1]
    n = len(bucket)
    same_bucket, equal = np.zeros(n + 1, bool), np.zeros(n + 1, bool)  # row i with row i - 1
    same_bucket[1:n] = bucket[1:] == bucket[:-1]
    equal[1:n] = same_bucket[1:n] & (content[1:] == content[:-1])
    for place, (row, other) in ((0, (rows[:, 0], previous)), (n, (rows[:, -1], following))):
        if other is not None:
            same_bucket[place] = row[0] == other[0]
            equal[place] = same_bucket[place] and row[1] == other[1]
    starts = np.maximum.accumulate(np.where(same_bucket[:-1], 0, np.arange(n)))
    openings = content[starts]
    if same_bucket[0]:
        openings[starts == 0] = opening
    others = (openings != content) | (same_bucket[1:] & ~equal[1:])
    return rows, same_bucket[:-1] | same_bucket[1:], equal[:-1] | equal[1:], ~equal[1:], others


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sampled positions whose bucket has several, and whether their windows are settled."""
    for rows, shared, equal, last, others in _neighbours(batches):
        # One of several equal stretches stands for them where its bucket has edges.
        kind = np.where(equal, np.where(last & others, BOTH, SETTLED), EDGE)
        yield pa.RecordBatch.from_arrays([pa.array(rows[2][shared]), pa.array(rows[3][shared]), pa.array(kind[shared])],
                                         ["document", "place", "kind"])


def _edge_windows(length: int):
    """Two hashes of each window that an edge position covers.

    Windows that repeat among the documents at hand are known to repeat: one of
    each goes on to its bucket, and all are reported as pairs of rows in a
    bucket of their own.  So a passage that very many documents share does not
    fill one bucket.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashings = [RollingHash(base) for base in BASES]
        for batch in batches:
            parts = [_windows_of(*row, length, hashings) for row in zip(
                *(batch.column(c).to_pylist() for c in ("document", "text", "places")))]
            if parts:
                yield from map(_rows, _known_apart(*np.concatenate(parts, 1)))
    return run


def _windows_of(document: int, text: str, places: list[int], length: int, hashings: list[RollingHash]) -> np.ndarray:
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    packed = np.array(places, np.int64)
    sizes = (packed & 255) + 1
    start = np.repeat(packed >> 8, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = [h.of(h.sums(raw), start, start + length).view(np.int64) for h in hashings]
    return np.stack([*hashes, np.full(len(start), document), start << 8])


def _known_apart(one: np.ndarray, two: np.ndarray, document: np.ndarray, place: np.ndarray) -> Iterator[tuple]:
    """One row of each distinct window, and those that repeat here as runs, each twice."""
    order = np.lexsort((two, one))
    equal = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
    first = order[np.concatenate(([True], ~equal))]
    yield one[first], two[first], document[first], place[first]
    known = np.zeros(len(one), bool)
    known[order] = np.concatenate((equal, [False])) | np.concatenate(([False], equal))
    document, start = document[known], place[known] >> 8
    in_order = np.lexsort((start, document))
    document, start = document[in_order], start[in_order]
    if len(start):
        # Runs of neighbouring windows, cut where a place could not hold more.
        joined = (document[1:] == document[:-1]) & (start[1:] - start[:-1] <= 1) & (start[1:] >> 7 == start[:-1] >> 7)
        begins = np.flatnonzero(np.concatenate(([True], ~joined)))
        ends = np.append(begins[1:], len(start)) - 1
        document, place = document[begins], start[begins] << 8 | (start[ends] - start[begins])
        own = scramble(document.view(np.uint64) + place.view(np.uint64)).view(np.int64)
        yield tuple(np.repeat(column, 2) for column in (own, document, document, place))


def _rows(columns: Iterable[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "stretch", "document", "place"])


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, equal, _, _ in _neighbours(batches):
        yield pa.RecordBatch.from_arrays([pa.array(rows[2][equal]), pa.array(rows[3][equal])], ["document", "place"])


ROWS = "bucket bigint, stretch bigint, document bigint, place bigint"


def _sorted(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket", "stretch")


def with_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``id``, ``text`` and ``repeats`` of every document.

    ``repeats`` holds the (start, end) of the maximal runs of UTF-8 bytes that
    are covered by strings of ``length`` bytes found more than once in the
    corpus, within one document or not; matches do not cross documents.  Null
    and short texts have none; of repeated rows each counts as a document.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.xxhash64(doc_id, text).alias("document"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    settled = _sorted(rows.select("document", "text").mapInArrow(_sample(length), ROWS)).mapInArrow(
        _settle, "document bigint, place bigint, kind bigint").checkpoint()
    edges = settled.filter(F.col("kind") != SETTLED).groupBy("document").agg(F.collect_set("place").alias("places"))
    windows = rows.join(edges, "document").mapInArrow(_edge_windows(length), ROWS)
    found = settled.filter(F.col("kind") != EDGE).select("document", "place").union(
        _sorted(windows).mapInArrow(_repeated, "document bigint, place bigint"))
    places = found.groupBy("document").agg(F.collect_set("place").alias("places"))

    def make():
        def compute(lists: list) -> dict[str, pa.Array]:
            runs = [merged_runs([[p >> 8, (p >> 8) + (p & 255) + length] for p in places or []]) for places in lists]
            return {"repeats": pa.array(runs, pa.list_(pa.list_(pa.int64())))}
        return compute
    return add_columns(rows.join(places, "document", "left").drop("document"), "places",
                       "repeats array<array<bigint>>", make, keep_source=False)


def kept_bytes(text: str | None, repeats: list[list[int]]) -> bytes:
    """UTF-8 bytes of ``text`` outside of ``repeats``."""
    raw, at, kept = (text or "").encode("utf-8", "surrogatepass"), 0, []
    for start, end in repeats:
        kept.append(raw[at:start])
        at = end
    return b"".join(kept) + raw[at:]


def removal_digests(docs: DataFrame) -> DataFrame:
    """``docs`` (from ``with_repeats``) with byte counts and the digest of what stays once repeats are removed."""
    def make():
        def compute(rows: list) -> dict[str, pa.Array]:
            sizes = [len((r["text"] or "").encode("utf-8", "surrogatepass")) for r in rows]
            removed = [sum(end - start for start, end in r["repeats"]) for r in rows]
            digests = [hashlib.sha256(kept_bytes(r["text"], r["repeats"])).hexdigest() for r in rows]
            return {"n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                    "n_spans": pa.array([len(r["repeats"]) for r in rows], pa.int64()),
                    "kept_sha256": pa.array(digests, pa.string())}
        return compute
    return add_columns(docs.select("id", F.struct("text", "repeats").alias("found")), "found",
                       "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", make,
                       keep_source=False)
