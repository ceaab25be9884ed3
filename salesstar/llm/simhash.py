"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles.  Fingerprints that differ in few bits are linked, and linked
documents form one group.

Fingerprints within ``r`` bits agree exactly on at least two of ``r + 2``
bands, so they meet in a bucket of one of the band pairs.  Within a bucket
they are compared bit-sliced: bit ``b`` of all members lies in one plane, and
counters made of bitwise operations add up 64 distances per machine word.
Equal fingerprints are compared once however many documents share them, and a
bucket with too many members is split again by other bands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesstar.llm.columns import add_columns
from salesstar.llm.components import components
from salesstar.session import checkpoint_root

SEED = 42
BLOCK = 512
BYTE_LANES = np.uint64(0x0101010101010101)


def majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of ``hashes`` (none if empty)."""
    n = len(hashes)
    padded = np.zeros(-(-max(n, 1) // 255) * 255, np.uint64)
    padded[:n] = hashes
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        lanes = (padded >> np.uint64(bit)) & BYTE_LANES
        # Eight byte-wide counters per word: 255 ones cannot overflow them.
        counts[:, bit] = lanes.reshape(-1, 255).sum(1).view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts.ravel() > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = map(xxhash.xxh64_intdigest, [joined[a:b] for a, b in spans], repeat(SEED))
    return majority(np.fromiter(hashes, np.uint64, len(words) - width + 1))


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` without ``text``, with column ``fingerprint`` (bigint holding the 64 bits)."""
    def make():
        def compute(texts: list) -> dict[str, pa.Array]:
            bits = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            return {"fingerprint": pa.array(bits.view(np.int64))}
        return compute
    return add_columns(docs, text, "fingerprint bigint", make, keep_source=False)


def _planes(members: np.ndarray) -> np.ndarray:
    """Bit planes of ``members``: row b holds bit b of all, 64 members per word."""
    padded = np.zeros(-(-len(members) // 64) * 64, np.uint64)
    padded[:len(members)] = members
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(members: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(i, j)``, i < j, of members within ``radius`` bits, block by block."""
    planes = _planes(members)
    n_counters = (radius + 1).bit_length()
    for first in range(0, len(members), BLOCK):
        asked = members[first:first + BLOCK]
        columns = np.arange(first // 64, planes.shape[1])
        shape = (len(asked), len(columns))
        counters = [np.zeros(shape, np.uint64) for _ in range(n_counters)]
        beyond = np.zeros(shape, np.uint64)
        for bit in range(64):
            own = np.uint64(0) - ((asked >> np.uint64(bit)) & np.uint64(1))
            carry = planes[bit, columns][None, :] ^ own[:, None]
            for counter in counters:
                counter ^= carry
                carry = carry & ~counter
            beyond |= carry
            if bit % 8 == 7:
                beyond |= _exceeds(counters, radius)
                alive = ~(beyond == ~np.uint64(0)).all(0)
                if not alive.any():
                    break
                if not alive.all():
                    columns, beyond = columns[alive], beyond[:, alive]
                    counters = [c[:, alive] for c in counters]
        else:
            near = np.unpackbits(np.ascontiguousarray(~beyond).view(np.uint8), axis=1, bitorder="little")
            i, k = np.nonzero(near)
            j = columns[k // 64] * 64 + k % 64
            i = i + first
            keep = (i < j) & (j < len(members))
            yield i[keep], j[keep]


def _exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counters hold a number over ``radius``."""
    over, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for level in reversed(range(len(counters))):
        if radius >> level & 1:
            equal &= counters[level]
        else:
            over |= equal & counters[level]
            equal &= ~counters[level]
    return over


def _join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give both ends of every pair the smallest label of their group."""
    while len(i):
        a, b = labels[i], labels[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (shorter := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = shorter


def _bucket_links(radius: int):
    """Links of each bucket as a spanning star per group; rows come sorted by bucket."""
    def stars(members: np.ndarray) -> pa.RecordBatch:
        members = np.unique(members.view(np.uint64))
        labels = np.arange(len(members))
        for i, j in close_pairs(members, radius):
            _join_labels(labels, i, j)
        moved = labels != np.arange(len(members))
        return pa.RecordBatch.from_arrays([pa.array(members[moved].view(np.int64)),
                                           pa.array(members[labels[moved]].view(np.int64))], ["u", "v"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, members = np.zeros((2, 0), np.int64)
        waiting, held = [], 0
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy(zero_copy_only=False)))
            members = np.concatenate((members, batch.column(1).to_numpy(zero_copy_only=False)))
            # The last bucket may go on in the next batch.
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            # Many small buckets are compared at once: links found across them are links too.
            for part in _shared(keys[:whole], members[:whole]):
                waiting.append(part)
                held += len(part)
                if held >= BLOCK:
                    yield stars(np.concatenate(waiting))
                    waiting, held = [], 0
            keys, members = keys[whole:], members[whole:]
        if len(keys) > 1:
            waiting.append(members)
        if waiting:
            yield stars(np.concatenate(waiting))
    return run


def _shared(keys: np.ndarray, members: np.ndarray) -> Iterator[np.ndarray]:
    """Members of buckets with more than one, in runs of whole buckets."""
    if not len(keys):
        return
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    several = np.repeat(sizes > 1, sizes)
    members, sizes = members[several], sizes[sizes > 1]
    ends, cut = np.cumsum(sizes), 0
    while cut < len(members):
        stop = ends[min(np.searchsorted(ends, cut + BLOCK), len(ends) - 1)]
        yield members[cut:stop]
        cut = stop


def _band_keys(value: Column, bits: list[int], n_bands: int) -> list[Column]:
    """For each pair of bands of ``bits``, the pair's number and the bits' values."""
    width = -(-len(bits) // n_bands)
    bands = [bits[i:i + width] for i in range(0, len(bits), width)]
    keys = []
    for number, (a, b) in enumerate(combinations(bands, 2)):
        mask = sum(1 << bit for bit in a + b)
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return keys


def close_links(prints: DataFrame, radius: int = 2, bucket_rows: int = 20_000) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Not every close pair is returned, but every close pair is connected
    through returned links, each of them within ``radius`` bits or between
    members of one connected group.  Buckets of more than ``bucket_rows``
    fingerprints are split by the pairs of a second, interleaved set of bands:
    close members still meet in one of the parts, whose members agree on about
    three quarters of all bits.
    """
    value = F.col("fingerprint")
    keyed = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*_band_keys(value, list(range(64)), radius + 2))).alias("bucket"))
    large = keyed.groupBy("bucket").count().filter(F.col("count") > bucket_rows).select("bucket", F.lit(True).alias("large"))
    marked = keyed.join(large, "bucket", "left")
    interleaved = sorted(range(64), key=lambda bit: bit % (radius + 2))
    finer = F.transform(F.array(*_band_keys(value, interleaved, radius + 2)),
                        lambda key: F.xxhash64(F.col("bucket"), key))
    buckets = marked.select(F.explode(F.when(F.col("large"), finer).otherwise(F.array("bucket"))).alias("bucket"),
                            "fingerprint")
    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_bucket_links(radius), "u bigint, v bigint"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Per document its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over
    fingerprints that differ in at most ``radius`` bits.  Null and empty texts
    have fingerprint zero and are linked like any other; a repeated row is a
    document of its own; null ids are kept and never name a group unless all
    its ids are null; other columns are ignored; no documents give no rows.
    """
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprints(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")),
                               shingle_words=shingle_words).checkpoint()
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    roots = components(close_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    placed = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = placed.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The documents with the smallest id of each near-duplicate group, columns unchanged.

    Rows are told apart by id and text, so different texts under one id are
    judged separately and exact repeats of a row leave one row.
    """
    keys = [F.xxhash64(F.lit(0), doc_id).alias("id_key"), F.xxhash64(text).alias("text_key")]
    names = ["id_key", "text_key"]
    rows = docs.select(F.struct(F.col(doc_id), *keys).alias("row"), F.col(text).alias("text"))
    kept = (near_duplicates(rows, "row", "text", shingle_words, radius)
            .select("component_id.id_key", "component_id.text_key").distinct())
    first = F.row_number().over(W.partitionBy(*names).orderBy(*names))
    whole = docs.select(F.struct("*").alias("document"), *keys)
    return (whole.join(kept, names, "left_semi").withColumn("nth", first).filter("nth = 1")
            .select("document.*"))
