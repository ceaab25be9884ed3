"""Packing documents into training sequences of a fixed number of tokens.

How documents are combined depends on their lengths alone, and there are only as
many lengths as a sequence has tokens.  So the histogram of lengths is packed, not
the documents.  All patterns of two or three lengths that fill a sequence exactly
are enumerated, non-negative least squares finds how often to use each, and what
rounding leaves over goes where it fits best.  Documents then take their places by
their rank among those of equal length, each task on its own.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer, normalizers

from salesstar.session import run_folder

CAPACITY = 2048
END_OF_TEXT = 0
# Gradient steps of the fit: with fewer, more is left to packing by best fit.
STEPS = 250
# Most pieces of one length, about, that one task ranks at a time.
RANKED_ROWS = 10_000
# Token ids of words seen before, per Python process, and the longest word kept.
KNOWN_WORDS = 600_000
KNOWN_CHARS = 40
# New words that are encoded as one text, and texts whose words are in memory at a time.
WORDS_AT_ONCE = 500
TEXTS_AT_ONCE = 250
# Letters whose lower case is one letter of these again, and that no normal form changes.
LETTERS = "a-zA-ZÀ-ÖØ-öø-įı-ſ"
OTHER = re.compile(f"[^\\x00-\\x7f{LETTERS}]")

Pattern = tuple[int, ...]


# ------------------------------------------------------------ from lengths to patterns

def exact_patterns(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of two or three lengths that occur and add up to ``capacity``, longest
    first; a third length of 0 stands for none."""
    present = histogram > 0
    present[0] = True
    rows = []
    for longest in np.flatnonzero(present[:capacity])[::-1].tolist():
        second = np.arange(min(longest, capacity - longest), (capacity - longest - 1) // 2, -1)
        second = second[(second > 0) & present[second] & present[capacity - longest - second]]
        rows.append(np.stack((np.full_like(second, longest), second, capacity - longest - second), 1))
    return np.concatenate(rows) if rows else np.empty((0, 3), np.int64)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to repeat each pattern, by non-negative least squares.

    The squared differences between the lengths that the patterns use and
    ``histogram`` are lowered by accelerated projected gradient steps, each length
    and pattern scaled by the number of its entries.
    """
    size = len(histogram)

    def used(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, i], repeats, size) for i in range(3))
        total[0] = 0
        return total

    weight = 1 / np.maximum(used(np.ones(len(patterns))), 1)
    parts = (patterns > 0).sum(1)
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        missing = (histogram - used(ahead)) * weight
        missing[0] = 0
        better = np.maximum(ahead + missing[patterns].sum(1) / parts, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = better + (pace - 1) / faster * (better - repeats)
        repeats, pace = better, faster
    return repeats


def whole_repeats(patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """``repeats`` rounded so that running sums keep their value, and no length is used more often than it occurs."""
    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    left = histogram.copy()
    for i in np.flatnonzero(rounded).tolist():
        lengths, each = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        rounded[i] = min(rounded[i], int((left[lengths] // each).min()))
        left[lengths] -= rounded[i] * each
    return rounded


def best_fit(histogram: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns with their repeats that take all lengths of ``histogram``, longest first,
    each where the least room is left.  Sequences of equal content are handled as one."""
    by_room: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left, room = int(histogram[length]), length
        while left:
            while room < capacity and not by_room[room]:
                room += 1
            pattern, count = by_room[room].pop() if room < capacity else ((), left)
            fit = room // length
            full = min(count, left // fit)
            if full:
                by_room[room - fit * length].append((pattern + (length,) * fit, full))
                left, count = left - full * fit, count - full
            if left and count:  # fewer than fill one sequence
                by_room[room - left * length].append((pattern + (length,) * left, 1))
                left, count = 0, count - 1
            if count and pattern:
                by_room[room].append((pattern, count))
    return [one for room in by_room for one in room]


def pack_lengths(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Patterns with their repeats that hold every length as often as ``histogram``
    (indexed by length, up to ``capacity``) counts it."""
    left = histogram.astype(np.int64)
    done = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = left[0] = 0
    patterns = exact_patterns(left, capacity)
    if len(patterns):
        repeats = whole_repeats(patterns, fit_repeats(patterns, left), left)
        for i in np.flatnonzero(repeats).tolist():
            pattern = tuple(x for x in patterns[i].tolist() if x)
            done.append((pattern, int(repeats[i])))
            for length in pattern:
                left[length] -= repeats[i]
    return done + best_fit(left, capacity)


# ------------------------------------------------------------ from texts to pieces

def word_pattern(tokenizer: dict) -> re.Pattern | None:
    """What the tokenizer takes for words in lower-case texts without ``OTHER`` characters.

    None if it does not find words by one pattern, or does not mark the last token of each.
    """
    steps = (tokenizer["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    normal = [step["type"] for step in (tokenizer["normalizer"] or {}).get("normalizers", [])]
    if (steps[0].get("type") != "Split" or steps[0]["behavior"] != "Removed" or not steps[0]["invert"]
            or "Regex" not in steps[0]["pattern"] or [step.get("use_regex") for step in steps[1:]] != [False]
            or normal != ["NFC", "Replace", "Lowercase"] or not tokenizer["model"].get("end_of_word_suffix")):
        return None
    return re.compile(steps[0]["pattern"]["Regex"].replace(r"\p{L}", LETTERS).replace(r"\p{N}", "0-9"), re.ASCII)


class Encoder:
    """Token ids of texts, for tokenizers that drop white space.

    No token crosses white space, so each word is encoded once and remembered.  Words in
    common letters are found as the tokenizer finds them, without the signs around them,
    and new ones are encoded many at once: the last token of each tells where it ends.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already share the cores
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        # Words without any white space need no step that replaces it, the slowest of all.
        self.for_words = Tokenizer.from_str(tokenizer)
        self.for_words.encode_special_tokens = True
        if self.for_words.normalizer is not None:
            self.for_words.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.known: dict[str, bytes] = {}
        content = json.loads(tokenizer)
        self.words = word_pattern(content)
        if self.words:
            # These words come in lower case and in normal form.
            self.for_common = Tokenizer.from_str(tokenizer)
            self.for_common.encode_special_tokens = True
            self.for_common.normalizer = None
            last = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith(content["model"]["end_of_word_suffix"])]
            self.is_last = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
            self.is_last[last] = True

    def _encoded(self, tokenizer: Tokenizer, words: list[str]) -> Iterator[tuple[str, bytes]]:
        for word, encoding in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            yield word, np.array(encoding.ids, "<u4").tobytes()

    def _encoded_at_once(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        joined = [" ".join(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        ids = [i for encoding in self.for_common.encode_batch_fast(joined, add_special_tokens=False) for i in encoding.ids]
        tokens = np.array(ids, "<u4")
        ends = (4 * np.flatnonzero(self.is_last[tokens]) + 4).tolist()
        content = tokens.tobytes()
        for word, (start, end) in zip(words, zip([0, *ends], ends), strict=True):
            yield word, content[start:end]

    def _split(self, text: str) -> list[str]:
        if self.words and not OTHER.search(text):
            return self.words.findall(text.lower())
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        if not self.words:
            return words
        return [part for word in words for part in ([word] if OTHER.search(word) else self.words.findall(word.lower()))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit numbers."""
        split = [self._split(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        known, new = self.known, set().union(*split).difference(self.known)
        common = {word for word in new if not OTHER.search(word)} if self.words else set()
        known.update(self._encoded_at_once(list(common)))
        plain = {word for word in new - common if word.split() == [word]}
        known.update(self._encoded(self.for_words, list(plain)))
        known.update(self._encoded(self.tokenizer, list(new - common - plain)))
        encoded = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > KNOWN_CHARS:
                del known[word]
        return encoded


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """The encoder of this process: the next task goes on with the words it knows."""
    return Encoder(tokenizer)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_column: str = "doc_id",
               keep_tokens: bool = True) -> DataFrame:
    """Rows of ``id_column``, ``piece`` (from 0), ``start`` (tokens before it), ``length``,
    ``ids_crc32`` and, on request, ``token_ids``.

    Each document ends in the token ``END_OF_TEXT``; only those of over
    ``capacity`` tokens are cut, into pieces of ``capacity`` and a rest.
    """
    added = "piece int, start bigint, length bigint, ids_crc32 bigint" + (", token_ids array<int>" if keep_tokens else "")
    schema = T.StructType([docs.schema[id_column]] + T.StructType.fromDDL(added).fields)
    arrow, end = to_arrow_schema(schema), np.array([END_OF_TEXT], "<u4").tobytes()

    def pieces(ids: list, texts: list[str], encode: Callable[[list[str]], list[bytes]]) -> Iterator[tuple]:
        for doc_id, tokens in zip(ids, encode(texts)):
            tokens += end
            for piece, first in enumerate(range(0, len(tokens), 4 * capacity)):
                own = tokens[first:first + 4 * capacity]
                row = doc_id, piece, first // 4, len(own) // 4, zlib.crc32(own)
                yield (*row, np.frombuffer(own, "<i4")) if keep_tokens else row

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                ids, texts = (column.to_pylist() for column in batch.slice(at, TEXTS_AT_ONCE).columns)
                columns = zip(*pieces(ids, [text or "" for text in texts], encoder(tokenizer).encode))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select(id_column, "text").mapInArrow(run, schema)


# ------------------------------------------------------------ from patterns to places

@dataclass
class Slots:
    """Places for pieces: those of one length with ranks from ``first`` on belong to
    consecutive sequences from ``sequence`` on, at ``offset``."""
    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = np.searchsorted(self.length << 48 | self.first, length << 48 | rank, "right") - 1
        return self.sequence[slot] + rank - self.first[slot], self.offset[slot]


def slots(patterns: list[tuple[Pattern, int]]) -> Slots:
    rows, sequence, taken = [], 0, dict.fromkeys({length for pattern, _ in patterns for length in pattern}, 0)
    for pattern, repeats in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    return Slots(*np.array(sorted(rows), np.int64).reshape(-1, 4).T.copy())


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (of :func:`cut_pieces`, stored) with ``sequence_id`` and ``offset``.

    The pieces of a sequence lie side by side from offset 0 on.  Only the histogram
    of lengths reaches the driver.  Pieces are ranked within parts of bounded size,
    so a length that most documents share is no burden to one task.
    """
    counted = pieces.groupBy("length").count().collect()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counted:
        histogram[row["length"]] = row["count"]
    places = slots(pack_lengths(histogram, capacity))

    identity = [c for c in pieces.columns if c != "token_ids"]
    parts = F.get(F.lit((histogram // RANKED_ROWS + 1).tolist()), F.col("length").cast("int"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*identity), parts))
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "part").count()
              .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("rank_before")))
    own = W.partitionBy("length", "part").orderBy(*identity)
    ranked = (dealt.withColumn("own_rank", F.row_number().over(own) - 1).join(starts, ["length", "part"])
              .select(*pieces.columns, (F.col("rank_before") + F.col("own_rank")).alias("rank")))
    schema = T.StructType(pieces.schema.fields + T.StructType.fromDDL("sequence_id bigint, offset bigint").fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy().astype(np.int64) for name in ("length", "rank"))
            sequence, offset = places.places(length, rank)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             schema.names)

    return ranked.mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_column: str = "doc_id",
         keep_tokens: bool = True) -> DataFrame:
    """Every piece of every document with its place: the columns of :func:`cut_pieces`,
    ``sequence_id`` and ``offset``.

    Null and empty texts are documents of one token.  Repeated rows are packed each
    on its own, also those without id; other columns are ignored.  No documents give no rows.
    """
    folder = run_folder(docs.sparkSession, "packing")
    cut_pieces(docs, tokenizer, capacity, id_column, keep_tokens).write.parquet(f"{folder}/pieces")
    return place_pieces(docs.sparkSession.read.parquet(f"{folder}/pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed training sequences: ``sequence_id``, ``token_ids`` and ``lengths``, those of
    its documents' pieces in order (to keep attention within each)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "token_ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.token_ids").alias("token_ids"), F.col("parts.length").alias("lengths")))
