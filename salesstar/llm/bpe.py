"""Byte-level byte-pair encoding and decoding.

A text is split into pieces, and each piece is encoded by itself: starting
from single bytes, the leftmost pair with the lowest rank is merged until no
pair has a rank.  Pieces of similar length are merged together as the rows of
a padded matrix: each round merges one pair in every row, looks up only the
two pairs that this changes, and closes the gaps; finished rows leave.  A
piece is encoded once and then remembered.  Pieces longer than the widest
matrix are merged over a heap, in the same order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from salesstar.llm.columns import add_columns

# How the rank files' vocabularies split text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split in the faster standard library, for texts of characters whose
# classes it knows alike: printable ASCII and Latin letters.
LATIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile("[^\t-\r\x20-\x7e\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]")
WIDEST = 128
REMEMBERED = 400_000
GROUP_CHARS = 2_000_000
NO_RANK = np.int32(2**31 - 1)


class Tokenizer:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file's content."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.uint64]:
        """Open-addressing table of mergeable pairs: keys, merged ids and the hash shift."""
        found = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        keys = np.fromiter(found, np.uint64, len(found))
        merged = np.fromiter(found.values(), np.int32, len(found))
        bits = (4 * len(found)).bit_length()
        shift = np.uint64(64 - bits)
        slots, ids = np.full(1 << bits, 2**64 - 1, np.uint64), np.full(1 << bits, NO_RANK, np.int32)
        at = self._slot(keys, shift)
        while len(keys):
            free = slots[at] == np.uint64(2**64 - 1)
            slots[at[free]], ids[at[free]] = keys[free], merged[free]
            left = slots[at] != keys
            keys, merged, at = keys[left], merged[left], (at[left] + 1) % len(slots)
            # Of several keys for one slot the last was stored; its id must be its own.
        own = slots != np.uint64(2**64 - 1)
        ids[own] = [found[k] for k in slots[own].tolist()]
        return slots, ids, shift

    @staticmethod
    def _slot(keys: np.ndarray, shift: np.uint64) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids that pairs merge into, NO_RANK where they do not; negative ids pad."""
        slots, ids, shift = self.pairs
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32)
        at = self._slot(keys, shift)
        out = np.full(keys.shape, NO_RANK, np.int32)
        asked = np.flatnonzero(right.ravel() >= 0)
        flat, at, keys = out.reshape(-1), at.reshape(-1)[asked], keys.reshape(-1)[asked]
        while len(asked):
            there = slots[at]
            hit = there == keys
            flat[asked[hit]] = ids[at[hit]]
            on = ~hit & (there != np.uint64(2**64 - 1))
            asked, at, keys = asked[on], (at[on] + 1) % len(slots), keys[on]
        return out

    def merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of similarly long pieces, as the bytes of int32 arrays."""
        width = max(map(len, pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        filled = np.arange(width) < lengths[:, None]
        ids = np.full(filled.shape, -1, np.int32)
        ids[filled] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            n, width = ids.shape
            each = np.arange(n)
            at = ranks.argmin(1) if width > 1 else np.zeros(n, np.int64)
            best = ranks[each, at] if width > 1 else np.full(n, NO_RANK)
            done = best == NO_RANK
            if done.any():
                for row, line, size in zip(rows[done].tolist(), ids[done], (ids[done] >= 0).sum(1).tolist()):
                    out[row] = line[:size].tobytes()
                go_on = ~done
                rows, ids, ranks, at, best = rows[go_on], ids[go_on], ranks[go_on], at[go_on], best[go_on]
                n, each = len(rows), np.arange(len(rows))
                if not n:
                    break
            ids[each, at] = best
            keep = np.ones(ids.shape, bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(n, width - 1)
            ranks = ranks[keep[:, 1:]].reshape(n, width - 2)
            # Only the pairs on either side of the merged one are new.
            for first in (at - 1, at):
                inside = (first >= 0) & (first < width - 2)
                row, col = each[inside], first[inside]
                ranks[row, col] = self.pair_ranks(ids[row, col], ids[row, col + 1])
        return out

    def merge_long(self, piece: bytes) -> bytes:
        """Ids of one long piece: the same merges, found over a heap."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = lambda i: self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]])
        heap = [(r, i) for i in range(len(ids) - 1) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if ids[i] < 0 or after[i] == len(ids) or rank(i) != r:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = r, -1, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and after[j] < len(ids) and (new := rank(j)) is not None:
                    heapq.heappush(heap, (new, j))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encode and remember pieces."""
        buckets: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            if raw in self.ranks:
                self.known[piece] = np.int32(self.ranks[raw]).tobytes()
            elif len(raw) > WIDEST:
                self.known[piece] = self.merge_long(raw)
            else:
                buckets.setdefault(len(raw) if len(raw) <= 12 else 8 * (len(raw) - 1).bit_length(), []).append(piece)
        for alike in buckets.values():
            for first in range(0, len(alike), 8192):
                part = alike[first:first + 8192]
                self.known.update(zip(part, self.merge_rows([p.encode("utf-8", "replace") for p in part])))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; none for null.

        Texts are taken in groups of about ``GROUP_CHARS``, so that pieces
        new to many texts share their matrices.
        """
        group, held = [], 0
        for text in texts:
            split = self.pieces if text and NOT_LATIN.search(text) else LATIN_SPLIT
            group.append(split.findall(text or ""))
            held += len(text or "")
            if held >= GROUP_CHARS:
                yield from self._encode_pieces(group)
                group, held = [], 0
        yield from self._encode_pieces(group)

    def _encode_pieces(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn({piece for pieces in group for piece in pieces if piece not in self.known})
        for pieces in group:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Content of a rank file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array<int>) and ``n_tokens``; null and empty texts have none."""
    def make():
        tokenizer = Tokenizer(ranks)

        def compute(texts: list) -> dict[str, pa.Array]:
            ids = list(tokenizer.encode(texts))
            sizes = np.array([len(i) for i in ids], np.int64)
            ends = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
            flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
            return {"token_ids": pa.ListArray.from_arrays(ends, flat), "n_tokens": pa.array(sizes)}
        return compute
    return add_columns(docs, text, "token_ids array<int>, n_tokens bigint", make)


def decode(tokens: DataFrame, ranks: bytes, token_ids: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded`` (binary): the bytes of the ids."""
    def make():
        tokenizer = Tokenizer(ranks)

        def compute(rows: list) -> dict[str, pa.Array]:
            return {"decoded": pa.array([tokenizer.decode(np.array(r or [], np.int32)) for r in rows], pa.binary())}
        return compute
    return add_columns(tokens, token_ids, "decoded binary", make)


def token_digests(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens`` and SHA-256 digests of the ids and of the decoded bytes.

    The ids are written in decimal, joined by single spaces.  Ids and decoded
    text stay in the task, so only digests leave it.
    """
    def make():
        tokenizer = Tokenizer(ranks)
        decimals = {i: str(i) for i in tokenizer.tokens}

        def compute(texts: list) -> dict[str, pa.Array]:
            sizes, ids_hex, text_hex = [], [], []
            for ids in tokenizer.encode(texts):
                sizes.append(len(ids))
                ids_hex.append(hashlib.sha256(" ".join(map(decimals.__getitem__, ids.tolist())).encode()).hexdigest())
                text_hex.append(hashlib.sha256(tokenizer.decode(ids)).hexdigest())
            return {"n_tokens": pa.array(sizes, pa.int64()), "ids_sha256": pa.array(ids_hex, pa.string()),
                    "decoded_sha256": pa.array(text_hex, pa.string())}
        return compute
    return add_columns(docs, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", make,
                       keep_source=False)
