"""Finding and removing benchmark passages in training documents.

All benchmark items, lower-cased and cut into words, form one generalised
suffix automaton.  A document's words run through it; the automaton's state
and matching length give the longest item passage that ends at each word.
Documents are read once, whatever the number of items.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.columns import add_columns

# ASCII bytes other than digits and letters separate words.
SEPARATED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
# Items whose words together reach this number get an automaton of their own
# (about 1 KB a word), so that each automaton fits a task's memory.
AUTOMATON_WORDS = 200_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(SEPARATED).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items behind each window."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.words.setdefault(w, len(self.words)) for w in words_of(text)]) for item, text in items]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.ending: dict[int, list[tuple[int, str]]] = {}  # state -> (window length, item)
        self.shortest = min((len(codes) for _, codes in coded if codes), default=window)
        self.shortest = min(self.shortest, window)
        for item, codes in coded:
            state, size = 0, min(len(codes), window)
            for i, code in enumerate(codes):
                state = self.next[state][code]
                if i + 1 >= size:
                    known = self.ending.setdefault(self._holding(state, size), [])
                    if (size, item) not in known:
                        known.append((size, item))
        self.above = self._nearest_windows()

    def _extend(self, last: int, code: int) -> int:
        """Append a word to the sequence that ends in state ``last``."""
        if (there := self.next[last].get(code)) is not None:
            return there if self.length[there] == self.length[last] + 1 else self._split(last, code, there)
        new = self._state(self.length[last] + 1, {})
        while last != -1 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last == -1:
            self.link[new] = 0
        else:
            there = self.next[last][code]
            exact = self.length[there] == self.length[last] + 1
            self.link[new] = there if exact else self._split(last, code, there)
        return new

    def _split(self, last: int, code: int, there: int) -> int:
        """Give the shorter sequences of state ``there`` a state of their own."""
        copy = self._state(self.length[last] + 1, dict(self.next[there]))
        self.link[copy], self.link[there] = self.link[there], copy
        while last != -1 and self.next[last].get(code) == there:
            self.next[last][code] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a sequence in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _nearest_windows(self) -> list[int]:
        """For each state the nearest one up its links (itself included) that ends a window."""
        above = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above[state] = state if state in self.ending else above[self.link[state]]
        return above

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, the hit runs of words (start, end) and the items found."""
        words = words_of(text)
        codes = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        # A window can only lie in an unbroken run of words that items use.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (codes >= 0).view(np.int8), [0]))))
        runs, items = [], set()
        for first, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.shortest].tolist():
            state = size = 0
            for i, code in enumerate(codes[first:end].tolist(), first):
                while state and code not in self.next[state]:
                    state = self.link[state]
                    size = self.length[state]
                state = self.next[state].get(code, 0)
                size = size + 1 if state else 0
                at = self.above[state]
                while at:
                    for width, item in self.ending[at]:
                        if width <= size:
                            items.add(item)
                            start = i + 1 - width
                            while runs and runs[-1][0] >= start:
                                runs.pop()
                            if runs and runs[-1][1] >= start:
                                runs[-1][1] = i + 1
                            else:
                                runs.append([start, i + 1])
                    at = self.above[self.link[at]]
        return len(words), np.array(runs, np.int64).reshape(-1, 2), items


def _item_groups(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list[tuple[str, str | None]], bool]]:
    """The items, in groups of about ``AUTOMATON_WORDS`` words at most, each with whether it is the last."""
    sized = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = total // (4 * AUTOMATON_WORDS) + 1
    for group in range(groups):
        own = sized.filter(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).distinct().collect()
        yield [(row["id"] or "", row["text"]) for row in own], group == groups - 1


FOUND = "n_words bigint, hit_runs array<array<bigint>>, hit_items array<string>"


def mark_items(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
               item_id: str = "item_id", item_text: str = "text", cut: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_runs`` and ``hit_items``.

    A window is ``window`` consecutive words of an item, or the whole of a
    shorter item with any words.  ``hit_runs`` lists the runs of document words
    (start, end) covered by windows, ``hit_items`` the items they come from,
    as sorted strings.  Null and empty texts have no words, an item without an
    id counts under the empty string, and repeated items count once.  On request
    the text is ``cut``: ``clean_text``, without the hit runs, takes its place.
    """
    for group, (part, last) in enumerate(_item_groups(items, item_id, item_text)):
        docs = _mark_group(docs, part, window, text, group > 0, cut and last)
    return docs


def _mark_group(docs: DataFrame, items: list[tuple[str, str | None]], window: int, text: str,
                marked: bool, cut: bool) -> DataFrame:
    """Marks of one group of items, joined with those of earlier groups if ``marked``.

    Texts are ``cut`` in the same pass: another one would need a second Python worker per task.
    """
    fields = f"{FOUND}, clean_text string" if cut else FOUND
    if marked:
        docs = docs.withColumn("scanned", F.struct(F.col(text).alias("text"), "hit_runs", "hit_items"))

    def make():
        automaton = ItemAutomaton(items, window)

        def compute(rows: list) -> dict[str, pa.Array]:
            sizes, runs, found, clean = [], [], [], []
            for row in rows if marked else ({"text": one} for one in rows):
                n, hit, of = automaton.scan(row["text"])
                sizes.append(n)
                runs.append(merged_runs(hit.tolist() + (row.get("hit_runs") or [])))
                found.append(sorted(of.union(row.get("hit_items") or [])))
                if cut:
                    clean.append(cut_runs(row["text"], runs[-1]))
            return {"clean_text": pa.array(clean, pa.string()), "n_words": pa.array(sizes, pa.int64()),
                    "hit_runs": pa.array(runs, pa.list_(pa.list_(pa.int64()))),
                    "hit_items": pa.array(found, pa.list_(pa.string()))}
        return compute
    if marked:
        return add_columns(docs.drop(text) if cut else docs, "scanned", fields, make, False)
    return add_columns(docs, text, fields, make, keep_source=not cut)


def merged_runs(runs: list[list[int]]) -> list[list[int]]:
    """Runs sorted, with those that touch or overlap joined."""
    out: list[list[int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5,
                 text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the passages they share with ``items``, columns unchanged.

    Runs of words covered by item windows are cut out of the text; a document
    of which more than ``max_coverage`` is covered goes altogether.  All other
    documents stay as they are.
    """
    whole = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    marked = mark_items(whole, items, window, "text", item_id, item_text, cut=True)
    covered = F.aggregate("hit_runs", F.lit(0).cast("bigint"), lambda n, run: n + run[1] - run[0])
    kept = marked.filter(covered <= max_coverage * F.col("n_words"))
    return kept.select(*(F.col("clean_text").alias(c) if c == text else F.col(f"document.`{c}`") for c in docs.columns))


def cut_runs(text: str | None, runs: list[list[int]]) -> str | None:
    """``text`` without the characters from the first to the last word of each run."""
    if not runs:
        return text
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in runs:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join(kept) + text[at:]


def item_digest(items: set[str] | list[str]) -> str:
    return hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
