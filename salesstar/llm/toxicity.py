"""Toxicity scores from the nearest labelled examples.

A document is compared with labelled examples by the cosine of their TF-IDF
vectors over words and beginnings of words.  A term weighs more the better it tells
toxic examples from clean ones; one about as common in both, or whose spread
chance may explain, has no weight.
A coordinate for the text's length makes a telling term in a long text weigh less
than in a short one.

Examples are kept in blocks of similar ones, with the greatest weight of each term per
block.  These bound the cosines within a block, so blocks are visited from the
highest bound down, until none can hold a nearer example.  The neighbours' votes,
weighted by similarity, are calibrated on the examples themselves, each without
its own vote.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.llm.columns import add_columns
from salesstar.llm.decontaminate import words_of
from salesstar.session import checkpoint_root

BEGINNINGS = range(5, 11)  # lengths of word beginnings, in bytes
REMEMBERED = 400_000
TELLING = 30.0  # chi-squared statistic at which a term has a quarter of the greatest weight
LENGTH_WEIGHT = 4.0
BY_CHANCE = 10.8  # of that statistic, passed by chance by one term in a thousand
ONE_SIDED = 3  # times as large a share of the examples of one kind as of the other has a telling term
BLOCK = 16  # examples
FIRST_BLOCKS = 6  # compared at first; then three times as many each time
ROUNDING = 1e-5  # more than single precision may err on a cosine


def terms_of(word: bytes) -> list[bytes]:
    """A word as a term, and its beginnings (told apart by a trailing star)."""
    return [word, *(word[:n] + b"*" for n in BEGINNINGS if len(word) >= n)]


class TermCounter:
    """Counts a fixed list of terms in texts; the number after the last term counts all words."""

    def __init__(self, terms: list[bytes]):
        self.number = {t: i for i, t in enumerate(terms)}
        self.known: dict[bytes, tuple[int, ...]] = {}

    def count(self, text: str | None) -> dict[int, int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found: dict[int, int] = {}
        words = words_of((text or "").lower())
        for word, n in Counter(words).items():
            if (own := self.known.get(word)) is None:
                own = self.known[word] = tuple(self.number[t] for t in terms_of(word) if t in self.number)
            for term in own:
                found[term] = found.get(term, 0) + n
        if found:
            found[len(self.number)] = 1 << len(words).bit_length()  # texts of similar length look alike
        return found


class NearestExamples:
    """Exact k nearest examples by cosine, from a block-max inverted index; weights must not be negative."""

    def __init__(self, sizes: np.ndarray, term: np.ndarray, weight: np.ndarray, n_terms: int):
        """From all vectors' terms and weights one after the other, and the vectors' sizes."""
        start = np.cumsum(sizes) - sizes
        self.number = _similar_together(sizes, term, weight, n_terms)
        places, _ = _ranges(start[self.number], (start + sizes)[self.number])
        self.term, self.weight = term[places], weight[places]
        self.begin = np.append(0, np.cumsum(sizes[self.number]))
        self.n_blocks = -(-len(sizes) // BLOCK)
        # Postings of a term: the blocks that have it, with its greatest weight there.
        key = self.term.astype(np.int64) * self.n_blocks + np.repeat(np.arange(len(sizes)) // BLOCK, sizes[self.number])
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        self.greatest = np.maximum.reduceat(self.weight[order], first) if len(first) else self.weight
        self.block = key[order][first] % max(self.n_blocks, 1)
        self.start = np.append(0, np.cumsum(np.bincount(key[order][first] // max(self.n_blocks, 1), minlength=n_terms)))
        self.query = np.zeros(n_terms)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the k nearest examples with a cosine over 0, nearest first."""
        places, sizes = _ranges(self.start[terms], self.start[terms + 1])
        bounds = np.bincount(self.block[places], self.greatest[places] * np.repeat(weights, sizes), self.n_blocks)
        order = np.argsort(-bounds, kind="stable")
        bounds = bounds[order] + ROUNDING
        self.query[terms] = weights
        near, cosines, at, step = np.empty(0, np.int64), np.empty(0), 0, FIRST_BLOCKS
        while at < self.n_blocks and bounds[at] > max(cosines[-1] if len(cosines) == k else 0, ROUNDING):
            found, scores = self._cosines(order[at:at + step])
            scores[self.number[found] == without] = 0
            near, cosines = np.concatenate((near, found[scores > 0])), np.concatenate((cosines, scores[scores > 0]))
            best = np.argsort(-cosines, kind="stable")[:k]
            near, cosines, at, step = near[best], cosines[best], at + step, 3 * step
        self.query[terms] = 0
        return self.number[near], cosines

    def _cosines(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of some blocks with their cosines to the query."""
        examples, _ = _ranges(blocks * BLOCK, np.minimum((blocks + 1) * BLOCK, len(self.number)))
        places, sizes = _ranges(self.begin[examples], self.begin[examples + 1])
        return examples, np.add.reduceat(self.query[self.term[places]] * self.weight[places], np.cumsum(sizes) - sizes)

    def vector(self, place: int) -> tuple[int, np.ndarray, np.ndarray]:
        """The example at a place of the index: its number, terms and weights."""
        own = slice(self.begin[place], self.begin[place + 1])
        return int(self.number[place]), self.term[own], self.weight[own]


def _similar_together(sizes: np.ndarray, term: np.ndarray, weight: np.ndarray, n_terms: int) -> np.ndarray:
    """The examples in an order in which similar ones share a block.

    Groups are halved, by the weight of the term whose weights differ most in the
    group, until they fit into blocks.
    """
    start, groups, done = np.cumsum(sizes) - sizes, [np.arange(len(sizes))], []
    while groups:
        own = groups.pop()
        if len(own) <= BLOCK:
            done.append(own)
            continue
        places, each = _ranges(start[own], (start + sizes)[own])
        terms, weights = term[places], weight[places].astype(np.float64)
        spread = np.bincount(terms, weights ** 2, n_terms) - np.bincount(terms, weights, n_terms) ** 2 / len(own)
        telling = terms == spread.argmax()
        value = np.bincount(np.repeat(np.arange(len(own)), each)[telling], weights[telling], len(own))
        own = own[np.argsort(value, kind="stable")]
        middle = (len(own) // 2 + BLOCK - 1) // BLOCK * BLOCK  # only the last block is not full
        groups += [own[middle:], own[:middle]]
    return np.concatenate(done)


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its end, one range after the other, and the ranges' sizes."""
    sizes = end - start
    return np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


class ToxicityModel:
    """Scores texts by the votes of their nearest examples."""

    def __init__(self, terms: list[bytes], term_weights: np.ndarray, examples: pa.Table, neighbours: int):
        """``examples``: ``id``, ``label``, ``stands_for`` (a number of labelled documents), packed ``terms`` and ``counts``."""
        self.terms, self.term_weights, self.neighbours = terms, term_weights, neighbours
        labels, stands_for = examples["label"].to_numpy(), examples["stands_for"].to_numpy()
        total = stands_for.sum()
        self.base_rate = float(stands_for @ labels / total) if total else 0.0
        sizes = pc.binary_length(examples["terms"]).to_numpy() // 4
        blank = sizes == 0
        # Documents without any term share the rate of such examples.
        self.blank_rate = float((stands_for[blank] @ labels[blank] + self.base_rate) / (stands_for[blank].sum() + 1))
        self.ids, self.labels = examples["id"].to_numpy()[~blank], labels[~blank].astype(float)
        self.stands_for, self.sizes = stands_for[~blank], sizes[~blank].astype(np.int64)
        unpack = lambda name: np.frombuffer(b"".join(v.as_py() for v in examples[name]), np.int32)
        self.example_terms, self.example_counts = unpack("terms"), unpack("counts")
        self.slope, self.offset = 8.0, -4.0

    @cached_property
    def index(self) -> NearestExamples:
        """Made in each task, as it is several times as large as the counts it comes from."""
        weights = self._weights(self.example_terms, self.example_counts)
        squares = np.bincount(np.repeat(np.arange(len(self.sizes)), self.sizes), weights * weights, len(self.sizes))
        weights = (weights / np.repeat(np.sqrt(squares), self.sizes)).astype(np.float32)
        return NearestExamples(self.sizes, self.example_terms, weights, len(self.terms) + 1)

    def calibrate(self, spark: SparkSession) -> None:
        """Fit the scores to the examples' labels, each example judged by the others."""
        if len(self.ids) < 20 or not 0 < self.labels.sum() < len(self.ids):
            return

        def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = [self.index.vector(place) for place in batch.column(0).to_pylist()]
                votes = [self.vote(terms, weights, without=number)[0] for number, terms, weights in own]
                yield pa.RecordBatch.from_arrays([pa.array([number for number, *_ in own], pa.int64()),
                                                  pa.array(votes, pa.float64())], ["id", "vote"])

        judged = spark.range(len(self.ids)).mapInArrow(judge, "id bigint, vote double").toArrow()
        votes = np.zeros(len(self.ids))
        votes[judged["id"].to_numpy()] = judged["vote"].to_numpy()
        self._calibrate(votes)

    def _weights(self, terms: np.ndarray, n: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(n)) * self.term_weights[np.minimum(terms, len(self.terms) - 1)]
        return np.where(terms < len(self.terms), weights, LENGTH_WEIGHT * np.log1p(n / 20))

    def vote(self, terms: np.ndarray, weights: np.ndarray, without: int = -1) -> tuple[float, list[int]]:
        """Toxic share among a vector's neighbours, weighted by similarity, and their ids."""
        near, cosines = self.index.search(terms, weights, self.neighbours, without)
        weights = cosines * self.stands_for[near]
        return float((weights @ self.labels[near] + self.base_rate) / (weights.sum() + 1)), self.ids[near].tolist()

    def _calibrate(self, votes: np.ndarray) -> None:
        """Fit the logistic curve from votes to the labels, by Newton's method with a small ridge."""
        x = np.stack([votes, np.ones(len(votes))], 1)
        fitted = np.array([self.slope, self.offset])
        prior, ridge = fitted.copy(), np.diag([0.05, 0.05])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ fitted))
            slope = x.T @ (self.stands_for * (p - self.labels)) + ridge @ (fitted - prior)
            curve = (x * (self.stands_for * p * (1 - p))[:, None]).T @ x + ridge
            fitted = fitted - np.clip(np.linalg.solve(curve, slope), -4, 4)
        if fitted[0] > 0:
            self.slope, self.offset = fitted.tolist()

    def score(self, counts: dict[int, int]) -> tuple[float, list[int]]:
        """The probability of a toxic label, and the ids of the examples that speak for it."""
        if not counts:
            return self.blank_rate, []
        terms = np.fromiter(counts, np.int64, len(counts))
        weights = self._weights(terms, np.fromiter(counts.values(), np.float64, len(counts)))
        share, ids = self.vote(terms, weights / np.sqrt(weights @ weights))
        return float(1 / (1 + np.exp(-(self.slope * share + self.offset)))), ids


def _examples(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, most: int) -> DataFrame:
    """Texts of at most ``most`` labelled documents, both labels alike, picked by the hash of their id."""
    known = labels.filter("label is not null and id is not null").groupBy("id").agg(F.max("label").alias("label"))
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    picked = None
    for label, size in sizes.items():
        own = (known.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most // 2)
               .withColumn("stands_for", F.lit(max(1.0, size / (most // 2)))))
        picked = own if picked is None else picked.union(own)
    if picked is None:
        picked = known.withColumn("stands_for", F.lit(1.0))
    # At most ``most`` rows of three numbers: small enough to send everywhere.
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id")


def _telling_terms(examples: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """The terms that tell toxic examples from clean ones, and their weights; equal texts count once."""
    examples = examples.select("text", "label").dropDuplicates()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                terms = {t for word in set(words_of((text or "").lower())) for t in terms_of(word)}
                (toxic if label else clean).update(terms)
        for used, own in ((toxic, "toxic"), (clean, "clean")):
            n, none = pa.array(list(used.values()), pa.int64()), pa.array([0] * len(used), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(used), pa.binary()), n if own == "toxic" else none,
                                              n if own == "clean" else none], ["term", "toxic", "clean"])

    sizes = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    toxic, clean = (float(sizes.get(label, 0)) for label in (1, 0))
    n, a, b = toxic + clean, F.sum("toxic"), F.sum("clean")
    # Of a 2 x 2 table: toxic and clean examples, with and without the term.
    chi = n * (a * (clean - b) - b * (toxic - a)) ** 2 / (toxic * clean * (a + b) * (n - a - b) + 1e-9)
    shares = a / max(toxic, 1), b / max(clean, 1)
    one_sided = F.greatest(*shares) >= ONE_SIDED * F.least(*shares)
    counts = (examples.mapInArrow(count, "term binary, toxic bigint, clean bigint").groupBy("term")
              .agg(chi.alias("chi"), (a + b).alias("n"), one_sided.alias("one_sided"))
              .filter((F.col("chi") > BY_CHANCE) & F.col("one_sided")).orderBy("term").toArrow())
    chi, spread = counts["chi"].to_numpy(), counts["n"].to_numpy()
    return counts["term"].to_pylist(), (np.log((1 + n) / (1 + spread)) + 1) * (chi / (chi + TELLING)) ** 2


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        max_examples: int = 16_000, neighbours: int = 15) -> ToxicityModel:
    """Learn from labelled documents.

    ``labels`` holds ``doc_id`` and ``label`` (1 toxic, 0 clean, null unknown).
    At most ``max_examples`` of them are used, half of either label, picked by
    a hash.  An id labelled twice counts as toxic if any of its labels says so.
    """
    checkpoint_root(docs.sparkSession)
    asked = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    examples = _examples(docs, asked, doc_id, text, max_examples).checkpoint()
    terms, weights = _telling_terms(examples)

    def make():
        counter = TermCounter(terms)

        def compute(texts: list) -> dict[str, pa.Array]:
            counts = [counter.count(t) for t in texts]
            packed = lambda numbers: pa.array([np.fromiter(n, np.int32).tobytes() for n in numbers], pa.binary())
            return {"terms": packed(counts), "counts": packed(c.values() for c in counts)}
        return compute

    rows = (add_columns(examples, "text", "terms binary, counts binary", make, keep_source=False)
            .select("id", "label", "stands_for", "terms", "counts").orderBy("id").toArrow())

    model = ToxicityModel(terms, weights, rows, neighbours)
    model.calibrate(docs.sparkSession)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxicity_evidence`` (ids of the nearest examples).

    A text without any of the model's terms, null and empty ones included, has
    the rate of toxic labels among such examples and no evidence.  Repeated
    texts score alike; examples at equal distance are taken in order of their number.
    """
    def make():
        counter = TermCounter(model.terms)

        def compute(texts: list) -> dict[str, pa.Array]:
            scored = [model.score(counter.count(t)) for t in texts]
            return {"toxicity": pa.array([s for s, _ in scored], pa.float64()),
                    "toxicity_evidence": pa.array([ids for _, ids in scored], pa.list_(pa.int64()))}
        return compute
    return add_columns(docs, text, "toxicity double, toxicity_evidence array<bigint>", make, keep_text)
