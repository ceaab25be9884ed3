"""Prepares documents for language-model training, stage by stage.

``run(spark, path)`` takes ``documents`` (with ``labels`` and ``benchmark``) in
``path`` through all stages.  Each stage's result is written before the next
reads it, so a lost executor repeats part of one stage at most.  Every stage
but the last returns the columns it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.llm import bpe, decontaminate, secrets, simhash, toxicity
from salesstar.llm.queries import TOXIC_FROM, table, toxicity_model
from salesstar.session import run_folder


def apart(docs: DataFrame) -> DataFrame:
    """``text`` beside a ``document`` of all other columns, whose names an operator could replace."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"), "text")


def joined(parts: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that :func:`apart` took apart."""
    return parts.select(*(F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents with a toxicity score below ``TOXIC_FROM``."""
    scored = toxicity.with_toxicity(apart(docs), toxicity_model(spark, path, docs))
    return joined(scored.filter(F.col("toxicity") < TOXIC_FROM), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents without their benchmark passages; those made up of them for the most part go."""
    return decontaminate.remove_items(docs, table(spark, path, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    marked = secrets.redact(secrets.with_secrets(apart(docs), secrets.extend_ledger(docs), all_scanned=True))
    return joined(marked, docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents with ``token_ids`` and ``n_tokens``; the ids decode to the text."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark),
    ("secrets", redact_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """The documents after all stages."""
    folder, docs = run_folder(spark, "corpus_pipeline"), table(spark, path, "documents")
    for name, stage in STAGES:
        stage(spark, docs, path).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
