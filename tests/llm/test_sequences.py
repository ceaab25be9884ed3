"""Packing, conversation repair and whitening against plain restatements, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesstar.llm import packing, queries, repair, whitening


# ------------------------------------------------------------ packing

def test_lengths_are_packed_whole_and_tight():
    rng = np.random.default_rng(3)
    for capacity, most, n in ((16, 16, 40), (64, 64, 5000), (64, 10, 3), (50, 26, 3000)):
        histogram = np.bincount(rng.integers(1, most + 1, n), minlength=capacity + 1)
        packed = np.zeros(capacity + 1, int)
        used = 0
        for pattern, repeats in packing.pack_lengths(histogram, capacity):
            assert sum(pattern) <= capacity and repeats > 0
            used += repeats
            for length in pattern:
                packed[length] += repeats
        assert (packed == histogram).all()
        least = max(-(-int(histogram @ np.arange(capacity + 1)) // capacity), int(histogram[capacity // 2 + 1:].sum()))
        assert used <= 1.02 * least + 1
    assert packing.pack_lengths(np.zeros(17, int), 16) == []


def test_a_word_is_encoded_once_whatever_stands_around_it():
    encoder = packing.Encoder(packing.read_tokenizer())
    encoder.encode(["Élan élan, (ÉLAN)", "\nélan!"])
    assert set(encoder.known) == {"élan", ",", "(", ")", "!"}


@pytest.mark.parametrize("ranked_rows", [7, 10_000])
def test_documents_are_packed_whole(spark, monkeypatch, tmp_path, ranked_rows):
    monkeypatch.setattr(packing, "RANKED_ROWS", ranked_rows)
    rng = random.Random(4)
    letters = "ab's9 .,\n\t\r  \x1c\x85éÉΣİ漢🎉<|endoftext|>"
    texts = [None, "", " ", "one  copy", "It'Ś ́x ΣΑΣ", "x" * 5000, "word " * 9000]
    texts += ["".join(rng.choices(letters, k=rng.randrange(3000))) for _ in range(60)] + ["one  copy"] * 50
    rows = [(i if i % 9 else 7, text, "own") for i, text in enumerate(texts)] + [(None, "no id", None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, length string").write.parquet(f"{tmp_path}/documents.parquet")
    plain = Tokenizer.from_str(packing.read_tokenizer())
    plain.encode_special_tokens = True
    want = []
    for doc_id, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(doc_id or -1, n, at, len(ids[at:at + 2048]), zlib.crc32(np.array(ids[at:at + 2048], "<u4").tobytes()))
                 for n, at in enumerate(range(0, len(ids), 2048))]
    packed = queries.packed_documents(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or -1, *r[1:5]) for r in packed) == sorted(want)
    places = defaultdict(list)
    for row in packed:
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    for own in places.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(places) <= -(-sum(row[3] for row in want) // 2048) + 1


def test_sequences_hold_their_documents(spark):
    docs = spark.createDataFrame([(i, "some words " * i) for i in range(40)], "doc_id bigint, text string")
    packed = packing.pack(docs, packing.read_tokenizer(), capacity=32)
    pieces = {(r["sequence_id"], r["offset"]): r["token_ids"] for r in packed.collect()}
    for row in packing.sequences(packed).collect():
        starts = np.cumsum([0, *row["lengths"]])
        assert len(row["token_ids"]) == starts[-1] <= 32
        for start, end in zip(starts, starts[1:]):
            assert row["token_ids"][start:end] == pieces[row["sequence_id"], start]
    assert packing.pack(docs.limit(0), packing.read_tokenizer()).count() == 0


# ------------------------------------------------------------ conversations

def by_turn(rows):
    """Nulls first, also among equal turns."""
    return sorted(rows, key=lambda row: [() if value is None else (value,) for value in row])


KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def plain_repair(turns):
    """Cost and audit of the cheapest repair of (role, fault) rows, by trying every edit."""
    @lru_cache(None)
    def rest(i, state, inserted):
        other = 3 if state == 2 else 2
        found = [(0, "")] if i == len(turns) and state in (0, 3) else []
        steps = [(2, "I", (i, other, inserted + 1))] if inserted < 2 else []
        if i < len(turns):
            role, fault = turns[i]
            steps.append((3, "D", (i + 1, state, 0)))
            if fault in (None, "truncated"):
                steps.append((2 + (fault is not None), "R", (i + 1, other, 0)))
                if (role[:1], state) in KEPT:
                    steps.append((int(fault is not None), "K", (i + 1, KEPT[role[:1], state], 0)))
        for cost, edit, further in steps:
            if (best := rest(*further)) is not None:
                found.append((cost + best[0], edit + best[1]))
        return min(found, default=None)
    return rest(0, 0, 0)


def plain_report(rows):
    """The report of rows of turn, role and text."""
    rows = by_turn(rows)
    said, turns = set(), []
    for _, role, text in rows:
        role, ending = role or "", re.sub("[ \t-\r]", "", text or "")[-1:]
        fault = "blank" if not ending else "duplicate" if (role, text) in said else None if ending in ".!?" else "truncated"
        said.add((role, text))
        turns.append((role, fault))
    cost, audit = plain_repair(tuple(turns))
    lines, left, last = [], iter(zip(turns, rows)), "assistant"
    for edit in audit:
        (role, _), (_, _, text) = next(left) if edit != "I" else (("", None), (None, None, ""))
        if edit != "D":
            last = role if edit == "K" else "assistant" if last.startswith("u") else "user"
            lines.append(f"{last}:{text}")
    numbers = [n for n, _, _ in rows if n is not None]
    faults = [fault for _, fault in turns]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), sum(pair not in ("su", "ua", "au") for pair in pairs),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def random_conversations(seed, n, most):
    """Made-up turns with every fault, null and repetition."""
    rng = random.Random(seed)
    roles, texts = ["user", "assistant"] * 4 + ["system", "tool", "", None], ["ok.", "Why? \n", "cut", "cut off", "", " \t", None, "é!"]
    return {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"{rng.random()}.")
                for _ in range(rng.randrange(1, most))] for i in range(n)}


@pytest.mark.parametrize("block", [1, 3, 64])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    for rows in random_conversations(block, 400, 14).values():
        rows = by_turn(rows)
        mended, settled = repair.Repair(), []
        for _, role, text in rows:
            settled += mended.add(role, text)[1]
        settled += mended.finish()
        cost, audit = plain_report(rows)[5:7]
        assert (mended.cost, "".join(edit for edit, _ in settled)) == (cost, audit)


def test_repair_reports(spark):
    said = random_conversations(9, 150, 9) | {None: [(0, "user", "Alone.")], 500: [(i, "user", f"{i}.") for i in range(200)]}
    rows = spark.createDataFrame([(i, "own", *row) for i, own in said.items() for row in own],
                                 "conv_id bigint, cost string, turn bigint, role string, text string")
    reports = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_reports(rows).collect()}
    assert reports == {i: plain_report(own) for i, own in said.items()}
    mended = defaultdict(list)
    for row in repair.repair_conversations(rows).collect():
        mended[row["conv_id"]].append(row)
    for i, report in reports.items():
        own = sorted(mended[i], key=lambda r: r["place"])
        assert "".join(r["edit"] for r in own) == report[6]
        assert re.fullmatch("(s?(ua)+)?", "".join(r["role"][0] for r in own if r["edit"] != "D"))
    assert repair.repair_reports(rows.limit(0)).count() == repair.repair_conversations(rows.limit(0)).count() == 0


# ------------------------------------------------------------ whitening

def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (3 * np.eye(40) - basis.T @ basis) / 2
    for values, allowed in ((np.linspace(1, 2, 40), 1e-15), (1 + 1e-7 * np.arange(40), 1e-11)):
        values, vectors = values[::-1], basis
        found, components = whitening.eigenvectors((vectors * values) @ vectors.T)
        assert np.abs(found - values).max() < 1e-15
        assert np.abs(np.abs((components * vectors).sum(0)) - 1).max() < 1e-15
        assert np.abs(components * np.sign((components * vectors).sum(0)) - vectors).max() < allowed
    equal, components = whitening.eigenvectors(np.diag([2.0, 1.0, 1.0, 1.0]))
    assert np.allclose(equal, [2, 1, 1, 1]) and np.allclose(components.T @ components, np.eye(4))


def test_whitened_embeddings(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(300, 20)) @ np.diag(np.linspace(0.5, 3, 20))).astype(np.float32)
    rows = [(i, vectors[i if i < 250 else 0].tolist(), 1) for i in range(300)]
    odd = [(300, None, 1), (301, [None] * 20, 1), (302, [float("nan")] * 20, 1), (303, [float("inf")] * 20, 1), (304, [1.0], 1)]
    folder = f"{tmp_path}/embeddings.parquet"
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, n int").repartition(5).write.parquet(folder)
    found = queries.whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    assert found["vec_id"].tolist() == [i for i in range(300) for _ in range(16)] and set(found["n"]) == {250}
    whole = np.floor(64 * vectors[:250].astype(float)).astype(int) + 1_000_000
    apart = 250 * whole - whole.sum(0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    want = apart / 250 @ axes / np.sqrt(values)
    got = found["whitened"].to_numpy().reshape(300, 16)
    assert np.allclose(got[:250] * np.sign((got[:250] * want).sum(0)), want, atol=1e-9)
    assert np.allclose(got[250:], got[0], atol=1e-12)
    assert found["deviation"].tolist()[:4000:16] == (apart ** 2).sum(1).tolist()
    assert np.allclose(found["explained"][:16], values / np.trace(np.cov(whole.T, bias=True)))
    assert found["identity_error"].max() < 1e-10


def test_vectors_without_variance(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, None)], "id bigint, vector array<bigint>")
    assert whitening.fit(rows) is None and whitening.fit(rows.limit(0)) is None
    flat = spark.createDataFrame([(i, [i, 2 * i, 5], "own") for i in range(9)] + [(9, [1], "own")],
                                 "id bigint, vector array<bigint>, whitened string")
    fitted = whitening.fit(flat)
    assert fitted.components.shape == (3, 1)
    made = {r["id"]: r["whitened"] for r in whitening.whiten(flat, fitted).collect()}
    assert made[9] is None and abs(made[4][0]) < 1e-12 and len(made) == 10
