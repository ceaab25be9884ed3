"""Conversations as training text, with a loss mask over the assistant's turns.

A conversation is rendered whole and encoded once, with each token's place in
the text.  The assistant's turns are spans of the text; binary search among
the tokens' places finds the tokens of each span.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
RENDERED_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
# Conversations beyond this many characters are rendered in parts of whole turns.
PART_CHARS = 1_000_000


def escape(text: str) -> str:
    """``text`` without control strings: every ``<|`` gets a backslash, as does every one that has some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class Formatted:
    """A rendered conversation, or a part of a very long one."""
    conv_id: object
    part: int
    text: str
    token_ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    loss_mask: np.ndarray

    def loss_texts(self) -> Iterator[str]:
        """The text under each unbroken run of the loss mask, unescaped."""
        edges = np.flatnonzero(np.diff(np.concatenate(([0], self.loss_mask.view(np.int8), [0]))))
        for first, end in edges.reshape(-1, 2).tolist():
            yield unescape(self.text[self.starts[first]:self.ends[end - 1]])

    def turns(self) -> Iterator[tuple[str, str]]:
        """Roles and texts, read back from the rendering."""
        for role, text in RENDERED_TURN.findall(self.text):
            yield unescape(role), unescape(text)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Formatter:
    def __init__(self, tokenizer: str, loss_role: str = "assistant"):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already share the cores
        self.loss_role = loss_role
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.add_special_tokens([TURN, TEXT, END])
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)

    def render(self, turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
        """The text of some turns and the places of those to learn from."""
        pieces, spans, at = [], [], 0
        for role, text in turns:
            head, body = TURN + escape(role or "") + TEXT, escape(text or "")
            if role == self.loss_role and body:
                spans.append((at + len(head), at + len(head) + len(body)))
            pieces += head, body, END
            at += len(head) + len(body) + len(END)
        return "".join(pieces), spans

    def format(self, parts: list[tuple[object, int, list]]) -> Iterator[Formatted]:
        rendered = [self.render(turns) for _, _, turns in parts]
        for (conv_id, part, _), (text, spans), encoded in zip(
                parts, rendered, self.tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)):
            places = np.array(encoded.offsets, np.int64).reshape(-1, 2)
            starts, ends = places[:, 0], places[:, 1]
            mask = np.zeros(len(starts), bool)
            bounds = np.array(spans, np.int64).reshape(-1, 2)
            for first, end in zip(np.searchsorted(ends, bounds[:, 0], "right"), np.searchsorted(starts, bounds[:, 1], "left")):
                mask[first:end] = True
            yield Formatted(conv_id, part, text, np.array(encoded.ids, np.int32), starts, ends, mask)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple[object, int, list]]]:
    """Groups of conversation parts; rows come sorted by conversation and turn."""
    group, held, turns, chars, part, current, started = [], 0, [], 0, 0, None, False
    for batch in batches:
        for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if started and (conv_id != current or chars >= PART_CHARS):
                group.append((current, part, turns))
                held += chars
                part = part + 1 if conv_id == current else 0
                turns, chars = [], 0
                if held >= PART_CHARS:
                    yield group
                    group, held = [], 0
            current, started = conv_id, True
            turns.append((role, text))
            chars += len(text or "") + 1
    if started:
        yield group + [(current, part, turns)]


def by_conversation(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``role`` and ``text``, each conversation in one partition and in order of its turns.

    Turns of equal number follow by role and text; repeated rows stay.
    """
    order = ["conv_id", "turn", "role", "text"]
    return (conversations.select(*order).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "text"))


def formatted(batches: Iterable[pa.RecordBatch], tokenizer: str, loss_role: str = "assistant") -> Iterator[Formatted]:
    """Rendered conversations from batches of ``by_conversation``."""
    formatter = Formatter(tokenizer, loss_role)
    for group in _parts(batches):
        yield from formatter.format(group)


def format_conversations(conversations: DataFrame, tokenizer: str, loss_role: str = "assistant") -> DataFrame:
    """Rows of ``conv_id``, ``part``, ``text``, ``token_ids`` and ``loss_mask`` (one flag per token).

    ``conversations`` has one row per ``turn`` with ``role`` and ``text``; nulls count as
    empty, rows without ``conv_id`` form one conversation, other columns are
    ignored.  Only conversations of over ``PART_CHARS`` characters have more
    than one part: their parts, in order, make up the whole.
    """
    rows = by_conversation(conversations)
    schema = T.StructType([rows.schema["conv_id"]] + T.StructType.fromDDL(
        "part int, text string, token_ids array<int>, loss_mask array<boolean>").fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in formatted(batches, tokenizer, loss_role):
            values = (one.conv_id, one.part, one.text, one.token_ids, one.loss_mask)
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def conversation_digests(conversations: DataFrame, tokenizer: str, loss_role: str = "assistant") -> DataFrame:
    """Per conversation, what its rendering holds when read back.

    ``n_turns`` and ``turns_sha256`` (role and text of each turn, each followed
    by a line feed) come from the rendered text, ``loss_chars`` and
    ``loss_sha256`` from the text under the loss mask.
    """
    rows = by_conversation(conversations)
    schema = T.StructType([rows.schema["conv_id"]] + T.StructType.fromDDL(
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint").fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[list] = []
        turns, loss = hashlib.sha256(), hashlib.sha256()
        for one in formatted(batches, tokenizer, loss_role):
            if one.part == 0:
                if len(done) == 10_000:
                    yield batch_of(done)
                    done = []
                turns, loss = hashlib.sha256(), hashlib.sha256()
                done.append([one.conv_id, 0, "", 0, "", 0])
            row = done[-1]
            for role, text in one.turns():
                turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                row[1] += 1
            for text in one.loss_texts():
                loss.update(text.encode("utf-8", "surrogatepass"))
                row[3] += len(text)
            row[2], row[4] = turns.hexdigest(), loss.hexdigest()
            row[5] += len(one.text)
        if done:
            yield batch_of(done)

    arrow = to_arrow_schema(schema)
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
    return rows.mapInArrow(run, schema)
