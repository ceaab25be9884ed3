"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn.  The edits that lead there (keep a turn, give it the other role,
delete it, insert an empty one) form a lattice of turns read and roles written so far.
Two Dijkstra searches, from its start and from its end, meet at the cheapest repair;
among equally cheap ones the audit, the string of the edits' initials, decides.

Long conversations are searched in blocks.  Few repairs stay in the running from one
block to the next, and edits on which they agree are settled, so a conversation
need not fit into memory.
"""

from __future__ import annotations

import hashlib
import os.path
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF_COST = 1  # of a cut-off turn that stays
WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK = 64

# What the turns written so far end in.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (NOTHING, ASSISTANT)
# One letter per turn read: its role's initial ("-" if none may stay), a capital if it is cut off; "x" has to go.
AFTER_KEEPING = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER,
                 ("a", USER): ASSISTANT}
# A repair that ends in the first state can go on as one that ends in the second, for at most this much more.
GOING_ON_AS = {(ASSISTANT, NOTHING): 3, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 2,
               (USER, NOTHING): 5, (USER, SYSTEM): 2, (USER, ASSISTANT): 2}


def next_state(state: int) -> int:
    """The state after a turn whose role may be chosen."""
    return ASSISTANT if state == USER else USER


def edits(turn: str | None, state: int) -> Iterator[tuple[str, int, int]]:
    """Each edit possible in ``state`` with its cost and the next state; without a ``turn`` only insertion."""
    if turn is None:
        yield INSERT, COSTS[INSERT], next_state(state)
        return
    yield DELETE, COSTS[DELETE], state
    if turn != "x":
        extra = CUT_OFF_COST if turn.isupper() or turn == "+" else 0
        yield REROLE, COSTS[REROLE] + extra, next_state(state)
        if (turn.lower(), state) in AFTER_KEEPING:
            yield KEEP, COSTS[KEEP] + extra, AFTER_KEEPING[turn.lower(), state]


@lru_cache(maxsize=1)
def edits_back() -> dict[tuple[str | None, int], list[tuple[str, int, int]]]:
    """The edits that lead into a state, with the state before."""
    back: dict = {(turn, state): [] for turn in (None, *"xsuaSUA-+") for state in range(4)}
    for turn, _ in [key for key in back if key[1] == NOTHING]:
        for before in range(4):
            for edit, cost, state in edits(turn, before):
                back[turn, state].append((edit, cost, before))
    return back


@lru_cache(maxsize=100_000)
def cheapest(turns: str, start: int, end: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits of ``turns`` (at least one) from state ``start`` to
    ``end``; of equally cheap ones the least audit.  Null if no edits lead there.

    Nodes are settled by cost, then by turns passed: keeping a turn may cost nothing,
    so only then is the least audit of a node known.
    """
    size = len(turns)
    heaps = [[(0, 0, "", start)], [(0, 0, "", end)]]
    settled: list[dict[tuple[int, int], tuple[int, str]]] = [{}, {}]
    best: tuple[int, str] | None = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, passed, audit, state = heappop(heaps[side])
        at = size - passed if side else passed
        if (at, state) in settled[side]:
            continue
        settled[side][at, state] = cost, audit
        turn = turns[at - side] if 0 <= at - side < size else ""
        for read in (None, turn) if turn else (None,):
            for edit, price, other in edits_back()[read, state] if side else edits(read, state):
                there = at if read is None else at - 1 if side else at + 1
                longer = edit + audit if side else audit + edit
                heappush(heaps[side], (cost + price, passed + (read is not None), longer, other))
                if (there, other) in settled[1 - side]:
                    rest, its_audit = settled[1 - side][there, other]
                    whole = cost + price + rest, its_audit + longer if side else longer + its_audit
                    best = whole if best is None else min(best, whole)
    return best


@dataclass
class Turn:
    role: str
    text: str
    fault: str | None = None

    def letter(self) -> str:
        """How the search sees this turn."""
        if self.fault in ("blank", "duplicate"):
            return "x"
        role = self.role[:1] if self.role[:1] in ("s", "u", "a") else "-"
        return role if self.fault is None else "+" if role == "-" else role.upper()


@dataclass
class Repair:
    """The repair of one conversation, fed turn by turn in order."""
    cost: int = 0
    state: int = NOTHING
    held: list[Turn] = field(default_factory=list)
    searched: int = 0
    running: dict[int, tuple[int, str]] = field(default_factory=lambda: {NOTHING: (0, "")})
    seen: set[bytes] = field(default_factory=set)

    def add(self, role: str | None, text: str | None) -> tuple[Turn, Iterator[tuple[str, Turn]]]:
        """The turn with its fault, and the edits that are settled by now."""
        turn = Turn(role or "", text or "")
        ending = turn.text.rstrip(WHITE_SPACE)[-1:]
        if not ending:
            turn.fault = "blank"
        else:
            said = hashlib.blake2b(f"{len(turn.role)} {turn.role}{turn.text}".encode(), digest_size=16).digest()
            turn.fault = "duplicate" if said in self.seen else None if ending in ".!?" else "truncated"
            self.seen.add(said)
        self.held.append(turn)
        return turn, self._search() if len(self.held) - self.searched == BLOCK else iter(())

    def finish(self) -> Iterator[tuple[str, Turn]]:
        """The edits still open; the cost is known afterwards."""
        yield from self._search()
        self.cost, audit = min(self.running[end] for end in SOUND_ENDS if end in self.running)
        yield from self._settle(audit)

    def _search(self) -> Iterator[tuple[str, Turn]]:
        turns = "".join(turn.letter() for turn in self.held[self.searched:])
        if not turns:
            return
        further: dict[int, tuple[int, str]] = {}
        for end in range(4):
            found = [(cost + more[0], audit + more[1]) for start, (cost, audit) in self.running.items()
                     if (more := cheapest(turns, start, end)) is not None]
            if found:
                further[end] = min(found)
        beaten = {worse for (better, worse), more in GOING_ON_AS.items() if better in further and worse in further
                  and further[worse][0] > further[better][0] + more}
        further = {end: found for end, found in further.items() if end not in beaten}
        agreed = os.path.commonprefix([audit for _, audit in further.values()])
        self.running = {end: (cost, audit[len(agreed):]) for end, (cost, audit) in further.items()}
        self.searched = len(self.held)
        yield from self._settle(agreed)

    def _settle(self, audit: str) -> Iterator[tuple[str, Turn]]:
        """Each edit of ``audit`` with the turn that comes of it."""
        used = 0
        for edit in audit:
            turn = Turn("", "")
            if edit != INSERT:
                turn, used = self.held[used], used + 1
            if edit in (REROLE, INSERT):
                self.state = next_state(self.state)
                turn = Turn("user" if self.state == USER else "assistant", turn.text, turn.fault)
            elif edit == KEEP:
                self.state = AFTER_KEEPING[turn.role[0], self.state]
            yield edit, turn
        del self.held[:used]
        self.searched -= used


# ------------------------------------------------------------ on tables

def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id with its rows of turn, role and text; rows come sorted."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return ((conv_id, (row[1:] for row in own)) for conv_id, own in groupby(rows, key=lambda row: row[0]))


def _mapped(conversations: DataFrame, fields: str, make: Callable[[object, Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """The rows that ``make`` gives for each conversation's id and sorted rows."""
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    schema = T.StructType([rows.schema["conv_id"]] + T.StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (row for conv_id, own in _conversations(batches) for row in make(conv_id, own))
        while some := list(islice(made, 2000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits of every conversation in order: ``conv_id``, ``place`` (from 0), ``edit`` (initial),
    ``fault`` (blank, duplicate, truncated or null), ``role`` and ``text``.

    Without the rows whose edit is ``D``, these are the repaired conversations.
    ``conversations`` has one row per ``turn`` with ``role`` and ``text``; they are taken by
    turn, nulls first, equal turns by role and text.  Null roles and texts count as
    empty, rows without ``conv_id`` form one conversation, other columns are ignored.
    """
    def make(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        repair, place = Repair(), 0
        for step in chain((repair.add(role, text)[1] for _, role, text in rows), [repair.finish()]):
            for edit, turn in step:
                yield conv_id, place, edit, turn.fault, turn.role, turn.text
                place += 1

    return _mapped(conversations, "place bigint, edit string, fault string, role string, text string", make)


def repair_reports(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its repair costs.

    ``gaps`` counts the turn numbers missing between the first and the last one,
    ``blank``, ``duplicate`` and ``truncated`` the turns with that fault first, ``illegal``
    the neighbours whose roles may not follow each other.  ``cost`` and ``audit`` are
    those of the edits of :func:`repair_conversations`, which also says how rows are
    taken; ``repaired_sha256`` is the digest of the repaired turns, ``role:text``, one a line.
    """
    def make(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        repair, faults, digest, audit = Repair(), Counter(), hashlib.sha256(), []
        illegal, before, first, last, distinct, written = 0, None, None, None, 0, False

        def take(settled: Iterator[tuple[str, Turn]]) -> None:
            nonlocal written
            for edit, turn in settled:
                audit.append(edit)
                if edit != DELETE:
                    digest.update(f"{chr(10) if written else ''}{turn.role}:{turn.text}".encode())
                    written = True

        for number, role, text in rows:
            turn, settled = repair.add(role, text)
            take(settled)
            faults[turn.fault] += 1
            illegal += before is not None and before + turn.role[:1] not in ("su", "ua", "au")
            before = turn.role[:1]
            if number is not None:
                first = number if first is None else first
                distinct += number != last
                last = number
        take(repair.finish())
        gaps = 0 if first is None else last - first + 1 - distinct
        yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, repair.cost,
               "".join(audit), digest.hexdigest())

    return _mapped(conversations, "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                                  "cost bigint, audit string, repaired_sha256 string", make)
