"""Repairing the structure of conversations at the least cost.

A repaired conversation has an optional system turn, then user and assistant in
turn, ending with the assistant.  Turns are kept, given another role or deleted,
and empty ones are inserted.  The states between two turns form a lattice whose
arcs are these edits, so the cheapest repair is a shortest path.  An auction
prices the lattice from the last turn back to the first; then the path follows
tight arcs forwards and takes the first in the alphabet where several are tight.

A conversation passes through its task as an ordered stream, first backwards,
then forwards.  Only the prices of one turn are held, never the conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.auction import settle

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3

# Who spoke last in the repaired conversation, and who may speak next.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
AFTER = len(STATES)
END = 2 * AFTER

EDITED = "conv_id long, place long, turn long, was string, fault string, edit string, cost long, role string, text string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Crossing(NamedTuple):
    """One turn of the lattice, seen from each state before it."""

    prices: tuple[int, ...]  # distance to the end, above that of the cheapest state
    edits: tuple[tuple[tuple[str, int, int], ...], ...]  # letter, cost and state reached


def _edits(state: int, initial: str | None, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """Edits open in a state: letter, cost, node reached.  Nodes from ``AFTER`` on lie behind the turn."""
    for who, to in NEXT[state].items():
        if to in NAMES:
            yield "I", INSERT, to
    if initial is None:
        if state in (START, ASSISTANT):
            yield "", 0, END
        return
    yield "D", DELETE, AFTER + state
    if fault in (None, "truncated"):
        left = CUT_OFF if fault else 0
        for who, to in NEXT[state].items():
            if who == initial:
                yield "K", left, AFTER + to
            elif to in NAMES:
                yield "R", REROLE + left, AFTER + to


@lru_cache(maxsize=100_000)
def crossing(initial: str | None, fault: str | None, ahead: tuple[int, ...]) -> Crossing:
    """Cross a turn with this role initial and fault; ``ahead`` are the prices behind it.

    Without an initial it is the end of the conversation.
    """
    price = {AFTER + s: p for s, p in enumerate(ahead)} | {END: 0}
    settled, arcs = set(price), lambda node: [(cost, to) for _, cost, to in _edits(node, initial, fault)]
    for state in STATES:
        settle(state, arcs, price, settled)
    ways = []
    for state in STATES:
        way, node = [], state
        while node < AFTER:
            letter, cost, to = min(e for e in _edits(node, initial, fault) if e[1] + price[e[2]] == price[node])
            way.append((letter, cost, to % AFTER))
            node = to
        ways.append(tuple(way))
    least = min(price[s] for s in STATES)
    return Crossing(tuple(price[s] - least for s in STATES), tuple(ways))


LAST = crossing(None, None, ())


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the prices behind each turn; turns arrive last first."""
    current, ahead = object(), ()
    for batch in batches:
        found = []
        for conv, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))):
            if conv != current:
                current, ahead = conv, LAST.prices
            found.append(ahead)
            ahead = crossing(initial, fault, ahead).prices
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], [*batch.schema.names, "ahead"])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the cheapest path; turns arrive in order."""
    names = [c.split()[0] for c in EDITED.split(", ")]
    current, state, place = None, START, 0
    started = False
    rows: list[tuple] = []

    def step(way, turn, was, fault, source):
        """Note the edits of a way, the last of which is the turn's own unless the conversation ends."""
        nonlocal state, place
        for letter, cost, to in way:
            if letter:
                own = letter != "I"
                role = None if letter == "D" else was if letter == "K" else NAMES[to]
                rows.append((current, place, *((turn, was, fault) if own else (None,) * 3), letter, cost, role, source if own else None))
                place += 1
            state = to

    def flushed(texts: pa.Array) -> pa.RecordBatch:
        *columns, source = zip(*rows) if rows else [()] * len(names)
        types = [pa.int64()] * 3 + [pa.string()] * 3 + [pa.int64(), pa.string()]
        text = texts.take(pa.array(source, pa.int64())).cast(pa.string()).fill_null("")
        rows.clear()
        return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, types)), text], names)

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "initial", "fault", "ahead"))
        for at, (conv, turn, was, initial, fault, ahead) in enumerate(zip(*columns)):
            if not started or conv != current:
                if started:
                    step(LAST.edits[state], None, None, None, None)
                started, current, state, place = True, conv, START, 0
            step(crossing(initial, fault, tuple(ahead)).edits[state], turn, was, fault, at)
        yield flushed(batch.column("text"))
    if started:
        step(LAST.edits[state], None, None, None, None)
        yield flushed(pa.array([], pa.string()))


def repaired(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, edit by edit.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken by
    number, without a number first, and by role and text where numbers repeat; a
    null role or text is empty.  A turn's fault is ``blank``, ``duplicate`` (role
    and text occurred before) or ``truncated`` (no closing ``.``, ``!`` or ``?``);
    the first two have to be deleted.

    Returns a row per edit, in order of ``place``: ``edit`` is K (keep), R
    (another role), D (delete) or I (insert an empty turn); ``role`` is the new
    role, null for deleted turns, and ``was`` the old one.  The rows of a
    conversation are in one partition and in order.
    """
    turn, role, text = F.col("turn").cast("long"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"), role.alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("nth", F.row_number().over(same))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    rows = rows.select("conv_id", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    backwards = rows.sortWithinPartitions("conv_id", *[F.col(c).desc() for c in ("turn", "role", "text")])
    priced = backwards.mapInArrow(_price, "conv_id long, turn long, role string, text string, initial string, fault string, ahead array<int>")
    return priced.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_walk, EDITED)


class _Summary:
    """Figures of one conversation, added up edit by edit."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.first = self.last = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit: list[str] = []
        self.digest, self.lines = sha256(), 0

    def add(self, turn: int | None, was: str | None, fault: str | None, edit: str, cost: int, role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
            if self.before is not None and self.before[:1] + was[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = was
            if fault:
                self.faults[fault] += 1
        if role is not None:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split() for c in REPORT.split(", ")]
    schema = pa.schema([(c, pa.int64() if t == "long" else pa.string()) for c, t in names])
    current = None
    for batch in batches:
        done = []
        for conv, _, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv != current.conv_id:
                if current:
                    done.append(current.row())
                current = _Summary(conv)
            current.add(*edit)
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """A row per conversation: its faults, the cheapest repair, and a digest of the result.

    ``gaps`` counts turn numbers that are missing, ``illegal`` pairs of
    neighbours that may not follow each other, ``audit`` lists the edits, and
    ``repaired_sha256`` is that of the repaired ``role:text`` lines.
    """
    return repaired(turns).mapInArrow(_summarise, REPORT)
