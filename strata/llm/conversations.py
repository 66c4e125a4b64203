"""Repairing the structure of conversations at the least cost.

A well-formed conversation is empty, or has an optional system message and then
user and assistant in turn.  A row can be kept, given another role or deleted, and
empty messages can be inserted.  Of the cheapest ways the one whose audit, a letter for
each edit, comes first in ASCII order is taken.

Both wishes are one number: its high digits are the cost, and its low digits the letters, the first
one highest and zeros after the last.  So the plain minimum of integers decides everything.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Edits in ASCII order, as digits from 1.  A digit takes three bits.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
DIGIT = 3
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
# From any state all that another one allows is reached at this cost at most: by inserting a
# message and deleting a system message that has become too late.
DETOUR = 5

# What a repaired conversation can end in so far: nothing, or the message of a role.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
# The role that an edit can put after each state, and the state that this leads to.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
ENDS = (START, ASSISTANT)
FOLLOWS = {"s": "u", "u": "a", "a": "u"}

FAULTS = BLANK, DUPLICATE, TRUNCATED = ("blank", "duplicate", "truncated")
_SPACE = "\x20\t\n\x0b\x0c\r"
# Rows after which letters that all ways have in common are set down.
_SETTLE = 64


class Digest(NamedTuple):
    """Digest of messages so far, each written as role and text, with line breaks between them."""

    state: object = hashlib.sha256()
    empty: bool = True

    def of(self, messages: Iterable[tuple[str, str]]) -> Digest:
        text = "\n".join(f"{role}:{text}" for role, text in messages)
        state = self.state.copy()
        state.update((text if self.empty else f"\n{text}").encode("utf-8", "surrogatepass"))
        return Digest(state, False)


class Way(NamedTuple):
    """The cheapest way to a state: its cost, its open letters as one number, and how many these are."""

    cost: int = 0
    letters: int = 0
    length: int = 0
    digest: Digest = Digest()
    # Messages that the digest doesn't cover yet.
    messages: tuple[tuple[str, str], ...] = ()

    def weight(self, width: int) -> int:
        """Cost and letters as one number, for ways of up to ``width`` open letters."""
        return self.cost << DIGIT * width | self.letters << DIGIT * (width - self.length)

    def then(self, edit: int, cost: int, *message: tuple[str, str]) -> Way:
        """This way with one more edit, and the message that it leaves, if any."""
        return Way(self.cost + cost, self.letters << DIGIT | edit, self.length + 1, self.digest, self.messages + message)

    def digested(self) -> Way:
        return self._replace(digest=self.digest.of(self.messages), messages=()) if self.messages else self


def _best(ways: Iterable[tuple[int, Way]]) -> dict[int, Way]:
    """For each state the way of the least weight."""
    ways = list(ways)
    width = max(way.length for _, way in ways)
    best = {}
    for state, way in ways:
        if state not in best or way.weight(width) < best[state].weight(width):
            best[state] = way
    return best


def _with_inserts(ways: dict[int, Way]) -> dict[int, Way]:
    """The ways, and those with one or two messages inserted at their end; more never pay."""
    for _ in range(2):
        inserted = []
        for state, way in ways.items():
            role, then = NEXT[state]
            inserted.append((then, way.then(INSERT, COSTS[INSERT], (role, ""))))
        ways = _best([*ways.items(), *inserted])
    return ways


class Repair:
    """Reads the rows of one conversation in order, and finds faults and the cheapest repair.

    It holds one way for each state and a short hash of each different message, but no texts.
    """

    def __init__(self):
        self.ways = {START: Way()}
        self.settled: list[str] = []
        self.counts = dict.fromkeys(FAULTS, 0)
        self.seen: set[bytes] = set()
        self.rows = self.illegal = self.turns = 0
        self.first_turn = self.last_turn = None
        self.last_role = None

    def _fault(self, role: str, text: str) -> str | None:
        message = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        repeated = message in self.seen
        self.seen.add(message)
        said = text.rstrip(_SPACE)
        if not said:
            return BLANK
        return DUPLICATE if repeated else None if said[-1] in ".!?" else TRUNCATED

    def add(self, turn: int | None, role: str, text: str) -> None:
        """The next row; rows come by turn, those without one first."""
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        initial = role[:1]
        self.illegal += self.rows > 0 and FOLLOWS.get(self.last_role) != initial
        self.last_role = initial
        self.rows += 1

        fault = self._fault(role, text)
        if fault:
            self.counts[fault] += 1
        ways = _with_inserts(self.ways)
        edited = [(state, way.then(DELETE, COSTS[DELETE])) for state, way in ways.items()]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault else 0
            for state, way in ways.items():
                new_role, then = NEXT[state]
                if initial == new_role[0]:
                    edited.append((then, way.then(KEEP, COSTS[KEEP] + extra, (role, text))))
                elif initial == "s" and state == START:
                    edited.append((SYSTEM, way.then(KEEP, COSTS[KEEP] + extra, (role, text))))
                if role != new_role:
                    edited.append((then, way.then(REROLE, COSTS[REROLE] + extra, (new_role, text))))
        best = _best(edited)
        limit = min(way.cost for way in best.values()) + DETOUR
        self.ways = {state: way.digested() for state, way in best.items() if way.cost <= limit}
        if self.rows % _SETTLE == 0:
            self._settle()

    def _settle(self) -> None:
        """Set down the first letters that all ways share, so that numbers stay short in long conversations."""
        shortest = min(way.length for way in self.ways.values())
        heads = [way.letters >> DIGIT * (way.length - shortest) for way in self.ways.values()]
        differing = 0
        for head in heads:
            differing |= head ^ heads[0]
        shared = shortest - -(-differing.bit_length() // DIGIT)
        self.settled.append(_spelled(heads[0] >> DIGIT * (shortest - shared), shared))
        for state, way in self.ways.items():
            left = way.length - shared
            self.ways[state] = way._replace(letters=way.letters & (1 << DIGIT * left) - 1, length=left)

    def result(self) -> tuple:
        """Values of the columns of :func:`repair`, without the conversation's id."""
        ends = [(0, way) for state, way in _with_inserts(self.ways).items() if state in ENDS]
        way = _best(ends)[0].digested()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        audit = "".join(self.settled) + _spelled(way.letters, way.length)
        return (gaps, *self.counts.values(), self.illegal, way.cost, audit, way.digest.state.hexdigest())


def _spelled(letters: int, length: int) -> str:
    """Edits of a number of ``length`` digits."""
    return "".join(EDITS[int(digit) - 1] for digit in f"{letters:o}") if length else ""


_RESULT = ("gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256")


def repair(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation, a row each.

    Returns ``id``; ``gaps``, the turns missing between the first and the last; the numbers of ``blank``,
    ``duplicate`` (role and text were there before) and ``truncated`` messages, each counted under its first fault;
    ``illegal``, the neighbours whose roles don't follow each other; ``cost`` and ``audit`` of the repair, and
    ``repaired_sha256``, a digest of the repaired messages.

    Messages are taken by turn, those without one first, and by role and text within a turn.  Null roles and texts
    count as empty, rows with a null id are one conversation.  Spark sorts each conversation's rows, which then pass by one at a
    time: a task holds no texts, only 16 bytes for each different message of the conversation it is at.
    """
    names = ["id", *_RESULT]
    of = lambda column, kind: F.coalesce(F.col(column).cast(kind), F.lit("")) if kind == "string" else F.col(column).cast(kind)
    rows = messages.select(F.col(id_col).alias("id"), of(turn_col, "long").alias("turn"), of(role_col, "string").alias("role"), of(text_col, "string").alias("text"))
    ordered = rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")
    schema = StructType([rows.schema["id"], *(StructField(n, StringType() if n in ("audit", "repaired_sha256") else LongType()) for n in _RESULT)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def flush() -> pa.RecordBatch:
            columns = [*zip(*done)] or [()] * len(names)
            kinds = [batch.schema.field("id").type, *(pa.string() if n in ("audit", "repaired_sha256") else pa.int64() for n in _RESULT)]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for conversation, *message in zip(*(batch.column(c).to_pylist() for c in ("id", "turn", "role", "text"))):
                if current is None or conversation != current[0]:
                    if current:
                        done.append((current[0], *current[1].result()))
                    current = conversation, Repair()
                current[1].add(*message)
            yield flush()
        if current:
            done.append((current[0], *current[1].result()))
            yield flush()

    return ordered.mapInArrow(run, schema)
