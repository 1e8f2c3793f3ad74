"""Repairing the structure of conversations.

A well-formed conversation is empty, or alternates between user and assistant, starts
with the user (after at most one system turn) and ends with the assistant. Turns that
are blank or repeat an earlier one have to go; a cut-off turn may stay at a price. The
cheapest edits are found from the end backwards over runs of equal turns: one turn of a
kind changes the lowest cost for each state by a min-plus matrix, and a run of n turns by
that matrix's n-th power, put together from cached squares. Halving the runs again then
gives the choice for every turn.

Each conversation passes through one task in order, as its edits depend on all its turns.
There only a letter per turn is held; texts stream past and are spilled by the sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root

#: Costs of the edits and of leaving a cut-off turn in place.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED, FINE = "blank", "duplicate", "truncated", "fine"
FAULTS = (FINE, BLANK, DUPLICATE, TRUNCATED)

#: What may follow: state -> {role initial: next state}. State 0 has nothing yet, 1 only
#: a system turn; 2 waits for the assistant; 3 could end.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
NEVER = 1 << 60

#: Pairs of neighbours that are in order.
LEGAL = ("su", "ua", "au")
#: Conversations of at most this many runs are remembered, as most look like others.
SHORT = 24
#: Conversations per batch of results.
BATCH = 1000

_SPACE = r"\x20\x09-\x0D"
_SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, "
            "illegal long, cost long, audit string")
_TURN = "conv_id long, place long, edit string, role string, text string"


def _edits(state: int, role: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn, smallest letter first: (letter, cost, next state).

    ``I`` puts a turn before this one, which is then still to be dealt with.
    """
    yield "D", DELETE, state
    extra = CUT_OFF if fault == TRUNCATED else 0
    yield from (("I", INSERT, to) for r, to in NEXT[state].items() if r != "s")
    if fault in (FINE, TRUNCATED):
        if role in NEXT[state]:
            yield "K", extra, NEXT[state][role]
        yield from (("R", REROLE + extra, to) for r, to in NEXT[state].items() if r != "s")


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Min-plus product of a matrix with a matrix or a vector."""
    return np.minimum(NEVER, (a[:, :, None] + b[None]).min(1) if b.ndim == 2 else (a + b).min(1))


@cache
def _inserts() -> np.ndarray:
    """Cost of getting from state to state by inserted turns alone."""
    step = np.full((4, 4), NEVER)
    np.fill_diagonal(step, 0)
    for state in range(4):
        for role, to in NEXT[state].items():
            if role != "s":
                step[state, to] = min(step[state, to], INSERT)
    return _times(_times(step, step), step)


@cache
def _power(role: str, fault: str, exponent: int) -> np.ndarray:
    """Lowest costs from state to state over 2 ** exponent turns of a kind."""
    if exponent:
        half = _power(role, fault, exponent - 1)
        return _times(half, half)
    step = np.full((4, 4), NEVER)
    for state in range(4):
        for letter, cost, to in _edits(state, role, fault):
            if letter != "I":
                step[state, to] = min(step[state, to], cost)
    return _times(_inserts(), step)


def _before(role: str, fault: str, count: int, after: np.ndarray) -> np.ndarray:
    """Lowest cost to the end for each state before a run, from those after it."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            after = _times(_power(role, fault, exponent), after)
    return after


def _choices(role: str, fault: str, count: int, state: int, after: np.ndarray,
             letters: list[str]) -> int:
    """Add the edits of a run to ``letters``; returns the state after it."""
    if count > 1:
        half = count // 2
        state = _choices(role, fault, count - half, state,
                         _before(role, fault, half, after), letters)
        return _choices(role, fault, half, state, after, letters)
    left = _before(role, fault, 1, after)
    while True:
        for letter, cost, to in _edits(state, role, fault):
            if cost + (left if letter == "I" else after)[to] == left[state]:
                letters.append(letter)
                state = to
                break
        if letter != "I":
            return state


def cheapest_edits(turns: tuple[tuple[str, str, int], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, of equally cheap ones the first in order.

    ``turns`` lists runs of equal turns as (role initial, fault, number). The letters are
    K (keep), R (change the role), D (delete) and I (insert). Any initial but s, u and a
    stands for a role that cannot stay.
    """
    after = [_times(_inserts(), np.where(np.isin(range(4), ENDS), 0, NEVER))]
    for role, fault, count in reversed(turns):
        after.append(_before(role, fault, count, after[-1]))
    cost, state, letters = int(after.pop()[0]), 0, []
    for role, fault, count in turns:
        state = _choices(role, fault, count, state, after.pop(), letters)
    while state not in ENDS:
        letters.append("I")
        state = NEXT[state]["a" if state == 2 else "u"]
    return cost, "".join(letters)


_remembered = lru_cache(1 << 16)(cheapest_edits)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation of sorted batches with an iterator over its rows."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _batches(rows: Iterable[tuple], names: list[str], most: int = BATCH) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most ``most`` rows and about a million characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) == most or size > 1_000_000:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names)


def _summarise(turns: Iterator[tuple]) -> tuple:
    """Gaps, faults, order, cost and edits of one conversation."""
    counts, illegal = dict.fromkeys(FAULTS, 0), 0
    numbers, first, last = 0, 0, None
    runs: list[list] = []
    for _, number, role, fault in turns:
        if number is not None and number != last:
            first = number if last is None else first
            numbers, last = numbers + 1, number
        counts[fault] += 1
        if runs:
            illegal += runs[-1][0] + role not in LEGAL
        if runs and runs[-1][:2] == [role, fault]:
            runs[-1][2] += 1
        else:
            runs.append([role, fault, 1])
    edits = _remembered if len(runs) <= SHORT else cheapest_edits
    gaps = 0 if last is None else last - first + 1 - numbers
    return (gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegal,
            *edits(tuple(map(tuple, runs))))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _SUMMARY.split(", ")]
    return _batches(((conversation, *_summarise(turns))
                     for conversation, turns in _conversations(batches)), names)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits that stand in the first row of each conversation."""
    def remaining() -> Iterator[tuple]:
        for conversation, rows in _conversations(batches):
            state = place = 0
            for letter in next(rows)[2]:
                if letter == "D":
                    next(rows)
                    continue
                _, role, text = (conversation, "", "") if letter == "I" else next(rows)
                if letter != "K":
                    role = "assistant" if state == 2 else "user"
                state = NEXT[state][role[0]]
                yield conversation, place, letter, role, text
                place += 1
    return _batches(remaining(), [field.split()[0] for field in _TURN.split(", ")])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conversation, turns in _conversations(batches):
            digest = hashlib.sha256()
            for _, place, _, role, text in turns:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conversation, digest.hexdigest()
    return _batches(digests(), ["conv_id", "repaired_sha256"])


def _ordered(turns: DataFrame, *first: Column) -> DataFrame:
    """Whole conversations in order. Equal turn numbers go by role and content."""
    return turns.sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(),
                                      "role", "content")


class Repair:
    """The cheapest repair of every conversation in ``turns``.

    ``turns`` has ``conv_id``, ``turn`` (a number), ``role`` and ``text``; other columns are
    ignored. Turns are taken by number, nulls first. A null role or text counts as one
    space, and rows without ``conv_id`` are left out. A turn's first fault counts: blank,
    duplicate (role and text came before) or truncated (no final ``.``, ``!`` or ``?``).
    """

    def __init__(self, turns: DataFrame):
        checkpoint_root(turns.sparkSession)
        space = F.lit(" ")
        self.turns = turns.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"),
            F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")) \
            .withColumn("content", F.unhex(F.md5(F.concat("role", F.lit("\0"), "text"))))
        earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "content").orderBy(
            F.col("turn").asc_nulls_first())) > 1
        light = self.turns.select(
            "conv_id", "turn", "role", "content",
            F.when(~F.col("text").rlike(f"[^{_SPACE}]"), BLANK)
            .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), TRUNCATED).otherwise(FINE).alias("fault"))
        #: One row per conversation: gaps, number of each fault, illegal neighbours, cost, audit.
        self.summaries = _ordered(light.repartition("conv_id").withColumn(
            "fault", F.when(earlier & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))) \
            .select("conv_id", "turn", F.left("role", F.lit(1)), "fault") \
            .mapInArrow(_summaries, _SUMMARY).checkpoint()

    def repaired(self) -> DataFrame:
        """The turns that remain: (conv_id, place, edit, role, text), whole and in order."""
        edits = self.summaries.select("conv_id", F.lit(None).cast("long").alias("turn"),
                                      F.lit("").alias("role"), F.col("audit").alias("text"),
                                      F.lit(None).cast("binary").alias("content"))
        return _ordered(edits.unionByName(self.turns).repartition("conv_id"),
                        F.col("content").isNotNull()) \
            .select("conv_id", "role", "text").mapInArrow(_apply, _TURN)

    def digests(self) -> DataFrame:
        """(conv_id, repaired_sha256) of the ``role:text`` lines of conversations with any."""
        return self.repaired().mapInArrow(_digests, "conv_id long, repaired_sha256 string")
