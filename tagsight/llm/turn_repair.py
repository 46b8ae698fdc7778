"""Cheapest repair of conversations whose turns are missing, blank, repeated, cut off or under the wrong role.

A repaired conversation is empty or has an optional system turn and then user and assistant turns in pairs. Turns may be
kept, given another role, deleted or inserted, each at a cost. A Viterbi search reads a conversation turn by turn and keeps the
cheapest way into each state. The ways form a tree in which every node counts its users; what nothing uses any more is
dropped. Once all ways share their first edits, these are final and leave the search, so it holds no more than the turns on
which the ways still differ.

Of equally cheap repairs, the one whose edits come first as a string counts. That compares whole undecided strings of edits.
Two of them that end with the same turn are never one the start of the other, so their order stays as it is whatever
follows, and it is enough to keep each way's place in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsight.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5  # for each turn without an end that stays

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
FAULTS = (BLANK, DUPLICATE, TRUNCATED)
WHITE_SPACE = " \t\n\x0b\x0c\r"

# What the repaired conversation ends with so far. A user turn is due after everything but a user turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

# (from, to): what it costs at most to go on from one state just as from the other. A way that is dearer than another by
# more than that can't win any more.
DETOURS = {
    (NOTHING, SYSTEM): 0, (NOTHING, USER): 5, (NOTHING, ASSISTANT): 0,
    (SYSTEM, NOTHING): 10, (SYSTEM, USER): 5, (SYSTEM, ASSISTANT): 10,
    (USER, NOTHING): 7, (USER, SYSTEM): 5, (USER, ASSISTANT): 5,
    (ASSISTANT, NOTHING): 2, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 5,
}


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One edit. Deleted turns come with the role and text that they had."""

    edit: str
    role: str
    text: str
    cost: int
    turn: int | None


def _after(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(4096)
def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(from, to, cost, edits): the best insertions before a turn together with the turn's own edit."""
    best = {}
    for first in ENDS:
        state = first
        for inserted in range(3):
            options = [(state, COSTS[DELETE], DELETE)]
            if fault not in (BLANK, DUPLICATE):
                extra = CUT_OFF if fault == TRUNCATED else 0
                options.append((_after(state), COSTS[REROLE] + extra, REROLE))
                if initial == ("a" if state == USER else "u"):
                    options.append((_after(state), COSTS[KEEP] + extra, KEEP))
                if initial == "s" and state == NOTHING:
                    options.append((SYSTEM, COSTS[KEEP] + extra, KEEP))
            for to, cost, edit in options:
                move = (cost + inserted * COSTS[INSERT], INSERT * inserted + edit)
                best[first, to] = min(best.get((first, to), move), move)
            state = _after(state)
    return [(first, to, *move) for (first, to), move in best.items()]


class _Way:
    """A node of the tree: the edits for one turn, after those of ``before``."""

    __slots__ = ("before", "edits", "state", "turn", "users")

    def __init__(self, before: _Way | None, edits: str, state: int, turn: Turn | None):
        self.before, self.edits, self.state, self.turn, self.users = before, edits, state, turn, 0
        if before:
            before.users += 1

    def release(self) -> None:
        way = self
        while way:
            way.users -= 1
            if way.users:
                return
            way = way.before


def _written(edits: str, state: int, turn: Turn | None) -> Iterator[Edit]:
    """Edits in full; ``state`` is the one before them."""
    for edit in edits:
        due = "assistant" if state == USER else "user"
        if edit == INSERT:
            yield Edit(edit, due, "", COSTS[edit], None)
        else:
            cost = COSTS[edit] + (CUT_OFF if turn.fault == TRUNCATED and edit != DELETE else 0)
            yield Edit(edit, due if edit == REROLE else turn.role, turn.text, cost, turn.turn)
        if edit == KEEP and turn.role[:1] == "s":
            state = SYSTEM
        elif edit != DELETE:
            state = _after(state)


def repair(turns: Iterator[Turn]) -> Iterator[Edit]:
    """The edits that repair one conversation, each as soon as nothing can change it any more."""
    root = _Way(None, "", NOTHING, None)
    root.users = 1
    ways = {NOTHING: (0, 0, root)}  # by state: cost, place in the order of all edits so far, last node
    for turn in turns:
        best = {}
        for first, to, cost, edits in _moves(turn.role[:1], turn.fault):
            if first in ways:
                total, place, _ = ways[first]
                option = (total + cost, place, edits, first)
                best[to] = min(best.get(to, option), option)
        lost = {to for (via, to), more in DETOURS.items() if via in best and to in best and best[to][0] > best[via][0] + more}
        best = {to: option for to, option in best.items() if to not in lost}
        places = {to: i for i, to in enumerate(sorted(best, key=lambda to: best[to][1:3]))}
        grown = {to: (cost, places[to], _Way(ways[first][2], edits, first, turn)) for to, (cost, _, edits, first) in best.items()}
        for _, _, way in grown.values():
            way.users += 1
        for _, _, way in ways.values():
            way.release()
        ways = grown
        if root.users == 1:
            shared = _path(next(iter(ways.values()))[2], root)
            last = {id(way) for _, _, way in ways.values()}
            for way in shared:
                yield from _written(way.edits, way.state, way.turn)
                root, way.before = way, None
                if way.users > 1 or id(way) in last:
                    break
    ends = [(cost + len(ENDS[state]) * COSTS[INSERT], place, state) for state, (cost, place, _) in ways.items()]
    _, _, state = min(ends)
    for way in _path(ways[state][2], root):
        yield from _written(way.edits, way.state, way.turn)
    yield from _written(ENDS[state], state, None)


def _path(way: _Way, root: _Way) -> list[_Way]:
    """The nodes after ``root`` up to ``way``."""
    found = []
    while way is not root:
        found.append(way)
        way = way.before
    return found[::-1]


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def with_faults(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, fault)`` in order, every conversation in one partition.

    ``fault`` is the first that a turn has: ``blank``, ``duplicate`` (role and text occurred before) or ``truncated`` (no end of a
    sentence). Turns are ordered by number, nulls first, then by role and text. A null role or text counts as one blank.
    Repeated rows are turns of their own. Sorting may spill, so a conversation may have any length.
    """
    clean = conversations.select("conv_id", "turn", _text("role").alias("role"), _text("text").alias("text"))
    said = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("turn")
    counted = clean.repartition("conv_id").withColumn("time", F.row_number().over(said))
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(trimmed == "", BLANK).when(F.col("time") > 1, DUPLICATE).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    ordered = counted.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", "time")
    return ordered.select("conv_id", "turn", "role", "text", "fault")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (Turn(*row[1:]) for row in group)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, edit, role, text, cost, turn)``: every edit of every conversation, places from 0.

    The repaired conversation is what isn't deleted (``edit != 'D'``); ``turn`` is the original turn's number.
    See :func:`with_faults` for the order of turns and for nulls.
    """
    ship_package(conversations.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()), ("cost", pa.int64()), ("turn", pa.int64())])

    def edits(batches):
        found = ((conv_id, i, *edit) for conv_id, turns in _conversations(batches) for i, edit in enumerate(repair(turns)))
        return _batches(found, schema)

    return _whole_numbers(with_faults(conversations)).mapInArrow(edits, "conv_id long, place long, edit string, role string, text string, cost long, turn long")


def _whole_numbers(turns: DataFrame) -> DataFrame:
    return turns.withColumn("conv_id", F.col("conv_id").cast("long")).withColumn("turn", F.col("turn").cast("long"))


def _report(turns: Iterator[Turn]) -> tuple:
    """Faults, costs, edits and digest of one conversation, in one reading."""
    faults, numbers, illegal, before = dict.fromkeys(FAULTS, 0), [], 0, None

    def seen():
        nonlocal illegal, before
        for turn in turns:
            if turn.fault:
                faults[turn.fault] += 1
            if turn.turn is not None and numbers[1:2] != [turn.turn]:
                numbers[:] = [numbers[0], turn.turn, numbers[2] + 1] if numbers else [turn.turn, turn.turn, 1]
            if before is not None and before + turn.role[:1] not in ("su", "ua", "au"):
                illegal += 1
            before = turn.role[:1]
            yield turn

    cost, audit, digest = 0, [], hashlib.sha256()
    line_end = ""
    for edit in repair(seen()):
        cost += edit.cost
        audit.append(edit.edit)
        if edit.edit != DELETE:
            digest.update(f"{line_end}{edit.role}:{edit.text}".encode())
            line_end = "\n"
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
    return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: what was wrong with it, what the repair costs, and a digest of the repaired turns.

    ``gaps`` counts numbers missing between the first and last turn, ``illegal`` neighbours whose roles don't follow each other.
    ``audit`` has one letter for each edit. The digest is of ``role:text`` of each repaired turn, joined by line breaks.
    """
    ship_package(conversations.sparkSession)
    counts = ["gaps", *FAULTS, "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reports(batches):
        return _batches(((conv_id, *_report(turns)) for conv_id, turns in _conversations(batches)), schema)

    columns = ", ".join(["conv_id long", *(f"{c} long" for c in counts), "audit string", "repaired_sha256 string"])
    return _whole_numbers(with_faults(conversations)).mapInArrow(reports, columns)
