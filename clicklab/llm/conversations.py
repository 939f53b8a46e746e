"""Repair of conversations whose turns are missing, repeated, cut off or by the wrong speaker.

A sound conversation is empty, or it has an optional system turn and then pairs of a user's and an
assistant's turn.  Roles count by their first letter.  ``plan_repairs`` finds the cheapest edits that make one:

====== ==== =============================================================
edit   cost
====== ==== =============================================================
Keep      0 and 3 if the turn is cut off (no final ``.``, ``!`` or ``?``)
Rerole    3 to user or assistant; and 3 if the turn is cut off
Delete    4 the only edit for blank turns and for those said before
Insert    3 an empty turn of a user or an assistant
====== ==== =============================================================

This is weighted CYK parsing.  The grammar has a symbol for every two places of a
conversation (before its first turn, after a system, user or assistant turn): the turns that lead
from one place to the other.  Its rules are those of Chomsky normal form, from-via-to or a single turn.  Each span
of turns has a cell with the cheapest (cost, edits) of every symbol, inserted turns included.
Cells are combined bottom-up by span length.  As every symbol can be split at any turn, spans
of 1, 2, 4 ... turns suffice, and the work grows with the number of turns, not with its cube.

Turns are read in order of their number (null first), role and text, a row at a time: a task never holds a
conversation's texts, only a letter per turn.  Null roles and texts count as one space, rows whose
conversation is null form one conversation, and an empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Places: 0 before the first turn, 1 after a system, 2 after a user, 3 after an assistant turn.
_STEPS = {"s": [(0, 1)], "u": [(0, 2), (1, 2), (3, 2)], "a": [(2, 3)]}
_PLACES, _ENDS = range(4), (0, 3)
_BLANK, _REPEATED, _CUT = "b", "d", "t"
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

Cell = dict[tuple[int, int], tuple[int, str]]


def _cheapest(ways: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, way in ways:
        if symbol not in cell or way < cell[symbol]:
            cell[symbol] = way
    return cell


def combined(left: Cell, right: Cell) -> Cell:
    """Cell of two adjacent spans taken together."""
    return _cheapest(
        ((start, end), (cost + more, edits + others))
        for (start, via), (cost, edits) in left.items()
        for (there, end), (more, others) in right.items()
        if via == there
    )


@cache
def _inserted() -> Cell:
    """Cheapest turns to insert between any two turns."""
    one = [(step, (INSERT, "I")) for role in "ua" for step in _STEPS[role]]
    cell = _cheapest(iter([((p, p), (0, "")) for p in _PLACES] + one))
    return combined(cell, cell)


@cache
def turn_cell(role: str, fault: str) -> Cell:
    """Cell of a single turn by the first letter of its role, with turns inserted around it."""
    ways = [((p, p), (DELETE, "D")) for p in _PLACES]
    if fault not in (_BLANK, _REPEATED):
        extra = CUT_OFF if fault == _CUT else 0
        ways += [(step, (extra, "K")) for step in _STEPS.get(role, [])]
        ways += [(step, (REROLE + extra, "R")) for r in "ua" for step in _STEPS[r]]
    return combined(combined(_inserted(), _cheapest(iter(ways))), _inserted())


def cheapest_edits(turns: Iterator[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of (role letter, fault) turns; of equally cheap edits, those first in ASCII order."""
    spans: list[tuple[int, Cell]] = []
    for role, fault in turns:
        length, cell = 1, turn_cell(role, fault)
        while spans and spans[-1][0] == length:
            length, cell = 2 * length, combined(spans.pop()[1], cell)
        spans.append((length, cell))
    whole = reduce(combined, [cell for _, cell in spans], _inserted())
    return min(way for (start, end), way in whole.items() if start == 0 and end in _ENDS)


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], fields: dict[str, str], most: int = 1 << 24
) -> DataFrame:
    """Apply a function to the rows of each partition, in order and one at a time.

    The result has the first column of ``df``, then ``fields`` (name: ``long`` or ``string``).
    """
    arrow = {"long": pa.int64(), "string": pa.string()}

    def batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([first.schema.field(0), *[pa.field(n, arrow[t]) for n, t in fields.items()]])
            rows = (row for b in chain([first], batches) for row in zip(*(c.to_pylist() for c in b.columns)))
            held, size = [], 0
            for row in function(rows):
                held.append(row)
                size += 64 + sum(len(v) for v in row if isinstance(v, str))
                if size > most:
                    yield batch(held, schema)
                    held, size = [], 0
            if held:
                yield batch(held, schema)

    key = df.schema[0]
    return df.mapInArrow(apply, ", ".join([f"`{key.name}` {key.dataType.simpleString()}", *map(" ".join, fields.items())]))


def _plan(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation of sorted (conversation, turn, role letter, fault) rows."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        counts = dict.fromkeys(_COUNTS, 0)
        last = before = None

        def counted() -> Iterator[tuple[str, str]]:
            nonlocal last, before
            names = {_BLANK: "blank", _REPEATED: "duplicate", _CUT: "truncated"}
            for _, turn, role, fault in turns:
                if turn is not None and turn != last:
                    counts["gaps"] += 0 if last is None else turn - last - 1
                    last = turn
                if fault:
                    counts[names[fault]] += 1
                counts["illegal"] += before is not None and before + role not in ("su", "ua", "au")
                before = role
                yield role, fault

        counts["cost"], edits = cheapest_edits(counted())
        yield conversation, *counts.values(), edits


def _in_order(turns: DataFrame, conversation: str, turn: str) -> DataFrame:
    text = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), *text)


def plan_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Per conversation: its faults, the cost of its repair and the initials of the edits (``audit``).

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns count by
    their first fault; ``illegal`` counts neighbouring turns of roles that can't follow each other.
    """
    space = r"\x20\x09-\x0D"
    said_before = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(f"[^{space}]"), _BLANK)
        .when(said_before, _REPEATED)
        .when(~F.col("text").rlike(rf"[.!?][{space}]*\z"), _CUT)
        .otherwise("")
    )
    # Partitioned once by conversation, which also serves the window.
    rows = _in_order(turns, conversation, turn).repartition("conversation").withColumn("fault", fault)
    rows = rows.sortWithinPartitions("conversation", "turn", "role", "text")
    rows = rows.select("conversation", "turn", F.substring("role", 1, 1).alias("role"), "fault")
    fields = dict.fromkeys(_COUNTS, "long") | {"audit": "string"}
    return map_rows(rows, _plan, fields).withColumnRenamed("conversation", conversation)


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repaired turns of sorted rows; the first row of each conversation holds its edits."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        edits, said = next(turns)[-1], ""
        place = 0
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(turns)[2:4]
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if said == "u" else "user"
            yield conversation, place, role, text, edit
            place, said = place + 1, role[:1]


def repaired_turns(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """(conversation, ``place``, ``role``, ``text``, ``edit``) of the turns after the edits of ``plan_repairs``.

    The turns of a conversation come in order and from one task.
    """
    rows = _in_order(turns, conversation, turn).withColumn("audit", F.lit(None).cast("string"))
    none = {c: F.lit(None).cast(t) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))}
    heads = plans.select(F.col(conversation).alias("conversation"), "audit").withColumns(none)
    rows = rows.unionByName(heads).repartition("conversation")
    rows = rows.sortWithinPartitions("conversation", F.col("audit").isNull(), "turn", "role", "text")
    fields = {"place": "long", "role": "string", "text": "string", "edit": "string"}
    return map_rows(rows, _apply, fields).withColumnRenamed("conversation", conversation)
