"""Repair of conversations whose turns are missing, repeated, empty or by the wrong speaker.

A sound conversation is an optional system turn, then a user and an assistant
in turns. The cheapest edits that lead there are found by iterative-deepening
A*: a depth-first search in the alphabetical order of the edits, under a bound
on their cost that grows until a repair fits. What failed with some cost left
is remembered and not tried again with less, so the first repair found is the
cheapest one and, of several, the first in the alphabet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What the edits cost. A turn that was cut short costs one more, unless it is deleted.
DELETE, INSERT, KEEP, REROLE, CUT_SHORT = 3, 2, 0, 2, 1

# One character a turn: s, u or a by its role, o for any other role, as a capital if it was cut short; x must be deleted.
# Also the role of the last turn so far, - before the first, and of the next one, $ behind the last.
ROLES = {"s": "system", "u": "user", "a": "assistant"}
NOTHING, OTHER, END = "-", "o", "$"
WHOLE = frozenset("-a")

# Turns in order. With three of them on each side of a place, every cheapest repair keeps the two next to it: to leave the
# order and come back to it costs more among them than before or behind them.
IN_ORDER = re.compile("u?(?:au)+a?")
AROUND = 3

SPACE = " \t\n\x0b\x0c\r"


def _expected(last: str) -> str:
    return "a" if last == "u" else "u"


class Repair:
    """The search for the cheapest edits of some turns, which follow ``last`` and end with one of ``goal``."""

    def __init__(self, turns: str, last: str, goal: frozenset[str]):
        self.turns, self.last, self.goal = turns, last, goal
        # What the turns from each place on cost whatever their order; and for their order, as read by ``least``.
        self.forced, self.order = [0], [(0, 0, END)]
        for turn in reversed(turns):
            later, row, following = self.order[-1]
            role = turn.lower()
            self.forced.append(self.forced[-1] + (DELETE if role == "x" else CUT_SHORT * turn.isupper()))
            if role == "x":
                self.order.append((later, row, following))
            elif role in "os":  # can't stay behind another turn
                self.order.append((later + self._mended(row) + REROLE, 0, OTHER))
            elif self._breaks(role, following):
                self.order.append((later, row + 1, role))
            else:
                self.order.append((later + self._mended(row), 0, role))
        self.forced.reverse()
        self.order.reverse()
        # Before anything was said, a system turn may stay once all before it are deleted.
        self.nothing = [self.least(len(turns), "a")]
        for at in range(len(turns) - 1, -1, -1):
            kept = self.least(at + 1, "s") + CUT_SHORT * turns[at].isupper() if turns[at] in "sS" else inf
            self.nothing.append(min(self.least(at, "a"), DELETE + self.nothing[-1], kept))
        self.nothing.reverse()

    @staticmethod
    def _mended(breaks: int) -> int:
        # An edit costs two or more and mends at most two neighbouring breaks.
        return 2 * ((breaks + 1) // 2)

    def _breaks(self, last: str, following: str) -> bool:
        if following == END:
            return last not in self.goal
        return following != OTHER and following != _expected(last)

    def least(self, at: int, last: str) -> int:
        """A lower bound on the cost of all turns from ``at`` on."""
        if last == NOTHING:
            return self.nothing[at]
        later, breaks, following = self.order[at]
        return self.forced[at] + later + self._mended(breaks + self._breaks(last, following))

    def _edits(self, at: int, last: str) -> Iterator[tuple[str, int, int, str]]:
        """The possible edits in alphabetical order: edit, cost, next place, role of the last turn then."""
        turn = self.turns[at] if at < len(self.turns) else "x"
        role, expected = turn.lower(), _expected(last)
        if at < len(self.turns):
            yield "D", DELETE, at + 1, last
        yield "I", INSERT, at, expected
        if role == "x":
            return
        short = CUT_SHORT * turn.isupper()
        if role == expected or role == "s" and last == NOTHING:
            yield "K", KEEP + short, at + 1, role
        else:
            yield "R", REROLE + short, at + 1, expected
        if role == "s" and last == NOTHING:
            yield "R", REROLE + short, at + 1, expected

    def cheapest(self) -> tuple[int, str]:
        bound, failed = self.least(0, self.last), {}
        while True:
            trail, edits, beyond = [(0, self.last, bound, self._edits(0, self.last))], [], inf
            while trail:
                at, last, left, options = trail[-1]
                if at == len(self.turns) and last in self.goal:
                    return bound - left, "".join(edits)
                for edit, cost, then, role in options:
                    rest = left - cost
                    over = self.least(then, role) - rest
                    if over > 0:
                        beyond = min(beyond, over)
                    elif failed.get((then, role), -1) < rest:
                        trail.append((then, role, rest, self._edits(then, role)))
                        edits.append(edit)
                        break
                else:
                    failed[at, last] = left
                    trail.pop()
                    if edits:
                        edits.pop()
            bound += beyond if beyond < inf else 1


@lru_cache(1 << 16)
def _cheapest(turns: str, last: str, goal: frozenset[str]) -> tuple[int, str]:
    return Repair(turns, last, goal).cheapest()


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the first in the alphabet of several.

    Long stretches in order are kept, so that what lies between them can be
    repaired apart.
    """
    cost, edits, start, last = 0, [], 0, NOTHING
    for stretch in IN_ORDER.finditer(turns.lower()):
        first, end = stretch.start() + AROUND, stretch.end() - AROUND
        if first > end:
            continue
        before = turns[first - 1].lower()
        part = _cheapest(turns[start:first], last, frozenset(before))
        kept = turns[first:end]
        cost += part[0] + CUT_SHORT * sum(map(str.isupper, kept))
        edits += [part[1], "K" * len(kept)]
        start, last = end, turns[end - 1].lower()
    part = _cheapest(turns[start:], last, WHOLE)
    return cost + part[0], "".join([*edits, part[1]])


def repaired(turns: str, edits: str) -> list[tuple[int | None, str | None]]:
    """The turns that the edits leave: the number of each, null if inserted, and its role, null if it keeps its own."""
    out, at, last = [], 0, NOTHING
    for edit in edits:
        if edit != "D":
            role = turns[at].lower() if edit == "K" else _expected(last)
            out.append((None if edit == "I" else at, None if edit == "K" else ROLES[role]))
            last = role
        at += edit != "I"
    return out


REPAIR = "cost long, audit string, turns array<struct<turn: int, role: string>>"


def _repair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        turns = batch.to_pylist()
        found = [cheapest_edits(t) for t in turns]
        left = [[{"turn": n, "role": r} for n, r in repaired(t, edits)] for t, (_, edits) in zip(turns, found)]
        yield pa.StructArray.from_arrays([
            pa.array([cost for cost, _ in found], pa.int64()), pa.array([edits for _, edits in found], pa.string()),
            pa.array(left, pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())]))),
        ], ["cost", "audit", "turns"])


def _initial(role: Column) -> Column:
    return F.when(role == "", " ").otherwise(F.left(role, F.lit(1)))


def repair(conversations: DataFrame) -> DataFrame:
    """Find the faults of each conversation and mend them at the least cost.

    ``conversations`` has a row per turn with ``conv_id``, ``turn``, ``role``
    and ``text``; other columns are ignored. A null role or text counts as one
    space. Turns are taken by ``turn``, nulls first, ties by role and text. A
    turn has at most one fault: ``blank`` if its text is white space,
    ``duplicate`` if an earlier turn has its role and text, ``truncated`` if
    its text doesn't end with a full stop, question or exclamation mark.

    One row per conversation, null ids being one: ``gaps`` (missing turn
    numbers), the number of turns with each fault, ``illegal`` (neighbouring
    roles that may not follow each other), ``cost`` and ``audit`` of the
    repair, and the repaired ``turns`` with ``role`` and ``text``. In
    ``audit``, K keeps a turn, R gives it the other role, D deletes it and I
    inserts an empty one. An empty table gives an empty result.

    A conversation is repaired as a whole, so it has to fit into a task's memory.
    """
    text = F.coalesce("text", F.lit(" "))
    said = F.rtrim(text, F.lit(SPACE))
    # All steps need the turns of a conversation together, so they are shuffled once.
    turns = conversations.repartition("conv_id").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.right(said, F.lit(1)).alias("end"))
    times = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(F.col("end") == "", "blank").when(F.col("time") > 1, "duplicate")
        .when(~F.col("end").isin(*".!?"), "truncated").otherwise("")
    )
    role = F.when(F.col("role").rlike("^[sua]"), _initial(F.col("role"))).otherwise(OTHER)
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    coded = turns.withColumn("time", times).withColumn("fault", fault).withColumn("code", code)
    whole = coded.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "time", "code"))).alias("given"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("span"),
    )
    given = F.col("given")
    initials = F.array_join(F.transform(given, lambda t: _initial(t["role"])), "")
    numbers = F.array_distinct(F.filter(given["turn"], lambda n: n.isNotNull()))
    mended = whole.select(
        "*", F.arrow_udf(_repair, REPAIR)(F.array_join(given["code"], "")).alias("repair"), (F.col("span") - F.size(numbers)).alias("gaps"),
        (F.size("given") - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
    )
    new = F.transform("repair.turns", lambda t: F.struct(
        F.coalesce(t["role"], F.get(given, t["turn"])["role"]).alias("role"),
        F.coalesce(F.get(given, t["turn"])["text"], F.lit("")).alias("text"),
    ))
    return mended.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit", new.alias("turns"))
