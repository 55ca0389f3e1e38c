"""Repair conversations whose turns are damaged, at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Turns can be kept, given another role, deleted or inserted, each at a price.  The
search space of a conversation is a lattice: how many of its turns are dealt with, and which role
may come next.  A search by least cost runs from both ends at once until the two meet and no
cheaper or equal meeting is left; among the cheapest repairs the one whose audit comes first in
ASCII order is taken.

The search sees one letter per turn.  Texts stay in Spark and are joined to the edits afterwards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.llm.common import ASCII_SPACES, stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {_START: {"s": _SYSTEM, "u": _USER}, _SYSTEM: {"u": _USER}, _USER: {"a": _ASSISTANT}, _ASSISTANT: {"u": _USER}}
_SOUND = (_START, _ASSISTANT)
Place = tuple[int, int]


def _edits(mark: str | None, last: int) -> Iterator[tuple[str, int, str, int]]:
    """The edits open after a role: letter, cost, role initial and the role that is then last.

    ``mark`` is the next turn: its role initial, in capitals if its text is truncated, or ``x`` if
    it must go; None where no turn is left.
    """
    if mark is not None:
        yield "D", DELETE, "", last
    for initial, then in _AFTER[last].items():
        if mark is not None and mark != "x":
            extra = TRUNCATED if mark.isupper() else 0
            if mark.lower() == initial:
                yield "K", KEEP + extra, initial, then
            elif initial in ROLES:
                yield "R", REROLE + extra, initial, then
        if initial in ROLES:
            yield "I", INSERT, initial, then


def _onward(marks: str, place: Place) -> Iterator[tuple[str, int, Place]]:
    done, last = place
    for letter, cost, _, then in _edits(marks[done] if done < len(marks) else None, last):
        yield letter, cost, (done + (letter != "I"), then)


def _back(marks: str, place: Place) -> Iterator[tuple[str, int, Place]]:
    done, last = place
    for before in _AFTER:
        for came_from in ((done - 1, before), (done, before)):
            if came_from[0] >= 0:
                for letter, cost, reached in _onward(marks, came_from):
                    if reached == place:
                        yield letter, cost, came_from


@lru_cache(maxsize=1 << 16)
def cheapest_repair(marks: str) -> tuple[int, str]:
    """Cost and audit (the edits' initials in order) of the cheapest repair, the ASCII-least of several."""
    spent: dict[Place, int] = {(0, _START): 0}
    to_go: dict[Place, int] = {(len(marks), end): 0 for end in _SOUND}
    heaps = [[(0, p) for p in side] for side in (spent, to_go)]
    best = min((spent[p] + to_go[p] for p in spent if p in to_go), default=10**18)
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        own, other, steps = (spent, to_go, _onward) if side == 0 else (to_go, spent, _back)
        cost, place = heapq.heappop(heaps[side])
        if cost > own[place]:
            continue
        for _, more, reached in steps(marks, place):
            if cost + more < own.get(reached, 10**18):
                own[reached] = cost + more
                heapq.heappush(heaps[side], (cost + more, reached))
                best = min(best, cost + more + other.get(reached, 10**18))

    # Places on the way to an equal-cost crossing from the first half to the second.
    live = [p for p, cost in spent.items()
            if any(cost + more + to_go.get(reached, 10**18) == best for _, more, reached in _onward(marks, p))]
    on_way = set(live)
    while live:
        place = live.pop()
        for _, more, before in _back(marks, place):
            if before not in on_way and spent.get(before, 10**18) + more == spent[place]:
                on_way.add(before)
                live.append(before)

    place, cost, audit = (0, _START), 0, []
    while not (cost == best and place[0] == len(marks) and place[1] in _SOUND):
        letter, more, place = min(
            (letter, more, reached) for letter, more, reached in _onward(marks, place)
            if cost + more + to_go.get(reached, 10**18) == best
            or reached in on_way and spent[reached] == cost + more)
        cost += more
        audit.append(letter)
    return best, "".join(audit)


def edit_list(marks: str, audit: str) -> list[dict]:
    """The edits one by one: letter, number of the turn that it uses up (from 1) and the role that it sets."""
    done, last, edits = 0, _START, []
    for letter in audit:
        mark = marks[done] if letter != "I" else None
        initial, last = next((i, then) for e, _, i, then in _edits(mark, last) if e == letter)
        done += letter != "I"
        edits.append({"edit": letter, "place": None if letter == "I" else done,
                      "set_role": ROLES[initial] if letter in "RI" else None})
    return edits


def flagged_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the conversation (from 1) and its first ``fault``, or null.

    ``blank``: nothing but white space.  ``duplicate``: role and text occurred earlier in the
    conversation.  ``truncated``: the text does not end in a full stop, exclamation or question mark.
    """
    given = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = given.withColumn("place", F.row_number().over(by_turn))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    trimmed = F.rtrim("text", F.lit("".join(ASCII_SPACES)))
    return (placed.withColumn("copy", F.row_number().over(copies))
            .withColumn("fault", F.when(trimmed == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")).drop("copy"))


def plan_repairs(flagged: DataFrame) -> DataFrame:
    """Per conversation: faults counted, turn numbers missing, illegal neighbours, cost, audit and ``edits``."""
    @F.pandas_udf("cost long, audit string, edits array<struct<edit:string,place:int,set_role:string>>")
    def repair(marks: pd.Series) -> pd.DataFrame:
        found = [(m, *cheapest_repair(m)) for m in marks]
        return pd.DataFrame([(cost, audit, edit_list(m, audit)) for m, cost, audit in found],
                            columns=["cost", "audit", "edits"])

    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    next_role = F.lead(initial).over(Window.partitionBy("conv_id").orderBy("place"))
    illegal = next_role.isNotNull() & ~F.concat(initial, next_role).isin("su", "ua", "au")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0).cast("long"))
    return (flagged.select("conv_id", "turn", "place", "fault", mark.alias("mark"), illegal.alias("illegal"))
            .groupBy("conv_id").agg(
                gaps.alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
                F.count_if("illegal").alias("illegal"), F.sort_array(F.collect_list(F.struct("place", "mark"))).alias("marks"))
            .withColumn("found", repair(F.array_join("marks.mark", "")))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "found.*"))


def repair_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report of one row per conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Turns come in order of ``turn``, null first,
    then role and text; null role or text counts as empty, and rows without ``conv_id`` are not read.

    The turns have ``conv_id``, ``position`` in the repaired conversation, ``turn`` (null if inserted),
    ``role``, ``text`` and ``edit``.  The report has the number of turns with each first fault
    (``blank``, ``duplicate``, ``truncated``), ``gaps`` in the turn numbers, ``illegal`` neighbouring
    roles, and ``cost`` and ``audit`` of the repair.  A conversation without turns has no row.
    """
    flagged = stored(flagged_turns(turns), "flagged-turns")
    report = stored(plan_repairs(flagged), "repairs")
    edits = (report.select("conv_id", F.posexplode("edits").alias("position", "made"))
             .select("conv_id", "position", "made.*").where("edit != 'D'"))
    repaired = (edits.join(flagged.drop("fault"), ["conv_id", "place"], "left")
                .select("conv_id", "position", "turn", F.coalesce("set_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), "edit"))
    return repaired, report.drop("edits")
