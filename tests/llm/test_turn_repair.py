"""Repair of conversations, against trying every edit."""

import itertools
import re

import numpy as np

from epitally.llm import turn_repair as R

SOUND = re.compile(r"(s?(ua)+)?")
OPENING = re.compile(r"s?(ua)*u?")
SCHEMA = "conv_id long, turn long, role string, text string, place int, fault string"


def _plain_repair(marks: str) -> tuple[int, str]:
    """Least (cost, audit) by following the cheapest audits to every sequence of roles."""
    reached = {"": (0, "")}

    def with_inserts(reached):
        for _ in range(3):
            for roles, (cost, audit) in list(reached.items()):
                for role in "ua":
                    new = (cost + 5, audit + "I")
                    if OPENING.fullmatch(roles + role) and new < reached.get(roles + role, (99, "")):
                        reached[roles + role] = new
        return reached

    for mark in marks:
        after = {}
        for roles, (cost, audit) in with_inserts(reached).items():
            options = [(roles, cost + 2, "D")]
            if mark != "x":
                extra = 5 * mark.isupper()
                options += [(roles + mark.lower(), cost + extra, "K")]
                options += [(roles + role, cost + 1 + extra, "R") for role in "ua"]
            for new_roles, new_cost, letter in options:
                if OPENING.fullmatch(new_roles) and (new_cost, audit + letter) < after.get(new_roles, (99, "")):
                    after[new_roles] = (new_cost, audit + letter)
        reached = after
    return min(found for roles, found in with_inserts(reached).items() if SOUND.fullmatch(roles))


def test_cheapest_repair_of_all_short_conversations():
    for length in range(5):
        for marks in map("".join, itertools.product("suaoSUAx", repeat=length)):
            assert R.cheapest_repair(marks) == _plain_repair(marks), marks


def test_a_very_long_conversation():
    cost, audit = R.cheapest_repair("s" + "ua" * 20_000 + "x" + "ua" * 20_000)
    assert (cost, audit) == (2, "K" * 40_001 + "D" + "K" * 40_000)


def test_turns_and_report(spark):
    # Made up for the test: a sound conversation and damaged ones, with nulls and repeated turn numbers.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi. \n"),
            (2, 0, "user", "What?"), (2, 0, "user", "What?"), (2, 5, "user", "It rains."),
            (3, None, "user", "Well."), (3, 4, "assistant", "I was"), (3, 2, None, "Who."),
            (4, 1, "user", None), (None, 1, "user", "Lost.")]
    turns = spark.createDataFrame([(*r, 9, "x") for r in rows], SCHEMA)
    repaired, report = R.repair_turns(turns)
    assert sorted(map(tuple, report.collect())) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 4, 0, 1, 0, 2, 3, "KDR"),
        (3, 1, 0, 0, 1, 2, 3, "KRD"),
        (4, 0, 1, 0, 0, 0, 2, "D")]
    assert [tuple(r) for r in repaired.orderBy("conv_id", "position").collect()] == [
        (1, 0, 0, "system", "Be kind.", "K"), (1, 1, 1, "user", "Hello!", "K"), (1, 2, 2, "assistant", "Hi. \n", "K"),
        (2, 0, 0, "user", "What?", "K"), (2, 2, 5, "assistant", "It rains.", "R"),
        (3, 0, None, "user", "Well.", "K"), (3, 1, 2, "assistant", "Who.", "R")]
    assert [r.count() for r in R.repair_turns(turns.limit(0))] == [0, 0]


def test_random_marks_of_middle_length():
    rng = np.random.default_rng(6)
    for _ in range(150):
        marks = "".join(rng.choice(list("suaoUAx"), int(rng.integers(5, 8))))
        assert R.cheapest_repair(marks) == _plain_repair(marks), marks
