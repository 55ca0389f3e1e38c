"""Client pathways on a few made-up clients whose results can be read off by hand."""

import datetime as dt

import pytest

from epitally.plans import pathways

EPISODES = [
    (1, "2023-01-01", "2023-01-10", None),
    (1, "2023-01-10", "2023-02-01", "Housed"),      # shares a day with the one before
    (1, "2023-02-02", "2023-03-01", "Inactive"),    # starts the day after: a new spell
    (2, "2023-05-01", "2023-04-01", "Housed"),      # ends before it starts: open
    (2, "2023-06-01", "2023-06-02", "Housed"),
    (3, "2022-12-01", "2023-03-01", "Housed"),
    (3, "2023-03-01", "2023-03-01", None),
    (3, "2023-11-01", None, None),
]


def day(text):
    return text and dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(c, day(s), day(e), x, "Left", "Single Adults", None, None) for c, s, e, x in EPISODES]
    return spark.createDataFrame(rows, "client_id long, start_date date, end_date date, exit_category string, "
                                       "dismissal_reason string, household_type string, move_in_date date, "
                                       "inactive_date date")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [str(value) for value in row])


def test_spells_join_episodes_that_share_a_day(classified):
    assert rows_of(pathways.homeless_spells(classified)) == [
        (1, day("2023-01-01"), day("2023-02-01"), 2, 31, True),
        (1, day("2023-02-02"), day("2023-03-01"), 1, 27, False),
        (2, day("2023-05-01"), None, 2, None, False),
        (3, day("2022-12-01"), day("2023-03-01"), 2, 90, True),
        (3, day("2023-11-01"), None, 1, None, False)]


def test_returns_after_housing(classified):
    assert rows_of(pathways.returns_by_housing_destination(classified, (2023, 1), (2023, 12))) == [("Left", 3, 1, 2)]


def test_returns_by_gap(classified):
    assert rows_of(pathways.returning_clients_by_gap(classified, (2023, 1), (2023, 12))) == [
        (day("2023-01-01"), 0, 1), (day("2023-02-01"), 0, 1), (day("2023-11-01"), 8, 1)]


def test_active_list_flow_balances(classified):
    flow = rows_of(pathways.active_list_flow(classified, (2023, 2), (2023, 6)))
    assert [r[1:] for r in flow] == [(2, 0, 0, 0, 0, 2), (2, 0, 0, 1, 1, 0), (0, 0, 0, 0, 0, 0),
                                     (0, 1, 0, 0, 0, 1), (1, 0, 0, 0, 0, 1)]


def test_households_by_record_code(spark):
    people = [(1, "A", 30), (2, "A", 5), (2, None, 5), (3, None, 40), (4, None, None), (5, "B", 20)]
    episodes = spark.createDataFrame([(*p, day("2023-01-05"), None) for p in people],
                                     "client_id long, family_enterprise_id string, age int, start_date date, end_date date")
    month = day("2023-01-01")
    assert rows_of(pathways.active_households_by_month(episodes, (2023, 1), (2023, 1), 24, "Family")) == [
        (month, "Family", 1, 2), (month, "Single Adults", 1, 1), (month, "Youth", 2, 2)]
