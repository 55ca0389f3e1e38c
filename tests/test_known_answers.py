"""Quality reports, figures and frequency tables against answers read off by hand.

All clients, programs and reasons are made up for the tests.
"""

import datetime as dt

import fixtures as fx
from epitally.operators import classify, counts, history, roster
from epitally.operators.prepare import profile_episodes
from epitally.plans import series
from epitally.plans.enrich import classified_episodes, enrich
from epitally.plans.reports import monthly_metrics
from epitally.sources.enrollments import parse_enrollments
from epitally.sources.lookups import exit_lookup

DAY = dt.date(2023, 6, 5)


def _parsed(spark, *rows):
    return parse_enrollments(fx.raw_rows(spark, [dict(r) for r in rows]))


def _row(cid=1, prog=fx.SA, start="2023-06-05", end=None, **more):
    return {"client_id": cid, "program_name": prog, "start_date": start, "end_date": end, **more}


def test_active_children_and_families(spark):
    home = {"prog": fx.FAM, "family_name": "Oak"}
    rows = [_row(1, relationship=fx.HEAD, **home), _row(2, relationship="Child", **home),
            _row(3, relationship="Child", **home), _row(4, relationship="child", **home),
            _row(5, relationship="Child", end="2023-06-20", **home),                    # left within the month
            _row(6, relationship="Child", start="2023-07-01", **home),                  # comes later
            _row(7, relationship="Child", end="2023-05-01", **home),                    # ends before its start: open
            _row(8, relationship="Child", prog=fx.SA, family_name="Elm"),               # a child outside a family program
            _row(9, relationship=fx.HEAD, prog=fx.FAM, family_name="Ash"),
            _row(10, relationship=fx.HEAD, prog=fx.FAM, family_name=None)]
    episodes = profile_episodes(_parsed(spark, *rows), "pool_alt")
    classified = classified_episodes(episodes, fx.programs(spark), fx.exit_reasons(spark), "pool_alt")
    figures = monthly_metrics(classified, 2023, 6, "pool_alt", ["active_children", "active_families"]).first()
    assert tuple(figures) == (dt.date(2023, 6, 1), 4, 2)


def test_value_counts_ties_and_nulls(spark):
    rows = spark.createDataFrame([(v,) for v in ["b", None, "a", "c", "c", "b", None, None, "a", "c", "B"]], "v string")
    assert [tuple(r) for r in counts.value_counts(rows, "v").collect()] == [("c", 3), ("a", 2), ("b", 2), ("B", 1)]
    assert counts.value_counts(rows.limit(0), "v").count() == 0


JUNE, JULY = dt.date(2023, 6, 1), dt.date(2023, 7, 1)


def _summer_episodes(spark):
    rows = [_row(1, start="2023-01-10"),
            _row(1, start="2022-03-01", end="2022-04-01", dismissal_reason="Placed in housing"),
            _row(2, fx.FAM, "2023-06-05", "2023-06-15", dismissal_reason="No show"),
            _row(2, fx.FAM, "2023-06-20", "2023-07-04", dismissal_reason="Deceased"),
            _row(3, "Unheard of", "2023-06-10", "2023-06-05", dismissal_reason="No show"),     # ends before it starts
            _row(4, fx.CV, None, "2023-06-30", dismissal_reason="Why not")]
    return profile_episodes(_parsed(spark, *rows), "pool"), fx.programs(spark), fx.exit_reasons(spark), "pool"


def test_figures_by_client_type_and_reason(spark):
    classified = classified_episodes(*_summer_episodes(spark))
    months = ((2023, 6), (2023, 7))

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert rows(series.monthly_client_status(classified, *months, "pool")) == sorted([
        (1, JUNE, "active", 1, 0), (2, JUNE, "both", 1, 1), (3, JUNE, "both", 1, 1), (4, JUNE, "exited", 0, 1),
        (1, JULY, "active", 1, 0), (2, JULY, "exited", 0, 1), (3, JULY, "active", 1, 0)], key=str)
    assert rows(series.monthly_report_by_household_type(classified, *months, "pool")) == sorted([
        (JUNE, "Single Adults", 1, 0, 0, 0, 0), (JUNE, "Families", 1, 1, 0, 1, 0), (JUNE, None, 1, 1, 0, 1, 0),
        (JULY, "Single Adults", 1, 0, 0, 0, 0), (JULY, "Families", 0, 0, 0, 0, 1), (JULY, None, 1, 0, 0, 0, 0)], key=str)
    assert rows(series.monthly_exit_reasons(classified, *months)) == sorted([
        (JUNE, "No show", "Inactive", 2), (JUNE, "Why not", None, 1),
        (JULY, "Deceased", "No longer meets population criteria", 1)], key=str)


def test_one_row_per_client(spark):
    enriched = enrich(*_summer_episodes(spark))
    first, housed = dt.date(2022, 3, 1), dt.date(2022, 4, 1)
    assert sorted(map(tuple, history.most_recent_outcomes(enriched).collect())) == [
        (1, housed, None), (2, None, dt.date(2023, 6, 15)), (3, None, dt.date(2023, 6, 5)), (4, None, None)]
    assert sorted(map(tuple, history.client_summary(enriched).collect())) == [
        (1, 2, first, dt.date(2023, 1, 10), 1, 1, 1, 0, housed, None),
        (2, 2, dt.date(2023, 6, 5), dt.date(2023, 6, 20), 0, 1, 0, 1, None, dt.date(2023, 6, 15)),
        (3, 1, dt.date(2023, 6, 10), dt.date(2023, 6, 10), 0, 0, 0, 1, None, dt.date(2023, 6, 5)),
        (4, 1, None, None, 0, 0, 0, 0, None, None)]


def test_chronic_rules_and_roster_compared(spark):
    parsed = _parsed(spark, _row(1, fx.CV, chronic_code="CH"), _row(1, fx.CV, veteran_status="No"),
                     _row(2, fx.CV, veteran_status="Yes"), _row(3, veteran_status="No", chronic_code="CH"),
                     _row(4, "Unheard of", chronic_code="CH"), _row(5, chronic_code="ch"))
    found = classify.chronic_rule_comparison(parsed, fx.programs(spark), ("pool", "pool_alt"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("Yes", None, "Yes", 1), ("Yes", "Yes", None, 1), (None, None, None, 2), (None, None, "Yes", 1)], key=str)
    rostered = spark.createDataFrame([(1, "Yes"), (9, "Yes")], "client_id long, chronic_alt string")
    found = roster.chronic_code_vs_roster(roster.flag_from_roster(parsed, rostered))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("CH", "Yes", 1), (None, "Yes", 1), (None, None, 1), ("CH", None, 2), ("ch", None, 1)], key=str)
