"""Reporting rules on hand-built episodes with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from epitally.operators import roster
from epitally.operators.prepare import drop_identifiers, profile_episodes
from epitally.plans.enrich import enrich, typed_episodes
from epitally.plans.reports import criteria_exits_by_population, monthly_metrics, monthly_report
from epitally.profiles import POOL, POOL_ALT, SHELTER
from epitally.sources.enrollments import parse_enrollments
from epitally.sources.roster import ROSTER_SCHEMA

D = dt.date


def _pool_raw(spark):
    rows = [{k: v for k, v in r.items() if k != "_row"} for r in fx.POOL_EPISODES]
    return parse_enrollments(fx.raw_rows(spark, rows))


@pytest.fixture(scope="module")
def pool(spark):
    eps = profile_episodes(_pool_raw(spark), POOL)
    return enrich(eps, fx.programs(spark), fx.exit_reasons(spark), POOL).cache()


def test_parsing_layouts_and_tokens(spark):
    parsed = {(r["client_id"], r["start_date"]): r for r in _pool_raw(spark).collect()}
    assert (8, D(2023, 5, 1)) in parsed                                   # MM/dd/yyyy
    assert parsed[(9, D(2023, 5, 20))]["end_date"] == D(2023, 7, 4)       # time of day dropped
    assert parsed[(5, D(2023, 6, 5))]["end_date"] is None                 # "N/A" token
    assert parsed[(10, D(2023, 6, 30))]["end_date"] is None               # empty text
    assert parsed[(11, D(2023, 7, 1))]["end_date"] is None                # "NULL" token
    assert parsed[(1, D(2023, 1, 10))]["program_name"] == fx.SA


def test_dedupe_merges_alias_copies_and_drops_null_ids(spark, pool):
    assert pool.count() == 16
    assert pool.where(F.col("client_id") == 1).count() == 1


def test_missing_identifier_column_fails(spark):
    with pytest.raises(ValueError, match="missing"):
        drop_identifiers(_pool_raw(spark).drop("gender"), POOL)


def test_pool_report(pool):
    r = monthly_report(pool, 2023, 6, POOL).first().asDict()
    assert r["report_month"] == D(2023, 6, 1)
    assert r["active_rows"] == 6
    assert r["housing_placements"] == 2
    assert r["mean_days_to_housing"] == pytest.approx(45.5)
    assert r["moved_to_inactive"] == 1
    assert r["inflow_active"] == 4
    assert r["returned_to_active"] == 3
    assert r["criteria_exits"] == 3
    assert [r[f"nlm_{p}"] for p in ("all", "single_adults", "veterans", "chronic", "chronic_veterans",
                                     "youth", "families")] == [3, 2, 1, 1, 0, 0, 1]


def test_snapshot_scope_inflow_counts_same_month_exits(pool):
    r = monthly_metrics(pool, 2023, 6, POOL, ["inflow_snapshot"]).first()
    assert r["inflow_snapshot"] == 6


def test_strict_chronic_rule_drops_unknown_veteran_status(spark):
    raw = _pool_raw(spark)
    rows = raw.withColumn("program_name", F.regexp_replace("program_name", " or ", " - "))
    eps = profile_episodes(rows, POOL_ALT)
    en = enrich(eps, fx.programs(spark), fx.exit_reasons(spark), POOL_ALT)
    r = monthly_report(en, 2023, 6, POOL_ALT).first()
    assert r["nlm_chronic"] == 0
    assert r["active_children"] == 0


def test_v2_lookup_adds_housed_exit(spark):
    eps = profile_episodes(_pool_raw(spark), POOL)
    en = enrich(eps, fx.programs(spark), fx.exit_reasons(spark),
                POOL.__class__(**{**POOL.__dict__, "exit_lookup": "v2"}))
    r = monthly_metrics(en, 2023, 6, POOL, ["housing_placements", "mean_days_to_housing"]).first()
    assert r["housing_placements"] == 3
    assert r["mean_days_to_housing"] == pytest.approx(133 / 3)


def test_returns_and_history(pool):
    got = {r["start_date"]: r["return_date"] for r in pool.where(F.col("return_date").isNotNull()).collect()}
    assert got == {D(2023, 6, 5): D(2023, 6, 5), D(2022, 1, 1): D(2022, 1, 1), D(2023, 6, 30): D(2023, 6, 30),
                   D(2023, 6, 18): D(2023, 6, 18)}
    c9 = pool.where(F.col("client_id") == 9).first()
    assert c9["last_move_in_date"] == D(2023, 7, 4)              # after the reporting month
    c10 = pool.where(F.col("client_id") == 10).collect()
    assert {r["client_episodes"] for r in c10} == {3}
    assert sorted(r["client_household_episodes"] for r in c10) == [1, 2, 2]


def test_no_housed_exit_gives_null_mean(pool):
    r = monthly_metrics(pool, 2021, 2, POOL, ["housing_placements", "mean_days_to_housing"]).first()
    assert r["housing_placements"] == 0 and r["mean_days_to_housing"] is None


def test_criteria_exits_by_population_keeps_zero_groups(pool):
    rows = {r["population"]: r["exits"] for r in criteria_exits_by_population(pool, 2023, 6, POOL).collect()}
    assert len(rows) == 7 and rows["chronic_veterans"] == 0


def _households(spark):
    raw = fx.raw_rows(spark, [r[0] for r in fx.HOUSEHOLDS])
    return parse_enrollments(raw)


def test_shelter_youth_override(spark):
    eps = profile_episodes(_households(spark), SHELTER)
    typed = typed_episodes(eps, fx.programs(spark), SHELTER)
    got = sorted((r["client_id"], r["program_name"], r["household_type"]) for r in typed.collect())
    want = sorted((h["client_id"], h["program_name"], ws) for h, ws, *_ in fx.HOUSEHOLDS)
    assert got == want


def test_composition_types(spark):
    eps = profile_episodes(_households(spark), "composition")
    typed = typed_episodes(eps, None, "composition")
    got = sorted((r["client_id"], r["program_name"], r["household_size"], r["oldest_age"], r["household_type"])
                 for r in typed.collect())
    want = sorted((h["client_id"], h["program_name"], size, oldest, comp)
                  for h, _, size, oldest, comp, _ in fx.HOUSEHOLDS)
    assert got == want


def test_roster_join_keeps_row_count(spark):
    eps = profile_episodes(_households(spark), "roster_main")
    cleaned = roster.clean_roster(spark.createDataFrame(fx.ROSTER, ROSTER_SCHEMA))
    assert sorted(r["client_id"] for r in cleaned.collect()) == [21, 25, 99]
    flagged = roster.flag_from_roster(eps, cleaned)
    assert flagged.count() == eps.count() == 10
    assert flagged.where(F.col("chronic_alt") == "Yes").count() == 3
    assert roster.rostered_episodes(eps, cleaned).count() == 3
