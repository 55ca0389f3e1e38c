"""Sinks (CSV export, month archive) and the shape of the physical plans."""

import datetime as dt
import os

import pytest

from compare import data_dir
from epitally.operators.prepare import profile_episodes
from epitally.plans import enrich, jobs
from epitally.plans.enrich import Inputs, enriched_episodes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_avoids_windows_over_episode_rows(spark):
    spark.catalog.clearCache()          # other tests cache enriched episodes
    df = jobs.pool_episode_history(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # The only window runs over the per-client-and-type aggregate.
    window_lines = [line for line in plan.splitlines() if "Window [" in line]
    assert len(window_lines) == 1


def test_one_per_client_limits_rows_before_the_shuffle(spark):
    spark.catalog.clearCache()
    df = jobs.earliest_per_client(spark, data_dir("sf0.001"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_month_filter_stays_above_history(spark):
    # The month cut must not be pushed below the client aggregates.
    df = jobs.active_cohort(spark, data_dir("sf0.001"))
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line and "enrollments" in line]
    assert scan and all("2024-03" not in line for line in scan)


def test_client_filter_reaches_the_scan(spark):
    df = jobs.client_history_lookup(spark, data_dir("sf0.001"), client_id=10000025)
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line and "enrollments" in line]
    assert scans and all("EqualTo(client_id,10000025)" in line for line in scans)


READ_ONLY_JOBS = [
    "pool_monthly_report", "pool_alt_monthly_report", "shelter_monthly_report", "composition_monthly_report",
    "composition_episode_history", "earliest_per_client", "monthly_series_report", "monthly_client_status",
    "snapshot_reconciliation", "approx_active_clients_by_month", "approx_days_to_housing_quantiles",
    "validate_enrollments", "unparsed_date_text", "unmapped_exit_reasons", "unmapped_programs",
    "chronic_code_vs_roster", "household_composition", "client_summary", "monthly_report_by_household_type",
]


def test_no_python_in_any_plan(spark):
    for name in READ_ONLY_JOBS:
        plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert marker not in plan, (name, marker)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


@pytest.mark.parametrize("job", [jobs.housing_placements, jobs.household_type_counts, jobs.monthly_client_status])
def test_figures_without_history_do_not_join_it(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "_first_start" not in plan


@pytest.mark.parametrize("job", [jobs.shelter_monthly_report, jobs.monthly_series_report])
def test_reports_join_no_episode_to_its_history(spark, job):
    spark.catalog.clearCache()
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and not [line for line in joins if "client_id" in line or "_h_client" in line]


def test_episodes_are_dealt_out_before_copies_are_removed(spark):
    # An aggregate below the shuffle would hold nearly every row of a scan task in memory and spill it.
    plan = jobs.dedupe_enrollments(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" in plan.split("Exchange")[0]
    assert "Aggregate" not in plan.split("Exchange")[1]


@pytest.mark.parametrize("job", [jobs.active_children, jobs.active_families, jobs.inflow_snapshot])
def test_month_filter_of_plain_figures_spares_the_deduplication(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "2024-03-31" in plan.split("RepartitionByExpression")[1]


def test_households_are_formed_without_another_deduplication(spark):
    spark.catalog.clearCache()
    plan = jobs.composition_episode_history(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2       # the episodes, and the same again for their history


def test_snapshot_and_report_by_roster_share_one_deduplication(spark, scratch):
    plan = jobs.roster_chronic_snapshot(spark, data_dir("sf0.001"), out_dir=scratch)._jdf.queryExecution().optimizedPlan()
    assert "updated_at" in plan.toString() and "RepartitionByExpression" not in plan.toString()


def test_snapshot_and_report_from_csv_share_one_deduplication(spark, scratch, monkeypatch):
    made = []
    monkeypatch.setattr(enrich, "profile_episodes", lambda *a: made.append(a) or profile_episodes(*a))
    rows = spark.read.parquet(data_dir("sf0.001") + "/enrollments.parquet").limit(50)
    rows.write.option("header", True).csv(scratch + "/export")
    jobs.snapshot_and_report_from_csv(spark, data_dir("sf0.001"), scratch + "/export", "pool", 2024, 3, scratch + "/out")
    assert len(made) == 1
