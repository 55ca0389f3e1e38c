"""The multi-month jobs agree with the single-month definitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from epitally.functions.dates import month_bounds
from epitally.functions.cohorts import is_active_at
from epitally.plans import jobs
from epitally.plans.enrich import Inputs, enriched_episodes
from epitally.plans.reports import monthly_report
from epitally.plans.series import (
    approx_active_clients_by_month,
    approx_days_to_housing_quantiles,
    monthly_series,
)

RANGE = ((2023, 11), (2024, 2))
MONTHS = [(2023, 11), (2023, 12), (2024, 1), (2024, 2)]


@pytest.fixture(scope="module")
def enriched(spark):
    return {p: enriched_episodes(Inputs.load(spark, data_dir("sf0.001")), p).cache()
            for p in ("pool", "pool_alt")}


@pytest.mark.parametrize("profile", ["pool", "pool_alt"])
def test_series_month_equals_single_month_report(enriched, profile):
    series = {r["report_month"]: r.asDict() for r in monthly_series(enriched[profile], *RANGE, profile).collect()}
    assert len(series) == len(MONTHS)
    for y, m in MONTHS:
        single = monthly_report(enriched[profile], y, m, profile).first().asDict()
        got = series[dt.date(y, m, 1)]
        for k, v in single.items():
            assert got[k] == pytest.approx(v) if isinstance(v, float) else got[k] == v, (k, y, m)


def test_empty_months_get_a_row(spark, enriched):
    rows = monthly_series(enriched["pool"], (1990, 1), (1990, 3), "pool").collect()
    assert sorted(r["report_month"] for r in rows) == [dt.date(1990, m, 1) for m in (1, 2, 3)]
    assert all(r["active_rows"] == 0 and r["mean_days_to_housing"] is None for r in rows)


def test_range_is_validated(spark):
    with pytest.raises(ValueError):
        jobs.monthly_series_report(spark, data_dir("sf0.001"), first=(2024, 6), last=(2024, 1))
    with pytest.raises(ValueError):
        jobs.monthly_series_report(spark, data_dir("sf0.001"), first=(2024, 13), last=(2025, 1))


def test_approx_active_clients_within_five_percent(enriched):
    est = {r["report_month"]: r["active_clients_estimate"]
           for r in approx_active_clients_by_month(enriched["pool"], *RANGE, "pool").collect()}
    for y, m in MONTHS:
        _, last = month_bounds(y, m)
        exact = enriched["pool"].where(is_active_at(last)).select("client_id").distinct().count()
        assert abs(est[dt.date(y, m, 1)] - exact) <= 0.05 * exact


def test_approx_quantiles_rank_error(enriched):
    rows = approx_days_to_housing_quantiles(enriched["pool"], *RANGE).collect()
    assert rows
    for r in rows:
        m0 = r["report_month"]
        first, last = month_bounds(m0.year, m0.month)
        days = sorted(x[0] for x in enriched["pool"].where(
            (F.col("exit_category") == "Housed") & F.col("start_date").isNotNull()
            & F.col("end_date").between(first, last)).select(F.datediff("end_date", "start_date")).collect())
        n = len(days)
        assert r["housed_exits"] == n
        for q, v in ((0.5, r["median_days"]), (0.9, r["p90_days"])):
            lo = sum(1 for d in days if d < v)
            hi = sum(1 for d in days if d <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
