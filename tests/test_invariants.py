"""Relations that must hold between figures, on the generated tables and the odd copy."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from epitally.operators import roster as R
from epitally.plans.enrich import Inputs, enriched_episodes, episodes_of
from epitally.plans.series import snapshot_reconciliation
from epitally.operators.prepare import dedupe_records, drop_identifiers, duplicate_record_report
from epitally.plans.reports import monthly_metrics

DATASETS = [d for d in ("sf0.001", "odd") if os.path.isdir(data_dir(d))]
MONTH = (2024, 3)


@pytest.fixture(scope="module", params=DATASETS)
def inputs(spark, request):
    return Inputs.load(spark, data_dir(request.param))


def test_counters(inputs):
    en = enriched_episodes(inputs, "pool")
    assert en.where(F.col("client_household_episodes") > F.col("client_episodes")).count() == 0
    assert en.where(F.col("first_identified_date") > F.col("start_date")).count() == 0
    per_client = en.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"), F.max("client_episodes").alias("c"))
    assert per_client.where(F.col("n") != F.col("c")).count() == 0


def test_roster_join_keeps_rows(spark, inputs):
    eps = episodes_of(inputs, "roster_main")
    flagged = R.flag_from_roster(eps, R.clean_roster(inputs.roster))
    assert flagged.count() == eps.count()


def test_reconciliation_relations(spark, inputs):
    en = enriched_episodes(inputs, "pool")
    for r in snapshot_reconciliation(en, (2023, 7), (2024, 6), "pool").collect():
        assert r["snapshot_clients"] <= r["snapshot_rows"] == r["active_rows"] + r["exited_rows"]
        assert r["both_rows"] <= min(r["active_rows"], r["exited_rows"])


def test_duplicate_report_accounts_for_removed_rows(inputs):
    kept = drop_identifiers(inputs.parsed, "pool")
    removed = kept.count() - dedupe_records(kept).count()
    extra = duplicate_record_report(inputs.parsed, "pool").agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert removed == extra
