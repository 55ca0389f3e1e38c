"""A client holding a third of all rows: with broadcasts off the joins by client run as
sort-merge joins whose hot partition adaptive execution splits, with no window over episode rows,
and the results are unchanged.  Rows without a family name are spread over all tasks.

The rows are generated for the test; programs and reasons are made up.
"""

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from compare import assert_same_rows, data_dir, rows_of_spark
from epitally.operators import roster
from epitally.operators.households import attach_household_composition
from epitally.operators.prepare import profile_episodes
from epitally.plans import jobs
from epitally.plans.enrich import enrich
from epitally.plans.reports import monthly_report
from epitally.profiles import POOL
from epitally.sources.enrollments import RAW_ENROLLMENT_SCHEMA, parse_enrollments

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _hot_export(spark, n=30000):
    programs = F.array(*[F.lit(p) for p in (fx.CV, fx.SA, fx.FAM, fx.TAY)])
    reasons = F.array(*[F.lit(r) for r, v, _ in fx.EXIT_REASONS if v == "v1"])
    start = F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") % 400).cast("int"))
    cols = {
        "client_id": F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") + 10).cast("long"),
        "name": F.lit("made up"),
        # The hot client's rows share one program, so they form one join key.
        "program_name": F.when(F.col("id") % 3 == 0, F.lit(fx.SA))
                         .otherwise(F.element_at(programs, (F.col("id") % 4 + 1).cast("int"))),
        "program_id": F.lit("X"),
        "site_id": F.lit("S"),
        "start_date": F.date_format(start, "yyyy-MM-dd"),
        "end_date": F.when(F.col("id") % 5 == 0, F.lit(None).cast("string"))
                     .otherwise(F.date_format(F.date_add(start, (F.col("id") % 90).cast("int")), "yyyy-MM-dd")),
        "dismissal_reason": F.element_at(reasons, (F.col("id") % 9 + 1).cast("int")),
        "veteran_status": F.when(F.col("id") % 7 == 0, F.lit("Yes")).otherwise(F.lit("No")),
        "updated_at": F.timestamp_seconds(F.col("id") + 1_700_000_000),    # makes every row distinct
    }
    return spark.range(n).select(*[cols.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                   for f in RAW_ENROLLMENT_SCHEMA.fields])


def _report(spark):
    eps = profile_episodes(parse_enrollments(_hot_export(spark)), POOL)
    enriched = enrich(eps, fx.programs(spark), fx.exit_reasons(spark), POOL)
    return monthly_report(enriched, 2023, 9, POOL), enriched


@pytest.fixture
def splitting(spark):
    """Call it to switch broadcasts off and to split even small partitions, until the test ends."""
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    yield lambda: [spark.conf.set(k, v) for k, v in SKEW_CONF.items()]
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _rows_and_plan(df):
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


def test_hot_client_history_join(spark, splitting):
    want = rows_of_spark(_report(spark)[0])
    splitting()
    report, enriched = _report(spark)
    got = rows_of_spark(report)
    rows, plan = _rows_and_plan(enriched)
    assert_same_rows(got, want)
    assert "SortMergeJoin(skew=true)" in plan          # the hot client's partition is split
    assert "Window [" not in plan.split("SortMergeJoin")[0]
    hot = [r for r in rows if r["client_id"] == 1]
    assert len(hot) == 10000 and {r["client_episodes"] for r in hot} == {10000}


def test_hot_client_roster_joins(spark, splitting):
    splitting()
    eps = profile_episodes(parse_enrollments(_hot_export(spark)), POOL)
    listed = spark.createDataFrame([(1, "CH"), (1, "CH"), (11, "CH"), (12, "Not CH"), (5, "CH")],
                                   "client_id long, chronic_code string")
    cleaned = roster.clean_roster(listed.repartition(4))
    flagged, plan = _rows_and_plan(roster.flag_from_roster(eps, cleaned))
    assert "SortMergeJoin(skew=true)" in plan
    assert len(flagged) == eps.count()
    assert {r["client_id"] for r in flagged if r["chronic_alt"] == "Yes"} == {1, 11}
    kept, plan = _rows_and_plan(roster.rostered_episodes(eps, cleaned))
    assert "SortMergeJoin(skew=true)" in plan
    assert len(kept) == 10001 and kept[0].asDict().keys() == dict(eps.dtypes).keys()


def test_copies_are_removed_only_among_rostered_clients(spark, splitting):
    splitting()
    plan = jobs.rostered_client_episodes(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan.split("RepartitionByExpression")[1]


def test_family_names_null_or_hot(spark, splitting):
    splitting()
    # A third of the rows have no family name and a third share one.
    name = F.element_at(F.array(F.lit(None), F.lit("Hot"), F.concat(F.lit("F"), F.col("client_id").cast("string"))),
                        (F.unix_timestamp("updated_at") % 3 + 1).cast("int"))
    eps = parse_enrollments(_hot_export(spark)).withColumns({"family_name": name, "age": F.lit(30)}).repartition(4)
    joined = attach_household_composition(eps).withColumn("task", F.spark_partition_id())
    rows, plan = _rows_and_plan(joined)
    assert "SortMergeJoin(skew=true)" in plan and len(rows) == 30000
    nameless = [r for r in rows if r["family_name"] is None]
    assert {(r["household_size"], r["oldest_age"]) for r in nameless} == {(0, None)}
    tasks = [r["task"] for r in nameless]
    assert max(map(tasks.count, set(tasks))) < len(nameless) / 4
