"""Every job with a SQL equivalent returns the same rows as that SQL.

Runs over the smallest generated tables and over the copy with extra nulls,
repeated rows and repeated keys.
"""

import os

import pytest

import epitally.plans.equivalent_sql as Q
from compare import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql
from epitally.plans import jobs

NAMES = sorted(n[:-4].lower() for n in dir(Q) if n.endswith("_SQL") and n.isupper())
# Frequency tables are presented largest first, so their row order is checked too.
ORDERED = {"household_type_counts", "exit_category_counts", "chronic_status_counts",
           "household_counter_distribution", "youth_household_size_counts",
           "active_relationship_counts"}
DATASETS = [d for d in ("sf0.001", "odd") if os.path.isdir(data_dir(d))]


@pytest.fixture(scope="module", params=DATASETS)
def tables(request):
    d = data_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, tables, name, tmp_path):
    d, con = tables
    fn = getattr(jobs, name)
    kwargs = {"out_dir": str(tmp_path / name)} if "out_dir" in fn.__code__.co_varnames else {}
    ordered = name in ORDERED
    assert_same_rows(rows_of_spark(fn(spark, d, **kwargs)), rows_of_sql(con, getattr(Q, name.upper() + "_SQL")),
                     ordered=ordered)
