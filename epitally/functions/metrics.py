"""Monthly metric definitions as aggregate expressions.

All figures count episode rows (not people) of the classified episodes before
any one-per-client step.  Returns to active depend on a client's other episodes
and are counted by :func:`epitally.operators.history.returns_by_day` instead.  ``NLM`` is the exit category "No longer meets
population criteria".  Each metric is defined once here and used by the
single-month report; the multi-month series in :mod:`epitally.plans.series`
computes the same figures by month ranges and is tested against these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.cohorts import exited_in, is_active_at
from epitally.profiles import (
    CHILD,
    HOUSED,
    INACTIVE,
    NO_LONGER_MEETS,
    SINGLE_ADULTS,
    YOUTH,
    Profile,
)

# Population groups of the criteria-exit breakdown, in report order.
POPULATIONS = ("all", "single_adults", "veterans", "chronic", "chronic_veterans", "youth", "families")


def population_conditions(profile: Profile) -> dict[str, Column]:
    """Row conditions of the seven criteria-exit groups, with the profile's family label."""
    vet = F.col("veteran_status") == "Yes"
    chronic = F.col("chronic_status") == "Yes"
    return {
        "all": F.lit(True),
        "single_adults": F.col("household_type") == SINGLE_ADULTS,
        "veterans": vet,
        "chronic": chronic,
        "chronic_veterans": chronic & vet,
        "youth": F.col("household_type") == YOUTH,
        "families": F.col("household_type") == profile.family_label,
    }


def metric_expressions(first: dt.date, last: dt.date, profile: Profile,
                       columns: list[str]) -> dict[str, Column]:
    """Every monthly figure available for the given input columns."""
    active = is_active_at(last)
    exited = exited_in(first, last)
    started = F.coalesce(F.col("start_date").between(F.lit(first), F.lit(last)), F.lit(False))
    nlm = exited & F.coalesce(F.col("exit_category") == NO_LONGER_MEETS, F.lit(False))
    housed = exited & F.coalesce(F.col("exit_category") == HOUSED, F.lit(False))
    out = {
        "active_rows": F.count_if(active),
        "exited_rows": F.count_if(exited),
        "criteria_exits": F.count_if(nlm),
        "housing_placements": F.count_if(housed),
        "moved_to_inactive": F.count_if(exited & F.coalesce(F.col("exit_category") == INACTIVE, F.lit(False))),
        "inflow_active": F.count_if(active & started),
        "inflow_snapshot": F.count_if(active & started) + F.count_if(exited & started),
        "mean_days_to_housing": F.avg(F.when(housed & F.col("start_date").isNotNull(),
                                             F.datediff(F.col("end_date"), F.col("start_date")))
                                      ).cast("double"),
    }
    if "relationship" in columns:
        out["active_children"] = F.count_if(active & F.coalesce(F.col("relationship") == CHILD, F.lit(False)))
    if "family_name" in columns:
        out["active_families"] = F.count_distinct(F.when(
            active & (F.col("household_type") == profile.family_label), F.col("family_name")))
    for name, cond in population_conditions(profile).items():
        out[f"nlm_{name}"] = F.count_if(nlm & F.coalesce(cond, F.lit(False)))
    return out


def report_columns(profile: Profile) -> list[str]:
    """The columns of a profile's monthly report, in order."""
    inflow = ["inflow_snapshot"] if profile.inflow_scope == "snapshot" else ["inflow_active"]
    extra = ["active_children", "active_families"] if profile.counts_children_and_families else []
    return (["report_month", "active_rows", "criteria_exits", "housing_placements", "moved_to_inactive"]
            + inflow + ["mean_days_to_housing", "returned_to_active"] + extra
            + [f"nlm_{p}" for p in POPULATIONS])
