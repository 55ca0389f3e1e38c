"""Single-month reports over all classified episodes of an export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.cohorts import exited_in, is_active_at
from epitally.functions.dates import month_bounds
from epitally.functions.metrics import POPULATIONS, metric_expressions, report_columns
from epitally.operators.history import returns_by_day
from epitally.profiles import Profile, get_profile

RETURNED = "returned_to_active"


def monthly_metrics(episodes: DataFrame, year: int, month: int, profile: Profile | str,
                    names: list[str] | None = None) -> DataFrame:
    """One row: report_month plus the requested figures (all available by default).

    A global aggregate: each task pre-aggregates its rows and only one row per
    task is shuffled.  Returns to active are a second aggregate, run only if asked for.
    """
    p = get_profile(profile)
    first, last = month_bounds(year, month)
    exprs = metric_expressions(first, last, p, episodes.columns)
    wanted = names or [*exprs, RETURNED]
    missing = [n for n in wanted if n not in exprs and n != RETURNED]
    if missing:
        raise ValueError(f"figures {missing} need columns this profile drops")
    if RETURNED not in wanted:    # only returns need the other months; the filter also spares their rows the de-duplication
        episodes = episodes.where(is_active_at(last) | exited_in(first, last))
    returned = returns_by_day(episodes, first, last).agg(
        F.coalesce(F.sum("returns"), F.lit(0).cast("long")).alias(RETURNED))
    plain = [n for n in wanted if n != RETURNED]
    if not plain:
        return returned.select(F.lit(first).alias("report_month"), RETURNED)
    return episodes.agg(*[exprs[n].alias(n) for n in plain]).select(
        F.lit(first).alias("report_month"),
        *[returned.scalar().alias(n) if n == RETURNED else F.col(n) for n in wanted])


def monthly_report(episodes: DataFrame, year: int, month: int, profile: Profile | str) -> DataFrame:
    """The profile's monthly figures in one row."""
    p = get_profile(profile)
    cols = report_columns(p)
    return monthly_metrics(episodes, year, month, p, cols[1:])


def criteria_exits_by_population(episodes: DataFrame, year: int, month: int,
                                 profile: Profile | str) -> DataFrame:
    """Criteria exits in seven overlapping groups, one row per group (zeros kept)."""
    names = [f"nlm_{p}" for p in POPULATIONS]
    wide = monthly_metrics(episodes, year, month, profile, names)
    stacked = ", ".join(f"'{p}', nlm_{p}" for p in POPULATIONS)
    return wide.selectExpr("report_month", f"stack({len(POPULATIONS)}, {stacked}) AS (population, exits)")
