"""Figures for every month of a range in one job.

Instead of joining every episode to every month (rows x months), each episode
is reduced to at most three month intervals: the run of months in which it is
active, the month it started and the month it ended.  Whole-month figures are
sums over those intervals, so the job

1. emits the (clipped) intervals with their indicator values -- a narrow step;
2. sums indicators per distinct interval -- a partial aggregate whose output
   has at most a few hundred rows for a one-year range, however big the input;
3. expands only those few intervals into months and sums again.

Distinct counts (families, clients) cannot be summed; for them each value's
distinct intervals become coverage boundaries, so nothing is expanded to
months either (see :func:`distinct_by_month`).  The month list itself
is generated by Spark, so months with no episode still get a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.dates import month_bounds, month_index, month_number, month_start_from_index, validate_month_range
from epitally.functions.metrics import POPULATIONS, population_conditions, report_columns
from epitally.operators.history import returns_by_day
from epitally.profiles import CHILD, HOUSED, INACTIVE, NO_LONGER_MEETS, Profile, get_profile

Month = tuple[int, int]

_ACTIVE_FIELDS = ("active_rows", "active_children")
_START_FIELDS = ("inflow_active", "returned_to_active", "inflow_snapshot")
_EXIT_FIELDS = ("exited_rows", "both_rows", "criteria_exits", "housing_placements", "moved_to_inactive",
                "housed_days", "housed_with_start") + tuple(f"nlm_{p}" for p in POPULATIONS)
FIELDS = _ACTIVE_FIELDS + _START_FIELDS + _EXIT_FIELDS


def month_list(spark: SparkSession, first: Month, last: Month) -> DataFrame:
    """One row per month of the range: ``_m`` (month number) and ``report_month``."""
    validate_month_range(first, last)
    lo, hi = month_number(*first), month_number(*last)
    return spark.range(lo, hi + 1, 1, 1).select(
        F.col("id").cast("int").alias("_m"), month_start_from_index(F.col("id")).alias("report_month"))


def _flag(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("long")


def month_intervals(episodes: DataFrame, first: Month, last: Month, profile: Profile | str,
                    keys: tuple[str, ...] = ()) -> DataFrame:
    """Per episode, up to three clipped month intervals ``[_lo, _hi]`` with indicator columns.

    * active run: from the start month while the episode is open at month end --
      to the month before its end, or to the range end if it has no end or ends
      before it starts;
    * start month: inflow figures (counted when the episode is active that month);
    * end month: exit figures.
    """
    p = get_profile(profile)
    f, l_ = month_number(*first), month_number(*last)
    s_m, e_m = month_index("start_date"), month_index("end_date")
    start, end = F.col("start_date"), F.col("end_date")
    open_ended = end.isNull() | (end < start)
    active_at_start = open_ended | (e_m > s_m)
    exited_in_start_month = end.isNotNull() & (e_m == s_m)
    cat = F.col("exit_category")
    nlm = cat == NO_LONGER_MEETS
    zero = F.lit(0).cast("long")
    pops = population_conditions(p)
    child = F.col("relationship") == CHILD if "relationship" in episodes.columns else F.lit(False)

    def event(lo: Column, hi: Column, values: dict[str, Column]) -> Column:
        # greatest/least skip nulls, so a missing date must null the interval explicitly.
        known = lo.isNotNull() & hi.isNotNull()
        fields = [F.when(known, F.greatest(lo, F.lit(f))).alias("_lo"),
                  F.when(known, F.least(hi, F.lit(l_))).alias("_hi")]
        fields += [values.get(n, zero).alias(n) for n in FIELDS]
        return F.struct(*fields)

    active_run = event(s_m, F.when(open_ended, F.lit(l_)).otherwise(e_m - 1), {
        "active_rows": F.lit(1).cast("long"),
        "active_children": _flag(child),
    })
    start_month = event(s_m, s_m, {
        "inflow_active": _flag(active_at_start),
        "inflow_snapshot": _flag(active_at_start) + _flag(exited_in_start_month),
    })
    exit_values = {
        "exited_rows": F.lit(1).cast("long"),
        "both_rows": _flag((end < start) & (e_m == s_m)),
        "criteria_exits": _flag(nlm),
        "housing_placements": _flag(cat == HOUSED),
        "moved_to_inactive": _flag(cat == INACTIVE),
        "housed_days": F.when((cat == HOUSED) & start.isNotNull(), F.datediff(end, start))
                        .otherwise(F.lit(0)).cast("long"),
        "housed_with_start": _flag((cat == HOUSED) & start.isNotNull()),
    }
    for name, cond in pops.items():
        exit_values[f"nlm_{name}"] = _flag(nlm & cond)
    exit_month = event(e_m, e_m, exit_values)

    return (episodes.select(*keys, F.explode(F.array(active_run, start_month, exit_month)).alias("_ev"))
            .select(*keys, "_ev.*")
            .where(F.col("_lo") <= F.col("_hi")))


def interval_sums(intervals: DataFrame, fields: tuple[str, ...], keys: tuple[str, ...] = ()) -> DataFrame:
    """Indicator sums per distinct interval (and key): a partial aggregate with a tiny output."""
    return intervals.groupBy(*keys, "_lo", "_hi").agg(*[F.sum(n).alias(n) for n in fields])


def expand_interval_sums(per_interval: DataFrame, fields: tuple[str, ...], keys: tuple[str, ...] = ()
                         ) -> DataFrame:
    """Expand per-interval sums to months and sum again."""
    return (per_interval
            .select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("_m"), *fields)
            .groupBy(*keys, "_m").agg(*[F.sum(n).alias(n) for n in fields]))


def sum_by_month(intervals: DataFrame, fields: tuple[str, ...], keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum indicator columns per distinct interval, expand intervals to months, sum again."""
    return expand_interval_sums(interval_sums(intervals, fields, keys), fields, keys)


def distinct_by_month(pairs: DataFrame, value: str, months: DataFrame) -> DataFrame:
    """Exact distinct count of ``value`` per month from (value, _lo, _hi) interval rows.

    Without expanding intervals into months: each value's distinct intervals
    become +1/-1 boundary events; a window over the value's own events (a few
    per value, however many rows the value had) finds where its coverage
    starts and stops; the starts and stops are summed per month and turned into
    counts by a running sum over the month list, whose length is bounded by
    the requested range.
    """
    bounds = F.explode(F.array(F.struct(F.col("_lo").alias("_m"), F.lit(1).alias("_d")),
                               F.struct((F.col("_hi") + 1).alias("_m"), F.lit(-1).alias("_d"))))
    events = (pairs.select(value, "_lo", "_hi").distinct()
              .select(value, bounds.alias("_e")).select(value, "_e.*")
              .groupBy(value, "_m").agg(F.sum("_d").alias("_d")))
    w = Window.partitionBy(value).orderBy("_m")
    covered = (F.sum("_d").over(w) > 0).cast("long")
    changes = (events.select(value, "_m", covered.alias("_cov"))
               .select("_m", (F.col("_cov") - F.coalesce(F.lag("_cov").over(w), F.lit(0).cast("long")))
                       .alias("_g"))
               .groupBy("_m").agg(F.sum("_g").alias("_g")))
    running = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (months.select("_m").join(changes, "_m", "left")
            .select("_m", F.sum(F.coalesce("_g", F.lit(0).cast("long"))).over(running).alias("_n")))


def active_family_intervals(episodes: DataFrame, first: Month, last: Month, profile: Profile,
                            keys: tuple[str, ...] = ()) -> DataFrame:
    """Active-run intervals of rows typed with the profile's family label, per family name."""
    fam = episodes.where((F.col("household_type") == profile.family_label) & F.col("family_name").isNotNull())
    return (month_intervals(fam, first, last, profile, keys=(*keys, "family_name"))
            .where(F.col("active_rows") > 0))


def series_from_parts(per_interval: DataFrame, family_pairs: DataFrame | None, months: DataFrame,
                      profile: Profile | str) -> DataFrame:
    """Assemble the report rows from per-interval sums and, for profiles that count active
    families, the (family_name, _lo, _hi) intervals of active family rows."""
    p = get_profile(profile)
    sums = expand_interval_sums(per_interval.groupBy("_lo", "_hi").agg(*[F.sum(n).alias(n) for n in FIELDS]),
                                FIELDS)
    out = months.join(sums, "_m", "left")
    cols = report_columns(p)
    if "active_families" in cols:
        fams = distinct_by_month(family_pairs, "family_name", months)
        out = out.join(fams.withColumnRenamed("_n", "active_families"), "_m", "left")
    figures = {n: F.coalesce(F.col(n), F.lit(0).cast("long")) for n in FIELDS if n in cols}
    figures["mean_days_to_housing"] = F.when(
        F.col("housed_with_start") > 0, F.col("housed_days") / F.col("housed_with_start")).cast("double")
    if "active_families" in cols:
        figures["active_families"] = F.coalesce(F.col("active_families"), F.lit(0).cast("long"))
    return out.select("report_month", *[figures[n].alias(n) for n in cols[1:]])


def series_parts(episodes: DataFrame, first: Month, last: Month, profile: Profile | str,
                 keys: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame | None]:
    """Per-interval sums and family intervals of all classified episodes, optionally per key.

    Keys must depend on the client alone.
    """
    p = get_profile(profile)
    month, zero = month_index("day"), F.lit(0).cast("long")
    returns = (returns_by_day(episodes, month_bounds(*first)[0], month_bounds(*last)[1], keys)
               .groupBy(*keys, month.alias("_lo"), month.alias("_hi")).agg(F.sum("returns").alias("returned_to_active"))
               .withColumns({n: zero for n in FIELDS if n != "returned_to_active"}))
    per_interval = interval_sums(month_intervals(episodes, first, last, p, keys=keys), FIELDS, keys).unionByName(returns)
    family_pairs = None
    if "active_families" in report_columns(p):
        family_pairs = (active_family_intervals(episodes, first, last, p, keys=keys)
                        .select(*keys, "family_name", "_lo", "_hi").distinct())
    return per_interval, family_pairs


def monthly_series(episodes: DataFrame, first: Month, last: Month, profile: Profile | str) -> DataFrame:
    """The profile's monthly report for every month from ``first`` to ``last``."""
    months = month_list(episodes.sparkSession, first, last)
    per_interval, family_pairs = series_parts(episodes, first, last, profile)
    return series_from_parts(per_interval, family_pairs, months, profile)


def monthly_report_by_household_type(episodes: DataFrame, first: Month, last: Month,
                                     profile: Profile | str) -> DataFrame:
    """Active, inflow and exit figures per month and household type (null type its own group)."""
    fields = ("active_rows", "exited_rows", "inflow_active", "housing_placements", "moved_to_inactive",
              "criteria_exits")
    sums = sum_by_month(month_intervals(episodes, first, last, profile, keys=("household_type",)),
                        fields, keys=("household_type",))
    months = month_list(episodes.sparkSession, first, last)
    return (sums.where((F.col("active_rows") + F.col("exited_rows")) > 0)
            .join(F.broadcast(months), "_m")
            .select("report_month", "household_type", "active_rows", "inflow_active", "housing_placements",
                    "moved_to_inactive", "criteria_exits"))


def monthly_client_status(episodes: DataFrame, first: Month, last: Month, profile: Profile | str) -> DataFrame:
    """Per client and month: active and exited row counts and a status label."""
    sums = sum_by_month(
        month_intervals(episodes, first, last, profile, keys=("client_id",))
        .where((F.col("active_rows") + F.col("exited_rows")) > 0),
        ("active_rows", "exited_rows"), keys=("client_id",))
    months = month_list(episodes.sparkSession, first, last)
    status = (F.when(F.col("exited_rows") == 0, F.lit("active"))
              .when(F.col("active_rows") == 0, F.lit("exited")).otherwise(F.lit("both")))
    return (sums.where((F.col("active_rows") + F.col("exited_rows")) > 0)
            .join(F.broadcast(months), "_m")
            .select("client_id", "report_month", status.alias("status"), "active_rows", "exited_rows"))


def snapshot_reconciliation(episodes: DataFrame, first: Month, last: Month, profile: Profile | str) -> DataFrame:
    """Per month: active, exited and both rows, snapshot rows and distinct snapshot clients."""
    intervals = month_intervals(episodes, first, last, profile, keys=("client_id",))
    sums = sum_by_month(intervals, ("active_rows", "exited_rows", "both_rows"))
    months = month_list(episodes.sparkSession, first, last)
    clients = distinct_by_month(
        intervals.where((F.col("active_rows") + F.col("exited_rows")) > 0), "client_id", months)
    z = F.lit(0).cast("long")
    out = months.join(sums, "_m", "left").join(clients, "_m", "left")
    return out.select(
        "report_month",
        F.coalesce("active_rows", z).alias("active_rows"),
        F.coalesce("exited_rows", z).alias("exited_rows"),
        F.coalesce("both_rows", z).alias("both_rows"),
        (F.coalesce("active_rows", z) + F.coalesce("exited_rows", z)).alias("snapshot_rows"),
        F.coalesce("_n", z).alias("snapshot_clients"))


def approx_active_clients_by_month(episodes: DataFrame, first: Month, last: Month, profile: Profile | str,
                                   lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct clients active per month, from mergeable HyperLogLog sketches.

    One sketch is built per distinct active-run interval (partial aggregation
    on every task, so a client with many rows costs nothing extra); the few
    interval sketches are then merged per month.  ``lg_config_k`` = 14 keeps
    the relative standard error under one percent.
    """
    runs = (month_intervals(episodes, first, last, profile, keys=("client_id",))
            .where(F.col("active_rows") > 0))
    sketches = runs.groupBy("_lo", "_hi").agg(F.hll_sketch_agg("client_id", lg_config_k).alias("_sk"))
    per_month = (sketches.select(F.explode(F.sequence("_lo", "_hi")).alias("_m"), "_sk")
                 .groupBy("_m").agg(F.hll_union_agg("_sk").alias("_sk")))
    months = month_list(episodes.sparkSession, first, last)
    return months.join(per_month, "_m", "left").select(
        "report_month",
        F.coalesce(F.hll_sketch_estimate("_sk"), F.lit(0)).cast("double").alias("active_clients_estimate"))


def approx_days_to_housing_quantiles(episodes: DataFrame, first: Month, last: Month, accuracy: int = 10_000
                                     ) -> DataFrame:
    """Per month with housed exits: exact count, approximate median and 90th percentile of days."""
    f, l_ = month_number(*first), month_number(*last)
    e_m = month_index("end_date")
    housed = (episodes.where((F.col("exit_category") == HOUSED) & F.col("start_date").isNotNull()
                             & F.col("end_date").isNotNull())
              .select(e_m.alias("_m"), F.datediff("end_date", "start_date").alias("_days"))
              .where(F.col("_m").between(f, l_)))
    q = (housed.groupBy("_m").agg(
        F.count(F.lit(1)).alias("housed_exits"),
        F.percentile_approx("_days", [0.5, 0.9], accuracy).alias("_q")))
    months = month_list(episodes.sparkSession, first, last)
    return q.join(F.broadcast(months), "_m").select(
        "report_month", "housed_exits",
        F.col("_q")[0].cast("double").alias("median_days"),
        F.col("_q")[1].cast("double").alias("p90_days"))


def monthly_exit_reasons(episodes: DataFrame, first: Month, last: Month) -> DataFrame:
    """Exited rows per month, raw dismissal reason and the category it was given.

    Shows which reasons -- including unmapped ones, whose category is null --
    drive each month's exit figures.
    """
    f, l_ = month_number(*first), month_number(*last)
    e_m = month_index("end_date")
    exits = (episodes.where(F.col("end_date").isNotNull())
             .select(e_m.alias("_m"), "dismissal_reason", "exit_category")
             .where(F.col("_m").between(f, l_))
             .groupBy("_m", "dismissal_reason", "exit_category").agg(F.count(F.lit(1)).alias("exits")))
    months = month_list(episodes.sparkSession, first, last)
    return exits.join(F.broadcast(months), "_m").select("report_month", "dismissal_reason", "exit_category", "exits")


def restated_figures(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Two monthly series side by side: one row per month and figure, with ``before``, ``after`` and ``change``."""
    def figures(series: DataFrame, name: str) -> DataFrame:
        names = [c for c in series.columns if c != "report_month"]
        return (series.select("report_month", *[F.col(c).cast("double").alias(c) for c in names])
                .unpivot("report_month", names, "figure", name))

    return (figures(earlier, "before").join(figures(current, "after"), ["report_month", "figure"], "full")
            .withColumn("change", F.col("after") - F.col("before")))
