"""Ready-to-run jobs over a folder of input tables.

Each function takes a Spark session and the folder holding ``enrollments``,
``chronic_roster``, ``programs`` and ``exit_reasons`` (one Parquet dataset
each) and returns a DataFrame.  Defaults: reporting month 2024-03 and month
range 2023-07 to 2024-06; every job accepts its own month, range and profile.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators import classify, cohorts, counts, history, prepare, quality, roster
from epitally.operators.classify import attach_program_lookup, chronic_status, classify_exit, outcome_dates
from epitally.operators.select import select_episodes
from epitally.operators.households import household_composition as _household_composition
from epitally.operators.households import waiting_households
from epitally.plans import enrich as E
from epitally.plans import outcomes as O
from epitally.plans import pathways as W
from epitally.plans import reports as R
from epitally.plans import series as S
from epitally.plans import snapshots as P
from epitally.session import job_folder
from epitally.streaming import jobs as ST
from epitally.functions.dates import month_bounds, validate_month_range
from epitally.profiles import (
    HOUSEHOLD_FROM_PROGRAM_YOUTH_OVERRIDE,
    get_profile,
    profile_for_exit_lookup,
    profile_for_ruleset,
)
from epitally.sources.enrollments import read_enrollments as read_export
from epitally.sources.enrollments import read_raw_enrollments
from epitally.sources.lookups import exit_lookup, program_lookup
from epitally.sources.roster import read_chronic_roster as _read_roster
from epitally.sources.sinks import read_snapshot_csv, write_snapshot_csv
from epitally.sources.tables import export_file, table_path

DEFAULT_MONTH = (2024, 3)
DEFAULT_RANGE = ((2023, 7), (2024, 6))


def _inputs(spark: SparkSession, tables_dir: str) -> E.Inputs:
    return E.Inputs.load(spark, tables_dir)


def _enriched(spark, tables_dir, profile):
    return E.enriched_episodes(_inputs(spark, tables_dir), profile)


def _classified(spark, tables_dir, profile):
    """For figures that read no client history."""
    return E.classified_of(_inputs(spark, tables_dir), profile)


# --- reading and cleaning -------------------------------------------------

def read_enrollments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the export's typed episode rows to ``out_dir/typed_episodes`` and return them read back."""
    return _typed_episodes(_inputs(spark, tables_dir).parsed,
                           out_dir or job_folder(spark, "read_enrollments", tables_dir))


def _typed_episodes(parsed: DataFrame, out_dir: str) -> DataFrame:
    path = os.path.join(out_dir, "typed_episodes")
    parsed.write.mode("overwrite").parquet(path)
    return parsed.sparkSession.read.schema(parsed.schema).parquet(path)


def read_chronic_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client id and chronic code of every roster row, as given."""
    return _read_roster(spark, table_path(tables_dir, "chronic_roster"))


def clean_chronic_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per client the roster marks exactly ``CH``, with chronic_alt ``Yes``."""
    return roster.clean_roster(read_chronic_roster(spark, tables_dir))


def drop_identifiers(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """Parsed episodes without the profile's identifying columns; fails if one is missing."""
    return prepare.drop_identifiers(_inputs(spark, tables_dir).parsed, profile)


def dedupe_enrollments(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """The profile's distinct episodes: identifiers dropped, copies removed, null ids set aside."""
    return E.episodes_of(_inputs(spark, tables_dir), profile)


def duplicate_record_report(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """Groups of identical identifier-dropped rows that de-duplication collapses, with their copy counts."""
    return prepare.duplicate_record_report(_inputs(spark, tables_dir).parsed, profile)


# --- classification -------------------------------------------------------

def household_type_by_program(spark: SparkSession, tables_dir: str, ruleset: str = "pool") -> DataFrame:
    """Household type of each pool or pool_alt episode from the rule set's program lookup."""
    if ruleset not in ("pool", "pool_alt"):
        raise ValueError("household typing by program alone applies to pool and pool_alt")
    inp = _inputs(spark, tables_dir)
    typed = attach_program_lookup(E.episodes_of(inp, ruleset), program_lookup(inp.programs, ruleset))
    return typed.select("client_id", "program_name", "start_date", "end_date", "household_type")


def shelter_household_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shelter household type: program lookup, then heads of household aged 18-24 become Youth."""
    inp = _inputs(spark, tables_dir)
    typed = E.typed_episodes(E.episodes_of(inp, "shelter"), inp.programs, "shelter")
    return typed.select("client_id", "program_name", "age", "relationship", "start_date", "household_type")


def household_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size (distinct clients) and oldest age of every family-name group over the whole export."""
    return _household_composition(E.episodes_of(_inputs(spark, tables_dir), "composition"))


def composition_household_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household type of each composition episode from its family-name group's size and oldest age."""
    inp = _inputs(spark, tables_dir)
    typed = E.typed_episodes(E.episodes_of(inp, "composition"), inp.programs, "composition")
    return typed.select("client_id", "family_name", "age", "household_size", "oldest_age", "household_type")


def _chronic(spark, tables_dir, profile):
    p = get_profile(profile)
    inp = _inputs(spark, tables_dir)
    eps = E.episodes_of(inp, p)
    if p.ruleset is not None:
        eps = attach_program_lookup(eps, program_lookup(inp.programs, p.ruleset))
    return chronic_status(eps, p.chronic_rule)


def chronic_status_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronic status under the pool rule: chronic program and veteran status not ``Yes``."""
    return _chronic(spark, tables_dir, "pool").select(
        "client_id", "program_name", "veteran_status", "start_date", "chronic_status")


def chronic_status_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronic status under the strict rule: chronic program and veteran status exactly ``No``."""
    return _chronic(spark, tables_dir, "pool_alt").select(
        "client_id", "program_name", "veteran_status", "start_date", "chronic_status")


def chronic_status_from_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronic status from the export's own chronic code (``CH`` only)."""
    return _chronic(spark, tables_dir, "shelter").select(
        "client_id", "chronic_code", "start_date", "chronic_status")


def exit_categories(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """Exit category of each episode's dismissal reason, with the move-in and inactive dates it implies."""
    p = get_profile(profile)
    inp = _inputs(spark, tables_dir)
    out = outcome_dates(classify_exit(E.episodes_of(inp, p), exit_lookup(inp.exit_reasons, p.exit_lookup)))
    return out.select("client_id", "start_date", "end_date", "dismissal_reason", "exit_category",
                      "move_in_date", "inactive_date")


# --- roster ---------------------------------------------------------------

def _roster_flags(spark, tables_dir):
    inp = _inputs(spark, tables_dir)
    return roster.flag_from_roster(E.episodes_of(inp, "roster_main"), roster.clean_roster(inp.roster))


def chronic_roster_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every episode with chronic_alt ``Yes`` when its client is on the cleaned roster."""
    return _roster_flags(spark, tables_dir).select(
        "client_id", "program_name", "start_date", "end_date", "chronic_code", "chronic_alt")


def rostered_client_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the episodes of clients on the cleaned roster, each once.

    Other clients' rows are left out first, so that copies are looked for only among the rest.
    """
    inp = _inputs(spark, tables_dir)
    rostered = roster.rostered_episodes(inp.parsed, roster.clean_roster(inp.roster))
    return prepare.profile_episodes(rostered, "roster_main").select(
        "client_id", "program_name", "start_date", "end_date", "dismissal_reason")


def chronic_code_vs_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes per combination of the export's chronic code and the roster flag."""
    return roster.chronic_code_vs_roster(_roster_flags(spark, tables_dir))


# --- enriched history -----------------------------------------------------

def pool_episode_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched pool episodes: household type, counters, chronic status, exit category, history dates."""
    return _enriched(spark, tables_dir, "pool")


def pool_alt_episode_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched pool_alt episodes (pool_alt programs, Family label, strict chronic rule)."""
    return _enriched(spark, tables_dir, "pool_alt")


def shelter_episode_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched shelter episodes (youth override, chronic code, second exit lookup)."""
    return _enriched(spark, tables_dir, "shelter")


def composition_episode_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched composition episodes (households typed by members, chronic code)."""
    return _enriched(spark, tables_dir, "composition")


def client_episode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct episodes per client."""
    return history.client_episode_counts(E.episodes_of(_inputs(spark, tables_dir), "pool"))


def client_household_episode_counts(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """Episodes per client and household type -- the counter that decides returns."""
    inp = _inputs(spark, tables_dir)
    return history.client_household_episode_counts(
        E.typed_episodes(E.episodes_of(inp, profile), inp.programs, profile))


def first_identified_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's earliest start date."""
    return history.first_identified_by_client(E.episodes_of(_inputs(spark, tables_dir), "pool"))


def return_to_active_episodes(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """Episodes that count as a return to active homelessness, with the counters behind them."""
    return history.return_to_active_episodes(_enriched(spark, tables_dir, profile))


def most_recent_outcomes(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """Each client's latest move-in and inactive dates over the whole export."""
    inp = _inputs(spark, tables_dir)
    p = get_profile(profile)
    classified = outcome_dates(classify_exit(E.episodes_of(inp, p), exit_lookup(inp.exit_reasons, p.exit_lookup)))
    return history.most_recent_outcomes(classified)


def client_summary(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """One row per client: episodes, first and last start, open episodes, returns, outcomes."""
    return history.client_summary(_enriched(spark, tables_dir, profile))


def client_history_lookup(spark: SparkSession, tables_dir: str, client_id: int | None = None,
                          profile: str = "pool") -> DataFrame:
    """One client's enriched history; without ``client_id``, the lowest client id."""
    inp = _inputs(spark, tables_dir)
    if client_id is None:
        client_id = inp.parsed.agg(F.min("client_id")).first()[0]
    return (select_episodes(E.enriched_episodes(inp, profile), client_id=client_id)
            .select("client_id", "program_name", "start_date", "end_date", "household_type", "client_household_episodes",
                    "exit_category", "first_identified_date", "return_date", "last_move_in_date"))


def episodes_by_household_type(spark: SparkSession, tables_dir: str, household_type: str = "Youth",
                               profile: str = "composition") -> DataFrame:
    """Enriched episodes of one household type."""
    enriched = _classified(spark, tables_dir, profile)
    cols = [c for c in ("client_id", "family_name", "age", "start_date", "end_date", "household_type")
            if c in enriched.columns]
    return select_episodes(enriched, household_type=household_type).select(*cols)


def _counts(spark, tables_dir, column, profile):
    return counts.value_counts(_classified(spark, tables_dir, profile), column)


def household_type_counts(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """Episode rows per household type, largest first."""
    return _counts(spark, tables_dir, "household_type", profile)


def exit_category_counts(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """Episode rows per exit category, largest first."""
    return _counts(spark, tables_dir, "exit_category", profile)


def chronic_status_counts(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """Episode rows per chronic status, largest first."""
    return _counts(spark, tables_dir, "chronic_status", profile)


def household_counter_distribution(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """Episode rows per value of the client-and-household counter, largest first."""
    per_client = client_household_episode_counts(spark, tables_dir, profile)
    return (per_client.groupBy(F.col("episodes").alias("client_household_episodes"))
            .agg(F.sum("episodes").alias("rows")).orderBy(F.desc("rows"), "client_household_episodes"))


# --- one month ------------------------------------------------------------

_COHORT_COLUMNS = ["client_id", "program_name", "start_date", "end_date", "household_type",
                   "exit_category", "return_date"]


def active_cohort(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                  profile: str = "pool") -> DataFrame:
    """Episodes open at the end of the month (inverted end dates count as open)."""
    return cohorts.active_cohort(_enriched(spark, tables_dir, profile), year, month).select(*_COHORT_COLUMNS)


def exited_cohort(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                  profile: str = "pool") -> DataFrame:
    """Episodes that ended within the month."""
    return cohorts.exited_cohort(_enriched(spark, tables_dir, profile), year, month).select(*_COHORT_COLUMNS)


def monthly_snapshot_rows(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                          profile: str = "pool") -> DataFrame:
    """The month's snapshot at episode grain, tagged active or exited."""
    snap = cohorts.monthly_snapshot(E.enriched_month(_inputs(spark, tables_dir), profile, year, month), year, month)
    return snap.select(*_COHORT_COLUMNS, "cohort")


def earliest_per_client(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                        profile: str = "shelter") -> DataFrame:
    """One snapshot row per client: earliest start, with a fixed tie order."""
    snap = cohorts.monthly_snapshot(E.enriched_month(_inputs(spark, tables_dir), profile, year, month), year, month)
    return cohorts.earliest_per_client(snap).select(*_COHORT_COLUMNS, "cohort")


def monthly_report(spark: SparkSession, tables_dir: str, profile: str, year: int = 2024,
                   month: int = 3) -> DataFrame:
    """A profile's monthly figures in one row."""
    return R.monthly_report(_classified(spark, tables_dir, profile), year, month, profile)


def pool_monthly_report(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """The pool profile's monthly figures in one row."""
    return monthly_report(spark, tables_dir, "pool", year, month)


def pool_alt_monthly_report(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """The pool_alt profile's monthly figures, with snapshot inflow, children and families."""
    return monthly_report(spark, tables_dir, "pool_alt", year, month)


def shelter_monthly_report(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """The shelter profile's monthly figures, counted over episode rows."""
    return monthly_report(spark, tables_dir, "shelter", year, month)


def composition_monthly_report(spark: SparkSession, tables_dir: str, year: int = 2024,
                               month: int = 3) -> DataFrame:
    """The composition profile's monthly figures in one row."""
    return monthly_report(spark, tables_dir, "composition", year, month)


def _figures(spark, tables_dir, profile, year, month, names):
    return R.monthly_metrics(_classified(spark, tables_dir, profile), year, month, profile, names)


def criteria_exits_by_population(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                                 profile: str = "shelter") -> DataFrame:
    """Exits for no longer meeting population criteria in seven overlapping groups."""
    return R.criteria_exits_by_population(_classified(spark, tables_dir, profile), year, month, profile)


def actively_homeless(spark, tables_dir, year=2024, month=3, profile="pool"):
    """Active rows and criteria exits of the month, side by side."""
    return _figures(spark, tables_dir, profile, year, month, ["active_rows", "criteria_exits"])


def housing_placements(spark, tables_dir, year=2024, month=3, profile="pool"):
    """Exits into housing within the month."""
    return _figures(spark, tables_dir, profile, year, month, ["housing_placements"])


def moved_to_inactive(spark, tables_dir, year=2024, month=3, profile="pool"):
    """Exits to inactive within the month."""
    return _figures(spark, tables_dir, profile, year, month, ["moved_to_inactive"])


def inflow_active(spark, tables_dir, year=2024, month=3, profile="pool"):
    """Active rows that started within the month."""
    return _figures(spark, tables_dir, profile, year, month, ["inflow_active"])


def inflow_snapshot(spark, tables_dir, year=2024, month=3, profile="pool_alt"):
    """Active and exited rows that started within the month."""
    return _figures(spark, tables_dir, profile, year, month, ["inflow_snapshot"])


def mean_days_to_housing(spark, tables_dir, year=2024, month=3, profile="pool"):
    """Mean days from start to housing exit over the month's housed exits."""
    return _figures(spark, tables_dir, profile, year, month, ["mean_days_to_housing"])


def returned_to_active(spark, tables_dir, year=2024, month=3, profile="pool"):
    """Active rows whose return-to-active date falls in the month."""
    return _figures(spark, tables_dir, profile, year, month, ["returned_to_active"])


def active_children(spark, tables_dir, year=2024, month=3, profile="pool_alt"):
    """Active rows of children."""
    return _figures(spark, tables_dir, profile, year, month, ["active_children"])


def active_families(spark, tables_dir, year=2024, month=3, profile="pool_alt"):
    """Distinct family names among active family rows."""
    return _figures(spark, tables_dir, profile, year, month, ["active_families"])


# --- month ranges ---------------------------------------------------------

def monthly_series_report(spark: SparkSession, tables_dir: str, profile: str = "pool",
                          first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]) -> DataFrame:
    """The profile's monthly report for every month of a range, empty months included."""
    validate_month_range(first, last)
    return S.monthly_series(_classified(spark, tables_dir, profile), first, last, profile)


def monthly_report_by_household_type(spark: SparkSession, tables_dir: str, profile: str = "pool",
                                     first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]) -> DataFrame:
    """Monthly active, inflow and exit figures per household type over a range."""
    return S.monthly_report_by_household_type(_classified(spark, tables_dir, profile), first, last, profile)


def monthly_client_status(spark: SparkSession, tables_dir: str, profile: str = "pool",
                          first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]) -> DataFrame:
    """Per client and month of a range: active rows, exited rows and a status label."""
    return S.monthly_client_status(_classified(spark, tables_dir, profile), first, last, profile)


def snapshot_reconciliation(spark: SparkSession, tables_dir: str, profile: str = "pool",
                            first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]) -> DataFrame:
    """Per month: active, exited and both rows, snapshot rows and distinct snapshot clients."""
    return S.snapshot_reconciliation(_classified(spark, tables_dir, profile), first, last, profile)


def approx_active_clients_by_month(spark: SparkSession, tables_dir: str, profile: str = "pool",
                                   first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]) -> DataFrame:
    """Estimated distinct clients active in each month of a range."""
    return S.approx_active_clients_by_month(_classified(spark, tables_dir, profile), first, last, profile)


def approx_days_to_housing_quantiles(spark: SparkSession, tables_dir: str, profile: str = "pool",
                                     first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]) -> DataFrame:
    """Approximate median and 90th percentile of days to housing per month."""
    return S.approx_days_to_housing_quantiles(_classified(spark, tables_dir, profile), first, last)


# --- data quality ---------------------------------------------------------

def validate_enrollments(spark: SparkSession, tables_dir: str, ruleset: str = "pool") -> DataFrame:
    """One row per parsed row and reporting problem (null id, unknown program, null start, inverted dates)."""
    inp = _inputs(spark, tables_dir)
    p = profile_for_ruleset(ruleset)
    return quality.validate_enrollments(
        inp.parsed, program_lookup(inp.programs, ruleset),
        youth_override=p.household_rule == HOUSEHOLD_FROM_PROGRAM_YOUTH_OVERRIDE,
        min_age=p.youth_min_age, max_age=p.youth_max_age)


def unparsed_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw date texts that are present but parse to no date, per column."""
    return quality.unparsed_date_text(read_raw_enrollments(spark, *export_file(spark, tables_dir)))


def unmapped_exit_reasons(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """Dismissal reasons the exit lookup does not map to an outcome, per program."""
    inp = _inputs(spark, tables_dir)
    return quality.unmapped_exit_reasons(E.episodes_of(inp, profile_for_exit_lookup(version)),
                                         exit_lookup(inp.exit_reasons, version))


def unmapped_programs(spark: SparkSession, tables_dir: str, ruleset: str = "pool") -> DataFrame:
    """Programs the rule set's lookup does not list, with episode and client counts."""
    inp = _inputs(spark, tables_dir)
    return quality.unmapped_programs(E.episodes_of(inp, profile_for_ruleset(ruleset)),
                                     program_lookup(inp.programs, ruleset))


def exit_lookup_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reasons added, dropped or recategorised between the two exit lookups, or listed twice."""
    return quality.exit_lookup_changes(_inputs(spark, tables_dir).exit_reasons)


# --- whole monthly jobs ---------------------------------------------------

def _snapshot_job(spark, tables_dir, profile, year, month, out_dir, export_csv):
    if out_dir is None:
        out_dir = job_folder(spark, f"{profile}_monthly_snapshot", tables_dir, year, month)
    return P.run_monthly_snapshot(_inputs(spark, tables_dir), year, month, profile, out_dir, export_csv)


def pool_monthly_snapshot(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                          out_dir: str | None = None) -> DataFrame:
    """Pool snapshot at episode grain; exported as CSV under ``out_dir``."""
    return _snapshot_job(spark, tables_dir, "pool", year, month, out_dir, True)


def pool_alt_monthly_snapshot(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                              out_dir: str | None = None) -> DataFrame:
    """Pool_alt snapshot at episode grain; returned, not exported."""
    return _snapshot_job(spark, tables_dir, "pool_alt", year, month, out_dir, False)


def shelter_monthly_snapshot(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                             out_dir: str | None = None) -> DataFrame:
    """Shelter snapshot, one row per client; exported as CSV under ``out_dir``."""
    return _snapshot_job(spark, tables_dir, "shelter", year, month, out_dir, True)


def composition_monthly_snapshot(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                                 out_dir: str | None = None) -> DataFrame:
    """Composition snapshot, one row per client; returned, not exported."""
    return _snapshot_job(spark, tables_dir, "composition", year, month, out_dir, False)


def snapshot_and_report_from_csv(spark: SparkSession, tables_dir: str, csv_export: str, profile: str, year: int,
                                 month: int, out_dir: str, multi_line: bool = True) -> DataFrame:
    """A profile's snapshot from the provider's CSV export; the month's report is written beside it.

    The CSV files are parsed once, into ``out_dir/typed_episodes``.  One task reads each file; set
    ``multi_line`` to False if no value holds a line break, so that large files are split.
    """
    parsed = read_export(spark, csv_export, "csv", multi_line)
    prepare.drop_identifiers(parsed, profile)    # fails before anything is written
    inp = E.store_episodes(E.Inputs.load(spark, tables_dir, _typed_episodes(parsed, out_dir)), profile,
                           os.path.join(out_dir, "distinct_episodes"))
    snapshot = P.run_monthly_snapshot(inp, year, month, profile, out_dir)
    write_snapshot_csv(R.monthly_report(E.classified_of(inp, profile), year, month, profile),
                       os.path.join(out_dir, "report"))
    return snapshot


def snapshot_archive_by_month(spark: SparkSession, tables_dir: str, profile: str = "pool",
                              first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1],
                              out_dir: str | None = None) -> DataFrame:
    """Each month's snapshot of the range, written into a month-partitioned archive."""
    validate_month_range(first, last)
    if out_dir is None:
        out_dir = job_folder(spark, f"{profile}_snapshot_archive", tables_dir)
    return P.run_monthly_archive(_inputs(spark, tables_dir), first, last, profile, out_dir)


# --- streaming ------------------------------------------------------------

def streaming_enrollment_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                profile: str = "pool") -> DataFrame:
    """Ingest the export files of ``tables_dir`` as a stream; returns the episode table once caught up."""
    out_dir = out_dir or job_folder(spark, "streaming_enrollment_ingest", tables_dir, profile)
    stream = ST.enrollment_stream(spark, table_path(tables_dir, "enrollments"))
    ST.wait_all(ST.start_enrollment_ingest(spark, stream, _inputs(spark, tables_dir).programs, out_dir, profile))
    return ST.read_batches(spark, os.path.join(out_dir, "episodes")).select(
        "client_id", "program_name", "start_date", "end_date", "dismissal_reason", "veteran_status",
        "chronic_code", "age", "updated_at")


def streaming_distinct_episodes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                profile: str = "pool") -> DataFrame:
    """Stream the export files into the distinct episode set; returns it once caught up."""
    out_dir = out_dir or job_folder(spark, "streaming_distinct_episodes", tables_dir, profile)
    stream = ST.enrollment_stream(spark, table_path(tables_dir, "enrollments"))
    ST.wait_all([ST.start_distinct_episodes(spark, stream, out_dir, profile)])
    return spark.read.parquet(os.path.join(out_dir, "episodes")).select(
        "client_id", "program_name", "start_date", "end_date", "dismissal_reason", "updated_at")


def streaming_monthly_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             profile: str = "pool", first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]) -> DataFrame:
    """Keep the monthly series current as export files stream in; returns it once caught up."""
    validate_month_range(first, last)
    out_dir = out_dir or job_folder(spark, "streaming_monthly_report", tables_dir, profile, first, last)
    stream = ST.enrollment_stream(spark, table_path(tables_dir, "enrollments"))
    ST.wait_all([ST.start_monthly_report(spark, stream, _inputs(spark, tables_dir), out_dir, first, last, profile)])
    return spark.read.parquet(os.path.join(out_dir, "report"))


# --- further frequency tables ---------------------------------------------

def youth_household_size_counts(spark: SparkSession, tables_dir: str, profile: str = "composition") -> DataFrame:
    """How large the households typed Youth are: episode rows per household size, largest first.

    Shows how many Youth rows come from single young adults and how many from
    family-name groups whose oldest member is 24 or younger.
    """
    youth = _classified(spark, tables_dir, profile).where(F.col("household_type") == "Youth")
    return counts.value_counts(youth, "household_size")


def active_relationship_counts(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                               profile: str = "pool_alt") -> DataFrame:
    """Active rows of the month per relationship to the head of household, largest first."""
    active = cohorts.active_cohort(_classified(spark, tables_dir, profile), year, month)
    return counts.value_counts(active, "relationship")


def monthly_exit_reasons(spark: SparkSession, tables_dir: str, profile: str = "pool",
                         first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]) -> DataFrame:
    """Exited rows per month and raw dismissal reason, with the exit category each received."""
    validate_month_range(first, last)
    return S.monthly_exit_reasons(_classified(spark, tables_dir, profile), first, last)


# --- pathways of clients --------------------------------------------------

def _with_exits(spark, tables_dir, profile):
    p, inp = get_profile(profile), _inputs(spark, tables_dir)
    return classify_exit(E.episodes_of(inp, p), exit_lookup(inp.exit_reasons, p.exit_lookup))


def homeless_spells(spark: SparkSession, tables_dir: str, profile: str = "pool") -> DataFrame:
    """Each client's unbroken spells of homelessness, overlapping episodes merged."""
    return W.homeless_spells(_with_exits(spark, tables_dir, profile))


def returns_by_housing_destination(spark: SparkSession, tables_dir: str, profile: str = "shelter",
                                   first=(2022, 7), last=(2023, 6)) -> DataFrame:
    """Per housing reason, how many exits were followed by a new episode within half a year and a year."""
    validate_month_range(first, last)
    return W.returns_by_housing_destination(_with_exits(spark, tables_dir, profile), first, last)


def returning_clients_by_gap(spark: SparkSession, tables_dir: str, profile: str = "pool",
                             first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]) -> DataFrame:
    """Returns to active per month, split by months since the client's previous exit."""
    validate_month_range(first, last)
    return W.returning_clients_by_gap(_classified(spark, tables_dir, profile), first, last)


def active_list_flow(spark: SparkSession, tables_dir: str, profile: str = "pool",
                     first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]) -> DataFrame:
    """Monthly balance of people on the active list: newly identified, back, housed, gone otherwise."""
    validate_month_range(first, last)
    return W.active_list_flow(_with_exits(spark, tables_dir, profile), first, last)


def active_households_by_month(spark: SparkSession, tables_dir: str, profile: str = "shelter",
                               first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]) -> DataFrame:
    """Households on the active list per month and type, by the export's household record code."""
    validate_month_range(first, last)
    p = get_profile(profile)
    return W.active_households_by_month(E.episodes_of(_inputs(spark, tables_dir), p), first, last,
                                        p.youth_max_age, p.family_label)


def chronic_rule_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pool-program episodes per combination of the program rule, the strict rule and the chronic code."""
    inp = _inputs(spark, tables_dir)
    return classify.chronic_rule_comparison(E.episodes_of(inp, "pool"), inp.programs, ("pool", "pool_alt"))


def roster_chronic_snapshot(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                            out_dir: str | None = None) -> DataFrame:
    """Composition snapshot whose chronic status comes from the roster; the month's report goes to ``out_dir/report``."""
    out_dir = out_dir or job_folder(spark, "roster_chronic_snapshot", tables_dir, year, month)
    inp = E.store_episodes(_inputs(spark, tables_dir), "composition", os.path.join(out_dir, "distinct_episodes"))
    cleaned = roster.clean_roster(inp.roster)
    episodes = roster.chronic_by_roster(E.classified_of(inp, "composition"), cleaned)
    write_snapshot_csv(R.monthly_report(episodes, year, month, "composition"), os.path.join(out_dir, "report"))
    return roster.chronic_by_roster(P.monthly_snapshot(inp, year, month, "composition"), cleaned)


# --- outcomes -------------------------------------------------------------

def time_to_housing_curve(spark: SparkSession, tables_dir: str, profile: str = "pool",
                          until: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Share of episodes still waiting for housing by days since identification, open episodes included."""
    return O.time_to_housing_curve(_classified(spark, tables_dir, profile), until)


def nightly_occupancy(spark: SparkSession, tables_dir: str, profile: str = "shelter",
                      first: dt.date = dt.date(2023, 7, 1), last: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Episodes and people in each program on every night of a range."""
    return O.nightly_occupancy(E.episodes_of(_inputs(spark, tables_dir), profile), first, last)


def list_transfer_arrivals(spark: SparkSession, tables_dir: str, first=DEFAULT_RANGE[0],
                           last=DEFAULT_RANGE[1]) -> DataFrame:
    """People taken off one list because they moved to another, and when they arrived there."""
    validate_month_range(first, last)
    inp = _inputs(spark, tables_dir)
    return O.transfer_arrivals(E.episodes_of(inp, "pool"), O.transfer_targets(inp.programs, ("pool", "pool_alt")),
                               first, last)


def restated_months(spark: SparkSession, tables_dir: str, earlier_export: str, profile: str = "pool",
                    first=DEFAULT_RANGE[0], last=(2024, 3)) -> DataFrame:
    """Which published monthly figures changed since an earlier export (Parquet), and by how much.

    Each side takes its client history from its own export.
    """
    validate_month_range(first, last)
    before = E.Inputs.load(spark, tables_dir, read_export(spark, earlier_export))
    return S.restated_figures(*[S.monthly_series(E.classified_of(inp, profile), first, last, profile)
                                for inp in (before, _inputs(spark, tables_dir))])


def household_by_name_list(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 3,
                           out_dir: str | None = None) -> DataFrame:
    """Households waiting for a home at the end of the month: members, type and since when.

    Written as headered CSV to ``out_dir/households``, with the export's problems in ``out_dir/problems``.
    """
    out_dir = out_dir or job_folder(spark, "household_by_name_list", tables_dir, year, month)
    inp, p = _inputs(spark, tables_dir), get_profile("shelter")
    write_snapshot_csv(P.problems_of(inp, p), os.path.join(out_dir, "problems"))
    memberships = spark.read.parquet(table_path(tables_dir, "household_members"))
    typed = classify.household_from_composition(
        waiting_households(E.episodes_of(inp, p), memberships, month_bounds(year, month)[1]), p.youth_max_age, p.family_label)
    households = typed.select("household_id", "client_id", F.col("household_size").alias("members"), "active_members",
                              "children", "oldest_age", "household_type", "waiting_since")
    path = os.path.join(out_dir, "households")
    write_snapshot_csv(households, path)
    return read_snapshot_csv(spark, path, households.schema)


def yearly_performance_report(spark: SparkSession, tables_dir: str, profile: str = "pool", first_year: int = 2022,
                              last_year: int = 2024) -> DataFrame:
    """Yearly figures in people, for years from July to June named by the one in which they end."""
    inp = _inputs(spark, tables_dir)
    return O.yearly_report(E.enriched_episodes(inp, profile), W.homeless_spells(E.classified_of(inp, profile)),
                           first_year, last_year)
