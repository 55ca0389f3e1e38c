"""Enriched episodes: the profile's distinct episodes with household type,
chronic status, exit category, outcome dates and client history.

History is computed over the whole export before any month is chosen, so a
later episode can change an older row's counters and "most recent" dates.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.cohorts import exited_in, is_active_at
from epitally.functions.dates import month_bounds
from epitally.operators.classify import (
    attach_program_lookup,
    chronic_status,
    classify_exit,
    household_from_composition,
    outcome_dates,
    youth_override,
)
from epitally.operators.history import attach_history
from epitally.operators.households import attach_household_composition
from epitally.operators.prepare import drop_null_ids, profile_episodes
from epitally.profiles import (
    HOUSEHOLD_FROM_COMPOSITION,
    HOUSEHOLD_FROM_PROGRAM_YOUTH_OVERRIDE,
    Profile,
    get_profile,
)
from epitally.sources.enrollments import read_enrollments
from epitally.sources.lookups import exit_lookup, program_lookup, read_exit_reasons, read_programs
from epitally.sources.roster import read_chronic_roster
from epitally.sources.tables import export_file, table_path

DERIVED_COLUMNS = ("household_type", "client_episodes", "client_household_episodes", "chronic_status",
                   "exit_category", "move_in_date", "inactive_date", "first_identified_date",
                   "return_date", "last_move_in_date", "last_inactive_date")


@dataclass(frozen=True)
class Inputs:
    """The four input tables, read lazily, and the distinct episodes already stored, by profile name."""
    parsed: DataFrame
    roster: DataFrame
    programs: DataFrame
    exit_reasons: DataFrame
    stored: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, parsed: DataFrame | None = None) -> "Inputs":
        """Read the four tables from one folder (lazily); ``parsed`` takes the place of the folder's own export."""
        return cls(
            parsed=read_enrollments(spark, *export_file(spark, tables_dir)) if parsed is None else parsed,
            roster=read_chronic_roster(spark, table_path(tables_dir, "chronic_roster")),
            programs=read_programs(spark, table_path(tables_dir, "programs")),
            exit_reasons=read_exit_reasons(spark, table_path(tables_dir, "exit_reasons")),
        )


def typed_episodes(episodes: DataFrame, programs: DataFrame, profile: Profile | str,
                   members: DataFrame | None = None) -> DataFrame:
    """Household type (and chronic-program flag) by the profile's household rule.

    Households typed by their members are formed from ``members``, by default from the episodes.
    """
    p = get_profile(profile)
    if p.household_rule == HOUSEHOLD_FROM_COMPOSITION:
        out = household_from_composition(attach_household_composition(episodes, members),
                                         youth_max_age=p.youth_max_age, family_label=p.family_label)
        return out
    out = attach_program_lookup(episodes, program_lookup(programs, p.ruleset))
    if p.household_rule == HOUSEHOLD_FROM_PROGRAM_YOUTH_OVERRIDE:
        out = youth_override(out, p.youth_min_age, p.youth_max_age)
    return out


def classified_episodes(episodes: DataFrame, programs: DataFrame, exit_reasons: DataFrame,
                        profile: Profile | str, members: DataFrame | None = None) -> DataFrame:
    """Typed episodes plus chronic status, exit category and outcome dates."""
    p = get_profile(profile)
    out = typed_episodes(episodes, programs, p, members)
    out = chronic_status(out, p.chronic_rule)
    out = classify_exit(out, exit_lookup(exit_reasons, p.exit_lookup))
    return outcome_dates(out)


def enrich(episodes: DataFrame, programs: DataFrame, exit_reasons: DataFrame,
           profile: Profile | str, members: DataFrame | None = None) -> DataFrame:
    """The enriched episodes of a profile, columns in a fixed order."""
    p = get_profile(profile)
    return _ordered(attach_history(classified_episodes(episodes, programs, exit_reasons, p, members)), episodes.columns, p)


def _ordered(enriched: DataFrame, episode_columns: list[str], p: Profile) -> DataFrame:
    extra = ["household_size", "oldest_age"] if p.household_rule == HOUSEHOLD_FROM_COMPOSITION else []
    return enriched.select(*episode_columns, *extra, *DERIVED_COLUMNS)


def classified_of(inputs: Inputs, profile: Profile | str) -> DataFrame:
    """The profile's classified episodes of the loaded export, without client history."""
    return classified_episodes(episodes_of(inputs, profile), inputs.programs, inputs.exit_reasons, profile,
                               members_of(inputs, profile))


def enriched_month(inputs: Inputs, profile: Profile | str, year: int, month: int) -> DataFrame:
    """The enriched episodes that are active or exited in a month; history still covers the whole export."""
    p = get_profile(profile)
    first, last = month_bounds(year, month)
    episodes = episodes_of(inputs, p)
    classified = classified_episodes(episodes, inputs.programs, inputs.exit_reasons, p, members_of(inputs, p))
    of_month = classified.where(is_active_at(last) | exited_in(first, last))
    return _ordered(attach_history(classified, of_month), episodes.columns, p)


def episodes_of(inputs: Inputs, profile: Profile | str) -> DataFrame:
    """The profile's distinct episodes of the loaded export."""
    stored = inputs.stored.get(get_profile(profile).name)
    return profile_episodes(inputs.parsed, profile) if stored is None else stored


def members_of(inputs: Inputs, profile: Profile | str) -> DataFrame:
    """The rows that the export's households are formed from: the stored episodes, or the export with its copies."""
    stored = inputs.stored.get(get_profile(profile).name)
    return drop_null_ids(inputs.parsed) if stored is None else stored


def store_episodes(inputs: Inputs, profile: Profile | str, path: str) -> Inputs:
    """The same inputs with the profile's distinct episodes written to ``path``.

    For jobs with several results: the export is de-duplicated once, and each result reads only its columns.
    """
    episodes = episodes_of(inputs, profile)
    episodes.write.mode("overwrite").parquet(path)
    read_back = episodes.sparkSession.read.schema(episodes.schema).parquet(path)
    return replace(inputs, stored={**inputs.stored, get_profile(profile).name: read_back})


def enriched_episodes(inputs: Inputs, profile: Profile | str) -> DataFrame:
    """The profile's enriched episodes of the loaded export."""
    return enrich(episodes_of(inputs, profile), inputs.programs, inputs.exit_reasons, profile,
                  members_of(inputs, profile))
