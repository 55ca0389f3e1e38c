"""Cleaning steps that run before any recoding: drop identifying columns,
remove whole-row duplicates, set rows without a client id aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.profiles import Profile, get_profile


def drop_identifiers(df: DataFrame, profile: Profile | str | tuple[str, ...]) -> DataFrame:
    """Remove the profile's identifying and unused columns.

    Fails if a listed column is absent: Spark's ``drop`` silently ignores
    unknown names, which would let a renamed identifier leak into the output.
    """
    columns = profile if isinstance(profile, tuple) else get_profile(profile).drop_columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are missing from the input: {missing}")
    return df.drop(*columns)


def dedupe_records(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row, null equal to null.

    Rows are dealt out by their whole content first.  Most rows of an export differ,
    so combining them before the shuffle would hold a whole scan task in memory and
    spill it without saving anything; a shuffled partition is small.
    """
    return df.repartition(*df.columns).dropDuplicates()


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Set rows without a client id aside (they cannot join a client's history)."""
    return df.where(F.col("client_id").isNotNull())


def profile_episodes(parsed: DataFrame, profile: Profile | str) -> DataFrame:
    """The profile's distinct episode set: drop, then distinct, then null ids out."""
    return drop_null_ids(dedupe_records(drop_identifiers(parsed, profile)))


def duplicate_record_report(parsed: DataFrame, profile: Profile | str) -> DataFrame:
    """Groups of identical identifier-dropped rows with more than one copy."""
    kept = drop_identifiers(parsed, profile)
    return (kept.groupBy(*kept.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("client_id", "start_date", "program_name", "dismissal_reason", "copies"))
