"""The separate chronic roster, cleaned and attached to episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.operators.joins import join_summary


def clean_roster(roster: DataFrame) -> DataFrame:
    """One row per client the roster marks exactly ``CH``; chronic_alt = ``Yes``.

    De-duplicating first keeps the join from fanning out for clients listed
    many times.
    """
    return (roster.where((F.col("chronic_code") == "CH") & F.col("client_id").isNotNull())
            .select("client_id").distinct()
            .withColumn("chronic_alt", F.lit("Yes")))


def flag_from_roster(episodes: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Every episode, with chronic_alt ``Yes`` for rostered clients; the row count is unchanged."""
    return join_summary(episodes, cleaned, "client_id")


def rostered_episodes(episodes: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Only the episodes of rostered clients, each once (a semi-join)."""
    return join_summary(episodes, cleaned.select("client_id"), "client_id", "left_semi")


def chronic_code_vs_roster(flagged: DataFrame) -> DataFrame:
    """Episode rows per combination of the export's chronic code and the roster flag."""
    return (flagged.groupBy("chronic_code", "chronic_alt")
            .agg(F.count(F.lit(1)).alias("episodes")))


def chronic_by_roster(rows: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The same rows with chronic_status ``Yes`` for rostered clients and null for all others."""
    return (flag_from_roster(rows.drop("chronic_status"), cleaned)
            .withColumnRenamed("chronic_alt", "chronic_status").select(*rows.columns))
