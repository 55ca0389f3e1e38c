"""Client history: counters and dates that summarise each client's episodes
over the whole export and are put back on every episode row.

Group aggregates are computed with ``groupBy`` (map-side partial aggregation)
and joined back, never as windows over the episode table: a window puts all
rows of a client in one task, and a placeholder client can hold a large share
of the export.  The only window runs over the aggregated table, which has at
most one row per client and household type.  The join back is an equi-join
that adaptive execution can split when one client's rows dominate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.cohorts import is_active_at

HISTORY_COLUMNS = ("client_episodes", "client_household_episodes", "first_identified_date",
                   "last_move_in_date", "last_inactive_date")


def client_type_summary(df: DataFrame) -> DataFrame:
    """Per client and household type (null type its own group): counts and dates,
    with the client-wide totals alongside."""
    by_type = (df.groupBy("client_id", "household_type")
               .agg(F.count(F.lit(1)).alias("client_household_episodes"),
                    F.min("start_date").alias("_first_start"),
                    F.max("move_in_date").alias("_last_move_in"),
                    F.max("inactive_date").alias("_last_inactive")))
    wc = Window.partitionBy("client_id")
    return by_type.select(
        "client_id", "household_type", "client_household_episodes",
        F.sum("client_household_episodes").over(wc).alias("client_episodes"),
        F.min("_first_start").over(wc).alias("first_identified_date"),
        F.max("_last_move_in").over(wc).alias("last_move_in_date"),
        F.max("_last_inactive").over(wc).alias("last_inactive_date"),
    )


def attach_history(df: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Add to ``rows`` (default: all of ``df``) the history that their clients have in ``df``:
    client_episodes, client_household_episodes, first_identified_date, return_date,
    last_move_in_date and last_inactive_date.

    A return is an episode whose client has more than one episode of the same
    household type and whose start differs from the client's first start
    (ties with the first date are never returns; no earlier exit is needed).
    """
    summary = (client_type_summary(df)
               .withColumnRenamed("client_id", "_h_client")
               .withColumnRenamed("household_type", "_h_type"))
    rows = df if rows is None else rows
    cond = (F.col("client_id") == F.col("_h_client")) & F.col("household_type").eqNullSafe(F.col("_h_type"))
    joined = rows.join(summary, cond, "inner").drop("_h_client", "_h_type")
    is_return = ((F.col("client_household_episodes") > 1)
                 & (F.col("start_date") != F.col("first_identified_date")))
    return joined.withColumn("return_date", F.when(is_return, F.col("start_date")))


def returns_by_day(episodes: DataFrame, first: dt.date, last: dt.date, keys: tuple[str, ...] = ()) -> DataFrame:
    """Returns to active that started from ``first`` to ``last`` and were open at the end of that month.

    One row per client, household type and start day: ``keys`` (columns that depend on the client
    alone), ``day`` and ``returns``.  A return is what :func:`attach_history` gives a return date.
    ``episodes`` must cover the whole export.  They are reduced to a client's distinct start days
    before any shuffle by client, so no episode is joined to its history.
    """
    opened = F.when(F.col("start_date").between(F.lit(first), F.lit(last))
                    & is_active_at(F.last_day("start_date")), F.col("start_date"))
    per_day = (episodes.groupBy(*keys, "client_id", "household_type", opened.alias("day"))
               .agg(F.count(F.lit(1)).alias("returns"), F.min("start_date").alias("_first_start")))
    client = Window.partitionBy("client_id")
    return (per_day
            .withColumn("_first_identified", F.min("_first_start").over(client))
            .withColumn("_of_type", F.sum("returns").over(Window.partitionBy("client_id", "household_type")))
            .where((F.col("_of_type") > 1) & (F.col("day") != F.col("_first_identified")))
            .select(*keys, "day", "returns"))


def first_identified_by_client(episodes: DataFrame) -> DataFrame:
    """Each client's earliest start date (null when every start is unknown)."""
    return episodes.groupBy("client_id").agg(F.min("start_date").alias("first_identified_date"))


def client_episode_counts(episodes: DataFrame) -> DataFrame:
    """Episode rows per client."""
    return episodes.groupBy("client_id").agg(F.count(F.lit(1)).alias("episodes"))


def client_household_episode_counts(enriched: DataFrame) -> DataFrame:
    """Episode rows per client and household type, a null type being its own group."""
    return (enriched.groupBy("client_id", "household_type")
            .agg(F.count(F.lit(1)).alias("episodes")))


def most_recent_outcomes(classified: DataFrame) -> DataFrame:
    """Each client's latest move-in and inactive dates."""
    return (classified.groupBy("client_id")
            .agg(F.max("move_in_date").alias("last_move_in_date"),
                 F.max("inactive_date").alias("last_inactive_date")))


def return_to_active_episodes(enriched: DataFrame) -> DataFrame:
    """Episodes with a return date, with the counters that made them returns."""
    return (enriched.where(F.col("return_date").isNotNull())
            .select("client_id", "household_type", "start_date", "end_date",
                    "first_identified_date", "client_household_episodes", "return_date"))


def client_summary(enriched: DataFrame) -> DataFrame:
    """One row per client: episodes, first and last start, open episodes,
    returns, housed and inactive exits, latest outcome dates."""
    return (enriched.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.min("start_date").alias("first_identified_date"),
        F.max("start_date").alias("last_start_date"),
        F.count_if(F.col("end_date").isNull()).alias("open_episodes"),
        F.count_if(F.col("return_date").isNotNull()).alias("returns"),
        F.count_if(F.col("exit_category") == "Housed").alias("housed_exits"),
        F.count_if(F.col("exit_category") == "Inactive").alias("inactive_exits"),
        F.max("move_in_date").alias("last_move_in_date"),
        F.max("inactive_date").alias("last_inactive_date"),
    ))
