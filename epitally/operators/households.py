"""Households typed by their members.

A household is every episode sharing a family name, over the whole export.
Size (distinct clients) and oldest age are an aggregate on the family name,
joined back to each episode; a null name forms no household.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.cohorts import is_active_at
from epitally.operators.joins import join_summary
from epitally.profiles import CHILD


def household_composition(episodes: DataFrame) -> DataFrame:
    """One row per non-null family name: household_size and oldest_age.

    Distinct counting runs as a two-level aggregate with partial merging, so a
    very common family name does not pile up in one task.
    """
    return (episodes.where(F.col("family_name").isNotNull())
            .groupBy("family_name")
            .agg(F.countDistinct("client_id").alias("household_size"),
                 F.max("age").alias("oldest_age")))


def attach_household_composition(episodes: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Put size and oldest age on every episode; a null family name gives 0 and null.

    ``members`` are the rows that households are formed from, by default the episodes.  Copies
    change neither figure, so the rows from before de-duplication do as well and cost less.

    The aggregate is joined back rather than computed over a window: a window
    cannot count distinct values and would pool all null names into one group.
    """
    return (join_summary(episodes, household_composition(episodes if members is None else members), "family_name")
            .withColumn("household_size", F.coalesce(F.col("household_size"), F.lit(0).cast("bigint"))))


def waiting_households(episodes: DataFrame, memberships: DataFrame, day: dt.date) -> DataFrame:
    """Households with at least one member active on a day, by recorded membership instead of surname.

    ``memberships`` has ``household_id``, ``client_id``, ``joined_on`` and ``left_on``; a client
    belongs from the first up to the day before the last.  An active client who belongs to none is a
    household alone, named by ``client_id``; all other rows have a null ``client_id``.  Episodes are
    summed up per client first, so a client with very many rows costs the joins one.
    """
    active = is_active_at(day)
    clients = episodes.groupBy("client_id").agg(
        F.max(active.cast("long")).alias("active_members"),
        F.max((active & F.coalesce(F.col("relationship") == CHILD, F.lit(False))).cast("long")).alias("children"),
        F.max("age").alias("oldest_age"), F.min(F.when(active, F.col("start_date"))).alias("waiting_since"))
    belongs = (memberships.where((F.col("joined_on") <= F.lit(day)) & (F.col("left_on").isNull() | (F.col("left_on") > F.lit(day))))
               .select("household_id", "client_id").distinct())
    together = (belongs.join(clients, "client_id", "left").groupBy("household_id")
                .agg(F.lit(None).cast("long").alias("client_id"), F.count("*").alias("household_size"),
                     F.sum("active_members").alias("active_members"), F.sum("children").alias("children"),
                     F.max("oldest_age").alias("oldest_age"), F.min("waiting_since").alias("waiting_since")))
    alone = (clients.join(belongs, "client_id", "left_anti")
             .withColumns({"household_id": F.lit(None).cast("long"), "household_size": F.lit(1).cast("long")}))
    return together.unionByName(alone).where("active_members > 0")
