"""Row-level recoding: household type, chronic status, exit category and the
outcome dates that follow from the exit category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.profiles import (
    CHRONIC_FROM_CODE,
    CHRONIC_PROGRAM_NOT_VETERAN,
    CHRONIC_PROGRAM_STRICT,
    HEAD_OF_HOUSEHOLD,
    HOUSED,
    INACTIVE,
    SINGLE_ADULTS,
    YOUTH,
)


def attach_program_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join the rule set's program lookup on exact program name.

    Adds ``household_type`` and ``_chronic_program``; unlisted or null
    programs get nulls.  The lookup has one row per program, so the row count
    is unchanged.
    """
    lk = lookup.select(F.col("program_name").alias("_lk_program"),
                       F.col("household_type"),
                       F.col("chronic_program").alias("_chronic_program"))
    return (df.join(lk, df["program_name"] == lk["_lk_program"], "left")
              .drop("_lk_program"))


def youth_override(df: DataFrame, min_age: int = 18, max_age: int = 24) -> DataFrame:
    """Young heads of household are Youth whatever their program says.

    Other members of the household keep their type.
    """
    young_head = (F.col("age").between(min_age, max_age)
                  & (F.col("relationship") == HEAD_OF_HOUSEHOLD))
    return df.withColumn(
        "household_type",
        F.when(F.coalesce(young_head, F.lit(False)), F.lit(YOUTH)).otherwise(F.col("household_type")))


def household_from_composition(df: DataFrame, youth_max_age: int = 24,
                               family_label: str = "Family") -> DataFrame:
    """Type from household size and oldest member (needs both columns).

    Oldest above the youth age and more than one member: the family label;
    oldest above the youth age and one member: single adults; anything else,
    including an unknown age or a household of size 0, is Youth.
    """
    older = F.col("oldest_age") > youth_max_age
    return df.withColumn(
        "household_type",
        F.when(older & (F.col("household_size") > 1), F.lit(family_label))
         .when(older & (F.col("household_size") == 1), F.lit(SINGLE_ADULTS))
         .otherwise(F.lit(YOUTH)))


def chronic_status(df: DataFrame, rule: str) -> DataFrame:
    """``Yes`` or null (never ``No``) by the profile's chronic rule.

    * program rule: in a chronic program and veteran status is not exactly
      ``Yes`` -- an unknown status counts, so the test is null-safe;
    * strict program rule: in a chronic program and veteran status is ``No``;
    * code rule: the export's chronic code is exactly ``CH``.
    """
    in_program = F.coalesce(F.col("_chronic_program"), F.lit(False)) if rule != CHRONIC_FROM_CODE else None
    if rule == CHRONIC_PROGRAM_NOT_VETERAN:
        cond = in_program & ~F.col("veteran_status").eqNullSafe("Yes")
    elif rule == CHRONIC_PROGRAM_STRICT:
        cond = in_program & F.coalesce(F.col("veteran_status") == "No", F.lit(False))
    elif rule == CHRONIC_FROM_CODE:
        cond = F.coalesce(F.col("chronic_code") == "CH", F.lit(False))
    else:
        raise ValueError(f"unknown chronic rule {rule!r}")
    return df.withColumn("chronic_status", F.when(cond, F.lit("Yes")))


def classify_exit(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Recode the raw dismissal reason to an exit category by exact match.

    Unlisted and null reasons give a null category; stray categories are kept
    as written.  The raw reason stays beside the category.
    """
    lk = lookup.select(F.col("reason").alias("_lk_reason"),
                       F.col("category").alias("exit_category"))
    return (df.join(lk, df["dismissal_reason"] == lk["_lk_reason"], "left")
              .drop("_lk_reason"))


def outcome_dates(df: DataFrame) -> DataFrame:
    """Move-in date for housed exits and inactive date for inactive exits."""
    return (df.withColumn("move_in_date", F.when(F.col("exit_category") == HOUSED, F.col("end_date")))
              .withColumn("inactive_date", F.when(F.col("exit_category") == INACTIVE, F.col("end_date"))))


def chronic_rule_comparison(episodes: DataFrame, programs: DataFrame, rulesets: tuple[str, ...]) -> DataFrame:
    """Episode rows per combination of the three chronic rules, over the programs that any of the rule sets lists.

    A program is chronic if one of the rule sets says so, since each knows it by the name of its time.
    """
    listed = (programs.where(F.col("ruleset").isin(*rulesets)).groupBy("program_name")
              .agg(F.max("chronic_program").alias("_chronic_program")))
    compared = episodes.join(listed, "program_name")
    for rule, name in ((CHRONIC_PROGRAM_NOT_VETERAN, "program_rule"), (CHRONIC_PROGRAM_STRICT, "strict_rule"),
                       (CHRONIC_FROM_CODE, "code_rule")):
        compared = chronic_status(compared, rule).withColumnRenamed("chronic_status", name)
    return compared.groupBy("program_rule", "strict_rule", "code_rule").agg(F.count("*").alias("episodes"))
