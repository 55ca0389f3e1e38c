"""The two configuration lookups: program -> household type per rule set, and
dismissal reason -> exit category per lookup version.

Both are small and of fixed size.  Each accessor returns one row per key so
that joining to it never multiplies episode rows (a key listed twice with the
same value collapses to one row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROGRAM_SCHEMA = T.StructType([
    T.StructField("ruleset", T.StringType(), True),
    T.StructField("program_name", T.StringType(), True),
    T.StructField("program_id", T.StringType(), True),
    T.StructField("household_type", T.StringType(), True),
    T.StructField("chronic_program", T.BooleanType(), True),
])

EXIT_REASON_SCHEMA = T.StructType([
    T.StructField("reason", T.StringType(), True),
    T.StructField("lookup_version", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
])


def read_programs(spark: SparkSession, path: str) -> DataFrame:
    """The program lookup table, read with its declared schema."""
    return spark.read.schema(PROGRAM_SCHEMA).parquet(path)


def read_exit_reasons(spark: SparkSession, path: str) -> DataFrame:
    """The exit-reason lookup table, read with its declared schema."""
    return spark.read.schema(EXIT_REASON_SCHEMA).parquet(path)


def program_lookup(programs: DataFrame, ruleset: str) -> DataFrame:
    """program_name -> (household_type, chronic_program) for one rule set."""
    return (programs.where(F.col("ruleset") == ruleset)
            .groupBy("program_name")
            .agg(F.min("household_type").alias("household_type"),
                 F.max("chronic_program").alias("chronic_program")))


def exit_lookup(exit_reasons: DataFrame, version: str) -> DataFrame:
    """reason -> category for one lookup version; a repeated reason kept once."""
    return (exit_reasons.where(F.col("lookup_version") == version)
            .groupBy("reason")
            .agg(F.min("category").alias("category")))
