"""Joining rows with a summary that has one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Values of the second join column; rows without a key are spread over so many groups.
SPREAD = 4096


def join_summary(rows: DataFrame, summary: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` with a table of one row per ``key``, however unevenly the keys are spread.

    Adaptive execution can split the rows of a very common key only if both sides are shuffled for
    the join itself, and a summary just aggregated by the key is not.  A hash of the key as second
    join column makes Spark shuffle both.  Rows with a null key match nothing; their second column is
    a hash of the whole row, which spreads them over all tasks.  Hashes are kept small, as full ones
    do not compress and would travel with every row.
    """
    spread = F.pmod(F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*rows.columns)), F.lit(SPREAD))
    left = rows.withColumn("_spread", spread)
    right = summary.withColumnRenamed(key, "_key").withColumn("_key_spread", F.pmod(F.xxhash64("_key"), F.lit(SPREAD)))
    matches = (F.col(key) == F.col("_key")) & (F.col("_spread") == F.col("_key_spread"))
    return left.join(right, matches, how).drop("_spread", "_key", "_key_spread")
