"""The separate chronic-homelessness roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epitally.sources.headers import ROSTER_HEADERS, conform_columns

ROSTER_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType(), True),
    T.StructField("chronic_code", T.StringType(), True),
])


def read_chronic_roster(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Only client id and chronic code, values as given; other columns are never read."""
    if fmt == "parquet":
        return spark.read.schema(ROSTER_SCHEMA).parquet(path)
    if fmt == "csv":
        raw = conform_columns(spark.read.option("header", True).option("escape", '"').csv(path), ROSTER_HEADERS)
        return raw.selectExpr("try_cast(client_id AS BIGINT) AS client_id", "chronic_code")
    raise ValueError(f"unsupported roster format {fmt!r}")
