"""Where the input tables live: one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of one input table under the tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def export_file(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Path and format of the enrollment export: ``enrollments.parquet``, else ``enrollments.csv``."""
    parquet, csv = table_path(tables_dir, "enrollments"), os.path.join(tables_dir, "enrollments.csv")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    store = hadoop.Path(tables_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(hadoop.Path(parquet)) and store.exists(hadoop.Path(csv)):
        return csv, "csv"
    return parquet, "parquet"
