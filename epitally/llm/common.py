"""Pieces the training-data operators share."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from epitally.session import work_root

# The six ASCII white-space characters that separate words.
ASCII_SPACES = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_text_batches_small(spark: SparkSession, rows: int = 500) -> None:
    """Hand whole texts to Python workers in batches of ``rows``, for the rest of the session.

    Spark's default of 10,000 rows suits numbers; that many long texts fill a worker's memory, and
    workers keep what they once took.  A lower setting of the session stays.
    """
    if int(spark.conf.get(_BATCH_ROWS)) > rows:
        spark.conf.set(_BATCH_ROWS, rows)


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared work folder; nothing is created yet."""
    return os.path.join(work_root(spark), "epitally-llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a table to the shared work folder and return it read back.

    Later steps start from these files, so the loss of an executor costs at most
    the tasks that ran on it, and values such as partition numbers stay fixed.
    """
    path = shared_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_sha256(parts: DataFrame, keys: list[str], order: list[str], part: str, separator: str) -> DataFrame:
    """SHA-256 per key over its parts, in order and joined by a separator: ``keys`` and ``sha256`` in hexadecimal.

    The parts stream through the hash, so a key with very many of them needs no more memory than others.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch[keys].itertuples(index=False, name=None), batch[part]):
                if key == current:
                    running.update((separator + text).encode())
                    continue
                if running:
                    done.append((*current, running.hexdigest()))
                current, running = key, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=[*keys, "sha256"])
        if running:
            yield pd.DataFrame([(*current, running.hexdigest())], columns=[*keys, "sha256"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.select(*keys).schema)
    return (parts.select(*keys, *order, part).repartition(*keys).sortWithinPartitions(*keys, *order)
            .mapInPandas(digest, f"{kinds}, sha256 string"))
