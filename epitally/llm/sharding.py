"""Contiguous shards of nearly equal byte size.

Documents are ordered by id in ranges, one range per partition.  A running total
over the ranges' sizes gives every range its offset; adding the running total
within the range places each document in the corpus.  Cutting that line at equal
distances gives contiguous, balanced shards without gathering the rows anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.llm.common import stored
from epitally.sources.tables import table_path


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` contiguous runs of about equal size.

    Reads ``doc_id`` and ``text`` and returns ``doc_id``, ``size`` (UTF-8 bytes plus
    one), ``text_crc32``, ``shard`` (from 0) and ``slot`` (place in the shard, without
    gaps).  A null text has size 1 and the checksum of no bytes, 0.  A document
    belongs to the shard in which its middle lies, so shards differ from the ideal by
    at most one document; a document larger than a shard can leave a neighbour empty.
    Rows that repeat an id are all kept, next to each other.
    """
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    ranged = stored(sized.repartitionByRange("doc_id", "text_crc32", "size")
                    .withColumn("part", F.spark_partition_id()), "shard-ranges")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
              .select("part",
                      F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                      F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes")))
    within = (Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = (ranged.select("*", F.sum("size").over(within).alias("bytes_to"),
                            F.count("*").over(within).alias("rows_to"))
              .join(totals, "part")
              .withColumn("middle", 2 * (F.col("bytes_before") + F.col("bytes_to")) - F.col("size"))
              .select("doc_id", "size", "text_crc32",
                      F.expr(f"int(least({shards - 1}, middle * {shards} div (2 * all_bytes)))").alias("shard"),
                      (F.col("rows_before") + F.col("rows_to")).alias("place")))
    placed = stored(placed, "shard-places")
    starts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(starts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal byte size."""
    return (shard_by_bytes(spark.read.parquet(table_path(tables_dir, "documents")), 8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
