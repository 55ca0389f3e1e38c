"""Remove passages of whole lines that already occurred earlier in the corpus.

Suffixes of the corpus, one from every line on, are ordered by prefix doubling: the rank of the
2k lines from a line on comes from sorting pairs of ranks of k lines.  Only runs that occur more
than once get a rank, so every round works on fewer lines than the one before.  A *passage* is
the shortest run of ``min_words`` words or more that begins at a line, or the shortest that ends
at one.  The suffixes that begin with a passage are neighbours in the order and share the ranks
of its two overlapping runs of a power of two; the first in the corpus stays, and the passage is
deleted from the others.  The passages that begin within a longest repeated run cover it up to
its last ``min_words`` words, and the one that ends where the run ends covers the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.llm.common import stored
from epitally.sources.tables import table_path

MIN_WORDS = 50


def _ranked(runs: DataFrame) -> DataFrame:
    """The runs whose pair (``first``, ``second``) occurs more than once, with its rank in sorted order."""
    order = (runs.groupBy("first", "second").agg(F.count("*").alias("copies")).where("copies > 1")
             .sort("first", "second").select("first", "second", F.monotonically_increasing_id().alias("rank")))
    return stored(runs.join(stored(order, "line-order"), ["first", "second"]).select("doc_id", "line", "rank"), "line-ranks")


def run_ranks(lines: DataFrame, levels: int) -> DataFrame:
    """Ranks of repeated runs of 1, 2, 4, ... 2**levels lines: ``doc_id``, ``line``, ``level``, ``rank``.

    ``lines`` has ``doc_id``, ``line``, ``hash`` and ``chars``; a missing line number ends a run.
    """
    ranks = _ranked(lines.select("doc_id", "line", F.col("hash").alias("first"), F.col("chars").alias("second")))
    found = ranks.withColumn("level", F.lit(0))
    for level in range(levels):
        after = Window.partitionBy("doc_id").orderBy("line").rangeBetween(2**level, 2**level)
        pairs = ranks.select("doc_id", "line", F.col("rank").alias("first"), F.max("rank").over(after).alias("second"))
        ranks = _ranked(pairs.where("second is not null"))
        found = found.unionByName(ranks.withColumn("level", F.lit(level + 1)))
    return found


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to delete: ``doc_id`` and ``removed_lines``, an array of line numbers from 0.

    Documents come in order of id.  Blank lines neither count nor separate, and are never
    listed.  Passages shorter than ``min_words`` stay, and so does a document without an id.
    Lines are the same if their 64-bit hashes and lengths are.
    """
    lines = (docs.where("doc_id is not null")
             .select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "text"))
             .select("doc_id", "at", F.trim("text").alias("text")).where("text != ''")
             .select("doc_id", "at", F.xxhash64("text").alias("hash"), F.length("text").cast("long").alias("chars"),
                     (F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1).alias("words")))
    in_doc = Window.partitionBy("doc_id").orderBy("at")
    lines = (lines.withColumn("line", F.row_number().over(in_doc))
             .withColumn("before", F.sum("words").over(in_doc) - F.col("words")))
    reach = Window.partitionBy("doc_id").orderBy("before").rangeBetween(Window.currentRow, min_words - 1)
    lines = lines.withColumn("length", F.count("*").over(reach)).withColumn("passage_words", F.sum("words").over(reach))
    # the shortest runs that end at a line and begin here: without this line they are too short
    ending = Window.partitionBy("doc_id").orderBy("up_to").rangeBetween(Window.currentRow, min_words - 1)
    lines = (lines.withColumn("up_to", F.col("before") + F.col("words"))
             .withColumn("longest", F.greatest("length", F.count("*").over(ending))))
    lines = stored(lines.withColumn("longest", F.when(F.col("passage_words") >= min_words, F.col("longest")))
                   .select("doc_id", "at", "line", "hash", "chars", "length", "longest"), "lines")

    ranks = run_ranks(lines, min_words.bit_length() - 1)
    starts = (lines.where("longest is not null")
              .select("doc_id", "line", F.explode(F.sequence("length", "longest")).alias("length"))
              .withColumn("level", F.floor(F.log2("length")).cast("int"))
              .withColumn("tail_line", F.expr("cast(line + length - shiftleft(1, level) as int)")))
    tails = ranks.select("doc_id", F.col("line").alias("tail_line"), "level", F.col("rank").alias("tail"))
    passages = stored(starts.join(ranks.withColumnRenamed("rank", "head"), ["doc_id", "line", "level"])
                      .join(tails, ["doc_id", "tail_line", "level"])
                      .select("doc_id", "line", "length", "head", "tail"), "passages")
    name = ["length", "head", "tail"]
    # a stored table is shuffled for the join, so that Spark can split a very common passage
    first = stored(passages.groupBy(*name)
                   .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "line")).alias("first"))
                   .where("copies > 1").drop("copies"), "first-copies")
    later = (passages.join(first, name).where(F.struct("doc_id", "line") != F.col("first"))
             .select("doc_id", "line", (F.col("line") + F.col("length")).alias("end")))
    so_far = in_doc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lines.select("doc_id", "at", "line").join(later, ["doc_id", "line"], "left")
            .withColumn("covered_to", F.max("end").over(so_far)).where(F.col("covered_to") > F.col("line"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("removed_lines")))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, and ``removed_lines`` (empty if none), for every row.

    A null text stays null.  Ids must be unique: rows that repeat one are read as one longer document.
    """
    removed = repeated_lines(docs, min_words)
    kept = F.expr("filter(split(text, '\n'), (line, at) -> not array_contains(removed_lines, at))")
    return (docs.select("doc_id", "text").join(removed, "doc_id", "left")
            .select("doc_id", F.when(F.col("removed_lines").isNull(), F.col("text"))
                    .otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the line passages of 50 words or more that an earlier one holds."""
    return without_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))
