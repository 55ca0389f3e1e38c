"""Exact de-duplication through an extendible-hash index kept in shared files.

Two texts are equal when they are identical after every ASCII white-space
character is deleted.  The index holds one entry per distinct text.  An entry's
bucket is a prefix of its 64-bit hash; the prefix grows by one bit, doubling the
directory, until no bucket holds more entries than allowed.  Entries whose hash
is the same are chained: they are told apart by comparing the texts' bytes.

Defined results for odd rows: a null text equals an empty one; rows that repeat
both id and text count as members of their group each; a row without an id never
outranks a row of the same length that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.common import ASCII_SPACES, stored
from epitally.sources.tables import table_path

BUCKET_ENTRIES = 4_000_000
MAX_DEPTH = 12
_LAST_ID = 2**63 - 1
_ID_RANGE = 10**20


def without_spaces(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; null becomes empty."""
    out = F.coalesce(text, F.lit(""))
    for char in ASCII_SPACES:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def _keyed(docs: DataFrame) -> DataFrame:
    letters = without_spaces(F.col("text"))
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                       letters.alias("letters")).withColumn("hash", F.xxhash64("letters"))


def bucket_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES,
                     max_depth: int = MAX_DEPTH) -> DataFrame:
    """The directory: for each slot (hash prefix of ``max_depth`` bits) its bucket and depth.

    A slot belongs to the shortest prefix that holds at most ``bucket_entries``
    entries; at ``max_depth`` bits a bucket may exceed that.  The directory has at
    most 2**max_depth rows whatever the number of entries.
    """
    slots = entries.groupBy(_slot(max_depth)).agg(F.count("*").alias("entries"))
    prefixes = slots.select(
        "slot", "entries", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftright(slot, {max_depth} - depth)"))
    fits = (prefixes.groupBy("depth", "prefix").agg(F.sum("entries").alias("held"))
            .where((F.col("held") <= bucket_entries) | (F.col("depth") == max_depth)))
    return (prefixes.join(fits, ["depth", "prefix"])
            .groupBy("slot").agg(F.min(F.struct("depth", "prefix")).alias("b"))
            .select("slot", F.format_string("%d-%d", "b.depth", "b.prefix").alias("bucket")))


def _slot(max_depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - max_depth).cast("int").alias("slot")


def build_index(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES,
                max_depth: int = MAX_DEPTH) -> DataFrame:
    """One entry per distinct text, stored by bucket: hash, SHA-256, group size and the id to keep.

    Grouping on hash and text compares the bytes of chained texts, and combines
    copies before the shuffle, so a text held by a third of all rows costs one row
    per task.  The row to keep has the most characters in its original text, then
    the smallest id; both are packed in one number so that the aggregate stays a
    fixed-size hash aggregate.
    """
    after_id = f"{_LAST_ID} - cast(coalesce(doc_id, {_LAST_ID}) as decimal(20,0))"
    rank = F.expr(f"cast(n_chars as decimal(10,0)) * {_ID_RANGE} + ({after_id})")
    entries = stored(
        _keyed(docs).groupBy("hash", "letters")
        .agg(F.count("*").alias("group_size"), F.max(rank).alias("best"))
        .select("hash", F.sha2("letters", 256).alias("text_sha256"), "group_size",
                F.expr(f"cast({_LAST_ID} - best % {_ID_RANGE} as long)").alias("keep_id")), "exact-entries")
    directory = bucket_directory(entries, bucket_entries, max_depth)
    bucketed = (entries.withColumn("slot", _slot(max_depth)).join(directory, "slot").drop("slot")
                .repartitionByRange("bucket", "hash"))
    return stored(bucketed, "exact-index", ("bucket",))


def exact_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES,
                 max_depth: int = MAX_DEPTH) -> DataFrame:
    """One row per document: the id that stays of its group, the group's size, whether it stays.

    Reads ``doc_id`` and ``text``; other columns are ignored.
    """
    index = build_index(docs, bucket_entries, max_depth).drop("bucket")
    looked_up = _keyed(docs).select("doc_id", "hash", F.sha2("letters", 256).alias("text_sha256"))
    return (looked_up.join(index, ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, all columns kept.

    Where an id repeats with different texts, each row goes or stays by its own text.  A row that
    repeats both id and text goes too.  Rows without an id stay, unless their text repeats among them.
    """
    def key(text_digest):    # a struct equals another even if the id in it is null
        return F.struct("doc_id", F.unhex(text_digest).alias("digest")).alias("key")

    stays = exact_copies(docs).where("kept or doc_id is null").select(key("text_sha256")).distinct()
    rows = docs.select(key(F.sha2(without_spaces(F.col("text")), 256)), F.struct("*").alias("row"))
    return (rows.join(stays, "key", "left_semi").groupBy("key")
            .agg(F.max_by("row", F.coalesce(F.length("row.text"), F.lit(0))).alias("row")).select("row.*"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents: which row stays, how many share its text."""
    return exact_copies(spark.read.parquet(table_path(tables_dir, "documents")))
