"""Near-duplicate documents by fast similarity sketches, banding and exact confirmation.

1. Every whole text becomes a set of word shingles and a sketch of it.  Equal sets form
   one class; only one document of a class goes on.
2. The sketch is cut into bands.  Documents with an equal band share a bucket.  In every
   bucket the document with the most company is the hub, and each document is compared
   with its best hub only, so a bucket of n documents costs n comparisons, not n squared.
3. Where a bucket still holds several groups after that, the documents outside its largest
   group are compared with all others, block by block, so no link is missed that would
   join two groups.

A comparison counts the shingles shared by the two full sets.  With 32 bands of 5 values, a
pair at similarity 0.8 stays without a common band in about 3 of a million cases, and less
often above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.common import stored
from epitally.llm.components import connected_components
from epitally.llm.shingles import band_keys, shingle_set, similarity_sketch
from epitally.sources.tables import table_path

BANDS, ROWS = 32, 5
BLOCK = 512      # documents of a bucket compared at once
SLICE = 4096     # shingles per matrix slice


def sketched(docs: DataFrame, words_each: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of the set, and its band keys; null if empty.

    ``text_hash`` tells rows that repeat an id apart.
    """
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, text_hash in batch.itertuples(index=False, name=None):
                items = shingle_set(text, words_each)
                bands = band_keys(similarity_sketch(items, BANDS * ROWS), BANDS) if len(items) else None
                rows.append((doc_id, text_hash, len(items), xxhash.xxh3_128_digest(items) if len(items) else None,
                             None if bands is None else bands.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "n_shingles", "set_id", "bands"])

    return docs.select("doc_id", "text", F.xxhash64("text")).mapInPandas(
        sketch, "doc_id long, text_hash long, n_shingles long, set_id binary, bands array<long>")


def shingle_sets(docs: DataFrame, ids: DataFrame, words_each: int) -> DataFrame:
    """The full shingle sets of the documents whose ``id`` is listed."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"],
                                "items": [shingle_set(t, words_each).view(np.int64) for t in batch["text"]]})

    return (docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("id"), "left_semi")
            .mapInPandas(collect, "id long, items array<long>"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets share at least ``percent`` % of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("items_b"))
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", shared.alias("shared"), (F.size("items_a") + F.size("items_b")).alias("both"))
            .where(F.col("shared") * 100 >= percent * (F.col("both") - F.col("shared"))).select("a", "b"))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """For every pair of a left and a right set, how many numbers they share.

    The sets become rows of 0/1 matrices, multiplied over slices of the common numbers, so
    memory stays bounded however large the sets are.
    """
    counts = np.zeros((len(left), len(right)), np.float64)
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = []
    for sets in (left, right):
        items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        known = np.isin(items, common)
        column, owner = np.searchsorted(common, items[known]), owner[known]
        order = np.argsort(column, kind="stable")
        sides.append((column[order], owner[order], len(sets)))
    for start in range(0, len(common), SLICE):
        width = min(SLICE, len(common) - start)
        matrices = []
        for column, owner, n in sides:
            here = slice(*np.searchsorted(column, [start, start + width]))
            matrix = np.zeros((n, width), np.float32)
            matrix[owner[here], column[here] - start] = 1
            matrices.append(matrix)
        counts += matrices[0] @ matrices[1].T
    return counts


def links_between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups (``a``, ``b``) joined by a similar pair of documents in a common bucket.

    ``members`` has ``band``, ``id`` and ``component``.  In buckets that hold several groups, the
    documents outside the largest one ask all others, block by block: a task holds two blocks of
    about ``BLOCK`` documents and returns only links.  A document is sent to one block of asking
    documents after another, so few that ask cost little however many they ask.  Buckets with the
    same members are compared once.
    """
    sizes = members.groupBy("band", "component").agg(
        F.count("*").alias("held"), F.bit_xor(F.xxhash64("id")).alias("mark"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("mark_2"))
    mixed = (sizes.groupBy("band")
             .agg(F.count("*").alias("groups"), F.sum("held").alias("all_held"), F.bit_xor("mark").alias("mark"),
                  F.bit_xor("mark_2").alias("mark_2"), F.max(F.struct("held", "component")).alias("largest"))
             .where("groups > 1").groupBy("all_held", "mark", "mark_2")
             .agg(F.min(F.struct("band", "largest")).alias("bucket"))
             .select("bucket.band", F.col("bucket.largest.component").alias("largest"),
                     F.ceil(F.col("all_held") / BLOCK).cast("int").alias("blocks"),
                     F.ceil((F.col("all_held") - F.col("bucket.largest.held")) / BLOCK).cast("int").alias("ask_blocks")))
    mixed = stored(mixed, "mixed-buckets")
    open_ = members.join(mixed, "band").join(sets, "id")
    own, own_ask = (F.pmod(F.xxhash64("id", F.lit(2)), n).cast("int") for n in ("blocks", "ask_blocks"))
    asking = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda k: F.struct(own_ask.alias("row"), k.alias("col"), F.lit(True).alias("asks")))
    asked = F.transform(F.sequence(F.lit(0), F.col("ask_blocks") - 1),
                        lambda k: F.struct(k.alias("row"), own.alias("col"), F.lit(False).alias("asks")))
    dealt = open_.withColumn("at", F.explode(
        F.when(F.col("component") != F.col("largest"), F.concat(asking, asked)).otherwise(asked)))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["asks"]], block[~block["asks"]]
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        shared = shared_counts(list(left["items"]), list(right["items"]))
        union = left["items"].map(len).to_numpy()[:, None] + right["items"].map(len).to_numpy()[None, :] - shared
        i, j = np.nonzero(100 * shared >= percent * union)
        found = pd.DataFrame({"a": left["component"].to_numpy()[i], "b": right["component"].to_numpy()[j]})
        return found[found["a"] != found["b"]].drop_duplicates()

    return (dealt.select("band", "component", "items", "at.*").groupBy("band", "row", "col")
            .applyInPandas(compare, "a long, b long"))


def _grouped(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The result of :func:`near_duplicates` with the hash of each row's text."""
    rows = stored(sketched(docs, words_each), "sketches")
    # Stored tables are shuffled for each join, so that Spark can split a very large class or band.
    classes = stored(rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("id")), "classes")
    classed = rows.drop("bands").join(classes, "set_id", "left")

    banded = (rows.join(classes, (rows["set_id"] == classes["set_id"]) & (F.col("doc_id") == F.col("id")))
              .select("id", F.explode("bands").alias("band")))
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("company")).where("company > 1"), "shared-bands")
    members = stored(banded.join(shared, "band"), "bucket-members")
    company = members.groupBy("id").agg(F.sum("company").alias("company"))
    members = members.drop("company")
    hubs = (members.join(company, "id").groupBy("band")
            .agg(F.max(F.struct("company", F.negative("id").alias("order"), F.col("id").alias("hub"))).alias("best")))
    best = (members.join(hubs, "band").where("id != best.hub")
            .groupBy("id").agg(F.max("best").alias("best")))
    stars = stored(best.select(F.col("id").alias("a"), F.col("best.hub").alias("b")), "hub-pairs")

    sets = stored(shingle_sets(docs, company.select("id"), words_each), "shingle-sets")
    groups = connected_components(confirmed(stars, sets, percent))

    labelled = stored(members.join(groups, "id", "left")
                      .select("band", "id", F.coalesce("component", "id").alias("component")), "labelled-members")
    joined = links_between_groups(labelled, sets, percent)
    merged = connected_components(joined).select(F.col("id").alias("component"), F.col("component").alias("merged"))
    final = (groups.join(merged, "component", "left").select("id", F.coalesce("merged", "component").alias("component"))
             .union(merged.join(groups, merged["component"] == groups["id"], "left_anti")))

    return (classed.join(final, "id", "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked, directly or through others, by shingle similarity.

    Reads ``doc_id`` (a long) and ``text``.  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable) and ``kept``.  Null, empty and
    blank texts have no shingle and stay alone.  Rows that repeat an id and text are in one
    group; a row without an id keeps its own row and joins no other group's choice of id.
    """
    return _grouped(docs, words_each, percent).drop("text_hash")


def without_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each near-duplicate group, all columns kept; rows without an id stay.

    Where an id repeats with different texts, each row goes or stays by its own text.
    """
    dropped = (_grouped(docs, words_each, percent).where("not kept and doc_id is not null")
               .select(F.col("doc_id").alias("gone"), F.col("text_hash").alias("gone_text")))
    same_row = (docs["doc_id"] == dropped["gone"]) & (F.xxhash64(docs["text"]) == dropped["gone_text"])
    return docs.join(dropped, same_row, "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents, by four-word shingles at 80 % similarity."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), words_each=4)
