"""Mix sources to target weights, in words, and deal the mix out to shards.

Every source is a stream of its documents in a random but repeatable order, read at
most twice.  The mix takes the first words of each stream up to the source's target
and cuts them into blocks of equal length.  A splitting tree halves the set of output
shards again and again, each time drawing how many blocks of every source go left from
the multivariate hypergeometric distribution: each shard gets a fair random sample of
the mix while the sources' totals stay exact.  A shard's blocks are disjoint picks from
a permutation of the source's blocks, and are shuffled within the shard.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from epitally.llm.common import stored
from epitally.sources.tables import table_path

CELLS = 4096               # parts of a source's random order, each summed by one task
BLOCKS_PER_SHARD = 256
SEED = 17


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Number of words between ASCII white space; null counts as no word."""
    return pd.Series([0 if t is None else len(t.encode().split()) for t in texts], dtype="int64")


def cycle_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 3, 1, 2, repeating, over the sources in order."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def target_words(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all words by weight; no source gives over ``most`` times its size.

    What a source cannot give is shared again by weight among the others.
    """
    targets, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_ and left > 0:
        per_weight = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * per_weight > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * per_weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def split_blocks(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard, by a binary tree of hypergeometric draws."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.vstack([split_blocks(drawn, left, rng), split_blocks(blocks - drawn, shards - left, rng)])


def mix_sources(docs: DataFrame, weights: Callable[[Sequence[str | None]], Sequence[float]] = cycle_weights,
                share: float = 1.5, most: float = 2.0, shards: int = 8, seed: int = SEED) -> DataFrame:
    """How often, how far and into which shard the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source``.  Returns one row per input row: ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (of its source), ``taken`` (words, repeats
    counted) and ``copies``, an array of (``shard``, ``place``, ``words``): sorting a shard by
    ``place`` gives its shuffled order, and ``words`` falls short of ``size`` only in the one
    document where its source's target ends.  ``weights`` gets the sources in code-point order,
    null last.  ``most`` is at most 2.  A null or empty text has size 0 and is never taken; rows
    that repeat an id are taken independently.  The driver holds one row per source.
    """
    spark = docs.sparkSession
    rows = stored(docs.select("doc_id", "source", word_count("text").alias("size"),
                              F.xxhash64("doc_id", F.lit(seed)).alias("random"))
                  .withColumn("cell", F.pmod("random", F.lit(CELLS))), "mix-sizes")
    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    sizes = {r["source"]: r["size"] for r in cells.groupBy("source").agg(F.sum("cell_size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = target_words([sizes[s] for s in sources], weights(sources), share, most)

    rng = np.random.default_rng(seed)
    quotas = [round(t) for t in targets]
    block = max(1, math.ceil(sum(quotas) / (shards * BLOCKS_PER_SHARD)))
    blocks = np.array([-(-q // block) for q in quotas], dtype=np.int64)
    ends = np.cumsum(split_blocks(blocks, shards, rng), axis=0)
    plan = []
    for i, source in enumerate(sources):
        count = max(1, int(blocks[i]))
        step = next(s for s in itertools.count(int(rng.integers(count)) + 1) if math.gcd(s, count) == 1)
        plan.append((source, sizes[source], targets[i], quotas[i], count, step, ends[:, i].tolist()))
    plan = spark.createDataFrame(plan, "source string, source_size long, target double, quota long, "
                                       "blocks long, step long, ends array<long>")

    by_cell = (Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = (cells.withColumn("before", F.coalesce(F.sum("cell_size").over(by_cell), F.lit(0)))
             .withColumnRenamed("source", "of_source").withColumnRenamed("cell", "of_cell"))
    cells = cells.join(plan, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")
    order = (Window.partitionBy("source", "cell").orderBy("random", "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, 0))
    placed = (rows.withColumn("up_to", F.sum("size").over(order))
              .join(cells, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("cell") == F.col("of_cell")))
              .withColumn("start", F.col("before") + F.col("up_to") - F.col("size")))

    def copy(turn: int):
        start = f"(start + {turn} * source_size)"
        picked = f"({start} div {block} * step % blocks)"
        return F.expr(f"struct(size(filter(ends, e -> e <= {picked})) as shard, "
                      f"xxhash64(doc_id, {turn}, {seed + 1}) as place, "
                      f"greatest(0L, least(size, quota - {start})) as words)")

    copies = F.filter(F.array(copy(0), copy(1)), lambda c: c["words"] > 0)
    return (placed.withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target",
                    F.expr("aggregate(copies, 0L, (sum, c) -> sum + c.words)").alias("taken"), "copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: a row per copy taken, whole and with all columns.

    The one document in which a source's target ends goes in if at least half of it lies before the
    end.  Rows are distributed and sorted by shard, and within a shard by their shuffled place.
    ``doc_id`` must be unique in ``docs``; rows without one are not taken.  Options are those of
    :func:`mix_sources`.
    """
    taken = (mix_sources(docs, **options).select(F.col("doc_id").alias("taken_id"), "size", F.explode("copies").alias("copy"))
             .where(2 * F.col("copy.words") >= F.col("size")))
    return (docs.select(F.struct("*").alias("row")).join(taken, F.col("row.doc_id") == F.col("taken_id"))
            .orderBy("copy.shard", "copy.place", "taken_id").select("row.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed by source to one and a half times the corpus, no document over twice.

    ``shards`` and ``places`` hold one entry per copy taken.
    """
    return (mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
            .withColumns({"shards": F.col("copies.shard"), "places": F.col("copies.place")}).drop("copies"))
