"""Near copies by 64-bit similarity fingerprints, joined on a grid of bit counts.

A fingerprint is cut into segments, and the number of one-bits per segment is a point on a
grid.  Two fingerprints that differ in ``d`` bits lie at most ``d`` steps apart there (Manhattan
distance), so those that differ in two bits or fewer have a grid point in common that is at most
one step from both.  Every fingerprint is entered at its own point and at the neighbouring ones;
only fingerprints that meet are compared, bit by bit.

Where very many fingerprints meet, they are entered again on the finest grid, with segments of
one bit.  All that meet there differ in two bits or fewer, so each is linked with the smallest
one instead of with all others.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.common import stored
from epitally.llm.components import connected_components
from epitally.sources.tables import table_path

BITS = 64
SEED = 42
LINKED_BITS = 2     # one step from each side, see above
SEGMENT = 4         # bits per segment of the first grid
CROWD = 64          # fingerprints at one point that are compared pair by pair
_AT_ONCE = 1 << 16  # shingles whose bits are counted at once
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, words_each: int = 3) -> int:
    """The similarity fingerprint of a whole text, as an unsigned number.

    A-Z is lower-cased and words are cut at ASCII white space.  A bit is 1 if it is set in over
    half the hashes of the text's word shingles, repeats included.  A text of fewer words is one
    shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    size, joined = min(words_each, len(words)), b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts.tolist(), ends[size - 1:].tolist())
    ones, total = np.zeros(BITS, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in itertools.islice(spans, _AT_ONCE)]:
        octets = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of every document, as a signed long."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, words_each) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(sketch, "doc_id long, fingerprint long")


def grid_points(prints: np.ndarray, segment: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` and the grid points, own and neighbouring, at which they are entered.

    A point is the bit count of every segment, packed into one 64-bit number.
    """
    shifts = np.arange(0, BITS, segment, dtype=np.uint64)
    counts = np.bitwise_count(prints[:, None] >> shifts & np.uint64(2**segment - 1)).astype(np.uint64)
    step = np.uint64(1) << np.arange(len(shifts), dtype=np.uint64) * np.uint64(segment.bit_length())
    own = (counts * step).sum(axis=1, dtype=np.uint64)
    more, less = np.nonzero(counts < segment), np.nonzero(counts > 0)
    return (np.concatenate([np.arange(len(prints)), more[0], less[0]]),
            np.concatenate([own, own[more[0]] + step[more[1]], own[less[0]] - step[less[1]]]))


def entered(prints: DataFrame, segment: int) -> DataFrame:
    """Every ``fingerprint`` with each ``point`` at which the grid holds it."""
    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = batch["fingerprint"].to_numpy()
            which, points = grid_points(held.view(np.uint64), segment)
            yield pd.DataFrame({"fingerprint": held[which], "point": points.view(np.int64)})

    return prints.select("fingerprint").mapInPandas(enter, "fingerprint long, point long")


def similar_fingerprints(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that differ in at most two bits.

    Not every such pair is listed, but all of them are connected through listed ones.
    """
    grid = stored(entered(prints, SEGMENT), "grid")
    company = stored(grid.groupBy("point").agg(F.count("*").alias("company")).where("company > 1"), "grid-company")

    few = grid.join(company.where(F.col("company") <= crowd), "point").select("point", "fingerprint")
    pairs = (few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"), "point")
             .where("a < b"))

    many = grid.join(company.where(F.col("company") > crowd), "point").select("fingerprint").distinct()
    fine = stored(entered(many, 1), "fine-grid")
    least = fine.groupBy("point").agg(F.min("fingerprint").alias("b"))
    stars = fine.withColumnRenamed("fingerprint", "a").join(least, "point").where("a != b")

    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.select("a", "b").union(stars.select("a", "b")).where(differing <= LINKED_BITS)


def near_copies(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """Groups of documents linked, directly or through others, by fingerprints at most two bits apart.

    Reads ``doc_id`` (a long) and ``text``.  Returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id reachable.  Null,
    empty and blank texts share fingerprint 0 and are linked like any other.  Rows that repeat an id
    are judged each by its own text; a row without an id joins its group and never names it.
    """
    prints = stored(fingerprints(docs, words_each), "fingerprints")
    kinds = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(kinds)).withColumnRenamed("id", "fingerprint")
    names = (groups.join(kinds, "fingerprint").groupBy("component").agg(F.min("first_id").alias("group_id")))
    named = stored(kinds.join(groups.join(names, "component"), "fingerprint", "left")
                   .select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id")), "named-groups")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents, by fingerprints of three-word shingles."""
    return near_copies(spark.read.parquet(table_path(tables_dir, "documents")))
