"""Fingerprints that tell how much two versions of a document differ, and where.

A text is cut into its paragraphs, long ones into pieces, and the pieces' digests go into an
invertible Bloom lookup table: each digest is added to three cells.  The fingerprint is that
table, tried twice as large until all digests can be recovered from it.

Subtracting two tables cancels what the versions share; peeling cells that hold a single digest
recovers the digests that differ.  Tables of different sizes are folded to the smaller size first.
If that is too small for the difference, both are read at their own, larger size.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.shingles import scramble
from epitally.sources.tables import table_path

PIECE_CHARS = 96
_SMALLEST = 4        # cells in a third of the smallest table; sizes are powers of two
_TURNS = np.array([[1], [2], [3]], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15 >> 3)
_CHECK = np.uint64(0xD6E8FEB86659FD93)
_MINUS = np.uint32(2**32 - 1)
_TOGETHER = 256      # documents compared in one go

Table = np.ndarray   # 3 x cells: number, sum and sum of check values of a cell's digests, modulo 2^32


def piece_digests(text: str) -> np.ndarray:
    """Distinct digests of a text's paragraphs, long ones cut into pieces; repeats are numbered."""
    pieces = [part[i:i + PIECE_CHARS] for part in text.split("\n") for i in range(0, len(part), PIECE_CHARS)]
    digests = np.sort(np.fromiter((xxhash.xxh3_64_intdigest(p) for p in pieces), np.uint64, len(pieces)))
    repeat = np.arange(len(digests)) - np.searchsorted(digests, digests)
    return np.unique(scramble(digests + repeat.astype(np.uint64) * _CHECK).astype(np.uint32))


def _check_values(digests: np.ndarray) -> np.ndarray:
    return scramble(digests ^ _CHECK).astype(np.uint32)


def _change(cells: Table, thirds: np.ndarray, owners: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Add digests to their owners' tables (sign 1), or take them out (sign -1); returns the cells touched.

    The tables lie side by side in ``cells``; ``thirds`` holds the cells in a third of each.
    """
    third = thirds[owners]
    places = scramble(digests.astype(np.uint64)[None, :] + _TURNS) & (third - 1).astype(np.uint64)
    starts = (3 * (np.cumsum(thirds) - thirds))[owners]
    at = (starts + np.arange(3)[:, None] * third + places.astype(np.int64)).ravel()
    for field, values in zip(cells, (signs, digests * signs, _check_values(digests) * signs)):
        np.add.at(field, at, np.tile(values, 3))
    return at


def _peel(cells: Table, thirds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Take out every digest that is alone in a cell, until none is.

    Returns the digests' owners, the digests, and for each owner whether something was left.
    """
    owner = np.repeat(np.arange(len(thirds)), 3 * thirds)
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    look = np.arange(cells.shape[1])
    for _ in range(cells.shape[1]):     # a false match could otherwise be taken out and put back for ever
        count, total, check = cells[:, look]
        digests = total * count         # the count of a single digest is 1 or -1, its own inverse
        single = ((count == 1) | (count == _MINUS)) & (_check_values(digests) * count == check)
        if not single.any():
            break
        key = owner[look[single]].astype(np.uint64) << np.uint64(32) | digests[single]
        key, first = np.unique(key, return_index=True)
        owners.append((key >> np.uint64(32)).astype(np.int64))
        found.append(key.astype(np.uint32))
        look = np.unique(_change(cells, thirds, owners[-1], found[-1], count[single][first] * _MINUS))
    left = np.bincount(owner, cells.any(axis=0), len(thirds)) > 0
    return np.concatenate(owners), np.concatenate(found), left


def _side_by_side(tables: list[Table]) -> tuple[Table, np.ndarray]:
    return (np.concatenate([np.zeros((3, 0), np.uint32), *tables], axis=1),
            np.array([t.shape[1] // 3 for t in tables], np.int64))


def lookup_tables(texts: list[np.ndarray]) -> list[Table]:
    """Each text's table, from its digests: the smallest tried from which all of them can be recovered."""
    thirds = np.array([max(_SMALLEST, 1 << (len(t) // 2).bit_length()) for t in texts], np.int64)
    tables, waiting = [np.zeros((3, 0), np.uint32)] * len(texts), np.arange(len(texts))
    while len(waiting):
        sizes = thirds[waiting]
        digests = np.concatenate([texts[i] for i in waiting])
        owners = np.repeat(np.arange(len(waiting)), [len(texts[i]) for i in waiting])
        cells = np.zeros((3, 3 * sizes.sum()), np.uint32)
        _change(cells, sizes, owners, digests, np.ones(len(digests), np.uint32))
        for i, table in zip(waiting, np.split(cells, np.cumsum(3 * sizes)[:-1], axis=1)):
            tables[i] = table
        waiting = waiting[_peel(cells.copy(), sizes)[2]]
        thirds[waiting] *= 2
    return tables


def _folded(table: Table, third: int) -> Table:
    """The table that the same digests give with fewer cells."""
    return table.reshape(3, 3, -1, third).sum(axis=2, dtype=np.uint32).reshape(3, -1)


def differing(pairs: list[tuple[Table, Table]]) -> tuple[np.ndarray, np.ndarray]:
    """The digests that only one of two tables holds, for many pairs at once: pair numbers and digests."""
    thirds = [min(left.shape[1], right.shape[1]) // 3 for left, right in pairs]
    numbers, digests, failed = _peel(*_side_by_side(
        [_folded(left, third) - _folded(right, third) for (left, right), third in zip(pairs, thirds)]))
    again = np.flatnonzero(failed)
    # too different for the smaller table: read each by itself
    sides = [_peel(*_side_by_side([pairs[i][side] for i in again]))[:2] for side in (0, 1)]
    apart = np.setxor1d(*[of.astype(np.uint64) << np.uint64(32) | own for of, own in sides])
    solved = ~failed[numbers]
    return (np.concatenate([numbers[solved], again[(apart >> np.uint64(32)).astype(np.int64)]]),
            np.concatenate([digests[solved], apart.astype(np.uint32)]))


def likeness(pairs: list[tuple[Table, Table]]) -> np.ndarray:
    """Per pair, shared digests over all digests of the two tables; 1 for two tables without any."""
    both = np.array([sum(int(t[0].sum()) for t in pair) // 3 for pair in pairs], np.int64)
    apart = np.bincount(differing(pairs)[0], minlength=len(pairs))
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


def write_fingerprint(table: Table) -> str:
    """A table as text, nine bytes a cell before base64; equal texts have equal fingerprints."""
    count, total, check = table
    return base64.b64encode(count.astype("u1").tobytes() + total.astype("<u4").tobytes()
                            + check.astype("<u4").tobytes()).decode()


def read_fingerprint(fingerprint: str) -> Table:
    """The table that a fingerprint holds."""
    data = base64.b64decode(fingerprint)
    cells = len(data) // 9
    return np.stack([np.frombuffer(data, "u1", cells).astype(np.uint32), np.frombuffer(data, "<u4", cells, cells),
                     np.frombuffer(data, "<u4", cells, 5 * cells)])


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the start of the following one."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")

Document = tuple[int | None, str, Table]    # id, text, table


def _compare(run: list[Document]) -> list[tuple]:
    """The result rows of documents that follow each other, but for the last."""
    versions = [edited(text, following) for (_, text, _), (_, following, _) in zip(run, run[1:])]
    own, others = [table for _, _, table in run], lookup_tables([piece_digests(v) for v in versions])
    return [(doc_id, len(text), hashlib.sha256(version.encode()).hexdigest(), write_fingerprint(table),
             write_fingerprint(other), *near)
            for (doc_id, text, table), version, other, *near in zip(
                run, versions, others, likeness(list(zip(own, others))), likeness(list(zip(own, own[1:]))))]


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Result rows of one range of documents in order; the last row only follows the one before."""
    last = []
    for batch in batches:
        for start in range(0, len(batch), _TOGETHER):
            part = batch.iloc[start:start + _TOGETHER]
            texts = [text or "" for text in part["text"]]
            ids = [None if pd.isna(i) else int(i) for i in part["doc_id"]]
            run = last + list(zip(ids, texts, lookup_tables([piece_digests(t) for t in texts])))
            last = run[-1:]
            yield pd.DataFrame(_compare(run), columns=COLUMNS)


def _range_starts(ids: DataFrame, ranges: int) -> list[int]:
    """The smallest id of each of at most ``ranges`` ranges of about equal numbers of rows."""
    cuts = ids.agg(F.percentile_approx("id", [i / ranges for i in range(ranges)], 20 * ranges)).first()[0] or []
    firsts = ids.groupBy(_range_of(sorted(set(cuts)))("id")).agg(F.min("id").alias("start"))
    return sorted(row.start for row in firsts.collect())


def _range_of(starts: list[int]):
    """A function from ids to the number of the last start that is not above it."""
    @F.pandas_udf("int")
    def number(ids: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(starts, ids, side="right") - 1, 0))
    return number


def version_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it, and their likeness to it and to the next.

    Reads ``doc_id`` and ``text``; the next document is the next by id, and the first follows the
    last.  A null text counts as empty and a null id as the smallest.  Rows that repeat an id follow
    each other in any order.

    Ranges of ids, one per shuffle partition, are worked on side by side.  The first document of
    a range is sent to the range before it as well, so that every document meets its next one.
    """
    lowest = -2**63
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(lowest)).alias("id"))
    starts = _range_starts(rows.select("id"), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) or [lowest]
    numbered = rows.withColumn("range", _range_of(starts)("id"))
    following = (numbered.where(F.col("id").isin(starts)).dropDuplicates(["range"])
                 .withColumn("range", F.pmod(F.col("range") - 1, F.lit(len(starts)))))
    return (numbered.withColumn("is_next", F.lit(False)).union(following.withColumn("is_next", F.lit(True)))
            .repartitionById(len(starts), "range").sortWithinPartitions("is_next", "id")
            .select("doc_id", "text").mapInPandas(_rows, _SCHEMA))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited version and to the next document."""
    return version_fingerprints(spark.read.parquet(table_path(tables_dir, "documents")))
