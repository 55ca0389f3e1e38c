"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the plan, so the plan is made on
a histogram whose size depends on the sequence length and not on the corpus.  A
dominance reduction first fixes pieces whose best company is certain; best-fit
decreasing packs the remainder.  Every piece then finds its sequence from its length and
its rank among the pieces of that length.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.llm.common import stored
from epitally.sources.tables import table_path

SEQUENCE_LENGTH = 4096
END_ID = 1
CACHED_WORDS = 1_500_000     # about 200 bytes each, kept by every Python worker
_LONG_WORD = 64


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, looked up once each.

    The tokenizer never joins characters across white space, so a text's ids are those of
    its words in order.
    """

    def __init__(self, tokenizer_json: str, cached_words: int):
        super().__init__()
        self.cached_words = cached_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _LONG_WORD:
            if len(self) >= self.cached_words:
                self.clear()
            self[word] = found
        return found

    def of_text(self, text: str | None) -> bytes:
        """Ids of a whole text and the end id."""
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        return b"".join([self[word] for word in words]) + END_ID.to_bytes(4, "little")


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str, cached_words: int) -> WordIds:
    return WordIds(tokenizer_json, cached_words)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH,
                 cached_words: int = CACHED_WORDS) -> DataFrame:
    """Tokenise every document and cut those longer than ``length`` into pieces.

    Besides the piece's place and checksum, a row has ``part`` and ``rank``: the task that made
    it and its rank among that task's pieces of the same length.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_ids, seen, part = _word_ids(tokenizer.value, cached_words), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = word_ids.of_text(text)
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[start:start + 4 * length]
                    size = len(own) // 4
                    rows.append((doc_id, piece, start // 4, size, zlib.crc32(own), part, seen[size]))
                    seen[size] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        tokenise, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, rank long")


class PackingPlan:
    """Which sequence, and where in it, the n-th piece of each length goes.

    Sequences with the same content are kept as one group with a count.
    """

    def __init__(self, counts: dict[int, int], length: int = SEQUENCE_LENGTH):
        self.length = length
        self.sequences = 0
        self.used: Counter = Counter()
        # per length: (first rank, first sequence, offset) of each run of pieces
        self.runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        left = Counter({size: n for size, n in counts.items() if n})
        self._reduce(left)
        self._best_fit(left)

    def _place(self, size: int, sequence: int, offset: int, times: int) -> None:
        self.runs[size].append((self.used[size], sequence, offset))
        self.used[size] += times

    def _open(self, times: int) -> int:
        self.sequences += times
        return self.sequences - times

    def _reduce(self, left: Counter) -> None:
        """Fix sets that dominate every alternative, until none is found.

        A pair that fills a sequence exactly is at least as good as anything else for either
        piece.  So is a piece with the largest partner that fits, if no two others fit beside
        it, and a piece alone, if no other fits.
        """
        changed = True
        while changed and left:
            changed = False
            for size in sorted(left, reverse=True):
                while left[size]:
                    partner, times = self._dominating(size, left)
                    if not times:
                        break
                    first = self._open(times)
                    self._place(size, first, 0, times)
                    left[size] -= times
                    if partner:
                        self._place(partner, first, size, times)
                        left[partner] -= times
                    changed = True
            for size in [s for s, n in left.items() if not n]:
                del left[size]

    def _dominating(self, size: int, left: Counter) -> tuple[int, int]:
        """The partner (0: none) that certainly suits pieces of this size, and for how many."""
        room = self.length - size
        exact = left[size] // 2 if room == size else min(left[size], left.get(room, 0))
        if exact:
            return room, exact
        others = sorted(s for s, n in left.items() if n - (s == size) > 0)
        if not others or others[0] > room:
            return 0, left[size] if size > room else 1
        smallest = others[0]
        second = smallest if left[smallest] - (smallest == size) > 1 else others[1] if len(others) > 1 else room + 1
        if smallest + second <= room:
            return 0, 0
        best = others[bisect_left(others, room + 1) - 1]
        return best, 1 if best == size else min(left[size], left[best])

    def _best_fit(self, left: Counter) -> None:
        """Best-fit decreasing over groups of equal sequences."""
        groups: dict[int, list[tuple[int, int]]] = defaultdict(list)   # room left: (first sequence, count)
        rooms: list[int] = []

        def keep(room: int, first: int, times: int) -> None:
            if room not in groups or not groups[room]:
                insort(rooms, room)
            groups[room].append((first, times))

        for size in sorted(left, reverse=True):
            todo = left[size]
            while todo:
                at = bisect_left(rooms, size)
                if at == len(rooms):
                    per_sequence = self.length // size
                    times = max(1, todo // per_sequence)
                    keep(self.length, self._open(times), times)
                    continue
                room = rooms[at]
                first, times = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
                now = min(todo, times)
                self._place(size, first, self.length - room, now)
                todo -= now
                if now < times:
                    keep(room, first + now, times - now)
                if room > size:
                    keep(room - size, first, now)

    def locate(self, sizes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and rank."""
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            runs = np.array(self.runs[int(size)], dtype=np.int64)
            run = np.searchsorted(runs[:, 0], ranks[rows], side="right") - 1
            sequence[rows] = runs[run, 1] + ranks[rows] - runs[run, 0]
            offset[rows] = runs[run, 2]
        return sequence, offset


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH,
         cached_words: int = CACHED_WORDS) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Reads ``doc_id`` and ``text``.  A null text counts as empty and is just the end id.  Rows that
    repeat an id are packed once each; no rows give no sequences.  Python workers outlive the job and
    keep ``cached_words`` tokenised words; fewer cost time and leave memory to what runs next.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, length, cached_words), "token-pieces")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = (pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
               .withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))))
    # at most one row per length
    counts = {r["length"]: r["pieces"] for r in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    plan = PackingPlan(counts, length)

    @F.pandas_udf("sequence_id long, offset long")
    def locate(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.locate(sizes.to_numpy(), ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (pieces.join(by_part.drop("pieces"), ["length", "part"])
            .withColumn("place", locate("length", F.col("before") + F.col("rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack(spark.read.parquet(table_path(tables_dir, "documents")),
                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
