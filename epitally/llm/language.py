"""Language identification by n-gram filters that answer for all languages at once.

Each language has a Bloom filter of its most frequent four-byte sequences.  The
filters are stored bit-sliced: tables of 64-bit words, one for every 64 languages, in
which a bit of a slot belongs to a language.  Probing a sequence is a few look-ups joined by AND, which
give the set of all languages that contain it.  A text's language is the one whose
filter holds the largest share of the text's sequences, after the share that false
positives explain is taken off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.sources.tables import table_path

UNDETERMINED = "und"
LANGUAGES_PER_TABLE = 64
SAMPLE_PER_LANGUAGE = 500     # labelled documents read per language to fit the filters
GRAMS_PER_LANGUAGE = 4000     # most frequent sequences kept per language
SLOTS = 1 << 17
_HASHES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_CHUNK = 1 << 20
_CLEAR = 0.5                  # texts that score so much are judged as they are
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LETTER = regex.compile(r"\p{L}")
_NOT_PROSE = regex.compile(r"\S*[^\s\p{L}\p{M}\p{P}]\S*|\p{P}+")


@dataclass(frozen=True)
class LanguageFilters:
    """Languages in bit order, the bit-sliced tables, and each language's false-positive rate."""
    languages: tuple[str, ...]
    tables: tuple[np.ndarray, ...]
    false_positives: np.ndarray


def _grams(text: bytes) -> np.ndarray:
    """Every four-byte sequence of a text, as 32-bit numbers."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    return codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * h) >> np.uint32(32 - SLOTS.bit_length() + 1) for h in _HASHES]


def _chunks(text: str | None) -> Iterator[bytes]:
    """The whole text in pieces of bounded size that overlap by three bytes, so no sequence is lost."""
    data = f" {text or ''} ".encode().translate(_LOWER)
    for start in range(0, max(1, len(data) - 3), _CHUNK):
        yield data[start:start + _CHUNK + 3]


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
        grams_per_language: int = GRAMS_PER_LANGUAGE) -> LanguageFilters:
    """Fit the filters on at most ``sample_per_language`` documents of each language.

    Reads ``doc_id``, ``text`` and ``lang``; rows without one of them are not used.  The
    sample is chosen by a hash of the id, so a rerun fits the same filters.  The driver
    receives only the most frequent sequences of each language.
    """
    usable = labelled.where("doc_id is not null and text is not null and lang is not null")
    # A bound on the hash leaves about twice the sample of a frequent language to be put in order.
    share = usable.groupBy("lang").agg((2.0 * sample_per_language / F.count("*")).alias("share"))
    order = Window.partitionBy("lang").orderBy("random", "doc_id")
    chosen = (usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("random"))
              .join(F.broadcast(share), "lang")      # one row per language
              .where(F.pmod("random", F.lit(2**40)) < F.col("share") * 2**40)
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_per_language).select("doc_id").distinct())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for piece in _chunks(text):
                    grams, times = np.unique(_grams(piece), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "times": times})

    # at most sample_per_language ids for each language
    sample = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
    counts = (sample.select("lang", "text").mapInPandas(count, "lang string, gram long, times long")
              .groupBy("lang", "gram").agg(F.sum("times").alias("times")))
    best = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    top = (counts.withColumn("place", F.row_number().over(best))
           .where(F.col("place") <= grams_per_language).select("lang", "gram").toPandas())

    languages = tuple(sorted(top["lang"].unique()))
    tables = tuple(np.zeros(SLOTS, np.uint64) for _ in range(0, len(languages), LANGUAGES_PER_TABLE))
    rates = np.zeros(len(languages))
    for i, language in enumerate(languages):
        table, bit = tables[i // LANGUAGES_PER_TABLE], i % LANGUAGES_PER_TABLE
        for slots in _slots(top.loc[top["lang"] == language, "gram"].to_numpy().astype(np.uint32)):
            table[slots] |= np.uint64(1 << bit)
        rates[i] = np.mean(table >> np.uint64(bit) & np.uint64(1)) ** len(_HASHES)
    return LanguageFilters(languages, tables, rates)


def _identify(text: str | None, filters: LanguageFilters) -> tuple[str, float]:
    if not filters.languages or text is None or not _LETTER.search(text):
        return UNDETERMINED, 0.0
    held, total = np.zeros(len(filters.languages)), 0
    for piece in _chunks(text):
        first, second, third = _slots(_grams(piece))
        total += len(first)
        masks = [table[first] & table[second] & table[third] for table in filters.tables]
        held += [np.count_nonzero(masks[i // LANGUAGES_PER_TABLE] & np.uint64(1 << i % LANGUAGES_PER_TABLE))
                 for i in range(len(held))]
    if not total:
        return filters.languages[0], 0.0
    shares = np.clip((held / total - filters.false_positives) / (1 - filters.false_positives), 0, 1)
    return filters.languages[int(shares.argmax())], float(shares.max())


def language_of(text: Column | str, filters: LanguageFilters) -> Column:
    """Language and score (0 to 1) of a text column, judged over the whole text.

    ``und`` with score 0 stands for a null text, one without any letter, and for
    filters fitted on no labelled document.  A text with letters that matches no language
    gets the first one, with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_identify(t, filters) for t in texts], columns=["lang", "score"])

    return identify(text)


def is_held_out() -> Column:
    """Whether a document is kept from fitting: a third of all ids; a row without an id counts as held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def _prose(text: str | None) -> str:
    """A text without punctuation and without words that hold digits or signs, which no language explains."""
    return " ".join(_NOT_PROSE.sub("", text or "").split())


def _identify_prose(text: str | None, filters: LanguageFilters) -> tuple[str, float]:
    """Language and score of a text, or those of its prose alone if the whole scores low."""
    lang, score = _identify(text, filters)
    if lang == UNDETERMINED or score >= _CLEAR:
        return lang, score
    prose = _prose(text)
    return _identify(prose, filters) if len(prose) > 1 else (UNDETERMINED, 0.0)


def known_language_rule(labelled: DataFrame) -> Callable[[str | None], bool]:
    """Fit a rule that tells whether a text is written in one of the languages that ``lang`` names.

    A text is rejected if it has no letter, or if it and its prose score under half of what every
    held-out document of its language reaches; prose of one letter or none decides nothing.  The filters are fitted on the other documents.
    A language without held-out documents takes the lowest bound of the others, and if no document
    has a label, every text with a letter passes.
    """
    filters = fit(labelled.where(~is_held_out()))

    @F.pandas_udf("lang string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_identify_prose(t, filters) for t in texts], columns=["lang", "score"])

    scored = (labelled.where(is_held_out() & F.col("lang").isNotNull())
              .select("lang", judge("text").alias("found")).where("lang = found.lang and found.score > 0"))
    bounds = {r["lang"]: r["score"] / 2 for r in scored.groupBy("lang").agg(F.min("found.score").alias("score")).collect()}
    lowest = min(bounds.values(), default=0.0)

    def known(text: str | None) -> bool:
        if text is None or not _LETTER.search(text):
            return False
        lang, score = _identify_prose(text, filters)
        return lang == UNDETERMINED or score >= bounds.get(lang, lowest)

    return known


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text :func:`known_language_rule`, fitted on them, accepts."""
    known = known_language_rule(docs)

    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series) -> pd.Series:
        return pd.Series([known(t) for t in texts], dtype="bool")

    return docs.where(accepted("text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, fitted on the two thirds that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    filters = fit(docs.where(~is_held_out()))
    return (docs.select("doc_id", is_held_out().alias("held_out"), language_of("text", filters).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
