"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of
input tables.  All but the last return documents with the columns they got.  Between
stages the documents are written to the shared work folder, so a stage never repeats
an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epitally.llm.common import keep_text_batches_small, stored
from epitally.llm.exact_dedup import without_exact_copies
from epitally.llm.language import in_known_language
from epitally.llm.mixing import mixed_documents
from epitally.llm.near_dedup import without_near_duplicates
from epitally.llm.packing import pack
from epitally.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop null texts, texts without letters, and texts in none of the languages that ``lang`` names.

    If no document has a ``lang``, every text with a letter stays.
    """
    keep_text_batches_small(spark)
    return in_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that differs in white space at most."""
    return without_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by at least 80 % of common five-word shingles."""
    keep_text_batches_small(spark)
    return without_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out sources to their target weights; a repeated document is a repeated row."""
    keep_text_batches_small(spark)
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mix and give every piece its training sequence and offset."""
    keep_text_batches_small(spark)
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), cached_words=300_000)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the pieces of every packed sequence."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
