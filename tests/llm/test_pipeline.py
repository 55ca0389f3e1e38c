"""The corpus pipeline from documents to packed sequences."""

import numpy as np
from compare import data_dir

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_packs(spark):
    tables = data_dir("sf0.001")
    docs = source = spark.read.parquet(tables + "/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "test-stage")
        assert docs.columns == source.columns and docs.count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_only_texts_in_no_labelled_language_go(spark):
    # Made up for the test: word salad in two labelled languages, and texts in others.
    words = {"en": "the house and tree with door which stands there under water".split(),
             "de": "das haus und der baum mit einer tür steht dort unter wasser".split()}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(words[lang], 30)), lang) for i, lang in enumerate(["en", "de"] * 30)]
    rows += [(60, "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι", None), (61, "Kaikki ihmiset syntyvät vapaina", None),
             (62, "the tree and the house", None), (63, "12 !", None), (64, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    def kept(docs):
        return sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect())

    assert kept(docs) == [*range(60), 62]
    assert kept(docs.selectExpr("doc_id", "text", "cast(null as string) as lang")) == [*range(63)]


def test_no_text_in_a_labelled_language_is_lost(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.count() == docs.where(r"text rlike '\\p{L}'").count()
