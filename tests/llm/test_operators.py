"""The text operators against plain versions of themselves, on small rows with odd ones among them."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epitally.llm import (
    exact_dedup,
    fingerprints,
    language,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    sharding,
    url_filter,
    warc,
)
from epitally.llm.shingles import shingle_set, similarity_sketch

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size long, id long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeinorst"), 5)) for _ in range(n))


# Made up for the tests: null and empty texts, copies that differ in white space, near copies, a very
# long text, a repeated row, a missing source, and columns named like those the operators add.
_BASE = _words(1, 120)
TEXTS = [None, "", " \n", "one two", "one  two\n", "ONE two", _BASE, _BASE + " end", _BASE.replace(" ", "\n"),
         "start " + _BASE, _words(2, 9000), _words(3, 60) + "\nx\n" + _words(4, 70), "y\n" + _words(3, 60) + "\nz",
         "123 !!!", "é" * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b", "é"][i % 4], len(t or ""), 9, 9, 9)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[6]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_no_rows_give_no_rows(empty):
    results = [exact_dedup.exact_copies(empty), sharding.shard_by_bytes(empty, 4), mixing.mix_sources(empty),
               near_dedup.near_duplicates(empty), packing.pack(empty, TOKENIZER),
               line_dedup.without_repeated_lines(empty), fingerprints.version_fingerprints(empty),
               empty.select(language.language_of("text", language.fit(empty)))]
    assert [r.count() for r in results] == [0] * len(results)


def test_exact_copies(docs):
    groups: dict[str, list[int]] = {}
    for i in [*range(len(TEXTS)), 6]:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", TEXTS[i] or ""), []).append(i)
    expected = sorted((i, min(ids, key=lambda k: (-len(TEXTS[k] or ""), k)), len(ids), hashlib.sha256(t.encode()).hexdigest())
                      for t, ids in groups.items() for i in ids)
    got = exact_dedup.exact_copies(docs, bucket_entries=2).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    left = exact_dedup.without_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


@pytest.mark.parametrize("without_copies", [exact_dedup.without_exact_copies, near_dedup.without_near_duplicates])
def test_an_id_with_several_texts_keeps_each_that_is_no_copy(spark, without_copies):
    # Made up for the test: ids 5 and 7 have two texts each, one of them a copy; some rows lack an id.
    first, second, third = _words(31, 80), _words(32, 80), _words(33, 80)
    rows = [(5, first), (5, second), (3, second), (7, third), (7, first), (None, third), (None, first)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, gone string, key int")
    left = without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(
        [(5, first), (3, second), (7, third), (None, third), (None, first)], key=str)


def test_shards_have_nearly_equal_bytes(spark):
    texts = ["x" * int(n) for n in np.random.default_rng(9).integers(0, 900, 700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    held = {r.shard: r.bytes for r in sharding.shard_by_bytes(docs, 7).groupBy("shard").sum("size")
            .toDF("shard", "bytes").collect()}
    assert sorted(held) == list(range(7)) and max(held.values()) - min(held.values()) <= 2 * 900


def test_shards_are_contiguous_and_balanced(docs):
    rows = sorted(sharding.shard_by_bytes(docs, 3).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 6])
    assert all(r["size"] == len((TEXTS[r.doc_id] or "").encode()) + 1 for r in rows)
    assert all(r.text_crc32 == zlib.crc32((TEXTS[r.doc_id] or "").encode()) for r in rows)
    for shard in {r.shard for r in rows}:
        own = [r.slot for r in rows if r.shard == shard]
        assert own == list(range(len(own)))


def test_targets_share_what_full_sources_cannot_give():
    assert mixing.target_words([10, 100, 100], [3, 1, 2], 1.0, 2.0) == pytest.approx([20, 190 / 3, 380 / 3])
    assert mixing.target_words([], [], 1.5, 2.0) == []


def test_mix_meets_targets_exactly_and_repeats(docs):
    rows = mixing.mix_sources(docs, shards=3).collect()
    assert len(rows) == len(TEXTS) + 1
    for target in {(r.source_size, r.target) for r in rows}:
        assert abs(sum(r.taken for r in rows if (r.source_size, r.target) == target) - target[1]) <= 0.5
    assert all(r.taken <= 2 * r["size"] and {c.shard for c in r.copies} <= {0, 1, 2} for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs, shards=3).collect()))


def test_mixed_documents_are_whole(docs):
    unique = docs.dropDuplicates(["doc_id"]).withColumnsRenamed({"shard": "taken_id", "size": "copy", "id": "row"})
    copies = {r.doc_id: [c for c in r.copies if 2 * c.words >= r["size"]] for r in mixing.mix_sources(unique).collect()}
    out = mixing.mixed_documents(unique)
    assert out.columns == unique.columns
    assert sorted((r.doc_id, r.text) for r in out.collect()) == sorted((i, TEXTS[i]) for i, c in copies.items() for _ in c)


def test_mixed_documents_come_by_shard_and_place(docs):
    unique = docs.dropDuplicates(["doc_id"])
    copies = sorted((c.shard, c.place, r.doc_id) for r in mixing.mix_sources(unique, shards=3).collect() for c in r.copies
                    if 2 * c.words >= r["size"])
    assert [r.doc_id for r in mixing.mixed_documents(unique, shards=3).collect()] == [c[2] for c in copies]


def test_document_mix_tells_shard_and_place_of_every_copy(spark, docs, scratch):
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    got = sorted((str(r.doc_id), r.taken, r.shards, r.places) for r in mixing.document_mix(spark, scratch).collect())
    assert got == sorted((str(r.doc_id), r.taken, [c.shard for c in r.copies], [c.place for c in r.copies])
                         for r in mixing.mix_sources(docs).collect())


def test_blocks_are_split_without_loss():
    blocks = np.array([5, 0, 300])
    parts = mixing.split_blocks(blocks, 7, np.random.default_rng(0))
    assert parts.shape == (7, 3) and (parts.sum(axis=0) == blocks).all() and np.ptp(parts.sum(axis=1)) <= 3


def test_packed_pieces_are_the_tokenizer_ids(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack(docs, TOKENIZER, length=64).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i})
        assert own == [(k, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes()))
                       for k, s in enumerate(range(0, len(ids), 64))]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


@pytest.mark.parametrize("counts, best", [({6: 2, 4: 2}, 2), ({10: 3}, 3), ({5: 3}, 2), ({7: 1, 6: 1, 3: 1, 4: 1}, 2),
                                          ({1: 25}, 3), ({8: 2, 7: 1}, 3), ({}, 0)])
def test_packing_plan_finds_the_fewest_sequences(counts, best):
    plan = packing.PackingPlan(counts, 10)
    assert plan.sequences == best and dict(plan.used) == counts


def test_near_duplicates_match_all_pairs(docs):
    sets = [shingle_set(t, 5) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for i in group:
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if shared and 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    rows = near_dedup.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(i, len(sets[i]), group[i]) for i in range(len(group))}


def test_groups_are_joined_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 2)
    near = spark.createDataFrame([(1, i, c) for i, c in enumerate([0, 0, 0, 3, 4, 5])], "band long, id long, component long")
    items = [[*range(10)], [*range(10)], [*range(1, 11)], [*range(2, 11)], [50, 51], [51, 50]]
    sets = spark.createDataFrame(list(enumerate(items)), "id long, items array<long>")
    found = {tuple(sorted(r)) for r in near_dedup.links_between_groups(near, sets, 80).collect()}
    assert found == {(0, 3), (4, 5)}


def test_sketches_agree_as_often_as_sets_are_similar():
    left, right = np.arange(900, dtype=np.uint64), np.arange(100, 1000, dtype=np.uint64)
    agree = np.mean(similarity_sketch(left, 4000) == similarity_sketch(right, 4000))
    assert agree == pytest.approx(0.8, abs=0.03)
    assert (similarity_sketch(left[:1], 50) != np.iinfo(np.uint64).max).all()


def test_language_needs_letters_and_labels(spark):
    texts = [("en", "the house and the tree with the door " * 9), ("de", "das haus und der baum mit der tür " * 9)]
    labelled = spark.createDataFrame([(i, texts[i % 2][1], texts[i % 2][0]) for i in range(8)]
                                     + [(8, None, "en"), (9, "words", None)], "doc_id long, text string, lang string")
    filters = language.fit(labelled)
    asked = spark.createDataFrame([("The tree and the house",), ("Der Baum und das Haus",), ("12 !",), (None,)], "text string")
    found = [r.found for r in asked.select(language.language_of("text", filters).alias("found")).collect()]
    assert [f.lang for f in found] == ["en", "de", "und", "und"] and all(0 <= f.score <= 1 for f in found)


def test_more_languages_than_bits_of_a_word(spark):
    # Made up for the test: 70 languages, each with words of its own.
    prose = {f"l{i:02}": _words(100 + i, 12) for i in range(70)}
    rows = [(k * 70 + i, text, lang) for k in range(3) for i, (lang, text) in enumerate(prose.items())]
    filters = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame(list(prose.items()), "lang string, text string")
    assert asked.where(language.language_of("text", filters)["lang"] == F.col("lang")).count() == 70


def test_languages_are_learnt_without_the_held_out_documents(spark, scratch):
    # Made up for the test: a language whose documents are all held out cannot be predicted.
    held_out = [i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1]
    known = [i for i in range(300) if i not in held_out]
    rows = [(i, _words(40 + i % 2, 30), "ab"[i % 2]) for i in known] + [(i, _words(50, 30), "c") for i in held_out]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(scratch + "/documents.parquet")
    found = {r.doc_id: r for r in language.document_languages(spark, scratch).collect()}
    assert all(found[i].held_out == (i in held_out) for i in range(300))
    assert {r.lang_pred for r in found.values()} == {"a", "b"}
    assert all(found[i].lang_pred == "ab"[i % 2] for i in known)


def test_repeated_passages_go_and_short_ones_stay(docs):
    rows = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs.dropDuplicates(["doc_id"])).collect()}
    assert rows[12].removed_lines == [1] and rows[12].text == "y\nz"
    assert rows[11].removed_lines == [] and rows[0].text is None and rows[4].text == TEXTS[4]


def test_repeated_runs_go_up_to_their_last_line(spark):
    # Made up for the test: lines of 1 to 60 words, drawn from few so that runs of every shape repeat.
    rng = np.random.default_rng(5)
    pool = [_words(20 + i, n) for i, n in enumerate([60, 10, 10, 10, 10, 1, 3, 25, 30, 49])]
    run = pool[:5]
    texts = [["a", *run, "b"], ["c", *run, "d"]] + [[pool[i] for i in rng.integers(10, size=12)] for _ in range(40)]
    seen, expected = set(), {}
    for doc_id, lines in enumerate(texts):
        gone = expected[doc_id] = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                passage = tuple(lines[start:end])
                if len(" ".join(passage).split()) >= 50:
                    gone |= set(range(start, end)) if passage in seen else set()
                    seen.add(passage)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = line_dedup.without_repeated_lines(docs).collect()
    assert expected[1] == {1, 2, 3, 4, 5} and {r.doc_id: set(r.removed_lines) for r in rows} == expected


def test_fingerprints_recover_what_differs():
    left, right = (fingerprints.piece_digests(t) for t in (_BASE * 40, _BASE * 39 + _words(9, 300)))
    none = fingerprints.piece_digests("")
    digests = [(left, right), (left, left), (none, none), (none, right), (right, left[:3])]
    pairs = [tuple(fingerprints.lookup_tables(list(pair))) for pair in digests]
    numbers, found = fingerprints.differing(pairs)
    for i, (a, b) in enumerate(digests):
        assert sorted(found[numbers == i]) == sorted(set(a) ^ set(b))
    expected = [len(set(a) & set(b)) / len(set(a) | set(b)) if len(a) + len(b) else 1 for a, b in digests]
    assert list(fingerprints.likeness(pairs)) == pytest.approx(expected)


def _plain_likeness(left: str, right: str) -> float:
    """Shared pieces over all pieces of two texts, repeats counted."""
    counts = [Counter(part[i:i + 96] for part in text.split("\n") for i in range(0, len(part), 96))
              for text in (left, right)]
    union = (counts[0] | counts[1]).total()
    return (counts[0] & counts[1]).total() / union if union else 1.0


def test_fingerprints_follow_the_order_of_ids(docs):
    unique = docs.dropDuplicates(["doc_id"])
    texts = [t or "" for t in TEXTS]
    rows = fingerprints.version_fingerprints(unique).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    prints = {r.doc_id: r.fingerprint for r in rows}
    for r in rows:
        following = (r.doc_id + 1) % len(texts)
        version = fingerprints.edited(texts[r.doc_id], texts[following])
        assert r.edited_sha256 == hashlib.sha256(version.encode()).hexdigest() and r.n_chars == len(texts[r.doc_id])
        assert r.near_edited == pytest.approx(_plain_likeness(texts[r.doc_id], version))
        assert r.near_next == pytest.approx(_plain_likeness(texts[r.doc_id], texts[following]))
        # both follow from the returned fingerprints alone
        own, *others = map(fingerprints.read_fingerprint, (r.fingerprint, r.edited_fingerprint, prints[following]))
        assert list(fingerprints.likeness([(own, o) for o in others])) == [r.near_edited, r.near_next]


def test_fingerprinting_is_spread_evenly_over_uneven_ids(spark):
    docs = spark.range(4000).select((F.col("id") ** 3).cast("long").alias("doc_id"), F.lit("a").alias("text"))
    tasks = fingerprints.version_fingerprints(docs).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 4000 and max(t["count"] for t in tasks) < 2 * 4000 / 8


def test_url_rules(spark):
    urls = {1: ("http://A.Example.net/en/x?q", "example.net/en/", "allow"), 2: ("http://example.net/de", "net/", "block"),
            3: ("http://notnet/en/", None, "allow"), 4: (None, None, "allow"), 5: ("net/", None, "allow"),
            6: ("ftp://x.example.com/de/#a", "example.com/de/", "block"), 7: ("http://net", None, "allow")}
    pages = spark.createDataFrame([(k, v[0], "x") for k, v in urls.items()], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    assert got == {k: v[1:] for k, v in urls.items()}
    assert {r.verdict for r in url_filter.judge_urls(pages, [], "block").collect()} == {"block"}


def test_warc_records_refer_to_their_response(spark):
    body = b"<title>T</title><p>A &amp; b<script>no()</script><a href='/x'>link</a>"
    message = b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + body
    responses = spark.createDataFrame([(1, "<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", bytearray(message)),
                                       (2, "<urn:uuid:2>", None, None, None)],
                                      "page_id long, record_id string, target_uri string, warc_date string, message binary")
    rows = {(r.page_id, r.warc_type): r for r in warc.derive_records(responses, "page_id").collect()}
    assert rows[1, "conversion"].block == "A & blink" and rows[2, "conversion"].block == ""
    about = rows[1, "metadata"]
    assert "http-header-server: s" in about.block and "outlink: /x" in about.block and "title: T" in about.block
    assert about.refers_to == "<urn:uuid:1>" and about.source_payload_digest == warc.digest(body)
    head, _, content = bytes(rows[1, "conversion"].record).partition(b"\r\n\r\n")
    assert f"Content-Length: {len(content) - 4}".encode() in head
