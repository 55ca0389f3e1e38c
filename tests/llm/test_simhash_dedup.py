"""Near copies by fingerprint, against comparing every fingerprint with every other."""

import itertools

import numpy as np
import xxhash

from epitally.llm import simhash_dedup as S

SCHEMA = "doc_id long, text string, fingerprint string, point long"


def _plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_groups(prints: list[int], bits: int = 2) -> list[int]:
    """The place of the first member of every fingerprint's group."""
    group = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= bits:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    return group


def test_documents_match_the_plain_version(spark):
    # Made up for the test: near copies of one text, odd texts, and a very long one.
    rng = np.random.default_rng(5)
    base = ["".join(rng.choice(list("abcdeo"), 4)) for _ in range(3000)]
    texts = [None, "", " \n\t", "One", "one", "one TWO", "one two\nthree four", "é" * 20, " ".join(base * 30)]
    texts += [" ".join(base[:n]) for n in range(2960, 3000)] + [" ".join(base[:1500] + ["new"] + base[1500:])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in S.near_copies(docs).collect()}
    prints = [_plain_fingerprint(t) for t in texts]
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == _plain_groups(prints)
    assert len(set(_plain_groups(prints))) < len(set(prints))


def test_links_connect_all_fingerprints_two_bits_apart(spark):
    # Made up for the test: chains of flipped bits around a few centres, so that many meet at one point.
    rng = np.random.default_rng(8)
    prints = {0, 2**64 - 1}
    for centre in rng.integers(0, 2**64, 6, dtype=np.uint64).tolist():
        for _ in range(60):
            centre ^= 1 << int(rng.integers(64)) | 1 << int(rng.integers(64)) | (1 << int(rng.integers(64))) * int(rng.random() < .2)
            prints.add(centre)
    prints = sorted(prints, key=lambda p: p - 2**64 * (p >> 63))
    table = spark.createDataFrame([(p - 2**64 * (p >> 63),) for p in prints], "fingerprint long")
    expected = _plain_groups(prints)
    for crowd in (1, 5, S.CROWD):
        groups = {r.id % 2**64: r.component % 2**64 for r in S.connected_components(S.similar_fingerprints(table, crowd)).collect()}
        assert [groups.get(p, p) for p in prints] == [prints[g] for g in expected], crowd


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "c"), (2, "a b"), (None, "zz")], "doc_id long, text string")
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in S.near_copies(docs).collect())
    assert found == [(-1, -1), (-1, 2), (2, 2), (3, 2), (3, 3)]
    assert S.near_copies(docs.limit(0)).count() == 0
