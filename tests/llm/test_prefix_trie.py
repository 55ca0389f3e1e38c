"""The trie of openings, against one built from dictionaries."""

import hashlib
from collections import defaultdict

import numpy as np

from epitally.llm.prefix_trie import SlotTable, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, own long"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))

    def below(node, value):
        return value(node) + sum(below(c, value) for c in children[node])

    rows = []
    for node, ids in members.items():
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                     below(node, lambda n: int(not children[n])),
                     below(node, lambda n: (len(members[n]) - 1) * len(n[-1][1]) if n else 0),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def _in_order(rows):
    return sorted(map(tuple, rows), key=str)


def test_trie_matches_the_plain_version(spark):
    # Made up for the test: few different turns, so that openings are shared; ids below zero; nulls.
    rng = np.random.default_rng(2)
    rows, plain = [], {}
    for conv_id in range(-40, 1500):
        turns = [("user" if i % 2 else None, [None, "", "a", "bé", "long text"][int(rng.integers(5))])
                 for i in range(int(rng.integers(1, 7)))]
        plain[conv_id] = [(r or "", t or "") for r, t in turns]
        rows += [(conv_id, None if i == 0 else i, r, t, 7, 7) for i, (r, t) in enumerate(turns)]
    plain |= {2000: [], -50: []}
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", 7, 7)], SCHEMA).repartition(7)
    ids = spark.createDataFrame([(2000,), (-50,), (3,), (None,)], "conv_id long")
    for shard_turns in (10**6, 500):
        found = prefix_trie(turns, ids, shard_turns)
        assert found.columns == COLUMNS
        assert _in_order(found.collect()) == _in_order(plain_trie(plain))


def test_no_conversation_gives_no_node_and_silent_ones_the_root(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    ids = spark.createDataFrame([(5,), (4,)], "conv_id long")
    assert _in_order(prefix_trie(none, ids).collect()) == _in_order(plain_trie({5: [], 4: []}))


def test_every_digest_has_its_own_slot():
    rng = np.random.default_rng(4)
    first, second = rng.integers(0, 2**64, (2, 20_000), dtype=np.uint64)
    second[:9000], first[9000:12_000] = 1, 5
    table = SlotTable(first, second)
    assert sorted(table.slots(first, second)) == list(range(20_000))
    assert (table.slots(first, second + np.uint64(2)) == -1).all()
