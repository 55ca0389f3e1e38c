"""The trie of all openings that conversations share.

A node is a distinct sequence of first turns, named by a 128-bit digest.  Conversations are dealt
to shards.  In a shard every digest gets a slot of its own through a minimal perfect hash, counts
are scattered into flat arrays, and sums run from the deepest nodes up through an array of parent
slots.  A node that several shards hold is counted in one of them, that of its smallest
conversation, so adding up the shards' sums gives the sums over whole subtrees.  A first turn that
very many conversations share is one slot per shard, never one large group.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.llm.common import joined_sha256, stored
from epitally.llm.shingles import scramble

SHARD_TURNS = 2_000_000   # turns per shard; a shard takes about 200 bytes of memory for each
IDS_PER_PART = 10         # ids that are equal but for so many bits are joined to one text before hashing
NODE, PARENT = ["node_1", "node_2"], ["parent_1", "parent_2"]


class SlotTable:
    """A minimal perfect hash: each of n distinct digests has its own slot from 0 to n - 1.

    Digests that meet nobody at their place of a level get a slot there; the others go on to the
    next level.  The digest is kept at its slot, so a foreign one is told apart.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.first, self.second = np.zeros_like(first), np.zeros_like(second)
        left, given = np.arange(len(first)), 0
        while len(left):
            place = self._place(first[left], second[left], 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = given + np.cumsum(alone) - 1
            self.levels.append((alone, slots))
            placed = alone[place]
            self.first[slots[place[placed]]], self.second[slots[place[placed]]] = (
                first[left[placed]], second[left[placed]])
            given, left = given + int(alone.sum()), left[~placed]

    def _place(self, first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
        mixed = scramble(first + scramble(second + np.uint64(len(self.levels))))
        return (mixed % np.uint64(size)).astype(np.int64)

    def slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The slot of every digest, -1 for one that the table does not hold."""
        found, levels = np.full(len(first), -1), self.levels
        self.levels = []
        for alone, slots in levels:
            place = self._place(first, second, len(alone))
            found = np.where((found < 0) & alone[place], slots[place], found)
            self.levels.append((alone, slots))
        if len(self.first):
            found[(self.first[found] != first) | (self.second[found] != second)] = -1
        return found


def subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """Children, leaves and saved characters below every node of a shard, the textless root included."""
    digests = [nodes[c].to_numpy().view(np.uint64) for c in NODE]
    table = SlotTable(*digests)
    slot = table.slots(*digests)
    parent, depth = np.full(len(nodes), -1), np.zeros(len(nodes), np.int64)
    parent[slot] = table.slots(*(nodes[c].to_numpy().view(np.uint64) for c in PARENT))
    depth[slot] = nodes["depth"]
    parent[parent < 0] = len(nodes)                      # the root has the last place
    sums = np.zeros((len(nodes) + 1, 3), np.int64)       # children, leaves, saved
    own = np.zeros(len(nodes), np.int64)
    own[slot] = nodes["own"]
    sums[slot, 1], sums[slot, 2] = nodes["leaf"], nodes["saved"]
    np.add.at(sums[:, 0], parent, own)
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        np.add.at(sums[:, 1:], parent[level], sums[level, 1:])
    return pd.DataFrame({"node_1": np.append(table.first, np.uint64(0)).view(np.int64),
                         "node_2": np.append(table.second, np.uint64(0)).view(np.int64),
                         "n_children": sums[:, 0], "n_leaves": sums[:, 1], "saved": sums[:, 2]})


def prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's openings: ``conv_id``, ``depth``, digests of node and parent, ``n_chars``, ``ends``.

    Each turn is hashed together with its place, and a digest combines those hashes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("said_1"), F.xxhash64(text, role, F.lit(1)).alias("said_2"),
        F.length(text).cast("long").alias("n_chars"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said_1", "said_2")
    placed = said.select("conv_id", "n_chars", "said_1", "said_2", F.row_number().over(by_turn).cast("long").alias("depth"),
                         F.lead(F.lit(False), 1, True).over(by_turn).alias("ends"))
    steps = placed.select("conv_id", "depth", "n_chars", "ends", F.xxhash64("depth", "said_1", "said_2").alias("step_1"),
                          F.xxhash64("said_2", "said_1", "depth").alias("step_2"))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    nodes = [F.bit_xor(f"step_{i}").over(by_depth.rowsBetween(Window.unboundedPreceding, 0)) for i in (1, 2)]
    return steps.withColumns(dict(zip(NODE, nodes))).select(
        "conv_id", "depth", "n_chars", "ends", *NODE,
        *[F.col(n).bitwiseXOR(F.col(s)).alias(p) for n, s, p in zip(NODE, ("step_1", "step_2"), PARENT)])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of conversations, the textless root included.

    Reads ``conv_id`` (a long), ``turn``, ``role`` and ``text``; turns come in order of ``turn``,
    null first, and turns that share a number in an order of their own that is the same in every
    conversation.  Null role or text counts as empty; rows without ``conv_id`` are not read.
    ``conversations`` may list further ``conv_id`` that have no turn; they belong to the root alone.

    Returns ``conv_id`` (smallest conversation with this opening), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself included),
    ``saved_tokens`` (characters of the subtree that need no second reading, since a node's last
    text is read once for all its conversations) and ``ends_sha256`` (digest of the sorted ids of
    the conversations that end here).  Without any conversation there is no node.
    """
    rows = stored(prefixes(turns), "prefixes")
    everyone = rows.where("ends").select("conv_id", *NODE)
    if conversations is not None:
        silent = (conversations.select("conv_id").where("conv_id is not null").distinct()
                  .join(everyone, "conv_id", "left_anti"))
        everyone = everyone.union(silent.select("conv_id", *[F.lit(0).cast("long") for _ in NODE]))
    everyone = stored(everyone, "conversation-ends")

    counted = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        (F.count_if("ends") == F.count("*")).cast("long").alias("leaf"), F.min("n_chars").alias("n_chars"),
        *[F.min(p).alias(p) for p in PARENT])
    nodes = stored(counted, "trie-nodes")

    # A conversation matters to its shard if it is the smallest one of some node.
    own = nodes.select("conv_id", "depth", F.lit(1).cast("long").alias("own"), "leaf",
                       (F.expr("(n_convs - 1) * n_chars")).alias("saved"))
    paths = (rows.select("conv_id", "depth", *NODE, *PARENT)
             .join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").join(own, ["conv_id", "depth"], "left"))
    shards = 1 + rows.count() // shard_turns
    sharded = (paths.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"), *NODE)
               .agg(F.min("depth").alias("depth"), *[F.min(p).alias(p) for p in PARENT],
                    *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("own", "leaf", "saved")]))
    sums = (sharded.groupBy("shard")
            .applyInPandas(subtree_sums,
                           "node_1 long, node_2 long, n_children long, n_leaves long, saved long")
            .groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")]))

    root = (everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(*[F.lit(0).cast("long").alias(n) for n in NODE], "conv_id", F.lit(0).cast("long").alias("depth"),
                    "n_convs", *[F.lit(None).cast("long").alias(p) for p in PARENT]))
    every = stored(nodes.select(*root.columns).union(root), "trie")
    above = every.select(*[F.col(n).alias(p) for n, p in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    ids = (everyone.groupBy(*NODE, F.shiftright("conv_id", IDS_PER_PART).alias("part"))
           .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = joined_sha256(ids, NODE, ["part"], "ids", ",").withColumnRenamed("sha256", "ends_sha256")
    zero = F.lit(0).cast("long")
    return (reduce(lambda left, right: left.join(right, NODE, "left"), (sums, ends), every).join(above, PARENT, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                    F.coalesce("n_leaves", zero + 1).alias("n_leaves"), F.coalesce("saved", zero).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
