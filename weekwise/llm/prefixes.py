"""Which beginnings conversations share: a prefix trie with counts.

A node is a different sequence of first turns, named by a 128-bit digest. Spark
counts the conversations of each node. Its other figures are sums over all nodes
below it, which are formed in shards of whole conversations: each shard holds all
nodes its conversations pass, numbers them with a minimal perfect hash, keeps
their figures in flat arrays, and adds them up from the deepest nodes to the root
by an array of parents. A node's own share is counted in one shard only, that of
its smallest conversation, so the shards' results can be added. A beginning that a
third of all conversations share is thus spread over all shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwise.llm.tables import stored

#: Rows whose nodes are held at a time, but no fewer than one conversation's.
ROWS = 500_000
_SUMS = "a long, b long, up_a long, up_b long, conv_id long, depth int, n_convs long, n_children long, n_leaves long, saved long"


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row for each node, ``ends`` the ``node`` at which each
    ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def node_slots(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the different rows of ``keys`` without gaps from 0. Returns each
    row's number and how many there are.

    Keys are dealt to the places of a table. A place is settled if all keys that
    came there are equal, which is verified; the others are dealt anew.
    """
    slots, left, used, turn = np.empty(len(keys), dtype=np.int64), np.arange(len(keys)), 0, 0
    while len(left):
        own = keys[left]
        mixed = (own[:, 0] ^ np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15) + own[:, 1]
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        at = ((mixed ^ mixed >> np.uint64(32)) % np.uint64(2 * len(left))).astype(np.int64)
        holder = np.zeros(2 * len(left), dtype=np.int64)
        holder[at] = np.arange(len(left))
        settled = np.zeros(len(holder), dtype=bool)
        settled[at] = True
        settled[at[(own[holder[at]] != own).any(axis=1)]] = False
        done = settled[at]
        slots[left[done]] = (used + np.cumsum(settled) - 1)[at[done]]
        used, left, turn = used + int(settled.sum()), left[~done], turn + 1
    return slots, used


def subtree_sums(conv: np.ndarray, depth: np.ndarray, keys: np.ndarray, n_convs: np.ndarray,
                 saved: np.ndarray, leaf: np.ndarray) -> dict[str, np.ndarray]:
    """The figures of all nodes that some conversations pass.

    Rows are sorted by conversation and depth. Each conversation has one row for
    every node it passes, from the root on, with ``n_convs`` 0, and one more for
    every node whose smallest conversation it is, with that node's figures.
    """
    slots, n = node_slots(keys)
    path, own = np.flatnonzero(n_convs == 0), np.flatnonzero(n_convs)
    parent, level, key = np.full(n, -1), np.zeros(n, dtype=np.int64), np.empty((n, 2), dtype=np.uint64)
    key[slots], level[slots] = keys, depth
    below = np.flatnonzero(depth[path] > 0)
    parent[slots[path[below]]] = slots[path[below - 1]]
    first, members, children, leaves, total = (np.zeros(n, dtype=np.int64) for _ in range(5))
    first[slots[own]], members[slots[own]] = conv[own], n_convs[own]
    leaves[slots[own]], total[slots[own]] = leaf[own], saved[own]
    np.add.at(children, parent[slots[own[depth[own] > 0]]], 1)
    order = np.argsort(-level, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        if level[same[0]]:
            np.add.at(leaves, parent[same], leaves[same])
            np.add.at(total, parent[same], total[same])
    up = np.where(parent[:, None] < 0, np.uint64(0), key[parent])
    return {"a": key[:, 0].view(np.int64), "b": key[:, 1].view(np.int64),
            "up_a": up[:, 0].view(np.int64), "up_b": up[:, 1].view(np.int64),
            "conv_id": first, "depth": level.astype(np.int32), "n_convs": members,
            "n_children": children, "n_leaves": leaves, "saved": total}


def _add_up(batches):
    """Rows come sorted by conversation; conversations are never parted."""
    held: list[pa.RecordBatch] = []

    def summed(rows: pa.Table) -> pa.RecordBatch:
        conv, depth, a, b, n_convs, saved, leaf = (
            rows[c].to_numpy() for c in ("conv_id", "depth", "a", "b", "n_convs", "saved", "leaf"))
        out = subtree_sums(conv, depth, np.stack([a, b], axis=1).view(np.uint64), n_convs, saved, leaf)
        first = pa.array(out.pop("conv_id"), mask=out["n_convs"] == 0)
        return pa.RecordBatch.from_pydict({**out, "conv_id": first}).select(
            [c.split()[0] for c in _SUMS.split(", ")])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS:
            rows = pa.Table.from_batches(held)
            conv = rows["conv_id"].to_numpy()
            cut = int(np.searchsorted(conv, conv[-1]))
            if cut:
                yield summed(rows.slice(0, cut))
            held = rows.slice(cut).combine_chunks().to_batches()
    if sum(map(len, held)):
        yield summed(pa.Table.from_batches(held))


def _passed_nodes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and node that it passes, the root included.

    A node's digest joins the hashes of its turns, each taken with its place."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = (turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
              .select("conv_id", F.row_number().over(order).alias("depth"), "role", "text",
                      F.lead(F.lit(1)).over(order).isNull().alias("last")))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    passed = placed.select(
        "conv_id", "depth", F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("text", "role", "depth")).over(so_far).alias("b"),
        F.length("text").cast("long").alias("size"), "last")
    known = turns.select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        known = known.unionByName(conversations.select("conv_id", F.lit(True).alias("last")))
    roots = known.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.min("last").alias("last"))
    none = F.lit(0).cast("long")
    return passed.unionByName(roots.select(
        "conv_id", F.lit(0).alias("depth"), none.alias("a"), none.alias("b"), none.alias("size"), "last"))


def _name(a: str, b: str):
    return F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the trie of all beginnings of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in
    the order of ``turn``, nulls first, and of role and text where that is equal; a
    repeated row is a turn of its own. A null role or text is an empty one. Rows
    without a ``conv_id`` take no part. ``conversations`` may list further
    ``conv_id``, which have no turns. Other columns are ignored, and an empty table
    gives no nodes.

    ``nodes``: ``node``, its name; ``conv_id``, the smallest of the conversations
    that begin with it; ``depth``, its turns, 0 for the root; ``parent`` and
    ``parent_conv_id``, null for the root; ``n_convs``, the conversations that begin
    with it; ``n_children``; ``n_leaves``, the nodes without children at or below it;
    ``saved``, the characters at or below it that need not be read again if every
    shared turn is read once.
    """
    passed = stored(_passed_nodes(turns, conversations), "conversation-prefixes")
    counted = passed.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.min("size").alias("size"), F.min("last").cast("long").alias("leaf"))
    none = F.lit(0).cast("long")
    rows = passed.select("conv_id", "depth", "a", "b", none.alias("n_convs"), none.alias("saved"),
                         none.alias("leaf")).unionByName(
        counted.select("conv_id", "depth", "a", "b", "n_convs",
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), "leaf"))
    sums = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(_add_up, _SUMS)
            .groupBy("a", "b").agg(
                *(F.max(c).alias(c) for c in ("up_a", "up_b", "conv_id", "depth", "n_convs")),
                *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved"))))
    nodes = stored(sums, "conversation-nodes")
    parents = nodes.where("n_children > 0").select(
        F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    root = F.col("depth") == 0
    named = (nodes.where(~root).join(parents, ["up_a", "up_b"])
             .unionByName(nodes.where(root).withColumn("parent_conv_id", F.lit(None).cast("long"))))
    return PrefixTrie(
        named.select(_name("a", "b").alias("node"), "conv_id", F.col("depth").cast("long").alias("depth"),
                     F.when(~root, _name("up_a", "up_b")).alias("parent"), "parent_conv_id", "n_convs",
                     "n_children", "n_leaves", "saved"),
        passed.where("last").select("conv_id", _name("a", "b").alias("node")))
