"""The prefix trie against a plain one. All turns are made up for these tests."""

import random
from collections import defaultdict

import numpy as np

from weekwise.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(sequences):
    members = defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    nodes = {}
    for node in sorted(members, key=len, reverse=True):
        below = [n for n in nodes if len(n) == len(node) + 1 and n[:-1] == node]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        nodes[node] = {"n_children": len(below), "n_leaves": sum(nodes[n]["n_leaves"] for n in below) or 1,
                       "saved": own + sum(nodes[n]["saved"] for n in below)}
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), *x.values())
                  for n, x in nodes.items())


def found(trie):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.nodes.select(columns).collect())


def test_trie_of_random_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "ROWS", 50)
    rng = random.Random(7)
    sequences = {c: [("user", "abc"[rng.randrange(3)] * rng.randrange(1, 4)) for _ in range(rng.randrange(6))]
                 for c in range(150)}
    sequences |= {c: [("user", "hello")] * 4 for c in range(150, 250)}  # copies of one conversation
    rows = [(c, i, *t) for c, turns in sequences.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    trie = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert found(trie) == plain_trie(sequences)
    ends = {r["conv_id"]: r["node"] for r in trie.ends.collect()}
    assert ends.keys() == sequences.keys()
    assert len(set(ends.values())) == len({tuple(t) for t in sequences.values()})
    assert set(ends.values()) <= {r["node"] for r in trie.nodes.collect()}


def test_odd_conversations(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (2, 5, "", "a"), (2, 6, "user", ""),
            (3, 1, "user", "b"), (3, 1, "user", "b"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA + ", a int, depth int, last int")
    assert found(prefixes.prefix_trie(turns)) == plain_trie(
        {1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", "")], 3: [("user", "b")] * 2})
    assert found(prefixes.prefix_trie(turns.limit(0))) == []


def test_slots_have_no_gaps_and_are_one_to_a_key():
    keys = np.random.default_rng(3).integers(0, 40, (5000, 2), dtype=np.uint64)
    slots, n = prefixes.node_slots(keys)
    by_key = {tuple(k): s for k, s in zip(keys.tolist(), slots.tolist(), strict=True)}
    assert sorted(by_key.values()) == list(range(n))
    assert [by_key[tuple(k)] for k in keys.tolist()] == slots.tolist()
