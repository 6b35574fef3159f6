"""Neighbour search, chat texts, url rules and language labels. All input is made up for the
tests."""

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from weekwise.llm import chat, language, neighbours, urls


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 16)) + rng.normal(size=(10, 16))[rng.integers(0, 10, 1500)]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [None, *[1.0] * 15]), (2150, [float("nan")] * 16), (2200, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, block_rows=400, block_queries=20).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        score = unit @ unit[query]
        score[query] = -9
        own = {r["vec_id"]: r["score"] for r in got if r["query_id"] == query}
        assert len(own) == 5 and all(abs(score[i] - s) < 1e-9 for i, s in own.items())
        hits += len(own.keys() & set(np.argsort(-score)[:5].tolist()))
    assert len(got) == 150 and hits >= 0.9 * 150


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 1.0), (1, -1.0)]
    assert neighbours.nearest_neighbours(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_only_complete_conversations_stay(spark):
    a = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    logs = {1: a[:1], 2: a, 3: a[:2], 4: a, 5: [("user", "hi"), ("user", "hello")], 6: [("assistant", "hi")]}
    rows = [(c, t, r, x, 0) for c, turns in logs.items() for t, (r, x) in enumerate(turns)]
    df = spark.createDataFrame(rows + rows[:2], "conv_id long, turn long, role string, text string, one long")
    got = {r["conv_id"]: r for r in chat.render_conversations(df, "<", ">").collect()}
    assert {c: (r["n_turns"], r["n_copies"]) for c, r in got.items()} == {2: (3, 2), 5: (2, 1), 6: (1, 1)}
    assert got[2]["text"] == "<user\nhi>\n<assistant\nhello>\n<user\n>\n"
    assert chat.render_conversations(df.limit(0)).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([*urls.RULES, ("allow", "net", "/fr/")], "verdict string, host string, path string")
    cases = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://m.example.com/en": ("m.example.com", "/en", "com/", "allow"),
        "http://a.net/fr/x#y": ("a.net", "/fr/x", "net/fr/", "block"),
        "http://a.net/french/": ("a.net", "/french/", None, "allow"),
        "http://com": ("com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    for most in (100, 2):  # by trie, then by join
        rows = urls.judge_urls(pages, rules, most_rules=most).collect()
        assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == cases


def test_few_and_opposite_vectors_give_whole_results(spark):
    rows = [(i, [1.0, 0.1 * i] if i < 2 else [-1.0, 0.1 * i]) for i in range(8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
    assert found[0]["vec_id"] == 1


def test_url_rules_against_each_rule_in_turn(spark):
    rng = random.Random(4)
    labels, segments = ["a", "b", "com"], ["x", "y", ""]

    def host():
        return ".".join(rng.choices(labels, k=rng.randrange(1, 4)))

    def path():
        return "/" + "".join(s + "/" for s in rng.choices(segments, k=rng.randrange(3)))

    rules = list({(h, p): (rng.choice(["allow", "block"]), h, p) for h, p in ((host(), path()) for _ in range(15))}.values())
    pages = list({f"http://{host()}{rng.choice([path(), path() + 'x', ''])}" for _ in range(300)})
    rows = urls.judge_urls(spark.createDataFrame([(u,) for u in pages], "url string"),
                           spark.createDataFrame(rules, "verdict string, host string, path string"), "none").collect()
    for r in rows:
        fit = [(h.count("."), p.count("/"), h + p, v) for v, h, p in rules
               if f".{r['host']}".endswith(f".{h}") and r["path"].startswith(p)]
        assert (r["rule"], r["verdict"]) == (max(fit)[2:] if fit else (None, "none")), r


def test_complete_conversations_against_all_pairs(spark):
    rng = random.Random(8)  # made-up turns of one letter
    logs = {c: tuple(rng.choice("ab") for _ in range(rng.randrange(1, 6))) for c in range(80)}
    rows = [(c, t, "user", x) for c, said in logs.items() for t, x in enumerate(said)]
    got = chat.complete_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    expected = {(min(c for c in logs if logs[c] == said), len(said), list(logs.values()).count(said))
                for said in logs.values()
                if not any(len(o) > len(said) and o[:len(said)] == said for o in logs.values())}
    assert {tuple(r) for r in got.collect()} == expected


def test_language_labels_have_the_best_score():
    rng = np.random.default_rng(6)
    for _ in range(60):
        words = rng.integers(0, 6, 3)
        scores = rng.normal(size=(words.sum(), 3))
        path = language._best_path(scores, words, 0.7)
        for end, n in zip(np.cumsum(words), words, strict=True):
            own, at = scores[end - n:end], np.arange(n)

            def value(labels, own=own, at=at):
                return own[at, list(labels)].sum() - 0.7 * np.count_nonzero(np.diff(labels))

            if n:
                assert np.isclose(value(path[end - n:end]), max(map(value, product(range(3), repeat=int(n)))))
