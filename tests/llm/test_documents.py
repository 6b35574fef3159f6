"""Document operators against plain computations of the same results. All
texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from weekwise.llm import (
    components,
    decontaminate,
    language,
    licences,
    mixing,
    repeats,
    simhash,
    token_files,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "to", "mi", "re") for b in ("na", "lo", "vi", "su", "")]


def odd_rows(seed, n=60, words=40):
    """Random texts with shared passages, copies and rows at the edges."""
    rng = random.Random(seed)
    shared = " ".join(rng.choices(WORDS, k=25))
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(WORDS, k=rng.randint(1, words)))
        if i % 4 == 0:
            text += " " + shared + ". " + text[:30]
        rows.append((i * 3, text, "xx", f"s{i % 4}" if i % 7 else None, 0))
    rows += [(1, None, None, None, 0), (2, "", "xx", "s1", 0), (4, " \n\t", "xx", "s1", 0),
             (5, rows[0][1], "xx", "s0", 0), (7, rows[0][1], "xx", "s0", 0), (8, "École É. ÉCOLE", "xx", "é", 0),
             (10, "mina " * 3000, "xx", "s2", 0)]
    rng.shuffle(rows)
    return rows


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_benchmark_overlaps(spark):
    rows = odd_rows(1)
    items = [(0, rows[3][1] or "a"), (1, "mina mina"), (2, None), (3, "?!"), (4, "École"), (None, "TO to"),
             (5, " ".join(w for r in rows[:3] for w in (r[1] or "").split()))]
    got = by_id(decontaminate.benchmark_overlaps(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")))

    def words(text):
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    for doc_id, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for item, wanted in items:
            wanted = words(wanted)
            n = min(10, len(wanted))
            windows = {tuple(wanted[i:i + n]) for i in range(len(wanted) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(item)
        row = got[doc_id]
        assert row["n_words"] == len(own)
        assert {i for s in row["spans"] or [] for i in range(s["start"], s["end"])} == hit
        assert (row["items"] or []) == sorted(str(i) for i in found if i is not None)


def test_no_benchmark_items(spark):
    docs, none = spark.createDataFrame(odd_rows(2), DOCS), spark.createDataFrame([], "item_id long, text string")
    assert {r["spans"] for r in decontaminate.benchmark_overlaps(docs, none).collect()} == {None}
    assert decontaminate.benchmark_overlaps(docs.limit(0), spark.createDataFrame(
        [(1, "a b")], "item_id long, text string")).count() == 0


def test_near_duplicates(spark):
    rows = odd_rows(3) + [(None, "mina", None, None, 0)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS), max_distance=2).collect()
    assert len(got) == len(rows)

    def fingerprint(text):
        words = [w for w in re.split(r"[ \t-\r]+", "".join(
            c.lower() if c.isascii() else c for c in text or "")) if w]
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= low != group[i]
            group[i] = low
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert (int(r["fingerprint"], 16), r["component_id"]) == (prints[r["doc_id"]], group[r["doc_id"]])


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "mina toka revi", "xx", None, 0), (3, "mina toka revi", "xx", None, 0), (5, "mina toka revi", "xx", None, 0),
            (None, "mina toka revi", "xx", None, 0), (None, "kasu", "xx", None, 0), (9, "tolo mivi resu kana", "xx", None, 0)]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, rows[1:2] + rows[3:]))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_pairs_are_complete(spark, distance):
    rng = random.Random(distance)
    seeds = [rng.getrandbits(64) for _ in range(4)]
    values = sorted({s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
                     for s in seeds for _ in range(60)})
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    got = {tuple(r) for r in simhash.close_pairs(
        spark.createDataFrame(signed, "node long, bits long"), distance).collect()}
    assert got == {(i, j) for i, a in enumerate(values) for j, b in enumerate(values)
                   if i < j and (a ^ b).bit_count() <= distance}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 5), (7, 7), (None, 1)]
    got = {r["node"]: r["component"] for r in components.components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(11, 61)}, 5: 3}


@pytest.mark.parametrize("common", [1, 12, repeats.COMMON])
def test_repeated_passages(spark, common):
    rows = odd_rows(4)
    got = by_id(repeats.remove_repeats(spark.createDataFrame(rows, DOCS), common))
    first = {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc_id)
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = {j for i in range(len(data) - 49) if first[data[i:i + 50]] < doc_id for j in range(i, i + 50)}
        assert got[doc_id]["kept"] == bytes(b for i, b in enumerate(data) if i not in gone)
        assert {j for s in got[doc_id]["spans"] for j in range(s["start"], s["end"])} == gone


def test_long_texts_are_looked_at_in_parts(monkeypatch):
    rng = random.Random(5)
    texts = [bytes(rng.choices(b"abc ", k=n)) for n in (2000, 30, 0, 777)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [7, 8, 9, 10], "text": texts})

    def runs():
        found = pa.Table.from_batches(repeats._find_anchors([batch])).to_pylist()
        return sorted((r["doc_id"], r["at"] - b, r["at"], r["gram"]) for r in found for b in range(r["last"], r["first"] + 1))

    whole = runs()
    assert [r[:2] for r in whole] == [(7, i) for i in range(1951)] + [(10, i) for i in range(728)]
    monkeypatch.setattr(repeats, "CHUNK", 100)
    assert runs() == whole


def test_runs_of_one_hash_are_told_apart():
    texts = [b"Ticket 1 row 1211 was sent to the client on Monday", b"Ticket 2 row 1261 was sent to the client on Monday"]
    passages = np.frombuffer(b"".join(bytes(repeats.REACH) + t for t in texts + texts[:1]), dtype=np.uint8)
    none = np.zeros(3, dtype=np.int64)
    found = repeats.repeated_runs(np.arange(3), none, none, passages.reshape(3, -1))
    assert found[:, 0].tolist() == [False, False, True]


def test_packed_ids_come_back():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 500, 0, 3, 70, 2000])
    ids = rng.integers(0, 1 << 62, sizes.sum(), dtype=np.uint64) >> rng.integers(0, 62, sizes.sum(), dtype=np.uint64)
    ids[5:300] = 1
    words, n_words, raw = token_files.pack(ids, sizes)
    assert len(raw) and (token_files.unpack(words, n_words, raw, sizes) == ids).all()


def test_token_files(spark, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = odd_rows(5) + [(13, "It's 'tis, don't. <|endoftext|> A<|ENDOFTEXT|>. 12.5%", None, None, 0),
                          (14, "a\x1cb c d\x85e", None, None, 0),
                          (16, "one \u0130stanbul \u0938\u095c\u0915 two", None, None, 0)]
    token_files.write_tokens(spark.createDataFrame(rows, DOCS).repartition(3), f"{scratch}/ids", file)
    got, start = by_id(token_files.read_tokens(spark, f"{scratch}/ids")), 0
    sums = by_id(token_files.token_digests(spark, f"{scratch}/ids"))
    tokenizer = Tokenizer.from_file(file)
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc_id]["start"], got[doc_id]["tokens"]) == (start, ids)
        assert sums[doc_id]["ids_crc32"] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_ids_of_any_letters_and_marks():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng, tokenizer = random.Random(3), Tokenizer.from_file(file)
    alphabet = ["W\u030a", "T\u0308", "Y\u030a", "I\u0307", "e\u0301", "\u00c5", "\u1e9e", "\u03a3", "K", "a", " ", ".", "\n"]
    marks = [chr(c) for c in range(0x0300, 0x0370)]
    texts = ["".join(rng.choice(alphabet) for _ in range(40)) for _ in range(200)]
    texts += ["".join(rng.choice("AWTYbe ") + rng.choice(marks) * (rng.random() < 0.4) for _ in range(30)) for _ in range(200)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x2FF), rng.randrange(0x370, 0xD7FF)])) for _ in range(30))
              for _ in range(200)]
    ids, sizes = token_files.token_ids(pa.array(texts), file, 2)
    expected = [[*e.ids, 2] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    ends = np.cumsum(sizes)
    assert [ids[e - n:e].tolist() for e, n in zip(ends, sizes, strict=True)] == expected


def test_part_of_a_long_document(spark, scratch):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 1 << 20, 90_000, dtype=np.uint64)
    ids[rng.integers(0, len(ids), 50)] = 1 << 62
    words, _, raw = token_files.pack(ids, np.array([len(ids)]))
    counts = token_files.COUNTS[(words >> np.uint64(60)).astype(int)]
    marks = (np.cumsum(counts) - counts)[::token_files.MARK_WORDS]
    assert len(marks) > 5
    for start, stop in [(0, 5), (0, len(ids)), (70_000, 70_100), (89_990, len(ids)), (int(marks[2]), int(marks[3])), (7, 7)]:
        assert (token_files.unpack_range(words, raw, marks, start, stop) == ids[start:stop]).all()

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "mina toka " * 3000, None, None, 0), (2, None, None, None, 0)], DOCS)
    token_files.write_tokens(docs, f"{scratch}/ids", file)
    whole, part = (by_id(rows) for rows in (token_files.read_tokens(spark, f"{scratch}/ids"),
                                            token_files.read_token_ranges(spark, f"{scratch}/ids", 5000, 100)))
    assert [part[i]["tokens"] for i in (1, 2)] == [whole[i]["tokens"][5000:5100] for i in (1, 2)]


def test_mix_meets_its_targets(spark):
    rows = odd_rows(6, n=200)
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mixed_documents(docs, block_words=64).collect()
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [5, 2, 1] * 9, strict=False))
    free, left, expected = set(sizes), 1.5 * sum(sizes.values()), {}
    while full := {s for s in free if left * weights[s] / sum(weights[f] for f in free) > 2 * sizes[s]}:
        expected |= {s: 2 * sizes[s] for s in full}
        free -= full
        left -= sum(2 * sizes[s] for s in full)
    expected |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed_documents(docs, block_words=64).collect()))
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_languages_of_mixed_texts(spark):
    rng = random.Random(7)
    kinds = {"aa": ["kana", "toka", "naka", "takon"], "bb": ["ship", "chesh", "pish", "eshe"],
             "ru": ["дом", "мир", "вода"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=20)), k, None, 0) for i, k in enumerate([*kinds] * 20)]
    model = language.fit_languages(spark.createDataFrame(rows, DOCS))
    texts = [(0, "kana toka naka " * 5 + "pish ship chesh " * 3, None, None, 0), (1, None, None, None, 0),
             (2, "12 !?", None, None, 0), (3, "МИР вода", None, None, 0), (4, "eshe " * 20000, None, None, 0)]
    docs = spark.createDataFrame(texts, DOCS)
    got = by_id(docs.select("doc_id", language.identify(spark, model, docs["text"]).alias("x")).select("doc_id", "x.*"))
    assert [got[i]["lang"] for i in range(5)] == ["aa", "und", "und", "ru", "bb"]
    assert [tuple(s) for s in got[0]["spans"]] == [(0, 15, "aa"), (15, 24, "bb")]
    assert got[1]["score"] == 0 and got[4]["score"] == 1


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    right, total = found.join(docs, "doc_id").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right > 0.97 * total > 0


def test_licences(spark):
    mit = next(t for _, t in licences.TEMPLATES if t.startswith("Permission is hereby"))
    changed = mit.replace("free of charge", "free of any charge").replace("sublicense, ", "")
    texts = [(0, f"Words before.\n{changed}\nAnd after."), (1, "A licence to print money."), (2, None),
             (3, "x\nReleased under the MIT License.\ny\nReleased under the Apache License 2.0.")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = by_id(docs.select("doc_id", licences.find_licences(docs["text"]).alias("found")))
    assert [[x["licence"] for x in got[i]["found"]] for i in range(4)] == [["MIT"], [], [], ["MIT", "Apache-2.0"]]
    assert (got[0]["found"][0]["missing"], got[0]["found"][0]["added"]) == (["sublicense"], ["any"])


def test_licences_anywhere_in_a_line():
    def found(text):
        return [(x["licence"], text[x["start"]:x["end"]]) for x in licences.scan(text, tuple(licences.TEMPLATES), 0.9)]

    mit = next(t for _, t in licences.TEMPLATES if t.startswith("Permission is hereby"))
    header = "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0"
    assert found("This file is released under the MIT License.") == [("MIT", "released under the MIT License")]
    assert found("some words " * 500 + mit + " more words" * 500) == [("MIT", mit[:-1])]
    assert found(f"/* {header}. */") == [("MPL-2.0", header)]


def test_closest_licence():
    for name, text in licences.TEMPLATES:
        assert [x["licence"] for x in licences.scan(text, tuple(licences.TEMPLATES), 0.9)] == [name], text


@pytest.mark.parametrize("notice,names", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
    ("Licensed under LGPL-3.0-or-later.", ["LGPL-3.0"]),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC", ["MIT", "Apache-2.0", "ISC"]),
    ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR MIT", ["GPL-2.0", "MIT"]),
    ("Released under the MIT License and more.", ["MIT"])])
def test_notices(notice, names):
    found = licences.scan(f"Some text.\n{notice}\nAnd more.", tuple(licences.TEMPLATES), 0.9)
    assert [x["licence"] for x in found] == names


def test_compression_chooses_what_is_compared(monkeypatch):
    compared = []

    class Matcher(licences.SequenceMatcher):
        def __init__(self, *args, **kwargs):
            compared.append(args)
            super().__init__(*args, **kwargs)

    def scan():
        compared.clear()
        return [licences.scan(text, templates, 0.9) for _, text in templates if len(text) > 100], len(compared)

    monkeypatch.setattr(licences, "SequenceMatcher", Matcher)
    templates = tuple(licences.TEMPLATES)
    found, few = scan()
    monkeypatch.setattr(licences, "CLOSE", 1 << 30)
    assert scan()[0] == found and few < 0.6 * len(compared)


def test_every_licence_line_of_documents(spark, data_dir):
    names = {"GNU General Public License, version 3": "GPL-3.0", "Apache License, Version 2.0": "Apache-2.0",
             "CC BY-NC 4.0": "CC-BY-NC-4.0", "MIT License": "MIT"}
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("text RLIKE '(?i)licen[cs]e'")
    rows = docs.select("text", licences.find_licences(docs["text"]).alias("found")).collect()
    seen = set()
    for row in rows:
        lines = [line for line in row["text"].split("\n") if re.search("(?i)licen[cs]e", line)]
        expected = [next(names[n] for n in names if n in line) for line in lines]
        assert [x["licence"] for x in row["found"]] == expected
        seen |= set(expected)
    assert seen == set(names.values())


def test_digest_of_no_items(spark, data_dir):
    rows = decontaminate.benchmark_contamination(spark, f"{data_dir}/sf0.001").where("NOT contaminated").collect()
    assert {r["items_sha256"] for r in rows} == {hashlib.sha256(b"").hexdigest()}
