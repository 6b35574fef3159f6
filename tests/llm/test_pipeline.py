"""Every stage of the corpus pipeline on odd rows. All texts are made up."""

import random

import pytest

import corpus_pipeline
from weekwise.llm import language

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns whose names the stages may use themselves.
EXTRA = ["doc", "found", "name", "place", "key", "size", "taken", "cut", "_row", "_found", "bits", "words", "_text"]
ITEM = "the brown fox jumps over one lazy dog and then sleeps until noon"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(3)) for _ in range(n))


def frame(spark, rows, sizes=True):
    schema = SCHEMA + "".join(f", {c} int" for c in EXTRA)
    return spark.createDataFrame([(*r, len(r[1] or "") if sizes else 0, *range(len(EXTRA))) for r in rows], schema)


@pytest.fixture()
def tables(spark, scratch):
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def check_columns(got, docs):
    assert got.columns == docs.columns
    assert all(tuple(r)[5:] == tuple(range(len(EXTRA))) for r in got.collect())


def test_empty_table_passes_all_stages(spark, tables):
    docs = frame(spark, [(1, "a", "xx", "web")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.count() == 0


def test_language_stage(spark, tables):
    docs = frame(spark, [(i, words(60, i), "xx", "web") for i in range(20)]
                 + [(20, words(60, 20), None, None), (None, words(60, 21), None, "web"), (22, None, "xx", "web"),
                    (23, "12 34 ...", "xx", "web")])
    got = corpus_pipeline.keep_known_languages(spark, docs, tables)
    check_columns(got, docs)
    assert sorted(str(r["doc_id"]) for r in got.collect()) == sorted(map(str, [*range(21), None]))
    assert {r["lang"] for r in got.collect()} == {"xx"}
    unlabelled = frame(spark, [(1, "some words", None, "web"), (2, None, None, None)])
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, tables).count() == 2
    found = unlabelled.select(language.identify(spark, language.fit_languages(unlabelled), unlabelled["text"])["lang"])
    assert [r[0] for r in found.collect()] == ["und", "und"]


def test_near_duplicate_stage(spark, tables):
    text = words(30, 1)
    docs = frame(spark, [(4, text, "xx", "web"), (2, text, None, None), (2, text, None, None), (None, text, None, None),
                         (9, words(30, 2), "xx", "web")])
    got = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    check_columns(got, docs)
    assert sorted(str(r["doc_id"]) for r in got.collect()) == ["2", "9", "None"]


def test_decontamination_stage(spark, tables):
    leak = f"{words(20, 1)} {ITEM} {words(20, 2)}"
    docs = frame(spark, [(1, leak, "xx", "web"), (None, leak, "xx", "web"), (2, words(50, 3), None, None),
                         (None, words(50, 4), None, None), (3, None, "xx", None), (None, None, None, None)])
    got = corpus_pipeline.drop_contaminated(spark, docs, tables)
    check_columns(got, docs)
    assert sorted(str(r["doc_id"]) for r in got.collect()) == ["2", "3", "None", "None"]
    assert all("lazy dog" not in (r["text"] or "") for r in got.collect())


def test_mixing_stage_meets_every_target(spark, tables):
    rows = [(1, "\n" + words(3300, 0), "xx", "e")]  # a source of one long document
    rows += [(10 * s + i, words(100 + i, 10 * s + i), "xx", source)
             for s, source in enumerate("abcd", 1) for i in range(9)]
    rows += [(None, words(100, i % 5), None, None) for i in range(20)] + [(999, None, None, "a"), (998, " ", None, "a")]
    docs = frame(spark, rows)
    got = corpus_pipeline.mix_sources(spark, docs, tables)
    check_columns(got, docs)
    targets = {r["source"]: r["target"] for r in corpus_pipeline.mixing.mixed_documents(docs).collect()}
    taken = dict.fromkeys(targets, 0)
    whole = {(r[0], r[3]): r[1] for r in rows if r[0]}
    for r in got.collect():
        taken[r["source"]] += len(r["text"].split())
        assert r["n_chars"] == len(r["text"])
        assert r["doc_id"] is None or whole[r["doc_id"], r["source"]].startswith(r["text"])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= (20 if source is None else 1)
