"""Find benchmark passages in training documents.

Every run of ten words of a benchmark item is a window. By winnowing, a
window is represented by the smallest hash among its four-word runs.
Neighbouring windows mostly share it, so a text needs few fingerprints, yet
equal windows always have equal ones. Documents and items are first joined
on fingerprints. Each hit is then extended: only the windows behind it are
spelled out and compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.llm.tables import ascii_lower, documents, joined, stored
from weekwise.sources.tables import read_table

#: Words are runs of digits, letters and everything outside ASCII; this is
#: what lies between them.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

WINDOW_WORDS = 10
GRAM_WORDS = 4


def _words(text):
    return F.coalesce(F.array_remove(F.split(text, GAP), ""), F.array().cast("array<string>"))


def _slide(rows: DataFrame, name: str, length: int, join) -> DataFrame:
    """Replace every value of the array ``name`` by that of the run of
    ``length`` values starting there. ``join`` makes a run's value from those
    of two runs that cover it; values near the end lack their run."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        rows = rows.withColumn(name, F.zip_with(
            name, F.slice(name, step + 1, F.size(name)), join))
        covered += step
    return rows


def _with_prints(texts: DataFrame, length: int) -> DataFrame:
    """Replace ``words`` by ``prints``, the fingerprints of all windows of
    ``length`` words in text order."""
    gram = min(GRAM_WORDS, length)
    others = [c for c in texts.columns if c != "words"]
    hashed = texts.select(*others, F.transform("words", lambda w: F.xxhash64(w)).alias("prints"))
    grams = _slide(hashed, "prints", gram, lambda a, b: F.xxhash64(a, b))
    return _slide(grams, "prints", length - gram + 1, lambda a, b: F.least(a, b)).withColumn(
        "prints", F.slice("prints", 1, F.greatest(F.size("prints") - length + 1, F.lit(0))))


def _windows(texts: DataFrame, starts, length: int) -> DataFrame:
    """Spell out the windows at the positions ``starts``: one row with
    ``start`` and ``window`` for each, beside the columns of ``texts``.

    Rows without any give one with nulls, which no join keeps. (With an inner
    ``explode`` Spark would test for them by computing all arrays twice.)
    """
    others = [c for c in texts.columns if c not in ("words", "prints", "wanted")]
    each = F.transform(starts, lambda i: F.struct(i.alias("start"), F.concat_ws(
        " ", *[F.get("words", i + j) for j in range(length)]).alias("window")))
    return texts.select(*others, F.explode_outer(each).alias("_w")).select(*others, "_w.*")


def _positions(values):
    return F.when(F.size(values) > 0, F.sequence(F.lit(0), F.size(values) - 1)).otherwise(
        F.array().cast("array<int>"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def benchmark_overlaps(docs: DataFrame, items: DataFrame,
                       window_words: int = WINDOW_WORDS) -> DataFrame:
    """Where documents repeat passages of benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. An item's windows are its runs of
    ``window_words`` words; a shorter item is one window, one without words
    has none. Returns for each row of ``docs``: ``doc_id``, ``n_words``,
    ``spans`` (ordered, disjoint word ranges from ``start`` to before ``end``
    that windows cover) and ``items`` (the ids, as sorted strings, of items
    with a window in the document). Both lists are null where nothing is
    found. A null text has no words. Rows that repeat an id and text each get
    the same result. Ids may be null; an item without an id marks words but
    is not listed. Either table may be empty.
    """
    if window_words < GRAM_WORDS:
        raise ValueError(f"window_words must be {GRAM_WORDS} at least")
    key = ["doc_id", "_text"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text")
    lowered = ascii_lower(F.col("text"))

    named = (items.select(F.col("item_id").cast("string"), _words(lowered).alias("words"))
             .where(F.size("words") > 0)
             .withColumn("length", F.least(F.size("words"), F.lit(window_words))))
    lengths = sorted(r[0] for r in named.select("length").distinct().collect())  # 1 to 10
    if not lengths:
        return texts.select("doc_id", F.size(_words(F.col("text"))).cast("long").alias("n_words"),
                            F.lit(None).cast("array<struct<start:int,end:int>>").alias("spans"),
                            F.lit(None).cast("array<string>").alias("items"))
    of_length = {n: named.where(F.col("length") == n) for n in lengths}
    all_starts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
    windows = stored(_union([_windows(rows, all_starts, n) for n, rows in of_length.items()])
                     .drop("start").distinct(), "benchmark-windows")
    prints = stored(_union([_with_prints(rows, n) for n, rows in of_length.items()])
                    .select("length", F.explode_outer("prints").alias("print")).distinct(),
                    "benchmark-prints")

    worded = texts.select(*key, _words(lowered).alias("words")).withColumn(
        "n_words", F.size("words").cast("long"))
    printed = worded
    for n in lengths:
        printed = _with_prints(printed.withColumn("_words", F.col("words")), n).withColumn(
            f"prints_{n}", F.array_distinct("prints")).drop("prints").withColumnRenamed("_words", "words")
    printed = stored(printed.drop("words"), "document-prints")
    hits = stored(_union([
        printed.select(*key, F.explode(f"prints_{n}").alias("print"))
        .join(prints.where(F.col("length") == n), "print", "left_semi")
        .groupBy(*key).agg(F.collect_set("print").alias("wanted")).withColumn("length", F.lit(n))
        for n in lengths]), "benchmark-hits")
    near = joined(hits, texts, key, "inner").select(
        *key, "length", "wanted", _words(lowered).alias("words"))
    found = stored(_union([_windows(
        _with_prints(near.where(F.col("length") == n).withColumn("_words", F.col("words")), n)
        .withColumnRenamed("_words", "words"),
        F.filter(_positions("prints"), lambda i: F.array_contains("wanted", F.get("prints", i))), n)
        for n in lengths]).join(windows.select("length", "window").distinct(),
                                ["length", "window"], "left_semi").distinct(), "benchmark-matches")

    by_start = Window.partitionBy(*key).orderBy("start", "length")
    ended = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = (found.withColumn("end", F.col("start") + F.col("length"))
             .withColumn("_new", F.coalesce(F.col("start") > ended, F.lit(True)).cast("int"))
             .withColumn("_span", F.sum("_new").over(by_start))
             .groupBy(*key, "_span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy(*key)
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    ids = (found.select(*key, "length", "window").distinct()
           .join(windows, ["length", "window"]).groupBy(*key)
           .agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (joined(printed.select(*key, "n_words"), joined(spans, ids, key), key)
            .select("doc_id", "n_words", "spans", "items"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of the whole ``documents`` table: for each document
    its words, the words inside benchmark windows, the number of items found
    with a digest of their ids, and whether it is contaminated."""
    found = benchmark_overlaps(documents(spark, tables_dir),
                               read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", F.coalesce(hit, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("spans").isNotNull().alias("contaminated"))
