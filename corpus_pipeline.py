"""Prepare a document collection for training a language model.

Each stage takes the documents its predecessor kept and returns those it
keeps, with the same columns; the last one writes them as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.llm import decontaminate, language, mixing, simhash, token_files
from weekwise.llm.tables import documents, stored
from weekwise.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language, and write the language
    found where a document has no label. If no document has one, there is nothing
    to learn from and all stay."""
    model = language.fit_languages(docs.where(~language.held_out(F.col("doc_id"))))
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("doc"), language.identify(spark, model, F.col("text"))["lang"].alias("found"))
    return found.where(F.col("found") != language.UNKNOWN).select(*[
        (F.coalesce("doc.lang", "found") if c == "lang" else F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat this id one stays, the first by its columns. Rows
    without an id belong to no group and all stay."""
    groups = simhash.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    single = (docs.select("doc_id", F.struct("*").alias("doc")).join(kept, "doc_id", "left_semi")
              .withColumn("place", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc")))
              .where("place = 1").select("doc.*"))
    return single.unionByName(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark. Those without an id
    are told apart by a hash of their text."""
    name = F.coalesce("doc_id", F.xxhash64("text"))
    found = decontaminate.benchmark_overlaps(docs.select(name.alias("doc_id"), "text"),
                                             read_table(spark, sf_dir, "benchmark"))
    bad = found.where("spans IS NOT NULL").select(F.col("doc_id").alias("name")).distinct()
    return (docs.select(name.alias("name"), F.struct("*").alias("doc")).join(bad, "name", "left_anti")
            .select("doc.*"))


def first_words(text, count):
    """The start of ``text`` with its first ``count`` words."""
    words_before = count + F.when(text.rlike(rf"\A{mixing.WHITE_SPACE}"), 2).otherwise(1)
    rest = F.element_at(F.split(text, mixing.WHITE_SPACE, words_before.cast("int")), -1)
    return F.left(text, F.length(text) - F.length(rest))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources get their target
    shares of words.

    A document comes as often as the mix takes it whole. Where it also takes a
    part, another copy is cut to so many words. Equal rows share what the mix takes
    of them all."""
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("text"))
    mixed = mixing.mixed_documents(docs.select(key.alias("doc_id"), "text", "source"))
    shares = (mixed.where("size > 0").groupBy(F.col("doc_id").alias("key"))
              .agg(F.first("size").alias("size"), F.floor(F.sum("taken") / F.count("*")).alias("taken"))
              .where("taken > 0"))
    whole, rest = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    copies = F.array_repeat(F.lit(0).cast("long"), whole.cast("int"))
    cut = F.explode(F.when(rest > 0, F.array_append(copies, rest)).otherwise(copies))
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc")).join(shares, "key").select("doc", cut.alias("cut"))
    part = F.when(F.col("cut") > 0, first_words(F.col("doc.text"), F.col("cut"))).otherwise(F.col("doc.text"))
    new = {"text": part, "n_chars": F.length(part).cast("long")}
    return rows.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token ids; return where each one's are."""
    return token_files.encoded_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each stage's result is
    written to the shared work folder and read again by the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
