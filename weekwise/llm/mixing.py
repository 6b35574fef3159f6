"""Mix documents of several sources to target weights.

The mix is a schedule of slots. Slot ``i`` takes the golden-ratio point
``i * 0.618... mod 1``; the source into whose share of the unit interval it
falls fills the slot. Such points are spread evenly, so every stretch of the
schedule has the sources in nearly the target shares. Within a source the
documents are shuffled into one stream of words, repeated where the target
is above the source's size and cut into equal blocks, and its slots take the
blocks in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.llm.tables import documents, joined, stored, with_offset

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 1024
#: Slots are counted in stretches of this many, the unit interval is looked
#: up in this many cells, and a source's documents are shuffled in as many
#: parts as 12 bits tell apart.
STRETCH = 1 << 16
CELLS = 1024
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has ``source`` and ``source_size``. The weights are dealt in turn
    to the sources in code-point order, null last. All targets together are
    ``share`` times all sizes, split by weight; none is above ``repeats``
    times its source's size, and what that leaves over is split among the
    others by weight. Adds ``source_no`` and ``target``.

    Sources that reach their limit first come first in the order of limit per
    weight, so one pass over the sources finds the level of the others.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_limit = everything.orderBy("_ratio", "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    level = ((F.lit(float(share)) * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / F.sum("_weight").over(rest))
    return (numbered.withColumn("_weight", weight)
            .withColumn("_limit", F.col("source_size") * float(repeats))
            .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.min(F.when(F.col("_level") < F.col("_ratio"), F.struct(
                F.col("_ratio"), F.col("source_no"), F.col("_level")))).over(everything)["_level"])
            .withColumn("target", F.coalesce(
                F.least("_limit", F.col("_level") * F.col("_weight")), F.col("_limit")))
            .select("source", "source_size", "source_no", "target"))


def _slots(targets: DataFrame, words: float, block_words: int) -> DataFrame:
    """The schedule: ``slot``, ``source_no`` and ``turn``, the number of earlier
    slots of the same source. Every source gets one more slot at the end, so
    that the smallest have one too."""
    everything = Window.partitionBy(F.lit(0))
    upto = everything.orderBy("source_no")
    shares = (targets.where("target > 0")
              .withColumn("_end", F.sum("target").over(upto) / F.sum("target").over(everything))
              .withColumn("_start", F.coalesce(F.lag("_end").over(upto), F.lit(0.0)))
              .withColumn("_cell", F.explode(F.sequence(
                  F.floor(F.col("_start") * CELLS), F.floor(F.col("_end") * CELLS))))
              .select("source_no", "_start", "_end", "_cell"))
    count = int(words // block_words)
    points = (targets.sparkSession.range(count).withColumnRenamed("id", "slot")
              .withColumn("_point", F.col("slot") * GOLDEN % 1)
              .withColumn("_cell", F.floor(F.col("_point") * CELLS)))
    drawn = (points.join(shares, "_cell")
             .where((F.col("_start") <= F.col("_point")) & (F.col("_point") < F.col("_end")))
             .select("slot", "source_no"))
    last = targets.where("target > 0").select(
        (F.col("source_no") + count).cast("long").alias("slot"), "source_no")
    slots = drawn.unionByName(last).withColumn("_stretch", F.floor(F.col("slot") / STRETCH))
    return with_offset(slots.withColumn("_one", F.lit(1)), "source_no", "_stretch", ["slot"],
                       "_one", "turn").select("slot", "source_no", "turn")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
        repeats: int = 2, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix documents so that their sources have the target shares of words.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns two tables. The first has each input row's ``row``, ``doc_id``,
    ``source``, ``size`` in words, ``source_size`` and ``target`` (see
    ``source_targets``). The second is the mix: ``slot``, ``row`` and the
    range of the document's words, ``start`` to before ``end``, that the slot
    takes. Each source gives its target, rounded to whole words. Rows without
    words take no part. A null source is a source. Repeated rows count as
    often as they occur, and an empty table gives an empty mix. Reruns agree.
    """
    words = F.coalesce(F.size(F.array_remove(F.split("text", WHITE_SPACE), "")), F.lit(0))
    sized = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        F.when(F.col("text").isNull(), 0).otherwise(words).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit("shuffle")).alias("_order")), "mix-sizes")
    targets = stored(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats),
        "mix-targets")
    rows = joined(sized, targets, ["source"])
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = stored(_slots(targets, total, block_words), "mix-slots")
    turns = slots.groupBy("source_no").agg(F.count("*").alias("turns"))

    stream = with_offset(rows.where("size > 0").withColumn(
        "_part", F.shiftrightunsigned("_order", 52)), "source_no", "_part",
        ["_order", "size", "row"], "size", "_offset").join(turns, "source_no")
    taken = F.round("target").cast("long")
    copies = (stream.withColumn("_lap", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("_from", F.col("_offset") + F.col("_lap") * F.col("source_size"))
              .withColumn("_to", F.least(F.col("_from") + F.col("size"), taken))
              .where("_from < _to").withColumn("_block", taken / F.col("turns")))
    near = F.sequence(F.greatest(F.floor(F.col("_from") / F.col("_block")) - 1, F.lit(0)),
                      F.least(F.floor(F.col("_to") / F.col("_block")) + 1, F.col("turns") - 1))

    def border(turn):
        return F.when(turn >= F.col("turns"), taken).otherwise(F.floor(turn * F.col("_block")))

    pieces = (copies.withColumn("turn", F.explode(near))
              .withColumn("start", F.greatest("_from", border(F.col("turn"))) - F.col("_from"))
              .withColumn("end", F.least("_to", border(F.col("turn") + 1)) - F.col("_from"))
              .where("start < end").select("source_no", "turn", "row", "start", "end"))
    return (rows.select("row", "doc_id", "source", "size", "source_size", "target"),
            pieces.join(slots, ["source_no", "turn"]).select("slot", "row", "start", "end"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """One row for each document with ``taken``, the words that the mix takes
    of it, repeats counted, beside its size and its source's size and target."""
    rows, pieces = mix(docs, **options)
    taken = pieces.groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
    return (rows.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", "source",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table, one row for each document."""
    return mixed_documents(documents(spark, tables_dir))
