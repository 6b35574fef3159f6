"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits. Two texts are linked if their fingerprints differ
in few bits. To find such pairs without comparing all, the code words of a
Hamming code over 63 of the bits serve as anchors. The code is perfect with
covering radius one: every point lies within one bit of exactly one anchor.
Two fingerprints at most ``d`` bits apart have a point between them that is
at most ``ceil(d / 2)`` bits from either, so both lie within
``1 + ceil(d / 2)`` bits of the anchor that covers this point. Each
fingerprint is copied to all anchors within that distance, and only
fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.llm.components import components
from weekwise.llm.tables import documents, stored

SEED = 42
#: Hashes counted at a time, so that a very long text needs no more memory.
CHUNK = 1 << 16

_LANES = np.arange(8, dtype=np.int64) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text in UTF-8, as an unsigned number.

    Words are separated by ASCII white space and A to Z are lower-cased. A
    text of fewer words than a shingle is one shingle; one without words has
    fingerprint zero. A bit is set if more than half of the shingles' hashes
    have it, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)),
                                  strict=False))
    total, ones = 0, np.zeros((8, 8), dtype=np.int64)
    while hashes := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, CHUNK)]:
        lanes = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8) + _LANES
        seen = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256)
        ones += seen @ _BITS
        total += len(hashes)
    return int(np.packbits(ones.ravel() * 2 > total, bitorder="little").view("<u8")[0])


def simhash(text, shingle_words: int = 3):
    """Column of SimHash fingerprints as signed longs; a null text counts as
    an empty one."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = (text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"",
                                   shingle_words) for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(values, dtype=np.uint64, count=len(texts)).view(np.int64))

    return fingerprint(text)


def _anchor_masks(spark: SparkSession, radius: int) -> DataFrame:
    """The bit flips of at most ``radius`` bits, by the syndrome they undo.

    Bit ``p`` of a word adds ``p`` to the syndrome (exclusive or), for ``p``
    from 1 to 63. A word whose syndrome equals that of a set of flips becomes
    a code word by them. The table's size depends on the radius alone.
    """
    rows = []
    for n in range(radius + 1):
        for flips in combinations(range(1, 64), n):
            syndrome, mask = 0, 0
            for p in flips:
                syndrome ^= p
                mask |= 1 << p
            rows.append((syndrome, mask - (1 << 64) if mask >> 63 else mask))
    return spark.createDataFrame(rows, "syndrome int, mask long")


def _syndrome(bits):
    parts = []
    for j in range(6):
        check = sum(1 << p for p in range(1, 64) if p >> j & 1)
        check = check - (1 << 64) if check >> 63 else check
        parts.append(F.bit_count(bits.bitwiseAND(F.lit(check))) % 2 * (1 << j))
    return sum(parts[1:], parts[0]).cast("int")


def close_pairs(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """All pairs of rows whose fingerprints differ in at most
    ``max_distance`` bits, once each.

    ``fingerprints`` has the long columns ``node`` and ``bits``, each value of
    ``bits`` once. Returns ``a`` and ``b``, the two nodes. The number of
    fingerprints that can meet at an anchor is bounded by the code, however
    similar the texts are.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    masks = _anchor_masks(fingerprints.sparkSession, 1 + (max_distance + 1) // 2)
    placed = (fingerprints.select("node", "bits", _syndrome(F.col("bits")).alias("syndrome"))
              .join(F.broadcast(masks), "syndrome")
              .select("node", "bits",
                      F.col("bits").bitwiseXOR(F.col("mask")).bitwiseAND(F.lit(-2))
                      .alias("anchor")))
    x, y = placed.alias("x"), placed.alias("y")
    near = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_distance
    return (x.join(y, (F.col("x.anchor") == F.col("y.anchor"))
                   & (F.col("x.node") < F.col("y.node")) & near)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked directly or
    through others.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group, one row for each
    input row. Texts that are null, empty or blank have fingerprint zero and
    are linked like any other. Rows without an id keep their fingerprint,
    join no group and have no ``component_id``. An empty table gives no rows.
    """
    printed = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("bits")),
                     "simhash")
    nodes = stored(printed.where("doc_id IS NOT NULL").groupBy("bits")
                   .agg(F.min("doc_id").alias("node")), "simhash-nodes")
    groups = components(close_pairs(nodes, max_distance))
    grouped = (nodes.join(groups, "node", "left")
               .select("bits", F.coalesce("component", "node").alias("component_id")))
    return (printed.join(grouped, "bits", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
                    .alias("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(documents(spark, tables_dir))
