"""Approximate nearest neighbours by binary codes.

A rotation learned from a sample turns vectors into codes of 64 bits whose
distances follow the angles. A code is split into eight bytes, and each block
of vectors is indexed by each byte. Codes at most 31 bits apart have a byte
with at most three differing bits, so looking up all such bytes finds every
code within that radius. What is found is ranked by the vectors themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.llm.tables import stored
from weekwise.sources.tables import read_table

BITS = 64
RADIUS = 31
_BYTES = np.arange(256, dtype=np.uint8)


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 0) -> np.ndarray:
    """A matrix to multiply vectors with, whose results' signs are the code.

    The sample's main directions are rotated, round by round, so that its
    points lie close to the corners of a cube. Vectors of fewer dimensions
    than a code has bits are filled up with zeros.
    """
    _, _, directions = np.linalg.svd(sample.T @ sample)
    main = directions[:BITS].T
    main = np.pad(main, ((0, 0), (0, BITS - main.shape[1])))
    points = sample @ main
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(points @ turn > 0, 1.0, -1.0).T @ points)
        turn = (left @ right).T
    return main @ turn


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotation > 0, axis=1)


class CodeIndex:
    """The codes of a block of vectors, to be found by any of their bytes."""

    def __init__(self, block: np.ndarray):
        self.codes = block
        self.order = np.argsort(block, axis=0, kind="stable")
        self.bounds = [np.searchsorted(block[self.order[:, j], j], np.arange(257))
                       for j in range(block.shape[1])]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The positions of all codes at most ``radius`` bits from ``code``."""
        near = radius // len(code)
        found = np.zeros(len(self.codes), dtype=bool)
        for j, byte in enumerate(code):
            for value in _BYTES[np.bitwise_count(_BYTES ^ byte) <= near].tolist():
                found[self.order[self.bounds[j][value]:self.bounds[j][value + 1], j]] = True
        at = np.flatnonzero(found)
        return at[np.bitwise_count(self.codes[at] ^ code).sum(axis=1) <= radius]


def nearest_neighbours(vectors: DataFrame, is_query, count: int = 5, radius: int = RADIUS,
                       sample_rows: int = 20_000, block_rows: int = 50_000,
                       block_queries: int = 5_000) -> DataFrame:
    """Find the rows most similar to each query by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    its rows. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine in double precision; of equal scores the smaller ``vec_id`` is first.
    A query is not compared with rows of its own id. Vectors that are null, zero
    or hold nulls or non-finite numbers take no part, nor do those of another
    length than the first by id. Rows that repeat an id and vector count once.
    Where a block has fewer than ``count`` codes within the radius, all its vectors
    are ranked, so a query has fewer rows only if the table has fewer others. The rotation is learned from about
    ``sample_rows`` rows; all rows are indexed, in blocks of about ``block_rows``
    that meet all queries in blocks.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    usable = stored(vectors.where("vec_id IS NOT NULL")
                    .select("vec_id", values.alias("embedding"), is_query.alias("query"))
                    .where((length > 0) & (length < math.inf)).distinct(), "vectors")
    first = usable.select("vec_id", F.size("embedding").alias("n")).orderBy("vec_id", "n").first()
    if first is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == first["n"])
    total, queries = usable.agg(F.count("*"), F.count_if("query")).first()
    chosen = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 20))
    sample = np.array(usable.where(chosen <= (1 << 20) * sample_rows / total)
                      .select("embedding").toPandas()["embedding"].tolist() or [[1.0] * first["n"]])
    rotation = learn_rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True))
    blocks, parts = -(-total // block_rows), max(1, -(-queries // block_queries))

    def deal(rows, own, n_own, other, n_other):
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>"))))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(block):
            ids = block["vec_id"].to_numpy()
            own, wanted = np.stack(block["embedding"]), np.stack(asked["embedding"])
            norms = np.linalg.norm(own, axis=1)
            index = CodeIndex(codes(own / norms[:, None], rotation))
            probes = codes(wanted / np.linalg.norm(wanted, axis=1, keepdims=True), rotation)
            for query, vector, probe in zip(asked["vec_id"], wanted, probes, strict=True):
                at = index.within(probe, radius)
                at = at[ids[at] != query]
                if len(at) < count:
                    at = np.flatnonzero(ids != query)
                score = own[at] @ vector / norms[at] / np.linalg.norm(vector)
                best = np.lexsort((ids[at], -score))[:count]
                out += zip([query] * len(best), ids[at[best]], score[best], strict=True)
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = (deal(usable.where("query"), "part", parts, "block", blocks).groupBy("part", "block")
             .cogroup(deal(usable, "block", blocks, "part", parts).groupBy("part", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth id of ``embeddings``."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
