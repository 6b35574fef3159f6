"""Exact search for the rows of highest inner product.

Rows are dealt into shards, and a shard sorts them into blocks of similar rows. A
block keeps the largest and smallest weight of each term, whose products with a
query's weights, summed up, bound every score in the block. For each query the
blocks are taken in falling order of this bound and their rows are scored, until
the bound falls below the lowest score that is still needed. No row with a higher
score can be in the blocks left.

How low a score can be needed is first learned from some of the rows, so that all
shards can leave out blocks from the start.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekwise.llm.tables import stored

BLOCK = 32
#: Whole numbers that doubles hold exactly, which also holds for all their sums.
EXACT = 1 << 53
_FOUND = "query_id long, vec_id long, score long"


class BlockIndex:
    """The rows of a shard as blocks: their ids and weights, and the bounds of
    every term in each block."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        order = similar_order(weights)
        self.ids, self.weights = ids[order], weights[order]
        self.starts = np.arange(0, len(ids), BLOCK)
        self.largest = np.maximum.reduceat(self.weights, self.starts)
        self.smallest = np.minimum.reduceat(self.weights, self.starts)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No row of a block scores higher: one row for each query."""
        return np.maximum(queries, 0) @ self.largest.T + np.minimum(queries, 0) @ self.smallest.T

    def search(self, own: int, query: np.ndarray, bound: np.ndarray, count: int,
               needed: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``count`` rows but those with the id ``own``,
        of those that score ``needed`` at least."""
        order = np.argsort(-bound, kind="stable")
        ids, scores, done, step = self.ids[:0], np.zeros(0, dtype=self.weights.dtype), 0, 4
        while done < len(order) and bound[order[done]] >= needed:
            blocks = order[done:done + step]
            blocks = blocks[bound[blocks] >= needed]
            at = (self.starts[blocks][:, None] + np.arange(BLOCK)).ravel()
            at = at[at < len(self.ids)]
            ids, scores = np.append(ids, self.ids[at]), np.append(scores, self.weights[at] @ query)
            fit = np.flatnonzero((scores >= needed) & (ids != own))
            fit = fit[np.lexsort((ids[fit], -scores[fit]))][:count]
            ids, scores = ids[fit], scores[fit]
            if len(ids) == count:
                needed = max(needed, scores[-1])
            done, step = done + step, step * 2
        return ids, scores


def similar_order(weights: np.ndarray) -> np.ndarray:
    """An order in which similar rows are close: they are halved again and again
    at the median of the term that varies most."""
    parts, done = [np.arange(len(weights))], []
    while parts:
        rows = parts.pop()
        if len(rows) <= BLOCK:
            done.append(rows)
            continue
        own = weights[rows].astype(float)
        half = -(-len(rows) // BLOCK) // 2 * BLOCK
        order = np.argsort(own[:, own.var(axis=0).argmax()], kind="stable")
        parts += [rows[order[half:]], rows[order[:half]]]
    return np.concatenate(done)


def highest_products(vectors: DataFrame, is_query: Column, count: int = 10, column: str = "embedding",
                     shard_rows: int = 50_000, shard_queries: int = 5_000,
                     first_rows: int = 20_000) -> DataFrame:
    """Find the rows whose inner product with each query is highest.

    ``vectors`` has ``vec_id`` and arrays of whole numbers of equal length, without
    nulls; ``is_query`` is a condition on its rows. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, of equal scores the smaller ``vec_id`` first.
    Rows with the query's own id are left out, and rows that repeat an id and
    vector count once. Rows without an id take no part, and an empty table has no
    result. A query has fewer rows only if there are fewer others.

    Queries meet all rows in shards of about ``shard_rows`` and ``shard_queries``.
    About ``first_rows`` rows are searched first, to learn which scores are needed.
    """
    rows = stored(vectors.where("vec_id IS NOT NULL").select(
        "vec_id", F.col(column).cast("array<long>").alias("weights"),
        F.coalesce(is_query, F.lit(False)).alias("query")).distinct(), "weights")
    largest = F.array_max(F.transform("weights", lambda x: F.abs(x.cast("double"))))
    total, queries, size, most = rows.agg(
        F.count("*"), F.count_if("query"), F.max(F.size("weights")), F.max(largest)).first()
    kind = float if not total or size * most * most < EXACT else object

    def matrix(part: pd.DataFrame) -> np.ndarray:
        return np.stack(part["weights"]).astype(kind)

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(shard):
            index, wanted = BlockIndex(shard["vec_id"].to_numpy(), matrix(shard)), matrix(asked)
            for query, vector, bound, needed in zip(asked["vec_id"], wanted, index.bounds(wanted),
                                                    asked["needed"].fillna(-np.inf), strict=True):
                ids, scores = index.search(query, vector, bound, count, needed)
                out += zip([query] * len(ids), ids, scores, strict=True)
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    def found(asked: DataFrame, others: DataFrame, shards: int) -> DataFrame:
        parts = max(1, -(-queries // shard_queries))

        def deal(own: DataFrame, name: str, n: int, other: str, n_other: int):
            # Aliases keep the two sides apart, which stem from the same rows.
            return (own.select(*[F.col(c).alias(c) for c in own.columns]).withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>")))
                    .groupBy("part", "shard"))

        return (deal(asked, "part", parts, "shard", shards)
                .cogroup(deal(others, "shard", shards, "part", parts)).applyInPandas(search, _FOUND))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asked = rows.where("query")
    chosen = F.pmod(F.xxhash64("vec_id", F.lit("first")), F.lit(1 << 20)) < F.lit((1 << 20) * first_rows / max(total, 1))
    needed = stored(found(asked.withColumn("needed", F.lit(None).cast("double")), rows.where(chosen), 1)
                    .groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("needed"))
                    .where(F.col("n") == count).select(F.col("query_id").alias("vec_id"), "needed"), "scores")
    return (found(asked.join(needed, "vec_id", "left"), rows, max(1, -(-total // shard_rows)))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
