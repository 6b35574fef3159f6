"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.llm.tables import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among its neighbours and itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    links of a node to itself do not matter, and rows with a null end are
    no links. Returns ``node`` and ``component``, one row per node that has a
    link to another node.

    Large-star and small-star steps take turns until the links no longer
    change: each hands a node's neighbours to its smallest neighbour, which
    needs a number of passes that grows with the logarithm of the longest
    chain. Each pass is stored in the shared folder. Only the number of
    links and a checksum of them reach the driver.
    """
    now = stored(links.where("a <> b")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "component-links")
    seen = None
    while True:
        every = _both_ways(now)
        large = (every.join(_nearest(every), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = (large.join(_nearest(large), "a")
                 .select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low")))
                         .alias("x"))
                 .select(F.col("x.b").alias("a"), F.col("x.low").alias("b"))
                 .where("a <> b").distinct())
        now = stored(small, "component-links")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
