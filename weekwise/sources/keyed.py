"""Tables that streams keep up to date, key by key.

Rows lie in buckets by a hash of some key columns. An update reads only the
buckets that hold changed keys and writes them anew, so the table's size follows
its keys and not the number of updates.

Each bucket has room for two contents. New content takes the place of the older
one and carries the number of its update, and readers take the latest. A job that
stops while it writes therefore never harms what was there before, and an update
that is repeated after a restart starts from the same rows as the first time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.sources.tables import is_directory

BUCKETS = 16
_OWN = "filler boolean, version long, buckets int, bucket int, slot int"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with the columns of ``schema``, bucketed by ``by``.

    ``buckets`` counts when the table is first written and is kept from then on.
    Choose it so that a bucket has a few hundred MB.
    """

    spark: SparkSession
    path: str
    schema: str
    by: Sequence[str]
    buckets: int = BUCKETS

    def _files(self) -> DataFrame | None:
        if not is_directory(self.spark, self.path):
            return None
        return self.spark.read.schema(f"{self.schema}, {_OWN}").parquet(self.path)

    def _latest(self, before: int | None) -> tuple[int, dict[int, int]]:
        """The number of buckets, and the place of each one's latest content."""
        files = self._files()
        if files is None:
            return self.buckets, {}
        found = files.groupBy("buckets", "bucket", "slot").agg(F.max("version").alias("version")).collect()
        known = [r for r in found if before is None or r["version"] < before]
        return (found[0]["buckets"] if found else self.buckets,
                {r["bucket"]: r["slot"] for r in sorted(known, key=lambda r: r["version"])})

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(count)).cast("int")

    def _read(self, latest: dict[int, int]) -> DataFrame:
        files = self._files()
        if files is None or not latest:
            return self.spark.createDataFrame([], self.schema)
        place = F.col("bucket") * 2 + F.col("slot")
        return (files.where(place.isin([2 * b + s for b, s in latest.items()]) & ~F.col("filler"))
                .drop(*(c.split()[0] for c in _OWN.split(", "))))

    def rows(self) -> DataFrame:
        """All rows. They can be read until two more updates have been made."""
        return self._read(self._latest(None)[1])

    def rows_like(self, keys: DataFrame) -> DataFrame:
        """The rows whose ``by`` columns equal those of a row of ``keys``. Only
        their buckets are read."""
        count, latest = self._latest(None)
        hit = {r[0] for r in keys.select(self._bucket(count)).distinct().collect()}
        return self._read({b: s for b, s in latest.items() if b in hit}).join(
            keys.select(*self.by).distinct(), list(self.by), "left_semi")

    def update(self, version: int, changes: DataFrame,
               merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets that hold keys of ``changes`` by what ``merge`` makes
        of their rows and ``changes``.

        Versions rise from update to update. One that is repeated replaces its
        earlier result.
        """
        count, latest = self._latest(version)
        # The first content fills all buckets, which saves computing it twice.
        hit = (sorted(r[0] for r in changes.select(self._bucket(count)).distinct().collect()) if latest
               else list(range(count)))
        if not hit:
            return
        merged = merge(self._read({b: latest[b] for b in hit if b in latest}), changes)
        # A bucket without rows needs a new content, too.
        fillers = self.spark.createDataFrame([(b, True) for b in hit], "bucket int, filler boolean")
        second = F.col("bucket").isin([b for b in hit if latest.get(b) == 0])
        (merged.withColumns({"bucket": self._bucket(count), "filler": F.lit(False)})
         .unionByName(fillers, allowMissingColumns=True)
         .withColumns({"version": F.lit(version).cast("long"), "buckets": F.lit(count), "slot": second.cast("int")})
         .hint("rebalance", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("buckets", "bucket", "slot").parquet(self.path))
