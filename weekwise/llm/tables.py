"""Helpers the text operators share: intermediate tables and distributed
running totals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.sources.tables import read_table, work_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


#: Whether Spark deletes the shuffle files of a query when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Later steps then read the files, so a lost executor never makes Spark
    repeat the work before this point, and the shuffle files of that work go.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def pieces(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Cut a batch of texts into runs of rows of about ``most`` bytes, so that
    work on them needs little memory: each one's first row and length."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(size):
        done = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, done + most)))
        yield start, stop - start
        start = stop


def ascii_lower(text):
    """Lower-case A to Z and leave every other letter as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def joined(rows: DataFrame, part: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``part`` to ``rows`` on equal ``keys``, where null equals null."""
    own = part.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return rows.join(own, on, how).drop(*[f"_right_{k}" for k in keys])


def with_offset(df: DataFrame, group: str, bucket: str, order: list[str], size: str,
                name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows of the same ``group``
    before this one, by ``bucket`` and then ``order``.

    Rows are summed per bucket first, so that no task ever sorts a whole
    group; only the bucket totals of a group meet in one task. ``group`` may
    be null and forms a group of its own then.
    """
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = (df.groupBy(F.col(group).alias("_group"), F.col(bucket).alias("_bucket"))
              .agg(F.sum(size).alias("_total"))
              .select("_group", "_bucket",
                      F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
            .join(totals, F.col(group).eqNullSafe(F.col("_group"))
                  & (F.col(bucket) == F.col("_bucket")))
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_group", "_bucket", "_before", "_within"))


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is not null or empty, has only finite numbers, and is
    as long as most such vectors; of equally common lengths the smaller counts."""
    finite = vectors.where((F.size(column) > 0) & F.forall(
        column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    usual = finite.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return finite.where(F.size(column) == (usual["n"] if usual else 0))
