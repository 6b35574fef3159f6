"""Declared schemas and readers for the weekly sales tables.

Tables live in one folder, one Parquet dataset per table named
``<table>.parquet`` (a single file or a folder of part files). Every read
declares its schema, so a drifted source fails fast instead of being
re-typed silently, and Spark skips schema inference on large folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QTY = DecimalType(38, 10)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "weekly_volume": _s(
        ("regionid", StringType()),
        ("product", StringType()),
        ("yearweek", StringType()),
        ("qty", QTY),
    ),
    "promo_weekly": _s(
        ("regionid", StringType()),
        ("productgroup", StringType()),
        ("product", StringType()),
        ("item", StringType()),
        ("yearweek", StringType()),
        ("year", StringType()),
        ("week", StringType()),
        ("qty", QTY),
        ("holiday", StringType()),
        ("hclus", StringType()),
        ("promotion", StringType()),
        ("pro_percent", QTY),
    ),
    "product_master": _s(("product_id", StringType()), ("product_name", StringType())),
    "region_master": _s(("regionid", StringType()), ("regionname", StringType())),
    "group_master": _s(("productid", StringType()), ("productname", StringType())),
    "channel_lines": _s(
        ("regionid", StringType()),
        ("productgroup", StringType()),
        ("yearweek", StringType()),
        ("qty", StringType()),
    ),
    "text_lines": _s(("value", StringType())),
    "volume_feed": _s(
        ("feed_id", LongType()),
        ("loaded_at", TimestampType()),
        ("regionid", StringType()),
        ("product", StringType()),
        ("period", StringType()),
        ("qty", DoubleType()),
        ("source", StringType()),
    ),
    "season_params": _s(
        ("param_id", LongType()),
        ("product", StringType()),
        ("param_name", StringType()),
        ("param_value", StringType()),
        ("use_yn", StringType()),
        ("updated_at", TimestampType()),
    ),
}

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema (``SCHEMAS``) or ``schema``."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 batch_bytes: int = 64 << 30) -> DataFrame:
    """Read a table as a file stream, about ``batch_bytes`` of new files at a
    time, so that a first run over a long backlog has batches like any other.

    A folder dataset is watched as is; a single-file table is watched through
    its parent folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's own tables and stream checkpoints.

    It is made under the shared folder the session names in
    ``spark.checkpoint.dir``, so it survives the loss of any executor and is
    visible to all of them. In local mode, when the setting is absent, a
    fresh scratch folder is made and recorded as the session's checkpoint
    folder. A cluster session without the setting is an error: a folder on
    one machine's disk would not be shared.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(for example on HDFS or object storage)"
            )
        import tempfile

        base = tempfile.mkdtemp(prefix="weekwise-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
