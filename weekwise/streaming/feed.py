"""Structured Streaming jobs over the sales delivery feed.

The feed is read as a file stream (each new part file is new input). Every
job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off. Writes are idempotent per micro-batch (each batch replaces
its own ``batch_id=N`` folder, or its own update of a keyed table), so a batch
that is retried after a failure never applies twice.

* ``dedup_replays`` drops replayed messages with a keyed state of seen
  message ids (no watermark: a replay however late is still recognised).
* ``latest_restatements`` merges each batch into a table that holds the latest
  value per region, product and week. Invalid periods go to a quarantine table.
* ``daily_load_counts`` keeps running per-day, per-source counts in state
  (update mode) and writes each batch's changed rows.

Keyed state lives in the state store named by
``spark.sql.streaming.stateStore.providerClass``; RocksDB is used when the
session does not choose one, so state larger than memory spills to local
disk and is checkpointed to the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.periods import feed_period_parts
from weekwise.sources.keyed import BUCKETS, KeyedTable
from weekwise.sources.tables import is_directory, read_table, stream_table, work_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KEY = ("regionid", "product", "yearweek")


@dataclass(frozen=True)
class StreamFolders:
    """Where a feed job keeps its checkpoint and its tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _run(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's folder only: a retried batch overwrites itself."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a per-batch folder table, empty with ``schema`` if there is no
    folder yet. A folder that cannot be read is an error."""
    if not is_directory(spark, path):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.parquet(path)


# --- replay removal -----------------------------------------------------------

def dedup_replays_stream(feed: DataFrame) -> DataFrame:
    """The feed stream with replays removed (first copy of each message)."""
    return feed.dropDuplicates(["feed_id"])


def dedup_replays(spark: SparkSession, tables_dir: str, folders: StreamFolders) -> DataFrame:
    """Run the replay removal to the end of the available input and return
    the deduplicated messages written so far."""
    _use_rocksdb(spark)
    stream = dedup_replays_stream(stream_table(spark, tables_dir, "volume_feed"))
    _run(stream.writeStream.format("parquet").option("path", folders.output)
         .option("checkpointLocation", folders.checkpoint))
    return spark.read.parquet(folders.output)


def feed_dedup_replays(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Feed messages with replays dropped, via the streaming job."""
    return dedup_replays(spark, tables_dir, StreamFolders(root or work_dir(spark, "feed-dedup")))


# --- latest restatement per key ----------------------------------------------

LATEST_SCHEMA = ("regionid string, product string, yearweek string, "
                 "w struct<loaded_at: timestamp, feed_id: bigint, qty: double>, n_new bigint")


def batch_winners(batch: DataFrame) -> DataFrame:
    """Per key in one batch: the message with the latest load time (ties by
    the greater id) and the number of new messages."""
    return batch.groupBy(*KEY).agg(
        F.max(F.struct("loaded_at", "feed_id", "qty")).alias("w"),
        F.count(F.lit(1)).alias("n_new"))


def merge_winners(old: DataFrame, new: DataFrame) -> DataFrame:
    """The winner of each key among those of both, and all its messages."""
    return old.unionByName(new).groupBy(*KEY).agg(F.max("w").alias("w"), F.sum("n_new").alias("n_new"))


def resolve_latest(winners: DataFrame) -> DataFrame:
    """The latest value per key, with the number of distinct messages seen for
    the key."""
    return winners.select(*KEY, F.col("w.qty").alias("qty"), F.col("w.loaded_at").alias("loaded_at"),
                          F.col("w.feed_id").alias("feed_id"), F.col("n_new").alias("n_versions"))


def latest_table(spark: SparkSession, path: str, buckets: int = BUCKETS) -> KeyedTable:
    """The winner of each region, product and week. Restatements are mostly of
    recent weeks, so buckets by week leave most of the table alone."""
    return KeyedTable(spark, path, LATEST_SCHEMA, ("yearweek",), buckets)


def valid_messages(batch: DataFrame, quarantine: str, batch_id: int) -> DataFrame:
    """The messages of a batch with a valid period, as ``yearweek``. The others
    are written to the ``quarantine`` table."""
    batch = batch.withColumn("yearweek", feed_period_parts("period")[2])
    _write_batch(batch.where("yearweek IS NULL").drop("yearweek"), quarantine, batch_id)
    return batch.where("yearweek IS NOT NULL")


def run_batches(stream: DataFrame, folders: StreamFolders, merge: Callable[[DataFrame, int], None]) -> None:
    """Call ``merge`` with each micro-batch, read once, and its number until no
    input is left."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", folders.checkpoint))


def latest_restatements(spark: SparkSession, tables_dir: str, folders: StreamFolders,
                        buckets: int = BUCKETS) -> DataFrame:
    """Run the restatement merge to the end of the available input and
    return the latest value per region, product and week.

    Replays are removed with keyed state first, so every message is counted
    once across batches and restarts. Winners only ever move forward in (load
    time, id) order, so the result is the same whatever the arrival order.
    """
    _use_rocksdb(spark)
    table = latest_table(spark, folders.output, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.update(batch_id, batch_winners(valid_messages(batch, folders.quarantine, batch_id)), merge_winners)

    run_batches(dedup_replays_stream(stream_table(spark, tables_dir, "volume_feed")), folders, merge)
    return resolve_latest(table.rows())


def feed_latest_restatement(spark: SparkSession, tables_dir: str,
                            root: str | None = None) -> DataFrame:
    """Latest restated quantity per region, product and week."""
    return latest_restatements(spark, tables_dir,
                               StreamFolders(root or work_dir(spark, "feed-latest")))


def product_week_totals(latest: DataFrame) -> DataFrame:
    """Weekly totals per product over the latest value of each key: a
    restatement replaces the key's earlier value, never adds to it."""
    return latest.groupBy("product", "yearweek").agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("n_regions"))


def feed_product_week_totals(spark: SparkSession, tables_dir: str,
                             root: str | None = None) -> DataFrame:
    """Per product and week totals of the latest restatements."""
    return product_week_totals(feed_latest_restatement(spark, tables_dir, root))


def restate(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the latest restatements to the sales fact: fact rows of a
    restated key are replaced by one row with the feed's quantity, new keys
    are added, all other fact rows stay as they are."""
    keys = latest.select(*KEY)
    kept = fact.join(keys, list(KEY), "left_anti").select(
        *KEY, F.col("qty").cast("double").alias("qty"), F.lit("fact").alias("origin"))
    fed = latest.select(*KEY, F.col("qty").cast("double").alias("qty"), F.lit("feed").alias("origin"))
    return kept.unionByName(fed)


# --- daily load monitoring ----------------------------------------------------

DAILY_SCHEMA = ("window_start timestamp, window_end timestamp, source string, "
                "n_messages bigint, total_qty double")


def daily_counts_stream(feed: DataFrame) -> DataFrame:
    """Running messages and quantity per UTC day of ``loaded_at`` and source.
    No watermark: a message out of load-time order still lands in its day."""
    msgs = dedup_replays_stream(feed)
    return msgs.groupBy(F.window("loaded_at", "1 day").alias("win"), "source").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("qty").alias("total_qty")).select(
        F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"),
        "source", "n_messages", "total_qty")


def daily_load_counts(spark: SparkSession, tables_dir: str, folders: StreamFolders) -> DataFrame:
    """Run the daily counts to the end of the available input and return
    the current count per day and source (the latest update of each)."""
    _use_rocksdb(spark)
    stream = daily_counts_stream(stream_table(spark, tables_dir, "volume_feed"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, folders.output, batch_id)

    _run(stream.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", folders.checkpoint))
    changes = read_batches(spark, folders.output, DAILY_SCHEMA)
    latest = changes.groupBy("window_start", "source").agg(
        F.max_by(F.struct("window_end", "n_messages", "total_qty"), "batch_id").alias("v"))
    return latest.select("window_start", F.col("v.window_end").alias("window_end"), "source",
                         F.col("v.n_messages").alias("n_messages"),
                         F.col("v.total_qty").alias("total_qty"))


def feed_daily_load_counts(spark: SparkSession, tables_dir: str,
                           root: str | None = None) -> DataFrame:
    """Messages and quantity loaded per day and source."""
    return daily_load_counts(spark, tables_dir, StreamFolders(root or work_dir(spark, "feed-daily")))


# --- the final tables in plain SQL over the whole feed, for testing -----------

_VALID_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM volume_feed),
s AS (SELECT *, trim(string_split(period, ';')[1]) AS y, trim(string_split(period, ';')[2]) AS w FROM d),
v AS (SELECT *, y || lpad(CAST(CAST(w AS INT) AS VARCHAR), 2, '0') AS yearweek FROM s
      WHERE regexp_full_match(y, '[0-9]{4}') AND regexp_full_match(w, '[0-9]{1,2}')
        AND CAST(w AS INT) BETWEEN 1 AND 53)
"""
FEED_DEDUP_REPLAYS_SQL = "SELECT DISTINCT * FROM volume_feed"
FEED_LATEST_RESTATEMENT_SQL = _VALID_SQL + """
SELECT regionid, product, yearweek, arg_max_null(qty, (loaded_at, feed_id)) AS qty,
       max(loaded_at) AS loaded_at, arg_max(feed_id, (loaded_at, feed_id)) AS feed_id,
       count(*) AS n_versions
FROM v GROUP BY regionid, product, yearweek
"""
FEED_PRODUCT_WEEK_TOTALS_SQL = f"""
WITH l AS ({FEED_LATEST_RESTATEMENT_SQL})
SELECT product, yearweek, sum(qty) AS qty, count(*) AS n_regions FROM l GROUP BY product, yearweek
"""
FEED_DAILY_LOAD_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM volume_feed)
SELECT date_trunc('day', loaded_at) AS window_start,
       date_trunc('day', loaded_at) + INTERVAL 1 DAY AS window_end, source,
       count(*) AS n_messages, sum(qty) AS total_qty
FROM d GROUP BY 1, 2, source
"""
