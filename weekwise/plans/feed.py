"""Batch views of the sales delivery feed: normalised periods and lateness.

The feed delivers restated weekly quantities as messages; a replay repeats a
whole message (same ``feed_id``). Periods arrive as ``year;week`` text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.periods import feed_period_parts
from weekwise.sources.tables import read_table

SECONDS_PER_DAY = 86400.0


def with_feed_periods(feed: DataFrame, column: str = "period") -> DataFrame:
    """Add ``year``, ``week`` and padded ``yearweek``; null when invalid."""
    year, week, yearweek = feed_period_parts(column)
    return feed.withColumn("year", year).withColumn("week", week).withColumn("yearweek", yearweek)


def drop_replays(feed: DataFrame) -> DataFrame:
    """One row per message: replays carry the same ``feed_id`` and values,
    so the first copy stands for all (combined map-side before the shuffle)."""
    return feed.dropDuplicates(["feed_id"])


def feed_normalize_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its period parsed, replays included."""
    out = with_feed_periods(read_table(spark, tables_dir, "volume_feed"))
    return out.select("feed_id", "period", "year", "week", "yearweek")


FEED_PERIODS_SQL = r"""
WITH s AS (SELECT *, trim(string_split(period, ';')[1]) AS y, trim(string_split(period, ';')[2]) AS w
           FROM volume_feed),
v AS (SELECT *, coalesce(regexp_full_match(y, '[0-9]{4}') AND regexp_full_match(w, '[0-9]{1,2}')
                         AND CAST(w AS INT) BETWEEN 1 AND 53, false) AS ok FROM s)
SELECT *, CASE WHEN ok THEN CAST(y AS INT) END AS year, CASE WHEN ok THEN CAST(w AS INT) END AS week,
       CASE WHEN ok THEN y || lpad(CAST(CAST(w AS INT) AS VARCHAR), 2, '0') END AS yearweek
FROM v
"""

FEED_NORMALIZE_PERIODS_SQL = f"""
WITH p AS ({FEED_PERIODS_SQL}) SELECT feed_id, period, year, week, yearweek FROM p
"""


def iso_week_end_seconds(year: Column, week: Column) -> Column:
    """Epoch seconds of 00:00 UTC on the Monday after ISO week ``week`` of
    ``year``: week 1 starts on the Monday of the week holding 4 January."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    monday1 = F.date_sub(jan4, F.weekday(jan4))
    return (F.unix_date(monday1).cast("long") + week.cast("long") * 7) * 86400


def has_iso_week(year: Column, week: Column) -> Column:
    """Whether the ISO calendar year has that week (53 only in long years)."""
    return (week >= 1) & ((week <= 52) | (F.weekofyear(F.make_date(year, F.lit(12), F.lit(28))) == 53))


def lateness(feed: DataFrame, late_days: float = 28.0) -> DataFrame:
    """Per source: messages, messages later than ``late_days`` after their
    week ended, and the largest and mean delay in days."""
    msgs = with_feed_periods(drop_replays(feed)).where(
        F.col("week").isNotNull() & has_iso_week(F.col("year"), F.col("week")))
    delay = (F.unix_micros("loaded_at") / 1e6
             - iso_week_end_seconds(F.col("year"), F.col("week"))) / SECONDS_PER_DAY
    d = msgs.select("source", delay.alias("delay"))
    return d.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("delay") > late_days, 1)).alias("n_late"),
        F.max("delay").alias("max_delay_days"),
        F.avg("delay").alias("mean_delay_days"),
    )


def feed_lateness_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late restatements arrive after their week ends, per source."""
    return lateness(read_table(spark, tables_dir, "volume_feed"))


FEED_LATENESS_BY_SOURCE_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM volume_feed),
s AS (SELECT *, trim(string_split(period, ';')[1]) AS y, trim(string_split(period, ';')[2]) AS w FROM d),
v AS (SELECT source, loaded_at, CAST(y AS INT) AS yr, CAST(w AS INT) AS wk FROM s
      WHERE regexp_full_match(y, '[0-9]{4}') AND regexp_full_match(w, '[0-9]{1,2}')
        AND CAST(w AS INT) BETWEEN 1 AND 53),
k AS (SELECT *, make_date(yr, 1, 4) - CAST(isodow(make_date(yr, 1, 4)) - 1 AS INTEGER) AS monday1 FROM v
      WHERE wk <= 52 OR weekofyear(make_date(yr, 12, 28)) = 53),
e AS (SELECT source, (epoch_us(loaded_at) / 1e6
                      - (CAST(monday1 - DATE '1970-01-01' AS BIGINT) + wk * 7) * 86400) / 86400.0 AS delay
      FROM k)
SELECT source, count(*) AS n_messages, count(*) FILTER (WHERE delay > 28) AS n_late,
       max(delay) AS max_delay_days, avg(delay) AS mean_delay_days
FROM e GROUP BY source
"""


def restatement_history(feed: DataFrame) -> DataFrame:
    """Every valid message of a region, product and week in load order
    (ties by id), numbered, with the quantity it replaced and the change.
    Replays are removed first; the window then holds one key's messages."""
    from pyspark.sql import Window

    msgs = with_feed_periods(drop_replays(feed)).where(F.col("yearweek").isNotNull())
    w = Window.partitionBy("regionid", "product", "yearweek").orderBy("loaded_at", "feed_id")
    prev = F.lag("qty").over(w)
    return msgs.select(
        "regionid", "product", "yearweek", "feed_id", "loaded_at", "source", "qty",
        F.row_number().over(w).alias("version"),
        prev.alias("prev_qty"),
        (F.col("qty") - prev).alias("change"),
    )


def feed_restatement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and by how much delivered weeks are restated."""
    return restatement_history(read_table(spark, tables_dir, "volume_feed"))


FEED_RESTATEMENT_HISTORY_SQL = f"""
WITH p AS ({FEED_PERIODS_SQL}),
d AS (SELECT DISTINCT feed_id, loaded_at, regionid, product, yearweek, source, qty FROM p
      WHERE yearweek IS NOT NULL)
SELECT regionid, product, yearweek, feed_id, loaded_at, source, qty,
       row_number() OVER w AS version, lag(qty) OVER w AS prev_qty, qty - lag(qty) OVER w AS change
FROM d WINDOW w AS (PARTITION BY regionid, product, yearweek ORDER BY loaded_at, feed_id)
"""
