"""How restatements change the published seasonality index."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.plans.feed import drop_replays, with_feed_periods
from weekwise.plans.seasonality import SERIES, seasonality_by_trend
from weekwise.sources.tables import read_table
from weekwise.streaming.feed import batch_winners, resolve_latest, restate

#: Smaller changes are rounding of sums of doubles.
NOISE = 0.000001


def late_impact(sales: DataFrame, feed: DataFrame, computed_at: datetime) -> DataFrame:
    """Change in the trend index caused by messages loaded after ``computed_at``.

    Only series with such a message are computed, once with the restatements
    known at that time and once with all. A restatement without a quantity
    leaves its week out.
    """
    delivered = with_feed_periods(feed).where("yearweek IS NOT NULL")
    late = F.col("loaded_at") > F.lit(computed_at)
    affected = delivered.where(late).select(*SERIES).distinct()
    sales = sales.join(affected, list(SERIES), "left_semi")
    messages = drop_replays(delivered.join(affected, list(SERIES), "left_semi"))

    def index(known: DataFrame, name: str) -> DataFrame:
        rows = restate(sales, resolve_latest(batch_winners(known))).where(~F.isnan("qty"))
        return seasonality_by_trend(rows, None).select(*SERIES, "week", F.col("avg_ratio").alias(name))

    change = F.col("after_ratio") - F.col("before_ratio")
    return (index(messages.where(~late), "before_ratio")
            .join(index(messages, "after_ratio"), [*SERIES, "week"], "full_outer")
            .withColumn("change", F.when(F.abs(change) < NOISE, 0.0).otherwise(change)))


def late_restatement_impact(spark: SparkSession, tables_dir: str,
                            computed_at: datetime = datetime(2019, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Which series' index is out of date, and by how much."""
    return late_impact(read_table(spark, tables_dir, "weekly_volume"),
                       read_table(spark, tables_dir, "volume_feed"), computed_at)
