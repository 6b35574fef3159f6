"""Tables that follow the restatements of the delivery feed.

* ``restated_sales`` keeps the weekly sales with the latest restatements in place
  of what was first delivered.
* ``product_week_totals`` keeps each product's weekly total of restated quantities.
* ``trend_index`` keeps the published seasonality index of all products.

Each job reads only messages that it has not read before, and each batch changes
only the keys that its messages touch. The message with the latest load time wins,
so replays and the order of arrival change nothing. A job that was stopped goes on
from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.plans.seasonality import SERIES, TREND_SEASONALITY_ALL_PRODUCTS_SQL, seasonality_by_trend
from weekwise.sources.keyed import BUCKETS, KeyedTable
from weekwise.sources.tables import is_directory, read_table, stream_table, work_dir
from weekwise.streaming.feed import (
    FEED_LATEST_RESTATEMENT_SQL,
    FEED_PRODUCT_WEEK_TOTALS_SQL,
    KEY,
    StreamFolders,
    batch_winners,
    latest_table,
    merge_winners,
    resolve_latest,
    run_batches,
    valid_messages,
)
from weekwise.streaming.feed import product_week_totals as totals_of

SALES_SCHEMA = ("regionid string, product string, yearweek string, qty double, "
                "w struct<loaded_at: timestamp, feed_id: bigint, qty: double>")
TOTALS_SCHEMA = "product string, yearweek string, qty double, n_regions bigint"
INDEX_SCHEMA = ("regionid string, product string, week string, avg_volume double, avg_ma double, "
                "avg_ratio double")


def apply_winners(sales: DataFrame, winners: DataFrame) -> DataFrame:
    """Put the winner of each key in place of its rows. A winner applied earlier,
    kept in ``w``, stays if it is later than the new one."""
    restated = (sales.where("w IS NOT NULL").select(*KEY, "w").unionByName(winners.select(*KEY, "w"))
                .groupBy(*KEY).agg(F.max("w").alias("w")))
    untouched = sales.where("w IS NULL").join(winners.select(*KEY), list(KEY), "left_anti")
    return untouched.unionByName(restated.withColumn("qty", F.col("w.qty")))


class RestatedSales:
    """The job that keeps the restated sales, and what is derived from them,
    below the folder ``root``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, buckets: int = BUCKETS):
        self.spark, self.tables_dir, self.folders = spark, tables_dir, StreamFolders(root)
        self.sales = KeyedTable(spark, self.folders.output, SALES_SCHEMA, SERIES, buckets)

    def begin(self) -> None:
        """Load the sales table as it was first delivered."""
        none = F.lit(None).cast("struct<loaded_at: timestamp, feed_id: bigint, qty: double>")
        self.sales.update(-1, read_table(self.spark, self.tables_dir, "weekly_volume").select(
            *KEY, F.col("qty").cast("double").alias("qty"), none.alias("w")), lambda _, new: new)

    def merge(self, winners: DataFrame, batch_id: int) -> None:
        self.sales.update(batch_id, winners, apply_winners)

    def run(self) -> None:
        """Apply all messages that are new since the last run."""
        if not is_directory(self.spark, self.folders.checkpoint):
            self.begin()

        def merge(batch: DataFrame, batch_id: int) -> None:
            self.merge(batch_winners(valid_messages(batch, self.folders.quarantine, batch_id)), batch_id)

        run_batches(stream_table(self.spark, self.tables_dir, "volume_feed"), self.folders, merge)


class TrendIndex(RestatedSales):
    """The job that also keeps the trend index of these sales. A restatement
    without a quantity leaves its week out."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, buckets: int = BUCKETS):
        super().__init__(spark, tables_dir, root, buckets)
        self.index = KeyedTable(spark, f"{root}/index", INDEX_SCHEMA, SERIES, buckets)

    def begin(self) -> None:
        super().begin()
        self.index.update(-1, self._computed(self.sales.rows()), lambda _, new: new)

    def merge(self, winners: DataFrame, batch_id: int) -> None:
        super().merge(winners, batch_id)
        series = winners.select(*SERIES).distinct()
        new = self._computed(self.sales.rows_like(series))
        self.index.update(batch_id, series, lambda old, touched: old.join(
            touched, list(SERIES), "left_anti").unionByName(new))

    @staticmethod
    def _computed(sales: DataFrame) -> DataFrame:
        return seasonality_by_trend(sales.where(~F.isnan("qty")), None)


def restated_sales(spark: SparkSession, tables_dir: str, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the restated sales below ``root`` up to date and return them, with
    ``origin`` ``feed`` for restated weeks and ``fact`` for others."""
    job = RestatedSales(spark, tables_dir, root, buckets)
    job.run()
    return job.sales.rows().select(*KEY, "qty", F.when(F.col("w").isNull(), "fact").otherwise("feed").alias("origin"))


def trend_index(spark: SparkSession, tables_dir: str, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the trend index below ``root`` up to date and return it."""
    job = TrendIndex(spark, tables_dir, root, buckets)
    job.run()
    return job.index.rows()


def product_week_totals(spark: SparkSession, tables_dir: str, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the products' weekly totals below ``root`` up to date and return them.

    The totals that a batch touches are summed up anew from the latest values, so
    a restated quantity leaves no trace, not even one that was not finite.
    """
    folders = StreamFolders(root)
    latest = latest_table(spark, folders.output, buckets)
    totals = KeyedTable(spark, f"{root}/totals", TOTALS_SCHEMA, ("yearweek",), buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        winners = batch_winners(valid_messages(batch, folders.quarantine, batch_id))
        latest.update(batch_id, winners, merge_winners)
        touched = winners.select("product", "yearweek").distinct()
        weeks = latest.rows_like(touched).join(touched, ["product", "yearweek"], "left_semi")
        new = totals_of(resolve_latest(weeks))
        totals.update(batch_id, touched, lambda old, own: old.join(
            own, ["product", "yearweek"], "left_anti").unionByName(new))

    run_batches(stream_table(spark, tables_dir, "volume_feed"), folders, merge)
    return totals.rows()


def restated_weekly_volume(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The weekly sales with the latest feed restatements merged in."""
    return restated_sales(spark, tables_dir, root or work_dir(spark, "restated-sales"))


def restated_product_week_totals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Weekly totals per product, kept in a table from run to run."""
    return product_week_totals(spark, tables_dir, root or work_dir(spark, "product-week-totals"))


def seasonality_index_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The trend index of all products, kept up to date with the feed."""
    return trend_index(spark, tables_dir, root or work_dir(spark, "trend-index"))


# --- the tables in plain SQL over the whole feed, for testing ------------------

RESTATED_PRODUCT_WEEK_TOTALS_SQL = FEED_PRODUCT_WEEK_TOTALS_SQL
RESTATED_WEEKLY_VOLUME_SQL = f"""
WITH l AS ({FEED_LATEST_RESTATEMENT_SQL})
SELECT f.regionid, f.product, f.yearweek, CAST(f.qty AS DOUBLE) AS qty, 'fact' AS origin
FROM weekly_volume f
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.regionid = f.regionid AND l.product = f.product
                                     AND l.yearweek = f.yearweek)
UNION ALL
SELECT regionid, product, yearweek, qty, 'feed' AS origin FROM l
"""
SEASONALITY_INDEX_REFRESH_SQL = f"""
WITH restated AS (SELECT * FROM ({RESTATED_WEEKLY_VOLUME_SQL}) WHERE NOT isnan(qty))
SELECT * FROM ({TREND_SEASONALITY_ALL_PRODUCTS_SQL.replace("weekly_volume", "restated")})
"""
