"""Jobs over the promotion sales table: typed columns, flag codes, period
ranges, promotion and holiday uplift, quantity percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.numeric import safe_ratio
from weekwise.operators import aggregates as A
from weekwise.operators import columns as C
from weekwise.operators import filters as FL
from weekwise.sources.tables import read_table


def _promo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "promo_weekly")


def encode_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion and holiday flags with their 0/1 codes."""
    out = C.encode_flags(_promo(spark, tables_dir),
                         {"promotion": "promotioncode", "holiday": "holidaycode"})
    return out.select("regionid", "item", "yearweek", "promotion", "holiday",
                      "promotioncode", "holidaycode")


ENCODE_FLAGS_SQL = """
SELECT regionid, item, yearweek, promotion, holiday,
       CASE WHEN promotion = 'Y' THEN 1 ELSE 0 END AS promotioncode,
       CASE WHEN holiday = 'Y' THEN 1 ELSE 0 END AS holidaycode
FROM promo_weekly
"""


def typed_promo(df: DataFrame) -> DataFrame:
    """Week, quantity and discount as doubles; week text that is not a
    number becomes null."""
    return C.cast_columns(df, {"week": "double", "qty": "double", "pro_percent": "double"},
                          through_text=["week"])


def cast_promo_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The promotion table with numeric week, quantity and discount."""
    return typed_promo(_promo(spark, tables_dir))


CAST_PROMO_TYPES_SQL = """
SELECT regionid, productgroup, product, item, yearweek, year,
       TRY_CAST(trim(week) AS DOUBLE) AS week, CAST(qty AS DOUBLE) AS qty, holiday, hclus,
       promotion, CAST(pro_percent AS DOUBLE) AS pro_percent
FROM promo_weekly
"""


def period_range(spark: SparkSession, tables_dir: str, start: str = "201501",
                 end: str = "201652") -> DataFrame:
    """Promotion rows with a period in ``start..end`` (text comparison)."""
    return FL.between_periods(_promo(spark, tables_dir), start, end)


PERIOD_RANGE_SQL = "SELECT * FROM promo_weekly WHERE yearweek BETWEEN '201501' AND '201652'"


def promo_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quantity in promoted against other weeks, per product."""
    df = _promo(spark, tables_dir)
    return A.flag_uplift(df, ["product"], F.col("promotion") == "Y", "qty", "promo", "base")


PROMO_UPLIFT_SQL = """
SELECT product,
       count(*) FILTER (WHERE promotion = 'Y') AS promo_rows,
       count(*) FILTER (WHERE promotion IS DISTINCT FROM 'Y') AS base_rows,
       avg(CAST(qty AS DOUBLE)) FILTER (WHERE promotion = 'Y') AS promo_mean,
       avg(CAST(qty AS DOUBLE)) FILTER (WHERE promotion IS DISTINCT FROM 'Y') AS base_mean,
       avg(CAST(qty AS DOUBLE)) FILTER (WHERE promotion = 'Y')
         / NULLIF(avg(CAST(qty AS DOUBLE)) FILTER (WHERE promotion IS DISTINCT FROM 'Y'), 0) AS uplift
FROM promo_weekly WHERE qty IS NOT NULL GROUP BY product
"""


def holiday_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quantity in holiday weeks against other weeks, per product
    group and holiday cluster."""
    df = _promo(spark, tables_dir)
    return A.flag_uplift(df, ["productgroup", "hclus"], F.col("holiday") == "Y", "qty",
                         "holiday", "base", counts=False)


HOLIDAY_UPLIFT_SQL = """
SELECT productgroup, hclus,
       avg(CAST(qty AS DOUBLE)) FILTER (WHERE holiday = 'Y') AS holiday_mean,
       avg(CAST(qty AS DOUBLE)) FILTER (WHERE holiday IS DISTINCT FROM 'Y') AS base_mean,
       avg(CAST(qty AS DOUBLE)) FILTER (WHERE holiday = 'Y')
         / NULLIF(avg(CAST(qty AS DOUBLE)) FILTER (WHERE holiday IS DISTINCT FROM 'Y'), 0) AS uplift
FROM promo_weekly WHERE qty IS NOT NULL GROUP BY productgroup, hclus
"""


def approx_qty_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per group."""
    return A.approx_percentiles(_promo(spark, tables_dir), ["productgroup"], "qty",
                                {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)


def promo_uplift_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion uplift per product and region, to see where promotions
    work; same rules as the per-product uplift."""
    df = _promo(spark, tables_dir)
    return A.flag_uplift(df, ["product", "regionid"], F.col("promotion") == "Y", "qty",
                         "promo", "base")


PROMO_UPLIFT_BY_REGION_SQL = PROMO_UPLIFT_SQL.replace(
    "SELECT product,", "SELECT product, regionid,").replace(
    "GROUP BY product", "GROUP BY product, regionid")


def rival_promotions(promo: DataFrame) -> DataFrame:
    """Unpromoted sales of each product while another product of its group is
    promoted in the same region and week, against weeks without such a rival.

    Each quantity counts relative to the mean of its region and item. Per
    region, group and week only the smallest and largest promoted product are
    kept: another product is promoted if either is not the row's own.
    """
    place = ["regionid", "productgroup", "yearweek"]
    promoted = F.coalesce(F.col("promotion") == "Y", F.lit(False))
    rivals = promo.where(promoted).groupBy(*place).agg(
        F.min("product").alias("_first"), F.max("product").alias("_last"))
    weekly = (promo.where(~promoted & F.col("qty").isNotNull()).groupBy(*place, "product", "item")
              .agg(F.sum("qty").cast("double").alias("qty"), F.count("*").alias("n")))
    item = Window.partitionBy("regionid", "item")
    relative = safe_ratio(F.col("qty") * F.sum("n").over(item), F.sum("qty").over(item))
    rival = F.coalesce((F.col("_first") != F.col("product")) | (F.col("_last") != F.col("product")),
                       F.lit(False))
    rows = (weekly.withColumn("relative", relative).where("relative IS NOT NULL")
            .join(rivals, place, "left").withColumn("rival", rival))

    def side(own, name):
        count = F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0))
        return [count.alias(f"{name}_rows"),
                F.try_divide(F.sum(F.when(own, F.col("relative"))), count).alias(f"{name}_mean")]

    return (rows.groupBy("productgroup", "product")
            .agg(*side(F.col("rival"), "rival"), *side(~F.col("rival"), "quiet"))
            .select("productgroup", "product", "rival_rows", "quiet_rows", "rival_mean", "quiet_mean",
                    safe_ratio("rival_mean", "quiet_mean").alias("effect")))


def promo_cannibalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What promotions of other products in the group cost each product."""
    return rival_promotions(_promo(spark, tables_dir))


PROMO_CANNIBALISATION_SQL = """
WITH m AS (SELECT *, CAST(qty AS DOUBLE) / NULLIF(avg(CAST(qty AS DOUBLE)) OVER (PARTITION BY regionid, item), 0) AS relative
           FROM promo_weekly WHERE promotion IS DISTINCT FROM 'Y' AND qty IS NOT NULL),
r AS (SELECT *, EXISTS (SELECT 1 FROM promo_weekly p WHERE p.promotion = 'Y' AND p.regionid = m.regionid
                        AND p.productgroup = m.productgroup AND p.yearweek = m.yearweek
                        AND p.product <> m.product) AS rival
      FROM m WHERE relative IS NOT NULL)
SELECT productgroup, product, count(*) FILTER (rival) AS rival_rows, count(*) FILTER (NOT rival) AS quiet_rows,
       avg(relative) FILTER (rival) AS rival_mean, avg(relative) FILTER (NOT rival) AS quiet_mean,
       avg(relative) FILTER (rival) / NULLIF(avg(relative) FILTER (NOT rival), 0) AS effect
FROM r GROUP BY productgroup, product
"""
