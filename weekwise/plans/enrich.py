"""Sales enriched with dimension tables, and the master-data gaps that
explain null names.

Dimension tables (products, regions) are small; Spark broadcasts them when
its size checks allow and otherwise falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.keys import series_key
from weekwise.functions.periods import regular_week
from weekwise.operators import joins as J
from weekwise.operators.filters import keep_products
from weekwise.operators.quality import missing_from_master
from weekwise.sources.tables import read_table

DEFAULT_PRODUCTS = ("PRODUCT1", "PRODUCT2")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def sales_with_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with product names and a series key, region shown as account."""
    sales = _t(spark, tables_dir, "weekly_volume")
    out = J.with_product(sales, _t(spark, tables_dir, "product_master"))
    return out.select(series_key().alias("keycol"), F.col("regionid").alias("accountid"),
                      "product", "yearweek", F.col("qty").cast("double").alias("qty"),
                      "product_name")


SALES_WITH_PRODUCT_NAMES_SQL = """
SELECT s.regionid || '_' || s.product AS keycol, s.regionid AS accountid, s.product, s.yearweek,
       CAST(s.qty AS DOUBLE) AS qty, m.product_name
FROM weekly_volume s LEFT JOIN product_master m ON s.product = m.product_id
"""


def sales_in_known_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with region names, only in regions the master knows."""
    return J.with_region(_t(spark, tables_dir, "weekly_volume"),
                         _t(spark, tables_dir, "region_master"), "inner")


SALES_IN_KNOWN_REGIONS_SQL = """
SELECT s.regionid, s.product, s.yearweek, s.qty, r.regionid AS master_regionid, r.regionname
FROM weekly_volume s JOIN region_master r ON s.regionid = r.regionid
"""


def sales_with_region_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with region names, keeping sales in unknown regions."""
    return J.with_region(_t(spark, tables_dir, "weekly_volume"),
                         _t(spark, tables_dir, "region_master"), "left")


SALES_WITH_REGION_NAMES_SQL = """
SELECT s.regionid, s.product, s.yearweek, s.qty, r.regionid AS master_regionid, r.regionname
FROM weekly_volume s LEFT JOIN region_master r ON s.regionid = r.regionid
"""


def region_weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly quantity and series count per region name (null name for
    regions the master lacks). The name lookup is reduced to one row per
    region first (smallest name), so a region listed twice is not counted
    twice."""
    sales = _t(spark, tables_dir, "weekly_volume").where(
        regular_week("yearweek") & F.col("qty").isNotNull())
    names = J.region_name_lookup(_t(spark, tables_dir, "region_master"))
    # One partial sum per series and week: the join then sees one row per
    # series and week, and each series counts once in its name's group.
    per_series = sales.groupBy("regionid", "product", "yearweek").agg(
        F.sum(F.col("qty").cast("double")).alias("qty"))
    named = per_series.join(names, "regionid", "left")
    return named.groupBy("regionname", "yearweek").agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("n_series"))


REGION_WEEKLY_TOTALS_SQL = """
WITH names AS (SELECT regionid, min(regionname) AS regionname FROM region_master GROUP BY regionid)
SELECT n.regionname, s.yearweek, sum(CAST(s.qty AS DOUBLE)) AS qty,
       count(DISTINCT s.regionid || '|' || coalesce(s.product, chr(0))) AS n_series
FROM weekly_volume s LEFT JOIN names n ON s.regionid = n.regionid
WHERE regexp_full_match(s.yearweek, '[0-9]{6}') AND CAST(substr(s.yearweek, 5, 2) AS INT) <= 52
  AND s.qty IS NOT NULL
GROUP BY n.regionname, s.yearweek
"""


def clean_sales(sales: DataFrame, master: DataFrame,
                products: Sequence[str] | None = DEFAULT_PRODUCTS) -> DataFrame:
    """Cleaned weekly sales of the listed products (all for None) with names and a series
    key, uncapped: ``key, regionid, product, yearweek, volume,
    product_name``."""
    kept = keep_products(sales, products).where(regular_week("yearweek") & F.col("qty").isNotNull())
    named = J.with_product(kept, master)
    return named.select(series_key().alias("key"), "regionid", "product", "yearweek",
                        F.col("qty").cast("double").alias("volume"), "product_name")


def clean_weekly_sales(spark: SparkSession, tables_dir: str,
                       products: Sequence[str] = DEFAULT_PRODUCTS) -> DataFrame:
    """Cleaned weekly sales of the chosen products."""
    return clean_sales(_t(spark, tables_dir, "weekly_volume"),
                       _t(spark, tables_dir, "product_master"), products)


CLEAN_WEEKLY_SALES_SQL = """
SELECT s.regionid || '_' || s.product AS key, s.regionid, s.product, s.yearweek,
       CAST(s.qty AS DOUBLE) AS volume, m.product_name
FROM weekly_volume s LEFT JOIN product_master m ON s.product = m.product_id
WHERE s.product IN ('PRODUCT1', 'PRODUCT2') AND regexp_full_match(s.yearweek, '[0-9]{6}')
  AND CAST(substr(s.yearweek, 5, 2) AS INT) <= 52 AND s.qty IS NOT NULL
"""


def regions_missing_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales regions the region master lacks, with their rows and volume."""
    per_region = _t(spark, tables_dir, "weekly_volume").groupBy("regionid").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("qty").cast("double")).alias("total_qty"))
    return missing_from_master(per_region, _t(spark, tables_dir, "region_master"),
                               "regionid", "regionid")


REGIONS_MISSING_MASTER_SQL = """
SELECT regionid, count(*) AS n_rows, sum(CAST(qty AS DOUBLE)) AS total_qty
FROM weekly_volume WHERE regionid NOT IN (SELECT regionid FROM region_master)
GROUP BY regionid
"""


def products_missing_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales product ids the product master lacks, with rows and regions.
    Counted per product and region first, so the anti-join and the final
    aggregate see few rows."""
    per_pair = _t(spark, tables_dir, "weekly_volume").where(F.col("product").isNotNull()).groupBy(
        "product", "regionid").agg(F.count(F.lit(1)).alias("n"))
    missing = missing_from_master(per_pair, _t(spark, tables_dir, "product_master"),
                                  "product", "product_id")
    return missing.groupBy("product").agg(F.sum("n").cast("long").alias("n_rows"),
                                          F.count("regionid").alias("n_regions"))


PRODUCTS_MISSING_MASTER_SQL = """
SELECT product, count(*) AS n_rows, count(DISTINCT regionid) AS n_regions
FROM weekly_volume
WHERE product IS NOT NULL
  AND product NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL)
GROUP BY product
"""
