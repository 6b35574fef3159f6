"""Spark SQL over named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from weekwise.sources.tables import read_table

#: Yearly volume of each product group and the share sold in promotion.
GROUP_VOLUME = """
SELECT s.productgroup, g.productname, s.year, s.qty,
       try_divide(coalesce(s.promoted, 0), s.qty) AS promo_share
FROM (SELECT productgroup, year, CAST(sum(qty) AS DOUBLE) AS qty,
             CAST(sum(qty) FILTER (WHERE promotion = 'Y') AS DOUBLE) AS promoted
      FROM {sales} GROUP BY productgroup, year) s
LEFT JOIN {product_groups} g ON g.productid = s.productgroup
"""
GROUP_TABLES = {"sales": "promo_weekly", "product_groups": "group_master"}


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword DataFrame available as ``{name}``.

    ``run_sql(spark, "SELECT product, count(*) FROM {sales} GROUP BY product",
    sales=df)``. Spark binds each DataFrame to a view private to this query,
    so concurrent jobs in one session cannot see or replace each other's
    tables; the result stays lazy and goes through Catalyst like any other
    plan (filters and column pruning still reach the sources).
    """
    return spark.sql(query, **tables)


def query_tables(spark: SparkSession, tables_dir: str, query: str = GROUP_VOLUME,
                 tables: Mapping[str, str] = GROUP_TABLES) -> DataFrame:
    """Run an analyst's SQL text over tables of a folder.

    ``tables`` gives each name that the text uses in braces, such as
    ``{sales}``, the table behind it. Braces meant as such are doubled.
    """
    return run_sql(spark, query, **{name: read_table(spark, tables_dir, table)
                                    for name, table in tables.items()})


GROUP_VOLUME_SQL = """
WITH s AS (SELECT productgroup, year, CAST(sum(qty) AS DOUBLE) AS qty,
                  CAST(coalesce(sum(CASE WHEN promotion = 'Y' THEN qty END), 0) AS DOUBLE) AS promoted
           FROM promo_weekly GROUP BY productgroup, year)
SELECT s.productgroup, g.productname, s.year, s.qty, s.promoted / NULLIF(s.qty, 0) AS promo_share
FROM s LEFT JOIN group_master g ON g.productid = s.productgroup
"""
