"""Enrichment joins of sales rows with dimension tables.

All are single-key equi-joins. A null key never matches, and a dimension key
that appears twice yields two output rows: the joins never deduplicate a
dimension silently.

Join strategy is left to Spark. Dimension tables are broadcast when their
estimated or measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(adaptive execution re-checks sizes at run time, which matters for JDBC
tables that carry no statistics); a larger dimension gets a shuffle join
instead, so nothing unbounded is ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_product(sales: DataFrame, master: DataFrame, product: str = "product",
                 master_key: str = "product_id", name: str = "product_name") -> DataFrame:
    """Left join adding ``product_name`` where ``product = product_id``."""
    m = master.select(F.col(master_key).alias("__pid"), F.col(name))
    out = sales.join(m, F.col(product) == F.col("__pid"), "left")
    return out.drop("__pid")


def with_product_group(sales: DataFrame, master: DataFrame, group: str = "productgroup",
                       master_key: str = "productid") -> DataFrame:
    """Left join adding the group master's columns where
    ``productgroup = productid`` (exact and case-sensitive)."""
    return sales.join(master, sales[group] == master[master_key], "left")


def with_region(sales: DataFrame, regions: DataFrame, how: str = "inner",
                key: str = "regionid", master_key_out: str = "master_regionid") -> DataFrame:
    """Join region names on ``regionid``. ``how="inner"`` drops sales in
    regions the master lacks; ``how="left"`` keeps them with null master
    columns. The master's key is kept as ``master_regionid`` so the result
    has no duplicate column names."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    r = regions.withColumnRenamed(key, master_key_out)
    return sales.join(r, sales[key] == r[master_key_out], how)


def region_name_lookup(regions: DataFrame, key: str = "regionid",
                       name: str = "regionname") -> DataFrame:
    """One name per region id: the smallest by code point when the master
    lists several."""
    return regions.groupBy(key).agg(F.min(name).alias(name))
