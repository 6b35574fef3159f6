"""Load checks of the weekly sales fact: rule counts, quarantine, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.operators import quality as Q
from weekwise.sources.files import write_table
from weekwise.sources.tables import read_table


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weekly_volume")


def weekly_data_quality(spark: SparkSession, tables_dir: str, upper: float = 700000) -> DataFrame:
    """Rows per first broken validation rule (``ok`` for clean rows)."""
    return Q.rule_counts(_sales(spark, tables_dir), upper)


WEEKLY_DATA_QUALITY_SQL = """
SELECT CASE WHEN yearweek IS NULL THEN 'null_period'
            WHEN NOT regexp_full_match(yearweek, '[0-9]{6}') THEN 'bad_period'
            WHEN CAST(substr(yearweek, 5, 2) AS INT) NOT BETWEEN 1 AND 52 THEN 'week_out_of_range'
            WHEN product IS NULL THEN 'null_product'
            WHEN qty IS NULL THEN 'null_qty'
            WHEN qty < 0 THEN 'negative_qty'
            WHEN qty > 700000 THEN 'over_cap'
            ELSE 'ok' END AS rule,
       count(*) AS n_rows
FROM weekly_volume GROUP BY 1
"""


def quarantine_invalid_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with the reason it cannot be used (null for good rows)."""
    return Q.with_quarantine_reason(_sales(spark, tables_dir))


QUARANTINE_INVALID_WEEKLY_SQL = """
SELECT *, CASE WHEN yearweek IS NULL OR NOT regexp_full_match(yearweek, '[0-9]{6}') THEN 'bad_period'
               WHEN CAST(substr(yearweek, 5, 2) AS INT) NOT BETWEEN 1 AND 52 THEN 'week_out_of_range'
               WHEN product IS NULL THEN 'null_product'
               WHEN qty IS NULL THEN 'null_qty' END AS reason
FROM weekly_volume
"""


def write_quarantine_split(spark: SparkSession, tables_dir: str, clean_path: str,
                           quarantine_path: str) -> None:
    """Write good rows to the clean table and quarantined rows, with their
    reason, to a separate table. Both outputs come from one tagged pass
    that is persisted once, so the source is read once."""
    tagged = Q.with_quarantine_reason(_sales(spark, tables_dir)).persist()
    try:
        write_table(tagged.where(F.col("reason").isNull()).drop("reason"), clean_path)
        write_table(tagged.where(F.col("reason").isNotNull()), quarantine_path)
    finally:
        tagged.unpersist()


def dedupe_weekly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per region, product and week with conflict flags."""
    return Q.dedupe_by_key(_sales(spark, tables_dir))


DEDUPE_WEEKLY_VOLUME_SQL = """
SELECT regionid, product, yearweek,
       CASE WHEN count(DISTINCT qty) + max(CASE WHEN qty IS NULL THEN 1 ELSE 0 END) = 1
            THEN CAST(max(qty) AS DOUBLE) END AS qty,
       count(*) AS n_rows,
       count(DISTINCT qty) + max(CASE WHEN qty IS NULL THEN 1 ELSE 0 END) AS n_values,
       count(DISTINCT qty) + max(CASE WHEN qty IS NULL THEN 1 ELSE 0 END) > 1 AS conflict
FROM weekly_volume GROUP BY regionid, product, yearweek
"""
