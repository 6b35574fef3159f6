"""Data-quality checks on the weekly sales fact.

Load monitoring counts rows by the first validation rule they break; the
quarantine split routes unusable rows aside with their reason; duplicate
and master-data checks explain later surprises (doubled rows, null names).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.functions.periods import is_six_digits, week_number

# Validation rules in the order they are tested; a row is reported under the
# first one it breaks.
QUALITY_RULES = (
    "null_period",
    "bad_period",
    "week_out_of_range",
    "null_product",
    "null_qty",
    "negative_qty",
    "over_cap",
)


def quality_rule(period: str = "yearweek", product: str = "product", qty: str = "qty",
                 upper: float = 700000, max_week: int = 52) -> Column:
    """The first rule a row breaks, or ``ok``."""
    p = F.col(period)
    wk = week_number(period)
    q = F.col(qty)
    return (F.when(p.isNull(), "null_period")
            .when(~is_six_digits(p), "bad_period")
            .when((wk < 1) | (wk > max_week), "week_out_of_range")
            .when(F.col(product).isNull(), "null_product")
            .when(q.isNull(), "null_qty")
            .when(q < 0, "negative_qty")
            .when(q > upper, "over_cap")
            .otherwise("ok"))


def quarantine_reason(period: str = "yearweek", product: str = "product", qty: str = "qty",
                      max_week: int = 52) -> Column:
    """Why a row cannot be used for analysis, or null when it can. Negative
    quantities and outliers are usable."""
    p = F.col(period)
    wk = week_number(period)
    return (F.when(p.isNull() | ~is_six_digits(p), "bad_period")
            .when((wk < 1) | (wk > max_week), "week_out_of_range")
            .when(F.col(product).isNull(), "null_product")
            .when(F.col(qty).isNull(), "null_qty"))


def rule_counts(df: DataFrame, upper: float = 700000) -> DataFrame:
    """Rows per broken rule (``ok`` for clean rows); sums to the row count."""
    return df.groupBy(quality_rule(upper=upper).alias("rule")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def with_quarantine_reason(df: DataFrame) -> DataFrame:
    """Every row with a ``reason`` column (null for good rows)."""
    return df.withColumn("reason", quarantine_reason())


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with their reason)."""
    tagged = with_quarantine_reason(df)
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def dedupe_by_key(df: DataFrame, keys: Sequence[str] = ("regionid", "product", "yearweek"),
                  value: str = "qty") -> DataFrame:
    """One row per key: ``n_rows``, ``n_values`` (distinct values, null
    counting as one), the value when it is unambiguous, and ``conflict``.

    Two map-side-combined aggregates: first per key and value, then per key,
    so repeated rows collapse before any shuffle.
    """
    per_value = df.groupBy(*keys, F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    per_key = per_value.groupBy(*keys).agg(
        F.sum("__c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.max("__v").alias("__v"),
    )
    return per_key.select(
        *keys,
        F.when(F.col("n_values") == 1, F.col("__v").cast("double")).alias(value),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_values").cast("long").alias("n_values"),
        (F.col("n_values") > 1).alias("conflict"),
    )


def missing_from_master(df: DataFrame, master: DataFrame, key: str, master_key: str) -> DataFrame:
    """Rows of ``df`` whose non-null ``key`` has no row in the master."""
    m = master.select(F.col(master_key).alias("__mk")).where(F.col("__mk").isNotNull()).distinct()
    return df.where(F.col(key).isNotNull()).join(m, F.col(key) == F.col("__mk"), "left_anti")
