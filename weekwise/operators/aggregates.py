"""Per-series and per-group aggregates.

Every aggregate is a ``groupBy().agg()`` that Spark combines map-side before
the shuffle, so a hot key (a product sold in every region, or many copies of
one row) costs one partial row per map task rather than a skewed reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from weekwise.functions.numeric import mean_ties_up, round_half_away, safe_ratio
from weekwise.functions.periods import week_text
from weekwise.operators.series import runs_by_series


def series_keys(df: DataFrame, keys: Sequence[str] = ("regionid", "product")) -> DataFrame:
    """One row per distinct series key (a null part is a value of its own)."""
    return df.select(*keys).distinct()


def series_summary(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Row count, non-null count and unrounded mean of ``value`` per series."""
    v = F.col(value).cast("double")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_qty"),
        F.avg(v).alias("mean_qty"),
    )


def series_level(df: DataFrame, keys: Sequence[str], value: str, out: str = "level") -> DataFrame:
    """Mean of ``value`` per series rounded to a whole number, halves up."""
    exact = F.col(value).cast(DecimalType(38, 10))
    return df.groupBy(*keys).agg(mean_ties_up(F.sum(exact), F.count(exact)).alias(out))


def series_spread(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, mean and sample standard deviation (null for one row)."""
    v = F.col(value).cast("double")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"))


def weekly_profile(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                   period: str = "yearweek", digits: int | None = None) -> DataFrame:
    """Mean of each measure per series and week of year (characters 5-6 of
    the period), optionally rounded for reporting."""
    aggs: list[Column] = []
    for m in measures:
        a = F.avg(F.col(m).cast("double"))
        aggs.append((round_half_away(a, digits) if digits is not None else a).alias(f"avg_{m}"))
    return df.groupBy(*keys, week_text(period).alias("week")).agg(*aggs)


def nest_series(df: DataFrame, keys: Sequence[str], order: str, value: str,
                out: str = "weeks") -> DataFrame:
    """One record per series holding its rows as an ordered list of
    ``struct(order, value)`` (sorted by ``order`` then ``value``, nulls
    first), with ``n_rows``.

    Copies are counted first and the list is built from distinct entries, each
    repeated by its count only when the record is assembled. The result row of
    a series still holds the whole series, as asked.
    """
    rows = df.select(*keys, F.col(order).alias("__o"), F.col(value).cast("double").alias("__v"))
    grouped = runs_by_series(rows, keys, ["__o", "__v"]).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("__o", "__v", "m"))).alias("__runs"),
        F.sum("m").alias("n_rows"))

    def item(r: Column) -> Column:
        return F.array_repeat(F.struct(r["__o"].alias(order), r["__v"].alias(value)),
                              r["m"].cast("int"))

    return grouped.select(*keys, F.flatten(F.transform("__runs", item)).alias(out),
                          F.col("n_rows").cast("long").alias("n_rows"))


def count_rows(df: DataFrame, out: str = "n_rows") -> DataFrame:
    """A one-row table with the row count."""
    return df.agg(F.count(F.lit(1)).alias(out))


def approx_distinct(df: DataFrame, group: Sequence[str], column: str, rsd: float = 0.01,
                    out: str = "n_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group; memory
    per group is fixed by ``rsd`` (relative standard deviation), whatever
    the group's size."""
    return df.groupBy(*group).agg(F.approx_count_distinct(column, rsd).cast("long").alias(out))


def approx_percentiles(df: DataFrame, group: Sequence[str], value: str,
                       quantiles: Mapping[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (Greenwald-Khanna sketches merged
    across tasks). Each result is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank; ``n`` counts non-null values."""
    v = F.col(value).cast("double")
    names = list(quantiles)
    qs = [float(quantiles[k]) for k in names]
    agg = df.where(v.isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, qs, accuracy).alias("__q"))
    return agg.select(*group, "n", *[F.col("__q")[i].alias(k) for i, k in enumerate(names)])


def flag_uplift(df: DataFrame, group: Sequence[str], flag: Column, value: str,
                flagged: str = "promo", other: str = "base", counts: bool = True) -> DataFrame:
    """Mean ``value`` of flagged rows against the other rows per group and
    their ratio ``uplift`` (null when either mean is null or the base is 0).
    Rows with a null value are left out."""
    v = F.col(value).cast("double")
    f = F.coalesce(flag, F.lit(False))
    aggs = []
    if counts:
        aggs += [F.count(F.when(f, 1)).alias(f"{flagged}_rows"),
                 F.count(F.when(~f, 1)).alias(f"{other}_rows")]
    aggs += [F.avg(F.when(f, v)).alias(f"{flagged}_mean"),
             F.avg(F.when(~f, v)).alias(f"{other}_mean")]
    out = df.where(v.isNotNull()).groupBy(*group).agg(*aggs)
    return out.withColumn("uplift", safe_ratio(f"{flagged}_mean", f"{other}_mean"))
