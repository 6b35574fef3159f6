"""Weekly seasonality indices.

Two indices answer "how far above or below normal does a product sell in
each week of the year, per region":

* the trend index compares each week's volume with its centred moving
  average (default order 17) and averages the ratios by week of year;
* the level index compares each week's quantity with the series' rounded
  mean and averages the ratios by week of year, rounded for reporting.

Both group by region, product and week of year. The trend index runs on the
moving average in ``weekwise.operators.series``: one aggregate that collapses
copies, one window over each series, and a final aggregate that reuses the
window's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.numeric import capped, mean_ties_up, round_half_away, safe_ratio
from weekwise.functions.periods import regular_week, week_text
from weekwise.operators.filters import keep_products, keep_scope, usable_rows
from weekwise.operators.series import (
    moving_average_entries,
    repeat_rows,
    trend_ratio,
    with_level_ratio,
)
from weekwise.sources.tables import QTY, read_table

SERIES = ("regionid", "product")
DEFAULT_PRODUCTS = ("PRODUCT1", "PRODUCT2")


# --- trend index --------------------------------------------------------------

def trend_rows(sales: DataFrame, products: Sequence[str] | None = DEFAULT_PRODUCTS,
               upper: float = 700000, max_week: int = 52, on_invalid: str = "drop") -> DataFrame:
    """Rows the trend index uses: listed products (all non-null products when
    ``products`` is None), six-digit period with week at most ``max_week``,
    non-null quantity; ``volume`` = quantity as double capped at ``upper``.
    ``on_invalid="error"`` fails the job on a malformed period or a missing
    quantity of a listed product instead of dropping the row."""
    # The cheap, selective product test goes first, the pattern test last.
    if products is None:
        listed = sales.where(F.col("product").isNotNull())
    else:
        listed = keep_products(sales, products)
    return usable_rows(listed, max_week=max_week, on_invalid=on_invalid).select(
        "regionid", "product", "yearweek",
        capped(F.col("qty").cast("double"), upper).alias("volume"))


def rated(df: DataFrame) -> DataFrame:
    return df.withColumn("ratio", trend_ratio("volume", "ma")).withColumn(
        "week", week_text("yearweek"))


def trend_entries(rows: DataFrame, order: int = 17, on_short: str = "drop") -> DataFrame:
    """Weighted per-position entries with ``ma`` (shrinking at the series
    ends), ``ratio`` to the trend and the two-character ``week``."""
    return rated(moving_average_entries(rows, SERIES, "yearweek", "volume", order=order,
                                         edges="shrink", on_short=on_short))


def _weighted_mean(col: str) -> Column:
    return (F.sum(F.col("w") * F.col(col)) / F.sum("w")).alias(f"avg_{col}")


def trend_profile(entries: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Means of volume, moving average and ratio per region, product and
    week of year. The index is a mean of ratios, not a ratio of means."""
    return entries.groupBy(*keys, "week").agg(
        _weighted_mean("volume"), _weighted_mean("ma"), _weighted_mean("ratio"))


def seasonality_by_trend(sales: DataFrame, products: Sequence[str] | None = DEFAULT_PRODUCTS,
                         upper: float = 700000, order: int = 17,
                         on_short: str = "drop", on_invalid: str = "drop") -> DataFrame:
    """Trend seasonality index: ``regionid, product, week, avg_volume,
    avg_ma, avg_ratio``. Series shorter than ``order`` are dropped, or fail
    the job with ``on_short="error"``; rows with a malformed period or no
    quantity are dropped, or fail the job with ``on_invalid="error"``."""
    rows = trend_rows(sales, products, upper, on_invalid=on_invalid)
    return trend_profile(trend_entries(rows, order, on_short))


def trend_detail_rows(sales: DataFrame, products: Sequence[str] | None = DEFAULT_PRODUCTS,
                      upper: float = 700000, order: int = 17,
                      on_short: str = "drop") -> DataFrame:
    """One row per kept sales row: ``regionid, product, yearweek, week,
    volume, ma, ratio``."""
    entries = trend_entries(trend_rows(sales, products, upper), order, on_short)
    return repeat_rows(entries, "w", "_copy").select(*SERIES, "yearweek", "week", "volume", "ma", "ratio")


def deseasonalize(sales: DataFrame, upper: float = 700000, order: int = 17) -> DataFrame:
    """Each kept row's volume divided by its region, product and week-of-year
    trend index (all products). The index is attached with a window over
    the entries of one series and week, which reuses the series
    partitioning; no join with the index table is needed."""
    ent = trend_entries(trend_rows(sales, None, upper), order, "drop")
    g = Window.partitionBy(*SERIES, "week")
    ent = ent.withColumn(
        "index", F.sum(F.col("w") * F.col("ratio")).over(g) / F.sum("w").over(g))
    return repeat_rows(ent, "w", "_copy").select(
        *SERIES, "yearweek", "volume", "index", safe_ratio("volume", "index").alias("adjusted"))


# --- level index --------------------------------------------------------------

def level_rows(sales: DataFrame, products: Sequence[str] | None = DEFAULT_PRODUCTS,
               min_year: int = 2015, upper: float = 9999999,
               on_invalid: str = "drop") -> DataFrame:
    """Rows in scope for the level index, with ``qty`` as double capped at
    ``upper``. ``on_invalid="error"`` fails the job on a listed product's
    row with a malformed period or no quantity instead of dropping it."""
    if on_invalid == "error":
        sales = usable_rows(keep_products(sales, products),
                            on_invalid="error")
    scoped = keep_scope(sales, products, min_year).where(F.col("qty").isNotNull())
    return scoped.select("regionid", "product", "yearweek",
                         capped(F.col("qty").cast("double"), upper).alias("qty"))


def seasonality_by_level(sales: DataFrame, products: Sequence[str] = DEFAULT_PRODUCTS,
                         min_year: int = 2015, upper: float = 9999999,
                         on_invalid: str = "drop") -> DataFrame:
    """Level seasonality index: ``regionid, product, week, avg_ratio``.

    ``ratio = qty / level`` where ``level`` is the series mean rounded with
    halves up; ``avg_ratio`` is the mean ratio per week of year, taken to 10
    places and rounded to 2 with halves away from zero. The level is
    constant per series, so the mean ratio of a week group equals the
    group's mean quantity over the level: the job needs only a partially
    combined weekly aggregate and a window over at most 53 rows per series.
    """
    rows = level_rows(sales, products, min_year, upper, on_invalid)
    weekly = rows.groupBy(*SERIES, week_text("yearweek").alias("week")).agg(
        F.sum("qty").alias("sum_q"), F.count(F.lit(1)).alias("n"),
        F.sum(F.col("qty").cast(QTY)).alias("exact"))
    g = Window.partitionBy(*SERIES)
    level = mean_ties_up(F.sum("exact").over(g), F.sum("n").over(g))
    ratio = safe_ratio(F.col("sum_q") / F.col("n"), level)
    return weekly.select(*SERIES, "week", round_half_away(ratio, 2).alias("avg_ratio"))


def level_detail_rows(sales: DataFrame, products: Sequence[str] = DEFAULT_PRODUCTS,
                      min_year: int = 2015, upper: float = 9999999) -> DataFrame:
    """One row per row in scope: ``regionid, product, yearweek, qty,
    avg_qty`` (the rounded series mean) and ``ratio`` (null when it is 0)."""
    out = with_level_ratio(level_rows(sales, products, min_year, upper), SERIES, "qty")
    return out.select("regionid", "product", "yearweek", "qty", "avg_qty", "ratio")


def compare_indices(trend: DataFrame, level: DataFrame) -> DataFrame:
    """Pair the two indices on region, product and week; a side missing the
    triple gives null, and ``diff = trend_ratio - level_ratio``."""
    t = trend.select(*SERIES, "week", F.col("avg_ratio").alias("trend_ratio"))
    lv = level.select(*SERIES, "week", F.col("avg_ratio").alias("level_ratio"))
    out = t.join(lv, [*SERIES, "week"], "full_outer")
    return out.select(*SERIES, "week", "trend_ratio", "level_ratio",
                      (F.col("trend_ratio") - F.col("level_ratio")).alias("diff"))


# --- jobs over a folder of tables --------------------------------------------

def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weekly_volume")


def trend_seasonality(spark: SparkSession, tables_dir: str,
                      products: Sequence[str] = DEFAULT_PRODUCTS, upper: float = 700000,
                      order: int = 17, on_short: str = "drop",
                      on_invalid: str = "drop") -> DataFrame:
    """Trend seasonality index of the chosen products."""
    return seasonality_by_trend(_sales(spark, tables_dir), products, upper, order, on_short,
                                on_invalid)


def trend_seasonality_all_products(spark: SparkSession, tables_dir: str, upper: float = 700000,
                                   order: int = 17) -> DataFrame:
    """Trend seasonality index of every product, ids taken as stored."""
    return seasonality_by_trend(_sales(spark, tables_dir), None, upper, order, "drop")


def trend_seasonality_detail(spark: SparkSession, tables_dir: str,
                             products: Sequence[str] = DEFAULT_PRODUCTS,
                             upper: float = 700000, order: int = 17) -> DataFrame:
    """Per-row volume, moving average and ratio behind the trend index."""
    return trend_detail_rows(_sales(spark, tables_dir), products, upper, order, "drop")


def deseasonalized_volume(spark: SparkSession, tables_dir: str, upper: float = 700000,
                          order: int = 17) -> DataFrame:
    """Seasonally adjusted weekly volume of every product."""
    return deseasonalize(_sales(spark, tables_dir), upper, order)


def level_seasonality(spark: SparkSession, tables_dir: str,
                      products: Sequence[str] = DEFAULT_PRODUCTS, min_year: int = 2015,
                      upper: float = 9999999, on_invalid: str = "drop") -> DataFrame:
    """Level seasonality index of the chosen products."""
    return seasonality_by_level(_sales(spark, tables_dir), products, min_year, upper,
                                on_invalid)


def level_seasonality_detail(spark: SparkSession, tables_dir: str,
                             products: Sequence[str] = DEFAULT_PRODUCTS, min_year: int = 2015,
                             upper: float = 9999999) -> DataFrame:
    """Per-row quantity, rounded series mean and ratio behind the level index."""
    return level_detail_rows(_sales(spark, tables_dir), products, min_year, upper)


def seasonality_index_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend and level indices side by side, with their difference."""
    sales = _sales(spark, tables_dir)
    return compare_indices(seasonality_by_trend(sales), seasonality_by_level(sales))


# --- the same results in plain SQL, for testing -------------------------------

_TREND_SQL = """
WITH kept AS (
  SELECT regionid, product, yearweek,
         CASE WHEN CAST(qty AS DOUBLE) > 700000 THEN 700000.0 ELSE CAST(qty AS DOUBLE) END AS volume
  FROM weekly_volume
  WHERE {products} AND regexp_full_match(yearweek, '[0-9]{{6}}')
    AND CAST(substr(yearweek, 5, 2) AS INT) <= 52 AND qty IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY regionid, product) AS n FROM kept),
detail AS (
  SELECT regionid, product, yearweek, substr(yearweek, 5, 2) AS week, volume,
         avg(volume) OVER (PARTITION BY regionid, product ORDER BY yearweek, volume
                           ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma
  FROM sized WHERE n >= 17),
rated AS (SELECT *, CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END AS ratio FROM detail)
"""
_TREND_INDEX = """
SELECT regionid, product, week, avg(volume) AS avg_volume, avg(ma) AS avg_ma, avg(ratio) AS avg_ratio
FROM rated GROUP BY regionid, product, week
"""
TWO_PRODUCTS = "product IN ('PRODUCT1', 'PRODUCT2')"
TREND_SEASONALITY_SQL = _TREND_SQL.format(products=TWO_PRODUCTS) + _TREND_INDEX
ALL_TREND_ROWS_SQL = _TREND_SQL.format(products="product IS NOT NULL")
TREND_SEASONALITY_ALL_PRODUCTS_SQL = ALL_TREND_ROWS_SQL + _TREND_INDEX
TREND_SEASONALITY_DETAIL_SQL = (_TREND_SQL.format(products=TWO_PRODUCTS)
                                + "SELECT regionid, product, yearweek, week, volume, ma, ratio "
                                  "FROM rated")
DESEASONALIZED_VOLUME_SQL = ALL_TREND_ROWS_SQL + """
, idx AS (SELECT *, avg(ratio) OVER (PARTITION BY regionid, product, week) AS index FROM rated)
SELECT regionid, product, yearweek, volume, index, volume / NULLIF(index, 0) AS adjusted FROM idx
"""

_LEVEL_SQL = """
WITH kept AS (
  SELECT regionid, product, yearweek,
         CASE WHEN CAST(qty AS DOUBLE) > 9999999 THEN 9999999.0 ELSE CAST(qty AS DOUBLE) END AS qty
  FROM weekly_volume
  WHERE product IN ('PRODUCT1', 'PRODUCT2') AND regexp_full_match(yearweek, '[0-9]{6}')
    AND CAST(substr(yearweek, 1, 4) AS INT) >= 2015 AND CAST(substr(yearweek, 5, 2) AS INT) <= 52
    AND qty IS NOT NULL),
m AS (SELECT *, avg(qty) OVER (PARTITION BY regionid, product) AS mean FROM kept),
lv AS (SELECT *, floor(mean) + CASE WHEN mean - floor(mean) >= 0.5 THEN 1 ELSE 0 END AS avg_qty FROM m),
rated AS (SELECT regionid, product, yearweek, qty, CAST(avg_qty AS DOUBLE) AS avg_qty,
                 qty / NULLIF(avg_qty, 0) AS ratio FROM lv)
"""
LEVEL_SEASONALITY_DETAIL_SQL = _LEVEL_SQL + "SELECT * FROM rated"
LEVEL_SEASONALITY_SQL = _LEVEL_SQL + """
SELECT regionid, product, substr(yearweek, 5, 2) AS week,
       CAST(round(CAST(avg(ratio) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_ratio
FROM rated GROUP BY regionid, product, substr(yearweek, 5, 2)
"""
SEASONALITY_INDEX_COMPARISON_SQL = f"""
WITH t AS ({TREND_SEASONALITY_SQL}), l AS ({LEVEL_SEASONALITY_SQL})
SELECT coalesce(t.regionid, l.regionid) AS regionid, coalesce(t.product, l.product) AS product,
       coalesce(t.week, l.week) AS week, t.avg_ratio AS trend_ratio, l.avg_ratio AS level_ratio,
       t.avg_ratio - l.avg_ratio AS diff
FROM t FULL OUTER JOIN l ON t.regionid = l.regionid AND t.product = l.product AND t.week = l.week
"""


def peak_weeks(index: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` weeks of highest index per region and product, ranked 1..top
    (ties by the earlier week). The index has at most 53 rows per series, so
    the ranking window is small whatever the size of the sales table."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("avg_ratio").desc(), F.col("week").asc())
    ranked = index.select(*SERIES, "week", "avg_ratio", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= top)


def seasonal_peak_weeks(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """Peak weeks of every product and region by the trend index, for
    planning stock ahead of the season."""
    return peak_weeks(seasonality_by_trend(_sales(spark, tables_dir), None), top)


SEASONAL_PEAK_WEEKS_SQL = f"""
WITH t AS ({TREND_SEASONALITY_ALL_PRODUCTS_SQL}),
r AS (SELECT regionid, product, week, avg_ratio,
             row_number() OVER (PARTITION BY regionid, product ORDER BY avg_ratio DESC, week) AS rank
      FROM t)
SELECT * FROM r WHERE rank <= 3
"""
