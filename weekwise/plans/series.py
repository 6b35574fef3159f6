"""Per-series statistics and windows over the weekly sales fact.

A series is one region and product; a null product is a series of its own.
Rows used here have a six-digit period whose week is at most 52.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.keys import series_key
from weekwise.functions.numeric import capped, safe_ratio
from weekwise.functions.periods import is_six_digits, regular_week
from weekwise.operators import aggregates as A
from weekwise.operators import series as W
from weekwise.sources.tables import read_table

SERIES = ("regionid", "product")
REGULAR_SQL = ("regexp_full_match(yearweek, '[0-9]{6}') "
               "AND CAST(substr(yearweek, 5, 2) AS INT) <= 52")


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weekly_volume")


def _regular(spark: SparkSession, tables_dir: str, with_qty: bool = True) -> DataFrame:
    cond = regular_week("yearweek")
    if with_qty:
        cond = F.col("qty").isNotNull() & cond
    return _sales(spark, tables_dir).where(cond)


def series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct region and product series, whatever the period or quantity."""
    return A.series_keys(_sales(spark, tables_dir), SERIES)


SERIES_KEYS_SQL = "SELECT DISTINCT regionid, product FROM weekly_volume"


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, non-null quantities and mean quantity per series."""
    return A.series_summary(_regular(spark, tables_dir, with_qty=False), SERIES, "qty")


SERIES_SUMMARY_SQL = f"""
SELECT regionid, product, count(*) AS n_rows, count(qty) AS n_qty,
       avg(CAST(qty AS DOUBLE)) AS mean_qty
FROM weekly_volume WHERE {REGULAR_SQL} GROUP BY regionid, product
"""


def series_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical weekly level: mean quantity rounded, halves up."""
    return A.series_level(_regular(spark, tables_dir), SERIES, "qty")


SERIES_LEVEL_SQL = f"""
SELECT regionid, product,
       CAST(floor(avg(CAST(qty AS DOUBLE))) + CASE WHEN avg(CAST(qty AS DOUBLE))
            - floor(avg(CAST(qty AS DOUBLE))) >= 0.5 THEN 1 ELSE 0 END AS DOUBLE) AS level
FROM weekly_volume WHERE {REGULAR_SQL} AND qty IS NOT NULL GROUP BY regionid, product
"""


def _capped_rows(spark: SparkSession, tables_dir: str, upper: float, out: str = "q") -> DataFrame:
    return _regular(spark, tables_dir).withColumn(out, capped(F.col("qty").cast("double"), upper))


def series_spread(spark: SparkSession, tables_dir: str, upper: float = 700000) -> DataFrame:
    """Count, mean and sample standard deviation of capped quantity."""
    return A.series_spread(_capped_rows(spark, tables_dir, upper), SERIES, "q")


CAPPED_SQL = "CASE WHEN CAST(qty AS DOUBLE) > 700000 THEN 700000.0 ELSE CAST(qty AS DOUBLE) END"

SERIES_SPREAD_SQL = f"""
SELECT regionid, product, count(*) AS n, avg({CAPPED_SQL}) AS mean,
       stddev_samp({CAPPED_SQL}) AS stddev
FROM weekly_volume WHERE {REGULAR_SQL} AND qty IS NOT NULL GROUP BY regionid, product
"""


def nest_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' rows gathered into one ordered list."""
    return A.nest_series(_regular(spark, tables_dir, with_qty=False), SERIES, "yearweek", "qty")


def series_mean_rows(spark: SparkSession, tables_dir: str, upper: float = 700000) -> DataFrame:
    """Each kept row with its series' mean capped quantity."""
    rows = _capped_rows(spark, tables_dir, upper, "new_qty")
    out = W.with_series_mean(rows, SERIES, "new_qty")
    return out.select(series_key().alias("key"), "regionid", "product", "yearweek",
                      F.col("qty").cast("double").alias("qty"), "new_qty", "series_mean")


SERIES_MEAN_ROWS_SQL = f"""
SELECT regionid || '_' || product AS key, regionid, product, yearweek, CAST(qty AS DOUBLE) AS qty,
       {CAPPED_SQL} AS new_qty,
       avg({CAPPED_SQL}) OVER (PARTITION BY regionid, product) AS series_mean
FROM weekly_volume WHERE {REGULAR_SQL} AND qty IS NOT NULL
"""


def series_mean_ratio(spark: SparkSession, tables_dir: str, upper: float = 700000) -> DataFrame:
    """Each kept row with series size, mean, standard deviation and ratio."""
    out = W.with_mean_ratio(_capped_rows(spark, tables_dir, upper), SERIES, "q")
    return out.select("regionid", "product", "yearweek", "q", "n", "mean", "stddev", "ratio")


SERIES_MEAN_RATIO_SQL = f"""
WITH r AS (SELECT regionid, product, yearweek, {CAPPED_SQL} AS q
           FROM weekly_volume WHERE {REGULAR_SQL} AND qty IS NOT NULL),
s AS (SELECT *, count(*) OVER w AS n, avg(q) OVER w AS mean, stddev_samp(q) OVER w AS stddev
      FROM r WINDOW w AS (PARTITION BY regionid, product))
SELECT regionid, product, yearweek, q, n, mean, stddev, q / NULLIF(mean, 0) AS ratio FROM s
"""


def series_deviation_report(spark: SparkSession, tables_dir: str,
                            upper: float = 700000) -> DataFrame:
    """Per-row series statistics of capped sales with product names.

    A product with ``k`` names repeats each of its rows ``k`` times. That leaves
    the mean as it is and makes the variance follow from ``k``, so statistics
    are taken of the sales alone and the names are joined once.
    """
    master = read_table(spark, tables_dir, "product_master")
    counted = master.groupBy(F.col("product_id").alias("_id")).agg(
        F.collect_list(F.struct("product_name")).alias("names"))
    rows = (W.attach_series_stats(_capped_rows(spark, tables_dir, upper), SERIES, "q")
            .join(counted, F.col("product") == F.col("_id"), "left"))
    copies = F.coalesce(F.size("names"), F.lit(1))
    total = F.col("n") * copies
    squares = F.coalesce(F.col("stddev") * F.col("stddev") * (F.col("n") - 1), F.lit(0.0)) * copies
    out = (rows.withColumn("stddev", F.sqrt(F.try_divide(squares, total - 1)))
           .withColumn("n", total).withColumn("name", F.explode_outer("names")))
    deviation = F.sqrt(F.try_divide(F.pow(F.col("q") - F.col("mean"), 2), F.col("n") - 1))
    return out.select("regionid", "product", "name.product_name", "yearweek", "q", "n", "mean",
                      "stddev", deviation.alias("deviation"), safe_ratio("q", "mean").alias("ratio"))


SERIES_DEVIATION_REPORT_SQL = f"""
WITH r AS (SELECT s.regionid, s.product, m.product_name, s.yearweek, {CAPPED_SQL} AS q
           FROM weekly_volume s LEFT JOIN product_master m ON s.product = m.product_id
           WHERE {REGULAR_SQL.replace('yearweek', 's.yearweek')} AND s.qty IS NOT NULL),
s AS (SELECT *, count(*) OVER w AS n, avg(q) OVER w AS mean, stddev_samp(q) OVER w AS stddev
      FROM r WINDOW w AS (PARTITION BY regionid, product))
SELECT regionid, product, product_name, yearweek, q, n, mean, stddev,
       CASE WHEN n > 1 THEN sqrt((q - mean) * (q - mean) / (n - 1)) END AS deviation,
       q / NULLIF(mean, 0) AS ratio
FROM s
"""


def series_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows numbered from zero per series by period, then quantity."""
    rows = _sales(spark, tables_dir).where(is_six_digits("yearweek")).select(
        "regionid", "product", "yearweek", F.col("qty").cast("double").alias("qty"))
    return W.with_position(rows, SERIES, "yearweek", "qty", start=0)


SERIES_POSITION_SQL = """
SELECT regionid, product, yearweek, CAST(qty AS DOUBLE) AS qty,
       CAST(row_number() OVER (PARTITION BY regionid, product
            ORDER BY yearweek, CAST(qty AS DOUBLE) NULLS FIRST) - 1 AS INT) AS pos
FROM weekly_volume WHERE regexp_full_match(yearweek, '[0-9]{6}')
"""


def _ma_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _regular(spark, tables_dir).select(
        "regionid", "product", "yearweek", F.col("qty").cast("double").alias("x"))


def centred_moving_average(spark: SparkSession, tables_dir: str, order: int = 17) -> DataFrame:
    """Odd-order centred moving average, null where the window is short."""
    return W.moving_average(_ma_rows(spark, tables_dir), SERIES, "yearweek", "x", order,
                            edges="null", on_short="keep")


CENTRED_MOVING_AVERAGE_SQL = f"""
WITH r AS (SELECT regionid, product, yearweek, CAST(qty AS DOUBLE) AS x
           FROM weekly_volume WHERE {REGULAR_SQL} AND qty IS NOT NULL),
p AS (SELECT *, CAST(row_number() OVER w AS INT) AS pos, count(*) OVER (PARTITION BY regionid, product) AS n,
             avg(x) OVER (w ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS a
      FROM r WINDOW w AS (PARTITION BY regionid, product ORDER BY yearweek, x))
SELECT regionid, product, yearweek, x, pos, CASE WHEN pos - 8 >= 1 AND pos + 8 <= n THEN a END AS ma
FROM p
"""


def even_moving_average(spark: SparkSession, tables_dir: str, order: int = 4) -> DataFrame:
    """Even-order centred moving average (two adjacent windows averaged),
    null where the window is short."""
    return W.moving_average(_ma_rows(spark, tables_dir), SERIES, "yearweek", "x", order,
                            edges="null", on_short="keep")


EVEN_MOVING_AVERAGE_SQL = f"""
WITH r AS (SELECT regionid, product, yearweek, CAST(qty AS DOUBLE) AS x
           FROM weekly_volume WHERE {REGULAR_SQL} AND qty IS NOT NULL),
p AS (SELECT *, CAST(row_number() OVER w AS INT) AS pos, count(*) OVER (PARTITION BY regionid, product) AS n,
             avg(x) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS a1,
             avg(x) OVER (w ROWS BETWEEN 1 PRECEDING AND 2 FOLLOWING) AS a2
      FROM r WINDOW w AS (PARTITION BY regionid, product ORDER BY yearweek, x))
SELECT regionid, product, yearweek, x, pos,
       CASE WHEN pos - 2 >= 1 AND pos + 2 <= n THEN (a1 + a2) / 2 END AS ma
FROM p
"""


def short_series(spark: SparkSession, tables_dir: str, order: int = 17) -> DataFrame:
    """Series with fewer kept rows than the moving-average order."""
    rows = _regular(spark, tables_dir).where(F.col("product").isNotNull())
    per = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.min("yearweek").alias("first_week"),
                                     F.max("yearweek").alias("last_week"))
    return per.where(F.col("n_rows") < order)


SHORT_SERIES_SQL = f"""
SELECT regionid, product, count(*) AS n_rows, min(yearweek) AS first_week, max(yearweek) AS last_week
FROM weekly_volume WHERE {REGULAR_SQL} AND qty IS NOT NULL AND product IS NOT NULL
GROUP BY regionid, product HAVING count(*) < 17
"""


def approx_regions_per_product(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of regions selling each product (HyperLogLog++)."""
    rows = _sales(spark, tables_dir).where(F.col("product").isNotNull())
    return A.approx_distinct(rows, ["product"], "regionid", rsd, out="n_regions")


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks missing inside each series between its first and last regular
    week (01-52, 52 slots a year), and the longest run of missing weeks.
    The moving average counts rows, not weeks, so its window silently spans
    such gaps. Weeks are made distinct per series first (combined map-side),
    so the window runs over at most 52 rows a year per series."""
    from pyspark.sql import Window

    rows = _sales(spark, tables_dir).where(
        F.col("qty").isNotNull() & regular_week("yearweek", 52, 1))
    weeks = rows.select(*SERIES, "yearweek").distinct().withColumn(
        "slot", F.substring("yearweek", 1, 4).cast("int") * 52
        + F.substring("yearweek", 5, 2).cast("int") - 1)
    w = Window.partitionBy(*SERIES).orderBy("slot")
    gaps = weeks.withColumn("gap", F.col("slot") - F.lag("slot").over(w) - 1)
    return gaps.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.min("yearweek").alias("first_week"),
        F.max("yearweek").alias("last_week"),
        (F.max("slot") - F.min("slot") + 1 - F.count(F.lit(1))).alias("missing_weeks"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap"),
    )


SERIES_GAP_REPORT_SQL = f"""
WITH w AS (SELECT DISTINCT regionid, product, yearweek,
                  CAST(substr(yearweek, 1, 4) AS INT) * 52 + CAST(substr(yearweek, 5, 2) AS INT) - 1 AS slot
           FROM weekly_volume
           WHERE {REGULAR_SQL} AND CAST(substr(yearweek, 5, 2) AS INT) >= 1 AND qty IS NOT NULL),
g AS (SELECT *, slot - lag(slot) OVER (PARTITION BY regionid, product ORDER BY slot) - 1 AS gap FROM w)
SELECT regionid, product, count(*) AS n_weeks, min(yearweek) AS first_week, max(yearweek) AS last_week,
       max(slot) - min(slot) + 1 - count(*) AS missing_weeks, coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY regionid, product
"""
