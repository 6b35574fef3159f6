"""What to expect of each series: a seasonal forecast and its accuracy, weeks
that depart from what was expected, and growth on a like-for-like basis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.keys import ascii_upper
from weekwise.functions.numeric import capped, safe_ratio
from weekwise.functions.periods import regular_week, week_text, year_text
from weekwise.operators.quality import dedupe_by_key
from weekwise.operators.series import compress_runs, repeat_rows, runs_by_series, spread
from weekwise.plans.seasonality import (
    ALL_TREND_ROWS_SQL,
    SERIES,
    TREND_SEASONALITY_ALL_PRODUCTS_SQL,
    trend_entries,
    trend_profile,
    trend_rows,
)
from weekwise.sources.tables import read_table

#: Differences below this are rounding of sums of doubles.
NOISE = 0.000001


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weekly_volume")


# --- seasonal forecast --------------------------------------------------------

def forecast_volume(sales: DataFrame, year: int = 2019, upper: float = 700000) -> DataFrame:
    """Forecast weeks 01 to 52 of ``year`` for every series sold the year before.

    ``level`` is the series' mean volume in the year before, ``index`` how far
    the week of year is above or below the series' mean over all earlier years
    (1 for a week never sold, or a mean of 0), and ``forecast`` their product.
    Rows are shuffled once, by series; a task keeps 53 sums of each at most.
    """
    recent = F.when(year_text("yearweek") == str(year - 1), F.col("volume"))
    weekly = (spread(trend_rows(sales, None, upper).where(year_text("yearweek") < str(year)), *SERIES)
              .groupBy(*SERIES, week_text("yearweek").alias("week"))
              .agg(F.sum("volume").alias("total"), F.count("volume").alias("n"),
                   F.sum(recent).alias("recent"), F.count(recent).alias("n_recent")))
    mean = F.sum("total") / F.sum("n")
    by_week = F.map_from_entries(F.collect_list(F.struct("week", F.col("total") / F.col("n"))))
    series = (weekly.groupBy(*SERIES)
              .agg(F.try_divide(F.sum("recent"), F.sum("n_recent")).alias("level"),
                   mean.alias("mean"), by_week.alias("by_week"))
              .where(F.col("level").isNotNull()))
    weeks = F.transform(F.sequence(F.lit(1), F.lit(52)), lambda w: F.lpad(w.cast("string"), 2, "0"))
    index = F.coalesce(safe_ratio(F.try_element_at("by_week", F.col("week")), "mean"), F.lit(1.0))
    return (series.withColumn("week", F.explode(weeks))
            .select(*SERIES, F.concat(F.lit(str(year)), "week").alias("yearweek"), "level",
                    index.alias("index"), (F.col("level") * index).alias("forecast")))


def seasonal_volume_forecast(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """Weekly volume expected of each region and product in the coming year."""
    return forecast_volume(_sales(spark, tables_dir), year)


def _forecast_sql(year: int) -> str:
    return f"""
WITH r AS (SELECT regionid, product, substr(yearweek, 1, 4) AS year, substr(yearweek, 5, 2) AS week,
                  least(CAST(qty AS DOUBLE), 700000) AS volume
           FROM weekly_volume
           WHERE regexp_full_match(yearweek, '[0-9]{{6}}') AND substr(yearweek, 1, 4) < '{year}'
             AND CAST(substr(yearweek, 5, 2) AS INT) <= 52 AND qty IS NOT NULL AND product IS NOT NULL),
s AS (SELECT regionid, product, avg(volume) AS mean, avg(volume) FILTER (year = '{year - 1}') AS level
      FROM r GROUP BY ALL),
i AS (SELECT regionid, product, week, avg(volume / NULLIF(mean, 0)) AS index
      FROM r JOIN s USING (regionid, product) GROUP BY ALL),
w AS (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS week FROM range(1, 53)),
f AS (SELECT regionid, product, '{year}' || week AS yearweek, level, coalesce(index, 1) AS index,
             level * coalesce(index, 1) AS forecast
      FROM s CROSS JOIN w LEFT JOIN i USING (regionid, product, week) WHERE level IS NOT NULL)
"""


SEASONAL_VOLUME_FORECAST_SQL = _forecast_sql(2019) + "SELECT * FROM f"


def forecast_errors(sales: DataFrame, year: int = 2018, upper: float = 700000) -> DataFrame:
    """Errors per product of the forecast of ``year``, which only earlier rows
    shape, against that year's sales; ``flat_*`` are those of the level alone.
    Repeated rows count each time but are collapsed before the join."""
    rows = sales.where((year_text("yearweek") == str(year)) & F.col("qty").isNotNull()).select(
        *SERIES, "yearweek", capped(F.col("qty").cast("double"), upper).alias("actual"))
    actual = compress_runs(rows, SERIES, ["yearweek", "actual"]).withColumnRenamed("m", "n")
    pairs = actual.join(forecast_volume(sales, year, upper), [*SERIES, "yearweek"])

    def mean(error):
        return F.sum(F.col("n") * error) / F.sum("n")

    off, flat = F.col("actual") - F.col("forecast"), F.col("actual") - F.col("level")
    return pairs.groupBy("product").agg(
        F.sum("n").alias("n_rows"), mean(F.abs(off)).alias("mae"), F.sqrt(mean(off * off)).alias("rmse"),
        mean(F.abs(flat)).alias("flat_mae"), F.sqrt(mean(flat * flat)).alias("flat_rmse"))


def seasonal_forecast_accuracy(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    """How well the seasonal forecast would have done in a past year."""
    return forecast_errors(_sales(spark, tables_dir), year)


SEASONAL_FORECAST_ACCURACY_SQL = _forecast_sql(2018) + """,
a AS (SELECT f.*, least(CAST(qty AS DOUBLE), 700000) AS actual
      FROM weekly_volume JOIN f USING (regionid, product, yearweek) WHERE qty IS NOT NULL)
SELECT product, count(*) AS n_rows, avg(abs(actual - forecast)) AS mae,
       sqrt(avg((actual - forecast) ** 2)) AS rmse, avg(abs(actual - level)) AS flat_mae,
       sqrt(avg((actual - level) ** 2)) AS flat_rmse
FROM a GROUP BY product
"""


# --- new listings -------------------------------------------------------------

def forecast_new_listings(sales: DataFrame, year: int = 2019, upper: float = 700000,
                          order: int = 17) -> DataFrame:
    """Forecast weeks 01 to 52 of ``year`` for series still sold the year before that
    have fewer than ``order`` rows, too few for a trend index of their own.

    Their ``season`` is the product's mean index over the regions that have one, or
    that of all products for a week in which it has none, or 1. ``level`` is the
    series' volume over the season of the weeks it was sold in, so a product listed
    just before its peak isn't taken for a strong seller. Products are compared
    without blanks around them and in upper case. Their rows come from the same
    shuffle as those of the moving average.
    """
    product = ascii_upper(F.trim("product"))
    rows = trend_rows(sales.withColumn("product", product), None, upper).where(year_text("yearweek") < str(year))
    index = (trend_profile(trend_entries(rows, order)).groupBy("product", "week")
             .agg(F.sum("avg_ratio").alias("total"), F.count("*").alias("n")))
    of_product = index.select("product", "week", (F.col("total") / F.col("n")).alias("own"))
    of_all = index.groupBy("week").agg((F.sum("total") / F.sum("n")).alias("common"))

    short = (runs_by_series(rows, SERIES, ["yearweek", "volume"])
             .withColumn("n", F.sum("m").over(Window.partitionBy(*SERIES))).where(F.col("n") < order))
    new = (short.groupBy(*SERIES, week_text("yearweek").alias("week"))
           .agg(F.sum(F.col("m") * F.col("volume")).alias("volume"), F.sum("m").alias("n"),
                F.max(year_text("yearweek")).alias("last"))
           .groupBy(*SERIES)
           .agg(F.sum("volume").alias("volume"), F.max("last").alias("last"),
                F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("sold"))
           .where(F.col("last") == str(year - 1)))
    weeks = F.transform(F.sequence(F.lit(0), F.lit(52)), lambda w: F.lpad(w.cast("string"), 2, "0"))
    sold = F.coalesce(F.try_element_at("sold", F.col("week")), F.lit(0))
    level = safe_ratio(F.col("volume"), F.sum(sold * F.col("season")).over(Window.partitionBy(*SERIES)))
    return (new.withColumn("week", F.explode(weeks))
            .join(of_product, ["product", "week"], "left").join(of_all, "week", "left")
            .withColumn("season", F.coalesce("own", "common", F.lit(1.0)))
            .withColumn("level", level).where("week > '00'")
            .select(*SERIES, F.concat(F.lit(str(year)), "week").alias("yearweek"), "level", "season",
                    (F.col("level") * F.col("season")).alias("forecast")))


def new_listing_forecast(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """Weekly volume expected in the coming year of what was listed only lately."""
    return forecast_new_listings(_sales(spark, tables_dir), year)


NEW_LISTING_FORECAST_SQL = f"""
WITH named AS (SELECT regionid, upper(trim(product)) AS product, yearweek, qty FROM weekly_volume
               WHERE substr(yearweek, 1, 4) < '2019'),
i AS ({TREND_SEASONALITY_ALL_PRODUCTS_SQL.replace("weekly_volume", "named")}),
k AS (SELECT regionid, product, yearweek, substr(yearweek, 5, 2) AS week,
             least(CAST(qty AS DOUBLE), 700000) AS volume
      FROM named WHERE product IS NOT NULL AND qty IS NOT NULL AND regexp_full_match(yearweek, '[0-9]{{6}}')
        AND CAST(substr(yearweek, 5, 2) AS INT) <= 52
      WINDOW s AS (PARTITION BY regionid, product)
      QUALIFY count(*) OVER s < 17 AND count(*) FILTER (yearweek LIKE '2018%') OVER s > 0),
w AS (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS week FROM range(53)),
season AS (
  SELECT product, week, coalesce((SELECT avg(avg_ratio) FROM i WHERE i.product = p.product AND i.week = w.week),
                                 (SELECT avg(avg_ratio) FROM i WHERE i.week = w.week), 1) AS season
  FROM (SELECT DISTINCT product FROM k) p CROSS JOIN w),
l AS (SELECT regionid, product, sum(volume) / NULLIF(sum(season), 0) AS level
      FROM k JOIN season USING (product, week) GROUP BY ALL)
SELECT regionid, product, '2019' || week AS yearweek, level, season, level * season AS forecast
FROM l JOIN season USING (product) WHERE week > '00'
"""


# --- unusual weeks ------------------------------------------------------------

def unusual_weeks(sales: DataFrame, spreads: float = 3, upper: float = 700000,
                  order: int = 17) -> DataFrame:
    """Rows more than ``spreads`` standard deviations away from what trend and
    season lead one to expect: the moving average times the trend index of that
    week of year. All windows share the partitioning of the moving average, and
    copies of a row are only written out after the filter."""
    week, series = Window.partitionBy(*SERIES, "week"), Window.partitionBy(*SERIES)

    def total(value, window):
        return F.sum(F.col("w") * value).over(window)

    entries = trend_entries(trend_rows(sales, None, upper), order)
    rows = F.sum("w").over(series)
    residual = F.col("volume") - F.col("expected")
    judged = (entries
              .withColumn("expected", F.col("ma") * total(F.col("ratio"), week) / F.sum("w").over(week))
              .withColumn("residual", F.when(F.abs(residual) < NOISE, 0.0).otherwise(residual))
              .withColumn("_off", F.col("residual") - total(F.col("residual"), series) / rows)
              .withColumn("spread", F.sqrt(F.try_divide(total(F.col("_off") * F.col("_off"), series), rows - 1)))
              .where(F.abs("residual") > spreads * F.col("spread")))
    return repeat_rows(judged, "w", "_copy").select(
        *SERIES, "yearweek", "volume", "expected", "residual", "spread")


def unusual_sales_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales weeks to check for wrong deliveries or stock-outs."""
    return unusual_weeks(_sales(spark, tables_dir))


UNUSUAL_SALES_WEEKS_SQL = ALL_TREND_ROWS_SQL + """
, e AS (SELECT *, ma * avg(ratio) OVER (PARTITION BY regionid, product, week) AS expected FROM rated),
r AS (SELECT *, CASE WHEN abs(volume - expected) < 0.000001 THEN 0 ELSE volume - expected END AS residual FROM e),
s AS (SELECT *, stddev_samp(residual) OVER (PARTITION BY regionid, product) AS spread FROM r)
SELECT regionid, product, yearweek, volume, expected, residual, spread FROM s WHERE abs(residual) > 3 * spread
"""


# --- growth -------------------------------------------------------------------

def growth(sales: DataFrame) -> DataFrame:
    """Yearly growth per product over the regions and weeks sold in both years.

    Exact repeats count once, and weeks with conflicting quantities not at all.
    """
    rows = dedupe_by_key(sales).where(
        F.col("product").isNotNull() & F.col("qty").isNotNull() & regular_week("yearweek", 52, 1))
    year = year_text("yearweek").cast("int")
    same_week = Window.partitionBy(*SERIES, week_text("yearweek")).orderBy("yearweek")
    paired = (rows.withColumn("prior", F.when(F.lag(year).over(same_week) == year - 1,
                                              F.lag("qty").over(same_week)))
              .where("prior IS NOT NULL"))
    return (paired.groupBy("product", year_text("yearweek").alias("year"))
            .agg(F.count("*").alias("n_weeks"), F.sum("qty").alias("qty"), F.sum("prior").alias("prior_qty"))
            .withColumn("growth", safe_ratio("qty", "prior_qty")))


def like_for_like_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each product that new or ended series do not distort."""
    return growth(_sales(spark, tables_dir))


LIKE_FOR_LIKE_GROWTH_SQL = """
WITH d AS (SELECT regionid, product, yearweek, CAST(max(qty) AS DOUBLE) AS qty
           FROM weekly_volume
           WHERE regexp_full_match(yearweek, '[0-9]{6}') AND product IS NOT NULL
             AND CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND 52
           GROUP BY ALL HAVING count(DISTINCT qty) = 1 AND count(qty) = count(*))
SELECT a.product, substr(a.yearweek, 1, 4) AS year, count(*) AS n_weeks, sum(a.qty) AS qty,
       sum(b.qty) AS prior_qty, sum(a.qty) / NULLIF(sum(b.qty), 0) AS growth
FROM d a JOIN d b ON a.regionid = b.regionid AND a.product = b.product
     AND CAST(a.yearweek AS INT) = CAST(b.yearweek AS INT) + 100
GROUP BY ALL
"""
