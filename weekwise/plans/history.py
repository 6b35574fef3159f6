"""One weekly history per region and product for planning: restatements applied,
and short gaps filled, so that neighbouring rows are neighbouring weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.periods import regular_week, week_number, year_text
from weekwise.plans.feed import drop_replays, with_feed_periods
from weekwise.plans.seasonality import SERIES
from weekwise.sources.tables import read_table
from weekwise.streaming.feed import batch_winners, resolve_latest, restate
from weekwise.streaming.restated import RESTATED_WEEKLY_VOLUME_SQL

#: Smaller quantities are rounding of the line between two weeks.
NOISE = 0.000001


def known_weeks(sales: DataFrame) -> DataFrame:
    """One row per series and week on whose quantity all of its rows agree, with
    the week's number ``at`` on a calendar of 52 weeks a year."""
    rows = sales.where(F.col("product").isNotNull() & regular_week("yearweek", 52, 1))
    at = year_text("yearweek").cast("int") * 52 + week_number("yearweek") - 1
    qty = F.col("qty").cast("double")
    agreed = ((F.count("qty") == F.count("*")) & (F.min(qty) == F.max(qty))
              & (F.abs(F.max(qty)) < float("inf")))  # NaN is above infinity
    return (rows.groupBy(*SERIES, at.alias("at")).agg(F.max(qty).alias("qty"), agreed.alias("agreed"))
            .where("agreed").drop("agreed"))


def fill_gaps(known: DataFrame, longest: int = 8) -> DataFrame:
    """Put weeks on the straight line between two known ones where at most
    ``longest`` are missing. A longer gap stays and starts a new ``stretch``.

    A series reaches a task as one row per week, however many rows it had."""
    series = Window.partitionBy(*SERIES).orderBy("at")
    begins = F.col("at") - F.lag("at").over(series) > longest + 1
    steps = (known.withColumn("begins", F.coalesce(begins.cast("int"), F.lit(1)))
             .withColumn("stretch", F.sum("begins").over(series).cast("int"))
             .withColumn("gap", F.lead("at").over(series) - F.col("at"))
             .withColumn("rise", F.lead("qty").over(series) - F.col("qty")))
    last = F.when(F.col("gap") <= longest + 1, F.col("gap") - 1).otherwise(0)
    step = F.col("step")
    line = F.col("qty") + F.col("rise") * step / F.col("gap")
    week = F.col("at") + step
    return steps.withColumn("step", F.explode(F.sequence(F.lit(0), last))).select(
        *SERIES,
        F.concat(F.lpad(F.floor(week / 52).cast("string"), 4, "0"),
                 F.lpad((week % 52 + 1).cast("string"), 2, "0")).alias("yearweek"),
        "stretch",
        F.when(step == 0, F.col("qty")).when(F.abs(line) < NOISE, 0.0).otherwise(line).alias("qty"),
        (step > 0).alias("filled"))


def planning_history(spark: SparkSession, tables_dir: str, longest: int = 8) -> DataFrame:
    """The weekly sales history that averages and forecasts can count weeks on."""
    messages = drop_replays(with_feed_periods(read_table(spark, tables_dir, "volume_feed")))
    latest = resolve_latest(batch_winners(messages.where("yearweek IS NOT NULL")))
    return fill_gaps(known_weeks(restate(read_table(spark, tables_dir, "weekly_volume"), latest)), longest)


PLANNING_HISTORY_SQL = f"""
WITH k AS (SELECT regionid, product,
                  CAST(substr(yearweek, 1, 4) AS INT) * 52 + CAST(substr(yearweek, 5, 2) AS INT) - 1 AS slot,
                  max(qty) AS qty
           FROM ({RESTATED_WEEKLY_VOLUME_SQL})
           WHERE product IS NOT NULL AND regexp_full_match(yearweek, '[0-9]{{6}}')
             AND CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND 52
           GROUP BY ALL HAVING count(qty) = count(*) AND min(qty) = max(qty) AND isfinite(max(qty))),
n AS (SELECT *, lead(slot) OVER s - slot AS gap, lead(qty) OVER s AS next,
             coalesce(slot - lag(slot) OVER s > 9, true) AS begins
      FROM k WINDOW s AS (PARTITION BY regionid, product ORDER BY slot)),
t AS (SELECT *, sum(begins::INT) OVER (PARTITION BY regionid, product ORDER BY slot) AS stretch FROM n),
e AS (SELECT *, unnest(range(CASE WHEN gap <= 9 THEN gap ELSE 1 END)) AS step FROM t),
v AS (SELECT *, CASE WHEN step = 0 THEN qty ELSE qty + (next - qty) * step / gap END AS line FROM e)
SELECT regionid, product,
       lpad(((slot + step) // 52)::VARCHAR, 4, '0') || lpad(((slot + step) % 52 + 1)::VARCHAR, 2, '0') AS yearweek,
       stretch::INT AS stretch, CASE WHEN step > 0 AND abs(line) < 0.000001 THEN 0 ELSE line END AS qty,
       step > 0 AS filled
FROM v
"""
