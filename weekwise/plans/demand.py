"""Demand of single regions and items: a forecast from each one's own history, and
how strongly sales respond to a discount.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.numeric import safe_ratio
from weekwise.functions.periods import week_text
from weekwise.sources.tables import read_table

ITEM = ["regionid", "item"]
#: Smaller responses are rounding of sums of doubles.
NOISE = 0.000001


# --- forecast -----------------------------------------------------------------

def forecast_items(promo: DataFrame, first: str = "201501", cutoff: str = "201630",
                   last: str = "201652") -> DataFrame:
    """Predict the weeks after ``cutoff`` up to ``last`` from those since ``first``.

    A prediction is the level of the region's item, times the lift of its discount
    (in steps of 5%) and kind of holiday, times the season of the product in that week
    of the year. Lifts and seasons are averages of sales relative to the item's mean,
    so large regions don't drown small ones. An item that the region has not sold yet
    takes the level of its product, or else of the product group, or else 0.
    """
    known = F.coalesce(F.round(F.col("pro_percent") * 20).cast("int"), F.lit(-1))
    holiday = F.concat(F.coalesce(F.upper("holiday"), F.lit("N")), F.coalesce("hclus", F.lit("")))
    rows = promo.where(F.col("yearweek").between(first, last)).withColumns(
        {"_discount": known, "_holiday": holiday, "_week": week_text("yearweek")})
    occasion, season = ["_discount", "_holiday"], ["product", "_week"]
    cells = (rows.where((F.col("yearweek") <= cutoff) & F.col("qty").isNotNull())
             .groupBy(*ITEM, "productgroup", *season, *occasion)
             .agg(F.sum("qty").cast("double").alias("sold"), F.count("*").alias("n")))
    item = Window.partitionBy(*ITEM)
    cells = cells.withColumn("relative", safe_ratio(F.col("sold") * F.sum("n").over(item), F.sum("sold").over(item)))

    def ratio(value: str, expected, name: str):
        return safe_ratio(F.sum(value), F.sum(F.when(F.col(value).isNotNull(), F.col("n") * expected))).alias(name)

    lifts = cells.groupBy(*occasion).agg(ratio("relative", F.lit(1.0), "_lift"))
    lift, by_season = F.coalesce("_lift", F.lit(1.0)), F.coalesce("_season", F.lit(1.0))
    cells = cells.join(lifts, occasion, "left")
    seasons = cells.groupBy(*season).agg(ratio("relative", lift, "_season"))
    cells = cells.join(seasons, season, "left")

    def level(keys: list[str], name: str) -> DataFrame:
        return cells.groupBy(*keys).agg(ratio("sold", lift * by_season, name))

    base = F.coalesce("_own", "_product", "_group", F.lit(0.0))
    return (rows.where(F.col("yearweek") > cutoff)
            .join(lifts, occasion, "left").join(seasons, season, "left")
            .join(level(ITEM, "_own"), ITEM, "left")
            .join(level(["product"], "_product"), "product", "left")
            .join(level(["productgroup"], "_group"), "productgroup", "left")
            .select("regionid", "productgroup", "product", "item", "yearweek", F.col("qty").cast("double").alias("qty"),
                    (base * lift * by_season).alias("prediction")))


def series_demand_forecast(spark: SparkSession, tables_dir: str, first: str = "201501", cutoff: str = "201630",
                           last: str = "201652") -> DataFrame:
    """Forecast demand per region and item from its own history, promotions and holidays."""
    return forecast_items(read_table(spark, tables_dir, "promo_weekly"), first, cutoff, last)


# --- response to discounts ----------------------------------------------------

SYSTEM = ("product string, n_rows bigint, n_series bigint, weeks array<string>, matrix array<double>, "
          "x array<double>, y array<double>, xx double, xy double, size double")
PART_SERIES, MOST_PARTS = 10_000, 64


class _System:
    """Normal equations of one product's week constants, with those of its series
    eliminated: as many rows and columns as there are weeks, for any number of sales."""

    def __init__(self) -> None:
        self.at: dict[str, int] = {}
        self.matrix, self.x, self.y = np.zeros((0, 0)), np.zeros(0), np.zeros(0)
        self.rows = self.series = 0
        self.xx = self.xy = self.size = 0.0

    def places(self, weeks) -> list[int]:
        found = [self.at.setdefault(week, len(self.at)) for week in weeks]
        more = len(self.at) - len(self.x)
        if more:
            self.matrix = np.pad(self.matrix, (0, more))
            self.x, self.y = np.pad(self.x, (0, more)), np.pad(self.y, (0, more))
        return found

    def add(self, at: list[int], matrix, x, y, totals) -> None:
        self.matrix[np.ix_(at, at)] += matrix
        self.x[at] += x
        self.y[at] += y
        rows, series, xx, xy, size = totals
        self.rows, self.series = self.rows + int(rows), self.series + int(series)
        self.xx, self.xy, self.size = self.xx + xx, self.xy + xy, self.size + size

    def add_series(self, weeks: list[str], n, x, y, xx: float, xy: float) -> None:
        rows = n.sum()
        self.add(self.places(weeks), np.diag(n) - np.outer(n, n) / rows,
                 x - n * x.sum() / rows, y - n * y.sum() / rows,
                 (rows, 1, xx - x.sum() ** 2 / rows, xy - x.sum() * y.sum() / rows, xx))

    def response(self) -> float | None:
        """The coefficient of x once all constants are taken out of x and y."""
        weeks = np.linalg.lstsq(self.matrix, np.column_stack([self.x, self.y]), rcond=1e-10)[0]
        left = self.xx - self.x @ weeks[:, 0]
        if left <= 1e-10 * self.size:
            return None
        found = float((self.xy - self.x @ weeks[:, 1]) / left)
        return 0.0 if abs(found) < NOISE else found


def _sum_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One system for each run of series of the same product. Weeks stay in Arrow
    columns until their series is added, as objects they would take many times the memory."""
    def row(product, s: _System) -> pa.RecordBatch:
        values = [product, s.rows, s.series, list(s.at), s.matrix.ravel(), s.x, s.y, s.xx, s.xy, s.size]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values],
                                          [field.split()[0] for field in SYSTEM.split(", ")])

    product, system = None, None
    for batch in batches:
        weeks = batch["weeks"].flatten()
        names = weeks.field("yearweek")
        n, x, y = (weeks.field(c).to_numpy(zero_copy_only=False) for c in ("n", "x", "y"))
        ends = np.cumsum(pc.list_value_length(batch["weeks"]).to_numpy()).tolist()
        totals = (batch[c].to_pylist() for c in ("product", "xx", "xy"))
        for start, end, own, xx, xy in zip([0, *ends], ends, *totals, strict=False):
            if system is None or own != product:
                if system is not None:
                    yield row(product, system)
                product, system = own, _System()
            system.add_series(names[start:end].to_pylist(), n[start:end], x[start:end], y[start:end], xx, xy)
    if system is not None:
        yield row(product, system)


def _solve(parts: pd.DataFrame) -> pd.DataFrame:
    system = _System()
    for p in parts.itertuples():
        size = len(p.weeks)
        system.add(system.places(p.weeks), np.reshape(p.matrix, (size, size)), p.x, p.y,
                   (p.n_rows, p.n_series, p.xx, p.xy, p.size))
    return pd.DataFrame({"product": [parts["product"].iloc[0]], "n_rows": [system.rows], "n_series": [system.series],
                         "response": pd.array([system.response()], "Float64")})


def respond(promo: DataFrame) -> DataFrame:
    """By how much the logarithm of a product's sales rises with the share taken off
    its price: with a response of 2, 10% off sell about 22% more.

    Least squares with one constant for each region and item and one for each week, so
    neither the size of a region nor the season counts as an effect of discounts. The
    response is null where discounts never differ within both. Only rows with a
    quantity above 0 and a discount count. Tasks add up systems of equations of the
    size of the calendar; a product of very many regions is added up by several.
    """
    x, y = F.col("pro_percent").cast("double"), F.ln(F.col("qty").cast("double"))
    used = promo.where((F.col("qty") > 0) & F.col("pro_percent").isNotNull())
    cells = used.groupBy("product", *ITEM, "yearweek").agg(
        F.count("*").cast("double").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    series = cells.groupBy("product", *ITEM).agg(
        F.collect_list(F.struct("yearweek", "n", "x", "y")).alias("weeks"),
        F.sum("xx").alias("xx"), F.sum("xy").alias("xy"))
    parts = series.groupBy("product").agg(
        F.least(F.ceil(F.count("*") / PART_SERIES), F.lit(MOST_PARTS)).alias("parts"))
    spread = series.join(parts, "product").withColumn("part", F.pmod(F.xxhash64(*ITEM), "parts"))
    systems = (spread.repartition("product", "part").sortWithinPartitions("product", "part")
               .select("product", "weeks", "xx", "xy").mapInArrow(_sum_series, SYSTEM))
    return systems.groupBy("product").applyInPandas(
        _solve, "product string, n_rows bigint, n_series bigint, response double")


def discount_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each product's sales respond to the depth of its discount."""
    return respond(read_table(spark, tables_dir, "promo_weekly"))
