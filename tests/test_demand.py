"""Item forecasts against the mean of each item, and discount responses against
least squares over all constants at once."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekwise.plans import demand

SCHEMA = ("regionid string, productgroup string, product string, item string, yearweek string, "
          "qty decimal(38,10), holiday string, hclus string, promotion string, pro_percent decimal(38,10)")


def row(region, product, week, qty, percent=0.0, item=None):
    return (region, "G", product, item or f"{product}-6PK", week, None if qty is None else Decimal(str(qty)),
            "N", "0", "N", None if percent is None else Decimal(str(percent)))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean_of_each_item(spark, data_dir, folder):
    promo = spark.read.parquet(f"{data_dir}/{folder}/promo_weekly.parquet")
    out = demand.series_demand_forecast(spark, f"{data_dir}/{folder}")
    assert out.count() == promo.where("yearweek > '201630' AND yearweek <= '201652'").count()
    assert out.where("prediction IS NULL OR isnan(prediction)").count() == 0
    means = (promo.where("yearweek BETWEEN '201501' AND '201630'").groupBy("regionid", "item")
             .agg(F.avg("qty").cast("double").alias("mean")).where("mean IS NOT NULL"))
    own, mean = out.join(means, ["regionid", "item"]).where("qty IS NOT NULL").select(
        F.avg(F.abs(F.col("qty") - F.col("prediction"))), F.avg(F.abs(F.col("qty") - F.col("mean")))).first()
    assert own <= 0.8 * mean


def test_forecast_of_unknown_items_and_later_quantities(spark):
    past = [row("R1", "P1", f"2015{w:02}", 10) for w in range(1, 53)]
    other_group = ("R2", "H", *row("R2", "P3", "201641", 1)[2:])
    later = [row("R1", "P1", "201640", 99), row("R1", "P1", "201640", None), row("R2", "P1", "201640", 1),
             row("R2", "P2", "201641", 1, None), other_group]
    out = demand.forecast_items(spark.createDataFrame(past + later, SCHEMA)).collect()
    assert sorted(r["prediction"] for r in out) == pytest.approx([0, 10, 10, 10, 10])


def least_squares(rows):
    used = [(r[0], r[3], r[4], math.log(r[5]), float(r[9])) for r in rows if r[5] and r[5] > 0 and r[9] is not None]
    series, weeks = sorted({u[:2] for u in used}), sorted({u[2] for u in used})
    a = np.zeros((len(used), len(series) + len(weeks)))
    for i, u in enumerate(used):
        a[i, series.index(u[:2])] = a[i, len(series) + weeks.index(u[2])] = 1
    x, y = np.array([u[4] for u in used]), np.array([u[3] for u in used])
    rest = x - a @ np.linalg.lstsq(a, x, rcond=None)[0]
    return len(used), len(series), None if rest @ rest < 1e-12 else rest @ y / (rest @ rest)


def test_discount_response_equals_least_squares(spark):
    rnd = random.Random(5)
    rows = []
    for product, effect in (("P1", 2.0), ("P2", -0.5), ("P3", 0.0)):
        for region in range(9):
            for week in rnd.sample(range(1, 53), rnd.randint(1, 30)):
                percent = rnd.choice([0, 0, 0.1, 0.25, None])
                qty = round((region + 1) * 20 * math.exp(effect * (percent or 0)) * (1 + week % 5) * rnd.uniform(0.8, 1.2), 3)
                rows += [row(f"R{region}", product, f"2015{week:02}", qty, percent)] * rnd.choice([1, 1, 3])
    rows += [row("R1", "SAME", f"2015{w:02}", w, 0.1 * (w % 3)) for w in range(1, 9)]  # one region: weeks explain all
    rows += [row("R1", "P1", "201501", 0, 0.1), row("R1", "P1", "201501", None, 0.1), row("R1", "NONE", "201501", -1)]
    got = {r["product"]: r for r in demand.respond(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"P1", "P2", "P3", "SAME"}
    for product, r in got.items():
        n_rows, n_series, response = least_squares([x for x in rows if x[2] == product])
        assert (r["n_rows"], r["n_series"]) == (n_rows, n_series)
        assert r["response"] == (None if response is None else pytest.approx(response, rel=1e-6, abs=1e-6))


def test_products_in_several_parts_give_the_same_response(spark, data_dir, monkeypatch):
    def responses():
        return {r["product"]: (r["n_rows"], r["n_series"], r["response"] and round(r["response"], 9))
                for r in demand.discount_response(spark, f"{data_dir}/sf0.001").collect()}

    whole = responses()
    assert any(response for *_, response in whole.values())
    monkeypatch.setattr(demand, "PART_SERIES", 3)
    assert responses() == whole
