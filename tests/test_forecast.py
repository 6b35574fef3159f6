"""Demand models: least squares against numpy, tree leaves as training means,
metrics on fixed predictions, and the laws of the forecast output."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekwise.plans import forecast as M


def grid(spark):
    rows = []
    for week, pct, hol in itertools.product(range(1, 53), [0.0, 0.1, 0.25, 0.5], [0, 1]):
        rows.append((float(week), pct, float(hol), 5 + 2 * week + 100 * pct + 7 * hol))
    return spark.createDataFrame(rows, "week double, pro_percent double, holidaycode double, qty double")


def test_linear_recovers_coefficients(spark):
    got = {r["term"]: r["coefficient"] for r in M.linear_coefficients(grid(spark)).collect()}
    assert got == pytest.approx({"intercept": 5, "week": 2, "pro_percent": 100, "holidaycode": 7},
                                rel=1e-9, abs=1e-9)


def test_linear_matches_numpy_on_noisy_data(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(1, 53, 400), rng.choice([0, .1, .3], 400),
                         rng.integers(0, 2, 400)]).astype(float)
    y = 3 + x @ np.array([1.5, 40.0, 9.0]) + rng.normal(0, 5, 400)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)],
                               "week double, pro_percent double, holidaycode double, qty double")
    beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(400), x]), y, rcond=None)
    got = {r["term"]: r["coefficient"] for r in M.linear_coefficients(df).collect()}
    assert [got[t] for t in ("intercept", "week", "pro_percent", "holidaycode")] == pytest.approx(
        list(beta), rel=1e-8)


def test_metrics_on_fixed_predictions(spark):
    df = spark.createDataFrame([(10.0, 13.0), (20.0, 16.0)], "qty double, prediction double")
    r = M.regression_metrics(df).collect()[0]
    assert r["rmse"] == pytest.approx(3.5355339) and r["mae"] == pytest.approx(3.5)


def test_tree_leaves_predict_training_means(spark):
    train = grid(spark)
    model = M.fit_demand(train, "tree")
    scored = M.score(model, train)
    per_leaf = scored.groupBy("prediction").agg(F.avg("qty").alias("mean")).collect()
    assert len(per_leaf) <= 32
    for r in per_leaf:
        assert r["prediction"] == pytest.approx(r["mean"])


def test_split_by_cutoff(spark):
    df = spark.createDataFrame([("201630",), ("201631",)], "yearweek string")
    train, test = M.split_by_period(df, "201630")
    assert [r[0] for r in train.collect()] == ["201630"] and [r[0] for r in test.collect()] == ["201631"]


@pytest.mark.parametrize("model", ["tree", "forest"])
def test_forecast_laws(spark, data_dir, model):
    promo = spark.read.parquet(os.path.join(data_dir, "odd", "promo_weekly.parquet"))
    out = M.forecast_demand(promo, model=model)
    table = M.usable(M.demand_table(promo))
    train, test = M.split_by_period(table)
    n_test = test.count()
    assert out.count() == 2 * n_test
    preds = out.where(F.col("measure") == "PREDICTION-QTY")
    lo, hi = train.agg(F.min("qty"), F.max("qty")).collect()[0]
    p_lo, p_hi = preds.agg(F.min("sales"), F.max("sales")).collect()[0]
    assert lo - 1e-9 <= p_lo and p_hi <= hi + 1e-9
    if model == "tree":
        assert preds.select("sales").distinct().count() <= 32
    again = M.forecast_demand(promo, model=model).where(F.col("measure") == "PREDICTION-QTY")
    assert sorted(r["sales"] for r in again.collect()) == sorted(r["sales"] for r in preds.collect())


def test_model_comparison_laws(spark, data_dir):
    out = {r["model"]: r for r in M.model_comparison(spark, os.path.join(data_dir, "odd")).collect()}
    assert set(out) == {"tree", "linear", "forest"}
    for r in out.values():
        assert 0 <= r["mae"] <= r["rmse"]


def test_tree_structure_lists_nodes(spark, data_dir):
    nodes = M.tree_structure(spark, os.path.join(data_dir, "odd")).collect()
    leaves = [n for n in nodes if n["is_leaf"]]
    inner = [n for n in nodes if not n["is_leaf"]]
    assert len(leaves) == len(inner) + 1
    assert all(n["feature"] in M.FEATURES and n["threshold"] is not None for n in inner)


def test_linear_errors_match_numpy_least_squares(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    promo = spark.read.parquet(os.path.join(odd, "promo_weekly.parquet"))
    table = M.usable(M.demand_table(promo))
    train, test = M.split_by_period(table)
    cols = list(M.FEATURES)
    tr = np.array([[r[c] for c in cols] + [r["qty"]] for r in train.select(*cols, "qty").collect()])
    te = np.array([[r[c] for c in cols] + [r["qty"]] for r in test.select(*cols, "qty").collect()])
    beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(tr)), tr[:, :3]]), tr[:, 3], rcond=None)
    err = te[:, 3] - np.column_stack([np.ones(len(te)), te[:, :3]]) @ beta
    got = {r["model"]: r for r in M.model_comparison(spark, odd).collect()}["linear"]
    assert got["rmse"] == pytest.approx(float(np.sqrt(np.mean(err ** 2))), rel=1e-6)
    assert got["mae"] == pytest.approx(float(np.mean(np.abs(err))), rel=1e-6)
