"""Moving averages, positions and series statistics on small exact cases,
and against a brute-force per-position computation on random series with
many repeated rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from weekwise.operators import series as W
from weekwise.plans import seasonality as S

SCHEMA = "regionid string, product string, yearweek string, x double"


def frame(spark, values, region="R1", product="P1", start=201501):
    rows = [(region, product, str(start + i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def ma_by_pos(df, **kw):
    out = W.moving_average(df, ("regionid", "product"), "yearweek", "x", **kw)
    return {r["pos"]: r["ma"] for r in out.collect()}


def brute_ma(values, order, edges):
    """Brute-force moving average over one sorted series, position by position."""
    n, h = len(values), order // 2
    out = []
    for i in range(n):
        p = i + 1
        full = p - h >= 1 and p + h <= n
        if full:
            if order % 2:
                ma = sum(values[p - h - 1:p + h]) / order
            else:
                a = sum(values[p - h - 1:p + h - 1]) / order
                b = sum(values[p - h:p + h]) / order
                ma = (a + b) / 2
        elif edges == "shrink":
            lo, hi = max(1, p - h), min(n, p + h)
            ma = sum(values[lo - 1:hi]) / (hi - lo + 1)
        else:
            ma = None
        out.append(ma)
    return out


def test_odd_order_shrinking_ends(spark):
    got = ma_by_pos(frame(spark, range(1, 18)), order=17, edges="shrink")
    assert [got[p] for p in (1, 2, 9, 16, 17)] == pytest.approx([5, 5.5, 9, 12.5, 13])


def test_odd_order_full_window_only(spark):
    got = ma_by_pos(frame(spark, range(1, 18)), order=17, edges="null")
    assert got[9] == pytest.approx(9)
    assert all(got[p] is None for p in range(1, 18) if p != 9)


def test_even_order(spark):
    df = frame(spark, [1, 2, 4, 8, 16, 32])
    shrink = ma_by_pos(df, order=4, edges="shrink")
    assert [shrink[p] for p in range(1, 7)] == pytest.approx([7 / 3, 3.75, 5.625, 11.25, 15, 56 / 3])
    null = ma_by_pos(df, order=4, edges="null")
    assert [null[p] for p in range(1, 7)] == [None, None, pytest.approx(5.625),
                                              pytest.approx(11.25), None, None]


def test_order_two_is_rejected(spark):
    with pytest.raises(ValueError):
        W.moving_average(frame(spark, [1, 2, 3]), order=2)


def test_short_series_fails_or_drops(spark):
    df = frame(spark, range(16))
    assert W.moving_average(df, order=17, on_short="drop").count() == 0
    with pytest.raises(Exception, match="shorter than the moving-average order"):
        W.moving_average(df, order=17, on_short="error").collect()


def sales_frame(spark, rows):
    from decimal import Decimal

    rows = [(r, p, w, None if q is None else Decimal(str(q))) for r, p, w, q in rows]
    return spark.createDataFrame(
        rows, "regionid string, product string, yearweek string, qty decimal(38,10)")


def test_zero_series_has_ratio_one(spark):
    sales = sales_frame(spark, [("R", "PRODUCT1", str(201501 + i), 0) for i in range(17)])
    detail = S.trend_detail_rows(sales).collect()
    assert len(detail) == 17 and all(r["ratio"] == 1.0 for r in detail)


def test_constant_series_has_ratio_one(spark):
    sales = sales_frame(spark, [("R", "PRODUCT1", str(201501 + i), 5) for i in range(20)]
                        + [("R", "PRODUCT1", "201510", 5)] * 30)
    detail = S.trend_detail_rows(sales).collect()
    assert len(detail) == 50 and all(r["ratio"] == pytest.approx(1.0) for r in detail)


def test_region_with_underscore_comes_back_intact(spark):
    sales = sales_frame(spark, [("A00_01", "PRODUCT1", str(201501 + i), i) for i in range(17)])
    out = S.seasonality_by_trend(sales).select("regionid").distinct().collect()
    assert [r[0] for r in out] == ["A00_01"]


def random_series(seed):
    rnd = random.Random(seed)
    rows = []
    for s in range(6):
        region = f"R{s}"
        product = None if s == 5 else f"P{s % 2}"
        n_weeks = rnd.choice([3, 10, 17, 25, 40])
        for w in range(n_weeks):
            week = str(201500 + w + 1)
            copies = rnd.choice([1, 1, 1, 2, 3, 40]) if w % 7 == 3 else 1
            v = float(rnd.choice([0, 1, 2, 5, 7.5, -3, 100]))
            rows += [(region, product, week, v)] * copies
            if rnd.random() < 0.2:
                rows.append((region, product, week, v + 1))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("order,edges", [(17, "shrink"), (17, "null"), (5, "null"), (4, "null"),
                                         (4, "shrink"), (3, "shrink")])
def test_moving_average_matches_brute_force(spark, seed, order, edges):
    rows = random_series(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = W.moving_average(df, ("regionid", "product"), "yearweek", "x", order, edges=edges).collect()
    expected = {}
    series = {}
    for r in rows:
        series.setdefault((r[0], r[1]), []).append((r[2], r[3]))
    for key, items in series.items():
        items.sort()
        mas = brute_ma([v for _, v in items], order, edges)
        for i, ((week, v), ma) in enumerate(zip(items, mas)):
            expected[(key, i + 1)] = (week, v, ma)
    assert len(got) == len(rows)
    for r in got:
        week, v, ma = expected[((r["regionid"], r["product"]), r["pos"])]
        assert (r["yearweek"], r["x"]) == (week, v)
        if ma is None:
            assert r["ma"] is None
        else:
            assert r["ma"] == pytest.approx(ma, rel=1e-12, abs=1e-12)


def test_positions_cover_zero_to_n_minus_one(spark):
    rows = random_series(7) + [("R9", "P9", "201501", None)] * 3
    df = spark.createDataFrame(rows, SCHEMA)
    got = W.with_position(df, ("regionid", "product"), "yearweek", "x").collect()
    by_series = {}
    for r in got:
        by_series.setdefault((r["regionid"], r["product"]), []).append(r["pos"])
    for key, pos in by_series.items():
        assert sorted(pos) == list(range(len(pos)))
    assert len(got) == len(rows)


def test_large_run_is_expanded_exactly(spark, monkeypatch):
    monkeypatch.setattr(W, "EXPAND_CHUNK", 7)
    rows = [("R", "P", "201501", 1.0)] * 50 + [("R", "P", "201502", 2.0)] * 3
    df = spark.createDataFrame(rows, SCHEMA)
    got = W.moving_average(df, order=5, edges="shrink").collect()
    assert sorted(r["pos"] for r in got) == list(range(1, 54))
    mas = {r["pos"]: r["ma"] for r in got}
    assert mas[25] == 1.0 and mas[53] == 2.0
    assert mas[51] == pytest.approx((1 + 1 + 2 + 2 + 2) / 5)


def stats_frame(spark, values):
    return spark.createDataFrame([("R", "P", str(201501 + i), float(v)) for i, v in enumerate(values)],
                                 "regionid string, product string, yearweek string, q double")


def test_deviation_and_ratio(spark):
    df = stats_frame(spark, [10, 20, 30])
    dev = W.with_deviation(df, ("regionid", "product"), "q").orderBy("yearweek").collect()
    assert [r["deviation"] for r in dev] == pytest.approx([7.0710678, 0, 7.0710678])
    assert sum(r["deviation"] ** 2 for r in dev) == pytest.approx(100.0)
    ratio = W.with_mean_ratio(df, ("regionid", "product"), "q").orderBy("yearweek").collect()
    assert ratio[0]["mean"] == 20 and ratio[0]["stddev"] == pytest.approx(10)
    assert [r["ratio"] for r in ratio] == pytest.approx([0.5, 1, 1.5])


def test_single_row_series(spark):
    df = stats_frame(spark, [5])
    dev = W.with_deviation(df, ("regionid", "product"), "q").collect()[0]
    ratio = W.with_mean_ratio(df, ("regionid", "product"), "q").collect()[0]
    assert dev["deviation"] is None and ratio["stddev"] is None and ratio["ratio"] == 1.0


def test_null_product_is_its_own_series(spark):
    df = spark.createDataFrame([("R", None, "201501", 1.0), ("R", None, "201502", 3.0),
                                ("R", "P", "201501", 10.0)],
                               "regionid string, product string, yearweek string, q double")
    out = W.with_series_mean(df, ("regionid", "product"), "q").collect()
    means = {(r["product"], r["yearweek"]): r["series_mean"] for r in out}
    assert means[(None, "201501")] == 2.0 and means[("P", "201501")] == 10.0


def test_level_ratio_rounds_mean_first(spark):
    sales = sales_frame(spark, [("R", "PRODUCT1", "201501", 2), ("R", "PRODUCT1", "201502", 3),
                                ("S", "PRODUCT1", "201501", 0), ("S", "PRODUCT1", "201502", 0),
                                ("S", "PRODUCT1", "201503", 1)])
    detail = {(r["regionid"], r["yearweek"]): r for r in S.level_detail_rows(sales).collect()}
    assert detail[("R", "201501")]["avg_qty"] == 3.0
    assert detail[("R", "201501")]["ratio"] == pytest.approx(2 / 3)
    assert detail[("R", "201502")]["ratio"] == 1.0
    assert all(detail[("S", w)]["ratio"] is None for w in ("201501", "201502", "201503"))
    index = S.seasonality_by_level(sales).where(F.col("regionid") == "S").collect()
    assert all(r["avg_ratio"] is None for r in index)
    assert not math.isnan(detail[("R", "201501")]["qty"])


def test_trend_detail_with_large_runs_matches_row_window(spark, monkeypatch):
    monkeypatch.setattr(W, "EXPAND_CHUNK", 5)
    rows = ([("R", "PRODUCT1", str(201501 + i), i % 4) for i in range(20)]
            + [("R", "PRODUCT1", "201507", 9)] * 23 + [("Q", "PRODUCT2", "201501", 1)] * 18)
    sales = sales_frame(spark, rows)
    got = sorted((r["regionid"], r["yearweek"], r["volume"], round(r["ma"], 9), round(r["ratio"], 9))
                 for r in S.trend_detail_rows(sales).collect())
    series = {}
    for r, p, w, q in rows:
        series.setdefault(r, []).append((w, float(q)))
    expected = []
    for r, items in series.items():
        items.sort()
        mas = brute_ma([v for _, v in items], 17, "shrink")
        for (w, v), ma in zip(items, mas):
            expected.append((r, w, v, round(ma, 9), round(1.0 if ma == 0 else v / ma, 9)))
    assert got == sorted(expected)


def test_invalid_rows_drop_or_fail(spark):
    good = [("R", "PRODUCT1", str(201501 + i), i) for i in range(17)]
    sales = sales_frame(spark, good + [("R", "PRODUCT1", "2015-7", 3), ("R", "PRODUCT1", "201520", None),
                                       ("R", "OTHER", "bad", 1)])
    assert S.seasonality_by_trend(sales).count() == 17
    with pytest.raises(Exception, match="malformed period|unusable quantity"):
        S.seasonality_by_trend(sales, on_invalid="error").collect()
    clean = sales_frame(spark, good + [("R", "OTHER", "bad", 1)])
    assert S.seasonality_by_trend(clean, on_invalid="error").count() == 17
    with pytest.raises(Exception, match="malformed period|unusable quantity"):
        S.seasonality_by_level(sales, on_invalid="error").collect()
