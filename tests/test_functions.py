"""Column functions and row operators on small exact inputs, odd rows included."""

from decimal import Decimal

import pytest

from weekwise.functions import (
    capped,
    feed_period_parts,
    flag_code,
    round_half_away,
    round_ties_up,
    series_key,
)
from weekwise.functions.keys import ascii_upper, key_product, key_region
from weekwise.operators import columns as C
from weekwise.operators import filters as FL
from weekwise.operators import joins as J
from weekwise.operators import quality as Q
from weekwise.operators.aggregates import nest_series, series_level
from weekwise.operators.sets import stack_measures


def one_col(spark, values, t="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {t}")


def test_keep_wellformed_is_a_length_check(spark):
    df = one_col(spark, ["201501", "20151", "2015011", "2015ab", None]).withColumnRenamed("v", "yearweek")
    assert sorted(r[0] for r in FL.keep_wellformed(df).collect()) == ["201501", "2015ab"]


def test_drop_extra_weeks_keeps_week_zero(spark):
    df = one_col(spark, ["201500", "201552", "201553", "2015ab", None, "20157"]).withColumnRenamed(
        "v", "yearweek")
    assert sorted(r[0] for r in FL.drop_extra_weeks(df).collect()) == ["201500", "201552"]
    with pytest.raises(Exception, match="malformed period"):
        FL.drop_extra_weeks(df, on_invalid="error").collect()


def test_keep_scope(spark):
    df = spark.createDataFrame([("201452", "PRODUCT1"), ("201501", "PRODUCT1"), ("201553", "PRODUCT1"),
                                ("201501", "product1"), ("201501", None)], "yearweek string, product string")
    assert [r[0] for r in FL.keep_scope(df, ["PRODUCT1"], 2015).collect()] == ["201501"]


def test_round_numbers(spark):
    df = spark.createDataFrame([(Decimal(v),) if v is not None else (None,)
                                for v in ["7", "10", "33", "120", "-20", "0", "7.5", "33.0", None]],
                               "qty decimal(38,10)")
    got = sorted(float(r[0]) for r in FL.keep_round_numbers(df).collect())
    assert got == [-20.0, 0.0, 10.0, 120.0]


def test_flag_codes(spark):
    df = one_col(spark, ["Y", "y", "N", None, ""])
    assert [r[0] for r in df.select(flag_code("v")).collect()] == [1, 0, 0, 0, 0]


def test_cap_keeps_nulls_and_negatives(spark):
    df = one_col(spark, [-5.0, 700000.0, 700001.0, None], "double")
    once = df.select(capped("v", 700000).alias("v"))
    assert [r[0] for r in once.collect()] == [-5.0, 700000.0, 700000.0, None]
    assert once.select(capped("v", 700000)).collect() == once.collect()


def test_report_rounding_and_ties_up(spark):
    df = one_col(spark, [-2.5, 1.005, 2.5, 0.49999999999999994, -0.5], "double")
    away = [r[0] for r in df.select(round_half_away("v", 0)).collect()]
    assert away[0] == -3.0 and away[2] == 3.0
    assert df.select(round_half_away("v", 2)).collect()[1][0] == 1.01
    up = [r[0] for r in df.select(round_ties_up("v", 0)).collect()]
    assert up == [-2.0, 1.0, 3.0, 0.0, 0.0]
    assert df.select(round_ties_up("v", 2)).collect()[1][0] == 1.0


def test_ties_up_on_decimals(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["2.5", "-2.5", "-0.5", "2.4999999999", "7"]],
                               "v decimal(38,10)")
    got = [r[0] for r in df.select(round_ties_up("v", 0, decimal=True)).collect()]
    assert got == [3.0, -2.0, 0.0, 2.0, 7.0]


def test_series_level_halves_up(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 3.0), ("b", -2.0), ("b", -3.0)], "k string, q double")
    got = {r[0]: r[1] for r in series_level(df, ["k"], "q").collect()}
    assert got == {"a": 3.0, "b": -2.0}


def test_series_key_and_split(spark):
    df = spark.createDataFrame([("A01", None), ("A00_01234", "PRODUCT1"), ("A1", "P")],
                               "regionid string, product string")
    keys = [r[0] for r in df.select(series_key()).collect()]
    assert keys == [None, "A00_01234_PRODUCT1", "A1_P"]
    k = one_col(spark, ["A00_01234_PRODUCT1"])
    r = k.select(key_region("v"), key_product("v")).collect()[0]
    assert tuple(r) == ("A00_01234", "PRODUCT1")


def test_feed_periods(spark):
    df = one_col(spark, ["2019;7", "2019;7;x", "2019", " 2015; 28", "2015;54", "2015;0", None,
                         "20x9;7", "2015;123"])
    y, w, yw = feed_period_parts("v")
    got = [tuple(r) for r in df.select(y, w, yw).collect()]
    assert got[0] == (2019, 7, "201907") and got[1] == (2019, 7, "201907")
    assert got[3] == (2015, 28, "201528")
    assert all(g == (None, None, None) for i, g in enumerate(got) if i in (2, 4, 5, 6, 7, 8))


def test_product_left_join_multiplies_and_keeps(spark):
    sales = spark.createDataFrame([("R", "P1"), ("R", "P2"), ("R", None)], "regionid string, product string")
    master = spark.createDataFrame([("P1", "one"), ("P1", "uno")], "product_id string, product_name string")
    got = sorted((r["product"] or "", r["product_name"] or "") for r in J.with_product(sales, master).collect())
    assert got == [("", ""), ("P1", "one"), ("P1", "uno"), ("P2", "")]


def test_region_joins(spark):
    sales = spark.createDataFrame([("A", 1), ("B", 2)], "regionid string, q int")
    regions = spark.createDataFrame([("A", "x")], "regionid string, regionname string")
    assert J.with_region(sales, regions, "inner").count() == 1
    left = J.with_region(sales, regions, "left")
    assert left.columns == ["regionid", "q", "master_regionid", "regionname"]
    assert left.count() == 2


def test_stack_measures_keeps_duplicates(spark):
    df = spark.createDataFrame([("R1", "I", 10.0, 13.0), ("R2", "I", 10.0, 13.0)],
                               "regionid string, item string, qty double, prediction double")
    out = stack_measures(df, ["item"], {"REAL-QTY": "qty", "PREDICTION-QTY": "prediction"})
    assert out.columns == ["measure", "item", "sales"]
    assert sorted(tuple(r) for r in out.collect()) == [
        ("PREDICTION-QTY", "I", 13.0), ("PREDICTION-QTY", "I", 13.0),
        ("REAL-QTY", "I", 10.0), ("REAL-QTY", "I", 10.0)]


def test_rename_and_lowercase(spark):
    df = spark.createDataFrame([(1, 2)], "A int, B int")
    assert C.lowercase_columns(C.rename_all(df, ["X", "Yy"])).columns == ["x", "yy"]


def test_dedupe_counts_null_as_a_value(spark):
    df = spark.createDataFrame([("R", "P", "201501", 1.0), ("R", "P", "201501", 1.0),
                                ("R", "P", "201502", 1.0), ("R", "P", "201502", None),
                                ("R", None, "201501", None)],
                               "regionid string, product string, yearweek string, qty double")
    got = {(r["product"], r["yearweek"]): r for r in Q.dedupe_by_key(df).collect()}
    assert got[("P", "201501")]["n_rows"] == 2 and got[("P", "201501")]["qty"] == 1.0
    assert got[("P", "201502")]["conflict"] and got[("P", "201502")]["qty"] is None
    assert got[(None, "201501")]["n_values"] == 1 and not got[(None, "201501")]["conflict"]


def test_nest_series_repeats_copies_in_order(spark):
    df = spark.createDataFrame([("R", "P", "201502", 2.0), ("R", "P", "201501", 1.0),
                                ("R", "P", "201501", 1.0), ("R", "P", "201501", None)],
                               "regionid string, product string, yearweek string, qty double")
    r = nest_series(df, ["regionid", "product"], "yearweek", "qty").collect()[0]
    assert r["n_rows"] == 4
    assert [(w["yearweek"], w["qty"]) for w in r["weeks"]] == [
        ("201501", None), ("201501", 1.0), ("201501", 1.0), ("201502", 2.0)]


def test_quality_rules_sum_to_row_count(spark, data_dir):
    from weekwise.plans.quality import weekly_data_quality

    out = weekly_data_quality(spark, f"{data_dir}/odd")
    total = spark.read.parquet(f"{data_dir}/odd/weekly_volume.parquet").count()
    assert sum(r["n_rows"] for r in out.collect()) == total


def test_nest_series_on_odd_rows(spark, data_dir):
    from weekwise.plans.series import nest_series as nest_job, series_summary

    odd = f"{data_dir}/odd"
    nested = {(r["regionid"], r["product"]): r for r in nest_job(spark, odd).collect()}
    counts = {(r["regionid"], r["product"]): r["n_rows"] for r in series_summary(spark, odd).collect()}
    assert set(nested) == set(counts)
    for key, r in nested.items():
        weeks = [(w["yearweek"], w["qty"]) for w in r["weeks"]]
        assert r["n_rows"] == len(weeks) == counts[key]
        order = [(yw, float("-inf") if q is None else q) for yw, q in weeks]
        assert order == sorted(order)


def test_ascii_upper_leaves_other_letters(spark):
    df = one_col(spark, ["Product1", "straße é", "", None])
    assert [r[0] for r in df.select(ascii_upper("v")).collect()] == ["PRODUCT1", "STRAßE é", "", None]
