"""Remaining operators on small inputs, and properties: results do not depend
on partitioning, and rounding agrees with exact decimal arithmetic."""

from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from weekwise.functions import round_half_away, round_ties_up
from weekwise.operators import aggregates as A
from weekwise.operators import columns as C
from weekwise.operators import series as W
from weekwise.plans import seasonality as S


def test_results_ignore_partitioning(spark, data_dir):
    sales = spark.read.parquet(f"{data_dir}/odd/weekly_volume.parquet")

    def rows(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                      for r in df.collect())

    one = rows(S.seasonality_by_trend(sales.coalesce(1), None))
    many = rows(S.seasonality_by_trend(sales.repartition(7), None))
    assert one == many
    assert rows(S.seasonality_by_level(sales.coalesce(1))) == rows(
        S.seasonality_by_level(sales.repartition(5)))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=-1000, max_value=1000, places=3, allow_nan=False,
                            allow_infinity=False), min_size=1, max_size=12))
def test_rounding_matches_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(38,10)")
    up = [r[0] for r in df.select(round_ties_up("v", 0, decimal=True)).collect()]
    # Halves go up: the rounded value is floor(v + 0.5), computed exactly.
    assert up == [float((v + Decimal("0.5")).to_integral_value(ROUND_FLOOR)) for v in values]
    away = [r[0] for r in df.select(round_half_away("v", 1)).collect()]
    assert away == [float(v.quantize(Decimal("0.1"), ROUND_HALF_UP)) for v in values]


def test_conform_and_year_week(spark):
    df = spark.createDataFrame([("A", "201507", "3.5")], "a string, b string, c string")
    schema = StructType([StructField("regionid", StringType()), StructField("yearweek", StringType()),
                         StructField("qty", DoubleType())])
    out = C.with_year_week(C.conform(df, schema))
    assert out.dtypes[-3:] == [("qty", "double"), ("year", "string"), ("week", "string")]
    assert tuple(out.collect()[0]) == ("A", "201507", 3.5, "2015", "07")


def test_weekly_profile_and_counts(spark):
    df = spark.createDataFrame([("R", "P", "201501", 1.0), ("R", "P", "201601", 2.0),
                                ("R", "P", "201502", 4.0)],
                               "regionid string, product string, yearweek string, ratio double")
    prof = {r["week"]: r["avg_ratio"] for r in
            A.weekly_profile(df, ["regionid", "product"], ["ratio"], digits=2).collect()}
    assert prof == {"01": 1.5, "02": 4.0}
    assert A.count_rows(df).collect()[0][0] == 3
    assert A.series_summary(df, ["regionid"], "ratio").collect()[0]["mean_qty"] == pytest.approx(7 / 3)


def test_preview_and_global_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", None), ("a", 1), ("c", 0)], "k string, v int")
    assert [tuple(r) for r in C.preview(df, 2, ["k", "v"]).collect()] == [("a", None), ("a", 1)]
    assert [r[0] for r in C.order_by_period(df, "k", "v").collect()] == ["a", "a", "b", "c"]
    with pytest.raises(ValueError):
        C.preview(df, 2, [])


def test_trend_and_level_ratio_operators(spark):
    df = spark.createDataFrame([("R", "P", 0.0, 0.0), ("R", "P", 3.0, 2.0)],
                               "regionid string, product string, v double, t double")
    assert [r["ratio"] for r in W.with_trend_ratio(df, "v", "t").collect()] == [1.0, 1.5]
    lv = W.with_level_ratio(df, ["regionid", "product"], "v").collect()
    assert {r["avg_qty"] for r in lv} == {2.0}
    assert sorted(r["ratio"] for r in lv) == [0.0, 1.5]


def test_normalize_periods_operator(spark):
    df = spark.createDataFrame([(" 2018; 04",), ("2018;53;R",), ("x",)], "period string")
    out = [tuple(r) for r in C.normalize_periods(df).select("year", "week", "yearweek").collect()]
    assert out == [(2018, 4, "201804"), (2018, 53, "201853"), (None, None, None)]
