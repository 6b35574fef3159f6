"""Values at the edges of what the tables allow, with the expected results
written out."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from weekwise.functions.numeric import round_ties_up
from weekwise.functions.periods import is_six_digits
from weekwise.operators.aggregates import series_level
from weekwise.operators.columns import cast_columns
from weekwise.plans.exports import non_blank_lines
from weekwise.plans.forecast import FEATURES, fit_demand, score
from weekwise.sources.jdbc import Connection
from weekwise.streaming.feed import DAILY_SCHEMA, read_batches


def test_mean_of_exactly_a_half_rounds_up(spark):
    rows = [("a", Decimal(x)) for x in ("6.1", "8.6", "5.1", "6.4", "1.3")]
    rows += [("b", Decimal("-2.5")), ("c", Decimal("-2.6")), ("d", None)]
    df = spark.createDataFrame(rows, "k string, qty decimal(38,10)")
    got = {r["k"]: r["level"] for r in series_level(df, ["k"], "qty").collect()}
    assert got == {"a": 6.0, "b": -2.0, "c": -3.0, "d": None}


def test_line_feed_is_no_part_of_a_period(spark):
    df = spark.createDataFrame([("201501\n",), ("201501",)], "p string")
    assert [r[0] for r in df.select(is_six_digits("p")).collect()] == [False, True]


def test_only_numbers_become_numbers(spark):
    df = spark.createDataFrame([("7d",), ("NaN",), (" 7.5 ",), ("-1e2",), ("",)], "w string")
    got = cast_columns(df, {"w": "double"}, through_text=["w"]).collect()
    assert [r[0] for r in got] == [None, None, 7.5, -100.0, None]


def test_large_decimals_round(spark):
    df = spark.createDataFrame([(Decimal("1.2e21"),), (Decimal("2.5"),), (Decimal("-2.5"),),
                                (Decimal("0.4999999999"),)], "q decimal(38,10)")
    got = [r[0] for r in df.select(round_ties_up("q", 0, decimal=True)).collect()]
    assert got == [1.2e21, 3.0, -2.0, 0.0]


def test_wide_blanks_are_blanks(spark):
    df = spark.createDataFrame([("　",), (" \t",), ("",), ("x",)], "value string")
    assert [r[0] for r in non_blank_lines(df).collect()] == ["x"]


def test_unreadable_changes_are_an_error(spark, scratch):
    assert read_batches(spark, f"{scratch}/none", DAILY_SCHEMA).count() == 0
    with open(f"{scratch}/part.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        read_batches(spark, scratch, DAILY_SCHEMA).count()


def test_same_database_with_and_without_port():
    a = Connection("jdbc:postgresql://db/params")
    assert a.same_database(Connection("jdbc:postgresql://DB:5432/params?ssl=true"))
    assert not a.same_database(Connection("jdbc:postgresql://db:5433/params"))
    assert not a.same_database(Connection("jdbc:postgresql://db/other"))


def test_forest_does_not_depend_on_partitions(spark):
    rows = spark.range(400).select(
        *[F.pmod(F.xxhash64("id", F.lit(f)), F.lit(5)).cast("double").alias(f) for f in FEATURES],
        (F.col("id") % 37).cast("double").alias("qty"))
    sums = []
    for n in (1, 4, 7):
        model = fit_demand(rows.repartition(n), "forest")
        sums.append(score(model, rows).agg(F.sum("prediction")).first()[0])
    assert max(sums) - min(sums) < 1e-6
