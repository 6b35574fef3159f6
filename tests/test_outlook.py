"""Forecasts, unusual weeks, growth, late restatements, saved models and CSV
deliveries on small tables made up for the tests."""

import datetime as dt
import os

import pytest

from weekwise import cli
from weekwise.plans import forecast, outlook, restated
from weekwise.sources.files import read_headerless_csv
from weekwise.sources.tables import SCHEMAS, read_table

DELIVERY = "regionid string, product string, yearweek string, volume double"


def constant_sales(spark, years, qty="10", region="A1"):
    rows = [(region, "P1", f"{year}{week:02d}") for year in years for week in range(1, 53)]
    return (spark.createDataFrame(rows, "regionid string, product string, yearweek string")
            .selectExpr("*", f"CAST({qty} AS DECIMAL(38, 10)) AS qty"))


def test_constant_series(spark):
    sales = constant_sales(spark, (2016, 2017, 2018))
    weeks = outlook.forecast_volume(sales, 2019).collect()
    assert len(weeks) == 52 and {(r["level"], r["index"], r["forecast"]) for r in weeks} == {(10, 1, 10)}
    assert outlook.unusual_weeks(sales).count() == 0
    assert {(r["year"], r["n_weeks"], r["growth"]) for r in outlook.growth(sales).collect()} == {
        ("2017", 52, 1), ("2018", 52, 1)}
    errors = outlook.forecast_errors(sales, 2018).collect()[0]
    assert (errors["n_rows"], errors["mae"], errors["flat_rmse"]) == (52, 0, 0)


def test_command_line_writes_the_forecast(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    for year in (2018, 2019):
        cli.run(["volume-forecast", "--tables", odd, "--out", f"{scratch}/volume", "--year", str(year)])
    written = spark.read.parquet(f"{scratch}/volume")
    assert written.count() == outlook.seasonal_volume_forecast(spark, odd).count() > 0
    assert written.where("yearweek NOT LIKE '2019%'").count() == 0


def test_later_sales_do_not_change_a_forecast(spark, data_dir):
    sales = read_table(spark, os.path.join(data_dir, "odd"), "weekly_volume")
    past = sales.where("substr(yearweek, 1, 4) < '2018'")
    whole, cut = outlook.forecast_volume(sales, 2018), outlook.forecast_volume(past, 2018)
    keys = ["regionid", "product", "yearweek"]
    assert whole.count() == cut.count() > 0
    both = whole.join(cut.withColumnRenamed("forecast", "other"), keys)
    assert both.where("abs(forecast - other) < 1e-6 * (1 + abs(other))").count() == whole.count()


def test_late_restatement_changes_only_its_series(spark):
    sales = constant_sales(spark, (2018,)).unionByName(constant_sales(spark, (2018,), region="A2"))
    at = dt.datetime(2019, 1, 1, tzinfo=dt.UTC)
    day = dt.timedelta(days=1)
    feed = spark.createDataFrame(
        [(1, at - day, "A1", "P1", "2018;30", 10.0, "EDI"), (2, at, "A2", "P1", "2018;30", 99.0, "EDI"),
         (3, at + day, "A1", "P1", "2018;30", 20.0, "EDI"), (3, at + day, "A1", "P1", "2018;30", 20.0, "EDI"),
         (4, at + day, "A1", "P1", "2018;40", float("nan"), "EDI"), (5, at + day, "A3", "P1", "bad", 1.0, "EDI")],
        SCHEMAS["volume_feed"])
    rows = {(r["regionid"], r["week"]): r for r in restated.late_impact(sales, feed, at).collect()}
    assert {region for region, _ in rows} == {"A1"} and len(rows) == 52
    assert rows["A1", "01"]["change"] == 0
    assert rows["A1", "30"]["after_ratio"] == pytest.approx(20 / (180 / 17))
    assert rows["A1", "40"]["after_ratio"] is None and rows["A1", "40"]["change"] is None


def test_saved_model_scores_later_weeks(spark, data_dir, scratch):
    promo = read_table(spark, os.path.join(data_dir, "odd"), "promo_weekly")
    forecast.train_demand_tree(promo, f"{scratch}/model")
    first = forecast.score_demand(promo, f"{scratch}/model")
    again = forecast.score_demand(promo.drop("qty"), f"{scratch}/model")
    assert first.count() == promo.where("yearweek > '201652'").count() > 0
    assert first.exceptAll(again).count() == 0
    assert 1 <= first.where("prediction IS NOT NULL").select("prediction").distinct().count() <= 32
    assert first.where("prediction IS NULL").count() == promo.where(
        "yearweek > '201652' AND (pro_percent IS NULL OR try_cast(week AS double) IS NULL)").count()


def test_headerless_csv(spark, scratch):
    spark.createDataFrame([("A1, P1 ,007,1.50",), ("A2,P2,,",)], "value string").write.text(f"{scratch}/good")
    rows = sorted(map(tuple, read_headerless_csv(spark, f"{scratch}/good", DELIVERY).collect()))
    assert rows == [("A1", " P1 ", "007", 1.5), ("A2", "P2", None, None)]


@pytest.mark.parametrize("line", ["A1,P1,201501", "A1,P1,201501,1,2", "A1,P1,201501,7d", "A1,P1,201501,NaN"])
def test_headerless_csv_refuses(spark, scratch, line):
    spark.createDataFrame([(line,)], "value string").write.text(f"{scratch}/bad")
    with pytest.raises(Exception, match="MALFORMED|not a double|FAILED_READ_FILE"):
        read_headerless_csv(spark, f"{scratch}/bad", DELIVERY).collect()
