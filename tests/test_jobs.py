"""Standalone jobs that write tables: split outputs cover every row once,
and the command line writes what the job functions return."""

import os

from pyspark.sql import functions as F

from weekwise import cli
from weekwise.plans import channel, quality, seasonality
from weekwise.sources.tables import read_table


def test_quarantine_split_covers_every_row(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    quality.write_quarantine_split(spark, odd, f"{scratch}/clean", f"{scratch}/bad")
    clean = spark.read.parquet(f"{scratch}/clean")
    bad = spark.read.parquet(f"{scratch}/bad")
    total = read_table(spark, odd, "weekly_volume").count()
    assert clean.count() + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert clean.columns == ["regionid", "product", "yearweek", "qty"]


def test_parsed_lines_split(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    lines = read_table(spark, odd, "channel_lines")
    channel.write_parsed_lines(lines, f"{scratch}/good", f"{scratch}/bad")
    good = spark.read.parquet(f"{scratch}/good")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert good.count() + bad.count() == lines.count()
    assert good.where(F.col("qty").isNull()).count() == 0
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= {"bad_period", "bad_qty"}


def test_command_line_writes_the_index(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    cli.run(["trend-seasonality", "--tables", odd, "--out", f"{scratch}/index", "--order", "17"])
    written = spark.read.parquet(f"{scratch}/index")
    expected = seasonality.trend_seasonality(spark, odd)
    assert written.count() == expected.count()
    assert written.select("regionid", "product", "week").exceptAll(
        expected.select("regionid", "product", "week")).count() == 0
    cli.run(["trend-seasonality", "--tables", odd, "--out", f"{scratch}/index", "--products", ""])
    assert spark.read.parquet(f"{scratch}/index").count() == \
        seasonality.trend_seasonality_all_products(spark, odd).count()


def test_command_line_keeps_the_index_up_to_date(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    for _ in range(2):
        cli.run(["trend-index", "--tables", odd, "--out", f"{scratch}/index", "--root", f"{scratch}/state",
                 "--buckets", "4"])
    assert spark.read.parquet(f"{scratch}/index").count() > 0


def test_command_line_scores_with_a_saved_model(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    cli.run(["train-demand", "--tables", odd, "--model", f"{scratch}/model"])
    for out in ("first", "second"):
        cli.run(["score-demand", "--tables", odd, "--model", f"{scratch}/model", "--out", f"{scratch}/{out}"])
    first, second = (spark.read.parquet(f"{scratch}/{out}") for out in ("first", "second"))
    assert first.count() == read_table(spark, odd, "promo_weekly").where("yearweek > '201652'").count() > 0
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0


def test_command_line_writes_histories_and_forecasts(spark, data_dir, scratch):
    small = os.path.join(data_dir, "sf0.001")
    for job, options in {"planning-history": ["--longest-gap", "2"], "new-listing-forecast": ["--year", "2019"],
                         "item-forecast": ["--cutoff", "201640"]}.items():
        cli.run([job, "--tables", small, "--out", f"{scratch}/{job}", *options])
    assert spark.read.parquet(f"{scratch}/planning-history").where("filled").count() > 0
    assert spark.read.parquet(f"{scratch}/new-listing-forecast").where("yearweek NOT LIKE '2019%'").count() == 0
    weeks = spark.read.parquet(f"{scratch}/item-forecast").selectExpr("min(yearweek)", "max(yearweek)").first()
    assert "201640" < weeks[0] <= weeks[1] <= "201652"
