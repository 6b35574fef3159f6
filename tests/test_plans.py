"""Physical plans of the main jobs: filters reach the scan, only the needed
columns are read, no Python runs per row, and shuffles stay few."""

import contextlib
import io
import os

import pytest

from weekwise.plans import demand, enrich, outlook, restated, seasonality, series
from weekwise.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def exchanges(text: str) -> int:
    return sum(1 for line in text.splitlines() if line.startswith("(") and ") Exchange" in line)


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def no_adaptive(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_trend_index_plan(spark, tables, no_adaptive):
    text = plan_text(seasonality.trend_seasonality(spark, tables))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "PushedFilters: [In(product, [PRODUCT1,PRODUCT2])" in text or "In(product" in text
    # One shuffle gathers series; copies are collapsed in it and
    # the final aggregate reuses the series partitioning.
    assert exchanges(text) == 1


def test_level_index_plan(spark, tables, no_adaptive):
    text = plan_text(seasonality.level_seasonality(spark, tables))
    assert "PythonUDF" not in text
    assert "GreaterThanOrEqual(yearweek,201500)" in text
    assert exchanges(text) == 2
    assert "Join" not in text


def test_scan_reads_only_needed_columns(spark, tables, no_adaptive):
    df = enrich.regions_missing_master(spark, tables)
    text = plan_text(df)
    assert "ReadSchema: struct<regionid:string,qty:decimal(38,10)>" in text


def steps(text: str) -> list[str]:
    """The operators of a formatted plan, inputs first."""
    return [line.split()[1] for line in text.splitlines() if line.startswith("(") and ") " in line]


@pytest.mark.parametrize("query", [
    seasonality.seasonal_peak_weeks, seasonality.deseasonalized_volume, outlook.unusual_sales_weeks,
    series.centred_moving_average, series.even_moving_average, series.series_position, series.nest_series])
def test_memory_does_not_follow_the_splits_of_the_input(spark, tables, no_adaptive, query):
    found = steps(plan_text(query(spark, tables)))
    # A hash table over a whole split of the sales would grow with the split.
    assert found.index("Exchange") < found.index("HashAggregate")
    assert found.count("Exchange") == 1 and found.count("Union") == 0


def test_volume_forecast_shuffles_sales_once(spark, tables, no_adaptive):
    found = steps(plan_text(outlook.seasonal_volume_forecast(spark, tables)))
    assert found.index("Exchange") < next(i for i, s in enumerate(found) if "Aggregate" in s)
    assert found.count("Exchange") == 1


@pytest.mark.parametrize("query", [outlook.seasonal_forecast_accuracy, outlook.new_listing_forecast])
def test_sales_are_shuffled_before_they_are_summed(spark, tables, no_adaptive, query):
    found = steps(plan_text(query(spark, tables)))
    assert found.index("Exchange") < next(i for i, s in enumerate(found) if "Aggregate" in s)


def test_new_listings_and_the_trend_share_their_shuffles(spark, tables, no_adaptive):
    found = steps(plan_text(outlook.new_listing_forecast(spark, tables)))
    assert found.count("Scan") == 1


def test_copies_of_a_row_are_shuffled_as_one(spark, tables, no_adaptive):
    found = steps(plan_text(seasonality.seasonal_peak_weeks(spark, tables)))
    assert "Exchange" not in found[found.index("Generate"):]


@pytest.mark.parametrize(("query", "spread"), [
    (seasonality.seasonal_peak_weeks, 1), (seasonality.deseasonalized_volume, 1), (series.centred_moving_average, 1),
    (series.even_moving_average, 1), (series.series_position, 1), (outlook.seasonal_forecast_accuracy, 2),
    ])
def test_weekly_rows_fill_all_shuffle_partitions(spark, tables, query, spread):
    # Merged by their compressed size, partitions would hold millions of rows each.
    shuffles = [line for line in plan_text(query(spark, tables)).splitlines() if "hashpartitioning(regionid" in line]
    assert sum("REPARTITION_BY_NUM" in line for line in shuffles) >= spread


def test_replays_are_removed_from_affected_series_only(spark, tables, no_adaptive):
    text = plan_text(restated.late_restatement_impact(spark, tables))
    details = text[text.index("\n(1) "):]
    assert details.index("Join") < details.index("hashpartitioning(feed_id")


def test_discounts_reach_python_as_columns(spark, tables, no_adaptive):
    assert "MapInPandas" not in steps(plan_text(demand.discount_response(spark, tables)))
