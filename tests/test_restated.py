"""Tables kept up to date by the delivery feed: however the feed is cut into runs,
they equal a computation over all of it."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, spark_vs_sql
from weekwise.sources.keyed import KeyedTable
from weekwise.streaming import restated as R

JOBS = {
    "sales": (R.restated_sales, R.RESTATED_WEEKLY_VOLUME_SQL),
    "totals": (R.product_week_totals, R.RESTATED_PRODUCT_WEEK_TOTALS_SQL),
    "index": (R.trend_index, R.SEASONALITY_INDEX_REFRESH_SQL),
}


def n_files(path):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def tables_without_feed(spark, data_dir, scratch):
    """A folder with the sales and, in turn, parts of the feed, late ones first."""
    odd = f"{data_dir}/odd"
    spark.read.parquet(f"{odd}/weekly_volume.parquet").write.parquet(f"{scratch}/weekly_volume.parquet")
    feed = spark.read.parquet(f"{odd}/volume_feed.parquet")
    part = F.pmod(F.hash("feed_id", "loaded_at"), F.lit(3))
    # The second part also repeats messages of the first.
    return odd, [feed.where(part == 0), feed.where(part <= 1), feed.where(part == 2)]


@pytest.mark.parametrize("name", JOBS)
def test_table_equals_a_fresh_computation_after_several_runs(spark, data_dir, scratch, name):
    job, sql = JOBS[name]
    odd, parts = tables_without_feed(spark, data_dir, scratch)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/volume_feed.parquet/part={i}")
        result = job(spark, scratch, f"{scratch}/job")
    problem = spark_vs_sql(result, sql, duck(odd))
    assert problem is None, problem
    before = n_files(f"{scratch}/job/output")
    assert job(spark, scratch, f"{scratch}/job").count() == result.count()
    assert n_files(f"{scratch}/job/output") == before


def test_index_after_a_stop_amid_a_batch(spark, data_dir, scratch, monkeypatch):
    odd, parts = tables_without_feed(spark, data_dir, scratch)
    parts[0].coalesce(1).write.parquet(f"{scratch}/volume_feed.parquet/part=0")
    R.trend_index(spark, scratch, f"{scratch}/job")
    for i in (1, 2):
        parts[i].coalesce(1).write.parquet(f"{scratch}/volume_feed.parquet/part={i}")

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # the sales are written, the index is not
        m.setattr(R.TrendIndex, "_computed", staticmethod(fail))
        with pytest.raises(Exception, match="stopped"):
            R.trend_index(spark, scratch, f"{scratch}/job")
    problem = spark_vs_sql(R.trend_index(spark, scratch, f"{scratch}/job"), R.SEASONALITY_INDEX_REFRESH_SQL, duck(odd))
    assert problem is None, problem


def test_keyed_table(spark, scratch):
    schema = "k string, v long"
    table = KeyedTable(spark, f"{scratch}/table", schema, ("k",), 4)

    def add(old, new):
        return old.unionByName(new).groupBy("k").agg(F.sum("v").alias("v"))

    def rows(letters):
        return spark.createDataFrame([(c, 1) for c in letters], schema)

    assert table.rows().collect() == []
    sizes = []
    for version in range(6):
        for _ in range(2):  # a repeated update counts once
            table.update(version, rows("abcdefghijklm"), add)
        sizes.append(n_files(f"{scratch}/table"))
    assert sizes[1:] == [sizes[1]] * 5
    assert {tuple(r) for r in table.rows().collect()} == {(c, 6) for c in "abcdefghijklm"}
    table.update(9, rows("a").limit(0), add)
    # Another number of buckets has no effect on a table that exists.
    again = KeyedTable(spark, f"{scratch}/table", schema, ("k",), 7)
    assert [tuple(r) for r in again.rows_like(rows("c")).collect()] == [("c", 6)]
    again.update(10, rows("abcdefghijklm"), lambda old, new: old.where("k = 'b'"))
    assert [tuple(r) for r in again.rows().collect()] == [("b", 6)]


def test_first_content_is_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    table = KeyedTable(spark, f"{scratch}/table", "k bigint", ("k",), 4)
    table.update(0, spark.range(10).toDF("k").mapInArrow(count, "k bigint"), lambda _, new: new)
    assert sorted(r["k"] for r in table.rows().collect()) == list(range(10))
    assert computed.value == 10
