"""File and database sources and sinks: round trips and safety checks."""

import glob
import os

import pytest

from weekwise.plans import channel, exports
from weekwise.sources import jdbc
from weekwise.sources.files import lines_in_one_task, read_csv, read_lines, write_csv
from weekwise.sources.schema import describe_schema
from weekwise.sources.tables import read_table


def test_csv_round_trip_keeps_empty_and_null_apart(spark, scratch):
    # Made-up group sales lines, with padding, commas and an empty value.
    df = spark.createDataFrame([("A1 ", "pg003", "201601", "1,234"), ("A2", "PG003", None, ""),
                                ("A3", "PG005", "201602", None)],
                               "regionid string, productgroup string, yearweek string, qty string")
    (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/sales"))
    back = read_csv(spark, f"{scratch}/sales")
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())


def test_group_names_join_is_case_sensitive(spark, scratch):
    sales = spark.createDataFrame([("A", "pg003", "201601", "1"), ("A", "PG003", "201601", "2"),
                                   ("A", None, "201601", "3")],
                                  "regionid string, productgroup string, yearweek string, qty string")
    groups = spark.createDataFrame([("PG003", "Drinks")], "productid string, productname string")
    got = sorted((r["qty"], r["productname"] or "") for r in
                 channel.group_sales_with_names(sales, groups).collect())
    assert got == [("1", ""), ("2", "Drinks"), ("3", "")]


def test_text_to_csv_writes_one_headerless_file(spark, scratch):
    # Made-up note lines, including blank ones and characters CSV must quote.
    lines = ["plain", "", "   ", "\t", "a, b", 'say "hi"', "  padded  ", "plain"]
    with open(f"{scratch}/notes.txt", "w") as f:
        f.write("\n".join(lines) + "\n")
    kept = exports.text_to_csv(spark, f"{scratch}/notes.txt", f"{scratch}/out")
    assert [r[0] for r in kept.collect()] == ["plain", "a, b", 'say "hi"', "  padded  ", "plain"]
    parts = glob.glob(f"{scratch}/out/part-*.csv")
    assert len(parts) == 1
    back = spark.read.option("header", False).option("escape", "\\").csv(f"{scratch}/out")
    assert sorted(r[0].strip() for r in back.collect()) == sorted(
        ["plain", "a, b", 'say "hi"', "padded", "plain"])


def test_lines_reach_one_task_compressed_and_in_order(spark, scratch):
    # Made-up lines; one is not valid UTF-8.
    lines = [b"line %d of a report" % i for i in range(5000)] + [b"caf\xe9, closed", b"last"]
    with open(f"{scratch}/report.txt", "wb") as f:
        f.write(b"\n".join(lines))
    text = read_lines(spark, f"{scratch}/report.txt")
    gathered = lines_in_one_task(text.repartition(3, "value"), block=700)
    assert gathered.rdd.getNumPartitions() == 1
    assert sorted(r[0] for r in gathered.collect()) == sorted(r[0] for r in text.collect())
    assert [r[0] for r in lines_in_one_task(text, block=700).collect()] == [r[0] for r in text.collect()]
    writer = lines_in_one_task(text)._jdf.queryExecution().executedPlan().toString()
    assert writer.index("Exchange") < writer.index("MapInArrow")  # blocks are shuffled, not lines


def test_weekly_csv_round_trip(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    back = exports.write_weekly_csv(spark, odd, f"{scratch}/weekly")
    src = read_table(spark, odd, "weekly_volume")
    assert back.count() == src.count()
    dec = back.selectExpr("regionid", "product", "yearweek", "CAST(qty AS DECIMAL(38,10)) AS qty")
    assert dec.exceptAll(src).count() == 0 and src.exceptAll(dec).count() == 0
    assert not glob.glob(f"{scratch}/weekly/*.csv") or all(
        not open(p).readline().startswith("regionid") for p in glob.glob(f"{scratch}/weekly/*.csv"))
    write_csv(src.limit(3), f"{scratch}/weekly")
    assert read_csv(spark, f"{scratch}/weekly", header=False).count() == 3


def test_schema_description(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "odd", "weekly_volume.parquet"))
    got = [tuple(r) for r in describe_schema(spark, df).collect()]
    assert [g[:3] for g in got] == [(1, "regionid", "string"), (2, "product", "string"),
                                    (3, "yearweek", "string"), (4, "qty", "decimal(38,10)")]


def test_split_predicates_cover_every_row_once(spark):
    df = spark.createDataFrame([("A0001",), ("A00_01",), ("",), (None,), ("B",), ("ÄÖ",)] * 3, "r string")
    df.createOrReplaceTempView("split_probe")
    counts = [spark.sql(f"SELECT count(*) FROM split_probe WHERE {p}").collect()[0][0]
              for p in jdbc.split_predicates("r", 4)]
    assert sum(counts) == df.count()


def test_copy_refuses_same_table(spark):
    conn = jdbc.Connection("jdbc:postgresql://db/params")
    with pytest.raises(ValueError, match="onto itself"):
        jdbc.copy_table(spark, conn, conn, "season_params")


def test_one_oracle_database_under_several_urls(spark):
    urls = ["jdbc:oracle:thin:@db:1521:xe", "jdbc:oracle:thin:@//db:1521/xe", "jdbc:oracle:thin:@db/XE",
            "jdbc:oracle:thin:me/secret@//DB/xe",
            "jdbc:oracle:thin:@(DESCRIPTION=(ADDRESS=(PROTOCOL=TCP)(HOST=db)(PORT=1521))(CONNECT_DATA=(SERVICE_NAME=xe)))"]
    for url in urls:
        with pytest.raises(ValueError, match="onto itself"):
            jdbc.copy_table(spark, jdbc.Connection(urls[0]), jdbc.Connection(url), "season_params")
    for url in ("jdbc:oracle:thin:@db:1522:xe", "jdbc:oracle:thin:@db:1521:other", "jdbc:oracle:thin:@db2:1521:xe"):
        assert not jdbc.Connection(urls[0]).same_database(jdbc.Connection(url))


@pytest.mark.parametrize("bounds", [[], ["10"], ["0", "10", "25"]])
def test_ranges_cover_every_row_once(spark, bounds):
    spark.range(40).createOrReplaceTempView("range_probe")
    counts = [spark.sql(f"SELECT id FROM range_probe WHERE {p}").count() for p in jdbc.range_predicates("id", bounds)]
    assert len(counts) == len(bounds) + 1 and sum(counts) == 40


def test_page_bounds():
    assert jdbc.page_bounds(100, 4) == ["'(25,0)'::tid", "'(50,0)'::tid", "'(75,0)'::tid"]
    assert jdbc.page_bounds(0, 4) == jdbc.page_bounds(9, 1) == []


def test_table_is_replaced_after_all_rows_are_written(spark, monkeypatch):
    done = []
    monkeypatch.setattr(jdbc, "write_table", lambda df, conn, table, **_: done.append(f"write {table}"))
    monkeypatch.setattr(jdbc, "_execute", lambda spark, conn, statements: done.extend(statements))
    jdbc.replace_table(spark.range(1), jdbc.Connection("jdbc:oracle:thin:@db:1521:xe"), "sales")
    assert done == ["write sales_new", "ALTER TABLE sales RENAME TO sales_old",
                    "ALTER TABLE sales_new RENAME TO sales", "DROP TABLE sales_old"]
    assert jdbc.swap_statements("jdbc:mysql://db/x", "a", "b", "c")[0] == "RENAME TABLE a TO c, b TO a"


def test_parallel_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc.read_table(spark, jdbc.Connection("jdbc:postgresql://db/x"), "t",
                        partition_column="id", num_partitions=4)


def test_run_sql_over_named_frames(spark):
    from weekwise.sources import run_sql

    sales = spark.createDataFrame([("P1", 2.0), ("P1", 3.0), ("P2", 1.0)], "product string, qty double")
    out = run_sql(spark, "SELECT product, sum(qty) AS qty FROM {sales} GROUP BY product", sales=sales)
    assert sorted(tuple(r) for r in out.collect()) == [("P1", 5.0), ("P2", 1.0)]


def test_project_sales_constant_name(spark):
    from weekwise.operators.columns import project_sales

    df = spark.createDataFrame([("A1", "P1", "201501", 3)], "regionid string, product string, "
                               "yearweek string, qty int")
    r = project_sales(df).collect()[0]
    assert tuple(r) == ("A1_P1", "A1", "P1", "201501", 3.0, "test")


def test_split_predicates_use_the_database_hash():
    preds = jdbc.split_predicates("regionid", 3, jdbc.hash_sql_for("jdbc:oracle:thin:@db:1521/x"))
    assert preds[0] == "regionid IS NOT NULL AND (COALESCE(ORA_HASH(regionid), 0) - 3 * FLOOR(COALESCE(ORA_HASH(regionid), 0) / 3)) = 0"
    assert preds[-1] == "regionid IS NULL" and len(preds) == 4
    assert jdbc.hash_sql_for("jdbc:derby:memory:x") == jdbc.PORTABLE_HASH_SQL


def test_weekly_csv_keeps_empty_text_and_nulls(spark, scratch):
    from decimal import Decimal

    df = spark.createDataFrame([("A1", "", "201501", Decimal("0")), ("A2", None, "201502", None),
                                ("A3", " P ", None, Decimal("-1.5"))],
                               "regionid string, product string, yearweek string, qty decimal(38,10)")
    exports.export_weekly_csv(df, f"{scratch}/w")
    back = sorted(exports.read_weekly_csv(spark, f"{scratch}/w").collect())
    assert [tuple(r) for r in back] == [("A1", "", "201501", "0.0000000000"),
                                        ("A2", None, "201502", None),
                                        ("A3", " P ", None, "-1.5000000000")]


def test_work_dir_is_fresh_and_under_the_checkpoint_folder(spark):
    from weekwise.sources.tables import work_dir

    base = spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))
