"""Feed streaming jobs: replays counted once, restatements resolved by load
time whatever the arrival order, and restarts from the checkpoint that
neither lose nor repeat messages."""

import datetime as dt

import pytest

from weekwise.plans.feed import lateness, with_feed_periods
from weekwise.streaming import feed as S

FEED = ("feed_id bigint, loaded_at timestamp, regionid string, product string, period string, "
        "qty double, source string")


def ts(day, hour=0):
    return dt.datetime(2016, 3, day, hour, tzinfo=dt.timezone.utc)


# Made-up delivery messages for the tests.
PART1 = [
    (1, ts(1), "R1", "P1", "2016;7", 10.0, "EDI"),
    (2, ts(2), "R1", "P1", "2016;7;R", 12.0, "EDI"),
    (3, ts(2, 5), "R2", "P1", " 2016; 08", None, "PORTAL"),
    (4, ts(3), "R2", "P1", "2016", 5.0, "MANUAL"),
]
PART2 = [
    (2, ts(2), "R1", "P1", "2016;7;R", 12.0, "EDI"),        # replay of message 2
    (5, ts(1, 12), "R1", "P1", "2016;7", 11.0, "EDI"),      # arrives late, older load time
    (6, ts(4), "R2", "P1", "2016;8", 7.0, "PORTAL"),
    (7, ts(4), "R3", "P2", None, 1.0, "EDI"),
]


def write_part(spark, folder, rows, name):
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/volume_feed.parquet/{name}")


def test_dedup_survives_restart(spark, scratch):
    tables = f"{scratch}/tables"
    folders = S.StreamFolders(f"{scratch}/job")
    write_part(spark, tables, PART1, "part=1")
    first = S.dedup_replays(spark, tables, folders)
    assert sorted(r["feed_id"] for r in first.collect()) == [1, 2, 3, 4]
    write_part(spark, tables, PART2, "part=2")
    second = S.dedup_replays(spark, tables, folders)
    assert sorted(r["feed_id"] for r in second.collect()) == [1, 2, 3, 4, 5, 6, 7]
    again = S.dedup_replays(spark, tables, folders)
    assert again.count() == 7


def test_latest_restatement_across_restarts(spark, scratch):
    tables = f"{scratch}/tables"
    folders = S.StreamFolders(f"{scratch}/job")
    write_part(spark, tables, PART1, "part=1")
    S.latest_restatements(spark, tables, folders)
    write_part(spark, tables, PART2, "part=2")
    latest = {(r["regionid"], r["yearweek"]): r for r in
              S.latest_restatements(spark, tables, folders).collect()}
    assert set(latest) == {("R1", "201607"), ("R2", "201608")}
    r1 = latest[("R1", "201607")]
    assert (r1["feed_id"], r1["qty"], r1["n_versions"]) == (2, 12.0, 3)
    r2 = latest[("R2", "201608")]
    assert (r2["feed_id"], r2["qty"], r2["n_versions"]) == (6, 7.0, 2)
    quarantined = spark.read.parquet(folders.quarantine)
    assert sorted(r["feed_id"] for r in quarantined.collect()) == [4, 7]
    totals = S.product_week_totals(S.resolve_latest(S.latest_table(spark, folders.output).rows())).collect()
    assert sorted((r["product"], r["yearweek"], r["qty"], r["n_regions"]) for r in totals) == [
        ("P1", "201607", 12.0, 1), ("P1", "201608", 7.0, 1)]


def test_latest_matches_batch_resolution_on_odd_feed(spark, data_dir, scratch):
    odd = f"{data_dir}/odd"
    got = S.feed_latest_restatement(spark, odd, f"{scratch}/job")
    feed = spark.read.parquet(f"{odd}/volume_feed.parquet").dropDuplicates(["feed_id"])
    valid = with_feed_periods(feed).where("yearweek IS NOT NULL")
    expected = {}
    for r in valid.collect():
        k = (r["regionid"], r["product"], r["yearweek"])
        best = expected.get(k)
        if best is None or (r["loaded_at"], r["feed_id"]) > (best[0]["loaded_at"], best[0]["feed_id"]):
            expected[k] = (r, (best[1] if best else 0) + 1)
        else:
            expected[k] = (best[0], best[1] + 1)
    rows = got.collect()
    assert len(rows) == len(expected)
    for r in rows:
        w, n = expected[(r["regionid"], r["product"], r["yearweek"])]
        assert (r["feed_id"], r["n_versions"]) == (w["feed_id"], n)
        assert r["qty"] == w["qty"] or (r["qty"] is None and w["qty"] is None)


def test_daily_counts_out_of_order(spark, scratch):
    tables = f"{scratch}/tables"
    folders = S.StreamFolders(f"{scratch}/job")
    write_part(spark, tables, PART1, "part=1")
    S.daily_load_counts(spark, tables, folders)
    write_part(spark, tables, PART2, "part=2")
    got = {(r["window_start"].day, r["source"]): r
           for r in S.daily_load_counts(spark, tables, folders).collect()}
    assert got[(1, "EDI")]["n_messages"] == 2 and got[(1, "EDI")]["total_qty"] == 21.0
    assert got[(2, "EDI")]["n_messages"] == 1
    assert got[(2, "PORTAL")]["total_qty"] is None
    assert sum(r["n_messages"] for r in got.values()) == 7


def test_restate_replaces_and_adds(spark):
    fact = spark.createDataFrame(
        [("R1", "P1", "201607", 1.0), ("R1", "P1", "201607", 1.0), ("R1", "P1", "201606", 3.0),
         ("R1", None, "201607", 4.0)], "regionid string, product string, yearweek string, qty double")
    latest = spark.createDataFrame([("R1", "P1", "201607", 9.0), ("R9", "P1", "201601", 2.0)],
                                   "regionid string, product string, yearweek string, qty double")
    got = sorted((r["regionid"], r["product"] or "", r["yearweek"], r["qty"], r["origin"])
                 for r in S.restate(fact, latest).collect())
    assert got == [("R1", "", "201607", 4.0, "fact"), ("R1", "P1", "201606", 3.0, "fact"),
                   ("R1", "P1", "201607", 9.0, "feed"), ("R9", "P1", "201601", 2.0, "feed")]


def test_lateness_days(spark):
    rows = [(1, dt.datetime(2016, 2, 22, 12, tzinfo=dt.timezone.utc), "R", "P", "2016;7", 1.0, "EDI"),
            (1, dt.datetime(2016, 2, 22, 12, tzinfo=dt.timezone.utc), "R", "P", "2016;7", 1.0, "EDI"),
            (2, dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc), "R", "P", "2014;53", 1.0, "EDI"),
            (3, dt.datetime(2016, 1, 4, tzinfo=dt.timezone.utc), "R", "P", "2015;53", 1.0, "EDI")]
    out = lateness(spark.createDataFrame(rows, FEED)).collect()[0]
    # ISO week 7 of 2016 ends on Monday 22 February; week 53 of 2015 on Monday 4 January 2016.
    assert out["n_messages"] == 2
    assert out["max_delay_days"] == pytest.approx(0.5)
    assert out["mean_delay_days"] == pytest.approx(0.25)


@pytest.mark.parametrize("name", ["dedup", "latest", "totals", "daily"])
def test_stream_results_match_sql_on_odd_rows(spark, data_dir, scratch, name):
    from tests.compare import duck, spark_vs_sql

    odd = f"{data_dir}/odd"
    fn, sql = {
        "dedup": (S.feed_dedup_replays, S.FEED_DEDUP_REPLAYS_SQL),
        "latest": (S.feed_latest_restatement, S.FEED_LATEST_RESTATEMENT_SQL),
        "totals": (S.feed_product_week_totals, S.FEED_PRODUCT_WEEK_TOTALS_SQL),
        "daily": (S.feed_daily_load_counts, S.FEED_DAILY_LOAD_COUNTS_SQL),
    }[name]
    problem = spark_vs_sql(fn(spark, odd, f"{scratch}/{name}"), sql, duck(odd))
    assert problem is None, problem
