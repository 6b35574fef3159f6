"""Group-level sales delivered as headed CSV files, all values text.

``parse_lines`` types the text and tags each row good or bad with a reason;
good rows feed the weekly group totals, bad rows go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.periods import regular_week
from weekwise.operators.joins import with_product_group
from weekwise.sources.files import read_csv, write_table
from weekwise.sources.tables import read_table

# An optional minus sign, digits and an optional fraction.
QTY_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Trimmed, typed rows with ``valid`` and ``reason`` (``bad_period`` or
    ``bad_qty``; null for good rows). Thousands commas are removed from the
    quantity before it is read."""
    region = F.trim(F.col("regionid"))
    group = F.trim(F.col("productgroup"))
    period = F.trim(F.col("yearweek"))
    qty_txt = F.regexp_replace(F.trim(F.col("qty")), ",", "")
    period_ok = regular_week(period, max_week=53, min_week=1)
    qty_ok = F.coalesce(qty_txt.rlike(QTY_PATTERN), F.lit(False))
    valid = period_ok & qty_ok
    return lines.select(
        region.alias("regionid"), group.alias("productgroup"), period.alias("yearweek"),
        F.when(valid, qty_txt.cast("double")).alias("qty"),
        valid.alias("valid"),
        F.when(~period_ok, "bad_period").when(~qty_ok, "bad_qty").alias("reason"),
    )


def parse_channel_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed group sales lines with validity and reason."""
    return parse_lines(read_table(spark, tables_dir, "channel_lines"))


PARSE_CHANNEL_LINES_SQL = r"""
WITH t AS (SELECT trim(regionid) AS regionid, trim(productgroup) AS productgroup,
                  trim(yearweek) AS yearweek, replace(trim(qty), ',', '') AS q FROM channel_lines),
c AS (SELECT *, coalesce(regexp_full_match(yearweek, '[0-9]{6}')
                         AND TRY_CAST(substr(yearweek, 5, 2) AS INT) BETWEEN 1 AND 53, false) AS pok,
             coalesce(regexp_full_match(q, '-?[0-9]+(\.[0-9]+)?'), false) AS qok
      FROM t)
SELECT regionid, productgroup, yearweek, CASE WHEN pok AND qok THEN CAST(q AS DOUBLE) END AS qty,
       pok AND qok AS valid,
       CASE WHEN NOT pok THEN 'bad_period' WHEN NOT qok THEN 'bad_qty' END AS reason
FROM c
"""


def write_parsed_lines(lines: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Write good rows to the typed table and bad rows, with their reason, to
    a quarantine table. The parsed rows are persisted once for both writes."""
    parsed = parse_lines(lines).persist()
    try:
        write_table(parsed.where("valid").drop("valid", "reason"), good_path)
        write_table(parsed.where("NOT valid"), quarantine_path)
    finally:
        parsed.unpersist()


def group_totals(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Weekly quantity and distinct regions per upper-cased group code, with
    the group's name."""
    good = parse_lines(lines).where("valid").withColumn("productgroup", F.upper("productgroup"))
    totals = good.groupBy("productgroup", "yearweek").agg(
        F.sum("qty").alias("qty"), F.countDistinct("regionid").alias("n_regions"))
    names = groups.select(F.col("productid"), F.col("productname"))
    out = totals.join(names, totals.productgroup == names.productid, "left")
    return out.select("productgroup", "productname", "yearweek", "qty", "n_regions")


def group_weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly quantity per product group and its name across regions."""
    return group_totals(read_table(spark, tables_dir, "channel_lines"),
                        read_table(spark, tables_dir, "group_master"))


GROUP_WEEKLY_TOTALS_SQL = f"""
WITH p AS ({PARSE_CHANNEL_LINES_SQL})
SELECT upper(p.productgroup) AS productgroup, g.productname, p.yearweek, sum(p.qty) AS qty,
       count(DISTINCT p.regionid) AS n_regions
FROM p LEFT JOIN group_master g ON upper(p.productgroup) = g.productid
WHERE p.valid GROUP BY upper(p.productgroup), g.productname, p.yearweek
"""


def group_sales_with_names(sales: DataFrame, groups: DataFrame) -> DataFrame:
    """Group sales joined to group names; unmatched rows keep null names."""
    out = with_product_group(sales, groups)
    return out.select("regionid", "productgroup", "yearweek", "qty", "productid", "productname")


def group_sales_from_csv(spark: SparkSession, sales_path: str, groups_path: str) -> DataFrame:
    """Read both CSV sources with their header names, all text, and join."""
    return group_sales_with_names(read_csv(spark, sales_path), read_csv(spark, groups_path))


GROUP_SALES_WITH_NAMES_SQL = """
SELECT s.regionid, s.productgroup, s.yearweek, s.qty, g.productid, g.productname
FROM channel_lines s LEFT JOIN group_master g ON s.productgroup = g.productid
"""
