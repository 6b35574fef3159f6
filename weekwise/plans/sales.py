"""Row-level jobs over the weekly sales fact: checks, filters, caps, keys,
period columns, rounding, previews and schema inspection.

Each job reads the ``weekly_volume`` table from a folder of tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the table, for testing against an independent engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.keys import series_key
from weekwise.functions.numeric import capped, round_ties_up as ties_up_expr
from weekwise.operators import columns as C
from weekwise.operators import filters as FL
from weekwise.sources.schema import describe_schema
from weekwise.sources.tables import read_table, table_path

DEFAULT_PRODUCTS = ("PRODUCT1", "PRODUCT2")
SIX_DIGITS_SQL = "regexp_full_match(yearweek, '[0-9]{6}')"


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weekly_volume")


def cap_beside_original(spark: SparkSession, tables_dir: str, upper: float = 700000) -> DataFrame:
    """Capped quantity beside the original, keyed by series and week."""
    df = _sales(spark, tables_dir)
    return df.select(series_key().alias("key"), "yearweek",
                     F.col("qty").cast("double").alias("qty"),
                     capped(F.col("qty").cast("double"), upper).alias("new_qty"))


CAP_BESIDE_ORIGINAL_SQL = """
SELECT regionid || '_' || product AS key, yearweek, CAST(qty AS DOUBLE) AS qty,
       CASE WHEN CAST(qty AS DOUBLE) > 700000 THEN 700000.0 ELSE CAST(qty AS DOUBLE) END AS new_qty
FROM weekly_volume
"""


def cap_in_place(spark: SparkSession, tables_dir: str, upper: float = 700000) -> DataFrame:
    """Quantities above ``upper`` lowered to it, all rows kept."""
    return C.cap(_sales(spark, tables_dir), "qty", upper)


CAP_IN_PLACE_SQL = """
SELECT regionid, product, yearweek,
       CASE WHEN CAST(qty AS DOUBLE) > 700000 THEN 700000.0 ELSE CAST(qty AS DOUBLE) END AS qty
FROM weekly_volume
"""


def keep_wellformed_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose period text has six characters."""
    return FL.keep_wellformed(_sales(spark, tables_dir))


KEEP_WELLFORMED_PERIODS_SQL = "SELECT * FROM weekly_volume WHERE length(yearweek) = 6"


def drop_extra_weeks(spark: SparkSession, tables_dir: str, max_week: int = 52) -> DataFrame:
    """Rows of six-digit periods with week at most ``max_week``."""
    return FL.drop_extra_weeks(_sales(spark, tables_dir), max_week=max_week)


DROP_EXTRA_WEEKS_SQL = f"""
SELECT * FROM weekly_volume
WHERE {SIX_DIGITS_SQL} AND CAST(substr(yearweek, 5, 2) AS INT) <= 52
"""


def keep_products(spark: SparkSession, tables_dir: str,
                  products: Sequence[str] = DEFAULT_PRODUCTS) -> DataFrame:
    """Rows of the listed products, exact match."""
    return FL.keep_products(_sales(spark, tables_dir), products)


KEEP_PRODUCTS_SQL = "SELECT * FROM weekly_volume WHERE product IN ('PRODUCT1', 'PRODUCT2')"


def analysis_scope(spark: SparkSession, tables_dir: str,
                   products: Sequence[str] = DEFAULT_PRODUCTS, min_year: int = 2015,
                   max_week: int = 52) -> DataFrame:
    """Rows of listed products from ``min_year`` in regular weeks."""
    return FL.keep_scope(_sales(spark, tables_dir), products, min_year, max_week)


ANALYSIS_SCOPE_SQL = f"""
SELECT * FROM weekly_volume
WHERE {SIX_DIGITS_SQL} AND CAST(substr(yearweek, 1, 4) AS INT) >= 2015
  AND CAST(substr(yearweek, 5, 2) AS INT) <= 52 AND product IN ('PRODUCT1', 'PRODUCT2')
"""


def period_lookup_count(spark: SparkSession, tables_dir: str, regionid: str = "A0000001",
                        product: str = "PRODUCT1", yearweek: str = "201601") -> DataFrame:
    """How many well-formed rows one region, product and week has."""
    rows = FL.lookup(FL.keep_wellformed(_sales(spark, tables_dir)),
                     regionid=regionid, product=product, yearweek=yearweek)
    return rows.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(regionid).alias("regionid"), F.lit(product).alias("product"),
        F.lit(yearweek).alias("yearweek"), "n_rows")


PERIOD_LOOKUP_COUNT_SQL = """
SELECT 'A0000001' AS regionid, 'PRODUCT1' AS product, '201601' AS yearweek, count(*) AS n_rows
FROM weekly_volume
WHERE length(yearweek) = 6 AND regionid = 'A0000001' AND product = 'PRODUCT1' AND yearweek = '201601'
"""


def round_number_rows(spark: SparkSession, tables_dir: str, step: int = 10) -> DataFrame:
    """Rows whose quantity is a whole multiple of ``step``."""
    return FL.keep_round_numbers(_sales(spark, tables_dir), "qty", step)


ROUND_NUMBER_ROWS_SQL = """
SELECT * FROM weekly_volume WHERE qty = floor(qty) AND floor(qty) % 10 = 0
"""


def normalize_column_names(spark: SparkSession, tables_dir: str,
                           names: Sequence[str] = ("ACCOUNTID", "PRODUCT", "YEARWEEK", "QTY")
                           ) -> DataFrame:
    """Columns renamed by position, then lower-cased."""
    return C.lowercase_columns(C.rename_all(_sales(spark, tables_dir), names))


NORMALIZE_COLUMN_NAMES_SQL = """
SELECT regionid AS accountid, product, yearweek, qty FROM weekly_volume
"""


def series_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row with its series key (null when a part is null)."""
    return C.with_series_key(_sales(spark, tables_dir)).select(
        "regionid", "product", "yearweek", "key")


SERIES_KEY_SQL = """
SELECT regionid, product, yearweek, regionid || '_' || product AS key FROM weekly_volume
"""


def split_series_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct series keys split back into region and product."""
    keys = (_sales(spark, tables_dir).where(F.col("product").isNotNull())
            .select(series_key().alias("key")).distinct())
    return C.split_series_key(keys, "key", "region", "product")


SPLIT_SERIES_KEY_SQL = """
WITH k AS (SELECT DISTINCT regionid || '_' || product AS key FROM weekly_volume
           WHERE product IS NOT NULL)
SELECT key, regexp_extract(key, '^(.*)_[^_]*$', 1) AS region, regexp_extract(key, '[^_]*$') AS product
FROM k
"""


def year_week_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and week text split from the period, unchecked."""
    return C.with_year_week(_sales(spark, tables_dir)).select(
        "regionid", "product", "yearweek", "year", "week")


YEAR_WEEK_COLUMNS_SQL = """
SELECT regionid, product, yearweek, substr(yearweek, 1, 4) AS year, substr(yearweek, 5, 2) AS week
FROM weekly_volume
"""


def round_ties_up(spark: SparkSession, tables_dir: str, digits: int = 0) -> DataFrame:
    """Quantities rounded with exact halves toward +infinity, decided on the
    stored decimal value."""
    df = _sales(spark, tables_dir)
    return df.select("regionid", "product", "yearweek", F.col("qty").cast("double").alias("qty"),
                     ties_up_expr("qty", digits, decimal=True).alias("rounded"))


ROUND_TIES_UP_SQL = """
SELECT regionid, product, yearweek, CAST(qty AS DOUBLE) AS qty,
       CAST(floor(qty + 0.5) AS DOUBLE) AS rounded
FROM weekly_volume
"""


def top_rows_preview(spark: SparkSession, tables_dir: str, regionid: str = "A0000001",
                     n: int = 20) -> DataFrame:
    """The first ``n`` rows of one region by product, period and quantity."""
    rows = FL.lookup(_sales(spark, tables_dir), regionid=regionid)
    return C.preview(rows, n, ["product", "yearweek", "qty"])


TOP_ROWS_PREVIEW_SQL = """
SELECT * FROM weekly_volume WHERE regionid = 'A0000001'
ORDER BY product NULLS FIRST, yearweek NULLS FIRST, qty NULLS FIRST LIMIT 20
"""


def table_schema(spark: SparkSession, tables_dir: str, table: str = "weekly_volume") -> DataFrame:
    """Columns of a stored table as read: position, name, type, nullability."""
    return describe_schema(spark, spark.read.parquet(table_path(tables_dir, table)))
