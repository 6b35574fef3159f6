"""Projections, casts, renames and other per-row column operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekwise.functions.flags import flag_code
from weekwise.functions.keys import key_product, key_region, series_key
from weekwise.functions.numeric import capped, number_text, round_half_away, round_ties_up
from weekwise.functions.periods import feed_period_parts, week_text, year_text

NUMBERS = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def project_sales(df: DataFrame, product_name: str | None = None,
                  constant_name: str = "test") -> DataFrame:
    """The analysts' view of sales rows: ``keycol`` (region and product),
    ``accountid`` (the region), ``product``, ``yearweek``, ``qty`` as double
    and ``product_name``, taken from the ``product_name`` column when given
    (after a product join) or set to ``constant_name`` otherwise."""
    name = F.col(product_name) if product_name else F.lit(constant_name)
    return df.select(series_key().alias("keycol"), F.col("regionid").alias("accountid"),
                     "product", "yearweek", F.col("qty").cast("double").alias("qty"),
                     name.alias("product_name"))


def cap(df: DataFrame, column: str = "qty", upper: float = 700000, out: str | None = None) -> DataFrame:
    """Lower values above ``upper`` to ``upper`` as double, in place or into
    ``out`` beside the original. Nulls and negatives pass unchanged."""
    return df.withColumn(out or column, capped(F.col(column).cast("double"), upper))


def cast_columns(df: DataFrame, types: Mapping[str, str], through_text: Iterable[str] = ()) -> DataFrame:
    """Cast columns to new types; text that does not parse becomes null.
    Columns in ``through_text`` are trimmed text before the cast."""
    text = set(through_text)
    out = df
    for name, t in types.items():
        c = F.col(name)
        if name in text:
            c = number_text(c) if t in NUMBERS or t.startswith("decimal") else F.trim(c.cast("string"))
        out = out.withColumn(name, c.try_cast(t))
    return out


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name, by position."""
    return df.toDF(*names)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name so later steps find them by name."""
    return df.toDF(*[c.lower() for c in df.columns])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Give the columns the schema's names by position, then its types."""
    named = df.toDF(*schema.names)
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def encode_flags(df: DataFrame, flags: Mapping[str, str], yes: str = "Y") -> DataFrame:
    """Add 0/1 code columns: ``{flag column: code column}``."""
    out = df
    for src, dst in flags.items():
        out = out.withColumn(dst, flag_code(src, yes))
    return out


def with_series_key(df: DataFrame, out: str = "key", region: str = "regionid",
                    product: str = "product", sep: str = "_") -> DataFrame:
    """Add the series key ``region + sep + product`` (null if either is)."""
    return df.withColumn(out, series_key(region, product, sep))


def split_series_key(df: DataFrame, key: str = "key", region_out: str = "region",
                     product_out: str = "product", sep: str = "_") -> DataFrame:
    """Recover region and product from a key: the product is the text after
    the last separator, the region everything before it."""
    return df.withColumn(region_out, key_region(key, sep)).withColumn(
        product_out, key_product(key, sep))


def with_year_week(df: DataFrame, period: str = "yearweek") -> DataFrame:
    """Add ``year`` (characters 1-4) and ``week`` (characters 5-6) as text."""
    return df.withColumn("year", year_text(period)).withColumn("week", week_text(period))


def round_measures(df: DataFrame, columns: Iterable[str], digits: int = 2,
                   ties: str = "away", out_suffix: str = "") -> DataFrame:
    """Round columns to ``digits`` places. ``ties="away"``: halves away from
    zero, after taking the value to 10 places; ``ties="ceiling"``: halves
    toward +infinity, decided by the exact stored value."""
    out = df
    for c in columns:
        dtype = dict(df.dtypes)[c]
        if ties == "away":
            expr = round_half_away(c, digits)
        elif ties == "ceiling":
            expr = round_ties_up(c, digits, decimal=dtype.startswith("decimal"))
        else:
            raise ValueError("ties must be 'away' or 'ceiling'")
        out = out.withColumn(c + out_suffix, expr)
    return out


def normalize_periods(df: DataFrame, column: str = "period", sep: str = ";") -> DataFrame:
    """Add ``year``, ``week`` (integers) and a padded ``yearweek`` parsed from
    ``year;week`` text; all three are null when the period is invalid."""
    year, week, yearweek = feed_period_parts(column, sep)
    return df.withColumn("year", year).withColumn("week", week).withColumn("yearweek", yearweek)


def order_by_period(df: DataFrame, period: str = "yearweek", *then: str) -> DataFrame:
    """Global ascending order by period, then the given columns (nulls
    first). A range-partitioned sort: no single task sorts everything."""
    return df.orderBy(F.col(period).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in then])


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stated order (Spark plans a top-n: each task
    keeps its best ``n`` rows, so nothing large moves)."""
    if not order_by:
        raise ValueError("a preview needs an order")
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
