"""Row filters on sales tables.

Each filter is a single Column predicate, so Catalyst can combine them and
push the parts it can (equality, ``IN``, ranges, ``IS NOT NULL``) into the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.functions.numeric import is_whole_multiple
from weekwise.functions.periods import is_six_digits, regular_week, year_text


def keep_wellformed(df: DataFrame, period: str = "yearweek", length: int = 6) -> DataFrame:
    """Keep rows whose period text has ``length`` characters; digits are not
    checked, so ``2015ab`` stays while ``20157`` and null go."""
    return df.where(F.length(F.col(period)) == length)


def drop_extra_weeks(df: DataFrame, period: str = "yearweek", max_week: int = 52,
                     on_invalid: str = "drop") -> DataFrame:
    """Keep six-digit periods whose week (characters 5-6) is at most
    ``max_week``; week 00 stays. Malformed or null periods are dropped, or
    fail the job with ``on_invalid="error"``."""
    return df.where(_period_check(period, max_week, on_invalid))


def _period_check(period: str, max_week: int, on_invalid: str) -> Column:
    ok = regular_week(period, max_week)
    if on_invalid == "drop":
        return ok
    if on_invalid == "error":
        bad_format = ~F.coalesce(is_six_digits(period), F.lit(False))
        return F.when(bad_format, F.raise_error(F.concat(
            F.lit("malformed period: "), F.coalesce(F.col(period), F.lit("null"))))).otherwise(ok)
    raise ValueError("on_invalid must be 'drop' or 'error'")


def usable_rows(df: DataFrame, period: str = "yearweek", qty: str = "qty", max_week: int = 52,
                on_invalid: str = "drop") -> DataFrame:
    """Rows with a six-digit period whose week is at most ``max_week`` and a
    usable quantity (not null, not NaN). ``on_invalid="error"`` fails the
    job on the first row that breaks either rule instead of dropping it;
    the check sits in the filter itself, so it cannot be pruned away."""
    q = F.col(qty)
    q_ok = q.isNotNull()
    if df.schema[qty].dataType.typeName() in ("double", "float"):
        q_ok = q_ok & ~F.isnan(q)
    if on_invalid == "drop":
        return df.where(q_ok & regular_week(period, max_week))
    if on_invalid == "error":
        return df.where(F.when(~F.coalesce(q_ok, F.lit(False)), F.raise_error(F.concat(
            F.lit("unusable quantity in period "), F.coalesce(F.col(period), F.lit("null")))))
            .otherwise(_period_check(period, max_week, "error")))
    raise ValueError("on_invalid must be 'drop' or 'error'")


def keep_products(df: DataFrame, products: Iterable[str] | None, column: str = "product") -> DataFrame:
    """Keep rows whose product equals a listed id exactly (case and blanks
    matter; null never matches), or all rows for ``products=None``."""
    if products is None:
        return df
    return df.where(F.col(column).isin(list(products)))


def keep_scope(df: DataFrame, products: Iterable[str] | None, min_year: int = 2015,
               max_week: int = 52, period: str = "yearweek",
               product: str = "product") -> DataFrame:
    """Rows in analysis scope: listed product (any for None), six-digit period, year at
    least ``min_year``, week at most ``max_week``; bounds inclusive.

    The year bound is also written as ``period >= 'YYYY00'`` so the scan can
    skip row groups by their statistics."""
    return keep_products(df, products, product).where(
        (F.col(period) >= F.lit(f"{min_year:04d}00"))
        & regular_week(period, max_week)
        & (year_text(period).try_cast("int") >= min_year)
    )


def lookup(df: DataFrame, **equals: object) -> DataFrame:
    """Rows equal to every given column value."""
    cond = F.lit(True)
    for name, v in equals.items():
        cond = cond & (F.col(name) == F.lit(v))
    return df.where(cond)


def between_periods(df: DataFrame, start: str, end: str, period: str = "yearweek") -> DataFrame:
    """Keep rows whose period text lies in ``start..end`` inclusive."""
    return df.where(F.col(period).between(start, end))


def keep_round_numbers(df: DataFrame, column: str = "qty", step: int = 10) -> DataFrame:
    """Keep rows whose value is a whole multiple of ``step`` (0 and negative
    multiples included)."""
    return df.where(is_whole_multiple(column, step))
