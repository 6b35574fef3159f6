"""Year-week period expressions.

Sales periods are ISO-week years written ``YYYYWW`` as text. They are kept as
text throughout: comparisons on six-digit strings order the same way as the
periods, and a text range predicate reaches the Parquet scan as a pushed
filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_six_digits(period: str | Column) -> Column:
    """True when the period is exactly six digits; null for a null period."""
    return _col(period).rlike(r"\A[0-9]{6}\z")


def year_text(period: str | Column) -> Column:
    """Characters 1-4 of the period, unchecked."""
    return F.substring(_col(period), 1, 4)


def week_text(period: str | Column) -> Column:
    """Characters 5-6 of the period, unchecked."""
    return F.substring(_col(period), 5, 2)


def week_number(period: str | Column) -> Column:
    """Characters 5-6 read as an integer; null when they are not a number."""
    return _try_int(week_text(period))


def _try_int(c: Column) -> Column:
    return c.try_cast("int")


def regular_week(period: str | Column, max_week: int = 52, min_week: int = 0) -> Column:
    """A six-digit period whose week lies in ``min_week..max_week``.

    Never null: a null or malformed period gives false, so the expression is
    safe inside ``CASE`` as well as ``WHERE``.
    """
    wk = _try_int(week_text(period))
    return F.coalesce(
        is_six_digits(period) & (wk >= F.lit(min_week)) & (wk <= F.lit(max_week)),
        F.lit(False),
    )


def feed_period_parts(period: str | Column, sep: str = ";") -> tuple[Column, Column, Column]:
    """Parse a delivered ``year;week`` period into (year, week, yearweek).

    Fields after the second are ignored and blanks around a field are
    ignored. The period is valid when the year is four digits and the week is
    one or two digits from 1 to 53; otherwise all three results are null.
    """
    parts = F.split(_col(period), sep)
    y_txt = F.trim(F.get(parts, 0))
    w_txt = F.trim(F.get(parts, 1))
    w_num = _try_int(w_txt)
    valid = F.coalesce(
        y_txt.rlike(r"\A[0-9]{4}\z")
        & w_txt.rlike(r"\A[0-9]{1,2}\z")
        & (w_num >= 1)
        & (w_num <= 53),
        F.lit(False),
    )
    year = F.when(valid, y_txt.cast("int"))
    week = F.when(valid, w_num)
    yearweek = F.when(valid, F.concat(y_txt, F.lpad(w_num.cast("string"), 2, "0")))
    return year, week, yearweek
