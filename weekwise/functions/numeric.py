"""Numeric expressions: capping, the two rounding rules and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(value: str | Column) -> Column:
    """Text that writes a number, without surrounding blanks; else null. A cast
    alone would also read ``7d`` and ``NaN``."""
    text = F.trim(_col(value).cast("string"))
    return F.when(text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text)


def mean_ties_up(total: Column, count: Column) -> Column:
    """``total / count`` rounded to a whole number with exact halves upward.

    ``total`` is a decimal sum, so that neither the order of the rows nor a
    double's last digit decides a tie. The result is a double, null for no rows.
    """
    n = F.when(count > 0, count).cast(DecimalType(20, 0))
    rest = F.pmod(total, n)
    whole = F.round((total - rest).cast("double") / n.cast("double"))
    return whole + (rest * 2 >= n).cast("double")


def capped(value: str | Column, upper: float) -> Column:
    """Lower values above ``upper`` to ``upper``; nulls and low values pass.

    ``least`` is avoided on purpose: it would turn a null into the cap.
    """
    c = _col(value)
    return F.when(c > F.lit(upper), F.lit(upper).cast("double")).otherwise(c)


def round_ties_up(value: str | Column, digits: int = 0, decimal: bool = False) -> Column:
    """Round to ``digits`` places with exact halves going toward +infinity.

    -2.5 gives -2 and 2.5 gives 3. For a double the rounding follows the
    double's exact value: with ``y = x * 10**digits`` the result is
    ``floor(y) + (y - floor(y) >= 0.5)``, which is exact for ``digits = 0``.
    With ``decimal=True`` the input is a decimal column and the arithmetic
    stays in decimal, so the stored decimal value decides halves. Non-finite
    doubles pass through unchanged. The result is a double.
    """
    c = _col(value)
    if decimal:
        if not digits:
            part = F.pmod(c, F.lit(1).cast(DecimalType(1, 0)))
            return F.floor(c).cast("double") + (part >= F.lit(0.5).cast(DecimalType(2, 1))).cast("double")
        # Keep the operands narrow so decimal arithmetic keeps all 10 places.
        d = c.cast(DecimalType(28, 10))
        d = d * F.lit(10**digits).cast(DecimalType(digits + 1, 0))
        return F.floor(d + F.lit(0.5)).cast("double") / F.lit(float(10**digits))
    x = c.cast("double")
    y = x * F.lit(float(10**digits))
    fl = F.floor(y).cast("double")
    rounded = (fl + (y - fl >= F.lit(0.5)).cast("double")) / F.lit(float(10**digits))
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, rounded).otherwise(x)


def round_half_away(value: str | Column, digits: int = 2, via_scale: int = 10) -> Column:
    """Report rounding: take the value to ``via_scale`` decimal places, then
    round to ``digits`` with halves away from zero.

    Going through ``decimal(38, via_scale)`` first removes floating-point
    summation noise, so exact ties are decided the same way everywhere.
    """
    d = _col(value).cast(DecimalType(38, via_scale))
    return F.round(d, digits).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def is_whole_multiple(value: str | Column, step: int = 10) -> Column:
    """True when the value is a whole number divisible by ``step``.

    Works on the stored number, never on its text: ``33.0`` is not a
    multiple of ten even though its text ends in zero.
    """
    c = _col(value)
    return (c == F.floor(c)) & (F.pmod(F.floor(c), F.lit(step)) == 0)
