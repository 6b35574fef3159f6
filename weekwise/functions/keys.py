"""Series keys: one text label per region and product series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_key(region: str | Column = "regionid", product: str | Column = "product",
               sep: str = "_") -> Column:
    """``region + sep + product``; null when either part is null.

    ``concat`` is used rather than ``concat_ws`` because the latter silently
    skips a null part and would build a misleading key.
    """
    return F.concat(_col(region), F.lit(sep), _col(product))


def key_product(key: str | Column, sep: str = "_") -> Column:
    """The text after the last separator: product ids hold no separator."""
    return F.substring_index(_col(key), sep, -1)


def key_region(key: str | Column, sep: str = "_") -> Column:
    """The text before the last separator, so region ids that contain the
    separator (``A00_01234``) come back intact."""
    k = _col(key)
    return F.left(k, F.length(k) - F.length(key_product(k, sep)) - F.lit(len(sep)))


def ascii_upper(text: str | Column) -> Column:
    """Upper-case a to z and leave every other letter as it is. Text of ASCII letters
    alone, as most ids are, takes the much faster ``upper``."""
    t, letters = _col(text), "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.octet_length(t) == F.length(t), F.upper(t)).otherwise(F.translate(t, letters, letters.upper()))
