"""Y/N flag codes for modelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_code(flag: str | Column, yes: str = "Y") -> Column:
    """1 when the flag is exactly ``yes``; 0 for anything else, null included.

    Case matters: a lower-case ``y`` is not a yes.
    """
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c == F.lit(yes), F.lit(1)).otherwise(F.lit(0)).cast("int")
