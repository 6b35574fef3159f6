"""Reshaping measures between wide and long form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_measures(df: DataFrame, ids: Sequence[str], measures: Mapping[str, str],
                   name: str = "measure", value: str = "sales") -> DataFrame:
    """Long form: one row per input row and measure, labelled by the keys of
    ``measures`` (``{label: column}``). Duplicates are kept. One pass over
    the input, unlike a union of projections which scans it twice."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(label) for label, c in measures.items()])
    return cast.unpivot(list(ids), list(measures), name, value).select(name, *ids, value)
