"""Per-series window operators: positions, centred moving averages, series
statistics on each row, and the ratio of a value to its trend.

A series is the rows of one key (region and product), ordered by period and
then value. Rows equal in key, period and value are interchangeable copies.

Scale design
------------
A plain ``Window.partitionBy(series)`` sorts all rows of a series in one task,
also when most of them are copies of the same weekly rows. The operators here
avoid that:

1. Copies are collapsed first. Rows are shuffled by series for it, so that no task holds
   more groups than its share, however large the splits of the input are. A task counts
   the copies of its series as they arrive and sorts only different rows.
2. Around a position, a centred window of half-width ``h`` sees ``h`` rows to
   each side. A run of more than ``2h`` copies is therefore as good as ``2h + 1``
   rows, of which the middle one stands for all that see only copies of their own
   value: it has a weight ``w``. Sliding frames over these rows are exact.
3. Rows of weight above 1 are repeated only when a per-row result is asked for.

Everything stays in JVM-side expressions; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekwise.functions.numeric import safe_ratio

# Copies are repeated in chunks of this many rows, so no single array has to hold
# a very large run.
EXPAND_CHUNK = 1 << 16


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Shuffle rows by ``columns`` into all of the session's shuffle partitions.

    Without a number, Spark merges partitions by their compressed size. Weekly rows
    shrink to a tenth, so a task would hold millions of them in memory."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def compress_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys + order`` with its number of copies ``m``."""
    return _count_copies(spread(df, *keys, order[0]), [*keys, *order])


def runs_by_series(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``compress_runs``, with all runs of a series in one partition. Rows are shuffled
    once, by series. Jobs that take several results from the same rows share this shuffle."""
    return _count_copies(spread(df, *keys), [*keys, *order])


def _count_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("m"))


def repeat_rows(df: DataFrame, times: str, number: str) -> DataFrame:
    """Repeat each row as often as ``times`` says, in place of which comes ``number``,
    counted from 0."""
    n = F.col(times).cast("long")
    chunks = df.withColumn("__chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((n - 1) / EXPAND_CHUNK).cast("long"))))
    first = F.col("__chunk") * EXPAND_CHUNK
    return (chunks.withColumn(number, F.explode(F.sequence(first, F.least(n, first + EXPAND_CHUNK) - 1)))
            .drop(times, "__chunk"))


def _check_order(order: int) -> None:
    if order <= 2:
        raise ValueError(f"moving-average order must be above 2, got {order}")


def _short_filter(order: int, on_short: str) -> Column:
    n = F.col("n")
    if on_short == "drop":
        return n >= order
    if on_short == "keep":
        return F.lit(True)
    if on_short == "error":
        return F.when(
            n < order,
            F.raise_error(F.lit(f"a series is shorter than the moving-average order {order}")),
        ).otherwise(F.lit(True))
    raise ValueError("on_short must be 'drop', 'keep' or 'error'")


def moving_average_entries(df: DataFrame, keys: Sequence[str], period: str, value: str,
                           order: int = 17, edges: str = "shrink", on_short: str = "drop") -> DataFrame:
    """Weighted moving-average entries: the compact form of a per-row result.

    Columns: ``keys, period, value, p, w, ma``. An entry stands for the ``w`` rows
    from position ``p`` on, all with the same average; ``w`` is 1 except inside long
    runs of copies. Aggregates over rows are ``sum(w * f) / sum(w)`` over these entries.
    ``weekwise.operators.averages`` takes orders from a column.
    """
    _check_order(order)
    if edges not in ("null", "shrink"):
        raise ValueError("edges must be 'null' or 'shrink'")
    h = order // 2
    m, k, w, x = F.col("m"), F.col("__k"), F.col("w"), F.col(value).cast("double")
    rows = (runs_by_series(df, keys, [period, value])
            .withColumn("__k", F.explode(F.sequence(F.lit(1), F.least(m, F.lit(2 * h + 1)).cast("int"))))
            .withColumn("w", F.when((m > 2 * h) & (k == h + 1), m - 2 * h).otherwise(F.lit(1).cast("long"))))

    ordered = Window.partitionBy(*keys).orderBy(*_cols([period, value]), "__k")
    start, end = Window.unboundedPreceding, Window.unboundedFollowing
    rows = rows.withColumns({"p": F.sum("w").over(ordered.rowsBetween(start, 0)) - w + 1,
                             "n": F.sum("w").over(ordered.rowsBetween(start, end))}
                            | ({"__sum": F.sum(x).over(ordered.rowsBetween(-h, h))}
                               if order % 2 or edges == "shrink" else {})
                            | ({"__inner": F.sum(x).over(ordered.rowsBetween(1 - h, h - 1)),
                                "__ends": F.lag(x, h).over(ordered) + F.lead(x, h).over(ordered)}
                               if order % 2 == 0 else {}))
    p, n = F.col("p"), F.col("n")
    total = F.col("__sum") if order % 2 else F.col("__inner") + F.col("__ends") / 2
    ma = F.when(w > 1, x).when((p > h) & (p + h <= n), total / F.lit(float(order)))
    if edges == "shrink":
        ma = ma.otherwise(F.col("__sum") / (F.least(n, p + h) - F.greatest(F.lit(1), p - h) + 1).cast("double"))
    return rows.where(_short_filter(order, on_short)).select(*keys, period, value, "p", "w", ma.alias("ma"))


def moving_average(df: DataFrame, keys: Sequence[str] = ("regionid", "product"),
                   period: str = "yearweek", value: str = "x", order: int = 17,
                   edges: str = "null", on_short: str = "keep") -> DataFrame:
    """Centred moving average of ``value`` per series, one row per input row.

    Rows are numbered ``1..n`` per series by period then value (``pos``).
    Odd orders average positions ``pos-h..pos+h`` (``h = order // 2``). Even
    orders average the two adjacent windows ``pos-h..pos+h-1`` and
    ``pos-h+1..pos+h``, so the two end rows get half weight. Where the full
    window does not exist, ``edges="null"`` gives null and ``edges="shrink"``
    gives the plain mean of the rows within ``h`` positions.

    ``on_short``: ``"keep"`` series shorter than ``order`` (their ``ma`` is
    null or shrunk), ``"drop"`` them, or ``"error"`` to fail the job.
    """
    entries = moving_average_entries(df, keys, period, value, order, edges, on_short)
    return repeat_rows(entries, "w", "__i").select(
        *keys, period, value, (F.col("p") + F.col("__i")).cast("int").alias("pos"), "ma")


def with_position(df: DataFrame, keys: Sequence[str] = ("regionid", "product"),
                  period: str = "yearweek", value: str = "qty", start: int = 0) -> DataFrame:
    """Number each series' rows from ``start`` in period then value order
    (nulls first). Returns ``keys, period, value, pos`` per input row.

    Copies are counted first; each run of copies learns its first position
    from one running sum and is then repeated."""
    ordered = Window.partitionBy(*keys).orderBy(*_cols([period, value]))
    upto = F.sum("m").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    runs = runs_by_series(df, keys, [period, value]).withColumn("__first", upto - F.col("m"))
    return repeat_rows(runs, "m", "__i").select(
        *keys, period, value, (F.col("__first") + F.col("__i") + start).cast("int").alias("pos"))


def trend_ratio(value: str | Column, trend: str | Column) -> Column:
    """``value / trend``, or exactly 1.0 when the trend is zero."""
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(trend) if isinstance(trend, str) else trend
    return F.when(t == 0, F.lit(1.0)).otherwise(v.cast("double") / t.cast("double"))


def with_trend_ratio(df: DataFrame, value: str, trend: str, out: str = "ratio") -> DataFrame:
    """Append ``value / trend``, exactly 1.0 where the trend is zero."""
    return df.withColumn(out, trend_ratio(value, trend))


# --- series statistics attached to each row ---------------------------------

def series_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, mean and sample standard deviation per series, from a
    partially combined aggregate (no series is gathered in one place)."""
    v = F.col(value).cast("double")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
    )


def attach_series_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Append ``n``, ``mean`` and ``stddev`` of the row's series to each row.

    The statistics come from an aggregate joined back on the series key with
    null-safe equality (a null product is a series of its own). The join is
    a sort-merge or broadcast join chosen by Spark; adaptive execution splits
    a hot series on the row side across tasks.
    """
    stats = series_stats(df, keys, value)
    renamed = stats.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "n", "mean", "stddev")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"__k_{k}" for k in keys])


def with_series_mean(df: DataFrame, keys: Sequence[str], value: str,
                     out: str = "series_mean") -> DataFrame:
    """Append the mean of ``value`` over the row's series."""
    return attach_series_stats(df, keys, value).drop("n", "stddev").withColumnRenamed("mean", out)


def with_mean_ratio(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Append ``n``, ``mean``, ``stddev`` and ``ratio = value / mean`` (null
    when the mean is zero)."""
    out = attach_series_stats(df, keys, value)
    return out.withColumn("ratio", safe_ratio(F.col(value), F.col("mean")))


def with_deviation(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Append ``deviation = sqrt((value - mean)^2 / (n - 1))`` per row, a
    per-row scaled distance from the series mean (null for a one-row series).
    Its squares sum to the series' sample variance."""
    out = attach_series_stats(df, keys, value)
    dev = F.sqrt(F.try_divide(F.pow(F.col(value).cast("double") - F.col("mean"), 2),
                              (F.col("n") - 1).cast("double")))
    return out.withColumn("deviation", dev)


def with_level_ratio(df: DataFrame, keys: Sequence[str], value: str,
                     level_out: str = "avg_qty", ratio_out: str = "ratio") -> DataFrame:
    """Append the series level (the mean rounded to a whole number, halves
    up, rounded before dividing) and ``value / level`` (null when the level
    is 0, which every mean in ``[-0.5, 0.5)`` rounds to)."""
    from weekwise.operators.aggregates import series_level

    levels = series_level(df, keys, value, level_out)
    renamed = levels.select(*[F.col(k).alias(f"__k_{k}") for k in keys], level_out)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = c if cond is None else cond & c
    out = df.join(renamed, cond, "left").drop(*[f"__k_{k}" for k in keys])
    return out.withColumn(ratio_out, safe_ratio(F.col(value), F.col(level_out)))
