"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

TABLES = ("weekly_volume", "promo_weekly", "product_master", "region_master", "group_master",
          "channel_lines", "text_lines", "volume_feed", "season_params")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def _key(t):
    out = []
    for v in t:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.6e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def diff(got: list[tuple], exp: list[tuple], rel: float = 1e-9, ordered: bool = False) -> str | None:
    if len(got) != len(exp):
        return f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for i, (a, b) in enumerate(zip(got, exp)):
        for x, y in zip(a, b):
            if x is None and y is None:
                continue
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=rel,
                                                              abs_tol=1e-9):
                    return f"row {i}: {a} != {b}"
            elif x != y:
                return f"row {i}: {a} != {b}"
    return None


def spark_vs_sql(result, sql: str, con, ordered: bool = False) -> str | None:
    got = result.toPandas()
    exp = con.execute(sql).df()
    cols = list(got.columns)
    missing = [c for c in cols if c not in exp.columns]
    if missing:
        return f"SQL lacks columns {missing}"
    return diff(rows(got, cols), rows(exp, cols), ordered=ordered)
