"""Approximate aggregates against exact answers computed in DuckDB."""

import math
import os

import pytest

from tests.compare import duck
from weekwise.plans import promo, series


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_regions_per_product_error(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = {r["product"]: r["n_regions"] for r in series.approx_regions_per_product(spark, path).collect()}
    exact = dict(duck(path).execute(
        "SELECT product, count(DISTINCT regionid) FROM weekly_volume WHERE product IS NOT NULL "
        "GROUP BY product").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[p] - n) / n for p, n in exact.items()]
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_qty_percentiles_rank(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = promo.approx_qty_percentiles(spark, path).collect()
    con = duck(path)
    for r in got:
        values = sorted(v for (v,) in con.execute(
            "SELECT CAST(qty AS DOUBLE) FROM promo_weekly WHERE qty IS NOT NULL AND productgroup = ?",
            [r["productgroup"]]).fetchall())
        n = len(values)
        assert r["n"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9
