"""Whitening and exact search against plain numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekwise.llm import topk, whitening
from weekwise.llm.tables import usable_vectors

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors, schema=SCHEMA):
    return spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(vectors)], schema)


def some_matrices():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    yield np.diag([3.0, 1.0, 2.0])
    yield np.array([[0.0, 1.0], [1.0, 0.0]])
    yield np.zeros((4, 4))
    yield np.eye(6)
    for values in (rng.normal(size=30), np.repeat([1.0, 2.0, 3.0], 10), 10.0 ** -np.arange(30), np.eye(30)[0]):
        yield turn * values @ turn.T


@pytest.mark.parametrize("matrix", list(some_matrices()), ids=lambda m: str(len(m)))
def test_components_are_eigenvectors(matrix):
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.principal_components(matrix)
    size = max(np.linalg.norm(matrix), 1e-300)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-14 * size
    assert np.abs(np.sort(values) - np.linalg.eigvalsh(matrix)).max() <= 1e-14 * size


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 8)) + 1e6  # of eight dimensions, six vary
    rows = table(spark, vectors).repartition(5)
    model = whitening.fit_whitening(rows)
    assert model.covariance.n == 500 and np.all(np.diff(model.variances) <= 0)
    assert len(model.variances) == 6 and model.explained.sum() == pytest.approx(1)
    own = np.array([r[0] for r in rows.select(whitening.whitened(rows, model)).collect()])
    assert np.allclose(np.cov(own.T, bias=True), np.eye(6), atol=1e-6)
    first = np.array([r[0] for r in rows.select(whitening.whitened(rows, model, most=2)).collect()])
    assert np.allclose(first, own[:, :2])


def test_whitening_of_few_or_equal_vectors(spark):
    for vectors in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        rows = table(spark, vectors)
        model = whitening.fit_whitening(rows)
        assert model.covariance.n == len(vectors) and not len(model.variances)
        assert [r[0] for r in rows.select(whitening.whitened(rows, model)).collect()] == [[]] * len(vectors)


def test_unusable_vectors_are_left_out(spark):
    odd = [None, [], [1.0, None], [1.0, float("nan")], [1.0, float("inf")], [1.0], [0.0, 0.0], [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(odd)), SCHEMA)
    assert {r["vec_id"] for r in usable_vectors(rows).collect()} == {6, 7}
    assert usable_vectors(rows.limit(0)).count() == 0


def plain_search(ids, weights, queries, count):
    for q in queries:
        scores = weights @ weights[ids.index(q)]
        others = sorted((-int(s), i) for s, i in zip(scores, ids, strict=True) if i != q)[:count]
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(others, 1))


@pytest.mark.parametrize("spread", [2, 1000, 1 << 28])
def test_search_finds_the_highest_products(spark, spread):
    rng = np.random.default_rng(spread)
    weights = rng.integers(-spread, spread, (700, 5))
    weights[100:300] = weights[100]  # many copies, whose scores are equal
    rows = spark.createDataFrame([(i, w) for i, w in enumerate(weights.tolist())] * 2,
                                 "vec_id long, embedding array<long>")
    got = topk.highest_products(rows, F.col("vec_id") % 50 == 0, 7, shard_rows=150, shard_queries=4, first_rows=60)
    assert sorted(map(tuple, got.collect())) == list(plain_search(list(range(700)), weights, range(0, 700, 50), 7))


def test_search_among_few_rows(spark):
    rows = spark.createDataFrame([(1, [1, 2], 0), (2, [3, 4], 0), (None, [5, 6], 0)],
                                 "vec_id long, embedding array<long>, needed int")
    assert topk.highest_products(rows, F.lit(True)).collect() == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert topk.highest_products(rows.limit(0), F.lit(True)).collect() == []


def test_blocks_without_needed_rows_are_not_scored():
    rng = np.random.default_rng(2)
    groups = rng.integers(-50, 50, (20, 8))
    weights = (np.repeat(groups, 200, axis=0) + rng.integers(-2, 3, (4000, 8))).astype(float)
    index = topk.BlockIndex(np.arange(4000), weights)
    bounds = index.bounds(weights[:1])[0]
    ids, scores = index.search(0, weights[0], bounds, 5, -np.inf)
    assert scores.tolist() == sorted(weights[1:] @ weights[0], reverse=True)[:5]
    assert np.mean(bounds >= scores[-1]) < 0.2
