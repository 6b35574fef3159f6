"""Whitening: turn vectors so that their components are uncorrelated and have
variance one.

Spark sums up the covariance matrix in two passes, the second over centred
vectors. Its eigenvectors are found by spectral divide and conquer: the orthogonal
polar factor of the covariance less some number, computed by QDWH iterations,
gives the projector on all components whose variance is above that number. The
matrix is split into this subspace and the rest, and both are split again until
every part is diagonal. All vectors are then multiplied with the broadcast result.

Only matrices of the vectors' length squared reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Covariance:
    """Of ``n`` vectors. Their mean is ``centre`` plus the small ``rest``, which
    keeps digits that a single number has no room for."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    matrix: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """``components`` are unit columns, by falling ``variances``."""

    covariance: Covariance
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / np.trace(self.covariance.matrix)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _column_sums(rows: DataFrame, partial) -> np.ndarray:
    """Sum the matrices that ``partial`` makes of the tasks' vectors. Their rows
    are added up in many tasks."""

    def begin(batches):
        total = None
        for batch in batches:
            if len(batch):
                own = partial(_matrix(batch[0]))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))],
                                             ["row", "sums"])

    def finish(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch["row"].to_pylist(), _matrix(batch["sums"]), strict=True):
                total[row] = total.get(row, 0.0) + sums
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(list(total.values()))],
                                             ["row", "sums"])

    kind = "row int, sums array<double>"
    found = rows.mapInArrow(begin, kind).repartition("row").mapInArrow(finish, kind).toArrow().sort_by("row")
    return _matrix(found["sums"].combine_chunks()) if len(found) else np.zeros((0, 0))


def covariance(vectors: DataFrame, column: str) -> Covariance:
    """The covariance of a column of arrays of equal length, without nulls."""
    rows = vectors.select(F.col(column).cast("array<double>"))
    sums = _column_sums(rows, lambda x: np.append(x.sum(axis=0), len(x))[None])
    if not len(sums):
        return Covariance(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    n = int(sums[0, -1])
    centre = sums[0, :-1] / n

    def products(x: np.ndarray) -> np.ndarray:
        x = x - centre
        return np.vstack([x.T @ x, x.sum(axis=0)])

    found = _column_sums(rows, products) / n
    return Covariance(n, centre, found[-1], found[:-1] - np.outer(found[-1], found[-1]))


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, which has the same
    eigenvectors and the signs of its eigenvalues."""
    x, low = a / np.linalg.norm(a), EPS
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        upper, lower = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(len(a))]))[0], 2)
        new = q / r * x + (p - q / r) / np.sqrt(r) * upper @ lower.T
        new = (new + new.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if low > 1 - 8 * EPS and np.linalg.norm(new - x) < np.cbrt(EPS):
            return new
        x = new
    return x


def principal_components(a: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of a symmetric matrix, falling, and its eigenvectors."""
    scale = scale or np.linalg.norm(a)
    if len(a) < 2 or np.abs(a - np.diag(np.diag(a))).max() <= EPS * scale:
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(len(a))[:, order]
    mean, spread = np.trace(a) / len(a), np.linalg.norm(a - np.eye(len(a)) * np.trace(a) / len(a))
    shifts = [np.median(np.diag(a)), mean, *(mean + spread * t / len(a) for t in (0.1, -0.1, 0.03, -0.03, 0.01))]
    best = None
    for shift in shifts:  # one that is no eigenvalue itself, with some on both sides
        projector = (polar_factor(a - shift * np.eye(len(a))) + np.eye(len(a))) / 2
        size = round(np.trace(projector))
        error = np.linalg.norm(projector @ projector - projector)
        if 0 < size < len(a) and (best is None or error < best[0]):
            best = error, projector, size
            if error < 1e-12 * len(a):
                break
    if best is None:  # all eigenvalues are equal but for rounding
        return np.diag(a), np.eye(len(a))
    _, projector, size = best
    basis = np.random.default_rng(0).normal(size=(len(a), size))
    for _ in range(2):
        basis = np.linalg.qr(projector @ basis[:, :size], mode="complete")[0]
    parts = [(own, *principal_components(own.T @ a @ own, scale)) for own in (basis[:, :size], basis[:, size:])]
    return (np.concatenate([values for _, values, _ in parts]),
            np.hstack([own @ vectors for own, _, vectors in parts]))


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening:
    """Learn the components of all vectors.

    The vectors are finite and of one length (``tables.usable_vectors``). Components
    whose variance is nothing but rounding are left out, so equal vectors, a single
    one or none have no components.
    """
    found = covariance(vectors, column)
    if not found.n:
        return Whitening(found, np.zeros(0), np.zeros((0, 0)))
    variances, components = principal_components(found.matrix)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > len(order) * 4 * EPS * max(np.abs(variances).max(), EPS)]
    return Whitening(found, variances[order], components[:, order])


def whitened(vectors: DataFrame, model: Whitening, column: str | Column = "embedding",
             most: int | None = None) -> Column:
    """A column with the first ``most`` whitened components of each vector."""
    centre, rest = model.covariance.centre, model.covariance.rest
    matrix = vectors.sparkSession.sparkContext.broadcast(
        (model.components / np.sqrt(model.variances))[:, :most])

    def project(column: pa.Array) -> pa.Array:
        if not len(column) or not matrix.value.size:
            return pa.array([[]] * len(column), pa.list_(pa.float64()))
        found = (_matrix(column) - centre - rest) @ matrix.value
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    return F.arrow_udf(project, "array<double>")(F.col(column) if isinstance(column, str) else column)
