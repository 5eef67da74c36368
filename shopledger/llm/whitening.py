"""Whitening of embeddings by spectral divide and conquer.

Sums over all vectors give their covariance, a matrix of the vectors' own size.
Its principal components are found without a general eigenvalue routine: the
orthogonal polar factor of the shifted covariance, by dynamically weighted Halley
iterations with QR decompositions, tells the directions above the shift from
those below.  Its projector splits the space in two, and each part is treated
the same way until single components are left.  They go to every task, where the
vectors are projected and scaled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors handled at a time in a task.
SLICE_ROWS = 4096
EPSILON = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by QR-based dynamically weighted Halley iterations."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix, 2)
    # A lower bound of the smallest singular value steers the weights; a low one only costs iterations.
    lower = max(np.linalg.norm(x, -2) * 0.9, EPSILON)
    for _ in range(30):
        square = lower * lower
        root = (4 * (1 - square) / square ** 2) ** (1 / 3)
        a = np.sqrt(1 + root) + 0.5 * np.sqrt(max(0.0, 8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        last, x = x, b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        lower = min(1.0, lower * (a + b * square) / (1 + c * square))
        if np.linalg.norm(x - last) <= 10 * size * EPSILON and lower > 1 - 1e-8:
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below some shift; none if no shift parts them."""
    diagonal = np.sort(np.diag(matrix))
    shifts = [np.median(diagonal), diagonal.mean(), (diagonal[0] + diagonal[-1]) / 2]
    # Shifts that happen to be an eigenvalue, or to have all on one side, are followed by others.
    low, high = np.linalg.norm(matrix - np.trace(matrix) / len(matrix) * np.eye(len(matrix))) * np.array([-1, 1])
    shifts += list(np.trace(matrix) / len(matrix) + np.linspace(low, high, 4 * len(matrix) + 3)[1:-1])
    for shift in shifts:
        moved = matrix - shift * np.eye(len(matrix))
        if not np.any(moved):
            continue
        projector = (polar_factor(moved) + np.eye(len(matrix))) / 2
        rank = int(round(np.trace(projector)))
        if 0 < rank < len(matrix):
            # The other columns of the full decomposition span the rest of the space.
            basis, _ = np.linalg.qr(_range_of(projector, rank), mode="complete")
            above, below = basis[:, :rank], basis[:, rank:]
            if np.linalg.norm(below.T @ matrix @ above) <= 1e3 * len(matrix) * EPSILON * np.linalg.norm(matrix):
                return above, below
    return None


def _range_of(projector: np.ndarray, rank: int) -> np.ndarray:
    """As many columns of a projector as its rank, each chosen for being farthest from those before."""
    left, chosen = projector.copy(), []
    for _ in range(rank):
        k = int(np.argmax(np.linalg.norm(left, axis=0)))
        chosen.append(k)
        column = left[:, k] / np.linalg.norm(left[:, k])
        left -= np.outer(column, column @ left)
    return projector[:, chosen]


def principal_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    values, vectors = np.zeros(len(matrix)), np.zeros(matrix.shape)
    waiting, done = [np.eye(len(matrix))] if len(matrix) else [], 0
    while waiting:
        basis = waiting.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        parts = None if basis.shape[1] == 1 else _split(inner)
        if parts is None:
            # A single direction, or several with one eigenvalue, of which any basis will do.
            values[done:done + basis.shape[1]], vectors[:, done:done + basis.shape[1]] = np.diag(inner), basis
            done += basis.shape[1]
        else:
            waiting += [basis @ part for part in parts]
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What fitting learns: ``count`` vectors with ``sums``, and for each component its direction and variance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def scaled(self) -> np.ndarray:
        """Projects a centred vector on the components with unit variance."""
        return self.directions / np.sqrt(self.variances)


def _entries(vector: Column) -> Column:
    """A vector's entries as doubles; null unless all are finite numbers."""
    entries = vector.cast("array<double>")
    return F.when(F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))), entries)


def usable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, entries)`` of all vectors that are not null and hold finite numbers only."""
    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), _entries(F.col(vector)).alias("entries")).where(
        F.col("entries").isNotNull() & (F.size("entries") > 0))


def _whole(entries: pa.ListArray, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers, in steps of 1/1024 from a base of 100,000."""
    return np.floor(1024 * entries.flatten().to_numpy().reshape(-1, size)).astype(np.int64) + 100_000


def _slices_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def _sum_partition(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    count, sums = 0, np.zeros(size, np.int64)
    for part in _slices_of(batches):
        count, sums = count + len(part), sums + _whole(part.column(1), size).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(np.full(size, count)), pa.array(sums)],
                                     ["place", "n", "total"])


def _product_partition(batches: Iterator[pa.RecordBatch], mean: np.ndarray, projection: np.ndarray) -> Iterator[pa.RecordBatch]:
    products = np.zeros((projection.shape[1],) * 2)
    for part in _slices_of(batches):
        centred = (_whole(part.column(1), len(mean)) - mean) @ projection
        products += centred.T @ centred
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(products))), pa.array(products.tolist(), pa.list_(pa.float64()))],
                                     ["place", "products"])


def _sum_row(part: pa.Table) -> pa.Table:
    total = np.sum([np.array(r) for r in part["products"].to_pylist()], axis=0)
    return pa.table({"place": part["place"].slice(0, 1), "products": pa.array([total.tolist()], pa.list_(pa.float64()))})


def _covariance(entries: DataFrame, count: int, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Covariance of the projected vectors; every task sends one matrix, summed row by row."""
    schema = "place long, products array<double>"
    rows = (entries.mapInArrow(partial(_product_partition, mean=mean, projection=projection), schema)
            .groupBy("place").applyInArrow(_sum_row, schema).collect())
    matrix = np.array([r["products"] for r in sorted(rows, key=lambda r: r["place"])]) / count
    return (matrix + matrix.T) / 2


def fit(entries: DataFrame, components: int = 8) -> Whitening | None:
    """Learn the whitening of a result of :func:`usable`; null if it is empty.

    All vectors count, and must have one length.  Components without variance,
    as constant or dependent dimensions leave them, are left out.
    """
    sizes = [r[0] for r in entries.select(F.size("entries").alias("size")).distinct().limit(2).collect()]
    if not sizes:
        return None
    if len(sizes) > 1:
        raise ValueError("vectors must have one length")
    rows = (entries.mapInArrow(partial(_sum_partition, size=sizes[0]), "place long, n long, total long")
            .groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect())
    count, sums = rows[0]["n"], np.array([r["total"] for r in rows])
    covariance = _covariance(entries, count, sums / count, np.eye(len(sums)))
    values, vectors = principal_components(covariance)
    kept = np.flatnonzero(values > len(values) * EPSILON * max(values[0], 0))[:components]
    # The largest entry of a direction is positive, so that fitting again gives the same signs.
    vectors = vectors[:, kept] * np.sign(vectors[np.argmax(np.abs(vectors[:, kept]), axis=0), kept])
    return Whitening(count, sums, vectors, values[kept], float(np.trace(covariance)))


def identity_error(entries: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, in size."""
    if not len(model.variances):
        return 0.0
    covariance = _covariance(entries, model.count, model.sums / model.count, model.scaled)
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _whiten_batches(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model = model.value
    known = len(model.variances)
    for part in _slices_of(batches):
        whole = _whole(part.column(1), len(model.sums))
        apart = model.count * whole - model.sums
        rough = (apart.astype(np.float64) ** 2).sum(axis=1)
        deviation = pa.array((apart * apart).sum(axis=1), mask=rough >= 9.2e18)
        whitened = (whole - model.sums / model.count) @ model.scaled
        row = pa.array(np.repeat(np.arange(len(part)), known))
        yield pa.RecordBatch.from_arrays(
            [part.column(0).take(row), pa.array(np.tile(np.arange(1, known + 1, dtype=np.int32), len(part))),
             deviation.take(row), pa.array(whitened.ravel()),
             pa.array(np.tile(model.variances / model.total_variance, len(part)))],
            ["vec_id", "component", "deviation", "whitened", "explained"])


WHITENED = "vec_id long, component int, deviation long, whitened double, explained double"


def whiten(entries: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector and component of a fitted model, for a result of :func:`usable`.

    ``whitened`` is the vector's place along the component in standard
    deviations, ``explained`` the component's share of all variance, and
    ``deviation`` the squared distance from the mean, times the squared number of
    vectors, exact in whole steps; it is null where a long cannot hold it.
    """
    shared = entries.sparkSession.sparkContext.broadcast(model)
    return entries.mapInArrow(partial(_whiten_batches, model=shared), WHITENED)


def whitened_vectors(vectors: DataFrame, components: int = 8, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Fit on all usable vectors and whiten them; adds ``n`` and ``identity_error`` to :func:`whiten`.

    Vectors that are null, empty, or hold null or non-finite entries are left out.
    Equal rows count as often as they occur.  An empty table gives no rows, and so
    do vectors that are all the same.  Other input columns are ignored.
    """
    entries = usable(vectors, vec_id, vector)
    model = fit(entries, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], WHITENED + ", n long, identity_error double")
    return whiten(entries, model).select("*", F.lit(model.count).cast("long").alias("n"),
                                         F.lit(identity_error(entries, model)).alias("identity_error"))
