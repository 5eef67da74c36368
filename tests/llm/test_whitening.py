"""Whitening against NumPy's own eigenvalue routine and exact sums."""

import math
import os

import numpy as np
import pytest

from shopledger.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def _vectors(count, size, seed=5):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(count, size)) @ draw.normal(size=(size, size)) / 4).astype(np.float32)


@pytest.mark.parametrize("values", [[3.0, 2.0, 1.0], [5.0] * 10 + [5 - 1e-9] * 3 + [1.0] * 7 + [0.0] * 4, [2.0] * 6, [0.0] * 3, [7.0],
                                    [1.5 ** -k for k in range(64)], [1.0, -1.0, 2.0, -2.0]])
def test_components_equal_eigenvectors(values):
    basis, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.principal_components(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(1, *values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_whitened_vectors_equal_plain_computation(spark):
    data = _vectors(400, 12)
    odd = [(1000, None, None), (1001, [None] + [1.0] * 11, None), (1002, [math.nan] + [1.0] * 11, None),
           (1003, [math.inf] + [1.0] * 11, None), (1004, [], None)]
    # One row is there twice, and one has no id.
    rows = [(k, v.tolist(), "other") for k, v in enumerate(data)] + [(0, data[0].tolist(), None), (None, data[1].tolist(), None)]
    got = whitening.whitened_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=8).collect()
    whole = np.array([[math.floor(1024 * float(c)) + 100_000 for c in v] for _, v, _ in rows])
    n, sums = len(whole), whole.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == n * 8 and {r["n"] for r in got} == {n}
    by_id = {(r["vec_id"], r["component"]): r for r in got}
    projected = (whole - sums / n) @ vectors / np.sqrt(values)
    signs = {c: np.sign(by_id[5, c]["whitened"] * projected[5, c - 1]) for c in range(1, 9)}
    for k in range(1, len(data)):
        for c in range(1, 9):
            row = by_id[k, c]
            assert row["whitened"] == pytest.approx(signs[c] * projected[k, c - 1], abs=1e-9)
            assert row["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(whole[k], sums))
            assert row["explained"] == pytest.approx(values[c - 1] / values.sum(), rel=1e-9)
    assert max(r["identity_error"] for r in got) < 1e-9


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, None)], [(k, [1.0, 2.0], None) for k in range(5)]):
        assert whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0
    # A constant dimension and a copied one leave a single component.
    flat = [(k, [float(k), float(k), 3.0], None) for k in range(6)]
    assert {r["component"] for r in whitening.whitened_vectors(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="one length"):
        whitening.whitened_vectors(spark.createDataFrame([(1, [1.0], None), (2, [1.0, 2.0], None)], SCHEMA))


def test_job_covers_every_vector(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    usable = whitening.usable(jobs.table(spark, folder, "embeddings")).count()
    assert jobs.whitened_embeddings(spark, folder).count() == 8 * usable
