"""Whitening against numpy's own solver, and odd vectors.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gamefold.llm.eigen import leading_vectors
from gamefold.llm.whitening import whitened_components

VECTORS = "vec_id bigint, embedding array<float>, n string, x int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "n", i) for i, v in enumerate(vectors)], VECTORS)


@pytest.mark.parametrize("n", [1, 2, 3, 40])
def test_leading_vectors(n):
    draw = np.random.default_rng(n)
    matrix = (lambda a: a.T @ a)(draw.normal(size=(n + 3, n)))
    values, vectors = leading_vectors(matrix, min(n, 8))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * values[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)


def test_equal_and_zero_eigenvalues_have_perpendicular_vectors():
    for matrix in (np.eye(12) * 5, np.diag([3.0] * 4 + [1.0] * 8), np.zeros((6, 6)), np.ones((9, 9))):
        _, vectors = leading_vectors(matrix, 5)
        assert np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-12)


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    odd = [None, [], [1.0, 2.0], [None] * 12, [math.nan] * 12, [math.inf] * 12, [-math.inf, *[0.0] * 11]]
    rows = whitened_components(spark, table(spark, [*vectors.tolist(), *odd]).repartition(5)).collect()
    x = np.floor(vectors.astype(float) * 1024) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == n * 8 and {row["n"] for row in rows} == {n}
    for k in range(1, 9):
        mine = {row["vec_id"]: row for row in rows if row["component"] == k}
        expected = centred @ components[:, -k] / math.sqrt(values[-k])
        found = np.array([mine[i]["whitened"] for i in range(n)])
        assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-9)
        assert mine[0]["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    whole = [[int(value) for value in row] for row in x]
    sums = [sum(column) for column in zip(*whole)]
    assert all(row["deviation"] == sum((n * a - s) ** 2 for a, s in zip(whole[row["vec_id"]], sums)) for row in rows)
    assert rows[0]["identity_error"] < 1e-9


def test_few_flat_and_enormous_vectors(spark):
    assert not whitened_components(spark, table(spark, [])).collect()
    assert not whitened_components(spark, table(spark, [None])).collect()
    assert not whitened_components(spark, table(spark, [[1.0, 2.0]] * 4)).collect()
    line = whitened_components(spark, table(spark, [[float(k), 0.0] for k in range(4)])).collect()
    assert [row["component"] for row in line] == [1] * 4 and line[0]["explained"] == pytest.approx(1)
    large = whitened_components(spark, table(spark, [[1e14, 0.0], [0.0, 1.0], [-1e14, 5.0]])).collect()
    assert len(large) in (3, 6) and all(row["deviation"] is None or row["deviation"] > 0 for row in large)
