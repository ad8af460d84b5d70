"""Whitening against exact fractions and numpy, on vectors made up for the test."""

import math

import numpy as np
import pytest

from mixcast.llm.whitening import eigenvectors, whiten


def made_up_vectors(n=400, width=7):
    rng = np.random.default_rng(8)
    rows = (rng.normal(size=(n, width)) * [3, 2, 1, 1, 0.5, 0.2, 0.1] + 5).astype(np.float32).tolist()
    return rows + rows[:50] + [rows[0]] * 300


def test_whitened_vectors(spark):
    good = made_up_vectors()
    bad = [None, [None] * 7, [math.nan] * 7, [math.inf] + [0.0] * 6]
    table = [(i % 500, v, 1.0) for i, v in enumerate(good + bad)]
    got = whiten(spark.createDataFrame(table, "vec_id long, embedding array<float>, whitened double").repartition(6)).collect()
    assert len(got) == 4 * len(good)
    x = np.floor(256 * np.array(good)).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - total / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    far = ((n * x - total) ** 2).sum(axis=1)
    for k in range(4):
        mine = sorted((r for r in got if r.component == k + 1), key=lambda r: (r.vec_id, r.deviation, abs(r.whitened)))
        order = sorted(range(len(good)), key=lambda i: (i % 500, far[i], abs(expected[i, k])))
        assert [r.deviation for r in mine] == [far[i] for i in order]
        other = expected[order, k]
        sign = np.sign(other[0] * mine[0].whitened)
        assert np.abs(np.array([r.whitened for r in mine]) * sign - other).max() < 1e-9
        assert all(r.explained == pytest.approx(values[-1 - k] / values.sum()) for r in mine)
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-10


@pytest.mark.parametrize("values", [
    [9, 5, 4, 1, 0.5, 0.1], [5, 5, 5, 2, 2, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.3, 0.3 - 1e-12, 0], [1e12, 1, 1 + 1e-7, 1e-3, 2, 3], [0] * 6,
])
def test_eigenvectors_of_clustered_values(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (1.5 * np.eye(6) - 0.5 * q.T @ q)
    a = (q * np.array(values, dtype=np.longdouble)) @ q.T
    a = (a + a.T) / 2
    found, vectors = eigenvectors(a)
    size = max(values) or 1
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-16 * size
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-16
    assert np.abs(a @ vectors - vectors * found).max() < 1e-16 * size


def test_odd_tables(spark):
    def run(rows):
        return whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()

    assert run([]) == run([(1, None)]) == run([(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == run([(1, [])]) == []
    short = run([(1, [1.0]), (1, [0.0, 3.0]), (None, [1.0])])
    assert [(r.vec_id, r.component, r.n, abs(round(r.whitened, 9))) for r in short] == [(1, 1, 2, 1), (1, 1, 2, 1), (None, 1, 2, 1)]
