"""Whitening against numpy's own decompositions."""

import numpy as np
import pytest

from starforge.llm import whitening


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(80, 30)) * np.logspace(0, -9, 30), np.random.default_rng(2).normal(size=(64, 64)), np.eye(6),
    np.diag([3.0, 3, 2, 0, 0]), np.ones((4, 4)), np.kron(np.eye(3), np.array([[2.0, 1], [0, 2]])), np.zeros((3, 3)), np.array([[5.0]]),
], ids=["graded", "dense", "equal", "diagonal", "rank one", "repeated blocks", "zero", "single"])
def test_singular_values_and_directions(matrix):
    r = np.linalg.qr(matrix, mode="r")
    diagonal, upper, v = whitening.bidiagonalise(r)
    values = whitening.squared_singular_values(diagonal, upper)
    true = np.linalg.svd(r, compute_uv=False)
    assert np.allclose(np.sqrt(np.maximum(values, 0)), true, rtol=1e-9, atol=1e-13 * max(true[0], 1))
    if true[0]:
        leading = values[:min(4, np.linalg.matrix_rank(r))]
        found = v @ whitening.directions(diagonal, upper, leading)
        assert np.allclose(found.T @ found, np.eye(len(leading)), atol=1e-12)
        assert np.allclose(r.T @ (r @ found), found * leading, atol=1e-11 * leading[0])


def test_whitening_equals_a_dense_computation(spark):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(300, 8)) * [5, 3, 2, 1, 1, 1, 1, .5]).round(3)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate((base, base[:40])))]
    odd = [(900, None, 0), (901, [1.0] * 7 + [None], 0), (902, [float("nan")] * 8, 0), (903, [1.0] * 7 + [float("inf")], 0), (904, [1.0], 0), (905, [], 0),
           (5, base[7].tolist(), 0), (None, base[8].tolist(), 0)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(5)).toPandas()
    x = np.floor(256 * base).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * 342 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for component in range(1, 5):
        own = found[found.component == component].drop_duplicates("vec_id", keep=False).dropna(subset="vec_id").sort_values("vec_id")
        ids = own.vec_id.to_numpy(int) % 300
        expected = (x - sums / n) @ vectors[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected[ids[0]] * own.whitened.iloc[0])
        assert np.allclose(own.whitened, sign * expected[ids], atol=1e-9)
        assert np.allclose(own.explained, values[-component] / values.sum())
        assert (own.deviation.to_numpy() == ((n * x - sums)**2).sum(1)[ids]).all()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])], [(1, [])]], ids=["no rows", "null", "equal", "no entries"])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_huge_entries_stay_exact(spark):
    rows = [(1, [2.0**50, 0.0]), (2, [-(2.0**50), 1.0]), (3, [0.0, 2.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert found.deviation.isna().sum() == 2 * (len(found) // 3) and np.isfinite(found.whitened).all()
