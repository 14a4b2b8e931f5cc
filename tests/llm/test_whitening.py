"""Whitening against a dense eigensolver, and the solver on hard spectra."""

from __future__ import annotations

import math

import numpy as np
import pytest

from medianfold.llm.spectrum import count_above, leading_eigenpairs, tridiagonal
from medianfold.llm.whitening import whiten


def _symmetric(values, seed: int) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    np.arange(20.0), [5, 5, 5, 1, 1, 0, 0, 0], [1 + 1e-9, 1, 1 - 1e-9, 0.5], [1e12, 1, 1e-3, 0], [0.0] * 5, [3.0],
    [-1, -2, 4, 4], np.random.default_rng(0).exponential(size=64), [7.0, 7.0], np.full(12, 2.0)])
def test_leading_eigenpairs(values):
    matrix = _symmetric(values, 3)
    got, vectors = leading_eigenpairs(matrix, 8)
    top = np.sort(values)[::-1][:8]
    scale = np.abs(values).max() or 1
    assert np.allclose(got, top, atol=1e-13 * scale, rtol=0)
    assert np.allclose(vectors @ vectors.T, np.eye(len(got)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * got, atol=1e-12 * scale)


def test_counts():
    values = np.random.default_rng(1).normal(size=40)
    form = tridiagonal(_symmetric(values, 5))
    for shift in np.linspace(-3, 3, 50):
        assert count_above(*form, shift) == (values > shift).sum()


def _check(rows: list[tuple], got: list, components: int) -> None:
    kept = {i: v for i, v, _ in rows if v and len(v) == 12 and all(c is not None and math.isfinite(c) for c in v)}
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in kept.values()])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    cov = centred.T @ centred / n
    values, axes = np.linalg.eigh(cov)
    assert len(got) == n * components
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for i, row in zip(kept, x)}
    place = {i: at for at, i in enumerate(kept)}
    for k in range(1, components + 1):
        rows_k = [r for r in got if r.component == k]
        want = centred @ axes[:, -k] / np.sqrt(values[-k])
        white = np.empty(n)
        for r in rows_k:
            white[place[r.vec_id]] = r.whitened
            assert (r.n, int(r.deviation)) == (n, exact[r.vec_id])
            assert math.isclose(r.explained, values[-k] / values.sum(), rel_tol=1e-9)
            assert r.identity_error < 1e-9
        assert np.allclose(white * np.sign(white @ want), want, atol=1e-7)


SCHEMA = "vec_id long, embedding array<float>, n string"


def test_whitening(spark):
    rng = np.random.default_rng(2)
    found = (rng.normal(size=(300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    odd = [None, [], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate([*found.tolist(), *odd])]
    _check(rows, whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect(), 8)


def test_few_directions(spark):
    rng = np.random.default_rng(3)
    line = [[float(a)] * 12 for a in rng.integers(-9, 9, 30)]
    rows = [(i, v, "") for i, v in enumerate(line)]
    _check(rows, whiten(spark.createDataFrame(rows, SCHEMA)).collect(), 1)
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "")] * 3, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    huge = [(i, [1e30 * (i - 1), 0.0], "") for i in range(4)]
    assert {int(r.deviation) > 2**64 for r in whiten(spark.createDataFrame(huge, SCHEMA)).collect()} == {True}
