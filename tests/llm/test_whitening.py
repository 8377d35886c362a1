"""Whitening against a dense eigenvalue decomposition. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from scanfold.llm.whitening import leading_components, whitened

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


@pytest.mark.parametrize("size, rank, spread", [(64, 64, 0.001), (200, 200, 0.01), (40, 12, 1.0), (5, 5, 0.1), (1, 1, 1.0), (300, 300, 0.0)])
def test_components_of_a_matrix(size, rank, spread):
    r = np.random.default_rng(1)
    values = np.where(np.arange(size) < rank, 70 * (1 + spread * r.random(size)), 0)
    axes = np.linalg.qr(r.standard_normal((size, size)))[0]
    matrix = (axes * values) @ axes.T
    passes = []
    got, vectors = leading_components(lambda t: passes.append(1) or matrix @ t, size, 16)
    k = min(16, size)
    assert np.abs(got - np.sort(values)[::-1][:k]).max() < 1e-11
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-11 and np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-12
    assert len(passes) < 150


def check(rows, got, k):
    usable = {i: np.array(v, "float32").astype(float) for i, v, *_ in rows}
    x = {i: np.floor(64 * v).astype(int) + 1_000_000 for i, v in usable.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(0)
    y = fit - fit.mean(0)
    values, axes = np.linalg.eigh(y.T @ y / n)
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    assert {(r.vec_id, r.component) for r in got} == {(i, c) for i in x for c in range(1, k + 1)}
    want = {i: (v - sums / n) @ axes / np.sqrt(values) for i, v in x.items()}
    sign = {}
    for r in sorted(got, key=lambda r: -abs(r.whitened)):
        value = want[r.vec_id][r.component - 1]
        s = sign.setdefault(r.component, np.sign(value * r.whitened))
        assert abs(s * r.whitened - value) < 1e-7
        assert r.n == n and r.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[r.vec_id], sums))
        assert abs(r.explained - values[r.component - 1] / np.trace(y.T @ y / n)) < 1e-9 and r.identity_error < 1e-9


def test_vectors(spark):
    r = np.random.default_rng(2)
    rows = [(i, (r.standard_normal(20) * np.linspace(1, 2, 20)).tolist(), "", "") for i in range(400)]
    rows += [(1_000 + i, rows[0][1], "", "") for i in range(200)]
    odd = [(2_000, None, "", ""), (2_001, [float("nan")] * 20, "", ""), (2_002, [None] + [0.5] * 19, "", ""), (2_003, [1.0], "", ""),
           (2_004, [float("inf")] * 20, "", ""), (2_005, [], "", ""), (2_006, [3e38] * 20, "", "")]
    check(rows, whitened(spark.createDataFrame(rows + odd, SCHEMA).repartition(4)).collect(), 16)


def test_few_vectors(spark):
    rows = [(1, [0.0, 1.0, 2.0], "", ""), (2, [1.0, 1.0, 2.0], "", ""), (3, [0.5, 1.0, 2.5], "", "")]
    check(rows, whitened(spark.createDataFrame(rows, SCHEMA)).collect(), 2)
    assert whitened(spark.createDataFrame(rows[:1] * 3, SCHEMA)).count() == 0
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0


def test_far_entries(spark):
    rows = [(i, [float(i * 2 ** 8), float(i % 3)], "", "") for i in range(40)]
    check(rows, whitened(spark.createDataFrame(rows, SCHEMA)).collect(), 2)
    rows = [(i, [float(i * 2 ** 30)], "", "") for i in range(40)]
    got = whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 40 and all(r.deviation is None and abs(r.explained - 1) < 1e-9 for r in got)
