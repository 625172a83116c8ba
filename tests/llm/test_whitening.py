"""Whitening against NumPy's eigenvectors and exact whole-number sums.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tailwag.llm import whitening


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(200, 24)),
    np.random.default_rng(2).normal(size=(200, 24)) * 10.0 ** -np.arange(24),
    np.random.default_rng(3).normal(size=(5, 24)),
    np.random.default_rng(4).normal(size=(90, 3)) @ np.random.default_rng(5).normal(size=(3, 24)),
    np.vstack([np.eye(16), -np.eye(16)]),
    np.random.default_rng(6).normal(size=(30, 1)),
], ids=["plain", "graded", "few rows", "three directions", "all equal", "one dimension"])
def test_directions_are_eigenvectors(rows):
    rows = rows - rows.mean(axis=0)
    values, directions, total = whitening.leading_directions(np.vstack([np.linalg.qr(rows, mode="r"), np.zeros((max(0, rows.shape[1] - len(rows)), rows.shape[1]))]), 6)
    exact = np.linalg.svd(rows, compute_uv=False) ** 2
    kept = min(6, int((exact > 1e-20 * exact[0]).sum()))
    assert len(values) == kept and np.allclose(values, exact[:kept], rtol=1e-12) and total == pytest.approx(exact.sum(), rel=1e-12)
    gram = rows.T @ rows
    assert np.abs(gram @ directions - directions * values).max() <= 1e-13 * values[0]
    assert np.abs(directions.T @ directions - np.eye(kept)).max() < 1e-13


def test_near_equal_singular_values_get_orthogonal_directions():
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(30, 30)))[0]
    values, directions, _ = whitening.leading_directions((np.r_[5 + 1e-8 * np.arange(8), np.ones(22)][:, None] * np.eye(30)) @ turn, 8)
    assert np.abs(directions.T @ directions - np.eye(8)).max() < 1e-13


def test_whitened_rows(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(120, 6)) * [3, 2, 1, .5, .2, .1]).astype(np.float32).tolist()
    made = [(i, v, "x") for i, v in enumerate(vectors)] + [(500 + i, vectors[0], "x") for i in range(40)] + [(3, vectors[3], "x"), (None, vectors[4], "x")]
    odd = [(900, None, "x"), (901, [float("nan")] * 6, "x"), (902, [None] * 6, "x"), (903, [float("inf")] * 6, "x"), (904, [], "x"), (905, [1.0], "x")]
    table = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>, n string").repartition(5)
    got = whitening.whiten(table).collect()
    full = [v for _, v, _ in made] + [[0.0] * 6, [1.0] + [0.0] * 5]
    whole = np.floor(256 * np.array(full, np.float32).astype(float)).astype(int)
    fit = np.unique(whole, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    assert len(got) == 4 * len(full) and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-10
    exact = dict(zip([i for i, _, _ in made] + [904, 905], ((n * whole - total) ** 2).sum(axis=1).tolist()))
    assert all(int(r.deviation) == exact[r.vec_id] for r in got)
    values, vectors_ = np.linalg.eigh(np.cov(fit.T, bias=True))
    for r in got:
        i = next(k for k, (j, _, _) in enumerate(made + odd[4:]) if j == r.vec_id)
        want = (whole[i] - total / n) @ vectors_[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-9) and r.explained == pytest.approx(values[-r.component] / values.sum())


def test_tables_without_variation(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [1e30])], schema))
