"""Exact search with large components, and pairs that the bounds rule out.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailwag.llm import nearest


def test_large_components_are_scored_exactly(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [70000.0, 0.0]), (2, [90000.0, 0.0])], "vec_id long, embedding array<double>")
    got = nearest.nearest(table, F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [(2, 90000 * 1024 ** 2), (1, 70000 * 1024 ** 2)]


def test_what_fits_no_long_is_an_error():
    with pytest.raises(ValueError):
        nearest.whole_vectors([[1e30]], 1024)
    best = nearest.TopK(np.array([1]), np.array([[2.0 ** 40]]), 1)
    with pytest.raises(ValueError):
        best.offer(np.array([2]), np.array([[2.0 ** 40]]))


def test_bounds_rule_out_pairs():
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 32)) * 100
    vectors = np.floor(np.repeat(centres, 200, axis=0) + draw.normal(size=(4000, 32)))
    ids = np.arange(4000)
    best = nearest.TopK(ids[::100], vectors[::100], 5)
    for at in range(0, 4000, 200):
        best.offer(ids[at:at + 200], vectors[at:at + 200])
    assert best.scored < 0.5 * 40 * 4000
    scores = vectors[::100] @ vectors.T
    scores[np.arange(40), ids[::100]] = -np.inf
    assert sorted(best.found[:, 2]) == sorted(np.sort(scores, axis=1)[:, -5:].ravel())
