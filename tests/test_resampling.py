"""Bootstrap sums and intervals against NumPy's own resampling.  All values are drawn for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailwag.operators.resampling import interval, resampled_sums
from tailwag.plans import gains


@pytest.fixture(scope="module")
def errors():
    draw = np.random.default_rng(3)
    unit = np.repeat(np.arange(120), 5)
    model, base = draw.gamma(2, 1, 600) + unit % 3, draw.gamma(3, 1, 600) + unit % 3
    return unit, model, base


def test_partitioning_changes_nothing(spark, errors):
    rows = spark.createDataFrame([(int(u), float(m), float(b)) for u, m, b in zip(*errors)], "unit long, model double, base double")
    sums = [sorted(map(tuple, resampled_sums(r, F.col("unit"), [F.col("model"), -F.col("base")], 50).collect()))
            for r in (rows.coalesce(1), rows.repartition(7), rows.orderBy("model"))]
    assert sums[0] == sums[1] == sums[2] and len(sums[0]) == 50
    assert resampled_sums(rows.limit(0), F.col("unit"), [F.col("model")], 50).count() == 0


def test_intervals_match_numpy(spark, errors):
    unit, model, base = errors
    rows = spark.createDataFrame([(int(u), float(m), float(b)) for u, m, b in zip(*errors)], "unit long, model double, base double")
    sums = resampled_sums(rows, F.col("unit"), [F.col("model"), F.col("base")], 2000)
    low, high = interval(sums, {"gain": (1 - F.col("sums")[0] / F.col("sums")[1]) * 100})["gain"]
    draw = np.random.default_rng(4)
    m, b = (np.bincount(unit, v) for v in (model, base))
    picks = draw.integers(0, 120, (20000, 120))
    want = np.percentile((1 - m[picks].sum(1) / b[picks].sum(1)) * 100, [2.5, 97.5])
    assert np.abs(np.array([low, high]) - want).max() < 0.1 * (want[1] - want[0])


def test_gains_of_hand_made_predictions(spark):
    rows = [(i, 10.0 + i % 2, 10.25 + i % 2, 10.5) for i in range(400)]  # off by 0.25; the baseline by 0.5
    scored = spark.createDataFrame(rows, "id long, y double, p double, mean double")
    got = gains.error_gains(scored, F.col("id"), F.col("y"), F.col("p"), F.col("mean"), 200)
    assert got == {"mae_improvement_pct": (400, 50.0, 50.0, 50.0), "rmse_improvement_pct": (400, 50.0, 50.0, 50.0)}
    assert gains.error_gains(scored.limit(0), F.col("id"), F.col("y"), F.col("p"), F.col("mean"), 200)["mae_improvement_pct"] == (0, None, None, None)
