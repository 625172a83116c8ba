"""Training-only priors: with ``tailwag.priorScope=train`` no test label reaches the prior features."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tailwag.operators.features import demand_prior_of, surge_prior_of, with_training_prior
from tailwag.plans import artifacts, demand, pricing
from tailwag.plans.artifacts import PRIOR_SCOPE_SETTING


@pytest.fixture
def train_scope(spark):
    spark.conf.set(PRIOR_SCOPE_SETTING, "train")
    yield
    spark.conf.unset(PRIOR_SCOPE_SETTING)


def _by_key(rows, column):
    return {(r["hour_of_day"], r["day_of_week"]): r[column] for r in rows}


def test_demand_prior_from_training_slots(spark, sf0001, train_scope):
    d = demand.demand_data(spark, sf0001)
    train = d.table.where(F.col("split") == "train").toPandas()
    expect = train.groupby(["hour_of_day", "day_of_week"])["booking_count"].mean().to_dict()
    got = _by_key(d.prior.collect(), "hist_avg_bookings")
    assert got.keys() == expect.keys()
    assert all(abs(got[k] - expect[k]) < 1e-12 for k in expect)
    for r in d.table.select("hour_of_day", "day_of_week", "hist_avg_bookings").distinct().collect():
        assert abs(r["hist_avg_bookings"] - expect[(r["hour_of_day"], r["day_of_week"])]) < 1e-12
    assert artifacts.model_folder(spark, "demand") == "demand_train_prior"


def test_surge_prior_from_training_rows(spark, sf0001, train_scope):
    d = pricing.pricing_data(spark, sf0001)
    train = d.table.where(F.col("split") == "train").select("hour_of_day", "day_of_week", "surge_multiplier").collect()
    sums: dict = {}
    for r in train:
        k = (r["hour_of_day"], r["day_of_week"])
        s, n = sums.get(k, (Decimal(0), 0))
        sums[k] = (s + Decimal(repr(r["surge_multiplier"])), n + 1)
    expect = {k: float(s / n) for k, (s, n) in sums.items()}
    got = _by_key(d.prior.collect(), "hist_avg_surge")
    assert got.keys() == expect.keys()
    assert all(abs(got[k] - expect[k]) < 1e-12 for k in expect)
    mean = sum(float(s) for s, _ in sums.values()) / sum(n for _, n in sums.values())
    for r in d.table.select("hour_of_day", "day_of_week", "hist_avg_surge").distinct().collect():
        assert abs(r["hist_avg_surge"] - expect.get((r["hour_of_day"], r["day_of_week"]), mean)) < 1e-9


def test_unseen_keys_get_the_training_mean(spark):
    train = spark.createDataFrame([(7, 0, 2), (7, 0, 4), (8, 0, 6)],
                                  "hour_of_day int, day_of_week int, booking_count int")
    test = spark.createDataFrame([(7, 0, 100), (9, 3, 100)], "hour_of_day int, day_of_week int, booking_count int")
    rows = train.withColumn("hist_avg_bookings", F.lit(-1.0))
    held = test.withColumn("hist_avg_bookings", F.lit(-1.0))
    _, t, _ = with_training_prior(rows, held, "booking_count", "hist_avg_bookings", demand_prior_of)
    assert [tuple(r) for r in t.orderBy("hour_of_day").collect()] == [(7, 0, 100, 3.0), (9, 3, 100, 4.0)]


def test_surge_prior_is_exact(spark):
    rows = spark.createDataFrame([(7, 0, 1.1), (7, 0, 1.2), (7, 0, 1.2)],
                                 "hour_of_day int, day_of_week int, surge_multiplier double")
    assert surge_prior_of(rows).first()["hist_avg_surge"] == float(Decimal("3.5") / 3)


def test_unknown_scope_is_refused(spark):
    spark.conf.set(PRIOR_SCOPE_SETTING, "everything")
    try:
        with pytest.raises(ValueError):
            artifacts.prior_scope(spark)
    finally:
        spark.conf.unset(PRIOR_SCOPE_SETTING)
