"""Training and scoring jobs on the smallest data set: laws that hold whatever the fitted values."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tailwag import config
from tailwag.plans import demand, gains, pricing, scoring


@pytest.fixture(scope="module")
def pricing_run(spark, sf0001):
    return pricing.train_pricing_model(spark, sf0001).first()


@pytest.fixture(scope="module")
def demand_run(spark, sf0001):
    return demand.train_demand_model(spark, sf0001).first()


def test_pricing_split_and_folds(spark, sf0001, pricing_run):
    split = pricing.pricing_row_split(spark, sf0001)
    n = split.count()
    assert pricing_run["train_rows"] == int(0.8 * n) and pricing_run["test_rows"] == n - int(0.8 * n)
    last_train = split.where("split = 'train'").agg(F.max("scheduled_at")).first()[0]
    first_test = split.where("split = 'test'").agg(F.min("scheduled_at")).first()[0]
    assert last_train <= first_test
    assert sorted(r[0] for r in split.select("row_index").collect()) == list(range(n))
    folds = pricing.pricing_time_folds(spark, sf0001).groupBy("test_fold").count().collect()
    t = n // 6
    assert {r["test_fold"]: r["count"] for r in folds if r["test_fold"] is not None} == {i: t for i in range(5)}
    cv = pricing.pricing_cross_validation(spark, sf0001).orderBy("fold").collect()
    assert [r["train_rows"] for r in cv] == [n - (5 - i) * t for i in range(5)]


def test_pricing_metrics_beat_baseline(pricing_run):
    assert pricing_run["n_features"] == 17
    assert pricing_run["mae"] < pricing_run["baseline_mae"] and pricing_run["rmse"] < pricing_run["baseline_rmse"]


def test_ridge_report_shapes(spark, sf0001, pricing_run):
    z = pricing.pricing_zscores(spark, sf0001).orderBy("position").collect()
    assert [r["feature"] for r in z] == list(config.PRICING_FEATURES)
    coef = pricing.ridge_surge_coefficients(spark, sf0001).collect()
    assert len(coef) == 18 and sorted(r["position"] for r in coef if r["position"]) == list(range(1, 18))
    impact = pricing.pricing_revenue_impact(spark, sf0001).first()
    lift = (impact["model_revenue"] - impact["flat_revenue"]) / impact["flat_revenue"] * 100
    assert abs(lift - pricing_run["model_lift_pct"]) < 1e-9
    sample = pricing.pricing_prediction_sample(spark, sf0001).collect()
    assert len(sample) == min(200, pricing_run["test_rows"]) and len({r["booking_id"] for r in sample}) == len(sample)


def test_price_scoring_rules(spark, sf0001, pricing_run):
    out = scoring.score_price_requests(spark, sf0001).collect()
    assert len(out) == spark.read.parquet(f"{sf0001}/price_requests.parquet").count()
    for r in out:
        if not r["valid"]:
            assert r["reject_reason"] and r["surge_multiplier"] is None and r["final_price"] is None
            continue
        s = r["surge_multiplier"]
        assert config.SURGE_MIN <= s <= config.SURGE_MAX and round(s, 4) == s
        expect = (Decimal(str(r["base_price"])) * Decimal(str(s))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert Decimal(str(r["final_price"])) == expect
        assert r["pricing_tier"] == ("high" if s >= 1.25 else "medium" if s >= 1.10 else "standard")


def test_schedule_tier_mix_and_curve(spark, sf0001, pricing_run):
    sched = scoring.price_schedule(spark, sf0001)
    assert sched.count() == 420
    mix = {r["service_type"]: r for r in scoring.tier_mix_by_service(spark, sf0001).collect()}
    assert set(mix) == set(config.SERVICE_TYPES)
    assert all(r["high"] + r["medium"] + r["standard"] == 105 for r in mix.values())
    curve = scoring.price_curve(spark, sf0001).orderBy("hour_of_day").collect()
    assert [r["hour_of_day"] for r in curve] == list(range(6, 21)) and curve[2]["band"] == "peak"


def test_demand_training_laws(spark, sf0001, demand_run):
    d = demand.demand_data(spark, sf0001)
    days = d.slots.select("date").distinct().count()
    assert demand_run["train_rows"] == int(0.8 * days) * 15
    assert demand_run["train_rows"] + demand_run["test_rows"] == days * 15
    held = demand.demand_holdout_predictions(spark, sf0001)
    mae = held.agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]
    assert abs(mae - demand_run["mae"]) < 1e-9
    assert held.agg(F.min("predicted")).first()[0] >= 0
    imp = demand.demand_feature_importances(spark, sf0001).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9 and demand_run["top_feature"] == imp[0]["feature"]
    daily = demand.daily_actual_vs_predicted(spark, sf0001).orderBy("date").collect()
    assert len(daily) == 14 and daily[0]["date"] == d.split.where("split = 'test'").agg(F.min("date")).first()[0]
    cv = demand.demand_cross_validation(spark, sf0001).collect()
    assert len(cv) == 5 and all(r["mae"] >= 0 for r in cv)


def test_demand_scoring_and_heatmap(spark, sf0001, demand_run):
    out = scoring.score_demand_requests(spark, sf0001).collect()
    for r in out:
        if r["valid"]:
            p = r["predicted_bookings"]
            assert p >= 0 and round(p, 2) == p
            assert r["demand_level"] == ("high" if p >= 2.5 else "medium" if p >= 1.5 else "low")
        else:
            assert r["predicted_bookings"] is None and r["demand_level"] is None and r["reject_reason"]
    heat = scoring.forecast_heatmap(spark, sf0001).collect()
    assert len(heat) == 105 and {r["day_label"] for r in heat} == set(config.DAY_NAMES)
    by_hour = {r["hour_of_day"]: r["avg_predicted"] for r in scoring.forecast_by_hour(spark, sf0001).collect()}
    assert sorted(by_hour) == list(range(6, 21))
    for h, v in by_hour.items():
        vals = [r["predicted"] for r in heat if r["hour_of_day"] == h]
        assert min(vals) - 1e-9 <= v <= max(vals) + 1e-9
    bands = scoring.heatmap_intensity(spark, sf0001).collect()
    assert len(bands) == 105 and max(r["ratio"] for r in bands) == 1.0
    with pytest.raises(ValueError):
        scoring.forecast_heatmap(spark, sf0001, periods=((13, 2025),))


def test_gain_intervals_hold_the_training_jobs_figures(spark, sf0001, demand_run, pricing_run):
    rows = {(r["model"], r["measure"]): r for r in gains.model_gain_intervals(spark, sf0001, resamples=200).collect()}
    assert len(rows) == 5
    for (model, measure), r in rows.items():
        assert r["estimate"] == pytest.approx((demand_run if model == "demand" else pricing_run)[measure])
        assert r["low"] <= r["estimate"] <= r["high"] and r["units"] > 0
