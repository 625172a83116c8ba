"""Model checks: ridge against the closed form, boosting properties, save and reload."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tailwag import config
from tailwag.models import demand as dm
from tailwag.models import pricing as pm


def _pricing_rows(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    svc = rng.choice(["walk_30", "walk_60", "drop_in", "overnight"], n)
    base = np.select([svc == "walk_30", svc == "walk_60", svc == "drop_in"], [16.0, 24.0, 14.0], 55.0)
    hour = rng.integers(6, 21, n)
    dow = rng.integers(0, 7, n)
    month = rng.integers(1, 13, n)
    rows = []
    for i in range(n):
        peak = int(hour[i] in config.PEAK_HOURS)
        feats = {
            "hour_of_day": float(hour[i]), "day_of_week": float(dow[i]), "month": float(month[i]),
            "is_peak_hour": float(peak), "is_weekend": float(dow[i] >= 5),
            "hour_sin": np.sin(2 * np.pi * hour[i] / 24), "hour_cos": np.cos(2 * np.pi * hour[i] / 24),
            "dow_sin": np.sin(2 * np.pi * dow[i] / 7), "dow_cos": np.cos(2 * np.pi * dow[i] / 7),
            "month_sin": np.sin(2 * np.pi * month[i] / 12), "month_cos": np.cos(2 * np.pi * month[i] / 12),
            "zip_hour_demand": float(rng.integers(1, 6)), "hist_avg_surge": 1.0 + 0.1 * peak,
            "base_price": base[i], "svc_overnight": float(svc[i] == "overnight"),
            "svc_walk_30": float(svc[i] == "walk_30"), "svc_walk_60": float(svc[i] == "walk_60"),
        }
        y = 0.9 + 0.3 * peak + 0.01 * feats["zip_hour_demand"] + rng.normal(0, 0.05)
        rows.append(tuple([float(y)] + [float(feats[f]) for f in config.PRICING_FEATURES]))
    cols = ", ".join(["surge_multiplier double"] + [f"{f} double" for f in config.PRICING_FEATURES])
    return spark.createDataFrame(rows, cols)


def _closed_form(x: np.ndarray, y: np.ndarray, alpha: float):
    mean = x.mean(axis=0)
    std = x.std(axis=0)
    scale = np.where(std == 0, 1.0, std)
    z = (x - mean) / scale
    zc = z - z.mean(axis=0)
    w = np.linalg.solve(zc.T @ zc + alpha * np.eye(z.shape[1]), zc.T @ (y - y.mean()))
    b = y.mean() - z.mean(axis=0) @ w
    return w, b, mean, scale


def test_ridge_matches_closed_form(spark):
    df = _pricing_rows(spark).withColumn("svc_overnight", F.lit(0.0))  # a constant feature as well
    model = pm.fit_ridge(df, alpha=1.0)
    pdf = df.toPandas()
    x = pdf[list(config.PRICING_FEATURES)].to_numpy()
    y = pdf["surge_multiplier"].to_numpy()
    w, b, mean, scale = _closed_form(x, y, 1.0)
    coef = {r["feature"]: r["coefficient"] for r in pm.coefficients(spark, model, pm.zscores(spark, df)).collect()}
    got = np.array([coef[f] for f in config.PRICING_FEATURES])
    assert np.allclose(got, w, atol=1e-6)
    assert abs(coef["intercept"] - b) < 1e-6
    pred = pm.predict_surge(model, df).toPandas()["raw_prediction"].to_numpy()
    assert np.allclose(pred, b + ((x - mean) / scale) @ w, atol=1e-6)


def test_zscores_use_population_std(spark):
    df = _pricing_rows(spark, n=50)
    got = {r["feature"]: r for r in pm.zscores(spark, df).collect()}
    x = df.toPandas()["hour_of_day"].to_numpy()
    assert abs(got["hour_of_day"]["std"] - x.std()) < 1e-9
    assert got["hour_of_day"]["position"] == 1 and got["svc_walk_60"]["position"] == 17


def test_ridge_needs_positive_alpha(spark):
    import pytest
    with pytest.raises(ValueError):
        pm.fit_ridge(_pricing_rows(spark, n=10), alpha=0.0)


def _demand_rows(spark, n_days=40):
    rows = []
    for d in range(n_days):
        for h in range(6, 21):
            dow = d % 7
            peak = int(h in config.PEAK_HOURS)
            count = 1 + 2 * peak + (d * 7 + h) % 2
            feats = [h, dow, 4, 2024, int(dow >= 5), peak, int(h in (7, 8, 9)), int(h in (17, 18, 19)),
                     np.sin(2 * np.pi * h / 24), np.cos(2 * np.pi * h / 24), np.sin(2 * np.pi * dow / 7),
                     np.cos(2 * np.pi * dow / 7), np.sin(2 * np.pi * 4 / 12), np.cos(2 * np.pi * 4 / 12),
                     1.0 + 2.0 * peak]
            rows.append(tuple([int(count)] + [float(v) for v in feats]))
    cols = ", ".join(["booking_count bigint"] + [f"{f} double" for f in config.DEMAND_FEATURES])
    return spark.createDataFrame(rows, cols)


def test_boosting_properties_and_reload(spark):
    df = _demand_rows(spark)
    model = dm.fit_demand(df, trees=15)
    scored = dm.predict_demand(model, df)
    stats = scored.agg(F.min("predicted").alias("lo"),
                       F.avg(F.abs(F.col("booking_count") - F.col("predicted"))).alias("mae")).first()
    mean = df.agg(F.avg("booking_count")).first()[0]
    base = df.agg(F.avg(F.abs(F.col("booking_count") - F.lit(mean)))).first()[0]
    assert stats["lo"] >= 0 and stats["mae"] < base
    imp = dm.feature_importances(spark, model).collect()
    assert len(imp) == 15 and abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert imp[0]["is_top"] and all(r["importance"] >= 0 for r in imp)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    model.write().overwrite().save(path)
    again = dm.predict_demand(PipelineModel.load(path), df).select("predicted").collect()
    assert [r[0] for r in again] == [r["predicted"] for r in scored.select("predicted").collect()]


def test_boosting_jobs_leave_out_the_preparing_stages(spark):
    df = _demand_rows(spark, n_days=10).distinct().repartition(6)
    spark.sparkContext.setJobGroup("boosting", "three trees")
    try:
        dm.fit_demand(df, trees=3)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    last = max(tracker.getJobIdsForGroup("boosting"))
    assert len(tracker.getJobInfo(last).stageIds) <= 2  # one to read the rows, one to choose the splits


def test_only_valid_demand_requests_are_scored(spark, tmp_path, monkeypatch):
    from tailwag import config, schemas
    from tailwag.models import demand as dm
    from tailwag.plans import scoring

    slots = [(i % 9, *(float((i * (k + 3)) % 11) for k in range(len(config.DEMAND_FEATURES)))) for i in range(200)]
    model = dm.fit_demand(spark.createDataFrame(slots, [dm.LABEL, *config.DEMAND_FEATURES]), trees=3)
    prior = spark.createDataFrame([(8, 0, 2.5)], schemas.DEMAND_PRIOR)
    monkeypatch.setattr(scoring, "demand_model", lambda *_: model)
    monkeypatch.setattr(scoring, "saved_demand_prior", lambda *_: prior)
    asked = [(1, 8, 0, 4, 2025), (2, 99, 0, 4, 2025), (3, 8, None, 4, None), (4, 9, 6, 12, None)]
    spark.createDataFrame(asked, schemas.DEMAND_REQUESTS).write.parquet(str(tmp_path / "demand_requests.parquet"))
    found = {r.request_id: r for r in scoring.score_demand_requests(spark, str(tmp_path)).collect()}
    assert {i: (r.valid, r.predicted_bookings is not None, r.demand_level is not None) for i, r in found.items()} == {
        1: (True, True, True), 2: (False, False, False), 3: (False, False, False), 4: (True, True, True)}
    assert (found[2].hour_of_day, found[3].reject_reason, found[4].year) == (99, "day_of_week", 2025)
