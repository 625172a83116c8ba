"""Regression metrics and constant-prediction baselines, each one aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_summary(df: DataFrame, columns: list[str], weight: str) -> dict:
    """Per column the (mean, population standard deviation) over rows that each stand for ``weight`` rows, and their number as ``n``."""
    w = F.col(weight)
    first = df.agg(F.coalesce(F.sum(w), F.lit(0)).alias("n"), *(F.struct(
        F.min(c).cast("double"), F.max(c).cast("double"), F.try_divide(F.sum(F.col(c) * w), F.sum(w)).cast("double")).alias(c) for c in columns)).first()
    means = {c: first[c][0] if first[c][0] == first[c][1] else first[c][2] for c in columns}  # a constant's mean is exact
    off = lambda c: F.col(c).cast("double") - F.lit(means[c]).cast("double")
    spread = df.agg(*(F.sqrt(F.try_divide(F.sum(off(c) * off(c) * w), F.sum(w))).alias(c) for c in columns)).first()
    return {"n": int(first["n"])} | {c: (means[c], spread[c]) for c in columns}


def label_summary(df: DataFrame, label: str) -> dict:
    """Row count, mean and population standard deviation of the label."""
    r = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("mean"),
               F.stddev_pop(F.col(label).cast("double")).alias("std")).first()
    return {"n": int(r["n"]), "mean": r["mean"], "std": r["std"]}


def constant_errors(test: DataFrame, label: str, value: float | None) -> dict:
    """MAE and RMSE of predicting ``value`` for every test row."""
    if value is None:
        return {"n": test.count(), "mae": None, "rmse": None}
    err = F.col(label).cast("double") - F.lit(float(value))
    r = test.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse")).first()
    return {"n": int(r["n"]), "mae": r["mae"], "rmse": r["rmse"]}


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> dict:
    """MAE, RMSE and R^2 (about the scored rows' own mean) in one pass."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    err = y - p
    r = scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("sse"), (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    ).first()
    sst = r["sst"]
    r2 = None if sst is None or sst == 0 else 1.0 - r["sse"] / sst
    return {"n": int(r["n"]), "mae": r["mae"], "rmse": r["rmse"], "r2": r2}


def improvement_pct(baseline: float | None, model: float | None) -> float | None:
    if baseline is None or model is None or baseline == 0:
        return None
    return (baseline - model) / baseline * 100.0


def mean_and_pop_std(values: list[float]) -> tuple[float | None, float | None]:
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    m = sum(vals) / len(vals)
    return m, (sum((v - m) ** 2 for v in vals) / len(vals)) ** 0.5
