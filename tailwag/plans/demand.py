"""Demand forecast jobs: slot features, date split, training, evaluation and holdout views."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag import config, schemas
from tailwag.models import areas
from tailwag.models import demand as dm
from tailwag.models.metrics import (constant_errors, improvement_pct, label_summary, mean_and_pop_std,
                                    regression_metrics)
from tailwag.operators import slots as sl
from tailwag.operators.features import demand_feature_table as build_feature_table
from tailwag.operators.features import demand_prior_of, recent_demand_features, replace_prior, with_training_prior
from tailwag.operators.splits import demand_date_split as split_dates
from tailwag.operators.splits import fold_bounds, slot_row_index
from tailwag.plans import artifacts, inputs
from tailwag.sources.sinks import load_prior, save_model, save_prior, write_json_record, write_parquet


class DemandData:
    """Dense slots, the demand prior and the split feature table of one data set."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        b = inputs.completed(spark, tables_dir)
        self.slots = sl.dense_demand_slots(b).persist()
        self.prior = sl.demand_prior(self.slots).persist()
        feats = build_feature_table(self.slots, self.prior)
        split = split_dates(self.slots).select("date", "hour_of_day", "split", "cut_date")
        self.split = split.persist()
        self.table = (slot_row_index(feats.join(split, ["date", "hour_of_day"], "inner"))).persist()
        if artifacts.prior_scope(spark) == "train":
            train = self.table.where(F.col("split") == "train")
            mean = train.agg(F.avg(F.col(dm.LABEL).cast("double"))).first()[0]
            self.prior = demand_prior_of(train).persist()
            self.table = replace_prior(self.table, self.prior, "hist_avg_bookings", mean).persist()
        self.train = self.table.where(F.col("split") == "train")
        self.test = self.table.where(F.col("split") == "test")

    def release(self) -> None:
        for table in (self.slots, self.prior, self.split, self.table):
            table.unpersist()


def demand_data(spark, tables_dir) -> DemandData:
    return artifacts.cached(spark, tables_dir, "demand_data", lambda: DemandData(spark, tables_dir))


def fit_and_save_demand_model(spark, tables_dir):
    """Fit the demand model on the training slots and save it with the prior (once per session)."""
    def build():
        data = demand_data(spark, tables_dir)
        model_path = artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "demand"), "model")
        model = dm.fit_demand(data.train)
        save_model(spark, model, model_path)
        save_prior(data.prior, artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "demand"), "prior"))
        artifacts.mark_version(spark, tables_dir, "demand")
        return model
    return artifacts.cached(spark, tables_dir, "demand_fit", build)


def demand_model(spark, tables_dir, current: bool = False):
    """The saved model of the data set; fitted and saved first if there is none.

    Scoring takes the saved model as it is; with ``current``, for reports on
    the training and test rows, a model of earlier bookings is refitted.
    """
    if artifacts.has(spark, tables_dir, "demand_fit"):
        return fit_and_save_demand_model(spark, tables_dir)
    model = artifacts.saved_model(spark, tables_dir, "demand", current)
    return model if model is not None else fit_and_save_demand_model(spark, tables_dir)


def saved_demand_prior(spark, tables_dir) -> DataFrame:
    demand_model(spark, tables_dir)
    return load_prior(spark, artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "demand"), "prior"), schemas.DEMAND_PRIOR)


def demand_feature_table(spark, tables_dir) -> DataFrame:
    """One row per dense slot with its 15 features and booking count."""
    d = demand_data(spark, tables_dir)
    return d.table.select("date", "booking_count", *config.DEMAND_FEATURES)


def demand_date_split(spark, tables_dir, frac: float = config.TRAIN_FRACTION) -> DataFrame:
    """Chronological train/test split of the dense slots by date."""
    if frac == config.TRAIN_FRACTION:
        return demand_data(spark, tables_dir).split
    slots = sl.dense_demand_slots(inputs.completed(spark, tables_dir))
    return split_dates(slots, frac).select("date", "hour_of_day", "split", "cut_date")


def demand_holdout_predictions(spark, tables_dir) -> DataFrame:
    """Actual and floored predicted bookings for every test slot."""
    d = demand_data(spark, tables_dir)
    scored = dm.predict_demand(demand_model(spark, tables_dir, current=True), d.test)
    return scored.select("date", "hour_of_day", F.col("booking_count").alias("actual"), "predicted")


def daily_actual_vs_predicted(spark, tables_dir, days: int = 14) -> DataFrame:
    """Daily actual and predicted sums for the earliest ``days`` test dates."""
    held = demand_holdout_predictions(spark, tables_dir)
    daily = held.groupBy("date").agg(F.sum("actual").cast("bigint").alias("actual"),
                                     F.sum("predicted").alias("predicted"))
    return daily.orderBy("date").limit(days)


def demand_cross_validation(spark, tables_dir) -> DataFrame:
    """Five expanding folds over the slots, one boosted model refitted per fold."""
    def build():
        d = demand_data(spark, tables_dir)
        n = d.table.count()
        refit = None
        if artifacts.prior_scope(spark) == "train":
            def refit(train, test):
                return with_training_prior(train, test, dm.LABEL, "hist_avg_bookings", demand_prior_of)[:2]
        rows = dm.cross_validate(d.table, fold_bounds(n), refit_prior=refit)
        return spark.createDataFrame(
            [(r["fold"], r["train_rows"], r["test_rows"], r["mae"]) for r in rows],
            "fold int, train_rows bigint, test_rows bigint, mae double")
    return artifacts.cached(spark, tables_dir, "demand_cv", build)


def demand_feature_importances(spark, tables_dir) -> DataFrame:
    """Normalised importances of the fitted demand model."""
    return dm.feature_importances(spark, demand_model(spark, tables_dir, current=True))


def train_demand_model(spark, tables_dir) -> DataFrame:
    """Fit, evaluate, cross-validate and save the demand forecast; one metrics row.

    The holdout model and the five cross-validation models are independent
    fits on a small table, so they are submitted to Spark concurrently.
    """
    d = demand_data(spark, tables_dir)
    artifacts.forget(spark, tables_dir, "demand_fit")
    with ThreadPoolExecutor(max_workers=2) as pool:
        fitted = pool.submit(fit_and_save_demand_model, spark, tables_dir)
        folds = pool.submit(demand_cross_validation, spark, tables_dir)
        model, cv_rows = fitted.result(), folds.result()
    base = label_summary(d.train, dm.LABEL)
    baseline = constant_errors(d.test, dm.LABEL, base["mean"])
    m = regression_metrics(dm.predict_demand(model, d.test), dm.LABEL, "predicted")
    cv = [r["mae"] for r in cv_rows.collect()]
    cv_mean, cv_std = mean_and_pop_std(cv)
    imp = dm.feature_importances(spark, model)
    write_parquet(imp.coalesce(1), artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "demand"), "importances"))
    top = imp.where(F.col("is_top")).first()
    record = {
        "model": "GradientBoostingRegressor", "target": dm.LABEL,
        "train_rows": base["n"], "test_rows": baseline["n"], "n_features": len(config.DEMAND_FEATURES),
        "baseline_mae": baseline["mae"], "baseline_rmse": baseline["rmse"],
        "mae": m["mae"], "rmse": m["rmse"], "r2": m["r2"],
        "mae_improvement_pct": improvement_pct(baseline["mae"], m["mae"]),
        "rmse_improvement_pct": improvement_pct(baseline["rmse"], m["rmse"]),
        "cv_mae_mean": cv_mean, "cv_mae_std": cv_std,
        "top_feature": top["feature"] if top else None,
        "features": list(config.DEMAND_FEATURES),
    }
    write_json_record(spark, record, artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "demand"), "metrics"))
    save_prior(d.prior, artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "demand"), "prior"))
    cols = ["train_rows", "test_rows", "n_features", "baseline_mae", "baseline_rmse", "mae", "rmse", "r2",
            "mae_improvement_pct", "rmse_improvement_pct", "cv_mae_mean", "cv_mae_std", "top_feature"]
    schema = ("train_rows bigint, test_rows bigint, n_features int, baseline_mae double, baseline_rmse double, "
              "mae double, rmse double, r2 double, mae_improvement_pct double, rmse_improvement_pct double, "
              "cv_mae_mean double, cv_mae_std double, top_feature string")
    return spark.createDataFrame([tuple(record[c] for c in cols)], schema)


def demand_baseline_row(spark, tables_dir) -> tuple:
    d = demand_data(spark, tables_dir)
    base = label_summary(d.train, dm.LABEL)
    err = constant_errors(d.test, dm.LABEL, base["mean"])
    return ("demand", base["n"], err["n"], base["mean"], err["mae"], err["rmse"])


#: Features of the model that knows the recent weeks: those of today's model, whose prior gives way to earlier bookings.
RECENT_FEATURES = [f for f in config.DEMAND_FEATURES if f != "hist_avg_bookings"] + ["same_weekday_avg", "same_hour_avg", "daily_avg"]


def compare_demand_models(spark, tables_dir, trees: int = config.DEMAND_TREES) -> DataFrame:
    """Errors of the mean, of today's model and of one that knows the recent weeks, on the same test dates.

    The first dates have no earlier ones; there the recent features are -1,
    which no mean of counts can be.
    """
    d = demand_data(spark, tables_dir)
    base, tested = label_summary(d.train, dm.LABEL), d.test.count()
    columns = "model string, n_features int, train_rows bigint, test_rows bigint, mae double, rmse double, r2 double, position int"
    sizes = {"mean": 0, "current": len(config.DEMAND_FEATURES), "recent": len(RECENT_FEATURES)}
    if not base["n"] or not tested:
        return spark.createDataFrame([(m, k, base["n"], tested, None, None, None, None) for m, k in sizes.items()], columns)
    recent = recent_demand_features(d.slots).drop(dm.LABEL).na.fill(-1.0)
    known = lambda rows: rows.join(recent, ["date", "hour_of_day"])
    scored = {
        "mean": d.test.withColumn("predicted", F.lit(base["mean"])),
        "current": dm.predict_demand(demand_model(spark, tables_dir, current=True), d.test),
        "recent": dm.predict_demand(dm.fit_demand(known(d.train), RECENT_FEATURES, trees=trees), known(d.test)),
    }
    errors = {m: regression_metrics(rows, dm.LABEL, "predicted") for m, rows in scored.items()}
    ranked = sorted(errors, key=lambda m: (errors[m]["rmse"], m))
    return spark.createDataFrame([(m, sizes[m], base["n"], tested, *(errors[m][e] for e in ("mae", "rmse", "r2")), i)
                                  for i, m in enumerate(ranked, 1)], columns)


def forecast_zip_demand(spark, tables_dir, first_date: datetime.date | None = None) -> DataFrame:
    """Each area's bookings per hour for a week, forecast from the dates before, beside what was booked.

    ``first_date`` is by default the first of the latest seven dates.  The
    fitted model is saved, and the forecast is made from what was saved.
    """
    hours = areas.area_hours(inputs.completed(spark, tables_dir))
    latest = hours.agg(F.max("date")).first()[0] or datetime.date(1970, 1, 1)
    first_date = first_date or latest - datetime.timedelta(areas.FORECAST_DAYS - 1)
    saved = [artifacts.path(spark, tables_dir, "area_demand", str(first_date), part) for part in ("areas", "profile")]
    for part, path in zip(areas.fit_area_demand(hours, first_date), saved):
        write_parquet(part, path)
    forecast = areas.predict_area_demand(*map(spark.read.parquet, saved), first_date)
    booked = hours.where(F.col("date") >= F.lit(first_date)).groupBy("zip", "date", "hour_of_day").agg(F.count("*").alias("n"))
    return forecast.join(booked, ["zip", "date", "hour_of_day"], "left").select(
        "zip", "date", "hour_of_day", F.when(F.col("date") <= F.lit(latest), F.coalesce("n", F.lit(0))).alias("actual"), "predicted")
