"""Surge model jobs: feature table, row split, folds, scaling, ridge, CV and revenue impact."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag import config, schemas
from tailwag.functions.numeric import to_double
from tailwag.models import pricing as pm
from tailwag.models.metrics import (constant_errors, improvement_pct, label_summary, mean_and_pop_std,
                                    regression_metrics)
from tailwag.operators.features import pricing_feature_table as build_feature_table
from tailwag.operators.features import (mean_of_groups, pricing_features, pricing_groups, surge_prior_of, surge_prior_of_groups,
                                        with_training_prior)
from tailwag.operators.splits import booking_row_index, comes_before, fold_bounds, fold_of, keys_at, row_split, rows_by_date
from tailwag.plans import artifacts, inputs
from tailwag.sources.sinks import load_prior, save_model, save_prior, write_json_record, write_parquet


class PricingData:
    """Completed bookings for the surge model: exact row positions, features, and the groups that the ridge is fitted on.

    Each part is built when a job first asks for it.  Training rows and test
    rows are told apart by the first test booking, so the features needn't be
    joined with positions.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._of = partial(inputs.completed, spark, tables_dir)
        self._bookings = self._of()
        self._train_prior = artifacts.prior_scope(spark) == "train"
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        self._kept.append(df.persist())
        return df

    @cached_property
    def positions(self) -> DataFrame:
        """booking_id, scheduled_at and row_index."""
        return self._keep(booking_row_index(self._bookings.select("booking_id", "scheduled_at")))

    @cached_property
    def _by_date(self) -> list[tuple]:
        return rows_by_date(self._bookings)

    @cached_property
    def n(self) -> int:
        return sum(n for _, n in self._by_date)

    def keys_at(self, wanted: set[int]) -> dict[int, tuple]:
        """scheduled_at and booking_id of the bookings at these positions, as far as there are such."""
        return keys_at(lambda fit: self._of(fit).select("booking_id", "scheduled_at"), self._by_date, wanted)

    @cached_property
    def _cut(self) -> tuple | None:
        """The first test booking."""
        at = math.floor(config.TRAIN_FRACTION * self.n)
        return self.keys_at({at}).get(at)

    @cached_property
    def _groups(self) -> DataFrame:
        return self._keep(pricing_groups(self._bookings, F.when(comes_before(self._cut), "train").otherwise("test")))

    @cached_property
    def train_mean(self) -> float | None:
        """Mean surge of the training rows."""
        return self._groups.where("part = 'train'").agg(to_double(mean_of_groups())).first()[0]

    @cached_property
    def prior(self) -> DataFrame:
        return self._keep(surge_prior_of_groups(self._groups.where("part = 'train'") if self._train_prior else self._groups))

    @property
    def _default_prior(self) -> float | None:
        return self.train_mean if self._train_prior else None

    @property
    def train_groups(self) -> DataFrame:
        """The training rows for the ridge: features, mean surge and number ``n`` of the bookings that share the features."""
        groups = self._groups.where("part = 'train'").withColumn(pm.LABEL, F.col("total").cast("double") / F.col("n"))
        return pricing_features(groups, self.prior, self._default_prior).select("n", pm.LABEL, *config.PRICING_FEATURES)

    def _placed(self, bookings: DataFrame) -> DataFrame:
        split = F.when(comes_before(self._cut), "train").otherwise("test")
        return build_feature_table(bookings, self.prior, self._default_prior).withColumn("split", split)

    @cached_property
    def table(self) -> DataFrame:
        """The features with their split."""
        return self._keep(self._placed(self._bookings))

    @property
    def features(self) -> DataFrame:
        """The features in no order; a prior of the training rows alone needs their positions."""
        return self.table if self._train_prior else build_feature_table(self._bookings)

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    @cached_property
    def test(self) -> DataFrame:
        """The test rows; their features depend on no date before the first of them."""
        if self._cut is None:
            return self.table.where(F.col("split") == "test")
        late = F.col("scheduled_at") >= F.date_trunc("day", F.lit(self._cut[0]).cast("timestamp_ntz")).cast("timestamp_ntz")
        return self._keep(self._placed(self._of(late)).where(F.col("split") == "test"))

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()


def pricing_data(spark, tables_dir) -> PricingData:
    return artifacts.cached(spark, tables_dir, "pricing_data", lambda: PricingData(spark, tables_dir))


def fit_and_save_pricing_model(spark, tables_dir):
    """Fit the ridge on the training rows and save it with scaling, levels, order and prior."""
    def build():
        d = pricing_data(spark, tables_dir)
        model_path = artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "pricing"), "model")
        model = pm.fit_ridge(d.train_groups)
        if model is None:
            return None
        save_model(spark, model, model_path)
        save_prior(d.prior, artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "pricing"), "prior"))
        scales = pm.zscores(spark, d.train_groups)
        write_parquet(scales.coalesce(1), artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "pricing"), "zscores"))
        meta = {"features": list(config.PRICING_FEATURES), "service_levels": list(config.SERVICE_DUMMY_LEVELS),
                "dropped_level": config.DROPPED_SERVICE_LEVEL, "alpha": config.RIDGE_ALPHA}
        write_json_record(spark, meta, artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "pricing"), "meta"))
        artifacts.mark_version(spark, tables_dir, "pricing")
        return model
    return artifacts.cached(spark, tables_dir, "pricing_fit", build)


def pricing_model(spark, tables_dir, current: bool = False):
    """The saved model of the data set; fitted and saved first if there is none.

    Scoring takes the saved model as it is; with ``current``, for reports on
    the training and test rows, a model of earlier bookings is refitted.
    """
    if artifacts.has(spark, tables_dir, "pricing_fit"):
        return fit_and_save_pricing_model(spark, tables_dir)
    model = artifacts.saved_model(spark, tables_dir, "pricing", current)
    return model if model is not None else fit_and_save_pricing_model(spark, tables_dir)


def saved_surge_prior(spark, tables_dir) -> DataFrame:
    pricing_model(spark, tables_dir)
    return load_prior(spark, artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "pricing"), "prior"), schemas.SURGE_PRIOR)


def pricing_feature_table(spark, tables_dir) -> DataFrame:
    """One row per completed booking with the 17 pricing features and the surge label."""
    d = pricing_data(spark, tables_dir)
    return d.features.select("booking_id", "scheduled_at", "surge_multiplier", *config.PRICING_FEATURES)


def pricing_row_split(spark, tables_dir, frac: float = config.TRAIN_FRACTION) -> DataFrame:
    """Completed bookings in (scheduled_at, booking_id) order; the first ``frac`` of them (80%) train."""
    d = pricing_data(spark, tables_dir)
    return row_split(d.positions, d.n, frac).select("booking_id", "scheduled_at", "row_index", "split")


def pricing_time_folds(spark, tables_dir, k: int = config.CV_FOLDS) -> DataFrame:
    """The expanding fold whose test block holds each completed booking."""
    d = pricing_data(spark, tables_dir)
    return d.positions.select("booking_id", "row_index", fold_of(F.col("row_index"), d.n, k).alias("test_fold"))


def pricing_zscores(spark, tables_dir) -> DataFrame:
    """Training mean and population std per pricing feature."""
    return pm.zscores(spark, pricing_data(spark, tables_dir).train_groups)


def ridge_surge_coefficients(spark, tables_dir, alpha: float = config.RIDGE_ALPHA) -> DataFrame:
    """Ridge coefficients on the z-score scale, with direction and signed rank; another ``alpha`` is fitted, not saved."""
    d = pricing_data(spark, tables_dir)
    model = pricing_model(spark, tables_dir, current=True) if alpha == config.RIDGE_ALPHA else pm.fit_ridge(d.train_groups, alpha)
    return pm.coefficients(spark, model, pm.zscores(spark, d.train_groups))


def pricing_cross_validation(spark, tables_dir, parallelism: int = 5) -> DataFrame:
    """Five expanding folds; scaling and ridge refitted on each fold's training rows."""
    def build():
        d = pricing_data(spark, tables_dir)
        table, bounds = d.table, fold_bounds(d.n)
        keys = d.keys_at({at for _, *ends in bounds for at in ends})

        def one(b):
            fold, start, end = b
            train = table.where(comes_before(keys.get(start)))
            test = table.where(~comes_before(keys.get(start)) & comes_before(keys.get(end)))
            if artifacts.prior_scope(spark) == "train":
                train, test, _ = with_training_prior(train, test, pm.LABEL, "hist_avg_surge", surge_prior_of)
            model = pm.fit_ridge(train)
            m = regression_metrics(pm.predict_surge(model, test), pm.LABEL, "raw_prediction")
            return (fold, start, end - start, m["mae"])

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(one, bounds))
        return spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, mae double")
    return artifacts.cached(spark, tables_dir, "pricing_cv", build)


def _scored_test(spark, tables_dir) -> DataFrame:
    d = pricing_data(spark, tables_dir)
    return pm.predict_surge(pricing_model(spark, tables_dir, current=True), d.test)


def pricing_revenue_impact(spark, tables_dir) -> DataFrame:
    """Holdout revenue at flat, model and charged prices, and the model's lift over flat."""
    s = _scored_test(spark, tables_dir)
    base = F.col("base_price")
    out = s.agg(F.sum(base).alias("flat_revenue"), F.sum(base * F.col("raw_prediction")).alias("model_revenue"),
                F.sum(base * F.col("surge_multiplier")).alias("actual_revenue"))
    return out.withColumn("model_lift_pct", F.try_divide(F.col("model_revenue") - F.col("flat_revenue"),
                                                         F.col("flat_revenue")) * 100.0)


def pricing_prediction_sample(spark, tables_dir, n: int = 200) -> DataFrame:
    """A fixed pseudo-random sample of n holdout bookings: actual against raw predicted surge."""
    s = _scored_test(spark, tables_dir)
    picked = s.orderBy(F.xxhash64("booking_id"), "booking_id").limit(n)
    return picked.select("booking_id", F.col("surge_multiplier").alias("actual"),
                         F.col("raw_prediction").alias("predicted"))


def train_pricing_model(spark, tables_dir) -> DataFrame:
    """Fit, evaluate, cross-validate and save the surge model; one metrics row."""
    d = pricing_data(spark, tables_dir)
    artifacts.forget(spark, tables_dir, "pricing_fit")
    fit_and_save_pricing_model(spark, tables_dir)
    base = label_summary(d.train, pm.LABEL)
    baseline = constant_errors(d.test, pm.LABEL, base["mean"])
    m = regression_metrics(_scored_test(spark, tables_dir), pm.LABEL, "raw_prediction")
    cv = [r["mae"] for r in pricing_cross_validation(spark, tables_dir).collect()]
    cv_mean, cv_std = mean_and_pop_std(cv)
    lift = pricing_revenue_impact(spark, tables_dir).first()["model_lift_pct"]
    record = {
        "model": "Ridge", "target": pm.LABEL, "alpha": config.RIDGE_ALPHA,
        "train_rows": base["n"], "test_rows": baseline["n"], "n_features": len(config.PRICING_FEATURES),
        "baseline_mae": baseline["mae"], "baseline_rmse": baseline["rmse"],
        "mae": m["mae"], "rmse": m["rmse"], "r2": m["r2"],
        "mae_improvement_pct": improvement_pct(baseline["mae"], m["mae"]),
        "rmse_improvement_pct": improvement_pct(baseline["rmse"], m["rmse"]),
        "cv_mae_mean": cv_mean, "cv_mae_std": cv_std, "model_lift_pct": lift,
        "features": list(config.PRICING_FEATURES),
    }
    write_json_record(spark, record, artifacts.path(spark, tables_dir, artifacts.model_folder(spark, "pricing"), "metrics"))
    cols = ["train_rows", "test_rows", "n_features", "baseline_mae", "baseline_rmse", "mae", "rmse", "r2",
            "mae_improvement_pct", "rmse_improvement_pct", "cv_mae_mean", "cv_mae_std", "model_lift_pct"]
    schema = ("train_rows bigint, test_rows bigint, n_features int, baseline_mae double, baseline_rmse double, "
              "mae double, rmse double, r2 double, mae_improvement_pct double, rmse_improvement_pct double, "
              "cv_mae_mean double, cv_mae_std double, model_lift_pct double")
    return spark.createDataFrame([tuple(record[c] for c in cols)], schema)


def mean_baselines(spark, tables_dir) -> DataFrame:
    """Constant-prediction baselines of both models."""
    from tailwag.plans.demand import demand_baseline_row
    d = pricing_data(spark, tables_dir)
    base = label_summary(d.train, pm.LABEL)
    err = constant_errors(d.test, pm.LABEL, base["mean"])
    rows = [demand_baseline_row(spark, tables_dir),
            ("pricing", base["n"], err["n"], base["mean"], err["mae"], err["rmse"])]
    return spark.createDataFrame(rows, "model string, train_rows bigint, test_rows bigint, train_mean double, "
                                       "baseline_mae double, baseline_rmse double")


def compare_pricing_models(spark, tables_dir) -> DataFrame:
    """Ridge, boosted trees and the constant mean on the same holdout, ranked by error, to choose which one prices.

    Predictions are scored as they are, before any clipping.
    """
    d = pricing_data(spark, tables_dir)
    base = label_summary(d.train, pm.LABEL)
    n_test = d.test.count()
    rows = []
    if base["n"] and n_test:
        scored = {
            "mean": d.test.withColumn("raw_prediction", F.lit(base["mean"])),
            "ridge": _scored_test(spark, tables_dir),
            "boosted_trees": pm.predict_surge(pm.fit_boosted_surge(d.train), d.test),
        }
        price = F.col("base_price").cast("double")
        for name, df in scored.items():
            m = regression_metrics(df, pm.LABEL, "raw_prediction")
            lift = df.agg((F.try_divide(F.sum(price * F.col("raw_prediction")), F.sum(price)) - 1) * 100).first()[0]
            rows.append((name, m["mae"], m["rmse"], m["r2"], lift))
        rows.sort(key=lambda r: (r[2], r[0]))
    ranked = [(r[0], base["n"], n_test, *r[1:], i) for i, r in enumerate(rows, 1)]
    return spark.createDataFrame(
        ranked or [(name, base["n"], n_test, *[None] * 5) for name in ("boosted_trees", "mean", "ridge")],
        "model string, train_rows bigint, test_rows bigint, mae double, rmse double, r2 double, revenue_lift_pct double, position int")
