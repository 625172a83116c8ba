"""Surge model: ridge regression on standardised features.

The model minimises ``sum (y - b - w.z)^2 + alpha * |w|^2`` where z are the
features standardised with the training mean and population standard
deviation, and the intercept is not penalised.  MLlib's normal-equation
solver standardises features the same way (population std), scales the
label by its population std and averages the loss over rows, so the
equivalent setting is ``regParam = alpha * std(y) / n`` with
``standardization=True``.  The fitted pipeline takes raw features; the
coefficients on the z-score scale are ``raw coefficient x std(x)``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag import config
from tailwag.models.metrics import weighted_summary

LABEL = "surge_multiplier"


def _weighted(train: DataFrame) -> DataFrame:
    """Training rows, each with the number of bookings ``n`` that it stands for: 1 unless it has one."""
    return train if "n" in train.columns else train.withColumn("n", F.lit(1))


def zscores(spark: SparkSession, train: DataFrame) -> DataFrame:
    """Per feature: training mean, population std and the scale used (1 for a constant)."""
    r = weighted_summary(_weighted(train), list(config.PRICING_FEATURES), "n")
    rows = []
    for i, f in enumerate(config.PRICING_FEATURES):
        m, s = r[f]
        rows.append((f, i + 1, m, s, None if s is None else (1.0 if s == 0 else s)))
    return spark.createDataFrame(rows, "feature string, position int, mean double, std double, scale double")


def fit_ridge(train: DataFrame, alpha: float = config.RIDGE_ALPHA) -> PipelineModel | None:
    """The ridge on the training rows; None if there are none.

    A row may stand for ``n`` bookings with equal features and their mean
    surge: the minimum is the same as over the bookings.
    """
    if not alpha > 0:
        raise ValueError("alpha must be above 0: base_price is a combination of the service indicators")
    rows = _weighted(train).select(F.col(LABEL).cast("double").alias(LABEL), "n", *config.PRICING_FEATURES).persist()
    try:
        s = weighted_summary(rows, [LABEL], "n")
        if s["n"] == 0:
            return None
        reg = alpha * (s[LABEL][1] or 0.0) / s["n"]
        lr = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="raw_prediction",
                              solver="normal", elasticNetParam=0.0, regParam=reg, standardization=True,
                              fitIntercept=True, weightCol="n")
        assembler = VectorAssembler(inputCols=list(config.PRICING_FEATURES), outputCol="features")
        return Pipeline(stages=[assembler, lr]).fit(rows)
    finally:
        rows.unpersist()


def predict_surge(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``raw_prediction``, the unclipped model surge; null without a model."""
    if model is None:
        return df.withColumn("raw_prediction", F.lit(None).cast("double"))
    return model.transform(df).drop("features")


def coefficients(spark: SparkSession, model: PipelineModel, scales: DataFrame) -> DataFrame:
    """Coefficients on the z-score scale with direction, plus the intercept row."""
    if model is None:
        return spark.createDataFrame([], "feature string, coefficient double, direction string, position int")
    lr = model.stages[-1]
    raw = lr.coefficients.toArray()
    sc = {r["feature"]: (r["mean"], r["std"]) for r in scales.collect()}
    feats = []
    intercept = float(lr.intercept)
    for f, w in zip(config.PRICING_FEATURES, raw):
        mean, std = sc[f]
        wz = float(w) * (std or 0.0)
        intercept += float(w) * (mean or 0.0)
        feats.append((f, wz + 0.0))
    ordered = sorted(feats, key=lambda r: -r[1])
    pos = {f: i + 1 for i, (f, _) in enumerate(ordered)}
    direction = lambda v: "raises" if v > 0 else ("lowers" if v < 0 else "none")
    rows = [(f, v, direction(v), pos[f]) for f, v in feats]
    rows.append(("intercept", intercept, direction(intercept), None))
    return spark.createDataFrame(rows, "feature string, coefficient double, direction string, position int")


def fit_boosted_surge(train: DataFrame, trees: int = 30, depth: int = 5) -> PipelineModel:
    """Squared-loss boosted trees on the ridge's features."""
    gbt = GBTRegressor(featuresCol="features", labelCol=LABEL, predictionCol="raw_prediction", maxIter=trees, maxDepth=depth,
                       stepSize=0.1, seed=config.MODEL_SEED, maxBins=128)
    assembler = VectorAssembler(inputCols=list(config.PRICING_FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, gbt]).fit(train.select(F.col(LABEL).cast("double").alias(LABEL), *config.PRICING_FEATURES))
