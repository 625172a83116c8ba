"""Hourly demand forecast: squared-loss gradient-boosted trees on dense slots.

MLlib's squared loss has gradient 2 x residual, so each tree fits twice
the residual; a learning rate of 0.05 on the residual is ``stepSize``
0.025.  MLlib also starts from a first tree fitted to the label rather
than from the mean.  The slot table is bounded by the time span (days x
15), so a fit costs the same whatever the number of bookings.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag import config
from tailwag.functions.pricing import floor_demand
from tailwag.models.metrics import regression_metrics
from tailwag.session import checkpoint_dir

LABEL = "booking_count"


def demand_estimator(trees: int = config.DEMAND_TREES, subsample: float = config.DEMAND_SUBSAMPLE,
                     min_leaf: int = config.DEMAND_MIN_LEAF, depth: int = config.DEMAND_DEPTH,
                     learning_rate: float = config.DEMAND_LEARNING_RATE, seed: int = config.MODEL_SEED,
                     features: Sequence[str] = config.DEMAND_FEATURES) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features", labelCol=LABEL, predictionCol="raw_prediction", lossType="squared",
        maxIter=trees, maxDepth=depth, stepSize=learning_rate / 2.0, subsamplingRate=subsample,
        minInstancesPerNode=min_leaf, seed=seed, maxBins=128, checkpointInterval=10,
    )
    return Pipeline(stages=[assembler, gbt])


TRAINING_PARTITIONS = 1


def _training_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Training rows in a fixed number of partitions and a fixed order.

    Which rows a tree samples depends on both, so fixing them gives the same
    model however the input is partitioned.  The table has one row per
    operating hour of the time span (about 5,500 a year) whatever the number
    of bookings, and a boosting round over one partition costs one task per
    tree level.
    """
    columns = [LABEL, *features]
    rows = df.select(*columns).withColumn(LABEL, F.col(LABEL).cast("double"))
    return rows.repartition(TRAINING_PARTITIONS).sortWithinPartitions(*columns)


def fit_demand(train: DataFrame, features: Sequence[str] = config.DEMAND_FEATURES, **params) -> PipelineModel:
    """Fit the boosted trees on ``train``.

    Spark plans several jobs per tree, each from the start of its rows'
    lineage.  The checkpoint keeps the stages that count the bookings out of
    it, whose partitions grow with the bookings.
    """
    checkpoint_dir(train.sparkSession)
    return demand_estimator(features=features, **params).fit(_training_rows(train, features).checkpoint())


def predict_demand(model: PipelineModel, df: DataFrame, floor: bool = True) -> DataFrame:
    """Add ``predicted`` (floored at 0 unless ``floor`` is False)."""
    out = model.transform(df)
    pred = floor_demand(F.col("raw_prediction")) if floor else F.col("raw_prediction")
    return out.withColumn("predicted", pred).drop("features", "raw_prediction")


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Normalised split-gain importances, ranked, with the top feature and those above 0.15."""
    imp = model.stages[-1].featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    rows = [(f, float(v) / total) for f, v in zip(config.DEMAND_FEATURES, imp)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    data = [(f, v, i + 1, i == 0, v > 0.15) for i, (f, v) in enumerate(rows)]
    return spark.createDataFrame(
        data, "feature string, importance double, position int, is_top boolean, major boolean")


def cross_validate(indexed: DataFrame, bounds: list[tuple[int, int, int]], parallelism: int = 5,
                   trees: int = config.DEMAND_CV_TREES, refit_prior=None) -> list[dict]:
    """Fit one boosted model per expanding fold; folds are fitted concurrently.

    The CV model has no row subsampling, a minimum of 1 row per leaf, and
    its predictions are not floored.  ``refit_prior(train, test)``, if
    given, recomputes the prior feature from each fold's training rows.
    """
    rows = indexed.persist()

    def one(b):
        fold, start, end = b
        train = rows.where(F.col("row_index") < start)
        test = rows.where((F.col("row_index") >= start) & (F.col("row_index") < end))
        if refit_prior is not None:
            train, test = refit_prior(train, test)
        model = fit_demand(train, trees=trees, subsample=1.0, min_leaf=config.DEMAND_CV_MIN_LEAF)
        m = regression_metrics(predict_demand(model, test, floor=False), LABEL, "predicted")
        return {"fold": fold, "train_rows": start, "test_rows": end - start, "mae": m["mae"]}

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(one, bounds))
    finally:
        rows.unpersist()
