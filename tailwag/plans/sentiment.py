"""The job that trains the review sentiment classifier."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag import config
from tailwag.models import sentiment as sm
from tailwag.operators.positions import with_row_index
from tailwag.plans import artifacts, inputs
from tailwag.sources.sinks import save_model, write_json_record

LABELS = ("negative", "neutral", "positive")


def train_review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn sentiment from the first 80% of the rated reviews by time, test on the rest; the model and its metrics are saved.

    Stars decide the label (4 and 5 positive, 3 neutral, else negative).
    Reviews without a letter or a rating take no part.
    """
    usable = inputs.reviews(spark, tables_dir).where(F.col("rating").between(1, 5) & F.regexp_like("body", F.lit(r"\p{L}")))
    rows = with_row_index(usable.select("review_id", "posted_at", "body", sm.label_of("rating").alias(sm.LABEL)),
                          [F.col("posted_at"), F.col("review_id")])
    n = rows.count()
    cut = math.floor(config.TRAIN_FRACTION * n)
    train, test = rows.where(F.col("row_index") < cut), rows.where(F.col("row_index") >= cut)

    sizes = dict(train.groupBy(sm.LABEL).count().collect())
    baseline = accuracy = macro_f1 = None
    if sizes:
        model = sm.fit_sentiment(train)
        save_model(spark, model, artifacts.path(spark, tables_dir, "sentiment", "model"))
        scored = model.transform(test).groupBy(sm.LABEL, "predicted").count()
        outcomes = {(r[0], r[1]): r[2] for r in scored.collect()}
        accuracy, macro_f1 = sm.accuracy_and_f1(outcomes, LABELS)
        usual = min(sizes, key=lambda label: (-sizes[label], label))
        baseline = sum(c for (label, _), c in outcomes.items() if label == usual) / (n - cut) if n > cut else None
    record = {"train_rows": cut, "test_rows": n - cut, "baseline_accuracy": baseline, "accuracy": accuracy, "macro_f1": macro_f1}
    write_json_record(spark, record, artifacts.path(spark, tables_dir, "sentiment", "metrics"))
    return spark.createDataFrame([tuple(record.values())], "train_rows bigint, test_rows bigint, baseline_accuracy double, "
                                                           "accuracy double, macro_f1 double")
