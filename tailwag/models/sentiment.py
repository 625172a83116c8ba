"""Review sentiment from the review's text alone: hashed words and multinomial logistic regression."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "label"


def fit_sentiment(train: DataFrame, features: int = 1 << 12) -> PipelineModel:
    """Fit on ``body`` and ``label``; the saved pipeline takes raw texts and adds ``predicted``."""
    labels = StringIndexer(inputCol=LABEL, outputCol="_label", stringOrderType="alphabetAsc").fit(train)
    text = [
        RegexTokenizer(inputCol="body", outputCol="_words", pattern=r"[^\p{L}\p{N}']+"),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=features),
        IDF(inputCol="_counts", outputCol="_weighted"),
    ]
    classifier = LogisticRegression(featuresCol="_weighted", labelCol="_label", predictionCol="_predicted", family="multinomial",
                                    regParam=0.01, maxIter=20)
    names = IndexToString(inputCol="_predicted", outputCol="predicted", labels=labels.labels)
    fitted = Pipeline(stages=[*text, classifier]).fit(labels.transform(train))
    return PipelineModel([*fitted.stages, names])


def accuracy_and_f1(outcomes: dict[tuple[str, str], int], labels: tuple[str, ...]) -> tuple[float | None, float | None]:
    """Accuracy and the plain mean of the labels' F1, from how often each (label, predicted) occurs."""
    total = sum(outcomes.values())
    if not total:
        return None, None
    right = {l: outcomes.get((l, l), 0) for l in labels}
    size = {l: sum(n for pair, n in outcomes.items() for side in pair if side == l) for l in labels}
    return sum(right.values()) / total, sum(2 * right[l] / size[l] if right[l] else 0.0 for l in labels) / len(labels)


def label_of(rating: str) -> Column:
    return F.when(F.col(rating) >= 4, "positive").when(F.col(rating) == 3, "neutral").otherwise("negative")
