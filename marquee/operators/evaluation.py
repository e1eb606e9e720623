"""Model metrics computed as distributed Spark jobs; only scalars reach the driver."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Share of rows whose prediction equals the label."""
    row = predictions.agg(F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("a")).first()
    return row["a"]


def roc_area(scored: DataFrame, label: str, score: str) -> float | None:
    """Exact area under the ROC curve of ``score`` against a 0/1 ``label``; ties count half.

    MLlib sorts by score across partitions and integrates the curve over every
    distinct score (no down-sampling), which equals the Mann-Whitney statistic.
    Returns None when either class is absent.
    """
    counts = scored.agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")
    ).first()
    if not counts["p"] or not counts["n"]:
        return None
    data = scored.select(F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label")).filter(
        F.col("_score").isNotNull()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(data)


def balanced_hard_auc(scored: DataFrame, label: str, prediction: str) -> float | None:
    """ROC area of a hard 0/1 prediction: (true-positive rate + true-negative rate) / 2."""
    row = scored.agg(
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("tp"),
        F.count_if(F.col(label) == 1).alias("p"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 0)).alias("tn"),
        F.count_if(F.col(label) == 0).alias("n"),
    ).first()
    if not row["p"] or not row["n"]:
        return None
    return (row["tp"] / row["p"] + row["tn"] / row["n"]) / 2
