"""Classifier evaluation: confusion counts, weighted metrics and ROC area."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair present: ``(label, prediction, n)``."""
    return (df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-weighted F1, precision and recall of a 0/1 prediction.

    One aggregate pass counts the four confusion cells; the rest is arithmetic
    on that single row. Each class's value is weighted by its share of true
    labels; a class never predicted has precision 0 and F1 0.
    """
    lab = F.col(label).cast("double")
    pred = F.col(prediction).cast("double")
    cells = df.agg(
        F.count_if((lab == 1.0) & (pred == 1.0)).cast("double").alias("tp"),
        F.count_if((lab == 1.0) & (pred != 1.0)).cast("double").alias("fn"),
        F.count_if((lab != 1.0) & (pred == 1.0)).cast("double").alias("fp"),
        F.count_if((lab != 1.0) & (pred != 1.0)).cast("double").alias("tn"),
    )
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    total = tp + fn + fp + tn
    # Class 1 and class 0 statistics.
    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    f1_1 = _safe_ratio(2 * p1 * r1, p1 + r1)
    f1_0 = _safe_ratio(2 * p0 * r0, p0 + r0)
    w1, w0 = _safe_ratio(tp + fn, total), _safe_ratio(tn + fp, total)
    return cells.select(
        _safe_ratio(tp + tn, total).alias("accuracy"),
        (w1 * f1_1 + w0 * f1_0).alias("f1"),
        (w1 * p1 + w0 * p0).alias("weighted_precision"),
        (w1 * r1 + w0 * r0).alias("weighted_recall"),
    )


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    """(positives, negatives) of a 0/1 label column."""
    row = df.agg(
        F.count_if(F.col(label).cast("double") == 1.0).alias("pos"),
        F.count_if(F.col(label).cast("double") != 1.0).alias("neg"),
    ).first()
    return int(row["pos"]), int(row["neg"])


def area_under_roc(df: DataFrame, score: str, label: str, num_bins: int = 0,
                   counts: tuple[int, int] | None = None) -> float | None:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``.

    ``num_bins=0`` is exact: the evaluator sorts scores across the cluster and
    tied scores form one curve point, so ties count one half. A positive
    ``num_bins`` down-samples the curve to about that many points first. Null
    when either class is empty (``counts`` passes known class sizes).
    """
    pos, neg = counts if counts is not None else class_counts(df, label)
    if pos == 0 or neg == 0:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=num_bins)
    data = df.select(F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    return float(evaluator.evaluate(data))


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row ``(auc, n_pos, n_neg)`` with the exact, tie-aware ROC area."""
    spark = SparkSession.getActiveSession() or df.sparkSession
    pos, neg = class_counts(df, label)
    auc = area_under_roc(df, score, label, num_bins=0, counts=(pos, neg))
    return spark.createDataFrame([(auc, pos, neg)], "auc double, n_pos bigint, n_neg bigint")


def roc_auc_binned(df: DataFrame, score: str, label: str, num_bins: int = 1000) -> DataFrame:
    """One row ``(auc_binned,)``: the ROC area from a curve of at most ``num_bins`` points."""
    spark = SparkSession.getActiveSession() or df.sparkSession
    auc = area_under_roc(df, score, label, num_bins=num_bins)
    return spark.createDataFrame([(auc,)], "auc_binned double")
