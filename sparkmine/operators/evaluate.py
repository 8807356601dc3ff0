"""Metrics over out-of-fold predictions, computed as aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.ordered import ordered_scan


def auc(df: DataFrame, score: str, positive) -> float:
    """Area under the ROC curve, ties counted half (Mann-Whitney), from grouped scores.

    ``positive`` is a boolean column expression.  Scores are grouped first;
    the running count of negatives below each score comes from the
    range-partitioned scan, so no task holds all rows.
    """
    g = df.filter(F.col(score).isNotNull()).groupBy(score).agg(
        F.count(F.when(positive, 1)).cast("double").alias("_p"),
        F.count(F.when(~positive, 1)).cast("double").alias("_n"),
    )
    s = ordered_scan(g, [], [score], sums=["_n"])
    row = s.agg(
        F.sum(F.col("_p") * (F.col("cum__n") - F.col("_n") + 0.5 * F.col("_n"))).alias("u"),
        F.sum("_p").alias("P"),
        F.sum("_n").alias("N"),
    ).collect()[0]
    if not row["P"] or not row["N"]:
        return float("nan")
    return float(row["u"] / (row["P"] * row["N"]))


def binary_summary(df: DataFrame, label: str, predicted: str, positive) -> dict[str, float]:
    """Accuracy, precision, recall and F1 of the positive class; kappa."""
    r = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((F.col(label) == F.lit(positive)) & (F.col(predicted) == F.lit(positive)), 1)).alias("tp"),
        F.count(F.when((F.col(label) != F.lit(positive)) & (F.col(predicted) == F.lit(positive)), 1)).alias("fp"),
        F.count(F.when((F.col(label) == F.lit(positive)) & (F.col(predicted) != F.lit(positive)), 1)).alias("fn"),
    ).collect()[0]
    n, tp, fp, fn = r["n"], r["tp"], r["fp"], r["fn"]
    tn = n - tp - fp - fn
    acc = (tp + tn) / n if n else float("nan")
    prec = tp / (tp + fp) if tp + fp else float("nan")
    rec = tp / (tp + fn) if tp + fn else float("nan")
    f1 = 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else float("nan")
    pe = ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / (n * n) if n else 0.0
    kappa = (acc - pe) / (1 - pe) if pe != 1 else float("nan")
    rec_neg = tn / (tn + fp) if tn + fp else float("nan")
    return {"accuracy": acc, "precision": prec, "recall": rec, "f1": f1, "kappa": kappa, "recall_negative": rec_neg}
