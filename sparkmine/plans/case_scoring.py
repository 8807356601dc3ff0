"""Models fitted on earlier cases and applied to those opened later."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.preparation import Preparation
from sparkmine.session import scratch_path
from sparkmine.sources.tables import CASE_NOMINAL, CASE_NUMERIC, cases

# Cases opened before this time (UTC) are the earlier ones.
SPLIT_TIME = "2024-07-01T00:00:00Z"


def _earlier() -> F.Column:
    return F.col("opened_at") < F.lit(SPLIT_TIME).cast("timestamp")


def _fit_preparation(earlier: DataFrame) -> Preparation:
    return Preparation.fit(earlier, CASE_NUMERIC, CASE_NOMINAL, only={"phone": "yes"})


def prepared_cases(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every case as numeric features, with all preparation fitted on the earlier cases.

    The preparation is saved as ``store``, by default a new folder beside the
    checkpoints, and all cases are prepared with the one loaded from there.
    """
    store, table = store or scratch_path(spark, "case-preparation"), cases(spark, folder)
    _fit_preparation(table.filter(_earlier())).save(spark, store)
    return Preparation.load(spark, store).long(table, "case_id")


def fit_case_scorer(spark: SparkSession, folder: str, store: str) -> None:
    """Fit a logistic model of a bad outcome on the earlier labelled cases; write it and its preparation below ``store``."""
    train = cases(spark, folder).filter(_earlier() & F.col("outcome").isNotNull())
    if train.isEmpty():
        raise ValueError(f"no labelled case was opened before {SPLIT_TIME}")
    preparation = _fit_preparation(train)
    preparation.save(spark, f"{store}/preparation")
    rows = train.select(array_to_vector(preparation.vector()).alias("features"), (F.col("outcome") == "bad").cast("double").alias("label"))
    LogisticRegression(regParam=1e-3, standardization=False).fit(rows).write().save(f"{store}/model")


def score_cases(table: DataFrame, store: str) -> DataFrame:
    """``case_id, p_bad, predicted, error`` of cleaned cases by the model saved below ``store``; without an outcome ``error`` is NULL."""
    spark = table.sparkSession
    model, preparation = LogisticRegressionModel.load(f"{store}/model"), Preparation.load(spark, f"{store}/preparation")
    rows = table.select("case_id", "outcome", array_to_vector(preparation.vector()).alias("features"))
    scored = model.transform(rows).select("case_id", "outcome", vector_to_array("probability")[1].alias("p_bad"))
    scored = scored.withColumn("predicted", F.when(F.col("p_bad") > 0.5, "bad").otherwise("good"))
    return scored.select("case_id", "p_bad", "predicted", (F.col("predicted") != F.col("outcome")).alias("error"))


def score_new_cases(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Scores of the cases opened later, by a model of the earlier ones that is saved and loaded again."""
    store = store or scratch_path(spark, "case-scorer")
    fit_case_scorer(spark, folder, store)
    return score_cases(cases(spark, folder).filter(~_earlier()), store)
