"""Experiment result tables: resumable runs and corrected paired t-tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.columns import uniform
from sparkmine.functions.special import t_p_udf
from sparkmine.session import cut_lineage, scratch_path
from sparkmine.sources.tables import CASE_NOMINAL, labelled_cases, read_table


def latest_results(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (dataset, scheme, run, fold): the latest recorded (ties: larger result_id)."""
    r = read_table(spark, folder, "trial_results")
    best = F.max(F.struct("recorded_at", "result_id", "pct_correct", "auc")).alias("_b")
    return r.groupBy("dataset", "scheme", "run", "fold").agg(best).select(
        "dataset", "scheme", "run", "fold", F.col("_b.pct_correct").alias("pct_correct"), F.col("_b.auc").alias("auc")
    )


def experiment_paired_ttest(spark: SparkSession, folder: str, baseline: str = "zero_rule", test_share: float = 0.1) -> DataFrame:
    """Each scheme against the baseline per dataset: Nadeau-Bengio corrected paired t-test."""
    lat = latest_results(spark, folder).filter(F.col("pct_correct").isNotNull())
    base = lat.filter(F.col("scheme") == baseline).select("dataset", "run", "fold", F.col("pct_correct").alias("_b"))
    pairs = lat.filter(F.col("scheme") != baseline).join(base, ["dataset", "run", "fold"])
    d = pairs.withColumn("_d", F.col("pct_correct") - F.col("_b"))
    g = d.groupBy("dataset", "scheme").agg(F.count(F.lit(1)).alias("n"), F.avg("_d").alias("mean_diff"), F.var_samp("_d").alias("_v"))
    ratio = test_share / (1 - test_share)
    ok = (F.col("n") >= 2) & (F.col("_v") > 0)
    t = F.when(ok, F.col("mean_diff") / F.sqrt((1 / F.col("n") + ratio) * F.col("_v")))
    g = g.withColumn("t", t).withColumn("p_value", F.when(ok, t_p_udf(F.col("t"), (F.col("n") - 1).cast("double"))))
    outcome = F.when(F.col("p_value") < 0.05, F.when(F.col("mean_diff") > 0, "win").when(F.col("mean_diff") < 0, "loss").otherwise("tie")).otherwise("tie")
    return g.select("dataset", "scheme", F.col("n").cast("long").alias("n"), "mean_diff", "t", "p_value", outcome.alias("outcome"))


def win_tie_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheme, the number of datasets where it wins, ties and loses against the baseline."""
    t = experiment_paired_ttest(spark, folder)
    return t.groupBy("scheme").agg(
        F.count(F.when(F.col("outcome") == "win", 1)).alias("wins"),
        F.count(F.when(F.col("outcome") == "tie", 1)).alias("ties"),
        F.count(F.when(F.col("outcome") == "loss", 1)).alias("losses"),
    )


RESULT = "dataset string, scheme string, run int, fold int, pct_correct double"
TRIAL = ["dataset", "scheme", "run", "fold"]


def rule_trials(rows: DataFrame, attributes: Sequence[str], label: str, run: int, folds: int) -> DataFrame:
    """``dataset, scheme, run, fold, pct_correct`` of two rules on every dataset, for one division into folds.

    ``zero_rule`` predicts the commonest label of the other folds, ``one_rule``
    the commonest label for the value of the one attribute that fits the other
    folds best.  All folds come from one table of counts.  A value that the
    other folds lack is predicted like ``zero_rule``; ties go to the larger
    label and the smaller attribute.  ``rows`` has ``dataset`` and ``case_id``.
    """
    fold = (F.floor(uniform(run, "experiment-folds", "case_id") * folds) + 1).cast("int")
    pairs = F.array(F.struct(F.lit("").alias("attribute"), F.lit("").alias("value")), *(F.struct(F.lit(c).alias("attribute"), F.coalesce(F.col(c), F.lit("missing")).alias("value")) for c in attributes))
    cells = rows.select("dataset", fold.alias("fold"), F.col(label).alias("label"), F.explode(pairs).alias("p"))
    key = ["dataset", "p.attribute", "p.value", "label"]
    per_fold = [F.count(F.when(F.col("fold") == f, 1)) for f in range(1, folds + 1)]
    counts = cells.groupBy(*key).agg(F.count("*").alias("n"), F.array(*per_fold).alias("tested"))
    counts = counts.select("dataset", "attribute", "value", "label", "n", F.posexplode("tested").alias("fold", "tested"))
    learned = counts.groupBy("dataset", "fold", "attribute", "value").agg(
        F.max(F.struct((F.col("n") - F.col("tested")).alias("n"), "label", "tested")).alias("best"),
        F.sum("tested").alias("tested"), F.map_from_entries(F.collect_list(F.struct("label", "tested"))).alias("labels"),  # one entry a label
    )
    commonest = learned.filter("attribute = ''").select("dataset", "fold", F.col("best.label").alias("commonest"))
    right = F.when(F.col("best.n") > 0, F.col("best.tested")).otherwise(F.coalesce(F.try_element_at("labels", "commonest"), F.lit(0)))
    fits = learned.join(commonest, ["dataset", "fold"]).groupBy("dataset", "fold", "attribute").agg(F.sum("best.n").alias("fit"), F.sum(right).alias("right"), F.sum("tested").alias("tested"))
    scheme = F.when(F.col("attribute") == "", "zero_rule").otherwise("one_rule")
    best = fits.groupBy("dataset", "fold", scheme.alias("scheme")).agg(F.min_by(F.struct("right", "tested"), F.struct(-F.col("fit"), "attribute")).alias("b"))
    return best.filter("b.tested > 0").select("dataset", "scheme", F.lit(run).alias("run"), (F.col("fold") + 1).alias("fold"), (100 * F.col("b.right") / F.col("b.tested")).alias("pct_correct"))


def stored_results(spark: SparkSession, store: str) -> DataFrame:
    """The results written to a folder so far; none if it does not exist."""
    try:
        return spark.read.schema(RESULT).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RESULT)


def experiment_resume(spark: SparkSession, folder: str, store: str | None = None, runs: int = 2, folds: int = 10) -> DataFrame:
    """Results of rules on the cases of every branch, by run and fold, added to those already recorded.

    Trials found in ``trial_results`` or in the folder ``store`` are not run
    again.  Each run is appended to ``store`` before the next begins, so an
    experiment that was stopped goes on with the run it was in when it is given
    the same folder.  By default a new folder beside the checkpoints is used.
    """
    store = store or scratch_path(spark, "experiment")
    recorded = latest_results(spark, folder).select(*TRIAL, "pct_correct")
    rows = cut_lineage(labelled_cases(spark, folder).filter("branch is not null").select(F.col("branch").alias("dataset"), "case_id", "outcome", *CASE_NOMINAL))
    schemes = F.explode(F.array(F.lit("zero_rule"), F.lit("one_rule"))).alias("scheme")
    grid = rows.select("dataset").distinct().select("dataset", schemes).select("*", F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold"))
    for run in range(1, runs + 1):
        known = cut_lineage(recorded.unionByName(stored_results(spark, store)).filter(F.col("run") == run).select(*TRIAL))
        open_sets = grid.withColumn("run", F.lit(run)).join(known, TRIAL, "left_anti").select("dataset").distinct()
        new = rule_trials(rows.join(open_sets, "dataset", "left_semi"), CASE_NOMINAL, "outcome", run, folds)
        new.join(known, TRIAL, "left_anti").write.mode("append").parquet(store)
    return recorded.unionByName(stored_results(spark, store))
