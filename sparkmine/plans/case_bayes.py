"""Bayes models of the case outcome that let attributes depend on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.bayes import class_probabilities, probability_tables
from sparkmine.plans.cases import bin_by_cuts, equal_frequency_cuts
from sparkmine.session import cut_lineage
from sparkmine.sources.tables import CASE_NOMINAL, cases

BINNED = ["age", "income", "amount", "rate"]


def case_values(spark: SparkSession, folder: str) -> DataFrame:
    """``case_id, outcome`` and nine attributes as text: nominal values and tenths of the numeric ones, or ``missing``."""
    rows = cut_lineage(cases(spark, folder).select("case_id", "outcome", *CASE_NOMINAL, *BINNED))
    cuts = equal_frequency_cuts(rows, BINNED)
    binned = {c: bin_by_cuts(F.col(c), cuts[c]).cast("string") for c in BINNED}
    texts = {c: F.coalesce(binned.get(c, F.col(c)), F.lit("missing")) for c in [*CASE_NOMINAL, *BINNED]}
    return rows.select("case_id", "outcome", *(v.alias(c) for c, v in texts.items()))


def averaged_bayes_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``case_id, p_bad, predicted`` of every case, averaged over models in which all attributes depend on one."""
    rows = case_values(spark, folder)
    shares, classes = class_probabilities(rows, "outcome", [*CASE_NOMINAL, *BINNED])
    p_bad = F.get(shares, F.lit(classes.index("bad"))) if "bad" in classes else F.lit(0.0)
    return rows.select("case_id", p_bad.alias("p_bad")).withColumn("predicted", F.when(F.col("p_bad") > 0.5, "bad").otherwise("good"))


def bayes_network(spark: SparkSession, folder: str) -> DataFrame:
    """The probability tables of a tree-shaped Bayes network of the case attributes given the outcome."""
    return probability_tables(case_values(spark, folder), "outcome", [*CASE_NOMINAL, *BINNED], root="age")
