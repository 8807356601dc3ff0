"""What the numeric case attributes tell: nested groups of cases, and attributes that separate outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.hierarchy import Hierarchy, fit_hierarchy
from sparkmine.operators.prepare import standardize
from sparkmine.operators.relief import relief_scores
from sparkmine.plans.cases import complete_rows
from sparkmine.session import cut_lineage
from sparkmine.sources.tables import CASE_NUMERIC, cases, labelled_cases


def _case_hierarchy(spark: SparkSession, folder: str) -> tuple[DataFrame, Hierarchy]:
    rows = cut_lineage(standardize(complete_rows(cases(spark, folder), CASE_NUMERIC), CASE_NUMERIC).select("case_id", *CASE_NUMERIC))
    return rows, fit_hierarchy(rows, "case_id", CASE_NUMERIC)


def case_hierarchy_clusters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """``case_id, cluster``: every complete case in one of five clusters cut from the merge tree."""
    rows, tree = _case_hierarchy(spark, folder)
    return rows.select("case_id", tree.cluster(k).alias("cluster"))


def case_merge_tree(spark: SparkSession, folder: str) -> DataFrame:
    """``step, left, right, distance, cases``: the merges of micro-clusters of cases, nearest first.

    Clusters below the number of micro-clusters are micro-clusters; step s makes the next number after them.
    """
    _, tree = _case_hierarchy(spark, folder)
    rows = [(step, *merge[:3], int(merge[3])) for step, merge in enumerate(tree.merges, 1)]
    return spark.createDataFrame(rows, "step int, left int, right int, distance double, cases long")


def case_relief_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric case attributes ranked by how well they tell near neighbours of different outcome apart."""
    return relief_scores(labelled_cases(spark, folder), "case_id", "outcome", CASE_NUMERIC, neighbours=10, sample=1_000)
