"""Linear regressions fitted anew for every row to the rows most like it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.neighbors import knn_join
from sparkmine.session import prepare_session


def local_estimates(df: DataFrame, row_id: str, cols: Sequence[str], label: str, k: int = 50, ridge: float = 1e-6) -> DataFrame:
    """``row_id, estimate``: the label expected for every row from its ``k`` nearest other rows that have one.

    A linear function is fitted to the neighbours, each weighing 1 / (1 + its
    distance), with ``ridge`` times the squared slopes added to the error.  A
    row's own label never counts.  Without neighbours the estimate is NULL.
    ``cols`` must be present in all rows and be of comparable scale.
    """
    prepare_session(df.sparkSession)
    cols = list(cols)
    known = df.filter(F.col(label).isNotNull())
    near = knn_join(df, known, row_id, cols, k).select(F.col("left_id").alias(row_id), "right_id", "rank", "distance")
    values = known.select(F.col(row_id).alias("right_id"), F.array(*cols).alias("x"), F.col(label).cast("double").alias("y"))
    lists = near.join(values, "right_id").groupBy(row_id).agg(F.sort_array(F.collect_list(F.struct("rank", "distance", "y", "x"))).alias("near"))  # k rows at most

    @F.pandas_udf("double")
    def fit(at: pd.Series, distance: pd.Series, y: pd.Series, x: pd.Series) -> pd.Series:
        out = []
        for own, apart, label_values, points in zip(at, distance, y, x):
            weight, label_values = 1 / (1 + np.asarray(apart)), np.asarray(label_values)
            points = np.stack(list(points))
            share = weight / weight.sum()
            middle, level = share @ points, share @ label_values
            about = points - middle
            slopes = np.linalg.solve(about.T @ (about * weight[:, None]) + ridge * np.eye(len(middle)), about.T @ (weight * (label_values - level)))
            out.append(level + (np.asarray(own) - middle) @ slopes)
        return pd.Series(out, dtype=float)

    joined = df.select(row_id, F.array(*cols).alias("at")).join(lists, row_id)
    found = joined.select(row_id, fit("at", "near.distance", "near.y", "near.x").alias("estimate"))
    return df.select(row_id).join(found, row_id, "left")
