"""Ridge logistic regression fitted for many models at once by Newton's method.

Rows carry the list of models they train (for cross-validation: every fold
but their own, times every penalty).  Each Newton round explodes rows into
their models, scores them against the current coefficients (a small
broadcast table) and sums gradient and Hessian per model in one grouped
aggregate; the d x d solves happen on the driver, d being the feature count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage


def fit_ridge_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    models: Column,
    penalties: dict,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> dict:
    """Minimise -sum loglik + lam/2 |beta|^2 (intercept free) for every model id.

    ``models`` is an array column of model ids each row trains; ``penalties``
    maps model id -> lambda.  Returns {model id: coefficient array (intercept first)}.
    """
    feats = ["_one"] + list(features)
    d = len(feats)
    data = cut_lineage(df.select(F.lit(1.0).alias("_one"), *[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("_y"), models.alias("_models")))
    exploded = data.select("*", F.explode("_models").alias("_model")).drop("_models")
    exploded = cut_lineage(exploded)
    beta = {m: np.zeros(d) for m in penalties}
    spark = df.sparkSession
    for _ in range(max_iter):
        rows = [(int(m), *[float(x) for x in b]) for m, b in beta.items()]
        bt = spark.createDataFrame(rows, "_model int, " + ", ".join(f"_b{i} double" for i in range(d)))
        # one row per model: a small table bounded by the model count
        j = exploded.join(F.broadcast(bt), "_model")
        eta = F.lit(0.0)
        for i, c in enumerate(feats):
            eta = eta + F.col(c) * F.col(f"_b{i}")
        p = 1 / (1 + F.exp(-eta))
        j = j.withColumn("_p", p).withColumn("_w", F.col("_p") * (1 - F.col("_p"))).withColumn("_r", F.col("_y") - F.col("_p"))
        aggs = [F.sum(F.col("_r") * F.col(c)).alias(f"g{i}") for i, c in enumerate(feats)]
        aggs += [F.sum(F.col("_w") * F.col(a) * F.col(b)).alias(f"h{i}_{k}") for i, a in enumerate(feats) for k, b in enumerate(feats) if k >= i]
        res = {r["_model"]: r for r in j.groupBy("_model").agg(*aggs).collect()}
        worst = 0.0
        new = {}
        for m, b in beta.items():
            r = res[m]
            lam = penalties[m]
            g = np.array([r[f"g{i}"] for i in range(d)])
            h = np.zeros((d, d))
            for i in range(d):
                for k in range(i, d):
                    h[i, k] = h[k, i] = r[f"h{i}_{k}"]
            pen = np.eye(d) * lam
            pen[0, 0] = 0.0
            grad = g - pen @ b
            step = np.linalg.solve(h + pen + np.eye(d) * 1e-12, grad)
            new[m] = b + step
            worst = max(worst, float(np.max(np.abs(step))))
        beta = new
        if worst < tol:
            return beta
    raise RuntimeError(f"{len(beta)} logistic models moved by {worst:.2g} after {max_iter} Newton steps")


def score(beta: np.ndarray, features: Sequence[str]) -> Column:
    eta = F.lit(float(beta[0]))
    for c, w in zip(features, beta[1:]):
        eta = eta + F.col(c) * F.lit(float(w))
    return 1 / (1 + F.exp(-eta))
