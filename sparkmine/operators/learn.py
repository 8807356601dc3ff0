"""Learners: MLlib where its semantics fit, aggregate-based fits where they do not.

Feature preparation is a fitted stage: its statistics come from the rows it
is fitted on, so inside cross-validation it only ever sees training folds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.prepare import column_stats


@dataclass
class CaseFeatures:
    """Standardised numeric columns (NULL -> 0 after scaling) and 0/1 indicators."""

    numeric: list[str]
    domains: dict[str, list[str]]
    stats: dict

    @staticmethod
    def fit(df: DataFrame, numeric: Sequence[str], domains: dict[str, list[str]]) -> "CaseFeatures":
        return CaseFeatures(list(numeric), dict(domains), column_stats(df, numeric))

    @property
    def names(self) -> list[str]:
        return self.numeric + [f"{c}={v}" for c, vs in self.domains.items() for v in vs]

    def columns(self) -> list[Column]:
        out = []
        for c in self.numeric:
            m, s = self.stats[c]["mean"], self.stats[c]["sd"]
            if m is None or not s:
                out.append(F.lit(0.0))
            else:
                out.append(F.coalesce((F.col(c) - F.lit(m)) / F.lit(s), F.lit(0.0)))
        for c, vs in self.domains.items():
            for v in vs:
                out.append(F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0))
        return out

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        cols = self.columns()
        tmp = df.select("*", *[c.alias(f"_f{i}") for i, c in enumerate(cols)])
        va = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(cols))], outputCol=out)
        return va.transform(tmp).drop(*[f"_f{i}" for i in range(len(cols))])


def tree_features(df: DataFrame, numeric: Sequence[str], nominal_domains: dict[str, list[str]], fill: dict[str, float]) -> DataFrame:
    """Numeric columns with NULL filled by training means, nominals as category indices
    (NULL and unseen values get their own index)."""
    cols = [F.coalesce(F.col(c), F.lit(fill.get(c) or 0.0)).alias(f"_t_{c}") for c in numeric]
    for c, vs in nominal_domains.items():
        idx = F.lit(float(len(vs)))
        for i, v in reversed(list(enumerate(vs))):
            idx = F.when(F.col(c) == F.lit(v), F.lit(float(i))).otherwise(idx)
        cols.append(idx.alias(f"_t_{c}"))
    names = [f"_t_{c}" for c in numeric] + [f"_t_{c}" for c in nominal_domains]
    tmp = df.select("*", *cols)
    return VectorAssembler(inputCols=names, outputCol="features").transform(tmp).drop(*names)


def positive_probability(df: DataFrame, col: str = "probability", index: int = 1) -> Column:
    return vector_to_array(F.col(col))[index]


def ridge_logistic_fit(train: DataFrame, lam: float, n: int | None = None, features: str = "features", label: str = "y"):
    """Minimises -sum loglik + lam/2 * |beta|^2 (intercept free) with MLlib.

    MLlib scales the penalty by the mean loss, so its regParam is lam / n.
    """
    n = n or train.count()
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, regParam=lam / n, elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12,
    )
    return lr.fit(train)


def normal_equations(df: DataFrame, cols: Sequence[str], label: str, ridge: float = 0.0):
    """Least squares with intercept from one X'X, X'y aggregate; ridge on the slopes."""
    cols = list(cols)
    x = ["_one"] + cols
    d = df.withColumn("_one", F.lit(1.0))
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}") for i, a in enumerate(x) for b in x[i:]]
    aggs += [F.sum(F.col(a) * F.col(label)).alias(f"{a}__y") for a in x]
    aggs += [F.sum(F.col(label) * F.col(label)).alias("yy"), F.sum(label).alias("sy"), F.count(F.lit(1)).alias("n")]
    r = d.agg(*aggs).collect()[0]
    k = len(x)
    xtx = np.zeros((k, k))
    for i, a in enumerate(x):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = r[f"{a}__{x[j]}"]
    xty = np.array([r[f"{a}__y"] for a in x])
    pen = np.eye(k) * ridge
    pen[0, 0] = 0.0
    beta = np.linalg.solve(xtx + pen, xty)
    n = r["n"]
    sst = r["yy"] - r["sy"] ** 2 / n
    sse = r["yy"] - 2 * beta @ xty + beta @ xtx @ beta
    r2 = 1 - sse / sst if sst > 0 else float("nan")
    return beta, r2


@dataclass
class OneVsRestModel:
    classes: list[str]
    models: list
    cols: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        va = VectorAssembler(inputCols=self.cols, outputCol="features")
        out = va.transform(df)
        probs = []
        for c, m in zip(self.classes, self.models):
            coef = m.coefficients.toArray()
            eta = F.lit(float(m.intercept))
            for name, w in zip(self.cols, coef):
                eta = eta + F.col(name) * F.lit(float(w))
            probs.append(1 / (1 + F.exp(-eta)))
        arr = F.array(*probs)
        best = F.array_max(arr)
        pos = F.array_position(arr, best)
        names = F.array(*[F.lit(c) for c in self.classes])
        return out.withColumn("predicted", F.element_at(names, pos.cast("int"))).withColumn("confidence", best)


def one_vs_rest_fit(train: DataFrame, cols: Sequence[str], label: str) -> OneVsRestModel:
    """One binary logistic model per class value."""
    cols = list(cols)
    classes = sorted(r[0] for r in train.select(label).distinct().collect())
    va = VectorAssembler(inputCols=cols, outputCol="features")
    data = va.transform(train).select("features", label).cache()
    models = []
    for c in classes:
        d = data.withColumn("y", (F.col(label) == F.lit(c)).cast("double"))
        models.append(LogisticRegression(featuresCol="features", labelCol="y", regParam=1e-4, maxIter=200).fit(d))
    data.unpersist()
    return OneVsRestModel(classes, models, cols)


def log_loss(p: Column, y: Column) -> Column:
    eps = 1e-15
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x))
