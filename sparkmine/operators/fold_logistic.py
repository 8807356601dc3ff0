"""Ridge logistic models of all cross-validation folds, and of all rows, fitted together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage, prepare_session


@dataclass
class FoldModels:
    """Model 0 saw every row, model ``f`` all rows but those of fold ``f``; each has its own means, deviations and weights."""

    numeric: list[str]
    domains: dict[str, list[str]]
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @property
    def terms(self) -> list[str]:
        return ["intercept", *self.numeric, *(f"{c}={v}" for c, values in self.domains.items() for v in values)]

    def scaled(self, x: np.ndarray, model: int) -> np.ndarray:
        """The rows as model ``model`` sees them: a one, scaled numbers with missing ones at the mean, and indicators."""
        n = len(self.numeric)
        numbers = np.nan_to_num((x[:, :n] - self.centre[model]) / self.scale[model])
        return np.column_stack([np.ones(len(x)), numbers, x[:, n:]])

    def probability(self, model: Column) -> Column:
        """The chance of label 1 by the model of this number."""

        @F.pandas_udf("double")
        def score(which: pd.Series, rows: pd.Series) -> pd.Series:
            out = np.zeros(len(rows))
            for m in which.unique():
                at = (which == m).to_numpy()
                out[at] = _sigmoid(self.scaled(np.stack(rows[at].to_numpy()).astype(float), m) @ self.weights[m])
            return pd.Series(out)

        return score(model, raw_features(self.numeric, self.domains))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def raw_features(numeric: Sequence[str], domains: dict[str, list[str]]) -> Column:
    """Numbers, NaN if missing, followed by a 0/1 indicator for every value of the nominal columns."""
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in numeric]
    return F.array(*numbers, *(F.when(F.col(c) == v, 1.0).otherwise(0.0) for c, values in domains.items() for v in values))


def fit_folds(df: DataFrame, numeric: Sequence[str], domains: dict[str, list[str]], label: str, fold: str, folds: int, ridge: float = 1.0) -> FoldModels:
    """Models that minimise the log-loss plus ``ridge`` / 2 times the squared weights, the intercept's left out.

    ``label`` is 0 or 1 and ``fold`` runs from 1 to ``folds``.  A value that a
    model's rows lack gets weight 0 in it, so preparation, too, only sees the
    rows that the model is fitted on.  Every Newton round is one pass over the
    rows for all models; a fit that does not converge raises an error.
    """
    prepare_session(df.sparkSession)
    numeric, p = list(numeric), len(numeric)
    rows = cut_lineage(df.select(raw_features(numeric, domains).alias("x"), F.col(label).cast("double").alias("y"), F.col(fold).cast("int").alias("fold")))
    middle = np.array([v or 0.0 for v in rows.agg(*(F.avg(F.nanvl(F.get("x", F.lit(i)), F.lit(None))) for i in range(p))).first()])

    def per_fold(values) -> np.ndarray:
        """Sums of ``values(batch)`` over the rows that each model may see."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                if len(batch):
                    found = values(np.stack(batch["x"].to_numpy()).astype(float), batch["y"].to_numpy(), batch["fold"].to_numpy())
                    total = found if total is None else total + found
            if total is not None:
                yield pd.DataFrame({"model": np.arange(folds + 1), "sums": list(total)})

        parts = rows.mapInPandas(run, "model int, sums array<double>").select("model", F.posexplode("sums").alias("at", "v"))
        sums = parts.groupBy("model", "at").agg(F.sum("v").alias("v")).toPandas()  # a few thousand numbers
        out = np.zeros((folds + 1, int(sums["at"].max()) + 1 if len(sums) else 1))
        out[sums["model"], sums["at"]] = sums["v"]
        return out

    def moments(x: np.ndarray, y: np.ndarray, own: np.ndarray) -> np.ndarray:
        about = x[:, :p] - middle
        parts = np.column_stack([~np.isnan(about), np.nan_to_num(about), np.nan_to_num(about) ** 2])
        return np.stack([parts[own != m].sum(axis=0) for m in range(folds + 1)])

    if rows.isEmpty():
        raise ValueError("there are no labelled rows to fit a model on")
    n, first, second = np.split(per_fold(moments), 3, axis=1)
    n = np.maximum(n, 1)
    spread = np.sqrt(np.clip(second - first**2 / n, 0, None) / np.maximum(n - 1, 1))
    width = 1 + p + sum(map(len, domains.values()))
    models = FoldModels(numeric, domains, middle + first / n, np.where(spread > 0, spread, 1.0), np.zeros((folds + 1, width)))
    penalty = np.append(0.0, np.full(width - 1, ridge))

    def slopes(x: np.ndarray, y: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Loss, gradient and curvature at the current weights."""
        out = []
        for m in range(folds + 1):
            seen = own != m
            z = models.scaled(x[seen], m)
            at = z @ models.weights[m]
            chance = _sigmoid(at)
            loss = (np.logaddexp(0, at) - y[seen] * at).sum()
            out.append(np.concatenate([[loss], z.T @ (y[seen] - chance), (z.T @ (z * (chance * (1 - chance))[:, None])).ravel()]))
        return np.stack(out)

    step, before = np.zeros_like(models.weights), np.full(folds + 1, np.inf)
    for _ in range(100):
        sums = per_fold(slopes)
        loss = sums[:, 0] + (penalty * models.weights**2).sum(axis=1) / 2
        worse = loss > before + 1e-9 * np.abs(before)
        if worse.any():  # go back half of the last step
            step = np.where(worse[:, None], step / 2, 0)
            models.weights = models.weights - step
            continue
        before = loss
        gradient = sums[:, 1: width + 1] - penalty * models.weights
        curvature = sums[:, width + 1:].reshape(-1, width, width) + np.diag(penalty + 1e-12)
        step = np.linalg.solve(curvature, gradient[..., None])[..., 0]
        models.weights = models.weights + step
        if np.abs(step).max() < 1e-8:
            return models
    raise RuntimeError("the logistic models did not converge within 100 rounds")
