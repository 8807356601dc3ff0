"""Bayes models in which attributes depend on each other, from counts of value pairs.

All models here need only how often two values occur together in each class.
One pass counts all pairs; the table's size depends on the number of different
values, not on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.session import prepare_session


@dataclass
class PairCounts:
    """``counts[class, x, y]``: rows of a class with both values; values of all attributes are numbered in one line."""

    attributes: list[str]
    classes: list[str]
    values: list[list[str]]
    counts: np.ndarray

    def place(self, i: int) -> slice:
        """Where the values of attribute ``i`` lie."""
        start = sum(map(len, self.values[:i]))
        return slice(start, start + len(self.values[i]))


def count_pairs(df: DataFrame, label: str, attributes: Sequence[str]) -> PairCounts:
    """Counts of all pairs of values among the labelled rows; attributes are text without NULL."""
    attributes = list(attributes)
    cell = lambda i, j: F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(attributes[i]).alias("x"), F.col(attributes[j]).alias("y"))
    rows = df.filter(F.col(label).isNotNull()).groupBy(label, *attributes).count()
    pairs = F.array(*(cell(i, j) for i in range(len(attributes)) for j in range(i, len(attributes))))
    found = rows.select(F.col(label).alias("label"), "count", F.explode(pairs).alias("p")).groupBy("label", "p").agg(F.sum("count").alias("n")).select("label", "p.*", "n").collect()
    classes = sorted({r["label"] for r in found})
    values = [sorted({r["x"] for r in found if r["i"] == r["j"] == i}) for i in range(len(attributes))]
    number = {key: at for at, key in enumerate((i, v) for i, own in enumerate(values) for v in own)}
    counts = np.zeros((len(classes), len(number), len(number)))
    for r in found:
        x, y, c = number[r["i"], r["x"]], number[r["j"], r["y"]], classes.index(r["label"])
        counts[c, x, y] = counts[c, y, x] = r["n"]
    return PairCounts(attributes, classes, values, counts)


def averaged_dependence(pairs: PairCounts) -> Column:
    """The probability of each class, averaged over models in which all attributes depend on one of them.

    Every model takes another attribute as the one that the others depend on.
    Attributes with a value that no labelled row has lead no model; if that
    leaves none, the classes have their share of the rows.
    """
    spark_values = [{v: pairs.place(i).start + k for k, v in enumerate(own)} for i, own in enumerate(pairs.values)]
    unseen = pairs.counts.shape[1]
    counts = np.pad(pairs.counts, ((0, 0), (0, 1), (0, 1)))
    single = np.diagonal(counts, axis1=1, axis2=2)
    sizes = np.array([len(own) for own in pairs.values])
    totals = single[:, pairs.place(0)].sum(axis=1) if pairs.values else np.zeros(0)

    @F.pandas_udf("array<double>")
    def score(*columns: pd.Series) -> pd.Series:
        at = np.stack([c.map(known).fillna(unseen).to_numpy(dtype=int) for c, known in zip(columns, spark_values)], axis=1)
        scores = np.zeros((len(at), len(totals)))
        for a in range(at.shape[1]):
            leads = at[:, a] != unseen
            for c in range(len(totals)):
                own = single[c, at[:, a]]
                part = (own + 1) / (totals.sum() + len(totals) * sizes[a])
                for b in range(at.shape[1]):
                    if b != a:
                        part = part * (counts[c, at[:, a], at[:, b]] + 1) / (own + sizes[b])
                scores[:, c] += np.where(leads, part, 0)
        none = (at == unseen).all(axis=1)
        scores[none] = totals / totals.sum()
        return pd.Series(list(scores / scores.sum(axis=1, keepdims=True)))

    return score(*pairs.attributes)


def dependence_tree(pairs: PairCounts, root: str) -> dict[str, str | None]:
    """The parent of every attribute in the tree with the largest summed mutual information given the class."""
    total, shared = pairs.counts[:, pairs.place(0), pairs.place(0)].sum(), {}
    for i in range(len(pairs.attributes)):
        for j in range(i):
            both = pairs.counts[:, pairs.place(i), pairs.place(j)]
            alone = both.sum(axis=2, keepdims=True) * both.sum(axis=1, keepdims=True)
            met = both > 0
            ratio = both * both.sum(axis=(1, 2), keepdims=True) / np.where(alone > 0, alone, 1)
            shared[i, j] = shared[j, i] = float((both[met] * np.log(ratio[met])).sum() / total)
    parent: dict[int, int | None] = {pairs.attributes.index(root): None}
    while len(parent) < len(pairs.attributes):
        _, at, child = max((shared[i, j], -i, j) for i in parent for j in range(len(pairs.attributes)) if j not in parent)
        parent[child] = -at
    return {pairs.attributes[i]: None if p is None else pairs.attributes[p] for i, p in parent.items()}


def probability_tables(df: DataFrame, label: str, attributes: Sequence[str], root: str, prior: float = 0.5) -> DataFrame:
    """``attribute, parent, parent_value, outcome, value, probability`` of a tree-shaped Bayes network.

    Every attribute depends on the class and, except ``root``, on one other.
    ``prior`` is added to every count.  The root has an empty parent and
    parent_value.  No labelled rows give no tables.
    """
    pairs, rows = count_pairs(df, label, attributes), []
    for attribute, parent in dependence_tree(pairs, root).items() if pairs.classes else ():
        i = pairs.attributes.index(attribute)
        for c, outcome in enumerate(pairs.classes):
            if parent is None:
                tables = {"": np.diag(pairs.counts[c, pairs.place(i), pairs.place(i)])}
            else:
                p = pairs.attributes.index(parent)
                tables = dict(zip(pairs.values[p], pairs.counts[c, pairs.place(p), pairs.place(i)]))
            for parent_value, n in tables.items():
                shares = (n + prior) / (n.sum() + prior * len(n))
                rows += [(attribute, parent or "", parent_value, outcome, v, float(x)) for v, x in zip(pairs.values[i], shares)]
    return df.sparkSession.createDataFrame(rows, "attribute string, parent string, parent_value string, outcome string, value string, probability double")


def class_probabilities(df: DataFrame, label: str, attributes: Sequence[str]) -> tuple[Column, list[str]]:
    """:func:`averaged_dependence` fitted on the labelled rows of ``df``, and the classes in its order."""
    prepare_session(df.sparkSession)
    pairs = count_pairs(df, label, attributes)
    if not pairs.classes:
        raise ValueError(f"no row has a value of {label}")
    return averaged_dependence(pairs), pairs.classes
