"""Regression trees with a linear function in every leaf.

A node is split where two linear functions fit its rows best.  Least squares
needs only sums of products, so one pass over the rows gives, for every open
node, attribute and range between cut points, the sums from which all possible
splits are judged.  Rows are never moved or rewritten: each pass sends the tree
grown so far to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.prepare import column_stats
from sparkmine.session import cut_lineage, prepare_session


@dataclass
class LinearLeaf:
    """A leaf's rows, the means of its columns and the slopes around them, in scaled units."""

    path: tuple[str, ...]
    n: int = 0
    means: np.ndarray | None = None
    slopes: np.ndarray | None = None


@dataclass
class ModelTree:
    """``splits`` has, for every inner node, the column, the last value of the lower branch and both children."""

    cols: list[str]
    label: str
    centre: np.ndarray
    scale: np.ndarray
    splits: dict[int, tuple[int, float, int, int]] = field(default_factory=dict)
    leaves: dict[int, LinearLeaf] = field(default_factory=lambda: {0: LinearLeaf(())})

    def reach(self, x: np.ndarray) -> np.ndarray:
        """The node at which every row ends."""
        at = np.zeros(len(x), dtype=np.int64)
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if node not in self.splits:
                at[rows] = node
            elif len(rows):
                column, cut, lower, upper = self.splits[node]
                below = x[rows, column] <= cut
                waiting += [(lower, rows[below]), (upper, rows[~below])]
        return at

    def predict(self) -> Column:
        """``leaf, predicted`` of a row as a struct; leaves are numbered from 1 in the order of their paths."""
        numbers = {node: i for i, (node, _) in enumerate(self._ordered(), 1)}

        @F.pandas_udf("leaf int, predicted double")
        def find(*columns: pd.Series) -> pd.DataFrame:
            x = np.stack([c.to_numpy(dtype=float) for c in columns], axis=1)
            at, y = self.reach(x), np.zeros(len(x))
            scaled = (x - self.centre[:-1]) / self.scale[:-1]
            for node in np.unique(at):
                leaf, rows = self.leaves[node], at == node
                y[rows] = leaf.means[-1] + (scaled[rows] - leaf.means[:-1]) @ leaf.slopes
            return pd.DataFrame({"leaf": [numbers[a] for a in at.tolist()], "predicted": y * self.scale[-1] + self.centre[-1]})

        return find(*(F.col(c).cast("double") for c in self.cols))

    def _ordered(self) -> list[tuple[int, LinearLeaf]]:
        return sorted(self.leaves.items(), key=lambda leaf: (leaf[1].path, leaf[0]))

    def describe(self) -> list[tuple[int, str, int, float, list[float]]]:
        """``leaf, path, rows, intercept, slopes`` in the columns' own units."""
        out = []
        for i, (_, leaf) in enumerate(self._ordered(), 1):
            slopes = leaf.slopes * self.scale[-1] / self.scale[:-1]
            means = leaf.means * self.scale + self.centre
            out.append((i, " and ".join(leaf.path) or "all", leaf.n, float(means[-1] - means[:-1] @ slopes), slopes.tolist()))
        return out


def least_squares(sums: np.ndarray, width: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Squared error, means and slopes of the best linear function, from the sums of products of ``1, columns, label``.

    A column that is constant, or a combination of others, gets the smallest slopes that fit.
    """
    products = np.zeros((width, width))
    products[np.triu_indices(width)] = sums
    n, means = products[0, 0], products[0, 1:] / max(products[0, 0], 1)
    about = np.triu(products[1:, 1:]) + np.triu(products[1:, 1:], 1).T - n * np.outer(means, means)
    spread = np.sqrt(np.clip(np.diag(about)[:-1], 0, None) / max(n, 1))
    varies = spread > 1e-6
    slopes = np.zeros(width - 2)
    if varies.any():
        inner = about[:-1, :-1][np.ix_(varies, varies)] / np.outer(spread[varies], spread[varies]) / n
        slopes[varies] = np.linalg.pinv(inner, rcond=1e-9, hermitian=True) @ (about[:-1, -1][varies] / spread[varies] / n) / spread[varies]
    return max(float(about[-1, -1] - slopes @ about[:-1, -1]), 0.0), means, slopes


def fit_model_tree(df: DataFrame, label: str, cols: Sequence[str], min_rows: int = 50, cuts: int = 32) -> ModelTree:
    """A tree over numeric ``cols`` whose leaves predict ``label`` by least squares on all of them.

    Splits lie at one of at most ``cuts`` near-equally spread values.  The first
    split is made whenever both sides hold ``min_rows``; later ones must also
    lower the Bayesian information criterion.  Rows with a missing value or
    label are left out.  An empty table gives one leaf that predicts 0.
    """
    prepare_session(df.sparkSession)
    cols, width = list(cols), len(cols) + 2
    columns = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([*cols, label])]
    names = [f"c{i}" for i in range(len(columns))]
    rows = df.select(columns)
    for c in names:
        rows = rows.filter(F.col(c).isNotNull() & ~F.isnan(c))
    rows = cut_lineage(rows)
    stats = column_stats(rows, names)
    tree = ModelTree(cols, label, np.array([stats[c]["mean"] or 0.0 for c in names]), np.array([stats[c]["sd"] or 1.0 for c in names]))
    steps = F.array(*(F.lit(i / cuts) for i in range(1, cuts)))
    found = rows.agg(*(F.percentile_approx(c, steps, F.lit(20 * cuts)).alias(c) for c in names[:-1])).first()
    points = [np.unique(np.array(found[c] or [], dtype=float)) for c in names[:-1]]
    upper, sums = np.triu_indices(width), [f"s{i}" for i in range(width * (width + 1) // 2)]

    def add_up(open_nodes: list[int], attributes: Sequence[int]):
        """Sums of products by open node, attribute and range, of the rows of one partition."""
        places = np.full(max([*tree.leaves, *tree.splits]) + 1, -1)
        places[open_nodes] = np.arange(len(open_nodes))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = {a: np.zeros((len(open_nodes) * (len(points[a]) + 1), len(sums))) for a in attributes}
            for batch in batches:
                raw = batch.to_numpy(dtype=float)
                node = places[tree.reach(raw[:, :-1])]
                raw, node = raw[node >= 0], node[node >= 0]
                full = np.column_stack([np.ones(len(raw)), (raw - tree.centre) / tree.scale])
                products = full[:, upper[0]] * full[:, upper[1]]
                for a, table in total.items():
                    key = node * (len(points[a]) + 1) + np.searchsorted(points[a], raw[:, a])
                    for i in range(len(sums)):
                        table[:, i] += np.bincount(key, products[:, i], minlength=len(table))
            for a, table in total.items():
                used = np.flatnonzero(table[:, 0])
                out = pd.DataFrame(table[used], columns=sums)
                out.insert(0, "place", used % (len(points[a]) + 1))
                out.insert(0, "attribute", a)
                out.insert(0, "node", np.array(open_nodes)[used // (len(points[a]) + 1)])
                yield out

        made = rows.mapInPandas(run, "node long, attribute int, place int, " + ", ".join(f"{s} double" for s in sums))
        return made.groupBy("node", "attribute", "place").agg(*(F.sum(s).alias(s) for s in sums))

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        """The best split of one node, if it is worth making."""
        tables = {a: t.sort_values("place") for a, t in part.groupby("attribute")}
        whole = tables[0][sums].to_numpy().sum(axis=0)
        n, best = whole[0], (np.inf, None, None)
        for a, t in tables.items():
            lower = t[sums].to_numpy().cumsum(axis=0)
            for place, below in zip(t["place"].tolist(), lower):
                if min_rows <= below[0] <= n - min_rows:
                    best = min(best, (least_squares(below, width)[0] + least_squares(whole - below, width)[0], a, place), key=lambda b: b[0])
        node, error = int(part["node"].iloc[0]), least_squares(whole, width)[0]
        gain = n * np.log((error + 1e-9 * n) / (best[0] + 1e-9 * n)) if best[1] is not None else -np.inf
        if best[1] is None or node and gain <= width * np.log(n):
            return pd.DataFrame({"node": [], "attribute": [], "cut": []})
        return pd.DataFrame({"node": [node], "attribute": [best[1]], "cut": [points[best[1]][best[2]]]})

    open_nodes = [0]
    while open_nodes:
        chosen = add_up(open_nodes, range(len(cols))).groupBy("node").applyInPandas(choose, "node long, attribute int, cut double").collect()
        open_nodes = []
        for node, attribute, cut in sorted(chosen):
            path, lower = tree.leaves.pop(node).path, len(tree.leaves) + len(tree.splits) + 1
            tree.splits[node] = attribute, cut, lower, lower + 1
            tree.leaves[lower] = LinearLeaf((*path, f"{cols[attribute]} <= {cut:.12g}"))
            tree.leaves[lower + 1] = LinearLeaf((*path, f"{cols[attribute]} > {cut:.12g}"))
            open_nodes += [lower, lower + 1]
    ends = add_up(list(tree.leaves), [0]).groupBy("node").agg(*(F.sum(s).alias(s) for s in sums)).collect()
    for leaf in tree.leaves.values():
        leaf.means, leaf.slopes = np.zeros(width - 1), np.zeros(width - 2)
    for node, *total in ends:
        leaf = tree.leaves[node]
        leaf.n, (_, leaf.means, leaf.slopes) = int(total[0]), least_squares(np.array(total), width)
    return tree
