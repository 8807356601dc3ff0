"""Agglomerative clustering of large tables through micro-clusters.

Merging needs all distances between what is merged, so it cannot start from the
rows of a large table.  Rows are first gathered around a bounded number of
centres in a few passes; the centres, weighted by their rows, are then merged
two by two.  If there are no more different rows than centres, every row is a
centre of its own and the merge tree is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.cluster import seeded_rows
from sparkmine.session import cut_lineage, prepare_session

LINKAGES = ("average", "complete", "single", "ward")


def merge_tree(centres: np.ndarray, sizes: np.ndarray, linkage: str = "ward") -> list[tuple[int, int, float, float]]:
    """``left, right, distance, size`` of every merge, nearest clusters first.

    Clusters are numbered like the centres; a merge gives the next number.  Equal
    distances are told apart by number.  Distances to a merged cluster follow
    from those to its two parts.
    """
    if linkage not in LINKAGES:
        raise ValueError(f"linkage must be one of {', '.join(LINKAGES)}")
    n = len(centres)
    size = np.asarray(sizes, dtype=float).copy()
    apart = ((centres[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    apart = np.sqrt(apart if linkage != "ward" else apart * 2 * size[:, None] * size / (size[:, None] + size))
    np.fill_diagonal(apart, np.inf)
    numbers, merges = np.arange(n), []
    for step in range(n - 1):
        rows, columns = np.nonzero(apart == apart.min())
        _, _, i, j = min((min(numbers[a], numbers[b]), max(numbers[a], numbers[b]), a, b) for a, b in zip(rows, columns))
        a, b, nearest = apart[i], apart[j], apart[i, j]
        if linkage == "single":
            merged = np.minimum(a, b)
        elif linkage == "complete":
            merged = np.maximum(a, b)
        elif linkage == "average":
            merged = (size[i] * a + size[j] * b) / (size[i] + size[j])
        else:
            merged = np.sqrt(np.maximum(((size[i] + size) * a**2 + (size[j] + size) * b**2 - size * nearest**2) / (size[i] + size[j] + size), 0))
        merges.append((*sorted((int(numbers[i]), int(numbers[j]))), float(nearest), float(size[i] + size[j])))
        size[i] += size[j]
        numbers[i] = n + step
        apart[i, :], apart[:, i] = merged, merged
        apart[j, :], apart[:, j], apart[i, i] = np.inf, np.inf, np.inf
    return merges


def cut_tree(n: int, merges: Sequence[tuple[int, int, float, float]], k: int) -> list[int]:
    """The cluster from 0 of each of ``n`` centres after merging down to ``k`` clusters; larger numbers begin later."""
    parent = list(range(2 * n))
    for step, (left, right, _, _) in enumerate(merges[: max(n - k, 0)]):
        parent[left] = parent[right] = n + step
    roots = []
    for i in range(n):
        while parent[i] != i:
            i = parent[i]
        roots.append(i)
    places = {root: place for place, root in enumerate(dict.fromkeys(roots))}
    return [places[root] for root in roots]


@dataclass
class Hierarchy:
    """Micro-clusters with their sizes, and the tree that merges them."""

    cols: list[str]
    centres: np.ndarray
    sizes: np.ndarray
    merges: list[tuple[int, int, float, float]]

    def cluster(self, k: int) -> Column:
        """The cluster of a row when the tree is cut into ``k`` clusters."""
        places = F.array(*map(F.lit, cut_tree(len(self.centres), self.merges, k)))
        return F.get(places, nearest_centre(self.cols, self.centres))


def nearest_centre(cols: Sequence[str], centres: np.ndarray) -> Column:
    """The number of the centre that lies nearest to a row, the first of equally near ones."""
    squares = (centres**2).sum(axis=1)

    @F.pandas_udf("int")
    def find(*columns: pd.Series) -> pd.Series:
        rows = np.stack([c.to_numpy(dtype=float) for c in columns], axis=1)
        return pd.Series(np.concatenate([(squares - 2 * part @ centres.T).argmin(axis=1) for part in np.array_split(rows, len(rows) // 4096 + 1)]))

    return find(*cols)


def fit_hierarchy(df: DataFrame, row_id: str, cols: Sequence[str], micro_clusters: int = 300, rounds: int = 5, linkage: str = "ward", seed: int = 1) -> Hierarchy:
    """The merge tree of the rows of ``df``, whose ``cols`` hold no NULL, over at most ``micro_clusters`` centres.

    Centres start at different rows drawn by a seeded hash and move to the mean
    of the rows nearest to them for some ``rounds``.
    """
    prepare_session(df.sparkSession)
    cols = list(cols)
    rows = cut_lineage(df.select(row_id, *cols))
    centres = np.array(seeded_rows(rows, row_id, cols, micro_clusters, seed, "micro-clusters"), dtype=float).reshape(-1, len(cols))
    sizes = np.zeros(len(centres))
    for _ in range(rounds if len(centres) else 0):
        found = rows.groupBy(nearest_centre(cols, centres).alias("centre")).agg(F.count("*").alias("n"), *(F.avg(c).alias(c) for c in cols)).orderBy("centre").collect()
        moved, sizes = np.array([[r[c] for c in cols] for r in found], dtype=float), np.array([r["n"] for r in found], dtype=float)
        if moved.shape == centres.shape and np.allclose(moved, centres, rtol=0, atol=1e-12):
            break
        centres = moved
    return Hierarchy(cols, centres, sizes, merge_tree(centres, sizes, linkage))
