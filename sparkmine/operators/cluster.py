"""Clustering as aggregate loops: every round is one pass over the rows.

The rows never leave the executors; each round sends k x d centre values to
the tasks as literals and brings back one aggregate row per cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.columns import uniform


def sq_distance(cols: Sequence[str], centre: Sequence[float]) -> Column:
    expr = F.lit(0.0)
    for c, v in zip(cols, centre):
        d = F.col(c) - F.lit(float(v))
        expr = expr + d * d
    return expr


def nearest(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, ties to the lower index; its squared distance)."""
    d = F.array(*[sq_distance(cols, c) for c in centres])
    best = F.array_min(d)
    return (F.array_position(d, best) - 1).cast("int"), best


def seeded_rows(df: DataFrame, id_col: str, cols: Sequence[str], k: int, seed: int, purpose: str) -> list[list[float]]:
    """k distinct points chosen by the smallest per-row hash uniform (partition-independent)."""
    distinct = df.withColumn("_u", uniform(seed, purpose, id_col)).groupBy(*cols).agg(
        F.min(F.struct("_u", id_col)).alias("_m")
    )
    rows = distinct.orderBy(F.col("_m")).limit(k).collect()
    return [[float(r[c]) for c in cols] for r in rows]


@dataclass
class KMeansModel:
    cols: list[str]
    centres: list[list[float]]
    iterations: int
    start_sse: float
    sse: float
    sizes: list[float]

    def assign(self, df: DataFrame, cluster: str = "cluster", distance: str | None = None) -> DataFrame:
        idx, d2 = nearest(self.cols, self.centres)
        out = df.withColumn(cluster, idx)
        if distance:
            out = out.withColumn(distance, F.sqrt(d2))
        return out

    def centre_columns(self, cluster: str = "cluster", prefix: str = "c_", names=None) -> dict[str, Column]:
        names = names or self.cols
        out = {}
        for j, name in enumerate(names):
            arr = F.array(*[F.lit(float(c[j])) for c in self.centres])
            out[prefix + name] = F.element_at(arr, F.col(cluster) + 1)
        return out


def kmeans(
    df: DataFrame,
    id_col: str,
    cols: Sequence[str],
    k: int,
    seed: int = 10,
    max_iter: int | None = None,
    weight: str | None = None,
    start: list[list[float]] | None = None,
) -> KMeansModel:
    """Weighted Euclidean k-means (Lloyd rounds) started from seeded rows.

    Empty clusters are dropped, so fewer than k clusters may come back.  The
    loop stops at a fixed point: centres equal the weighted means of their
    members and every row sits at its nearest centre.  Only a caller that needs
    no more than a rough start sets ``max_iter``.
    """
    cols = list(cols)
    w = F.col(weight) if weight else F.lit(1.0)
    data = df.select(id_col, *cols, w.alias("_w")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = start or seeded_rows(data, id_col, cols, k, seed, "kmeans-start")
        start_sse = None
        it = 0
        sse = None
        sizes: list[float] = []
        while True:
            idx, d2 = nearest(cols, centres)
            agg = (
                data.withColumn("_c", idx)
                .withColumn("_d2", d2)
                .groupBy("_c")
                .agg(
                    F.sum("_w").alias("_sw"),
                    F.sum(F.col("_w") * F.col("_d2")).alias("_sse"),
                    *[F.sum(F.col("_w") * F.col(c)).alias(c) for c in cols],
                )
                .orderBy("_c")
                .collect()
            )
            sse = sum(r["_sse"] for r in agg)
            if start_sse is None:
                start_sse = sse
            new = [[r[c] / r["_sw"] for c in cols] for r in agg if r["_sw"] > 0]
            sizes = [r["_sw"] for r in agg if r["_sw"] > 0]
            moved = len(new) != len(centres) or any(
                abs(a - b) > 1e-12 * max(1.0, abs(a)) for p, q in zip(new, centres) for a, b in zip(p, q)
            )
            centres = new
            it += 1
            if not moved or it == max_iter:
                break
        return KMeansModel(cols, centres, it, start_sse, sse, sizes)
    finally:
        data.unpersist()


def cluster_profile(df: DataFrame, cluster: str, cols: Sequence[str], centre_cols: dict[str, str] | None = None) -> DataFrame:
    """Per cluster: size, mean and sample sd of each column, and squared error.

    Squared error sums, over members, the squared distance to the cluster mean
    of ``centre_cols`` (the columns the clustering used).
    """
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("size")]
    for c in cols:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias(f"sd_{c}")]
    prof = df.groupBy(cluster).agg(*aggs)
    if centre_cols:
        means = df.groupBy(cluster).agg(*[F.avg(v).alias(f"_m_{v}") for v in centre_cols.values()])
        j = df.join(means, cluster)
        err = F.lit(0.0)
        for v in centre_cols.values():
            err = err + (F.col(v) - F.col(f"_m_{v}")) ** 2
        sq = j.groupBy(cluster).agg(F.sum(err).alias("squared_error"))
        prof = prof.join(sq, cluster)
    return prof


def adjusted_rand_index(df: DataFrame, a: str, b: str) -> float:
    """Adjusted Rand index of two labellings of the same rows (one contingency aggregate)."""
    cells = df.groupBy(a, b).count().collect()
    n = sum(r["count"] for r in cells)
    rows: dict = {}
    colsum: dict = {}
    for r in cells:
        rows[r[a]] = rows.get(r[a], 0) + r["count"]
        colsum[r[b]] = colsum.get(r[b], 0) + r["count"]

    def c2(x):
        return x * (x - 1) / 2.0

    sum_ij = sum(c2(r["count"]) for r in cells)
    sum_a = sum(c2(v) for v in rows.values())
    sum_b = sum(c2(v) for v in colsum.values())
    total = c2(n)
    expected = sum_a * sum_b / total if total else 0.0
    max_index = (sum_a + sum_b) / 2.0
    if max_index == expected:
        return 1.0
    return (sum_ij - expected) / (max_index - expected)


def log_normal_pdf(x: Column, mean: float, sd: float) -> Column:
    return F.lit(-0.5 * math.log(2 * math.pi) - math.log(sd)) - (x - F.lit(mean)) ** 2 / F.lit(2 * sd * sd)


def log_sum_exp(terms: Sequence[Column]) -> Column:
    m = F.greatest(*terms) if len(terms) > 1 else terms[0]
    s = F.lit(0.0)
    for t in terms:
        s = s + F.exp(t - m)
    return m + F.log(s)
