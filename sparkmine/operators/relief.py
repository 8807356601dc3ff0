"""Attribute scores by how values differ between near neighbours of the same and of other classes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.columns import uniform
from sparkmine.operators.prepare import normalize
from sparkmine.session import cut_lineage, prepare_session

# Rows compared with all sampled rows at once.
ROWS_AT_ONCE = 512


def _differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differences from 0 to 1 of every row of ``a`` to every row of ``b`` by attribute; missing values differ as much as they may."""
    a, b = a[:, None, :], b[None, :, :]
    far = np.where(np.isnan(a), b, a)
    return np.where(np.isnan(a) & np.isnan(b), 1.0, np.where(np.isnan(a) | np.isnan(b), np.maximum(far, 1 - far), np.abs(a - b)))


def relief_scores(df: DataFrame, row_id: str, label: str, cols: Sequence[str], neighbours: int = 10, sample: int = 1_000, seed: int = 1) -> DataFrame:
    """``attribute, score, rank``: ReliefF weights of numeric attributes for a class label.

    For each of ``sample`` rows, drawn by a seeded hash, the nearest
    ``neighbours`` of every class are found among all rows, by the summed
    differences of attributes scaled to 0 to 1.  An attribute gains by
    differing from neighbours of other classes, which weigh by their share of
    the rows, and loses by differing from those of the row's own class.

    Rows without a label are left out.  A missing value counts as far from a
    known one as it can be, and two missing values as entirely different.
    Equal distances are told apart by id.
    """
    prepare_session(df.sparkSession)
    cols = list(cols)
    rows = cut_lineage(normalize(df.filter(F.col(label).isNotNull()), cols).select(F.col(row_id).alias("id"), F.col(label).alias("label"), F.array(*cols).alias("x")))
    shares = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    drawn = rows.orderBy(uniform(seed, "relief", "id"), "id").limit(sample).collect()  # `sample` rows at most
    ids, own = np.array([r["id"] for r in drawn]), [r["label"] for r in drawn]
    points = np.array([r["x"] for r in drawn], dtype=float).reshape(-1, len(cols))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[str, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                for kind, part in batch[start: start + ROWS_AT_ONCE].groupby("label"):
                    apart = _differences(points, np.array(part["x"].tolist(), dtype=float))
                    found = (np.where(part["id"].to_numpy() == ids[:, None], np.inf, apart.sum(axis=2)), np.tile(part["id"].to_numpy(), (len(ids), 1)), apart)
                    if kind in best:
                        found = tuple(np.concatenate(pair, axis=1) for pair in zip(best[kind], found))
                    order = np.lexsort((found[1], found[0]))[:, :neighbours]
                    best[kind] = tuple(np.take_along_axis(f, order if f.ndim == 2 else order[..., None], axis=1) for f in found)
        for kind, (distance, at, apart) in best.items():
            i, j = np.nonzero(np.isfinite(distance))
            yield pd.DataFrame({"point": i, "own": [own[k] for k in i], "label": kind, "distance": distance[i, j], "id": at[i, j], "apart": list(apart[i, j])})

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    found = rows.mapInPandas(nearest, f"point int, own string, label string, distance double, id {kinds['id']}, apart array<double>")
    place = F.row_number().over(Window.partitionBy("point", "label").orderBy("distance", "id"))
    near = found.withColumn("place", place).filter(F.col("place") <= neighbours)
    means = near.groupBy("point", "own", "label").agg(*(F.avg(F.get("apart", F.lit(i))).alias(c) for i, c in enumerate(cols)))
    total = sum(shares.values())
    share = F.create_map(*(F.lit(x) for label_share in shares.items() for x in label_share)) if shares else F.create_map(F.lit(""), F.lit(0))
    weight = F.when(F.col("own") == F.col("label"), -1.0).otherwise(share[F.col("label")] / (total - share[F.col("own")]))
    scores = means.agg(*(F.coalesce(F.sum(weight * F.col(c)) / len(drawn or [0]), F.lit(0.0)).alias(c) for c in cols))
    long = scores.select(F.explode(F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).alias("score")) for c in cols))).alias("s")).select("s.*")
    return long.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), "attribute")))  # one row per attribute
