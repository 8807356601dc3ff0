"""Approximate nearest neighbours by collision counting.

Vectors are projected on random lines, one sorted array per line.  Around a
query's own place on each line a window opens; a vector that falls into the
windows of enough lines is a candidate, and candidates are verified exactly.
The windows widen ("virtual rehashing": the arrays stay as they are) until they
are so wide that any vector nearer than the ``k``-th verified one would have
become a candidate with the stated chance.  The recall therefore depends
neither on the size of the table nor on how it is cut into blocks.  For the
largest inner product, one more coordinate brings all vectors to the same
length, which turns the largest inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Generator
from math import ceil, comb
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.vectors import as_matrix, packed_vectors
from sparkmine.session import cut_lineage

LINES = 96
# Lines on which a candidate must collide, and the chance that a neighbour at the last distance returned does.
COLLISIONS, RECALL = 77, 0.98
# Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 8_192


def window_reach(recall: float = RECALL) -> float:
    """Half the width of a window, in distances, at which a vector collides on enough lines with a chance of ``recall``.

    The difference of two projections is normal, with the distance as its deviation.
    """
    for share in np.arange(0.5, 1, 0.001).tolist():
        if sum(comb(LINES, i) * share**i * (1 - share) ** (LINES - i) for i in range(COLLISIONS, LINES + 1)) >= recall:
            return NormalDist().inv_cdf((1 + share) / 2)
    raise ValueError(f"no window finds neighbours with a chance of {recall}")


class _Windows:
    """The sorted arrays of all lines, and how often each vector lies in the windows around a query."""

    def __init__(self, lines: np.ndarray):
        self.order = np.argsort(lines, axis=0).T.copy()
        self.places = np.sort(lines, axis=0).T.copy()

    def widen(self, query: np.ndarray) -> Generator[np.ndarray, float, None]:
        """Send a reach, get the vectors that newly collide on enough lines.

        Either what the windows gain is counted or what they leave out, whichever is less.
        """
        n, places = self.order.shape[1], query.tolist()
        hits, reported = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=bool)
        windows = [(at, at) for at in (int(p.searchsorted(q)) for p, q in zip(self.places, places))]
        reach = yield np.empty(0, dtype=np.int64)
        while True:
            wider = [tuple(p.searchsorted((q - reach, q + reach)).tolist()) for p, q in zip(self.places, places)]
            gained = sum(end - start for start, end in wider) - sum(high - low for low, high in windows)
            if 2 * gained <= n * LINES - sum(high - low for low, high in windows):
                parts = [part for order, (low, high), (start, end) in zip(self.order, windows, wider) for part in (order[start:low], order[high:end])]
                hits += np.bincount(np.concatenate(parts), minlength=n)
            else:
                parts = [part for order, (start, end) in zip(self.order, wider) for part in (order[:start], order[end:])]
                hits = LINES - np.bincount(np.concatenate(parts), minlength=n)
            windows, new = wider, (hits >= COLLISIONS) & ~reported
            reported |= new
            reach = yield np.flatnonzero(new)


def nearest_vectors(table: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found with the largest inner product with each query.

    Queries are the rows for which ``is_query`` holds; every other row is a
    candidate.  ``score`` is the inner product of the original vectors in
    double precision; of equal scores the smaller id comes first.  Vectors that
    are NULL, zero or hold NULL or non-finite components take no part.  Repeated
    rows with one id count once; vectors shorter than others end in zeros.
    """
    packed = packed_vectors(table, vec_id, vector).groupBy("vec_id").agg(F.min("v").alias("v"))
    packed = cut_lineage(packed)
    queries = packed.join(table.filter(is_query).select(F.col(vec_id).cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")

    @F.pandas_udf("double")
    def length(v: pd.Series) -> pd.Series:
        return pd.Series([float(np.linalg.norm(np.frombuffer(x, np.float64))) for x in v], dtype=float)

    n, width, longest = packed.agg(F.count("*"), F.max(F.length("v") / 8), F.max(length("v"))).first()
    n_queries, width, longest, wide = queries.count(), int(width or 1), longest or 1.0, window_reach()
    blocks, query_blocks = ceil(max(1, n) / BLOCK_VECTORS), ceil(max(1, n_queries) / BLOCK_QUERIES)

    def search(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        vectors, asked = vectors.sort_values("vec_id"), asked.sort_values("query_id")
        ids, x, q = vectors["vec_id"].to_numpy(), as_matrix(vectors["v"], width), as_matrix(asked["query"], width)
        directions = np.random.default_rng(5).standard_normal((width + 1, LINES))
        level = np.sqrt(np.clip(1 - np.square(x / longest).sum(axis=1), 0, None))
        windows = _Windows((x / longest) @ directions[:-1] + level[:, None] * directions[-1])
        lengths = np.linalg.norm(q, axis=1)
        q_lines = (q / lengths[:, None]) @ directions[:-1]
        out, start = [], 0.5
        for query_id, vector, size, place in zip(asked["query_id"].tolist(), q, lengths.tolist(), q_lines):
            others = len(ids) - int(np.isin(query_id, ids))
            search_windows, reach = windows.widen(place), start
            next(search_windows)
            seen, best, scores = 0, np.empty(0, dtype=np.int64), np.empty(0)
            while True:
                found = search_windows.send(reach)
                found = found[ids[found] != query_id]
                seen += len(found)
                best, scores = np.append(best, found), np.append(scores, x[found] @ vector)
                order = np.lexsort((ids[best], -scores))[:k]
                best, scores = best[order], scores[order]
                if seen < min(k, others):
                    reach *= 1.1
                    continue
                last = float(scores[-1]) if len(scores) else 0.0
                needed = wide * np.sqrt(max(0.0, 2 - 2 * last / (longest * size)))
                if reach >= needed or seen == others:
                    break
                reach, start = needed, 0.9 * reach
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores}))
        return pd.concat(out)

    vectors = packed.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("query_block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("query"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).alias("query_block"))
    near = vectors.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
