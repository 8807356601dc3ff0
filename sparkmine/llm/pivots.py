"""Exact search for the largest inner products of whole-number vectors, by a table of distances to pivots.

By the triangle inequality a vector is at least as far from a query as their
distances to any pivot differ.  The largest such difference over many pivots
gives an upper bound of the inner product.  Candidates are evaluated in the
order of their bounds, and the search ends when the next bound lies below the
last of the best scores: no better vector can follow.

Vectors are dealt into blocks that fit a task.  Every block is read once and
stays in the task while all queries stream past it, so neither the number of
vectors nor that of queries is limited by memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.vectors import as_matrix
from sparkmine.session import prepare_session, shuffle_partitions, written

# Pivots, and the rows (those with the smallest hashes) that they are chosen from; they decide about speed, not results.
PIVOTS, PIVOT_SAMPLE = 32, 1_000
# Most vectors in a block, fewest that are worth a task of their own, and queries compared with a block at once.
BLOCK_VECTORS, LEAST_VECTORS, QUERIES_AT_ONCE = 32_768, 1_024, 64
# Whole numbers below this are exact in double precision.
EXACT = 2.0**53


def whole_vectors(table: DataFrame, scale: float, vec_id: str, vector: str) -> DataFrame:
    """``vec_id, v``: one row per id, ``v`` holding floor(scale * x) of every component as binary float64."""
    prepare_session(table.sparkSession)

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        out = []
        for v in vectors:
            v = None if v is None else np.asarray(v, dtype=np.float64)
            out.append(np.floor(scale * v).tobytes() if v is not None and np.isfinite(v).all() else None)
        return pd.Series(out, dtype=object)

    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), pack(vector).alias("v"))
    return rows.filter("vec_id is not null and v is not null").groupBy("vec_id").agg(F.min("v").alias("v"))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Vectors of a sample that lie far from each other, chosen one by one."""
    sample = [r["v"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()]
    if not sample:
        return np.zeros((0, 0))
    rows = _matrix(sample)
    chosen, far = [], ((rows - rows.mean(axis=0)) ** 2).sum(axis=1)
    while len(chosen) < min(PIVOTS, len(rows)):
        chosen.append(int(far.argmax()))
        distance = ((rows - rows[chosen[-1]]) ** 2).sum(axis=1)
        far = distance if len(chosen) == 1 else np.minimum(far, distance)
    return rows[chosen]


def _matrix(packed) -> np.ndarray:
    return as_matrix(packed, max(1, *(len(v) // 8 for v in packed)))


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(rows.shape[1], pivots.shape[1])
    rows, pivots = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (rows, pivots))
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in pivots])


class PivotTable:
    """A block of vectors with their distances to the pivots."""

    def __init__(self, ids: np.ndarray, packed: list[bytes], pivots: np.ndarray):
        self.ids, self.pivots = ids, pivots
        self.rows = _matrix(packed)
        self.squares, self.distances = (self.rows**2).sum(axis=1), _distances(self.rows, pivots)
        self.largest = np.abs(self.rows).max(initial=0.0)

    def scores(self, at: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products of some vectors with a query."""
        width = min(self.rows.shape[1], len(query))
        rows, query = self.rows[at, :width], query[:width]
        if self.largest * np.abs(query).max(initial=0.0) * width < EXACT:
            return (rows @ query).astype(np.int64)
        factors = [int(x) for x in query]
        return np.array([sum(int(x) * y for x, y in zip(row, factors)) for row in rows], dtype=np.int64)

    def nearest(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple[int, int]]:
        """``(-score, id)`` of the ``k`` best other vectors, best first."""
        order = np.argsort(-bounds)
        order = order[self.ids[order] != query_id]
        best: list[tuple[int, int]] = []
        start, step = 0, 8 * k
        while start < len(order) and (len(best) < k or bounds[order[start]] >= -best[-1][0]):
            at = order[start: start + step]
            best = sorted(best + list(zip((-self.scores(at, query)).tolist(), self.ids[at].tolist())))[:k]
            start, step = start + step, 2 * step
        return best

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """``query_id, vec_id, score`` of the ``k`` best vectors of the block for every query."""
        squares, distances = (queries**2).sum(axis=1), _distances(queries, self.pivots)
        for low in range(0, len(queries), QUERIES_AT_ONCE):
            part = slice(low, low + QUERIES_AT_ONCE)
            apart = np.zeros((len(queries[part]), len(self.rows)))
            for to_query, to_row in zip(distances[:, part], self.distances):
                np.maximum(apart, np.abs(to_query[:, None] - to_row), out=apart)
            total = squares[part, None] + self.squares
            bounds = (total - apart**2) / 2 + 1e-9 * total  # the last term covers rounding
            for query_id, query, bound in zip(query_ids[part].tolist(), queries[part], bounds):
                yield from ((query_id, vec_id, -score) for score, vec_id in self.nearest(query_id, query, bound, k))


def largest_products(table: DataFrame, is_query: Column, scale: float = 256, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product with each query.

    Components become floor(scale * x), so scores are whole numbers; they must
    fit 64 bits.  Queries are the rows for which ``is_query``, an expression on
    the id, holds; every row but the query itself is a candidate.  Of equal
    scores the smaller id comes first.

    Rows without an id or vector, and vectors that hold NULL, NaN or infinite
    components, take no part.  Rows with one id count once.  Shorter vectors end
    in zeros.  Other columns are ignored, and an empty table gives no rows.
    """
    spark = table.sparkSession
    vectors = written(whole_vectors(table, scale, vec_id, vector), "whole-vectors")
    pivots, n = choose_pivots(vectors), vectors.count()
    blocks = max(-(-n // BLOCK_VECTORS), min(shuffle_partitions(spark), -(-n // LEAST_VECTORS)), 1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, ids, packed, held = None, [], [], None
        for batch in batches:
            for (number, queries), rows in batch.groupby(["block", "is_query"]):
                if number != block:
                    block, ids, packed, held = number, [], [], None
                if not queries:
                    ids += rows["vec_id"].tolist()
                    packed += rows["v"].tolist()
                elif ids:
                    held = held or PivotTable(np.array(ids), packed, pivots)
                    found = held.search(rows["vec_id"].to_numpy(), _matrix(rows["v"]), k)
                    yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    candidates = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_query"), "vec_id", "v")
    queries = vectors.withColumnRenamed("vec_id", vec_id).filter(is_query).withColumnRenamed(vec_id, "vec_id")
    queries = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query"), "vec_id", "v")
    dealt = candidates.unionByName(queries).repartitionById(blocks, "block").sortWithinPartitions("block", "is_query")
    found = dealt.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
