"""Exact neighbour joins without unbounded cross products.

* ``radius_join`` -- all pairs within eps: rows are placed in grid cells of
  side eps on up to three columns, the right side is replicated into the 3^g
  neighbouring cells, and an equi-join on the cell key is followed by the
  exact distance test on all columns.
* ``knn_join`` -- the k nearest right rows of every left row.  Space is cut
  into blocks that hold about equally many right rows.  The k-th distance in a
  row's own block bounds how far its neighbours can be, and only the blocks
  that reach into that distance are searched.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage, prepare_session, shuffle_partitions

# Right rows that a block is meant to hold, rows that place the cuts between blocks, and left rows compared at once.
BLOCK_ROWS, CUT_SAMPLE, AT_ONCE = 1_000, 100_000, 64


def _dist(cols: Sequence[str], lp: str, rp: str) -> Column:
    s = F.lit(0.0)
    for c in cols:
        d = F.col(f"{lp}{c}") - F.col(f"{rp}{c}")
        s = s + d * d
    return F.sqrt(s)


def _cells(df: DataFrame, grid: Sequence[str], eps: float, prefix: str) -> DataFrame:
    return df.withColumns({f"_g{i}": F.floor(F.col(f"{prefix}{c}") / F.lit(eps)).cast("long") for i, c in enumerate(grid)})


def radius_join(
    left: DataFrame,
    right: DataFrame,
    id_col: str,
    cols: Sequence[str],
    eps: float,
    grid_dims: int = 3,
    left_keeps: Sequence[str] = (),
    right_keeps: Sequence[str] = (),
) -> DataFrame:
    """Pairs (left_id, right_id, distance) with Euclidean distance <= eps.

    Self pairs are included when both sides hold the same row.  Columns named
    in ``left_keeps`` and ``right_keeps`` come along, so that pairs can be
    summed up where they are found; their names must differ between the sides.
    """
    grid = list(cols)[:grid_dims]
    lsel = left.select(F.col(id_col).alias("left_id"), *left_keeps, *[F.col(c).alias(f"l_{c}") for c in cols])
    rsel = right.select(F.col(id_col).alias("right_id"), *right_keeps, *[F.col(c).alias(f"r_{c}") for c in cols])
    lsel = _cells(lsel, grid, eps, "l_")
    rsel = _cells(rsel, grid, eps, "r_")
    offsets = [list(o) for o in itertools.product([-1, 0, 1], repeat=len(grid))]
    off_arr = F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])
    rsel = rsel.withColumn("_off", F.explode(off_arr)).withColumns(
        {f"_g{i}": F.col(f"_g{i}") + F.element_at("_off", i + 1) for i in range(len(grid))}
    ).drop("_off")
    keys = [f"_g{i}" for i in range(len(grid))]
    pairs = lsel.join(rsel, on=keys, how="inner")
    pairs = pairs.withColumn("distance", _dist(cols, "l_", "r_")).filter(F.col("distance") <= F.lit(eps))
    return pairs.select("left_id", "right_id", "distance", *left_keeps, *right_keeps)


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("left_id").orderBy("distance", "right_id")
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


class Blocks:
    """Space cut in two again and again, each time at the median of the widest column."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, inside = depth, [sample]
        self.axes, self.cuts = np.zeros(2**depth - 1, dtype=int), np.zeros(2**depth - 1)
        for i in range(2**depth - 1):
            rows, inside[i] = inside[i], None
            if len(rows):
                self.axes[i] = rows.var(axis=0).argmax()
                values = rows[:, self.axes[i]]
                self.cuts[i] = min(np.median(values), values[values < values.max()].max(initial=-np.inf))
            above = rows[:, self.axes[i]] > self.cuts[i]
            inside += [rows[~above], rows[above]]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The number of the block that each point lies in."""
        at = np.zeros(len(points), dtype=int)
        for _ in range(self.depth):
            at = 2 * at + 1 + (points[np.arange(len(points)), self.axes[at]] > self.cuts[at])
        return at - (2**self.depth - 1)


def _root_of_squares(gaps: Iterator[np.ndarray]) -> np.ndarray:
    return np.sqrt(sum(g * g for g in gaps))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    return _root_of_squares(x[:, None] - y for x, y in zip(a.T, b.T))


def _reached(points: np.ndarray, bound: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point and a box (``low`` to ``high``) that is no farther from it than its bound."""
    near = np.flatnonzero(((low <= (points + bound[:, None]).max(axis=0)) & (high >= (points - bound[:, None]).min(axis=0))).all(axis=1))
    apart = _root_of_squares(np.maximum(np.maximum(l - x[:, None], x[:, None] - h), 0.0) for x, l, h in zip(points.T, low[near].T, high[near].T))
    row, box = np.nonzero(apart <= bound[:, None])
    return row, near[box]


def _meetings(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """The right rows of a block with a few of the left rows that search it, again and again."""
    block, held = None, []
    for batch in batches:
        for (number, searches), rows in batch.groupby(["block", "searches"]):
            if number != block:
                block, held = number, [rows.iloc[:0]]
            if not searches:
                held.append(rows)
                continue
            held = [pd.concat(held)] if len(held) > 1 else held
            for i in range(0, len(rows), AT_ONCE):
                yield held[0], rows.iloc[i: i + AT_ONCE]


def knn_join(
    left: DataFrame,
    right: DataFrame,
    id_col: str,
    cols: Sequence[str],
    k: int,
    exclude_self: bool = True,
    broadcast_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(left_id, rank, right_id, distance): the k nearest right rows per left row.

    Ties in distance go to the lower right id.  With ``exclude_self`` a row is
    never its own neighbour (rows with equal values are still distinct).  About
    ``broadcast_rows`` right rows at a time are sent to the left rows near them.
    """
    spark, cols = left.sparkSession, list(cols)
    prepare_session(spark)
    doubles = [F.col(c).cast("double").alias(c) for c in cols]
    left = left.select(F.col(id_col).alias("id"), *doubles).filter("id is not null")
    # Of right rows with equal values only the lowest ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy(*cols).orderBy("id"))
    right = right.select(F.col(id_col).alias("id"), *doubles).filter("id is not null").withColumn("copy", copy)
    right = cut_lineage(right.filter(F.col("copy") <= k + 1).drop("copy"))
    n_left, n_right = left.count(), right.count()
    sample = right.filter(F.pmod(F.xxhash64(*cols), F.lit(n_right // CUT_SAMPLE + 1)) == 0).select(*cols).toArrow()
    sample = np.column_stack([c.to_numpy() for c in sample.columns])
    blocks = Blocks(sample, max(0, ceil(log2(max(1, min(n_right / broadcast_rows, len(sample) / 8))))))

    @F.pandas_udf("int")
    def block_of(*values: pd.Series) -> pd.Series:
        return pd.Series(blocks.of(np.column_stack(values)))

    right = cut_lineage(right.withColumn("box", block_of(*cols)))
    box = right.groupBy("box").agg(F.count("*"), *[F.min(c) for c in cols], *[F.max(c) for c in cols]).orderBy("box").collect()
    box = np.array([list(r) for r in box], dtype=float).reshape(-1, 2 + 2 * len(cols))
    number, size, low, high = box[:, 0].astype(int), box[:, 1], box[:, 2: 2 + len(cols)], box[:, 2 + len(cols):]
    # Where left rows are many, several tasks hold the same block and share them.
    shares = max(1, n_left // max(n_right, 10 * BLOCK_ROWS))

    def meet(searching: DataFrame) -> DataFrame:
        share = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
        held = right.withColumn("share", share).withColumn("bound", F.lit(0.0)).withColumn("searches", F.lit(False))
        searching = searching.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int")).withColumn("searches", F.lit(True))
        both = held.unionByName(searching).withColumn("block", F.col("box").cast("long") * shares + F.col("share")).drop("box", "share")
        tasks = min(len(number) * shares, shuffle_partitions(spark)) or 1
        return both.repartition(tasks, "block").sortWithinPartitions("block", "searches")

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = k if exclude_self else k - 1
        for held, rows in _meetings(batches):
            points = rows[cols].to_numpy()
            if len(held) > last:
                reach = np.partition(distances(points, held[cols].to_numpy()), last, axis=1)[:, last]
            else:  # as far as the farthest corner of a block that holds enough
                full = size > last
                corner = _root_of_squares(np.maximum(np.abs(x[:, None] - l), np.abs(x[:, None] - h)) for x, l, h in zip(points.T, low[full].T, high[full].T))
                reach = corner.min(axis=1, initial=np.inf)
            row, at = _reached(points, reach, low, high)
            yield rows.iloc[row][["id", *cols]].assign(bound=reach[row], box=number[at])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held, rows in _meetings(batches):
            apart, left_ids, right_ids = distances(rows[cols].to_numpy(), held[cols].to_numpy()), rows["id"].to_numpy(), held["id"].to_numpy()
            row, at = np.nonzero(apart <= rows["bound"].to_numpy()[:, None])
            if exclude_self:
                other = left_ids[row] != right_ids[at]
                row, at = row[other], at[other]
            order = np.lexsort((right_ids[at], apart[row, at], row))
            row, at = row[order], at[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, at = row[best], at[best]
            yield pd.DataFrame({"left_id": left_ids[row], "right_id": right_ids[at], "distance": apart[row, at]})

    kind = {name: df.schema["id"].dataType.simpleString() for name, df in (("left", left), ("right", right))}
    values = ", ".join(f"`{c}` double" for c in cols)
    own = left.withColumn("box", block_of(*cols)).withColumn("bound", F.lit(0.0))
    visits = meet(own).mapInPandas(bound, f"id {kind['left']}, {values}, bound double, box int")
    pairs = meet(visits).mapInPandas(search, f"left_id {kind['left']}, right_id {kind['right']}, distance double")
    return _top_k(pairs, k).select("left_id", "rank", "right_id", "distance")
