"""Near-duplicate embeddings by spherical-cap filters.

Filter directions form random product codes: a direction joins one codeword
from each block of coordinates, so a hundred codewords span ten thousand
directions.  Several codes with rotations of their own even out how many
filters a vector passes.  A vector is listed under every direction whose inner
product with it exceeds a threshold; the list is decoded block by block,
dropping partial sums that can no longer reach it.  Two vectors a small angle
apart share at least one of their filters with near certainty, while strangers
rarely meet.  Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.special import beta_inc
from sparkmine.llm.vectors import as_matrix, packed_vectors
from sparkmine.operators.components import connected_components, local_roots
from sparkmine.session import cut_lineage

# Share of the pairs at exactly the least cosine that meet in a filter; closer pairs meet more surely.
RECALL = 0.9999
# Fewest and most independent codes, filters of each that a vector is expected to pass, and most codewords in a block.
CODES, MOST_CODES, FILTERS_PER_CODE = 16, 64, 4
_CODEWORDS = 1_000
# Members of a filter that are compared at once.
_PART = 1_024
# Rows that one group of filters is meant to hold.
_GROUP_ROWS = 20_000


@lru_cache(maxsize=MOST_CODES)
def _product_code(seed: int, width: int, blocks: int, words: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """A random rotation, the coordinates of each block and its codewords of length 1/sqrt(blocks)."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
    parts = np.array_split(np.arange(width), blocks)
    code = [random.standard_normal((words, len(p))) for p in parts]
    return rotation, parts, [c / np.linalg.norm(c, axis=1, keepdims=True) / np.sqrt(blocks) for c in code]


def passed_filters(units: np.ndarray, blocks: int, words: int, threshold: float, codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``units`` and numbers of all filter directions whose inner product exceeds the threshold."""
    rows, numbers = [], []
    for seed in range(codes):
        rotation, parts, code = _product_code(seed, units.shape[1], blocks, words)
        rotated = units @ rotation
        scores = [rotated[:, p] @ c.T for p, c in zip(parts, code)]
        reach = [*np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1], np.zeros(len(units))]
        row, number, total = np.arange(len(units)), np.full(len(units), seed, dtype=np.int64), np.zeros(len(units))
        for s, rest in zip(scores, reach[1:]):
            total = total[:, None] + s[row]
            at, word = np.nonzero(total + rest[row][:, None] > threshold)
            row, number, total = row[at], number[at] * words + word, total[at, word]
        rows.append(row)
        numbers.append(number)
    return np.concatenate(rows), np.concatenate(numbers)


def cap_threshold(share: float, width: int) -> float:
    """The inner product with a fixed direction that this share of all unit vectors of a width (2 or more) exceeds."""
    low, high = -1.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        tail = beta_inc((width - 1) / 2, 0.5, 1 - middle**2) / 2
        low, high = (middle, high) if (tail if middle > 0 else 1 - tail) > share else (low, middle)
    return low


def pairs_at(cosine: float, n: int, width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random pairs of unit vectors with this cosine, as the rows of two matrices."""
    a, b = np.random.default_rng(seed).standard_normal((2, n, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    return a, cosine * a + np.sqrt(max(0.0, 1 - cosine**2)) * b


def plan_filters(n: int, width: int, least: float) -> tuple[int, int, float, int]:
    """Blocks, codewords in each, threshold and number of codes for ``n`` vectors, so that ``RECALL`` holds.

    The codes are independent, so their number follows from how often a single
    one misses a pair at the least cosine, which is tried on random pairs.  If
    even the most codes are too few, there are fewer and wider filters.
    """
    a, b = pairs_at(least, 256, width, seed=0)
    directions = max(64, n) * FILTERS_PER_CODE / 8  # strangers per filter stay at eight
    while True:
        blocks = min(width, max(2, ceil(log(directions) / log(_CODEWORDS))))
        words = ceil(directions ** (1 / blocks))
        threshold = cap_threshold(min(1.0, FILTERS_PER_CODE / words**blocks), width)
        passed = [row * CODES * words**blocks + number for row, number in (passed_filters(x, blocks, words, threshold, CODES) for x in (a, b))]
        met = len(np.unique(np.intersect1d(*passed) // words**blocks)) / (len(a) * CODES)
        codes = max(CODES, ceil(log(1 - RECALL) / log(min(max(1 - met, 1e-9), 1 - 1e-9))))
        if codes <= MOST_CODES or directions <= FILTERS_PER_CODE:
            return blocks, words, threshold, min(codes, MOST_CODES)
        directions /= 2


def _compare(ids: np.ndarray, units: np.ndarray, filters: np.ndarray, seen: list[np.ndarray], side: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between members of one filter, each counted only at the first filter that both passed."""
    left, right = (np.flatnonzero(side != 1), np.flatnonzero(side != 0))
    a, b = np.nonzero(units[left] @ units[right].T >= least)
    a, b = left[a], right[b]
    keep = (ids[a] < ids[b]) | ((side[a] == 0) & (side[b] == 1))
    a, b = a[keep], b[keep]
    if not len(a):
        return a, b
    earlier = [s[: np.searchsorted(s, f)] for s, f in zip(seen, filters)]
    numbers = np.unique(np.concatenate(earlier))
    table = np.zeros((len(ids), len(numbers)), dtype=bool)
    for i, e in enumerate(earlier):
        table[i, np.searchsorted(numbers, e)] = True
    first = np.concatenate([~(table[a[i: i + 100_000]] & table[b[i: i + 100_000]]).any(axis=1) for i in range(0, len(a), 100_000)])
    return a[first], b[first]


def link_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``table``.

    Vectors link if their cosine is ``least`` or more.  ``n_links`` counts the
    other vectors linked directly and ``component_id`` is the smallest id that
    can be reached over links.  Vectors that are NULL, zero or hold NULL or
    non-finite components link with nothing.  Equal vectors are compared once
    and count as often as they occur; so do repeated rows.  A link at exactly
    the least cosine is found with probability ``RECALL``.
    """
    usable = cut_lineage(packed_vectors(table, vec_id, vector))
    distinct = cut_lineage(usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    n, width = distinct.agg(F.count("*"), F.max(F.length("v") / 8)).first()
    width = max(2, int(width or 0))
    blocks, words, threshold, codes = plan_filters(n, width, least)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for i in range(0, len(whole), 256):
                pdf = whole.iloc[i: i + 256]
                units = as_matrix(pdf["v"], width)
                units = units / np.abs(units).max(axis=1, keepdims=True)
                row, number = passed_filters(units / np.linalg.norm(units, axis=1, keepdims=True), blocks, words, threshold, codes)
                order = np.lexsort((number, row))
                row, number = row[order], number[order]
                passed = np.split(number, np.searchsorted(row, np.arange(1, len(pdf))))
                yield pd.DataFrame({"id": pdf["id"], "v": pdf["v"], "copies": pdf["copies"], "passed": passed})

    listed = cut_lineage(distinct.mapInPandas(decode, "id long, v binary, copies long, passed array<long>"))
    sizes = listed.select(F.explode("passed").alias("filter")).groupBy("filter").count().filter("count > 1")
    # These sides grow with the table.  Their size is underestimated, so without a hint they would pass through the driver.
    sizes, by_id = sizes.hint("merge"), listed.hint("merge")
    # A filter with many members is cut into parts, and every two parts are compared on their own.
    met = listed.select("id", F.explode("passed").alias("filter")).join(sizes, "filter")
    parts = F.ceil(F.col("count") / _PART).cast("int")
    met = met.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    side = F.when(low == high, F.lit(2)).otherwise((F.col("part") == high).cast("int"))
    met = met.select("id", "filter", low.alias("low"), high.alias("high"), side.alias("side"))
    groups = max(1, ceil(n * codes * FILTERS_PER_CODE / _GROUP_ROWS))

    def verify(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["filter", "low", "high", "id"])
        units = as_matrix(pdf["v"], width)
        units = units / np.abs(units).max(axis=1, keepdims=True)
        units = units / np.linalg.norm(units, axis=1, keepdims=True)
        ids, copies, filters, seen, sides = (pdf[c].to_numpy() for c in ("id", "copies", "filter", "passed", "side"))
        place = pdf[["filter", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
        out = []
        for i, j in zip([0, *cuts], [*cuts, len(pdf)]):
            if j - i > 1:
                a, b = _compare(ids[i:j], units[i:j], filters[i:j], seen[i:j], sides[i:j], least)
                if len(a):
                    node, root = local_roots(ids[i:j][a], ids[i:j][b])
                    links = np.bincount(a, copies[i:j][b], j - i) + np.bincount(b, copies[i:j][a], j - i)
                    out.append(pd.DataFrame({"id": ids[i:j], "links": links.astype(np.int64)}).merge(pd.DataFrame({"id": node, "root": root}), on="id", how="left"))
        found = pd.concat(out) if out else pd.DataFrame({"id": [], "links": [], "root": []})
        return found.assign(root=found["root"].fillna(found["id"]).astype("int64"))

    members = met.join(by_id, "id").withColumn("group", F.pmod(F.xxhash64("filter", "low", "high"), F.lit(groups)))
    found = cut_lineage(members.groupBy("group").applyInPandas(verify, "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(found, "id", "root")
    classes = distinct.join(links.hint("merge"), "id", "left").join(reached.hint("merge"), F.col("id") == F.col("node"), "left")
    classes = classes.select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = usable.join(classes.hint("merge"), "v").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    rows = table.select(F.col(vec_id).alias("vec_id")).join(linked.hint("merge"), "vec_id", "left")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
