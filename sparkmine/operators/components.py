"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage, prepare_session


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the edges (a, b) that is not the smallest of its component, and that smallest node."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[: len(a)], place[len(a):]
    label = np.arange(len(nodes))
    while True:
        low, high = np.minimum(label[left], label[right]), np.maximum(label[left], label[right])
        open_edges = low != high
        if not open_edges.any():
            break
        np.minimum.at(label, high[open_edges], low[open_edges])
        while (label[label] != label).any():
            label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        if len(pdf):
            node, root = local_roots(pdf["u"].to_numpy(), pdf["v"].to_numpy())
            yield pd.DataFrame({"u": node, "v": root})


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component``: the smallest node reachable, for every node that has an edge to another.

    Edges are first contracted inside each batch, then alternate between
    linking larger neighbours to the smallest neighbour and linking smaller
    ones to it until every component is a star around its smallest node.  The
    rounds grow with the logarithm of the longest path, not with its length,
    and run until nothing changes.  NULL ends and loops are no edges.
    """
    prepare_session(edges.sparkSession)
    links = (
        edges.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v"))
        .filter("u is not null and v is not null and u != v")
        .mapInPandas(_contract, "u long, v long")
        .distinct()
    )
    links = cut_lineage(links)
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least.hint("merge"), "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.u", "e.v").filter("u != v").distinct()
        links = cut_lineage(small)
