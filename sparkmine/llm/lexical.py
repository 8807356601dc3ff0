"""Ranked search for the documents that use the terms of a text, by a tree of documents.

Documents are reduced to the terms that occur in any of the texts searched for,
common terms first.  Sorted in that order, documents with the same beginning lie
together and form a trie of shared paths.  Every node knows the largest number
of occurrences of each term below it and the smallest length factor, which
bounds every score below it.  A depth-first walk leaves out, item by item, the
branches that cannot reach the item's best documents so far.  Every task walks
its own trees; the best of all tasks are merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heapreplace
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from sparkmine.llm.terms import term_table, terms
from sparkmine.llm.words import held, prepare_text_session
from sparkmine.session import written

# Terms of the items searched for in one pass over the documents, about; what a task holds grows with this number alone.
TERMS_AT_ONCE = 20_000
# Documents in one tree, and below a node that is not divided further.
TREE_DOCS, LEAF_DOCS = 4_096, 32
# Shares of a term's weight are whole parts of this number over 1,000.
SCORE_SCALE = 1_000_000_000


class _Items:
    """The terms of all items of a pass, as places in one list of terms sorted from common to rare."""

    def __init__(self, weights: tuple[tuple[int, int, int], ...], k: int):
        item, self.term, self.weight = np.array(sorted(weights), dtype=np.int64).T
        self.ids, self.first = np.unique(item, return_index=True)
        self.size, self.width, self.k = np.diff(np.append(self.first, len(item))), int(self.term.max()) + 1, k

    def sums(self, parts: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Weighted sums of ``parts`` (a row of term scores for every document) for the active items."""
        size = self.size[active]
        ends = np.cumsum(size)
        cells = np.arange(ends[-1]) + np.repeat(self.first[active] - ends + size, size)
        return np.add.reduceat(parts[:, self.term[cells]] * self.weight[cells], ends - size, axis=1)


def _term_scores(tf: np.ndarray, m) -> np.ndarray:
    """What a term's weight is multiplied by: more for more occurrences, less for a longer document."""
    return SCORE_SCALE * tf // (1000 * tf + 8 * m)


class _Tree:
    """Documents as a trie, searched for all items at once."""

    def __init__(self, docs: pd.DataFrame, items: _Items, best: list[list[tuple[int, int]]]):
        self.items, self.best = items, best
        order = sorted((np.asarray(t, dtype=">u4").tobytes(), i) for i, t in enumerate(docs["terms"]))
        self.paths, rows = [path for path, _ in order], [i for _, i in order]
        self.tf = [docs["tf"].iat[i] for i in rows]
        self.ids, self.m = docs["doc_id"].to_numpy()[rows], docs["m"].to_numpy()[rows]

    def dense(self, low: int, high: int) -> np.ndarray:
        """Occurrences of every term in the documents from ``low`` to ``high``."""
        tf = np.zeros((high - low, self.items.width), dtype=np.int64)
        for row, path, n in zip(tf, self.paths[low:high], self.tf[low:high]):
            row[np.frombuffer(path, dtype=">u4")] = n
        return tf

    def node(self, low: int, high: int, depth: int = 0) -> tuple:
        """``low, high, largest tf of every term, smallest m, children`` of the documents that share ``depth`` bytes of their path."""
        depth = len(commonprefix([self.paths[low][depth:], self.paths[high - 1][depth:]])) // 4 * 4 + depth
        if high - low <= LEAF_DOCS or len(self.paths[high - 1]) == depth:
            most = np.zeros(self.items.width, dtype=np.int64)
            for path, n in zip(self.paths[low:high], self.tf[low:high]):
                at = np.frombuffer(path, dtype=">u4")
                most[at] = np.maximum(most[at], n)
            return low, high, most, self.m[low:high].min(), ()
        steps = [path[depth: depth + 4] for path in self.paths[low:high]]
        cuts = [low, *(low + i for i in range(1, len(steps)) if steps[i] != steps[i - 1]), high]
        # Small neighbours share a node, as a node of their own would save no work.
        merged = [low]
        for a, b in zip(cuts, cuts[1:]):
            if b - merged[-1] > LEAF_DOCS and a > merged[-1]:
                merged.append(a)
        children = [self.node(a, b, depth) for a, b in zip(merged, [*merged[1:], high])]
        return low, high, np.max([c[2] for c in children], axis=0), min(c[3] for c in children), children

    def search(self, node: tuple, active: np.ndarray) -> None:
        """Adds the documents below ``node`` that belong to the best of an active item."""
        low, high, most, m, children = node
        bound = self.items.sums(_term_scores(most[None], m), active)[0]
        # A full list is only beaten by its last score or more; an open one by any score above 0.
        least = np.array([self.best[i][0][0] if len(self.best[i]) == self.items.k else 1 for i in active.tolist()])
        active = active[bound >= least]
        if not len(active):
            return
        for child in children:
            self.search(child, active)
        if not children:
            for start in range(low, high, LEAF_DOCS):
                stop = min(start + LEAF_DOCS, high)
                self.score(active, start, stop)

    def score(self, active: np.ndarray, low: int, high: int) -> None:
        scores = self.items.sums(_term_scores(self.dense(low, high), self.m[low:high, None]), active)
        least = np.array([self.best[i][0][0] if len(self.best[i]) == self.items.k else 1 for i in active.tolist()])
        for d, a in zip(*np.nonzero(scores >= least)):
            found, entry = self.best[active[a]], (int(scores[d, a]), -int(self.ids[low + d]))
            if len(found) < self.items.k:
                heappush(found, entry)
            elif entry > found[0]:
                heapreplace(found, entry)


def _restricted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, tf``: every document's number of terms, and its counts of those in the vocabulary."""
    table = term_table(digits=True)

    @F.pandas_udf("n long, terms array<int>, tf array<long>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = terms(text, table)
            known = Counter(filter(vocabulary.__contains__, found))
            rows.append((len(found), [vocabulary[t] for t in known], list(known.values())))
        return pd.DataFrame(rows, columns=["n", "terms", "tf"])

    return docs.select("doc_id", count("text").alias("counted")).select("doc_id", "counted.*").filter("n > 0")


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items and their sets of terms, a bounded number at a time."""
    table = term_table(digits=True)

    @F.pandas_udf("array<binary>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(terms(t, table))) for t in texts], dtype=object)

    terms_of = items.filter("item_id is not null").select("item_id", F.explode(split("text")).alias("term"))
    block, size = [], 0
    for row in terms_of.groupBy("item_id").agg(F.collect_set("term").alias("terms")).toLocalIterator():
        block.append(row)
        size += len(row["terms"])
        if size >= TERMS_AT_ONCE:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item's terms best.

    ``docs`` has columns ``doc_id, text`` and ``items`` has ``item_id, text``;
    others are ignored.  A document's score sums, over the different terms of
    the item, the term's weight times a share that rises with its occurrences
    and falls with the document's length; all arithmetic is on whole numbers.
    Only scores above 0 are returned, equal ones by ascending id.

    NULL and empty texts match nothing.  Documents without an id count in the
    statistics but are not returned, items without an id are left out, and rows
    of one item_id form one item.  Repeated documents count as often as they occur.
    """
    spark = docs.sparkSession
    prepare_text_session(spark)
    found = None
    for block in _blocks(items):
        part = _search_block(docs, block, k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, block: list[Row], k: int) -> DataFrame:
    """The best documents of every task for some items."""
    names = sorted({bytes(t) for row in block for t in row["terms"]})
    place = {t: i for i, t in enumerate(names)}
    counted = written(_restricted(docs, place), "item-terms")
    whole = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms"))
    df = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weights = df.crossJoin(F.broadcast(whole)).select("term", "df", F.floor(1000 * F.log((2 * F.col("docs") + 2) / (2 * F.col("df") + 1))).alias("weight"))
    known = {r["term"]: (r["weight"], r["df"]) for r in weights.collect()}  # at most the terms of a block of items
    by_use = {t: i for i, t in enumerate(sorted(known, key=lambda t: (-known[t][1], t)))}
    cells = tuple((row["item_id"], by_use[place[bytes(t)]], known[place[bytes(t)]][0]) for row in block for t in row["terms"] if place[bytes(t)] in by_use)
    n_docs, n_terms = whole.first()
    ranks = np.array([by_use.get(i, 0) for i in range(len(names))])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = held(_Items, cells, k)
        best: list[list[tuple[int, int]]] = [[] for _ in items.ids]
        for batch in batches:
            pairs = [sorted(zip(ranks[t].tolist(), tf.tolist())) for t, tf in zip(batch["terms"], batch["tf"])]
            batch["terms"], batch["tf"] = [[t for t, _ in p] for p in pairs], [[n for _, n in p] for p in pairs]
            for start in range(0, len(batch), TREE_DOCS):
                tree = _Tree(batch[start: start + TREE_DOCS], items, best)
                tree.search(tree.node(0, len(tree.paths)), np.arange(len(items.ids)))
        yield pd.DataFrame([(int(i), -d, s) for i, found in zip(items.ids, best) for s, d in found], columns=["item_id", "doc_id", "score"])

    if not cells:
        return docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    share = F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms}L")
    return counted.filter("doc_id is not null and size(terms) > 0").select("doc_id", share.alias("m"), "terms", "tf").mapInPandas(search, "item_id long, doc_id long, score long")
