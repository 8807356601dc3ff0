"""Removal of word passages that an earlier document already holds.

A window of consecutive words counts as repeated if the same words also start
somewhere in a document with a smaller id.  Counting every window exactly would
shuffle the corpus many times over, so a count-min sketch comes first: each
window is represented by the smallest hash among its half-length word runs
(equal windows have equal representatives), tasks count representatives in
sparse sketch rows, and the merged rows overestimate how many documents hold a
window.  Only windows estimated at two documents or more are grouped exactly,
by a 128-bit hash, so no repeated window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import GAP_PATTERN, WORD_PATTERN, prepare_text_session, word_bounds
from sparkmine.session import broadcast_if_small, cut_lineage, written

# Cells in each row of the sketch; a row is stored sparsely, so its width costs nothing.
SKETCH_CELLS = 1 << 40
_SLICE = 1 << 18
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, size=64 * 256, dtype=np.uint64)
_LANES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def _mix(a: np.ndarray, b: np.ndarray, lane: np.uint64) -> np.ndarray:
    x = (a * lane) ^ (b + (a >> np.uint64(31)))
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, made from random values of each byte at its place."""
    out = np.empty(len(start), dtype=np.uint64)
    cuts = np.unique(np.searchsorted(start, np.arange(0, len(data) + _SLICE, _SLICE)))
    for i, j in zip(cuts[:-1], cuts[1:]):
        size = end[i:j] - start[i:j]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(first, size)
        value = _BYTE_VALUES[(place & 63) << 8 | data[place + np.repeat(start[i:j], size)]]
        if size.max() > 64:
            value = value * ((place >> 6) * 2 + 1).astype(np.uint64)
        out[i:j] = _mix(np.add.reduceat(value, first), size.astype(np.uint64), _LANES[0])
    return out


def _run_hashes(words: np.ndarray, length: int, lane: np.uint64) -> np.ndarray:
    """The hash of every run of ``length`` words, by joining runs of doubling length."""
    n, out, covered, part, size = len(words) - length + 1, None, 0, words, 1
    while True:
        if length & size:
            piece = part[covered: covered + n]
            out = piece if out is None else _mix(out, piece, lane)
            covered += size
        if covered == length:
            return out
        part = _mix(part[:-size], part[size:], lane)
        size *= 2


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class _Windows:
    """All windows of a few texts: their text, first word, representative and (on demand) hash."""

    def __init__(self, texts: list[str | None], length: int):
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b" ".join(raw), np.uint8)
        start, end = word_bounds(data)
        text_end = np.cumsum([len(r) + 1 for r in raw])
        owner = np.searchsorted(text_end, start, side="right")
        self.length, self.words = length, None
        self.text = self.first = np.zeros(0, dtype=np.int64)
        self.key = np.zeros(0, dtype=np.uint64)
        if len(start) < length:
            return
        self.inside = owner[: len(start) - length + 1] == owner[length - 1:]
        if not self.inside.any():
            return
        self.words = _word_hashes(data, start, end)
        half = (length + 1) // 2
        self.key = _sliding_min(_run_hashes(self.words, half, _LANES[0]), length - half + 1)[self.inside]
        self.text = owner[: len(self.inside)][self.inside]
        self.first = np.flatnonzero(self.inside) - np.searchsorted(owner, self.text)

    def hashes(self, lane: int) -> np.ndarray:
        return self.key if self.words is None else _run_hashes(self.words, self.length, _LANES[lane])[self.inside]


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about a quarter of a megabyte each, so that arrays stay small."""
    begin, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= _SLICE:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def _repeated_windows(distinct: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """``mark, doc_id, starts``: first words of the windows that a document with a smaller id holds too."""
    keys = distinct.select("mark", F.explode("keys").alias("key"))
    for seed in (1, 2):
        # One row of the sketch: partial counts per task, merged by the shuffle.
        cell = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(SKETCH_CELLS))
        counts = distinct.select(F.explode("keys").alias("key")).groupBy(cell.alias("cell")).count()
        keys = keys.join(counts.filter("count >= 2").select("cell"), cell == F.col("cell"), "left_semi")
    likely = keys.groupBy("mark").agg(F.collect_list("key").alias("keys")).join(distinct.select("mark", "doc_id"), "mark")

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, wanted = pdf["text"].tolist(), pdf["keys"].tolist()
            for i, j in _slices(texts):
                w = _Windows(texts[i:j], window)
                if not len(w.key):
                    continue
                likely_here = np.unique(np.concatenate([np.asarray(k, dtype=np.int64) for k in wanted[i:j]])).view(np.uint64)
                keep = np.isin(w.key, likely_here)
                yield pd.DataFrame({
                    "h1": w.hashes(0)[keep].view(np.int64), "h2": w.hashes(1)[keep].view(np.int64),
                    "doc_id": pdf["doc_id"].to_numpy()[i:j][w.text[keep]], "start": w.first[keep].astype(np.int32),
                    "mark": pdf["mark"].to_numpy()[i:j][w.text[keep]],
                })

    likely = cut_lineage(likely)
    found = texts.select(F.xxhash64("digest").alias("mark"), "doc_id", "text").join(broadcast_if_small(likely.select("mark", "doc_id")), ["mark", "doc_id"], "left_semi")
    found = found.join(likely, ["mark", "doc_id"])
    windows = written(found.mapInPandas(emit, "h1 long, h2 long, doc_id long, start int, mark long"), "windows")
    # Written out before the join, so that a window found in very many documents can be split over tasks there.
    first = cut_lineage(windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id"))
    later = windows.join(first, ["h1", "h2"]).filter("doc_id > first_id")
    return later.groupBy("mark", "doc_id").agg(F.collect_list("start").alias("starts"))


def _kept_words(text: str, starts: np.ndarray, window: int) -> str:
    """The words of ``text`` outside all windows that begin at ``starts``, joined by spaces."""
    words = text.encode("utf-8", "surrogatepass").split()
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.asarray(starts) + window, -1)
    return b" ".join([w for w, c in zip(words, np.cumsum(edge[:-1]).tolist()) if not c]).decode("utf-8", "surrogatepass")


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """``docs`` without the words that lie in a window which also starts in a document with a smaller id.

    Windows are judged on the input.  Texts that lose words come back with
    single spaces between the words left; others are unchanged.  ``n_words``
    and ``n_removed`` are added (columns of these names are replaced).  NULL
    texts have no words.  Rows that share an id never remove each other's
    words, and rows without an id neither lose nor remove any.
    """
    prepare_text_session(docs.sparkSession)

    @F.pandas_udf("array<long>")
    def representatives(texts: pd.Series) -> pd.Series:
        out, values = [], texts.tolist()
        for i, j in _slices(values):
            w = _Windows(values[i:j], window)
            cut = np.searchsorted(w.text, np.arange(1, j - i))
            out += [np.unique(k).view(np.int64) for k in np.split(w.key, cut)]
        return pd.Series(out, dtype=object)

    @F.pandas_udf("string")
    def without_windows(texts: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else _kept_words(t, s, window) for t, s in zip(texts, starts)], dtype=object)

    # Else a later filter on the number of words left would run the function a second time, in workers of its own.
    without_windows = without_windows.asNondeterministic()
    digest = F.md5(F.col(text))
    texts = docs.select(digest.alias("digest"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("text is not null and doc_id is not null")
    profiles = texts.select("digest", "doc_id", representatives("text").alias("keys"))
    distinct = cut_lineage(profiles.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"), F.count("*").alias("n")).filter("size(keys) > 0").withColumn("mark", F.xxhash64("digest")))
    repeated = _repeated_windows(distinct, texts, window)
    first = distinct.select("digest", "mark", F.col("doc_id").alias("first_id"), "n")
    first = cut_lineage(first.join(repeated.withColumnRenamed("doc_id", "first_id"), ["mark", "first_id"], "left").filter("n > 1 or starts is not null"))

    # Only texts that repeat something are shuffled; all others pass through.
    touched = broadcast_if_small(first.select("digest"))
    rows = docs.select(F.struct("*").alias("row"), digest.alias("digest"))
    old, n_words = F.col("row")[text], F.coalesce(F.regexp_count(F.col("row")[text], F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    copy = F.coalesce(F.col("row")[doc_id] > F.col("first_id"), F.lit(False))
    cut = without_windows(F.when(F.col("starts").isNotNull() & ~copy, old), F.when(~copy & (F.col("row")[doc_id] == F.col("first_id")), F.col("starts")))
    changed = rows.join(touched, "digest", "left_semi").join(first, "digest").select("row", n_words.alias("n_words"), F.when(copy, F.lit("")).otherwise(F.coalesce(cut, old)).alias("kept"))
    n_kept = F.coalesce(F.regexp_count("kept", F.lit(WORD_PATTERN)), F.lit(0))
    changed = changed.select("row", "kept", "n_words", (F.col("n_words") - n_kept).alias("n_removed"))
    unchanged = rows.join(touched, "digest", "left_anti").select("row", old.alias("kept"), n_words.alias("n_words"), F.lit(0).cast("long").alias("n_removed"))
    same = [F.col("kept").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return changed.unionByName(unchanged).select(*same, "n_words", "n_removed")


def single_spaced(text: str) -> F.Column:
    """A text's words joined by one space."""
    return F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), GAP_PATTERN, " "))
