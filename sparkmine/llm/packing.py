"""Packing tokenized documents into sequences of a fixed length with almost no gaps.

How well pieces fit together depends only on their lengths, and there are at
most as many lengths as a sequence has tokens.  The plan is therefore made on
the table of counts per length: for the longest length left, the gap is filled
exactly by one, two or three shorter pieces whose lengths add up to it, for as
many sequences as the counts allow at once.  What finds no exact complement is
packed best-fit, longest first.  The plan is a short list of ranges that tells
the n-th piece of every length its place; pieces are numbered within their
length on Spark.
"""

from __future__ import annotations

import struct
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from sparkmine.llm.words import held, prepare_text_session
from sparkmine.session import cut_lineage, prepare_session, written

# Lanes over which pieces of one length are numbered, so that a common length is no single task.
LANES = 64
# Distinct words a Python worker collects before it forgets those not met since the last time.
REMEMBERED_WORDS = 125_000
# Words of plain letters with marks behind them: letters and marks are encoded apart.
_PLAIN = regex.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*|()-]*)")

_AS_BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


class TextEncoder(dict):
    """Token ids of whole texts as bytes (little-endian, 32 bits each).

    Where white space always ends a token, ids are looked up word by word and
    frequent words are encoded once; other tokenizers get the whole text.
    """

    def __init__(self, definition: str):
        self._older: dict[bytes, bytes] = {}
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._by_word = all(self._fresh(a + gap + b) == self._fresh(a) + self._fresh(b) for gap in (" ", "\n", "\r\t") for a, b in (("is", "it"), ("Is", ","), ("7", "7")))
        self._by_part = self._by_word and all(self._fresh(a + b) == self._plain(a.lower()) + self._fresh(b) for a, b in (("Is", "."), ("Été", ",!"), ("Unwonted", ";")))

    def _fresh(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _plain(self, word: str) -> bytes:
        """Ids of a lower-case word of letters, straight from the merge table, which takes half the time."""
        ids = [t.id for t in self._model.tokenize(word if word.isascii() else _AS_BYTES.pre_tokenize_str(word)[0][0])]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._word(word.decode("utf-8"))
        self[word] = ids
        return ids

    def _word(self, text: str) -> bytes:
        part = _PLAIN.fullmatch(text) if self._by_part else None
        if part and (part[2] or part[1] != part[1].lower()):
            return self[part[1].lower().encode()] + (self[part[2].encode()] if part[2] else b"")
        return self._plain(text) if part else self._fresh(text)

    def encode(self, text: str) -> bytes:
        if not self._by_word:
            return self._fresh(text)
        if len(self) > REMEMBERED_WORDS:
            self._older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.encode("utf-8").split()))


def token_pieces(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", longest: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every text's tokens with ``end_id`` behind them.

    ``definition`` is the content of a ``tokenizers`` JSON file.  Only texts of
    more than ``longest`` tokens are cut, into pieces of that many; ``ids`` is
    binary, 32 bits a token.  NULL and empty texts give one piece that holds
    only ``end_id``.
    """
    prepare_text_session(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("array<binary>")
    def pieces(texts: pd.Series) -> pd.Series:
        encoder = held(TextEncoder, definition)
        ids = [encoder.encode(t or "") + end for t in texts]
        return pd.Series([[x[i: i + 4 * longest] for i in range(0, len(x), 4 * longest)] for x in ids], dtype=object)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(pieces(text)).alias("piece", "ids"))
    return rows.select("doc_id", "piece", (F.col("piece") * F.lit(longest)).cast("long").alias("start"), (F.length("ids") / 4).cast("long").alias("length"), "ids")


class _Lengths:
    """How many pieces of every length are left, and which lengths add up to a gap."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.capacity, self._pairs = capacity, None

    def take(self, lengths: tuple[int, ...]) -> int:
        """Takes ``lengths`` together as often as the counts allow."""
        times = min(int(self.left[x]) // n for x, n in Counter(lengths).items())
        if times:
            for x in lengths:
                self.left[x] -= times
            if not all(self.left[x] for x in lengths):
                self._pairs = None
        return times

    def _halves(self, total: int) -> Iterator[tuple[int, int]]:
        large = np.arange(total - 1, (total - 1) // 2, -1)
        yield from ((int(a), total - int(a)) for a in large[(self.left[large] > 0) & (self.left[total - large] > 0)])

    def fillings(self, gap: int) -> Iterator[tuple[int, ...]]:
        """One, two or three available lengths that add up to ``gap``, large ones first."""
        if self.left[gap]:
            yield (gap,)
        yield from self._halves(gap)
        if self._pairs is None:
            there = (self.left > 0).astype(np.float32)
            self._pairs = np.convolve(there, there)[: self.capacity + 1] > 0.5
        first = np.arange(gap - 2, 0, -1)
        for a in first[(self.left[first] > 0) & self._pairs[gap - first]].tolist():
            yield from ((a, *rest) for rest in self._halves(gap - a) if rest[0] <= a)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths go into a sequence together, and into how many sequences."""
    lengths, plan, rest = _Lengths(counts, capacity), [], []
    for length in range(capacity, 0, -1):
        while lengths.left[length]:
            if length == capacity:
                plan.append(((length,), lengths.take((length,))))
                continue
            found = next(((f, n) for f in lengths.fillings(capacity - length) if (n := lengths.take((length, *f)))), None)
            if found is None:
                rest.append((length, lengths.take((length,))))
            else:
                plan.append(((length, *found[0]), found[1]))
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length, n in rest:
        while n:
            gap = min((g for g, bins in open_bins.items() if bins and g >= length), default=None)
            if gap is None:
                gap, held, fit = capacity, (), min(capacity // length, n)
                used = n // fit
            else:
                (held, many), fit = open_bins[gap].pop(), 1
                used = min(n, many)
                if many > used:
                    open_bins[gap].append((held, many - used))
            open_bins[gap - fit * length].append((held + (length,) * fit, used))
            n -= fit * used
    return plan + [b for bins in open_bins.values() for b in bins]


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of at most ``capacity`` tokens.

    ``length`` must lie between 1 and ``capacity``.  Pieces of a sequence lie
    one behind the other from offset 0.  Repeated rows are packed as often as
    they occur.
    """
    prepare_session(pieces.sparkSession)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = written(pieces.select(F.struct(*columns).alias("row"), F.col("length").cast("int").alias("length"), F.pmod(F.xxhash64("doc_id", "piece"), F.lit(LANES)).cast("int").alias("lane")), "token-pieces")
    lanes = rows.groupBy("length", "lane").count()
    lanes = cut_lineage(lanes.select("length", "lane", (F.sum("count").over(Window.partitionBy("length").orderBy("lane")) - F.col("count")).alias("before"), "count"))
    counts = {r["length"]: r["n"] for r in lanes.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most `capacity` rows
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    slots, taken, base = [], Counter(), 0
    for lengths, n in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], base, offset))
            taken[length] += n
            offset += length
        base += n
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    heads = table[:, 0] << 48 | table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = table[np.searchsorted(heads, length.to_numpy().astype(np.int64) << 48 | number.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": at[:, 2] + number.to_numpy() - at[:, 1], "offset": at[:, 3]})

    within = F.row_number().over(Window.partitionBy("length", "lane").orderBy("row"))
    numbered = rows.withColumn("within", within).join(lanes.select("length", "lane", "before"), ["length", "lane"])
    return numbered.withColumn("at", place("length", F.col("before") + F.col("within") - 1)).select("row.*", "at.sequence_id", "at.offset")
