"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Two fingerprints within distance r have a common point within r/2 of both, so
every fingerprint emits all variants within half the radius and fingerprints
that meet on a variant are linked ("meeting in the middle").  A 64-bit
fingerprint has 2,081 variants within two bits.  Instead of sending each of
them through the shuffle, variants are dealt to cells by a linear code: the
cell of ``f ^ flips`` is ``code(f) ^ code(flips)``, so a cell that receives a
fingerprint can list exactly those of its variants that fall into the cell.
Each variant is still made once, in one place, and meets all its equals there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import prepare_text_session, word_bounds
from sparkmine.operators.components import connected_components, local_roots
from sparkmine.session import cut_lineage, prepare_session

SHINGLE_SEED = 42
# Variants that one cell of the variant space should hold, and the fewest cells (as a power of two).
CELL_VARIANTS = 1 << 26
LEAST_CELL_BITS = 6
# A task works through its cell in eight parts (as a power of two), which keeps its arrays small.
_PART_BITS = 3
_CHUNK = 1 << 16
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    A-Z count as a-z.  A bit is set if it is set in more than half of the
    shingles' XXH64 values, repeats included.  Texts with fewer words than a
    shingle count as one shingle; texts without words (and NULL) give 0.
    """
    if not text:
        return 0
    data = b" ".join(text.encode("utf-8", "surrogatepass").translate(_LOWER).split())
    if not data:
        return 0
    start, end = word_bounds(np.frombuffer(data, np.uint8))
    if len(start) > shingle_words:
        start, end = start[: len(start) - shingle_words + 1], end[shingle_words - 1:]
    else:
        start, end = start[:1], end[-1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, len(start), _CHUNK):
        s, e = start[i: i + _CHUNK].tolist(), end[i: i + _CHUNK].tolist()
        hashes = np.array([digest(data[x:y], SHINGLE_SEED) for x, y in zip(s, e)], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(start), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4, name: str = "fingerprint") -> DataFrame:
    """Adds the SimHash of ``text`` as a signed 64-bit column ``name``."""
    prepare_text_session(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, fingerprints(F.col(text)))


@lru_cache(maxsize=4)
def _flips_by_code(radius: int, bits: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The code of every bit, and the flips of up to ``radius`` bits listed by their code."""
    code = np.random.default_rng(7).permutation(max(64, 1 << bits))[:64].astype(np.uint64) & np.uint64((1 << bits) - 1)
    masks, codes = [0], [0]
    for size in range(1, radius + 1):
        for places in combinations(range(64), size):
            masks.append(sum(1 << p for p in places))
            codes.append(int(np.bitwise_xor.reduce(code[list(places)])))
    masks, codes = np.array(masks, dtype=np.uint64), np.array(codes, dtype=np.int64)
    return code, {int(c): masks[codes == c] for c in np.unique(codes)}


def _codes(prints: np.ndarray, code: np.ndarray) -> np.ndarray:
    out = np.zeros(len(prints), dtype=np.uint64)
    for place in range(64):
        out ^= code[place] * (prints >> np.uint64(place) & np.uint64(1))
    return out.astype(np.int64)


def _meeting(prints: np.ndarray, cell: int, max_bits: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links between fingerprints that share a variant of this cell: each to the first on the variant."""
    radius = max_bits // 2
    code, flips = _flips_by_code(radius, bits)
    own = _codes(prints, code) ^ cell
    groups = [(prints[own == c], flips[c]) for c in np.unique(own).tolist() if c in flips]
    if not groups:
        return prints[:0], prints[:0]
    variants = np.sort(np.concatenate([(f[:, None] ^ m[None, :]).ravel() for f, m in groups]))
    shared = np.unique(variants[1:][variants[1:] == variants[:-1]])
    if not len(shared):
        return prints[:0], prints[:0]
    at, who = [], []
    for f, m in groups:
        v = f[:, None] ^ m[None, :]
        place = np.minimum(np.searchsorted(shared, v), len(shared) - 1)
        row, _ = hit = np.nonzero(shared[place] == v)
        at.append(place[hit])
        who.append(f[row])
    at, who = np.concatenate(at), np.concatenate(who)
    order = np.lexsort((who, at))
    at, who = at[order], who[order]
    first = np.concatenate([[True], at[1:] != at[:-1]])
    head = who[first][np.cumsum(first) - 1]
    linked = (head != who) & (np.bitwise_count(head ^ who) <= max_bits)
    return head[linked], who[linked]


def link_fingerprints(prints: DataFrame, name: str, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect every group of fingerprints chained by distances of ``max_bits`` or less.

    ``prints`` holds 64-bit fingerprints, repeats allowed.  Within a cell only
    links that connect something new are kept, so a group of thousands of
    near copies gives thousands of links, not millions.
    """
    prepare_session(prints.sparkSession)
    distinct = cut_lineage(prints.select(F.col(name).alias("f")).filter("f is not null").distinct())
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be an even number of at least 0")
    radius = max_bits // 2
    per_print = sum(math.comb(64, k) for k in range(radius + 1))
    bits = max(LEAST_CELL_BITS, math.ceil(math.log2(max(1, distinct.count() * per_print / CELL_VARIANTS))))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code, flips = _flips_by_code(radius, bits + _PART_BITS)
        cells = np.unique(np.array(list(flips), dtype=np.int64) >> _PART_BITS)
        for pdf in batches:
            f = pdf["f"].to_numpy().astype(np.int64).view(np.uint64)
            for part in np.array_split(f, max(1, len(f) * len(cells) // (1 << 22))):
                to = ((_codes(part, code) >> _PART_BITS)[:, None] ^ cells[None, :]).ravel()
                order = np.argsort(to, kind="stable")
                who = np.repeat(part, len(cells))[order]
                cut = np.flatnonzero(np.diff(to[order])) + 1
                heads = to[order][np.concatenate([[0], cut]).astype(int)] if len(to) else []
                yield pd.DataFrame({"cell": heads, "block": [x.tobytes() for x in np.split(who, cut)] if len(to) else []})

    def meet(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        f = np.unique(np.concatenate([np.frombuffer(b, np.uint64) for b in pdf["block"]]))
        parts = [_meeting(f, int(key[0]) << _PART_BITS | part, max_bits, bits + _PART_BITS) for part in range(1 << _PART_BITS)]
        a, b = (np.concatenate(side) for side in zip(*parts))
        node, root = local_roots(a.view(np.int64), b.view(np.int64)) if len(a) else (a, b)
        return pd.DataFrame({"a": node.astype(np.int64), "b": root.astype(np.int64)})

    blocks = distinct.mapInPandas(deal, "cell long, block binary")
    return blocks.groupBy("cell").applyInPandas(meet, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest doc_id
    that can be reached over links of ``max_bits`` (an even number) or fewer
    differing bits.  NULL, empty and blank texts have fingerprint 0 and are
    linked like any other.  Repeated rows give repeated results; rows without
    a doc_id get the group of their fingerprint.
    """
    rows = cut_lineage(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words=shingle_words).select("doc_id", "fingerprint"))
    # Written out first, so that no task keeps the workers of two Python steps at once.
    groups = connected_components(cut_lineage(link_fingerprints(rows, "fingerprint", max_bits)), "a", "b")
    least = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    grouped = least.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = cut_lineage(grouped.join(grouped.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("fingerprint", "component_id"))
    return rows.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
