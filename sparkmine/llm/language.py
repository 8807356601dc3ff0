"""Language identification by cross-parsing.

A text is cut into phrases, each the longest run of characters that also occurs
in a language's sample text; the language whose sample needs the fewest phrases
per character wins.  A suffix automaton of the sample finds the longest match
in one step per character.  Its steps are laid out as a table, so that many
stretches of text move through it at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.words import held, prepare_text_session
from sparkmine.session import cut_lineage

# Characters of sample text per language, and characters that are parsed side by side.
SAMPLE_CHARS = 24_000
_STRETCH, _SLICE = 256, 1 << 20
UNKNOWN = "und"


def _suffix_steps(codes: list[int], width: int) -> np.ndarray:
    """The suffix automaton of a code sequence: next state by state and code, -1 where there is none."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        now = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = now
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[p] + 1 == length[q]:
                link[now] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[now] = copy
        last = now
    table = np.full((len(steps), width), -1, dtype=np.int32)
    for state, to in enumerate(steps):
        table[state, list(to)] = list(to.values())
    return table


class CrossParser:
    """Counts the phrases of texts against the sample text of each language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        alphabet = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
        # Codes: 0 for runs of other characters, 1 for letters that no sample has, then the samples' letters; the last code pads.
        self.code = np.array([chr(i).isalpha() for i in range(0x110000)], dtype=np.int16)
        for i, c in enumerate(alphabet, 2):
            self.code[ord(c)] = i
            if len(c.upper()) == 1:
                self.code[ord(c.upper())] = i
        self.pad = len(alphabet) + 2
        self.tables = [self._table(self.encode(text)) for _, text in samples]

    def encode(self, text: str) -> np.ndarray:
        """Codes of a text, with every run of other characters as one."""
        codes = self.code[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        return codes[keep]

    def _table(self, codes: np.ndarray) -> np.ndarray:
        """Next state times two, plus one where a new phrase begins."""
        steps = _suffix_steps(codes.tolist(), self.pad + 1)
        table = np.where(steps >= 0, steps, np.maximum(steps[0], 0)) * 2 + (steps < 0)
        table[:, self.pad] = np.arange(len(table)) * 2
        return table.astype(np.int32).ravel()

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases per character, by text and language.

        Long texts are parsed in stretches side by side.  Each begins in the
        state that the stretch before it ends in: all start as if a text began,
        and those that should have started otherwise are parsed again until
        none is left.  Phrases soon end at the same places, so that is rare
        after the first time.
        """
        stretches = [max(1, -(-len(t) // _STRETCH)) for t in texts]
        lanes = np.full((sum(stretches), _STRETCH), self.pad, dtype=np.int32)
        flat, at = lanes.ravel(), np.cumsum([0, *stretches])
        for t, a in zip(texts, at):
            flat[a * _STRETCH: a * _STRETCH + len(t)] = t
        follows = np.ones(len(lanes), dtype=bool)
        follows[at[:-1]] = False
        out = np.empty((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            start, end, count = (np.zeros(len(lanes), dtype=np.int32) for _ in range(3))
            again = np.arange(len(lanes))
            while len(again):
                state, new = start[again], np.zeros(len(again), dtype=np.int32)
                for codes in np.ascontiguousarray(lanes[again].T):
                    state = table[(state >> 1) * np.int32(self.pad + 1) + codes]
                    new += state & 1
                end[again], count[again] = state & ~1, new
                due = np.where(follows, np.roll(end, 1), 0)
                again = np.flatnonzero(due != start)
                start = due
            out[:, k] = (np.add.reduceat(count, at[:-1]) + 1) / np.maximum(1, [len(t) for t in texts])
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text, and how much fewer phrases it needs than the runner-up (0 to 1)."""
        names, scores, batch, size = [], [], [], 0
        for i, text in enumerate(texts):
            batch.append(self.encode(text or ""))
            size += len(batch[-1])
            if size < _SLICE and i + 1 < len(texts):
                continue
            need = self.phrases(batch)
            for codes, row in zip(batch, need):
                if not (codes > 0).any() or not self.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(np.argmin(row))
                names.append(self.languages[best])
                scores.append(1.0 if len(row) == 1 else float(1 - row[best] / np.delete(row, best).min()))
            batch, size = [], 0
        return names, scores


def language_samples(docs: DataFrame, text: str = "text", language: str = "lang", chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """About ``chars`` characters of labelled text per language, from distinct texts in the order of a hash.

    Of each text the first ``chars`` characters count.  Every language that has
    a labelled text with a letter is in the result.
    """
    known = docs.select(F.col(language).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text rlike '\\\\p{L}'")
    known = known.withColumn("text", F.substring("text", 1, chars)).withColumn("order", F.xxhash64("text"))
    distinct = cut_lineage(known.groupBy("lang", "order").agg(F.max(F.length("text")).alias("size")))
    sizes = distinct.groupBy("lang").agg(F.sum("size").alias("total"), F.min("order").alias("first"))
    # Keep the first text and a share of each language that holds several times the characters wanted, then whole texts up to the bound.
    share = (F.pmod("order", F.lit(1 << 52)) <= F.lit(float(1 << 52)) * F.lit(20.0 * chars) / F.col("total")) | (F.col("order") == F.col("first"))
    so_far = F.sum("size").over(Window.partitionBy("lang").orderBy("order").rowsBetween(Window.unboundedPreceding, -1))
    chosen = distinct.join(F.broadcast(sizes), "lang").filter(share).withColumn("so_far", so_far).filter(F.coalesce("so_far", F.lit(0)) < chars)
    picked = known.join(F.broadcast(chosen.select("lang", "order")), ["lang", "order"]).groupBy("lang", "order").agg(F.min("text").alias("text"))
    texts: dict[str, list[str]] = {}
    for row in picked.orderBy("lang", "order").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return tuple((name, " ".join(parts)[: 2 * chars]) for name, parts in sorted(texts.items()))


def with_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``.  NULL texts and texts without a letter are ``und`` with score 0.

    Of languages that need equally many phrases the first in order wins.
    """
    prepare_text_session(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names, scores = held(CrossParser, samples).predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", identify(text)).select(*kept, "_found.lang_pred", "_found.score")
