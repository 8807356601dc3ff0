"""Toxicity scores from weak supervision.

Voters are words and word beginnings that labelled toxic texts use much more
often than clean ones.  A generative label model estimates how often each voter
fires in toxic and in clean texts and how voters depend on each other, so that
near-identical voters do not count twice.  Its posterior labels train a linear
classifier over the same patterns, which scores whole texts in one scan.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import held, prepare_text_session

# Labelled rows of each kind that a model is fitted on at most, and rounds after which its label model counts as failed.
SAMPLE_ROWS = {1: 3_000, 0: 9_000}
MOST_ROUNDS = 10_000
# A word beginning of these lengths may be a voter; so may a whole word, which is marked by length 0.
BEGINNINGS = (4, 5, 6)
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Patterns (text, whether it must be a whole word) with their weights, and the weight of no pattern."""

    patterns: tuple[tuple[str, bool], ...]
    weights: tuple[float, ...]
    base: float


def _patterns(text: str) -> set[tuple[str, bool]]:
    words = set(_LETTERS.findall(text.lower()))
    return {(w, True) for w in words} | {(w[:n], False) for w in words for n in BEGINNINGS if len(w) >= n}


def _scanner(patterns: tuple[tuple[str, bool], ...]) -> ahocorasick.Automaton:
    scanner, places = ahocorasick.Automaton(), {}
    for i, (pattern, whole) in enumerate(patterns):
        places.setdefault(pattern, []).append((i, whole))
    for pattern, found in places.items():
        scanner.add_word(pattern, (len(pattern), found))
    if places:
        scanner.make_automaton()
    return scanner


def fired(text: str | None, patterns: tuple[tuple[str, bool], ...]) -> set[int]:
    """Numbers of the patterns that occur in the text at the beginning of a word, or as a whole word."""
    text, hits = (text or "").lower(), set()
    if not text or not patterns:
        return hits
    for end, (length, found) in held(_scanner, patterns).iter(text):
        if end >= length and text[end - length].isalpha():
            continue
        inside = end + 1 < len(text) and text[end + 1].isalpha()
        hits.update(i for i, whole in found if not (whole and inside))
    return hits


def without_copies(texts: list[str]) -> list[int]:
    """Places of texts that share none of four min-hashes of three-word shingles with an earlier one.

    The words of a text with many near copies would otherwise look like words
    that its label depends on.
    """
    seen, kept = set(), []
    for i, text in enumerate(texts):
        words = text.split()
        shingles = np.array([crc32(" ".join(words[k: k + 3]).encode()) for k in range(max(1, len(words) - 2))], dtype=np.uint32)
        keys = {(k, int((shingles * np.uint32(odd)).min())) for k, odd in enumerate((1, 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))}
        if seen.isdisjoint(keys):
            kept.append(i)
        seen |= keys
    return kept


def find_voters(texts: list[str], labels: np.ndarray) -> tuple[tuple[str, bool], ...]:
    """Patterns that occur in toxic texts far more often than their share explains, strongest first."""
    toxic = Counter(p for t, y in zip(texts, labels) if y for p in _patterns(t))
    toxic = {p: n for p, n in toxic.items() if n >= 3}
    clean = Counter(p for t, y in zip(texts, labels) if not y for p in _patterns(t) if p in toxic)
    share, strength = min(max(float(labels.mean()), 1e-6), 0.5), {}
    for p, n in toxic.items():
        part = n / (n + clean[p])
        rest = (1 - part) * np.log((1 - part) / (1 - share)) if part < 1 else 0.0
        surprise = (n + clean[p]) * (part * np.log(part / share) + rest)
        # Among a million patterns, one in a hundred samples shows a surprise of 18 by chance.
        if part >= 0.8 and surprise >= 18:
            strength[p] = surprise
    return tuple(sorted(strength, key=lambda p: (-strength[p], p)))


def label_posteriors(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic, by a generative model of its votes fitted with expectation-maximisation.

    A voter that does not fire abstains.  Given the class, voters that fire
    together are correlated; each voter's evidence is divided by the sum of its
    squared correlations.  A fit whose beliefs do not settle raises an error.
    """
    belief = np.where(labels > 0, 0.95, 0.05)
    share = np.clip(labels.mean(), 0.001, 0.5)
    for _ in range(MOST_ROUNDS):
        in_toxic = (votes.T @ belief + 0.05) / (belief.sum() + 1)
        in_clean = (votes.T @ (1 - belief) + 0.005) / ((1 - belief).sum() + 1)
        rest = votes - belief[:, None] * in_toxic - (1 - belief)[:, None] * in_clean
        together = rest.T @ rest
        scale = np.sqrt(np.diag(together)) + 1e-12
        evidence = 1 / np.maximum(1, np.square(together / scale[:, None] / scale[None, :]).sum(axis=0))
        logit = np.log(share / (1 - share)) + votes @ (np.log(in_toxic / in_clean) * evidence)
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(new - belief).max() < 1e-4:
            return new
        belief = new
    raise RuntimeError(f"the label model did not settle within {MOST_ROUNDS} rounds")


def fit_linear(votes: np.ndarray, target: np.ndarray, ridge: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic classifier on fractional labels, both classes counting alike."""
    row, column = np.nonzero(votes)
    toxic = target > 0.5
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    w = np.zeros(votes.shape[1] + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, 1501):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], len(votes)) + w[-1], -30, 30)))
        error = (p - target) * weight
        slope = np.append(np.bincount(column, error[row], votes.shape[1]) + ridge * w[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (1 - step / 1501) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """A model from the labelled documents: at most ``SAMPLE_ROWS`` of each kind, chosen by a hash of their id.

    NULL labels and texts are left out.  Without toxic examples the model
    gives every text a score near 0.
    """
    known = labels.filter(F.col(toxic).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.max(toxic).cast("int").alias("y")).filter("id is not null")
    counts = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    chosen = known.filter(" or ".join(f"(y = {y} and pmod(xxhash64(id), {1 << 20}) < {int((1 << 20) * min(1.0, most / counts.get(y, 1)))})" for y, most in SAMPLE_ROWS.items()))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("text is not null").join(F.broadcast(chosen), "id").select("id", "text", "y").toPandas().sort_values(["id", "text"])
    texts, y = rows["text"].tolist(), rows["y"].to_numpy(dtype=np.int64)
    kept = without_copies(texts)
    texts, y = [texts[i] for i in kept], y[kept]
    voters = find_voters(texts, y) if len(y) else ()
    if not voters:
        return ToxicityModel((), (), -5.0)
    votes = np.zeros((len(texts), len(voters)), dtype=np.float32)
    for i, t in enumerate(texts):
        votes[i, list(fired(t, voters))] = 1
    weights, base = fit_linear(votes, label_posteriors(votes, y))
    return ToxicityModel(voters, tuple(map(float, weights)), base)


def toxicity_score(spark, model: ToxicityModel, text: str = "text") -> F.Column:
    """The score of a text column: 0 to 1, higher if toxic is likelier; NULL texts count as empty."""
    prepare_text_session(spark)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [model.base + sum(model.weights[i] for i in sorted(fired(t, model.patterns))) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30))))

    return score(F.col(text))
