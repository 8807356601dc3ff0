"""Ordered rules that each cover rows the earlier ones left.

A rule grows by one condition at a time.  Every step needs the class counts of
all values of all attributes among the rows that the rule still covers.  Rows
are reduced to places in domains and between cut points first, and equal rows
are counted once.  All tasks together count what many rows need.  As soon as a
rule covers few different rows, one task goes on with those, and also finds the
rules after it for as long as they begin with the same conditions.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.trees import GrowthRule, coded_rows
from sparkmine.session import cut_lineage


@dataclass(frozen=True)
class Condition:
    """``attribute = value``, ``attribute <= value`` or ``attribute > value``; never true for a missing value."""

    attribute: str
    relation: str
    value: str | float

    def __str__(self) -> str:
        return f"{self.attribute} {self.relation} {self.value if isinstance(self.value, str) else repr(self.value)}"

    def holds(self) -> Column:
        column = F.col(self.attribute)
        found = column == self.value if self.relation == "=" else (column <= self.value if self.relation == "<=" else column > self.value) & ~F.isnan(column)
        return F.coalesce(found, F.lit(False))


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    predicted: str
    n: int
    correct: int


def first_rule(rules: Sequence[Rule]) -> Column:
    """The place, from 0, of the first rule whose conditions all hold for a row."""
    found = F.lit(len(rules) - 1)
    for i in range(len(rules) - 2, -1, -1):
        found = F.when(reduce(and_, (c.holds() for c in rules[i].conditions)), i).otherwise(found)
    return found


# After so many rules the rows that they cover are no longer carried along.
RULES_BETWEEN_CUTS = 100


@dataclass
class _Step:
    """The rows that meet the conditions so far, as counts by cell: a line for each class and one for different rows.

    Every value of an attribute has a cell of its own, the first one of an
    attribute is for missing values.  Cell 0 counts all rows.  ``rows`` are
    their places if this task holds them.
    """

    condition: tuple[int, str, int] | None
    counts: np.ndarray | None = None
    rows: np.ndarray | None = None


def _holds(places: np.ndarray, relation: str, place: int) -> np.ndarray:
    return places == place if relation == "=" else places > place if relation == ">" else (places >= 0) & (places <= place)


def _meeting(codes: np.ndarray, conditions: Sequence[tuple[int, str, int]], rows: np.ndarray) -> np.ndarray:
    """Those of some rows that meet all conditions."""
    for attribute, relation, place in conditions:
        rows = rows[_holds(codes[attribute][rows], relation, place)]
    return rows


@dataclass
class _Rows:
    """Some coded rows: places by attribute, classes and how often each row occurs."""

    codes: np.ndarray
    labels: np.ndarray
    n: np.ndarray

    @classmethod
    def unpack(cls, batches, attributes: int, kind: str) -> _Rows:
        parts = [(np.frombuffer(c, kind).reshape(attributes, -1), np.frombuffer(m, np.int64).reshape(2, -1)) for b in batches for c, m in zip(b["codes"], b["counts"])]
        codes, counts = (np.concatenate(p, axis=1) for p in zip(*parts)) if parts else (np.zeros((attributes, 0), kind), np.zeros((2, 0), np.int64))
        return cls(codes, *counts.copy())

    def pack(self, rows: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"codes": [self.codes[:, rows].tobytes()], "counts": [np.stack([self.labels[rows], self.n[rows]]).tobytes()]})

    def left(self, conditions: Sequence[tuple], gone: Sequence[Sequence[tuple]]) -> np.ndarray:
        """The rows that meet the conditions and that no rule in ``gone`` covers."""
        rows = _meeting(self.codes, conditions, np.arange(len(self.n)))
        free = np.ones(len(self.n), bool)
        for rule in gone:
            free[_meeting(self.codes, rule, rows)] = False
        return rows[free[rows]]

    def count(self, rows: np.ndarray, starts: np.ndarray, classes: int, different: bool = True) -> np.ndarray:
        width, n = int(starts[-1]), self.n[rows].astype(float)
        first, out = self.labels[rows] * width, np.zeros((classes + 1, width))
        for cells in (np.zeros(len(rows), np.int64), *(codes[rows] + (start + 1) for codes, start in zip(self.codes, starts))):
            out[:-1] += np.bincount(first + cells, n, minlength=width * classes).reshape(classes, width)
            if different:
                out[-1] += np.bincount(cells, minlength=width)
        return out.astype(np.int64)


def _best_condition(counts: np.ndarray, starts: np.ndarray, numeric: int, target: int, min_rows: int) -> tuple[float, tuple[int, str, int], int, int] | None:
    """``gain, condition, n, positives`` of the condition that tells most about the class and covers enough rows but not all."""
    n, positives = counts[:-1].sum(axis=0), counts[target]
    before, best = np.log2(positives[0] / n[0]), None
    for attribute, (start, end) in enumerate(zip(starts[:-1] + 1, starts[1:])):
        places = np.flatnonzero(n[start:end])
        rows, hits = n[start:end][places], positives[start:end][places]
        relations = np.full(len(places), "=")
        if attribute < numeric and len(places):
            below, hits_below = rows.cumsum(), hits.cumsum()
            rows, hits = np.append(below[:-1], below[-1] - below[:-1]), np.append(hits_below[:-1], hits_below[-1] - hits_below[:-1])
            places, relations = np.tile(places[:-1], 2), np.repeat(["<=", ">"], len(places) - 1)
        fits = np.flatnonzero((rows >= min_rows) & (rows < n[0]) & (hits > 0))
        if len(fits):
            gains = hits[fits] * (np.log2(hits[fits] / rows[fits]) - before)
            i = fits[len(gains) - 1 - gains[::-1].argmax()]
            if best is None or gains.max() > best[0]:
                best = float(gains.max()), (attribute, str(relations[i]), int(places[i])), int(rows[i]), int(hits[i])
    return best if best and best[0] > 1e-9 else None


@dataclass
class _Learner:
    """Finds rules from counted steps; ``path`` has those of the latest rule, which the next one often shares."""

    starts: np.ndarray
    numeric: int
    estimate: GrowthRule
    path: list[_Step]

    def counted(self, step: _Step, held: _Rows | None) -> bool:
        if step.counts is None and step.rows is not None:
            # Different rows matter only to steps too large for a task; there they may be counted too high.
            step.counts = held.count(step.rows, self.starts, len(self.path[0].counts) - 1, different=False)
        return step.counts is not None

    def narrow(self, step: _Step, condition: tuple[int, str, int], held: _Rows | None) -> _Step:
        rows = None if step.rows is None else _meeting(held.codes, [condition], step.rows[held.n[step.rows] > 0])
        return _Step(condition, None, rows)

    def different_rows(self, at: int) -> int:
        """How many different rows a step has at most, by the counts of the one before."""
        attribute, relation, place = self.path[at].condition
        start, end = self.starts[attribute] + 1, self.starts[attribute + 1]
        return int(self.path[at - 1].counts[-1, start:end][_holds(np.arange(end - start), relation, place)].sum())

    def rules(self, target: int, held: _Rows | None = None) -> tuple[list[tuple], int | None]:
        """``conditions, class, n, correct`` of the next rules for a class, and the step that must be counted elsewhere to go on.

        There is no such step once the class has all its rules.
        """
        path, found = self.path, []
        while True:
            covers, best = [], (0.0, 0)
            left = path[0].counts[:-1, 0]
            n, positives = int(left.sum()), int(left[target])
            # No later condition promises more than the rows of the class that are still covered.
            while 0 < positives < n and best[0] < (positives if self.estimate.confidence <= 0.5 else n):
                at = len(covers)
                if not self.counted(path[at], held):
                    return found, at
                chosen = _best_condition(path[at].counts, self.starts, self.numeric, target, self.estimate.min_rows)
                if chosen is None:
                    break
                _, condition, n, positives = chosen
                if len(path) == at + 1 or path[at + 1].condition != condition:
                    path[at + 1:] = [self.narrow(path[at], condition, held)]
                covers.append((n, positives))
                # Where the rule errs, the last rule would have been right.
                promise = n - 2 * self.estimate.expected_errors(np.array([n - positives, positives])) if 2 * positives > n else 0.0
                best = max(best, (promise, -len(covers)))
            if best[0] <= 0:
                return found, None
            kept = -best[1]
            if not self.counted(path[kept], held):
                return found, kept
            found.append(([step.condition for step in path[1:kept + 1]], target, *covers[kept - 1]))
            for step in path[:kept]:
                step.counts = step.counts - path[kept].counts
            if path[kept].rows is not None:
                held.n[path[kept].rows] = 0
            del path[kept:]


def fit_rules(df: DataFrame, label: str, numeric: Sequence[str], nominal: Sequence[str], min_rows: int = 2, confidence: float = 0.01, cuts: int = 64, task_rows: int = 500_000) -> list[Rule]:
    """Rules in the order in which they apply; the last has no conditions.

    Rules predict classes from rare to common; the commonest class is left to
    the last rule.  A rule gets the condition that tells most about its class,
    then the next, until it covers that class alone.  It keeps as many of them
    as promise the most correct predictions beyond those of the last rule.  The
    promise is pessimistic: with a chance of ``confidence`` the rule errs more
    often.  A rule that promises nothing ends the rules for its class.  Rows
    without a label are left out.  Rules that begin alike are found in one task
    once they cover at most ``task_rows`` different rows, of some 20 bytes each.
    """
    rows, points, domains, classes = coded_rows(df, label, numeric, nominal, cuts, F.lit(0))
    if not classes:
        return []
    names, many = [*points, *domains], len(classes)
    widths = [*(len(p) + 1 for p in points.values()), *map(len, domains.values())]
    starts, kind = np.cumsum([1, *(w + 1 for w in widths)]), np.min_scalar_type(-max(widths, default=1) - 1).str
    packed = "codes binary, counts binary"

    def pack(batches):
        for b in batches:
            if len(b):
                codes = np.stack(b["codes"].to_numpy()).astype(kind).T
                yield _Rows(codes, b["label"].to_numpy(np.int64), b["n"].to_numpy(np.int64)).pack(np.arange(len(b)))

    def remaining(conditions: list, gone: list) -> DataFrame:
        def keep(batches):
            held = _Rows.unpack(batches, len(names), kind)
            yield held.pack(held.left(conditions, gone))

        return blocks.mapInPandas(keep, packed)

    def count(conditions: list, gone: list) -> np.ndarray:
        def add(batches):
            held = _Rows.unpack(batches, len(names), kind)
            yield pd.DataFrame({"counts": [held.count(held.left(conditions, gone), starts, many).tobytes()]})

        parts = blocks.mapInPandas(add, "counts binary").collect()
        return sum(np.frombuffer(r["counts"], np.int64) for r in parts).reshape(many + 1, -1)

    def go_on(learner: _Learner, target: int, at: int, conditions: list, gone: list) -> tuple[list, int | None, list[_Step]]:
        """The next rules, found by one task that holds the rows of a step."""
        def find(batches):
            held = _Rows.unpack(batches, len(names), kind)
            learner.path[at].rows = np.arange(len(held.n))
            found, wanted = learner.rules(target, held)
            yield pd.DataFrame({"found": [pickle.dumps((found, wanted, [_Step(s.condition, s.counts) for s in learner.path]))]})

        return pickle.loads(remaining(conditions, gone).repartition(1).mapInPandas(find, "found binary").collect()[0]["found"])

    spread = rows.select("codes", "label", "n").repartition(rows.sparkSession.sparkContext.defaultParallelism)
    blocks = cut_lineage(spread.mapInPandas(pack, packed))
    learner = _Learner(starts, len(points), GrowthRule([], 2, min_rows, confidence), [_Step(None, count([], []))])
    totals, found, gone = learner.path[0].counts[:-1, 0], [], []
    *rare, default = sorted(np.flatnonzero(totals).tolist(), key=lambda c: (totals[c], -c))
    for target in rare:
        new, wanted = learner.rules(target)
        while wanted is not None:
            gone += [r[0] for r in new]
            found += new
            if len(gone) > RULES_BETWEEN_CUTS:
                blocks, gone = cut_lineage(remaining([], gone)), []
            conditions = [step.condition for step in learner.path[1:wanted + 1]]
            if learner.different_rows(wanted) <= task_rows:
                new, wanted, learner.path = go_on(learner, target, wanted, conditions, gone)
            else:
                learner.path[wanted].counts = count(conditions, gone)
                new, wanted = learner.rules(target)
        gone += [r[0] for r in new]
        found += new
    left = learner.path[0].counts[:-1, 0]
    rules = []
    for conditions, target, n, correct in [*found, ([], default, int(left.sum()), int(left[default]))]:
        # A later bound on the same side of an attribute is tighter and replaces the earlier one.
        tightest = {}
        for attribute, relation, place in conditions:
            name = names[attribute]
            tightest[name, relation] = Condition(name, relation, (points if attribute < len(points) else domains)[name][place])
        rules.append(Rule(tuple(tightest.values()), classes[target], n, correct))
    return rules
