"""Bayes models against direct counting, and wavelets against their inverse."""

import math
import random
from collections import defaultdict

import pytest

from sparkmine.operators.bayes import class_probabilities, count_pairs, dependence_tree, probability_tables
from sparkmine.operators.wavelet import haar_coefficients
from sparkmine.plans import case_bayes
from sparkmine.sources.tables import cases

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows():
    """``b`` mostly repeats ``a`` and ``c`` mostly repeats ``b``; some rows have no label."""
    draw = random.Random(2)
    out = []
    for i in range(300):
        a = draw.choice("xyz")
        b = a if draw.random() < 0.8 else draw.choice("xyz")
        c = b if draw.random() < 0.8 else draw.choice("xyzw")
        out.append((i, draw.choice(["good", "good", "bad", None]) if a != "x" else "bad", a, b, c))
    return out


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "id int, kind string, a string, b string, c string").repartition(4)


def test_averaged_models_equal_direct_counting(spark, rows, table):
    shares, classes = class_probabilities(table, "kind", NAMES)
    new = [(1, "x", "y", "z"), (2, "new", "y", "w"), (3, "new", "new", "new")]
    got = {r.id: dict(zip(classes, r.p)) for r in spark.createDataFrame(new, "id int, a string, b string, c string").select("id", shares.alias("p")).collect()}
    known = [(r[1], r[2:]) for r in rows if r[1]]
    n = lambda kind, **at: sum(k == kind and all(v["abc".index(name)] == x for name, x in at.items()) for k, v in known)
    size = {name: len({v[i] for _, v in known}) for i, name in enumerate(NAMES)}
    for i, *values in new:
        x, score = dict(zip(NAMES, values)), {}
        for c in ("bad", "good"):
            lead = [a for a in NAMES if any(v["abc".index(a)] == x[a] for _, v in known)]
            score[c] = sum(
                (n(c, **{a: x[a]}) + 1) / (len(known) + 2 * size[a])
                * math.prod((n(c, **{a: x[a], b: x[b]}) + 1) / (n(c, **{a: x[a]}) + size[b]) for b in NAMES if b != a)
                for a in lead
            ) if lead else n(c) / len(known)
        assert got[i]["bad"] == pytest.approx(score["bad"] / sum(score.values()), rel=1e-12)


def test_planted_tree_is_recovered(rows, table):
    assert dependence_tree(count_pairs(table, "kind", NAMES), "a") == {"a": None, "b": "a", "c": "b"}
    got = {(r.attribute, r.parent_value, r.outcome, r.value): r.probability for r in probability_tables(table, "kind", NAMES, "a").collect()}
    n = sum(r[1:] == ("good", "y", "y", "y") or r[1] == "good" and r[3] == r[4] == "y" for r in rows)
    assert got["c", "y", "good", "y"] == pytest.approx((n + 0.5) / (sum(r[1] == "good" and r[3] == "y" for r in rows) + 2))
    sums = defaultdict(float)
    for (attribute, parent_value, outcome, _), p in got.items():
        sums[attribute, parent_value, outcome] += p
    assert all(s == pytest.approx(1) for s in sums.values()) and len(got) == 2 * (3 + 9 + 12)
    assert probability_tables(table.limit(0), "kind", NAMES, "a").count() == 0


def test_every_case_is_scored(spark, sf_small):
    got = case_bayes.averaged_bayes_scores(spark, sf_small).collect()
    assert len({r.case_id for r in got}) == len(got) == cases(spark, sf_small).count()
    assert all(0 < r.p_bad < 1 and (r.predicted == "bad") == (r.p_bad > 0.5) for r in got)
    tables = case_bayes.bayes_network(spark, sf_small)
    assert tables.select("attribute").distinct().count() == 9 and tables.filter("parent = ''").select("attribute").distinct().collect()[0][0] == "age"


def inverse(coefficients):
    """The series that (level, block) coefficients came from."""
    top = max(level for level, _ in coefficients)
    sums = [coefficients[0, 0] * math.sqrt(2**top)]
    for level in range(top, 0, -1):
        apart = [coefficients.get((level, block), 0.0) * 2 ** (level / 2) for block in range(len(sums))]
        sums = [half for s, d in zip(sums, apart) for half in ((s + d) / 2, (s - d) / 2)]
    return sums


def test_long_and_short_series_come_back(spark):
    draw = random.Random(1)
    series = {"long": [draw.gauss(1e3, 1) for _ in range(9_000)], "one": [7.5], "two": [1.0, 4.0], "three": [1.0, 2.0, 4.0]}
    rows = [(name, i, x) for name, values in series.items() for i, x in enumerate(values)]
    got = defaultdict(dict)
    for r in haar_coefficients(spark.createDataFrame(rows, "name string, at int, x double").repartition(5), "name", ["at"], "x").collect():
        assert (r.level, r.block) not in got[r.name]
        got[r.name][r.level, r.block] = r.coefficient
    assert got["two"] == {(0, 0): pytest.approx(5 / math.sqrt(2)), (1, 0): pytest.approx(-3 / math.sqrt(2))}
    for name, values in series.items():
        back = inverse(got[name])
        assert back[: len(values)] == pytest.approx(values) and back[len(values):] == pytest.approx([0.0] * (len(back) - len(values)), abs=1e-8)
        assert all(block << level < len(values) for level, block in got[name])
