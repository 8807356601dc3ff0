"""Merge trees and neighbour-based attribute scores against direct computation."""

import random

import numpy as np
import pytest

from sparkmine.operators.hierarchy import LINKAGES, cut_tree, fit_hierarchy, merge_tree
from sparkmine.operators.relief import relief_scores
from sparkmine.plans import case_structure


def plain_distance(a, b, linkage):
    pairs = [np.linalg.norm(x - y) for x in a for y in b]
    if linkage == "ward":
        return np.sqrt(2 * len(a) * len(b) / (len(a) + len(b))) * np.linalg.norm(np.mean(a, axis=0) - np.mean(b, axis=0))
    return {"single": min, "complete": max, "average": np.mean}[linkage](pairs)


@pytest.mark.parametrize("linkage", LINKAGES)
def test_merges_equal_merging_by_definition(spark, linkage):
    draw = random.Random(4)
    rows = [(i, draw.random(), draw.random()) for i in range(30)]
    tree = fit_hierarchy(spark.createDataFrame(rows, "id int, x double, y double"), "id", ["x", "y"], linkage=linkage)
    assert len(tree.centres) == 30 and set(tree.sizes) == {1}
    groups = {i: [c] for i, c in enumerate(tree.centres)}
    for step, (left, right, distance, size) in enumerate(tree.merges):
        least = min((plain_distance(a, b, linkage), i, j) for i, a in groups.items() for j, b in groups.items() if i < j)
        assert distance == pytest.approx(least[0]) and (left, right) == least[1:]
        groups[30 + step] = groups.pop(left) + groups.pop(right)
        assert size == len(groups[30 + step])


def test_tree_is_cut_into_separate_groups(spark):
    rows = [(i, 10.0 * (i % 3) + 0.001 * i, 0.0) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, x double, y double")
    tree = fit_hierarchy(df, "id", ["x", "y"], micro_clusters=20)
    got = df.select("id", tree.cluster(3).alias("c")).collect()
    assert len({(r.id % 3, r.c) for r in got}) == 3 and {r.c for r in got} == {0, 1, 2}
    assert sum(tree.sizes) == 600 and cut_tree(4, merge_tree(np.eye(4), np.ones(4)), 9) == [0, 1, 2, 3]


def plain_relief(rows, k):
    """ReliefF by definition over complete and missing values scaled to 0 to 1."""
    def apart(a, b):
        if a is None and b is None:
            return 1.0
        known = b if a is None else a
        return abs(a - b) if a is not None and b is not None else max(known, 1 - known)
    shares = {c: sum(r[1] == c for r in rows) for c in {r[1] for r in rows}}
    scores = [0.0, 0.0]
    for i, own, *x in rows:
        for kind in shares:
            near = sorted((sum(map(apart, x, y)), j, y) for j, c, *y in rows if c == kind and j != i)[:k]
            weight = -1 if kind == own else shares[kind] / (len(rows) - shares[own])
            for a in range(2):
                scores[a] += weight * sum(apart(x[a], y[a]) for _, _, y in near) / len(near) / len(rows)
    return scores


def test_relief_scores_equal_direct_computation(spark):
    draw = random.Random(9)
    rows = [(0, "a", 0.0, 0.0), (1, "b", 1.0, 1.0)]
    for i in range(2, 90):
        kind = draw.choice("aabc")
        rows.append((i, kind, None if i % 17 == 0 else round("abc".index(kind) / 3 + draw.random() / 3, 3), None if i % 23 == 0 else round(draw.random(), 3)))
    df = spark.createDataFrame([*rows, (100, None, 0.5, 0.5)], "id int, kind string, x double, y double").repartition(5)
    got = {r.attribute: (r.score, r.rank) for r in relief_scores(df, "id", "kind", ["x", "y"], neighbours=4).collect()}
    x, y = plain_relief(rows, 4)
    assert got["x"] == (pytest.approx(x), 1) and got["y"] == (pytest.approx(y), 2)


def test_case_jobs_cover_complete_cases(spark, sf_small):
    clusters = case_structure.case_hierarchy_clusters(spark, sf_small).collect()
    merges = case_structure.case_merge_tree(spark, sf_small).collect()
    assert {r.cluster for r in clusters} == set(range(5)) and len({r.case_id for r in clusters}) == len(clusters) == merges[-1].cases
    assert [r.step for r in merges] == list(range(1, len(merges) + 1))
    assert [r.rank for r in case_structure.case_relief_ranking(spark, sf_small).collect()] == list(range(1, 8))
