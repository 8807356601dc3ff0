"""Decision tables against a plain search over small rows."""

import random
from collections import Counter, defaultdict

from sparkmine.operators.decision_table import decision_table


def _search(rows, columns):
    labels = Counter(r[-1] for r in rows)
    majority = min(labels, key=lambda v: (-labels[v], v))

    def right(chosen):
        groups = defaultdict(Counter)
        for r in rows:
            groups[tuple(r[columns.index(c)] for c in chosen)][r[-1]] += 1
        total = 0
        for r in rows:
            others = groups[tuple(r[columns.index(c)] for c in chosen)] - Counter([r[-1]])
            top = [v for v, n in others.items() if n == max(others.values())]
            total += (top[0] if len(top) == 1 else majority) == r[-1]
        return total

    chosen, best = [], right([])
    while len(chosen) < len(columns):
        score, name = min((-right([*chosen, c]), c) for c in columns if c not in chosen)
        if -score <= best:
            break
        chosen, best = [*chosen, name], -score
    return sorted(chosen), best / len(rows)


def test_same_table_as_a_plain_search(spark):
    draw = random.Random(4)
    for labels in ("xy", "xyz"):
        rows = []
        for _ in range(300):
            a, b, c = draw.choice("pq"), draw.choice(["1", "2", "3", "missing"]), draw.choice("uvw")
            truth = labels[(a == "p") ^ (b in "12")] if draw.random() < 0.8 else draw.choice(labels)
            rows.append((a, b, c, truth))
        table = spark.createDataFrame([(a, None if b == "missing" else int(b), c, y) for a, b, c, y in rows] + [("p", 1, "u", None)], "a string, b int, c string, y string")
        got = decision_table(table, ["a", "b", "c"], "y").collect()
        chosen, accuracy = _search(rows, ["a", "b", "c"])
        assert all(r.attributes == chosen and abs(r.accuracy - accuracy) < 1e-12 for r in got)
        places = ["abc".index(c) for c in chosen]
        assert {tuple(r["values"]): r.n for r in got} == Counter(tuple(r[i] for i in places) for r in rows)


def test_no_column_helps_and_no_rows(spark):
    rows = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x")], "k string, y string")
    only = decision_table(rows, ["k"], "y").collect()
    assert [(r.attributes, r["values"], r.predicted, r.n, r.accuracy) for r in only] == [([], [], "x", 3, 1.0)]
    assert decision_table(rows.limit(0), ["k"], "y").count() == 0
