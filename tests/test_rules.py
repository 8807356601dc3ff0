"""Covering rules: a planted list, and counts and accuracy on cases."""

import itertools

from pyspark.sql import functions as F

from sparkmine.operators import rules as rules_module
from sparkmine.operators.rules import first_rule, fit_rules
from sparkmine.sources.tables import CASE_NOMINAL, CASE_NUMERIC, labelled_cases


def test_planted_rules_are_found(spark):
    rows = [(c, float(x), "bad" if c == "red" and x > 6 or c == "blue" and x <= 1 else "good") for c, x, _ in itertools.product(("red", "blue", "green", None), range(10), range(5))]
    df = spark.createDataFrame([*rows, ("red", None, "good"), ("red", 9.0, None)], "colour string, x double, kind string")
    rules = fit_rules(df, "kind", ["x"], ["colour"])
    assert {(frozenset(map(str, r.conditions)), r.predicted, r.n, r.correct) for r in rules} == {
        (frozenset({"colour = red", "x > 6.0"}), "bad", 15, 15), (frozenset({"colour = blue", "x <= 1.0"}), "bad", 10, 10), (frozenset(), "good", 176, 176),
    }
    assert fit_rules(df.limit(0), "kind", ["x"], ["colour"]) == []


def test_rules_that_begin_alike_share_their_jobs(spark, monkeypatch):
    monkeypatch.setattr(rules_module, "RULES_BETWEEN_CUTS", 3)
    rows = [(side, f"colour {c:02}", "bad" if side == "left" and c % 2 else "good") for side, c, _ in itertools.product(("left", "right"), range(24), range(40))]
    df, found = spark.createDataFrame(rows, "side string, colour string, kind string"), []
    for group, limits in (("one task", {}), ("every step", {"task_rows": 0})):
        spark.sparkContext.setJobGroup(group, group)
        found.append(fit_rules(df, "kind", [], ["side", "colour"], **limits))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found[0] == found[1]
    assert {(frozenset(map(str, r.conditions)), r.n, r.correct) for r in found[0][:-1]} == {(frozenset({"side = left", f"colour = colour {c:02}"}), 40, 40) for c in range(1, 24, 2)}
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("one task")) < 20


def test_rules_cover_all_cases_and_hold_on_unseen_ones(spark, sf_mid):
    rows = labelled_cases(spark, sf_mid).withColumn("seen", F.pmod(F.xxhash64("case_id"), F.lit(4)) > 0)
    rules = fit_rules(rows.filter("seen"), "outcome", CASE_NUMERIC, CASE_NOMINAL)
    placed = rows.withColumn("rule", first_rule(rules)).groupBy("seen", "rule").pivot("outcome", ["good", "bad"]).count().na.fill(0).collect()
    assert all(r.n >= 2 for r in rules[:-1]) and rules[-1].conditions == ()
    found = {r.rule: (r.good + r.bad, r[rules[r.rule].predicted]) for r in placed if r.seen}
    assert found == {i: (r.n, r.correct) for i, r in enumerate(rules) if r.n}
    seen, unseen = ([r for r in placed if r.seen == s] for s in (True, False))
    right, majority = lambda part: sum(r[rules[r.rule].predicted] for r in part), lambda part: sum(r.good for r in part)
    assert right(seen) >= majority(seen) + 0.02 * sum(r.good + r.bad for r in seen)
    assert right(unseen) >= majority(unseen)
