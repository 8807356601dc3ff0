"""Model trees, locally weighted regressions and learning from labelled bags."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.operators.bags import item_scores
from sparkmine.operators.local_regression import local_estimates
from sparkmine.operators.model_trees import fit_model_tree
from sparkmine.plans import foods, notes
from sparkmine.sources.tables import cases, read_table


def frame(spark, x, y, schema="id long, a double, b double, y double"):
    return spark.createDataFrame([(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))], schema)


def test_a_planted_piecewise_line_is_recovered(spark):
    x = np.array([(a, b) for a in range(40) for b in range(10)], dtype=float)
    y = np.where(x[:, 0] <= 19, 3 * x[:, 0] + x[:, 1], 500 - 2 * x[:, 1])
    rows = frame(spark, x, y)
    tree = fit_model_tree(rows.union(spark.createDataFrame([(900, None, 1.0, 5.0), (901, 1.0, 1.0, float("nan"))], rows.schema)), "y", ["a", "b"], cuts=40)
    (_, low, n_low, at_low, slopes_low), (_, high, n_high, at_high, slopes_high) = tree.describe()
    assert (low, n_low, high, n_high) == ("a <= 19", 200, "a > 19", 200)
    assert [at_low, *slopes_low] == pytest.approx([0, 3, 1], abs=1e-8) and [at_high, *slopes_high] == pytest.approx([500, 0, -2], abs=1e-8)
    got = rows.select("y", tree.predict().alias("p")).select("y", "p.*").collect()
    assert max(abs(r.y - r.predicted) for r in got) < 1e-8


def test_trees_of_few_and_no_rows_have_one_leaf(spark):
    rows = frame(spark, [(i, 1) for i in range(30)], range(30))
    assert [(leaf[1], leaf[2]) for leaf in fit_model_tree(rows, "y", ["a", "b"]).describe()] == [("all", 30)]
    assert [leaf[1:4] for leaf in fit_model_tree(rows.limit(0), "y", ["a", "b"]).describe()] == [("all", 0, 0.0)]


def test_local_estimates_equal_a_direct_solution(spark):
    x = np.random.default_rng(1).standard_normal((60, 2))
    x[5] = x[6]
    y = x[:, 0] ** 2 + x[:, 1]
    rows = frame(spark, x, y).withColumn("y", F.when(F.col("id") != 7, F.col("y")))
    got = {r.id: r.estimate for r in local_estimates(rows, "id", ["a", "b"], "y", k=12).collect()}
    for i in range(60):
        apart = np.linalg.norm(x - x[i], axis=1)
        near = [j for j in np.lexsort((np.arange(60), apart)) if j not in (i, 7)][:12]
        root = np.sqrt(1 / (1 + apart[near]))
        a = np.vstack([np.column_stack([np.ones(12), x[near]]) * root[:, None], np.sqrt(1e-6) * np.eye(3)[1:]])
        beta = np.linalg.lstsq(a, np.append(y[near] * root, [0, 0]), rcond=None)[0]
        assert got[i] == pytest.approx(beta @ [1, *x[i]], abs=1e-8)
    alone = local_estimates(rows.filter("id = 1"), "id", ["a", "b"], "y").collect()
    assert [(r.id, r.estimate) for r in alone] == [(1, None)]


def test_missing_iron_is_filled(spark, sf_mid):
    got = foods.food_iron_estimates(spark, sf_mid).collect()
    assert all(r.filled == (r.estimate if r.iron is None else r.iron) and r.estimate is not None for r in got)
    assert len({r.food_id for r in got}) == len(got) == read_table(spark, sf_mid, "food_items").dropna(subset=["energy", "protein", "fat", "calcium"]).count()


def test_items_that_carry_the_label_are_found(spark):
    # Made-up bags: those labelled 1 hold one item with "gold" among others that every bag has.
    rows = [(i, k, ["gold", "found"] if k == 1 and i % 2 else ["plain", f"w{(i + k) % 5}"], i % 2 if i < 60 else None) for i in range(64) for k in range(3)]
    items = spark.createDataFrame(rows, "bag long, item int, words array<string>, label int")
    got = {(r.bag, r.item): r.score for r in item_scores(items, "bag", "item", "words", "label").collect()}
    assert len(got) == len(rows)
    assert all((got[i, k] > 0.9) == (k == 1 and i % 2 == 1) for i, k in got)
    one_kind = item_scores(items.filter("label = 1"), "bag", "item", "words", "label").select("score").distinct().collect()
    assert [r.score for r in one_kind] == [0.5] and item_scores(items.limit(0), "bag", "item", "words", "label").count() == 0


def test_sentences_tell_the_topic_of_notes(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = notes.topic_sentences(spark, folder).toPandas()
    labels = read_table(spark, folder, "notes").select("note_id", "label").toPandas().dropna()
    scored = got.drop_duplicates("note_id").merge(labels, on="note_id")
    ranks, ones = scored["note_score"].rank(), scored["label"] == 1
    auc = (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())
    assert ones.sum() >= 50 and auc >= 0.9
    assert got["score"].between(0, 1).all() and (got.groupby(["note_id", "text"])["score"].nunique() == 1).all()


def test_estimates_among_many_equal_rows(spark):
    # Made-up rows: 60,000 of four kinds; every estimate comes from the 50 lowest ids of a row's own kind.
    i = F.col("id")
    rows = spark.range(60_000).select("id", (i % 2).cast("double").alias("a"), (i % 4 >= 2).cast("double").alias("b"), F.when(i < 400, i % 4).otherwise(i % 7).cast("double").alias("y"))
    got = local_estimates(rows, "id", ["a", "b"], "y", k=50).groupBy((i % 4).alias("kind")).agg(F.count("estimate"), F.min("estimate"), F.max("estimate")).orderBy("kind").collect()
    assert [r[1] for r in got] == [15_000] * 4
    assert [v for r in got for v in r[2:]] == pytest.approx([0, 0, 1, 1, 2, 2, 3, 3])
