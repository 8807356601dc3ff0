"""Likelihood fits against a published ten-row fit and against algebra."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.plans import case_models, foods, notes

# A published ten-row dose/response example with a known maximum-likelihood fit.
LAB_ROWS = [(0, 0), (0, 0), (0, 1), (0.1, 0), (0.1, 1), (0.3, 1), (0.3, 1), (0.9, 0), (0.9, 1), (0.9, 1)]


@pytest.fixture()
def lab_levels(spark):
    df = spark.createDataFrame([("lab", float(x), int(y)) for x, y in LAB_ROWS], "study string, dose double, response int")
    return df.groupBy("study", "dose").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("response").cast("double").alias("s"))


def test_mixture_fit_ends_at_separate_normal_components(spark):
    centres = [-5.0, 0.0, 5.0]
    rows = [(3 * i + j, c + 0.1 * (i % 11 - 5)) for i in range(44) for j, c in enumerate(centres)]
    params, _, _ = foods.em_fit(spark.createDataFrame(rows, "food_id long, x double"), ["x"], k=3)
    assert sorted(p["mean"][0] for p in params) == pytest.approx(centres, abs=1e-4)
    assert [p["prior"] for p in params] == pytest.approx([1 / 3] * 3, abs=1e-4)
    assert [p["sd"][0] for p in params] == pytest.approx([0.1 * math.sqrt(10)] * 3, abs=1e-4)


def test_every_bootstrap_sample_is_as_large_as_its_table(spark):
    rows = case_models.bootstrap_counts(spark.range(57).withColumnRenamed("id", "case_id"), bags=4, seed=5).collect()
    assert len(rows) == 57
    assert [sum(r["copies"][b] for r in rows) for b in range(4)] == [57.0] * 4


def test_bayes_models_are_sums_of_parts(spark, sf_small):
    rows = case_models.labelled_cases(spark, sf_small).withColumn("part", F.col("case_id") % 3)
    classes, counts, seen, known, moments = case_models._merged_bayes_model(*case_models._bayes_parts(rows, ["part"]))
    whole = case_models.naive_bayes_model(rows, case_models.NB_NOMINAL, case_models.NB_NUMERIC)
    assert (classes, counts, seen, known) == whole[:4]
    for label, columns in whole[4].items():
        for c, pair in columns.items():
            assert moments[label][c] == pytest.approx(pair)


def test_term_products_are_summed_over_notes(spark):
    import numpy as np

    weights = np.array([[1.0, 2.0, 0.0], [0.0, 3.0, 4.0], [5.0, 0.0, 0.0], [1.0, 1.0, 1.0]])
    entries = [(i, "abc"[j], float(w)) for i, row in enumerate(weights) for j, w in enumerate(row) if w]
    found = notes._gram(spark.createDataFrame(entries, "note_id long, token string, tfidf double"), list("abc"), at_once=5)
    assert found == pytest.approx(weights.T @ weights)
