"""Cross-validated case models and experiments that go on where they stopped."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.operators.fold_logistic import fit_folds
from sparkmine.plans import case_models, experiments
from sparkmine.sources.tables import labelled_cases


def test_folds_are_fitted_on_the_other_rows_alone(spark):
    random = np.random.default_rng(3)
    x = random.standard_normal(200) * 5 + 40
    kind = random.integers(0, 3, 200)
    y = (random.random(200) < 1 / (1 + np.exp(-(x - 40) / 5 - (kind == 1)))).astype(int)
    rows = [(float(v) if i % 9 else None, "abc"[k], int(t), i % 4 + 1) for i, (v, k, t) in enumerate(zip(x, kind, y))]
    schema = "x double, kind string, y int, fold int"
    models = fit_folds(spark.createDataFrame(rows, schema), ["x"], {"kind": ["a", "b", "c"]}, "y", "fold", 4)
    alone = fit_folds(spark.createDataFrame([r for r in rows if r[3] != 2], schema), ["x"], {"kind": ["a", "b", "c"]}, "y", "fold", 4)
    assert np.allclose(models.weights[2], alone.weights[0], atol=1e-7) and models.centre[2] == pytest.approx(alone.centre[0])
    z = models.scaled(np.array([[np.nan if r[0] is None else r[0], *(float(r[1] == v) for v in "abc")] for r in rows]), 0)
    slope = z.T @ (y - 1 / (1 + np.exp(-z @ models.weights[0])))
    assert np.allclose(slope, np.append(0, models.weights[0][1:]), atol=1e-6)
    with pytest.raises(ValueError):
        fit_folds(spark.createDataFrame([], schema), ["x"], {"kind": ["a"]}, "y", "fold", 4)


def test_case_classifier_writes_its_model_and_predictions(spark, sf_mid, tmp_path):
    got = {r.metric: r.value for r in case_models.case_classifier_cv(spark, sf_mid, store=str(tmp_path / "out")).collect()}
    predictions = spark.read.parquet(str(tmp_path / "out/predictions")).toPandas()
    terms = {r.term for r in spark.read.parquet(str(tmp_path / "out/model")).collect()}
    assert {"intercept", "age", "amount"} < terms and {t.split("=")[0] for t in terms if "=" in t} == {"purpose", "housing", "employment", "phone", "grade"}
    assert len(predictions) == predictions["case_id"].nunique() == labelled_cases(spark, sf_mid).count()
    assert got["accuracy"] == pytest.approx((predictions["outcome"] == predictions["predicted"]).mean())
    bad = predictions.groupby("fold")["outcome"].apply(lambda o: (o == "bad").sum())
    assert len(bad) == 10 and bad.max() - bad.min() <= 1
    if len(predictions) >= 1000:
        assert got["accuracy"] >= predictions["outcome"].value_counts(normalize=True).max() + 0.02 and got["auc"] >= 0.68


def test_rules_are_judged_on_the_fold_they_did_not_see(spark):
    rows = [(d, i, "yes" if i % 3 == 0 else "no", "r" if i % 3 == 0 else "s", "t") for d in ("one", "two") for i in range(90)]
    trials = experiments.rule_trials(spark.createDataFrame(rows, "dataset string, case_id long, y string, good string, dull string"), ["good", "dull"], "y", 1, 5).toPandas()
    assert len(trials) == 20 and (trials[trials.scheme == "one_rule"].pct_correct == 100).all()
    assert 40 < trials[trials.scheme == "zero_rule"].pct_correct.mean() < 80


def test_a_stopped_experiment_goes_on(spark, sf_small, tmp_path):
    store = str(tmp_path / "results")
    key = experiments.TRIAL
    whole = experiments.experiment_resume(spark, sf_small, store, runs=2).toPandas()
    assert not whole.duplicated(key).any() and len(whole) > experiments.latest_results(spark, sf_small).count()
    again = experiments.experiment_resume(spark, sf_small, store, runs=2).toPandas()
    assert sorted(map(str, again.values.tolist())) == sorted(map(str, whole.values.tolist()))
    # A made-up stop: only a part of the first run was written, with a value that no trial gives.
    partly = str(tmp_path / "partly")
    spark.read.parquet(store).filter("run = 1 and fold <= 3").withColumn("pct_correct", F.lit(-1.0)).write.parquet(partly)
    resumed = experiments.experiment_resume(spark, sf_small, partly, runs=2).toPandas()
    assert len(resumed) == len(whole) and (resumed.pct_correct == -1).sum() == spark.read.parquet(store).filter("run = 1 and fold <= 3").count()
