"""Preparation and scoring of later cases: fitted on earlier ones only, and the same after loading."""

from statistics import mean, stdev

from pyspark.sql import functions as F

from sparkmine.operators.evaluate import auc
from sparkmine.operators.preparation import Preparation
from sparkmine.plans.case_scoring import prepared_cases, score_cases, score_new_cases
from sparkmine.sources.tables import cases


def test_features_come_from_the_fitted_rows_alone(spark, tmp_path):
    earlier = spark.createDataFrame([(1, 2.0, 5.0, "a", "yes"), (2, 4.0, 5.0, "b", "no"), (3, None, None, None, "yes")], "id int, x double, same double, kind string, phone string")
    Preparation.fit(earlier, ["x", "same"], ["kind", "phone"], {"phone": "yes"}).save(spark, f"{tmp_path}/p")
    later = spark.createDataFrame([(9, None, 1.0, "new", None), (8, 5.0, 1.0, "b", "yes")], earlier.schema)
    got = {(r.id, r.feature): r.value for r in Preparation.load(spark, f"{tmp_path}/p").long(later, "id").collect()}
    assert got == {(9, "x"): 0.0, (9, "kind=a"): 0.0, (9, "kind=b"): 0.0, (9, "phone=yes"): 0.0,
                   (8, "x"): 2 / stdev([2, 4]), (8, "kind=a"): 0.0, (8, "kind=b"): 1.0, (8, "phone=yes"): 1.0}
    nothing = Preparation.fit(earlier.limit(0), ["x"], ["kind"])
    assert nothing.long(later, "id").count() == 0


def test_prepared_cases_match_direct_figures(spark, sf_small):
    rows = cases(spark, sf_small).select("case_id", "age", F.expr("opened_at < '2024-07-01'").alias("early")).collect()
    ages = [r.age for r in rows if r.early and r.age is not None]
    got = {r.case_id: r.value for r in prepared_cases(spark, sf_small).filter("feature = 'age'").collect()}
    want = {r.case_id: 0.0 if r.age is None else (r.age - mean(ages)) / stdev(ages) for r in rows}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_later_cases_are_ranked_by_a_stored_model(spark, sf_mid, tmp_path):
    scored = score_new_cases(spark, sf_mid, str(tmp_path / "m")).cache()
    later = cases(spark, sf_mid).filter("opened_at >= '2024-07-01'")
    assert scored.count() == later.count() == scored.select("case_id").distinct().count()
    judged = scored.join(later.select("case_id", "outcome"), "case_id").filter("outcome is not null")
    assert judged.filter("error != (predicted != outcome)").count() == 0 and judged.filter("error is null").count() == 0
    assert auc(judged, "p_bad", F.col("outcome") == "bad") >= 0.65
    # Neither its outcome nor the other cases change a score.
    alone = later.limit(1).withColumn("outcome", F.lit(None).cast("string"))
    one = score_cases(alone, str(tmp_path / "m")).first()
    assert one.error is None and one.p_bad == scored.filter(F.col("case_id") == one.case_id).first().p_bad
