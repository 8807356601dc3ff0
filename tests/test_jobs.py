"""Jobs on small hand-made tables, against values worked out by hand or by plain Python."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from sparkmine.plans import cases, foods
from sparkmine.sources.tables import CASE_NOMINAL, FOOD_NUTRIENTS


def test_components_of_a_long_chain(spark):
    nodes = spark.range(2_000)
    edges = spark.range(1_999).selectExpr("id as src", "id + 1 as dst")
    assert {r.label for r in foods.connected_min_labels(nodes, edges).collect()} == {0}


def test_class_rules_against_counting(spark, sf_small):
    rows = cases.labelled_cases(spark, sf_small).select(*cases.CASE_NOMINAL, "outcome").collect()
    count, covered, classes = Counter(), Counter(), Counter(r.outcome for r in rows)
    for r in rows:
        items = sorted(f"{c}={r[c]}" for c in cases.CASE_NOMINAL if r[c] is not None)
        for k in range(1, len(items) + 1):
            for chosen in combinations(items, k):
                covered[chosen] += 1
                count[chosen, r.outcome] += 1
    wanted = {(x, c): (n / len(rows), n / covered[x], n / covered[x] / (classes[c] / len(rows))) for (x, c), n in count.items() if n / len(rows) >= 0.05 and n / covered[x] >= 0.6}
    got = {(tuple(r.antecedent), r.outcome): (r.support, r.confidence, r.lift) for r in cases.class_association_rules(spark, sf_small).collect()}
    assert got.keys() == wanted.keys() and len(got) > 10
    assert all(abs(a - b) < 1e-9 for k in got for a, b in zip(got[k], wanted[k]))


def test_neighbours_of_many_equal_foods(spark, tmp_path):
    # Made-up foods: 60,000 rows of only two kinds, so all pairs within any radius would be a billion.
    i = F.col("id")
    nutrients = [(i % 2).cast("double").alias(c) for c in FOOD_NUTRIENTS]
    table = spark.range(60_000).select(i.alias("food_id"), F.lit("x").alias("name"), F.lit("meat").alias("category"), *nutrients)
    table.write.parquet(f"{tmp_path}/food_items.parquet")
    got = foods.food_neighbours(spark, str(tmp_path)).cache()
    assert got.count() == 300_000 and got.agg(F.max("distance")).first()[0] == 0
    near = {n: [r.neighbour_id for r in got.filter(F.col("food_id") == n).orderBy("rank").collect()] for n in (2, 3, 59_999)}
    assert near == {2: [0, 4, 6, 8, 10], 3: [1, 5, 7, 9, 11], 59_999: [1, 3, 5, 7, 9]}


def test_synthetic_cases_among_many_equal_ones(spark, tmp_path):
    # Made-up cases: 20,000 bad ones of four kinds.
    i = F.col("id")
    values = [(i % 4).cast("double").alias(c) for c in cases.BIN_COLS]
    spark.range(20_000).select(i.alias("case_id"), F.lit("bad").alias("outcome"), *values).write.parquet(f"{tmp_path}/cases.parquet")
    got = cases.smote_oversample(spark, str(tmp_path)).toPandas()
    assert len(got) == got.source_case_id.nunique() == 20_000
    assert (got.source_case_id != got.neighbour_case_id).all() and got.neighbour_case_id.max() < 24
    assert all((got[c] == got.source_case_id % 4).all() for c in cases.BIN_COLS)
