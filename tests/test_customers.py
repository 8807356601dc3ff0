"""Offers, customer segments and thinned readings against direct computation."""

from datetime import datetime
from math import sqrt

from sparkmine.plans.customers import customer_segments, offers


def test_offers_need_the_whole_antecedent_and_skip_bought_items(spark):
    bought = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "a"), (3, "b"), (3, "c")], "shopper_id long, item string")
    rules = spark.createDataFrame(
        [(["a", "b"], ["c"], 0.9), (["a"], ["c"], 0.6), (["b"], ["c"], 0.9), (["a"], ["b"], 0.7), (["a"], ["b", "c"], 1.0), (["z"], ["y"], 1.0)],
        "antecedent array<string>, consequent array<string>, confidence double")
    got = {(r.shopper_id, r.item, r.confidence, *r.because) for r in offers(bought, rules).collect()}
    assert got == {(1, "c", 0.9, "b"), (2, "c", 0.6, "a"), (2, "b", 0.7, "a")}


def test_segments_of_three_kinds_of_customers(spark, tmp_path):
    day = lambda n: datetime(2024, 1, 1 + n)
    rows = [(c, price, day(last)) for c in range(30) for often, price, last in [((1, 10.0 + c % 10, 1), (9, 12.0, 28), (1, 900.0, 27))[c // 10]] for _ in range(often)]
    rows += [(None, 5.0, day(1)), (99, None, day(1)), (99, float("nan"), day(2)), (99, 1.0, None)]
    spark.createDataFrame(rows, "o_custkey long, o_totalprice double, o_orderdate timestamp").write.parquet(f"{tmp_path}/orders.parquet")
    got = customer_segments(spark, str(tmp_path), f"{tmp_path}/profile").collect()
    assert len(got) == 30 and {r.days_since for r in got} == {27.0, 0.0, 1.0}
    kinds = {(r.o_custkey // 10, r.segment, r.orders_level, r.price_level, r.days_level) for r in got}
    assert {(kind, *levels) for kind, _, *levels in kinds} == {(0, "low", "low", "high"), (1, "high", "low", "low"), (2, "low", "high", "low")}
    assert len({segment for _, segment, *_ in kinds}) == 3 and spark.read.parquet(f"{tmp_path}/profile").agg({"size": "sum"}).first()[0] == 30
