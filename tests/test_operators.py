"""Operators against brute-force versions on small rows built here, odd rows included."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmine.operators.cluster import kmeans
from sparkmine.operators.neighbors import Blocks, _reached, knn_join, radius_join
from sparkmine.operators.ordered import dense_row_number, ordered_scan
from sparkmine.operators.stats import exact_quantiles, stable_moments
from sparkmine.functions.special import chi2_sf, t_two_sided


def test_ordered_scan_matches_window_with_hot_and_null_keys(spark):
    random.seed(3)
    rows = []
    for i in range(3000):
        g = "hot" if random.random() < 0.6 else random.choice(["a", "b", None])
        rows.append((i, g, random.randint(0, 50), None if random.random() < 0.1 else random.random()))
    df = spark.createDataFrame(rows, "id long, g string, t int, v double")
    out = ordered_scan(df, ["g"], ["t", "id"], sums=["v"], lags=["v"], partitions=7)
    w = Window.partitionBy("g").orderBy("t", "id")
    ref = df.select(
        "id",
        F.sum(F.coalesce("v", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rc"),
        F.lag("v").over(w).alias("rl"),
    )
    j = out.join(ref, "id")
    bad = j.filter((F.abs(F.col("cum_v") - F.col("rc")) > 1e-9) | ~F.col("prev_v").eqNullSafe(F.col("rl")))
    assert out.count() == 3000
    assert bad.count() == 0


def test_dense_row_number_is_gapless(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("k"))
    r = dense_row_number(df, ["k", "id"]).agg(F.min("row_id"), F.max("row_id"), F.count_distinct("row_id")).first()
    assert tuple(r) == (1, 1000, 1000)


def test_exact_quantiles_match_numpy(spark):
    random.seed(5)
    vals = [(random.choice(["x", "y"]), float(random.randint(0, 20))) for _ in range(500)] + [("z", 4.0)]
    df = spark.createDataFrame(vals + [("x", None), ("y", float("nan"))], "g string, v double")
    q = {(r["g"], r["prob"]): r["quantile"] for r in exact_quantiles(df, ["g"], "v", [0.1, 0.25, 0.5, 0.9]).collect()}
    for g in ("x", "y", "z"):
        xs = np.array([v for k, v in vals if k == g])
        for p in (0.1, 0.25, 0.5, 0.9):
            assert q[(g, p)] == pytest.approx(float(np.quantile(xs, p)), abs=1e-12)


def test_stable_moments_at_large_offset(spark):
    rng = np.random.default_rng(1)
    xs = 1e8 + rng.normal(0, 1, 5000)
    df = spark.createDataFrame([("s", float(x)) for x in xs] + [("one", 5.0)], "g string, v double")
    m = {r["g"]: r for r in stable_moments(df, ["g"], "v").collect()}
    assert m["s"]["m2"] / (m["s"]["n"] - 1) == pytest.approx(float(np.var(xs, ddof=1)), rel=1e-9)
    assert m["one"]["m2"] == 0.0


def test_kmeans_reaches_a_fixed_point(spark):
    rng = np.random.default_rng(2)
    pts = np.vstack([rng.normal(c, 0.3, (60, 2)) for c in ((0, 0), (3, 3), (0, 4))])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "id long, x double, y double")
    m = kmeans(df, "id", ["x", "y"], k=3, seed=10)
    assigned = m.assign(df).toPandas()
    for c, centre in enumerate(m.centres):
        members = assigned[assigned.cluster == c]
        assert len(members) > 0
        assert members[["x", "y"]].mean().to_numpy() == pytest.approx(np.array(centre), abs=1e-9)
    assert m.sse <= m.start_sse + 1e-9


def test_neighbour_joins_match_brute_force(spark):
    rng = np.random.default_rng(4)
    pts = rng.uniform(0, 1, (150, 3))
    pts[10] = pts[11]  # two rows with equal values stay distinct
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "id long, a double, b double, c double")
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    got = {(r["left_id"], r["right_id"]) for r in radius_join(df, df, "id", ["a", "b", "c"], 0.1).collect()}
    want = {(i, j) for i in range(150) for j in range(150) if d[i, j] <= 0.1}
    assert got == want
    for limit in (10**6, 10):
        nn = knn_join(df, df, "id", ["a", "b", "c"], 4, broadcast_rows=limit).collect()
        by = {}
        for r in nn:
            by.setdefault(r["left_id"], []).append((r["rank"], r["right_id"]))
        for i in range(150):
            order = sorted((d[i, j], j) for j in range(150) if j != i)[:4]
            assert [j for _, j in sorted(by[i])] == [j for _, j in order]


def test_neighbour_blocks_are_even_and_few_are_searched():
    points = np.random.default_rng(5).lognormal(size=(20_000, 3))
    points[0] = 1e6  # one far row must not stretch the blocks
    at = Blocks(points[::4], 5).of(points)
    assert np.bincount(at, minlength=32).min() > 300 and np.bincount(at).max() < 1_200
    low, high = (np.array([f(points[at == b], axis=0) for b in range(32)]) for f in (np.min, np.max))
    some = points[1:400]
    reach = np.sort(np.sqrt(((some[:, None] - points) ** 2).sum(-1)), axis=1)[:, 5]
    row, box = _reached(some, reach, low, high)
    assert set(zip(range(399), at[1:400])) <= set(zip(row.tolist(), box.tolist()))
    assert len(row) < 4 * len(some)


def test_tail_probabilities():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert t_two_sided(2.228138851986273, 10) == pytest.approx(0.05, rel=1e-9)
    assert math.isclose(chi2_sf(0.0, 3), 1.0)


def test_density_jobs_store_no_pairs(spark, tmp_path, monkeypatch):
    from sparkmine.operators import neighbors
    from sparkmine.plans import foods

    # Two crowded groups, two foods near the first one and two far from all; food 3 stands there twice.
    draw = np.random.default_rng(4)
    points = np.vstack([draw.normal(0, 0.02, (150, 3)), draw.normal(3, 0.02, (150, 3)), [[0.16, 0, 0], [0.15, 0.05, 0], [9, 9, 9], [-9, 5, 2]]])
    rows = [(i, "a", *map(float, p)) for i, p in enumerate(points)]
    spark.createDataFrame([*rows, rows[3]], "food_id long, category string, energy double, fat double, calcium double").write.parquet(str(tmp_path / "food_items.parquet"))
    stored, cut = [], foods.cut_lineage
    for module in (foods, neighbors):
        monkeypatch.setattr(module, "cut_lineage", lambda df: [kept := cut(df), stored.append(kept.count())][0])
    reached = {r.food_id: (r.core_distance, r.reachability) for r in foods.optics_reachability(spark, str(tmp_path)).collect()}
    found = {r.food_id: (r.kind, r.cluster) for r in foods.dbscan_foods(spark, str(tmp_path)).collect()}
    assert max(stored) <= 2 * len(points)

    every = np.vstack([points, points[3]])
    z = (points - every.mean(axis=0)) / every.std(axis=0, ddof=1)
    apart = np.sqrt(((z[:, None] - z) ** 2).sum(axis=2))
    one = [i for i in range(len(points)) if i != 3]
    near = np.sort(np.column_stack([apart, apart[:, 3]]), axis=1)[:, 4]
    for i in one:
        others = [max(near[j], apart[i, j]) for j in one if j != i and apart[i, j] <= 0.1 and near[j] <= 0.1]
        assert reached[i][0] == (pytest.approx(near[i]) if near[i] <= 0.1 else None)
        assert (reached[i][1] is None) == (not others) and (not others or reached[i][1] <= min(others) + 1e-12)
        assert (found[i][0] == "core") == (near[i] <= 0.1)
    assert {found[i][1] for i in range(150)} == {0} and {found[i][1] for i in range(150, 300)} == {150} and found[302] == found[303] == ("noise", None)
