"""Food nutrient jobs: k-means segments, density models and neighbour methods.

Foods are standardised per column (sample sd over the rows kept); the
segmenting columns are energy, fat and calcium.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.columns import nan_to_null, uniform
from sparkmine.operators.components import connected_components
from sparkmine.operators.cluster import (
    adjusted_rand_index,
    cluster_profile,
    kmeans,
    log_normal_pdf,
    log_sum_exp,
    nearest,
)
from sparkmine.operators.neighbors import knn_join, radius_join
from sparkmine.operators.local_regression import local_estimates
from sparkmine.operators.prepare import column_stats, standardize
from sparkmine.session import cut_lineage
from sparkmine.sources.tables import FOOD_NUTRIENTS, foods

LAB_COLS = ["energy", "fat", "calcium"]
Z_LAB = [f"z_{c}" for c in LAB_COLS]
Z_ALL = [f"z_{c}" for c in FOOD_NUTRIENTS]


def standardized_foods(spark: SparkSession, folder: str, cols=LAB_COLS) -> DataFrame:
    """Foods with all ``cols`` present and ``z_<col>`` standardised copies."""
    kept = foods(spark, folder, cols)
    return cut_lineage(standardize(kept, cols, prefix="z_"))


def food_clusters(spark: SparkSession, folder: str, k: int = 3, seed: int = 10):
    z = standardized_foods(spark, folder)
    model = kmeans(z, "food_id", Z_LAB, k=k, seed=seed)
    return z, model


def food_segments(spark: SparkSession, folder: str) -> DataFrame:
    """k-means (k = 3, seed 10) on standardised energy, fat and calcium.

    One row per kept food with its cluster and the cluster centre in
    standardised units.
    """
    z, model = food_clusters(spark, folder)
    out = model.assign(z).withColumns(model.centre_columns(prefix="c_", names=LAB_COLS))
    return out.select("food_id", "cluster", *Z_LAB, *[f"c_{c}" for c in LAB_COLS])


def food_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster profile of the food segments: size, mean and sd in raw units, squared error."""
    z, model = food_clusters(spark, folder)
    assigned = model.assign(z)
    return cluster_profile(assigned, "cluster", LAB_COLS, centre_cols={c: c for c in Z_LAB})


def food_density_clusters(spark: SparkSession, folder: str, min_sd: float = 0.001) -> DataFrame:
    """Normal densities and priors on the hard food clusters; soft reassignment."""
    z, model = food_clusters(spark, folder)
    hard = cut_lineage(model.assign(z, cluster="hard_cluster"))
    n_all = z.count()
    glob = hard.agg(*[F.stddev_pop(c).alias(c) for c in Z_LAB]).collect()[0]
    per = hard.groupBy("hard_cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{c}") for c in Z_LAB],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in Z_LAB],
    ).orderBy("hard_cluster").collect()
    terms = []
    ids = []
    for r in per:
        lp = F.lit(math.log(r["n"] / n_all))
        for c in Z_LAB:
            sd = r[f"s_{c}"]
            if sd is None or sd < min_sd:
                sd = glob[c] if glob[c] is not None else min_sd
            sd = max(sd, min_sd)
            lp = lp + log_normal_pdf(F.col(c), r[f"m_{c}"], sd)
        terms.append(lp)
        ids.append(int(r["hard_cluster"]))
    total = log_sum_exp(terms)
    best = F.greatest(*terms) if len(terms) > 1 else terms[0]
    arr = F.array(*terms)
    pos = F.array_position(arr, best) - 1
    id_arr = F.array(*[F.lit(i) for i in ids])
    return hard.select(
        "food_id",
        "hard_cluster",
        F.element_at(id_arr, (pos + 1).cast("int")).cast("int").alias("cluster"),
        F.exp(best - total).alias("posterior"),
        total.alias("log_density"),
    )


def cluster_stability(spark: SparkSession, folder: str) -> DataFrame:
    """k-means for k = 2..5 with seeds 10 and 20; SSE of each run and their adjusted Rand index."""
    z = standardized_foods(spark, folder)
    rows = []
    for k in (2, 3, 4, 5):
        m10 = kmeans(z, "food_id", Z_LAB, k=k, seed=10)
        m20 = kmeans(z, "food_id", Z_LAB, k=k, seed=20)
        both = m10.assign(z, cluster="a")
        both = m20.assign(both, cluster="b")
        rows.append((k, float(m10.sse), float(m20.sse), float(adjusted_rand_index(both, "a", "b"))))
    schema = "k int, sse_seed10 double, sse_seed20 double, ari double"
    return spark.createDataFrame(rows, schema)


def clusters_to_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Map food clusters one-to-one to categories so the most foods are correct."""
    z, model = food_clusters(spark, folder)
    assigned = cut_lineage(model.assign(z))
    cells = (
        assigned.filter(F.col("category").isNotNull())
        .groupBy("cluster", "category")
        .count()
        .collect()
    )
    clusters = sorted({int(c) for c in range(len(model.centres))})
    cats = sorted({r["category"] for r in cells})
    count = {(r["cluster"], r["category"]): r["count"] for r in cells}
    best = None
    options = cats + [None] * max(0, len(clusters) - len(cats))
    for perm in set(itertools.permutations(options, len(clusters))):
        score = sum(count.get((cl, ca), 0) for cl, ca in zip(clusters, perm) if ca is not None)
        key_list = sorted((cl, ca) for cl, ca in zip(clusters, perm) if ca is not None)
        cand = (-score, key_list)
        if best is None or cand < best[0]:
            best = (cand, dict(zip(clusters, perm)))
    mapping = best[1] if best else {}
    m = spark.createDataFrame(
        [(int(k), v) for k, v in mapping.items()], "cluster int, mapped_category string"
    )
    out = assigned.join(F.broadcast(m), "cluster", "left")
    return out.select(
        "food_id",
        "cluster",
        "category",
        "mapped_category",
        F.coalesce(F.col("category") == F.col("mapped_category"), F.lit(False)).alias("correct"),
    )


def farthest_first(spark: SparkSession, folder: str, k: int = 5, seed: int = 10) -> DataFrame:
    """Greedy k-centre: each pick is the food farthest from those already picked."""
    z = standardized_foods(spark, folder)
    first = z.select("food_id", *Z_LAB, uniform(seed, "farthest-first", "food_id").alias("_u")).orderBy("_u", "food_id").first()
    picks = [(1, int(first["food_id"]), None)]
    centres = [[first[c] for c in Z_LAB]]
    chosen = {int(first["food_id"])}
    for p in range(2, k + 1):
        _, d2 = nearest(Z_LAB, centres)
        cand = z.filter(~F.col("food_id").isin(list(chosen))).withColumn("_d", F.sqrt(d2))
        row = cand.agg(F.max_by(F.struct("food_id", *Z_LAB, "_d"), F.struct(F.col("_d"), -F.col("food_id"))).alias("b")).first()["b"]
        if row is None:
            break
        picks.append((p, int(row["food_id"]), float(row["_d"])))
        centres.append([row[c] for c in Z_LAB])
        chosen.add(int(row["food_id"]))
    return spark.createDataFrame(picks, "pick int, food_id long, gap double")


def em_fit(df: DataFrame, cols, k: int = 3, min_sd: float = 1e-6, seed: int = 10, tol: float = 1e-6):
    """Diagonal Gaussian mixture by expectation maximisation (one aggregate per round).

    Starts from a k-means solution; an sd below ``min_sd`` falls back to the
    column's overall sd.  A round that lowers the likelihood is not taken.  Rounds
    go on until no parameter moves by ``tol``.
    """
    cols = list(cols)
    glob = column_stats(df, cols)
    start = kmeans(df, "food_id", cols, k=k, seed=seed, max_iter=20)
    assigned = start.assign(df, cluster="_c")
    per = assigned.groupBy("_c").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).orderBy("_c").collect()
    n_all = sum(r["n"] for r in per)
    params = [
        {
            "prior": r["n"] / n_all,
            "mean": [r[f"m_{c}"] for c in cols],
            "sd": [r[f"s_{c}"] if (r[f"s_{c}"] or 0) >= min_sd else glob[c]["sd"] for c in cols],
        }
        for r in per
    ]

    def comp_terms(ps):
        out = []
        for p in ps:
            t = F.lit(math.log(p["prior"]))
            for c, m, s in zip(cols, p["mean"], p["sd"]):
                t = t + log_normal_pdf(F.col(c), m, s)
            out.append(t)
        return out

    data = cut_lineage(df.select("food_id", *cols))

    def step(ps):
        """Mean log-likelihood of ``ps``, and the parameters after one round."""
        # One projection a step, so that no expression holds copies of another.
        parts = [F.col(f"_t{j}") for j in range(len(ps))]
        rows = data.select(*cols, *[t.alias(f"_t{j}") for j, t in enumerate(comp_terms(ps))])
        rows = rows.withColumn("_top", F.greatest(*parts)).withColumn("_total", F.col("_top") + F.log(sum(F.exp(t - F.col("_top")) for t in parts)))
        rows = rows.select(*cols, "_total", *[F.exp(t - F.col("_total")).alias(f"_r{j}") for j, t in enumerate(parts)])
        aggs = [F.avg("_total").alias("ll")]
        for j, r in enumerate(F.col(f"_r{j}") for j in range(len(ps))):
            aggs.append(F.sum(r).alias(f"w{j}"))
            for c in cols:
                aggs += [F.sum(r * F.col(c)).alias(f"x{j}_{c}"), F.sum(r * F.col(c) * F.col(c)).alias(f"xx{j}_{c}")]
        row = rows.agg(*aggs).first()
        n, new = sum(row[f"w{j}"] for j in range(len(ps))), []
        for j in range(len(ps)):
            w = row[f"w{j}"] or math.ulp(0.0)
            means = [row[f"x{j}_{c}"] / w for c in cols]
            sds = [math.sqrt(max(row[f"xx{j}_{c}"] / w - m * m, 0.0)) for c, m in zip(cols, means)]
            new.append({"prior": w / n, "mean": means, "sd": [s if s >= min_sd else glob[c]["sd"] for c, s in zip(cols, sds)]})
        return row["ll"], new

    def flat(ps):
        return np.array([[p["prior"], *p["mean"], *p["sd"]] for p in ps])

    while True:
        ll, once = step(params)
        if np.abs(flat(once) - flat(params)).max() < tol:
            params = once
            break
        ll_once, twice = step(once)
        if ll_once < ll - 1e-12:
            break
        # Two rounds show where the iteration heads; a leap that way is kept if the likelihood does not fall.
        first, second = flat(once) - flat(params), flat(twice) - flat(once)
        bend = np.linalg.norm(second - first)
        stride = max(1.0, np.linalg.norm(first) / bend) if bend else 1.0
        leap = flat(params) + 2 * stride * first + stride**2 * (second - first)
        params = twice
        if stride > 1 and leap[:, 0].min() > 0 and leap[:, 1 + len(cols):].min() >= min_sd:
            ll_leap, after = step([{"prior": float(p[0]), "mean": p[1: 1 + len(cols)].tolist(), "sd": p[1 + len(cols):].tolist()} for p in leap])
            if ll_leap >= ll_once:
                params = after
    terms = comp_terms(params)
    final_ll = data.agg(F.avg(log_sum_exp(terms)).alias("ll")).collect()[0]["ll"]
    return params, final_ll, data


def em_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Three-component diagonal Gaussian mixture on the five standardised nutrients."""
    z = standardized_foods(spark, folder, FOOD_NUTRIENTS)
    params, ll, _ = em_fit(z, Z_ALL, k=3)
    rows = []
    for j, p in enumerate(params):
        for c, m, s in zip(FOOD_NUTRIENTS, p["mean"], p["sd"]):
            rows.append((j, c, float(p["prior"]), float(m), float(s), float(ll)))
    return spark.createDataFrame(rows, "component int, column string, prior double, mean double, sd double, mean_log_likelihood double")


def em_posteriors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-food posterior probability of each mixture component."""
    z = standardized_foods(spark, folder, FOOD_NUTRIENTS)
    params, _, data = em_fit(z, Z_ALL, k=3)
    terms = []
    for p in params:
        t = F.lit(math.log(p["prior"]))
        for c, m, s in zip(Z_ALL, p["mean"], p["sd"]):
            t = t + log_normal_pdf(F.col(c), m, s)
        terms.append(t)
    total = log_sum_exp(terms)
    return data.select("food_id", F.posexplode(F.array(*[F.exp(t - total) for t in terms])).alias("component", "posterior"))


def food_neighbours(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five nearest other foods of every food on the standardised nutrients."""
    z = standardized_foods(spark, folder, FOOD_NUTRIENTS)
    nn = knn_join(z, z, "food_id", Z_ALL, k)
    return nn.select(
        F.col("left_id").alias("food_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("right_id").alias("neighbour_id"),
        "distance",
    )


def food_radius_pairs(spark: SparkSession, folder: str, eps: float = 0.05) -> DataFrame:
    """All unordered food pairs within eps on standardised energy, fat and calcium."""
    z = standardized_foods(spark, folder)
    pairs = radius_join(z, z, "food_id", Z_LAB, eps)
    return pairs.filter(F.col("left_id") < F.col("right_id")).select("left_id", "right_id", "distance")


def connected_min_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, label``: the smallest node of each node's component; ``edges`` has ``src, dst``."""
    reached = connected_components(edges, "src", "dst")
    return nodes.join(reached, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("label"))


def dbscan_foods(spark: SparkSession, folder: str, eps: float = 0.1, min_points: int = 5) -> DataFrame:
    """DBSCAN: core, border and noise foods; cluster id is the smallest core food_id.

    Core foods of one cube with sides of eps / 2 are all within eps of each
    other.  They are linked through the cube's smallest food_id, and cubes are
    linked once however many of their foods are close, so no pairs are stored.
    """
    z = standardized_foods(spark, folder)
    degree = radius_join(z, z, "food_id", Z_LAB, eps).groupBy(F.col("left_id").alias("food_id")).agg(F.count(F.lit(1)).alias("degree"))
    is_core = F.coalesce(F.col("degree"), F.lit(0)) >= min_points
    points = cut_lineage(z.select("food_id", *Z_LAB).join(degree, "food_id", "left").withColumn("is_core", is_core))
    cube = [F.floor(F.col(c) / F.lit(eps / 2)).alias(f"cube_{c}") for c in Z_LAB]
    core = points.filter("is_core").select("food_id", *Z_LAB, *cube)
    heads = core.groupBy(*[f"cube_{c}" for c in Z_LAB]).agg(F.min("food_id").alias("head"))
    core = cut_lineage(core.join(heads, [f"cube_{c}" for c in Z_LAB]).select("food_id", *Z_LAB, F.col("head").alias("src"), F.col("head").alias("dst")))
    met = radius_join(core, core, "food_id", Z_LAB, eps, left_keeps=["src"], right_keeps=["dst"]).select("src", "dst").distinct()
    labels = cut_lineage(connected_min_labels(core.select(F.col("food_id").alias("id")), met.unionByName(core.select(F.col("food_id").alias("src"), "dst"))).distinct())
    labelled = core.select("food_id", *Z_LAB).join(labels.withColumnRenamed("id", "food_id"), "food_id")
    border = radius_join(points.filter("not is_core"), labelled, "food_id", Z_LAB, eps, right_keeps=["label"]).groupBy(F.col("left_id").alias("food_id")).agg(F.min("label").alias("border_cluster"))
    out = points.join(labels.withColumnRenamed("id", "food_id"), "food_id", "left").join(border, "food_id", "left")
    kind = F.when(F.col("is_core"), "core").when(F.col("border_cluster").isNotNull(), "border").otherwise("noise")
    cluster = F.when(F.col("is_core"), F.col("label")).when(F.col("border_cluster").isNotNull(), F.col("border_cluster"))
    return out.select("food_id", kind.alias("kind"), cluster.cast("long").alias("cluster"))


def optics_reachability(spark: SparkSession, folder: str, eps: float = 0.1, min_points: int = 5) -> DataFrame:
    """Core distance and least reachability distance of each food (order-free OPTICS).

    The core distance comes from the nearest foods alone.  Pairs within eps are
    reduced to the least reachability where they are found and never stored.
    """
    z = cut_lineage(standardized_foods(spark, folder).select("food_id", *Z_LAB).withColumn("row", F.monotonically_increasing_id()))
    near = knn_join(z, z, "row", Z_LAB, min_points, exclude_self=False).filter(F.col("distance") <= eps)
    near = near.join(z.select(F.col("row").alias("left_id"), "food_id"), "left_id")
    ranked = near.withColumn("_r", F.row_number().over(Window.partitionBy("food_id").orderBy("distance")))
    core_d = ranked.filter(F.col("_r") == min_points).select("food_id", F.col("distance").alias("core_distance"))
    cd = cut_lineage(z.join(core_d, "food_id", "left"))
    core = cd.filter(F.col("core_distance").isNotNull())
    pairs = radius_join(z, core, "food_id", Z_LAB, eps, right_keeps=["core_distance"]).filter(F.col("left_id") != F.col("right_id"))
    reach = pairs.groupBy(F.col("left_id").alias("food_id")).agg(F.min(F.greatest("core_distance", "distance")).alias("reachability"))
    return cd.join(reach, "food_id", "left").select("food_id", "core_distance", "reachability")


def knn_classifier(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Food category by a vote of the five nearest other foods with a known category."""
    z = standardized_foods(spark, folder, FOOD_NUTRIENTS)
    train = z.filter(F.col("category").isNotNull())
    nn = knn_join(z, train, "food_id", Z_ALL, k)
    cat = train.select(F.col("food_id").alias("right_id"), "category")
    votes = nn.join(cat, "right_id").groupBy("left_id", "category").agg(
        F.count(F.lit(1)).alias("votes"), F.min("rank").alias("nearest")
    )
    best = votes.groupBy("left_id").agg(
        F.max_by(F.struct("category", "votes"), F.struct(F.col("votes"), -F.col("nearest"))).alias("b")
    )
    out = z.select(F.col("food_id").alias("left_id")).join(best, "left_id", "left")
    return out.select(
        F.col("left_id").alias("food_id"), F.col("b.category").alias("predicted"), F.col("b.votes").cast("int").alias("agree")
    )


def one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """One logistic learner per food category; predict the most confident."""
    from sparkmine.operators.learn import one_vs_rest_fit

    z = standardized_foods(spark, folder, FOOD_NUTRIENTS)
    train = z.filter(F.col("category").isNotNull())
    model = one_vs_rest_fit(train, Z_ALL, "category")
    return model.transform(z).select("food_id", "predicted", "confidence")


def food_iron_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Iron of every food as expected from the 50 foods most like it, which also fills missing values."""
    z = standardized_foods(spark, folder, ["energy", "protein", "fat", "calcium"]).withColumn("iron", nan_to_null("iron"))
    found = local_estimates(z, "food_id", [f"z_{c}" for c in ("energy", "protein", "fat", "calcium")], "iron", k=50)
    return z.select("food_id", "iron").join(found, "food_id").withColumn("filled", F.coalesce("iron", "estimate"))
