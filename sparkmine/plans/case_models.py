"""Classifiers and regressions of the case records, and their cross-validated evaluation.

Features follow one rule set: numeric attributes standardised with training
statistics (NULL becomes 0 after scaling) and 0/1 indicators for the
declared values of housing and phone; tree learners get the raw numerics
(NULL filled with training means) and category indices of all nominals.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.columns import uniform
from sparkmine.operators.evaluate import auc, binary_summary
from sparkmine.operators.fold_logistic import FoldModels, fit_folds
from sparkmine.operators.learn import CaseFeatures, log_loss, normal_equations, positive_probability, tree_features
from sparkmine.operators.logistic import fit_ridge_logistic, score
from sparkmine.operators.ordered import ordered_scan
from sparkmine.plans.cases import BIN_COLS, DOMAINS, class_rank, complete_rows, equal_frequency_cuts, bin_by_cuts
from sparkmine.operators.prepare import column_stats
from sparkmine.session import cut_lineage, scratch_path, written
from sparkmine.sources.tables import CASE_NOMINAL, CASE_NUMERIC, cases, labelled_cases

RIDGE_DOMAINS = {"housing": DOMAINS["housing"], "phone": DOMAINS["phone"]}
TREE_NUMERIC = CASE_NUMERIC


def _labelled(spark, folder) -> DataFrame:
    return cut_lineage(labelled_cases(spark, folder).withColumn("y", (F.col("outcome") == "bad").cast("double")))


def _tree_domains(df: DataFrame) -> dict[str, list[str]]:
    rows = df.select(*[F.sort_array(F.collect_set(c)).alias(c) for c in CASE_NOMINAL]).collect()[0]
    return {c: list(rows[c]) for c in CASE_NOMINAL}


def _with_folds(df: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    r = class_rank(df, "outcome", seed, "folds")
    return cut_lineage(r.withColumn("fold", (((F.col("class_rank") - 1) % k) + 1).cast("int")).drop("class_rank"))


def _xnames(feats: CaseFeatures) -> list[str]:
    return [f"_x{i}" for i in range(len(feats.names))]


def _ridge_columns(df: DataFrame, feats: CaseFeatures) -> DataFrame:
    """The scaled features as columns _x0, _x1, ... (term names stay in ``feats.names``)."""
    return df.select("*", *[c.alias(n) for c, n in zip(feats.columns(), _xnames(feats))])


def ridge_logistic(spark: SparkSession, folder: str, lam: float = 1.0) -> DataFrame:
    """Ridge logistic regression (lambda = 1) of a bad outcome; one row per term."""
    lab = _labelled(spark, folder)
    feats = CaseFeatures.fit(lab, CASE_NUMERIC, RIDGE_DOMAINS)
    x = _ridge_columns(lab, feats)
    beta = fit_ridge_logistic(x, _xnames(feats), "y", F.array(F.lit(0)), {0: lam})[0]
    rows = [("intercept", float(beta[0]))] + [(n, float(b)) for n, b in zip(feats.names, beta[1:])]
    return spark.createDataFrame(rows, "term string, coefficient double")


def parameter_tuning(spark: SparkSession, folder: str, grid=(0.01, 0.1, 1.0, 10.0, 100.0), k: int = 10) -> DataFrame:
    """Ten-fold cross-validated log-loss of the ridge logistic model over a penalty grid.

    All 50 (fold, penalty) models are fitted together; features are scaled
    with the whole labelled table's statistics (they carry no label).
    """
    lab = _with_folds(_labelled(spark, folder), k)
    feats = CaseFeatures.fit(lab, CASE_NUMERIC, RIDGE_DOMAINS)
    x = _ridge_columns(lab, feats)
    models = {}
    for f in range(1, k + 1):
        for gi, lam in enumerate(grid):
            models[f * 100 + gi] = lam
    ids = F.filter(F.array(*[F.lit(m) for m in models]), lambda m: F.floor(m / 100) != F.col("fold"))
    betas = fit_ridge_logistic(x, _xnames(feats), "y", ids, models)
    losses = []
    for gi, lam in enumerate(grid):
        expr = F.lit(None).cast("double")
        for f in range(1, k + 1):
            expr = F.when(F.col("fold") == f, score(betas[f * 100 + gi], _xnames(feats))).otherwise(expr)
        losses.append(x.agg(F.avg(log_loss(expr, F.col("y")))).collect()[0][0])
    best = min(range(len(grid)), key=lambda i: (round(losses[i], 12), -grid[i]))
    rows = [(float(lam), float(losses[i]), i == best) for i, lam in enumerate(grid)]
    return spark.createDataFrame(rows, "lambda double, log_loss double, chosen boolean")


def linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Linear hinge-loss classifier of the outcome on the ridge features."""
    lab = _labelled(spark, folder)
    feats = CaseFeatures.fit(lab, CASE_NUMERIC, RIDGE_DOMAINS)
    m = LinearSVC(featuresCol="features", labelCol="y", regParam=0.01, maxIter=200).fit(feats.transform(lab))
    rows = [("intercept", float(m.intercept))] + [(n, float(w)) for n, w in zip(feats.names, m.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, weight double")


def _score_all(spark, folder, fit_model, feature_fn) -> DataFrame:
    lab = _labelled(spark, folder)
    model, prep = fit_model(lab)
    allc = cases(spark, folder)
    p = positive_probability(None)
    out = model.transform(prep(allc)).select("case_id", p.alias("p_bad"))
    return out.select("case_id", "p_bad", F.when(F.col("p_bad") > 0.5, "bad").otherwise("good").alias("predicted"))


def mlp_classifier(spark: SparkSession, folder: str, hidden: int = 8) -> DataFrame:
    """Sigmoid multilayer perceptron (one hidden layer) scoring every case."""

    def fit(lab):
        feats = CaseFeatures.fit(lab, CASE_NUMERIC, RIDGE_DOMAINS)
        m = MultilayerPerceptronClassifier(layers=[len(feats.names), hidden, 2], labelCol="y", maxIter=300, seed=7).fit(feats.transform(lab))
        return m, feats.transform

    return _score_all(spark, folder, fit, None)


def _tree_prep(lab):
    doms = _tree_domains(lab)
    fill = {c: column_stats(lab, [c])[c]["mean"] for c in TREE_NUMERIC}
    return lambda df: tree_features(df, TREE_NUMERIC, doms, fill)


def random_forest(spark: SparkSession, folder: str, trees: int = 100) -> DataFrame:
    """Random forest of 100 trees, int(log2(d) + 1) attributes per split, scoring every case."""

    def fit(lab):
        prep = _tree_prep(lab)
        d = len(TREE_NUMERIC) + len(CASE_NOMINAL)
        m = RandomForestClassifier(
            labelCol="y", numTrees=trees, featureSubsetStrategy=str(int(math.log2(d) + 1)), maxBins=32, seed=7, maxDepth=8
        ).fit(prep(lab))
        return m, prep

    return _score_all(spark, folder, fit, None)


def gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Stagewise additive logistic model of shallow trees, scoring every case."""

    def fit(lab):
        prep = _tree_prep(lab)
        m = GBTClassifier(labelCol="y", maxIter=60, maxDepth=3, stepSize=0.1, seed=7).fit(prep(lab))
        return m, prep

    return _score_all(spark, folder, fit, None)


def regression_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Binary regression tree of the loan amount (depth 5, at least 20 rows per leaf)."""
    c = cut_lineage(cases(spark, folder).filter(F.col("amount").isNotNull()))
    num = [x for x in TREE_NUMERIC if x != "amount"]
    doms = _tree_domains(c)
    fill = {x: column_stats(c, [x])[x]["mean"] for x in num}
    data = tree_features(c, num, doms, fill)
    m = DecisionTreeRegressor(labelCol="amount", maxDepth=5, minInstancesPerNode=20, leafCol="leaf", maxBins=64).fit(data)
    return m.transform(data).select("case_id", F.col("leaf").cast("int").alias("leaf"), F.col("prediction").alias("predicted"))


def ridge_linear_regression(spark: SparkSession, folder: str, ridge: float = 1e-8) -> DataFrame:
    """Least squares of the amount on the numeric attributes with a tiny ridge penalty."""
    preds = [x for x in CASE_NUMERIC if x != "amount"]
    c = complete_rows(cases(spark, folder), preds + ["amount"])
    beta, r2 = normal_equations(c, preds, "amount", ridge)
    rows = [("intercept", float(beta[0]))] + [(n, float(b)) for n, b in zip(preds, beta[1:])] + [("r2", float(r2))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def simple_regression_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch, the single-attribute least-squares line of the amount with the least residual sum of squares."""
    cand = ["age", "income", "balance", "duration_months", "rate"]
    c = cases(spark, folder)
    parts = []
    for a in cand:
        both = F.col(a).isNotNull() & F.col("amount").isNotNull()
        parts.append(
            c.filter(both).groupBy("branch").agg(
                F.lit(a).alias("attribute"),
                F.regr_slope("amount", a).alias("slope"),
                F.regr_intercept("amount", a).alias("intercept"),
                F.regr_r2("amount", a).alias("r2"),
                F.regr_count("amount", a).alias("n"),
                F.regr_sxx("amount", a).alias("_sxx"),
                F.regr_syy("amount", a).alias("_syy"),
                F.regr_sxy("amount", a).alias("_sxy"),
            )
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    u = u.filter((F.col("n") >= 2) & (F.col("_sxx") > 0))
    u = u.withColumn("_rss", F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"))
    best = u.groupBy("branch").agg(
        F.min_by(F.struct("attribute", "slope", "intercept", "r2", "n"), F.struct(F.col("_rss"), F.col("attribute"))).alias("b")
    )
    return best.select("branch", "b.attribute", "b.slope", "b.intercept", "b.r2", F.col("b.n").cast("long").alias("n"))


def pls_components(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """PLS1 by NIPALS on centred data, computed from one X'X, X'y aggregate.

    Deflating X by a score t = Xw changes X'X to S - Sw w'S / (w'Sw) and X'y
    to s - Sw (w's) / (w'Sw), so every component follows from the d x d
    cross-product matrix without another pass over the rows.
    """
    preds = ["age", "income", "balance", "duration_months", "rate", "dependents"]
    c = cases(spark, folder).filter(F.col("amount").isNotNull())
    st = column_stats(c, preds + ["amount"])
    cen = c.select(*[(F.coalesce(F.col(p), F.lit(st[p]["mean"])) - F.lit(st[p]["mean"])).alias(p) for p in preds], (F.col("amount") - F.lit(st["amount"]["mean"])).alias("y"))
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}") for a in preds for b in preds] + [F.sum(F.col(a) * F.col("y")).alias(f"{a}__y") for a in preds]
    r = cen.agg(*aggs).collect()[0]
    S = np.array([[r[f"{a}__{b}"] for b in preds] for a in preds])
    s = np.array([r[f"{a}__y"] for a in preds])
    W, P, q = [], [], []
    for _ in range(k):
        w = s / np.linalg.norm(s)
        sw = S @ w
        tt = float(w @ sw)
        p = sw / tt
        qk = float(w @ s) / tt
        W.append(w)
        P.append(p)
        q.append(qk)
        S = S - np.outer(sw, sw) / tt
        s = s - sw * (w @ s) / tt
    W, P = np.array(W).T, np.array(P).T
    B = W @ np.linalg.solve(P.T @ W, np.array(q))
    rows = [(j + 1, col, float(W[i, j]), float(P[i, j])) for j in range(k) for i, col in enumerate(preds)]
    rows += [(0, col, float(B[i]), None) for i, col in enumerate(preds)]
    return spark.createDataFrame(rows, "component int, column string, weight double, loading double")


def naive_bayes_model(train: DataFrame, nominal, numeric, label: str = "outcome"):
    """Counts and moments per class from one grouped pass each (rows never gathered)."""
    classes = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    long = train.select(label, F.explode(F.array(*[F.struct(F.lit(c).alias("a"), F.col(c).alias("v")) for c in nominal])).alias("_kv")).select(label, "_kv.a", "_kv.v").filter(F.col("v").isNotNull())
    counts = {}
    seen: dict[str, set] = {}
    for r in long.groupBy(label, "a", "v").count().collect():
        counts[(r[label], r["a"], r["v"])] = r["count"]
        seen.setdefault(r["a"], set()).add(r["v"])
    nn = {}
    for r in long.groupBy(label, "a").count().collect():
        nn[(r[label], r["a"])] = r["count"]
    mom = train.groupBy(label).agg(*[x for c in numeric for x in (F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"))]).collect()
    moments = {r[label]: {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in numeric} for r in mom}
    return classes, counts, seen, nn, moments


def naive_bayes_score(model, nominal, numeric, positive: str = "bad") -> F.Column:
    classes, counts, seen, nn, moments = model
    n = sum(classes.values())
    k = len(classes)
    logp = {}
    for cl, cnt in classes.items():
        s = F.lit(math.log((cnt + 1) / (n + k)))
        for a in nominal:
            vals = sorted(seen.get(a, []))
            denom = nn.get((cl, a), 0) + len(vals)
            m = F.create_map(*[x for v in vals for x in (F.lit(v), F.lit(math.log((counts.get((cl, a, v), 0) + 1) / denom)))]) if vals else None
            if m is not None:
                s = s + F.coalesce(F.element_at(m, F.col(a)), F.lit(0.0))
        for c in numeric:
            mu, sd = moments[cl][c]
            if mu is None or not sd:
                continue
            term = F.lit(-0.5 * math.log(2 * math.pi) - math.log(sd)) - (F.col(c) - F.lit(mu)) ** 2 / F.lit(2 * sd * sd)
            s = s + F.coalesce(term, F.lit(0.0))
        logp[cl] = s
    others = [v for c, v in logp.items() if c != positive]
    if positive not in logp:
        return F.lit(0.0)
    diff = others[0] - logp[positive] if others else F.lit(-1e9)
    return 1 / (1 + F.exp(diff))


NB_NOMINAL = CASE_NOMINAL
NB_NUMERIC = ["age", "income", "amount", "rate"]


def naive_bayes_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes on nominal (add-one) and normal numeric attributes; P(bad) for every case."""
    lab = _labelled(spark, folder)
    model = naive_bayes_model(lab, NB_NOMINAL, NB_NUMERIC)
    p = naive_bayes_score(model, NB_NOMINAL, NB_NUMERIC)
    return cases(spark, folder).select("case_id", p.alias("p_bad")).select(
        "case_id", "p_bad", F.when(F.col("p_bad") > 0.5, "bad").otherwise("good").alias("predicted")
    )


def _oof_naive_bayes(lab: DataFrame, k: int = 10, train_filter=None) -> DataFrame:
    """Out-of-fold naive Bayes P(bad) for every labelled row (one model per fold)."""
    parts = []
    for f in range(1, k + 1):
        tr = lab.filter(F.col("fold") != f)
        if train_filter is not None:
            tr = tr.filter(train_filter)
        model = naive_bayes_model(tr, NB_NOMINAL, NB_NUMERIC)
        parts.append(lab.filter(F.col("fold") == f).select("case_id", "outcome", "y", "fold", naive_bayes_score(model, NB_NOMINAL, NB_NUMERIC).alias("p_bad")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return cut_lineage(out)


def _case_fold_models(spark: SparkSession, folder: str, k: int, lam: float) -> tuple[DataFrame, FoldModels]:
    lab = _with_folds(_labelled(spark, folder), k)
    return lab, fit_folds(lab, CASE_NUMERIC, _tree_domains(lab), "y", "fold", k, lam)


def case_cv_predictions(spark: SparkSession, folder: str, k: int = 10, lam: float = 1.0) -> DataFrame:
    """Out-of-fold P(bad) of a ridge logistic model on all case attributes, with each case's stratified fold."""
    lab, models = _case_fold_models(spark, folder, k, lam)
    return lab.select("case_id", "outcome", "y", "fold", models.probability(F.col("fold")).alias("p_bad"))


def case_classifier_cv(spark: SparkSession, folder: str, store: str | None = None, k: int = 10) -> DataFrame:
    """Ten-fold cross-validated accuracy, kappa, recall per class and AUC of a case classifier.

    Below the folder ``store``, by default a new one beside the checkpoints, it
    writes ``predictions`` (every case with its fold and out-of-fold chance)
    and ``model`` (the weights fitted on all labelled cases).
    """
    store = store or scratch_path(spark, "case-classifier")
    lab, models = _case_fold_models(spark, folder, k, 1.0)
    numbers = {c: (float(m), float(d)) for c, m, d in zip(models.numeric, models.centre[0], models.scale[0])}
    terms = [(t, float(w), *numbers.get(t, (0.0, 1.0))) for t, w in zip(models.terms, models.weights[0])]
    spark.createDataFrame(terms, "term string, weight double, mean double, deviation double").write.parquet(f"{store}/model")
    scored = lab.select("case_id", "outcome", "fold", models.probability(F.col("fold")).alias("p_bad"))
    scored.withColumn("predicted", F.when(F.col("p_bad") > 0.5, "bad").otherwise("good")).write.parquet(f"{store}/predictions")
    pred = spark.read.parquet(f"{store}/predictions")
    s = binary_summary(pred, "outcome", "predicted", "bad")
    a = auc(pred, "p_bad", F.col("outcome") == "bad")
    rows = [("accuracy", s["accuracy"]), ("kappa", s["kappa"]), ("recall_good", s["recall_negative"]), ("recall_bad", s["recall"]), ("auc", a)]
    return spark.createDataFrame(rows, "metric string, value double")


def remove_misclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled cases whose out-of-fold prediction equals their outcome."""
    pred = case_cv_predictions(spark, folder)
    kept = pred.filter(F.when(F.col("p_bad") > 0.5, "bad").otherwise("good") == F.col("outcome"))
    return kept.select("case_id", "outcome")


def regression_cv_metrics(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ten-fold cross-validated errors of a least-squares regression of the amount."""
    preds = [x for x in CASE_NUMERIC if x != "amount"]
    c = cases(spark, folder).filter(F.col("amount").isNotNull())
    c = c.withColumn("fold", (F.floor(uniform(1, "reg-folds", "case_id") * k) + 1).cast("int"))
    c = cut_lineage(c)
    outs = []
    for f in range(1, k + 1):
        tr = c.filter(F.col("fold") != f)
        st = column_stats(tr, preds + ["amount"])
        filled = lambda df: df.select("case_id", "amount", *[F.coalesce(F.col(p), F.lit(st[p]["mean"])).alias(p) for p in preds])
        beta, _ = normal_equations(filled(tr), preds, "amount", 1e-8)
        yhat = F.lit(float(beta[0]))
        for p, b in zip(preds, beta[1:]):
            yhat = yhat + F.col(p) * F.lit(float(b))
        outs.append(filled(c.filter(F.col("fold") == f)).select("amount", yhat.alias("p"), F.lit(st["amount"]["mean"]).alias("m")))
    u = outs[0]
    for o in outs[1:]:
        u = u.unionByName(o)
    r = u.agg(
        F.corr("amount", "p").alias("corr"),
        F.avg(F.abs(F.col("amount") - F.col("p"))).alias("mae"),
        F.sqrt(F.avg((F.col("amount") - F.col("p")) ** 2)).alias("rmse"),
        F.sum(F.abs(F.col("amount") - F.col("p"))).alias("ae"),
        F.sum(F.abs(F.col("amount") - F.col("m"))).alias("ae0"),
        F.sum((F.col("amount") - F.col("p")) ** 2).alias("se"),
        F.sum((F.col("amount") - F.col("m")) ** 2).alias("se0"),
        F.count(F.when(F.col("p").isNull(), 1)).alias("unpred"),
    ).collect()[0]
    rows = [
        ("correlation", r["corr"]), ("mae", r["mae"]), ("rmse", r["rmse"]),
        ("relative_absolute_error", 100 * r["ae"] / r["ae0"]), ("root_relative_squared_error", 100 * math.sqrt(r["se"] / r["se0"])),
        ("unpredicted", float(r["unpred"])),
    ]
    return spark.createDataFrame(rows, "metric string, value double")


def _bayes_parts(rows: DataFrame, keys: list[str]) -> tuple[list, list]:
    """Class sizes with moments, and value counts, of every part of the rows that ``keys`` tell apart."""
    moments = [f(c).alias(f"{name}_{c}") for c in NB_NUMERIC for name, f in (("n", F.count), ("m", F.avg), ("v", F.var_pop))]
    items = F.array(*[F.struct(F.lit(c).alias("a"), F.col(c).alias("v")) for c in NB_NOMINAL])
    values = rows.select(*keys, "outcome", F.inline(items)).filter("v is not null")
    return (rows.groupBy(*keys, "outcome").agg(F.count("*").alias("n"), *moments).collect(),
            values.groupBy(*keys, "outcome", "a", "v").agg(F.count("*").alias("n")).collect())


def _merged_bayes_model(sizes: list, values: list):
    """The model that ``naive_bayes_model`` fits to the rows of all these parts together."""
    classes, counts, seen, known, moments = Counter(), Counter(), {}, Counter(), {}
    for r in sizes:
        classes[r["outcome"]] += r["n"]
    for r in values:
        counts[r["outcome"], r["a"], r["v"]] += r["n"]
        known[r["outcome"], r["a"]] += r["n"]
        seen.setdefault(r["a"], set()).add(r["v"])
    for label in classes:
        moments[label] = {}
        for c in NB_NUMERIC:
            parts = [(r[f"n_{c}"], r[f"m_{c}"], r[f"v_{c}"]) for r in sizes if r["outcome"] == label and r[f"n_{c}"]]
            n = sum(p[0] for p in parts)
            mean = sum(k * m for k, m, _ in parts) / n if n else None
            squares = sum(k * (v + (m - mean) ** 2) for k, m, v in parts)
            moments[label][c] = (mean, math.sqrt(squares / (n - 1)) if n > 1 else None)
    return classes, counts, seen, known, moments


def learning_curve(spark: SparkSession, folder: str, fractions=(0.01, 0.05, 0.1, 0.25, 0.5, 1.0), k: int = 10) -> DataFrame:
    """Cross-validated naive Bayes accuracy against the share of each training fold used (nested samples).

    The rows are counted once per fold and smallest sample that holds them; the
    models of all folds and samples are sums of these counts.
    """
    lab = _with_folds(_labelled(spark, folder), k).withColumn("_u", uniform(2, "learning-curve", "case_id"))
    sample = sum((F.col("_u") >= F.lit(f)).cast("int") for f in fractions)
    lab = written(lab.select("fold", "outcome", *NB_NOMINAL, *NB_NUMERIC, sample.alias("sample")), "learning-curve")
    sizes, values = _bayes_parts(lab, ["fold", "sample"])
    # A row lies in every sample whose share exceeds its draw, so the larger samples hold the smaller ones.
    ranks = [sum(g > f for g in fractions) for f in fractions]
    tested = None
    for fold in range(1, k + 1):
        right = []
        for i, rank in enumerate(ranks):
            train = lambda rows: [r for r in rows if r["fold"] != fold and r["sample"] < len(fractions) - rank]
            p = naive_bayes_score(_merged_bayes_model(train(sizes), train(values)), NB_NOMINAL, NB_NUMERIC)
            right.append(F.count_if(F.when(p > 0.5, "bad").otherwise("good") == F.col("outcome")).alias(f"right_{i}"))
        part = lab.filter(F.col("fold") == fold).agg(*right)
        tested = part if tested is None else tested.unionByName(part)
    right, n = tested.collect(), sum(r["n"] for r in sizes)
    rows = []
    for i, (fraction, rank) in enumerate(zip(fractions, ranks)):
        used = sum(r["n"] for r in sizes if r["sample"] < len(fractions) - rank)
        rows.append((float(fraction), used * (k - 1) / k, sum(r[f"right_{i}"] for r in right) / n if n else None))
    return spark.createDataFrame(rows, "fraction double, train_rows double, accuracy double")


def bias_variance(spark: SparkSession, folder: str, runs: int = 10) -> DataFrame:
    """Kohavi-Wolpert bias and variance of naive Bayes 0/1 loss over repeated half-samples.

    Each run trains on a seeded half of the training half and predicts the
    held-out half; per case, the spread of the predicted classes over runs
    gives variance and the disagreement of the main prediction with the
    truth gives bias.
    """
    lab = _labelled(spark, folder).withColumn("_test", uniform(5, "bv-split", "case_id") < 0.5)
    lab = cut_lineage(lab)
    test = lab.filter("_test")
    parts = []
    for r in range(runs):
        tr = lab.filter(~F.col("_test")).filter(uniform(100 + r, "bv-sample", "case_id") < 0.5)
        model = naive_bayes_model(tr, NB_NOMINAL, NB_NUMERIC)
        p = naive_bayes_score(model, NB_NOMINAL, NB_NUMERIC)
        parts.append(test.select("case_id", "outcome", F.lit(r).alias("run"), F.when(p > 0.5, "bad").otherwise("good").alias("pred")))
    u = parts[0]
    for x in parts[1:]:
        u = u.unionByName(x)
    per = u.groupBy("case_id", "outcome").agg(
        (F.count(F.when(F.col("pred") == "bad", 1)) / F.count(F.lit(1))).alias("pb"),
        F.avg((F.col("pred") != F.col("outcome")).cast("double")).alias("err"),
    )
    yb = (F.col("outcome") == "bad").cast("double")
    bias2 = ((yb - F.col("pb")) ** 2 + ((1 - yb) - (1 - F.col("pb"))) ** 2) / 2
    var = (1 - (F.col("pb") ** 2 + (1 - F.col("pb")) ** 2)) / 2
    r = per.agg(F.avg("err").alias("error"), F.avg(bias2).alias("bias"), F.avg(var).alias("variance"), F.count(F.lit(1)).alias("n")).collect()[0]
    return spark.createDataFrame([("error", r["error"]), ("bias", r["bias"]), ("variance", r["variance"]), ("test_rows", float(r["n"]))], "metric string, value double")


def decision_stump(spark: SparkSession, folder: str) -> DataFrame:
    """The best single binary split of the outcome with a missing-value branch."""
    lab = _labelled(spark, folder)
    long_num = lab.select("outcome", F.explode(F.array(*[F.struct(F.lit(c).alias("a"), F.col(c).alias("v")) for c in BIN_COLS])).alias("_kv")).select("outcome", "_kv.*")
    miss_num = long_num.filter(F.col("v").isNull()).groupBy("a").agg(F.count(F.when(F.col("outcome") == "good", 1)).alias("mg"), F.count(F.when(F.col("outcome") == "bad", 1)).alias("mb"))
    vals = long_num.filter(F.col("v").isNotNull()).groupBy("a", "v").agg(
        F.count(F.when(F.col("outcome") == "good", 1)).cast("double").alias("g"), F.count(F.when(F.col("outcome") == "bad", 1)).cast("double").alias("b")
    )
    sc = ordered_scan(cut_lineage(vals), ["a"], ["v"], sums=["g", "b"])
    tot = vals.groupBy("a").agg(F.sum("g").alias("tg"), F.sum("b").alias("tb"))
    from pyspark.sql import Window

    nxt = F.lead("v").over(Window.partitionBy("a").orderBy("v"))
    # one row per distinct value; the window only looks up the next value
    cand = sc.join(tot, "a").withColumn("_next", nxt).filter(F.col("_next").isNotNull())
    cand = cand.join(miss_num, "a", "left").fillna(0, ["mg", "mb"])
    lg, lb = F.col("cum_g"), F.col("cum_b")
    rg, rb = F.col("tg") - lg, F.col("tb") - lb
    err = F.least(lg, lb) + F.least(rg, rb) + F.least(F.col("mg"), F.col("mb"))
    num = cand.select(
        "a", ((F.col("v") + F.col("_next")) / 2).alias("cut"), err.alias("err"), lg.alias("lg"), lb.alias("lb"), rg.alias("rg"), rb.alias("rb"), "mg", "mb"
    ).withColumn("split", F.col("cut").cast("string")).withColumn("_ord", F.col("cut")).withColumn("_sord", F.lit(None).cast("string"))
    long_nom = lab.select("outcome", F.explode(F.array(*[F.struct(F.lit(c).alias("a"), F.col(c).alias("v")) for c in CASE_NOMINAL])).alias("_kv")).select("outcome", "_kv.*")
    cnt = long_nom.groupBy("a", "v").agg(F.count(F.when(F.col("outcome") == "good", 1)).alias("g"), F.count(F.when(F.col("outcome") == "bad", 1)).alias("b"))
    nm = cnt.filter(F.col("v").isNull()).select("a", F.col("g").alias("mg"), F.col("b").alias("mb"))
    nt = cnt.filter(F.col("v").isNotNull()).groupBy("a").agg(F.sum("g").alias("tg"), F.sum("b").alias("tb"))
    nc = cnt.filter(F.col("v").isNotNull()).join(nt, "a").join(nm, "a", "left").fillna(0, ["mg", "mb"])
    errn = F.least(F.col("g"), F.col("b")) + F.least(F.col("tg") - F.col("g"), F.col("tb") - F.col("b")) + F.least(F.col("mg"), F.col("mb"))
    nom = nc.select(
        "a", F.lit(None).cast("double").alias("cut"), errn.alias("err"), F.col("g").cast("double").alias("lg"), F.col("b").cast("double").alias("lb"),
        (F.col("tg") - F.col("g")).cast("double").alias("rg"), (F.col("tb") - F.col("b")).cast("double").alias("rb"), "mg", "mb", "v",
    ).withColumn("split", F.col("v")).withColumn("_ord", F.lit(None).cast("double")).withColumn("_sord", F.col("v"))
    allc = num.unionByName(nom.drop("v"))
    best = allc.orderBy(F.col("err"), F.col("a"), F.col("_ord"), F.col("_sord")).first()

    def pred(g, b):
        return "bad" if b > g else "good"

    rows = [
        (best["a"], best["split"], "left", pred(best["lg"], best["lb"]), int(best["lg"] + best["lb"])),
        (best["a"], best["split"], "right", pred(best["rg"], best["rb"]), int(best["rg"] + best["rb"])),
        (best["a"], best["split"], "missing", pred(best["mg"], best["mb"]), int(best["mg"] + best["mb"])),
    ]
    return spark.createDataFrame(rows, "attribute string, split string, branch string, predicted string, n bigint")


def one_rule_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Best single-attribute rule, numeric attributes first cut into ten equal-frequency bins."""
    lab = _labelled(spark, folder)
    num = ["age", "income", "amount", "rate"]
    cuts = equal_frequency_cuts(cases(spark, folder).select("case_id", *num), num)
    cols = [F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in CASE_NOMINAL]
    cols += [F.coalesce(bin_by_cuts(F.col(c), cuts[c]).cast("string"), F.lit("missing")).alias(c) for c in num]
    x = lab.select("outcome", *cols)
    long = x.select("outcome", F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in CASE_NOMINAL + num])).alias("_kv")).select("outcome", "_kv.*")
    cnt = long.groupBy("attribute", "value").agg(F.count(F.when(F.col("outcome") == "good", 1)).alias("g"), F.count(F.when(F.col("outcome") == "bad", 1)).alias("b"))
    cnt = cut_lineage(cnt.withColumn("predicted", F.when(F.col("b") > F.col("g"), "bad").otherwise("good")).withColumn("n", F.col("g") + F.col("b")))
    acc = cnt.groupBy("attribute").agg((F.sum(F.greatest("g", "b")) / F.sum("n")).alias("accuracy"))
    best = acc.orderBy(F.col("accuracy").desc(), F.col("attribute")).first()
    return cnt.filter(F.col("attribute") == best["attribute"]).select(
        "attribute", "value", "predicted", F.col("n").cast("long").alias("n"), F.lit(best["accuracy"]).alias("accuracy")
    )


def least_median_squares(spark: SparkSession, folder: str, candidates: int = 300, seed: int = 11) -> DataFrame:
    """Robust line of amount on duration: of lines through seeded pairs of cases, the one
    with the least median squared residual over all cases."""
    c = cut_lineage(cases(spark, folder).filter(F.col("amount").isNotNull() & F.col("duration_months").isNotNull()).select("case_id", "duration_months", "amount"))
    pts = c.withColumn("_u", uniform(seed, "lms", "case_id")).orderBy("_u").limit(2 * candidates).collect()
    lines = []
    for i in range(0, len(pts) - 1, 2):
        a, b = pts[i], pts[i + 1]
        if b["duration_months"] != a["duration_months"]:
            slope = (b["amount"] - a["amount"]) / (b["duration_months"] - a["duration_months"])
            lines.append((i // 2, float(a["amount"] - slope * a["duration_months"]), float(slope)))
    cand = spark.createDataFrame(lines, "candidate int, intercept double, slope double")
    # the candidate table has a fixed size
    res = c.crossJoin(F.broadcast(cand)).withColumn("_r2", (F.col("amount") - F.col("intercept") - F.col("slope") * F.col("duration_months")) ** 2)
    med = res.groupBy("candidate", "intercept", "slope").agg(F.percentile_approx("_r2", 0.5, 10000).alias("median_squared_residual"))
    return med.orderBy("median_squared_residual", "candidate").limit(1).select("intercept", "slope", "median_squared_residual")


def _base_oof(spark, folder):
    lab = _with_folds(_labelled(spark, folder))
    nb = _oof_naive_bayes(lab).select("case_id", F.col("p_bad").alias("p_nb"))
    lr = case_cv_predictions(spark, folder).select("case_id", "outcome", "y", "fold", F.col("p_bad").alias("p_lr"))
    return cut_lineage(lr.join(nb, "case_id"))


def stacking(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic meta-model on out-of-fold probabilities of naive Bayes and ridge logistic models."""
    base = _base_oof(spark, folder)
    logit = lambda c: F.log(F.greatest(F.col(c), F.lit(1e-12)) / F.greatest(1 - F.col(c), F.lit(1e-12)))
    x = base.withColumn("l_nb", logit("p_nb")).withColumn("l_lr", logit("p_lr"))
    beta = fit_ridge_logistic(x, ["l_nb", "l_lr"], "y", F.array(F.lit(0)), {0: 1e-6})[0]
    return x.select("case_id", score(beta, ["l_nb", "l_lr"]).alias("p_bad"))


def bootstrap_counts(df: DataFrame, bags: int, seed: int) -> DataFrame:
    """``df`` with ``copies``: how often each of ``bags`` samples, as large as ``df`` and drawn with replacement, holds the row."""
    ranked = cut_lineage(class_rank(df.withColumn("_all", F.lit(0)), "_all", seed, "bag-rank"))
    n = ranked.count()
    draws = df.sparkSession.range(n * bags).select(
        (F.floor(uniform(seed, "bag-draw", "id") * n) + 1).cast("long").alias("class_rank"), (F.col("id") % bags).alias("_bag")
    )
    counts = draws.groupBy("class_rank").agg(F.array(*[F.count(F.when(F.col("_bag") == b, 1)).cast("double") for b in range(bags)]).alias("copies"))
    return ranked.join(counts, "class_rank", "left").drop("class_rank", "_all").withColumn("copies", F.coalesce("copies", F.array_repeat(F.lit(0.0), bags)))


def bagged_trees(train: DataFrame, bags: int = 10, seed: int = 3):
    """Decision trees fitted on bootstrap samples of labelled cases; returns a function that adds their mean ``p_bad``."""
    prep = _tree_prep(train)
    drawn = cut_lineage(prep(bootstrap_counts(train, bags, seed)).select("y", "features", "copies"))
    trees = [
        DecisionTreeClassifier(labelCol="y", weightCol="copy", maxDepth=6, minInstancesPerNode=10, seed=seed).fit(
            drawn.withColumn("copy", F.col("copies")[b]).filter("copy > 0")
        )
        for b in range(bags)
    ]

    def add_score(df: DataFrame) -> DataFrame:
        out = prep(df).withColumn("p_bad", F.lit(0.0))
        for tree in trees:
            out = tree.transform(out).withColumn("p_bad", F.col("p_bad") + positive_probability(df) / len(trees)).drop("rawPrediction", "probability", "prediction")
        return out.drop("features")

    return add_score


def bagging(spark: SparkSession, folder: str, bags: int = 10, seed: int = 3) -> DataFrame:
    """Average of P(bad) from decision trees fitted on ten bootstrap samples of the labelled cases."""
    scored = bagged_trees(_labelled(spark, folder), bags, seed)(cases(spark, folder))
    return scored.select("case_id", "p_bad", F.when(F.col("p_bad") > 0.5, "bad").otherwise("good").alias("predicted"))


def adaboost(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """AdaBoost.M1 with decision stumps; one aggregate of weighted class counts per round."""
    lab = _labelled(spark, folder)
    num = ["age", "income", "amount", "rate"]
    cuts = equal_frequency_cuts(lab.select("case_id", *num), num)
    cand = []
    for c in num:
        for cut in cuts[c]:
            cand.append((c, cut))
    x = lab.select("case_id", "y", *num, *CASE_NOMINAL).withColumn("_w", F.lit(1.0))
    x = cut_lineage(x.withColumn("_w", F.col("_w") / F.lit(float(x.count()))))
    out = []
    for r in range(1, rounds + 1):
        # weighted error of every candidate stump in one aggregate
        aggs = []
        for i, (c, cut) in enumerate(cand):
            side = F.coalesce(F.col(c) <= F.lit(cut), F.lit(False))
            aggs += [F.sum(F.when(side & (F.col("y") == 1), F.col("_w")).otherwise(0.0)).alias(f"lb{i}"), F.sum(F.when(side & (F.col("y") == 0), F.col("_w")).otherwise(0.0)).alias(f"lg{i}")]
        aggs += [F.sum(F.when(F.col("y") == 1, F.col("_w")).otherwise(0.0)).alias("tb"), F.sum("_w").alias("tw")]
        row = x.agg(*aggs).collect()[0]
        best = None
        for i, (c, cut) in enumerate(cand):
            lb, lg = row[f"lb{i}"], row[f"lg{i}"]
            rb, rg = row["tb"] - lb, (row["tw"] - row["tb"]) - lg
            err = (min(lb, lg) + min(rb, rg)) / row["tw"]
            if best is None or err < best[0]:
                best = (err, c, cut, 1.0 if lb > lg else 0.0, 1.0 if rb > rg else 0.0)
        err, c, cut, lpred, rpred = best
        err = min(max(err, 1e-10), 0.5 - 1e-10)
        alpha = math.log((1 - err) / err)
        out.append((r, float(err), float(alpha)))
        pred = F.when(F.coalesce(F.col(c) <= F.lit(cut), F.lit(False)), F.lit(lpred)).otherwise(F.lit(rpred))
        x = x.withColumn("_w", F.when(pred != F.col("y"), F.col("_w") * math.exp(alpha)).otherwise(F.col("_w")))
        tw = x.agg(F.sum("_w")).collect()[0][0]
        x = cut_lineage(x.withColumn("_w", F.col("_w") / F.lit(tw)))
    return spark.createDataFrame(out, "round int, error double, vote_weight double")
