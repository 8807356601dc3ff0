"""Jobs over the labelled case records: profiles, transforms, scores and samples.

Every job starts from :func:`sparkmine.sources.tables.cases`: one row per
case_id, NaN as NULL, nominal text trimmed and lower-cased.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.columns import uniform
from sparkmine.operators.contingency import (
    contingency_measures,
    long_nominal,
    pairwise_entropies,
    symmetric_uncertainty,
    with_p_value,
)
from sparkmine.operators.ordered import dense_row_number, ordered_scan
from sparkmine.operators.prepare import (
    column_stats,
    indicators,
    normalize,
    replace_missing as fill_missing,
    standardize,
    unpivot_columns,
)
from sparkmine.operators.stats import exact_quantiles
from sparkmine.operators.cluster import kmeans
from sparkmine.operators.neighbors import knn_join
from sparkmine.session import cut_lineage
from sparkmine.sources.tables import CASE_NOMINAL, CASE_NUMERIC, cases, labelled_cases

BIN_COLS = ["age", "income", "balance", "amount", "rate"]
DOMAINS = {
    "housing": ["own", "rent", "free"],
    "phone": ["yes", "no"],
    "grade": ["1", "2", "3", "4", "5"],
}


def standardize_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric case attributes standardised by mean and sample sd of the whole table."""
    c = cases(spark, folder)
    return standardize(c, CASE_NUMERIC).select("case_id", *CASE_NUMERIC)


def normalize_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric case attributes scaled to [0, 1] by their minimum and maximum."""
    c = cases(spark, folder)
    return normalize(c, CASE_NUMERIC).select("case_id", *CASE_NUMERIC)


def replace_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numeric cells get the column mean, nominal cells the mode."""
    c = cases(spark, folder)
    return fill_missing(c, CASE_NUMERIC, CASE_NOMINAL).select("case_id", *CASE_NUMERIC, *CASE_NOMINAL, "outcome")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, distinct, min, max, mean and sd per column; counts per nominal value."""
    c = cases(spark, folder, clean_all_text=True)
    cols = [f for f in c.schema.fields if f.name != "case_id"]
    aggs = []
    for f in cols:
        x = F.col(f.name)
        aggs += [F.count(F.when(x.isNull(), 1)).alias(f"{f.name}__miss"), F.count_distinct(x).alias(f"{f.name}__nd")]
        if isinstance(f.dataType, T.DoubleType):
            aggs += [
                F.min(x).alias(f"{f.name}__min"),
                F.max(x).alias(f"{f.name}__max"),
                F.avg(x).alias(f"{f.name}__mean"),
                F.stddev_samp(x).alias(f"{f.name}__sd"),
                F.count(x).alias(f"{f.name}__n"),
            ]
        elif isinstance(f.dataType, T.TimestampType):
            aggs += [
                F.min(F.unix_micros(x) / 1e6).alias(f"{f.name}__min"),
                F.max(F.unix_micros(x) / 1e6).alias(f"{f.name}__max"),
            ]
    row = c.agg(*aggs).collect()[0]
    rows = []
    for f in cols:
        n = f.name
        if isinstance(f.dataType, T.DoubleType):
            cnt = row[f"{n}__n"]
            sd = row[f"{n}__sd"] if cnt and cnt > 1 else (0.0 if cnt == 1 else None)
            rows.append((n, None, row[f"{n}__miss"], row[f"{n}__nd"], row[f"{n}__min"], row[f"{n}__max"], row[f"{n}__mean"], sd, None))
        elif isinstance(f.dataType, T.TimestampType):
            rows.append((n, None, row[f"{n}__miss"], row[f"{n}__nd"], row[f"{n}__min"], row[f"{n}__max"], None, None, None))
        else:
            rows.append((n, None, row[f"{n}__miss"], row[f"{n}__nd"], None, None, None, None, None))
    schema = "column string, value string, missing bigint, n_distinct bigint, min double, max double, mean double, sd double, count bigint"
    head = spark.createDataFrame(rows, schema)
    text = [f.name for f in cols if isinstance(f.dataType, T.StringType)]
    values = (
        unpivot_columns(c, [], text, "string")
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "column",
            "value",
            *[F.lit(None).cast(t).alias(n) for n, t in [("missing", "bigint"), ("n_distinct", "bigint"), ("min", "double"), ("max", "double"), ("mean", "double"), ("sd", "double")]],
            "count",
        )
    )
    return head.unionByName(values)


def remove_useless(spark: SparkSession, folder: str, max_distinct_pct: float = 99.0) -> DataFrame:
    """Columns that carry no information: all missing, constant, or nominal and nearly unique."""
    c = cases(spark, folder, clean_all_text=True)
    cols = [f for f in c.schema.fields if f.name not in ("case_id", "outcome")]
    aggs = []
    for f in cols:
        aggs += [F.count(f.name).alias(f"{f.name}__nm"), F.count_distinct(f.name).alias(f"{f.name}__nd")]
    row = c.agg(*aggs).collect()[0]
    rows = []
    for f in cols:
        nm, nd = row[f"{f.name}__nm"], row[f"{f.name}__nd"]
        useless = nm == 0 or nd == 1 or (isinstance(f.dataType, T.StringType) and nd / nm * 100 > max_distinct_pct)
        rows.append((f.name, nm, nd, bool(useless)))
    return spark.createDataFrame(rows, "column string, non_missing bigint, n_distinct bigint, useless boolean")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation and sample covariance of every ordered pair of numeric attributes and the class."""
    c = cases(spark, folder).withColumn(
        "is_bad", F.when(F.col("outcome") == "bad", 1.0).when(F.col("outcome") == "good", 0.0)
    )
    cols = CASE_NUMERIC + ["is_bad"]
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        key = f"{a}__{b}"
        aggs += [
            F.count(F.when(both, 1)).alias(f"{key}__n"),
            F.covar_samp(xa, xb).alias(f"{key}__cov"),
            F.var_samp(xa).alias(f"{key}__va"),
            F.var_samp(xb).alias(f"{key}__vb"),
            F.corr(xa, xb).alias(f"{key}__r"),
        ]
    row = c.agg(*aggs).collect()[0]
    rows = []
    for a, b in pairs:
        key = f"{a}__{b}"
        n, cov, va, vb, r = (row[f"{key}__{s}"] for s in ("n", "cov", "va", "vb", "r"))
        if a == b:
            r = 1.0 if va not in (None, 0.0) else None
        elif va in (None, 0.0) or vb in (None, 0.0) or (r is not None and math.isnan(r)):
            r = None
        rows.append((a, b, n, cov, r))
        if a != b:
            rows.append((b, a, n, cov, r))
    return spark.createDataFrame(rows, "a string, b string, n bigint, covariance double, correlation double")


def discretize_equal_width(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins per numeric attribute, closed on the right; NULLs on their own row."""
    c = cases(spark, folder)
    stats = column_stats(c, BIN_COLS)
    long = unpivot_columns(c, [], BIN_COLS)
    lo = F.element_at(F.create_map(*itertools.chain(*[(F.lit(k), F.lit(stats[k]["min"])) for k in BIN_COLS])), F.col("column"))
    hi = F.element_at(F.create_map(*itertools.chain(*[(F.lit(k), F.lit(stats[k]["max"])) for k in BIN_COLS])), F.col("column"))
    width = (hi - lo) / F.lit(float(bins))
    raw = F.ceil((F.col("value") - lo) / width).cast("int")
    b = F.when(F.col("value").isNull(), F.lit(None)).when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    counted = long.withColumn("bin", b.cast("int")).groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    lo2 = F.element_at(F.create_map(*itertools.chain(*[(F.lit(k), F.lit(stats[k]["min"])) for k in BIN_COLS])), F.col("column"))
    hi2 = F.element_at(F.create_map(*itertools.chain(*[(F.lit(k), F.lit(stats[k]["max"])) for k in BIN_COLS])), F.col("column"))
    w2 = (hi2 - lo2) / F.lit(float(bins))
    lower = F.when(F.col("bin").isNotNull(), F.when(hi2 == lo2, lo2).otherwise(lo2 + (F.col("bin") - 1) * w2))
    upper = F.when(F.col("bin").isNotNull(), F.when((F.col("bin") == bins) | (hi2 == lo2), hi2).otherwise(lo2 + F.col("bin") * w2))
    return counted.select("column", "bin", lower.alias("lower"), upper.alias("upper"), F.col("n").cast("long").alias("n"))


def equal_frequency_cuts(df: DataFrame, cols, bins: int = 10) -> dict[str, list[float]]:
    """Distinct exact quantile cut points per column (0.1 ... 0.9 for ten bins)."""
    probs = [i / bins for i in range(1, bins)]
    q = exact_quantiles(unpivot_columns(df, [], cols), ["column"], "value", probs).collect()
    cuts: dict[str, list[float]] = {c: [] for c in cols}
    for r in sorted(q, key=lambda r: (r["column"], r["prob"])):
        cuts[r["column"]].append(r["quantile"])
    return {c: sorted(set(v)) for c, v in cuts.items()}


def bin_by_cuts(value, cuts: list[float]):
    """1 + number of cuts strictly below the value (bins closed on the right)."""
    expr = F.lit(1)
    for cut in cuts:
        expr = expr + F.when(value > F.lit(cut), 1).otherwise(0)
    return F.when(value.isNotNull(), expr)


def discretize_equal_frequency(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Ten near-equal-count bins per numeric attribute at exact quantile cut points."""
    c = cut_lineage(cases(spark, folder).select("case_id", *BIN_COLS))
    cuts = equal_frequency_cuts(c, BIN_COLS, bins)
    long = unpivot_columns(c, [], BIN_COLS).filter(F.col("value").isNotNull())
    b = F.lit(None).cast("int")
    for col in BIN_COLS:
        b = F.when(F.col("column") == col, bin_by_cuts(F.col("value"), cuts[col])).otherwise(b)
    counts = long.withColumn("bin", b.cast("int")).groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    rows = []
    for col in BIN_COLS:
        cs = cuts[col]
        for i in range(len(cs) + 1):
            rows.append((col, i + 1, cs[i - 1] if i > 0 else None, cs[i] if i < len(cs) else None))
    frame = spark.createDataFrame(rows, "column string, bin int, lower double, upper double")
    return frame.join(counts, ["column", "bin"], "left").select(
        "column", "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def _mdl_accepts(n, k, ent, k1, ent1, k2, ent2, gain) -> bool:
    delta = math.log2(3**k - 2) - (k * ent - k1 * ent1 - k2 * ent2)
    return gain > (math.log2(n - 1) + delta) / n


def _ent2(a: float, b: float) -> float:
    n = a + b
    out = 0.0
    for x in (a, b):
        if x > 0:
            out -= (x / n) * math.log2(x / n)
    return out


def discretize_mdl(spark: SparkSession, folder: str, classes=("good", "bad")) -> DataFrame:
    """Supervised cut points by recursive entropy splits with the Fayyad-Irani MDL stop rule.

    Each depth is one round over the distinct (column, value) class counts:
    a range-partitioned running sum gives the class counts left of every
    candidate cut, and the best cut of every open interval is chosen at once.
    """
    c = labelled_cases(spark, folder)
    long = unpivot_columns(c, ["outcome"], BIN_COLS).filter(F.col("value").isNotNull())
    g, b = classes
    counts = cut_lineage(
        long.groupBy("column", "value").agg(
            F.count(F.when(F.col("outcome") == g, 1)).cast("double").alias("_g"),
            F.count(F.when(F.col("outcome") == b, 1)).cast("double").alias("_b"),
        )
    )
    # intervals: (column, lo, hi) with lo exclusive, hi inclusive; None = open end
    accepted: dict[str, list[float]] = {col: [] for col in BIN_COLS}
    open_intervals = [(col, None, None) for col in BIN_COLS]
    depth = 0
    while open_intervals:
        depth += 1
        iv = spark.createDataFrame(open_intervals, "column string, lo double, hi double").withColumn("interval", F.monotonically_increasing_id())
        inside = counts.join(F.broadcast(iv), "column").filter(
            (F.col("lo").isNull() | (F.col("value") > F.col("lo"))) & (F.col("hi").isNull() | (F.col("value") <= F.col("hi")))
        )
        scanned = ordered_scan(inside.select("interval", "column", "value", "_g", "_b"), ["interval"], ["value"], sums=["_g", "_b"])
        tot = inside.groupBy("interval").agg(F.sum("_g").alias("tg"), F.sum("_b").alias("tb"), F.count(F.lit(1)).alias("nv"))
        # candidate cut after each value except the last of the interval
        cand = scanned.join(tot, "interval").filter(F.col("cum__g") + F.col("cum__b") < F.col("tg") + F.col("tb"))
        lg, lb = F.col("cum__g"), F.col("cum__b")
        rg, rb = F.col("tg") - lg, F.col("tb") - lb
        nl, nr, nt = lg + lb, rg + rb, F.col("tg") + F.col("tb")

        def h(x, y):
            s = x + y
            return -(F.when(x > 0, x / s * F.log2(x / s)).otherwise(0.0) + F.when(y > 0, y / s * F.log2(y / s)).otherwise(0.0))

        cand = cand.withColumn("_e", (nl * h(lg, lb) + nr * h(rg, rb)) / nt)
        best = cand.groupBy("interval").agg(
            F.min_by(F.struct("value", "cum__g", "cum__b", "tg", "tb"), F.struct(F.col("_e"), F.col("value"))).alias("b"),
            F.min("_e").alias("_e"),
        )
        # the cut lies half-way to the next distinct value of the interval
        nextv = inside.join(best.select("interval", F.col("b.value").alias("_bv")), "interval").filter(
            F.col("value") > F.col("_bv")
        ).groupBy("interval").agg(F.min("value").alias("_nv"))
        found = best.join(nextv, "interval").join(iv, "interval").collect()
        new_open = []
        for r in found:
            bb = r["b"]
            lg_, lb_, tg_, tb_ = bb["cum__g"], bb["cum__b"], bb["tg"], bb["tb"]
            rg_, rb_ = tg_ - lg_, tb_ - lb_
            n = tg_ + tb_
            ent = _ent2(tg_, tb_)
            e1, e2 = _ent2(lg_, lb_), _ent2(rg_, rb_)
            k = (tg_ > 0) + (tb_ > 0)
            k1 = (lg_ > 0) + (lb_ > 0)
            k2 = (rg_ > 0) + (rb_ > 0)
            gain = ent - r["_e"]
            if n > 1 and _mdl_accepts(n, k, ent, k1, e1, k2, e2, gain):
                cut = (bb["value"] + r["_nv"]) / 2.0
                accepted[r["column"]].append(cut)
                new_open += [(r["column"], r["lo"], cut), (r["column"], cut, r["hi"])]
        open_intervals = new_open
    rows = []
    for col in BIN_COLS:
        for i, cut in enumerate(sorted(accepted[col])):
            rows.append((col, i + 1, float(cut)))
    return spark.createDataFrame(rows, "column string, cut_no int, cut double")


def nominal_to_binary(spark: SparkSession, folder: str) -> DataFrame:
    """One 0/1 indicator per declared value (two-valued attributes keep one indicator), long form."""
    c = cases(spark, folder)
    structs = []
    for col in ("housing", "grade"):
        for v in DOMAINS[col]:
            ind = F.when(F.col(col) == v, 1).when(F.col(col).isin(DOMAINS[col]), 0)
            structs.append(F.struct(F.lit(f"{col}={v}").alias("indicator"), ind.alias("value")))
    ind = F.when(F.col("phone") == "yes", 1).when(F.col("phone") == "no", 0)
    structs.append(F.struct(F.lit("phone=yes").alias("indicator"), ind.alias("value")))
    return c.select("case_id", F.explode(F.array(*structs)).alias("_i")).select(
        "case_id", "_i.indicator", F.col("_i.value").cast("int").alias("value")
    )


def contingency_chi2(spark: SparkSession, folder: str) -> DataFrame:
    """Per nominal attribute: contingency with the outcome, entropies, chi-squared, df and p-value."""
    c = labelled_cases(spark, folder)
    m = contingency_measures(long_nominal(c, CASE_NOMINAL, "outcome", missing=None))
    return with_p_value(m).select("attribute", "n", "h_attribute", "h_class", "h_joint", "chi2", "df", "p_value")


def _ranked(df: DataFrame, score: str) -> DataFrame:
    w = Window.orderBy(F.col(score).desc(), F.col("attribute"))
    # at most one row per attribute: a window over a handful of rows
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def info_gain_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Nominal attributes ranked by information gain, with gain ratio and symmetric uncertainty."""
    c = labelled_cases(spark, folder)
    m = contingency_measures(long_nominal(c, CASE_NOMINAL, "outcome"))
    gain = F.col("h_class") + F.col("h_attribute") - F.col("h_joint")
    out = m.select(
        "attribute",
        gain.alias("gain"),
        F.when(F.col("h_attribute") > 0, gain / F.col("h_attribute")).otherwise(0.0).alias("gain_ratio"),
        F.when(F.col("h_class") + F.col("h_attribute") > 0, 2 * gain / (F.col("h_class") + F.col("h_attribute"))).otherwise(0.0).alias("sym_uncertainty"),
    )
    return _ranked(out, "gain")


def chi_squared_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Nominal attributes ranked by the chi-squared statistic against the outcome."""
    c = labelled_cases(spark, folder)
    m = contingency_measures(long_nominal(c, CASE_NOMINAL, "outcome"))
    return _ranked(m.select("attribute", "chi2"), "chi2")


def one_rule_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Nominal attributes ranked by the training accuracy of their one-attribute rule."""
    c = labelled_cases(spark, folder)
    cells = long_nominal(c, CASE_NOMINAL, "outcome").groupBy("attribute", "value", "class").count()
    best = cells.groupBy("attribute", "value").agg(F.max("count").alias("m"), F.sum("count").alias("n"))
    acc = best.groupBy("attribute").agg((F.sum("m") / F.sum("n")).alias("accuracy"))
    return _ranked(acc, "accuracy")


def zero_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The majority outcome and its share of labelled cases."""
    c = labelled_cases(spark, folder)
    counts = c.groupBy("outcome").count()
    return counts.agg(
        F.min_by("outcome", F.struct((-F.col("count")).alias("c"), F.col("outcome").alias("o"))).alias("majority"),
        F.sum("count").cast("long").alias("n"),
        (F.max("count") / F.sum("count")).alias("accuracy"),
    )


def case_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 1-based row numbers of the cases in order of opening time, then case_id."""
    c = cases(spark, folder).select("case_id", "opened_at")
    return dense_row_number(c, ["opened_at", "case_id"]).select("case_id", "opened_at", "row_id")


def _su_tables(spark: SparkSession, folder: str):
    c = labelled_cases(spark, folder)
    cols = CASE_NOMINAL + ["outcome"]
    h1, h2 = pairwise_entropies(c, cols)

    def su(a, b):
        key = (a, b) if (a, b) in h2 else (b, a)
        return symmetric_uncertainty(h1[a], h1[b], h2[key])

    return su


def _merit(subset, su) -> float:
    k = len(subset)
    rcf = sum(su(a, "outcome") for a in subset) / k
    pairs = list(itertools.combinations(subset, 2))
    rff = sum(su(a, b) for a, b in pairs) / len(pairs) if pairs else 0.0
    return k * rcf / math.sqrt(k + k * (k - 1) * rff)


def cfs_subset_merit(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation-based merit of every subset of up to three nominal attributes."""
    su = _su_tables(spark, folder)
    rows = []
    for k in (1, 2, 3):
        for subset in itertools.combinations(sorted(CASE_NOMINAL), k):
            rows.append((list(subset), k, float(_merit(subset, su))))
    return spark.createDataFrame(rows, "subset array<string>, size int, merit double")


def greedy_subset_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy forward search over nominal attributes on correlation-based merit."""
    su = _su_tables(spark, folder)
    chosen: list[str] = []
    best_merit = -math.inf
    rows = []
    step = 0
    while True:
        cands = [(a, _merit(chosen + [a], su)) for a in sorted(CASE_NOMINAL) if a not in chosen]
        if not cands:
            break
        top = max(m for _, m in cands)
        a = min(x for x, mm in cands if mm == top)
        m = top
        if m <= best_merit:
            break
        chosen.append(a)
        best_merit = m
        step += 1
        rows.append((step, a, float(m)))
    return spark.createDataFrame(rows, "step int, attribute string, merit double")


def complete_rows(df: DataFrame, cols) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def mahalanobis_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each case from the mean, scaled by the inverse sample covariance."""
    cols = BIN_COLS
    c = complete_rows(cases(spark, folder), cols)
    aggs = [F.avg(a).alias(f"m_{a}") for a in cols]
    aggs += [F.covar_samp(a, b).alias(f"c_{a}_{b}") for a in cols for b in cols]
    row = c.agg(*aggs).collect()[0]
    mean = np.array([row[f"m_{a}"] for a in cols])
    cov = np.array([[row[f"c_{a}_{b}"] for b in cols] for a in cols])
    inv = np.linalg.pinv(cov)
    d = [F.col(a) - F.lit(float(m)) for a, m in zip(cols, mean)]
    q = F.lit(0.0)
    for i in range(len(cols)):
        for j in range(len(cols)):
            q = q + d[i] * F.lit(float(inv[i, j])) * d[j]
    return c.select("case_id", F.sqrt(F.greatest(q, F.lit(0.0))).alias("distance"))


def pca_fit(df: DataFrame, cols, variance: float = 0.95):
    """Eigen-decomposition of the correlation matrix (one aggregate, d x d on the driver)."""
    stats = column_stats(df, cols)
    kept = [c for c in cols if stats[c]["sd"] not in (None, 0.0)]
    row = df.agg(*[F.corr(a, b).alias(f"{a}__{b}") for a in kept for b in kept]).collect()[0]
    corr = np.array([[1.0 if a == b else row[f"{a}__{b}"] for b in kept] for a in kept])
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(-vals)
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    total = float(vals.sum())
    cum = np.cumsum(vals) / total
    n_keep = int(np.searchsorted(cum, variance - 1e-12) + 1)
    return kept, stats, vals, vecs, total, cum, min(n_keep, len(kept))


def pca_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Principal components of the standardised numeric attributes covering 95% of the variance."""
    c = complete_rows(cases(spark, folder), CASE_NUMERIC)
    kept, _, vals, vecs, total, cum, n_keep = pca_fit(c, CASE_NUMERIC)
    rows = []
    for j in range(n_keep):
        for i, col in enumerate(kept):
            rows.append((j + 1, col, float(vals[j]), float(vals[j] / total), float(cum[j]), float(vecs[i, j])))
    return spark.createDataFrame(rows, "component int, column string, eigenvalue double, share double, cumulative double, loading double")


def pca_case_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Component scores of every complete case."""
    c = complete_rows(cases(spark, folder), CASE_NUMERIC)
    kept, stats, vals, vecs, total, cum, n_keep = pca_fit(c, CASE_NUMERIC)
    z = standardize(c, kept, stats=stats)
    scores = []
    for j in range(n_keep):
        s = F.lit(0.0)
        for i, col in enumerate(kept):
            s = s + F.col(col) * F.lit(float(vecs[i, j]))
        scores.append(F.struct(F.lit(j + 1).alias("component"), s.alias("score")))
    return z.select("case_id", F.explode(F.array(*scores)).alias("_s")).select("case_id", "_s.*")


def kmeans_cases(spark: SparkSession, folder: str, k: int = 4, seed: int = 10) -> DataFrame:
    """Weighted k-means (k = 4) on the standardised numeric attributes."""
    c = complete_rows(cases(spark, folder), BIN_COLS)
    z = cut_lineage(standardize(c, BIN_COLS).select("case_id", *BIN_COLS, "weight"))
    model = kmeans(z, "case_id", BIN_COLS, k=k, seed=seed, weight="weight")
    return model.assign(z, distance="distance").select("case_id", "cluster", "distance")


def kmeans_case_centres(spark: SparkSession, folder: str, k: int = 4, seed: int = 10) -> DataFrame:
    """Centres of the case clusters with weighted sizes and weighted squared error."""
    c = complete_rows(cases(spark, folder), BIN_COLS)
    z = cut_lineage(standardize(c, BIN_COLS).select("case_id", *BIN_COLS, "weight"))
    model = kmeans(z, "case_id", BIN_COLS, k=k, seed=seed, weight="weight")
    a = model.assign(z, distance="_d")
    return a.groupBy("cluster").agg(
        F.sum("weight").alias("weight"),
        (F.sum(F.col("weight") * F.col("_d") * F.col("_d"))).alias("squared_error"),
        *[F.avg(col).alias(col) for col in BIN_COLS],
    )


def class_rank(df: DataFrame, label: str, seed: int, purpose: str, id_col: str = "case_id") -> DataFrame:
    """Rank of each row within its class in a seeded hash order (1-based, distributed)."""
    withu = df.withColumn("_u", uniform(seed, purpose, id_col)).withColumn("_one", F.lit(1.0))
    ranked = ordered_scan(withu, [label], ["_u", id_col], sums=["_one"])
    return ranked.withColumn("class_rank", F.col("cum__one").cast("long")).drop("_one", "cum__one", "_u")


def stratified_folds(spark: SparkSession, folder: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Ten folds stratified by outcome: fold sizes within a class differ by at most one."""
    c = labelled_cases(spark, folder).select("case_id", "outcome")
    r = class_rank(c, "outcome", seed, "folds")
    return r.select("case_id", "outcome", (((F.col("class_rank") - 1) % k) + 1).cast("int").alias("fold"))


def spread_subsample(spark: SparkSession, folder: str, max_ratio: float = 1.0, seed: int = 1) -> DataFrame:
    """Cap every class at max_ratio times the smallest class, sampling without replacement."""
    c = labelled_cases(spark, folder).select("case_id", "outcome")
    sizes = {r["outcome"]: r["count"] for r in c.groupBy("outcome").count().collect()}
    smallest = min(sizes.values())
    cap = int(math.floor(max_ratio * smallest))
    r = class_rank(c, "outcome", seed, "spread")
    return r.filter(F.col("class_rank") <= F.lit(cap)).select("case_id", "outcome")


def balanced_resample(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """Bootstrap of the labelled cases biased to equal class frequencies.

    N draws in all, N / |classes| per class, each uniform over the class's
    cases: draw ids come from ``spark.range`` and meet the cases through a
    join on (class, rank), so no class is ever gathered in one task.
    """
    c = labelled_cases(spark, folder).select("case_id", "outcome")
    sizes = {r["outcome"]: r["count"] for r in c.groupBy("outcome").count().collect()}
    n_total = sum(sizes.values())
    classes = sorted(sizes)
    share = [n_total // len(classes)] * len(classes)
    for i in range(n_total - sum(share)):
        share[i] += 1
    ranked = class_rank(c, "outcome", seed, "resample-rank")
    draws = None
    for cls, t in zip(classes, share):
        d = spark.range(t).select(
            F.lit(cls).alias("outcome"),
            (F.floor(uniform(seed, f"resample-{cls}", "id") * F.lit(sizes[cls])) + 1).cast("long").alias("class_rank"),
        )
        draws = d if draws is None else draws.unionByName(d)
    picked = draws.groupBy("outcome", "class_rank").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return ranked.join(picked, ["outcome", "class_rank"]).select("case_id", "outcome", "copies")


def smote_oversample(spark: SparkSession, folder: str, k: int = 5, seed: int = 1) -> DataFrame:
    """One synthetic case per bad case, interpolated towards one of its five nearest bad cases."""
    c = complete_rows(cases(spark, folder).filter(F.col("outcome") == "bad"), BIN_COLS).select("case_id", *BIN_COLS)
    c = cut_lineage(c)
    nn = knn_join(c, c, "case_id", BIN_COLS, k)
    counts = nn.groupBy("left_id").agg(F.max("rank").alias("_m"))
    pick = counts.select(
        "left_id", (F.floor(uniform(seed, "smote-pick", "left_id") * F.col("_m")) + 1).cast("int").alias("rank")
    )
    chosen = nn.join(pick, ["left_id", "rank"])
    src = c.select(F.col("case_id").alias("left_id"), *[F.col(x).alias(f"s_{x}") for x in BIN_COLS])
    nb = c.select(F.col("case_id").alias("right_id"), *[F.col(x).alias(f"n_{x}") for x in BIN_COLS])
    j = chosen.join(src, "left_id").join(nb, "right_id").withColumn("_g", uniform(seed, "smote-gap", "left_id"))
    return j.select(
        F.col("left_id").alias("source_case_id"),
        F.col("right_id").alias("neighbour_case_id"),
        *[(F.col(f"s_{x}") + F.col("_g") * (F.col(f"n_{x}") - F.col(f"s_{x}"))).alias(x) for x in BIN_COLS],
    )


def nominal_indicator_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """housing and phone as 0/1 indicators per value (all 0 when NULL)."""
    names = []
    for col in ("housing", "phone"):
        df = indicators(df, col, DOMAINS[col], null_as_zero=True)
        names += [f"{col}={v}" for v in DOMAINS[col]]
    return df, names


def class_association_rules(spark: SparkSession, folder: str, min_support: float = 0.05, min_confidence: float = 0.6) -> DataFrame:
    """Rules from sets of attribute=value items to the outcome, with support, confidence and lift.

    Cases are first counted per combination of values; a cube over those few
    rows then gives the count of every item set, with and without the outcome.
    """
    combined = cut_lineage(labelled_cases(spark, folder).groupBy(*CASE_NOMINAL, "outcome").agg(F.count("*").alias("n")))
    total = combined.agg(F.sum("n")).first()[0] or 0
    sets = combined.cube(*CASE_NOMINAL, "outcome").agg(F.grouping_id().alias("left_out"), F.sum("n").alias("n"))
    used = [F.col("left_out").bitwiseAND(1 << (len(CASE_NOMINAL) - i)) == 0 for i in range(len(CASE_NOMINAL))]
    items = F.array_compact(F.array(*[F.when(u, F.concat(F.lit(f"{c}="), c)) for u, c in zip(used, CASE_NOMINAL)]))
    sets = sets.select(F.array_sort(items).alias("antecedent"), "outcome", "n", (F.col("left_out") % 2 == 0).alias("with_outcome"), sum(u.cast("int") for u in used).alias("size"))
    sets = cut_lineage(sets.filter(F.size("antecedent") == F.col("size")))  # an attribute that is NULL gives no item
    both = sets.filter("with_outcome")
    shares = both.filter("size = 0").select("outcome", (F.col("n") / F.lit(total)).alias("share"))
    rules = both.filter("size > 0").join(sets.filter("not with_outcome").select("antecedent", F.col("n").alias("covered")), "antecedent").join(F.broadcast(shares), "outcome")
    rules = rules.select("antecedent", "outcome", (F.col("n") / F.lit(total)).alias("support"), (F.col("n") / F.col("covered")).alias("confidence"), "share")
    return rules.filter((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)).withColumn("lift", F.col("confidence") / F.col("share")).drop("share")
