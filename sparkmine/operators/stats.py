"""Grouped statistics: moments, exact quantiles, histograms and densities."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.ordered import ordered_scan
from sparkmine.session import broadcast_if_small


def with_group_values(df: DataFrame, values: DataFrame, by: Sequence[str]) -> DataFrame:
    """``df`` with the one row (or few) that ``values`` holds for each group.

    The small side goes to the rows instead of both being shuffled by group:
    after such a shuffle a later aggregate would leave a whole group, however
    large, in one task.
    """
    return df.join(broadcast_if_small(values), on=list(by)) if by else df.crossJoin(values)


def stable_moments(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group: n, mean, m2 = sum((x - mean)^2), accurate at large offsets.

    Values are shifted by a first-pass group mean, so the second-pass sums of
    the shifted values do not cancel even for data near 1e8 with sd 1.  Both
    passes are partial aggregations; the shift table has one row per group.
    """
    by = list(by)
    shift = df.groupBy(*by).agg(F.avg(value).alias("_k"))
    joined = with_group_values(df, shift, by)
    y = F.col(value) - F.col("_k")
    agg = joined.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.first("_k").alias("_k"),
        F.sum(y).alias("_s1"),
        F.sum(y * y).alias("_s2"),
    )
    mean_shift = F.col("_s1") / F.col("n")
    return agg.select(
        *by,
        "n",
        (F.col("_k") + mean_shift).alias("mean"),
        F.greatest(F.col("_s2") - F.col("_s1") * mean_shift, F.lit(0.0)).alias("m2"),
    )


def sample_variance(n, m2):
    """m2 / (n - 1), and 0 for a single value."""
    return F.when(F.col(n) > 1, F.col(m2) / (F.col(n) - 1)).when(F.col(n) == 1, F.lit(0.0))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float]
) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics.

    For n values and probability p, h = (n - 1) p and the quantile is
    x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]) (0-based).  Ranks
    come from a range-partitioned running count over distinct values, so no
    group is ever gathered into one task.  Returns (by..., prob, quantile).
    """
    by = list(by)
    vals = df.filter(F.col(value).isNotNull() & ~F.isnan(value))
    counts = vals.groupBy(*by, value).agg(F.count(F.lit(1)).cast("double").alias("_w"))
    ranked = ordered_scan(counts, by, [value], sums=["_w"])
    totals = counts.groupBy(*by).agg(F.sum("_w").alias("_n"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = totals.select(*by, "_n", F.explode(probs_arr).alias("prob"))
    h = (F.col("_n") - 1) * F.col("prob")
    targets = targets.select(
        *by,
        "prob",
        (F.floor(h) + 1).cast("double").alias("_lo"),  # 1-based rank of x[floor h]
        F.least(F.floor(h) + 2, F.col("_n")).cast("double").alias("_hi"),
        (h - F.floor(h)).alias("_frac"),
    )
    joined = with_group_values(ranked, targets, by)
    prev = F.col("cum__w") - F.col("_w")
    covers_lo = (prev < F.col("_lo")) & (F.col("_lo") <= F.col("cum__w"))
    covers_hi = (prev < F.col("_hi")) & (F.col("_hi") <= F.col("cum__w"))
    picked = joined.filter(covers_lo | covers_hi).groupBy(*by, "prob").agg(
        F.max(F.when(covers_lo, F.col(value))).alias("_xlo"),
        F.max(F.when(covers_hi, F.col(value))).alias("_xhi"),
        F.first("_frac").alias("_frac"),
    )
    q = F.col("_xlo") + F.col("_frac") * (F.col("_xhi") - F.col("_xlo"))
    return picked.select(*by, "prob", F.when(F.col("_frac") == 0, F.col("_xlo")).otherwise(q).alias("quantile"))


def equal_width_histogram(df: DataFrame, by: Sequence[str], value: str, bins: int) -> DataFrame:
    """Counts and densities in ``bins`` equal-width bins closed on the left.

    The maximum goes into the last bin; when min = max every value is in bin 1.
    """
    by = list(by)
    vals = df.filter(F.col(value).isNotNull() & ~F.isnan(value))
    rng = vals.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.count(value).alias("_n"))
    j = with_group_values(vals, rng, by)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw = F.floor((F.col(value) - F.col("_lo")) / width).cast("int") + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counted = j.withColumn("bin", b).groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"), F.first("_n").alias("_n")
    )
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return counted.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w).alias("upper"),
        F.col("n").cast("long").alias("n"),
        F.when(w > 0, F.col("n") / (F.col("_n") * w)).alias("density"),
    )


def gaussian_kde(df: DataFrame, by: Sequence[str], value: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points per group.

    Bandwidth h = 1.06 s n^(-1/5) (s the sample sd).  Each value is expanded
    against the group's points and summed in a partial aggregation, so the
    work is rows x points with no gathering of a group.
    """
    by = list(by)
    vals = df.filter(F.col(value).isNotNull() & ~F.isnan(value))
    mom = stable_moments(vals, by, value)
    rng = vals.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    par = mom.join(rng, on=by, how="inner") if by else mom.crossJoin(rng)
    sd = F.sqrt(F.col("m2") / (F.col("n") - 1))
    par = par.filter(F.col("n") >= 2).withColumn("_s", sd).filter(F.col("_s") > 0)
    par = par.withColumn("_h", F.lit(1.06) * F.col("_s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    j = with_group_values(vals, par.select(*by, "_lo", "_hi", "_h"), by)
    j = j.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("point") / F.lit(float(points - 1))
    z = (x - F.col(value)) / F.col("_h")
    kern = F.exp(-z * z / 2) / (F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return j.groupBy(*by, "point").agg(F.first(x).alias("x"), F.avg(kern).alias("density")).select(
        *by, F.col("point").cast("int").alias("point"), "x", "density"
    )
