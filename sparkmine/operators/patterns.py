"""Association rules from frequent item sets, and rule ranking measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rules_from_itemsets(itemsets: DataFrame, n_baskets: int, min_confidence: float, with_counts: bool = False) -> DataFrame:
    """All rules X -> Y with X, Y non-empty and X u Y frequent.

    ``itemsets`` holds (items sorted array, count).  Every frequent set of
    size s is split 2^s - 2 ways by bit masks; antecedent and consequent
    supports come from a join with the item sets themselves (every subset of
    a frequent set is frequent).
    """
    big = itemsets.filter(F.size("items") >= 2)
    masks = big.withColumn("_m", F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)))
    take = lambda keep: F.filter("items", lambda x, i: ((F.floor(F.col("_m") / F.pow(F.lit(2), i)) % 2) == (1 if keep else 0)))
    splits = masks.select(take(True).alias("antecedent"), take(False).alias("consequent"), F.col("count").alias("n_xy"))
    sup = itemsets.select(F.col("items").alias("_k"), F.col("count").alias("_c"))
    j = splits.join(sup.withColumnRenamed("_c", "n_x"), F.col("antecedent") == F.col("_k")).drop("_k")
    j = j.join(sup.withColumnRenamed("_c", "n_y"), F.col("consequent") == F.col("_k")).drop("_k")
    n = F.lit(float(n_baskets))
    support = F.col("n_xy") / n
    conf = F.col("n_xy") / F.col("n_x")
    sy = F.col("n_y") / n
    out = j.select(
        "antecedent",
        "consequent",
        support.alias("support"),
        conf.alias("confidence"),
        (conf / sy).alias("lift"),
        (support - (F.col("n_x") / n) * sy).alias("leverage"),
        F.when(conf < 1, (1 - sy) / (1 - conf)).alias("conviction"),
        *(["n_xy", "n_x"] if with_counts else []),
    )
    return out.filter(F.col("confidence") >= F.lit(min_confidence))


def expected_accuracy(rules: DataFrame, bins: int = 50) -> DataFrame:
    """Posterior mean accuracy of each rule under the histogram prior of confidences."""
    hist = rules.select(F.least(F.floor(F.col("confidence") * bins), F.lit(bins - 1)).cast("int").alias("b")).groupBy("b").count()
    total = hist.agg(F.sum("count")).collect()[0][0] or 1
    grid = rules.sparkSession.range(bins).select(F.col("id").cast("int").alias("b"))
    prior = grid.join(hist, "b", "left").select(
        "b",
        ((F.col("b") + 0.5) / bins).alias("p"),
        ((F.coalesce(F.col("count"), F.lit(0)) + 1) / F.lit(float(total + bins))).alias("pi"),
    )
    # the prior grid has a fixed number of rows
    j = rules.crossJoin(F.broadcast(prior))
    s, m = F.col("n_xy"), F.col("n_x")
    loglik = s * F.log(F.col("p")) + (m - s) * F.log1p(-F.col("p")) + F.log(F.col("pi"))
    j = j.withColumn("_l", loglik)
    mx = j.groupBy("antecedent", "consequent").agg(F.max("_l").alias("_mx"))
    j = j.join(mx, ["antecedent", "consequent"])
    w = F.exp(F.col("_l") - F.col("_mx"))
    agg = j.groupBy("antecedent", "consequent").agg(
        (F.sum(w * F.col("p")) / F.sum(w)).alias("expected_accuracy"),
        F.first("support").alias("support"),
        F.first("confidence").alias("confidence"),
    )
    from pyspark.sql import Window

    # one row per rule; ranking the rules is the report itself
    rank = F.row_number().over(Window.orderBy(F.col("expected_accuracy").desc(), F.col("support").desc(), F.col("antecedent"), F.col("consequent")))
    return agg.withColumn("rank", rank.cast("int"))
