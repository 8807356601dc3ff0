"""Learning from groups of rows ("bags") of which only the group has a label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.columns import uniform
from sparkmine.session import broadcast_if_small, cut_lineage


def item_scores(items: DataFrame, bag: str, item: str, words: str, label: str, folds: int = 10, seed: int = 1) -> DataFrame:
    """``items`` with ``score``, the probability that an item carries what its bag is labelled 1 for.

    ``words`` is an array of text; ``label`` is 1, 0 or NULL and the same for
    all items of a bag.  A word speaks for the label by the share of bags with
    it that are labelled 1; an item's score adds up what its different words
    say.  Labelled bags are scored by counts that leave out their own fold of
    the bags, others by the counts of all.  The score depends on the item's
    words alone.  Without bags of both labels every score is 0.5.
    """
    items = cut_lineage(items.withColumn("_fold", F.when(F.col(label).isNotNull(), F.floor(uniform(seed, "bags", bag) * folds).cast("int")).otherwise(folds)))
    known = items.filter(F.col(label).isNotNull())

    def by_fold(of: Column) -> list[Column]:
        """Bags counted without each fold, and all bags."""
        hit = lambda ok: F.count(F.when(ok, 1)).cast("double")
        return [hit(of & (F.col("_fold") != f)) for f in range(folds)] + [hit(of)]

    ones, zeros = by_fold(F.col(label) == 1), by_fold(F.col(label) == 0)
    totals = known.select(bag, label, "_fold").distinct().agg(F.array(*ones).alias("ones"), F.array(*zeros).alias("zeros")).first()
    once = known.select(bag, label, "_fold", F.explode(words).alias("_word")).distinct()
    counts = once.groupBy("_word").agg(F.array(*ones).alias("_ones"), F.array(*zeros).alias("_zeros"))
    # A word that tells nothing gets weight 0; half a bag more on each side keeps rare words from deciding alone.
    says = F.array(*(
        F.log((F.get("_ones", F.lit(f)) + 0.5) / (a + 1)) - F.log((F.get("_zeros", F.lit(f)) + 0.5) / (b + 1)) if a and b else F.lit(0.0)
        for f, (a, b) in enumerate(zip(totals["ones"], totals["zeros"]))
    ))
    table = broadcast_if_small(counts.select("_word", says.alias("_says")))
    spoken = items.select(bag, item, "_fold", F.explode(F.array_distinct(words)).alias("_word")).join(table, "_word")
    # Sorted before they are added, so that equal items get exactly equal scores.
    sums = spoken.groupBy(bag, item).agg(F.sort_array(F.collect_list(F.get("_says", F.col("_fold")))).alias("_said"))
    total = F.aggregate(F.coalesce("_said", F.array().cast("array<double>")), F.lit(0.0), lambda a, b: a + b)
    return items.join(sums, [bag, item], "left").withColumn("score", 1 / (1 + F.exp(-total))).drop("_fold", "_said")
