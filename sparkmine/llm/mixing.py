"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected equally often.  Laid end to end,
the expected copies form a line; after one random offset a document is emitted
once for every whole number that its stretch of the line crosses.  So each
document appears floor or ceil of its expected number of times, and because
the line runs through the documents by size class, the words taken come close
to the target too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.words import WORD_PATTERN
from sparkmine.session import cut_lineage

# Lanes into which rows of one source and size class are spread, so that no source is ranked in one task.
LANES = 64


def word_count(text: str) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from one row per source with its ``source_size``.

    Sources in code point order, NULL last, take the weights in turn and share
    ``share`` times the total size.  No target exceeds ``most`` times its
    source's size; what is cut off is shared again among the others by weight.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).withColumn("weight", weight)
    cap = F.col("source_size") * float(most)
    # Sources reach their cap in the order of cap per weight; the level is the target per unit of weight of all others.
    by_level = Window.orderBy(cap / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    capped, used = F.coalesce(F.sum(cap).over(by_level), F.lit(0.0)), F.coalesce(F.sum("weight").over(by_level), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * float(share) - capped) / (F.sum("weight").over(everything) - used)
    levels = ranked.withColumn("level", level).withColumn("level", F.max(F.when(cap >= F.col("weight") * F.col("level"), F.col("level"))).over(everything))
    return levels.select("source", "source_size", F.least(cap, F.coalesce(F.col("weight") * F.col("level"), cap)).alias("target"))


def with_copies(docs: DataFrame, doc_id: str = "doc_id", size: Column | None = None, source: str = "source", weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes every row: ``row`` (all columns of ``docs``), ``size, source_size, target, copies``.

    ``size`` is what the targets measure, by default the words of ``text``.
    The result depends only on the rows and the seed, not on their order;
    among exactly repeated rows it does not matter which one is taken.  Rows
    of a source without any words have target 0 and are not taken.
    """
    size = word_count("text") if size is None else size
    mark = F.xxhash64(*[F.col(f"`{f.name}`") for f in docs.schema.fields if f.dataType.typeName() in ("string", "long", "integer", "double")])
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(source).alias("source"), size.alias("size"), mark.alias("mark"))
    rows = rows.withColumn("class", F.floor(F.log2(F.col("size") + 1) * 4).cast("int")).withColumn("lane", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(LANES)).cast("int"))
    lanes = cut_lineage(rows.groupBy("source", "class", "lane").agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    targets = source_targets(lanes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    # Rows of the source before each lane; a source has at most LANES lanes in each of a few dozen classes.
    before = F.sum("n").over(Window.partitionBy("source").orderBy("class", "lane")) - F.col("n")
    lanes = lanes.withColumn("before", before).join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    lanes = lanes.select(F.col("source").alias("s"), F.col("class").alias("c"), F.col("lane").alias("l"), "before", "source_size", "target")
    place = F.row_number().over(Window.partitionBy("source", "class", "lane").orderBy("id", "size", "mark"))
    placed = rows.withColumn("place", place).join(lanes, F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c")) & (F.col("lane") == F.col("l")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Steps of 1/1024 keep the sums exact where the rate is a whole number.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) / 1024.0
    end = F.col("before") + F.col("place")
    copies = F.floor(end * rate + offset) - F.floor((end - 1) * rate + offset)
    return placed.select("row", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, **plan) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``with_copies`` says, with the same columns."""
    taken = with_copies(docs, **plan).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
