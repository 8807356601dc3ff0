"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all documents that the
stage before it kept; ``folder`` holds the labels that the toxicity model learns
from.  ``run`` writes every stage's result as Parquet below the session's
checkpoint folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import mixing, packing, passages, queries, simhash, toxicity
from sparkmine.session import scratch_path
from sparkmine.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").filter(~queries.held_out()))
    return docs.filter(toxicity.toxicity_score(spark, model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id, where a missing id comes last.

    Of documents with the same id a hash decides, so ids need not be unique.
    """
    place = F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text"), F.xxhash64(*docs.columns).alias("row"))
    placed = docs.withColumn("_place", place)
    groups = simhash.near_duplicate_groups(placed, doc_id="_place", shingle_words=4, max_bits=4)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_place")).distinct()
    return placed.join(kept, "_place", "left_semi").dropDuplicates(["_place"]).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of 50 or more words that an earlier document holds; emptied documents go."""
    cut = passages.remove_repeated_passages(docs, window=50)
    kept = cut.filter("n_removed = 0 or n_removed < n_words").withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources mixed by the weights 5, 2 and 1 in turn; documents taken twice have two rows."""
    return mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, cut and packed into sequences of 2,048 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, queries.tokenizer_definition(), longest=2048), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
