"""The corpus operators applied to whole tables, one function of (spark, folder) each.

The tables lie as ``<folder>/<name>.parquet``.  Every function reads all rows
and returns one row per document, vector, page or piece unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import divergence, embedding_dedup, language, lexical, main_text, mixing, nearest, packing, passages, pivots, simhash, toxicity
from sparkmine.sources.tables import read_table


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Marks a fifth of the documents, by a checksum of their id, that no model learns labels from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1, 5, ... takes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mix = mixing.with_copies(docs, size=F.col("size"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles, and groups linked at four or fewer differing bits."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed because a window of 50 words also starts in an earlier document, with a digest of what is kept."""
    docs = passages.remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"), window=50)
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(passages.single_spaced("text"), 256).alias("kept_sha256"))


def tokenizer_definition(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the word-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut and packed into sequences of 2,048 tokens, with a checksum of every piece's token ids."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_definition(), longest=2048)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learned from the labelled texts that are not held out."""
    docs = read_table(spark, folder, "documents")
    samples = language.language_samples(docs.filter(~held_out()))
    return language.with_language(docs.select("doc_id", held_out().alias("held_out"), "text"), samples).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every text, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product, for every twentieth embedding."""
    return nearest.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.95 or more; the smallest id of every group is kept."""
    groups = embedding_dedup.link_vectors(read_table(spark, folder, "embeddings"), least=0.95)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page without menus, adverts, notices and comments."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.main_text(pages, main_text.fit_main_text(pages)).drop("html").withColumn("n_chars", F.length("text").cast("long"))


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far every source's word use lies from the other sources of its language, and the terms that mark it."""
    return divergence.source_divergence(read_table(spark, folder, "documents"), least_docs=3, top_terms=200)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of every benchmark item best."""
    return lexical.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10)


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product in steps of 1/256, for every fiftieth embedding."""
    return pivots.largest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, scale=256, k=5)
