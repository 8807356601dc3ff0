"""Text jobs over the short labelled notes: tokens, n-grams, word vectors, stems,
naive Bayes, cross-validated topic classification and latent semantic analysis.

Texts are processed whole; every step is an explode, a grouped count or a
join on tokens, so the work grows with the corpus and spreads over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.columns import uniform
from sparkmine.operators.bags import item_scores
from sparkmine.operators.evaluate import auc, binary_summary
from sparkmine.operators.ordered import ordered_scan
from sparkmine.session import cut_lineage
from sparkmine.sources.tables import read_table

LETTER_RUN = r"\p{L}+"


def letter_tokens(body) -> F.Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return F.transform(F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(LETTER_RUN), 0), lambda t: F.lower(t))


def note_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(note_id, label, token) with one row per token occurrence."""
    n = read_table(spark, folder, "notes")
    return n.select("note_id", "label", F.explode(letter_tokens(F.col("body"))).alias("token"))


def ngram_tokens(spark: SparkSession, folder: str, n_max: int = 3) -> DataFrame:
    """Positional word n-grams of lengths 1..3 of every note."""
    n = read_table(spark, folder, "notes").filter(F.col("body").isNotNull())
    words = F.split(F.col("body"), r"(?U)\s+")
    words = F.transform(words, lambda w: F.lower(F.regexp_replace(w, r"^\P{L}+|\P{L}+$", "")))
    words = F.filter(words, lambda w: F.length(w) > 0)
    w = n.select("note_id", words.alias("w")).withColumn("_len", F.size("w"))
    w = w.filter(F.col("_len") > 0).withColumn("position", F.explode(F.sequence(F.lit(0), F.col("_len") - 1)))
    w = w.withColumn("n", F.explode(F.sequence(F.lit(1), F.least(F.lit(n_max), F.col("_len") - F.col("position")))))
    return w.select(
        "note_id", F.col("position").cast("int").alias("position"), F.col("n").cast("int").alias("n"),
        F.array_join(F.slice("w", F.col("position") + 1, F.col("n")), " ").alias("ngram"),
    )


def dictionary(spark: SparkSession, folder: str, per_label: int = 1000) -> DataFrame:
    """Union over label groups (NULL its own group) of the tokens in most notes, with df over all notes."""
    tok = note_tokens(spark, folder).distinct()
    per = tok.groupBy("label", "token").agg(F.count(F.lit(1)).alias("_docs"))
    w = Window.partitionBy("label").orderBy(F.col("_docs").desc(), F.col("token"))
    # row_number() <= k lets Spark keep a top-k per label in each task before the shuffle
    top = per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per_label).select("token").distinct()
    df = tok.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    return df.join(top, "token")


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per note over the dictionary, with tf-idf = ln(1 + count) ln(N / df)."""
    n_notes = read_table(spark, folder, "notes").count()
    dic = cut_lineage(dictionary(spark, folder))
    counts = note_tokens(spark, folder).groupBy("note_id", "token").agg(F.count(F.lit(1)).alias("count"))
    j = counts.join(dic, "token")
    return j.select(
        "note_id", "token", F.col("count").cast("int").alias("count"),
        (F.log1p(F.col("count")) * F.log(F.lit(float(n_notes)) / F.col("df"))).alias("tfidf"),
    )


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct token with its stem by longest-suffix removal and its occurrences."""
    occ = note_tokens(spark, folder).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    rules = read_table(spark, folder, "suffix_rules")
    # the rule table is small and fixed: broadcast it against the distinct tokens
    m = occ.join(
        F.broadcast(rules),
        F.col("token").endswith(F.col("suffix")) & (F.length("token") - F.length("suffix") >= F.col("min_stem")),
        "left",
    )
    best = m.groupBy("token", "occurrences").agg(
        F.max_by(F.struct("suffix", "replacement"), F.struct(F.length("suffix"), -F.col("rule_id"))).alias("r")
    )
    stem = F.when(
        F.col("r.suffix").isNotNull(),
        F.concat(F.expr("substring(token, 1, length(token) - length(r.suffix))"), F.col("r.replacement")),
    ).otherwise(F.col("token"))
    return best.select("token", stem.alias("stem"), F.col("occurrences").cast("long").alias("occurrences"))


def _nb_log_probs(counts: DataFrame, vocab_size, keys) -> DataFrame:
    """log P(t | c) with add-one smoothing from (keys..., label, token, n) counts."""
    tot = counts.groupBy(*keys, "label").agg(F.sum("n").alias("_tot"))
    return counts.join(tot, [*keys, "label"]).select(
        *keys, "label", "token", (F.log(F.col("n") + 1) - F.log(F.col("_tot") + vocab_size)).alias("lp"), "_tot"
    )


def text_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes of the topic label on word counts; P(topic) for every note."""
    notes = read_table(spark, folder, "notes")
    tok = note_tokens(spark, folder)
    train = tok.filter(F.col("label").isNotNull())
    counts = cut_lineage(train.groupBy("label", "token").agg(F.count(F.lit(1)).cast("double").alias("n")))
    vocab = counts.select("token").distinct()
    v = vocab.count()
    labels = notes.filter(F.col("label").isNotNull()).groupBy("label").count().collect()
    n_train = sum(r["count"] for r in labels)
    prior = {r["label"]: math.log(r["count"] / n_train) for r in labels}
    tot = {r["label"]: r["t"] for r in counts.groupBy("label").agg(F.sum("n").alias("t")).collect()}
    table = vocab.crossJoin(F.broadcast(spark.createDataFrame([(int(k),) for k in prior], "label int")))
    table = table.join(counts, ["label", "token"], "left").select(
        "token", "label", (F.log(F.coalesce(F.col("n"), F.lit(0.0)) + 1) - F.log(F.lit(tot.get(0, 0.0)) * (F.col("label") == 0).cast("double") + F.lit(tot.get(1, 0.0)) * (F.col("label") == 1).cast("double") + v)).alias("lp")
    )
    lp = table.groupBy("token").agg(
        F.sum(F.when(F.col("label") == 0, F.col("lp"))).alias("lp0"), F.sum(F.when(F.col("label") == 1, F.col("lp"))).alias("lp1")
    )
    per_note = tok.groupBy("note_id", "token").agg(F.count(F.lit(1)).alias("c")).join(lp, "token")
    scores = per_note.groupBy("note_id").agg(F.sum(F.col("c") * F.col("lp0")).alias("s0"), F.sum(F.col("c") * F.col("lp1")).alias("s1"))
    out = notes.select("note_id").join(scores, "note_id", "left")
    s0 = F.coalesce(F.col("s0"), F.lit(0.0)) + F.lit(prior.get(0, -math.inf))
    s1 = F.coalesce(F.col("s1"), F.lit(0.0)) + F.lit(prior.get(1, -math.inf))
    p = 1 / (1 + F.exp(s0 - s1))
    return out.select("note_id", p.alias("p_topic"), (p > 0.5).cast("int").alias("predicted"))


def _note_folds(spark: SparkSession, folder: str, k: int, seed: int) -> DataFrame:
    n = read_table(spark, folder, "notes").filter(F.col("label").isNotNull() & F.col("body").isNotNull())
    n = n.withColumn("_u", uniform(seed, "note-folds", "note_id")).withColumn("_one", F.lit(1.0))
    r = ordered_scan(n.select("note_id", "label", "_u", "_one"), ["label"], ["_u", "note_id"], sums=["_one"])
    return r.select("note_id", "label", (((F.col("cum__one") - 1) % k) + 1).cast("int").alias("fold"))


def note_topic_cv_predictions(spark: SparkSession, folder: str, k: int = 10, seed: int = 3) -> DataFrame:
    """Out-of-fold multinomial naive Bayes scores of the labelled notes.

    The model of fold f uses the training counts total minus fold f, so all
    ten models come from one (fold, label, token) count aggregate.
    """
    folds = cut_lineage(_note_folds(spark, folder, k, seed))
    notes = read_table(spark, folder, "notes").select("note_id", "body")
    tok = folds.join(notes, "note_id").select("note_id", "label", "fold", F.explode(letter_tokens(F.col("body"))).alias("token"))
    tok = cut_lineage(tok)
    per_fold = tok.groupBy("fold", "label", "token").agg(F.count(F.lit(1)).cast("double").alias("n"))
    total = per_fold.groupBy("label", "token").agg(F.sum("n").alias("t"))
    fold_ids = spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))
    labels = spark.createDataFrame([(0,), (1,)], "label int")
    # training counts per fold: total minus the fold's own counts
    train = total.crossJoin(F.broadcast(fold_ids)).join(per_fold, ["fold", "label", "token"], "left").select(
        "fold", "label", "token", (F.col("t") - F.coalesce(F.col("n"), F.lit(0.0))).alias("n")
    ).filter(F.col("n") > 0)
    train = cut_lineage(train)
    vocab = train.groupBy("fold").agg(F.count_distinct("token").alias("_v"))
    tot = train.groupBy("fold", "label").agg(F.sum("n").alias("_tot"))
    docs = folds.groupBy("fold", "label").count()
    all_docs = folds.groupBy("label").count().withColumnRenamed("count", "_all")
    prior = all_docs.crossJoin(fold_ids).join(docs, ["fold", "label"], "left").select(
        "fold", "label", (F.col("_all") - F.coalesce(F.col("count"), F.lit(0))).alias("_nd")
    )
    pn = prior.groupBy("fold").agg(F.sum("_nd").alias("_N"))
    prior = prior.join(pn, "fold").select("fold", "label", F.log(F.col("_nd") / F.col("_N")).alias("lprior"))
    denom = tot.join(vocab, "fold").select("fold", "label", F.log(F.col("_tot") + F.col("_v")).alias("_ld"))
    lp = train.join(denom, ["fold", "label"]).select("fold", "label", "token", (F.log(F.col("n") + 1) - F.col("_ld")).alias("lp"))
    in_vocab = train.select("fold", "token").distinct()
    counts = tok.groupBy("note_id", "fold", "token").agg(F.count(F.lit(1)).cast("double").alias("c"))
    counts = counts.join(in_vocab, ["fold", "token"], "left_semi")
    cl = counts.crossJoin(F.broadcast(labels))
    scored = cl.join(lp, ["fold", "label", "token"], "left").join(denom, ["fold", "label"]).select(
        "note_id", "fold", "label", (F.col("c") * F.coalesce(F.col("lp"), -F.col("_ld"))).alias("x")
    )
    sums = scored.groupBy("note_id", "fold", "label").agg(F.sum("x").alias("s"))
    base = folds.select("note_id", "fold").crossJoin(F.broadcast(labels))
    sums = base.join(sums, ["note_id", "fold", "label"], "left").join(prior, ["fold", "label"]).select(
        "note_id", "label", (F.coalesce(F.col("s"), F.lit(0.0)) + F.col("lprior")).alias("s")
    )
    wide = sums.groupBy("note_id").agg(
        F.max(F.when(F.col("label") == 0, F.col("s"))).alias("s0"), F.max(F.when(F.col("label") == 1, F.col("s"))).alias("s1")
    )
    p = 1 / (1 + F.exp(F.col("s0") - F.col("s1")))
    return folds.join(wide, "note_id").select("note_id", "label", "fold", p.alias("p_topic"), (p > 0.5).cast("int").alias("predicted"))


def note_topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-fold cross-validated quality of a naive Bayes topic classifier of the notes."""
    pred = cut_lineage(note_topic_cv_predictions(spark, folder))
    s = binary_summary(pred, "label", "predicted", 1)
    a = auc(pred, "p_topic", F.col("label") == 1)
    rows = [("accuracy", s["accuracy"]), ("precision_1", s["precision"]), ("recall_1", s["recall"]), ("f1_1", s["f1"]), ("auc", a)]
    return spark.createDataFrame(rows, "metric string, value double")


def note_document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's dictionary: tokens of labelled notes with document frequencies."""
    n = read_table(spark, folder, "notes").filter(F.col("label").isNotNull() & F.col("body").isNotNull())
    t = n.select("note_id", F.explode(F.array_distinct(letter_tokens(F.col("body")))).alias("token"))
    return t.groupBy("token").agg(F.count(F.lit(1)).alias("df"))


def _gram(entries: DataFrame, terms: list[str], at_once: int = 4_000_000) -> np.ndarray:
    """Sums over all notes of the product of every two terms' weights.

    A task adds up its notes before anything is shuffled, so what moves depends
    on the number of terms and tasks, not on the number of notes.
    """
    d, place = len(terms), pd.Index(terms)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(d * d)
        for batch in batches:
            size = batch["terms"].map(len).to_numpy()
            for _, notes in batch.groupby(np.cumsum(size**2) // at_once):
                size = notes["terms"].map(len).to_numpy()
                term, weight = place.get_indexer(np.concatenate(notes["terms"].to_list())), np.concatenate(notes["weights"].to_list())
                # Every entry meets all entries of its note.
                first, others = np.repeat(np.cumsum(size) - size, size), np.repeat(size, size)
                one = np.repeat(np.arange(len(term)), others)
                other = np.arange(len(one)) - np.repeat(np.cumsum(others) - others - first, others)
                total += np.bincount(term[one] * d + term[other], weight[one] * weight[other], d * d)
        if total.any():
            yield pd.DataFrame({"term": np.arange(d), "sums": list(total.reshape(d, d))})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"term": parts["term"].iloc[:1], "sums": [sum(parts["sums"])]})

    notes = entries.groupBy("note_id").agg(F.collect_list("token").alias("terms"), F.collect_list("tfidf").alias("weights"))
    sums = notes.select("terms", "weights").mapInPandas(add_up, "term int, sums array<double>")
    found = np.zeros((d, d))
    table = sums.groupBy("term").applyInPandas(merge, "term int, sums array<double>").toArrow()
    for term, row in zip(table["term"], table["sums"]):
        found[term.as_py()] = row.values.to_numpy()
    return found


def _lsa(spark: SparkSession, folder: str, rank: int):
    vec = cut_lineage(word_vectors(spark, folder).select("note_id", "token", "tfidf").filter(F.col("tfidf") != 0))
    terms = [r["token"] for r in vec.select("token").distinct().orderBy("token").collect()]
    vals, vecs = np.linalg.eigh(_gram(vec, terms))
    order = np.argsort(-vals)[:rank]
    vals, vecs = np.clip(vals[order], 0, None), vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vec, terms, np.sqrt(vals), vecs


def latent_semantic_analysis(spark: SparkSession, folder: str, rank: int = 20) -> DataFrame:
    """The 20 largest singular values of the note-term tf-idf matrix.

    Tasks add up the d x d Gram matrix of their notes (d is bounded by the
    dictionary size); the sum is decomposed on the driver.
    """
    _, _, sv, _ = _lsa(spark, folder, rank)
    return spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(sv)], "dimension int, singular_value double")


def lsa_term_loadings(spark: SparkSession, folder: str, rank: int = 20) -> DataFrame:
    """Term loadings of each LSA dimension."""
    _, terms, _, vecs = _lsa(spark, folder, rank)
    rows = [(j + 1, t, float(vecs[i, j])) for j in range(vecs.shape[1]) for i, t in enumerate(terms)]
    return spark.createDataFrame(rows, "dimension int, token string, loading double")


def lsa_note_scores(spark: SparkSession, folder: str, rank: int = 20) -> DataFrame:
    """Note scores on each LSA dimension: the tf-idf rows projected on the loadings."""
    vec, terms, sv, vecs = _lsa(spark, folder, rank)
    load = spark.createDataFrame([(t, vecs[i].tolist()) for i, t in enumerate(terms)], "token string, loadings array<double>")
    # One row per note and one sum per dimension; the loadings have one row per dictionary term.
    sums = [F.sum(F.col("tfidf") * F.get("loadings", F.lit(j))) for j in range(vecs.shape[1])]
    scores = vec.join(F.broadcast(load), "token").groupBy("note_id").agg(F.array(*sums).alias("scores"))
    scores = scores.select("note_id", F.posexplode("scores").alias("place", "score"))
    return scores.select("note_id", (F.col("place") + 1).alias("dimension"), "score")


def note_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """``note_id, label, sentence, text``: the parts of every note between full stops, question and exclamation marks.

    Parts without a letter are dropped; the others are numbered from 1.
    """
    parts = F.filter(F.split("body", "[.!?]"), lambda part: part.rlike(r"\p{L}"))
    found = read_table(spark, folder, "notes").select("note_id", "label", F.posexplode(parts).alias("sentence", "text"))
    return found.withColumns({"sentence": F.col("sentence") + 1, "text": F.regexp_replace("text", r"(?U)^[\s ]+|[\s ]+$", "")})


def topic_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each sentence carries the topic, learned from labels of whole notes, and the mean of each note."""
    sentences = note_sentences(spark, folder).withColumn("words", letter_tokens(F.col("text")))
    scored = item_scores(sentences, "note_id", "sentence", "words", "label")
    means = scored.groupBy("note_id").agg(F.avg("score").alias("note_score"))
    return scored.join(means, "note_id").select("note_id", "sentence", "text", "score", "note_score")
