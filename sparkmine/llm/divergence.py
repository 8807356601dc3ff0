"""How far the word use of every source lies from that of the other sources of its language.

A source's column holds one smoothed relative frequency for every kept term of
the language.  Most terms are rare, so after terms with equal counts are put
next to each other a column consists of a few long runs of equal values.  The
columns are run-length encoded; two of them are compared by the stretches that
their run boundaries cut together, each computed once and multiplied by its
length.  The vocabulary is dealt over many tasks, and the parts of a sum add up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.terms import term_table, terms
from sparkmine.llm.words import prepare_text_session
from sparkmine.session import broadcast_if_small, written

# Distinct terms a task counts before it passes its counts on.
COUNTED_TERMS = 200_000
# Counts of terms by source that one comparing task gets, about.
BLOCK_COUNTS = 200_000
# Relative frequencies are whole billionths.
SCALE = 1_000_000_000
_FREQUENCY = f"1 + (cast({SCALE} as decimal(10,0)) * cast({{count}} + 1 as decimal(19,0))) div cast({{total}} as decimal(19,0))"


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs`` from columns ``lang, source, text``: partial sums of occurrences and documents."""
    prepare_text_session(docs.sparkSession)
    table, schema = term_table(digits=False), pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("count", pa.int64()), ("docs", pa.int64())])

    def rows(counted: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (count, docs) in counted.items():
            found = pa.array(list(count), pa.binary()).cast(pa.string())
            same = [pa.repeat(pa.scalar(x, pa.string()), len(count)) for x in (lang, source)]
            yield pa.RecordBatch.from_arrays([*same, found, pa.array(count.values(), pa.int64()), pa.array([docs[t] for t in count], pa.int64())], schema=schema)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                count, docs = counted.setdefault((lang, source), (Counter(), Counter()))
                found = terms(text, table)
                count.update(found)
                docs.update(set(found))
            if sum(len(count) for count, _ in counted.values()) > COUNTED_TERMS:
                yield from rows(counted)
                counted = {}
        yield from rows(counted)

    return docs.select("lang", "source", "text").mapInArrow(count_batches, "lang string, source string, term string, count long, docs long")


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(np.diff(values)) + 1))


def _compare_columns(key: tuple, groups: pd.DataFrame, vocabulary: pd.DataFrame) -> pd.DataFrame:
    """Summed deviations between all sources of a language, over one part of its vocabulary."""
    names = groups["source"].tolist()
    place = {name: i for i, name in enumerate(names)}
    vectors = sorted(([(place[s], c) for s, c in zip(sources, counts)], n) for sources, counts, n in zip(vocabulary["sources"], vocabulary["counts"], vocabulary["terms"]))
    if not vectors:
        return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
    before = np.concatenate(([0], np.cumsum([n for _, n in vectors])))
    at = np.repeat(np.arange(len(vectors)), [len(v) for v, _ in vectors])
    source, count = np.array(list(chain.from_iterable(v for v, _ in vectors)), dtype=np.int64).T
    by_source = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[by_source], np.arange(len(names) + 1))
    columns = []
    for i, total in enumerate(groups["total"].tolist()):
        column, own = np.zeros(len(vectors), dtype=np.int64), by_source[bounds[i]: bounds[i + 1]]
        column[at[own]] = count[own]
        starts = _run_starts(column)
        columns.append((starts, np.array([1 + SCALE * (c + 1) // total for c in column[starts].tolist()], dtype=np.int64)))
    out = []
    for i, (starts, p) in enumerate(columns):
        for j, (others, q) in enumerate(columns):
            if i != j:
                cuts = np.union1d(starts, others)
                a, b = (v[np.searchsorted(s, cuts, side="right") - 1] for s, v in ((starts, p), (others, q)))
                length = np.diff(before[np.append(cuts, len(vectors))])
                out.append((names[i], names[j], int(((a - b) ** 2 // b * length).sum())))
    result = pd.DataFrame(out, columns=["source", "item", "value"])
    result.insert(0, "lang", key[0])
    return result


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank``: distances between sources, and the terms that mark each source.

    Terms in at least ``least_docs`` documents of a language are kept.  A term's
    frequency in a source is p = 1 + floor(10^9 (count + 1) / (N + V)), where N
    sums the source's counts over the V kept terms.  Against a frequency q, the
    deviation is floor((p - q)^2 / q).

    Part ``pair`` has for every source all other sources of its language, with
    the deviations from them summed over all kept terms.  Part ``term`` has the
    ``top_terms`` kept terms that deviate most from the whole language among
    those that the source uses more.  Ranks run from the largest value down,
    equal values by item.

    NULL text, language and source count as empty.  Sources without any term
    are compared too; repeated rows count as often as they occur.  Other columns
    of ``docs`` are ignored, and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    by_term = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"), F.array_sort(F.collect_list(F.struct("source", "count"))).alias("uses"))
    kept = written(by_term.filter(F.col("docs") >= least_docs).select("lang", "term", "lang_count", "uses"), "kept-terms")
    uses = kept.select("lang", "term", "lang_count", F.inline("uses"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.sum("lang_count").alias("lang_total"), F.ceil(F.sum(F.size("uses")) / BLOCK_COUNTS).cast("int").alias("blocks"))
    langs = broadcast_if_small(langs, limit=100_000)
    totals = docs.select("lang", "source").distinct().join(uses.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    groups = broadcast_if_small(totals.select("lang", "source", (F.coalesce("total", F.lit(0)) + F.col("kept_terms")).alias("total"), (F.col("lang_total") + F.col("kept_terms")).alias("lang_total"), "blocks"), limit=100_000)

    p, q = F.expr(_FREQUENCY.format(count="count", total="total")), F.expr(_FREQUENCY.format(count="lang_count", total="lang_total"))
    marks = uses.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = marks.select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) div q").alias("value")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)

    vectors = kept.groupBy("lang", "uses").agg(F.count("*").alias("terms")).join(langs.select("lang", "blocks"), "lang")
    vocabulary = vectors.select("lang", F.pmod(F.hash("uses"), "blocks").alias("block"), F.col("uses.source").alias("sources"), F.col("uses.count").alias("counts"), "terms")
    dealt = groups.filter("blocks > 0").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "total")
    parts = dealt.groupBy("lang", "block").cogroup(vocabulary.groupBy("lang", "block")).applyInPandas(_compare_columns, "lang string, source string, item string, value long")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item").join(sums, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(marks)
