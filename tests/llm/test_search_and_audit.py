"""Exact searches and the source audit against SQL, over small rows that include odd ones."""

import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import divergence, lexical, pivots, queries, reference_sql


def by_sql(statement, **tables):
    connection = duckdb.connect()
    for name, table in tables.items():
        if isinstance(table, str):
            connection.execute(f"create view {name} as select * from '{table}'")
        else:
            connection.register(name, table)
    return connection.sql(statement).df()


def assert_same_rows(got, expected, keys):
    got, expected = (x[expected.columns].sort_values(keys, ignore_index=True) for x in (got.toPandas(), expected))
    pd.testing.assert_frame_equal(got, expected, check_dtype=False)


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: common and rare words, copies, missing and empty cells, a long text, and clashing column names."""
    draw = random.Random(5)
    words = [f"wort{i}" if i % 3 else f"Été{i}x" for i in range(60)]
    rows = [(i, " ".join(draw.choices(words, weights=[60 / (j + 1) for j in range(60)], k=draw.randint(1, 40))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", ""])) for i in range(400)]
    rows += [(i, "wort1 wort2 wort2, wort4-7!", "en", "copies") for i in range(400, 500)]
    rows += [(500, None, "en", "a"), (501, "", "en", "silent"), (502, " 12 \n", "de", None), (503, "wort1 " * 30_000 + "rare", "fr", "only"), (504, None, "it", "x"), (505, "", "it", "y")]
    table = pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source"])
    return table.assign(term="t", score=1.5, count=2, item_id=7, rank=0)


@pytest.fixture(scope="module")
def docs(spark, documents):
    schema = "doc_id long, text string, lang string, source string, term string, score double, count int, item_id int, rank int"
    return spark.createDataFrame(documents.astype(object).where(documents.notna(), None).values.tolist(), schema).repartition(3)


def test_source_divergence_equals_sql(docs, documents):
    got = divergence.source_divergence(docs)
    assert_same_rows(got, by_sql(reference_sql.SOURCE_DIVERGENCE_SQL, documents=documents), ["lang", "source", "part", "rank"])
    silent = got.filter("lang = 'it'").collect()
    assert [(r.source, r.item, r.value) for r in sorted(silent)] == [("x", "y", 0), ("y", "x", 0)]
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_best_documents_equal_sql(spark, docs, documents):
    rows = [(1, "wort1 Wort2 wort2 rare", "x"), (2, "ÉTÉ3X été3x Été6x wort7", "x"), (3, None, "x"), (4, "", "x"), (5, "nowhere", "x"), (6, "12 7", "x"), (7, documents["text"][3], "x")]
    items = pd.DataFrame(rows, columns=["item_id", "text", "doc_id"])
    table = spark.createDataFrame(rows, "item_id long, text string, doc_id string")
    got = lexical.best_documents(docs, table)
    assert_same_rows(got, by_sql(reference_sql.BENCHMARK_MATCHES_SQL, documents=documents, benchmark=items), ["item_id", "rank"])
    assert lexical.best_documents(docs.limit(0), table).count() == 0
    assert lexical.best_documents(docs, table.limit(0)).count() == 0
    assert lexical.best_documents(docs, table.filter("item_id = 5")).count() == 0


def test_documents_without_an_id_are_not_returned(spark):
    rows = [(None, "one two"), (2, "one three three"), (2, "one three three"), (3, "four")]
    got = lexical.best_documents(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, "one"), (None, "four")], "item_id long, text string"))
    assert [(r.rank, r.doc_id) for r in got.orderBy("rank").collect()] == [(1, 2), (2, 2)]


def test_largest_products_equal_direct_sums(spark):
    draw = random.Random(3)
    vectors = {i: [draw.choice([-1.0, -0.5, 0.0, 0.25, 0.7]) for _ in range(6)] for i in range(300)} | {300: [0.0] * 6, 350: [], 351: [2.0]}
    odd = [(400, None), (401, [None, 1.0]), (402, [float("nan")] * 6), (403, [float("inf")]), (None, [1.0] * 6), (5, vectors[5])]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, v string, rank int").repartition(4)
    got = {}
    for r in pivots.largest_products(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    stored = {r.vec_id: [int(256 * x // 1) for x in r.embedding] for r in table.filter("vec_id < 400").collect()}
    for query in range(0, 351, 50):
        scores = sorted((-sum(a * b for a, b in zip(stored[query], v)), i) for i, v in stored.items() if i != query)
        assert got.pop(query) == [(i, -s) for s, i in scores[:5]]
    assert not got
    assert pivots.largest_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_large_components_are_multiplied_exactly(spark):
    rows = [(0, [2.0**20, 3.0]), (1, [2.0**20, 1.0]), (2, [2.0**20, 2.0])]
    got = pivots.largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, scale=2**10)
    assert [(r.vec_id, r.score) for r in got.orderBy("rank").collect()] == [(2, 2**60 + 6 * 2**20), (1, 2**60 + 3 * 2**20)]


def test_queries_on_tables_equal_sql(spark, sf_mid):
    tables = {name: f"{sf_mid}/{name}.parquet" for name in ("documents", "benchmark", "embeddings")}
    assert_same_rows(queries.source_word_use(spark, sf_mid), by_sql(reference_sql.SOURCE_DIVERGENCE_SQL, **tables), ["lang", "source", "part", "rank"])
    assert_same_rows(queries.benchmark_matches(spark, sf_mid), by_sql(reference_sql.BENCHMARK_MATCHES_SQL, **tables), ["item_id", "rank"])
    assert_same_rows(queries.largest_embedding_products(spark, sf_mid), by_sql(reference_sql.LARGEST_PRODUCTS_SQL, **tables), ["query_id", "rank"])
