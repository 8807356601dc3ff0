"""The corpus pipeline end to end on a small table."""

import corpus_pipeline


def test_pipeline_packs_what_it_keeps(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == documents.columns and 0 < kept.count() <= docs.count()
        docs = kept.checkpoint()
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 2048").count() == 0
    assert packed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0


def test_near_duplicates_leave_one_of_each_group(spark):
    # Made-up documents: missing and shared ids, and copies.
    text = lambda k: " ".join(f"{k}w{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("c")), (None, text("d")), (3, text("e")), (3, text("e")), (None, text("b"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (3, text("e"))], key=str)
