"""Streams over tables that arrive as many files."""

import os

from sparkmine.streaming import jobs as streams


def batches(checkpoint: str) -> int:
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/commits"))


def test_notes_in_many_files_are_counted_once(spark, tmp_path):
    # Made-up notes, each in a file of its own.
    notes = [(1, "b a b"), (1, "B c"), (2, "a"), (1, "12"), (None, "a"), (2, None)]
    table = f"{tmp_path}/notes.parquet"
    for i, (label, body) in enumerate(notes):
        spark.createDataFrame([(i, label, body)], "note_id long, label int, body string").coalesce(1).write.mode("append").parquet(table)
    want = {(1, "", 5, 3), (1, "a", 1, 1), (1, "b", 3, 2), (1, "c", 1, 1), (2, "", 1, 1), (2, "a", 1, 1)}
    for _ in range(2):  # a restart counts nothing again
        assert {tuple(r) for r in streams.note_bayes_stream(spark, str(tmp_path), f"{tmp_path}/work").collect()} == want
    assert batches(f"{tmp_path}/work/checkpoint-tokens") == 1


def test_readings_in_many_files_have_accurate_moments(spark, tmp_path):
    # Made-up readings near 1e8; the last file corrects the first reading.
    values = [(0, 0, 1e8 + 50), (1, 0, 1e8 + 1), (2, 0, 1e8 + 2), (3, 0, float("nan")), (0, 1, 1e8)]
    for i, at, value in values:
        row = spark.createDataFrame([(i, "s", at, value)], "reading_id long, sensor string, arrived_at long, value double")
        row.coalesce(1).write.mode("append").parquet(f"{tmp_path}/readings.parquet")
    assert [tuple(r) for r in streams.reading_moments_stream(spark, str(tmp_path), f"{tmp_path}/work").collect()] == [("s", 3, 1e8 + 1, 1.0)]
    assert batches(f"{tmp_path}/work/checkpoint") == 1


def test_predictions_in_many_files_are_one_batch(spark, tmp_path):
    # Made-up predictions, each in a file of its own.
    for predicted in ("good", "bad", None):
        row = spark.createDataFrame([("m", "good", predicted)], "model string, actual string, predicted string")
        row.coalesce(1).write.mode("append").parquet(f"{tmp_path}/predictions.parquet")
    got = {(r.predicted, r.n, round(r.accuracy, 6)) for r in streams.prediction_stream_evaluate(spark, str(tmp_path), f"{tmp_path}/work").collect()}
    assert got == {("good", 1, 0.333333), ("bad", 1, 0.333333), ("none", 1, 0.333333)}
    assert batches(f"{tmp_path}/work/checkpoint") == 1
