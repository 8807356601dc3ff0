"""Structured Streaming jobs with checkpointed state.

Each job reads its table as a file stream (a micro-batch takes all files that
have arrived, up to ``BATCH_BYTES``), keeps additive state in the state store under a
checkpoint folder, and runs with ``availableNow`` so a run processes all
arrived data and stops; a restart with the same checkpoint folder resumes
without recounting.  The functions return the final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.columns import nan_to_null
from sparkmine.plans.notes import letter_tokens
from sparkmine.session import prepare_session, scratch_path
from sparkmine.sources.tables import current_values, read_table


# Every micro-batch commits and writes out the whole state, so many small ones would cost as often as there are files.
BATCH_BYTES = 1_000_000_000


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_session(spark)
    schema = read_table(spark, folder, name).schema
    base = folder.rstrip("/")
    # A glob pattern lets the file source take a table stored as one file as
    # well as a folder of arriving part files.
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{base}/{name}.parque[t]")


def _run_to_table(df: DataFrame, out: str, checkpoint: str, mode: str = "complete") -> None:
    """Run a streaming aggregate until all available input is processed.

    Each micro-batch overwrites the result table in place (complete mode),
    so the table always holds the current state.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()


def reading_moments_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per sensor count, mean and sample variance of current values, from a stream of readings.

    State per reading_id keeps only its latest version (max of
    (arrived_at, value)), so repeats and corrections replace earlier
    contributions; per-sensor moments are then taken over that state in
    each batch, in one pass that merges central moments and so stays accurate
    at large offsets.
    """
    work = work or scratch_path(spark, "reading-moments")
    s = _stream(spark, folder, "readings")
    latest = s.groupBy("reading_id").agg(F.max(F.struct("arrived_at", "value", "sensor")).alias("_v"))
    out = f"{work}/result"

    def write(batch: DataFrame, epoch: int) -> None:
        cur = batch.select(F.col("_v.sensor").alias("sensor"), nan_to_null(F.col("_v.value")).alias("value")).filter(F.col("value").isNotNull())
        variance = F.when(F.count("value") > 1, F.var_samp("value")).otherwise(0.0)
        res = cur.groupBy("sensor").agg(F.count("value").alias("n"), F.avg("value").alias("mean"), variance.alias("variance"))
        res.write.mode("overwrite").parquet(out)

    q = latest.writeStream.outputMode("complete").option("checkpointLocation", f"{work}/checkpoint").foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(out)


def reading_standardize_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Standardise arriving readings with per-sensor means and sds fitted in batch.

    The parameters are written as a table before the stream starts; the
    stream appends scored rows to a folder sink (exactly once through the
    file sink's own log and the checkpoint).
    """
    work = work or scratch_path(spark, "reading-standardize")
    vals = current_values(spark, folder)
    k = vals.groupBy("sensor").agg(F.avg("value").alias("_k"))
    y = vals.join(k, "sensor").withColumn("_y", F.col("value") - F.col("_k"))
    par = y.groupBy("sensor").agg(F.count(F.lit(1)).alias("n"), F.first("_k").alias("_k"), F.sum("_y").alias("_s1"), F.sum(F.col("_y") * F.col("_y")).alias("_s2"))
    par = par.select(
        "sensor", (F.col("_k") + F.col("_s1") / F.col("n")).alias("mu"),
        F.when(F.col("n") > 1, F.sqrt((F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("n")) / (F.col("n") - 1))).alias("sd"),
    )
    par.write.mode("overwrite").parquet(f"{work}/parameters")
    params = spark.read.parquet(f"{work}/parameters")
    s = _stream(spark, folder, "readings")
    scored = s.join(F.broadcast(params), "sensor", "left").select(
        "reading_id", "sensor", "arrived_at", "value",
        F.when(F.col("value").isNotNull() & ~F.isnan("value") & (F.col("sd") > 0), (F.col("value") - F.col("mu")) / F.col("sd")).alias("z"),
    )
    q = scored.writeStream.outputMode("append").format("parquet").option("path", f"{work}/scored").option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(f"{work}/scored")


def prediction_stream_evaluate(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Running confusion matrix and accuracy per model over a stream of logged predictions."""
    work = work or scratch_path(spark, "prediction-evaluate")
    s = _stream(spark, folder, "predictions").filter(F.col("actual").isNotNull())
    cells = s.groupBy("model", "actual", F.coalesce(F.col("predicted"), F.lit("none")).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    _run_to_table(cells, f"{work}/cells", f"{work}/checkpoint")
    c = spark.read.parquet(f"{work}/cells")
    acc = c.groupBy("model").agg((F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy"))
    return c.join(acc, "model").select("model", "actual", "predicted", F.col("n").cast("long").alias("n"), "accuracy")


def note_bayes_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Multinomial naive Bayes counts per label and token, updated from a stream of notes."""
    work = work or scratch_path(spark, "note-bayes")
    s = _stream(spark, folder, "notes").filter(F.col("label").isNotNull() & F.col("body").isNotNull())
    notes = s.select("label", F.array_sort(letter_tokens(F.col("body"))).alias("t"))
    # In sorted order a note's first occurrence of a token follows another token; the empty token stands for the whole note.
    first = lambda x, i: F.when((i > 0) & (x == F.get("t", i - 1)), 0).otherwise(1)
    entry = lambda token, count, docs: F.struct(token.alias("token"), count.cast("long").alias("count"), docs.cast("long").alias("docs"))
    entries = F.concat(F.transform("t", lambda x, i: entry(x, F.lit(1), first(x, i))), F.array(entry(F.lit(""), F.size("t"), F.lit(1))))
    counts = notes.select("label", F.inline(entries)).groupBy("label", "token").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    _run_to_table(counts, f"{work}/tokens", f"{work}/checkpoint-tokens")
    return spark.read.parquet(f"{work}/tokens").select("label", "token", "count", "docs")
