"""Reading the project's Parquet tables and their shared cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.columns import clean_text, nan_to_null
from sparkmine.session import prepare_session

CASE_NUMERIC = ["age", "income", "balance", "duration_months", "amount", "rate", "dependents"]
CASE_NOMINAL = ["purpose", "housing", "employment", "phone", "grade"]
FOOD_NUTRIENTS = ["energy", "protein", "fat", "calcium", "iron"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<folder>/<name>.parquet``."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cases(spark: SparkSession, folder: str, clean_all_text: bool = False) -> DataFrame:
    """Cases with repeated case_id rows counted once, NaN as NULL and nominal
    text (and the outcome) trimmed and lower-cased.

    With ``clean_all_text`` every string column is cleaned, as profiles need.
    """
    df = read_table(spark, folder, "cases").dropDuplicates(["case_id"])
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    cleaned = text_cols if clean_all_text else CASE_NOMINAL + ["outcome"]
    proj = []
    for f in df.schema.fields:
        if f.name in CASE_NUMERIC or f.name == "weight":
            proj.append(nan_to_null(f.name).alias(f.name))
        elif f.name in cleaned:
            proj.append(clean_text(f.name).alias(f.name))
        else:
            proj.append(F.col(f.name))
    return df.select(*proj)


def labelled_cases(spark: SparkSession, folder: str) -> DataFrame:
    return cases(spark, folder).filter(F.col("outcome").isNotNull())


def current_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every reading.

    Exact repeats collapse, and of several versions of a reading_id the one
    with the latest ``arrived_at`` wins (ties: the larger value).  A single
    ``max(struct)`` aggregate keeps this a partial (map-side) aggregation.
    """
    r = read_table(spark, folder, "readings")
    best = F.max(F.struct("arrived_at", "value", "sensor", "ts", "unit")).alias("_v")
    return r.groupBy("reading_id").agg(best).select(
        "reading_id",
        F.col("_v.sensor").alias("sensor"),
        F.col("_v.ts").alias("ts"),
        F.col("_v.arrived_at").alias("arrived_at"),
        F.col("_v.value").alias("value"),
        F.col("_v.unit").alias("unit"),
    )


def current_values(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings with a present (non-NULL, non-NaN) value."""
    return current_readings(spark, folder).filter(
        F.col("value").isNotNull() & ~F.isnan("value")
    )


def foods(spark: SparkSession, folder: str, cols=("energy", "fat", "calcium")) -> DataFrame:
    """Foods with all of ``cols`` present; category trimmed and lower-cased."""
    df = read_table(spark, folder, "food_items")
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return df.filter(cond).withColumn("category", clean_text("category"))
