"""Delimited text, sparse LibSVM lines and columnar tables that keep nominal domains."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.plans.cases import DOMAINS
from sparkmine.session import scratch_path
from sparkmine.sources.tables import CASE_NOMINAL, CASE_NUMERIC, cases


def write_csv(df: DataFrame, path: str) -> None:
    """Header line, comma separated, double quotes, blank for missing."""
    df.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read delimited text with a header; types inferred unless a schema is given; blanks are missing."""
    r = spark.read.option("header", True).option("nullValue", "").option("mode", "PERMISSIVE")
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return r.csv(path)


def csv_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the cases to delimited text and read them back with inferred types."""
    out = out or scratch_path(spark, "cases-csv")
    write_csv(cases(spark, folder), out)
    return read_csv(spark, out)


def libsvm_lines(df: DataFrame, label: DataFrame | str, numeric, domains: dict) -> DataFrame:
    """``label index:value ...`` lines (1-based indices, zeros and missing cells omitted)."""
    entries = []
    i = 1
    for c in numeric:
        entries.append(F.when(F.col(c).isNotNull() & (F.col(c) != 0), F.concat(F.lit(f"{i}:"), F.col(c).cast("string"))))
        i += 1
    for c, vs in domains.items():
        for v in vs:
            entries.append(F.when(F.col(c) == F.lit(v), F.lit(f"{i}:1")))
            i += 1
    lab = F.col(label) if isinstance(label, str) else label
    return df.select(F.concat_ws(" ", lab.cast("string"), *entries).alias("value"))


def libsvm_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write labelled cases as LibSVM lines (bad = 1) after indicator coding; return the lines read back."""
    out = out or scratch_path(spark, "cases-libsvm")
    c = cases(spark, folder).filter(F.col("outcome").isNotNull())
    lines = libsvm_lines(c, F.when(F.col("outcome") == "bad", 1).otherwise(0), CASE_NUMERIC, {k: DOMAINS[k] for k in ("housing", "phone", "grade")})
    lines.write.mode("overwrite").text(out)
    return spark.read.format("libsvm").option("numFeatures", len(CASE_NUMERIC) + 10).load(out)


def save_table(df: DataFrame, path: str, domains: dict[str, list[str]], class_column: str | None) -> None:
    """Parquet with each nominal domain and the class choice kept in column metadata."""
    cols = []
    for f in df.schema.fields:
        meta = dict(f.metadata)
        if f.name in domains:
            meta["nominal_domain"] = list(domains[f.name])
        if f.name == class_column:
            meta["is_class"] = True
        cols.append(F.col(f.name).alias(f.name, metadata=meta))
    df.select(*cols).write.mode("overwrite").parquet(path)


def load_table(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, list[str]], str | None]:
    """The table with its nominal domains and class column read back from metadata."""
    df = spark.read.parquet(path)
    domains = {f.name: list(f.metadata["nominal_domain"]) for f in df.schema.fields if "nominal_domain" in f.metadata}
    cls = next((f.name for f in df.schema.fields if f.metadata.get("is_class")), None)
    return df, domains, cls


def table_save_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the cases with their nominal domains and class, load them back and list the schema kept."""
    out = out or scratch_path(spark, "cases-table")
    c = cases(spark, folder)
    doms = {k: v for k, v in DOMAINS.items()}
    for k in CASE_NOMINAL:
        if k not in doms:
            doms[k] = sorted(r[0] for r in c.select(k).distinct().collect() if r[0] is not None)
    save_table(c, out, doms, "outcome")
    back, d2, cls = load_table(spark, out)
    rows = [(f.name, f.dataType.simpleString(), json.dumps(d2.get(f.name)) if f.name in d2 else None, f.name == cls) for f in back.schema.fields]
    return spark.createDataFrame(rows, "column string, type string, domain string, is_class boolean")
