"""Relation files as typed tables: header checks, and one table per file with its declared columns.

A table's columns carry the attributes' types, and nominal columns their
declared domain, in the schema that is stored with the data.
"""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.sources.arff import attribute_lines, header_lines

# Rows of one file that are written together.
CHUNK_ROWS = 100_000
_VALUE = {"numeric": "num_value", "date": "ts_value", "nominal": "str_value", "string": "str_value"}
_TYPE = {"num_value": (T.DoubleType(), pa.float64()), "ts_value": (T.TimestampType(), pa.timestamp("us", "UTC")), "str_value": (T.StringType(), pa.string())}


def header_faults(lines: DataFrame) -> DataFrame:
    """``path, line_no, reason`` of everything wrong in the files' headers.

    A header names the relation, declares at least one attribute of a known
    type, repeats no name (names that differ only in case count as equal) and
    ends with a data line.  A fault of a whole file carries its first line.
    """
    header = header_lines(lines)
    known = F.col("low").rlike(r"^(@relation|@attribute)\s") | F.col("low").startswith("%") | (F.col("low") == "")
    stray = header.filter(~known & ~F.col("low").startswith("@data")).select("path", "line_no", F.lit("unknown header line").alias("reason"))
    has = lambda keyword: F.max(F.col("low").startswith(keyword))
    files = header.groupBy("path").agg(F.min("line_no").alias("line_no"), has("@relation").alias("named"), has("@attribute").alias("columns"), has("@data").alias("data"))
    whole = files.select("path", "line_no", F.explode(F.array_compact(F.array(
        F.when(~F.col("named"), "no relation name"), F.when(~F.col("columns"), "no attributes"), F.when(~F.col("data"), "no data line")
    ))).alias("reason"))
    declared = attribute_lines(lines)
    types = declared.filter("kind is null or size(domain) = 0").select("path", "line_no", F.lit("unknown attribute type").alias("reason"))
    names = declared.groupBy("path", F.lower("attribute").alias("name")).agg(F.min("line_no").alias("first"), F.max("line_no").alias("line_no"))
    repeated = names.filter("line_no > first").select("path", "line_no", F.lit("repeated attribute name").alias("reason"))
    return stray.unionByName(whole).unionByName(types).unionByName(repeated)


def _typed_table(attributes: list[dict], cells: pa.Table) -> pa.Table:
    """One row per ``row_no`` and one column per attribute, with the schema that Spark reads back."""
    rows = pc.unique(cells["row_no"]).sort()
    fields, columns = [T.StructField("_row", T.IntegerType())], {"_row": rows}
    for a in sorted(attributes, key=lambda a: a["position"]):
        own, value = cells.filter(pc.equal(cells["position"], a["position"])), _VALUE[a["kind"]]
        kind, arrow = _TYPE[value]
        fields.append(T.StructField(a["attribute"], kind, True, {"nominal_domain": a["domain"]} if a["kind"] == "nominal" else {}))
        columns[a["attribute"]] = own[value].take(pc.index_in(rows, value_set=own["row_no"])).cast(arrow)
    return pa.table(columns).replace_schema_metadata({"org.apache.spark.sql.parquet.row.metadata": T.StructType(fields).json()})


def _table_folder(path: str) -> str:
    return f"tables/file={quote(path, safe='')}"


def write_relation_tables(cells: DataFrame, attributes: DataFrame, store: str) -> None:
    """Write the cells and one typed table per file below the folder ``store``.

    One job writes the tables of all files, however many headers differ: each
    task writes the files that it was dealt, a long one in parts of ``CHUNK_ROWS``
    rows.  ``store`` must be a folder that every executor can reach.
    """
    spark = cells.sparkSession
    attributes.write.parquet(f"{store}/headers")
    cells.write.parquet(f"{store}/cells")
    headers = spark.read.parquet(f"{store}/headers").select("path", "position", "attribute", "kind", "domain")
    dealt = lambda: spark.read.parquet(f"{store}/cells").withColumn("chunk", F.floor(F.col("row_no") / CHUNK_ROWS))
    # Every part needs its file's header; a file without valid rows gets an empty table.
    parts = dealt().select("path", "chunk").union(headers.select("path", F.lit(0))).distinct()
    files = headers.inputFiles()
    if not files:
        return
    root = files[0].rsplit("/headers/", 1)[0]  # with the scheme of its file system

    def write(key: tuple, header: pa.Table, rows: pa.Table) -> pa.Table:
        path, part = key[0].as_py(), key[1].as_py()
        if header.num_rows:
            system, base = FileSystem.from_uri(root)
            folder = f"{base}/{_table_folder(path)}"
            system.create_dir(folder)
            pq.write_table(_typed_table(header.to_pylist(), rows), f"{folder}/part-{part:05}.parquet", filesystem=system)
        return pa.table({"path": [path], "part": pa.array([part], pa.int64()), "rows": pa.array([len(pc.unique(rows["row_no"]))], pa.int64())})

    written = headers.join(parts, "path").groupBy("path", "chunk").cogroup(dealt().groupBy("path", "chunk")).applyInArrow(write, "path string, part long, rows long")
    written.write.parquet(f"{store}/parts")


def read_relation_table(spark: SparkSession, store: str, path: str) -> DataFrame:
    """The typed table of one file: its attributes and ``_row``, the row's number in the file."""
    if spark.read.parquet(f"{store}/headers").filter(F.col("path") == path).isEmpty():
        raise ValueError(f"no table was written for {path}")
    return spark.read.parquet(f"{store}/{_table_folder(path)}")
