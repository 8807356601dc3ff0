"""Folder trees of text files as one table: a document per file, labelled by its folder.

Spark's own file sources skip names that begin with ``_`` or ``.``; these trees
are read whole.  Folders are listed level by level and files are read inside
tasks, so neither names nor contents pass through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import prepare_session, shuffle_partitions, written

# Bytes of file content that a task passes on at once.
BATCH_BYTES = 16 << 20
_LISTED = "path string, is_folder boolean, size long, modified_at timestamp"


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", root.rstrip("/")))


def _list_folders(root: str):
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = open_store(root)
        for batch in batches:
            for folder in batch["path"]:
                found = store.get_file_info(fs.FileSelector(f"{top}/{folder}".rstrip("/")))
                rows = [(f.path[len(top) + 1:], f.type == fs.FileType.Directory, f.size or 0, f.mtime) for f in found]
                yield pd.DataFrame(rows, columns=["path", "is_folder", "size", "modified_at"])

    return listed


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, size, modified_at`` of every file below ``root``, hidden ones too; paths are relative to it."""
    prepare_session(spark)
    folders, files = spark.createDataFrame([("",)], "path string"), spark.createDataFrame([], "path string, size long, modified_at timestamp")
    while not folders.isEmpty():
        level = written(folders.repartition(shuffle_partitions(spark), "path").mapInPandas(_list_folders(root), _LISTED), "folder-level")
        folders = level.filter("is_folder").select("path")
        files = files.unionByName(level.filter("not is_folder").drop("is_folder"))
    return files


def read_text_folders(spark: SparkSession, root: str, charset: str = "utf-8") -> DataFrame:
    """``path, label, text, size, modified_at``: one row per file below ``root``.

    ``label`` is the first folder on the way to the file, NULL for files that
    lie directly in ``root``.  Bytes are decoded by ``charset``; those it does
    not know become the replacement character.  Line ends stay as they are, and
    an empty file gives an empty text.
    """
    b"".decode(charset)  # an unknown name fails here, not in every task

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = open_store(root)
        for batch in batches:
            held = batch["size"].cumsum() // BATCH_BYTES
            for _, part in batch.groupby(held):
                texts = []
                for path in part["path"]:
                    with store.open_input_stream(f"{top}/{path}") as file:
                        texts.append(file.read().decode(charset, errors="replace"))
                yield part.assign(text=texts)

    files = list_files(spark, root)
    dealt = files.repartition(shuffle_partitions(spark), "path")
    texts = dealt.mapInPandas(read, "path string, text string, size long, modified_at timestamp")
    label = F.when(F.contains("path", F.lit("/")), F.substring_index("path", "/", 1))
    return texts.select("path", label.alias("label"), "text", "size", "modified_at")
