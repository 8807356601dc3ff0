"""Session-level helpers: the shared checkpoint folder and size-checked joins."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast after counting it.
BROADCAST_ROW_LIMIT = 2_000_000


_PREPARED: set[int] = set()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per SparkContext.

    Operators that run pandas code inside tasks need ``sparkmine`` on the
    executors; ``addPyFile`` distributes a zip of the installed package.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _PREPARED:
        return
    _PREPARED.add(key)
    pkg = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="sparkmine-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "sparkmine"), "zip", os.path.dirname(pkg), "sparkmine")
    sc.addPyFile(archive)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts are written below it, so on a cluster it must be a folder
    every executor can reach; the setting is read from the session.  Only a
    local-mode session without the setting gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        conf = tempfile.mkdtemp(prefix="sparkmine-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/sparkmine/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame over it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as compressed Parquet below the checkpoint folder and read again.

    Cuts lineage like a checkpoint, and later readers load only the columns they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df``, written out once and marked for broadcasting if a count proves it small.

    Beyond the limit Spark joins it by a shuffle, where AQE may split skewed partitions.
    """
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= limit else df
