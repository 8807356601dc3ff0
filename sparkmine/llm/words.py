"""The word rule that the corpus operators share, for Spark expressions and for byte buffers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from sparkmine.session import prepare_session

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"
_IS_GAP = np.zeros(256, dtype=bool)
_IS_GAP[[9, 10, 11, 12, 13, 32]] = True


def prepare_text_session(spark: SparkSession) -> None:
    """Ships the package to the workers and keeps the batches that Python gets small, as texts can be long."""
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


_HELD: dict = {}


def held(make: Callable, *key):
    """``make(*key)``, kept until a task of this Python worker asks for something else.

    Workers outlive jobs; keeping one model at a time bounds what they hold.
    """
    if (make, *key) not in _HELD:
        _HELD.clear()
        _HELD[(make, *key)] = make(*key)
    return _HELD[(make, *key)]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of every word in an array of UTF-8 bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_GAP[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
