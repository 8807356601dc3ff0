"""Usable vectors as packed bytes, for the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import prepare_session


def packed_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, v`` for every vector with finite components that are not all zero; ``v`` is binary float64.

    Rows without an id or vector, and vectors that hold NULL, NaN or infinite
    components, are left out.
    """
    prepare_session(table.sparkSession)

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        out = []
        for v in vectors:
            v = None if v is None else np.asarray(v, dtype=np.float64)
            out.append(v.tobytes() if v is not None and np.isfinite(v).all() and v.any() else None)
        return pd.Series(out, dtype=object)

    return table.select(F.col(vec_id).cast("long").alias("vec_id"), pack(vector).alias("v")).filter("vec_id is not null and v is not null")


def as_matrix(packed, width: int) -> np.ndarray:
    """Packed vectors as the rows of a matrix; shorter ones end in zeros."""
    packed = list(packed)
    if all(len(v) == 8 * width for v in packed):
        return np.frombuffer(b"".join(packed), np.float64).reshape(-1, width)
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in packed), np.float64).reshape(-1, width)
