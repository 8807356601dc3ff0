"""Haar wavelet transform of many series, however long, in a few passes.

A coefficient is the difference between the sums of the two halves of a block.
Blocks of up to 2^12 values are transformed whole inside tasks; their sums are
the series of the next pass, so a series of a billion values takes three.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.ordered import ordered_scan
from sparkmine.operators.stats import with_group_values
from sparkmine.session import prepare_session, written

# Levels that one pass transforms.
LEVELS = 12


def haar_coefficients(df: DataFrame, series: str, order: Sequence[str], value: str) -> DataFrame:
    """``series, level, block, coefficient``: the Haar wavelet coefficients of every series.

    The values of a series, none of them NULL, are taken in the given order and
    followed by the fewest zeros that make their number L a power of two.  Level
    j cuts them into blocks of 2^j values numbered from 0; the coefficient is
    (sum of the first half - sum of the second half) / 2^(j/2).  Level 0 is the
    whole series: sum / sqrt(L).  Blocks of added zeros alone are left out.
    """
    prepare_session(df.sparkSession)
    placed = ordered_scan(df.select(series, *order, value, F.lit(1.0).alias("_one")), [series], order, sums=["_one"])
    placed = written(placed.select(F.col(series).alias("series"), (F.col("cum__one") - 1).cast("long").alias("place"), F.col(value).cast("double").alias("value")), "series")
    sizes = placed.groupBy("series").agg(F.count("*").alias("n"))
    rows = with_group_values(placed, sizes, ["series"])
    longest = sizes.agg(F.max("n")).first()[0] or 1
    kind = df.schema[series].dataType.simpleString()

    def transform(done: int):
        def blocks(part: pd.DataFrame) -> pd.DataFrame:
            n, group = int(part["n"].iloc[0]), int(part["place"].iloc[0]) >> LEVELS
            levels = min(LEVELS, (n - 1).bit_length() - done)
            sums = np.zeros(1 << levels)
            sums[part["place"].to_numpy() - (group << LEVELS)] = part["value"]
            out = []
            for level in range(1, levels + 1):
                first, second = sums[::2], sums[1::2]
                block = (group << (LEVELS - level)) + np.arange(len(first))
                real = block << (done + level) < n
                out.append(pd.DataFrame({"level": done + level, "block": block[real], "coefficient": ((first - second) / 2 ** ((done + level) / 2))[real]}))
                sums = first + second
            ended = done + levels == (n - 1).bit_length()
            last = sums[0] / 2 ** ((done + levels) / 2) if ended else sums[0]
            out.append(pd.DataFrame({"level": [0 if ended else -1], "block": [0 if ended else group], "coefficient": [last]}))
            return pd.concat(out).assign(series=part["series"].iloc[0], n=n)[["series", "n", "level", "block", "coefficient"]]

        return blocks

    found, done = None, 0
    while True:
        step = written(rows.groupBy("series", F.shiftright("place", LEVELS)).applyInPandas(transform(done), f"series {kind}, n long, level int, block long, coefficient double"), "wavelet")
        part, done = step.filter("level >= 0"), done + LEVELS
        found = part if found is None else found.unionByName(part)
        if done >= (longest - 1).bit_length():
            return found.select(F.col("series").alias(series), "level", "block", "coefficient")
        rows = step.filter("level = -1").select("series", F.col("block").alias("place"), F.col("coefficient").alias("value"), "n")
