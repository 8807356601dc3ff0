"""Order-dependent operators that stay balanced when one group is huge.

A window ``partitionBy(group).orderBy(...)`` puts a whole group into one task,
so a sensor holding a third of all rows would be computed by a single core.
These operators instead range-partition the table on (group, order) keys, so
a hot group is split over many tasks, compute running values inside each
range chunk with vectorised pandas code, cut the lineage, and then carry the
values across chunk borders with a correction table that has at most two rows
per chunk (its size is bounded by the partition count, not by the data).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.session import cut_lineage, shuffle_partitions

_CHUNK = "_chunk"
_FIRST = "_first_in_chunk"
_LAST = "_last_in_chunk"


def _same_as_previous(pdf: pd.DataFrame, by: Sequence[str]) -> np.ndarray:
    same = np.ones(len(pdf), dtype=bool)
    for c in by:
        a = pdf[c]
        prev = a.shift(1)
        eq = (a == prev).to_numpy(dtype=bool, na_value=False) | (a.isna() & prev.isna()).to_numpy()
        same &= eq
    if len(same):
        same[0] = False
    return same


def _key_equal(a, b) -> bool:
    if a is None or b is None:
        return False
    for x, y in zip(a, b):
        xn = x is None or (isinstance(x, float) and np.isnan(x))
        yn = y is None or (isinstance(y, float) and np.isnan(y))
        if xn and yn:
            continue
        if xn != yn or x != y:
            return False
    return True


def _row_key(pdf: pd.DataFrame, by: Sequence[str], i: int):
    return tuple(None if pd.isna(pdf[c].iloc[i]) else pdf[c].iloc[i] for c in by)


def _chunk_scan(by, sums, lags, out_sum, out_lag):
    """Per partition (already sorted): running sums and previous values per group."""

    def scan(batches):
        carry_key = None
        carry_sums = None
        carry_last = None
        first_batch = True
        pending = None
        for pdf in batches:
            if pdf.empty:
                continue
            same = _same_as_previous(pdf, by)
            gid = np.cumsum(~same)
            first_key = _row_key(pdf, by, 0)
            continues = (not first_batch) and _key_equal(first_key, carry_key)
            grouped = pdf.groupby(gid, sort=False)
            for s, o in zip(sums, out_sum):
                vals = pdf[s].astype("float64").fillna(0.0)
                cum = vals.groupby(gid, sort=False).cumsum()
                if continues:
                    cum = cum + np.where(gid == 1, carry_sums[s], 0.0)
                pdf[o] = cum.to_numpy()
            for s, o in zip(lags, out_lag):
                prev = grouped[s].shift(1)
                if continues:
                    prev = prev.astype(object)
                    prev.iloc[0] = carry_last[s]
                pdf[o] = prev
            pdf[_FIRST] = False
            if first_batch:
                pdf.loc[pdf.index[0], _FIRST] = True
            pdf[_LAST] = False
            last_i = len(pdf) - 1
            last_key = _row_key(pdf, by, last_i)
            carry_sums = {s: float(pdf[o].iloc[last_i]) for s, o in zip(sums, out_sum)}
            carry_last = {s: (None if pd.isna(pdf[s].iloc[last_i]) else pdf[s].iloc[last_i]) for s in lags}
            carry_key = last_key
            first_batch = False
            if pending is not None:
                yield pending
            pending = pdf
        if pending is not None:
            pending.loc[pending.index[len(pending) - 1], _LAST] = True
            yield pending

    return scan


def ordered_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence,
    sums: Sequence[str] = (),
    lags: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Running sums and previous-row values within groups, in a given order.

    Adds ``cum_<c>`` (inclusive running sum, NULL counted as 0) for each column
    in ``sums`` and ``prev_<c>`` (value of the previous row of the same group,
    NULL on its first row) for each column in ``lags``.  ``order`` must make
    the order total within a group for ``lags`` to be deterministic.
    """
    spark = df.sparkSession
    by = list(by)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    n_parts = partitions or shuffle_partitions(spark)
    out_sum = [f"cum_{c}" for c in sums]
    out_lag = [f"prev_{c}" for c in lags]

    keys = [F.col(b) for b in by] + order_cols
    parted = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    parted = parted.withColumn(_CHUNK, F.spark_partition_id())

    fields = list(parted.schema.fields)
    for o in out_sum:
        fields.append(T.StructField(o, T.DoubleType(), True))
    for s, o in zip(lags, out_lag):
        fields.append(T.StructField(o, df.schema[s].dataType, True))
    fields += [T.StructField(_FIRST, T.BooleanType()), T.StructField(_LAST, T.BooleanType())]
    local = parted.mapInPandas(_chunk_scan(by, list(sums), list(lags), out_sum, out_lag), T.StructType(fields))
    local = cut_lineage(local)

    # Border rows: the first and the last row of every chunk, at most two rows
    # per partition, so collecting them is bounded by the partition count.
    border = (
        local.filter(F.col(_FIRST) | F.col(_LAST))
        .select(_CHUNK, _FIRST, _LAST, *by, *out_sum, *lags)
        .collect()
    )
    firsts = {r[_CHUNK]: r for r in border if r[_FIRST]}
    lasts = {r[_CHUNK]: r for r in border if r[_LAST]}

    def key_of(r):
        return tuple(r[b] for b in by)

    offsets = {}
    prev_last = None
    running = None  # running sums of prev_last's group up to the end of its chunk
    for c in sorted(firsts):
        fr, lr = firsts[c], lasts[c]
        kf, kl = key_of(fr), key_of(lr)
        cont = prev_last is not None and _key_equal(kf, key_of(prev_last))
        off = dict(running) if cont else {o: 0.0 for o in out_sum}
        carry = {s: prev_last[s] for s in lags} if cont else None
        if cont or carry is not None:
            offsets[c] = (kf, off, carry)
        if _key_equal(kf, kl):
            running = {o: off[o] + float(lr[o]) for o in out_sum}
        else:
            running = {o: float(lr[o]) for o in out_sum}
        prev_last = lr

    rows = []
    for c, (key, off, carry) in offsets.items():
        rows.append(
            [c, *key, True, *[off[o] for o in out_sum], carry is not None,
             *[(carry or {}).get(s) for s in lags]]
        )
    off_fields = [T.StructField("_oc", T.IntegerType())]
    off_fields += [T.StructField(f"_ok_{b}", df.schema[b].dataType) for b in by]
    off_fields += [T.StructField("_has", T.BooleanType())]
    off_fields += [T.StructField(f"_off_{o}", T.DoubleType()) for o in out_sum]
    off_fields += [T.StructField("_has_carry", T.BooleanType())]
    off_fields += [T.StructField(f"_oc_{s}", df.schema[s].dataType) for s in lags]
    off_df = spark.createDataFrame(rows, T.StructType(off_fields))

    cond = F.col(_CHUNK) == F.col("_oc")
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"_ok_{b}"))
    # The correction table holds at most one row per partition: a proven bound.
    out = local.join(F.broadcast(off_df), cond, "left")
    proj = [F.col(f.name) for f in df.schema.fields]
    for o in out_sum:
        proj.append((F.col(o) + F.coalesce(F.col(f"_off_{o}"), F.lit(0.0))).alias(o))
    for s, o in zip(lags, out_lag):
        fill = F.when(F.col(_FIRST) & F.coalesce(F.col("_has_carry"), F.lit(False)), F.col(f"_oc_{s}"))
        proj.append(F.when(F.col(_FIRST), fill).otherwise(F.col(o)).alias(o))
    return out.select(*proj)


def dense_row_number(df: DataFrame, order: Sequence, name: str = "row_id") -> DataFrame:
    """1-based row numbers over the whole table in ``order``, without a single-task window."""
    with_one = df.withColumn("_one", F.lit(1.0))
    out = ordered_scan(with_one, [], order, sums=["_one"])
    return out.withColumn(name, F.col("cum__one").cast("long")).drop("_one", "cum__one")
