"""Fitted column transforms: scaling, imputation, binning and indicators.

Each transform learns its parameters with one aggregate over the training
table (a handful of numbers per column), keeps them on the driver, and
applies them as a projection, so fitting and applying are both one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """mean, sample sd, min and max of each column in one aggregate."""
    aggs = []
    for c in cols:
        aggs += [
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.count(c).alias(f"{c}__n"),
        ]
    row = df.agg(*aggs).collect()[0]
    return {
        c: {k: row[f"{c}__{k}"] for k in ("mean", "sd", "min", "max", "n")} for c in cols
    }


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "", stats=None) -> DataFrame:
    """(x - mean) / sample sd per column; a constant column gives 0.

    With ``prefix`` the scaled columns are added as ``prefix + name``,
    otherwise they replace the originals.  ``stats`` reuses fitted parameters.
    """
    stats = stats or column_stats(df, cols)
    out = {}
    for c in cols:
        mean, sd = stats[c]["mean"], stats[c]["sd"]
        if mean is None:
            expr = F.lit(None).cast("double")
        elif sd is None or sd == 0 or sd != sd:
            expr = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            expr = (F.col(c) - F.lit(mean)) / F.lit(sd)
        out[prefix + c] = expr
    return df.withColumns(out)


def normalize(df: DataFrame, cols: Sequence[str], stats=None) -> DataFrame:
    """(x - min) / (max - min) per column; a constant column gives 0."""
    stats = stats or column_stats(df, cols)
    out = {}
    for c in cols:
        lo, hi = stats[c]["min"], stats[c]["max"]
        if lo is None:
            out[c] = F.lit(None).cast("double")
        elif hi == lo:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)


def modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value per column, ties to the smallest string.

    One unpivot and one (column, value) count; the result is one value per column.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").count()
    best = counts.groupBy("column").agg(
        F.min_by("value", F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))).alias("mode")
    )
    found = {r["column"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def replace_missing(df: DataFrame, numeric: Sequence[str], nominal: Sequence[str]) -> DataFrame:
    """Mean for numeric columns, mode for nominal ones; all-NULL columns stay NULL."""
    stats = column_stats(df, numeric) if numeric else {}
    mode = modes(df, nominal) if nominal else {}
    out = {}
    for c in numeric:
        m = stats[c]["mean"]
        out[c] = F.coalesce(F.col(c), F.lit(m).cast("double")) if m is not None else F.col(c)
    for c in nominal:
        m = mode[c]
        out[c] = F.coalesce(F.col(c), F.lit(m)) if m is not None else F.col(c)
    return df.withColumns(out)


def indicators(df: DataFrame, col: str, values: Sequence[str], prefix: str | None = None, null_as_zero=False) -> DataFrame:
    """One 0/1 column per value, named ``col=value``; NULL stays NULL unless asked."""
    prefix = prefix if prefix is not None else f"{col}="
    out = {}
    for v in values:
        ind = F.when(F.col(col) == F.lit(v), F.lit(1)).when(F.col(col).isNotNull(), F.lit(0))
        if null_as_zero:
            ind = F.coalesce(ind, F.lit(0))
        out[f"{prefix}{v}"] = ind
    return df.withColumns(out)


def unpivot_columns(df: DataFrame, keys: Sequence[str], cols: Sequence[str], value_type: str = "double") -> DataFrame:
    """Wide to long: (keys..., column, value) with one row per key and column."""
    return df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in cols])
        ).alias("_kv"),
    ).select(*keys, "_kv.column", "_kv.value")
