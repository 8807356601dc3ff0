"""A fitted table preparation that is stored, loaded again and applied unchanged to later rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.prepare import column_stats

_SCHEMA = "place int, feature string, column string, value string, mean double, deviation double"


@dataclass(frozen=True)
class Feature:
    """A standardised number, or a 0/1 indicator if ``value`` is set."""

    feature: str
    column: str
    value: str | None
    mean: float | None
    deviation: float | None

    def expression(self) -> Column:
        """The feature of a row; never NULL: a missing number is the mean, a missing or new value is no value."""
        if self.value is not None:
            return F.when(F.col(self.column) == self.value, 1.0).otherwise(0.0)
        return F.coalesce((F.col(self.column) - F.lit(self.mean)) / F.lit(self.deviation), F.lit(0.0))


@dataclass(frozen=True)
class Preparation:
    """Numeric features for any learner, in a fixed order."""

    features: tuple[Feature, ...]

    @staticmethod
    def fit(df: DataFrame, numeric: Sequence[str], nominal: Sequence[str], only: dict[str, str] | None = None) -> "Preparation":
        """Learn means, sample deviations and the values of the nominal columns from ``df``.

        Columns with fewer than two distinct values give no feature.  ``only``
        names columns of two values for which one indicator says it all.
        """
        stats = column_stats(df, numeric)
        found = df.select(*(F.sort_array(F.collect_set(c)).alias(c) for c in nominal)).first()
        numbers = [Feature(c, c, None, stats[c]["mean"], stats[c]["sd"]) for c in numeric if stats[c]["n"] and stats[c]["min"] < stats[c]["max"]]
        kept = {c: [v for v in found[c] if v == (only or {}).get(c, v)] for c in nominal if len(found[c]) > 1}
        return Preparation((*numbers, *(Feature(f"{c}={v}", c, v, None, None) for c, values in kept.items() for v in values)))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, f.feature, f.column, f.value, f.mean, f.deviation) for i, f in enumerate(self.features)]
        spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Preparation":
        rows = spark.read.schema(_SCHEMA).parquet(path).orderBy("place").collect()
        return Preparation(tuple(Feature(*r[1:]) for r in rows))

    def vector(self) -> Column:
        """All features of a row as one array."""
        return F.array(*(f.expression() for f in self.features)).cast("array<double>")

    def long(self, df: DataFrame, key: str) -> DataFrame:
        """``key, feature, value``: one row for every row and feature."""
        pairs = F.array(*(F.struct(F.lit(f.feature).alias("feature"), f.expression().alias("value")) for f in self.features))
        return df.select(key, F.inline(pairs.cast("array<struct<feature:string,value:double>>")))
