"""Decision tables: the columns whose value combinations best predict a class, found by greedy search.

Rows are counted once by combination and class.  Each step then scores all
columns that could join the table from those counts, in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.session import written


def _right_without_itself(counts: list[Column], majority: int) -> Column:
    """Rows of a combination that the other rows of it predict right; without a clear majority the overall one decides."""
    right = F.lit(0)
    for own, n in enumerate(counts):
        others = [c - int(k == own) for k, c in enumerate(counts)]
        most = F.array_max(F.array(*others))
        clear = (most > 0) & (F.size(F.filter(F.array(*others), lambda o: o == most)) == 1)
        right = right + F.when(F.when(clear, others[own] == most).otherwise(F.lit(own == majority)) & (n > 0), n).otherwise(0)
    return right


def decision_table(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """``attributes, values, predicted, n, accuracy`` of the best table found, one row for every combination that occurs.

    Starting without columns, each step adds the one that gives the highest
    leave-one-out accuracy (ties: the smaller name), until none raises it.  A
    NULL value is the text ``missing``; rows without a label are left out.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in columns]
    counted = df.filter(F.col(label).isNotNull()).groupBy(*named, F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_n"))
    counted = written(counted, "value-combinations")
    totals = {r["_label"]: r["n"] for r in counted.groupBy("_label").agg(F.sum("_n").alias("n")).collect()}
    labels = sorted(totals)
    rows, majority = sum(totals.values()), max(range(len(labels)), key=lambda k: totals[labels[k]], default=0)
    per_label = [F.sum(F.when(F.col("_label") == v, F.col("_n")).otherwise(0)).alias(f"_n{k}") for k, v in enumerate(labels)]
    counts = [F.col(f"_n{k}") for k in range(len(labels))]

    chosen: list[str] = []
    best = -1
    options = [None]  # the table without columns comes first
    while options and labels:
        tried = F.explode(F.array(*(F.struct(F.lit(c or "").alias("name"), (F.col(c) if c else F.lit("")).alias("value")) for c in options)))
        groups = counted.select("*", tried.alias("_tried")).groupBy(*chosen, "_tried").agg(*per_label)
        scores = groups.groupBy("_tried.name").agg(F.sum(_right_without_itself(counts, majority)).alias("right")).collect()
        winner = min(scores, key=lambda r: (-r["right"], r["name"]))
        if winner["right"] <= best:
            break
        best = winner["right"]
        chosen += [winner["name"]] if winner["name"] else []
        options = [c for c in columns if c not in chosen]

    chosen.sort()
    table = counted.groupBy(F.array(*(F.col(c) for c in chosen)).cast("array<string>").alias("values")).agg(F.sum("_n").alias("n"), *per_label)
    most = F.array_max(F.array(F.lit(0), *counts))
    leading = F.filter(F.array(*(F.struct(c.alias("n"), F.lit(v).alias("label")) for c, v in zip(counts, labels))), lambda p: p["n"] == most) if labels else F.lit(None)
    predicted = F.when(F.size(leading) == 1, leading[0]["label"]).otherwise(labels[majority]) if labels else F.lit(None).cast("string")
    names = F.array(*map(F.lit, chosen)).cast("array<string>")
    return table.select(names.alias("attributes"), "values", predicted.alias("predicted"), "n", F.lit(best / max(rows, 1)).alias("accuracy"))
