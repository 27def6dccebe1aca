"""Exact quantiles of whole columns without gathering a column in one task.

Spark's exact `percentile` merges all of a column's distinct values in one
task.  Here order statistics are found with distributed steps at every size:

1. equal values collapse into (column, value, count) rows, map-side first;
2. values are cut into ranges of roughly equal size at approximate quantiles
   (a JVM-side `Bucketizer`), and a bucketed running count
   (`prefix.ordered_scan`) gives every distinct value its exact rank range;
3. only the values covering the wanted ranks reach the driver.

Quantiles interpolate linearly between the order statistics at 0-based
position q * (n - 1), as Spark's `percentile` does.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.operators.prefix import ordered_scan

# Value ranges per column.
RANGES = 1024


def _interpolate(stats: Mapping[int, float], n: int, q: float) -> float:
    pos = q * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    v_lo, v_hi = stats[lo], stats[hi]
    return v_lo + (pos - lo) * (v_hi - v_lo)


def _wanted_ranks(n: int, probs: Sequence[float]) -> list[int]:
    ranks = set()
    for q in probs:
        pos = q * (n - 1)
        ranks.update({math.floor(pos), math.ceil(pos)})
    return sorted(ranks)


def _covers(sought: Mapping[str, np.ndarray]):
    """Whether a value's ranks, from `first` to before `upto`, include one of those `sought` in its column, in rising order."""

    @F.pandas_udf("boolean")
    def covers(col: pd.Series, first: pd.Series, upto: pd.Series) -> pd.Series:
        found = np.zeros(len(col), dtype=bool)
        for name, own in col.groupby(col).indices.items():
            low, high = (np.searchsorted(sought[name], ends.to_numpy()[own]) for ends in (first, upto))
            found[own] = low < high
        return pd.Series(found)

    return covers


def order_statistics(df: DataFrame, ranks: Mapping[str, Sequence[int]], ranges: int = RANGES) -> dict[str, dict[int, float]]:
    """Exact values at 0-based ranks of each column's sorted non-null values."""
    columns = [c for c in ranks if ranks[c]]
    if not columns:
        return {c: {} for c in ranks}
    probs = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    approx = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 10 * ranges).alias(c) for c in columns]).first()
    splits = []
    for c in columns:
        inner = sorted(set(float(v) for v in (approx[c] or [])))
        splits.append([-math.inf, *inner, math.inf])
    bucket_cols = [f"_range_{i}" for i in range(len(columns))]
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    bucketed = Bucketizer(splitsArray=splits, inputCols=columns, outputCols=bucket_cols, handleInvalid="keep").transform(values)
    stacked = bucketed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("x"), F.col(b).alias("b"))
                      for c, b in zip(columns, bucket_cols)])
        ).alias("s")
    ).select("s.col", "s.x", "s.b").where(F.col("x").isNotNull())
    counts = stacked.groupBy("col", "b", "x").agg(F.count(F.lit(1)).alias("n"))
    scanned = ordered_scan(counts, ["col"], ["x"], F.col("b"), sums={"upto": F.col("n")})
    first_rank = (F.col("upto") - F.col("n")).alias("first")
    placed = scanned.select("col", "x", first_rank, "upto")
    sought = {c: np.unique(ranks[c]) for c in columns}
    rows = placed.where(_covers(sought)("col", "first", "upto")).collect()
    out: dict[str, dict[int, float]] = {c: {} for c in ranks}
    for row in rows:
        low, high = np.searchsorted(sought[row.col], [row.first, row.upto])
        out[row.col].update((r, float(row.x)) for r in sought[row.col][low:high].tolist())
    return out


def exact_quantiles(df: DataFrame, probs: Mapping[str, Sequence[float]]) -> dict[str, list[float]]:
    """Exact interpolated quantiles per column; empty lists for columns without values."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in probs]).first()
    ranks = {c: _wanted_ranks(counts[c], probs[c]) for c in probs if counts[c] and probs[c]}
    stats = order_statistics(df, ranks) if ranks else {}
    return {c: [_interpolate(stats[c], counts[c], q) for q in probs[c]] if c in ranks else [] for c in probs}
