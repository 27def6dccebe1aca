"""Fitted preprocessing: category codes, median imputation and quantile scaling.

Fits run on the train snapshot only (the category vocabulary uses both
snapshots' values but no labels) and only fitted statistics reach the
driver: a vocabulary bounded by the number of months, one median per
column, at most `n_quantiles` knots per column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.operators.prefix import ordered_scan
from spendcast.plans.quantiles import exact_quantiles


def shared_vocabulary(train: DataFrame, test: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of a column across both snapshots with 0-based codes in text order.

    Values are ranked by their first characters and then within these, so no
    task orders the whole vocabulary.
    """
    values = (
        train.select(F.col(column).alias("value"))
        .unionByName(test.select(F.col(column).alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    ranked = ordered_scan(
        values.withColumn("_all", F.lit(1)), ["_all"], ["value"], F.substring("value", 1, 6), sums={"upto": F.lit(1)}
    )
    return ranked.select("value", (F.col("upto") - 1).cast("int").alias("code"))


def encode_categories(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Replace text columns by their code in the shared sorted vocabulary of both snapshots."""
    for column in columns:
        vocab = shared_vocabulary(train, test, column)
        codes = vocab.withColumnRenamed("value", column).withColumnRenamed("code", "_code")
        train = train.join(codes, column, "left").withColumn(column, F.col("_code")).drop("_code")
        test = test.join(codes, column, "left").withColumn(column, F.col("_code")).drop("_code")
    return train, test


def column_medians(train: DataFrame, columns: Sequence[str], relative_error: float | None = None) -> dict[str, float]:
    """Median of each column's non-null values; 0 for a column with none.

    Exact by default (average of the two middle values for an even count),
    through `quantiles.exact_quantiles`; `relative_error` switches to Spark's
    approximate percentile.
    """
    if not columns:
        return {}
    if relative_error is None:
        found = exact_quantiles(train, {c: [0.5] for c in columns})
        return {c: (found[c][0] if found[c] else 0.0) for c in columns}
    aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, int(round(1.0 / relative_error))).alias(c) for c in columns]
    row = train.agg(*aggs).first()
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in columns}


def impute_median(train: DataFrame, test: DataFrame, columns: Sequence[str],
                  relative_error: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Fill nulls of both snapshots with the train medians."""
    medians = column_medians(train, columns, relative_error)
    fills = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in columns}
    return train.withColumns(fills), test.withColumns(fills)


def quantile_knots(train: DataFrame, columns: Sequence[str], n_quantiles: int = 1000,
                   relative_error: float | None = None) -> dict[str, list[float]]:
    """min(n_quantiles, count) evenly spaced train quantiles per column (linear interpolation)."""
    counts = train.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first()
    probs = {}
    for c in columns:
        k = min(n_quantiles, int(counts[c]))
        probs[c] = [] if k == 0 else [0.5] if k == 1 else [i / (k - 1) for i in range(k)]
    if relative_error is None:
        return exact_quantiles(train, probs)
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), F.array(*[F.lit(p) for p in probs[c]]), int(round(1.0 / relative_error))).alias(c)
        for c in columns if probs[c]
    ]
    if not aggs:
        return {c: [] for c in columns}
    row = train.agg(*aggs).first().asDict()
    return {c: [float(v) for v in row.get(c) or []] for c in columns}


def _interpolator(knots: list[float]):
    """Vectorised map of values to [0, 1] through the knots.

    The average of a forward and a backward linear interpolation: equal to
    plain interpolation between distinct knots, and the midpoint of the
    positions of a run of equal knots for a value equal to them.  A value
    equal to the last knot maps to 1 and one equal to the first knot to 0,
    so the train maximum and minimum land on the ends even when tied.
    """
    q = np.asarray(knots, dtype=float)
    ref = np.linspace(0.0, 1.0, len(q)) if len(q) > 1 else np.array([0.0])

    @F.pandas_udf(T.DoubleType())
    def scale(v: pd.Series) -> pd.Series:
        x = v.to_numpy(dtype=float, na_value=np.nan)
        if len(q) == 0:
            return pd.Series(np.full(len(x), np.nan))
        if len(q) == 1:
            out = np.where(np.isnan(x), np.nan, np.where(x > q[0], 1.0, 0.0))
            return pd.Series(out)
        fwd = np.interp(x, q, ref)
        bwd = -np.interp(-x, -q[::-1], -ref[::-1])
        out = np.clip(0.5 * (fwd + bwd), 0.0, 1.0)
        out[x == q[-1]] = 1.0
        out[x == q[0]] = 0.0
        out[np.isnan(x)] = np.nan
        return pd.Series(out)

    return scale


def quantile_scale(train: DataFrame, test: DataFrame, columns: Sequence[str], n_quantiles: int = 1000,
                   relative_error: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Map columns of both snapshots to [0, 1] through the train quantiles; nulls stay null."""
    knots = quantile_knots(train, columns, n_quantiles, relative_error)
    fns = {c: _interpolator(knots[c]) for c in columns}
    mapped = {c: fns[c](F.col(c).cast("double")) for c in columns}
    return train.withColumns(mapped), test.withColumns(mapped)
