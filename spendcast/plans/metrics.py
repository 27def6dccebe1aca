"""Ranking metrics and fold blends, computed as grouped aggregations.

The area under the ROC curve is exact: per group, rows are first counted per
distinct score, then a running count of negatives below each score gives
every positive its number of beaten negatives (ties count one half).  The
running count uses `prefix.ordered_scan` bucketed by score range, so one
large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.prefix import ordered_scan

# Added to every fold score before taking logs, so a score of exactly 0 stays finite.
GEOMETRIC_EPS = 2.0**-52

_SCORE_BUCKETS = 1024


def roc_auc(scored: DataFrame, by: Sequence[str] = (), score: str = "probability", label: str = "label") -> DataFrame:
    """Exact AUC per group with n_pos and n_neg; null when a class is absent.

    Rows with a null score or label are ignored.
    """
    by = list(by)
    keyed = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    if not by:
        keyed = keyed.withColumn("_all", F.lit(0))
    keys = by or ["_all"]
    counts = keyed.groupBy(*keys, F.col(score).cast("double").alias("_score")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("_neg"),
    )
    bucket = F.floor(F.col("_score") * F.lit(_SCORE_BUCKETS))
    scanned = ordered_scan(counts, keys, ["_score"], bucket, sums={"_neg_upto": F.col("_neg")})
    below = (F.col("_neg_upto") - F.col("_neg")).cast("double")
    per_group = scanned.groupBy(*keys).agg(
        F.sum(F.col("_pos").cast("double") * (below + F.lit(0.5) * F.col("_neg").cast("double"))).alias("_num"),
        F.sum("_pos").cast("bigint").alias("n_pos"),
        F.sum("_neg").cast("bigint").alias("n_neg"),
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    auc = F.when(both, F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return per_group.select(*by, auc.alias("auc"), "n_pos", "n_neg")


def gini_from_auc(auc: Column) -> Column:
    """Normalised Gini max(2 * AUC - 1, 0); null when the AUC is."""
    return F.when(auc.isNotNull(), F.greatest(F.lit(2.0) * auc - F.lit(1.0), F.lit(0.0)))


def auc_by_fold(valid: DataFrame, run_col: str = "run_name") -> DataFrame:
    """AUC per run and fold, plus one pooled row per run with fold null."""
    per_fold = roc_auc(valid, [run_col, "fold"])
    pooled = roc_auc(valid, [run_col]).select(run_col, F.lit(None).cast("int").alias("fold"), "auc", "n_pos", "n_neg")
    return per_fold.unionByName(pooled)


def cv_summary(valid: DataFrame, run_col: str = "run_name") -> DataFrame:
    """Per run: mean of per-fold AUCs (folds with both classes), pooled OOF AUC and fold count."""
    usable = valid.where(F.col("label").isNotNull() & F.col("probability").isNotNull())
    per_fold = roc_auc(usable, [run_col, "fold"]).groupBy(run_col).agg(
        F.avg("auc").alias("mean_fold_auc"), F.count(F.lit(1)).cast("int").alias("folds")
    )
    pooled = roc_auc(usable, [run_col]).select(run_col, F.col("auc").alias("oof_auc"))
    return per_fold.join(pooled, run_col).select(run_col, "mean_fold_auc", "oof_auc", "folds")


def geometric_blend(scores: DataFrame, by: Sequence[str] = ("run_name", "customer_id")) -> DataFrame:
    """Geometric mean of (p + 2^-52) over each group's non-null fold scores."""
    p = F.col("probability")
    return scores.groupBy(*by).agg(F.exp(F.avg(F.log(p + F.lit(GEOMETRIC_EPS)))).alias("probability"))


def weighted_blend(scores: DataFrame, by: Sequence[str] = ("run_name", "customer_id")) -> DataFrame:
    """Normalised weighted mean of fold scores with weight 1 / (fold + 1)."""
    p = F.col("probability")
    w = F.when(p.isNotNull(), F.lit(1.0) / (F.col("fold").cast("double") + F.lit(1.0)))
    return scores.groupBy(*by).agg((F.sum(w * p) / F.sum(w)).alias("probability"))


def run_record(valid: DataFrame, run_col: str = "run_name", extra_params: dict[str, str] | None = None) -> DataFrame:
    """One runs-table row per run: parameters and the two AUCs as maps."""
    summary = cv_summary(valid, run_col)
    params = [F.lit("folds"), F.col("folds").cast("string")]
    for key, value in (extra_params or {}).items():
        params += [F.lit(key), F.lit(str(value))]
    return summary.select(
        F.col(run_col).alias("run_name"),
        F.create_map(*params).alias("params"),
        F.create_map(
            F.lit("mean_auc"), F.col("mean_fold_auc").cast("double"), F.lit("oof_auc"), F.col("oof_auc").cast("double")
        ).alias("metrics"),
    )


def score_cutoffs(valid: DataFrame) -> DataFrame:
    """Per run and distinct score: the rows at or above it, and how many and what share have label 1."""
    counts = valid.groupBy("run_name", F.col("probability").alias("cutoff")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("hits")
    )
    below = ordered_scan(counts, ["run_name"], ["cutoff"], F.floor(F.col("cutoff") * 1024), sums={"n_upto": F.col("n"), "hits_upto": F.col("hits")})
    totals = counts.groupBy("run_name").agg(F.sum("n").alias("rows"), F.sum("hits").alias("positives"))
    found = below.join(totals, "run_name").withColumns(
        {"n_selected": F.col("rows") - F.col("n_upto") + F.col("n"), "n_hits": F.col("positives") - F.col("hits_upto") + F.col("hits")}
    )
    precision, known = F.col("n_hits") / F.col("n_selected"), F.col("positives") > 0
    return found.select(
        "run_name", "cutoff", "n_selected", "n_hits", precision.alias("precision"),
        F.when(known, F.col("n_hits") / F.col("positives")).alias("recall"),
        F.when(known, precision / (F.col("positives") / F.col("rows"))).alias("lift"),
    )
