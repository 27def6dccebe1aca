"""Train and test feature tables: labels joined to per-customer features at two cutoffs.

A snapshot at month S holds the spend-label cohort of S (label included)
with features computed from the lines before S.  The train snapshot is taken
at M-1 and the test snapshot at M.  Features are joined on customer_id;
every per-customer table here is already hash-partitioned by customer, so
the joins do not re-shuffle the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.columns import before_month, month_bucket, month_start_date
from spendcast.functions.months import shift_month
from spendcast.operators import lines, months, profiles
from spendcast.operators.cleaning import clean_order_lines
from spendcast.operators.filters import positive_only
from spendcast.plans.preprocess import encode_categories, impute_median
from spendcast.sources.storage import checkpointed
from spendcast.sources.tables import POSTAGE_CODE, SPECIAL_CODES

KEYS = ("customer_id", "year_month", "label")

BASIC_FEATURES = tuple(f"{c}_{s}" for c in profiles.PROFILE_COLUMNS for s in profiles.PROFILE_STATS) + (
    "over_300_ratio", "compare_quater", "mean_spend", "mean_no_spend",
)
BEHAVIOUR_FEATURES = (
    "over_300_ratio", "compare_quater", "compare_12", "compare_real_12", "mean_spend", "mean_no_spend", "postF",
)
MODE_FEATURES = ("month_mode", "year_month_mode")
FULL_FEATURES = MODE_FEATURES + profiles.WIDE_FEATURES + BEHAVIOUR_FEATURES


def _as_double(df: DataFrame, columns) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


def basic_snapshot(log: DataFrame, year_month: str, threshold: float = 300) -> DataFrame:
    """Cohort of the month with its label, line statistics and four spend-history features."""
    history = log.where(F.col("customer_id").isNotNull() & before_month(F.col("order_date"), year_month))
    labels = months.spend_labels(log, year_month, threshold).select(*KEYS)
    profile = profiles.customer_profile(history)
    behaviour = months.behaviour_features(history, year_month, threshold).select(
        "customer_id", "over_300_ratio", "compare_quater", "mean_spend", "mean_no_spend"
    )
    table = labels.join(profile, "customer_id", "left").join(behaviour, "customer_id", "left")
    return _as_double(table.select(*KEYS, *BASIC_FEATURES), BASIC_FEATURES)


def basic_feature_tables(log: DataFrame, year_month: str, threshold: float = 300,
                         impute: bool = True, relative_error: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Train (M-1) and test (M) snapshots of the 25 basic features, median-imputed from train.

    The snapshots are checkpointed before the medians are fitted, so fitting
    and applying the imputation do not rebuild them.
    """
    train = basic_snapshot(log, shift_month(year_month, -1), threshold)
    test = basic_snapshot(log, year_month, threshold)
    if impute:
        train, test = checkpointed(train), checkpointed(test)
        train, test = impute_median(train, test, BASIC_FEATURES, relative_error)
    return train, test


def full_snapshot(enriched: DataFrame, log: DataFrame, year_month: str, threshold: float = 300) -> DataFrame:
    """Cohort of the month with 2 modal months, 87 wide aggregates and 7 behaviour features.

    `enriched` may cover a later cutoff: its derived columns only look back
    in time, so cutting it at the month gives the enriched history of the month.
    """
    cut = before_month(F.col("order_date"), year_month)
    history = log.where(F.col("customer_id").isNotNull() & cut)
    labels = months.spend_labels(log, year_month, threshold).select(*KEYS)
    wide = profiles.wide_profile(enriched.where(cut))
    behaviour = months.behaviour_features(history, year_month, threshold)
    modes = profiles.modal_month(history)
    table = (
        labels.join(modes, "customer_id", "left")
        .join(wide, "customer_id", "left")
        .join(behaviour, "customer_id", "left")
    )
    numeric = [c for c in FULL_FEATURES if c != "year_month_mode"]
    return _as_double(table.select(*KEYS, *FULL_FEATURES), numeric)


def full_feature_tables(log: DataFrame, year_month: str, threshold: float = 300, impute: bool = True,
                        relative_error: float | None = None, checkpoint: bool = True) -> tuple[DataFrame, DataFrame]:
    """Train (M-1) and test (M) snapshots of the 96 features, encoded and median-imputed.

    The enriched log is built once for the history before M and checkpointed,
    then cut for each snapshot.
    """
    enriched = lines.enriched_history(log.where(before_month(F.col("order_date"), year_month)), profiles.wide_columns())
    if checkpoint:
        enriched = checkpointed(enriched)
    train = checkpointed(full_snapshot(enriched, log, shift_month(year_month, -1), threshold))
    test = checkpointed(full_snapshot(enriched, log, year_month, threshold))
    train, test = encode_categories(train, test, ["year_month_mode"])
    train = train.withColumn("year_month_mode", F.col("year_month_mode").cast("double"))
    test = test.withColumn("year_month_mode", F.col("year_month_mode").cast("double"))
    if impute:
        train, test = impute_median(train, test, FULL_FEATURES, relative_error)
    return train.select(*KEYS, *FULL_FEATURES), test.select(*KEYS, *FULL_FEATURES)


def feature_history(log: DataFrame, year_months: list[str], threshold: float = 300) -> DataFrame:
    """The 96 features with labels at several months, stacked, as they are before encoding and imputation.

    Every line counts towards each month after it, so one aggregate by customer and
    month makes all snapshots, however many there are.
    """
    first, last = min(year_months), max(year_months)
    cuts = F.array(*[month_start_date(month) for month in sorted(set(year_months))])
    later = lambda df, month: df.withColumn("_cut", F.explode(F.filter(cuts, lambda cut: cut > month)))
    # a customer at a month stands in for the customer in the aggregates of a single snapshot
    at_cut = lambda df: later(df, month_bucket(F.col("order_date"))).withColumn("customer_id", F.struct("customer_id", "_cut"))
    single = lambda df: df.select(F.col("customer_id._cut").alias("_cut"), F.col("customer_id.customer_id").alias("customer_id"), *df.columns[1:])

    history = months.customer_dated(log.where(before_month(F.col("order_date"), last)))
    enriched = checkpointed(lines.enriched_history(log.where(before_month(F.col("order_date"), last)), profiles.wide_columns()))
    keys = ["customer_id", "_cut"]
    monthly = later(months.period_totals(history, marker=POSTAGE_CODE), F.col("period"))
    labels = months.label_history(log, first, last, threshold).withColumn("_cut", F.to_date(F.concat("year_month", F.lit("-01"))))
    table = (
        labels.where(F.col("year_month").isin(year_months))
        .join(single(profiles.modal_month(at_cut(history))), keys, "left")
        .join(profiles.wide_profile(later(enriched, month_bucket(F.col("order_date"))), keys), keys, "left")
        .join(months.behaviour_before(monthly, F.col("_cut"), threshold, keys), keys, "left")
    )
    numeric = [c for c in FULL_FEATURES if c != "year_month_mode"]
    return checkpointed(_as_double(table.select(*KEYS, *FULL_FEATURES), numeric))


def stacked(train: DataFrame, test: DataFrame) -> DataFrame:
    return train.unionByName(test)


def log_variants(log: DataFrame, codes=SPECIAL_CODES) -> dict[str, DataFrame]:
    """The raw log, its positive-only lines and its cleaned form."""
    return {"raw": log, "positive": positive_only(log), "cleaned": clean_order_lines(log, codes)}


def feature_variants(log: DataFrame, year_month: str, threshold: float = 300, codes=SPECIAL_CODES) -> DataFrame:
    """The full feature table built from each log variant, stacked with a variant tag.

    Each variant keeps its own labels, computed from its own log.
    """
    out = None
    for name, variant_log in log_variants(log, codes).items():
        train, test = full_feature_tables(variant_log, year_month, threshold)
        table = stacked(train, test).withColumn("variant", F.lit(name))
        out = table if out is None else out.unionByName(table)
    return out.select("variant", *KEYS, *FULL_FEATURES)
