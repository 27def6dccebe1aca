"""Jobs building feature tables and their preprocessing steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast import DEFAULT_MONTH, DEFAULT_THRESHOLD
from spendcast.functions.columns import before_month
from spendcast.functions.months import month_range, shift_month
from spendcast.jobs.common import LOG_CTE, job_output
from spendcast.operators import profiles
from spendcast.plans import drift, features, preprocess
from spendcast.sources import storage
from spendcast.sources.tables import read_log

_MODEL_COLS = ["customer_id", "order_id", "product_id", "order_date", "total", "quantity", "price"]


def model_log(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Log columns the feature tables need, up to the end of the target month.

    Every snapshot reads the log several times (labels, history, behaviour,
    modal months, enriched lines), so it is de-duplicated once and
    materialised in the checkpoint folder instead of being re-shuffled per use.
    """
    cut = before_month(F.col("order_date"), shift_month(month, 1))
    return storage.checkpointed(read_log(spark, data_dir, _MODEL_COLS, where=cut))


def basic_feature_table(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                        threshold: float = DEFAULT_THRESHOLD, write: bool = True) -> DataFrame:
    """Train (M-1) and test (M) snapshots of the 25 basic features with labels, median-imputed.

    Written as a new Parquet table.
    """
    train, test = features.basic_feature_tables(model_log(spark, data_dir, month), month, threshold)
    table = features.stacked(train, test)
    if not write:
        return table
    path = f"{job_output(spark, data_dir, 'basic_feature_table')}/v={storage.run_version()}"
    return storage.write_new(table, path)


def full_feature_table(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Train and test snapshots of the 96 features with labels, encoded and median-imputed."""
    train, test = features.full_feature_tables(model_log(spark, data_dir, month), month, threshold)
    return features.stacked(train, test)


def label_history_features(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, n_months: int = 3,
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Labels and raw features at each of the `n_months` months up to `month`, to train on more than one month."""
    wanted = month_range(shift_month(month, 1 - n_months), month)
    return features.feature_history(model_log(spark, data_dir, month), wanted, threshold)


def feature_drift(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """How far each feature moved from the month before to `month`, to check before scores are trusted."""
    table = label_history_features(spark, data_dir, month, n_months=2)
    at = lambda ym: table.where(F.col("year_month") == ym)
    numeric = [c for c in features.FULL_FEATURES if c != "year_month_mode"]
    return drift.distribution_distance(at(shift_month(month, -1)), at(month), numeric)


def feature_variants(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The full feature table from the raw, positive-only and cleaned logs, tagged by variant.

    Cleaning needs every line's customer price fence, so this reads all dates.
    """
    return features.feature_variants(variant_log(spark, data_dir), month, threshold)


def variant_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model columns of the whole log, de-duplicated once and materialised.

    Variants are derived from it three times, and cleaning needs every line's
    customer price fence, so it covers all dates.
    """
    return storage.checkpointed(read_log(spark, data_dir, _MODEL_COLS))


def _snapshots(spark: SparkSession, data_dir: str, month: str, build):
    """Both months' tables, one row per customer, written once for the passes that fit and apply a step."""
    log = model_log(spark, data_dir, month)
    prev = shift_month(month, -1)

    def at(ym: str) -> DataFrame:
        hist = log.where(F.col("customer_id").isNotNull() & before_month(F.col("order_date"), ym))
        return storage.checkpointed(build(hist).withColumn("year_month", F.lit(ym)))

    return at(prev), at(month)


def shared_vocabulary(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Distinct modal year-months of both snapshots with their sorted codes."""
    train, test = _snapshots(spark, data_dir, month, profiles.modal_month)
    return preprocess.shared_vocabulary(train, test, "year_month_mode")


def encode_categories(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Each snapshot's modal year-month replaced by its code in the shared vocabulary."""
    train, test = _snapshots(spark, data_dir, month, profiles.modal_month)
    train, test = preprocess.encode_categories(train, test, ["year_month_mode"])
    out = features.stacked(train, test)
    return out.select("customer_id", "year_month", F.col("year_month_mode").cast("int").alias("year_month_code"))


IMPUTED = ("quantity_std", "quantity_skew", "price_std", "price_skew", "total_std", "total_skew")
SCALED = ("quantity_mean", "price_mean", "total_mean", "total_sum")


def _imputed(spark: SparkSession, data_dir: str, month: str, relative_error: float | None) -> DataFrame:
    train, test = _snapshots(spark, data_dir, month, profiles.customer_profile)
    train, test = preprocess.impute_median(train, test, IMPUTED, relative_error)
    return features.stacked(train, test).select("customer_id", "year_month", *IMPUTED)


def impute_median(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Null deviations and skews of both snapshots filled with the exact train medians."""
    return _imputed(spark, data_dir, month, None)


def approx_impute_median(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                         relative_error: float = 1e-3) -> DataFrame:
    """The median imputation with approximate train medians, for very large train tables."""
    return _imputed(spark, data_dir, month, relative_error)


def _scaled(spark: SparkSession, data_dir: str, month: str, relative_error: float | None) -> DataFrame:
    train, test = _snapshots(spark, data_dir, month, profiles.customer_profile)
    train, test = preprocess.quantile_scale(train, test, SCALED, 1000, relative_error)
    return features.stacked(train, test).select("customer_id", "year_month", *SCALED)


def quantile_scale(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Four profile columns of both snapshots mapped to [0, 1] by exact train quantiles."""
    return _scaled(spark, data_dir, month, None)


def approx_quantile_scale(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                          relative_error: float = 1e-4) -> DataFrame:
    """The quantile scaling with approximate train knots."""
    return _scaled(spark, data_dir, month, relative_error)


# ---------------------------------------------------------------- the same results in SQL

def _cut(ym: str) -> str:
    return f"TIMESTAMP '{ym}-01 00:00:00'"


def _modal_sql(ym: str) -> str:
    return f"""(
  WITH h AS (SELECT * FROM log WHERE customer_id IS NOT NULL AND order_date < {_cut(ym)}),
  ym AS (SELECT customer_id, strftime(order_date, '%Y-%m') AS v, count(*) AS n FROM h GROUP BY 1, 2)
  SELECT customer_id, '{ym}' AS year_month, v AS year_month_mode
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, v) AS r FROM ym) WHERE r = 1)"""


SHARED_VOCABULARY_SQL = f"""WITH {LOG_CTE},
a AS (SELECT * FROM {_modal_sql('2011-11')} UNION ALL SELECT * FROM {_modal_sql('2011-12')}),
d AS (SELECT DISTINCT year_month_mode AS value FROM a)
SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code FROM d"""

ENCODE_CATEGORIES_SQL = f"""WITH {LOG_CTE},
a AS (SELECT * FROM {_modal_sql('2011-11')} UNION ALL SELECT * FROM {_modal_sql('2011-12')}),
d AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT year_month_mode AS value FROM a))
SELECT a.customer_id, a.year_month, d.code AS year_month_code FROM a JOIN d ON d.value = a.year_month_mode"""


def _skew(x: str) -> str:
    return f"CASE WHEN count({x}) < 3 THEN NULL WHEN max({x}) = min({x}) THEN 0.0 ELSE skewness({x}) END"


def _profile_sql(ym: str) -> str:
    parts = []
    for c in ("quantity", "price", "total"):
        x = f"CAST({c} AS DOUBLE)"
        parts += [
            f"avg({x}) AS {c}_mean", f"max({x}) AS {c}_max", f"min({x}) AS {c}_min", f"sum({x}) AS {c}_sum",
            f"CAST(count({x}) AS DOUBLE) AS {c}_count", f"stddev_samp({x}) AS {c}_std", f"{_skew(x)} AS {c}_skew",
        ]
    cols = ", ".join(parts)
    return f"""(SELECT customer_id, '{ym}' AS year_month, {cols}
  FROM log WHERE customer_id IS NOT NULL AND order_date < {_cut(ym)} GROUP BY customer_id)"""


_IMPUTE_FILL = ", ".join(f"coalesce(p.{c}, coalesce(m.{c}, 0.0)) AS {c}" for c in IMPUTED)
_IMPUTE_MED = ", ".join(f"median({c}) AS {c}" for c in IMPUTED)

IMPUTE_MEDIAN_SQL = f"""WITH {LOG_CTE},
tr AS {_profile_sql('2011-11')},
te AS {_profile_sql('2011-12')},
m AS (SELECT {_IMPUTE_MED} FROM tr),
p AS (SELECT * FROM tr UNION ALL SELECT * FROM te)
SELECT p.customer_id, p.year_month, {_IMPUTE_FILL} FROM p CROSS JOIN m"""


def _behaviour_sql(ym: str) -> str:
    def m(k: int) -> str:
        return f"DATE '{shift_month(ym, -k)}-01'"

    return f"""(
  WITH mm AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS period, sum(total) AS total
              FROM log WHERE customer_id IS NOT NULL AND order_date < {_cut(ym)} GROUP BY 1, 2),
  a AS (SELECT customer_id,
          count(*) FILTER (WHERE total > 0) AS n_pos, count(*) FILTER (WHERE total > 300) AS n_high,
          count(*) FILTER (WHERE total > 300 AND period BETWEEN {m(15)} AND {m(12)}) AS l,
          count(*) FILTER (WHERE total > 300 AND period BETWEEN {m(3)} AND {m(1)}) AS c,
          sum(total) AS sum_all, coalesce(sum(total) FILTER (WHERE total > 0), 0) AS sum_pos,
          min(period) FILTER (WHERE total > 0) AS fa
        FROM mm GROUP BY customer_id)
  SELECT customer_id,
    coalesce(CAST(n_high AS DOUBLE) / nullif(n_pos, 0), 0.0) AS over_300_ratio,
    l * (1 - (c - l + 1) / 4.0) AS compare_quater,
    CASE WHEN fa IS NULL THEN -1000.0 ELSE CAST(sum_all AS DOUBLE) / (date_diff('day', fa, DATE '{ym}-01') / 30.4375) END AS mean_spend,
    CASE WHEN fa IS NULL THEN -1000.0 ELSE CAST(sum_pos AS DOUBLE) / (date_diff('day', fa, DATE '{ym}-01') / 30.4375) END AS mean_no_spend
  FROM a)"""


def _labels_sql(ym: str) -> str:
    nxt = shift_month(ym, 1)
    return f"""(
  SELECT c.customer_id, '{ym}' AS year_month, CAST(coalesce(s.total, 0) > 300 AS INTEGER) AS label
  FROM (SELECT DISTINCT customer_id FROM log WHERE customer_id IS NOT NULL AND order_date < {_cut(ym)}) c
  LEFT JOIN (SELECT customer_id, sum(total) AS total FROM log
             WHERE order_date >= {_cut(ym)} AND order_date < {_cut(nxt)} GROUP BY 1) s USING (customer_id))"""


def _basic_snapshot_sql(ym: str) -> str:
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in features.BASIC_FEATURES)
    return f"""(SELECT l.customer_id, l.year_month, l.label, {cols}
  FROM {_labels_sql(ym)} l LEFT JOIN {_profile_sql(ym)} p USING (customer_id)
  LEFT JOIN {_behaviour_sql(ym)} b USING (customer_id))"""


_BASIC_MED = ", ".join(f"median({c}) AS {c}" for c in features.BASIC_FEATURES)
_BASIC_FILL = ", ".join(f"coalesce(s.{c}, coalesce(m.{c}, 0.0)) AS {c}" for c in features.BASIC_FEATURES)

BASIC_FEATURE_TABLE_SQL = f"""WITH {LOG_CTE},
tr AS {_basic_snapshot_sql('2011-11')},
te AS {_basic_snapshot_sql('2011-12')},
m AS (SELECT {_BASIC_MED} FROM tr),
s AS (SELECT * FROM tr UNION ALL SELECT * FROM te)
SELECT s.customer_id, s.year_month, s.label, {_BASIC_FILL} FROM s CROSS JOIN m"""
