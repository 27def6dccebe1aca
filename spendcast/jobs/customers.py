"""Jobs producing one row per customer (or customer-month) from the history before a month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast import DEFAULT_MONTH, DEFAULT_THRESHOLD
from spendcast.functions.columns import before_month
from spendcast.functions.months import parse_month
from spendcast.jobs.common import LOG_CTE
from spendcast.operators import lines, months, profiles
from spendcast.sources import storage
from spendcast.sources.tables import LOG_COLUMNS, read_log

_CUT = "order_date < TIMESTAMP '2011-12-01 00:00:00'"
_HIST = f"{LOG_CTE}, h AS (SELECT * FROM log WHERE customer_id IS NOT NULL AND {_CUT})"


def history(spark: SparkSession, data_dir: str, month: str, columns: list[str]) -> DataFrame:
    """Lines with a customer strictly before the month, with the columns a job needs."""
    cond = F.col("customer_id").isNotNull() & before_month(F.col("order_date"), month)
    return read_log(spark, data_dir, ["customer_id", *columns], where=cond)


def _skew_sql(x: str) -> str:
    return (
        f"CASE WHEN count({x}) < 3 THEN NULL WHEN max({x}) = min({x}) THEN 0.0 "
        f"ELSE skewness({x}) END"
    )


def customer_profile(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Mean, max, min, sum, count, std and skew of quantity, price and total per customer."""
    return profiles.customer_profile(history(spark, data_dir, month, ["quantity", "price", "total"]))


def _profile_sql_cols() -> str:
    parts = []
    for c in ("quantity", "price", "total"):
        x = f"CAST({c} AS DOUBLE)"
        parts += [
            f"avg({x}) AS {c}_mean", f"max({x}) AS {c}_max", f"min({x}) AS {c}_min",
            f"sum({x}) AS {c}_sum", f"count({x}) AS {c}_count", f"stddev_samp({x}) AS {c}_std",
            f"{_skew_sql(x)} AS {c}_skew",
        ]
    return ",\n       ".join(parts)


CUSTOMER_PROFILE_SQL = f"WITH {_HIST}\nSELECT customer_id,\n       {_profile_sql_cols()}\nFROM h GROUP BY customer_id"


def total_skew(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return profiles.total_skew(history(spark, data_dir, month, ["total"]))


TOTAL_SKEW_SQL = f"""WITH {_HIST}
SELECT customer_id, count(*) AS n, {_skew_sql('CAST(total AS DOUBLE)')} AS total_skew FROM h GROUP BY customer_id"""


def distinct_counts(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return profiles.distinct_counts(history(spark, data_dir, month, ["order_id", "product_id"]))


DISTINCT_COUNTS_SQL = f"""WITH {_HIST}
SELECT customer_id, count(DISTINCT order_id) AS order_id_nunique, count(DISTINCT product_id) AS product_id_nunique
FROM h GROUP BY customer_id"""


def modal_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return profiles.modal_month(history(spark, data_dir, month, ["order_date"]))


MODAL_MONTH_SQL = f"""WITH {_HIST},
ym AS (SELECT customer_id, strftime(order_date, '%Y-%m') AS v, count(*) AS n FROM h GROUP BY 1, 2),
mo AS (SELECT customer_id, CAST(month(order_date) AS INTEGER) AS v, count(*) AS n FROM h GROUP BY 1, 2),
ym1 AS (SELECT customer_id, v FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, v) AS r FROM ym) WHERE r = 1),
mo1 AS (SELECT customer_id, v FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, v) AS r FROM mo) WHERE r = 1)
SELECT mo1.customer_id, mo1.v AS month_mode, ym1.v AS year_month_mode FROM mo1 JOIN ym1 USING (customer_id)"""


def price_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-customer p10, p90 and outlier fence over all dates."""
    log = read_log(spark, data_dir, ["customer_id", "price"], where=F.col("customer_id").isNotNull())
    return profiles.price_fence(log)


PRICE_FENCE_SQL = f"""WITH {LOG_CTE},
q AS (SELECT customer_id, CAST(quantile_cont(CAST(price AS DOUBLE), 0.1) AS DOUBLE) AS p10,
             CAST(quantile_cont(CAST(price AS DOUBLE), 0.9) AS DOUBLE) AS p90
      FROM log WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, p10, p90, greatest(p90 + 1.5 * (p90 - p10), 300.0) AS fence FROM q"""


def approx_price_fence(spark: SparkSession, data_dir: str, relative_error: float = 1e-4) -> DataFrame:
    """Per-customer fences from approximate percentiles, for customers too large to sort."""
    log = read_log(spark, data_dir, ["customer_id", "price"], where=F.col("customer_id").isNotNull())
    return profiles.price_fence(log, relative_error=relative_error)


def refund_profile(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return profiles.refund_profile(history(spark, data_dir, month, ["order_id", "total", "quantity"]))


REFUND_PROFILE_SQL = f"""WITH {_HIST}
SELECT customer_id,
       count(*) FILTER (WHERE contains(order_id, 'C')) AS is_refund_sum,
       CAST(coalesce(sum(-total) FILTER (WHERE contains(order_id, 'C')), 0) AS DECIMAL(28,2)) AS refund_total_sum,
       CAST(coalesce(sum(-quantity) FILTER (WHERE contains(order_id, 'C')), 0) AS BIGINT) AS refund_quantity_sum
FROM h GROUP BY customer_id"""


def first_last_purchase(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return profiles.first_last_purchase(history(spark, data_dir, month, ["order_date", "total"]))


_E = "date_diff('second', TIMESTAMP '1970-01-01 00:00:00', order_date)"
FIRST_LAST_PURCHASE_SQL = f"""WITH {_HIST},
o AS (SELECT customer_id, {_E} AS ts, CASE WHEN total > 0 THEN {_E} ELSE 0 END AS tp,
             row_number() OVER (PARTITION BY customer_id ORDER BY order_date, line_id) AS r_first,
             row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, line_id DESC) AS r_last FROM h)
SELECT customer_id,
       max(ts) FILTER (WHERE r_first = 1) AS order_ts_first, max(ts) FILTER (WHERE r_last = 1) AS order_ts_last,
       max(tp) FILTER (WHERE r_first = 1) AS order_ts_plus_first, max(tp) FILTER (WHERE r_last = 1) AS order_ts_plus_last
FROM o GROUP BY customer_id"""


def wide_profile(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The 87 aggregates of the enriched log before the month."""
    log = storage.checkpointed(read_log(
        spark, data_dir, ["customer_id", "product_id", "order_id", "order_date", "total", "quantity", "price"],
        where=before_month(F.col("order_date"), month),
    ))
    return profiles.wide_profile(storage.checkpointed(lines.enriched_history(log, profiles.wide_columns())))


def date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.date_extent(read_log(spark, data_dir, ["order_date"]))


DATE_EXTENT_SQL = f"""WITH {LOG_CTE}
SELECT min(order_date) AS first_order, max(order_date) AS last_order,
       CAST(date_trunc('month', min(order_date)) AS DATE) AS first_month,
       CAST(date_trunc('month', max(order_date)) AS DATE) AS last_month FROM log"""

# ---------------------------------------------------------------- monthly spend


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_log(spark, data_dir, ["customer_id", "order_date", "total", "quantity", "price"])
    return months.period_totals(log).select(
        "customer_id", "period", F.col("total").cast("decimal(28,2)").alias("total"),
        F.col("quantity").cast("bigint").alias("quantity"), F.col("price").cast("decimal(28,2)").alias("price"),
        "n_lines",
    )


PERIOD_TOTALS_SQL = f"""WITH {LOG_CTE}
SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS period,
       CAST(sum(total) AS DECIMAL(28,2)) AS total, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(price) AS DECIMAL(28,2)) AS price, count(*) AS n_lines
FROM log WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2"""


def monthly_panel(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Dense customer x month grid of sums from the first to the last month of the history."""
    hist = history(spark, data_dir, month, ["order_date", "total", "quantity", "price"])
    extent = profiles.date_extent(hist).first()  # one row: two dates
    if extent is None or extent.first_month is None:
        return months.monthly_panel(hist, parse_month(month), parse_month(month)).limit(0)
    return months.monthly_panel(hist, extent.first_month, extent.last_month)


MONTHLY_PANEL_SQL = f"""WITH {_HIST},
e AS (SELECT CAST(date_trunc('month', min(order_date)) AS DATE) AS f, CAST(date_trunc('month', max(order_date)) AS DATE) AS l FROM h),
p AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS period FROM e),
c AS (SELECT DISTINCT customer_id FROM h),
s AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS period,
             sum(total) AS total, sum(quantity) AS quantity, sum(price) AS price FROM h GROUP BY 1, 2)
SELECT c.customer_id, p.period, CAST(coalesce(s.total, 0) AS DECIMAL(28,2)) AS total,
       CAST(coalesce(s.quantity, 0) AS BIGINT) AS quantity, CAST(coalesce(s.price, 0) AS DECIMAL(28,2)) AS price
FROM c CROSS JOIN p LEFT JOIN s ON s.customer_id = c.customer_id AND s.period = p.period"""


def _monthly_before(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    return months.period_totals(history(spark, data_dir, month, ["order_date", "total", "quantity", "price"]))


def first_active_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return months.first_active_month(_monthly_before(spark, data_dir, month))


_MONTHLY = f"""{_HIST},
m AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS period, sum(total) AS total
      FROM h GROUP BY 1, 2)"""

FIRST_ACTIVE_MONTH_SQL = f"""WITH {_MONTHLY}
SELECT customer_id, min(period) FILTER (WHERE total > 0) AS first_active FROM m GROUP BY customer_id"""


def tenure_months(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return months.tenure(_monthly_before(spark, data_dir, month), month)


TENURE_MONTHS_SQL = f"""WITH {_MONTHLY},
f AS (SELECT customer_id, min(period) FILTER (WHERE total > 0) AS first_active FROM m GROUP BY customer_id)
SELECT customer_id, first_active, date_diff('day', first_active, DATE '2011-12-01') / 30.4375 AS tenure FROM f"""


def _behaviour(spark: SparkSession, data_dir: str, month: str, threshold: float) -> DataFrame:
    hist = history(spark, data_dir, month, ["order_date", "total", "quantity", "price", "product_id"])
    return months.behaviour_features(hist, month, threshold)


def spend_history_features(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """High-month ratio, seasonal gap and same-month means per customer."""
    return _behaviour(spark, data_dir, month, threshold).select(
        "customer_id", "over_300_ratio", "compare_quater", "compare_12", "compare_real_12"
    )


_BEHAVIOUR = f"""{_HIST},
m AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS period, sum(total) AS total,
             bool_or(product_id = 'POST' AND total > 0) AS has_post
      FROM h GROUP BY 1, 2),
a AS (
  SELECT customer_id,
    count(*) FILTER (WHERE total > 0) AS n_pos,
    count(*) FILTER (WHERE total > 300) AS n_high,
    count(*) FILTER (WHERE total > 300 AND period BETWEEN DATE '2010-09-01' AND DATE '2010-12-01') AS l,
    count(*) FILTER (WHERE total > 300 AND period BETWEEN DATE '2011-09-01' AND DATE '2011-11-01') AS c,
    coalesce(sum(total) FILTER (WHERE period = DATE '2010-12-01'), 0) AS m12,
    coalesce(sum(total) FILTER (WHERE period = DATE '2009-12-01'), 0) AS m24,
    sum(total) AS sum_all,
    coalesce(sum(total) FILTER (WHERE total > 0), 0) AS sum_pos,
    min(period) FILTER (WHERE total > 0) AS first_active,
    sum(CASE WHEN has_post THEN (CASE WHEN total >= 300 THEN 1 WHEN total > 0 THEN -1 ELSE 0 END) ELSE 0 END) AS post
  FROM m GROUP BY customer_id
)"""

SPEND_HISTORY_FEATURES_SQL = f"""WITH {_BEHAVIOUR}
SELECT customer_id,
       coalesce(CAST(n_high AS DOUBLE) / nullif(n_pos, 0), 0.0) AS over_300_ratio,
       l * (1 - (c - l + 1) / 4.0) AS compare_quater,
       CAST(m12 + m24 AS DOUBLE) / 2 AS compare_12,
       CAST(greatest(m12, 0) + greatest(m24, 0) AS DOUBLE) / 2 AS compare_real_12
FROM a"""


def spend_rate_features(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Spend per month since the first positive month, its positive variant and the postage score."""
    return _behaviour(spark, data_dir, month, threshold).select("customer_id", "mean_spend", "mean_no_spend", "postF")


SPEND_RATE_FEATURES_SQL = f"""WITH {_BEHAVIOUR}
SELECT customer_id,
       CASE WHEN first_active IS NULL THEN -1000.0
            ELSE CAST(sum_all AS DOUBLE) / (date_diff('day', first_active, DATE '2011-12-01') / 30.4375) END AS mean_spend,
       CASE WHEN first_active IS NULL THEN -1000.0
            ELSE CAST(sum_pos AS DOUBLE) / (date_diff('day', first_active, DATE '2011-12-01') / 30.4375) END AS mean_no_spend,
       CAST(post AS INTEGER) AS postF
FROM a"""


CUSTOM_AGGREGATES = (
    ("quantity", "min"), ("quantity", "max"), ("price", "first"), ("price", "last"),
    ("refund_total", "mean"), ("country", "mode"), ("description", "nunique"), ("product_id", "mode"),
)


def custom_profile(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, aggregates: Sequence[tuple[str, str]] = CUSTOM_AGGREGATES
) -> DataFrame:
    """The caller's own list of (column, statistic) pairs per customer, before the month.

    Columns are those of the log and of the enriched log; the ordered scans of
    the latter run only if one of their columns is asked for.
    """
    asked = {column for column, _ in aggregates}
    base = {"customer_id", "product_id", "order_id", "order_date", "total", "quantity", "price"}
    log = storage.checkpointed(
        read_log(spark, data_dir, [c for c in LOG_COLUMNS if c in base | asked], where=before_month(F.col("order_date"), month))
    )
    history = lines.with_refund_fields(log)
    if not asked.isdisjoint(set(lines.ENRICHED_COLUMNS) - set(history.columns)):
        history = storage.checkpointed(lines.enriched_history(log))
    return profiles.custom_profile(history, aggregates)


def _mode_sql(column: str) -> str:
    return f"""(SELECT customer_id, {column} AS {column}_mode FROM h WHERE {column} IS NOT NULL GROUP BY customer_id, {column}
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, {column}) = 1)"""


CUSTOM_PROFILE_SQL = f"""WITH {LOG_CTE},
h AS (SELECT * FROM log WHERE customer_id IS NOT NULL AND order_date < TIMESTAMP '2011-12-01 00:00:00'),
a AS (SELECT customer_id, min(quantity) AS quantity_min, max(quantity) AS quantity_max,
             first(price ORDER BY order_date, line_id) AS price_first, last(price ORDER BY order_date, line_id) AS price_last,
             avg(CAST(CASE WHEN contains(order_id, 'C') THEN -total ELSE 0 END AS DOUBLE)) AS refund_total_mean,
             count(DISTINCT description) AS description_nunique
      FROM h GROUP BY customer_id)
SELECT customer_id, quantity_min, quantity_max, price_first, price_last, refund_total_mean, country_mode,
       description_nunique, product_id_mode
FROM a LEFT JOIN {_mode_sql("country")} USING (customer_id) LEFT JOIN {_mode_sql("product_id")} USING (customer_id)"""
