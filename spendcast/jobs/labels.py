"""Jobs for cohorts, spend labels and the rule baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast import DEFAULT_MONTH, DEFAULT_THRESHOLD
from spendcast.functions.months import month_range, shift_month
from spendcast.jobs.common import LOG_CTE, job_output
from spendcast.operators import months
from spendcast.plans import metrics
from spendcast.sources import storage
from spendcast.sources.tables import read_log, read_scoring_template

_COLS = ["customer_id", "order_date", "total"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, _COLS, where=F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def known_customers(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return months.known_customers(_log(spark, data_dir), month)


KNOWN_CUSTOMERS_SQL = f"""WITH {LOG_CTE}
SELECT DISTINCT customer_id FROM log
WHERE customer_id IS NOT NULL AND order_date < TIMESTAMP '2011-12-01 00:00:00'"""

_COHORT = f"""{LOG_CTE},
c AS (SELECT DISTINCT customer_id FROM log
      WHERE customer_id IS NOT NULL AND order_date < TIMESTAMP '2011-12-01 00:00:00'),
s AS (SELECT customer_id, sum(total) AS total FROM log
      WHERE order_date >= TIMESTAMP '2011-12-01 00:00:00' AND order_date < TIMESTAMP '2012-01-01 00:00:00'
      GROUP BY customer_id)"""


def cohort_spend(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return months.cohort_spend(_log(spark, data_dir), month)


COHORT_SPEND_SQL = f"""WITH {_COHORT}
SELECT c.customer_id, '2011-12' AS year_month, CAST(coalesce(s.total, 0) AS DECIMAL(28,2)) AS total
FROM c LEFT JOIN s USING (customer_id)"""


def spend_labels(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """label = 1 when a cohort customer's net spend in the month exceeds the threshold."""
    return months.spend_labels(_log(spark, data_dir), month, threshold).orderBy("customer_id")


SPEND_LABELS_SQL = f"""WITH {_COHORT}
SELECT c.customer_id, '2011-12' AS year_month, CAST(coalesce(s.total, 0) AS DECIMAL(28,2)) AS total,
       CAST(coalesce(s.total, 0) > 300 AS INTEGER) AS label
FROM c LEFT JOIN s USING (customer_id) ORDER BY c.customer_id"""


def previous_month_spend(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return months.previous_month_spend(_log(spark, data_dir), month)


_PREV = f"""{LOG_CTE},
f AS (SELECT customer_id, min(order_date) AS first_order,
             sum(total) FILTER (WHERE order_date >= TIMESTAMP '2011-12-01 00:00:00'
                                  AND order_date < TIMESTAMP '2012-01-01 00:00:00') AS total,
             sum(total) FILTER (WHERE order_date >= TIMESTAMP '2011-11-01 00:00:00'
                                  AND order_date < TIMESTAMP '2011-12-01 00:00:00') AS prev
      FROM log WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)"""

PREVIOUS_MONTH_SPEND_SQL = f"""WITH {_PREV}
SELECT customer_id, CAST(coalesce(total, 0) AS DECIMAL(28,2)) AS total,
       CAST(CASE WHEN first_order < TIMESTAMP '2011-11-01 00:00:00' THEN coalesce(prev, 0) ELSE 0 END
            AS DECIMAL(28,2)) AS previous_total
FROM f WHERE first_order < TIMESTAMP '2011-12-01 00:00:00'"""


def label_history(spark: SparkSession, data_dir: str, first: str = "2010-01", last: str = "2011-12",
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Spend labels of every month in the range, stacked."""
    return months.label_history(_log(spark, data_dir), first, last, threshold)


_GRID = f"""{LOG_CTE},
mt AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS period, sum(total) AS total
       FROM log WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
fm AS (SELECT customer_id, min(period) AS first_period FROM mt GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(DATE '2010-01-01', DATE '2011-12-01', INTERVAL 1 MONTH)) AS DATE) AS period),
g AS (SELECT fm.customer_id, months.period FROM fm JOIN months ON months.period > fm.first_period),
lh AS (SELECT g.customer_id, strftime(g.period, '%Y-%m') AS year_month,
              CAST(coalesce(mt.total, 0) AS DECIMAL(28,2)) AS total
       FROM g LEFT JOIN mt ON mt.customer_id = g.customer_id AND mt.period = g.period)"""

LABEL_HISTORY_SQL = f"""WITH {_GRID}
SELECT customer_id, year_month, total, CAST(total > 300 AS INTEGER) AS label FROM lh"""


def label_restatements(spark: SparkSession, data_dir: str, first: str = "2010-01", last: str = "2011-12",
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Labels that late lines changed after their month ended, to tell when labels are safe to train on."""
    return months.label_restatements(read_log(spark, data_dir), first, last, threshold)


LABEL_RESTATEMENTS_SQL = f"""WITH {_GRID},
m AS (SELECT *, CAST(year_month || '-01' AS DATE) AS start FROM lh),
early AS (
  SELECT m.*, CASE WHEN EXISTS (SELECT 1 FROM log l WHERE l.customer_id = m.customer_id AND l.order_date < m.start
                                AND l.loaded_at < m.start + INTERVAL 1 MONTH)
              THEN coalesce((SELECT sum(l.total) FROM log l WHERE l.customer_id = m.customer_id AND l.order_date >= m.start
                             AND l.order_date < m.start + INTERVAL 1 MONTH
                             AND l.loaded_at < m.start + INTERVAL 1 MONTH), 0) END AS early_total FROM m)
SELECT customer_id, year_month, CAST(early_total AS DECIMAL(28,2)) AS early_total, total,
       CAST(early_total > 300 AS INTEGER) AS early_label, CAST(total > 300 AS INTEGER) AS label
FROM early WHERE (early_total > 300) IS DISTINCT FROM (total > 300)"""


def monthly_cohort_summary(spark: SparkSession, data_dir: str, first: str = "2010-01", last: str = "2011-12",
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per month: cohort size, customers above the threshold, newcomers and cohort spend."""
    return months.monthly_cohort_summary(_log(spark, data_dir), first, last, threshold)


MONTHLY_COHORT_SUMMARY_SQL = f"""WITH {_GRID},
agg AS (SELECT year_month, count(*) AS n_cohort, count(*) FILTER (WHERE total > 300) AS n_positive,
               sum(total) AS cohort_total FROM lh GROUP BY 1),
nw AS (SELECT strftime(first_period, '%Y-%m') AS year_month, count(*) AS n_new FROM fm GROUP BY 1)
SELECT strftime(months.period, '%Y-%m') AS year_month,
       CAST(coalesce(agg.n_cohort, 0) AS BIGINT) AS n_cohort, CAST(coalesce(agg.n_positive, 0) AS BIGINT) AS n_positive,
       CAST(coalesce(nw.n_new, 0) AS BIGINT) AS n_new, CAST(coalesce(agg.cohort_total, 0) AS DECIMAL(28,2)) AS cohort_total
FROM months LEFT JOIN agg ON agg.year_month = strftime(months.period, '%Y-%m')
LEFT JOIN nw ON nw.year_month = strftime(months.period, '%Y-%m')"""


def stack_snapshots(spark: SparkSession, data_dir: str, first: str = "2011-01", last: str = "2011-12") -> DataFrame:
    """Month-tagged customer snapshots (lines, spend, last order before each cutoff)."""
    return months.stack_snapshots(_log(spark, data_dir), month_range(first, last))


STACK_SNAPSHOTS_SQL = f"""WITH {LOG_CTE},
h AS (SELECT * FROM log WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cuts AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2011-01-01', TIMESTAMP '2011-12-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS cut)
SELECT h.customer_id, strftime(cuts.cut, '%Y-%m') AS year_month, count(*) AS n_lines,
       CAST(sum(h.total) AS DECIMAL(28,2)) AS total_sum, max(h.order_date) AS last_order
FROM h JOIN cuts ON h.order_date < cuts.cut GROUP BY 1, 2"""


def backtest_rule_baseline(spark: SparkSession, data_dir: str, first: str = "2011-01", last: str = "2011-12",
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per month, how well last month's spend ranks that month's labels."""
    scored = months.rule_scores_by_month(_log(spark, data_dir), first, last, threshold)
    auc = metrics.roc_auc(scored, ["year_month"])
    all_months = spark.createDataFrame([(m,) for m in month_range(first, last)], "year_month string")
    return all_months.join(auc, "year_month", "left").select(
        "year_month",
        F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_customers"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_positive"),
        "auc",
    )


BACKTEST_RULE_BASELINE_SQL = f"""WITH {LOG_CTE},
mt AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS period, sum(total) AS total
       FROM log WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
fm AS (SELECT customer_id, min(period) AS first_period FROM mt GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(DATE '2011-01-01', DATE '2011-12-01', INTERVAL 1 MONTH)) AS DATE) AS period),
v AS (
  SELECT strftime(m.period, '%Y-%m') AS year_month,
         CAST(coalesce(cur.total, 0) > 300 AS INTEGER) AS label,
         CASE WHEN fm.first_period < m.period - INTERVAL 1 MONTH
              THEN greatest(0.0, least(1.0, CAST(coalesce(prev.total, 0) AS DOUBLE) / 300.0)) ELSE 0.0 END AS probability
  FROM fm JOIN months m ON m.period > fm.first_period
  LEFT JOIN mt cur ON cur.customer_id = fm.customer_id AND cur.period = m.period
  LEFT JOIN mt prev ON prev.customer_id = fm.customer_id AND prev.period = CAST(m.period - INTERVAL 1 MONTH AS DATE)
),
c AS (SELECT year_month, probability AS s, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM v GROUP BY 1, 2),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY year_month ORDER BY s
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT year_month, sum(pos) AS n_pos, sum(neg) AS n_neg,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                  THEN sum(pos * (below + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
      FROM r GROUP BY 1)
SELECT strftime(months.period, '%Y-%m') AS year_month, CAST(coalesce(n_pos + n_neg, 0) AS BIGINT) AS n_customers,
       CAST(coalesce(n_pos, 0) AS BIGINT) AS n_positive, auc
FROM months LEFT JOIN a ON a.year_month = strftime(months.period, '%Y-%m')"""


def score_rule_baseline(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                        threshold: float = DEFAULT_THRESHOLD, write: bool = True) -> DataFrame:
    """Score template customers by last month's spend over the threshold, clamped to [0, 1].

    Customers outside the month's cohort get a null score.  Writes the
    predictions as a versioned CSV and the unscored customers beside it.
    """
    baseline = months.baseline_propensity(_log(spark, data_dir), month, threshold).select("customer_id", "probability")
    template = read_scoring_template(spark, data_dir)
    scored = template.join(baseline, "customer_id", "left").select("customer_id", "probability")
    if not write:
        return scored
    out = job_output(spark, data_dir, "score_rule_baseline")
    version = storage.run_version()
    written = storage.write_new(scored, f"{out}/predictions/v={version}", "csv", header="true")
    storage.write_new(written.where(F.col("probability").isNull()).select("customer_id"), f"{out}/unscored/v={version}")
    return written


SCORE_RULE_BASELINE_SQL = f"""WITH {_PREV}
SELECT t.customer_id,
       CASE WHEN f.first_order IS NULL OR f.first_order >= TIMESTAMP '2011-12-01 00:00:00' THEN NULL
            WHEN f.first_order < TIMESTAMP '2011-11-01 00:00:00'
              THEN greatest(0.0, least(1.0, CAST(coalesce(f.prev, 0) AS DOUBLE) / 300.0))
            ELSE 0.0 END AS probability
FROM scoring_template t LEFT JOIN f USING (customer_id)"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-month cohort stay active in each later month, and their spend."""
    return months.cohort_retention(_log(spark, data_dir))


COHORT_RETENTION_SQL = f"""WITH {LOG_CTE},
mt AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS period, sum(total) AS total
       FROM log WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
fm AS (SELECT customer_id, min(period) AS cohort_month FROM mt GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS n_cohort FROM fm GROUP BY 1)
SELECT fm.cohort_month, mt.period, CAST(date_diff('month', fm.cohort_month, mt.period) AS INTEGER) AS months_since,
       sz.n_cohort, count(*) AS n_active, count(*) / CAST(sz.n_cohort AS DOUBLE) AS active_share,
       CAST(sum(mt.total) AS DECIMAL(28,2)) AS active_total
FROM mt JOIN fm USING (customer_id) JOIN sz USING (cohort_month)
GROUP BY fm.cohort_month, mt.period, sz.n_cohort"""
