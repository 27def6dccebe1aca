"""Jobs over saved fold scores: AUC, Gini, cross-validation summaries, blends and run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.jobs.common import append_runs, job_output
from spendcast.plans import metrics
from spendcast.sources import storage
from spendcast.sources.tables import read_fold_scores, read_scoring_template


def _scores(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    # Rows sharing (run, customer, fold, split) are copies; keep one.
    return read_fold_scores(spark, data_dir).where(F.col("split") == split).distinct()


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, "valid").where(F.col("label").isNotNull() & F.col("probability").isNotNull())


_SCORES = "fs AS (SELECT DISTINCT * FROM fold_scores)"
_VALID = f"""{_SCORES},
v AS (SELECT * FROM fs WHERE split = 'valid' AND label IS NOT NULL AND probability IS NOT NULL)"""


def _auc_sql(group: str) -> str:
    """Exact pairwise AUC per group, ties half, written as a pair count over distinct scores."""
    return f"""(
  WITH c AS (SELECT {group}, probability AS s, count(*) FILTER (WHERE label = 1) AS pos,
                    count(*) FILTER (WHERE label = 0) AS neg FROM v GROUP BY {group}, probability),
  r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {group} ORDER BY s
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
  SELECT {group}, sum(pos) AS n_pos, sum(neg) AS n_neg,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
  FROM r GROUP BY {group})"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of out-of-fold scores per run and fold, plus a pooled row per run (fold null)."""
    return metrics.auc_by_fold(_valid(spark, data_dir)).select("run_name", "fold", "auc", "n_pos", "n_neg")


_FOLD_GROUP = "run_name, fold"
ROC_AUC_SQL = f"""WITH {_VALID},
pf AS {_auc_sql(_FOLD_GROUP)},
pr AS {_auc_sql('run_name')}
SELECT run_name, fold, auc, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg FROM pf
UNION ALL
SELECT run_name, CAST(NULL AS INTEGER), auc, CAST(n_pos AS BIGINT), CAST(n_neg AS BIGINT) FROM pr"""


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised Gini max(2 AUC - 1, 0) per run and fold, plus the pooled row."""
    auc = metrics.auc_by_fold(_valid(spark, data_dir))
    return auc.select("run_name", "fold", metrics.gini_from_auc(F.col("auc")).alias("gini"))


GINI_SQL = f"""WITH {_VALID},
pf AS {_auc_sql(_FOLD_GROUP)},
pr AS {_auc_sql('run_name')},
a AS (SELECT run_name, fold, auc FROM pf UNION ALL SELECT run_name, CAST(NULL AS INTEGER), auc FROM pr)
SELECT run_name, fold, CASE WHEN auc IS NULL THEN NULL ELSE greatest(2 * auc - 1, 0.0) END AS gini FROM a"""


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: mean of per-fold AUCs and the pooled out-of-fold AUC."""
    return metrics.cv_summary(_valid(spark, data_dir))


CV_SUMMARY_SQL = f"""WITH {_VALID},
pf AS {_auc_sql(_FOLD_GROUP)},
pr AS {_auc_sql('run_name')}
SELECT pr.run_name, m.mean_fold_auc, pr.auc AS oof_auc, CAST(m.folds AS INTEGER) AS folds
FROM pr JOIN (SELECT run_name, avg(auc) AS mean_fold_auc, count(*) AS folds FROM pf GROUP BY 1) m USING (run_name)"""


def geometric_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric mean of each customer's fold test scores, per run."""
    return metrics.geometric_blend(_scores(spark, data_dir, "test"))


GEOMETRIC_BLEND_SQL = f"""WITH {_SCORES}
SELECT run_name, customer_id, exp(avg(ln(probability + pow(2, -52)))) AS probability
FROM fs WHERE split = 'test' GROUP BY 1, 2"""


def weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean of each customer's fold test scores with weights 1 / (fold + 1), per run."""
    return metrics.weighted_blend(_scores(spark, data_dir, "test"))


WEIGHTED_BLEND_SQL = f"""WITH {_SCORES}
SELECT run_name, customer_id,
       sum(probability / (fold + 1.0)) / sum(CASE WHEN probability IS NOT NULL THEN 1.0 / (fold + 1.0) END)
         AS probability
FROM fs WHERE split = 'test' GROUP BY 1, 2"""


def score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and score cut-off, how many customers a campaign would reach and how many spend much."""
    return metrics.score_cutoffs(_valid(spark, data_dir))


SCORE_CUTOFFS_SQL = f"""WITH {_VALID},
c AS (SELECT DISTINCT run_name, probability AS cutoff FROM v),
n AS (SELECT c.run_name, c.cutoff, count(*) AS n_selected, count(*) FILTER (WHERE v.label = 1) AS n_hits
      FROM c JOIN v ON v.run_name = c.run_name AND v.probability >= c.cutoff GROUP BY 1, 2),
t AS (SELECT run_name, count(*) AS n, nullif(count(*) FILTER (WHERE label = 1), 0) AS hits FROM v GROUP BY 1)
SELECT run_name, cutoff, n_selected, n_hits, n_hits / n_selected AS precision, n_hits / hits AS recall,
       (n_hits / n_selected) / (hits / n) AS lift FROM n JOIN t USING (run_name)"""


def log_run(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append one record per run (fold count, mean fold AUC, pooled AUC) to the runs table.

    Returns the rows this call appended; earlier records are never touched.
    """
    table = table or job_output(spark, data_dir, "runs")
    records = metrics.run_record(_valid(spark, data_dir))
    return append_runs(spark, records, storage.run_version(), table).drop("version")


def attach_predictions(spark: SparkSession, data_dir: str, run_name: str = "gbt_oof_10") -> DataFrame:
    """Attach a run's blended scores to the scoring template by key; flags unscored customers.

    Writes customer_id, probability as the prediction file and the unscored
    customers beside it.
    """
    blended = metrics.geometric_blend(_scores(spark, data_dir, "test").where(F.col("run_name") == run_name))
    template = read_scoring_template(spark, data_dir).distinct()
    attached = template.join(blended.select("customer_id", "probability"), "customer_id", "left").select(
        "customer_id", "probability", F.col("probability").isNotNull().alias("scored")
    )
    out = job_output(spark, data_dir, "attach_predictions")
    version = storage.run_version()
    written = storage.write_new(attached, f"{out}/scored/v={version}")
    storage.write_new(written.select("customer_id", "probability"), f"{out}/predictions/v={version}", "csv", header="true")
    storage.write_new(written.where(~F.col("scored")).select("customer_id"), f"{out}/unscored/v={version}")
    return written


ATTACH_PREDICTIONS_SQL = f"""WITH {_SCORES},
b AS (SELECT customer_id, exp(avg(ln(probability + pow(2, -52)))) AS probability
      FROM fs WHERE split = 'test' AND run_name = 'gbt_oof_10' GROUP BY 1)
SELECT t.customer_id, b.probability, b.probability IS NOT NULL AS scored
FROM (SELECT DISTINCT customer_id FROM scoring_template) t LEFT JOIN b USING (customer_id)"""
