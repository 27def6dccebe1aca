"""Jobs that split, fit, evaluate and score: from feature tables to prediction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast import DEFAULT_MONTH, DEFAULT_SEED, DEFAULT_THRESHOLD
from spendcast.functions.columns import before_month
from spendcast.functions.months import shift_month
from spendcast.jobs.common import append_runs, job_output
from spendcast.jobs.features import model_log, variant_log
from spendcast.operators import months
from spendcast.plans import experiments, features, metrics, models, preprocess, splits, transforms
from spendcast.sources import storage
from spendcast.sources.tables import read_log, read_scoring_template


def _basic(spark: SparkSession, data_dir: str, month: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    train, test = features.basic_feature_tables(model_log(spark, data_dir, month), month, threshold)
    return storage.checkpointed(train), storage.checkpointed(test)


def _full(spark: SparkSession, data_dir: str, month: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    train, test = features.full_feature_tables(model_log(spark, data_dir, month), month, threshold)
    return storage.checkpointed(train), storage.checkpointed(test)


# ---------------------------------------------------------------- splits


def _train_labels(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    """Customers and labels of the train snapshot, the month before `month`."""
    log = read_log(spark, data_dir, ["customer_id", "order_date", "total"], where=before_month(F.col("order_date"), month))
    return months.spend_labels(log, shift_month(month, -1), DEFAULT_THRESHOLD).select("customer_id", "label")


def holdout_split(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, fraction: float = 0.25,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded 75/25 train/validation split of the basic train snapshot."""
    return splits.holdout_split(_train_labels(spark, data_dir, month).select("customer_id"), fraction, seed)


def assign_folds(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, k: int = 10,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded stratified k-fold assignment of the basic train snapshot."""
    customers = storage.checkpointed(_train_labels(spark, data_dir, month))
    return splits.assign_folds(customers, k, seed).select("customer_id", "label", "fold")


# ---------------------------------------------------------------- models on the basic table


def gbt_predict(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One boosted-tree model fitted on the basic train snapshot; test-month probabilities."""
    train, test = _basic(spark, data_dir, month, threshold)
    _, scored = models.fit_predict(train, test, features.BASIC_FEATURES)
    return scored


def _oof(spark, data_dir, month, threshold, k, seed, learner=None):
    train, test = _basic(spark, data_dir, month, threshold)
    if learner is None:
        return models.boosted_oof(train, test, features.BASIC_FEATURES, k, seed)
    return models.oof_predict(train, test, features.BASIC_FEATURES, k=k, seed=seed, learner=learner)


def oof_predict(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, k: int = 10,
                seed: int = DEFAULT_SEED, threshold: float = DEFAULT_THRESHOLD,
                early_stopping: float | None = None) -> DataFrame:
    """Out-of-fold boosted-tree scores of the train snapshot plus every fold model's test scores.

    With `early_stopping`, a fold's trees stop when its held-out loss gains less than that.
    """
    learner = None
    if early_stopping is not None:
        learner = models.gbt_learner(models.GBTParams(seed=seed, early_stopping=early_stopping))
    return _oof(spark, data_dir, month, threshold, k, seed, learner).scores


def neural_oof_predict(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, k: int = 10,
                       seed: int = DEFAULT_SEED, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Out-of-fold scores from a neural classifier on standardized basic features."""
    learner = models.mlp_learner(models.MLPParams(seed=seed))
    return _oof(spark, data_dir, month, threshold, k, seed, learner).scores


def feature_importance(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, k: int = 10,
                       seed: int = DEFAULT_SEED, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Split-count importance of each basic feature per fold model, plus the mean over folds."""
    result = _oof(spark, data_dir, month, threshold, k, seed)
    return models.feature_importance(spark, result.models, features.BASIC_FEATURES)


def export_importance(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, k: int = 10,
                      seed: int = DEFAULT_SEED, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The importance table pivoted to one row per feature, written as a CSV file for review."""
    importance = feature_importance(spark, data_dir, month, k, seed, threshold)
    table = models.importance_table(importance, k)
    path = f"{job_output(spark, data_dir, 'importance')}/v={storage.run_version()}"
    written = storage.write_new(table.coalesce(1), path, "csv", header="true")
    return written.orderBy(F.col("importance").desc(), F.col("feature").asc())


# ---------------------------------------------------------------- transforms on the basic table


def pca_features(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, variance: float = 0.9,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Leading principal-component scores of the quantile-scaled basic features, train fit only."""
    train, test = _basic(spark, data_dir, month, threshold)
    cols = list(features.BASIC_FEATURES)
    train_s, test_s = preprocess.quantile_scale(train, test, cols)
    fit = transforms.fit_linear(train_s, cols)
    k = fit.components_for(variance)
    out = features.stacked(train_s, test_s)
    return transforms.principal_scores(out, cols, fit, k).select("customer_id", "year_month", "components")


def reconstruct_features(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, k: int = 10,
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Basic features replaced by their rank-k linear reconstruction fitted on train."""
    train, test = _basic(spark, data_dir, month, threshold)
    cols = list(features.BASIC_FEATURES)
    fit = transforms.fit_linear(train, cols)
    out = features.stacked(train, test)
    return transforms.reconstruct(out, cols, fit, k).select("customer_id", "year_month", "features")


def reconstruction_error(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, k: int = 10,
                         fraction: float = 0.25, seed: int = DEFAULT_SEED,
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Mean squared reconstruction error on the train and validation parts of a holdout split."""
    train, _ = _basic(spark, data_dir, month, threshold)
    cols = list(features.BASIC_FEATURES)
    split = splits.holdout_split(train, fraction, seed)
    fit = transforms.fit_linear(split.where(F.col("split") == "train"), cols)
    return transforms.reconstruction_error(split, cols, fit, k).select("split", "mse", "n_rows")


# ---------------------------------------------------------------- scoring runs


def _template_scores(spark: SparkSession, data_dir: str, scored: DataFrame) -> DataFrame:
    template = read_scoring_template(spark, data_dir).distinct()
    return template.join(scored.select("customer_id", "probability"), "customer_id", "left").select(
        "customer_id", "probability"
    )


def _write_predictions(spark: SparkSession, data_dir: str, run: str, version: str, predictions: DataFrame) -> DataFrame:
    out = job_output(spark, data_dir, run)
    written = storage.write_new(predictions, f"{out}/predictions/v={version}", "csv", header="true")
    storage.write_new(written.where(F.col("probability").isNull()).select("customer_id"), f"{out}/unscored/v={version}")
    return written


def _write_importance(spark, data_dir, run, version, result, cols, k) -> None:
    importance = models.feature_importance(spark, result.models, cols)
    table = models.importance_table(importance, k)
    storage.write_new(table.coalesce(1), f"{job_output(spark, data_dir, run)}/importance/v={version}", "csv", header="true")


def _log_run(spark, data_dir, run: str, version: str, oof: DataFrame, extra: dict[str, str]) -> None:
    valid = oof.where(F.col("split") == "valid").withColumn("run_name", F.lit(run))
    append_runs(spark, metrics.run_record(valid, extra_params=extra), version, job_output(spark, data_dir, "runs"))


def score_gbt_basic(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                    threshold: float = DEFAULT_THRESHOLD, seed: int = DEFAULT_SEED) -> DataFrame:
    """One boosted-tree model on the 25 basic features; writes predictions and importance."""
    train, test = _basic(spark, data_dir, month, threshold)
    model, scored = models.fit_predict(train, test, features.BASIC_FEATURES,
                                       models.gbt_learner(models.GBTParams(seed=seed)))
    version = storage.run_version()
    counts = models.split_counts(model, len(features.BASIC_FEATURES))
    importance = spark.createDataFrame(
        [(f, float(c)) for f, c in zip(features.BASIC_FEATURES, counts)], "feature string, importance double"
    )
    storage.write_new(importance.coalesce(1), f"{job_output(spark, data_dir, 'score_gbt_basic')}/importance/v={version}",
                      "csv", header="true")
    return _write_predictions(spark, data_dir, "score_gbt_basic", version, _template_scores(spark, data_dir, scored))


def _oof_run(spark, data_dir, run, train, test, cols, k, seed, blend="geometric",
             extra: dict[str, str] | None = None, importance: bool = True) -> DataFrame:
    result = models.boosted_oof(train, test, cols, k, seed)
    version = storage.run_version()
    out = job_output(spark, data_dir, run)
    oof = storage.write_new(result.scores, f"{out}/fold_scores/v={version}")
    test_scores = oof.where(F.col("split") == "test")
    blended = (
        metrics.geometric_blend(test_scores, ["customer_id"])
        if blend == "geometric"
        else metrics.weighted_blend(test_scores, ["customer_id"])
    )
    if importance:
        _write_importance(spark, data_dir, run, version, result, cols, k)
    _log_run(spark, data_dir, run, version, oof, {"k": str(k), "seed": str(seed), **(extra or {})})
    return _write_predictions(spark, data_dir, run, version, _template_scores(spark, data_dir, blended))


def score_oof_default(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                      threshold: float = DEFAULT_THRESHOLD, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Default run: 96 features, k stratified folds of boosted trees, geometric blend of test scores.

    Keeps the out-of-fold scores, writes importances, appends a run record
    with both AUCs and writes the prediction file.
    """
    train, test = _full(spark, data_dir, month, threshold)
    return _oof_run(spark, data_dir, "score_oof_default", train, test, list(features.FULL_FEATURES), k, seed)


def score_neural_oof(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                     threshold: float = DEFAULT_THRESHOLD, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Neural second learner on standardized full features under the same folds, judged by Gini."""
    train, test = _full(spark, data_dir, month, threshold)
    learner = models.mlp_learner(models.MLPParams(seed=seed))
    result = models.oof_predict(train, test, list(features.FULL_FEATURES), k=k, seed=seed, learner=learner)
    version = storage.run_version()
    out = job_output(spark, data_dir, "score_neural_oof")
    oof = storage.write_new(result.scores, f"{out}/fold_scores/v={version}")
    valid = oof.where(F.col("split") == "valid").withColumn("run_name", F.lit("score_neural_oof"))
    gini = metrics.auc_by_fold(valid).select("run_name", "fold", metrics.gini_from_auc(F.col("auc")).alias("gini"))
    record = gini.groupBy("run_name").agg(
        F.create_map(F.lit("folds"), F.lit(str(k)), F.lit("seed"), F.lit(str(seed))).alias("params"),
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.when(F.col("fold").isNull(), F.lit("oof_gini"))
                    .otherwise(F.concat(F.lit("gini_fold_"), F.col("fold").cast("string"))),
                    F.col("gini"),
                )
            )
        ).alias("metrics"),
    )
    append_runs(spark, record, version, job_output(spark, data_dir, "runs"))
    blended = metrics.geometric_blend(oof.where(F.col("split") == "test"), ["customer_id"])
    return _write_predictions(spark, data_dir, "score_neural_oof", version, _template_scores(spark, data_dir, blended))


def score_pca_oof(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                  threshold: float = DEFAULT_THRESHOLD, k: int = 10, seed: int = DEFAULT_SEED,
                  variance: float = 0.9) -> DataFrame:
    """Full features plus principal components of their quantile-scaled form, then k-fold boosted trees."""
    train, test = _full(spark, data_dir, month, threshold)
    cols = list(features.FULL_FEATURES)
    train_s, test_s = preprocess.quantile_scale(train, test, cols)
    fit = transforms.fit_linear(train_s, cols)
    n_pc = fit.components_for(variance)
    names = [f"pc_{i + 1}" for i in range(n_pc)]

    def with_pcs(raw: DataFrame, scaled: DataFrame) -> DataFrame:
        scores = transforms.principal_scores(scaled.select("customer_id", *cols), cols, fit, n_pc)
        scores = transforms.array_to_columns(scores.select("customer_id", "components"), "components", names)
        return storage.checkpointed(raw.join(scores, "customer_id"))

    train_p, test_p = with_pcs(train, train_s), with_pcs(test, test_s)
    return _oof_run(spark, data_dir, "score_pca_oof", train_p, test_p, cols + names, k, seed,
                    extra={"components": str(n_pc)})


def score_reconstructed_oof(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                            threshold: float = DEFAULT_THRESHOLD, k: int = 10, seed: int = DEFAULT_SEED,
                            rank: int = 25, fraction: float = 0.25) -> DataFrame:
    """Features replaced by their rank-`rank` reconstruction, k-fold boosted trees, weighted blend.

    Records the reconstruction error of a 75/25 holdout of train beside the run.
    """
    train, test = _full(spark, data_dir, month, threshold)
    cols = list(features.FULL_FEATURES)
    version = storage.run_version()
    out = job_output(spark, data_dir, "score_reconstructed_oof")
    split = splits.holdout_split(train, fraction, seed)
    holdout_fit = transforms.fit_linear(split.where(F.col("split") == "train"), cols)
    errors = transforms.reconstruction_error(split, cols, holdout_fit, rank)
    storage.write_new(errors, f"{out}/reconstruction_error/v={version}")
    fit = transforms.fit_linear(train, cols)
    train_r = storage.checkpointed(transforms.replace_by_reconstruction(train, cols, fit, rank))
    test_r = storage.checkpointed(transforms.replace_by_reconstruction(test, cols, fit, rank))
    return _oof_run(spark, data_dir, "score_reconstructed_oof", train_r, test_r, cols, k, seed, blend="weighted",
                    extra={"rank": str(rank)}, importance=False)


SCORERS = ("baseline", "gbt_basic", "oof")


def score_customers(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, model: str = "oof",
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """End-to-end scoring with a chosen model: the rule baseline, one boosted tree model, or the OOF run."""
    from spendcast.jobs.labels import score_rule_baseline

    if model == "baseline":
        return score_rule_baseline(spark, data_dir, month, threshold)
    if model == "gbt_basic":
        return score_gbt_basic(spark, data_dir, month, threshold)
    if model == "oof":
        return score_oof_default(spark, data_dir, month, threshold)
    raise ValueError(f"unknown model {model!r}; choose one of {SCORERS}")


def score_variant_oof(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                      threshold: float = DEFAULT_THRESHOLD, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Which log makes the better model: out-of-fold boosted trees on each variant's full features.

    Fits the default run's model on the raw, positive-only and cleaned feature
    tables, keeps every variant's fold scores, appends one runs-table record
    per variant and returns, per variant, the mean of per-fold AUCs, the pooled
    out-of-fold AUC and the fold count.
    """
    scores = experiments.variant_oof_scores(variant_log(spark, data_dir), month, threshold, k=k, seed=seed)
    version = storage.run_version()
    out = job_output(spark, data_dir, "score_variant_oof")
    oof = storage.write_new(scores, f"{out}/fold_scores/v={version}")
    valid = oof.where(F.col("split") == "valid")
    runs = valid.withColumn("run_name", F.concat(F.lit("score_variant_oof/"), F.col("variant")))
    record = metrics.run_record(runs, extra_params={"k": str(k), "seed": str(seed)})
    append_runs(spark, record, version, job_output(spark, data_dir, "runs"))
    return metrics.cv_summary(valid, run_col="variant")
