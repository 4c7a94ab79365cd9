"""Jobs that evaluate the deployed models using the score log.

Unless noted otherwise, jobs deduplicate the logged scores and keep only those in [0, 1] that belong to a known user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.risk import PREDICT_THRESHOLD
from txnrisk.models.calibration import calibrate, fit_calibration
from txnrisk.operators import cleaning, evaluation, ranking, score_log
from txnrisk.operators.frames import union_all
from txnrisk.operators.slicing import skew_join
from txnrisk.session import run_concurrently
from txnrisk.sources.inputs import read_table, read_tables
from txnrisk.sources.scratch import stage
from txnrisk.sources.warehouse import Warehouse


def _read_labeled_scores(
    spark: SparkSession, data_dir: str, keep_unknown: bool = False
) -> DataFrame:
    return score_log.label_scores(
        *read_tables(spark, data_dir, "model_scores", "users"), keep_unknown
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = PREDICT_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix, precision and recall."""
    return evaluation.confusion_counts(_read_labeled_scores(spark, data_dir), threshold)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return ranking.roc_points(_read_labeled_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, for both its scores and its binary predictions."""
    return ranking.areas(_read_labeled_scores(spark, data_dir)).drop(
        "average_precision"
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve."""
    return ranking.precision_recall_points(_read_labeled_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision, which summarizes its precision-recall curve."""
    metrics_df = ranking.areas(_read_labeled_scores(spark, data_dir))
    return metrics_df.selectExpr(
        "model", "frauds + normals AS row_count", "frauds", "average_precision"
    )


def reliability_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute each model's calibration curve: mean score versus observed fraud rate per bin."""
    return evaluation.reliability(_read_labeled_scores(spark, data_dir), bins)


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Count each model's scores in equal-width bins over [0, 1]."""
    return evaluation.histogram(_read_labeled_scores(spark, data_dir), bins)


def score_histogram_by_group(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute each model's score histograms by label and by whether the live model's prediction was correct."""
    return evaluation.histogram_by_group(
        _read_labeled_scores(spark, data_dir), score_log.LIVE_MODEL, bins
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = evaluation.SWEEP_THRESHOLDS,
) -> DataFrame:
    """Count each model's false negatives (missed frauds) and false positives (false locks) at each threshold."""
    return evaluation.sweep_thresholds(
        _read_labeled_scores(spark, data_dir), thresholds
    )


def cost_threshold(
    spark: SparkSession, data_dir: str, miss_cost: int = ranking.MISS_COST
) -> DataFrame:
    """Find each model's minimum-cost lock threshold, where one false negative costs ``miss_cost`` false positives."""
    return ranking.cheapest_threshold(_read_labeled_scores(spark, data_dir), miss_cost)


def misclassified_transactions(
    spark: SparkSession, data_dir: str, threshold: float = PREDICT_THRESHOLD
) -> DataFrame:
    """List each model's misclassified transactions, with transaction details where available."""
    detail_cols = ("type", "amount_usd", "created_date")
    transactions = read_table(spark, data_dir, "transactions").selectExpr(
        "id AS transaction_id", *detail_cols
    )
    return (
        evaluation.errors(_read_labeled_scores(spark, data_dir), threshold)
        .join(transactions, "transaction_id", "left")
        .select(
            "model", "transaction_id", "user_id", "score", "error_kind", *detail_cols
        )
    )


def attach_scores(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("live", "trial", "coarse"),
) -> DataFrame:
    """Join each transaction to its label and each model's score, keeping unlabeled and unscored transactions."""
    transactions, users, scores = read_tables(
        spark, data_dir, "transactions", "users", "model_scores"
    )
    labeled_df = skew_join(
        transactions.select("id", "user_id", "amount_usd"),
        cleaning.select_fraud_flags(users),
        ["user_id"],
    )
    return labeled_df.join(
        score_log.pivot_scores_by_model(scores, models), "id", "left"
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all finite margins to [0, 1] per model, so that models without probabilities can be evaluated."""
    return score_log.min_max_scale_margins(read_table(spark, data_dir, "model_scores"))


def calibrate_prefit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic calibration on each model's labeled scores and apply it to all its scores, labeled or not.

    The calibrations are published as ``calibrations``, whose version metadata maps each model to its subdirectory.
    """
    scores = stage(
        _read_labeled_scores(spark, data_dir, keep_unknown=True).drop("user_id")
    )
    # Only model names are collected to the driver. Each model gets a distributed fit and its own directory.
    models = sorted(
        row.model
        for row in scores.filter("label IS NOT NULL")
        .select("model")
        .distinct()
        .collect()
    )
    model_dirs = {model: f"map-{index}" for index, model in enumerate(models)}

    with Warehouse(spark, out_dir).versions("calibrations").writing(
        "isotonic", model_dirs
    ) as version:

        def fit_and_apply(model: str) -> DataFrame:
            model_scores = scores.filter(F.col("model") == model)
            calibration = fit_calibration(model_scores)
            calibration.save(f"{version.path}/{model_dirs[model]}")
            return calibrate(model_scores, calibration, "score", "calibrated")

        calibrated_dfs = run_concurrently(spark, fit_and_apply, models)
    uncalibrated_df = scores.filter(~F.col("model").isin(models)).withColumn(
        "calibrated", F.lit(None).cast("double")
    )
    return union_all([*calibrated_dfs, uncalibrated_df])
