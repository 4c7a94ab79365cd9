"""Batch scoring and evaluation jobs that use a saved model without retraining it.

The model ``name`` is loaded from ``model_dir`` (default: ``out_dir``) and is never overwritten. If it does not
exist, it is first trained on the stored tables using ``trees`` and ``partitions``, and saved there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.risk import ALERT_THRESHOLD, LOCK_THRESHOLD, as_label, predict
from txnrisk.models.boosting import NUM_TREES
from txnrisk.models.dataset import KEY_COLUMNS, TrainingData
from txnrisk.models.fraud_model import FraudModel, most_split_inputs
from txnrisk.models.recipes import Trainer
from txnrisk.operators import evaluation, policy, ranking
from txnrisk.operators.filters import prefilter_by_keys
from txnrisk.operators.sampling import MIN_TRANSACTIONS
from txnrisk.operators.slicing import skew_join
from txnrisk.operators.validation import ValidationResult
from txnrisk.plans.training import PRODUCTION_MODEL, WEIGHTED_MODEL
from txnrisk.session import run_concurrently
from txnrisk.sources.deliveries import read_delivered_lines
from txnrisk.sources.inputs import read_tables
from txnrisk.sources.layouts import TRANSACTIONS, USERS
from txnrisk.sources.scratch import stage, stage_if_large
from txnrisk.sources.warehouse import Warehouse


class Deployment:
    """The input tables, output warehouse and lazily loaded ``model`` for a scoring job."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        model_dir: str | None,
        name: str,
    ) -> None:
        self.transactions, self.users = read_tables(
            spark, data_dir, "transactions", "users"
        )
        self.warehouse = Warehouse(spark, out_dir)
        self.saved = Warehouse(spark, model_dir or self.warehouse.folder).versions(name)
        self.just_fitted: FraudModel | None = None

    def train_if_missing(
        self, recipe: str, trees: int, partitions: int | None
    ) -> Deployment:
        if not self.saved.exists():
            self.data = TrainingData.split_within_users(self.transactions, self.users)
            self.just_fitted = Trainer(self.data, trees, partitions).model(recipe)
            self.just_fitted.save(self.saved)
        return self

    @cached_property
    def model(self) -> FraudModel:
        return FraudModel.load(self.saved)

    @cached_property
    def data(self) -> TrainingData:
        """Features and train/test split of all stored transactions, using the model's medians and date origins."""
        return TrainingData.split_within_users(
            self.transactions, self.users, statistics=self.model.encoder.statistics
        )

    @property
    def features(self) -> DataFrame:
        """Features of all stored transactions. Skips the split unless reusing features from this run's training."""
        return (
            self.data.features
            if self.just_fitted
            else self.model.encoder.features(self.transactions, self.users)
        )


def _join_actions(scores: DataFrame, actions: DataFrame) -> DataFrame:
    return skew_join(scores, actions, ["user_id"]).select(
        *scores.columns, "max_score", "action"
    )


def score_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    name: str = WEIGHTED_MODEL,
    trees: int = NUM_TREES,
    partitions: int | None = None,
) -> DataFrame:
    """Score every transaction with the weighted model and publish ``transaction_scores``.

    ``score_before_save`` is the in-memory model's score if it was trained in this run, and null otherwise.
    """
    deployment = Deployment(spark, data_dir, out_dir, model_dir, name).train_if_missing(
        "weighted", trees, partitions
    )
    if fitted_model := deployment.just_fitted:
        df = fitted_model.score_features(deployment.data.features).withColumnRenamed(
            "score", "score_before_save"
        )
    else:
        df = deployment.data.features.withColumn(
            "score_before_save", F.lit(None).cast("double")
        )
    scores = deployment.model.score_features(df).select(
        *KEY_COLUMNS, "score_before_save", "score"
    )
    return deployment.warehouse.publish(
        "transaction_scores", scores.withColumn("prediction", predict())
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    name: str = WEIGHTED_MODEL,
    trees: int = NUM_TREES,
    partitions: int | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the weighted model's top ``count`` features by number of tree splits."""
    deployment = Deployment(spark, data_dir, out_dir, model_dir, name).train_if_missing(
        "weighted", trees, partitions
    )
    return most_split_inputs(deployment.saved, count)


def score_unlabeled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    name: str = PRODUCTION_MODEL,
    trees: int = NUM_TREES,
    partitions: int | None = None,
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
) -> DataFrame:
    """Score transactions with no match in the users table using the production model, and add user actions."""
    deployment = Deployment(spark, data_dir, out_dir, model_dir, name)
    model = deployment.train_if_missing("calibrated_weighted", trees, partitions).model
    scored = model.score_features(deployment.features.filter("is_fraudster IS NULL"))
    scores = stage(scored.select("id", "user_id", "txn_count", "score"))
    return _join_actions(
        scores, stage_if_large(policy.decide(scores, alert=alert, lock=lock))
    )


def compute_patrol_actions(
    model: FraudModel, features: DataFrame, alert: float, lock: float
) -> DataFrame:
    """Return the action and top-scoring transaction for each known user with at least ``MIN_TRANSACTIONS``."""
    top_transaction_id = F.min(F.struct(-F.col("score"), "id"))["id"]
    actions = policy.decide(
        model.score_features(features.filter("is_fraudster IS NOT NULL")),
        F.max("is_fraudster").alias("is_fraudster"),
        F.count("*").alias("txn_count"),
        top_transaction_id.alias("top_transaction_id"),
        alert=alert,
        lock=lock,
    )
    return actions.filter(F.col("txn_count") >= MIN_TRANSACTIONS)


def publish_patrol_actions(actions: DataFrame, warehouse: Warehouse) -> DataFrame:
    columns = "user_id", "txn_count", "max_score", "top_transaction_id", "action"
    return warehouse.publish("patrol_actions", actions.select(*columns))


def patrol_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    name: str = PRODUCTION_MODEL,
    trees: int = NUM_TREES,
    partitions: int | None = None,
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
) -> DataFrame:
    """Score known users' transactions with the production model and publish the ``patrol_actions`` table."""
    deployment = Deployment(spark, data_dir, out_dir, model_dir, name)
    model = deployment.train_if_missing("calibrated_weighted", trees, partitions).model
    return publish_patrol_actions(
        compute_patrol_actions(model, deployment.features, alert, lock),
        deployment.warehouse,
    )


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    name: str = PRODUCTION_MODEL,
    trees: int = NUM_TREES,
    partitions: int | None = None,
    thresholds: Sequence[float] = evaluation.SWEEP_THRESHOLDS,
) -> DataFrame:
    """Evaluate a model on the test set, returning confusion counts per threshold, ROC AUC and average precision.

    Also publishes ``test_roc_curve``, ``test_pr_curve`` and ``most_split_inputs`` (the top ten features by
    split count). The input tables must be the ones the model was trained on.
    """
    deployment = Deployment(spark, data_dir, out_dir, model_dir, name)
    model = deployment.train_if_missing("calibrated_weighted", trees, partitions).model
    scored = model.score_features(deployment.data.part("test"))
    scores = stage(scored.select(F.lit(name).alias("model"), "label", "score"))
    deployment.warehouse.publish_all(
        {
            "test_roc_curve": ranking.roc_points(scores),
            "test_pr_curve": ranking.precision_recall_points(scores),
            "most_split_inputs": most_split_inputs(deployment.saved, 10),
        }
    )
    counts = evaluation.confusion_by_threshold(scores, thresholds)
    auc_metrics = ranking.areas(scores).select(
        F.struct("auc", F.col("average_precision").alias("avg_precision"))
    )
    return counts.withColumn("areas", auc_metrics.scalar()).selectExpr(
        "threshold",
        "tp + fn + fp + tn AS test_rows",
        "tp + fn AS test_frauds",
        *counts.columns[1:],
        "areas.*",
    )


def _validate_deliveries(
    lines: DataFrame, deployment: Deployment
) -> tuple[ValidationResult, ValidationResult, DataFrame]:
    """Return the transaction and user validation results, and the new transactions with their users' history."""
    txn_result, user_result = (
        ValidationResult.of(lines, layout).against(
            existing.selectExpr("id AS key", "bigint(NULL) AS stored_batch_id")
        )
        for layout, existing in (
            (TRANSACTIONS, deployment.transactions),
            (USERS, deployment.users),
        )
    )
    new_txns = txn_result.accepted.select(*TRANSACTIONS.columns, "batch_id")
    prior_txns = prefilter_by_keys(deployment.transactions, new_txns, "user_id")
    return (
        txn_result,
        user_result,
        stage_if_large(new_txns.unionByName(prior_txns, allowMissingColumns=True)),
    )


def score_new_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    name: str = PRODUCTION_MODEL,
    trees: int = NUM_TREES,
    partitions: int | None = None,
    deliveries_dir: str | None = None,
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
) -> DataFrame:
    """Score newly landed transactions using their users' stored history, and assign an action to each user.

    Reads files from ``deliveries_dir`` (default: ``data_dir``). On an id conflict, the stored user or transaction
    takes precedence. Publishes ``delivery_scores``, ``delivery_actions`` and ``delivery_quarantine``.
    """
    deployment = Deployment(spark, data_dir, out_dir, model_dir, name)
    steps = (
        lambda: deployment.train_if_missing(
            "calibrated_weighted", trees, partitions
        ).model,
        lambda: _validate_deliveries(
            read_delivered_lines(spark, deliveries_dir or data_dir), deployment
        ),
    )
    model, (txn_result, user_result, histories) = run_concurrently(
        spark, lambda step: step(), steps
    )
    warehouse = deployment.warehouse
    warehouse.publish(
        "delivery_quarantine", txn_result.refused.union(user_result.refused)
    )

    features = model.encoder.features(
        histories,
        deployment.users.unionByName(user_result.accepted.select(*USERS.columns)),
    )
    scored = model.score_features(features.filter("batch_id IS NOT NULL")).withColumn(
        "label", as_label()
    )
    columns = "id", "user_id", "batch_id", "txn_count", "rolling_sum", "label", "score"
    scores = warehouse.publish("delivery_scores", scored.select(*columns))
    return _join_actions(
        scores,
        warehouse.publish(
            "delivery_actions", policy.decide(scores, alert=alert, lock=lock)
        ),
    )
