"""Jobs that turn the score log into actions: lock the account, alert an agent or do nothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.risk import ALERT_THRESHOLD, LOCK_THRESHOLD
from txnrisk.operators import cleaning, policy
from txnrisk.operators.frames import create_literal_df
from txnrisk.operators.score_log import LIVE_MODEL, filter_valid_scores
from txnrisk.sources.inputs import read_table, read_tables
from txnrisk.sources.warehouse import VersionedTable, Warehouse


def _read_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "model_scores"), LIVE_MODEL)


def user_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
) -> DataFrame:
    """Assign each user an action based on their highest live-model score, and publish ``user_actions``."""
    scores = (
        _read_live_scores(spark, data_dir)
        .select("transaction_id", "user_id", "score")
        .distinct()
    )
    actions = policy.decide(
        scores, F.count("*").alias("scored_count"), alert=alert, lock=lock
    )
    return Warehouse(spark, out_dir).publish(
        "user_actions", actions.select("user_id", "scored_count", "max_score", "action")
    )


def lookup_action(
    spark: SparkSession,
    data_dir: str,
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
    action_table: str | None = None,
    user_ids: Sequence[str] = (),
) -> DataFrame:
    """Look up the action for the user in each request.

    Actions are computed from the live model's scores, or read from a published ``action_table`` such as
    ``<out_dir>/patrol_actions``. Pass ``user_ids`` to look up those users instead of the stored requests.
    """
    if action_table:
        actions = VersionedTable(spark, action_table).read()
    else:
        actions = policy.decide(
            _read_live_scores(spark, data_dir), alert=alert, lock=lock
        )
    if user_ids:
        request_rows = (
            {"request_id": request_id, "user_id": user_id}
            for request_id, user_id in enumerate(user_ids, 1)
        )
        requests = create_literal_df(
            spark, request_rows, "request_id bigint, user_id string"
        )
    else:
        requests = read_table(spark, data_dir, "action_requests")
    return policy.answer_requests(requests, actions)


def action_outcomes(
    spark: SparkSession,
    data_dir: str,
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
) -> DataFrame:
    """Count the fraudsters, normal users and unknown users that would receive each action, per model."""
    score_log, users = read_tables(spark, data_dir, "model_scores", "users")
    return policy.outcomes(filter_valid_scores(score_log), users, alert, lock)


def lock_impact(
    spark: SparkSession, data_dir: str, lock: float = LOCK_THRESHOLD
) -> DataFrame:
    """Report when each locked user's lock is triggered, with their activity before it and from that point on."""
    transactions, users = read_tables(spark, data_dir, "transactions", "users")
    effects = policy.lock_effects(
        cleaning.prepare_payments(transactions),
        _read_live_scores(spark, data_dir),
        lock,
    )
    labeled = effects.join(cleaning.select_fraud_flags(users), "user_id", "left")
    return labeled.select("user_id", "is_fraudster", *effects.columns[1:])
