"""Streaming jobs that consume the score log. Each returns its output table when the stream terminates.

All three are streaming aggregations whose results are independent of arrival order. Partial aggregation
reduces the rows of high-volume users before the shuffle, and only changed keys are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.risk import (
    ALERT_AGENT,
    ALERT_THRESHOLD,
    LOCK,
    LOCK_THRESHOLD,
    action_tier,
    is_probability,
)
from txnrisk.operators import policy
from txnrisk.operators.frames import unpivot_columns
from txnrisk.operators.score_log import LIVE_MODEL, filter_valid_scores
from txnrisk.sources.warehouse import Warehouse
from txnrisk.streaming.runner import Pace


def stream_user_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``live_actions`` with each user's maximum live model score and the resulting action."""
    scores = filter_valid_scores(pace.read(spark, data_dir, "model_scores"), LIVE_MODEL)
    actions = policy.decide(
        scores, F.max("scored_at").alias("last_scored_at"), alert=alert, lock=lock
    )
    actions = actions.select("user_id", "max_score", "last_scored_at", "action")
    return pace.maintain(
        actions, Warehouse(spark, out_dir), "live_actions", ["user_id"]
    )


def stream_agent_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``open_alerts`` with at most one alert and one lock per user, each with its triggering score.

    Alerts after a lock are suppressed, so a late-arriving score can retract an alert as well as replace one.
    """
    scores = filter_valid_scores(
        pace.read(spark, data_dir, "model_scores"), LIVE_MODEL
    ).filter(F.col("score") > alert)
    tier = action_tier("score", alert, lock)
    score_event = F.struct("scored_at", "transaction_id", "score")
    first_events = scores.groupBy("user_id").agg(
        F.min(score_event).alias("first"),
        F.min(F.when(tier == LOCK, score_event)).alias("first_lock"),
    )
    event_by_action = {
        ALERT_AGENT: F.when(F.col("first.score") <= lock, F.col("first")),
        LOCK: F.col("first_lock"),
    }
    alerts = first_events.select(
        "user_id", unpivot_columns(event_by_action, "action", "cause")
    ).select(
        "user_id", "action", "cause.transaction_id", "cause.scored_at", "cause.score"
    )
    warehouse = Warehouse(spark, out_dir)
    return pace.maintain(
        alerts,
        warehouse,
        "open_alerts",
        ["user_id", "action"],
        delete_where=F.isnull("score"),
    )


def stream_daily_score_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``daily_scores`` with each model's daily mean score and counts of invalid scores, alerts and locks."""
    scores = pace.read(spark, data_dir, "model_scores").select(
        "model",
        "transaction_id",
        F.col("scored_at").cast("date").alias("score_day"),
        F.when(is_probability(), F.col("score")).alias("score"),
    )
    tier = action_tier("score", alert, lock)
    daily_metrics = (
        scores.dropDuplicates(["model", "transaction_id"])
        .groupBy("model", "score_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("score")).alias("unusable_count"),
            F.avg("score").alias("mean_score"),
            F.count_if(tier == ALERT_AGENT).alias("alert_count"),
            F.count_if(tier == LOCK).alias("lock_count"),
        )
    )
    return pace.maintain(
        daily_metrics, Warehouse(spark, out_dir), "daily_scores", ["model", "score_day"]
    )
