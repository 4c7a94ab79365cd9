"""Column expressions for fraud labels, user classes, score validation, predictions and actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds are exclusive: a score must be strictly greater to trigger one.
PREDICT_THRESHOLD = 0.5
LOCK_THRESHOLD = 0.3
ALERT_THRESHOLD = 0.15

LOCK = "LOCK"
ALERT_AGENT = "ALERT_AGENT"
NOTHING = "NOTHING"


def as_label(flag_col: str = "is_fraudster") -> Column:
    """Return 1 for a fraudster, 0 for a normal customer and null for an unknown user."""
    return F.col(flag_col).cast("int")


def user_class(flag_col: str = "is_fraudster") -> Column:
    is_fraudster = F.col(flag_col)
    return (
        F.when(is_fraudster, "fraud").when(~is_fraudster, "normal").otherwise("unknown")
    )


def is_probability(score_col: str = "score") -> Column:
    """Return whether a score is in [0, 1]. NaN is excluded because Spark orders it above every number."""
    return F.col(score_col).between(0.0, 1.0)


def predict(score_col: str = "score", threshold: float = PREDICT_THRESHOLD) -> Column:
    return (F.col(score_col) > threshold).cast("int")


def action_tier(
    score_col: str,
    alert_threshold: float = ALERT_THRESHOLD,
    lock_threshold: float = LOCK_THRESHOLD,
) -> Column:
    """Map a score to an action. A null score yields null rather than ``NOTHING``."""
    if alert_threshold > lock_threshold:
        raise ValueError(
            f"the alert threshold {alert_threshold} lies above the lock threshold {lock_threshold}"
        )
    score = F.col(score_col)
    return (
        F.when(score > lock_threshold, LOCK)
        .when(score > alert_threshold, ALERT_AGENT)
        .when(score.isNotNull(), NOTHING)
    )
