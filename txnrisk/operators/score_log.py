"""Score log of deployed models. Delivery is at-least-once: rows with the same model and transaction are duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numbers import is_finite, min_max_scale
from txnrisk.functions.risk import is_probability
from txnrisk.operators import cleaning
from txnrisk.operators.slicing import skew_join_distinct
from txnrisk.sources.scratch import stage_if_large

# The model whose scores drive policy decisions.
LIVE_MODEL = "live"


def filter_valid_scores(score_log: DataFrame, model: str | None = None) -> DataFrame:
    """Keep rows whose score is a valid probability, optionally for a single model. Does not deduplicate."""
    valid_df = score_log.filter(is_probability())
    return valid_df if model is None else valid_df.filter(F.col("model") == model)


def label_scores(
    score_log: DataFrame, users: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Deduplicate the valid scores and join each to its user's ``label``."""
    valid_df = filter_valid_scores(score_log).select(
        "model", "transaction_id", "user_id", "score"
    )
    join_type = "left" if keep_unknown else "inner"
    return skew_join_distinct(
        valid_df,
        cleaning.labels(users),
        ["user_id"],
        join_type,
        spread_by=["transaction_id"],
    )


def pivot_scores_by_model(score_log: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return one row per scored transaction ``id``, with a ``<model>_score`` column for each model."""
    score_exprs = (
        F.max(F.when(F.col("model") == model, F.col("score"))).alias(f"{model}_score")
        for model in models
    )
    scores_df = filter_valid_scores(score_log).filter(F.col("model").isin(*models))
    return scores_df.groupBy(F.col("transaction_id").alias("id")).agg(*score_exprs)


def min_max_scale_margins(score_log: DataFrame) -> DataFrame:
    """Deduplicate the finite margins and add ``scaled``, the margin min-max scaled per model."""
    finite_df = score_log.filter(is_finite(F.col("margin"))).select(
        "model", "transaction_id", "margin"
    )
    ranges_df = stage_if_large(
        finite_df.groupBy("model").agg(
            F.min("margin").alias("low"), F.max("margin").alias("high")
        )
    )
    joined_df = skew_join_distinct(
        finite_df, ranges_df, ["model"], spread_by=["transaction_id"]
    )
    return joined_df.select(
        *finite_df.columns,
        min_max_scale(F.col("margin"), F.col("low"), F.col("high")).alias("scaled"),
    )
