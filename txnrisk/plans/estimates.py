"""Approximate aggregation jobs that accept a small, known error to avoid full sorts and exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.risk import user_class
from txnrisk.operators import cleaning, history, ranking, score_log, sketches
from txnrisk.operators.frames import create_literal_df, unpivot_columns
from txnrisk.operators.slicing import skew_join
from txnrisk.sources.inputs import read_table, read_tables

QUARTILES = {1: 0.25, 2: 0.5, 3: 0.75}


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of five numeric features over all transactions, within a rank error of 0.1%."""
    transactions, users = read_tables(spark, data_dir, "transactions", "users")
    history_features = ["time_since_last_transaction", "rolling_sum"]
    feature_names = [
        "amount_usd",
        "birth_year",
        "failed_sign_in_attempts",
        *history_features,
    ]
    features_df = history.add_history_features(
        cleaning.prepare_payments(transactions),
        history_features,
        cleaning.prepare_accounts(users),
    )
    unpivoted_df = features_df.select(
        unpivot_columns({name: F.col(name).cast("bigint") for name in feature_names})
    )
    # Add a null row per feature so that every feature appears in the result even if there are no transactions.
    unpivoted_df = unpivoted_df.union(
        create_literal_df(
            spark,
            ({"feature": name} for name in feature_names),
            "feature string, value bigint",
        )
    )
    return sketches.estimate_quantiles(unpivoted_df, "feature", QUARTILES, "quartile")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active users in each class, per month and overall."""
    transactions, users = read_tables(spark, data_dir, "transactions", "users")
    labeled_df = skew_join(
        transactions, cleaning.select_fraud_flags(users), ["user_id"]
    )
    month = F.expr("substring(string(date(created_date)), 1, 7)").alias("period")
    activity_df = labeled_df.select("user_id", month, user_class().alias("user_class"))
    return sketches.estimate_distinct_users(activity_df, "period", "user_class")


def approx_top_amounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Find the USD amounts that occur in more than approximately ``min_share`` of all transactions."""
    frequent_items_df = sketches.estimate_frequent_items(
        read_table(spark, data_dir, "transactions"), "amount_usd", min_share
    )
    return frequent_items_df.withColumnRenamed("total", "all_transactions")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deployed model's ROC AUC to within 0.005 and its average precision to within 0.02."""
    return ranking.estimate_areas(
        score_log.label_scores(*read_tables(spark, data_dir, "model_scores", "users"))
    )
