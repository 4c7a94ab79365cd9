"""Unsupervised user segmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.clustering import NUM_CLUSTERS, cluster_users
from txnrisk.operators import cleaning, history
from txnrisk.sources.inputs import read_tables

BEHAVIOUR_FEATURES = (
    "txn_count",
    "mean_abs_usd",
    "currencies_used",
    "merch_countries_used",
)


def user_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = NUM_CLUSTERS,
    partitions: int | None = None,
) -> DataFrame:
    """Cluster users by behaviour to show which clusters contain fraudsters and unlabelled users."""
    transactions, users = read_tables(spark, data_dir, "transactions", "users")
    mean_abs_usd = F.avg(F.abs(F.col("amount_usd").cast("double")))
    activity = history.aggregate_user_activity(
        cleaning.prepare_payments(transactions), mean_abs_usd=mean_abs_usd
    )
    features = activity.select("user_id", *BEHAVIOUR_FEATURES).join(
        cleaning.select_fraud_flags(users), "user_id", "left"
    )
    return cluster_users(features, BEHAVIOUR_FEATURES, clusters, partitions)
