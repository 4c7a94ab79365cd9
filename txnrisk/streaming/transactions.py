"""Streaming jobs that consume transactions. Each returns its output table when the stream terminates.

Late and corrected transactions affect a user's subsequent rows, and one user's history can be too large for a
state store entry. These jobs therefore keep their state in a ``TransactionVersionStore``, and each micro-batch
uses the batch operators to recompute the affected users from their earliest change onward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.risk import predict
from txnrisk.models.boosting import NUM_TREES
from txnrisk.operators import changes, cleaning, history
from txnrisk.operators.changes import ChangeSet
from txnrisk.plans.history import recompute_history_features
from txnrisk.plans.ledger import TransactionVersionStore
from txnrisk.plans.scoring import Deployment
from txnrisk.plans.training import WEIGHTED_MODEL
from txnrisk.sources.inputs import read_tables
from txnrisk.sources.warehouse import Warehouse
from txnrisk.streaming.runner import Pace

_PROFILE_SCHEMA = (
    "user_id string, txn_count bigint, total_usd bigint, currencies_used bigint, merch_countries_used bigint, "
    "last_date timestamp_ntz"
)
_HISTORY_SCHEMA = (
    "id string, user_id string, transaction_date timestamp_ntz, currencies_used bigint, merch_countries_used bigint, "
    "time_since_last_transaction bigint, txn_count bigint, rolling_avg double, rolling_sum bigint"
)
_SCORE_SCHEMA = "id string, message_id bigint, user_id string, txn_count bigint, rolling_sum bigint, score double, prediction int"


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append each complete feed message once to ``clean_messages``, and others to ``clean_messages_quarantine``.

    Both are plain folders of Spark's Parquet sink. Read them with ``spark.read.parquet``.
    """
    feed, users = read_tables(spark, data_dir, "transaction_feed", "users")
    messages = pace.read(spark, data_dir, "transaction_feed")
    complete_messages = changes.filter_complete_messages(messages).dropDuplicates(
        ["message_id"]
    )
    outputs = {
        "clean_messages": cleaning.clean_and_enrich_stream(
            complete_messages, users, like=feed, key="message_id"
        ),
        "clean_messages_quarantine": changes.find_incomplete_messages(messages),
    }
    return pace.append(outputs, Warehouse(spark, out_dir))["clean_messages"]


def stream_user_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``user_profiles`` from the feed. A correction retracts the contribution of earlier versions."""
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table("user_profiles", key=["user_id"]).create(_PROFILE_SCHEMA)
    version_store = TransactionVersionStore(warehouse, "user_profiles_ledger")

    def upsert_profiles(change_set: ChangeSet) -> None:
        activity = history.aggregate_user_activity(
            cleaning.prepare_payments(change_set.histories)
        )
        table.upsert(
            change_set.users.join(activity, "user_id", "left"),
            delete_where=F.isnull("txn_count"),
        )

    stream = pace.read(spark, data_dir, "transaction_feed")
    pace.run(
        stream,
        lambda batch_df, _: version_store.apply(batch_df, upsert_profiles),
        warehouse,
        "user_profiles",
    )
    return table.read()


def stream_history_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``live_history_features``, recomputing the rows that follow a late-arriving transaction."""
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table("live_history_features", key=["id"]).create(_HISTORY_SCHEMA)
    version_store = TransactionVersionStore(warehouse, "live_history_features_ledger")

    def upsert_features(change_set: ChangeSet) -> None:
        table.upsert(recompute_history_features(change_set))

    # A booked transaction has only one version, so a duplicate is never treated as an update.
    stream = changes.to_versions(
        pace.read(spark, data_dir, "transactions"), message_id=0
    )
    pace.run(
        stream,
        lambda batch_df, _: version_store.apply(batch_df, upsert_features),
        warehouse,
        "live_history_features",
    )
    return table.read()


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    name: str = WEIGHTED_MODEL,
    trees: int = NUM_TREES,
    partitions: int | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``feed_scores`` by scoring every feed transaction using its user's full history.

    The model is loaded from ``model_dir``, which defaults to ``out_dir``. If no model exists, the weighted model
    is first trained on the stored tables. Feed data is never used for fitting.
    """
    deployment = Deployment(spark, data_dir, out_dir, model_dir, name).train_if_missing(
        "weighted", trees, partitions
    )
    model = deployment.model
    users = deployment.users
    warehouse = deployment.warehouse
    table = warehouse.table("feed_scores", key=["id"]).create(_SCORE_SCHEMA)
    version_store = TransactionVersionStore(
        warehouse, "feed_scores_ledger", deployment.transactions
    )

    def upsert_scores(change_set: ChangeSet) -> None:
        scores = model.score(change_set.histories, users).filter(
            "is_revised AND message_id IS NOT NULL"
        )
        table.upsert(scores.withColumn("prediction", predict()))

    stream = pace.read(spark, data_dir, "transaction_feed")
    pace.run(
        stream,
        lambda batch_df, _: version_store.apply(batch_df, upsert_scores),
        warehouse,
        "feed_scores",
    )
    return table.read()
