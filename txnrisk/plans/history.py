"""Jobs that compute features from each user's transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import changes, cleaning, history, sampling
from txnrisk.operators.history import HISTORY_COLUMNS
from txnrisk.operators.slicing import skew_join
from txnrisk.plans.ledger import TransactionVersionStore
from txnrisk.sources.inputs import read_table, read_tables
from txnrisk.sources.warehouse import Warehouse


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_payments(read_table(spark, data_dir, "transactions"))


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time user history features for every transaction."""
    return history.add_history_features(_read_payments(spark, data_dir)).select(
        *HISTORY_COLUMNS
    )


def first_seen_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each transaction's currency and merchant country by first use: A, B, A gives 1, 2, 1.

    ``country_rank_filled`` imputes the median rank for transactions without a country.
    """
    rank_columns = {"currency": "currency_rank", "merchant_country": "country_rank"}
    ranked = history.add_first_use_ranks(
        _read_payments(spark, data_dir), rank_columns, filled=["merchant_country"]
    )
    return ranked.select("id", "user_id", *rank_columns.values(), "country_rank_filled")


def same_as_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each transaction's currency and merchant country match the user's previous transaction."""
    flag_columns = {"currency": "same_currency", "merchant_country": "same_country"}
    compared = history.compare_with_previous(
        _read_payments(spark, data_dir), flag_columns
    )
    return compared.select("id", "user_id", "previous_id", *flag_columns.values())


def distinct_user_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the currencies and merchant countries that each user has used, in order of first use."""
    return history.rank_first_uses(
        _read_payments(spark, data_dir), ["currency", "merchant_country"]
    )


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's activity into one row, with their label and training eligibility."""
    fraud_flags = cleaning.select_fraud_flags(read_table(spark, data_dir, "users"))
    return (
        history.aggregate_user_activity(_read_payments(spark, data_dir))
        .join(fraud_flags, "user_id", "left")
        .select(
            "user_id",
            "txn_count",
            "total_usd",
            F.expr("total_usd / txn_count AS mean_usd"),
            *history.DISTINCT_COUNTS,
            "first_date",
            "last_date",
            "is_fraudster",
            sampling.is_trainable("is_fraudster", "txn_count").alias("trainable"),
        )
    )


def zero_amount_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-zero payment after each zero-dollar transaction, since the latter may be card testing."""
    fraud_flags = cleaning.select_fraud_flags(read_table(spark, data_dir, "users"))
    is_zero = F.col("amount_usd") == 0
    return (
        history.add_next_matching_payment(
            _read_payments(spark, data_dir), ~is_zero, fraud_flags
        )
        .filter(is_zero)
        .select(
            "id",
            "user_id",
            "is_fraudster",
            "next_id",
            "next_amount_usd",
            "minutes_to_next",
        )
    )


def recompute_history_features(change_set: changes.ChangeSet) -> DataFrame:
    """Recompute history features for the rows that a change set inserts or affects."""
    return (
        history.add_history_features(cleaning.prepare_payments(change_set.histories))
        .filter("is_revised")
        .select(*HISTORY_COLUMNS)
    )


def incremental_history_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``history_features`` table from the feed and flag the affected users.

    Only those users are recomputed, each from their earliest change onward. The first run also backfills
    features for the base table. Incomplete messages go to ``feed_quarantine``.
    """
    transactions, feed = read_tables(
        spark, data_dir, "transactions", "transaction_feed"
    )
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table("history_features", key=["id"])
    affected_users = warehouse.table("touched_users", key=["user_id"]).create(
        "user_id string"
    )
    if not table.exists():
        table.replace(history_features(spark, data_dir))
    warehouse.publish("feed_quarantine", changes.find_incomplete_messages(feed))

    def upsert_features(change_set: changes.ChangeSet) -> None:
        affected_users.upsert(change_set.users)
        table.upsert(recompute_history_features(change_set))

    TransactionVersionStore(warehouse, "history_features_ledger", transactions).apply(
        feed, upsert_features
    )
    user_flags = affected_users.read().withColumn("user_touched", F.lit(True))
    flagged = skew_join(table.read(), user_flags, ["user_id"], sample_from=transactions)
    return flagged.select(*HISTORY_COLUMNS, "user_touched").fillna(
        False, ["user_touched"]
    )
