"""Process the transaction change feed, where each message is a full new or corrected transaction.

Messages can be incomplete, duplicated or out of order. For each transaction ID, the complete message with the
highest ``message_id`` is kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.history import WEIGHT_COLUMN
from txnrisk.operators.slicing import skew_join
from txnrisk.sources.layouts import TRANSACTIONS
from txnrisk.sources.scratch import stage, stage_if_large

# Columns of a transaction version. Versions stored before the feed started have a null message_id.
VERSION_COLUMNS = (*TRANSACTIONS.columns, "message_id")
VERSION_SCHEMA = f"{TRANSACTIONS.schema}, message_id bigint"

# Given a DataFrame and a key column name, returns the current versions with matching keys. May return extra rows.
RowLookup = Callable[[DataFrame, str], DataFrame]


def to_versions(transactions_df: DataFrame, message_id: int | None = None) -> DataFrame:
    return transactions_df.select(
        *TRANSACTIONS.columns, F.lit(message_id).cast("bigint").alias("message_id")
    )


def filter_complete_messages(feed_df: DataFrame) -> DataFrame:
    return feed_df.dropna(subset=TRANSACTIONS.required)


def find_incomplete_messages(feed_df: DataFrame) -> DataFrame:
    """Return the distinct messages missing a required value, with the null columns listed in ``reason``."""
    reason = F.concat_ws(
        ",",
        *(F.when(F.isnull(name), f"{name}:not_null") for name in TRANSACTIONS.required),
    )
    return feed_df.withColumn("reason", reason).filter("reason != ''").distinct()


def get_latest_versions(feed_df: DataFrame) -> DataFrame:
    """Return the latest complete message for each transaction."""
    latest_version = F.max_by(F.struct(*VERSION_COLUMNS), "message_id").alias("winner")
    return (
        filter_complete_messages(feed_df)
        .groupBy("id")
        .agg(latest_version)
        .select("winner.*")
    )


def find_newer_versions(lookup: RowLookup, feed_df: DataFrame) -> DataFrame:
    """Return the latest messages that are newer than the current versions, with the previous row in ``replaced``."""
    latest_df = stage(get_latest_versions(feed_df))
    current_df = lookup(latest_df, "id").select("id", F.struct("*").alias("replaced"))
    return latest_df.join(current_df, "id", "left").filter(
        "coalesce(message_id > replaced.message_id, true)"
    )


def upsert(current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert ``changes_df`` into ``current_df`` by ``id``."""
    return current_df.join(changes_df, "id", "left_anti").unionByName(
        changes_df.select(*current_df.columns)
    )


@dataclass(frozen=True)
class ChangeSet:
    """The changes from a batch of messages, and the data needed to recompute the affected rows.

    ``changes`` holds the new versions, and ``users`` the users with an added, removed or updated transaction.
    ``histories`` holds each affected user's transactions from their earliest change onward, flagged ``is_revised``.
    Earlier history is unchanged and is pre-aggregated into a few weighted rows per user.
    """

    changes: DataFrame
    users: DataFrame
    histories: DataFrame

    @classmethod
    def of(cls, lookup: RowLookup, feed_df: DataFrame) -> ChangeSet | None:
        """Build the change set, or return None if ``feed_df`` has nothing newer than the current versions."""
        previous_key_expr = "struct(replaced.user_id, replaced.created_date) AS was"
        changes_df = stage(
            find_newer_versions(lookup, feed_df).selectExpr(
                *VERSION_COLUMNS, previous_key_expr
            )
        )
        affected_keys_df = changes_df.select(
            F.inline(F.array(F.struct("user_id", "created_date"), "was"))
        ).dropna()
        earliest_date = affected_keys_df.agg(
            F.min("created_date").cast("string")
        ).first()[0]
        if earliest_date is None:
            return None
        users_df = stage_if_large(
            affected_keys_df.groupBy("user_id").agg(
                F.min("created_date").alias("revised_from")
            )
        )
        changes_df = changes_df.drop("was")

        is_recent = F.col("created_date") >= F.lit(earliest_date).cast("timestamp_ntz")
        current_df = lookup(users_df, "user_id")
        compacted_df = _compact_history(current_df.filter(~is_recent)).join(
            users_df, "user_id", "left_semi"
        )
        recent_df = skew_join(
            stage_if_large(current_df.filter(is_recent)), users_df, ["user_id"], "inner"
        )
        revised_df = upsert(
            recent_df.filter("created_date >= revised_from").drop("revised_from"),
            changes_df,
        )
        histories_df = revised_df.withColumns(
            {WEIGHT_COLUMN: F.lit(1), "is_revised": F.lit(True)}
        ).unionByName(
            compacted_df.unionByName(
                _compact_history(recent_df.filter("created_date < revised_from"))
            ),
            allowMissingColumns=True,
        )
        return cls(changes_df, users_df.select("user_id"), stage_if_large(histories_df))


def _compact_history(transactions_df: DataFrame) -> DataFrame:
    """Aggregate transactions into weighted rows that yield the same history features for all later transactions."""
    return transactions_df.groupBy("user_id", "currency", "merchant_country").agg(
        F.lit("").alias("id"),
        F.lit(False).alias("is_revised"),
        F.count("*").alias(WEIGHT_COLUMN),
        F.sum("amount_usd").alias("amount_usd"),
        F.max("created_date").alias("created_date"),
    )
