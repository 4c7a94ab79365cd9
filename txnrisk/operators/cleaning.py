"""Clean and join the two raw tables into one row per transaction, with its user's attributes and label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.risk import as_label
from txnrisk.operators.slicing import skew_join
from txnrisk.sources.layouts import USERS

# Transaction types that involve a card.
CARD_TYPES = ("CARD_PAYMENT", "ATM")

TRANSACTION_RENAMES = {"state": "transaction_state", "created_date": "transaction_date"}
USER_RENAMES = {
    "id": "user_id",
    "state": "user_state",
    "created_date": "account_created_date",
}

# The local amount is redundant with the USD amount, the merchant category is sparse free text, and the account
# state is set after fraud is detected, so it would leak the label.
UNUSED_COLUMNS = ("amount", "merchant_category", "user_state")

CLEAN_COLUMNS = (
    "id",
    "currency",
    "transaction_state",
    "transaction_date",
    "merchant_country",
    "entry_method",
    "user_id",
    "type",
    "source",
    "amount_usd",
    "has_email",
    "phone_country",
    "is_fraudster",
    "terms_version",
    "account_created_date",
    "country",
    "birth_year",
    "kyc",
    "failed_sign_in_attempts",
)


def mask_entry_method(transactions_df: DataFrame) -> DataFrame:
    """Set ``entry_method`` to null for non-card transactions. The booking systems populate it regardless of type."""
    return transactions_df.withColumn(
        "entry_method", F.when(F.col("type").isin(*CARD_TYPES), F.col("entry_method"))
    )


def prepare_payments(transactions_df: DataFrame, mask: bool = True) -> DataFrame:
    """Prepare the transaction columns of the cleaned table."""
    renamed_df = transactions_df.withColumnsRenamed(TRANSACTION_RENAMES).drop(
        *UNUSED_COLUMNS
    )
    return mask_entry_method(renamed_df) if mask else renamed_df


def prepare_accounts(users_df: DataFrame) -> DataFrame:
    """Prepare the user columns of the cleaned table, keyed by ``user_id``."""
    return (
        users_df.select(*USERS.columns)
        .withColumnsRenamed(USER_RENAMES)
        .drop(*UNUSED_COLUMNS)
    )


def select_fraud_flags(users_df: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``is_fraudster`` for each user."""
    return users_df.selectExpr("id AS user_id", "is_fraudster")


def labels(users_df: DataFrame) -> DataFrame:
    """Return ``user_id`` and a binary ``label`` (1 or 0) for each user."""
    return users_df.select(F.col("id").alias("user_id"), as_label().alias("label"))


def clean_and_enrich(
    transactions_df: DataFrame, users_df: DataFrame, mask: bool = True
) -> DataFrame:
    """Clean transactions and left join their user attributes, which are null for unknown users."""
    return skew_join(
        prepare_payments(transactions_df, mask), prepare_accounts(users_df), ["user_id"]
    ).select(*CLEAN_COLUMNS)


def clean_and_enrich_stream(
    stream_df: DataFrame, users_df: DataFrame, like: DataFrame, key: str
) -> DataFrame:
    """Streaming version of ``clean_and_enrich`` for rows identified by ``key``.

    Skewed user IDs are detected by sampling the batch DataFrame ``like``.
    """
    # Keys may increase over time, but their hashes stay uniformly distributed.
    hashed_df, sample_df = (
        df.withColumn("_spread", F.xxhash64(key)) for df in (stream_df, like)
    )
    joined_df = skew_join(
        prepare_payments(hashed_df),
        prepare_accounts(users_df),
        ["user_id"],
        spread_by=["_spread"],
        sample_from=sample_df,
    )
    return joined_df.select(key, *CLEAN_COLUMNS)


def label_transactions(transactions_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return ``id``, ``user_id`` and ``label`` for transactions with a known user."""
    joined_df = skew_join(
        transactions_df.select("id", "user_id"), labels(users_df), ["user_id"], "inner"
    )
    return joined_df.select("id", "user_id", "label")
