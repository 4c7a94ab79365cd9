"""Deterministic random splits, samples and folds of exact size.

Randomness comes from hashing the seed, a salt and the row key, never from ``rand``. Results are therefore
stable across partitionings, input orders and task retries, and different salts give independent draws.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators import cleaning
from txnrisk.operators.slicing import (
    GLOBAL_GROUP_KEY,
    Slicing,
    add_global_group_key,
    group_size_measure,
    row_number_measure,
)
from txnrisk.sources.scratch import stage_if_large

SEED = 42
TEST_FRACTION = 0.2
TUNING_FOLDS = 3
CALIBRATION_FOLDS = 5
FOLDS = {"tuning_fold": TUNING_FOLDS, "calibration_fold": CALIBRATION_FOLDS}
# Minimum number of transactions for a user to be included in training.
MIN_TRANSACTIONS = 2

_NUM_BUCKETS = 4096


def draw(salt: str, seed: int = SEED, key: str = "id") -> Column:
    """Return a deterministic 64-bit pseudorandom value for each row key."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), key)


def fraction_to_count(count: Column, fraction: float) -> Column:
    """Multiply ``count`` by ``fraction`` and round half up to an integer."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return F.floor(count * fraction + 0.5)


def add_random_position(
    df: DataFrame, salt: str, seed: int = SEED, key: str = "id", per_label: bool = False
) -> DataFrame:
    """Add ``position``, a 1-based row number in random order, and ``positions``, the row count.

    With ``per_label``, both are computed within each class.
    """
    hashed_df = add_global_group_key(
        df.withColumn("_draw", draw(salt, seed, key)), "_draw"
    )
    slicing = Slicing.of_hashes(
        df.sparkSession, ["label" if per_label else GLOBAL_GROUP_KEY], ["_draw", key]
    )
    return slicing.measure(
        hashed_df, position=row_number_measure(), positions=group_size_measure()
    ).drop("_draw", GLOBAL_GROUP_KEY)


def assign_stratified_folds(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign a 0-based fold for each entry in ``FOLDS``, stratified by label, and add ``class_rows``."""
    ranked_df = add_random_position(
        df, "folds", seed, per_label=True
    ).withColumnRenamed("positions", "class_rows")
    fold_exprs = {
        name: ((F.col("position") - 1) % num_folds).cast("int")
        for name, num_folds in FOLDS.items()
    }
    return ranked_df.withColumns(fold_exprs).drop("position")


@dataclass(frozen=True)
class BalancedSample:
    """A class-balanced sample. ``contains`` is a predicate on ``id`` and ``label`` that selects it from the input rows."""

    contains: Column
    size: int


def undersample_normal_rows(df: DataFrame, seed: int = SEED) -> BalancedSample:
    """Select all fraud rows and an equal number of random normal rows, or all normal rows if there are fewer.

    Normal rows are hashed into buckets. Whole buckets are included while they fit, so only the boundary
    bucket that completes the sample needs sorting.
    """
    is_fraud = F.col("label") == 1
    bucket = F.pmod(draw("lot", seed), F.lit(_NUM_BUCKETS))
    bucket_counts = dict(df.groupBy(F.when(~is_fraud, bucket)).count().collect())
    fraud_count = bucket_counts.pop(None, 0)
    cumulative_counts = list(
        accumulate(bucket_counts.get(bucket_id, 0) for bucket_id in range(_NUM_BUCKETS))
    )
    if fraud_count == 0:
        return BalancedSample(F.lit(False), 0)
    if cumulative_counts[-1] <= fraud_count:
        return BalancedSample(F.lit(True), fraud_count + cumulative_counts[-1])

    last_bucket = bisect_left(cumulative_counts, fraud_count)
    remaining_count = fraud_count - (
        cumulative_counts[last_bucket] - bucket_counts[last_bucket]
    )
    sort_key = F.struct(draw("balance", seed).alias("draw"), "id")
    ranked_df = add_random_position(
        df.filter(~is_fraud & (bucket == last_bucket)), "balance", seed, per_label=True
    )
    cutoff_row = (
        ranked_df.filter(F.col("position") == remaining_count)
        .select(sort_key)
        .first()[0]
    )
    cutoff_key = F.struct(
        F.lit(cutoff_row.draw).cast("bigint").alias("draw"),
        F.lit(cutoff_row.id).alias("id"),
    )
    return BalancedSample(
        is_fraud
        | (bucket < last_bucket)
        | ((bucket == last_bucket) & (sort_key <= cutoff_key)),
        2 * fraud_count,
    )


def is_trainable(label_col: str, count_col: str) -> Column:
    """Check whether a user has a label and enough transactions to be split."""
    return F.col(label_col).isNotNull() & (F.col(count_col) >= MIN_TRANSACTIONS)


def count_user_transactions(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``user_id``, ``user_rows`` and ``label`` for every user with a transaction."""
    counts_df = transactions.groupBy("user_id").agg(F.count("*").alias("user_rows"))
    return counts_df.join(cleaning.labels(users), "user_id", "left")


def get_trainable_users(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the rows of ``count_user_transactions`` for users eligible for training."""
    return stage_if_large(
        count_user_transactions(transactions, users).filter(
            is_trainable("label", "user_rows")
        )
    )


@dataclass(frozen=True)
class TrainTestSplit:
    """A train/test split of the transactions, stored per user so that it can be included in any join on ``user_id``.

    ``users`` has ``user_id``, ``label``, ``user_rows`` and any columns that ``is_test`` needs other than ``id``.
    """

    users: DataFrame
    is_test: Column

    @property
    def name(self) -> Column:
        """The ``split`` name of a transaction that has been joined to ``users``."""
        return (
            F.when(F.col("label").isNull(), "unlabeled")
            .when(F.col("user_rows") < MIN_TRANSACTIONS, "dropped")
            .when(self.is_test, "test")
            .otherwise("train")
        )


def split_within_users(
    transactions: DataFrame,
    users: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    totals: DataFrame | None = None,
) -> TrainTestSplit:
    """Hold out ``test_fraction`` of each user's transactions, choosing those with the lowest hash values.

    Pass ``totals``, with each user's row count in ``rows``, to avoid scanning the transactions for skewed users.
    """
    sort_key = F.struct(draw("split", seed).alias("draw"), "id")
    hashed_df = transactions.select("user_id", "id", draw("split", seed).alias("draw"))
    slicing_args = hashed_df, ["user_id"], ["draw", "id"]
    slicing = (
        Slicing.of(*slicing_args)
        if totals is None
        else Slicing.of_draws(*slicing_args, totals)
    )
    ranked_df = slicing.measure(
        hashed_df, place=row_number_measure(), user_rows=group_size_measure()
    )
    test_count = fraction_to_count(F.col("user_rows"), test_fraction)
    user_splits_df = (
        ranked_df.filter(F.col("place") == F.greatest(test_count, F.lit(1)))
        .join(cleaning.labels(users), "user_id", "left")
        .withColumn(
            "user_test_rows",
            F.when(is_trainable("label", "user_rows"), test_count).otherwise(0),
        )
        .select(
            "user_id",
            "label",
            "user_rows",
            "user_test_rows",
            F.struct("draw", "id").alias("last_test_ticket"),
        )
    )
    return TrainTestSplit(
        stage_if_large(user_splits_df),
        (F.col("user_test_rows") > 0) & (sort_key <= F.col("last_test_ticket")),
    )


def split_by_users(
    transactions: DataFrame,
    users: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> TrainTestSplit:
    """Hold out all transactions for ``test_fraction`` of each class's users. Only trainable users are included."""
    ranked_df = add_random_position(
        get_trainable_users(transactions, users),
        "holdout",
        seed,
        "user_id",
        per_label=True,
    )
    user_splits_df = ranked_df.withColumn(
        "class_test_users", fraction_to_count(F.col("positions"), test_fraction)
    ).selectExpr(
        "user_id",
        "label",
        "user_rows",
        "class_test_users",
        "position <= class_test_users AS is_test_user",
    )
    return TrainTestSplit(stage_if_large(user_splits_df), F.col("is_test_user"))
