"""Jobs that build train/test splits, balanced samples and cross-validation folds from the transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.models.dataset import ENCODED_SETS, KEY_COLUMNS, EncodedSets, TrainingData
from txnrisk.operators import cleaning, sampling
from txnrisk.operators.sampling import SEED, TEST_FRACTION
from txnrisk.operators.slicing import skew_join
from txnrisk.sources.inputs import read_tables
from txnrisk.sources.scratch import stage_if_large
from txnrisk.sources.warehouse import Warehouse


def _read_labeled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = cleaning.label_transactions(
        *read_tables(spark, data_dir, "transactions", "users")
    )
    return stage_if_large(labeled.select("id", "label"))


def prepare_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split each user's transactions into train and test, publish the encoded datasets, and return the split.

    ``encoded_sets`` has one directory each for the unlabeled, train and test rows (keys, label and feature vector),
    plus the ``Encoder`` needed to encode new rows consistently. Load it with ``EncodedSets.read``.
    """
    training_data = TrainingData.split_within_users(
        *read_tables(spark, data_dir, "transactions", "users"), test_share, seed
    )
    EncodedSets.write(training_data, Warehouse(spark, out_dir).versions(ENCODED_SETS))
    return training_data.features.select(*KEY_COLUMNS, "user_rows", "user_test_rows")


def undersample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomly undersample normal transactions to the fraud count, and publish the shuffled ``balanced_set``."""
    labeled = _read_labeled_transactions(spark, data_dir)
    sample = sampling.undersample_normal_rows(labeled, seed)
    shuffled = sampling.add_random_position(
        labeled.filter(sample.contains), "shuffle", seed
    )
    balanced = Warehouse(spark, out_dir).publish(
        "balanced_set",
        shuffled.selectExpr("id", "label", "position AS shuffle_position"),
    )
    return balanced.unionByName(
        labeled.filter(~sample.contains), allowMissingColumns=True
    ).selectExpr(
        "id",
        "label",
        "shuffle_position IS NOT NULL AS kept",
        "shuffle_position",
        f"{sample.size}L AS sample_size",
    )


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign the labeled transactions to stratified folds for tuning and calibration."""
    return sampling.assign_stratified_folds(
        _read_labeled_transactions(spark, data_dir), seed
    )


def user_holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split into train and test by user, so that user-level labels cannot leak into the test set."""
    transactions, users = read_tables(spark, data_dir, "transactions", "users")
    split = sampling.split_by_users(transactions, users, test_share, seed)
    rows = skew_join(
        transactions.select("id", "user_id"), split.users, ["user_id"], "inner"
    )
    return rows.select(
        "id", "user_id", "label", split.name.alias("split"), "class_test_users"
    )
