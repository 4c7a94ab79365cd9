"""Build train/test splits and encoded training datasets from the raw tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.models.encoder import Encoder
from txnrisk.operators import cleaning, history, sampling
from txnrisk.operators.encoding import ENTRIES_COLUMN, Vocabulary
from txnrisk.operators.features import (
    FEATURE_COLUMNS,
    FeatureStatistics,
    compute_feature_columns,
)
from txnrisk.operators.slicing import skew_join
from txnrisk.session import run_concurrently
from txnrisk.sources.scratch import stage, stage_if_large
from txnrisk.sources.warehouse import VersionStore

# Columns carried alongside the feature vector but never included in it.
KEY_COLUMNS = ("id", "user_id", "label", "split")
ENCODED_SETS = "encoded_sets"


@dataclass(frozen=True)
class TrainingData:
    """Feature rows with ``label`` and ``split`` columns, and the statistics used to compute them.

    The vocabulary and the balanced sample are computed lazily and reused across fits.
    """

    features: DataFrame
    statistics: FeatureStatistics
    seed: int = sampling.SEED

    @classmethod
    def split_within_users(
        cls,
        transactions: DataFrame,
        users: DataFrame,
        test_fraction: float = sampling.TEST_FRACTION,
        seed: int = sampling.SEED,
        statistics: FeatureStatistics | None = None,
    ) -> TrainingData:
        """Build training data from all transactions, holding out a fraction of each user's for testing.

        Feature statistics are computed from the data unless ``statistics`` is provided.
        """
        payments = cleaning.prepare_payments(transactions)
        accounts = cleaning.prepare_accounts(users)
        user_totals = history.compute_user_totals(payments)
        tasks = (
            lambda: sampling.split_within_users(
                transactions, users, test_fraction, seed, user_totals
            ),
            lambda: statistics or FeatureStatistics.from_totals(user_totals, accounts),
            lambda: history.SlicedHistories.of(
                payments, size=user_totals.agg(F.sum("rows")).first()[0]
            ),
        )
        split, statistics, sliced_histories = run_concurrently(
            users.sparkSession, lambda task: task(), tasks
        )
        features_df = compute_feature_columns(
            payments,
            split.users.join(accounts, "user_id", "left"),
            statistics,
            sliced_histories,
        )
        return cls._staged(
            features_df, split, statistics, seed, "user_rows", "user_test_rows"
        )

    @classmethod
    def split_by_users(
        cls,
        transactions: DataFrame,
        users: DataFrame,
        test_fraction: float = sampling.TEST_FRACTION,
        seed: int = sampling.SEED,
    ) -> TrainingData:
        """Build training data from the transactions of trainable users, holding out entire users for testing.

        Feature statistics are computed from training users only, to avoid leakage.
        """
        payments = cleaning.prepare_payments(transactions)
        accounts = cleaning.prepare_accounts(users)
        tasks = (
            lambda: sampling.split_by_users(transactions, users, test_fraction, seed),
            lambda: history.compute_user_totals(payments),
        )
        split, user_totals = run_concurrently(
            users.sparkSession, lambda task: task(), tasks
        )
        train_users = split.users.filter(~split.is_test).select("user_id")
        statistics = FeatureStatistics.from_totals(
            user_totals.join(train_users, "user_id", "left_semi"), accounts
        )
        features_df = compute_feature_columns(
            payments, split.users.join(accounts, "user_id"), statistics
        ).filter("label IS NOT NULL")
        return cls._staged(features_df, split, statistics, seed)

    @classmethod
    def from_feature_table(
        cls,
        features_df: DataFrame,
        statistics: FeatureStatistics,
        seed: int = sampling.SEED,
    ) -> TrainingData:
        """Build training data from a stored feature table, splitting each user's rows into train and test."""
        user_totals = stage_if_large(
            features_df.groupBy("user_id", "is_fraudster").agg(
                F.count("*").alias("rows")
            )
        )
        users = user_totals.withColumnRenamed("user_id", "id")
        split = sampling.split_within_users(
            features_df, users, seed=seed, totals=user_totals
        )
        return cls._staged(
            skew_join(features_df, split.users, ["user_id"]), split, statistics, seed
        )

    @classmethod
    def _staged(
        cls,
        features_df: DataFrame,
        split: sampling.TrainTestSplit,
        statistics: FeatureStatistics,
        seed: int,
        *extra_columns: str,
    ) -> TrainingData:
        return cls(
            stage(
                features_df.select(
                    *FEATURE_COLUMNS, "label", split.name.alias("split"), *extra_columns
                )
            ),
            statistics,
            seed,
        )

    def part(self, *splits: str) -> DataFrame:
        """Return the feature rows in the given splits."""
        return self.features.filter(F.col("split").isin(*splits))

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.statistics, Vocabulary.learn(self.part("train")))

    def encode(self, features_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Encode feature rows, returning ``KEY_COLUMNS``, ``extra_columns`` and the ``features`` vector."""
        return self.encoder.vocabulary.with_vectors(features_df).select(
            *KEY_COLUMNS, *extra_columns, "features"
        )

    @cached_property
    def encoded(self) -> DataFrame:
        """All train and test rows, encoded on the fly because recomputing the vectors is cheaper than storing them."""
        encoded_df = self.encoder.vocabulary.with_entries(self.part("train", "test"))
        return encoded_df.select(*KEY_COLUMNS, "features", ENTRIES_COLUMN)

    @cached_property
    def in_balanced_sample(self) -> Column:
        """A predicate selecting all fraud training rows and an equal-sized random sample of normal training rows."""
        return (F.col("split") == "train") & sampling.undersample_normal_rows(
            self.part("train"), self.seed
        ).contains

    @cached_property
    def balanced_sample(self) -> DataFrame:
        """The encoded class-balanced sample, with ``tuning_fold`` and ``calibration_fold`` columns."""
        folds_df = sampling.assign_stratified_folds(
            self.features.filter(self.in_balanced_sample), self.seed
        )
        return stage(self.encode(folds_df, *sampling.FOLDS))


@dataclass(frozen=True, kw_only=True)
class EncodedSets(TrainingData):
    """Published training data: encoded rows partitioned by ``split`` and stored with their encoder."""

    vocabulary: Vocabulary

    @classmethod
    def write(cls, data: TrainingData, target: VersionStore) -> EncodedSets:
        """Encode the unlabeled, train and test rows in one pass and publish them in a single commit."""
        encoded_df = data.encode(data.part("unlabeled", "train", "test"))
        with target.writing(
            "sets", {"seed": data.seed, "schema": encoded_df.schema.jsonValue()}
        ) as version:
            encoded_df.write.partitionBy("split").parquet(f"{version.path}/rows")
            data.encoder.write(version.path)
        return cls.read(target)

    @classmethod
    def read(cls, source: VersionStore) -> EncodedSets:
        version = source.latest()
        metadata = source.note(version)
        encoder = Encoder.read(source.spark, version.path)
        encoded_df = source.spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(f"{version.path}/rows")
        return cls(
            encoded_df,
            encoder.statistics,
            metadata["seed"],
            vocabulary=encoder.vocabulary,
        )

    @property
    def encoder(self) -> Encoder:
        return Encoder(self.statistics, self.vocabulary)

    def encode(self, features_df: DataFrame, *extra_columns: str) -> DataFrame:
        return features_df.select(*KEY_COLUMNS, *extra_columns, "features")

    @property
    def encoded(self) -> DataFrame:
        return self.encode(self.part("train", "test"))
