"""Fitted preprocessing state, saved so that scoring applies the same transformations as training."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import cleaning
from txnrisk.operators.encoding import LEVELS_SCHEMA, Vocabulary
from txnrisk.operators.features import FeatureStatistics, compute_feature_columns
from txnrisk.sources import files


@dataclass(frozen=True)
class Encoder:
    """Fitted feature statistics (reference dates and medians) and the categorical vocabulary."""

    statistics: FeatureStatistics
    vocabulary: Vocabulary

    def features(self, transactions: DataFrame, users: DataFrame) -> DataFrame:
        """Compute features from raw transactions, which must include each user's full history."""
        return compute_feature_columns(
            cleaning.prepare_payments(transactions),
            cleaning.prepare_accounts(users),
            self.statistics,
        )

    def write(self, path: str) -> None:
        levels_df = self.vocabulary.levels
        levels_df.write.parquet(f"{path}/vocabulary")
        metadata = {
            "statistics": asdict(self.statistics),
            "sizes": self.vocabulary.sizes,
        }
        files.write_text(
            levels_df.sparkSession,
            f"{path}/encoder.json",
            json.dumps(metadata, indent=1),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Encoder:
        metadata = json.loads(files.read_text(spark, f"{path}/encoder.json"))
        levels_df = spark.read.schema(LEVELS_SCHEMA).parquet(f"{path}/vocabulary")
        return cls(
            FeatureStatistics(**metadata["statistics"]),
            Vocabulary(levels_df, metadata["sizes"]),
        )
