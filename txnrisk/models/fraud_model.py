"""An end-to-end fraud model that scores raw transactions and is saved and loaded as a single artifact."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml import classification
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.boosting import TreeParams
from txnrisk.models.encoder import Encoder
from txnrisk.models.scorer import Scorer, with_outputs
from txnrisk.models.tree_model import read_ensemble
from txnrisk.operators.frames import get_top_rows, union_all
from txnrisk.sources.warehouse import VersionStore


@dataclass(frozen=True)
class FraudModel:
    """A fitted encoder, including its medians and reference dates, and scorers whose probabilities are averaged."""

    encoder: Encoder
    scorers: list[Scorer]

    def score_encoded(self, encoded_df: DataFrame, name: str = "score") -> DataFrame:
        """Add the fraud probability as column ``name``, and per-scorer probabilities as ``<name>_1``, ``<name>_2``, ...

        Uncalibrated scorer outputs are added as ``raw_<name>_1``, ``raw_<name>_2``, ...
        """
        return score_models(encoded_df, {name: self})

    def score_features(self, features_df: DataFrame) -> DataFrame:
        """Add a ``score`` column to feature rows computed with this model's statistics."""
        return self.score_encoded(
            self.encoder.vocabulary.with_entries(features_df)
        ).select(*features_df.columns, "score")

    def score(self, transactions: DataFrame, users: DataFrame) -> DataFrame:
        """Compute features and ``score`` for raw transactions, which must include each user's full history."""
        return self.score_features(self.encoder.features(transactions, users))

    def save(self, target: VersionStore) -> None:
        """Publish the model as the latest version. If interrupted, the previous version remains active."""
        if any(scorer.classifier is None for scorer in self.scorers):
            raise ValueError(
                "a model that had no rows to learn from would never lock anyone, and is not saved"
            )
        scorer_metadata = [
            {
                "kind": type(scorer.classifier).__name__,
                "inputs": scorer.inputs,
                "params": scorer.params and asdict(scorer.params),
                "applied": scorer.applied,
                "calibrated": scorer.calibration is not None,
            }
            for scorer in self.scorers
        ]
        with target.writing("model", {"scorers": scorer_metadata}) as version:
            self.encoder.write(version.path)
            for index, scorer in enumerate(self.scorers):
                scorer.classifier.save(f"{version.path}/classifier-{index}")
                if scorer.calibration is not None:
                    scorer.calibration.save(f"{version.path}/calibration-{index}")

    @classmethod
    def load(cls, source: VersionStore) -> FraudModel:
        """Load the latest model version using only its saved files."""
        version = source.latest()
        scorers = [
            _load_scorer(source.spark, version.path, index, metadata)
            for index, metadata in enumerate(source.note(version)["scorers"])
        ]
        return cls(Encoder.read(source.spark, version.path), scorers)


def _load_scorer(spark: SparkSession, path: str, index: int, metadata: dict) -> Scorer:
    classifier_path = f"{path}/classifier-{index}"
    classifier = getattr(classification, metadata["kind"]).load(classifier_path)
    return Scorer(
        classifier,
        metadata["inputs"],
        metadata["params"] and TreeParams(**metadata["params"]),
        metadata["applied"],
        (
            IsotonicRegressionModel.load(f"{path}/calibration-{index}")
            if metadata["calibrated"]
            else None
        ),
        read_ensemble(spark, classifier, classifier_path, metadata["inputs"]),
    )


def score_models(encoded_df: DataFrame, models: Mapping[str, FraudModel]) -> DataFrame:
    """Apply ``FraudModel.score_encoded`` for several named models in one pass. They must share the same encoding."""
    scorers_by_model = {
        name: {
            f"{name}_{index}": scorer for index, scorer in enumerate(model.scorers, 1)
        }
        for name, model in models.items()
    }
    scored_df = with_outputs(
        encoded_df,
        {
            f"raw_{column}": scorers[column]
            for scorers in scorers_by_model.values()
            for column in scorers
        },
    )
    for name, scorers_by_column in scorers_by_model.items():
        for column, scorer in scorers_by_column.items():
            scored_df = scorer.with_probability(scored_df, f"raw_{column}", column)
        scored_df = scored_df.withColumn(
            name,
            reduce(operator.add, map(F.col, scorers_by_column))
            / len(scorers_by_column),
        )
    return scored_df


def most_split_inputs(source: VersionStore, limit: int) -> DataFrame:
    """Return the top features by split count, computed from the saved model's tree files."""
    spark = source.spark
    version = source.latest()
    feature_index = F.col("nodeData.split.featureIndex")
    splits_df = union_all(
        spark.read.parquet(f"{version.path}/classifier-{index}/data")
        .filter("nodeData.leftChild >= 0")
        .select(
            (
                F.lit(metadata["inputs"])[feature_index]
                if metadata["inputs"]
                else feature_index
            ).alias("input")
        )
        for index, metadata in enumerate(source.note(version)["scorers"])
    )
    feature_names_df = Encoder.read(spark, version.path).vocabulary.input_names()
    counts_df = (
        splits_df.groupBy("input")
        .agg(F.count("*").alias("split_count"))
        .join(feature_names_df, "input")
    )
    ranked_df = get_top_rows(
        counts_df.select("feature", "split_count"),
        [-F.col("split_count"), F.col("feature")],
        limit,
    )
    return ranked_df.withColumn("total_splits", splits_df.agg(F.count("*")).scalar())
