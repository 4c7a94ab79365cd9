"""A fitted classifier and the calibration that maps its output to a fraud probability."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache, partial

from pyspark.ml.classification import ClassificationModel, Classifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.models.boosting import TreeParams
from txnrisk.models.calibration import calibrate, fit_calibration
from txnrisk.models.ensemble import Ensemble, sum_leaf_values
from txnrisk.models.histograms import TreeGrower
from txnrisk.models.layout import TrainingMatrix, with_inputs
from txnrisk.models.tree_fit import fit_trees
from txnrisk.models.tree_model import (
    as_classifier,
    build_ensemble,
    extract_forest_ensemble,
)
from txnrisk.operators.encoding import get_vector_entries
from txnrisk.sources.scratch import stage_if_large

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scorer:
    """Wraps a binary MLlib classifier that outputs probabilities or margins, or None if the training set was empty.

    ``params`` holds the requested boosting parameters, and ``applied`` the effective values.
    ``ensemble`` holds the classifier's trees as arrays and, when present, is used for scoring.
    """

    fitted: ClassificationModel | Callable[[], ClassificationModel] | None
    inputs: list[int] | None = None
    params: TreeParams | None = None
    applied: dict[str, int] = field(default_factory=dict)
    calibration: IsotonicRegressionModel | None = None
    ensemble: Ensemble | None = field(default=None, compare=False, repr=False)

    @property
    def classifier(self) -> ClassificationModel | None:
        """The MLlib model. Boosted trees are converted lazily because search trials never need it."""
        return self.fitted() if callable(self.fitted) else self.fitted

    @classmethod
    def fit(cls, matrix: TrainingMatrix, estimator: TreeParams | Classifier) -> Scorer:
        if not matrix.size:
            log.warning(
                "There are no rows to learn from. Every score will be 0, and the model cannot be saved."
            )
            return cls(None)
        if isinstance(estimator, TreeParams):
            return cls._boosted(matrix, estimator)
        num_partitions = (
            matrix.partitions
            if estimator.hasParam("seed")
            else matrix.merged_partitions
        )
        train_df = (
            matrix.rows
            if num_partitions == matrix.partitions
            else matrix.rows.coalesce(num_partitions)
        )
        model = estimator.fit(
            train_df,
            {estimator.featuresCol: "_inputs", estimator.predictionCol: "_prediction"},
        )
        ensemble = extract_forest_ensemble(train_df.sparkSession, model, matrix.inputs)
        return cls(
            model,
            matrix.inputs,
            None,
            {"rows": matrix.size, "partitions": num_partitions},
            ensemble=ensemble,
        )

    @classmethod
    def _boosted(cls, matrix: TrainingMatrix, params: TreeParams) -> Scorer:
        packed, num_rows = matrix.packed, matrix.size
        train_rdd = packed.rows()
        grower, trees = fit_trees(
            train_rdd, TreeGrower(params, num_rows, packed.width), packed.validated
        )
        effective_params = {
            "rows": num_rows,
            "partitions": train_rdd.getNumPartitions(),
        }
        effective_params |= {
            "depth": params.depth,
            "leaf_rows": params.leaf_rows(num_rows),
        }
        model_factory = cache(
            partial(
                as_classifier, matrix.rows.sparkSession, grower, trees, matrix.inputs
            )
        )
        return cls(
            model_factory,
            matrix.inputs,
            params,
            effective_params,
            ensemble=build_ensemble(grower, trees),
        )

    def calibrated_on(self, encoded_df: DataFrame) -> Scorer:
        """Return a copy calibrated on labelled holdout rows. Empty input leaves the scores unchanged."""
        # Isotonic regression evaluates its input twice.
        raw_scores_df = stage_if_large(
            self.output(encoded_df, "raw").select("label", "raw")
        )
        return replace(self, calibration=fit_calibration(raw_scores_df, "raw"))

    @property
    def _gives_margins(self) -> bool:
        return (
            not self.ensemble
            and self.classifier is not None
            and not self.classifier.hasParam("probabilityCol")
        )

    def output(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add the classifier's uncalibrated probability or margin as ``output_col``."""
        if self.ensemble:
            return with_outputs(encoded_df, {output_col: self})
        if (classifier := self.classifier) is None:
            return encoded_df.withColumn(output_col, F.lit(0.0))
        features_df = with_inputs(encoded_df, self.inputs).withColumn(
            classifier.getFeaturesCol(), F.col("_inputs")
        )
        score_col = (
            classifier.getRawPredictionCol()
            if self._gives_margins
            else classifier.getProbabilityCol()
        )
        return classifier.transform(features_df).select(
            *encoded_df.columns, vector_to_array(score_col)[1].alias(output_col)
        )

    def score(
        self,
        encoded_df: DataFrame,
        output_col: str = "score",
        raw_name: str | None = None,
    ) -> DataFrame:
        """Add the fraud probability as ``output_col``, and the uncalibrated output as ``raw_name`` if given."""
        scored_df = self.with_probability(
            self.output(encoded_df, "_raw"), "_raw", output_col
        )
        return (
            scored_df.withColumnRenamed("_raw", raw_name)
            if raw_name
            else scored_df.drop("_raw")
        )

    def with_probability(
        self, df: DataFrame, raw_col: str, output_col: str
    ) -> DataFrame:
        """Convert the uncalibrated output in ``raw_col`` to a fraud probability in ``output_col``."""
        if self.calibration is None:
            return df.withColumn(
                output_col,
                _sigmoid(F.col(raw_col)) if self._gives_margins else F.col(raw_col),
            )
        return calibrate(df, self.calibration, raw_col, output_col)


def with_outputs(df: DataFrame, scorers: Mapping[str, Scorer]) -> DataFrame:
    """Add each scorer's uncalibrated output under its name. All ensembles share one pass over the feature vectors."""
    if ensembles := {
        name: scorer.ensemble for name, scorer in scorers.items() if scorer.ensemble
    }:
        leaf_sums = sum_leaf_values(
            df.sparkSession, list(ensembles.values()), get_vector_entries(df)
        )
        outputs = {
            name: ensembles[name].probability(F.col("_totals")[index])
            for index, name in enumerate(ensembles)
        }
        df = df.withColumn("_totals", leaf_sums).withColumns(outputs).drop("_totals")
    for name, scorer in scorers.items():
        if name not in ensembles:
            df = scorer.output(df, name)
    return df


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
