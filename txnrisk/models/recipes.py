"""Training recipes for the fraud models. None of them reads test labels."""

from __future__ import annotations

import logging
from collections import ChainMap
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.classification import ClassificationModel, Classifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.models.boosting import (
    MAX_SEARCH_TREES,
    UNWEIGHTED_PARAMS,
    WEIGHTED_PARAMS,
    TreeParams,
)
from txnrisk.models.dataset import TrainingData
from txnrisk.models.fraud_model import FraudModel
from txnrisk.models.layout import TrainingMatrix
from txnrisk.models.scorer import Scorer
from txnrisk.models.search import NUM_CANDIDATES, SearchResult, sample_candidates
from txnrisk.operators.sampling import CALIBRATION_FOLDS, draw
from txnrisk.session import run_concurrently

log = logging.getLogger(__name__)

# Hold out one in every N training rows for calibration.
CALIBRATION_ONE_IN = 4


def is_calibration_row(seed: int) -> Column:
    """Flag the calibration holdout. It preserves the true class ratio, which probability calibration requires."""
    return F.pmod(draw("calibration", seed), F.lit(CALIBRATION_ONE_IN)) == 0


def split_role(seed: int) -> Column:
    """Return the role of a train or test row for a calibrated model: ``fit``, ``calibration`` or ``test``."""
    return (
        F.when(F.col("split") == "test", "test")
        .when(is_calibration_row(seed), "calibration")
        .otherwise("fit")
    )


@dataclass(frozen=True)
class Trainer:
    """Fits models on a shared train/test split.

    ``trees`` overrides the default number of boosting rounds: 250 for a tuned model, which is also the limit for
    each search trial, and 100 for the others. ``partitions`` overrides the partition count derived from the row count.
    """

    MODELS = (
        "searched",
        "weighted",
        "calibrated_weighted",
        "calibrated_searched",
        "cross_calibrated",
    )

    data: TrainingData
    trees: int | None = None
    partitions: int | None = None
    candidates: int = NUM_CANDIDATES
    metric: str = "f1"

    def _model(self, *scorers: Scorer) -> FraudModel:
        return FraudModel(self.data.encoder, list(scorers))

    def _fit(
        self,
        encoded_df: DataFrame,
        estimator: TreeParams | Classifier,
        num_rows: int | None = None,
    ) -> Scorer:
        tree_params = (
            replace(estimator, trees=self.trees or estimator.trees)
            if isinstance(estimator, TreeParams)
            else None
        )
        with TrainingMatrix.of(
            encoded_df, tree_params, self.partitions, num_rows
        ) as matrix:
            return Scorer.fit(matrix, tree_params or estimator)

    @cached_property
    def search(self) -> SearchResult:
        candidates = sample_candidates(
            self.candidates, self.trees or MAX_SEARCH_TREES, self.data.seed
        )
        return SearchResult.run(
            self.data.balanced_sample, candidates, self.metric, self.partitions
        )

    @property
    def _train_rows(self) -> DataFrame:
        return self.data.encoded.filter("split = 'train'")

    def _fit_weighted(self, condition: Column) -> Scorer:
        # Count the rows before encoding so that feature vectors are built only for the fit itself.
        return self._fit(
            self._train_rows.filter(condition),
            WEIGHTED_PARAMS,
            self.data.part("train").filter(condition).count(),
        )

    def _calibrated(self, scorer: Scorer) -> FraudModel:
        return self._model(
            scorer.calibrated_on(
                self._train_rows.filter(is_calibration_row(self.data.seed))
            )
        )

    def balanced(self, params: TreeParams) -> FraudModel:
        """Fit boosted trees with the given parameters on the balanced sample."""
        return self._model(self._fit(self.data.balanced_sample, params))

    def searched(self) -> FraudModel:
        """Refit the best random search candidate on the balanced sample."""
        return self.balanced(self.search.best_params)

    def weighted(self) -> FraudModel:
        """Fit boosted trees on all training rows, upweighting the fraud class."""
        return self._model(self._fit_weighted(F.lit(True)))

    def calibrated_weighted(self) -> FraudModel:
        """Fit the production model: class-weighted trees, calibrated on held-out training rows."""
        return self._calibrated(self._fit_weighted(~is_calibration_row(self.data.seed)))

    def calibrated_searched(self) -> FraudModel:
        """Refit the best random search candidate and calibrate it on the calibration holdout."""
        train_df = self.data.balanced_sample.filter(~is_calibration_row(self.data.seed))
        return self._calibrated(self._fit(train_df, self.search.best_params))

    def calibrated_as_fitted(self, classifier: ClassificationModel) -> FraudModel:
        """Calibrate a classifier already fitted on encoded rows. Its training data should exclude the holdout."""
        return self._calibrated(Scorer(classifier))

    def cross_calibrated(
        self, estimator: TreeParams | Classifier = UNWEIGHTED_PARAMS
    ) -> FraudModel:
        """Average one model per fold of the balanced sample, each calibrated on its fold and fitted on the rest."""
        sample_df = self.data.balanced_sample
        fold_col = F.col("calibration_fold")

        def fit_fold(fold: int) -> Scorer:
            return self._fit(
                sample_df.filter(fold_col != fold), estimator
            ).calibrated_on(sample_df.filter(fold_col == fold))

        return self._model(
            *run_concurrently(
                sample_df.sparkSession, fit_fold, range(CALIBRATION_FOLDS)
            )
        )

    def model(self, name: str) -> FraudModel:
        if name not in self.MODELS:
            raise ValueError(f"unknown model {name}; choose from {list(self.MODELS)}")
        return getattr(self, name)()

    def all_models(self) -> dict[str, FraudModel]:
        """Fit all five models concurrently and return them by name.

        The two weighted models are the slowest, so they start without waiting for the hyperparameter search.
        """
        spark = self.data.encoded.sparkSession

        def fit_group(is_weighted: bool) -> dict[str, FraudModel]:
            if not is_weighted:
                log.info("The search chose %s", self.search.best_params)
            names = [
                name for name in self.MODELS if name.endswith("weighted") == is_weighted
            ]
            return dict(zip(names, run_concurrently(spark, self.model, names)))

        models = ChainMap(*run_concurrently(spark, fit_group, (True, False)))
        return {name: models[name] for name in self.MODELS}
