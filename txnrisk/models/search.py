"""Random search over tree hyperparameters, evaluated with stratified cross-validation."""

from __future__ import annotations

import random
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.risk import predict
from txnrisk.models.boosting import TreeParams
from txnrisk.models.layout import VALIDATION_COLUMN, TrainingMatrix
from txnrisk.models.scorer import Scorer, with_outputs
from txnrisk.operators.frames import create_literal_df
from txnrisk.operators.sampling import SEED, TUNING_FOLDS, draw
from txnrisk.session import run_concurrently

NUM_CANDIDATES = 40
# Hold out one in every N training rows of a trial for early stopping.
VALIDATION_ONE_IN = 8

# Search space. All bounds are inclusive.
MAX_LEAVES_RANGE = (6, 49)
ROW_SHARE_RANGE = (0.2, 1.0)
FEATURE_SHARE_RANGE = (0.4, 1.0)
MIN_LEAF_ROWS_RANGE = (100, 2999)
MAX_BINS_RANGE = (150, 399)
FRAUD_WEIGHT_RANGE = (2, 89)
# The leaf size range assumes trees are trained on at least this many rows.
FULL_SCALE_ROWS = 20_000

# Evaluation metrics for binary predictions. F1 is computed for the fraud class.
METRICS = {
    "f1": lambda label, prediction: F.try_divide(
        2 * F.sum(label * prediction), F.sum(label + prediction)
    ),
    "accuracy": lambda label, prediction: F.avg((label == prediction).cast("int")),
}

_REPORT_SCHEMA = (
    "candidate int, max_leaves int, row_share double, feature_share double, min_leaf_rows int, max_bins int, "
    "fraud_weight int, l1_penalty double, l2_penalty double, mean double, is_best boolean, balanced_rows bigint"
)


def sample_candidates(
    num_candidates: int, trees: int, seed: int = SEED
) -> list[TreeParams]:
    rng = random.Random(seed)
    return [
        TreeParams(
            trees=trees,
            max_leaves=rng.randint(*MAX_LEAVES_RANGE),
            row_share=rng.uniform(*ROW_SHARE_RANGE),
            feature_share=rng.uniform(*FEATURE_SHARE_RANGE),
            min_leaf_rows=rng.randint(*MIN_LEAF_ROWS_RANGE),
            full_rows=FULL_SCALE_ROWS,
            max_bins=rng.randint(*MAX_BINS_RANGE),
            fraud_weight=rng.randint(*FRAUD_WEIGHT_RANGE),
        )
        for _ in range(num_candidates)
    ]


@dataclass(frozen=True)
class SearchResult:
    """The sampled candidates, their mean ``metric`` across the held-out folds, and the sample's row count."""

    candidates: list[TreeParams]
    metric: str
    means: list[float]
    rows: int

    @classmethod
    def run(
        cls,
        sample_df: DataFrame,
        candidates: list[TreeParams],
        metric: str = "f1",
        partitions: int | None = None,
    ) -> SearchResult:
        """Cross-validate each candidate over ``tuning_fold``, boosting until early stopping or the tree limit.

        Each fold's training matrix is shared by all candidates, which are then evaluated on the fold in one pass.
        """
        if not candidates or metric not in METRICS:
            raise ValueError(
                f"a search needs at least one candidate, and a metric among {list(METRICS)}"
            )
        spark = sample_df.sparkSession
        fold_col = F.col("tuning_fold")
        folds = range(TUNING_FOLDS)
        with ExitStack() as stack:
            train_dfs = run_concurrently(
                spark,
                lambda fold: _with_validation(sample_df.filter(fold_col != fold)),
                folds,
            )
            matrices = [
                stack.enter_context(TrainingMatrix.of(df, partitions=partitions))
                for df in train_dfs
            ]
            all_single_partition = all(
                matrix.packed.partitions == 1 for matrix in matrices
            )
            trials = product(candidates, matrices)
            scorers = run_concurrently(
                spark,
                lambda trial: Scorer.fit(trial[1], trial[0]),
                trials,
                all_single_partition,
            )

        def evaluate_fold(fold: int) -> list[float]:
            return _evaluate_scorers(
                scorers[fold::TUNING_FOLDS], sample_df.filter(fold_col == fold), metric
            )

        means = [
            fmean(fold_metrics)
            for fold_metrics in zip(*run_concurrently(spark, evaluate_fold, folds))
        ]
        return cls(candidates, metric, means, sample_df.count())

    @property
    def best_index(self) -> int:
        """The index of the candidate with the highest mean metric. Ties go to the first candidate."""
        return self.means.index(max(self.means))

    @property
    def best_params(self) -> TreeParams:
        return self.candidates[self.best_index]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate. MLlib trees have no L1/L2 leaf penalties, so those columns are null."""
        records = (
            asdict(params)
            | {
                "candidate": index + 1,
                "mean": mean,
                "is_best": index == self.best_index,
                "balanced_rows": self.rows,
            }
            for index, (params, mean) in enumerate(zip(self.candidates, self.means))
        )
        return create_literal_df(spark, records, _REPORT_SCHEMA).withColumnRenamed(
            "mean", f"mean_{self.metric}"
        )


def _with_validation(df: DataFrame) -> DataFrame:
    """Flag validation rows for early stopping. If there are too few rows to split, use them all in both sets."""
    flagged_df = df.withColumn(
        VALIDATION_COLUMN, F.pmod(draw("validation"), F.lit(VALIDATION_ONE_IN)) == 0
    )
    if flagged_df.select(VALIDATION_COLUMN).distinct().count() == 2:
        return flagged_df
    return df.withColumn(VALIDATION_COLUMN, F.explode(F.lit([False, True])))


def _evaluate_scorers(
    scorers: list[Scorer], holdout_df: DataFrame, metric: str
) -> list[float]:
    """Return the metric for each scorer, or 0 where it is undefined."""
    score_cols = [f"score_{index}" for index in range(len(scorers))]
    scored_df = with_outputs(
        holdout_df.select("label", "features"), dict(zip(score_cols, scorers))
    )
    results = scored_df.agg(
        *(METRICS[metric](F.col("label"), predict(name)) for name in score_cols)
    ).first()
    return [result or 0.0 for result in results]
