"""Hyperparameters for gradient-boosted trees, and their effective values for a given training set size."""

from __future__ import annotations

import math
from dataclasses import dataclass

NUM_TREES = 100
MAX_SEARCH_TREES = 250


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for one training run.

    If ``full_rows`` is set, ``min_leaf_rows`` applies to trees trained on at least that many rows, and is scaled
    down proportionally for trees trained on fewer.
    """

    trees: int = NUM_TREES
    step_size: float = 0.1
    max_leaves: int = 31
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    full_rows: int | None = None
    max_bins: int = 255
    fraud_weight: float = 1.0
    normal_weight: float = 1.0
    seed: int = 5

    @property
    def depth(self) -> int:
        """The depth whose leaf count is closest to ``max_leaves``, since trees grow level-wise."""
        return round(math.log2(self.max_leaves))

    def leaf_rows(self, num_rows: int) -> int:
        """Return the minimum leaf size for ``num_rows`` training rows, of which each tree samples ``row_share``."""
        scale = (
            min(1.0, num_rows * self.row_share / self.full_rows)
            if self.full_rows
            else 1.0
        )
        return max(1, round(self.min_leaf_rows * scale))

    def rarest_useful_indicator(self, num_rows: int) -> int:
        """Return the row count below which an indicator feature can be dropped without changing any tree.

        Returns 0 with feature subsampling, because the random sample depends on the number of features.
        """
        return self.leaf_rows(num_rows) if self.feature_share == 1 else 0


# Presets for class weighting (in place of undersampling) and for the unweighted trees used in cross-calibration.
WEIGHTED_PARAMS = TreeParams(fraud_weight=0.9, normal_weight=0.3, seed=12)
UNWEIGHTED_PARAMS = TreeParams(seed=10)
