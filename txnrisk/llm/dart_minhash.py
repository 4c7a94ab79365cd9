"""DartMinHash (Christiani, 2020): weighted MinHash signatures in time that scales with set size.

Each element seeds pseudorandom points ("darts") in a weight-by-rank plane. A dart hits a set if it falls within
the weight of its element. Each dart is hashed to one signature bucket, which keeps the hit with the lowest rank.
Two signatures then agree in a bucket with probability equal to the weighted Jaccard similarity of their sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txnrisk.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedWords,
    boundaries,
    enumerate_runs,
    hash_strings,
    mix64,
    count_distinct_per_run,
)

_EMPTY_BUCKET = np.iinfo(np.uint64).max
# Inverse CDF lookup table for Poisson(1): maps 16 random bits to a dart count.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)]),
    np.arange(2**16) + 0.5,
)
# Regions processed per block: small enough to fit in the CPU cache regardless of set size.
_BLOCK_SIZE = 1 << 14
_COLUMNS = 1 << 12


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty sets stored as flat arrays: ``elements`` sorted per set, positive ``weights``, and set ``sizes``."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> WeightedSets:
        """Build each text's set of ``width``-word shingles, weighted by count. A shorter text yields one shingle."""
        words = TokenizedWords.of(texts)
        # Zero-pad between texts so that a short text's shingle does not extend into the next text.
        text_ids, _ = enumerate_runs(words.counts)
        padded = np.zeros(len(text_ids) + width * len(texts), np.uint64)
        padded[np.arange(len(text_ids)) + width * text_ids] = hash_strings(
            words.distinct
        )[words.ids]
        hashes = padded[:-width].copy()
        for offset in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes += padded[offset : offset - width]
        counts = np.maximum(words.counts - width + 1, 1)
        text_ids, positions = enumerate_runs(counts)
        return cls(
            *count_distinct_per_run(
                hashes[boundaries(words.counts + width)[text_ids] + positions], counts
            )
        )

    def similarities(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity of each pair of set indices."""
        elements, weights = (
            np.split(values, np.cumsum(self.sizes))
            for values in (self.elements, self.weights)
        )

        def weighted_jaccard(a: int, b: int) -> float:
            _, idx_a, idx_b = np.intersect1d(
                elements[a], elements[b], assume_unique=True, return_indices=True
            )
            intersection = np.minimum(weights[a][idx_a], weights[b][idx_b]).sum()
            return intersection / (weights[a].sum() + weights[b].sum() - intersection)

        return np.fromiter(map(weighted_jaccard, left_ids, right_ids), float)

    def similarity_matrix(self) -> np.ndarray:
        """Return all-pairs ``similarities`` for integer weights, using one indicator feature per unit of weight."""
        entries, occurrences = enumerate_runs(self.weights)
        set_ids = enumerate_runs(self.sizes)[0][entries]
        features = self.elements[entries] + occurrences.view(np.uint64)
        _, feature_ids, set_counts = np.unique(
            features, return_inverse=True, return_counts=True
        )
        # Skip features that occur in only one set, since they contribute to no intersection.
        columns = np.where(set_counts > 1, np.cumsum(set_counts > 1) - 1, -1)[
            feature_ids
        ]
        intersections = np.zeros((len(self.sizes),) * 2)
        for start in range(0, columns.max() + 1, _COLUMNS):
            indicators = np.zeros(
                (len(self.sizes), min(_COLUMNS, columns.max() + 1 - start)), np.float32
            )
            in_block = (columns >= start) & (columns < start + _COLUMNS)
            indicators[set_ids[in_block], columns[in_block] - start] = 1
            intersections += indicators @ indicators.T
        totals = np.bincount(set_ids)
        np.fill_diagonal(intersections, totals)
        return intersections / (np.add.outer(totals, totals) - intersections)

    def signatures(self, length: int) -> np.ndarray:
        """Return one signature of ``length`` buckets per set.

        The rank limit is chosen so that enough darts are expected to hit to fill every bucket. The few sets that
        still have an empty bucket are retried with the limit doubled.
        """
        set_ids, _ = enumerate_runs(self.sizes)
        rank_limits = (
            length * (math.log(length) + 2) / np.bincount(set_ids, self.weights)
        )
        min_darts = np.full((len(self.sizes), length), _EMPTY_BUCKET)
        pending = np.arange(len(set_ids))
        while len(pending):
            block_ids = (
                np.cumsum(
                    1 + rank_limits[set_ids[pending]] * self.weights[pending]
                ).astype(np.int64)
                // _BLOCK_SIZE
            )
            for block in np.split(pending, np.flatnonzero(np.diff(block_ids)) + 1):
                hit_indices, darts = _throw_darts(
                    self.elements[block],
                    self.weights[block],
                    rank_limits[set_ids[block]],
                )
                buckets = ((darts & 0xFFFFFFFF) * length >> 32).view(np.int64)
                np.minimum.at(
                    min_darts.ravel(),
                    (set_ids[block] * length)[hit_indices] + buckets,
                    darts,
                )
            pending = np.flatnonzero((min_darts == _EMPTY_BUCKET).any(axis=1)[set_ids])
            rank_limits = 2 * rank_limits
        return min_darts


def _throw_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element index and packed rank and id of every dart within its element's weight and rank limit.

    Level ``n`` covers the weights from ``2**n - 1`` to ``2**(n + 1) - 1``. It is split along the rank axis into
    regions of area 1, and a region's hash determines its dart count and dart positions.
    """
    element_indices, levels = enumerate_runs(
        np.ceil(np.log2(weights + 1)).astype(np.int64)
    )
    heights = (1 << levels).astype(float)
    spans = rank_limits[element_indices] * heights
    fill_ratios = (weights[element_indices] + 1) / heights - 1
    region_levels, region_offsets = enumerate_runs(np.ceil(spans).astype(np.int64))
    region_hashes = mix64(
        mix64(elements[element_indices] + levels.view(np.uint64))[region_levels]
        + region_offsets.view(np.uint64)
    )

    dart_regions, dart_offsets = enumerate_runs(
        _POISSON_TABLE[(region_hashes >> 48).view(np.int64)]
    )
    darts = mix64(region_hashes[dart_regions] + dart_offsets.view(np.uint64))
    dart_levels = region_levels[dart_regions]
    scaled_ranks = region_offsets[dart_regions] + (darts >> 32).view(np.int64) / 2**32
    is_hit = (scaled_ranks <= spans[dart_levels]) & (
        (darts & 0xFFFFFFFF).view(np.int64) / 2**32 < fill_ratios[dart_levels]
    )
    hits = np.flatnonzero(is_hit)
    ranks = (
        (scaled_ranks[hits] / heights[dart_levels[hits]])
        .astype(np.float32)
        .view(np.uint32)
    )
    return (
        element_indices[dart_levels[hits]],
        ranks.astype(np.uint64) << 32 | mix64(darts[hits]) >> 32,
    )
