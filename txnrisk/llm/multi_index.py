"""Codebooks for an inverted multi-index, which quantises each half of a unit vector independently.

A cell is a pair of centroids, one for each half, so K centroids per half give K * K cells. The squared distance
from a vector to a cell is the sum of the squared distances of its halves.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 15
_TUNING_QUERIES = 400


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, omitting the point's squared norm as it does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first ``k`` of the shuffled points. Empty clusters keep their centroid."""
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        membership = (
            _squared_distances(points, centroids).argmin(axis=1)
            == np.arange(k)[:, None]
        )
        non_empty = membership.any(axis=1)
        centroids[non_empty] = (
            membership[non_empty]
            @ points
            / membership[non_empty].sum(axis=1, keepdims=True)
        )
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """The centroids for the first and second halves of the vectors."""

    halves: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, vectors: np.ndarray, max_centroids: int) -> Codebooks:
        """Train on shuffled unit vectors, capping the number of cells at roughly the number of vectors."""
        num_centroids = min(max_centroids, math.ceil(math.sqrt(len(vectors))))
        return cls(
            tuple(
                _kmeans(half, num_centroids)
                for half in np.array_split(vectors, 2, axis=1)
            )
        )

    @property
    def centroids(self) -> int:
        return len(self.halves[0])

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _squared_distances(*pair)
            for pair in zip(np.array_split(vectors, 2, axis=-1), self.halves)
        ]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each unit vector."""
        first_codes, second_codes = (
            distances.argmin(axis=1) for distances in self._distances(vectors)
        )
        return first_codes * self.centroids + second_codes

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in order of increasing distance from the query (multi-sequence algorithm).

        Both codebooks are sorted by distance. A heap holds the frontier of the grid of rank pairs: a pair is
        pushed when its left neighbour is popped or, in the first column, when the pair above it is popped.
        """
        distances = self._distances(query)
        row_codes, column_codes = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        num_centroids = self.centroids
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield row_codes[row] * num_centroids + column_codes[column]
            if column + 1 < num_centroids:
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < num_centroids:
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )

    def nearest_cells(
        self, query: np.ndarray, cell_sizes: list[int], num_entries: int
    ) -> list[int]:
        """Collect the nearest non-empty cells until they hold at least ``num_entries``. Cells are never split."""
        selected_cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                selected_cells.append(cell)
                if (num_entries := num_entries - cell_sizes[cell]) <= 0:
                    break
        return selected_cells

    def share_for_recall(
        self, vectors: np.ndarray, num_neighbours: int, recall: float
    ) -> float:
        """Estimate the fraction of the vectors a traversal must scan to reach ``recall`` on their exact neighbours.

        Neighbours are closer in the full table than in a sample of it, so the estimate is conservative.
        """
        cells, scan_fractions = self.cells(vectors), []
        for query in vectors[:_TUNING_QUERIES]:
            distances = np.add.outer(*self._distances(query)).ravel()[cells]
            neighbours = np.argsort(-(vectors @ query))[1 : num_neighbours + 1]
            scan_fractions.extend(
                (distances <= distances[neighbours, None]).mean(axis=1)
            )
        return float(np.quantile(scan_fractions, recall)) if scan_fractions else 1.0
