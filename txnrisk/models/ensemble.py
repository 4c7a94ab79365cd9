"""Array-based tree ensembles for vectorized batch scoring.

MLlib scores row by row and does a sparse vector lookup at every node, which costs far more than the comparison itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from txnrisk.models.histograms import (
    is_vector_array,
    unpack_plain_fields,
    unpack_vectors,
)
from txnrisk.sources.shipping import ship_package

# Maximum feature values per scoring chunk. Bounds memory regardless of how many features the trees split on.
RUN_NUMBERS = 2**22


class Node(NamedTuple):
    """A tree node. Rows go ``left`` if feature ``input`` is at most ``threshold``.

    Leaves have negative child IDs, and the root has ID 0.
    """

    tree: int
    id: int
    left: int
    right: int
    input: int
    threshold: float | None
    value: float


class FlatTree(NamedTuple):
    """A tree flattened in breadth-first order.

    Each left child immediately precedes its sibling, and a leaf points to itself as its right child.
    """

    inputs: np.ndarray
    thresholds: np.ndarray
    rights: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(
        cls, nodes: dict[int, Node], feature_indices: Sequence[int] | None
    ) -> FlatTree:
        queue, flat_nodes = [(nodes[0], 0)], []
        for index, (node, depth) in enumerate(queue):
            if node.left < 0:
                flat_nodes.append((0, np.nan, index, node.value))
            else:
                queue += [(nodes[node.left], depth + 1), (nodes[node.right], depth + 1)]
                flat_nodes.append(
                    (
                        feature_indices[node.input] if feature_indices else node.input,
                        node.threshold,
                        len(queue) - 1,
                        0.0,
                    )
                )
        return cls(*map(np.array, zip(*flat_nodes)), queue[-1][1])

    def outputs(
        self, matrix: np.ndarray, feature_to_slot: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return the leaf value for each of the first ``len(row_indices)`` input rows.

        ``matrix`` is indexed by (slot, input row), and ``feature_to_slot`` maps each vector index to its slot.
        """
        node_slots = feature_to_slot.take(self.inputs)
        node_offsets = node_slots * matrix.shape[1]
        flat_matrix = matrix.ravel()
        nodes = self.rights[0] - (
            matrix[node_slots[0], : len(row_indices)] <= self.thresholds[0]
        )
        for _ in range(1, self.depth):
            flat_indices = node_offsets.take(nodes)
            flat_indices += row_indices
            goes_left = flat_matrix.take(flat_indices) <= self.thresholds.take(nodes)
            nodes = self.rights.take(nodes)
            nodes -= goes_left
        return self.values.take(nodes)


class Ensemble(NamedTuple):
    """A tree ensemble. Leaf values sum to a margin if ``boosted``; otherwise they are fraud rates to be averaged."""

    trees: list[FlatTree]
    boosted: bool

    @classmethod
    def of(
        cls, nodes: Iterable[Node], feature_indices: Sequence[int] | None, boosted: bool
    ) -> Ensemble:
        """Build an ensemble from its nodes.

        ``feature_indices`` maps each node's ``input`` to a vector index. Pass ``None`` if they are the same.
        """
        nodes_by_tree = defaultdict(dict)
        for node in nodes:
            nodes_by_tree[node.tree][node.id] = node
        return cls(
            [
                FlatTree.of(nodes_by_tree[tree_id], feature_indices)
                for tree_id in sorted(nodes_by_tree)
            ],
            boosted,
        )

    def probability(self, leaf_sum: Column) -> Column:
        return (
            1 - 1 / (1 + F.exp(2 * leaf_sum))
            if self.boosted
            else leaf_sum / len(self.trees)
        )


def sum_leaf_values(
    spark: SparkSession, ensembles: Sequence[Ensemble], features: Column
) -> Column:
    """Return an array column with the sum of leaf values per ensemble, computed in a single pass.

    ``features`` may be a struct of plain fields or a vector.
    """
    ship_package(spark)
    split_features = np.unique(
        np.concatenate(
            [tree.inputs for ensemble in ensembles for tree in ensemble.trees]
        )
    )
    # Features that no tree splits on all map to the last slot of the matrix.
    feature_to_slot = np.full(split_features[-1] + 2, len(split_features))
    feature_to_slot[split_features] = np.arange(len(split_features))

    @F.arrow_udf("array<double>")
    def score_batch(batch: pa.Array) -> pa.Array:
        chunk_size = max(1, min(len(batch), RUN_NUMBERS // len(split_features)))
        leaf_sums = np.zeros((len(ensembles), len(batch)))
        matrix = np.zeros((len(split_features) + 1, chunk_size))
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            row_indices = np.arange(len(chunk))
            if is_vector_array(chunk):
                entry_rows, feature_indices, values = unpack_vectors(chunk)
            else:
                (numeric_values, feature_indices), entry_rows, values = (
                    unpack_plain_fields(chunk),
                    row_indices,
                    1.0,
                )
                matrix[
                    feature_to_slot.take(range(len(numeric_values)), mode="clip"),
                    : len(chunk),
                ] = numeric_values
            entry_coords = (
                feature_to_slot.take(feature_indices, mode="clip"),
                entry_rows,
            )
            matrix[entry_coords] = values
            for ensemble_sums, ensemble in zip(
                leaf_sums[:, start : start + chunk_size], ensembles
            ):
                for tree in ensemble.trees:
                    ensemble_sums += tree.outputs(matrix, feature_to_slot, row_indices)
            matrix[entry_coords] = 0
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * len(ensembles),
            leaf_sums.T.ravel(),
        )

    return score_batch(features)
