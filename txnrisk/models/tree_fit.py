"""Distributed gradient boosting with the loss, split criterion and early stopping of MLlib's ``GBTClassifier``.

For each tree level, every partition aggregates its rows into histograms, a shuffle merges them, and only the best
splits are collected. Sums are exact and randomness is derived from row keys, so partitioning does not affect the trees.
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Iterable, Sequence
from contextlib import closing
from functools import cache, partial

import numpy as np
from pyspark import RDD, StorageLevel

from txnrisk.models.histograms import (
    BinnedBlock,
    NodeAssignment,
    TreeGrower,
    Histograms,
    EncodedRows,
    Tree,
    sum_histograms,
    complete_level_histograms,
)

# Stop early when a tree reduces the validation loss by less than this fraction.
VALIDATION_TOLERANCE = 0.01
# Recompute the margins from the binned rows every N trees to keep the RDD lineage short.
LINEAGE_TREES = 16
# Maximum number of partitions whose histograms are merged by a single task.
FAN_IN = 64
# Every level scans all blocks, so repeated decompression would cost more than the memory savings are worth.
UNCOMPRESSED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def fit_trees(
    rows: RDD[EncodedRows], grower: TreeGrower, validated: bool
) -> tuple[TreeGrower, list[Tree]]:
    """Fit boosted trees. Return the grower, which holds the bin edges the splits refer to, and the trees."""
    if rows.getNumPartitions() == 1:
        return rows.mapPartitions(
            lambda batches: [
                _fit_boosted_trees(
                    _SinglePartitionTrainingData(batches, grower), validated
                )
            ]
        ).collect()[0]
    with closing(_DistributedTrainingData(rows, grower)) as training_data:
        return _fit_boosted_trees(training_data, validated)


def _fit_boosted_trees(
    rows: _DistributedTrainingData | _SinglePartitionTrainingData, validated: bool
) -> tuple[TreeGrower, list[Tree]]:
    grower, trees, best_loss = rows.grower, [], np.inf
    min_split_rows = 2 * grower.params.leaf_rows(grower.size)
    for tree_index in range(grower.params.trees):
        tree, nodes = Tree(tree_index), [1]
        for level in range(grower.params.depth):
            tree = rows.deepen(tree, nodes)
            children = [
                sorted((2 * node, 2 * node + 1), key=tree.rows)
                for node in tree.splits
                if node >> level
            ]
            if not (
                nodes := [
                    smaller
                    for smaller, larger in children
                    if tree.rows(larger) >= min_split_rows
                ]
            ):
                break
        rows.advance([*trees, tree])
        if validated:
            loss = grower.mean(rows.validation_sums())
            if best_loss - loss < VALIDATION_TOLERANCE * max(loss, 0.01):
                break
            best_loss = loss
        trees.append(tree)
    return grower, trees


@cache
def _freeze_gc(_modules: int) -> None:
    """Exclude existing objects from garbage collection.

    Python workers run GC after every task, and scanning all loaded modules takes longer than computing a tree level.
    """
    gc.freeze()


def _merge_histograms(histograms_rdd: RDD[Histograms]) -> RDD[Histograms]:
    """Shuffle per-partition histograms into one partition, using tree aggregation above ``FAN_IN`` partitions."""
    while (num_partitions := histograms_rdd.getNumPartitions()) > FAN_IN:
        keyed_rdd = histograms_rdd.mapPartitionsWithIndex(
            lambda index, partition: [(index // FAN_IN, sum_histograms(partition))]
        )
        histograms_rdd = keyed_rdd.reduceByKey(
            lambda *pair: sum_histograms(pair), math.ceil(num_partitions / FAN_IN)
        ).values()
    return histograms_rdd.repartition(1)


class _DistributedTrainingData:
    """Binned rows and their margins, cached on the executors. Lost partitions are recomputed deterministically."""

    def __init__(self, rows: RDD[EncodedRows], grower: TreeGrower) -> None:
        sample_rdd = rows.map(grower.edge_rows).repartition(1)
        (self.grower,) = sample_rdd.mapPartitions(
            lambda batches: [grower.with_edges(batches)]
        ).collect()
        # Compact the blocks because transferring them to a Python worker takes longer than aggregating them.
        self.blocks = self.binned = (
            rows.mapPartitions(self.grower.bundled)
            .map(BinnedBlock.compact)
            .persist(UNCOMPRESSED_STORAGE_LEVEL)
        )
        self.cached: list[RDD] = []
        self.levels: RDD[Histograms] | None = None

    def deepen(self, tree: Tree, nodes: list[int]) -> Tree:
        grower = self.grower

        def build_histograms(blocks: Iterable[BinnedBlock]) -> list[Histograms]:
            _freeze_gc(len(sys.modules))
            return [grower.histograms(tree, nodes, blocks)]

        histograms_rdd = _merge_histograms(self.blocks.mapPartitions(build_histograms))
        # Earlier levels are re-read from their shuffle output, so they need no extra tasks and stay on the executors.
        self.levels = (
            self.levels.union(histograms_rdd) if tree.splits else histograms_rdd
        )
        levels_rdd = self.levels.coalesce(1)
        (grown_tree,) = levels_rdd.mapPartitions(
            lambda histograms: [
                grower.deepened(tree, complete_level_histograms(nodes, histograms))
            ]
        ).collect()
        while len(self.cached) > 1:
            self.cached.pop(0).unpersist()
        return grown_tree

    def advance(self, trees: Sequence[Tree]) -> None:
        source_rdd, trees_to_apply = (
            (self.blocks, trees[-1:])
            if len(trees) % LINEAGE_TREES
            else (self.binned, trees)
        )
        self.blocks = source_rdd.map(
            partial(self.grower.advanced, trees_to_apply)
        ).persist(UNCOMPRESSED_STORAGE_LEVEL)
        self.cached.append(self.blocks)

    def validation_sums(self) -> np.ndarray:
        return self.blocks.map(self.grower.validation_sums).sum()

    def close(self) -> None:
        for rdd in (*self.cached, self.binned):
            rdd.unpersist()


class _SinglePartitionTrainingData:
    """Training data in a single partition. One task grows every level, with no shuffles or additional jobs."""

    def __init__(self, batches: Iterable[EncodedRows], grower: TreeGrower) -> None:
        batches = list(batches)
        self.grower = grower.with_edges(map(grower.edge_rows, batches))
        self.blocks = list(self.grower.bundled(batches))
        self.parents: Histograms = {}
        self.descents: list[NodeAssignment] = []

    def deepen(self, tree: Tree, nodes: list[int]) -> Tree:
        parent_assignments = (
            self.descents
            if tree.splits
            else (self.grower.started(tree, block) for block in self.blocks)
        )
        self.descents = [
            self.grower.descended(tree, assignment) for assignment in parent_assignments
        ]
        histograms = self.grower.sums(tree, nodes, self.descents)
        self.parents = complete_level_histograms(
            nodes, [self.parents, histograms] if tree.splits else [histograms]
        )
        return self.grower.deepened(tree, self.parents)

    def advance(self, trees: Sequence[Tree]) -> None:
        self.blocks = [self.grower.advanced(trees[-1:], block) for block in self.blocks]

    def validation_sums(self) -> np.ndarray:
        return sum(map(self.grower.validation_sums, self.blocks))
