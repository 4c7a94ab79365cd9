"""Task-level steps of histogram-based gradient boosting: bin rows, build per-node histograms and find splits.

Rows are stored as one code per feature rather than one-hot encoded, so their cost is independent of vocabulary size.
A *cell* is a numeric feature's bin or a one-hot indicator. Node IDs start at 1, and node ``n`` has children ``2n``
and ``2n + 1``. A node's histogram holds the normal count, fraud count and weighted residual sum for each cell.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txnrisk.models.boosting import TreeParams

# Each block adds a fixed overhead per tree level, and larger blocks can bundle more features.
BATCHES_PER_BLOCK = 24
MIN_EDGE_ROWS = 10_000
MIN_GAIN = np.finfo(float).eps
# Features are bundled as long as the block has at least this many rows per distinct combination of their codes.
ROWS_PER_COMBINATION = 64
# Each fraud row adds this value to the count. It exceeds the block size, so one exact sum encodes both class counts.
FRAUD_COUNT_MULTIPLIER = 2**26
SIGNS = np.array([-1.0, 1.0])

Histograms = dict[int, np.ndarray]


def is_vector_array(entries: pa.StructArray) -> bool:
    return entries.type.get_field_index("indices") >= 0


def unpack_plain_fields(entries: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the numeric values and the active indicator indices, each with shape (fields, rows)."""
    fields = [column.to_numpy() for column in entries.flatten()]
    numeric_values, indicator_indices = (
        [array for array in fields if array.dtype.kind == kind] for kind in "fi"
    )
    return np.array(numeric_values), np.array(indicator_indices)


def unpack_vectors(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of every stored vector entry. Dense vectors have null indices."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    lengths = values.value_lengths().to_numpy()
    flat_values = values.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    feature_indices = (
        np.arange(len(flat_values)) - (np.cumsum(lengths) - lengths)[row_indices]
    )
    feature_indices[indices.is_valid().to_numpy(zero_copy_only=False)[row_indices]] = (
        indices.flatten().to_numpy()
    )
    return row_indices, feature_indices, flat_values


class EncodedRows(NamedTuple):
    """A batch of encoded rows, indexed by the last axis of each array. ``draws`` is a 64-bit random value per row."""

    numbers: np.ndarray
    indicators: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    validates: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, num_numeric: int) -> EncodedRows:
        """Parse an Arrow batch of plain fields or vectors.

        Each row must have ``num_numeric`` numeric values followed by one active indicator per categorical feature.
        """
        entries, *other_columns = batch.columns
        labels, draws, is_validation = (
            column.to_numpy(zero_copy_only=False) for column in other_columns
        )
        if is_vector_array(entries):
            row_indices, feature_indices, values = unpack_vectors(entries)
            numeric_values = np.zeros((num_numeric, len(batch)))
            is_numeric = feature_indices < num_numeric
            numeric_values[feature_indices[is_numeric], row_indices[is_numeric]] = (
                values[is_numeric]
            )
            indicator_indices = (
                feature_indices[~is_numeric & (values != 0)].reshape(len(batch), -1).T
            )
        else:
            numeric_values, indicator_indices = unpack_plain_fields(entries)
        return cls(
            numeric_values,
            _downcast_codes(indicator_indices - num_numeric),
            labels.astype(np.uint8),
            draws.view(np.uint64),
            is_validation,
        )

    @classmethod
    def joined(cls, batches: Iterable[EncodedRows]) -> EncodedRows:
        return cls(*(np.concatenate(arrays, axis=-1) for arrays in zip(*batches)))


class Split(NamedTuple):
    """A node split. Rows go right if their bin is above ``cell`` or, for an indicator, if ``cell`` is active."""

    cell: int
    gain: float


@dataclass(frozen=True)
class Tree:
    """A tree keyed by node ID.

    ``totals`` holds each node's normal count, fraud count and weighted residual sum. ``splits`` holds the split of
    each internal node.
    """

    number: int
    totals: dict[int, tuple[float, float, float]] = field(default_factory=dict)
    splits: dict[int, Split] = field(default_factory=dict)

    def rows(self, node: int) -> int:
        return int(sum(self.totals[node][:2]))


class FeatureBundle(NamedTuple):
    """Features that are aggregated together in one pass.

    ``codes`` holds each row's combination code, and ``cells`` maps (feature, combination) to a histogram cell.
    """

    codes: np.ndarray
    cells: np.ndarray
    features: tuple[int, ...]

    def joined(
        self, other: FeatureBundle, max_combinations: int
    ) -> FeatureBundle | None:
        """Merge two bundles, or return ``None`` if the result would have too many combinations."""
        self_size = self.cells.shape[1]
        other_size = other.cells.shape[1]
        if max(
            self_size, other_size
        ) > max_combinations or self_size * other_size > ROWS_PER_COMBINATION * len(
            self.codes
        ):
            return None
        pair_codes = self.codes.astype(np.intp) * other_size + other.codes
        is_used = np.zeros(self_size * other_size, bool)
        is_used[pair_codes] = True
        if len(used_pairs := np.flatnonzero(is_used)) > max_combinations:
            return None
        pair_to_code = np.empty(len(is_used), np.min_scalar_type(len(used_pairs)))
        pair_to_code[used_pairs] = np.arange(len(used_pairs))
        cells = np.vstack(
            [
                self.cells[:, used_pairs // other_size],
                other.cells[:, used_pairs % other_size],
            ]
        )
        return FeatureBundle(
            pair_to_code.take(pair_codes), cells, self.features + other.features
        )


@dataclass(frozen=True)
class BinnedBlock:
    """Binned rows and their current margins. A row's cell is the feature's offset in ``starts`` plus the row's code."""

    codes: list[np.ndarray]
    starts: list[int]
    labels: np.ndarray
    draws: np.ndarray | None
    validates: np.ndarray
    margins: np.ndarray | float = 0.0
    bundles: Sequence[FeatureBundle] = ()

    def bundled(self) -> BinnedBlock:
        """Bundle the features for aggregation, adding each to the first bundle it fits in."""
        features = (
            FeatureBundle(
                codes,
                _downcast_codes(offset + np.arange(int(codes.max()) + 1)[None]),
                (feature,),
            )
            for feature, (codes, offset) in enumerate(zip(self.codes, self.starts))
        )
        bundles: list[FeatureBundle] = []
        for feature in sorted(features, key=lambda feature: feature.cells.size):
            for index, bundle in enumerate(bundles):
                if merged := bundle.joined(
                    feature, len(self.labels) // ROWS_PER_COMBINATION
                ):
                    bundles[index] = merged
                    break
            else:
                bundles.append(feature)
        return replace(self, bundles=bundles)

    def compact(self) -> BinnedBlock:
        """Drop the per-feature codes from a bundled block, since they can be recovered from the bundles."""
        return replace(self, codes=[])

    def codes_of(self, feature: int) -> np.ndarray:
        if self.codes:
            return self.codes[feature]
        codes, cells, features = next(
            bundle for bundle in self.bundles if feature in bundle.features
        )
        if len(features) == 1:
            return codes
        return _downcast_codes(
            cells[features.index(feature)] - self.starts[feature]
        ).take(codes)


class NodeAssignment(NamedTuple):
    """The node ID of each row in a block after applying ``splits``, or 0 for rows excluded from the current tree."""

    block: BinnedBlock
    nodes: np.ndarray
    splits: Collection[int] = ()


@dataclass(frozen=True)
class TreeGrower:
    """Training steps for ``size`` rows of ``width`` features. ``edges`` holds each numeric feature's bin edges."""

    params: TreeParams
    size: int
    width: int
    edges: Sequence[np.ndarray] = ()

    @property
    def starts(self) -> list[int]:
        """The cell offset of each numeric feature, followed by the offset of the first indicator."""
        return np.cumsum([0, *(len(edges) + 1 for edges in self.edges)]).tolist()

    @property
    def cell_inputs(self) -> np.ndarray:
        """The feature vector index of each cell."""
        num_numeric = len(self.edges)
        return np.concatenate(
            [
                np.repeat(np.arange(num_numeric), np.diff(self.starts)),
                np.arange(num_numeric, self.width),
            ]
        )

    @property
    def _weights(self) -> np.ndarray:
        return np.array([self.params.normal_weight, self.params.fraud_weight], float)

    def weight(self, stats: Sequence) -> float | np.ndarray:
        return (
            stats[0] * self.params.normal_weight + stats[1] * self.params.fraud_weight
        )

    def mean(self, stats: Sequence[float]) -> float:
        return stats[2] / weight if (weight := self.weight(stats)) else 0.0

    def step(self, tree: Tree) -> float:
        return float(self.params.step_size) if tree.number else 1.0

    def edge_rows(self, rows: EncodedRows) -> EncodedRows:
        """Sample the training rows used to compute bin edges: about ``max_bins`` squared in total, as in MLlib."""
        fraction = max(self.params.max_bins**2, MIN_EDGE_ROWS) / self.size
        is_sampled = ~rows.validates & (
            _uniform(rows.draws, self.params.seed, -1) < fraction
        )
        return EncodedRows(*(array.compress(is_sampled, axis=-1) for array in rows))

    def with_edges(self, samples: Iterable[EncodedRows]) -> TreeGrower:
        rows = EncodedRows.joined(samples)
        num_bins = min(self.params.max_bins, self.size)
        return replace(
            self,
            edges=[
                self._edges(values, rows.labels, num_bins) for values in rows.numbers
            ],
        )

    def _edges(
        self, values: np.ndarray, labels: np.ndarray, num_bins: int
    ) -> np.ndarray:
        """Return weighted quantile bin edges, placed at midpoints between distinct values."""
        distinct_values, inverse = np.unique(values, return_inverse=True)
        midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
        if len(distinct_values) <= num_bins:
            return midpoints
        cum_weights = self.weight(
            [np.bincount(inverse, labels == label).cumsum() for label in (0, 1)]
        )
        edge_indices = np.arange(num_bins - 1)
        nearest = np.searchsorted(
            (cum_weights[:-1] + cum_weights[1:]) / 2,
            cum_weights[-1] / num_bins * (edge_indices + 1),
            "right",
        )
        selected = np.maximum.accumulate(nearest - edge_indices) + edge_indices
        return midpoints[selected[selected < len(midpoints)]]

    def binned(self, batches: Iterable[EncodedRows]) -> Iterator[BinnedBlock]:
        *numeric_offsets, indicator_offset = self.starts
        for rows in map(EncodedRows.joined, batched(batches, BATCHES_PER_BLOCK)):
            min_indicators = rows.indicators.min(axis=1)
            codes = [
                *map(np.searchsorted, self.edges, rows.numbers),
                *(rows.indicators - min_indicators[:, None]),
            ]
            block_offsets = [
                *numeric_offsets,
                *(
                    indicator_offset + min_index
                    for min_index in min_indicators.tolist()
                ),
            ]
            draws = rows.draws if self.params.row_share < 1 else None
            yield BinnedBlock(
                list(map(_downcast_codes, codes)),
                block_offsets,
                rows.labels,
                draws,
                rows.validates,
            )

    def bundled(self, batches: Iterable[EncodedRows]) -> Iterator[BinnedBlock]:
        return map(BinnedBlock.bundled, self.binned(batches))

    def _at_root(
        self, block: BinnedBlock, is_included: np.ndarray | bool = True
    ) -> NodeAssignment:
        return NodeAssignment(
            block,
            np.full(
                len(block.labels),
                is_included,
                np.min_scalar_type(2 << self.params.depth),
            ),
        )

    def started(self, tree: Tree, block: BinnedBlock) -> NodeAssignment:
        """Subsample the training rows for a tree and assign them to its root."""
        is_included = ~block.validates
        if block.draws is not None:
            is_included &= (
                _uniform(block.draws, self.params.seed, tree.number)
                < self.params.row_share
            )
        return self._at_root(block, is_included)

    def descended(self, tree: Tree, assignment: NodeAssignment) -> NodeAssignment:
        """Route rows through the splits that have not been applied yet."""
        block = assignment.block
        nodes = assignment.nodes.copy()
        get_codes = cache(assignment.block.codes_of)
        for node in sorted(tree.splits.keys() - assignment.splits):
            cell = tree.splits[node].cell
            feature = bisect_right(block.starts, cell) - 1
            split_code = cell - block.starts[feature]
            codes = get_codes(feature)
            in_node = nodes == node
            is_numeric_split = feature < len(self.edges) and split_code < len(
                self.edges[feature]
            )
            increments = (
                codes > split_code if is_numeric_split else codes == split_code
            ).view(np.uint8) + nodes.dtype.type(node)
            increments *= in_node.view(np.uint8)
            nodes += increments
        return NodeAssignment(block, nodes, tree.splits.keys())

    def advanced(self, trees: Sequence[Tree], block: BinnedBlock) -> BinnedBlock:
        """Return the block with the predictions of ``trees`` added to its margins."""
        margins = block.margins
        for tree in trees:
            node_values = np.zeros(max(tree.totals) + 1)
            node_values[list(tree.totals)] = [
                self.step(tree) * self.mean(stats) for stats in tree.totals.values()
            ]
            margins = margins + node_values.take(
                self.descended(tree, self._at_root(block)).nodes
            )
        return replace(block, margins=margins)

    def _summable(self, values: np.ndarray) -> np.ndarray:
        """Round off the low-order bits so that sums over all rows are exact and therefore order-independent."""
        scale = 2.0 ** (50 - math.ceil(math.log2(self.size * self._weights.max())))
        scaled = values * scale
        return np.multiply(np.rint(scaled, out=scaled), 1 / scale, out=scaled)

    def validation_sums(self, block: BinnedBlock) -> np.ndarray:
        """Return the normal count, fraud count and total weighted log loss of the validation rows."""
        row_indices = np.flatnonzero(block.validates)
        labels = block.labels.take(row_indices)
        margins = block.margins.take(row_indices)
        losses = self._summable(
            2 * np.logaddexp(0, (2 - 4.0 * labels) * margins) * self._weights[labels]
        )
        return np.append(np.bincount(labels, minlength=2), losses.sum())

    def histograms(
        self, tree: Tree, nodes: Sequence[int], blocks: Iterable[BinnedBlock]
    ) -> Histograms:
        """Route rows through a partially grown tree and build histograms for the given frontier nodes."""
        return self.sums(
            tree,
            nodes,
            (self.descended(tree, self.started(tree, block)) for block in blocks),
        )

    def sums(
        self, tree: Tree, nodes: Sequence[int], assignments: Iterable[NodeAssignment]
    ) -> Histograms:
        """Build histograms for the given nodes from rows that have already been routed through the tree."""
        histograms = np.zeros((len(nodes), 3, len(self.cell_inputs)))
        node_to_slot = np.zeros(max(nodes) + 1, np.intp)
        node_to_slot[nodes] = np.arange(len(nodes))
        for block, row_nodes, _ in assignments:
            row_indices = np.flatnonzero(
                np.any([row_nodes == node for node in nodes], axis=0)
            )
            labels = _take_rows(block.labels, row_indices).astype(np.intp)
            # The first tree fits the labels as -1 and 1; later trees fit the negative gradient of the log loss.
            residuals = (SIGNS * self._weights).take(labels)
            if tree.number:
                odds = (2 * SIGNS).take(labels)
                odds *= _take_rows(block.margins, row_indices)
                np.exp(odds, out=odds)
                odds += 1
                residuals *= np.divide(4, odds, out=odds)
            # Pack each row's residual (real) and count (imaginary) into a complex number to sum both in one step.
            packed_stats = np.array([1j, FRAUD_COUNT_MULTIPLIER * 1j]).take(labels)
            packed_stats.real = self._summable(residuals)
            row_slots = (
                node_to_slot.take(row_nodes.take(row_indices))
                if len(nodes) > 1
                else None
            )
            block_sums = _aggregate_cells(
                block,
                row_indices,
                row_slots,
                packed_stats,
                (len(nodes), histograms.shape[2]),
            )
            fraud_counts = np.floor(block_sums.imag / FRAUD_COUNT_MULTIPLIER)
            histograms += np.stack(
                [
                    block_sums.imag - fraud_counts * FRAUD_COUNT_MULTIPLIER,
                    fraud_counts,
                    block_sums.real,
                ],
                axis=1,
            )
        return dict(zip(nodes, histograms))

    def deepened(self, tree: Tree, level_histograms: Histograms) -> Tree:
        """Grow the tree by one level, choosing each node's split by variance reduction. Ties go to the first cell."""
        totals = dict(tree.totals)
        splits = dict(tree.splits)
        offsets = self.starts
        min_leaf_rows = self.params.leaf_rows(self.size)
        for node, histogram in level_histograms.items():
            node_total = histogram[:, : offsets[1]].sum(axis=1, keepdims=True)
            totals[node] = tuple(node_total[:, 0].tolist())
            prefix_sums = (
                histogram[:, start:stop].cumsum(axis=1)
                for start, stop in pairwise(offsets)
            )
            left = np.hstack([*prefix_sums, node_total - histogram[:, offsets[-1] :]])
            children = left, node_total - left
            is_valid = np.all(
                [
                    (child[0] + child[1] >= min_leaf_rows) & (self.weight(child) > 0)
                    for child in children
                ],
                axis=0,
            )
            candidates = np.flatnonzero(is_valid & self._offered(tree, node))
            left, right = (child[:, candidates] for child in children)
            weight_factors = (
                self.weight(left) * self.weight(right) / self.weight(node_total) ** 2
            )
            gains = (
                weight_factors
                * (left[2] / self.weight(left) - right[2] / self.weight(right)) ** 2
            )
            if len(candidates) and gains[best := gains.argmax()] > MIN_GAIN:
                splits[node] = Split(int(candidates[best]), float(gains[best]))
                totals[2 * node], totals[2 * node + 1] = (
                    tuple(child[:, best].tolist()) for child in (left, right)
                )
        return Tree(tree.number, totals, splits)

    def _offered(self, tree: Tree, node: int) -> np.ndarray | bool:
        """Return a mask of the cells whose features are in the node's random feature subset."""
        if self.params.feature_share == 1:
            return True
        feature_ranks = np.random.default_rng(
            [self.params.seed % 2**64, tree.number, node]
        ).permutation(self.width)
        return feature_ranks[self.cell_inputs] < math.ceil(
            self.params.feature_share * self.width
        )


def _aggregate_cells(
    block: BinnedBlock,
    rows: np.ndarray,
    slots: np.ndarray | None,
    packed_stats: np.ndarray,
    shape: tuple,
) -> np.ndarray:
    """Sum ``packed_stats`` by node slot and cell: aggregate by bundle combination, then scatter to each feature."""
    sums = np.zeros(shape, complex)
    keys = np.empty(len(rows), np.intp)
    # All bundles reuse one buffer, so each row's slot offset is computed only once.
    buffer = np.zeros(
        (shape[0], max(bundle.cells.shape[1] for bundle in block.bundles)), complex
    )
    buffer_offsets = None if slots is None else slots * buffer.shape[1]
    for codes, cells, features in block.bundles:
        keys[:] = _take_rows(codes, rows)
        if buffer_offsets is not None:
            keys += buffer_offsets
        np.add.at(buffer.ravel(), keys, packed_stats)
        bundle_sums = buffer[:, : cells.shape[1]]
        if len(features) == 1:
            start = block.starts[features[0]]
            sums[:, start : start + cells.shape[1]] += bundle_sums
        else:
            # Skip empty combinations, which are the majority in deep nodes.
            slot_indices, combinations = np.nonzero(bundle_sums.imag)
            slot_offsets = slot_indices * shape[1]
            totals = bundle_sums[slot_indices, combinations]
            for feature_cells in cells:
                np.add.at(
                    sums.ravel(),
                    slot_offsets + feature_cells.take(combinations),
                    totals,
                )
        bundle_sums[:] = 0
    return sums


def _take_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return values if len(rows) == len(values) else values.take(rows)


def sum_histograms(partials: Iterable[Histograms]) -> Histograms:
    merged: Histograms = {}
    for partial in partials:
        for node, histogram in partial.items():
            merged[node] = merged.get(node, 0) + histogram
    return merged


def complete_level_histograms(
    nodes: Sequence[int], partials: Iterable[Histograms]
) -> Histograms:
    """Return the histograms of ``nodes`` and their siblings.

    Merges the partial histograms of ``nodes`` and of earlier levels, then derives each sibling's histogram by
    subtraction from its parent.
    """
    merged = sum_histograms(partials)
    for node in sorted(merged):
        if node // 2 in merged:
            merged[node ^ 1] = merged[node // 2] - merged[node]
    return {
        node: histogram
        for node, histogram in merged.items()
        if node in nodes or node ^ 1 in nodes
    }


def _downcast_codes(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(codes, np.min_scalar_type(codes.max(initial=0)))


def _uniform(draws: np.ndarray, seed: int, turn: int) -> np.ndarray:
    """Generate a deterministic uniform value in [0, 1) for each row and ``turn`` using SplitMix64."""
    state = draws + np.uint64(((seed << 32) + turn) * 0x9E3779B97F4A7C15 % 2**64)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (state >> 11) * 2.0**-53
