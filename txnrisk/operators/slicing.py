"""Skew-resistant windows and joins for data in which a single key holds many of the rows.

A window partitioned by ``user_id`` sends all of a user's rows to one task, as does a shuffle join. ``Slicing``
range-partitions each large group into contiguous slices along its sort order, so that no task receives more
than one slice of it. Windows then run within each slice, and a summary with one row per slice propagates sums,
minimums and maximums across slices. Small groups are not split. Slice boundaries only affect load balancing:
the result is the same for any choice of boundaries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from txnrisk.session import is_broadcastable, get_shuffle_partitions
from txnrisk.sources.scratch import stage_if_large

SLICE_COLUMN = "_slice"
GLOBAL_GROUP_KEY = "_everything"

MIN_ROWS_SETTING = "spark.txnrisk.minSliceRows"
MIN_SLICE_ROWS = 50_000
# Past this limit, slices grow in size rather than in number. This bounds the sample, boundaries and summary.
MAX_SLICES = 30_000
SAMPLES_PER_SLICE = 32

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINERS = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "min": F.least,
    "max": F.greatest,
}


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``value`` over a window frame of the row's group. ``so_far`` includes the current row.

    If ``value`` is itself a window expression, ``slice_value`` must be a non-window expression that yields
    the same aggregate over each slice of a split group.
    """

    aggregate: Literal["sum", "min", "max"]
    value: Column
    over: Literal["so_far", "before", "after", "all"] = "so_far"
    slice_value: Column | None = None


def row_number_measure() -> Measure:
    """Return a measure for the 1-based row number within a group."""
    return Measure("sum", F.lit(1))


def group_size_measure() -> Measure:
    return Measure("sum", F.lit(1), "all")


def add_global_group_key(df: DataFrame, column: str) -> DataFrame:
    """Add the ``GLOBAL_GROUP_KEY`` column, so that the whole table can be sliced as a single group.

    The key is derived from an arbitrary column because the optimizer removes constant keys.
    """
    return df.withColumn(GLOBAL_GROUP_KEY, F.hash(column) % 1)


@dataclass(frozen=True)
class Slicing:
    """A range partitioning of the ``by`` groups, sorted ascending by ``order``, which is unique within a group.

    ``number`` adds each row's slice ID, and ``repeat`` replicates a row to every slice of its group.
    ``has_piles`` indicates that ``order`` is in fact heavily duplicated: some tied rows fill at least one slice.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: Column | None = None
    number: Callable[[DataFrame], DataFrame] = lambda df: df
    repeat: Callable[[DataFrame], DataFrame] = lambda df: df
    has_piles: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        min_rows: int | None = None,
        rows: int | None = None,
    ) -> Slicing:
        """Sample ``df`` to find the large groups and their slice boundaries. ``df`` should be cheap to scan.

        ``min_rows`` overrides the session's minimum slice size, which is useful for unusually wide rows.
        ``rows`` is the row count of ``df``, if already known.
        """
        boundaries = (
            []
            if is_broadcastable(df)
            else _sample_boundaries(df.select(_group_hash(by), *order), min_rows, rows)
        )
        return cls._cut_at(boundaries, df, by, order)

    @classmethod
    def of_draws(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        group_sizes: DataFrame,
    ) -> Slicing:
        """Evenly split groups ordered by a 64-bit hash, using ``rows`` from ``group_sizes`` instead of a sample."""
        boundaries = []
        if not is_broadcastable(df):
            rows_per_slice = _get_rows_per_slice(
                df.sparkSession, group_sizes.agg(F.sum("rows")).first()[0] or 0
            )
            # The collect is bounded: fewer than MAX_SLICES groups can be larger than one slice.
            for group, row_count in (
                group_sizes.filter(F.col("rows") > rows_per_slice)
                .select(_group_hash(by), "rows")
                .collect()
            ):
                num_slices = math.ceil(row_count / rows_per_slice)
                boundaries += [
                    (group, 2**64 * i // num_slices - 2**63)
                    for i in range(1, num_slices)
                ]
        return cls._cut_at(
            [
                {"_group": group, order[0]: hash_value}
                for group, hash_value in sorted(boundaries)
            ],
            df,
            by,
            order,
        )

    @classmethod
    def _cut_at(
        cls,
        boundaries: list[dict],
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
    ) -> Slicing:
        if not boundaries:
            return cls(tuple(by), tuple(order))
        sort_keys = [_group_hash(by), *order]
        levels = _build_search_tree(boundaries, df.select(*sort_keys).schema)
        group_hashes = ", ".join(
            sorted({f"{boundary['_group']}L" for boundary in boundaries})
        )
        is_split = F.expr(f"{_group_hash_sql(by)} IN ({group_hashes})")

        def add_slice_id(rows: DataFrame) -> DataFrame:
            rows = rows.withColumn("_place", F.when(is_split, F.struct(*sort_keys)))
            return _add_boundary_count(
                rows, SLICE_COLUMN, levels, lambda boundary: boundary < F.col("_place")
            ).drop("_place")

        def replicate_per_slice(rows: DataFrame) -> DataFrame:
            ranges_df = rows.withColumn("_group", F.when(is_split, _group_hash(by)))
            ranges_df = _add_boundary_count(
                ranges_df,
                "_first",
                levels,
                lambda boundary: boundary["_group"] < F.col("_group"),
            )
            ranges_df = _add_boundary_count(
                ranges_df,
                "_last",
                levels,
                lambda boundary: boundary["_group"] <= F.col("_group"),
            )
            return ranges_df.select(
                *rows.columns,
                F.explode(F.sequence("_first", "_last")).alias(SLICE_COLUMN),
            )

        return cls(
            tuple(by),
            tuple(order),
            is_split,
            add_slice_id,
            replicate_per_slice,
            any(a == b for a, b in pairwise(boundaries)),
        )

    @classmethod
    def of_hashes(
        cls, spark: SparkSession, by: Sequence[str], order: Sequence[str]
    ) -> Slicing:
        """Split a small, fixed number of groups ordered by a 64-bit hash, without scanning the data."""
        bits = min(2 * get_shuffle_partitions(spark), MAX_SLICES // 2).bit_length()
        slice_ids = F.sequence(F.lit(-(2 ** (bits - 1))), F.lit(2 ** (bits - 1) - 1))
        return cls(
            tuple(by),
            tuple(order),
            F.lit(True),
            number=lambda rows: rows.withColumn(
                SLICE_COLUMN, F.shiftright(order[0], 64 - bits)
            ),
            repeat=lambda rows: rows.withColumn(SLICE_COLUMN, F.explode(slice_ids)),
        )

    @property
    def has_cuts(self) -> bool:
        return self.is_cut is not None

    @property
    def keys(self) -> list[str]:
        return [*self.by, SLICE_COLUMN] if self.has_cuts else list(self.by)

    def _joined(
        self, sliced_df: DataFrame, dimension: DataFrame, how: str
    ) -> DataFrame:
        if is_broadcastable(dimension):
            return sliced_df.join(F.broadcast(dimension), list(self.by), how)
        return sliced_df.join(self.repeat(dimension), self.keys, how)

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return an ordered window partitioned by slice and by any ``extra_keys``."""
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def join(self, df: DataFrame, dimension: DataFrame, how: str = "left") -> DataFrame:
        """Join a dimension with one row per group, broadcasting it if small and replicating it per slice otherwise."""
        return self._joined(self.number(df), dimension, how).drop(SLICE_COLUMN)

    def join_distinct(
        self, df: DataFrame, dimension: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Deduplicate ``df`` and ``join`` it. Duplicates land in the same slice, so both steps share one shuffle.

        An extra shuffle deduplicates up front only when duplicates would overflow their slice.
        """
        sliced_df = self.number(df.distinct() if self.has_piles else df)
        return self._joined(
            sliced_df.repartition(*self.keys).distinct(), dimension, how
        ).drop(SLICE_COLUMN)

    def measure(
        self,
        df: DataFrame,
        dimension: DataFrame | None = None,
        preaggregated_df: DataFrame | None = None,
        /,
        **measures: Measure,
    ) -> DataFrame:
        """Add one column per measure and left-join ``dimension``, using a single shuffle of ``df``.

        ``preaggregated_df`` avoids a second scan. It is a small table that must yield the same aggregates
        as ``df`` for each slice of a split group.
        """
        sliced_df = df if SLICE_COLUMN in df.columns else self.number(df)
        result_df = sliced_df.repartition(*self.keys).withColumns(
            {
                name: _AGGREGATES[measure.aggregate](measure.value).over(
                    _build_window_spec(measure.over, self.keys, self.order)
                )
                for name, measure in measures.items()
            }
        )
        if self.has_cuts:
            result_df = self._carry_across_slices(
                result_df,
                (
                    sliced_df.filter(self.is_cut)
                    if preaggregated_df is None
                    else preaggregated_df
                ),
                measures,
            )
        if dimension is not None:
            result_df = self._joined(result_df, dimension, "left")
        return result_df.drop(SLICE_COLUMN)

    def _carry_across_slices(
        self, rows: DataFrame, split_groups_df: DataFrame, measures: dict[str, Measure]
    ) -> DataFrame:
        """Merge each partial, per-slice measure with the aggregates of the group's other slices."""
        slice_aggs = []
        cross_slice_aggs = []
        merged_cols = {}
        for name, measure in measures.items():
            agg_fn = _AGGREGATES[measure.aggregate]
            carry_col = f"_carried_{name}"
            value = (
                measure.value if measure.slice_value is None else measure.slice_value
            )
            cross_slice_window = _build_window_spec(
                "before" if measure.over == "so_far" else measure.over,
                self.by,
                [SLICE_COLUMN],
            )
            combine = (
                F.coalesce if measure.over == "all" else _COMBINERS[measure.aggregate]
            )
            slice_aggs.append(agg_fn(value).alias(name))
            cross_slice_aggs.append(
                agg_fn(name).over(cross_slice_window).alias(carry_col)
            )
            merged_cols[name] = combine(F.col(carry_col), F.col(name))
        aliased_keys = [F.col(key).alias(f"_carried_{key}") for key in self.keys]
        summary_df = stage_if_large(
            split_groups_df.groupBy(*self.keys)
            .agg(*slice_aggs)
            .select(*aliased_keys, *cross_slice_aggs)
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_carried_{key}")) for key in self.keys
        ]
        # The summary has at most two rows per boundary, so MAX_SLICES bounds the broadcast size.
        return (
            rows.join(F.broadcast(summary_df), join_condition, "left")
            .withColumns(merged_cols)
            .drop(*summary_df.columns)
        )


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = ("id",),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to a dimension with one row per key.

    A small dimension is broadcast. Otherwise, hot keys are spread across tasks by ``spread_by``. Pass
    ``sample_from`` to detect hot keys in a DataFrame that has the same keys but is cheaper to scan than ``facts``.
    """
    if is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    slicing = Slicing.of(facts if sample_from is None else sample_from, on, spread_by)
    return slicing.join(facts, dimension, how)


def skew_join_distinct(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Like ``skew_join``, but drop exact duplicates from ``facts`` to handle at-least-once delivery."""
    if is_broadcastable(dimension):
        return facts.distinct().join(F.broadcast(dimension), list(on), how)
    return Slicing.of(facts, on, spread_by).join_distinct(facts, dimension, how)


def _build_window_spec(
    over: str, keys: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*keys)
    if over == "all":
        return window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    # Spark recomputes an unbounded-following frame for every row, so "after" uses a preceding frame in reverse order.
    direction = F.desc if over == "after" else F.asc
    frame_end = Window.currentRow if over == "so_far" else -1
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, frame_end
    )


def _group_hash_sql(by: Sequence[str]) -> str:
    """Return SQL for the hash that identifies a group. Collisions are harmless: the groups just share boundaries."""
    return f"xxhash64({', '.join(by)})"


def _group_hash(by: Sequence[str]) -> Column:
    return F.expr(_group_hash_sql(by)).alias("_group")


def _get_rows_per_slice(
    spark: SparkSession, rows: int, min_rows: int | None = None
) -> int:
    return max(
        min_rows or int(spark.conf.get(MIN_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        math.ceil(rows / MAX_SLICES),
    )


def _sample_boundaries(
    sort_keys_df: DataFrame, min_rows: int | None, rows: int | None
) -> list[dict]:
    """Return sorted boundary rows, sampled about one slice apart within each ``_group``. Small groups get none."""
    rows = sort_keys_df.count() if rows is None else rows
    rows_per_slice = _get_rows_per_slice(sort_keys_df.sparkSession, rows, min_rows)
    if rows <= 2 * rows_per_slice:
        return []
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    rank = F.row_number().over(
        Window.partitionBy("_group").orderBy(*sort_keys_df.columns[1:])
    )
    boundaries_df = (
        sort_keys_df.sample(stride / rows_per_slice, seed=0)
        .withColumn("_rank", rank)
        .filter(F.col("_rank") % stride == 0)
    )
    sorted_boundaries = F.sort_array(F.collect_list(F.struct(*sort_keys_df.columns)))
    return json.loads(
        boundaries_df.agg(F.to_json(sorted_boundaries, _LOSSLESS_JSON_OPTIONS)).first()[
            0
        ]
    )


def _build_search_tree(boundaries: list[dict], schema: StructType) -> list[Column]:
    """Arrange the boundaries as a balanced binary search tree, with one constant array per level."""
    steps = (2**bit for bit in reversed(range(len(boundaries).bit_length())))
    levels = (json.dumps(boundaries[step - 1 :: 2 * step]) for step in steps)
    return [
        F.from_json(F.lit(level), ArrayType(schema), _LOSSLESS_JSON_OPTIONS)
        for level in levels
    ]


def _add_boundary_count(
    df: DataFrame,
    output_col: str,
    levels: list[Column],
    precedes_row: Callable[[Column], Column],
) -> DataFrame:
    """Add the number of boundaries preceding each row. One projection per level keeps the binary search in codegen."""
    df = df.withColumn(output_col, F.lit(0))
    node = F.col(output_col)
    for level in levels:
        df = df.withColumn(
            output_col,
            node * 2 + F.when(precedes_row(F.get(level, node)), 1).otherwise(0),
        )
    # Exploding a one-element array stops the optimizer from inlining the projections into 2^levels terms.
    return df.withColumn(output_col, F.explode(F.array(node)))
