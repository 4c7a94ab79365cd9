"""Approximate aggregates from fixed-size mergeable sketches, computed in one scan without shuffling input rows."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These sizes give errors of about 0.02% for ranks, 0.4% for distinct counts and at most 0.03% for frequencies.
QUANTILE_SKETCH_SIZE = 16_384
DISTINCT_SKETCH_BITS = 16
MAX_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 512


def _merge_group() -> Column:
    """Return the group key for a two-stage merge, so that no task receives a sketch from every input partition."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def estimate_quantiles(
    df: DataFrame, group_col: str, probabilities: Mapping[int, float], key_col: str
) -> DataFrame:
    """Return ``value_count`` and a quantile ``estimate`` for each group and probability.

    Each estimate is one of the integer input values, ignoring nulls. ``key_col`` holds the probability's key.
    """
    grouped = df.select(group_col, "value", _merge_group()).groupBy(
        group_col, "merge_group"
    )
    merged_df = (
        grouped.agg(
            F.kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch")
        )
        .groupBy(group_col)
        .agg(F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    value_count = F.kll_sketch_get_n_bigint("sketch")
    estimates = (
        F.struct(
            F.lit(key).alias(key_col),
            value_count.alias("value_count"),
            F.when(
                value_count > 0,
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(probability)),
            ).alias("estimate"),
        )
        for key, probability in probabilities.items()
    )
    return merged_df.select(group_col, F.inline(F.array(*estimates)))


def estimate_distinct_users(
    df: DataFrame, period_col: str, group_col: str
) -> DataFrame:
    """Return ``txn_count`` and estimated distinct users per period and group, plus a rollup as period ``all``."""
    sketches_df = df.groupBy(period_col, group_col).agg(
        F.count("*").alias("txn_count"),
        F.hll_sketch_agg("user_id", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    return (
        sketches_df.withColumn(period_col, F.explode(F.array(period_col, F.lit("all"))))
        .groupBy(period_col, group_col)
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("user_estimate"),
        )
    )


def estimate_frequent_items(
    df: DataFrame, column: str, min_support: float
) -> DataFrame:
    """Return values whose estimated fraction of rows exceeds ``min_support``, with ``count_estimate`` and ``total``."""
    partial_sketches_df = (
        df.select(column, _merge_group())
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {MAX_TRACKED_ITEMS}) AS sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Unlike a global aggregate, a grouped one returns no row for empty input, which has no sketch to read.
    merged_df = partial_sketches_df.groupBy(F.col("rows") > 0).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
        F.sum("rows").alias("total"),
    )
    candidates_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / min_support)}))", "total"
    )
    frequent_df = candidates_df.filter(F.col("count") > F.col("total") * min_support)
    return frequent_df.selectExpr(
        f"item AS {column}", "count AS count_estimate", "total"
    )
