"""Scalable exact quantiles.

Spark's ``median`` and ``percentile`` hold all distinct values of a group in one task. This module counts
each value first, then computes cumulative counts across slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.slicing import (
    GLOBAL_GROUP_KEY,
    Measure,
    Slicing,
    add_global_group_key,
)
from txnrisk.sources.scratch import stage_if_large


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return ``value_count``, ``min_value``, one quantile column per probability, and ``max_value`` for each group.

    Reads the ``value`` column, ignoring nulls. ``weight`` names an optional frequency weight column. Quantile
    p lies at index p(n - 1) of the n sorted values, interpolated linearly between adjacent values.
    """
    frequency = F.sum(F.col(weight) if weight else F.lit(1)).alias("times")
    counts_df = stage_if_large(
        df.filter("value IS NOT NULL").groupBy(*group_cols, "value").agg(frequency)
    )
    cumulative_df = Slicing.of(counts_df, group_cols, ["value"]).measure(
        counts_df,
        through=Measure("sum", F.col("times")),
        value_count=Measure("sum", F.col("times"), "all"),
    )

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("through") > index, F.col("value"))).cast("double")

    def quantile(probability: float) -> Column:
        index = (F.col("value_count") - 1) * probability
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * (index - F.floor(index))

    return cumulative_df.groupBy(*group_cols, "value_count").agg(
        F.min("value").alias("min_value"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
        F.max("value").alias("max_value"),
    )


def exact_median(df: DataFrame, column: str, weight: str | None = None) -> float | None:
    """Return the median of a column's non-null values, or None if there are none."""
    values_df = add_global_group_key(df.withColumn("value", F.col(column)), "value")
    row = exact_quantiles(
        values_df, [GLOBAL_GROUP_KEY], {"median": 0.5}, weight
    ).first()
    return row["median"] if row else None
