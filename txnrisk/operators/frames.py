"""Helpers for creating and reshaping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows in the JVM. Columns omitted from a row are null."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def unpivot_columns(
    columns: Mapping[str, Column], name: str = "feature", value: str = "value"
) -> Column:
    """Return a ``select`` expression that yields one name/value row per entry. The columns must share a type."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(key).alias(name), column.alias(value))
                for key, column in columns.items()
            )
        )
    )


def get_top_rows(
    df: DataFrame, sort_keys: Sequence[Column], n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows by ascending ``sort_keys``, numbered from 1. No task keeps more than ``n`` rows."""
    keyed_row = F.struct(
        *(key.alias(f"key{i}") for i, key in enumerate(sort_keys)),
        F.struct(*df.columns).alias("row"),
    )
    ranked_df = (
        df.orderBy(*sort_keys)
        .limit(n)
        .agg(F.sort_array(F.collect_list(keyed_row)).alias("ranked"))
    )
    return ranked_df.select(F.posexplode("ranked")).select(
        (F.col("pos") + 1).alias(rank_col), "col.row.*"
    )


def get_most_frequent(df: DataFrame, column: str, n: int, count_col: str) -> DataFrame:
    """Return the ``n`` most frequent values of a column, breaking ties by ascending value."""
    counts_df = df.groupBy(column).agg(F.count("*").alias(count_col))
    return get_top_rows(counts_df, [-F.col(count_col), F.col(column)], n)


def exclude_matching_names(
    names: Iterable[str], substrings: Sequence[str]
) -> list[str]:
    """Return the names that contain none of the substrings."""
    return [
        name for name in names if not any(substring in name for substring in substrings)
    ]
