"""Infer column names and types of landed CSV files from all their records, without a predefined schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.csv_text import (
    VALUE_PATTERNS,
    full_match,
    parse_value,
    split_fields,
)

_COLUMN_KEY = ("batch_id", "table_name", "width", "ordinal")


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per field. ``width`` is the line's field count, or null if its quoting is malformed."""
    split_df = lines.select(
        "batch_id", "table_name", split_fields(F.col("line")).alias("fields")
    )
    fields_df = split_df.select(
        "batch_id",
        "table_name",
        F.array_size("fields").alias("width"),
        F.posexplode_outer("fields"),
    )
    return fields_df.withColumns(
        {"ordinal": F.col("pos") + 1, "text": F.col("col")}
    ).select(*_COLUMN_KEY, "text")


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return one row per file and header column, with the narrowest type that fits all its values.

    Records are aggregated by field count before the join to their header. This excludes records with the
    wrong field count without sending a whole file to one task.
    """
    text = F.col("text")
    numeric_type = F.when(F.isnull(parse_value(text, "bigint")), "double").otherwise(
        "bigint"
    )
    value_type = (
        F.when(F.coalesce(text, F.lit("")) == "", None)
        .when(full_match(text, VALUE_PATTERNS["double"]), numeric_type)
        .when(F.lower(text).isin("true", "false"), "boolean")
        .otherwise("string")
    )
    type_counts_df = (
        _explode_fields(lines.filter("line_no > 1"))
        .groupBy(*_COLUMN_KEY, value_type.alias("kind"))
        .count()
    )
    headers_df = (
        _explode_fields(lines.filter("line_no = 1"))
        .filter("width IS NOT NULL")
        .withColumnRenamed("text", "column_name")
    )

    def all_types_in(*type_names: str) -> Column:
        return F.bool_and(F.col("kind").isin(*type_names))

    def count_values(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return (
        headers_df.join(type_counts_df, list(_COLUMN_KEY), "left")
        .groupBy("batch_id", "table_name", "ordinal", "column_name")
        .agg(
            F.when(all_types_in("bigint"), "bigint")
            .when(all_types_in("bigint", "double"), "double")
            .when(all_types_in("boolean"), "boolean")
            .otherwise("string")
            .alias("inferred_type"),
            count_values(F.isnotnull("kind")).alias("present_values"),
            count_values(F.isnull("kind")).alias("missing_values"),
        )
    )
