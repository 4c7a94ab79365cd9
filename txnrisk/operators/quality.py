"""Data quality checks on stored tables: profiling and cross-table consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators import cleaning
from txnrisk.operators.frames import create_literal_df, unpivot_columns, get_top_rows


def preview(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows, sorted by all columns left to right with nulls last, and the total row count."""
    sort_keys = [key for name in df.columns for key in (F.isnull(name), F.col(name))]
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return get_top_rows(df, sort_keys, n, "row_no").select(
        "row_no",
        F.col(df.columns[0]).cast("string").alias("key_value"),
        df.agg(F.count("*")).scalar().alias("table_rows"),
        F.to_json(F.struct(*df.columns), json_options).alias("row_text"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus empty count and max length for strings."""
    unpivot_expr = unpivot_columns(
        {name: F.col(name).cast("string") for name in df.columns}, "column_name"
    )
    # Add a zero-weight placeholder row per column so that an empty table's columns still appear in the result.
    placeholder_rows = ({"column_name": name, "rows": 0} for name in df.columns)
    placeholders_df = create_literal_df(
        df.sparkSession, placeholder_rows, "column_name string, value string, rows int"
    )
    grouped = (
        df.select(unpivot_expr, F.lit(1).alias("rows"))
        .union(placeholders_df)
        .groupBy("column_name", "value")
    )
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        grouped.agg(F.sum("rows").alias("rows"))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("sum(if(value IS NULL, rows, 0)) AS null_count"),
            F.count("value").alias("distinct_count"),
            F.when(is_string, F.expr("sum(if(value = '', rows, 0))")).alias(
                "empty_count"
            ),
            F.when(is_string, F.max(F.length("value"))).alias("max_length"),
        )
    )


def check_referential_integrity(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row that counts the child rows and distinct foreign keys with no match in the parent table."""
    key_counts_df = child_df.groupBy(F.col(foreign_key).alias("value")).agg(
        F.count("*").alias("rows")
    )
    parent_keys_df = parent_df.select(F.col(parent_key).alias("known")).distinct()
    is_unmatched = "value IS NOT NULL AND known IS NULL"
    return key_counts_df.join(
        parent_keys_df, F.col("value") == F.col("known"), "left"
    ).selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        "coalesce(sum(rows) FILTER (WHERE value IS NULL), 0) AS null_rows",
        f"coalesce(sum(rows) FILTER (WHERE {is_unmatched}), 0) AS unmatched_rows",
        f"count_if({is_unmatched}) AS unmatched_values",
    )


def reconcile_fraudsters(
    fraudsters: DataFrame, users: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the reconciliation status and activity of every user listed or flagged as a fraudster."""
    listed_or_flagged_df = (
        cleaning.select_fraud_flags(users)
        .join(fraudsters.withColumn("listed", F.lit(True)), "user_id", "full")
        .filter("listed OR is_fraudster")
    )
    status = (
        F.when(F.isnull("listed"), "flag_only")
        .when(F.isnull("is_fraudster"), "unknown_user")
        .when(F.col("is_fraudster"), "agreed")
        .otherwise("list_only")
    )
    joined_df = listed_or_flagged_df.join(activity, "user_id", "left")
    return joined_df.select(
        "user_id", status.alias("status"), "txn_count", "total_usd"
    ).fillna(0)
