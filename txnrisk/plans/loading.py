"""Jobs that validate and load landed CSV files and the transaction feed."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import changes, inference, validation
from txnrisk.operators.frames import union_all
from txnrisk.operators.slicing import skew_join
from txnrisk.operators.validation import FILE_KEY, ValidationResult
from txnrisk.session import run_concurrently
from txnrisk.sources.deliveries import read_delivered_lines
from txnrisk.sources.inputs import read_table
from txnrisk.sources.layouts import LAYOUTS, TRANSACTIONS, USERS, TableLayout
from txnrisk.sources.scratch import stage, stage_if_large
from txnrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layouts: Sequence[TableLayout] = LAYOUTS,
    drop: bool = True,
    create: bool = True,
    load: bool = True,
    show: bool = True,
) -> DataFrame:
    """Load each landed file atomically into its typed table and return a per-file status report.

    All files are validated before any table is modified. Rows keep their ``batch_id``, so a run without
    ``drop`` skips files that are already loaded. ``show`` logs the first row of each table.
    """
    if drop and load and not create:
        raise ValueError(
            "tables that are dropped must be created again before they can be loaded"
        )
    warehouse = Warehouse(spark, out_dir)
    lines = read_delivered_lines(spark, data_dir)
    validated_dfs = run_concurrently(
        spark,
        lambda layout: stage(validation.validate_records(lines, layout).drop("line")),
        layouts,
    )
    file_statuses = stage(
        validation.validate_files(
            lines.filter(F.col("table_name").isin([layout.name for layout in layouts]))
            .select(*FILE_KEY)
            .distinct(),
            union_all(
                df.select(*validation.VALIDATION_COLUMNS) for df in validated_dfs
            ),
            None if drop else _read_stored_keys(warehouse, layouts),
        )
    )

    def load_table(task: tuple[TableLayout, DataFrame]) -> None:
        layout, validated_df = task
        table = warehouse.table(layout.name)
        pending_batches = file_statuses.filter(
            (F.col("table_name") == layout.name) & (F.col("status") == "loaded")
        ).select("batch_id")
        if not drop and table.exists():
            pending_batches = pending_batches.join(
                table.read().select("batch_id").distinct(), "batch_id", "left_anti"
            )
        rows = skew_join(
            validated_df,
            stage_if_large(pending_batches),
            ["batch_id"],
            "left_semi",
            spread_by=["line_no"],
        )
        rows = rows.select("record.*", "batch_id")
        if drop and load:
            # Drop, create and load in one commit, so that readers never see a missing or empty table.
            table.replace(rows)
        else:
            if drop:
                table.drop()
            if create:
                table.create(rows.schema)
            if load:
                table.append(rows)
        if show and table.exists():
            log.info("First row of %s: %s", layout.name, table.read().first())

    run_concurrently(spark, load_table, zip(layouts, validated_dfs))
    loaded_counts = (
        _read_stored_keys(warehouse, layouts)
        .groupBy(F.col("stored_batch_id").alias("batch_id"), "table_name")
        .count()
    )
    return file_statuses.join(loaded_counts, list(FILE_KEY), "left").select(
        *file_statuses.columns, F.coalesce("count", F.lit(0)).alias("rows_loaded")
    )


def _read_stored_keys(
    warehouse: Warehouse, layouts: Sequence[TableLayout]
) -> DataFrame:
    """Return the table name, key and batch ID of every stored row, skipping tables that do not exist."""
    key_dfs = [
        warehouse.spark.range(0).selectExpr(
            "'' AS table_name", "'' AS key", "id AS stored_batch_id"
        )
    ]
    for layout in layouts:
        table = warehouse.table(layout.name)
        if table.exists():
            key_expr = f"string({layout.key or 'NULL'}) AS key"
            key_dfs.append(
                table.read().selectExpr(
                    f"'{layout.name}' AS table_name",
                    key_expr,
                    "batch_id AS stored_batch_id",
                )
            )
    return union_all(key_dfs)


def constraint_check(
    spark: SparkSession, data_dir: str, layouts: Sequence[TableLayout] = LAYOUTS
) -> DataFrame:
    """Count the not-null, length, type and key constraint violations in the landed files."""
    return validation.summarize_violations(
        read_delivered_lines(spark, data_dir), layouts
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each landed file to reveal schema drift between batches."""
    return inference.infer_columns(read_delivered_lines(spark, data_dir))


def load_records(
    lines: DataFrame, layout: TableLayout, warehouse: Warehouse
) -> DataFrame:
    """Publish valid records to the layout's table and rejected records to ``<table>_quarantine``."""
    result = ValidationResult.of(lines, layout)
    outputs = {
        layout.name: result.accepted,
        f"{layout.name}_quarantine": result.refused,
    }
    return warehouse.publish_all(outputs)[layout.name]


def csv_load_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landed transactions with row-level validation, quarantining invalid and duplicate records."""
    return load_records(
        read_delivered_lines(spark, data_dir), TRANSACTIONS, Warehouse(spark, out_dir)
    )


def csv_load_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landed users with row-level validation, quarantining invalid and duplicate records."""
    return load_records(
        read_delivered_lines(spark, data_dir), USERS, Warehouse(spark, out_dir)
    )


def append_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append landed transactions with new IDs to a table initialized from the stored transactions.

    Rejected records go to ``appended_transactions_quarantine``. The append is written in one commit and
    is idempotent.
    """
    warehouse = Warehouse(spark, out_dir)
    target = warehouse.table("appended_transactions")
    if not target.exists():
        target.replace(
            read_table(spark, data_dir, "transactions").withColumn(
                "batch_id", F.lit(None).cast("bigint")
            )
        )
    stored_keys = target.read().selectExpr("id AS key", "batch_id AS stored_batch_id")
    result = ValidationResult.of(
        read_delivered_lines(spark, data_dir), TRANSACTIONS
    ).against(stored_keys)
    warehouse.publish("appended_transactions_quarantine", result.refused)
    return target.append(result.accepted).read()


def merge_transaction_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected transactions into a table initialized from the stored transactions.

    Incomplete messages go to ``feed_quarantine``. The merge is written in one commit and is idempotent.
    """
    warehouse = Warehouse(spark, out_dir)
    target = warehouse.table("merged_transactions", key=["id"])
    if not target.exists():
        base_versions = changes.to_versions(read_table(spark, data_dir, "transactions"))
        target.replace(base_versions.withColumn("change_kind", F.lit("kept")))
    feed = read_table(spark, data_dir, "transaction_feed")
    warehouse.publish("feed_quarantine", changes.find_incomplete_messages(feed))
    change_kind = F.when(
        F.col("replaced.change_kind") != "inserted", "updated"
    ).otherwise("inserted")
    return target.upsert(
        changes.find_newer_versions(target.find, feed).withColumn(
            "change_kind", change_kind
        )
    ).read()
