"""Readers for source tables stored at ``<data_dir>/<name>.parquet``, as either a single file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnrisk.sources import files
from txnrisk.sources.layouts import LAYOUTS, TRANSACTIONS
from txnrisk.sources.warehouse import Warehouse

SCHEMAS = {
    **{layout.name: layout.schema for layout in LAYOUTS},
    "csv_lines": "batch_id bigint, table_name string, line_no bigint, line string",
    "transaction_feed": f"message_id bigint, sent_at timestamp_ntz, {TRANSACTIONS.schema}",
    "model_scores": (
        "transaction_id string, model string, user_id string, scored_at timestamp_ntz, score double, margin double"
    ),
    "action_requests": "request_id bigint, user_id string, requested_at timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. ``data_dir`` may also be a warehouse loaded by ``ingest``."""
    path = f"{data_dir}/{name}.parquet"
    if files.exists(spark, path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    warehouse_table = Warehouse(spark, data_dir).table(name)
    if not warehouse_table.exists():
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor a loaded table {name}"
        )
    return warehouse_table.read().select(*StructType.fromDDL(SCHEMAS[name]).names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a folder. A glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
