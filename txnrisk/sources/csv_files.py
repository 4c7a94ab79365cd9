"""Lossless CSV exports, and readers for trusted CSV files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from txnrisk.operators.slicing import Measure, Slicing, skew_join
from txnrisk.session import get_shuffle_partitions
from txnrisk.sources.scratch import stage, stage_if_large
from txnrisk.sources.warehouse import VersionStore

# Use standard quoting and full precision. By default, Spark escapes with a backslash, trims whitespace
# and truncates timestamps to milliseconds.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_OPTIONS = {
    **CSV_OPTIONS,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark pads part file numbers to five digits, so beyond this limit file names no longer sort in partition order.
_MAX_SORTED_FILES = 100_000


def export_csv(df: DataFrame, target: VersionStore, sort_by: Sequence[str] = ()) -> str:
    """Publish CSV files with headers, replacing any previous export, and return the output directory.

    Nulls are written as empty fields and empty strings as ``""``. With ``sort_by``, rows are globally sorted
    in ascending order when the files are read in name order.
    """
    if sort_by:
        exceeds_limit = get_shuffle_partitions(df.sparkSession) > _MAX_SORTED_FILES
        partitioned = (
            df.repartitionByRange(_MAX_SORTED_FILES, *sort_by)
            if exceeds_limit
            else df.repartitionByRange(*sort_by)
        )
        df = partitioned.sortWithinPartitions(*sort_by)
    with target.writing("csv") as version:
        df.write.options(**_EXPORT_OPTIONS).csv(version.path)
    return version.path


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``export_csv``, failing on any value that does not match the schema."""
    # Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    reader = spark.read.options(
        **_EXPORT_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path)


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers, inferring the schema from all rows. Timestamps are read as ``TIMESTAMP_NTZ``."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True)
    schema = StructType()
    for field in reader.csv(path, inferSchema=True).schema:
        schema.add(
            field.name,
            TimestampNTZType() if field.dataType == TimestampType() else field.dataType,
        )
    return reader.schema(schema).csv(path)


def add_row_numbers(
    scan_df: DataFrame, output_col: str, per_file: bool = False
) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file name and position within the file.

    This avoids sorting the rows: each file block is read sequentially, so its offset depends only on the
    row counts of the preceding blocks.
    """
    block_keys = ["_file", "_start"]
    file_path = F.col("_metadata.file_path")
    position_cols = {
        "_sequence": file_path if per_file else F.lit(""),
        "_file": file_path,
        "_start": F.col("_metadata.file_block_start"),
        "_read": F.monotonically_increasing_id(),
    }
    staged = stage(
        scan_df.select(
            "*", *(column.alias(alias) for alias, column in position_cols.items())
        )
    )
    block_aggs = (F.count("*").alias("size"), F.max("_read").alias("last"))
    blocks = stage_if_large(staged.groupBy("_sequence", *block_keys).agg(*block_aggs))
    block_ends = Slicing.of(blocks, ["_sequence"], block_keys).measure(
        blocks, end=Measure("sum", F.col("size"))
    )
    offsets = stage_if_large(
        block_ends.select(*block_keys, (F.col("end") - F.col("last")).alias("_shift"))
    )
    with_offsets = skew_join(staged, offsets, block_keys, spread_by=["_read"])
    return with_offsets.select(
        *scan_df.columns, (F.col("_read") + F.col("_shift")).alias(output_col)
    )
