"""Reader for corpus tables stored at ``<data_dir>/<name>.parquet``, as either a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema, since a corpus may have its own metadata columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
