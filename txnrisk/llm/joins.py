"""Deduplicate documents before a join, so that duplicates do not cause partition skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_document_per_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one document per ``key``, nested in the struct ``row`` to avoid column name collisions.

    Keeps the document with the smallest ``doc_id`` (nulls last), breaking ties by the other non-text columns as
    JSON. Each task selects its own first row before the shuffle, so duplicates do not pile up in one partition.
    """
    sort_keys = F.asc_nulls_last("row.doc_id"), F.to_json(
        F.col("row").dropFields("text")
    )
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    ranked = keyed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*sort_keys))
    )
    return ranked.filter("rank = 1").drop("rank")
