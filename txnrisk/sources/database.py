"""Parallel JDBC reads and writes for relational databases."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import is_local
from txnrisk.sources.scratch import new_scratch_path, stage

SETTINGS_PREFIX = "spark.txnrisk.jdbc."
MAX_WRITE_ATTEMPTS = 3
_DEFAULT_OPTIONS = {
    "batchsize": "5000",
    "fetchsize": "5000",
    "preferTimestampNTZ": "true",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` are Spark's JDBC options, such as ``user`` and ``password``."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Build connection settings from ``spark.txnrisk.jdbc.url`` and the other configs with that prefix.

        If no URL is set, a local session falls back to a temporary Derby database (bundled with Spark).
        Embedded Derby runs in-process, so it is not reachable from cluster executors.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in settings:
            url = settings.pop("url")
            connections = int(settings.pop("connections", cls.connections))
            return cls(url, settings, connections)
        if not is_local(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        derby_path = urlparse(new_scratch_path(spark, "derby")).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{derby_path}.log"
        )
        return cls(f"jdbc:derby:{derby_path};create=true")

    @property
    def _properties(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options}

    def _query_row(self, spark: SparkSession, query: str) -> tuple:
        return tuple(
            spark.read.jdbc(
                self.url, f"({query}) answer", properties=self._properties
            ).first()
        )

    def replace_table(self, rows: DataFrame, name: str) -> None:
        """Overwrite a table, including its schema.

        Each task commits independently, so a task retried after its commit inserts duplicates. The row
        count is therefore validated after the write, and the write is retried on a mismatch.
        """
        rows = stage(rows)
        expected_count = rows.count()
        for _ in range(MAX_WRITE_ATTEMPTS):
            rows.repartition(self.connections).write.jdbc(
                self.url, name, "overwrite", self._properties
            )
            (row_count,) = self._query_row(
                rows.sparkSession, f"SELECT COUNT(*) AS written FROM {name}"
            )
            if row_count == expected_count:
                return
        raise RuntimeError(
            f"{name} holds {row_count} rows instead of {expected_count} after {MAX_WRITE_ATTEMPTS} attempts"
        )

    def read_table(self, spark: SparkSession, name: str, split_by: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the numeric column ``split_by``."""
        lower, upper = self._query_row(
            spark,
            f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {name}',
        )
        return spark.read.jdbc(
            self.url,
            name,
            column=split_by,
            lowerBound=math.floor(lower or 0),
            upperBound=math.ceil(upper or 0),
            numPartitions=self.connections,
            properties=self._properties,
        )
