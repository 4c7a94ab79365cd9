"""Tables registered in the Spark catalog, accessible by name from SQL and other applications."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources import files


@dataclass(frozen=True)
class Catalog:
    """Manages external Parquet tables in unique directories under ``folder``. Dropping a table keeps its files."""

    spark: SparkSession
    folder: str

    def _new_location(self, name: str) -> str:
        return f"{self.folder}/{name}-{uuid.uuid4().hex}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def create(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(name):
            self.replace(name, self.spark.read.schema(schema).parquet())

    def drop(self, name: str) -> None:
        """Drop the table if it exists. Raise ``ValueError`` for a managed table, as Spark would delete its files."""
        if self.exists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is not an external table")
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})

    def append(self, name: str, df: DataFrame) -> None:
        df.select(*self.read(name).columns).write.insertInto(name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the table's data and schema. The old table remains readable until the write completes."""
        location = self._new_location(name)
        df.write.parquet(location)
        self.register(name, location)

    def register(self, name: str, location: str) -> None:
        """Register existing Parquet files as an external table, replacing any previous registration."""
        schema = self.spark.read.parquet(location).schema
        self.drop(name)
        self.spark.catalog.createTable(
            name, files.qualify_path(self.spark, location), "parquet", schema
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.table(name)
