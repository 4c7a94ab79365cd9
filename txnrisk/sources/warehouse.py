"""Versioned Parquet storage for job outputs, with atomic commits so that partial writes are never visible.

Every write goes to a new numbered folder and is committed once its marker file exists. Data is never
modified in place or deleted, so readers see either the old state or the new one. Each output supports
only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.operators.filters import prefilter_by_keys
from txnrisk.session import run_concurrently
from txnrisk.sources import files
from txnrisk.sources.scratch import new_scratch_path

COMMIT_MARKER = "_COMMITTED"
MAX_PENDING_UPSERTS = 32


@dataclass(frozen=True)
class Version:
    number: int
    label: str
    path: str


class VersionStore:
    """The version history of one output, stored as ``<number>-<label>`` folders."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _started(self) -> list[Version]:
        matches = (
            re.fullmatch(r"(\d{8})-(.+)", name)
            for name in files.list_names(self.spark, self.folder)
        )
        return [
            Version(int(match[1]), match[2], f"{self.folder}/{match[0]}")
            for match in matches
            if match
        ]

    def newest_first(self, *labels: str, after: int = 0) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally filtered by label. Incomplete writes are skipped."""
        for version in reversed(self._started()):
            matches_filter = version.number > after and (
                not labels or version.label in labels
            )
            if matches_filter and files.exists(
                self.spark, f"{version.path}/{COMMIT_MARKER}"
            ):
                yield version

    def exists(self) -> bool:
        return next(self.newest_first(), None) is not None

    def latest(self) -> Version:
        version = next(self.newest_first(), None)
        if version is None:
            raise FileNotFoundError(f"nothing has been published to {self.folder}")
        return version

    def note(self, version: Version | None = None) -> dict:
        """Return the JSON commit metadata of a version, defaulting to the latest."""
        return json.loads(
            files.read_text(
                self.spark, f"{(version or self.latest()).path}/{COMMIT_MARKER}"
            )
        )

    @contextmanager
    def writing(self, label: str, metadata: dict | None = None) -> Iterator[Version]:
        """Yield the next version and commit it if the block exits without an exception."""
        number = max((version.number for version in self._started()), default=0) + 1
        version = Version(number, label, f"{self.folder}/{number:08d}-{label}")
        yield version
        files.write_text(
            self.spark,
            f"{version.path}/{COMMIT_MARKER}",
            json.dumps(metadata or {}, indent=1),
        )

    def record(self, label: str, metadata: dict | None = None) -> None:
        """Commit a metadata-only version."""
        with self.writing(label, metadata):
            pass


class VersionedTable:
    """A merge-on-read table made up of a base snapshot followed by appends or upserts."""

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self.versions = VersionStore(spark, folder)

    def _snapshot(self) -> Version | None:
        latest = next(self.versions.newest_first("snapshot", "dropped"), None)
        return latest if latest and latest.label == "snapshot" else None

    def _open(self) -> tuple[Version, StructType]:
        snapshot = self._snapshot()
        if snapshot is None:
            raise FileNotFoundError(f"there is no table at {self.versions.folder}")
        return snapshot, StructType.fromJson(self.versions.note(snapshot))

    def exists(self) -> bool:
        return self._snapshot() is not None

    def create(self, schema: StructType | str) -> VersionedTable:
        """Create an empty table if it does not exist."""
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self.versions.record("snapshot", schema.toNullable().jsonValue())
        return self

    def drop(self) -> VersionedTable:
        """Drop the table if it exists."""
        if self.exists():
            self.versions.record("dropped")
        return self

    def replace(self, rows: DataFrame) -> VersionedTable:
        """Overwrite the table, including its schema."""
        with self.versions.writing(
            "snapshot", rows.schema.toNullable().jsonValue()
        ) as version:
            rows.write.parquet(version.path)
        return self

    def append(self, rows: DataFrame) -> VersionedTable:
        """Append rows to an existing table."""
        _, schema = self._open()
        with self.versions.writing("append") as version:
            rows.select(*schema.names).to(schema).write.parquet(version.path)
        return self

    def upsert(
        self, rows: DataFrame, delete_where: Column | None = None
    ) -> VersionedTable:
        """Upsert one row per key into an existing table, deleting the keys whose row matches ``delete_where``.

        Only the given rows are written. Every ``MAX_PENDING_UPSERTS`` calls, the changes are compacted into
        a new snapshot to keep reads cheap.
        """
        if not self.key:
            raise ValueError(
                f"the table at {self.versions.folder} has no key to upsert by"
            )
        is_deleted = F.lit(False) if delete_where is None else delete_where
        snapshot, schema = self._open()
        is_new = self.versions.latest() == snapshot and files.list_names(
            self.spark, snapshot.path
        ) == [COMMIT_MARKER]
        if is_new:
            return self.replace(rows.filter(~is_deleted).select(*schema.names))
        with self.versions.writing("upsert", {"key": self.key}) as version:
            changes = rows.withColumns(
                {"_deleted": is_deleted, "_version": F.lit(version.number)}
            )
            changes.select(*schema.names, "_deleted", "_version").write.parquet(
                version.path
            )
        pending_upserts = list(
            self.versions.newest_first("upsert", after=snapshot.number)
        )
        return (
            self.replace(self.read())
            if len(pending_upserts) >= MAX_PENDING_UPSERTS
            else self
        )

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame."""
        return self._merged(lambda df: df)

    def find(self, keys_df: DataFrame, column: str) -> DataFrame:
        """Read the rows whose ``column`` may match ``keys_df``, as determined by ``prefilter_by_keys``.

        Filtering the result of ``read`` instead would shuffle the whole snapshot first: the optimizer does not push
        the filter's semi join below the anti join of the merge.
        """
        return self._merged(lambda df: prefilter_by_keys(df, keys_df, column))

    def _merged(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        snapshot, schema = self._open()
        versions = [snapshot, *self.versions.newest_first(after=snapshot.number)]
        upserts = [version for version in versions if version.label == "upsert"]
        base_df = filter_fn(
            self.spark.read.schema(schema).parquet(
                *(v.path for v in versions if v.label != "upsert")
            )
        )
        if not upserts:
            return base_df
        key = self.versions.note(upserts[0])["key"]
        change_schema = (
            StructType(list(schema))
            .add("_deleted", "boolean")
            .add("_version", "integer")
        )
        changes = self.spark.read.schema(change_schema).parquet(
            *(version.path for version in upserts)
        )
        unchanged = base_df.join(changes.select(*key), key, "left_anti")
        if len(upserts) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*key).orderBy(F.desc("_version"))
            )
            changes = changes.withColumn("_age", version_rank).filter("_age = 1")
        return unchanged.select(*schema.names).union(
            filter_fn(changes.filter("NOT _deleted").select(*schema.names))
        )


class Warehouse:
    """The output folder of a job. Defaults to scratch storage, which does not outlive the application."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, key: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), key)

    def versions(self, name: str) -> VersionStore:
        """Return the version store for a non-table output, such as a model or a CSV export."""
        return VersionStore(self.spark, self.path(name))

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        return self.table(name).replace(rows).read()

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish multiple tables concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda name: self.publish(name, tables[name]), tables
                ),
            )
        )
