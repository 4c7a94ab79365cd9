"""Keeps a table derived from user histories in sync with transaction changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from txnrisk.operators.changes import VERSION_SCHEMA, ChangeSet, to_versions
from txnrisk.operators.filters import prefilter_by_keys
from txnrisk.sources.warehouse import Warehouse


class TransactionVersionStore:
    """The latest applied transaction versions, overlaid on a base table that is never copied."""

    def __init__(
        self, warehouse: Warehouse, name: str, base_df: DataFrame | None = None
    ) -> None:
        self.applied = warehouse.table(name, key=["id"]).create(VERSION_SCHEMA)
        self.stored = base_df

    def find(self, keys_df: DataFrame, column: str) -> DataFrame:
        """Return the current versions whose ``column`` may be in ``keys_df``.

        Other rows are pruned at scan time by ``prefilter_by_keys``, which can return false positives.
        """
        applied = self.applied.find(keys_df, column)
        if self.stored is None:
            return applied
        # A correction can change any column except id, so it may supersede a base row without matching the filter.
        overrides = applied if column == "id" else self.applied.read()
        base_versions = prefilter_by_keys(to_versions(self.stored), keys_df, column)
        return applied.unionByName(
            base_versions.join(overrides.select("id"), "id", "left_anti")
        )

    def apply(self, feed: DataFrame, update_fn: Callable[[ChangeSet], object]) -> None:
        """Call ``update_fn`` to upsert the derived rows of users affected by ``feed``, then commit the changes.

        This order makes retries safe after a failure: replaying the same messages yields the same change set
        before the commit, and none after it.
        """
        change_set = ChangeSet.of(self.find, feed)
        if change_set is not None:
            update_fn(change_set)
            self.applied.upsert(change_set.changes)
