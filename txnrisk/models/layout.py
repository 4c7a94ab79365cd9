"""Partition and cache training data: as arrays for boosted trees, and in deterministic order for MLlib estimators."""

from __future__ import annotations

import math
import pickle
import threading
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.models.boosting import TreeParams
from txnrisk.models.histograms import EncodedRows
from txnrisk.operators.encoding import get_vector_entries
from txnrisk.operators.features import NUMERIC_COLUMNS
from txnrisk.operators.sampling import draw
from txnrisk.sources.shipping import ship_package

ROWS_PER_PARTITION = 10_000
# Linear models run hundreds of cheap iterations with one task per partition, so they use larger partitions.
MERGED_ROWS = 200_000
# Boosting is distributed across tasks above this row count, which fills one partition of about 128 MB.
SPREAD_ABOVE_ROWS = 1_000_000
# Rows per boosting task. Smaller tasks aren't worth the startup overhead; the largest are read in small blocks.
MIN_PACKED_ROWS = 150_000
MAX_PACKED_ROWS = 2_000_000
# Optional column that flags validation rows. If present, boosting uses them for early stopping.
VALIDATION_COLUMN = "_validates"


def partition_count(rows: int, partitions: int | None) -> int:
    """``partitions`` if given, else one for every ``ROWS_PER_PARTITION`` rows. No session setting plays a part."""
    return partitions or max(1, math.ceil(rows / ROWS_PER_PARTITION))


@contextmanager
def laid_out(rows: DataFrame, key: str, partitions: int) -> Iterator[DataFrame]:
    """Repartition and sort rows by a unique key, and cache them until the context exits.

    The ordering is deterministic, so a lost partition is recomputed identically.
    """
    partitioned_df = (
        rows.repartition(partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        yield partitioned_df
    finally:
        partitioned_df.unpersist()


def with_inputs(encoded_df: DataFrame, feature_indices: list[int] | None) -> DataFrame:
    """Add an ``_inputs`` column with ``features`` sliced to ``feature_indices``, or the full vector if ``None``."""
    if feature_indices is None:
        return encoded_df.withColumn("_inputs", F.col("features"))
    return VectorSlicer(
        inputCol="features", outputCol="_inputs", indices=feature_indices
    ).transform(encoded_df)


def packed_partition_count(rows: int, cores: int) -> int:
    """Return a partition count that bounds partition size.

    Distributed fits use a multiple of ``cores``, unless that would make the partitions too small.
    """
    if rows <= SPREAD_ABOVE_ROWS:
        return 1
    return min(
        rows // MIN_PACKED_ROWS, cores * math.ceil(rows / MAX_PACKED_ROWS / cores)
    )


class PackedRows:
    """Encoded rows packed into NumPy arrays, built lazily and cached for reuse across fits."""

    def __init__(self, encoded_df: DataFrame, partitions: int) -> None:
        self._encoded = encoded_df
        self.partitions = partitions
        self._lock = threading.Lock()
        self._rows: RDD[EncodedRows] | None = None
        self.validated = VALIDATION_COLUMN in encoded_df.columns

    @cached_property
    def width(self) -> int:
        num_attrs = (
            self._encoded.schema["features"]
            .metadata.get("ml_attr", {})
            .get("num_attrs")
        )
        return num_attrs or len(self._encoded.select("features").first()[0])

    def rows(self) -> RDD[EncodedRows]:
        with self._lock:
            if self._rows is None:
                self._rows = self._pack().persist(StorageLevel.MEMORY_AND_DISK)
        return self._rows

    def common_inputs(self, min_count: int) -> list[int]:
        """Return the indices of all numeric features and of indicators set in at least ``min_count`` training rows."""
        num_indicators = self.width - len(NUMERIC_COLUMNS)
        counts_rdd = self.rows().map(
            lambda rows: np.bincount(
                rows.indicators[:, ~rows.validates].ravel(), None, num_indicators
            )
        )
        frequent_indices = np.flatnonzero(
            counts_rdd.treeReduce(np.add) >= min_count
        ) + len(NUMERIC_COLUMNS)
        return [*range(len(NUMERIC_COLUMNS)), *frequent_indices.tolist()]

    def _pack(self) -> RDD[EncodedRows]:
        num_numeric = len(NUMERIC_COLUMNS)
        entries = get_vector_entries(self._encoded)

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.record_batch(
                    {"rows": [pickle.dumps(EncodedRows.of(batch, num_numeric))]}
                )

        ship_package(self._encoded.sparkSession)
        is_validation = F.col(VALIDATION_COLUMN) if self.validated else F.lit(False)
        input_df = self._encoded.select(
            entries, "label", draw("boosting"), is_validation
        )
        batches_df = input_df.toDF("entries", "label", "draw", "validates").mapInArrow(
            serialize_batches, "rows binary"
        )
        return batches_df.repartition(self.partitions).rdd.map(
            lambda batch: pickle.loads(batch.rows)
        )

    def close(self) -> None:
        if self._rows is not None:
            self._rows.unpersist()


@dataclass(frozen=True)
class TrainingMatrix:
    """``size`` training rows, prepared once and reused across fits. Each layout is materialized only when used.

    MLlib estimators read ``rows``, which has the columns ``id``, ``label`` and ``_inputs``. They sample by row
    position, so their results depend on ``partitions``; estimators that don't sample read the same rows in
    ``merged_partitions`` partitions. Boosted trees read ``packed``. Indicators too rare to meet the minimum leaf size
    are dropped when this cannot change any tree, and ``inputs`` lists the remaining vector indices.
    """

    rows: DataFrame
    packed: PackedRows
    size: int
    partitions: int
    merged_partitions: int
    inputs: list[int] | None

    @classmethod
    @contextmanager
    def of(
        cls,
        encoded_df: DataFrame,
        tree_params: TreeParams | None = None,
        partitions: int | None = None,
        size: int | None = None,
    ) -> Iterator[TrainingMatrix]:
        """Prepare rows for ``tree_params``, or for any estimator if omitted. Counts the rows if ``size`` is omitted."""
        train_df = (
            encoded_df.filter(~F.col(VALIDATION_COLUMN))
            if VALIDATION_COLUMN in encoded_df.columns
            else encoded_df
        )
        size = train_df.count() if size is None else size
        cores = encoded_df.sparkSession.sparkContext.defaultParallelism
        with closing(
            PackedRows(encoded_df, partitions or packed_partition_count(size, cores))
        ) as packed:
            min_count = (
                size and tree_params and tree_params.rarest_useful_indicator(size)
            )
            merged_partitions = partitions or max(1, math.ceil(size / MERGED_ROWS))
            feature_indices, partitions = (
                packed.common_inputs(min_count) if min_count else None
            ), partition_count(size, partitions)
            with laid_out(
                with_inputs(train_df, feature_indices).select("id", "label", "_inputs"),
                "id",
                partitions,
            ) as partitioned_df:
                yield cls(
                    partitioned_df,
                    packed,
                    size,
                    partitions,
                    merged_partitions,
                    feature_indices,
                )
