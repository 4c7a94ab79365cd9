"""Helpers for running this package's Python code on executors, over bounded-size slices of a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.shipping import ship_package

SLICE_BYTES = 2 << 20


def sanitize_text(text_col: Column | str) -> Column:
    """Prepare text for Python UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts of about ``SLICE_BYTES``, so memory use scales with a slice, not an Arrow batch."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    ):
        yield texts[start:stop]


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    return_type: str,
) -> Column:
    """Apply ``func``, which returns one value per text in a slice. It is broadcast along with its fixed-size model."""
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, iter_slices(batch))
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or the optimizer would re-evaluate it for each filter on its result.
    return map_slices.asNondeterministic()(sanitize_text(text_col))
