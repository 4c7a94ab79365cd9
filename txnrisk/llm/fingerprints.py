"""FracMinHash document fingerprints: keep every shingle hash below a fixed fraction of the hash range.

All texts share one threshold, so a sketch grows with its text, the sketch of a substring is a subset of the full
text's sketch, and the sketch of several texts is the union of their sketches. This makes it possible to estimate
the containment of a short text in a very long one, which fixed-size sketches cannot do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.arrays import (
    GOLDEN_GAMMA,
    byte_ngrams,
    mix64,
    count_distinct_per_run,
    text_bytes,
    to_list_array,
)
from txnrisk.llm.workers import ship_package, iter_slices

SCALE = 32
SHINGLE_BYTES = 12
# Bytes hashed per block: small enough to fit in the CPU cache regardless of text length.
_BLOCK_SIZE = 1 << 15


def compute_sketches(texts: pa.Array, scale: int = SCALE) -> pa.ListArray:
    """Return each text's sorted, distinct shingle hashes in the lowest ``1 / scale`` of the hash range."""
    data, offsets = text_bytes(texts)
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for block_start in range(0, len(data) - SHINGLE_BYTES + 1, _BLOCK_SIZE):
        ngrams = byte_ngrams(
            data[block_start : block_start + _BLOCK_SIZE + SHINGLE_BYTES - 1], 8
        )[:-7]
        heads = ngrams[: 8 - SHINGLE_BYTES]
        tails = ngrams[SHINGLE_BYTES - 8 :]
        block_hashes = mix64(heads * GOLDEN_GAMMA + (tails >> 8 * (16 - SHINGLE_BYTES)))
        sampled_indices = np.flatnonzero(block_hashes <= (2**64 - 1) // scale)
        starts.append(sampled_indices + block_start)
        hashes.append(block_hashes[sampled_indices] >> 1)
    starts = np.concatenate(starts)
    hashes = np.concatenate(hashes).view(np.int64)

    text_ids = np.searchsorted(offsets, starts, "right") - 1
    within_text = starts + SHINGLE_BYTES <= offsets[text_ids + 1]
    distinct_hashes, _, sizes = count_distinct_per_run(
        hashes[within_text], np.bincount(text_ids[within_text], minlength=len(texts))
    )
    return to_list_array(distinct_hashes, sizes)


def fingerprint(spark: SparkSession, text: Column | str, scale: int = SCALE) -> Column:
    """Return a struct with the ``digest`` of the full text and the ``hashes`` of its sketch.

    The result depends only on the text, and null is treated as empty. The sketch is empty for texts shorter than
    a shingle and may be empty for texts of a few dozen bytes; such texts match only their exact duplicates.
    """
    ship_package(spark)

    @F.arrow_udf("array<bigint>")
    def sketches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_sketches(batch, scale) for batch in iter_slices(texts)]
        )

    content = F.coalesce(text, F.lit("")).cast("binary")
    return F.struct(
        F.xxhash64(content).alias("digest"), sketches(content).alias("hashes")
    )


def _overlap_ratio(left: Column, right: Column, denominator_hashes: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.when(left["digest"] == right["digest"], 1.0).otherwise(
        intersection_size / F.greatest(F.size(denominator_hashes), F.lit(1))
    )


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints: 1 for equal texts, else 0 if both sketches are empty."""
    return _overlap_ratio(left, right, F.array_union(left["hashes"], right["hashes"]))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` found in ``reference``: 1 for equal texts, else 0 if its sketch is empty."""
    return _overlap_ratio(query, reference, query["hashes"])


def format_fingerprint(value: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal values, starting with the digest."""
    return F.concat_ws(
        " ", F.hex(value["digest"]), F.transform(value["hashes"], lambda x: F.hex(x))
    )


def merge(docs: DataFrame, group_col: str) -> DataFrame:
    """Union the ``fingerprint`` sketches of each group. Returns one row per ``hash``, as the union may be huge."""
    return docs.select(
        group_col, F.explode("fingerprint.hashes").alias("hash")
    ).distinct()


def containment_in_merged(docs: DataFrame, merged: DataFrame) -> DataFrame:
    """Return per ``doc_id`` the ``containment`` of its ``fingerprint`` in ``merged``, or 0 if its sketch is empty."""
    reference_hashes = merged.select("hash").distinct().withColumn("found", F.lit(True))
    doc_hashes = docs.select(
        "doc_id", F.explode_outer("fingerprint.hashes").alias("hash")
    ).join(reference_hashes, "hash", "left")
    return doc_hashes.groupBy("doc_id").agg(
        (F.count("found") / F.count("*")).alias("containment")
    )
