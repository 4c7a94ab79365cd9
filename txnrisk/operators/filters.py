"""Prefilter a large table by a small set of keys before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Bloom filter has 2^19 64-bit words, regardless of the number of keys.
_FILTER_BITS = 19


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` is in ``keys_df``, plus those of false-positive keys, without shuffling ``df``.

    Use this before an exact join. The keys are broadcast as a fixed-size Bloom filter, whose false positive
    rate is about 2% at three million keys and keeps rising beyond that.
    """
    hash_sql = f"xxhash64({key})"
    word_index = F.expr(f"shiftrightunsigned({hash_sql}, {64 - _FILTER_BITS})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bit_mask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
