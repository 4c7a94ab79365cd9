"""Vectorized NumPy helpers for batches of text. Ragged data is stored as a flat array plus each run's length."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def boundaries(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - boundaries(lengths)[run_ids]


def count_distinct_per_run(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's sorted distinct values, their frequencies in the run, and the distinct count per run."""
    offsets = boundaries(lengths)
    sorted_values = np.concatenate(
        [np.sort(run) for run in np.split(values, offsets[1:-1])]
    )
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    return (
        sorted_values[first_indices[:-1]],
        np.diff(first_indices),
        np.diff(np.searchsorted(first_indices, offsets)),
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(boundaries(lengths), pa.int32()), values)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets, in the format of ``boundaries``."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` bytes (at most eight) starting at each position into an integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1) & np.uint64(256**width - 1)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing its (position, byte) hashes and mixing the result."""
    data, offsets = text_bytes(strings)
    _, positions = enumerate_runs(np.diff(offsets))
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(mix64(positions.astype(np.uint64) << 8 | data)),
        ]
    )
    return mix64(np.diff(prefix_sums[offsets]))


@dataclass(frozen=True)
class TokenizedWords:
    """Dictionary-encoded words from a batch of texts, lowercased and split on ASCII whitespace.

    ``ids`` holds each word occurrence as an index into ``distinct``, and ``counts`` the word count of each text.
    An empty or whitespace-only text yields a single empty word.
    """

    distinct: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.utf8_lower(texts))
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            word_lists.value_lengths().to_numpy(),
        )
