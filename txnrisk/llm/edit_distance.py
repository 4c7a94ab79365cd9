"""Column expressions for fuzzy string matching: filters with no false negatives, and bounded Levenshtein distance.

An edit inserts, deletes or substitutes one code point.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment widths are rounded down to this many significant bits, so strings of similar length usually share an index.
_WIDTH_BITS = 4
_NUM_PREFIXES = 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` only once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def code_points(text: Column) -> Column:
    return F.transform(
        F.array_remove(F.split(text, ""), ""), lambda char: F.ascii(char)
    )


def segment_width(length: Column, max_edits: int) -> Column:
    """Return the width of the ``max_edits + 1`` disjoint segments used to index a string of this length."""
    max_width = (length / (max_edits + 1)).cast("int")
    dropped_bits = F.greatest(F.length(F.bin(max_width)) - _WIDTH_BITS, F.lit(0))
    return max_width - max_width % F.call_function("shiftleft", F.lit(1), dropped_bits)


def segment_keys(text: Column, width: Column, max_edits: int) -> Column:
    """Return the keys of the string's ``max_edits + 1`` segments, followed by its shifted probe keys.

    If two strings are within ``max_edits``, some segment ``i`` of one appears unchanged in the other, with at most
    ``i`` edits before it and ``max_edits - i`` after. Early segments are anchored to the start and late ones to
    the end, so each shifts by at most the smaller of those two numbers.
    """

    def hash_segment(segment: int, shift: int) -> Column:
        start = (
            segment * width + 1
            if 2 * segment <= max_edits
            else (segment - max_edits - 1) * width
        )
        return F.xxhash64(F.lit(segment), F.substr(text, start + shift, width))

    max_shifts = {
        segment: min(segment, max_edits - segment) for segment in range(max_edits + 1)
    }
    shifted_keys = (
        hash_segment(segment, shift)
        for segment, limit in max_shifts.items()
        for shift in range(-limit, limit + 1)
        if shift
    )
    return F.array(*(hash_segment(segment, 0) for segment in max_shifts), *shifted_keys)


def projection_keys(codes: Column, max_edits: int) -> Column:
    """Return a key for the string's projection onto each of ``2 * max_edits + 1`` partitions of the alphabet.

    An edit affects at most two partitions, so strings within ``max_edits`` share at least one key.
    """
    num_parts = 2 * max_edits + 1
    part_ids = F.sequence(F.lit(0), F.lit(num_parts - 1))
    return F.transform(
        part_ids,
        lambda part: F.xxhash64(
            part, F.filter(codes, lambda code: code % num_parts == part)
        ),
    )


def prefix_parities(codes: Column) -> Column:
    """Return count-parity bitmasks of 64 character classes for evenly spaced prefixes, up to the full string."""
    zero = F.lit(0).cast("long")
    size = F.size(codes).cast("long")

    def toggle_bit(bits: Column, code: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", zero + 1, code % 64))

    def append_parity(parities: Column, part: Column) -> Column:
        start, stop = (
            F.floor(size * index / _NUM_PREFIXES).cast("int")
            for index in (part, part + 1)
        )
        return F.concat(
            parities,
            F.array(
                F.aggregate(
                    F.slice(codes, start + 1, stop - start), parities[part], toggle_bit
                )
            ),
        )

    part_ids = F.sequence(F.lit(0), F.lit(_NUM_PREFIXES - 1))
    return F.slice(
        F.aggregate(part_ids, F.array(zero), append_parity), 2, _NUM_PREFIXES
    )


def passes_parity_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Reject only pairs beyond ``max_edits``: an edit flips at most two bits, even if it shifts a prefix boundary."""
    hamming_distances = (
        F.bit_count(left[part].bitwiseXOR(right[part]))
        for part in reversed(range(_NUM_PREFIXES))
    )
    return reduce(
        operator.and_, (distance <= 2 * max_edits for distance in hamming_distances)
    )


def _common_affix_length(
    affix_fn: Callable[[Column, Column], Column],
    left: Column,
    right: Column,
    max_length: Column,
) -> Column:
    """Binary-search the length of the common prefix or suffix in code points, capped at ``max_length``."""

    def try_extend(matched: Column, bit: Column) -> Column:
        candidate = matched + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            (candidate <= max_length)
            & (affix_fn(left, candidate) == affix_fn(right, candidate)),
            candidate,
        ).otherwise(matched)

    return F.aggregate(
        F.sequence(F.length(F.bin(max_length)) - 1, F.lit(0)), F.lit(0), try_extend
    )


def _banded_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Run Myers' bit-parallel algorithm in Hyyrö's diagonal form. Lengths must differ by at most ``max_edits``.

    Two bit vectors hold the positive and negative vertical deltas for the ``2 * max_edits + 1`` diagonals around
    the main one. The distance itself is tracked along the diagonal that ends in the result cell.
    """
    band_mask = F.lit(2 ** (2 * max_edits + 1) - 1).cast("long")
    offset = F.size(rows) - F.size(columns)

    def build_match_mask(code: Column, column: Column) -> Column:
        matches = (
            F.get(rows, column + (bit - max_edits)) == code
            for bit in range(2 * max_edits + 1)
        )
        return reduce(
            operator.add,
            (
                F.when(is_match, 2**bit).otherwise(0)
                for bit, is_match in enumerate(matches)
            ),
        )

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return F.struct(
            vertical_pos.alias("rises"),
            vertical_neg.alias("falls"),
            distance.alias("distance"),
        )

    def advance(state: Column, match_mask: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                diagonal_zero.bitwiseOR(vertical_pos).bitwiseXOR(band_mask)
            )
            shifted = F.shiftright(diagonal_zero, 1)
            return make_state(
                diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
                    shifted.bitwiseOR(horizontal_pos).bitwiseXOR(band_mask)
                ),
                shifted.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - F.getbit(diagonal_zero, offset + max_edits),
            )

        carry = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
            vertical_pos
        )
        diagonal_zero_expr = (
            carry.bitwiseOR(match_mask).bitwiseOR(vertical_neg).bitwiseAND(band_mask)
        )
        return F.when(state["distance"] > max_edits, state).otherwise(
            _let(diagonal_zero_expr, compute_next_state)
        )

    upper_band_mask = F.lit(2**max_edits - 1).cast("long")
    initial_state = make_state(
        band_mask - upper_band_mask, upper_band_mask, F.abs(offset)
    )
    return F.aggregate(F.transform(columns, build_match_mask), initial_state, advance)[
        "distance"
    ]


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the edit distance, capped at ``max_edits + 1``. The common prefix and suffix are skipped."""
    min_length = F.least(F.length(left), F.length(right))

    def trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = (
            code_points(
                F.substr(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            )
            for text in (left, right)
        )
        return _let(
            F.array(*trimmed),
            lambda pair: _banded_distance(pair[0], pair[1], max_edits),
        )

    def distance_after_prefix(prefix_len: Column) -> Column:
        return _let(
            _common_affix_length(F.right, left, right, min_length - prefix_len),
            lambda suffix_len: trimmed_distance(prefix_len, suffix_len),
        )

    exceeds_length_diff = F.abs(F.length(left) - F.length(right)) > max_edits
    return F.when(exceeds_length_diff, max_edits + 1).otherwise(
        _let(
            _common_affix_length(F.left, left, right, min_length), distance_after_prefix
        )
    )
