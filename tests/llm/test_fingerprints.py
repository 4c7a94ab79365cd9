"""Tests for scaled MinHash sketches, validated against exact shingle sets. All texts are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_words, table
from txnrisk.llm import fingerprints
from txnrisk.llm.fingerprints import (
    SCALE,
    SHINGLE_BYTES,
    containment,
    fingerprint,
    resemblance,
    compute_sketches,
)


def random_text(seed, num_words):
    return " ".join(random_words(random.Random(seed), num_words, "abcdefghé"))


def shingles(text):
    data = text.encode()
    return {
        data[start : start + SHINGLE_BYTES]
        for start in range(len(data) - SHINGLE_BYTES + 1)
    }


def compare_fingerprints(spark, pairs):
    sketch_df = table(spark, pairs, "a string, b string").withColumns(
        {name: fingerprint(spark, name) for name in "ab"}
    )
    left, right = F.col("a"), F.col("b")
    are_equal = fingerprints.format_fingerprint(
        left
    ) == fingerprints.format_fingerprint(right)
    return sketch_df.select(
        resemblance(left, right), containment(left, right), are_equal
    ).collect()


def test_sketch_keeps_all_shingle_hashes_below_threshold():
    texts = [
        "",
        "short",
        "exactly 12 b",
        "ab" * 100,
        random_text(0, 30_000),
        "",
        random_text(1, 50),
    ]
    unscaled, scaled = (
        compute_sketches(pa.array(texts), scale).to_pylist() for scale in (1, SCALE)
    )
    assert [len(hashes) for hashes in unscaled] == [
        len(shingles(text)) for text in texts
    ]
    assert scaled == [
        sorted(value for value in hashes if value < 2**63 // SCALE)
        for hashes in unscaled
    ]
    assert scaled == [compute_sketches(pa.array([text]))[0].as_py() for text in texts]


def test_similarity_estimates_for_texts_of_very_different_lengths(spark):
    long_text = random_text(0, 400_000)
    passage = random_text(1, 1500)
    unrelated = random_text(2, 1500)
    pairs = [
        (passage, long_text + passage),
        (passage + unrelated, long_text + passage),
        (passage, passage + unrelated),
    ]
    contained, half_contained, overlap = compare_fingerprints(spark, pairs)
    assert contained[0] < 0.01 and contained[1] == 1
    assert half_contained[1] == pytest.approx(0.5, abs=0.08)
    assert overlap[0] == pytest.approx(
        len(shingles(passage)) / len(shingles(passage + unrelated)), abs=0.08
    )


def test_edge_cases(spark):
    text = random_text(0, 100)
    actual = compare_fingerprints(
        spark,
        [
            (None, ""),
            ("a", "a"),
            (text, text),
            (text, text),
            ("a", "b"),
            (None, text),
            (text, ""),
        ],
    )
    assert actual == [(1, 1, True)] * 4 + [(0, 0, False)] * 3
    assert compare_fingerprints(spark, []) == []


def test_merged_sketches_contain_their_inputs(spark):
    first, second, third = (random_text(seed, 2000) for seed in (1, 2, 3))
    rows = [
        (1, first, "x"),
        (2, second, "x"),
        (3, first + third, None),
        (4, None, None),
    ]
    docs = table(
        spark,
        [(*row, 0) for row in rows],
        "doc_id bigint, text string, source string, hash int",
    )
    docs = docs.withColumn("fingerprint", fingerprint(spark, "text"))
    containment_df = fingerprints.containment_in_merged(
        docs, fingerprints.merge(docs, "source").filter("source = 'x'")
    )
    assert dict(containment_df.collect()) == {
        1: 1,
        2: 1,
        3: pytest.approx(0.5, abs=0.08),
        4: 0,
    }
