"""Tests for line deduplication and bounded edit distance, validated against brute force. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    edit_distance,
    apply_random_edits,
    random_words,
    uses_python_udf,
    brute_force_components,
    table,
)
from txnrisk.llm.edit_distance import bounded_edit_distance
from txnrisk.llm.line_dedup import MIN_FUZZY_MATCH_LENGTH, dedup_lines, drop_blank

LETTERS = "abé😀"


def expected_texts(rows, max_edits):
    doc_lines = [
        (doc_id, line.strip(" \t\r"))
        for doc_id, text in sorted(rows)
        for line in text.split("\n")
    ]

    def is_duplicate(a, b):
        left, right = a[1], b[1]
        if left == right or min(len(left), len(right)) < MIN_FUZZY_MATCH_LENGTH:
            return left == right
        return (Counter(left) - Counter(right)).total() <= max_edits and edit_distance(
            left, right
        ) <= max_edits

    component_ids = brute_force_components(doc_lines, is_duplicate)
    keep_flags = (
        not line or component_ids[i] == i for i, (_, line) in enumerate(doc_lines)
    )
    return {
        doc_id: "\n".join(line for line in text.split("\n") if next(keep_flags))
        for doc_id, text in sorted(rows)
    }


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_distance_matches_dynamic_programming(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 2, 5, 12, 80])))
        for _ in range(1500)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, max_edits + 3), LETTERS))
        for text in originals
    ]
    actual = table(spark, pairs, "a string, b string").select(
        bounded_edit_distance(F.col("a"), F.col("b"), max_edits)
    )
    assert [row[0] for row in actual.collect()] == [
        min(edit_distance(*pair), max_edits + 1) for pair in pairs
    ]


@pytest.mark.parametrize("max_edits", [2, 3])
def test_dedup_lines_matches_brute_force(spark, as_if_large, max_edits):
    rng = random.Random(max_edits)
    originals = ["-".join(random_words(rng, 30))[:length] for length in range(13, 103)]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, max_edits + 1), LETTERS)
        for line in originals
    ] + originals
    lines += [
        apply_random_edits(rng, originals[-1], rng.randint(1, max_edits + 1), LETTERS)
        for _ in range(60)
    ]
    lines += [
        f"The same opening stands before {word}"
        for word in random_words(rng, 60, "abc")
    ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::70])) for doc_id in range(70)]
    result = dedup_lines(table(spark, rows).repartition(3), max_edits)
    assert dict(result.collect()) == expected_texts(rows, max_edits)
    assert not uses_python_udf(result)


def test_edge_cases(spark):
    long_line = " ".join(random_words(random.Random(0), 30_000))
    cases = [
        (1, "one\n\n \t\none\r\ntwo\n", "one\n\n \t\ntwo\n"),
        (1, "one\n\n \t\none\r\ntwo\n", "one\n\n \t\ntwo\n"),
        (2, "  two\nowt", "owt"),
        (3, "one", ""),
        (4, None, None),
        (5, "", ""),
        (6, long_line, long_line),
        (7, f"X{long_line}Y\nend", "end"),
        (None, "end\nno id", "no id"),
    ]
    schema = (
        "doc_id bigint, text string, document int, row int, lines int, `kept.x` int"
    )
    docs = table(
        spark,
        [(doc_id, text, n, n, n, n) for n, (doc_id, text, _) in enumerate(cases)],
        schema,
    )
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    rows = sorted(result.collect(), key=lambda row: row.lines)
    assert rows == [
        (doc_id, text, n, n, n, n) for n, (doc_id, _, text) in enumerate(cases)
    ]
    assert drop_blank(result).count() == 6


def test_empty_input_and_invalid_parameters(spark):
    assert dedup_lines(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(table(spark, []), max_edits=4, min_length=4)
