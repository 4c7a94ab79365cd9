"""Tests for DartMinHash, LSH bucket linking, and near-duplicate clustering against brute force, on synthetic text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_words, brute_force_components, table
from txnrisk.llm import near_dedup
from txnrisk.llm.components import connected_components
from txnrisk.llm.dart_minhash import WeightedSets
from txnrisk.llm.linking import Linker
from txnrisk.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)


def shingles(text):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 3.0), (5, 0.01), (40, 1.0), (40, 500.0), (30_000, 2.0)]
)
def test_signature_collision_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    weights_a, weights_b = rng.exponential(scale, (2, size))
    elements = np.sort(rng.integers(0, 2**63, size).astype(np.uint64))
    sets = WeightedSets(
        np.tile(elements, 2),
        np.concatenate([weights_a, weights_b]),
        np.array([size, size]),
    )
    signatures = sets.signatures(4096)
    exact_jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        exact_jaccard, abs=0.03
    )


def test_signature_is_independent_of_batch_case_and_whitespace():
    texts = ["a b", "", " A\tb\n", "c d e f g h " * 50, "a b"]
    batched = SimilarityConfig().sign(pa.array(texts)).to_pylist()
    assert batched == [
        SimilarityConfig().sign(pa.array([text]))[0].as_py() for text in texts
    ]
    assert batched[0] == batched[2] != batched[1]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (700, 700),
        (201, 200),
        (200, 201),
    ]
    roots = dict(
        connected_components(table(spark, edges, "a bigint, b bigint")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 500], 200
    )


def test_skewed_bucket_avoids_all_pairs_comparison(spark, as_if_large):
    # The nodes with the most copies match nothing, so the first pivot produces no edges.
    nodes = spark.range(3000).selectExpr(
        "id AS node", "0 AS bucket", "if(id < 3, 9, 1) AS copies", "0 AS sketch"
    )
    verified_pair_counts = []

    class StubLinker(Linker):
        def may_match(self, left, right):
            return left == right

        def verify(self, pairs):
            verified_pair_counts.append(pairs.count())
            return pairs.filter("a >= 3 AND b >= 3")

    groups = StubLinker().groups(nodes)
    assert dict(groups.collect()) == dict.fromkeys(range(3, 3000), 3)
    assert sum(verified_pair_counts) < 10 * 3000


def test_duplicate_classes_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 10_000)
    rng = random.Random(1)
    passage, texts = random_words(rng, 80), []
    for cluster_idx in range(25):
        original = random_words(rng, rng.choice([20, 100, 300])) + passage * (
            cluster_idx % 2
        )
        for _ in range(4 if cluster_idx else 50):
            substitutions = dict.fromkeys(
                rng.sample(range(len(original)), rng.randint(0, 4)), "CHANGED"
            )
            texts.append(
                " ".join(
                    substitutions.get(pos, word) for pos, word in enumerate(original)
                )
            )
    # Add many variants of one passage, but not the passage itself; most pairs fall just below the similarity threshold.
    for _ in range(200):
        substitutions = dict(zip(rng.sample(range(80), 2), random_words(rng, 2)))
        texts.append(
            " ".join(substitutions.get(pos, word) for pos, word in enumerate(passage))
        )
    texts += [
        f"{' '.join(passage[:8])} more",
        " ".join(passage[:8]).upper(),
        "echo " * 100,
        "echo " * 90,
        "echo " * 50,
    ]
    rng.shuffle(texts)
    labels = brute_force_components(
        [shingles(text) for text in texts], lambda a, b: weighted_jaccard(a, b) >= 0.8
    )
    actual = duplicate_classes(table(spark, enumerate(texts)).repartition(3))
    assert sorted(actual.collect()) == [
        (doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)
    ]


def test_edge_cases(spark):
    long_text = " ".join(random_words(random.Random(0), 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (None, "A b"),
        (None, "alone"),
        (4, "c"),
    ]
    rows += [(6, long_text), (5, f"{long_text} and more")]
    schema = "doc_id bigint, text string, key int, row int, digest int"
    docs = table(spark, [(*row, n, n, n) for n, row in enumerate(rows)], schema)
    clusters = [(1, 3)] * 3 + [(4, 3)] * 3 + [(None, 1), (4, 1), (5, 2), (5, 2)]
    expected = [(doc_id, *cluster) for (doc_id, _), cluster in zip(rows, clusters)]
    assert Counter(map(tuple, duplicate_classes(docs).collect())) == Counter(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert deduped_df.agg(F.sort_array(F.collect_list("key"))).first()[0] == [
        0,
        3,
        6,
        7,
        9,
    ]


def test_empty_input_and_invalid_parameters(spark):
    assert duplicate_classes(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
