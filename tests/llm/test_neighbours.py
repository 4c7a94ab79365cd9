"""Tests for the inverted multi-index, validated against brute-force nearest neighbour search."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.llm.support import table
from tests.support import data_folder
from txnrisk.llm import jobs
from txnrisk.llm.multi_index import Codebooks
from txnrisk.llm.neighbours import MultiIndex, nearest_neighbours


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_cells_are_traversed_in_distance_order():
    points = l2_normalize(np.random.default_rng(0).normal(size=(300, 7)))
    codebooks = Codebooks.fit(points, 9)
    centroids = np.array(
        [
            np.concatenate([a, b])
            for a in codebooks.halves[0]
            for b in codebooks.halves[1]
        ]
    )
    order = list(codebooks.traverse(points[0]))
    assert order == list(np.argsort(np.linalg.norm(centroids - points[0], axis=1)))
    assert order[0] == codebooks.cells(points)[0]


def test_recall_and_exact_scores(spark):
    rows = pd.read_parquet(f"{data_folder('sf0.1')}/embeddings.parquet")
    vectors = l2_normalize(np.stack(rows.embedding).astype(float))
    cosine_sim = pd.DataFrame(vectors @ vectors.T, rows.vec_id, rows.vec_id)
    actual = (
        jobs.embedding_neighbours(spark, data_folder("sf0.1"))
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    assert set(actual.query_id) == set(rows.vec_id[rows.vec_id % 50 == 0])
    hits = 0
    for query_id, top_k in actual.groupby("query_id"):
        assert (
            list(top_k["rank"]) == [1, 2, 3, 4, 5]
            and top_k.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(
            top_k.score, cosine_sim[query_id][top_k.vec_id], rtol=0, atol=1e-14
        )
        hits += top_k.vec_id.isin(
            cosine_sim[query_id].drop(query_id).nlargest(5).index
        ).sum()
    assert hits >= 0.9 * len(actual)


def test_clustered_data_needs_few_probes_and_skewed_cell_is_sharded(spark, as_if_large):
    rng = np.random.default_rng(0)
    points = (
        np.repeat(rng.normal(size=(100, 8)), 30, axis=0)
        + rng.normal(size=(3000, 8)) / 10
    )
    points[::3] = points[0]
    vectors = table(
        spark, enumerate(points.tolist()), "vec_id bigint, embedding array<float>"
    )
    index = replace(MultiIndex.build(vectors), shard_rows=200, queries_per_task=20)
    queries = vectors.where("vec_id % 50 = 0")
    assert (
        index.probe_share < 0.1
        and sum(index.cell_sizes) == 3000
        and index.measure_recall(queries) >= 0.9
    )
    assert [
        row.vec_id
        for row in sorted(index.search(queries).where("query_id = 0").collect())
    ] == [3, 6, 9, 12, 15]


def test_edge_cases(spark):
    valid_rows = [
        (1, [1e200, 0]),
        (1, [1e200, 0]),
        (3, [1e-200, 1e-200]),
        (2, [1e-200, 1e-200]),
        (4, [-1, 0]),
    ]
    invalid_rows = [
        (None, [1, 0]),
        (5, None),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [1, "NaN"]),
        (9, ["Infinity", 1]),
    ]
    rows = [
        (*row, 0, 0) for row in [*valid_rows, *invalid_rows, (10, []), (11, [1, 0, 0])]
    ]
    vectors = table(
        spark, rows, "vec_id bigint, embedding array<double>, cell int, score int"
    )
    actual = sorted(
        nearest_neighbours(vectors, vectors.where("vec_id = 1 OR vec_id > 4")).collect()
    )
    assert actual == [
        (1, 1, 2, pytest.approx(0.5**0.5)),
        (1, 2, 3, pytest.approx(0.5**0.5)),
        (1, 3, 4, -1.0),
    ]
    empty_df = nearest_neighbours(vectors.limit(0), vectors)
    assert (
        empty_df.columns == ["query_id", "rank", "vec_id", "score"]
        and empty_df.collect() == []
    )
    assert (
        nearest_neighbours(
            vectors.where("vec_id = 4"), vectors.where("vec_id = 4")
        ).collect()
        == []
    )
