"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Every vector is assigned to a cell. The cells are concatenated and split into equal-sized shards, so a skewed
cell spans many shards. Each query probes the nearest cells first and is routed to the shards that hold them,
where the candidates are reranked exactly. Each shard returns only its top k per query.

A row is excluded if its id is null, or if its vector is null, zero, has a null or non-finite component, or
differs from the most common dimension. Duplicate rows count once, and an id with several vectors is represented
by the nearest one. Other columns are ignored, and empty input gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.arrays import boundaries, enumerate_runs, to_list_array
from txnrisk.llm.multi_index import Codebooks
from txnrisk.llm.workers import ship_package
from txnrisk.operators.frames import create_literal_df
from txnrisk.session import get_shuffle_partitions
from txnrisk.sources.scratch import stage

NUM_NEIGHBOURS = 5
NUM_CENTROIDS = 64
SAMPLE_ROWS = 20_000
TARGET_RECALL = 0.97
SHARD_ROWS = 8_192
QUERIES_PER_TASK = 4_096
MIN_CANDIDATES = 256

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_ROUNDING_TOLERANCE = 1e-12


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid_vector = is_finite & F.exists("embedding", lambda value: value != 0)
    return vectors_df.filter(F.col("vec_id").isNotNull() & is_valid_vector).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two, which is exact and prevents overflow."""
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` entries of one shard for each query routed to it."""
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(probes) and len(entries):
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = _to_scaled_matrix(entries["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        for query_id, query, probed_cells in zip(
            probes["vec_id"].to_pylist(),
            _to_scaled_matrix(probes["embedding"]),
            probes["cells"],
        ):
            rows = np.flatnonzero(
                np.isin(cells, probed_cells.values) & (ids != query_id)
            )
            if len(rows) > k:
                approx_scores = vectors[rows] @ query / norms[rows]
                rows = rows[
                    approx_scores
                    >= np.partition(approx_scores, -k)[-k] - _ROUNDING_TOLERANCE
                ]
            # A matrix product may round identical rows differently. This sum does not, so ties are broken by id.
            scores = (vectors[rows] * query).sum(axis=1) / (
                norms[rows] * np.linalg.norm(query)
            )
            top_k = np.lexsort((ids[rows], -scores))[:k]
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += ids[rows[top_k]].tolist()
            results["score"] += scores[top_k].tolist()
    return pa.table(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )


@dataclass(frozen=True)
class MultiIndex:
    """An index holding the ``entries`` with their ``cell``, the cell sizes, and the fraction probed per query."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: list[int]
    dimensions: int
    probe_share: float
    shard_rows: int = SHARD_ROWS
    queries_per_task: int = QUERIES_PER_TASK

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        k: int = NUM_NEIGHBOURS,
        target_recall: float = TARGET_RECALL,
        num_centroids: int = NUM_CENTROIDS,
        sample_rows: int = SAMPLE_ROWS,
    ) -> MultiIndex | None:
        """Index every valid row of ``vec_id`` and ``embedding``, or return None if there are none.

        The codebooks are trained on at most ``sample_rows`` distinct vectors. The probe fraction is tuned on the
        same sample to reach ``target_recall`` against a brute-force top-``k`` search.
        """
        valid_df = filter_valid_vectors(vectors_df)
        dimension = F.size("embedding")
        count_exprs = F.count("*").alias("rows"), F.approx_count_distinct(
            "vec_id"
        ).alias("ids")
        mode_row = (
            valid_df.groupBy(dimension.alias("length"))
            .agg(*count_exprs)
            .orderBy(F.desc("rows"), "length")
            .first()
        )
        if mode_row is None:
            return None
        valid_df = valid_df.filter(dimension == mode_row["length"])
        # Downsample by id hash first to keep the sort small, regardless of the number of partitions.
        downsampled_df = valid_df.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(mode_row["ids"])) < 2 * sample_rows
        )
        sample_df = (
            downsampled_df.select("embedding")
            .distinct()
            .orderBy(F.xxhash64("embedding"))
            .limit(sample_rows)
        )
        sample = _l2_normalize(_to_scaled_matrix(sample_df.toArrow()["embedding"]))
        codebooks = Codebooks.fit(sample, num_centroids)

        ship_package(vectors_df.sparkSession)
        cell_udf = F.arrow_udf(
            lambda batch: pa.array(
                codebooks.cells(_l2_normalize(_to_scaled_matrix(batch))), pa.int32()
            ),
            "int",
        )
        entries_df = stage(
            valid_df.distinct().withColumn("cell", cell_udf("embedding"))
        )
        size_by_cell = dict(entries_df.groupBy("cell").count().collect())
        cell_sizes = [
            size_by_cell.get(cell_id, 0) for cell_id in range(codebooks.centroids**2)
        ]
        probe_share = codebooks.share_for_recall(sample, k, target_recall)
        # Use smaller shards for a small index so that every core has one to rerank.
        rows_per_core = math.ceil(
            sum(cell_sizes) / vectors_df.sparkSession.sparkContext.defaultParallelism
        )
        return cls(
            codebooks,
            entries_df,
            cell_sizes,
            mode_row["length"],
            probe_share,
            min(SHARD_ROWS, rows_per_core),
        )

    def _sharded_entries(self) -> DataFrame:
        spans = zip(boundaries(self.cell_sizes).tolist(), self.cell_sizes)
        cell_rows = (
            {"cell": cell, "start": start, "size": size}
            for cell, (start, size) in enumerate(spans)
            if size
        )
        # Safe to broadcast: one row per cell.
        cells_df = F.broadcast(
            create_literal_df(
                self.entries.sparkSession,
                cell_rows,
                "cell int, start bigint, size bigint",
            )
        )
        shard = F.expr(f"(start + pmod(xxhash64(vec_id), size)) div {self.shard_rows}")
        return self.entries.join(cells_df, "cell").select(
            shard.alias("shard"), *self.entries.columns
        )

    def _probes(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return one row per query and target shard, with the ``cells`` to probe in that shard."""
        codebooks = self.codebooks
        sizes = self.cell_sizes
        offsets = boundaries(self.cell_sizes)
        first_shards = offsets[:-1] // self.shard_rows
        last_shards = (offsets[1:] - 1) // self.shard_rows
        num_candidates = max(
            math.ceil(self.probe_share * sum(sizes)), k + MIN_CANDIDATES
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, unit_vector in enumerate(
                    _l2_normalize(_to_scaled_matrix(batch["embedding"]))
                ):
                    cells = np.array(
                        codebooks.nearest_cells(unit_vector, sizes, num_candidates),
                        np.int32,
                    )
                    cells.sort()
                    cell_indices, shard_offsets = enumerate_runs(
                        last_shards[cells] - first_shards[cells] + 1
                    )
                    shards, counts = np.unique(
                        first_shards[cells[cell_indices]] + shard_offsets,
                        return_counts=True,
                    )
                    replicated = batch.take(np.full(len(shards), row)).append_column(
                        "shard", pa.array(shards)
                    )
                    yield replicated.append_column(
                        "cells", to_list_array(cells[cell_indices], counts)
                    )

        return queries_df.mapInArrow(
            route_queries,
            f"{queries_df.schema.toDDL()}, shard bigint, cells array<int>",
        )

    def search(self, queries_df: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours, with a 1-based ``rank`` and exact cosine similarity.

        The query's own id is excluded, and ties are broken by ascending ``vec_id``.
        """
        queries_df = stage(
            filter_valid_vectors(queries_df)
            .filter(F.size("embedding") == self.dimensions)
            .distinct()
        )
        num_salts = max(1, math.ceil(queries_df.count() / self.queries_per_task))
        probes_df = self._probes(
            queries_df.repartition(get_shuffle_partitions(queries_df.sparkSession)), k
        )
        probes_df = probes_df.withColumn(
            "lane", F.pmod(F.hash("vec_id"), F.lit(num_salts))
        )
        entries_df = self._sharded_entries().withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        cogrouped = probes_df.groupBy("shard", "lane").cogroup(
            entries_df.groupBy("shard", "lane")
        )
        candidates_df = cogrouped.applyInArrow(
            lambda probes, entries: _rerank(probes, entries, k),
            "query_id bigint, vec_id bigint, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        scores_df = (
            candidates_df.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        return scores_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def measure_recall(self, queries_df: DataFrame, k: int = NUM_NEIGHBOURS) -> float:
        """Return the recall@k of ``search`` against an exhaustive search, or 1 if there are no true neighbours."""
        exact_df = (
            replace(self, probe_share=1.0)
            .search(queries_df, k)
            .select("query_id", "vec_id")
        )
        joined_df = exact_df.join(self.search(queries_df, k), exact_df.columns, "left")
        num_expected, num_found = joined_df.agg(F.count("*"), F.count("rank")).first()
        return num_found / num_expected if num_expected else 1.0


def nearest_neighbours(
    vectors_df: DataFrame, queries_df: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Index ``vectors_df`` with the default settings and run a single ``search``."""
    index = MultiIndex.build(vectors_df, k)
    return (
        index.search(queries_df, k)
        if index
        else create_literal_df(vectors_df.sparkSession, [], _RESULT_SCHEMA)
    )
