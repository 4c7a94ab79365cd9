"""Exact and near-duplicate document detection with DartMinHash and LSH banding.

Two texts match if the weighted Jaccard similarity of their lower-cased word shingles, each weighted by its count,
reaches the threshold. Matches are transitive. Candidate pairs share a signature band, and every match is verified
on the full texts. Only signatures and the candidates' texts are shuffled.

A null text is treated as empty, and all texts without words are duplicates of each other. A text shorter than one
shingle only matches texts with the same words. Null ids, duplicate ids and duplicate rows are allowed. Other
columns may have any name, and empty input gives empty output.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import mix64, to_list_array
from txnrisk.llm.dart_minhash import WeightedSets
from txnrisk.llm.joins import first_document_per_key
from txnrisk.llm.linking import (
    MEMBERS_PER_TASK,
    Linker,
    filter_shared_buckets,
    join_pair_attribute,
)
from txnrisk.llm.workers import map_texts, iter_slices, sanitize_text
from txnrisk.operators.filters import prefilter_by_keys
from txnrisk.sources.scratch import stage

NUM_HASHES = 128
# Maximum rate at which banding and the sketch filter each miss a pair exactly at the threshold. More similar pairs
# are missed less often.
FALSE_NEGATIVE_RATE = 1e-4
LARGE_BUCKET_SIZE = 16
BLOCK_BYTES = 4 << 20

_SIGNATURE_SCHEMA = "struct<bands: array<bigint>, sketch: array<bigint>>"
_SKETCH_BITS = 4
_SKETCH_WORDS = NUM_HASHES // 64


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate criteria, and the signatures and filters derived from them."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0.1 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be from 0.1 to 1, and a shingle needs a word"
            )

    @property
    def band_rows(self) -> int:
        """The largest band size that stays within ``FALSE_NEGATIVE_RATE``, which minimises false positives."""
        sizes = range(1, NUM_HASHES + 1)
        return max(
            size
            for size in sizes
            if (1 - self.threshold**size) ** (NUM_HASHES // size) <= FALSE_NEGATIVE_RATE
        )

    @property
    def max_mismatches(self) -> int:
        """The maximum number of sketch coordinates in which near duplicates may differ, from the binomial tail."""
        mismatch_prob = (1 - self.threshold) * (1 - 2**-_SKETCH_BITS)
        tail_prob = 0.0
        k = NUM_HASHES + 1
        while tail_prob <= FALSE_NEGATIVE_RATE:
            k -= 1
            tail_prob += (
                math.comb(NUM_HASHES, k)
                * mismatch_prob**k
                * (1 - mismatch_prob) ** (NUM_HASHES - k)
            )
        return k

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's band keys and a ``sketch`` of the low bits of each coordinate, stored as bit planes."""
        signatures = WeightedSets.of_shingles(texts, self.shingle_words).signatures(
            NUM_HASHES
        )
        bands = signatures[:, : NUM_HASHES - NUM_HASHES % self.band_rows].reshape(
            len(texts), -1, self.band_rows
        )
        bit_planes = [
            np.packbits(signatures >> bit & 1 == 1, axis=1)
            for bit in range(_SKETCH_BITS)
        ]
        fields = (
            mix64(bands).sum(axis=2).view(np.int64),
            np.hstack(bit_planes).view(np.int64),
        )
        list_arrays = [
            to_list_array(field.ravel(), np.full(len(texts), field.shape[1]))
            for field in fields
        ]
        return pa.StructArray.from_arrays(list_arrays, ["bands", "sketch"])

    def may_match(self, left: Column, right: Column) -> Column:
        differences = [
            left[word].bitwiseXOR(right[word])
            for word in range(_SKETCH_BITS * _SKETCH_WORDS)
        ]
        diffs_by_word = (
            differences[word::_SKETCH_WORDS] for word in range(_SKETCH_WORDS)
        )
        mismatches = (
            F.bit_count(reduce(lambda a, b: a.bitwiseOR(b), diffs))
            for diffs in diffs_by_word
        )
        return reduce(operator.add, mismatches) <= self.max_mismatches

    def of_pairs(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Compute the exact similarity of each pair of texts. Each distinct text is shingled once per batch."""
        similarities, offset = [], 0
        for batch in iter_slices(left_texts):
            texts = pa.concat_arrays(
                [batch, right_texts.slice(offset, len(batch))]
            ).dictionary_encode()
            shingle_sets = WeightedSets.of_shingles(
                texts.dictionary, self.shingle_words
            )
            similarities.append(
                shingle_sets.similarities(*texts.indices.to_numpy().reshape(2, -1))
            )
            offset += len(batch)
        return pa.array(np.concatenate(similarities))

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Given rows of ``node`` and ``text``, link each node to the first node in its connected component."""
        shingle_sets = WeightedSets.of_shingles(
            tile["text"].combine_chunks(), self.shingle_words
        )
        adjacency = shingle_sets.similarity_matrix() >= self.threshold
        nodes = tile["node"].to_numpy()
        roots = np.full(len(nodes), -1)
        for start in range(len(nodes)):
            frontier = [start] if roots[start] < 0 else []
            while len(frontier):
                roots[frontier] = start
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        return pa.table({"a": nodes, "b": nodes[roots]}).filter(nodes != nodes[roots])


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")


def _row_locator() -> Column:
    """Build a lookup key for one copy of a text, so that its other duplicates need not be fetched."""
    return F.xxhash64("doc_id", "text").alias("address")


def _pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


class _TextLinker(Linker):
    """Verifies candidates on their full texts, which are fetched from ``docs`` only for the nodes that need them."""

    def __init__(
        self, docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
    ) -> None:
        self._docs = docs
        self._nodes = nodes
        self._similarity = similarity

    def may_match(self, left: Column, right: Column) -> Column:
        return self._similarity.may_match(left, right)

    def verify(self, pairs: DataFrame) -> DataFrame:
        pairs = stage(pairs)
        return self._link_pairs(pairs, self._texts(_pair_nodes(pairs)))

    def link_strays(self, members: DataFrame) -> DataFrame:
        """Compare small buckets pair by pair, and large buckets block by block using matrix products.

        Sketches cannot prune a cluster whose similarities are just below the threshold, so the pairs of a large
        bucket are never enumerated.
        """
        is_large_bucket = F.col("size") > LARGE_BUCKET_SIZE
        large_bucket_members = stage(
            self.with_likely_partner(members.filter(is_large_bucket))
        )
        pairs = stage(self.likely_pairs(members.filter(~is_large_bucket)))
        texts = self._texts(
            _pair_nodes(pairs).union(large_bucket_members.select("node"))
        )
        edges = self._link_pairs(pairs, texts)
        return (
            edges
            if large_bucket_members.isEmpty()
            else edges.union(self._link_tiles(large_bucket_members, texts))
        )

    def _link_pairs(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        score_pairs = self._similarity.of_pairs
        score_udf = F.arrow_udf(
            lambda left, right: score_pairs(left, right), "double"
        ).asNondeterministic()
        scored = join_pair_attribute(pairs, texts, "text").select(
            "a", "b", score_udf("text_a", "text_b").alias("exact")
        )
        return scored.filter(F.col("exact") >= self._similarity.threshold).drop("exact")

    def _link_tiles(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        spanning_links = self._similarity.spanning_links
        block_fraction = F.col("bytes") / BLOCK_BYTES + 1 / MEMBERS_PER_TASK
        block_counts = stage(
            members.groupBy("bucket").agg(F.ceil(F.sum(block_fraction)).alias("blocks"))
        )
        tiles = F.expr(
            "explode(transform(sequence(0, blocks - 1), other -> array(pmod(hash(node), blocks), other)))"
        )
        tiled = (
            members.join(block_counts, "bucket")
            .withColumn("tile", tiles)
            .withColumn("tile", F.sort_array("tile"))
        )
        grouped = tiled.join(texts, "node").groupBy("bucket", "tile")
        return grouped.applyInArrow(
            lambda tile: spanning_links(tile), "a bigint, b bigint"
        )

    def _texts(self, nodes: DataFrame) -> DataFrame:
        nodes = stage(
            self._nodes.select("node", "address", "digest").join(
                nodes, "node", "left_semi"
            )
        )
        rows = prefilter_by_keys(
            self._docs.select(_row_locator(), "text"), nodes, "address"
        ).select("*", _text_digest())
        texts = rows.dropDuplicates(["address", "digest"]).join(
            nodes, ["address", "digest"]
        )
        return stage(texts.select("node", sanitize_text("text").alias("text")))


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``digest``, smallest ``doc_id``, row count (``copies``) and cluster (``group``)."""
    signature = map_texts(docs.sparkSession, similarity.sign, "text", _SIGNATURE_SCHEMA)
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    distinct_texts = (
        docs.select(
            "doc_id",
            _text_digest(),
            _row_locator(),
            num_bytes,
            signature.alias("signature"),
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("address").alias("address"),
            F.count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
            *(
                F.first(F.col("signature")[name]).alias(name)
                for name in ("bands", "sketch")
            ),
        )
    )
    nodes = stage(distinct_texts.withColumn("node", F.monotonically_increasing_id()))
    postings = nodes.select(
        F.explode("bands").alias("bucket"), "node", "copies", "sketch", "bytes"
    )
    groups = _TextLinker(docs, nodes, similarity).groups(
        stage(filter_shared_buckets(postings))
    )
    clustered = nodes.join(groups, "node", "left")
    return stage(
        clustered.select(
            "digest", "doc_id", "copies", F.coalesce("group", "node").alias("group")
        )
    )


def _find_duplicate_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``digest`` in a multi-row cluster, with the cluster's id and size and an ``is_first`` flag."""
    texts = _cluster_texts(docs, similarity)
    canonical = F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "digest")
    ).alias("first")
    clusters = (
        texts.groupBy("group")
        .agg(canonical, F.sum("copies").alias("class_size"))
        .filter("class_size > 1")
    )
    return texts.join(stage(clusters), "group").selectExpr(
        "digest",
        "first.doc_id AS class_id",
        "class_size",
        "digest = first.digest AS is_first",
    )


def duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's smallest id (``class_id``) and row count (``class_size``)."""
    duplicates = stage(_find_duplicate_texts(docs, similarity))
    return (
        docs.select("doc_id", _text_digest())
        .join(duplicates, "digest", "left")
        .selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(class_size, 1) AS class_size",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, with all its columns: the first by ``doc_id`` (nulls last), then by digest."""
    keys_to_drop = (
        _find_duplicate_texts(docs, similarity)
        .filter("NOT is_first")
        .selectExpr("digest AS key")
    )
    return (
        first_document_per_key(docs, _text_digest())
        .join(keys_to_drop, "key", "left_anti")
        .select("row.*")
    )
