"""Exact and fuzzy line-level deduplication across a corpus. Everything runs in the JVM.

Exact duplicates are aggregated first. Each distinct line is then indexed under ``max_edits + 1`` segment keys and
probes the indexes for its own and slightly shorter lengths. The resulting candidates are verified by edit distance.
Only digests, keys and the few candidate lines are shuffled, plus one shuffle of the documents to rewrite them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import edit_distance
from txnrisk.llm.linking import Linker, filter_shared_buckets, join_pair_attribute
from txnrisk.operators.filters import prefilter_by_keys
from txnrisk.session import get_shuffle_partitions
from txnrisk.sources.scratch import stage

MAX_EDITS = 2
MIN_FUZZY_MATCH_LENGTH = 16

_TRIM_CHARS = " \t\r"


def _document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids, and sorts by id with nulls last."""
    doc_id = F.col("doc_id").cast("long")
    non_null_id = F.coalesce(doc_id, F.lit(0)).alias("doc_id")
    text_hash = F.xxhash64("text").alias("text_hash")
    return F.struct(doc_id.isNull().alias("has_no_id"), non_null_id, text_hash).alias(
        "document"
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _lines(keyed_docs: DataFrame) -> DataFrame:
    """Explode documents into one row per trimmed ``line``, with its document key and position as ``place``."""
    lines = keyed_docs.select(
        "document", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    return lines.select(
        F.struct("document", "position").alias("place"),
        _trim_line(F.col("line")).alias("line"),
    )


def _distinct_lines(
    keyed_docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return one ``node`` per distinct line, with its first ``place``, count (``copies``) and index/probe ``keys``."""
    length = F.col("length")
    lines = _lines(keyed_docs).withColumn("length", F.length("line"))
    lengths = {
        "own_width": length,
        "shorter_width": F.greatest(length - max_edits, F.lit(min_length)),
    }
    lines = lines.withColumns(
        {
            name: edit_distance.segment_width(size, max_edits)
            for name, size in lengths.items()
        }
    )
    own_keys, shorter_keys = (
        edit_distance.segment_keys(F.col("line"), F.col(name), max_edits)
        for name in lengths
    )
    keys = F.when(F.col("own_width") == F.col("shorter_width"), own_keys).otherwise(
        F.concat(own_keys, shorter_keys)
    )
    distinct_lines = (
        lines.select(
            "place",
            F.unhex(F.md5("line")).alias("digest"),
            F.when(length >= min_length, keys).alias("keys"),
        )
        .groupBy("digest")
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("keys").alias("keys"),
        )
    )
    return stage(
        distinct_lines.select(
            F.monotonically_increasing_id().alias("node"), "place", "copies", "keys"
        )
    )


def _fetch_lines(
    keyed_docs: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Fetch the ``line`` of each candidate node, with its prefix parities as ``sketch`` and its ``projections``."""
    lines = _lines(
        prefilter_by_keys(keyed_docs, candidates.select("place.document"), "document")
    )
    lines = prefilter_by_keys(lines, candidates, "place").join(
        candidates.select("node", "place").distinct(), "place"
    )
    return stage(
        lines.distinct()
        .repartition(get_shuffle_partitions(keyed_docs.sparkSession), "node")
        .withColumn("codes", edit_distance.code_points(F.col("line")))
        .withColumn("sketch", edit_distance.prefix_parities(F.col("codes")))
        .withColumn(
            "projections", edit_distance.projection_keys(F.col("codes"), max_edits)
        )
        .drop("codes")
    )


class _LineLinker(Linker):
    def __init__(self, lines: DataFrame, max_edits: int) -> None:
        self._lines, self._max_edits = lines, max_edits

    def may_match(self, left: Column, right: Column) -> Column:
        return edit_distance.passes_parity_filter(left, right, self._max_edits)

    def verify(self, pairs: DataFrame) -> DataFrame:
        distance = edit_distance.bounded_edit_distance(
            F.col("line_a"), F.col("line_b"), self._max_edits
        )
        return (
            join_pair_attribute(pairs, self._lines, "line")
            .filter(distance <= self._max_edits)
            .select("a", "b")
        )


def _find_near_duplicate_lines(
    keyed_docs: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of every distinct line that is not the first in its near-duplicate group."""
    probes = distinct_lines.select(
        "node", "place", "copies", F.posexplode("keys").alias("number", "bucket")
    )
    candidates = stage(
        filter_shared_buckets(probes, is_indexed=F.col("number") <= max_edits)
    )
    lines = _fetch_lines(keyed_docs, candidates, max_edits)
    # Lines generated from the same template share whole segments, so split their buckets further by projection key.
    postings = (
        candidates.select("node", "bucket", "copies")
        .join(lines, "node")
        .withColumn("part", F.explode("projections"))
    )
    postings = stage(
        postings.select(
            F.xxhash64("bucket", "part").alias("bucket"), "node", "copies", "sketch"
        )
    )
    members = (
        _LineLinker(lines, max_edits)
        .groups(postings)
        .join(lines.select("node", "place"), "node")
    )
    first_occurrences = members.groupBy("group").agg(F.min("place").alias("place"))
    return members.select("place").join(first_occurrences, "place", "left_anti")


def _rebuild_texts(docs: DataFrame, kept_positions: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines at the ``kept`` positions of its ``document``."""
    # Use a shuffle hash join with the positions as the build side to avoid sorting the texts.
    rows = docs.select(_document_key(), F.struct("*").alias("row")).join(
        kept_positions.hint("shuffle_hash"), "document", "left"
    )
    blank_positions = F.array_compact(
        F.transform("lines", lambda line, pos: F.when(_trim_line(line) == "", pos))
    )
    positions = F.sort_array(
        F.array_union(F.coalesce("kept", F.array()), blank_positions)
    )
    text = F.array_join(F.transform(positions, lambda pos: F.col("lines")[pos]), "\n")
    # Exploding a single-element array blocks pushdown of a later filter, which would re-split the text for each line.
    rows = rows.withColumn("lines", F.split("row.text", "\n")).withColumn(
        "text", F.explode(F.array(text))
    )
    return rows.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_FUZZY_MATCH_LENGTH,
) -> DataFrame:
    """Keep only the first line in each group of exact or near duplicates, preserving all rows and columns.

    Lines are compared after trimming spaces, tabs and carriage returns. Two lines match if they are equal, or if
    both have at least ``min_length`` code points and are within ``max_edits``. Shorter lines must match exactly,
    since an edit changes their meaning. Matches are transitive. Lines are ordered by ``doc_id`` (nulls last), then
    by position; different texts with the same id are ordered by hash.

    Blank lines and null texts are preserved, and a text may end up empty. Long lines are never truncated for
    comparison. Rows with the same id and text are treated as one document and get the same result. Other columns
    may have any name.
    """
    if not 0 <= max_edits < min(min_length, 16):
        raise ValueError("max_edits must be from 0 to 15, and below min_length")
    keyed_docs = docs.select(_document_key(), "text")
    distinct_lines = _distinct_lines(keyed_docs, max_edits, min_length)
    first_occurrences = distinct_lines.selectExpr(
        "place.document", "place.position AS first"
    )
    near_duplicates = _find_near_duplicate_lines(
        keyed_docs, distinct_lines, max_edits
    ).selectExpr("place.document", "place.position AS near_copy")
    kept_positions = F.array_except(
        F.collect_list("first"), F.collect_list("near_copy")
    ).alias("kept")
    return _rebuild_texts(
        docs,
        stage(
            first_occurrences.unionByName(near_duplicates, allowMissingColumns=True)
            .groupBy("document")
            .agg(kept_positions)
        ),
    )


def drop_blank(docs: DataFrame) -> DataFrame:
    """Drop rows whose ``text`` is null or only whitespace, such as duplicate documents emptied by ``dedup_lines``."""
    return docs.filter(F.col("text").rlike(r"\S"))
