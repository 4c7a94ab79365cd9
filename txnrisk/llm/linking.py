"""Cluster buckets of candidates into groups of verified matches without enumerating every pair in a bucket.

Only the connected components are needed, so nodes that are already connected are not compared. While buckets are
large, each member is compared with one pivot per bucket, which merges a cluster of near duplicates in linear
time. After that, only minority members (``is_stray``: those outside the bucket's largest group) are compared with
the rest. The result is the same as an all-pairs comparison within every bucket.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components
from txnrisk.operators.filters import prefilter_by_keys
from txnrisk.sources.scratch import stage

# Thresholds on pending comparisons per member. Above FEW_COMPARISONS, run a first pivot round. Above
# MANY_COMPARISONS, run further rounds for as long as each one halves the number of comparisons.
FEW_COMPARISONS = 4
MANY_COMPARISONS = 256
MEMBERS_PER_TASK = 1024


def filter_shared_buckets(
    postings: DataFrame, is_indexed: Column | bool = True
) -> DataFrame:
    """Keep postings whose ``bucket`` has multiple postings, at least one of them indexed.

    The filter may let a few false positives through. Only bucket keys are shuffled.
    """
    bucket_stats = postings.groupBy("bucket").agg(
        ((F.count("*") > 1) & F.max(F.lit(is_indexed))).alias("is_shared")
    )
    return prefilter_by_keys(postings, bucket_stats.filter("is_shared"), "bucket")


def join_pair_attribute(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of ``nodes`` onto both sides of each (``a``, ``b``) pair, as ``<column>_a`` and ``<column>_b``."""
    for side in "ab":
        pairs = pairs.join(
            nodes.select(
                F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")
            ),
            side,
        )
    return pairs


def _unresolved_postings(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the postings of buckets with multiple groups, adding the node's ``root`` and the bucket's ``size``."""
    with_roots = postings.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    bucket_stats = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max("count").alias("most"),
            F.max_by("root", "count").alias("largest"),
        )
    )
    is_minority = (F.col("root") != F.col("largest")) | (F.col("most") == 1)
    members = with_roots.join(stage(bucket_stats.filter("most < size")), "bucket")
    return stage(
        members.select(*postings.columns, "root", "size", is_minority.alias("is_stray"))
    )


class Linker(ABC):
    """Groups nodes using a cheap prefilter on their sketches followed by exact verification."""

    @abstractmethod
    def may_match(self, left: Column, right: Column) -> Column:
        """Return a predicate that is false if the two sketches rule out a match."""

    @abstractmethod
    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the (``a``, ``b``) pairs that are true matches."""

    def groups(self, postings: DataFrame) -> DataFrame:
        """Map each linked ``node`` to its ``group``, given rows of ``bucket``, ``node``, ``copies`` and ``sketch``."""
        roots = postings.selectExpr("node", "node AS root").limit(0)
        prev_comparisons = math.inf
        for iteration in count():
            members = _unresolved_postings(postings, roots)
            num_members, comparisons = members.agg(
                F.count("*"), F.sum(F.when(F.col("is_stray"), F.col("size")))
            ).first()
            if not num_members:
                break
            max_comparisons = num_members * (
                MANY_COMPARISONS if iteration else FEW_COMPARISONS
            )
            is_last = (
                comparisons <= max_comparisons or 2 * comparisons > prev_comparisons
            )
            edges = (
                self.link_strays(members)
                if is_last
                else self._link_pivots(members, iteration)
            )
            roots = connected_components(edges.union(roots))
            if is_last:
                break
            # First-round pivots are not chosen at random, so a poor first round does not predict the next one.
            prev_comparisons = comparisons if iteration else math.inf
            postings = members.select(*postings.columns)
        return roots.union(roots.select("root", "root").distinct()).toDF(
            "node", "group"
        )

    def _link_pivots(self, members: DataFrame, iteration: int) -> DataFrame:
        """Compare each member with a pivot chosen from the minority members of its bucket.

        The first round picks the node with the most exact duplicates, since that tends to be the original.
        """
        priority = F.col("copies") * int(iteration == 0), F.xxhash64(
            "node", F.lit(iteration)
        )
        pivot = F.max(F.struct(*priority, "node", "root", "sketch")).alias("pivot")
        pairs = members.join(
            stage(members.filter("is_stray").groupBy("bucket").agg(pivot)), "bucket"
        )
        candidates = pairs.filter("root != pivot.root").filter(
            self.may_match(F.col("sketch"), F.col("pivot.sketch"))
        )
        return self.verify(
            candidates.selectExpr("node AS a", "pivot.node AS b").distinct()
        )

    def link_strays(self, members: DataFrame) -> DataFrame:
        """Compare each minority member with the members of the other groups in its bucket."""
        return self.verify(self.likely_pairs(members))

    def likely_pairs(self, members: DataFrame) -> DataFrame:
        left, right, condition = self._salted(members)
        pairs = left.join(right, condition).selectExpr(
            "least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b"
        )
        return pairs.distinct()

    def with_likely_partner(self, members: DataFrame) -> DataFrame:
        """Return the members that have a candidate match in another group of their bucket, without their sketches."""
        left, right, condition = self._salted(members)
        candidates = left.join(right, condition, "left_semi").union(
            right.join(left, condition, "left_semi")
        )
        return candidates.drop("salt", "sketch").distinct()

    def _salted(self, members: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
        """Return the minority members, all members and their join condition, salted to spread out large buckets."""
        num_salts = F.ceil(F.col("size") / MEMBERS_PER_TASK)
        left = members.filter("is_stray").withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        right = members.withColumn("salt", F.pmod(F.xxhash64("node"), num_salts))
        is_pending = F.expr(
            "a.bucket = b.bucket AND a.salt = b.salt AND (NOT b.is_stray OR a.root < b.root)"
        )
        return (
            left.alias("a"),
            right.alias("b"),
            is_pending & self.may_match(F.col("a.sketch"), F.col("b.sketch")),
        )
