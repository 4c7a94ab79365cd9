"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import estimate_input_bytes
from txnrisk.sources.scratch import stage

BYTES_PER_TASK = 4 << 20


def _stage_coalesced(edges: DataFrame) -> DataFrame:
    """Stage and coalesce the edges, which are usually far fewer than the rows the session's partitions were sized for."""
    staged = stage(edges)
    return staged.coalesce(
        max(1, math.ceil(estimate_input_bytes(staged) / BYTES_PER_TASK))
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the smallest node of its component as ``root``.

    Roots themselves are omitted. Each iteration hooks every node to its smallest neighbour, pointer-jumps to
    that neighbour's parent, and relabels the endpoints of all other edges. The edge count never grows, and path
    lengths halve. Both sides of each join are materialized, so adaptive query execution can split the skewed
    partition of a root with many children.
    """
    edges = _stage_coalesced(
        edge_list.select(
            F.greatest(*edge_list.columns), F.least(*edge_list.columns)
        ).toDF("node", "root")
    )
    while True:
        parents = _stage_coalesced(
            edges.groupBy("node").agg(F.min("root").alias("hook"))
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "next_hook"), "root", "left"
        )
        src = F.when(F.col("root") == F.col("hook"), F.col("node")).otherwise(
            F.col("hook")
        )
        dst = F.coalesce("next_hook", "root")
        changed = F.max((src != F.col("node")) | (dst != F.col("root"))).alias("moved")
        canonical_edge = F.greatest(src, dst).alias("node"), F.least(src, dst).alias(
            "root"
        )
        edges = _stage_coalesced(
            joined.filter(src != dst).groupBy(*canonical_edge).agg(changed)
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
