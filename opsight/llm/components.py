"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from opsight.llm.frames import aggregate_for_skew_join, stage, stage_and_sum


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `component`, identified by its root (minimum node ID).

    `raw_edges` has two columns of node IDs. Self-loops, duplicates and edges with a null endpoint
    are ignored. Each step is an aggregation and a join, so no task holds all neighbours of a node,
    and a chain of n nodes converges in O(log n) steps.
    """
    edges = stage(_canonicalize_edges(raw_edges))
    while True:
        symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
        nodes = symmetric_edges.groupBy("node").agg(
            least(F.min("other"), "node").alias("least"), count("*").alias("degree")
        )
        is_internal = (col("least") < col("node")) & (col("degree") > 1)
        nodes, counts = stage_and_sum(nodes, inner=is_internal)
        if not counts["inner"]:
            return edges.toDF("node", "component")
        edges = stage(_small_star(_large_star(edges, nodes)))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from `high` to `low`, dropping duplicates and self-loops."""
    endpoints = [
        greatest("one", "other").alias("high"),
        least("one", "other").alias("low"),
    ]
    return (
        edges.toDF("one", "other").filter("one <> other").select(*endpoints).distinct()
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.select(col("node").alias("low"), "least")
    return edges.join(min_neighbours, "low").select("high", col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = edges.join(
        aggregate_for_skew_join(edges, "high", least=F.min("low")), "high"
    )
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(edges_with_min.select(source_node, "least"))
