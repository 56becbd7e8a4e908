"""Traversal of graphs where each node has at most one parent, such as replication or lock waits.

All traversals use pointer jumping, doubling the path length in each iteration, so a chain of n
nodes takes about log2(n) joins and the transitive closure is never built. `links` has the `by`
columns (which identify independent graphs), `node` and `parent`. A parent is either null or a node
in the same graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from opsight.operators.joins import union_by_name
from opsight.session import materialize


def trace_to_roots(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each node's `root` and `depth`. Both are null if its path leads into a cycle."""
    paths = links.select(
        *by,
        "node",
        coalesce("parent", "node").alias("reached"),
        col("parent").isNotNull().cast("bigint").alias("depth"),
        col("parent").isNull().alias("ended"),
    )
    prev_pending_count = None
    while prev_pending_count != 0:
        paths, pending_count = _checkpoint_and_count(
            _extend_paths(paths, by), counted=~col("ended")
        )
        if pending_count == prev_pending_count:
            break
        prev_pending_count = pending_count
    return paths.select(
        *by,
        "node",
        when(col("ended"), col("reached")).alias("root"),
        when(col("ended"), col("depth")).alias("depth"),
    )


def _extend_paths(paths: DataFrame, by: Sequence[str]) -> DataFrame:
    next_hops = paths.select(
        *by,
        col("node").alias("reached"),
        struct("reached", "depth", "ended").alias("onward"),
    )
    extended = (
        paths.filter(~col("ended"))
        .join(next_hops, [*by, "reached"])
        .select(
            *by,
            "node",
            "onward.reached",
            (col("depth") + col("onward.depth")).alias("depth"),
            "onward.ended",
        )
    )
    return union_by_name(paths.filter("ended"), extended)


def find_cycle_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes that are part of a cycle.

    The set of reachable nodes shrinks as the path length doubles, until only cycle nodes remain.
    """
    paths = links.select("node", "parent").dropna()
    prev_node_count = None
    while True:
        # Drop nodes with no incoming path, since they cannot be part of a cycle.
        next_hops = paths.toDF("parent", "onward")
        endpoints = paths.select(col("parent").alias("node")).distinct()
        extended = paths.join(endpoints, "node").join(next_hops, "parent")
        paths, node_count = _checkpoint_and_count(
            extended.select("node", col("onward").alias("parent"))
        )
        if node_count in (0, prev_node_count):
            return paths.select("node")
        prev_node_count = node_count


def count_descendants(links: DataFrame) -> DataFrame:
    """Count the `descendants` of each node in an acyclic graph."""
    # After k iterations, `parent` is 2**k levels up and `size` counts subtree nodes at depth < 2**k.
    nodes = links.select("node", "parent", lit(1).cast("bigint").alias("size"))
    pending_count = None
    while pending_count != 0:
        edges = nodes.filter(col("parent").isNotNull())
        next_hops = edges.select(
            col("node").alias("parent"), col("parent").alias("onward")
        )
        merged = union_by_name(
            nodes.select("node", "size"),
            edges.select(col("parent").alias("node"), "size"),
            edges.join(next_hops, "parent").select(
                "node", col("onward").alias("parent")
            ),
        )
        updated = merged.groupBy("node").agg(
            F.max("parent").alias("parent"), F.sum("size").alias("size")
        )
        nodes, pending_count = _checkpoint_and_count(
            updated, counted=col("parent").isNotNull()
        )
    return nodes.select("node", (col("size") - 1).alias("descendants"))


def _checkpoint_and_count(
    df: DataFrame, counted: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count the rows matching `counted`, or all rows if it is None."""
    checkpointed = materialize(df)
    return (
        checkpointed,
        (checkpointed if counted is None else checkpointed.filter(counted)).count(),
    )
