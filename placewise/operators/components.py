"""Connected components of an undirected graph with `bigint` node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.plans.checkpoints import Measured, checkpoint, measure
from placewise.plans.joins import lookup

MAX_EDGES_PER_TASK = 200_000
_NODE_BYTES = 32


def connected_components(
    edges: DataFrame, max_edges: int | None = None, seed: int = 0
) -> Measured:
    """Label each non-isolated `node` in `edges` (`src`, `dst`) with its `component`, the smallest node id in it.

    Large graphs use randomized contraction: every node merges into the neighbour with the lowest hash, which
    removes a constant fraction of the nodes regardless of topology (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Once the edge count, or the caller's upper bound `max_edges`, is
    small enough, the remaining graph is processed in a single task.
    """
    canonical_edges = edges.filter("src != dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    if max_edges is not None and max_edges <= MAX_EDGES_PER_TASK:
        return _find_components_in_one_task(canonical_edges.distinct(), max_edges)
    graph = measure(canonical_edges.distinct())
    if graph.rows <= MAX_EDGES_PER_TASK:
        return _find_components_in_one_task(graph.frame, graph.rows)

    def hash_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("hash"),
            F.col(node_col).alias("node"),
        )

    symmetric_edges = graph.frame.union(graph.frame.select("dst", "src"))
    min_hash_node = F.min(F.least(hash_sort_key("src"), hash_sort_key("dst")))["node"]
    leaders = measure(
        symmetric_edges.groupBy(F.col("src").alias("node")).agg(
            min_hash_node.alias("leader")
        )
    )

    src_contracted = lookup(
        graph.frame, leaders.renamed(node="src"), ["src"]
    ).selectExpr("leader AS src", "dst")
    contracted_edges = lookup(
        src_contracted, leaders.renamed(node="dst"), ["dst"]
    ).selectExpr("src", "leader AS dst")
    leader_components = connected_components(contracted_edges, seed=seed + 1).renamed(
        node="leader"
    )
    node_labels = lookup(leaders.frame, leader_components, ["leader"], "left")
    node_labels = checkpoint(
        node_labels.selectExpr("node", "coalesce(component, leader) AS island")
    )
    component_ids = node_labels.groupBy("island").agg(F.min("node").alias("component"))
    return measure(
        lookup(node_labels, component_ids, ["island"]).select("node", "component")
    )


def _find_components_in_one_task(edges: DataFrame, max_edges: int) -> Measured:
    components = edges.coalesce(1).mapInArrow(
        _union_find, "node bigint, component bigint"
    )
    return Measured(checkpoint(components), 2 * max_edges, 2 * max_edges * _NODE_BYTES)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: link each root to its smallest neighbour and compress paths until convergence."""
    edge_arrays = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
