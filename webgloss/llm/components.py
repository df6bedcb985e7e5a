"""Distributed connected components for graphs too large for a single machine.

Every edge points from a node to a smaller one, its parent. Two steps alternate until each node has
a single parent and that parent is a root:

1. Each task replaces its edges with stars centred on the smallest node of each local component.
2. Each edge is redirected to its parent's smallest parent.

These are the small-star and large-star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Neither increases the edge count, and long paths halve with every
iteration.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webgloss.llm.batches import Batches, map_partitions, regrouped
from webgloss.llm.skew import replicate_per_salt, add_salt, collect_salts
from webgloss.session import materialise

_EDGE_BATCH_BYTES = 8 * 2**20
_EDGE_SCHEMA = pa.schema({"node": "int64", "parent": "int64"})


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    Each row of ``adjacency`` has a ``node`` and a possibly partial array of its ``neighbours``.
    The smallest node of each component gets no output row.
    """
    edges = map_partitions(
        adjacency.select("node", "neighbours"), _adjacency_to_stars, _EDGE_SCHEMA
    )
    while True:
        edges_by_node = edges.repartition("node").sortWithinPartitions("node")
        stars = materialise(
            map_partitions(edges_by_node, _edges_to_stars, _EDGE_SCHEMA), "stars"
        )
        salted = add_salt(stars, "node")
        unconverged = materialise(_find_unconverged_nodes(salted), "unsettled-nodes")
        if unconverged.isEmpty():
            return stars.withColumnRenamed("parent", "component")
        shortcuts = replicate_per_salt(unconverged).withColumnRenamed("node", "parent")
        # Force a sort-merge join: Spark's size estimate ignores the per-salt replication and
        # would allow a broadcast.
        joined = salted.join(shortcuts.hint("merge"), ["parent", "salt"], "left")
        edges = joined.select(
            "node", F.coalesce("least_parent", "parent").alias("parent")
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents or both a parent and children, plus the child salts."""
    parent_nodes = edges.select(F.col("parent").alias("node"), "salt")
    endpoints = edges.drop("salt").unionByName(parent_nodes, allowMissingColumns=True)
    node_stats = endpoints.groupBy("node").agg(
        F.count("parent").alias("parents"),
        F.min("parent").alias("least_parent"),
        collect_salts(),
    )
    return node_stats.filter("parents > 1 OR (parents = 1 AND size(salts) > 0)").drop(
        "parents"
    )


def _adjacency_to_stars(batches: Batches) -> Batches:
    for batch in regrouped(batches, _EDGE_BATCH_BYTES):
        neighbours = batch["neighbours"]
        nodes = np.repeat(
            batch["node"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        yield _compute_star_edges(nodes, neighbours.flatten().to_numpy())


def _edges_to_stars(batches: Batches) -> Batches:
    for batch in regrouped(batches, _EDGE_BATCH_BYTES, key="node"):
        yield _compute_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())


def _compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node to the smallest node reachable through the given edges."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        [nodes[has_parent], nodes[roots][has_parent]], schema=_EDGE_SCHEMA
    )
