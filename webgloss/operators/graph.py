"""Multi-source breadth-first search over category graphs, across all wikis at once.

``start_nodes`` has the columns ``wiki``, ``category`` and ``label``, and is at depth 1. ``edges``
has ``wiki``, ``category`` and ``child``. Each level takes one join with the edges, after which
paths that reach the same category are merged. The cost therefore scales with the number of edges
rather than the number of paths, and cycles are handled safely.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webgloss.operators.annotate import annotate
from webgloss.operators.joins import prefilter_for_join
from webgloss.operators.ranking import keep_first
from webgloss.session import materialise_if_needed, new_scratch_path
from webgloss.sources import storage
from webgloss.sources.sinks import write_parquet

NODE_KEYS = ["wiki", "category"]


def find_reachable_per_label(
    start_nodes: DataFrame, edges: DataFrame, max_depth: int
) -> DataFrame:
    """Return the categories each label reaches within ``max_depth``, with the minimum ``depth``."""
    levels = _traverse_levels(start_nodes, edges, max_depth, DataFrame.distinct)
    return levels.groupBy(*NODE_KEYS, "label").agg(F.min("depth").alias("depth"))


def find_reachable_with_min_label(
    start_nodes: DataFrame, edges: DataFrame, max_depth: int
) -> DataFrame:
    """Return one row per category within ``max_depth``, with the smallest label that reaches it."""
    levels = _traverse_levels(start_nodes, edges, max_depth, _min_label_per_node)
    return keep_first(levels, NODE_KEYS, ["label", "depth"])


def find_reachable_from_nearest_start(
    start_nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return one row per reachable category, at any depth, with its nearest start node's label.

    Ties are broken by the smallest label. Each level's newly visited categories are materialised,
    which truncates the lineage and writes each category only once.
    """
    spark = edges.sparkSession
    new_nodes = _min_label_per_node(start_nodes)
    scratch_dir = new_scratch_path(spark, "walk")
    for depth in count(1):
        frontier, metrics = write_parquet(
            new_nodes, storage.join(scratch_dir, f"depth={depth}")
        )
        storage.remove_on_exit(spark, scratch_dir)
        visited = spark.read.schema(frontier.schema).parquet(
            storage.literal(scratch_dir)
        )
        if not metrics["rows"]:
            return visited
        new_nodes = _filter_unvisited(_follow(frontier, edges), visited)


def _filter_unvisited(arrivals: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the unvisited nodes in ``arrivals``, prefiltering ``visited`` to limit the shuffle."""
    candidates = materialise_if_needed(_min_label_per_node(arrivals), "arrivals")
    return candidates.join(
        prefilter_for_join(visited, candidates, NODE_KEYS).hint("merge"),
        NODE_KEYS,
        "left_anti",
    )


def _min_label_per_node(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*NODE_KEYS).agg(F.min("label").alias("label"))


def _follow(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand the frontier to its child categories, with one row per edge and propagated label."""
    outgoing_edges = annotate(edges, frontier, NODE_KEYS, "label", required=True)
    return outgoing_edges.select("wiki", F.col("child").alias("category"), "label")


def _traverse_levels(
    start_nodes: DataFrame,
    edges: DataFrame,
    max_depth: int,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return, for each depth, the categories reachable by a path of exactly that length."""
    frontiers = [
        materialise_if_needed(
            deduplicate(start_nodes.select(*NODE_KEYS, "label")), "frontier"
        )
    ]
    while len(frontiers) < max_depth:
        frontiers.append(
            materialise_if_needed(
                deduplicate(_follow(frontiers[-1], edges)), "frontier"
            )
        )
    levels = (
        df.withColumn("depth", F.lit(depth))
        for depth, df in enumerate(frontiers, start=1)
    )
    return reduce(DataFrame.unionByName, levels)
