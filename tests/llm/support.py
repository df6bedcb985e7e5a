"""Test helpers for the training-data operators."""

import re

from tests.support import run_sql


def random_words(rng, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def load_texts(data_dir):
    return dict(run_sql(data_dir, "SELECT doc_id, text FROM documents")[1])


def get_broadcast_join_types(plans):
    """Return the join types, such as ``Inner``, of all broadcast joins in the query plans."""
    assert any("Join" in plan for plan in plans)
    return set(re.findall(r"Broadcast\w+Join (\w+) Build", "\n".join(plans)))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
