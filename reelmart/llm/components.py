"""Cluster near duplicates using connected components.

Each task merges matching items incrementally and emits a spanning forest (at most one edge per
item) instead of every matching pair. Spark then merges the forests from all tasks.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.steps import checkpoint_step
from reelmart.operators.graphs import connected_components
from reelmart.operators.keyed import join_lookup


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each item's union-find root after adding the edges ``(left[i], right[i])``.

    Initialize ``roots`` with ``arange(n)``. An item's root is the smallest index in its component.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        left_root, right_root = roots[left], roots[right]
        np.minimum.at(
            roots, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component_id``, the minimum ``first_id`` in its component.

    ``nodes`` has one ``(node, first_id)`` row per group of identical items, and ``edges`` has
    ``(node, neighbour)`` rows. Nodes without edges are excluded.
    """
    components = connected_components(edges.select("node", "neighbour"))
    members = checkpoint_step(components.join(nodes.select("node", "first_id"), "node"))
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(members, component_ids, ["group"]).select("node", "component_id")
