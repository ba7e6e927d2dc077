"""Cluster near duplicates into connected components without materializing every edge in a cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlot.operators.graphs import connected_components
from backlot.operators.joins import lookup
from backlot.sources.scratch import write_counted


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using vectorized union-find.

    Nodes are numbered 0 to ``num_nodes - 1`` and edges are ``(left[i], right[i])``. One edge from each node to its root
    preserves the connectivity of the full edge list.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def min_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, group_first)`` for each ``(node, first)`` with an edge: its component's minimum ``first``."""
    connected_nodes, _ = write_counted(
        lookup(
            nodes.select("node", "first"), connected_components(edges), "node", "inner"
        )
    )
    component_minima = connected_nodes.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    return lookup(connected_nodes, component_minima, "component").select(
        "node", "group_first"
    )
