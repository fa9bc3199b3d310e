"""Connected components of a graph with integer nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from rillwork.operators.rows import aggregate
from rillwork.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has the columns `node` and `other`. In each iteration, a node picks its smallest
    neighbour as its parent, reconnects its other smaller neighbours to that parent, and then points
    to its grandparent (pointer jumping), so even long paths converge in few iterations. Edges are
    grouped by their larger endpoint, which distributes a large component across its members, and
    Spark splits any skewed joins.
    """
    links = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    while True:
        parents = materialize(
            aggregate(links, ["node"], best="min(root)", worst="max(root)")
        )
        rewired_links = (
            links.join(parents.where("best != worst"), "node")
            .where("root != best")
            .selectExpr("root AS node", "best AS root", "true AS moved")
        )
        grandparents = parents.selectExpr("node AS best", "best AS further")
        compressed_links = parents.join(grandparents, "best", "left").selectExpr(
            "node", "coalesce(further, best) AS root", "further IS NOT NULL AS moved"
        )
        links = materialize(compressed_links.union(rewired_links))
        if links.where("moved").isEmpty():
            return links.drop("moved")


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node 0, 1, ... of an in-memory graph."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
