"""Operators for parent-child hierarchies of any depth, which may contain dangling references or cycles.

Both operators use pointer jumping, doubling each pointer's distance per iteration. A chain of a million
edges takes about twenty iterations, and no iteration holds more than one row per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.sources.scratch import checkpoint


def find_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each ``(node, parent)`` row to its root, returning ``node``, ``root`` and ``depth``.

    A node whose parent is null or unknown is a root. Root and depth are null if the ancestor chain
    leads to a cycle.
    """
    parents = lookup_join(
        nodes, nodes.selectExpr("node AS parent", "true AS known"), "parent"
    )
    frontier = checkpoint(
        parents.selectExpr(
            "node",
            "if(known, parent, node) AS reached",
            "if(known, 1, 0) AS depth",
            "known IS NULL AS at_root",
        )
    )
    resolved: list[DataFrame] = []
    pending_count = frontier.filter("NOT at_root").count()
    previous_count = None
    # Each iteration resolves at least one node as long as any pending chain ends in a root.
    while pending_count not in (0, previous_count):
        pointers = union_all([*resolved, frontier]).toDF(
            "reached", "next", "next_depth", "next_at_root"
        )
        resolved.append(frontier.filter("at_root"))
        joined = lookup_join(
            frontier.filter("NOT at_root"), pointers, "reached", "inner"
        )
        frontier = checkpoint(
            joined.selectExpr(
                "node",
                "next AS reached",
                "depth + next_depth AS depth",
                "next_at_root AS at_root",
            )
        )
        pending_count, previous_count = (
            frontier.filter("NOT at_root").count(),
            pending_count,
        )
    return union_all([*resolved, frontier]).selectExpr(
        "node",
        "if(at_root, reached, NULL) AS root",
        "if(at_root, depth, NULL) AS depth",
    )


def subtree_totals(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum the non-null ``value_cols`` of each ``(node, parent)`` row over the node and its descendants.

    Every node is counted once. The total for a node in a cycle covers the whole cycle and its descendants.
    """
    nodes = checkpoint(nodes.select("node", "parent", *value_cols))
    # After k iterations, a row sums the nodes fewer than 2**k levels below it and points 2**k levels up.
    totals = nodes
    parent_count = _count_distinct_parents(totals)
    previous_count = None
    while parent_count not in (0, previous_count):
        totals = checkpoint(_pointer_jump(totals, value_cols))
        parent_count, previous_count = _count_distinct_parents(totals), parent_count
    if not parent_count:
        return totals.drop("parent")

    # Nodes still referenced as a parent after convergence are the ones in cycles.
    cycle_nodes = totals.selectExpr("parent AS node").distinct()
    rootless_nodes = nodes.join(
        totals.filter("parent IS NOT NULL"), "node", "left_semi"
    )
    cycle_totals = _component_totals(rootless_nodes, value_cols).join(
        cycle_nodes, "node", "left_semi"
    )
    return (
        totals.drop("parent")
        .join(cycle_nodes, "node", "left_anti")
        .unionByName(cycle_totals)
    )


def _count_distinct_parents(totals: DataFrame) -> int:
    return totals.agg(F.count_distinct("parent")).first()[0]


def _sum_columns(value_cols: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in value_cols]


def _pointer_jump(totals: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add each row's totals to the ancestor it points to, then double the pointer's distance."""
    pointers = totals.selectExpr("node AS parent", "parent AS next")
    node_totals = lookup_join(totals, pointers, "parent").selectExpr(
        "node", "next", "true AS known", *value_cols
    )
    descendant_totals = totals.selectExpr("parent AS node", *value_cols)
    grouped = union_all([node_totals, descendant_totals]).groupBy("node")
    aggregated = grouped.agg(
        F.max("next").alias("parent"),
        F.max("known").alias("known"),
        *_sum_columns(value_cols),
    )
    return aggregated.filter("known").drop("known")


def _component_totals(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return each node with the totals of its connected component."""
    components = connected_components(nodes.selectExpr("node AS a", "parent AS b"))
    totals = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(*_sum_columns(value_cols))
    )
    return lookup_join(components, totals, "component", "inner").drop("component")
