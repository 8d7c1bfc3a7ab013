"""Connected components by iterative graph contraction.

The method follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018), and Bögeholz, Brand and Todor, "In-database Connected Component Analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import first_per_key
from tallyloom.sources.scratch import materialize, temporary_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges ``(a, b)`` with its ``component`` label.

    The label is an arbitrary but deterministic member of the component. Each iteration merges every node
    into the lowest-hash node within two hops, until no edges remain. This removes a constant fraction of
    the nodes and collapses a star in one step, so the iteration count is logarithmic and each iteration is
    cheaper than the last. No neighbourhood is collected into a single task, and every iteration is
    materialized to the shared folder.
    """
    with temporary_folder(edges.sparkSession) as folder:
        remaining_edges = materialize(edges.select("a", "b").dropna(), folder)
        leader_mappings: list[DataFrame] = []
        while not leader_mappings or not remaining_edges.isEmpty():
            leader_mappings.append(
                materialize(
                    _choose_leaders(remaining_edges, seed=len(leader_mappings)), folder
                )
            )
            remaining_edges = materialize(
                _contract_edges(remaining_edges, leader_mappings[-1]), folder
            )

        labels = leader_mappings.pop()
        for leader_mapping in reversed(leader_mappings):
            joined = lookup_join(
                leader_mapping, labels.toDF("component", "final"), "component"
            )
            labels = joined.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(labels)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash node within two hops, returned as ``component``."""

    def select_min_hash(candidates: DataFrame) -> DataFrame:
        return first_per_key(
            candidates, ["node"], [F.expr(f"xxhash64({seed}, component)"), "component"]
        )

    min_endpoint = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
    one_hop_min = select_min_hash(
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS component")
    )
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    return select_min_hash(
        lookup_join(
            adjacency, one_hop_min.toDF("neighbour", "component"), "neighbour", "inner"
        ).drop("neighbour")
    )


def _contract_edges(edges: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leader_mapping.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    cross_edges = edges.filter("new_a != new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
