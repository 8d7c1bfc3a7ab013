import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tallyloom.operators.components import connected_components
from tallyloom.operators.hierarchy import find_roots, subtree_totals
from tests.support.spark import collect_by_key


def random_parents(num_nodes, seed):
    rng = random.Random(seed)
    return {
        node: rng.choice([None, -1, *rng.choices(range(num_nodes), k=30)])
        for node in range(num_nodes)
    }


HIERARCHIES = {
    "empty": {},
    "long chain": {node: node - 1 for node in range(300)},
    "loops with tails": {
        0: 0,
        1: 0,
        2: 3,
        3: 4,
        4: 2,
        5: 4,
        6: 5,
        7: None,
        8: 7,
        9: 10,
        10: 9,
    },
    "long loop": {node: (node + 1) % 37 for node in range(37)}
    | {node: node - 1 for node in range(37, 60)},
    "random": random_parents(400, seed=11),
}


def trace_ancestors(parents, node):
    """Return the node followed by its ancestors, and whether that path reaches a root rather than a cycle."""
    path = [node]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return path, False
        path.append(parents[path[-1]])
    return path, True


@pytest.mark.parametrize("name", HIERARCHIES)
def test_find_roots_matches_naive_traversal(spark, name):
    parents, expected = HIERARCHIES[name], {}
    for node in parents:
        path, has_root = trace_ancestors(parents, node)
        expected[node] = (path[-1], len(path) - 1) if has_root else (None, None)
    nodes_df = spark.createDataFrame(parents.items(), "node int, parent int")
    assert collect_by_key(find_roots(nodes_df), "node", "root", "depth") == expected


@pytest.mark.parametrize("name", HIERARCHIES)
def test_subtree_totals_count_each_node_once_per_subtree(spark, name):
    parents, expected = HIERARCHIES[name], Counter()
    for node in parents:
        expected.update(
            dict.fromkeys(trace_ancestors(parents, node)[0], node * node + 1)
        )
    nodes_df = spark.createDataFrame(
        parents.items(), "node int, parent int"
    ).selectExpr("*", "node * node + 1L AS weight")
    assert collect_by_key(
        subtree_totals(nodes_df, ["weight"]), "node", "weight"
    ) == dict(expected)


def random_edges(num_edges, seed):
    rng = random.Random(seed)
    return [
        (rng.randrange(2 * num_edges), rng.randrange(2 * num_edges))
        for _ in range(num_edges)
    ]


GRAPHS = {
    "empty": [],
    "self-loop, repeat and null": [(1, 1), (2, 3), (3, 2), (2, 3), (4, None)],
    "path": list(pairwise(range(1000))),
    "star": [(500, leaf) for leaf in range(1000)],
    "random": random_edges(1000, seed=13),
}


def naive_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if None not in (a, b):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_naive_implementation(spark, name):
    edges_df = spark.createDataFrame(GRAPHS[name], "a int, b int")
    labels = collect_by_key(connected_components(edges_df), "node", "component")
    nodes_by_label = defaultdict(set)
    for node, label in labels.items():
        nodes_by_label[label].add(node)
    assert set(map(frozenset, nodes_by_label.values())) == naive_connected_components(
        GRAPHS[name]
    )
    assert all(label in nodes for label, nodes in nodes_by_label.items())
