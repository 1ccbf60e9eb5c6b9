"""Tests for graph traversals on long chains, hubs and random graphs."""

import random

import pytest

from pagepivot.operators import graphs, skew
from pagepivot.runtime import create_local_dataframe
from pagepivot.schemas import NUMBER, schema
from tests.support import to_sorted_tuples

EDGES_SCHEMA = schema(source=NUMBER, target=NUMBER)
NODES_SCHEMA = schema(node=NUMBER)


def test_find_roots_on_long_chains(spark):
    parents = [(node, node - 1) for node in range(1, 300) if node != 200]
    forest = create_local_dataframe(spark, parents, schema(node=NUMBER, parent=NUMBER))
    assert to_sorted_tuples(graphs.find_roots(forest)) == [
        (node, node // 200 * 200, node % 200) for node, _ in parents
    ]


def test_connected_components_on_shuffled_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(500, 900)),
        (7, 7),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    assert to_sorted_tuples(
        graphs.connected_components(create_local_dataframe(spark, edges, EDGES_SCHEMA))
    ) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_nearest_start_prefers_shortest_path_then_smallest_start_id(spark):
    edges = [(2, 10), (1, 10), (1, 11), (11, 12), (2, 12), (12, 12), (12, 1), (99, 10)]
    edges += [(node, node + 1) for node in range(12, 19)]
    start_nodes = create_local_dataframe(spark, [(1,), (2,)], NODES_SCHEMA)
    assert to_sorted_tuples(
        graphs.nearest_start(
            start_nodes, create_local_dataframe(spark, edges, EDGES_SCHEMA)
        )
    ) == [
        *[(1, 0, 1), (2, 0, 2), (10, 1, 1), (11, 1, 1)],
        *[(node, node - 11, 2) for node in range(12, 20)],
    ]


def test_nearest_start_traverses_hub_when_frontier_exceeds_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    edges = create_local_dataframe(
        spark, [(0, 1), *((1, spoke) for spoke in range(300))], EDGES_SCHEMA
    )
    reachable = graphs.nearest_start(
        create_local_dataframe(spark, [(0,)], NODES_SCHEMA), edges
    )
    assert to_sorted_tuples(reachable) == [
        (node, min(node, 2), 0) for node in range(300)
    ]


def test_hub_salting_preserves_page_rank_scores(spark):
    edges = [
        *((0, spoke) for spoke in range(1, 30)),
        *((spoke, 0) for spoke in range(1, 20)),
    ]
    graph = create_local_dataframe(
        spark, [(50,)], NODES_SCHEMA
    ), create_local_dataframe(spark, edges, EDGES_SCHEMA)
    unsalted, salted = (
        dict(
            to_sorted_tuples(
                graphs.page_rank(*graph, 3, 0.85, edges_per_salt), "node", "score"
            )
        )
        for edges_per_salt in (1000, 4)
    )
    assert salted == pytest.approx(unsalted)
    assert sum(salted.values()) == pytest.approx(1)
