import random
from collections import Counter, defaultdict

import pytest

from tablekeep.operators.graphs import connected_components, page_rank
from tablekeep.operators.paths import top_two_hop_targets
from tablekeep.plans.social import network
from tablekeep.plans.social.raw import follow_edges
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.tables import Tables
from tests.comparison import sorted_tuples
from tests.helpers import list_scratch_tables

EDGE_SCHEMA = "src int, dst int"


def expected_components(edges: set[tuple]) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def expected_scores(edges: set[tuple], iterations: int) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass, contribs = sum(
            scores[node] for node in nodes if not out_degree[node]
        ), defaultdict(float)
        for src, dst in edges:
            contribs[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contribs[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return scores


def read_follow_edges(spark, input_dir: str) -> set[tuple]:
    return set(sorted_tuples(follow_edges(Tables(spark, input_dir)["user_action"])))


@pytest.fixture(scope="module")
def with_hubs() -> set[tuple]:
    """Return a sparse random graph with three hubs, each connected to half the nodes in each direction."""
    rng = random.Random(4)
    edges = {(rng.randrange(120), rng.randrange(120)) for _ in range(150)}
    for hub in (0, 1, 2):
        edges |= {(hub, node) for node in rng.sample(range(120), 60)}
        edges |= {(node, hub) for node in rng.sample(range(120), 60)}
    return {(src, dst) for src, dst in edges if src != dst}


def test_connected_components_on_long_path_star_and_isolated_pairs(spark):
    path = {(node, node + 1) for node in range(500)}
    edges = (
        path
        | {(node, 1_000) for node in range(900, 1_000)}
        | {(2_001, 2_000), (2_000, 2_001), (3_001, 3_000)}
    )
    assert sorted_tuples(
        connected_components(literal_rows(spark, edges, EDGE_SCHEMA))
    ) == expected_components(edges)


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_follow_components(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert sorted_tuples(
        network.follow_components(spark, input_dir)
    ) == expected_components(read_follow_edges(spark, input_dir))


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_follow_influence(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = expected_scores(read_follow_edges(spark, input_dir), 20)
    scratch_before = list_scratch_tables(spark)
    assert dict(
        sorted_tuples(network.follow_influence(spark, input_dir))
    ) == pytest.approx(expected, rel=1e-10)
    assert len(list_scratch_tables(spark) - scratch_before) == 2


def test_edge_chunking_does_not_change_page_rank_scores(spark, with_hubs):
    scores = page_rank(
        literal_rows(spark, with_hubs, EDGE_SCHEMA), 3, 0.85, edges_per_chunk=7
    )
    assert dict(sorted_tuples(scores)) == pytest.approx(
        expected_scores(with_hubs, 3), rel=1e-10
    )


def assert_best_targets(
    spark, edges: set[tuple], excluded: set[tuple], hub_degree: int
) -> None:
    adjacency = defaultdict(list)
    path_counts = defaultdict(Counter)
    for via, dst in edges:
        adjacency[via].append(dst)
    for src, via in edges:
        path_counts[src].update(
            dst for dst in adjacency[via] if dst != src and (src, dst) not in excluded
        )
    expected = [
        (src, dst, count, rank)
        for src, counts in path_counts.items()
        for rank, (dst, count) in enumerate(
            sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:3], start=1
        )
    ]
    dfs = (literal_rows(spark, pairs, EDGE_SCHEMA) for pairs in (edges, excluded))
    assert sorted_tuples(top_two_hop_targets(*dfs, 3, hub_degree)) == sorted(expected)


@pytest.mark.parametrize("hub_degree", [2, 20, 1_000])
def test_top_two_hop_targets_are_exact_for_any_hub_threshold(
    spark, with_hubs, hub_degree
):
    excluded = with_hubs | {(src, dst) for src in range(5, 15) for dst in range(100)}
    assert_best_targets(spark, with_hubs, excluded, hub_degree)


def test_top_two_hop_targets_with_nodes_linked_to_thousands_of_hubs(spark):
    ring = {
        (node, (node + step) % 2_000) for node in range(2_000) for step in (1, 2, 5)
    }
    edges = (
        ring
        | {(src, node) for src in (-1, -2) for node in range(2_000)}
        | {(7, -3), (8, -3), (9, -4)}
    )
    assert_best_targets(spark, edges, edges, hub_degree=2)
