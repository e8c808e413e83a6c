import random

import pytest
from pyspark.sql.functions import col

from tablekeep.operators import hierarchy
from tablekeep.sources.literals import literal_rows
from tests.comparison import sorted_tuples


def expected_walk_result(parents: dict, stop_nodes: set, start: int) -> tuple:
    node = start
    for distance in range(len(parents)):
        if node in stop_nodes:
            return start, "stop", node, distance
        if parents[node] not in parents:
            return (
                start,
                "rooted" if parents[node] is None else "broken",
                node,
                distance,
            )
        node = parents[node]
    return start, "cyclic", None, None


def assert_walk_up_results(spark, parents: dict, stop_nodes: set) -> None:
    rows = [
        (node, parent, node in stop_nodes or None) for node, parent in parents.items()
    ]
    nodes = literal_rows(spark, rows, "id bigint, parent bigint, stop boolean")
    expected = [
        expected_walk_result(parents, stop_nodes, node) for node in sorted(parents)
    ]
    assert (
        sorted_tuples(hierarchy.traverse_ancestors(nodes, "id", "parent", col("stop")))
        == expected
    )


def test_random_hierarchy_with_cycles_missing_parents_and_stop_nodes(spark):
    rng = random.Random(2)
    parents = {
        node: None if rng.random() < 0.03 else node + rng.randrange(-12, 6)
        for node in range(400)
    }
    assert_walk_up_results(spark, parents, set(rng.sample(range(400), 12)))


@pytest.mark.parametrize("depth", [4, 5, 25])
def test_chains_ending_at_iteration_boundary(spark, depth):
    assert_walk_up_results(
        spark,
        {node: node - 1 if node else None for node in range(depth + 1)}
        | {-1: -2, -2: -1},
        set(),
    )


def test_deep_chain_and_long_cycle_finish_in_few_iterations(spark, monkeypatch):
    calls, original_snapshot = [], hierarchy.snapshot
    monkeypatch.setattr(
        hierarchy,
        "snapshot",
        lambda df, **kwargs: calls.append(1) or original_snapshot(df, **kwargs),
    )
    chain = {node: node - 1 if node else None for node in range(1_500)}
    cycle = {node: node + 1 for node in range(2_000, 2_400)} | {2_400: 2_000}
    assert_walk_up_results(spark, chain | cycle, set())
    assert len(calls) <= 6
