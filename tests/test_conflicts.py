import math
import random
from unittest.mock import Mock

import pytest

from tablekeep.operators import clash_blocks, conflicts, hierarchy
from tablekeep.operators.conflicts import resolve_insert_conflicts
from tablekeep.plans.rental.feed import load_original_offers
from tablekeep.plans.social.edits import insert_accounts_any_conflict
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.tables import Tables
from tests.comparison import sorted_tuples
from tests.helpers import column, list_scratch_tables

SCHEMA = "id bigint, a int, b int, c int"


def expected_conflicts(rows: list[tuple]) -> dict:
    """Simulate inserting (id, *unique_keys) rows in ID order, where each key is a single column.

    Map each ID to the earliest inserted ID it conflicts with, or None if the row is inserted.
    """
    id_by_key, conflicting_ids = {}, {}
    for row_id, *values in sorted(set(rows), key=lambda row: row[0]):
        keys = [key for key in enumerate(values) if key[1] is not None]
        conflicting_ids[row_id] = min(
            (id_by_key[key] for key in keys if key in id_by_key), default=None
        )
        if conflicting_ids[row_id] is None:
            id_by_key.update(dict.fromkeys(keys, row_id))
    return conflicting_ids


def expected_inserted_ids(rows: list[tuple]) -> list[int]:
    return [
        row_id
        for row_id, conflicting_id in expected_conflicts(rows).items()
        if conflicting_id is None
    ]


def test_resolves_random_conflicts_on_three_keys(spark):
    rng = random.Random(3)
    rows = [
        (row_id, *(rng.choice([None, *range(150)]) for _ in range(3)))
        for row_id in range(400)
    ]
    keys = [["a"], ["b"], ["c"]]
    accepted_df = resolve_insert_conflicts(
        literal_rows(spark, rows + rows[:9], SCHEMA), keys, "id"
    )
    assert column(accepted_df, "id") == expected_inserted_ids(rows)


def test_alternating_conflict_chain_resolves_in_logarithmic_passes(spark, monkeypatch):
    monkeypatch.setattr(
        hierarchy, "snapshot", snapshot_spy := Mock(wraps=hierarchy.snapshot)
    )
    rows = [(row_id, row_id // 2, (row_id + 1) // 2, None) for row_id in range(3_000)]
    accepted_df = resolve_insert_conflicts(
        literal_rows(spark, rows, SCHEMA), [["a"], ["b"]], "id"
    )
    assert column(accepted_df, "id") == list(range(0, 3_000, 2))
    assert snapshot_spy.call_count <= math.ceil(
        math.log(3_000, hierarchy.JUMPS_PER_PASS + 1)
    )


@pytest.fixture
def passes(monkeypatch) -> Mock:
    monkeypatch.setattr(
        conflicts, "outcome_of", outcome_spy := Mock(wraps=conflicts.outcome_of)
    )
    return outcome_spy


def test_chain_with_multiple_conflicts_per_row_resolves_in_two_passes_without_leaking_scratch_tables(
    spark, passes
):
    rows = [(n, n // 3, (n + 2) // 3, None) for n in range(3_000)]
    tables_before = list_scratch_tables(spark)
    accepted_df = resolve_insert_conflicts(
        literal_rows(spark, rows, SCHEMA), [["a"], ["b"]], "id"
    )
    assert column(accepted_df, "id") == expected_inserted_ids(rows)
    assert passes.call_count == len(list_scratch_tables(spark) - tables_before) == 2


def test_interleaved_irregular_chains_resolve_in_parallel_across_blocks(spark, passes):
    rng, num_chains = random.Random(5), 7

    def generate_key(index: int, run_length: int) -> int:
        return (
            index // num_chains + rng.randrange(2)
        ) // run_length * num_chains + index % num_chains

    rows = [
        (
            n * 2**33 - 2**40,
            generate_key(n, 3),
            generate_key(n + num_chains, 4),
            generate_key(n, 5),
        )
        for n in range(7_000)
    ]
    accepted_df = resolve_insert_conflicts(
        literal_rows(spark, rows, SCHEMA), [["a"], ["b"], ["c"]], "id", block_rows=17
    )
    assert column(accepted_df, "id") == expected_inserted_ids(rows)
    assert passes.call_count == 2


def test_pass_stops_at_block_limit_per_component_and_carries_keys_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(clash_blocks, "BLOCKS_PER_PASS", 3)
    grid = [(n, n // 12, n % 12, None) for n in range(144)]
    chain = [
        (n, n // 3, (n + 2) // 3, 1 if n in (300, 375) else None)
        for n in range(300, 500)
    ]
    df = literal_rows(spark, [*grid, *chain, (999, None, None, None)], SCHEMA)
    accepted_df = clash_blocks.accepted_in_blocks(
        df, [["a"], ["b"], ["c"]], "id", block_rows=30
    )
    assert column(accepted_df, "id") == [
        *expected_inserted_ids(grid[:90] + chain[:90]),
        999,
    ]
    assert (
        expected_inserted_ids(grid[:30])
        != expected_inserted_ids(grid[:90])
        != expected_inserted_ids(grid)
    )
    assert 375 in set(expected_inserted_ids([row[:3] for row in chain])) - set(
        expected_inserted_ids(chain)
    )


def test_dense_grid_resolves_in_two_passes(spark, passes):
    rows = [(n, n // 40, n % 40, None) for n in range(1_600)]
    accepted_df = resolve_insert_conflicts(
        literal_rows(spark, rows, SCHEMA), [["a"], ["b"]], "id"
    )
    assert column(accepted_df, "id") == expected_inserted_ids(rows)
    assert passes.call_count == 2


def test_wide_conflict_bands_and_narrow_chain_resolve_in_same_pass(spark, passes):
    rng, num_bands = random.Random(7), 3

    def generate_key(index: int) -> int:
        return (
            index // num_bands // 8 + rng.randrange(12)
        ) * num_bands + index % num_bands

    band_rows = [
        (
            -(2**40) + n,
            generate_key(n),
            generate_key(n),
            rng.choice([None, generate_key(n)]),
        )
        for n in range(30_000)
    ]
    rows = band_rows + [
        (n, -1 - n // 3, -1 - (n + 2) // 3, None) for n in range(20_000)
    ]
    accepted_df = resolve_insert_conflicts(
        literal_rows(spark, rows, SCHEMA), [["a"], ["b"], ["c"]], "id"
    )
    assert column(accepted_df, "id") == expected_inserted_ids(rows)
    assert passes.call_count == 2


def test_existing_rows_take_precedence_and_composite_keys_conflict_only_on_full_match(
    spark,
):
    incoming_rows = [
        (1, 1, 5, 5),
        (2, 2, 5, 5),
        (3, 3, 5, 6),
        (4, 4, 5, None),
        (5, 5, 5, None),
        (6, 6, 5, 6),
    ]
    existing_df = literal_rows(spark, [(9, 1, 0, 0)], SCHEMA)
    accepted_df = resolve_insert_conflicts(
        literal_rows(spark, incoming_rows, SCHEMA),
        [["a"], ["b", "c"]],
        "id",
        existing_df,
    )
    assert column(accepted_df, "id") == [2, 3, 4, 5]


@pytest.mark.parametrize("tables", ["awkward", "larger_sample", "empty"])
def test_batch_account_insert_matches_sequential_inserts(
    spark, request, tables, output
):
    input_dir = request.getfixturevalue(tables)
    signups = sorted_tuples(
        Tables(spark, input_dir)["user_account"].select("user_id", "username", "email")
    )
    expected = [
        (row_id, conflicting_id is None, conflicting_id)
        for row_id, conflicting_id in expected_conflicts(signups).items()
    ]
    assert (
        sorted_tuples(insert_accounts_any_conflict(spark, input_dir, output))
        == expected
    )
    assert column(
        Tables(spark, output)["inserted_account"], "user_id"
    ) == expected_inserted_ids(signups)


def test_load_original_offers_is_idempotent(spark, awkward, output):
    offers = sorted_tuples(
        Tables(spark, awkward)["film_feed"].select("feed_id", "title", "description")
    )
    assert column(
        load_original_offers(spark, awkward, output), "feed_id"
    ) == expected_inserted_ids(offers)
    assert load_original_offers(spark, awkward, output).isEmpty()
