import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablekeep.llm.hard_negatives import mine_hard_negatives, compute_block_counts
from tablekeep.llm.residues import ResidueMatrix, max_row_norm
from tests.helpers import rows_moved, settings
from tests.llm.corpus import to_multiset
from tests.llm.embeddings import (
    make_invalid_rows,
    make_clustered_embeddings,
    embeddings,
    with_conflicting_columns,
)
from tests.test_equivalent_sql import assert_scalable
from tests.test_recovery import MANY_SHUFFLES_CONF, simulate_shuffle_loss


def expected_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    """Compute triplets by scoring every anchor against every row with arbitrary-precision Python integers."""
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows_by_id = {
        row[0]: row
        for row in sorted(
            valid_rows, key=lambda row: (str(row[2]), row[1]), reverse=True
        )
    }
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows_by_id.values()
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in quantized_rows if row[0] % anchor_stride == 0
    ):
        candidates = [
            row
            for row in quantized_rows
            if row[0] != anchor_id and len(row[1]) == len(anchor_vector)
        ]
        scored = [
            (vec_id, sum(map(int.__mul__, anchor_vector, vector)), label)
            for vec_id, vector, label in candidates
        ]
        scored.sort(key=lambda row: (-row[1], row[0]))
        for positive_id, positive_score, _ in [
            row for row in scored if row[2] == anchor_label
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[1] <= 90 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, row[0], positive_score, row[1])
                for rank, row in enumerate(negatives[:10], start=1)
            ]
    return triplets


@pytest.mark.parametrize(
    ("length", "largest"),
    [(0, 1), (1, 1), (64, 128), (257, 2**15), (3_000, 2**24), (2, 2**30)],
)
def test_residue_products_are_exact(length, largest):
    left, right = np.random.default_rng(length).integers(
        -largest, largest + 1, (2, 12, length)
    )
    left[0], right[0], right[1], left[1], right[2] = largest, largest, -largest, -1, -1
    matrix = ResidueMatrix(right.astype(float), max_row_norm(left.astype(float)))
    assert all(residue.dtype == np.float32 for residue in matrix.residues.values())
    assert (
        matrix.inner_products(left).tolist()
        == (left.astype(object) @ right.astype(object).T).tolist()
    )


def test_rejects_scores_that_would_overflow():
    with pytest.raises(OverflowError):
        ResidueMatrix(np.array([[2.0**32]]), 2.0**31)


@pytest.mark.parametrize("block_values", [(1 << 23, 1 << 25), (3_000, 700)])
def test_matches_brute_force_across_block_sizes_and_after_shuffle_loss(
    spark, block_values
):
    rows = make_clustered_embeddings(seed=2, count=600, centres=8, spread=0.8, labels=4)
    with settings(spark, MANY_SHUFFLES_CONF):
        result_df = mine_hard_negatives(
            embeddings(spark, rows), col("vec_id") % 4 == 0, block_values=block_values
        )
        assert_scalable(result_df)
        assert to_multiset(result_df) == (
            expected := to_multiset(expected_triplets(rows, 4))
        )
        simulate_shuffle_loss(spark)
        assert to_multiset(result_df) == expected


def test_top_k_is_correct_for_large_input_with_many_ties(spark):
    rows = make_clustered_embeddings(
        seed=3, count=60_000, centres=50, spread=1, length=4, labels=3
    )
    rows = [
        (vec_id, rows[1][1] if vec_id % 3 == 1 else vector, label)
        for vec_id, vector, label in rows
    ]
    result_df = mine_hard_negatives(
        embeddings(spark, rows), col("vec_id") % 10_000 == 0
    )
    assert to_multiset(result_df) == to_multiset(expected_triplets(rows, 10_000))


def test_shuffle_size_is_independent_of_anchor_batch_count(spark):
    rows = make_clustered_embeddings(
        seed=5, count=3_000, centres=9, spread=0.8, length=8, labels=3
    )
    shuffle_sizes = []
    df = embeddings(spark, rows)
    expected = to_multiset(expected_triplets(rows, 100))
    for values_per_batch in (1 << 22, 300):
        with rows_moved(spark) as metrics:
            result_df = mine_hard_negatives(
                df, col("vec_id") % 100 == 0, block_values=(values_per_batch, 1 << 25)
            )
            assert to_multiset(result_df) == expected
        shuffle_sizes.append(metrics["shuffled"])
    assert shuffle_sizes[0] == shuffle_sizes[1] > 0


@pytest.mark.parametrize("tasks", [1, 12, 8_000])
@pytest.mark.parametrize("row_values", [10**5, 10**10, 10**13])
def test_tiling_bounds_block_size_and_uses_all_tasks_with_near_minimal_shuffle(
    row_values, tasks
):
    anchor_values = row_values // 35
    max_block_values = 1 << 25

    def compute_shuffle_size(anchor_blocks: int, row_blocks: int) -> int:
        return anchor_blocks * row_values + row_blocks * anchor_values

    anchor_blocks, row_blocks = compute_block_counts(
        anchor_values, row_values, tasks, max_block_values
    )
    assert (
        anchor_blocks * row_blocks >= tasks
        and row_values <= row_blocks * max_block_values
    )
    grids = [
        (count, max(math.ceil(tasks / count), math.ceil(row_values / max_block_values)))
        for count in range(1, tasks + 1)
    ]
    assert compute_shuffle_size(anchor_blocks, row_blocks) <= 1.1 * min(
        compute_shuffle_size(*grid) for grid in grids
    )


def test_score_range_is_inclusive_and_empty_when_positive_score_is_below_zero(spark):
    scores = [
        (1, 0),
        (100, 0),
        (0, 0),
        (-100, 0),
        (91, 1),
        (90, 1),
        (30, 2),
        (29, 1),
        (0, 1),
        (-50, 1),
        (90, 2),
    ]
    rows = [
        (vec_id, [score / 256], label) for vec_id, (score, label) in enumerate(scores)
    ]
    result_df = mine_hard_negatives(embeddings(spark, rows), col("vec_id") == 0)
    expected = [
        (0, 1, 1, 5, 100, 90),
        (0, 1, 2, 10, 100, 90),
        (0, 1, 3, 6, 100, 30),
        (0, 2, 1, 8, 0, 0),
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = make_clustered_embeddings(seed=4, count=40, centres=2, spread=0.7)
    rows += [
        *rows[:5],
        (0, rows[9][1], 1),
        (None, rows[0][1], 0),
        (-8, [0.0] * 16, 0),
        (2**62, [4096.0] * 16, 1),
    ]
    rows += [
        (50, [], 0),
        (51, [], 0),
        (52, [], 1),
        (54, [1.0], 0),
        (56, rows[0][1], 7),
        *make_invalid_rows(100),
    ]
    result_df = mine_hard_negatives(
        with_conflicting_columns(embeddings(spark, rows)), col("vec_id") % 2 == 0
    )
    assert to_multiset(result_df) == to_multiset(expected_triplets(rows, 2))


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (3, [1.0], 1)]], ids=["empty", "no anchor"]
)
def test_returns_no_rows_without_anchors(spark, rows):
    assert (
        mine_hard_negatives(embeddings(spark, rows), col("vec_id") % 2 == 0).collect()
        == []
    )
