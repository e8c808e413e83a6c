import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, lit

from tablekeep.functions.values import descending
from tablekeep.operators import sequences
from tablekeep.sources.literals import literal_rows
from tests.comparison import sorted_tuples
from tests.helpers import settings


@pytest.fixture(scope="module")
def entries() -> list[tuple]:
    """Return skewed (key, time, id, amount) rows: half share one key, and about half of those share one time."""
    rng = random.Random(1)
    keys = [0] * 1_500 + [1] * 700 + [rng.randrange(2, 200) for _ in range(800)]
    return [
        (key, rng.choice([7, rng.randrange(900)]), row_id, rng.randrange(-9, 9))
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def frame(spark, entries):
    return literal_rows(spark, entries, "key int, time int, id int, amount int")


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    df = (
        spark.range(2_000)
        .selectExpr("nullif(pmod(id * 7, 10), 3) AS grade", "id")
        .repartition(partitions)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = sequences.number_rows(
            df, [descending("grade"), "id"], "number", after=2**40
        ).collect()
    numbered_rows.sort(
        key=lambda row: (row.grade is not None, -(row.grade or 0), row.id)
    )
    assert [row.number for row in numbered_rows] == list(
        range(2**40 + 1, 2**40 + 2_001)
    )


def test_slice_size_is_bounded_for_skewed_keys(frame, entries):
    sliced_df = sequences.plan_slices(frame, ["key"], ["time", "id"]).assign(frame)
    assert (
        max(
            row["count"] for row in sliced_df.groupBy("key", "_slice").count().collect()
        )
        < len(entries) / 4
    )


def test_running_totals_continue_across_slices(frame, entries):
    slice_plan = sequences.plan_slices(frame, ["key"], ["time", "id"])
    totals_df = sequences.running_totals(
        frame, slice_plan, {"line": lit(1), "balance": col("amount")}
    )
    expected = []
    for _, group in groupby(sorted(entries), key=lambda entry: entry[0]):
        rows = list(group)
        balances = accumulate(row[3] for row in rows)
        expected += [
            (*row, line, balance)
            for line, (row, balance) in enumerate(zip(rows, balances, strict=True), 1)
        ]
    assert slice_plan.cut_count > 1
    assert sorted_tuples(totals_df) == expected


def test_next_values_continue_across_slices(frame, entries):
    counts = Counter(entry[:2] for entry in entries)
    next_times = {
        current: successor[1]
        for current, successor in pairwise(sorted(counts))
        if current[0] == successor[0]
    }
    expected = sorted(
        (*key_time, count, next_times.get(key_time))
        for key_time, count in counts.items()
    )
    assert (
        sorted_tuples(sequences.successive_values(frame, ["key"], "time")) == expected
    )


def test_join_top_entries_returns_top_n_per_request(spark, frame, entries):
    requests = [
        ("one", 0, 1),
        ("page", 0, 16),
        ("many", 0, 1_201),
        ("too many", 1, 200_000),
        ("unknown", -1, 3),
    ]
    requests_df = literal_rows(spark, requests, "name string, key int, wanted int")
    result_df = sequences.join_top_entries(
        requests_df, sequences.rank_within_key(frame, "key", ["time", "id"]), "key"
    )
    entries_by_key = {
        key: sorted(entry for entry in entries if entry[0] == key)
        for _, key, _ in requests
    }
    expected = [
        (name, entry[2])
        for name, key, limit in requests
        for entry in entries_by_key[key][:limit]
    ]
    assert sorted_tuples(result_df.select("name", "id")) == sorted(expected)
