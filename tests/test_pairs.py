import random
from datetime import timedelta
from itertools import combinations

from tablekeep.operators.pairs import overlapping_pairs, pairs_sharing_groups
from tablekeep.plans.rental.casts import costar_distance
from tablekeep.sources.literals import literal_rows
from tests.comparison import sorted_tuples
from tests.inputs import at, cast


def test_shared_groups_are_counted_exactly_across_blocks(spark):
    rng = random.Random(5)
    groups = {
        group: set(rng.sample(range(60), rng.choice([2, 5, 5, 40])))
        for group in range(16)
    }
    labels = {group: rng.choice([None, group]) for group in groups}
    expected = []
    for pair in combinations(range(60), 2):
        shared_labels = [
            labels[group]
            for group, members in groups.items()
            if members.issuperset(pair)
        ]
        non_null = [label for label in shared_labels if label is not None]
        if len(shared_labels) >= 2:
            expected.append(
                (
                    *pair,
                    len(shared_labels),
                    min(non_null, default=None),
                    max(non_null, default=None),
                )
            )
    rows = [
        (member, group, labels[group])
        for group, members in groups.items()
        for member in members
    ]
    memberships = literal_rows(spark, rows, "who int, club int, year int")
    assert (
        sorted_tuples(
            pairs_sharing_groups(
                memberships, "who", "club", "year", members_per_block=6
            )
        )
        == expected
    )


def test_group_containing_all_members_avoids_quadratic_pair_explosion(spark):
    memberships = spark.range(100_000).selectExpr(
        "id AS who", "explode(array(-1, id DIV 2)) AS club", "2000 AS year"
    )
    assert pairs_sharing_groups(memberships, "who", "club", "year").count() == 50_000


def test_overlapping_pairs_handles_intervals_from_microseconds_to_centuries(spark):
    rng = random.Random(6)
    intervals = []
    for interval_id in range(300):
        unit = timedelta(microseconds=rng.choice([1, 16, 256, 10**6, 10**11, 10**15]))
        start = at("1970-01-01") + unit * rng.randrange(-20, 20)
        intervals.append(
            (rng.randrange(2), interval_id, start, start + unit * rng.randrange(-1, 18))
        )
    expected = [
        (left[1], right[1])
        for left, right in combinations(intervals, 2)
        if left[0] == right[0] and max(left[2], right[2]) < min(left[3], right[3])
    ]
    df = literal_rows(
        spark, intervals, "key int, id int, start timestamp_ntz, end timestamp_ntz"
    )
    pairs = overlapping_pairs(df, "key", "id", "start", "end")
    assert sorted_tuples(pairs.select("first.id", "second.id")) == expected


def test_overlapping_pairs_avoids_all_pairs_comparison_on_hot_key(spark):
    starts_df = spark.range(100_000).selectExpr(
        "id", "TIMESTAMP_NTZ '2020-01-01' + id * INTERVAL 1 MINUTE AS start"
    )
    df = starts_df.selectExpr("1 AS key", "*", "start + INTERVAL 61 SECONDS AS end")
    assert overlapping_pairs(df, "key", "id", "start", "end").count() == 99_999


def test_costar_distance_along_chain_attached_to_clique(spark, make_input):
    clique = [
        cast(actor_id, film_id)
        for actor_id in range(100, 140)
        for film_id in (100, 101, 102)
    ]
    chain = [
        cast(actor_id, film_id)
        for actor_id in range(6)
        for film_id in (actor_id, actor_id + 1)
    ]
    input_dir = make_input(film_actor=[*clique, cast(100, 0), *chain, cast(50, 50)])
    distances = {
        row.actor_id: row.distance
        for row in costar_distance(spark, input_dir).collect()
    }
    assert distances == dict.fromkeys(range(101, 140), 1) | {
        step: step + 1 for step in range(6)
    } | {100: 0, 50: None}
