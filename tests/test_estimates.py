"""Sketch-based estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tablekeep.plans.rental.estimates import (
    PERCENTILES,
    approx_rental_lengths,
    approx_store_customers,
)
from tablekeep.plans.social.engagement import approx_frequent_hashtags
from tests.comparison import run_sql, tuples
from tests.inputs import post

parametrize_inputs = pytest.mark.parametrize(
    "tables", ["awkward", "larger_sample", "empty"]
)


@parametrize_inputs
def test_distinct_customer_counts_are_within_relative_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sql = """
        SELECT store_id, coalesce(year(rental_date)::VARCHAR, 'all'), count(*), count(DISTINCT customer_id)
        FROM rental JOIN inventory USING (inventory_id) GROUP BY store_id, ROLLUP (year(rental_date))
    """
    exact = {row[:3]: row[3] for row in tuples(run_sql(sql, input_dir))}
    estimates = {
        row[:3]: row[3] for row in tuples(approx_store_customers(spark, input_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.03)


@parametrize_inputs
def test_rental_length_quantiles_are_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sql = """
        SELECT rental_duration, list_sort(list((epoch_us(return_date) - epoch_us(rental_date)) // 1000000))
        FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
        WHERE return_date >= rental_date GROUP BY ALL
    """
    lengths = dict(tuples(run_sql(sql, input_dir)))
    estimates = tuples(approx_rental_lengths(spark, input_dir))
    assert {row[0]: row[1] for row in estimates} == {
        duration: len(values) for duration, values in lengths.items()
    }
    for duration, count, *quantiles in estimates:
        for percentile, value in zip(PERCENTILES, quantiles, strict=True):
            min_rank = bisect_left(lengths[duration], value) + 1
            max_rank = bisect_right(lengths[duration], value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance
            )


def assert_frequent_hashtags(spark, input_dir: str) -> None:
    sql = "SELECT tag, count(*) FROM (SELECT DISTINCT post_id, lower(unnest(hashtags)) AS tag FROM post) GROUP BY tag"
    tag_counts = {
        tag: count for tag, count in tuples(run_sql(sql, input_dir)) if tag is not None
    }
    total = sum(tag_counts.values())
    estimates = approx_frequent_hashtags(spark, input_dir).collect()
    assert {row.tag for row in estimates} >= {
        tag for tag, count in tag_counts.items() if count >= 0.005 * total
    }
    for tag, estimate, total_uses in estimates:
        assert total_uses == total
        assert tag_counts[tag] >= 0.004 * total
        assert estimate == tag_counts[tag]


@parametrize_inputs
def test_frequent_hashtags(spark, request, tables):
    assert_frequent_hashtags(spark, request.getfixturevalue(tables))


def test_finds_tag_at_exact_frequency_threshold_among_rare_tags(spark, make_input):
    tags = ["#edge"] * 500 + ["#below"] * 399 + [f"#rare{i}" for i in range(99_101)]
    assert_frequent_hashtags(
        spark,
        make_input(
            post=[post(post_id, hashtags=[tag]) for post_id, tag in enumerate(tags)]
        ),
    )
