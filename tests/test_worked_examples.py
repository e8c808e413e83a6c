"""Test jobs against hand-calculated results on a small dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tablekeep.plans.lookups import films as film_lookups
from tablekeep.plans.lookups import rentals as rental_lookups
from tablekeep.plans.lookups import social as social_lookups
from tablekeep.plans.rental import casts, revenue, stock, trial_bookings
from tablekeep.plans.social import engagement
from tests.comparison import sorted_tuples
from tests.helpers import column
from tests.inputs import (
    action,
    at,
    cast,
    comment,
    copy,
    film,
    payment,
    person,
    post,
    rental,
    store,
)

MARCH, APRIL, MAY = (date(2017, month, 1) for month in (3, 4, 5))


@pytest.fixture(scope="module")
def shop(make_input) -> str:
    """Create inputs with film 1 in both stores, film 2 in store 1, film 3 unstocked and a three-day rental period."""
    return make_input(
        film=[
            film(
                1,
                "Bay",
                rental_rate="3.00",
                release_year=2001,
                rating="pg",
                categories=["Drama", "drama", "Travel"],
            ),
            film(2, "Ash", rental_rate="5.00", release_year=2004),
            film(3, "Cove", release_year=2010),
        ],
        person=[
            person(1, "customer", "Counter Guest"),
            *(person(actor_id, "actor") for actor_id in (10, 11, 12)),
            person(20, "staff", store_id=1),
        ],
        film_actor=[
            cast(10, 1),
            cast(10, 1),
            cast(10, 2),
            cast(10, 3),
            cast(11, 1),
            cast(11, 3),
            cast(12, 404),
        ],
        store=[store(1), store(2)],
        inventory=[copy(1, 1), copy(2, 2), copy(3, 1, 2)],
        rental=[
            rental(1, 1, "2017-03-15 10:00", "2017-03-19 10:01"),
            rental(2, 1, "2017-03-18", "2017-03-21", customer_id=2),
            rental(3, 2, "2017-04-01", "2017-04-02"),
            rental(4, 3, "2020-12-31"),
            rental(5, 404, "2017-04-05", "2017-05-05"),
        ],
        payment=[
            payment(1, 1, "3.00", "2017-03-15 10:05"),
            payment(2, 3, "6.00", "2017-04-01"),
            payment(3, 3, "-2.00", "2017-04-03"),
            payment(4, None, "1.00", "2017-04-09"),
            payment(5, 5, "4.00", "2017-05-05"),
            payment(6, 4, "8.00", "2017-05-05"),
        ],
        post=[
            post(1, content="a\r\nb\rc\n\nd"),
            post(1, content="a\r\nb\rc\n\nd"),
            post(2),
        ],
        post_comment=[
            comment(1),
            comment(2, 1, user_id=2),
            comment(2, 1, user_id=2),
            comment(3, 2, user_id=None, created_at="2019-05-05"),
            comment(4, 404, post_id=404),
            comment(5, 5, post_id=None),
        ],
        user_action=[
            action(1, "post_reaction", post_id=1, reaction="like"),
            action(2, "post_reaction", post_id=1, reaction="love"),
            action(3, "share", None, post_id=1),
            action(4, "share", post_id=2),
            action(5, "comment_reaction", comment_id=1),
            action(6, "comment_reaction", comment_id=2),
        ],
    )


EXPECTED = {
    revenue.store_scorecard: [
        (1, 2, 2, 1, 1, 1, 4, at("2017-04-03")),
        (2, 1, 1, 0, 1, 1, 8, at("2017-05-05")),
    ],
    revenue.film_rental_totals: [
        (1, "Bay", 2, 3, at("2020-12-31"), 11, 0.55),
        (2, "Ash", 1, 1, at("2017-04-01"), 4, 0.2),
        (3, "Cove", 0, 0, None, 0, 0.0),
    ],
    revenue.staff_last_payments: [
        (5, 20, 2017, at("2017-05-05"), 4, False, None),
        (6, 20, 2017, at("2017-05-05"), 8, True, 2),
    ],
    revenue.revenue_reconciliation: [
        (MARCH, "own_store", 1, 3),
        (APRIL, "no_rental", 1, 1),
        (APRIL, "own_store", 2, 4),
        (MAY, "missing_copy", 1, 4),
        (MAY, "other_store", 1, 8),
    ],
    revenue.underpaid_rentals: [(2, 2, 1, 3, 0, 0, 3), (3, 1, 2, 5, 2, 4, 1)],
    revenue.category_revenue_by_month: [
        (1, MARCH, 3, 3, 0, 3),
        (1, APRIL, 0, 0, 0, 4),
        (1, MAY, 0, 0, 0, 0),
        (2, MARCH, 0, 0, 0, 0),
        (2, APRIL, 0, 0, 0, 0),
        (2, MAY, 8, 8, 0, 8),
    ],
    stock.idle_copies: [
        (1, 1, 1, at("2017-03-18"), True),
        (2, 2, 1, at("2017-04-01"), False),
    ],
    stock.overdue_rentals: [
        (1, 1, 1, at("2017-03-18 10:00"), False, 2),
        (4, 1, 2, at("2021-01-03"), True, 149),
    ],
    stock.double_booked_copies: [
        (1, 2, 1, at("2017-03-18"), at("2017-03-19 10:01"), False)
    ],
    stock.top_films_per_store: [
        (1, 2017, 1, 1, "Bay", 2),
        (1, 2017, 2, 2, "Ash", 1),
        (2, 2020, 1, 1, "Bay", 1),
    ],
    casts.actor_career_summary: [
        (10, 3, 3, 2001, 2010, 6, 2004),
        (11, 2, 2, 2001, 2010, 9, 2001),
        (12, 0, 0, None, None, None, None),
    ],
    casts.costar_pairs: [(10, 11, 2, 2001, 2010)],
    engagement.post_engagement: [
        (1, 3, 2, 2, 1, 0, 2, at("2019-05-05")),
        (2, 0, 0, 0, 0, 1, 0, None),
    ],
    engagement.comment_threads: [
        *((depth + 1, "rooted", 1, depth, 3) for depth in range(3)),
        (4, "broken", None, None, None),
        (5, "cyclic", None, None, None),
    ],
    social_lookups.single_line_posts: [(1, "a b c  d"), (2, "post 2")],
    rental_lookups.stock_by_rating: [(1, 1, 1, 0, 0, 0), (2, 0, 1, 0, 0, 0)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, shop, job):
    assert sorted_tuples(job(spark, shop)) == EXPECTED[job]


def test_verify_trial_bookings_populates_only_source_table_columns(spark, shop):
    rows = (
        trial_bookings.verify_trial_bookings(spark, shop)
        .orderBy("table_name")
        .collect()
    )
    assert [[value for value in row if value is not None] for row in rows] == [
        ["payment", 1, 1, 1, Decimal("3.00"), at("2017-03-15 10:05"), 1],
        ["person", 1, 1, "Counter", "Guest", 1],
        ["rental", 1, 1, 1, 1, at("2017-03-15 10:00"), at("2017-03-19 10:01"), 1],
    ]


def test_uses_current_time_when_run_time_is_none(spark, shop):
    days = column(
        film_lookups.days_since_film_update(spark, shop, run_time=None),
        "days_since_update",
    )
    # Allow one day of tolerance because the session and system time zones may differ.
    assert days == pytest.approx([(date.today() - date(2020, 1, 1)).days] * 3, abs=1)
