"""Test lookups and checks against hand-calculated results, covering nulls, ties and boundary values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tablekeep.models import trends
from tablekeep.plans import RUN_TIME
from tablekeep.plans.lookups import films, payments, people, rentals, social
from tablekeep.plans.rental import (
    catalog_loads,
    customers,
    feed,
    normalized,
    quality,
    reports,
)
from tablekeep.plans.social import checks, network, upkeep
from tests.comparison import sorted_tuples, tuples
from tests.inputs import (
    account,
    action,
    at,
    cast,
    comment,
    copy,
    film,
    follow,
    offer,
    payment,
    person,
    post,
    rental,
    store,
)

TRIAL = at("2017-03-15 10:00")
TRIAL_PAID = at("2017-03-15 10:05")
NEW_YEAR = at("2020-01-01")
END_OF_MARCH = at("2017-03-31 23:59:59.999999")
END_OF_JUNE = at("2017-06-30 23:59:59")
POSTED = at("2019-01-01")
POSTED_AGAIN = at("2019-01-01 00:01:30.9")
TOO_EARLY = at("1999-12-31 23:59:59")
LOW, USUAL = Decimal("0.99"), Decimal("2.99")


@pytest.fixture(scope="module")
def tables(make_input) -> str:
    """Create synthetic input tables that intentionally include invalid values."""
    bay_fields = {"release_year": 2001, "rental_rate": "0.99"}
    duplicate_entries = {
        "categories": ["Drama", "drama"],
        "special_features": ["Stills", "Stills", None],
    }
    french_fields = {
        "language_name": "French",
        "language_id": 2,
        "categories": ["Travel", None],
        "replacement_cost": "10",
    }
    return make_input(
        film=[
            film(1, "Bay", **bay_fields, **duplicate_entries, length=90),
            film(
                2,
                "bay",
                **bay_fields,
                rental_duration=6,
                length=120,
                rating="pg",
                language_name="ENGLISH",
                language_id=0,
            ),
            film(
                3,
                "Ash",
                **french_fields,
                release_year=2020,
                rental_rate="3.00",
                rental_duration=0,
                length=121,
                rating=None,
            ),
            film(
                4, "Cove", release_year=None, rental_duration=6, length=89, rating="PG"
            ),
            film(5, "Dune", release_year=2004, rating="R"),
            film(6, "Elm", release_year=2004, rating="R", rental_rate="1.50"),
        ],
        person=[
            person(1, "customer", "Counter Guest"),
            person(2, "customer", "Ann Dee", email="", last_update="2019-01-01"),
            person(
                3,
                "customer",
                "ANN DEE",
                email="a@mail.example",
                last_update="2020-01-01",
            ),
            person(10, "actor", "Ann Dee"),
            person(11, "actor", "Éva Öz"),
            person(19, "staff", "No Store"),
            person(20, "staff", "Sam Clerk", store_id=2),
            person(21, "staff", "Sam Clerk", store_id=1),
        ],
        film_actor=[
            *(cast(10, film_id) for film_id in (1, 1, 3, 4, 5)),
            cast(11, 2),
            cast(11, 404),
            cast(99, 1),
        ],
        store=[store(1, "1 Quay", "Unit 2"), store(2)],
        inventory=[copy(2, 1), copy(1, 1), copy(3, 2, 2), copy(4, 404, 9)],
        rental=[
            rental(1, 1, TRIAL, TRIAL),
            rental(2, 1, TRIAL),
            rental(3, 2, "2017-03-18", "2017-03-17", customer_id=2, staff_id=21),
            rental(
                4, 404, "2017-03-18 09:00", "2017-03-19", customer_id=2, staff_id=21
            ),
            rental(5, 3, NEW_YEAR, customer_id=50),
            rental(6, 3, NEW_YEAR, "2020-01-02"),
        ],
        payment=[
            payment(1, 1, "3.00", TRIAL_PAID),
            payment(2, 2, "-1.00", "2017-04-01"),
            payment(3, None, "0.00", TRIAL_PAID, staff_id=21),
            payment(4, 3, "7.00", END_OF_JUNE, customer_id=2, staff_id=21),
            payment(5, 5, "5.00", "2018-01-01", staff_id=21),
            payment(6, 900, "4.50", END_OF_MARCH, customer_id=50, staff_id=3),
        ],
        film_feed=[
            *[offer(1, "Bay", [("Ann", "Dee"), ("ann", "dee"), ("New", None)])] * 2,
            offer(2, "BAY", rating=None),
            offer(3, None),
            offer(4, "Fresh", rating="pg"),
            offer(5, "Fresh", rating="NC-17"),
        ],
        user_account=[
            *[account(1, settings={"is_private": True})] * 2,
            account(2, username="user1", email=None, created_at=None),
            account(3, username="User1", email=None, created_at="2017-12-31 23:59:59"),
            account(4, email="user1@mail.example", status=None),
        ],
        post=[
            *[post(1, content="é" * 5_120)] * 2,
            post(
                2,
                content="",
                created_at=POSTED_AGAIN,
                visibility="Public",
                media=[("u", "image", -1, None), None],
            ),
            post(3, 404, created_at="2000-01-01"),
            post(4, None, content=None, created_at=TOO_EARLY),
        ],
        post_comment=[
            *[comment(1, content=" é\t ")] * 2,
            comment(2, 2, content="  "),
            comment(3, 404, content=None, post_id=None, created_at=None),
        ],
        user_action=[
            action(1, "post_reaction", post_id=1, reaction="like"),
            *[action(2, "post_reaction", post_id=1, reaction="Love")] * 2,
            action(3, "post_reaction", post_id=1, reaction="laugh", created_at=None),
            action(4, "share", post_id=1),
            action(5, "share", post_id=1, created_at="1970-01-01"),
            action(6, "share", None, post_id=1),
            *(follow(action_id, "user1", "User1") for action_id in (10, 17)),
            *(
                follow(action_id, "User1", name)
                for action_id, name in enumerate(["user1", "user4", "ghost"], start=11)
            ),
            follow(14, "user1", "user4", "pending"),
            follow(15, "user4", "user4"),
            follow(16, "user4", "user1", "Accepted"),
        ],
    )


def days(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


RENTAL_DAYS = {TRIAL.date(), date(2017, 3, 18), NEW_YEAR.date()}
SEARCH_TERMS = [
    "Bay Drama English G drama",
    "ENGLISH bay pg",
    "Ash French Travel",
    "Cove English PG",
    "Dune English R",
]

EXPECTED_CATALOG = {
    films.price_list: [
        (1, "Bay", LOW, 3, pytest.approx(0.33)),
        (2, "bay", LOW, 6, pytest.approx(0.165)),
        (3, "Ash", 3, 0, None),
        (4, "Cove", USUAL, 6, 2.99 / 6),
        (5, "Dune", USUAL, 3, 2.99 / 3),
        (6, "Elm", 1.5, 3, 0.5),
    ],
    films.films_of_length: [(1, "Bay", 90), (2, "bay", 120)],
    films.films_with_rating: [(1, "Bay", "G"), (4, "Cove", "PG")],
    films.films_on_terms: [(1, "Bay", 3, LOW), (4, "Cove", 6, USUAL)],
    films.films_in_language: [
        (1, "Bay", 1),
        (2, "bay", 0),
        (4, "Cove", 1),
        (5, "Dune", 1),
        (6, "Elm", 1),
    ],
    films.film_audiences: [
        (1, "G", "0+"),
        (2, "pg", "10+"),
        (3, None, None),
        (4, "PG", "10+"),
        (5, "R", "17+"),
        (6, "R", "17+"),
    ],
    films.films_per_audience: [
        ("G", "0+", 1),
        ("NC-17", "18+", 0),
        ("PG", "10+", 2),
        ("PG-13", "13+", 0),
        ("R", "17+", 2),
    ],
    films.catalog_facets: [
        (None, "PG", "English"),
        (2001, "G", "English"),
        (2001, "pg", "ENGLISH"),
        (2004, "R", "English"),
        (2020, None, "French"),
    ],
    films.listings_per_year_and_category: [
        (2001, "drama", 2),
        (2020, None, 1),
        (2020, "travel", 1),
    ],
    films.dearest_films_per_year: [
        (2001, LOW, 1, "Bay"),
        (2001, LOW, 2, "bay"),
        (2004, USUAL, 5, "Dune"),
        (2020, 3, 3, "Ash"),
    ],
    films.shelf_labels: [
        (1, "Bay (2001)"),
        (2, "bay (2001)"),
        (3, "Ash (2020)"),
        (4, None),
        (5, "Dune (2004)"),
        (6, "Elm (2004)"),
    ],
    films.search_terms: [
        (n, term)
        for n, terms in enumerate([*SEARCH_TERMS, "Elm English R"], 1)
        for term in terms.split()
    ],
    films.film_fact_sheet: [
        (1, 1, 30, 20, None),
        (2, 2, 0, 20, None),
        (3, 2, 1, 1, 9.0),
        (4, 1, 29, None, None),
        (5, None, None, 17, None),
        (6, None, None, 17, None),
    ],
    films.offers_with_language: [
        (1, "Bay", 1),
        (2, "BAY", 1),
        (3, None, 1),
        (4, "Fresh", 1),
        (5, "Fresh", 1),
    ],
    films.films_behind_offers: [("BAY", 1), ("BAY", 2), ("Bay", 1), ("Bay", 2)],
    films.offer_rating_levels: [(1, "PG", 2), (2, None, None), (5, "NC-17", 5)],
    normalized.create_film_features: [(1, "Stills")],
    feed.offered_films_cast: [("Bay", "Ann", "Dee")] * 2,
    catalog_loads.verify_catalog_load: [
        ("BAY", 0, 0, 0, 0, 0),
        ("Bay", 1, 2, 2, 2, 1),
        ("Fresh", 0, 0, 0, 0, 0),
    ],
    catalog_loads.ambiguous_natural_keys: [
        ("film", None, "bay", None, 2, 2, 1, 2),
        ("person", "customer", "dee", "ann", 2, 2, 2, 3),
        ("person", "staff", "clerk", "sam", 2, 1, 20, 21),
    ],
}
EXPECTED_PEOPLE = {
    people.name_badges: [
        (1, "counter", "GUEST"),
        (2, "ann", "DEE"),
        (3, "ann", "DEE"),
        (10, "ann", "DEE"),
        (11, "éva", "ÖZ"),
        (19, "no", "STORE"),
        (20, "sam", "CLERK"),
        (21, "sam", "CLERK"),
    ],
    people.contact_lines: [
        (1, "Guest, Counter"),
        (2, "Dee, Ann, "),
        (3, "DEE, ANN, a@mail.example"),
        (10, "Dee, Ann"),
        (11, "Öz, Éva"),
        (19, "Store, No"),
        (20, "Clerk, Sam"),
        (21, "Clerk, Sam"),
    ],
    people.customers_without_rentals: [(3, "ANN", "DEE")],
    people.customer_totals: [
        (1, "Counter", "Guest", 4, 7, at("2018-01-01")),
        (2, "Ann", "Dee", 1, 7, END_OF_JUNE),
        (3, "ANN", "DEE", 0, None, None),
    ],
    people.biggest_spenders: [(1, 2, "Ann", "Dee", 7), (2, 1, "Counter", "Guest", 7)],
    people.staff_directory: [
        (19, "No", "Store", None, None),
        (20, "Sam", "Clerk", 2, "2 Main Road"),
        (21, "Sam", "Clerk", 1, "1 Quay Unit 2"),
    ],
    people.first_clerk: [(1, 21, "Sam", "Clerk")],
    people.actor_revenue: [(10, "Ann", "Dee", 9), (11, "Éva", "Öz", 5)],
    people.active_years_ahead: [
        (10, 2001, 2, 2020),
        (10, 2004, 1, 2020),
        (10, 2020, 0, None),
        (11, 2001, 0, None),
        (99, 2001, 0, None),
    ],
    people.career_steps: [(10, 2001, 2004), (10, 2004, 2020)],
    customers.customer_latest_rental: [
        (1, 2, TRIAL, None, 1, "Bay"),
        (2, 4, at("2017-03-18 09:00"), at("2017-03-19"), None, None),
        (3, *[None] * 5),
    ],
}
EXPECTED_RENTALS = {
    rentals.all_copies: [
        (1, 1, 1, NEW_YEAR),
        (2, 1, 1, NEW_YEAR),
        (3, 2, 2, NEW_YEAR),
        (4, 404, 9, NEW_YEAR),
    ],
    rentals.first_store_stock: [(1, 1, 1), (2, 1, 1)],
    rentals.first_copies: [
        (1, 1, 1, NEW_YEAR),
        (3, 2, 2, NEW_YEAR),
        (4, 404, 9, NEW_YEAR),
    ],
    rentals.films_in_stock: [(1, "Bay"), (2, "bay")],
    rentals.rentals_still_out: [(2, 1, 1, TRIAL), (5, 50, 3, NEW_YEAR)],
    rentals.suspect_rentals: [
        (2, TRIAL, None),
        (3, at("2017-03-18"), at("2017-03-17")),
    ],
    rentals.rental_ends: [
        (1, TRIAL, TRIAL),
        (2, TRIAL, RUN_TIME),
        (3, at("2017-03-18"), at("2017-03-17")),
        (4, at("2017-03-18 09:00"), at("2017-03-19")),
        (5, NEW_YEAR, RUN_TIME),
        (6, NEW_YEAR, at("2020-01-02")),
    ],
    rentals.due_dates: [
        (1, at("2017-03-18 10:00")),
        (2, at("2017-03-18 10:00")),
        (3, at("2017-03-21")),
        (5, at("2020-01-07")),
        (6, at("2020-01-07")),
    ],
    rentals.rentals_per_day: [
        (day, 2 * (day in RENTAL_DAYS))
        for day in days(min(RENTAL_DAYS), max(RENTAL_DAYS))
    ],
    rentals.rentals_by_clerk: [(20, 4, 2), (21, 2, 2)],
    rentals.renters_per_film: [(1, 2), (2, 2)],
    rentals.last_renter_per_copy: [
        (1, *[None] * 3),
        (2, *[None] * 3),
        (3, 6, 1, NEW_YEAR),
        (4, *[None] * 3),
    ],
    rentals.longest_lull_per_film: [
        (1, 3),
        (2, 0),
        (3, None),
        (4, None),
        (5, None),
        (6, None),
    ],
}
EXPECTED_PAYMENTS = {
    payments.payment_kinds: [
        (1, "charge", None),
        (2, "refund", None),
        (3, "waived", "no rental"),
        (4, "charge", None),
        (5, "charge", None),
        (6, "charge", None),
    ],
    payments.payment_export: [
        ("1", date(2017, 3, 15), 300),
        ("2", date(2017, 4, 1), -100),
        ("3", date(2017, 3, 15), 0),
        ("4", date(2017, 6, 30), 700),
        ("5", date(2018, 1, 1), 500),
        ("6", date(2017, 3, 31), 450),
    ],
    payments.payments_around_cutoff: [(at("2017-04-01"), 7.5, -1, 12)],
    payments.payment_range_per_customer: [
        (1, -1, 5, TRIAL_PAID, at("2018-01-01")),
        (2, 7, 7, END_OF_JUNE, END_OF_JUNE),
        (50, 4.5, 4.5, END_OF_MARCH, END_OF_MARCH),
    ],
    payments.takings_by_staff: [("Sam", "Clerk", 2), ("Sam", "Clerk", 12)],
    payments.staff_above_average: [(21, 7)],
    payments.unassigned_payments: [(3, 0, 1)],
    payments.payments_for_trials: [
        (1, 1, 20, 1, 3, TRIAL_PAID),
        (2, 1, 20, 2, -1, at("2017-04-01")),
    ],
    payments.trial_leftovers: [(TRIAL, TRIAL_PAID, 2, 2)],
    trends.forecast_store_revenue: [
        (
            1,
            4,
            pytest.approx(1.3),
            pytest.approx(0.3),
            date(2017, 7, 1),
            pytest.approx(5.5),
        ),
        (2, 1, 0, 5, date(2018, 2, 1), 5),
    ],
}
EXPECTED_SOCIAL = {
    network.follow_counts: [
        ("User1", 1, 3, 1),
        ("ghost", 1, 0, 0),
        ("user1", 1, 1, 1),
        ("user4", 1, 0, 0),
    ],
    network.follow_suggestions: [("user1", 1, "ghost", 1)],
    social.action_mix_per_user: [
        ("User1", 0, 0, 0, 3),
        ("user1", 3, 0, 2, 3),
        ("user4", 0, 0, 0, 2),
    ],
    social.current_reactions: [(1, "user1", "Love", at("2019-03-01"), 2)],
    social.signups_per_year: [(None, 1), (2017, 1), (2018, 2)],
    social.writing_log: [
        (None, 4, TOO_EARLY),
        (1, None, None),
        (1, 1, POSTED),
        (1, 1, at("2019-02-01")),
        (1, 1, at("2019-02-01")),
        (1, 2, POSTED_AGAIN),
        (404, 3, at("2000-01-01")),
    ],
    social.comment_lengths: [(1, 2), (2, 0), (3, None)],
    social.text_volume_per_author: [(1, 10_240, "10 kB"), (404, 6, "6 bytes")],
    social.posting_gaps: [
        (1, POSTED, 90),
        (1, POSTED_AGAIN, 0),
        (404, at("2000-01-01"), 0),
    ],
    upkeep.default_settings: [
        (user_id, None, None, False, True) for user_id in (2, 3, 4)
    ],
    upkeep.log_account_statuses: [
        *((user_id, "active", RUN_TIME) for user_id in (1, 2, 3)),
        (4, None, RUN_TIME),
    ],
}
EXPECTED_QUALITY = {
    quality.repeated_cast_links: [(10, 1, NEW_YEAR)] * 2,
    quality.rentals_entered_twice: [(1, 1, 1, TRIAL, 2, 1), (2, 1, 1, TRIAL, 2, 1)],
    quality.rental_rule_violations: [
        ("film", 2, "rating_unknown"),
        ("film", 3, "period_not_positive"),
        ("rental", 3, "returned_before_start"),
    ],
    quality.unknown_persons: [
        ("film_actor.actor_id", 1, 1),
        ("payment.customer_id", 1, 1),
        ("payment.staff_id", 1, 1),
        ("rental.customer_id", 1, 1),
        ("rental.staff_id", 0, 0),
    ],
    checks.check_unique_keys: [
        ("email", 1, 2, 1),
        ("email", 4, 2, 1),
        ("share", 4, 2, 4),
        ("share", 5, 2, 4),
        ("username", 1, 2, 1),
        ("username", 2, 2, 1),
    ],
    checks.check_row_rules: [
        ("comment_blank", 2),
        ("follow_status", 16),
        ("media_size", 2),
        ("post_date", 4),
        ("post_visibility", 2),
        ("reaction_type", 2),
        ("share_date", 5),
    ],
    checks.check_foreign_keys: [
        ("inventory.film_id", 4, "404"),
        ("inventory.store_id", 4, "9"),
        ("payment.rental_id", 6, "900"),
        ("post.user_id", 3, "404"),
        ("post_comment.parent_comment_id", 3, "404"),
        ("rental.inventory_id", 4, "404"),
        ("user_action.followed_username", 13, "ghost"),
    ],
    checks.check_not_null: [
        ("post", 2, "media_type"),
        ("post", 2, "media_url"),
        ("post", 4, "content"),
        ("post", 4, "user_id"),
        ("post_comment", 3, "content"),
        ("post_comment", 3, "created_at"),
        ("post_comment", 3, "post_id"),
        ("user_account", 2, "created_at"),
        ("user_account", 2, "email"),
        ("user_account", 3, "email"),
        ("user_account", 4, "status"),
        ("user_action", 3, "created_at"),
        ("user_action", 6, "username"),
    ],
}
EXPECTED = (
    EXPECTED_CATALOG
    | EXPECTED_PEOPLE
    | EXPECTED_RENTALS
    | EXPECTED_PAYMENTS
    | EXPECTED_SOCIAL
    | EXPECTED_QUALITY
)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tables, job):
    assert sorted_tuples(job(spark, tables)) == EXPECTED[job]


def test_null_sorts_as_largest_value(spark, tables):
    assert [row[0] for row in tuples(people.customer_directory(spark, tables))] == [
        1,
        3,
        2,
    ]
    expected_by_year = [
        (None, 0, 0, 0),
        (2020, 0, 1, 0),
        (2004, 0, 0, 0),
        (2001, 2, 0, 0),
    ]
    assert tuples(reports.report_category_by_year(spark, tables)) == expected_by_year


def test_active_customer_thresholds_are_inclusive(spark, tables):
    assert tuples(
        people.active_customers(spark, tables, min_rentals=2, min_payments=1)
    ) == [(1, 3, 4), (2, 2, 1)]
    assert tuples(
        people.active_customers(spark, tables, min_rentals=2, min_payments=2)
    ) == [(1, 3, 4)]


def test_adds_only_checks_that_all_rows_pass(spark, make_input):
    folder = make_input(
        film=[film(1, rating=None, rental_duration=0)],
        rental=[rental(1, 1, TRIAL, TRIAL), rental(2)],
    )
    added_by_rule = {
        rule: was_added
        for _, rule, was_added in tuples(quality.add_rental_checks(spark, folder))
    }
    assert added_by_rule == {
        "rating_unknown": True,
        "period_not_positive": False,
        "returned_before_start": True,
    }
