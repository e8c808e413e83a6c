"""Tests that repair and delete jobs remove and add the expected rows, using hand-computed diffs."""

from collections import Counter

import pytest

from tablekeep.plans import RUN_TIME
from tablekeep.plans.rental import feed, repairs
from tablekeep.plans.social import upkeep
from tablekeep.sources.tables import Tables
from tablekeep.threads import label_table_name
from tests.comparison import sorted_tuples
from tests.helpers import column, read_published_tables
from tests.inputs import account, action, offer

# (removed IDs, added IDs) per job and table, where a row's ID is its first column.
EXPECTED_DIFFS = {
    upkeep.delete_misdated_actions: {"user_action": ([2, 6, 17], [])},
    upkeep.withdraw_follow_requests: {"user_action": ([22], [])},
    upkeep.delete_misdated_threads: {"post_comment": (list(range(18, 30)), [])},
    repairs.close_idle_stores: {
        "store": ([4], []),
        "inventory": ([8], []),
        "rental": ([11], []),
    },
    repairs.retire_old_films: {"film": ([10], []), "film_actor": ([11], [])},
    repairs.normalise_ratings: {"film": ([1], [1])},
    repairs.void_impossible_rentals: {"rental": ([5], []), "payment": ([7], [7])},
    repairs.backfill_person_updates: {
        "person": ([1, 3, 10, 11, 12, 13, 14, 20, 21, 22],) * 2
    },
}


def diff_row_ids(left_rows: list[tuple], right_rows: list[tuple]) -> list[int]:
    left_counts, right_counts = (
        Counter((row[0], repr(row)) for row in rows) for rows in (left_rows, right_rows)
    )
    return sorted(row_id for row_id, _ in (left_counts - right_counts).elements())


@pytest.mark.parametrize("job", EXPECTED_DIFFS, ids=lambda job: job.__name__)
def test_job_produces_expected_table_diffs(spark, awkward, output, job):
    job(spark, awkward, output)
    after = {
        name: rows
        for name, rows in read_published_tables(spark, output).items()
        if name != label_table_name("post_comment")
    }
    before = {name: sorted_tuples(Tables(spark, awkward)[name]) for name in after}
    diffs = {
        name: (diff_row_ids(before[name], rows), diff_row_ids(rows, before[name]))
        for name, rows in after.items()
    }
    assert diffs == EXPECTED_DIFFS[job]


def test_corrected_rating_is_stored_with_update_timestamp(spark, awkward, output):
    repairs.normalise_ratings(spark, awkward, output)
    corrected_row = Tables(spark, output)["film"].filter("film_id = 1").first()
    assert (corrected_row.rating, corrected_row.last_update) == ("PG", RUN_TIME)


def test_only_new_unregistered_names_are_appended(spark, make_input, output):
    upkeep.list_unregistered_names(
        spark, make_input(user_action=[action(1, "share", "ghost")]), output
    )
    actions = [
        action(action_id, "share", name)
        for action_id, name in enumerate(["ghost", "wraith", "wraith", "USER1"])
    ]
    added_df = upkeep.list_unregistered_names(
        spark, make_input(user_account=[account(1)], user_action=actions), output
    )
    assert column(added_df, "username") == ["wraith"]
    assert read_published_tables(spark, output)["unregistered_name"] == [
        ("ghost", RUN_TIME),
        ("wraith", RUN_TIME),
    ]


def test_existing_offer_is_not_replaced_by_earlier_offer_for_same_title(
    spark, make_input, output
):
    feed.load_first_offers(
        spark, make_input(film_feed=[offer(5, "Bay"), offer(6, None)]), output
    )
    offers = [
        offer(1, "Bay"),
        offer(2, "Ash"),
        offer(3, "Ash"),
        offer(4, None),
        offer(6, None),
    ]
    assert column(
        feed.load_first_offers(spark, make_input(film_feed=offers), output), "feed_id"
    ) == [2, 4]
    assert [row[:2] for row in read_published_tables(spark, output)["first_offer"]] == [
        (2, "Ash"),
        (4, None),
        (5, "Bay"),
        (6, None),
    ]
