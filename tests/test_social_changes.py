"""Tests for the output tables, idempotency and crash recovery of the social jobs."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tablekeep.operators.integrity import IntegrityError
from tablekeep.plans import RUN_TIME
from tablekeep.plans.social import checks, deletes, edits, seeds
from tablekeep.plans.social.raw import ROW_ID_COLUMNS
from tablekeep.sources.scratch import snapshot
from tablekeep.sources.tables import Tables
from tablekeep.warehouse import Warehouse
from tests.comparison import sorted_tuples, tuples
from tests.helpers import Stopped, column, stop_at_write, read_published_tables
from tests.inputs import account, action, at, comment, follow, post

LATER = at("2022-02-02")


@pytest.mark.parametrize(
    "name", [name for name in vars(seeds) if name.startswith("seed_")]
)
def test_seed_is_idempotent_and_preserves_ids_and_timestamps(
    spark, awkward, output, name
):
    getattr(seeds, name)(spark, awkward, output)
    first_run = read_published_tables(spark, output)
    assert all(first_run.values())
    getattr(seeds, name)(spark, awkward, output, LATER)
    assert read_published_tables(spark, output) == first_run


def test_existing_account_takes_precedence_over_lower_ids_on_username_or_email_conflict(
    spark, make_input, output
):
    seeds.seed_user_accounts(spark, make_input(user_account=[account(5)]), output)
    batch = [
        account(1, username="user5"),
        account(2, email="user5@mail.example"),
        account(3),
        account(4, status=None),
    ]
    outcomes_df = seeds.seed_user_accounts(
        spark, make_input(user_account=batch), output
    ).select("user_id", "outcome")
    assert dict(tuples(outcomes_df)) == {
        1: "skipped",
        2: "email_clash",
        3: "loaded",
        4: "invalid",
    }
    tables = Tables(spark, output)
    assert column(tables["user_account"], "user_id") == [3, 5]
    assert column(tables["user_account_refused"], "reason") == [
        "email_taken",
        "status_missing",
        "username_taken",
    ]


def test_later_batch_can_reference_existing_parent_comments(spark, make_input, output):
    parent_tables = {"user_account": [account(1)], "post": [post(1)]}
    seeds.seed_comments(
        spark,
        make_input(**parent_tables, post_comment=[comment(5, created_at=None)]),
        output,
    )
    replies = [
        comment(1, content="comment 5"),
        comment(6, 5),
        comment(7, 6),
        comment(8, 1),
    ]
    outcomes_df = seeds.seed_comments(
        spark, make_input(**parent_tables, post_comment=replies), output
    )
    assert dict(tuples(outcomes_df)) == {
        1: "duplicate",
        6: "loaded",
        7: "loaded",
        8: "parent_lost",
    }
    assert read_published_tables(spark, output)["comment"][0] == (
        5,
        1,
        1,
        "comment 5",
        None,
        RUN_TIME,
    )


def test_new_hashtags_continue_id_sequence(spark, make_input, output):
    seeds.seed_post_hashtags(spark, make_input(post=[post(2, hashtags=["#b"])]), output)
    post_hashtags_df = seeds.seed_post_hashtags(
        spark, make_input(post=[post(1, hashtags=["#a", "#b"])]), output
    )
    assert sorted_tuples(post_hashtags_df) == [(1, "#a", 2), (1, "#b", 1), (2, "#b", 1)]


@pytest.mark.parametrize(
    "name", [name for name in vars(checks) if name.startswith("check_")]
)
def test_strict_check_fails_only_on_violations(spark, awkward, make_input, name):
    with pytest.raises(IntegrityError):
        getattr(checks, name)(spark, awkward, strict=True)
    getattr(checks, name)(
        spark, make_input(user_account=[account(1)], post=[post(1)]), strict=True
    )


def test_checks_store_violating_rows(spark, awkward, output):
    checks.check_primary_keys(spark, awkward, output)
    checks.check_type_bounds(spark, awkward, output)
    tables = Tables(spark, output)
    assert column(tables["post_reaction_key_violations"], "action_id") == [
        1,
        2,
        3,
        3,
        4,
        5,
    ]
    violations_df = tables["post_length_violations"].select("post_id", "rule_name")
    assert sorted_tuples(violations_df) == [
        (4, "tag_text_too_long"),
        (6, "city_too_long"),
        (9, "media_url_too_long"),
    ]


def test_date_constraint_is_enforced_on_later_writes_only_for_constrained_kinds(
    spark, make_input, output
):
    actions = [action(1, "share"), follow(2, "user1", "user2", created_at="1999-01-01")]
    checks.add_date_constraints(spark, make_input(user_action=actions), output)
    db = Warehouse(spark, output)
    early_follow_df = db["user_action"].filter("kind = 'follow'")
    with db.transaction():
        db.append("user_action", early_follow_df)
    with pytest.raises(IntegrityError, match="share_date"), db.transaction():
        db.append("user_action", early_follow_df.withColumn("kind", lit("share")))


def test_cascade_delete_is_atomic_and_removes_only_reported_rows(
    spark, awkward, output, monkeypatch
):
    with stop_at_write(monkeypatch, "user_action"), pytest.raises(Stopped):
        deletes.delete_users_cascade(spark, awkward, output)
    assert read_published_tables(spark, output) == {}
    deleted_keys = {
        row[:2] for row in tuples(deletes.delete_users_cascade(spark, awkward, output))
    }
    for name in ROW_ID_COLUMNS:
        expected_rows = [
            row
            for row in sorted_tuples(Tables(spark, awkward)[name])
            if (name, row[0]) not in deleted_keys
        ]
        assert sorted_tuples(Tables(spark, output)[name]) == expected_rows
    assert deletes.delete_users_cascade(spark, awkward, output).isEmpty()


def test_subtree_delete_cascades_only_to_comment_reactions(spark, awkward, output):
    deletes.delete_comment_subtrees(spark, awkward, output)
    before = Tables(spark, awkward)
    after = Tables(spark, output)
    assert column(
        before["post_comment"].exceptAll(after["post_comment"]), "comment_id"
    ) == [3, 4, 5, 6, 13, 14]
    assert column(
        before["user_action"].exceptAll(after["user_action"]), "action_id"
    ) == [6, 7]


def test_location_delete_nulls_only_place_column_and_is_idempotent(
    spark, awkward, output
):
    deletes.delete_locations_set_null(spark, awkward, output)
    before_df = Tables(spark, awkward)["post"]
    after_df = Tables(spark, output)["post"]
    assert sorted_tuples(after_df.drop("place")) == sorted_tuples(
        before_df.drop("place")
    )
    assert column(after_df.dropna(subset=["place"]), "post_id") == [3, 4, 6]
    assert (
        deletes.delete_locations_set_null(spark, awkward, output)
        .filter("cleared")
        .isEmpty()
    )


def test_restrict_delete_keeps_referenced_reaction_types(spark, awkward, output):
    deletes.delete_reaction_types_restrict(spark, awkward, output)
    assert read_published_tables(spark, output) == {
        "reaction_type": [(1, "like"), (2, "love"), (3, "laugh")]
    }


def test_failed_post_leaves_no_rows_in_any_table(spark, awkward, output):
    outcomes = edits.publish_posts_atomically(spark, awkward, output).collect()
    rows_per_post = Counter(
        row[0] for rows in read_published_tables(spark, output).values() for row in rows
    )
    assert rows_per_post == {
        row.post_id: row.rows_written for row in outcomes if row.committed
    }


def test_upsert_preserves_existing_follows_on_crash_and_is_idempotent(
    spark, awkward, output, monkeypatch
):
    with stop_at_write(monkeypatch, "follow_status", skip=1), pytest.raises(Stopped):
        edits.upsert_follow_status(spark, awkward, output)
    assert ("user1", "user2", "pending") in read_published_tables(spark, output)[
        "follow_status"
    ]
    changed_df = edits.upsert_follow_status(spark, awkward, output).filter(
        "change <> 'unchanged'"
    )
    assert sorted_tuples(changed_df) == [
        ("ghost", "zombie", None, "accepted", "inserted"),
        ("user1", "user2", "pending", "accepted", "updated"),
    ]
    assert set(
        column(edits.upsert_follow_status(spark, awkward, output), "change")
    ) == {"unchanged"}


def test_backfill_is_idempotent(spark, awkward, output):
    edits.backfill_created_at(spark, awkward, output)
    first_run = read_published_tables(spark, output)
    assert (
        edits.backfill_created_at(spark, awkward, output, LATER)
        .filter("filled")
        .isEmpty()
    )
    assert read_published_tables(spark, output) == first_run


def test_retry_preserves_committed_audit_timestamps_and_new_rows_use_current_run_time(
    spark, awkward, output, monkeypatch
):
    with stop_at_write(monkeypatch, "post_comment"), pytest.raises(Stopped):
        edits.add_audit_column(spark, awkward, output)
    timestamps_df = edits.add_audit_column(spark, awkward, output, LATER).select(
        "table_name", "last_record_ts"
    )
    expected = {
        "user_account": RUN_TIME,
        "post": RUN_TIME,
        "post_comment": LATER,
        "user_action": LATER,
    }
    assert dict(tuples(timestamps_df)) == expected
    db = Warehouse(spark, output, run_time=LATER)
    with db.transaction():
        db.append("post", spark.range(100, 101).toDF("post_id"))
    assert db["post"].columns == [*Tables(spark, awkward)["post"].columns, "record_ts"]
    assert column(db["post"], "record_ts")[-2:] == [RUN_TIME, LATER]
