"""Tests that updates and deletes return exactly the rows they wrote or removed."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import expr, localtimestamp, rand

from tablekeep.loading import update
from tablekeep.maintenance import AUDIT_FIELD
from tablekeep.operators.changes import (
    delete_ids,
    delete_matching,
    delete_where,
    update_matching,
    update_where,
)
from tablekeep.operators.integrity import IntegrityError
from tablekeep.plans import NEXT_RUN_TIME, RUN_TIME
from tablekeep.plans.rental.repairs import normalise_ratings
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.tables import Tables
from tablekeep.specs import Check, Field, TableSpec
from tablekeep.warehouse import Warehouse
from tests.comparison import sorted_tuples, tuples
from tests.helpers import column, list_data_files, read_published_tables, writing_plans

PLAYER = TableSpec(
    "player",
    (
        Field("id", "bigint"),
        Field("name", "string", max_length=3),
        Field("goals", "tinyint"),
        AUDIT_FIELD,
    ),
    primary_key=("id",),
    unique_keys=(("name",),),
    checks=(Check("goals_negative", "goals >= 0"),),
)


def nondeterministic_columns() -> dict:
    return {"token": expr("uuid()"), "seen": localtimestamp()}


@pytest.fixture(params=["plain", "partitioned"])
def db(spark, output, request) -> Warehouse:
    """Create a warehouse with 40 tickets in four files, or eight files when partitioned."""
    fields = (
        Field("id", "bigint"),
        Field("token", "string"),
        Field("seen", "timestamp_ntz"),
    )
    partitioning = ("parity", "id % 2") if request.param == "partitioned" else None
    warehouse = Warehouse(spark, output)
    with warehouse.transaction():
        warehouse.create(TableSpec("ticket", fields, partitioning=partitioning))
        warehouse.append("ticket", spark.range(0, 40, 1, 4))
    return warehouse


def test_update_returns_nondeterministic_values_as_stored(
    spark, db, output, monkeypatch
):
    old_files = set(db["ticket"].inputFiles())
    with writing_plans(monkeypatch) as plans:
        first_df = db.change(
            "ticket",
            partial(
                update_where,
                condition=expr("id % 7 = 0"),
                values=nondeterministic_columns(),
            ),
        )
    stored_rows = sorted_tuples(
        Tables(spark, output)["ticket"].filter("token IS NOT NULL")
    )
    assert sorted_tuples(first_df) == stored_rows
    assert (
        len(set(column(first_df, "token"))),
        len(set(column(first_df, "seen"))),
    ) == (6, 1)
    assert [plan.count("FileScan") for plan in plans["ticket"]] == [1]
    assert old_files.isdisjoint(first_df.inputFiles())

    second_df = db.change(
        "ticket",
        partial(
            update_matching,
            news=spark.range(7, 9),
            key=["id"],
            values=nondeterministic_columns(),
        ),
    )
    db.expose("returning", ["ticket"])
    assert sorted_tuples(second_df) == sorted_tuples(
        spark.sql("SELECT * FROM ticket WHERE id IN (7, 8)")
    )
    assert sorted_tuples(first_df) == stored_rows


def test_nondeterministic_delete_returns_exactly_the_deleted_rows(spark, db, output):
    old_files = set(db["ticket"].inputFiles())
    deleted_df = db.change("ticket", lambda df: delete_where(df, rand() < 0.5))
    assert sorted(
        column(deleted_df, "id") + column(Tables(spark, output)["ticket"], "id")
    ) == list(range(40))
    assert 0 < deleted_df.count() < 40
    assert old_files.isdisjoint(deleted_df.inputFiles())


def test_delete_by_key_returns_each_row_once_and_returning_is_optional(
    spark, db, output
):
    keys_df = literal_rows(spark, [(3,), (3,), (4,), (99,)], "id bigint")
    assert column(
        db.change(
            "ticket", partial(delete_ids, doomed=keys_df.filter("id <> 4"), key=["id"])
        ),
        "id",
    ) == [3]
    assert column(
        db.change("ticket", partial(delete_matching, doomed=keys_df, key=["id"])), "id"
    ) == [4]
    old_files = list_data_files(output)
    assert (
        db.change(
            "ticket", partial(delete_where, condition=expr("id = 39")), returning=False
        )
        is None
    )
    assert (len(list_data_files(output) - old_files), db["ticket"].count()) == (1, 37)


def test_normalise_ratings_can_use_current_timestamp_during_initial_table_copy(
    spark, awkward, output
):
    assert tuples(normalise_ratings(spark, awkward, output, run_time=None)) == [
        ("PG", 1)
    ]
    assert Tables(spark, output)["film"].filter(
        "film_id = 1"
    ).first().last_update > datetime(2024, 1, 1)


def test_update_reports_updated_rejected_and_unchanged_rows(spark, output):
    db = Warehouse(spark, output, run_time=RUN_TIME)
    with db.transaction():
        db.create(PLAYER)
        db.append(
            "player",
            spark.range(1, 10).selectExpr(
                "id", "concat('p', id) AS name", "1 AS goals"
            ),
        )
    rows = [
        (1, "p1", 2),
        (1, "p1", 2),
        (2, "p2", 1),
        (3, None, None),
        (4, "long", 1),
        (5, "p5", -1),
        (6, "p6", 300),
    ]
    updates_df = literal_rows(
        spark,
        [*rows, (7, "a", 1), (7, "b", 1), (40, "new", 1)],
        "id int, name string, goals int",
    )
    db.run_time = NEXT_RUN_TIME
    returned_rows = sorted_tuples(update(db, "player", updates_df, stamp="record_ts"))
    assert returned_rows == [
        (1, "p1", 2, NEXT_RUN_TIME, "updated", None),
        (2, "p2", 1, RUN_TIME, "unchanged", None),
        (3, None, None, NEXT_RUN_TIME, "updated", None),
        (4, "p4", 1, RUN_TIME, "refused", "name_too_long"),
        (5, "p5", 1, RUN_TIME, "refused", "goals_negative"),
        (6, "p6", 1, RUN_TIME, "refused", "goals_out_of_range"),
        (7, "p7", 1, RUN_TIME, "refused", "edits_disagree"),
    ]
    after = read_published_tables(spark, output)
    assert after["player"] == [row[:4] for row in returned_rows] + [
        (n, f"p{n}", 1, RUN_TIME) for n in (8, 9)
    ]
    assert column(db["player_update_refused"], "goals") == ["-1", "1", "1", "300"]

    db.run_time = datetime.now()
    assert "updated" not in column(
        update(db, "player", updates_df, stamp="record_ts"), "outcome"
    )
    with pytest.raises(IntegrityError, match="key of player"):
        update(db, "player", literal_rows(spark, [(8, "p9")], "id int, name string"))
    assert read_published_tables(spark, output) == after
