"""Tests that an unparseable date, timestamp, boolean or double string rejects only the row containing it."""

from datetime import date, datetime

import pytest

from tablekeep.loading import insert, load, update
from tablekeep.operators.integrity import IntegrityError
from tablekeep.sources.literals import literal_rows
from tablekeep.specs import Field, TableSpec
from tablekeep.warehouse import Warehouse
from tests.comparison import sorted_tuples

SCREENING = TableSpec(
    "screening",
    (
        Field("id", "int", generated=True),
        Field("day", "date", default="DATE '2020-01-01'"),
        Field("starts", "timestamp_ntz"),
        Field("sold_out", "boolean"),
        Field("hours", "double"),
    ),
    primary_key=("id",),
)
STRING_SCHEMA = "day string, starts string, sold_out string, hours string"
# The malformed values are synthetic test data.
INPUT_ROWS = [
    (1, "2020-02-29", "2020-03-08 02:30:00", "yes", "1.5"),
    (2, "2021-02-29", None, "maybe", None),
    (3, None, "2020-01-01 25:00:00", None, None),
    (4, None, None, "no", "1,5"),
    (5, None, None, None, None),
]
EXPECTED_REJECT_REASONS = [
    (1, None),
    (2, "day_unreadable"),
    (3, "starts_unreadable"),
    (4, "hours_unreadable"),
    (5, None),
]
EXPECTED_FIRST_ROW = (1, date(2020, 2, 29), datetime(2020, 3, 8, 2, 30), True, 1.5)


@pytest.fixture
def db(spark, output) -> Warehouse:
    warehouse = Warehouse(spark, output)
    with warehouse.transaction():
        warehouse.create(SCREENING)
    return warehouse


def test_insert_quarantines_unparseable_rows_with_raw_values_even_after_typed_batch(
    spark, db
):
    insert(
        db, "screening", spark.sql("SELECT 1 AS line, DATE '2019-01-01' AS day"), "line"
    )
    outcomes_df = insert(
        db,
        "screening",
        literal_rows(spark, INPUT_ROWS, f"line int, {STRING_SCHEMA}"),
        "line",
    )
    assert (
        sorted_tuples(outcomes_df.select("line", "reason")) == EXPECTED_REJECT_REASONS
    )
    assert sorted_tuples(db["screening"])[1:] == [
        (2, *EXPECTED_FIRST_ROW[1:]),
        (3, date(2020, 1, 1), None, None, None),
    ]
    assert (
        sorted_tuples(
            db["screening_insert_refused"].select("line", *SCREENING.columns[1:])
        )
        == INPUT_ROWS[1:4]
    )


def test_load_reports_all_unparseable_columns_and_rejected_update_keeps_existing_value(
    spark, db
):
    input_df = literal_rows(spark, INPUT_ROWS, f"id int, {STRING_SCHEMA}")
    with pytest.raises(IntegrityError, match="_unreadable"):
        load(db, "screening", input_df, strict=True)
    assert load(db, "screening", input_df).filter("id = 2").first().bad_columns == [
        "day",
        "sold_out",
    ]
    outcomes_df = update(
        db,
        "screening",
        literal_rows(spark, [(1, "soon"), (5, "2022-05-05")], "id int, day string"),
    )
    assert sorted_tuples(outcomes_df.select("id", "outcome", "reason")) == [
        (1, "refused", "day_unreadable"),
        (5, "updated", None),
    ]
    assert sorted_tuples(db["screening"]) == [
        EXPECTED_FIRST_ROW,
        (5, date(2022, 5, 5), None, None, None),
    ]
