"""Test that a number outside its column's range rejects only that row and lets the others load."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import concat_ws

from tablekeep.loading import cast_to_schema, insert
from tablekeep.operators.changes import conform_to_spec
from tablekeep.operators.integrity import IntegrityError
from tablekeep.plans import RUN_TIME
from tablekeep.plans.rental.feed import load_within_numeric_bounds
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.tables import Tables
from tablekeep.specs import Field, TableSpec
from tablekeep.warehouse import Warehouse
from tests.comparison import sorted_tuples, tuples
from tests.helpers import column, list_data_files, settings, read_published_tables
from tests.inputs import offer

OUT_OF_RANGE = "does not fit"
BOUNDARY_CASES = [
    (
        "int",
        "tinyint",
        {-129: OUT_OF_RANGE, -128: -128, 127: 127, 128: OUT_OF_RANGE, None: None},
    ),
    (
        "bigint",
        "int",
        {2**31 - 1: 2**31 - 1, 2**31: OUT_OF_RANGE, 2**32 + 5: OUT_OF_RANGE},
    ),
    (
        "double",
        "tinyint",
        {
            8.5: 9,
            -8.5: -9,
            127.49: 127,
            127.5: OUT_OF_RANGE,
            float("nan"): OUT_OF_RANGE,
            1e300: OUT_OF_RANGE,
        },
    ),
    (
        "string",
        "bigint",
        {
            "8.50": 9,
            " 7 ": 7,
            "seven": OUT_OF_RANGE,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): OUT_OF_RANGE,
        },
    ),
    (
        "string",
        "decimal(9,6)",
        {
            "-999.9999994": Decimal("-999.999999"),
            "999.9999995": OUT_OF_RANGE,
            "1000": OUT_OF_RANGE,
        },
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("fed_as", "declared", "outcomes"), BOUNDARY_CASES)
def test_cast_rounds_half_away_from_zero_before_range_check(
    spark, ansi, fed_as, declared, outcomes
):
    spec = TableSpec("sample", (Field("x", declared),))
    df = literal_rows(spark, zip(outcomes), f"x {fed_as}")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = tuples(cast_to_schema(df, spec).select("x", "bad_columns"))
    assert actual == [
        (None, ["x"]) if value is OUT_OF_RANGE else (value, [])
        for value in outcomes.values()
    ]


def test_conform_to_spec_rounds_half_away_from_zero(spark):
    df = literal_rows(
        spark,
        [(Decimal("8.50"),), (Decimal("-0.50"),), (Decimal("2.49"),)],
        "x decimal(4,2)",
    )
    assert column(
        conform_to_spec(df, TableSpec("sample", (Field("x", "int"),)), RUN_TIME), "x"
    ) == [-1, 2, 9]


def test_insert_rejects_overflowing_row_instead_of_applying_default(spark, output):
    db = Warehouse(spark, output)
    with db.transaction():
        db.create(
            TableSpec(
                "hall",
                (
                    Field("id", "int", generated=True),
                    Field("seats", "smallint", default="10"),
                ),
            )
        )
    batch_df = literal_rows(
        spark, [(1, 60_000), (2, 32_767), (3, None)], "line int, seats int"
    )
    result = insert(db, "hall", batch_df, "line").select("line", "reason")
    assert sorted_tuples(result) == [(1, "seats_out_of_range"), (2, None), (3, None)]
    assert read_published_tables(spark, output)["hall"] == [(1, 32_767), (2, 10)]
    assert tuples(db["hall_insert_refused"].select("line", "seats")) == [(1, "60000")]


@pytest.fixture(scope="module")
def feed(make_input) -> str:
    valid_row = offer(
        1,
        "Edge",
        release_year=-32_768,
        rental_rate="9.99",
        length=127,
        replacement_cost="8.50",
    )
    overflow_row = offer(
        3,
        "All",
        release_year=32_768,
        rental_rate="-10.00",
        length=128,
        replacement_cost="32767.50",
    )
    return make_input(
        film_feed=[
            valid_row,
            valid_row,
            offer(2, None, rental_rate=None),
            overflow_row,
            overflow_row,
        ]
    )


def test_feed_load_is_idempotent_and_rejected_rows_keep_raw_values(spark, feed, output):
    expected = [
        (1, "loaded", None, -32_768, 7, Decimal("9.99"), 127, 9),
        (2, "loaded", None, None, 7, None, None, None),
        (
            3,
            "out_of_range",
            "release_year,rental_rate,length,replacement_cost",
            *[None] * 5,
        ),
    ]
    for _ in range(2):
        assert (
            sorted_tuples(result := load_within_numeric_bounds(spark, feed, output))
            == expected
        )
    tables = Tables(spark, output)
    numeric_cols = result.columns[3:]
    assert tables["bounded_offer"].select(*numeric_cols).dtypes == result.dtypes[3:]
    assert tuples(tables["bounded_offer"].orderBy("feed_id").select(*numeric_cols)) == [
        row[3:] for row in expected[:2]
    ]
    rejected_df = tables["bounded_offer_refused"].select(
        "title", "reason", concat_ws(" ", *numeric_cols)
    )
    assert tuples(rejected_df) == [
        ("All", "release_year_out_of_range", "32768 7 -10.00 128 32767.50")
    ]
    with pytest.raises(ValueError, match="already stored"):
        load_within_numeric_bounds(spark, feed, output, {"length": "bigint"})


def test_strict_load_is_atomic(spark, feed, output):
    with pytest.raises(IntegrityError, match="release_year_out_of_range"):
        load_within_numeric_bounds(spark, feed, output, strict=True)
    assert (read_published_tables(spark, output), list_data_files(output)) == (
        {},
        set(),
    )
    widened_df = load_within_numeric_bounds(
        spark, feed, output, {"rental_rate": "decimal(3,1)"}, strict=True
    )
    assert column(widened_df, "rental_rate") == [
        None,
        Decimal("-10.0"),
        Decimal("10.0"),
    ]
