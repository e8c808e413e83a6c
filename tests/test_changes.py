import pytest
from pyspark.sql.functions import col, expr

from tablekeep.operators import changes
from tablekeep.sources.literals import literal_rows
from tablekeep.specs import LOAD_TIME, Field, TableSpec
from tests.comparison import sorted_tuples
from tests.helpers import column
from tests.inputs import at

NOW = at("2021-06-01")


@pytest.fixture
def named(spark):
    return lambda *rows: literal_rows(spark, rows, "id bigint, name string")


def test_filter_new_rows_keeps_in_batch_duplicates_and_null_keys(named):
    incoming_df = named((1, "Old"), (2, "new"), (3, "new"), (4, None))
    existing_df = named((8, "old"), (9, None))
    assert column(
        changes.filter_new_rows(incoming_df, existing_df, ["name"]), "id"
    ) == [1, 2, 3, 4]
    assert column(
        changes.filter_new_rows(incoming_df, existing_df, ["name"], ignore_case=True),
        "id",
    ) == [2, 3, 4]


def test_deduplicate_new_rows_drops_in_batch_duplicates_but_keeps_null_keys(named):
    incoming_df = named((1, "old"), (3, "new"), (2, "new"), (4, None), (5, None))
    assert column(
        changes.deduplicate_new_rows(incoming_df, named((9, "old")), ["name"], ["id"]),
        "id",
    ) == [2, 4, 5]


@pytest.mark.parametrize(("stored_id", "first_new"), [(5, 21), (30, 31)])
def test_generated_ids_start_after_max_existing_or_supplied_id(
    named, stored_id, first_new
):
    df = named((None, "b"), (20, "c"), (None, "a"))
    result_df = changes.with_new_ids(df, named((stored_id, "x")), "id", ["name"])
    assert sorted_tuples(result_df) == [
        (20, "c"),
        (first_new, "a"),
        (first_new + 1, "b"),
    ]


def test_missing_columns_get_defaults_but_explicit_nulls_are_preserved(named):
    fields = (
        Field("name", "string", max_length=3, padded=True, default="'?'"),
        Field("id", "int"),
        Field("seen", "timestamp_ntz", default=LOAD_TIME),
        Field("note", "string"),
    )
    spec = TableSpec("guest", fields)
    df = named((1, "a"), (2, None), (3, "long"))
    expected = [(None, 2, NOW, None), ("a  ", 1, NOW, None), ("long", 3, NOW, None)]
    assert sorted_tuples(changes.conform_to_spec(df, spec, NOW)) == expected
    assert column(changes.fill_defaults(df, spec, NOW), "name") == ["?", "a", "long"]


def test_update_evaluates_all_assignments_against_original_row(spark):
    df = literal_rows(spark, [(2, 1), (1, 2), (None, 5)], "low int, high int")
    update = changes.update_where(
        df, expr("low > high"), {"low": col("high"), "high": col("low")}
    )
    assert sorted_tuples(update.table) == [(None, 5), (1, 2), (1, 2)]
    assert sorted_tuples(update.changed) == [(1, 2)]


def test_delete_keeps_rows_where_condition_is_null(named):
    df = named((1, "x"), (2, "y"), (3, None), (4, "x"))
    remaining_df, deleted_df = changes.delete_where(df, col("name") == "x")
    assert (column(remaining_df, "id"), column(deleted_df, "id")) == ([2, 3], [1, 4])
    remaining_df, deleted_df = changes.delete_matching(
        df, named((1, ""), (1, ""), (3, "")), ["id"], col("name") == "x"
    )
    assert (column(remaining_df, "id"), column(deleted_df, "id")) == ([2, 3, 4], [1])


def test_merge_can_set_value_to_null(named):
    merged_df = changes.merge(
        named((1, "a"), (2, "b"), (3, None)),
        named((2, None), (3, None), (4, "d")),
        ["id"],
    )
    assert sorted_tuples(merged_df) == [
        (1, "a", "a", "unchanged"),
        (2, "b", None, "updated"),
        (3, None, None, "unchanged"),
        (4, None, "d", "inserted"),
    ]
