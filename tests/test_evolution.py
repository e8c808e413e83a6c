"""Tables that gain a column, and input tables that gain files after they were copied."""

from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, upper

from tablekeep.maintenance import AUDIT_FIELD, add_column, compact
from tablekeep.operators.changes import update_where
from tablekeep.operators.integrity import IntegrityError
from tablekeep.plans import NEXT_RUN_TIME, RUN_TIME
from tablekeep.plans.lookups.payments import payments_in_year
from tablekeep.plans.rental.housekeeping import delete_duplicate_payments
from tablekeep.plans.social.edits import add_audit_column
from tablekeep.plans.social.raw import ROW_ID_COLUMNS
from tablekeep.sources.tables import Tables
from tablekeep.specs import Field
from tablekeep.warehouse import Warehouse
from tests.comparison import sorted_tuples
from tests.helpers import column, list_data_files, read_published_tables
from tests.inputs import add_file, payment


@pytest.fixture
def db(spark, output) -> Warehouse:
    warehouse = Warehouse(spark, output, run_time=RUN_TIME)
    warehouse.create_all({"item": spark.range(0, 4, 1, 2)})
    warehouse.expose("evolving", ["item"])
    return warehouse


def test_adding_audit_column_writes_no_data_files(spark, awkward, output):
    db = Warehouse(spark, output, awkward)
    counts = {
        name: written.count
        for name, written in db.replace_all(
            {name: db[name] for name in ROW_ID_COLUMNS}
        ).items()
    }
    files_before = list_data_files(output)
    for run_time in (RUN_TIME, NEXT_RUN_TIME):
        audit_summary = sorted_tuples(
            add_audit_column(spark, awkward, output, run_time)
        )
        assert audit_summary == sorted(
            (name, count, count, RUN_TIME, RUN_TIME) for name, count in counts.items()
        )
    assert list_data_files(output) == files_before


def test_added_column_values_are_preserved_through_filters_updates_and_compaction(
    spark, db, output
):
    add_column(db, "item", AUDIT_FIELD)
    next_run_db = Warehouse(spark, output, run_time=NEXT_RUN_TIME)
    with next_run_db.transaction():
        next_run_db.append("item", spark.range(4, 5))
        add_column(
            next_run_db, "item", Field("note", "string", default=r"'it\'s \\ new'")
        )
        next_run_db.append("item", spark.range(5, 6).withColumn("note", lit(None)))
    next_run_db.change(
        "item",
        partial(update_where, condition=expr("id = 0"), values={"note": upper("note")}),
    )
    expected = [
        (0, RUN_TIME, r"IT'S \ NEW"),
        *((n, RUN_TIME, r"it's \ new") for n in (1, 2, 3)),
    ]
    expected += [(4, NEXT_RUN_TIME, r"it's \ new"), (5, NEXT_RUN_TIME, None)]
    for _ in range(2):
        for df in (
            Tables(spark, output)["item"],
            Warehouse(spark, source=output)["item"],
            spark.table("item"),
        ):
            assert sorted_tuples(df) == expected
            filtered_df = df.filter(
                f"note IS NULL OR record_ts = TIMESTAMP_NTZ '{RUN_TIME}'"
            )
            assert column(filtered_df, "id") == [0, 1, 2, 3, 5]
        compact(next_run_db, "item")


@pytest.mark.parametrize(
    ("field", "value", "rewrites"),
    [
        (Field("extra", "array<int>"), None, False),
        (Field("extra", "decimal(4,1)", default="1.25"), Decimal("1.3"), False),
        (Field("extra", "boolean", required=True, default="false"), False, False),
        (
            Field("extra", "string", max_length=3, padded=True, default="'a'"),
            "a  ",
            False,
        ),
        (Field("extra", "array<int>", default="array(1)"), [1], True),
        (Field("extra", "bigint", default="id - id"), 0, True),
        (Field("extra", "boolean", default="rand() < 2"), True, True),
    ],
)
def test_add_column_rewrites_table_only_if_default_is_not_a_scalar_constant(
    spark, db, output, field, value, rewrites
):
    files_before = list_data_files(output)
    add_column(db, "item", field)
    assert (
        read_published_tables(spark, output)["item"]
        == sorted_tuples(spark.table("item"))
        == [(n, value) for n in range(4)]
    )
    assert (list_data_files(output) != files_before) == rewrites


def test_add_column_fails_if_existing_rows_violate_its_constraints(spark, db, output):
    with pytest.raises(IntegrityError, match="extra_missing"):
        add_column(db, "item", Field("extra", "int", required=True))
    assert Tables(spark, output)["item"].columns == ["id"]


def test_late_arriving_files_are_ingested_exactly_once(spark, make_input, output):
    input_dir = make_input(payment=[payment(1), payment(2)])
    assert column(
        delete_duplicate_payments(spark, input_dir, output), "payment_id"
    ) == [2]
    add_column(Warehouse(spark, output, run_time=RUN_TIME), "payment", AUDIT_FIELD)
    add_file(input_dir, "payment", [payment(3), payment(4, rental_id=404)])
    assert column(
        delete_duplicate_payments(spark, input_dir, output), "payment_id"
    ) == [3]
    assert delete_duplicate_payments(spark, input_dir, output).isEmpty()
    timestamps = dict(
        payments_in_year(spark, output).select("payment_id", "record_ts").collect()
    )
    assert timestamps.keys() == {1, 4}
    assert timestamps[1] == RUN_TIME < timestamps[4]


def test_rejects_late_file_that_violates_key_or_replaces_ingested_file(
    spark, make_input, output
):
    input_dir = make_input(payment=[payment(1), payment(2)])
    delete_duplicate_payments(spark, input_dir, output)
    add_file(input_dir, "payment", [payment(1)])
    with pytest.raises(IntegrityError, match="key of payment"):
        delete_duplicate_payments(spark, input_dir, output)
    ingested_file = Path(input_dir) / "payment.parquet" / "0000.parquet"
    pq.write_table(pq.read_table(ingested_file)[:1], ingested_file)
    with pytest.raises(IntegrityError, match="replaced after they were copied"):
        delete_duplicate_payments(spark, input_dir, output)
    assert column(Warehouse(spark, output)["payment"], "payment_id") == [1]
