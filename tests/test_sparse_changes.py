"""Tests that changing a few rows per file shuffles those rows, not the whole table or the tables referencing it."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tablekeep.operators import bloom
from tablekeep.operators.changes import (
    delete_ids,
    delete_matching,
    delete_where,
    update_matching,
    update_where,
)
from tablekeep.operators.integrity import IntegrityError
from tablekeep.specs import Field, ForeignKey, TableSpec
from tablekeep.warehouse import Warehouse
from tests.helpers import NO_BROADCASTS, column, rows_moved, settings

STORED_ROW_COUNT = 40_000
# Loans reference only even reader IDs, so these odd IDs have no child rows.
SPARSE_IDS = range(1, STORED_ROW_COUNT, 400)
READER = TableSpec(
    "reader", (Field("id", "bigint"), Field("name", "string")), primary_key=("id",)
)
LOAN = TableSpec(
    "loan",
    (Field("reader_id", "int"),),
    foreign_keys=(ForeignKey("reader_id", "reader", "id"),),
)


@pytest.fixture
def db(spark, output):
    warehouse = Warehouse(spark, output)
    with warehouse.transaction(verify=False):
        warehouse.create(READER)
        warehouse.create(LOAN)
        readers_df = spark.range(0, STORED_ROW_COUNT, 1, 4).selectExpr(
            "id", "concat('r', id) AS name"
        )
        warehouse.append_all(
            {
                "reader": readers_df,
                "loan": spark.range(0, STORED_ROW_COUNT, 2, 2).toDF("reader_id"),
            }
        )
    with settings(spark, NO_BROADCASTS):
        yield warehouse


@pytest.fixture
def scattered(spark):
    return spark.range(SPARSE_IDS.start, SPARSE_IDS.stop, SPARSE_IDS.step, 1)


def count_rows_in_sorted_files(db: Warehouse) -> int:
    ids_per_file = (
        pq.read_table(uri)["id"].to_pylist() for uri in db["reader"].inputFiles()
    )
    return sum(len(ids) for ids in ids_per_file if ids == sorted(ids))


@pytest.mark.parametrize("delete", [delete_ids, delete_matching])
def test_delete_with_foreign_key_check_shuffles_few_rows_per_deleted_row(
    spark, db, scattered, delete
):
    with rows_moved(spark) as metrics:
        deleted_df = db.change("reader", partial(delete, doomed=scattered, key=["id"]))
    assert column(deleted_df, "id") == list(SPARSE_IDS)
    assert column(db["reader"], "id") == sorted(
        {*range(STORED_ROW_COUNT)} - {*SPARSE_IDS}
    )
    assert 0 < metrics["shuffled"] < 2_000


def test_update_does_not_shuffle_or_reorder_unmatched_rows(spark, db, scattered):
    with rows_moved(spark) as metrics:
        updated_df = db.change(
            "reader",
            partial(
                update_matching, news=scattered, key=["id"], values={"name": lit("x")}
            ),
        )
    assert (
        column(updated_df, "id")
        == column(db["reader"].filter("name = 'x'"), "id")
        == list(SPARSE_IDS)
    )
    assert column(db["reader"], "id") == list(range(STORED_ROW_COUNT))
    assert 0 < metrics["shuffled"] < 2_000
    assert count_rows_in_sorted_files(db) >= STORED_ROW_COUNT - 2 * len(SPARSE_IDS)


@pytest.mark.parametrize("words", [2, 16], ids=["saturated", "leaky"])
def test_delete_is_correct_with_undersized_bloom_filter_and_nondeterministic_batch(
    spark, monkeypatch, words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", words)
    df = spark.range(2_000).selectExpr("id AS line", "nullif(int(id DIV 2), 7) AS id")
    random_keys_df = spark.range(200).selectExpr(
        "bigint(double(reflect('java.lang.Math', 'random')) * 1000) AS id"
    )
    with settings(spark, NO_BROADCASTS):
        assert column(delete_matching(df, spark.range(200), ["id"]).kept, "line") == [
            14,
            15,
            *range(400, 2_000),
        ]
        assert column(
            delete_matching(df, random_keys_df, ["id"]).marked, "line"
        ) == list(range(2_000))


@pytest.mark.parametrize("returning", [True, False])
def test_rejects_delete_or_key_update_of_referenced_parent(db, returning):
    update_key = partial(update_where, condition=expr("id = 4"), values={"id": lit(-4)})
    for change in (partial(delete_where, condition=expr("id IN (3, 4)")), update_key):
        with pytest.raises(
            IntegrityError, match='link from loan to reader.*"reader_id":4\\b'
        ):
            db.change("reader", change, returning)
    assert db["reader"].filter("id IN (3, 4)").count() == 2


def test_foreign_key_checks_are_deferred_until_commit(spark, db):
    with db.transaction():
        db.change("reader", partial(delete_where, condition=expr("id IN (2, 4)")))
        db.append("reader", spark.range(2, 3))
        db.change("loan", partial(delete_where, condition=expr("reader_id = 4")))
    assert column(db["reader"].filter("id < 6"), "id") == [0, 1, 2, 3, 5]
    with pytest.raises(IntegrityError, match='"reader_id":6\\b'), db.transaction():
        db.change("reader", partial(delete_where, condition=expr("id = 6")))
        db.change("reader", partial(delete_where, condition=expr("id = 7")))
