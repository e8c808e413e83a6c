"""Tests that shuffle volume for small inserts scales with batch size rather than table size."""

from functools import partial

import pytest
from pyspark.sql.functions import lit, upper

from tablekeep.loading import insert
from tablekeep.operators import bloom
from tablekeep.operators.bloom import BloomFilter, bloom_prefilter
from tablekeep.operators.changes import (
    filter_new_rows,
    deduplicate_new_rows,
    update_matching,
)
from tablekeep.operators.conflicts import resolve_insert_conflicts
from tablekeep.operators.integrity import IntegrityError
from tablekeep.operators.joins import prefilter_rows
from tablekeep.plans.social.schema import COMMENT
from tablekeep.specs import Field, ForeignKey, TableSpec
from tablekeep.warehouse import Warehouse
from tests.helpers import NO_BROADCASTS, column, rows_moved, settings

STORED_ROW_COUNT = 200_000
MEMBER = TableSpec(
    "member",
    (
        Field("member_id", "bigint", generated=True),
        Field("name", "string"),
        Field("sponsor_id", "bigint"),
    ),
    primary_key=("member_id",),
    unique_keys=(("name",),),
    foreign_keys=(ForeignKey("sponsor_id", "member", "member_id"),),
)


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory) -> str:
    db = Warehouse(spark, str(tmp_path_factory.mktemp("members")))
    with db.transaction(verify=False):
        db.create(MEMBER)
        db.append(
            "member",
            spark.range(STORED_ROW_COUNT).selectExpr(
                "id AS member_id", "concat('m', id) AS name"
            ),
        )
    return db.folder


@pytest.fixture
def db(spark, filled, output) -> Warehouse:
    warehouse = Warehouse(spark, output, filled)
    with warehouse.transaction(verify=False):
        warehouse.replace("member", warehouse["member"])
    return warehouse


@pytest.fixture
def offered(spark):
    """Return a batch of 100 rows, the first 50 of which have names that already exist in the table."""
    name_expr = f"concat('m', {STORED_ROW_COUNT - 50} + id) AS name"
    return spark.range(100).selectExpr(
        "id AS line", name_expr, "int(id) * 999 AS sponsor_id"
    )


def test_bloom_filter_splits_rows_with_no_false_negatives_and_few_false_positives(
    spark,
):
    keys_df = spark.range(0, 100_000, 10)
    df = spark.range(100_000)
    bloom_filter = BloomFilter.of(keys_df, ["id"], count=10_000)
    passing_ids, failing_ids = (
        set(column(fn(df, ["id"]), "id"))
        for fn in (bloom_filter.passing, bloom_filter.failing)
    )
    assert passing_ids >= set(range(0, 100_000, 10))
    assert len(passing_ids) < 11_000
    assert failing_ids == set(range(100_000)) - passing_ids


def test_over_capacity_bloom_filter_stays_bounded_with_no_false_negatives_across_key_types(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 64)
    batch_df = spark.range(300).selectExpr("int(id) AS id")
    assert BloomFilter.of(batch_df, ["id"], count=10**9).words.count() <= 64
    assert set(
        column(bloom_prefilter(spark.range(1_000), batch_df, ["id"]), "id")
    ) >= set(range(300))


@pytest.mark.parametrize("limits", [NO_BROADCASTS, {}], ids=["shuffled", "broadcast"])
def test_finding_new_rows_avoids_shuffling_unrelated_keys(
    spark, filled, offered, limits
):
    members_df = Warehouse(spark, filled)["member"]
    uppercase_df = offered.withColumn("name", upper("name"))
    with settings(spark, limits), rows_moved(spark) as metrics:
        assert column(
            filter_new_rows(uppercase_df, members_df, ["name"], ignore_case=True),
            "line",
        ) == list(range(50, 100))
        assert column(
            deduplicate_new_rows(offered, members_df, ["name"], ["line"]), "line"
        ) == list(range(50, 100))
        assert column(
            resolve_insert_conflicts(offered, [["name"]], "line", members_df), "line"
        ) == list(range(50, 100))
    assert 0 < metrics["shuffled"] < 2_000


def test_insert_with_constraint_checks_shuffles_few_rows_per_input_row(
    spark, db, offered
):
    with settings(spark, NO_BROADCASTS), rows_moved(spark) as metrics:
        outcomes_df = insert(db, "member", offered, "line")
    assert column(outcomes_df, "reason") == [None] * 50 + ["name_taken"] * 50
    assert db["member"].count() == STORED_ROW_COUNT + 50
    assert 0 < metrics["shuffled"] < 2_500


def test_primary_key_check_avoids_table_scan_for_new_ids_and_still_detects_duplicates(
    spark, db
):
    with db.transaction():
        db.alter(TableSpec("member", MEMBER.fields, MEMBER.primary_key))
    with settings(spark, NO_BROADCASTS):
        with rows_moved(spark) as metrics:
            db.append_all(
                {
                    "member": spark.range(
                        STORED_ROW_COUNT, STORED_ROW_COUNT + 100
                    ).toDF("member_id")
                }
            )
        assert 0 < metrics["read"] < 1_000
        with pytest.raises(IntegrityError, match="key of member"):
            db.append_all({"member": spark.range(-5, 1).toDF("member_id")})


def test_prefilter_keeps_all_referenced_rows_and_is_skipped_for_large_batches(
    spark, filled, offered
):
    members_df = Warehouse(spark, filled)["member"].select("member_id")
    with settings(spark, NO_BROADCASTS):
        candidate_ids = set(
            column(
                prefilter_rows(members_df, "member_id", offered, "line", "sponsor_id"),
                "member_id",
            )
        )
        assert (
            prefilter_rows(members_df, "member_id", spark.range(STORED_ROW_COUNT), "id")
            is members_df
        )
    assert candidate_ids >= {*range(100), *range(0, 99_900, 999)}
    assert len(candidate_ids) < 220


def test_update_without_matches_avoids_shuffling_existing_rows(spark, db):
    updates_df = spark.range(-100, 0).toDF("member_id")
    clear_sponsor = partial(
        update_matching,
        news=updates_df,
        key=["member_id"],
        values={"sponsor_id": lit(None)},
    )
    with settings(spark, NO_BROADCASTS), rows_moved(spark) as metrics:
        assert db.change("member", clear_sponsor).isEmpty()
    assert 0 < metrics["shuffled"] < 500
