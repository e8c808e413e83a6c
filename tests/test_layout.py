"""Test how file layout affects reads and storage: time partition pruning, clustering and space reclamation."""

import re
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, md5, month, year

from tablekeep import maintenance
from tablekeep.functions.times import Period
from tablekeep.operators.changes import delete_where, update_where
from tablekeep.operators.integrity import IntegrityError
from tablekeep.plans.lookups.payments import payments_in_year
from tablekeep.plans.rental.housekeeping import compact_payments, compact_table
from tablekeep.sources.tables import Tables
from tablekeep.specs import Field, TableSpec
from tablekeep.warehouse import Warehouse
from tests.comparison import sorted_tuples, tuples
from tests.helpers import (
    Stopped,
    column,
    list_data_files,
    count_files_read,
    stop_at_write,
    read_published_tables,
)
from tests.inputs import at, payment

TIMES = [
    "2016-12-31 23:59:59.999999",
    "2017-01-01",
    "2017-12-31 23:59:59.999999",
    "2018-01-01",
    "2019-05-05",
]


@pytest.fixture
def paid(spark, make_input, tmp_path) -> Warehouse:
    """Return a warehouse with five payments in and around 2017, at a path containing special characters."""
    input_dir = make_input(
        payment=[payment(payment_id, time=ts) for payment_id, ts in enumerate(TIMES)]
    )
    db = Warehouse(spark, str(tmp_path / "it's year=1 é"), input_dir)
    db.replace_all({"payment": db["payment"]})
    return db


def count_overlapping_files(df, col_name: str, low, high) -> int:
    """Count the files whose min/max range for the column overlaps [low, high]."""
    file_ranges = tuples(
        df.groupBy(input_file_name()).agg(F.min(col_name), F.max(col_name))
    )
    return sum(
        file_min <= high and low <= file_max for _, file_min, file_max in file_ranges
    )


def test_payments_in_year_reads_only_the_matching_partition(spark, paid):
    result = payments_in_year(spark, paid.folder)
    assert (column(result, "payment_id"), result.dtypes) == (
        [1, 2],
        paid["payment"].dtypes,
    )
    assert (
        "PartitionFilters: [isnotnull(year"
        in result._jdf.queryExecution().executedPlan().toString()
    )
    assert (count_files_read(result), count_files_read(paid["payment"])) == (1, 4)
    downstream = Warehouse(spark, source=paid.folder)
    assert (
        count_files_read(
            downstream.during("payment", "payment_date", Period(first=date(2018, 6, 1)))
        )
        == 2
    )
    assert (
        count_files_read(
            downstream.during("payment", "payment_date", Period.year(1999))
        )
        == 0
    )


def test_dataframe_and_sql_reads_prune_partitions_after_dml_and_mixed_layouts(
    spark, paid
):
    def copy_payments(id_offset: int):
        return paid.source["payment"].withColumn(
            "payment_id", col("payment_id") + id_offset
        )

    with paid.transaction(verify=False):
        paid.append("payment", copy_payments(10).repartition(5))
        paid.append(
            "payment",
            copy_payments(20),
            {"year": year("payment_date"), "month": month("payment_date")},
        )
        paid.append("payment", copy_payments(30), {})
    paid.change(
        "payment", partial(delete_where, condition=expr("payment_id IN (1, 11)"))
    )
    updates = {"payment_date": expr("TIMESTAMP_NTZ '2017-07-07'")}
    paid.change(
        "payment",
        partial(update_where, condition=expr("payment_id = 4"), values=updates),
    )
    paid.expose("pruned", ["payment"])
    for result in (
        payments_in_year(spark, paid.folder),
        spark.sql("FROM payment_partitioned |> WHERE year = 2017"),
    ):
        assert column(result, "payment_id") == [2, 4, 12, 21, 22, 31, 32]
        assert count_files_read(result) == 1 + sum(
            "year=2017" in path for path in paid["payment"].inputFiles()
        )


@pytest.mark.parametrize(
    ("rule", "opened"),
    [("to_date(day)", 2), ("trunc(day, 'month')", 2), ("day(day)", 6)],
)
def test_pruning_requires_monotonic_partition_expression(spark, output, rule, opened):
    db = Warehouse(spark, output)
    visits = spark.range(0, 6, 1, 1).selectExpr(
        "DATE '2020-01-01' + int(nullif(id, 5)) * 20 AS day"
    )
    with db.transaction():
        db.create(
            TableSpec(
                "visit", (Field("day", "timestamp_ntz"),), partitioning=("part", rule)
            )
        )
        db.append("visit", visits)
    result = db.during("visit", "day", Period(date(2020, 1, 21), date(2020, 2, 10)))
    assert column(result, "day") == [at("2020-01-21"), at("2020-02-10")]
    assert count_files_read(result) == min(opened, len(db.paths("visit")))


def test_compaction_clusters_files_by_id_and_date(spark, empty, output):
    uncorrelated_date_expr = "TIMESTAMP_NTZ '2017-01-01' + make_dt_interval(pmod(hash(id), 360)) AS rental_date"
    other_exprs = (
        "rental_date AS last_update",
        "1 AS inventory_id",
        "1 AS customer_id",
        "1 AS staff_id",
    )
    rentals = spark.range(200_000).selectExpr(
        "id * id AS rental_id", uncorrelated_date_expr, *other_exprs
    )
    db = Warehouse(spark, output, empty)
    with db.transaction(verify=False):
        db.replace("rental", rentals.repartition(12))
    total_bytes = maintenance.table_sizes(db, ["rental"]).first().total_bytes
    assert (
        compact_table(spark, empty, output, target_bytes=total_bytes // 64)
        .first()
        .file_count
        == 64
    )
    compacted_df = Tables(spark, output)["rental"]
    assert maintenance.fingerprint(compacted_df) == maintenance.fingerprint(
        db["rental"]
    )
    for col_name, low, high in [
        ("rental_id", 10**8, 10**8 + 10**6),
        ("rental_date", at("2017-08-01"), at("2017-08-02")),
    ]:
        assert count_overlapping_files(db["rental"], col_name, low, high) == 12
        assert count_overlapping_files(compacted_df, col_name, low, high) <= 64 // 3


def test_compaction_clusters_by_primary_key_unless_cluster_by_is_set(spark, output):
    db = Warehouse(spark, output)
    with db.transaction():
        db.create(
            TableSpec(
                "item",
                (Field("id", "bigint"), Field("code", "string")),
                primary_key=("id",),
            )
        )
        db.append(
            "item",
            spark.range(40_000)
            .withColumn("code", md5(col("id").cast("string")))
            .repartition(20),
        )
    target_bytes = maintenance.table_sizes(db, ["item"]).first().total_bytes // 5
    maintenance.compact(db, "item", target_bytes)
    assert (
        count_overlapping_files(db["item"], "id", 100, 200),
        count_overlapping_files(db["item"], "code", "01", "02"),
    ) == (1, 5)
    maintenance.compact(db, "item", target_bytes, cluster_by=["code"])
    assert (
        count_overlapping_files(db["item"], "id", 100, 200),
        count_overlapping_files(db["item"], "code", "01", "02"),
    ) == (5, 1)


def test_compact_payments_leaves_no_stale_files(spark, awkward, output):
    assert (
        len(compact_payments(spark, awkward, output).collect())
        == len(list_data_files(output))
        == 3
    )


@pytest.fixture
def thinned(spark, output) -> Warehouse:
    """Return a warehouse with an empty table and a four-file table that has one deleted row."""
    db = Warehouse(spark, output)
    db.create_all({"numbers": spark.range(0, 40_000, 1, 4), "nothing": spark.range(0)})
    db.change("numbers", partial(delete_where, condition=expr("id = 5")))
    return db


@pytest.mark.parametrize(
    ("target_bytes", "files_after"),
    [(10**8, 1), (40_000, 4)],
    ids=["merged", "left in place"],
)
def test_reclaim_space_purges_unreferenced_files_and_deleted_rows(
    spark, thinned, output, target_bytes, files_after
):
    for files_before in (6, files_after):
        empty_report, numbers_report = sorted_tuples(
            maintenance.reclaim_space(thinned, target_bytes=target_bytes)
        )
        size = sum(path.stat().st_size for path in list_data_files(output))
        assert (*numbers_report[:3], *numbers_report[4:]) == (
            "numbers",
            39_999,
            files_before,
            files_after,
            size,
            size,
        )
        assert (empty_report[1], *empty_report[4:]) == (0, 0, 0, 0)
    ids_on_disk = [
        row_id
        for path in list_data_files(output)
        for row_id in pq.ParquetFile(path).read()["id"].to_pylist()
    ]
    assert sorted(ids_on_disk) == column(Tables(spark, output)["numbers"], "id")


def test_reclaim_space_keeps_files_after_crash_or_row_loss_or_from_another_run(
    spark, thinned, output, monkeypatch, caplog
):
    tables_before = read_published_tables(spark, output)
    files_before = list_data_files(output)
    with stop_at_write(monkeypatch, "numbers"), pytest.raises(Stopped):
        maintenance.reclaim_space(thinned)
    with monkeypatch.context() as patch, pytest.raises(
        IntegrityError, match="read back"
    ):
        original_write = Warehouse._write
        patch.setattr(
            Warehouse,
            "_write",
            lambda db, spec, df, layout: original_write(
                db, spec, df.filter("id > 0"), layout
            ),
        )
        maintenance.reclaim_space(thinned)
    report = maintenance.reclaim_space(
        reopened_db := Warehouse(spark, output), ["numbers"]
    ).first()
    assert (
        read_published_tables(spark, output),
        len(reopened_db["numbers"].inputFiles()),
    ) == (tables_before, 1)
    assert list_data_files(output) > files_before
    assert (
        f"keeping {report.bytes_after - report.bytes_in_use} superseded bytes"
        in caplog.text
    )
