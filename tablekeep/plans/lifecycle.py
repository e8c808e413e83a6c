"""Measure a table's storage usage across create, delete, compact and truncate operations."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablekeep.functions.text import size_label
from tablekeep.functions.times import instant
from tablekeep.functions.values import coalesce_zero
from tablekeep.maintenance import compact, table_sizes
from tablekeep.operators.changes import delete_where
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.parquet import list_data_files
from tablekeep.sources.tables import Tables
from tablekeep.warehouse import Warehouse

TRIAL_TABLE = "lifecycle_trial"
PAID_BEFORE = date(2017, 9, 1)
SIZE_DDL = "row_count bigint, file_count bigint, total_bytes bigint, disk_bytes bigint"


def build_lifecycle_stages(
    db: Warehouse, rows: DataFrame, doomed: Column
) -> dict[str, Callable[[], object]]:
    """Return the ordered lifecycle stages for a trial table created from `rows`.

    `doomed` is the delete predicate. Every stage except the delete reclaims the space of replaced files.
    """

    def create_table() -> None:
        db.drop(TRIAL_TABLE)
        db.create_as(TRIAL_TABLE, rows)

    def run_and_reclaim(operation: Callable[[], object]) -> None:
        with db.transaction():
            operation()
        db.reclaim()

    return {
        "create": partial(run_and_reclaim, create_table),
        "delete": partial(
            db.change,
            TRIAL_TABLE,
            partial(delete_where, condition=doomed),
            returning=False,
        ),
        "compact": partial(run_and_reclaim, partial(compact, db, TRIAL_TABLE)),
        "recreate": partial(run_and_reclaim, create_table),
        "truncate": partial(run_and_reclaim, partial(db.truncate, TRIAL_TABLE)),
    }


def get_trial_table_size(db: Warehouse) -> dict[str, int]:
    """Return the trial table's row, file and byte counts, plus `disk_bytes`, which includes replaced files."""
    disk_bytes = (
        list_data_files(db.spark, [f"{db.folder}/{TRIAL_TABLE}"])
        .agg(coalesce_zero(F.sum("length")))
        .scalar()
    )
    size = table_sizes(db, [TRIAL_TABLE]).select(
        "row_count", "file_count", "total_bytes", disk_bytes.alias("disk_bytes")
    )
    return size.first().asDict()


def bulk_delete_lifecycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    paid_before: date = PAID_BEFORE,
) -> DataFrame:
    """Compare storage usage after deleting old rows and compacting versus truncating, on a copy of the payments."""
    db = Warehouse(spark, output_dir)
    delete_condition = col("payment_date") < instant(paid_before)
    sizes = []
    for stage, run_stage in build_lifecycle_stages(
        db, Tables(spark, input_dir)["payment"], delete_condition
    ).items():
        run_stage()
        sizes.append((len(sizes) + 1, stage, *get_trial_table_size(db).values()))
    report = literal_rows(spark, sizes, f"stage_no int, stage string, {SIZE_DDL}")
    return report.withColumn("size_label", size_label(col("disk_bytes")))
