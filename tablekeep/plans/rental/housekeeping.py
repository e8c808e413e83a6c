"""Rental table maintenance: deduplication, retention, fact table builds, compaction and size reporting."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, month, regexp_extract

from tablekeep.functions.times import Period, instant, month_start
from tablekeep.functions.values import (
    ascending,
    descending,
    is_true,
    money_total,
    coalesce_zero,
)
from tablekeep.maintenance import TARGET_FILE_BYTES, compact, table_sizes
from tablekeep.operators.changes import delete_ids, delete_matching, delete_where
from tablekeep.operators.integrity import unique_key_violations
from tablekeep.operators.joins import nullable_key_join, stack, prune_by_id_ranges
from tablekeep.operators.sequences import number_rows
from tablekeep.plans.rental import views
from tablekeep.sources.parquet import list_data_files
from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import Tables
from tablekeep.warehouse import Layout, Warehouse

RETURNED_BEFORE = date(2017, 1, 1)
NEWEST_PAYMENTS_FROM = date(2020, 1, 1)
MAIN_TABLES = (
    *(
        "film",
        "person",
        "film_actor",
        "store",
        "inventory",
        "rental",
        "payment",
        "film_feed",
    ),
    *("user_account", "post", "post_comment", "user_action"),
)


def delete_duplicate_payments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate payments by rental and timestamp, keeping the lowest id; return the deleted rows."""
    db = Warehouse(spark, output_dir, input_dir)
    payments = db["payment"]
    duplicates = materialize(
        unique_key_violations(
            payments,
            ["rental_id", "payment_date"],
            F.min("payment_id").alias("kept_payment_id"),
        )
        .filter("payment_id <> kept_payment_id")
        .select("payment_id", "rental_id", "amount", "payment_date", "kept_payment_id")
    )
    db.change(
        "payment",
        partial(delete_ids, doomed=duplicates, key=["payment_id"]),
        returning=False,
    )
    return duplicates


def delete_old_rentals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    returned_before: date = RETURNED_BEFORE,
) -> DataFrame:
    """Delete rentals returned before the cutoff date, along with their payments; return a monthly summary."""
    db = Warehouse(spark, output_dir, input_dir)
    rentals, payments = db["rental"], db["payment"]
    is_expired = col("return_date") < instant(returned_before)
    expired = rentals.filter(is_expired)
    db.change_all(
        {
            "rental": partial(delete_where, condition=is_expired),
            "payment": partial(delete_matching, doomed=expired, key=["rental_id"]),
        },
        returning=False,
    )
    rental_rows = rentals.select("rental_date", is_true(is_expired).alias("deleted"))
    payment_rows = (
        views.paid_per_rental(payments)
        .join(expired, "rental_id")
        .select("rental_date", "payments", "paid")
    )
    return (
        stack([rental_rows, payment_rows])
        .groupBy(month_start(col("rental_date")).alias("rental_month"))
        .agg(
            count_if("deleted").alias("rentals_deleted"),
            count_if(~col("deleted")).alias("rentals_kept"),
            coalesce_zero(F.sum("payments")).alias("payments_deleted"),
            money_total("paid").alias("amount_deleted"),
        )
    )


def _partition_by_year() -> Layout:
    return {"year": F.year("payment_date")}


def _build_payment_facts(tables: Tables, payments: DataFrame) -> DataFrame:
    """Enrich payments with rental, inventory and film columns; an unmatched key leaves the dependent columns null."""
    rentals = prune_by_id_ranges(tables["rental"], payments, "rental_id").select(
        "rental_id", "rental_date", "inventory_id"
    )
    copies = views.copies(tables).join(
        tables["film"].select("film_id", "title"), "film_id", "left"
    )
    payment_columns = [
        "payment_id",
        "customer_id",
        "amount",
        "payment_date",
        F.year("payment_date").alias("payment_year"),
    ]
    facts = nullable_key_join(
        payments, rentals.join(copies, "inventory_id", "left"), ["rental_id"]
    )
    return facts.select(*payment_columns, "rental_date", "film_id", "store_id", "title")


def append_payment_facts(db: Warehouse, since: date) -> int:
    """Append the missing fact rows for payments on or after `since`, and return the number appended."""
    existing_facts = db.read(
        "payment_facts",
        db.partition_paths("payment_facts", lambda year: int(year) >= since.year),
    )
    new_payments = db.during("payment", "payment_date", Period(first=since)).join(
        existing_facts, "payment_id", "left_anti"
    )
    with db.transaction():
        return db.append(
            "payment_facts",
            _build_payment_facts(db, new_payments),
            _partition_by_year(),
        ).count


def create_payment_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    append_from: date = NEWEST_PAYMENTS_FROM,
) -> DataFrame:
    """Create a denormalized fact table from payments before `append_from`, append the rest, and return the table."""
    db = Warehouse(spark, output_dir, input_dir)
    history = db["payment"].filter(col("payment_date") < instant(append_from))
    with db.transaction():
        db.create_as(
            "payment_facts", _build_payment_facts(db, history), _partition_by_year()
        )
    append_payment_facts(db, append_from)
    return db["payment_facts"]


def compact_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite payments as monthly files partitioned by year, compact each partition, and return per-year statistics.

    The monthly files are reclaimed after the compacted table is committed.
    """
    db = Warehouse(spark, output_dir, input_dir)
    monthly_layout = {**_partition_by_year(), "month": month("payment_date")}
    with db.transaction():
        db.replace(
            "payment",
            db["payment"]
            .withColumns(monthly_layout)
            .hint("rebalance", *monthly_layout),
            monthly_layout,
        )

    def list_file_sizes(size_column: str) -> DataFrame:
        year = regexp_extract("path", r".*/year=(-?\d+)/", 1).cast("int")
        return list_data_files(spark, db.paths("payment")).select(
            year.alias("payment_year"), col("length").alias(size_column)
        )

    small_files = materialize(list_file_sizes("size_before"))
    compact(db, "payment", target_bytes)
    db.reclaim()
    payments = db["payment"].select(
        F.year("payment_date").alias("payment_year"), "payment_id", "amount"
    )
    return (
        stack([payments, small_files, list_file_sizes("size_after")])
        .groupBy("payment_year")
        .agg(
            count("payment_id").alias("row_count"),
            money_total("amount").alias("amount_total"),
            F.min("payment_id").alias("first_payment_id"),
            F.max("payment_id").alias("last_payment_id"),
            count("size_before").alias("files_before"),
            count("size_after").alias("files_after"),
            F.sum("size_after").alias("bytes_after"),
        )
    )


def compact_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "rental",
    target_bytes: int = TARGET_FILE_BYTES,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Compact a table into a few large files and report its size.

    Files are clustered on all `cluster_by` columns; rentals and payments default to their id and timestamp.
    """
    db = Warehouse(spark, output_dir, input_dir)
    compact(db, table, target_bytes, cluster_by)
    return table_sizes(db, [table])


def table_footprint(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = MAIN_TABLES
) -> DataFrame:
    """Return each table's row count, data file count, size in bytes and human-readable size."""
    return table_sizes(Tables(spark, input_dir), tables)


def sorted_film_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog with row numbers: newest first, then by rating, price and title. Nulls sort as largest."""
    db = Warehouse(spark, output_dir, input_dir)
    columns = ["film_id", "title", "release_year", "rating", "rental_rate"]
    sort_order = [
        descending("release_year"),
        ascending("rating"),
        descending("rental_rate"),
        "title",
        "film_id",
    ]
    numbered_films = number_rows(
        db["film"].select(*columns), sort_order, "line_no"
    ).select("line_no", *columns)
    with db.transaction():
        return db.create_as("film_catalog", numbered_films.orderBy("line_no")).rows
