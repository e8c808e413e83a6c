"""Trial bookings for newly stocked films: set up a test customer, insert rentals and payments, then purge them."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit, when

from tablekeep.functions.times import Period, add_days, instant
from tablekeep.functions.values import coalesce_zero
from tablekeep.operators.changes import (
    filter_new_rows,
    delete_matching,
    delete_where,
    update_where,
    with_new_ids,
)
from tablekeep.operators.integrity import raise_on_violations
from tablekeep.operators.joins import count_rows_by_name, semi_join, stack
from tablekeep.operators.ranking import lowest
from tablekeep.plans import RUN_TIME
from tablekeep.plans.rental import views
from tablekeep.plans.rental.catalog_loads import (
    ids_in_use,
    get_films_in_feed,
    with_last_update,
)
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.tables import Tables
from tablekeep.warehouse import Warehouse

# Default rental and payment timestamps for trial bookings.
TRIAL_RENTED_AT = datetime(2017, 3, 15, 10, 0)
TRIAL_PAID_AT = datetime(2017, 3, 15, 10, 5)
# A customer is active if their rental count and payment count both reach this threshold.
MIN_ACTIVITY_COUNT = 43


@dataclass(frozen=True)
class Customer:
    first_name: str
    last_name: str
    email: str | None = None

    def has_name(self) -> Column:
        """Return a predicate matching rows with this exact first and last name."""
        return (col("first_name") == self.first_name) & (
            col("last_name") == self.last_name
        )


TEST_RENTER = Customer("Test", "Renter", "test.renter@renters.example")
WALK_IN = Customer("Counter", "Guest")


def rank_customers_by_activity(
    tables: Tables, min_rentals: int, min_payments: int
) -> DataFrame:
    """Return customers that meet both thresholds, ordered by `rentals * payments` descending, then by ID.

    Both sides are aggregated before the join to avoid a many-to-many fan-out of rentals and payments.
    """
    rental_counts = (
        tables["rental"].groupBy("customer_id").agg(count("*").alias("rentals"))
    )
    payment_counts = (
        tables["payment"].groupBy("customer_id").agg(count("*").alias("payments"))
    )
    return (
        rental_counts.filter(col("rentals") >= min_rentals)
        .join(payment_counts.filter(col("payments") >= min_payments), "customer_id")
        .join(views.people_with_role(tables, "customer"), "customer_id", "left_semi")
        .orderBy(
            desc(col("rentals").cast("decimal(19,0)") * col("payments")), "customer_id"
        )
    )


def rename_most_active(
    db: Warehouse,
    details: Customer = TEST_RENTER,
    min_rentals: int = MIN_ACTIVITY_COUNT,
    min_payments: int = MIN_ACTIVITY_COUNT,
) -> DataFrame:
    """Overwrite the details of the most active customer, if any, and return the row with rental and payment counts."""
    top_customer_rows = rank_customers_by_activity(db, min_rentals, min_payments).take(
        1
    )
    updates = {
        "first_name": lit(details.first_name),
        "last_name": lit(details.last_name),
        "email": lit(details.email),
        "address_id": lit(lowest(db["store"], "address_id")),
        "last_update": instant(db.run_time),
    }
    is_top_customer = col("person_id").isin(
        [row.customer_id for row in top_customer_rows]
    )
    updated = db.change(
        "person", partial(update_where, condition=is_top_customer, values=updates)
    )
    counts = literal_rows(
        db.spark, top_customer_rows, "person_id bigint, rentals bigint, payments bigint"
    )
    return updated.join(counts, "person_id")


def add_trial_rentals(
    db: Warehouse,
    customer: Customer,
    rented_at: datetime = TRIAL_RENTED_AT,
    paid_at: datetime = TRIAL_PAID_AT,
) -> dict[str, DataFrame]:
    """Insert a rental and payment for each film in the feed, skipping existing rows; return the new rows by table."""
    payments = db["payment"]
    join_keys = ["inventory_id", "customer_id"]
    existing_rentals = db.during("rental", "rental_date", Period.at(rented_at)).select(
        *join_keys, "rental_id"
    )
    existing_payments = db.during("payment", "payment_date", Period.at(paid_at))
    bookings = _select_trial_inventory(db, customer).join(
        existing_rentals, join_keys, "left"
    )
    unpaid = filter_new_rows(bookings, existing_payments, ["rental_id"]).withColumn(
        "stored_rental_id", col("rental_id")
    )
    unpaid = with_new_ids(
        unpaid, ids_in_use(db, "rental", with_links=True), "rental_id", ["inventory_id"]
    )
    is_new = isnull("stored_rental_id")
    unpaid = unpaid.withColumns(
        {
            "rental_date": instant(rented_at),
            "return_date": when(
                is_new, add_days(instant(rented_at), col("rental_duration"))
            ),
            "amount": col("rental_rate"),
            "payment_date": instant(paid_at),
        }
    )
    new_payments = with_new_ids(unpaid, payments, "payment_id", ["rental_id"])
    write_results = db.append_all(
        {"rental": with_last_update(db, unpaid.filter(is_new)), "payment": new_payments}
    )
    return {"rental": write_results["rental"].rows, "payment": new_payments}


def _select_trial_inventory(db: Warehouse, customer: Customer) -> DataFrame:
    """Return each feed film's lowest inventory ID at the lowest-ID store, with rental terms, customer and staff IDs."""
    in_store = col("store_id") == lit(lowest(db["store"], "store_id"))
    person_filters = {
        "customer_id": (col("role") == "customer") & customer.has_name(),
        "staff_id": (col("role") == "staff") & in_store,
    }
    ids = (
        db["person"]
        .agg(
            *(
                F.min(when(condition, col("person_id")))
                for condition in person_filters.values()
            )
        )
        .first()
    )
    min_inventory_ids = (
        db["inventory"]
        .filter(in_store)
        .groupBy("film_id")
        .agg(F.min("inventory_id").alias("inventory_id"))
    )
    return (
        min_inventory_ids.join(get_films_in_feed(db), "film_id")
        .select("inventory_id", "rental_duration", "rental_rate")
        .withColumns(
            {
                column: lit(person_id).cast("bigint")
                for column, person_id in zip(person_filters, ids, strict=True)
            }
        )
        .dropna(subset=list(person_filters))
    )


def remove_trial_rentals(
    db: Warehouse,
    rented_at: datetime = TRIAL_RENTED_AT,
    paid_at: datetime = TRIAL_PAID_AT,
) -> dict[str, DataFrame]:
    """Delete all customers' rentals at `rented_at` and their payments at `paid_at`; return deleted rows by table."""
    is_trial = col("rental_date") == instant(rented_at)
    trial_rentals = db.during("rental", "rental_date", Period.at(rented_at))
    matches_paid_at = col("payment_date") == instant(paid_at)
    deletes = {
        "rental": partial(delete_where, condition=is_trial),
        "payment": partial(
            delete_matching,
            doomed=trial_rentals,
            key=["rental_id"],
            condition=matches_paid_at,
        ),
    }
    with db.transaction():
        deleted = db.change_all(deletes)
        remaining_rentals = db.during("rental", "rental_date", Period.at(rented_at))
        raise_on_violations(
            remaining_rentals.select("rental_id"),
            "trial rentals remain after the purge",
        )
    return deleted


def update_most_active_customer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    details: Customer = TEST_RENTER,
    min_rentals: int = MIN_ACTIVITY_COUNT,
    min_payments: int = MIN_ACTIVITY_COUNT,
) -> DataFrame:
    """Update the most active customer with the test customer's details and return the updated row, if any."""
    updated = rename_most_active(
        Warehouse(spark, output_dir, input_dir, run_time),
        details,
        min_rentals,
        min_payments,
    )
    customer_id = col("person_id").alias("customer_id")
    return updated.select(
        customer_id,
        *views.NAME_COLUMNS,
        "email",
        "address_id",
        "last_update",
        "rentals",
        "payments"
    )


def load_rentals_and_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    customer: Customer = WALK_IN,
    rented_at: datetime = TRIAL_RENTED_AT,
    paid_at: datetime = TRIAL_PAID_AT,
) -> DataFrame:
    """Atomically insert a trial rental and payment for each film in the feed and return the new payments."""
    inserted = add_trial_rentals(
        Warehouse(spark, output_dir, input_dir, run_time), customer, rented_at, paid_at
    )
    return inserted["payment"].select(
        "inventory_id",
        "stored_rental_id",
        "return_date",
        "customer_id",
        "staff_id",
        "amount",
        "payment_date",
        "rental_id",
        "payment_id",
    )


def purge_rentals_and_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rented_at: datetime = TRIAL_RENTED_AT,
    paid_at: datetime = TRIAL_PAID_AT,
) -> DataFrame:
    """Delete the trial rentals and their trial payments, and return the deleted and remaining row counts.

    `payments_stranded` counts orphaned payments: those for a deleted rental but not made at `paid_at`. They are kept.
    """
    db = Warehouse(spark, output_dir, input_dir)
    deleted = remove_trial_rentals(db, rented_at, paid_at)
    dfs_by_metric = {
        "rentals_deleted": deleted["rental"],
        "payments_deleted": deleted["payment"],
        "rentals_kept": db["rental"],
        "payments_kept": db["payment"],
        "payments_left_at_instant": db.during(
            "payment", "payment_date", Period.at(paid_at)
        ),
    }
    orphans_per_rental = (
        db["payment"]
        .groupBy("rental_id")
        .count()
        .join(deleted["rental"], "rental_id", "left_semi")
    )
    orphan_count = (
        orphans_per_rental.agg(coalesce_zero(F.sum("count")))
        .scalar()
        .alias("payments_stranded")
    )
    *total_columns, remaining_at_timestamp_col = dfs_by_metric
    return count_rows_by_name(dfs_by_metric).select(
        *total_columns, orphan_count, remaining_at_timestamp_col
    )


def verify_trial_bookings(
    spark: SparkSession,
    input_dir: str,
    customer: Customer = WALK_IN,
    rented_at: datetime = TRIAL_RENTED_AT,
    paid_at: datetime = TRIAL_PAID_AT,
) -> DataFrame:
    """Return customers with the given name, their trial rentals and all trial payments for verification.

    Each row holds the values stored in its source table. `rows_found` is the number of matching rows in that table.
    """
    tables = Tables(spark, input_dir)
    customers = views.people_with_role(tables, "customer").filter(customer.has_name())
    rentals = semi_join(
        tables.during("rental", "rental_date", Period.at(rented_at)),
        customers,
        ["customer_id"],
    )
    payments = tables.during("payment", "payment_date", Period.at(paid_at))

    def to_report_rows(
        table_name: str, df: DataFrame, id_column: str, *columns: str
    ) -> DataFrame:
        labels = lit(table_name).alias("table_name"), col(id_column).alias("row_id")
        return df.select(
            *labels,
            "customer_id",
            *columns,
            df.agg(count("*")).scalar().alias("rows_found")
        )

    report = stack(
        [
            to_report_rows(
                "person",
                customers,
                "customer_id",
                *views.NAME_COLUMNS,
                "email",
                "address_id"
            ),
            to_report_rows(
                "rental",
                rentals,
                "rental_id",
                "rental_id",
                "inventory_id",
                "rental_date",
                "return_date",
            ),
            to_report_rows(
                "payment", payments, "payment_id", "rental_id", "amount", "payment_date"
            ),
        ]
    )
    return report.select(*report.drop("rows_found").columns, "rows_found")
