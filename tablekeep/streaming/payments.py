"""Streaming jobs for payments and rentals. Each job returns its output table once the stream terminates."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, year

from tablekeep.functions.times import add_days, instant, seconds_between
from tablekeep.functions.values import money_total
from tablekeep.loading import set_aside
from tablekeep.operators.changes import delete_matching
from tablekeep.operators.joins import (
    id_range_predicate,
    skew_join,
    stack,
    prune_by_id_ranges,
)
from tablekeep.operators.ranking import first_per_key
from tablekeep.plans.rental import views
from tablekeep.plans.rental.reports import REVENUE_SINCE
from tablekeep.sources.scratch import short_lived
from tablekeep.sources.tables import Tables
from tablekeep.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_totals,
    apply_stream,
    read_input_stream,
    open_outputs,
    filter_unseen_keys,
)


def _with_store(payments_df: DataFrame, tables: Tables, how: str) -> DataFrame:
    """Add the `store_id` of the rented inventory item to a batch of payments."""
    return views.with_rental_inventory(
        payments_df, tables, how, among=id_range_predicate(payments_df, "rental_id")
    )


def stream_store_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = REVENUE_SINCE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each store's daily payment count and revenue, however late a payment arrives."""
    tables = Tables(spark, input_dir)
    db = open_outputs(
        spark,
        output_dir,
        store_revenue="store_id bigint, payment_day date, payments bigint, revenue decimal(28,2)",
    )

    def process_batch(batch_df: DataFrame) -> None:
        store_payments_df = _with_store(batch_df, tables, "inner").join(
            tables["store"], "store_id", "left_semi"
        )
        updates_df = store_payments_df.selectExpr(
            "store_id",
            "date(payment_date) AS payment_day",
            "1 AS payments",
            "amount AS revenue",
        )
        aggregations = {"payments": F.sum, "revenue": money_total}
        upsert_totals(
            db,
            "store_revenue",
            updates_df,
            ["store_id", "payment_day"],
            aggregations,
            year("payment_day"),
        )

    payment_stream = read_input_stream(tables, "payment", pace).filter(
        col("payment_date") >= instant(since)
    )
    apply_stream(
        db,
        "store_revenue",
        payment_stream.select("rental_id", "amount", "payment_date"),
        process_batch,
        pace,
    )
    return db["store_revenue"]


def stream_staff_standing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each staff member's yearly payment count, revenue and latest payment with a known store."""
    tables = Tables(spark, input_dir)
    db = open_outputs(
        spark,
        output_dir,
        staff_standing="staff_id bigint, payment_year int, payments bigint, revenue decimal(28,2), "
        "latest struct<payment_date: timestamp_ntz, payment_id: bigint, store_id: bigint>",
    )

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = _with_store(batch_df, tables, "left").selectExpr(
            "staff_id",
            "year(payment_date) AS payment_year",
            "1 AS payments",
            "amount AS revenue",
            "CASE WHEN store_id IS NOT NULL THEN struct(payment_date, payment_id, store_id) END AS latest",
        )
        aggregations = {"payments": F.sum, "revenue": money_total, "latest": F.max}
        upsert_totals(
            db,
            "staff_standing",
            updates_df,
            ["staff_id", "payment_year"],
            aggregations,
            col("payment_year"),
        )

    apply_stream(
        db,
        "staff_standing",
        read_input_stream(tables, "payment", pace).drop("customer_id"),
        process_batch,
        pace,
    )
    last_payment_columns = {
        "last_payment_id": col("latest.payment_id"),
        "last_store_id": col("latest.store_id"),
    }
    return db["staff_standing"].withColumns(last_payment_columns).drop("latest")


def stream_payment_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append payments, deduplicated on `rental_id` and `payment_date`; quarantine those with a null `rental_id`."""
    dedup_key = ["rental_id", "payment_date"]
    db = open_outputs(
        spark,
        output_dir,
        loaded_payment="rental_id bigint, payment_date timestamp_ntz, payment_id bigint, customer_id bigint, "
        "staff_id bigint, amount decimal(18,2)",
    )

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = first_per_key(
            batch_df.dropna(subset=["rental_id"]), dedup_key, ["payment_id"]
        )
        db.append(
            "loaded_payment",
            filter_unseen_keys(db, ["loaded_payment"], deduplicated_df, dedup_key),
        )
        validated_df = batch_df.withColumn(
            "reason", when(isnull("rental_id"), "rental_id_missing")
        )
        set_aside(db, "loaded_payment", validated_df, ["payment_id"])

    apply_stream(
        db,
        "loaded_payment",
        read_input_stream(Tables(spark, input_dir), "payment", pace),
        process_batch,
        pace,
        replays=True,
    )
    return db["loaded_payment"]


def stream_rental_payment_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    within_days: int = 1,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join each payment to its rental if it was made up to `within_days` days after it, in either arrival order.

    A payment is evaluated as soon as its rental is available. Only payments that arrive before their
    rental are buffered, and they are removed from the buffer when it arrives, so none can match twice.
    """
    tables = Tables(spark, input_dir)
    db = open_outputs(
        spark,
        output_dir,
        arrived_rental="rental_id bigint, customer_id bigint, rental_date timestamp_ntz",
        early_payment="rental_id bigint, payment_id bigint, amount decimal(18,2), payment_date timestamp_ntz",
        matched_payment="payment_id bigint, rental_id bigint, customer_id bigint, rental_date timestamp_ntz, "
        "amount decimal(18,2), wait_seconds bigint",
    )
    rental_columns = db.spec("arrived_rental").columns
    payment_columns = db.spec("early_payment").columns
    rental_date = col("rental_date")
    payment_date = col("payment_date")

    def process_batch(batch_df: DataFrame) -> None:
        new_rentals_df = db.append(
            "arrived_rental", batch_df.filter(isnull("payment_id"))
        ).rows
        payments_df = batch_df.filter(isnotnull("payment_id")).select(*payment_columns)
        known_rentals_df = prune_by_id_ranges(
            db["arrived_rental"], payments_df, "rental_id"
        )
        delete_resolved_payments = partial(
            delete_matching,
            doomed=new_rentals_df,
            key=["rental_id"],
            condition=id_range_predicate(new_rentals_df, "rental_id"),
        )
        resolved_payments_df = skew_join(
            db.change("early_payment", delete_resolved_payments),
            new_rentals_df,
            ["rental_id"],
        )
        with short_lived(
            skew_join(payments_df, known_rentals_df, ["rental_id"], "left")
        ) as joined:
            matched_df = (
                joined.rows.unionByName(resolved_payments_df)
                .filter(
                    payment_date.between(
                        rental_date, add_days(rental_date, lit(within_days))
                    )
                )
                .withColumn("wait_seconds", seconds_between(rental_date, payment_date))
            )
            db.append_all(
                {
                    "matched_payment": matched_df,
                    "early_payment": joined.rows.filter(rental_date.isNull()),
                }
            )

    rental_stream = read_input_stream(tables, "rental", pace).select(*rental_columns)
    payment_stream = (
        read_input_stream(tables, "payment", pace)
        .select(*payment_columns)
        .dropna(subset=["rental_id"])
    )
    apply_stream(
        db,
        "matched_payment",
        stack([rental_stream, payment_stream]),
        process_batch,
        pace,
    )
    return db["matched_payment"]
