"""Queries on payments."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from tablekeep.functions.times import Period, instant
from tablekeep.functions.values import money_total
from tablekeep.operators.joins import semi_join
from tablekeep.plans.rental import views
from tablekeep.plans.rental.reports import REVENUE_SINCE
from tablekeep.plans.rental.trial_bookings import (
    TRIAL_PAID_AT,
    TRIAL_RENTED_AT,
    WALK_IN,
    Customer,
)
from tablekeep.sources.tables import Tables


def payments_in_year(
    spark: SparkSession, input_dir: str, year: int = 2017
) -> DataFrame:
    """Return the payments for a calendar year. Reads of a stored table are pruned to that year's partition."""
    return Tables(spark, input_dir).during("payment", "payment_date", Period.year(year))


def payment_kinds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each payment as 'refund', 'waived' or 'charge', with a remark if `rental_id` is null."""
    kind = (
        when(col("amount") < 0, "refund")
        .when(col("amount") == 0, "waived")
        .otherwise("charge")
    )
    remark = when(isnull("rental_id"), "no rental")
    return Tables(spark, input_dir)["payment"].select(
        "payment_id", kind.alias("kind"), remark.alias("remark")
    )


def payment_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast payments to the accounting export schema: a string voucher, a date and integer cents."""
    return Tables(spark, input_dir)["payment"].select(
        col("payment_id").cast("string").alias("voucher"),
        col("payment_date").cast("date").alias("booking_day"),
        (col("amount") * 100).cast("bigint").alias("cents"),
    )


def payments_around_cutoff(
    spark: SparkSession, input_dir: str, cutoff: date = REVENUE_SINCE
) -> DataFrame:
    """Sum payments before, exactly at and after midnight on `cutoff`, the start of a reporting period."""
    paid_at = col("payment_date")
    cutoff_ts = instant(cutoff)
    buckets = {
        "taken_before": paid_at < cutoff_ts,
        "taken_at": paid_at == cutoff_ts,
        "taken_after": paid_at > cutoff_ts,
    }
    totals = [
        money_total(when(condition, col("amount"))).alias(name)
        for name, condition in buckets.items()
    ]
    return Tables(spark, input_dir)["payment"].agg(cutoff_ts.alias("cutoff"), *totals)


def payment_range_per_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each paying customer's minimum and maximum amount and first and last payment timestamp."""
    payments = Tables(spark, input_dir)["payment"]
    return payments.groupBy("customer_id").agg(
        F.min("amount").alias("smallest"),
        F.max("amount").alias("largest"),
        F.min("payment_date").alias("first_paid"),
        F.max("payment_date").alias("last_paid"),
    )


def takings_by_staff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each staff member's name and total revenue. Staff with the same name get separate rows."""
    tables = Tables(spark, input_dir)
    revenue = (
        tables["payment"]
        .groupBy("staff_id")
        .agg(money_total("amount").alias("takings"))
    )
    return (
        views.people_with_role(tables, "staff")
        .join(revenue, "staff_id")
        .select(*views.NAME_COLUMNS, "takings")
    )


def staff_above_average(
    spark: SparkSession, input_dir: str, year: int = 2017
) -> DataFrame:
    """Return staff whose revenue in `year` exceeds the average across staff with payments that year."""
    revenue = (
        payments_in_year(spark, input_dir, year)
        .groupBy("staff_id")
        .agg(money_total("amount").alias("takings"))
    )
    totals = revenue.agg(
        struct(count("*").alias("staff"), F.sum("takings").alias("total"))
    ).scalar()
    return revenue.filter(col("takings") * totals["staff"] > totals["total"])


def unassigned_payments(
    spark: SparkSession, input_dir: str, account: Customer = WALK_IN
) -> DataFrame:
    """Return payments without a rental, with the customer id of `account` as `book_to` (null if no name matches)."""
    tables = Tables(spark, input_dir)
    account_id = (
        views.people_with_role(tables, "customer")
        .filter(account.has_name())
        .agg(F.min("customer_id"))
        .scalar()
    )
    return (
        tables["payment"]
        .filter(isnull("rental_id"))
        .select("payment_id", "amount", account_id.alias("book_to"))
    )


def payments_for_trials(
    spark: SparkSession, input_dir: str, rented_at: datetime = TRIAL_RENTED_AT
) -> DataFrame:
    """Return all payments for rentals booked at the trial timestamp, regardless of payment date."""
    tables = Tables(spark, input_dir)
    trial_rentals = tables.during("rental", "rental_date", Period.at(rented_at))
    return semi_join(tables["payment"], trial_rentals, ["rental_id"])


def trial_leftovers(
    spark: SparkSession,
    input_dir: str,
    rented_at: datetime = TRIAL_RENTED_AT,
    paid_at: datetime = TRIAL_PAID_AT,
) -> DataFrame:
    """Return one row with the two trial timestamps and the counts of remaining rentals and payments matching them."""
    tables = Tables(spark, input_dir)
    rentals = tables.during("rental", "rental_date", Period.at(rented_at))
    payments = tables.during("payment", "payment_date", Period.at(paid_at))
    return spark.range(1).select(
        instant(rented_at).alias("rented_at"),
        instant(paid_at).alias("paid_at"),
        rentals.agg(count("*")).scalar().alias("rentals"),
        payments.agg(count("*")).scalar().alias("payments"),
    )
