"""Queries on customers, staff and actors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, lower, upper

from tablekeep.functions.values import descending, money_total, coalesce_zero
from tablekeep.operators.joins import skew_join
from tablekeep.operators.ranking import top_k
from tablekeep.plans.rental import views
from tablekeep.plans.rental.trial_bookings import (
    MIN_ACTIVITY_COUNT,
    rank_customers_by_activity,
)
from tablekeep.plans.rental.views import NAME_COLUMNS
from tablekeep.sources.tables import Tables


def name_badges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each person's name for their badge: lowercase first name and uppercase last name."""
    names = [
        lower("first_name").alias("first_name"),
        upper("last_name").alias("last_name"),
    ]
    return Tables(spark, input_dir)["person"].select("person_id", *names)


def contact_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate each person's last name, first name and email. A null email leaves no trailing comma."""
    line = concat_ws(", ", "last_name", "first_name", "email")
    return Tables(spark, input_dir)["person"].select("person_id", line.alias("contact"))


def customer_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all customers sorted by `last_update` descending with nulls first, then by name."""
    customers = views.people_with_role(Tables(spark, input_dir), "customer").select(
        "customer_id", *NAME_COLUMNS, "last_update"
    )
    return customers.orderBy(
        descending("last_update"), "last_name", "first_name", "customer_id"
    )


def customers_without_rentals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customers with no rentals."""
    tables = Tables(spark, input_dir)
    renters = tables["rental"].select("customer_id").distinct()
    return (
        views.people_with_role(tables, "customer")
        .join(renters, "customer_id", "left_anti")
        .select("customer_id", *NAME_COLUMNS)
    )


def customer_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's payment count, total and latest timestamp. The last two are null without payments."""
    tables = Tables(spark, input_dir)
    totals = (
        tables["payment"]
        .groupBy("customer_id")
        .agg(
            count("*").alias("payments"),
            F.sum("amount").alias("spent"),
            F.max("payment_date").alias("last_paid"),
        )
    )
    customers = views.people_with_role(tables, "customer").select(
        "customer_id", *NAME_COLUMNS
    )
    return customers.join(totals, "customer_id", "left").withColumn(
        "payments", coalesce_zero("payments")
    )


def biggest_spenders(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` customers by total spend, breaking ties by name."""
    payers = (
        customer_totals(spark, input_dir)
        .dropna(subset=["spent"])
        .select("customer_id", *NAME_COLUMNS, "spent")
    )
    return top_k(payers, [desc("spent"), "last_name", "first_name", "customer_id"], k)


def active_customers(
    spark: SparkSession,
    input_dir: str,
    min_rentals: int = MIN_ACTIVITY_COUNT,
    min_payments: int = MIN_ACTIVITY_COUNT,
) -> DataFrame:
    """Return customers who meet the rental and payment thresholds, most active first."""
    return rank_customers_by_activity(
        Tables(spark, input_dir), min_rentals, min_payments
    )


def staff_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each staff member with their store's address, which is null if they have no store."""
    tables = Tables(spark, input_dir)
    stores = tables["store"].select(
        "store_id", views.store_address().alias("store_address")
    )
    return (
        views.people_with_role(tables, "staff")
        .join(stores, "store_id", "left")
        .select("staff_id", *NAME_COLUMNS, *stores.columns)
    )


def first_clerk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select one staff member deterministically: the lowest `staff_id` in the lowest `store_id` that has staff."""
    staff = views.people_with_role(Tables(spark, input_dir), "staff").select(
        "store_id", "staff_id", *NAME_COLUMNS
    )
    return staff.dropna(subset=["store_id"]).orderBy("store_id", "staff_id").limit(1)


def actor_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the total revenue of each actor's films. Revenue is pre-aggregated per film before the fan-out join."""
    tables = Tables(spark, input_dir)
    rental_revenue = views.with_rental_inventory(
        views.paid_per_rental(tables["payment"]), tables
    )
    film_revenue = rental_revenue.groupBy("film_id").agg(F.sum("paid").alias("paid"))
    film_actors = tables["film_actor"].select("actor_id", "film_id").distinct()
    revenue = (
        skew_join(film_actors, film_revenue, ["film_id"])
        .groupBy("actor_id")
        .agg(money_total("paid").alias("revenue"))
    )
    return (
        views.people_with_role(tables, "actor")
        .select("actor_id", *NAME_COLUMNS)
        .join(revenue, "actor_id")
    )


def _active_years(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        views.appearances(Tables(spark, input_dir))
        .select("actor_id", "release_year")
        .dropna()
        .distinct()
    )


def active_years_ahead(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each year in which an actor had a film, return the count and maximum of their later active years."""
    window = (
        Window.partitionBy("actor_id")
        .orderBy(desc("release_year"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _active_years(spark, input_dir).withColumns(
        {
            "later_years": count("*").over(window),
            "last_later_year": F.max("release_year").over(window),
        }
    )


def career_steps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each pair of successive active years for each actor."""
    next_year = col("release_year") + views.years_to_next_film()
    return _active_years(spark, input_dir).withColumn("next_year", next_year).dropna()
