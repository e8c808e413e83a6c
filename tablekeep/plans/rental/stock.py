"""Inventory utilization reports: idle items, overdue rentals, double bookings and most rented films."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    when,
)

from tablekeep.functions.times import add_days, days_between_ceil, in_year, instant
from tablekeep.functions.values import is_true
from tablekeep.operators.joins import skew_join
from tablekeep.operators.pairs import overlapping_pairs
from tablekeep.operators.ranking import top_k_per_key
from tablekeep.plans import RUN_TIME
from tablekeep.plans.rental import views
from tablekeep.sources.tables import Tables


def idle_copies(spark: SparkSession, input_dir: str, year: int = 2020) -> DataFrame:
    """Return inventory items with no rentals in a year, flagging whether another store rented out the same film."""
    tables = Tables(spark, input_dir)
    rental_date = col("rental_date")
    usage = (
        tables["rental"]
        .groupBy("inventory_id")
        .agg(
            bool_or(in_year(rental_date, year)).alias("in_use"),
            F.max(when(rental_date < instant(date(year, 1, 1)), rental_date)).alias(
                "last_rental_date"
            ),
        )
    )
    inventory = views.copies(tables).join(usage, "inventory_id", "left")
    # Another store rented out the film if and only if its min or max active store ID differs from this store's.
    store_id_bounds = [F.min("store_id").alias("low"), F.max("store_id").alias("high")]
    active_stores = inventory.filter("in_use").groupBy("film_id").agg(*store_id_bounds)
    return skew_join(
        inventory.filter(~is_true(col("in_use"))), active_stores, ["film_id"], "left"
    ).select(
        "inventory_id",
        "film_id",
        "store_id",
        "last_rental_date",
        is_true(expr("low <> store_id OR high <> store_id")).alias("rented_elsewhere"),
    )


def overdue_rentals(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find rentals that were returned late, or are unreturned and past due as of `run_time`."""
    due_date = add_days(col("rental_date"), col("rental_duration"))
    end_date = coalesce("return_date", instant(run_time))
    return (
        views.rented_films(Tables(spark, input_dir), "rental_duration")
        .filter(end_date > due_date)
        .select(
            "rental_id",
            "customer_id",
            "store_id",
            due_date.alias("due_date"),
            isnull("return_date").alias("still_out"),
            days_between_ceil(due_date, end_date).alias("days_late"),
        )
    )


def double_booked_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of returned rentals of the same inventory item whose rental periods overlap."""
    rentals = Tables(spark, input_dir)["rental"].drop("staff_id", "last_update")
    return overlapping_pairs(
        rentals, "inventory_id", "rental_id", "rental_date", "return_date"
    ).selectExpr(
        "first.rental_id AS first_rental_id",
        "second.rental_id AS second_rental_id",
        "inventory_id",
        "greatest(first.rental_date, second.rental_date) AS overlap_start",
        "least(first.return_date, second.return_date) AS overlap_end",
        "first.customer_id = second.customer_id AS same_customer",
    )


def top_films_per_store(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` films by rental count for each store and year, breaking ties by title."""
    tables = Tables(spark, input_dir)
    counts = (
        tables["rental"]
        .join(views.copies(tables), "inventory_id")
        .groupBy("store_id", F.year("rental_date").alias("rental_year"), "film_id")
        .agg(count("*").alias("number_of_rentals"))
        .join(tables["film"].select("film_id", "title"), "film_id")
    )
    top_films = top_k_per_key(
        counts,
        ["store_id", "rental_year"],
        [desc("number_of_rentals"), "title", "film_id"],
        k,
    )
    return top_films.select(
        "store_id", "rental_year", "rank_no", "film_id", "title", "number_of_rentals"
    )
