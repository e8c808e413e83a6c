"""Queries on inventory and rentals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    isnull,
    unix_date,
    upper,
)

from tablekeep.functions.times import Period, add_days, instant
from tablekeep.functions.values import coalesce_zero
from tablekeep.operators.ranking import first_per_key, latest_per_key
from tablekeep.operators.sequences import successive_values
from tablekeep.plans import RUN_TIME
from tablekeep.plans.rental import views
from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import Tables

OLD_RENTAL_CUTOFF = date(2020, 1, 1)


def all_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every copy in the inventory."""
    return Tables(spark, input_dir)["inventory"]


def first_store_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the inventory of the store with the lowest id, where new films are stocked first."""
    tables = Tables(spark, input_dir)
    return views.copies(tables).filter(
        col("store_id") == tables["store"].agg(F.min("store_id")).scalar()
    )


def first_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the copy with the lowest id per film and store, which is the one rented out first."""
    return first_per_key(
        Tables(spark, input_dir)["inventory"], ["film_id", "store_id"], ["inventory_id"]
    )


def films_in_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per film with at least one copy in the inventory."""
    tables = Tables(spark, input_dir)
    stocked_film_ids = tables["inventory"].select("film_id").distinct()
    return (
        tables["film"]
        .join(stocked_film_ids, "film_id", "left_semi")
        .select("film_id", "title")
    )


def stock_by_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each store's copy counts by case-insensitive rating, filling missing counts with 0."""
    tables = Tables(spark, input_dir)
    ratings = list(views.AUDIENCE_AGES)
    stock = (
        tables["inventory"]
        .groupBy("store_id", "film_id")
        .count()
        .join(tables["film"], "film_id")
    )
    pivoted = (
        stock.withColumn("rating", upper("rating"))
        .groupBy("store_id")
        .pivot("rating", ratings)
        .sum("count")
    )
    column_names = [f"copies_{rating.lower().replace('-', '_')}" for rating in ratings]
    return (
        tables["store"]
        .select("store_id")
        .join(pivoted, "store_id", "left")
        .toDF("store_id", *column_names)
        .fillna(0)
    )


def rentals_still_out(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return open rentals, which have no return date."""
    rentals = Tables(spark, input_dir)["rental"].filter(isnull("return_date"))
    return rentals.select("rental_id", "customer_id", "inventory_id", "rental_date")


def suspect_rentals(
    spark: SparkSession, input_dir: str, out_since_before: date = OLD_RENTAL_CUTOFF
) -> DataFrame:
    """Find rentals returned before their rental date, and open rentals that began before `out_since_before`."""
    is_stale = isnull("return_date") & (col("rental_date") < instant(out_since_before))
    rentals = Tables(spark, input_dir)["rental"].select(
        "rental_id", "rental_date", "return_date"
    )
    return rentals.filter((col("return_date") < col("rental_date")) | is_stale)


def rental_ends(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the end of each rental's billing period: its return date, or `run_time` if it is still open."""
    end = coalesce("return_date", instant(run_time))
    return Tables(spark, input_dir)["rental"].select(
        "rental_id", "rental_date", end.alias("charged_until")
    )


def due_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the due date for each rental of a known film, preserving the rental's time of day."""
    due_date = add_days(col("rental_date"), col("rental_duration"))
    return views.rented_films(Tables(spark, input_dir), "rental_duration").select(
        "rental_id", due_date.alias("due_date")
    )


def rentals_per_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rentals per day from the first rental to the last, including days with no rentals."""
    epoch_day = unix_date(col("rental_date").cast("date")).alias("id")
    counts = materialize(Tables(spark, input_dir)["rental"].groupBy(epoch_day).count())
    first_day, last_day = counts.agg(F.min("id"), F.max("id")).first()
    date_spine = (
        spark.range(0) if first_day is None else spark.range(first_day, last_day + 1)
    )
    return date_spine.join(counts, "id", "left").select(
        date_from_unix_date("id").alias("rental_day"),
        coalesce_zero("count").alias("rentals"),
    )


def rentals_by_clerk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count total and returned rentals per staff member."""
    rentals = Tables(spark, input_dir)["rental"]
    return rentals.groupBy("staff_id").agg(
        count("*").alias("rentals"), count("return_date").alias("returned")
    )


def renters_per_film(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact count of distinct customers who rented each film."""
    rentals = views.rented_films(Tables(spark, input_dir))
    return rentals.groupBy("film_id").agg(
        count_distinct("customer_id").alias("renters")
    )


def last_renter_per_copy(
    spark: SparkSession, input_dir: str, year: int = 2020
) -> DataFrame:
    """Return each copy with its latest renter in `year`, if any. Ties go to the highest rental id."""
    tables = Tables(spark, input_dir)
    rentals = tables.during("rental", "rental_date", Period.year(year))
    rentals = rentals.select("inventory_id", "rental_id", "customer_id", "rental_date")
    latest = latest_per_key(rentals, ["inventory_id"], ["rental_date", "rental_id"])
    return (
        tables["inventory"].select("inventory_id").join(latest, "inventory_id", "left")
    )


def longest_lull_per_film(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each film's longest gap in days between rentals: 0 if rented on only one day, null if never rented."""
    tables = Tables(spark, input_dir)
    rental_days = materialize(
        views.rented_films(tables).selectExpr("film_id", "date(rental_date) AS day")
    )
    max_gap = F.max(coalesce_zero(datediff("next_value", "day"))).alias(
        "longest_lull_days"
    )
    film_gaps = (
        successive_values(rental_days, ["film_id"], "day")
        .groupBy("film_id")
        .agg(max_gap)
    )
    return tables["film"].select("film_id").join(film_gaps, "film_id", "left")
