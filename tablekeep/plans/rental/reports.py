"""The eight standard rental reports and the job that publishes them.

Reports group by ID, so people with the same name and films with the same title are counted separately.
With `include_empty`, a report also includes stores, actors or films that have no matching rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, desc, upper

from tablekeep.functions.text import count_ignoring_case, map_value
from tablekeep.functions.times import Period
from tablekeep.functions.values import descending, money_total, coalesce_zero
from tablekeep.operators.ranking import latest_per_key, top_k
from tablekeep.plans import RUN_TIME
from tablekeep.plans.rental import views
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.results import publish_results
from tablekeep.sources.scratch import new_folder
from tablekeep.sources.tables import Tables

REVENUE_SINCE = date(2017, 4, 1)


def _join_type(include_empty: bool) -> str:
    return "left" if include_empty else "inner"


def report_titles_in_category(
    spark: SparkSession,
    input_dir: str,
    category: str = "animation",
    years: tuple[int, int] = (2017, 2019),
    rate_above: float = 1,
) -> DataFrame:
    """Return the distinct film titles in a category and release year range with a rental rate above `rate_above`."""
    return (
        Tables(spark, input_dir)["film"]
        .filter(col("release_year").between(*years) & (col("rental_rate") > rate_above))
        .filter(count_ignoring_case(col("categories"), category) > 0)
        .select("title")
        .distinct()
        .orderBy("title")
    )


def report_store_revenue(
    spark: SparkSession,
    input_dir: str,
    since: date = REVENUE_SINCE,
    include_empty: bool = False,
) -> DataFrame:
    """Return each store's address and the revenue from its inventory since a date, highest revenue first."""
    tables = Tables(spark, input_dir)
    payment_totals = views.paid_per_rental(
        tables.during("payment", "payment_date", Period(first=since))
    )
    revenue = (
        views.with_rental_inventory(payment_totals, tables)
        .groupBy("store_id")
        .agg(money_total("paid").alias("revenue"))
    )
    return (
        tables["store"]
        .join(revenue, "store_id", _join_type(include_empty))
        .select(
            "store_id",
            views.store_address().alias("store_address"),
            coalesce_zero("revenue").alias("revenue"),
        )
        .orderBy(desc("revenue"), "store_id")
    )


def report_top_actors(
    spark: SparkSession,
    input_dir: str,
    after_year: int = 2015,
    k: int = 5,
    include_empty: bool = False,
) -> DataFrame:
    """Return the top `k` actors by number of films released after `after_year`, breaking ties by name."""
    tables = Tables(spark, input_dir)
    film_counts = (
        views.appearances(tables)
        .filter(col("release_year") > after_year)
        .groupBy("actor_id")
        .agg(count_distinct("film_id").alias("films"))
    )
    actors = (
        views.people_with_role(tables, "actor")
        .join(film_counts, "actor_id", _join_type(include_empty))
        .select(
            "actor_id",
            *views.NAME_COLUMNS,
            coalesce_zero("films").alias("number_of_movies"),
        )
    )
    return top_k(
        actors, [desc("number_of_movies"), "last_name", "first_name", "actor_id"], k
    )


def report_category_by_year(
    spark: SparkSession,
    input_dir: str,
    categories: Sequence[str] = views.TRACKED_CATEGORIES,
) -> DataFrame:
    """Count the occurrences of each film category per release year, latest year first."""
    count_exprs = [
        F.sum(count_ignoring_case(col("categories"), name)).alias(
            f"number_of_{name}_movies"
        )
        for name in categories
    ]
    films = Tables(spark, input_dir)["film"]
    return (
        films.groupBy("release_year")
        .agg(*count_exprs)
        .orderBy(descending("release_year"))
    )


def report_top_staff(
    spark: SparkSession, input_dir: str, year: int = 2017, k: int = 3
) -> DataFrame:
    """Return the top `k` staff members by revenue in a year, with the last store each processed a payment for."""
    tables = Tables(spark, input_dir)
    revenue_col = f"revenue_{year}"
    last_store_col = f"last_store_{year}"
    payments = tables.during("payment", "payment_date", Period.year(year))
    totals = payments.groupBy("staff_id").agg(money_total("amount").alias(revenue_col))
    staff = (
        views.people_with_role(tables, "staff")
        .select("staff_id", *views.NAME_COLUMNS)
        .join(totals, "staff_id")
    )
    top_staff = top_k(
        staff, [desc(revenue_col), "last_name", "first_name", "staff_id"], k
    )
    # Look up the store only for payments processed by the top `k` staff members.
    store_payments = (
        views.with_rental_inventory(
            payments.join(broadcast(top_staff), "staff_id", "left_semi"), tables
        )
        .join(tables["store"], "store_id")
        .select(
            "staff_id",
            "payment_date",
            "payment_id",
            views.store_address().alias(last_store_col),
        )
    )
    return (
        top_staff.join(
            latest_per_key(
                store_payments, ["staff_id"], ["payment_date", "payment_id"]
            ),
            "staff_id",
            "left",
        )
        .select("rank_no", "staff_id", *views.NAME_COLUMNS, revenue_col, last_store_col)
        .orderBy("rank_no")
    )


def report_top_rentals(
    spark: SparkSession, input_dir: str, k: int = 5, include_empty: bool = False
) -> DataFrame:
    """Return the top `k` films by rental count, with the expected audience age for each film's rating."""
    tables = Tables(spark, input_dir)
    inventory_rentals = (
        tables["rental"]
        .groupBy("inventory_id")
        .count()
        .join(views.copies(tables), "inventory_id")
    )
    film_rentals = inventory_rentals.groupBy("film_id").agg(
        F.sum("count").alias("rentals")
    )
    films = (
        tables["film"]
        .join(film_rentals, "film_id", _join_type(include_empty))
        .select(
            "film_id",
            "title",
            coalesce_zero("rentals").alias("number_of_rentals"),
            map_value(upper("rating"), views.AUDIENCE_AGES).alias(
                "expected_audience_age"
            ),
        )
    )
    return top_k(films, [desc("number_of_rentals"), "title", "film_id"], k)


def report_actor_recency(
    spark: SparkSession,
    input_dir: str,
    run_time: date = RUN_TIME,
    include_empty: bool = False,
) -> DataFrame:
    """Return each actor's latest release year and the years elapsed since, longest inactivity first."""
    tables = Tables(spark, input_dir)
    latest_years = (
        views.appearances(tables)
        .groupBy("actor_id")
        .agg(F.max("release_year").alias("last_release_year"))
    )
    return (
        views.people_with_role(tables, "actor")
        .join(latest_years, "actor_id", _join_type(include_empty))
        .select("actor_id", *views.NAME_COLUMNS, "last_release_year")
        .withColumn("years_since_last_movie", run_time.year - col("last_release_year"))
        .orderBy(
            descending("years_since_last_movie"), "last_name", "first_name", "actor_id"
        )
    )


def report_longest_gap(
    spark: SparkSession, input_dir: str, include_empty: bool = False
) -> DataFrame:
    """Return each actor's longest gap between successive release years, longest gap first."""
    tables = Tables(spark, input_dir)
    years = views.appearances(tables).select("actor_id", "release_year").distinct()
    max_gaps = (
        years.withColumn("gap", views.years_to_next_film())
        .groupBy("actor_id")
        .agg(F.max("gap").alias("gap"))
    )
    return (
        views.people_with_role(tables, "actor")
        .join(max_gaps, "actor_id", _join_type(include_empty))
        .select(
            "actor_id",
            *views.NAME_COLUMNS,
            coalesce_zero("gap").alias("longest_inactivity_years"),
        )
        .orderBy(
            desc("longest_inactivity_years"), "last_name", "first_name", "actor_id"
        )
    )


REPORTS = (
    report_titles_in_category,
    report_store_revenue,
    report_top_actors,
    report_category_by_year,
    report_top_staff,
    report_top_rentals,
    report_actor_recency,
    report_longest_gap,
)


def run_rental_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    parameters: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Run all reports concurrently and publish each as plain Parquet in `<output_dir>/<report>`.

    `parameters` maps report names to keyword arguments. Previous results are overwritten only after
    every report has been computed. Returns the row count of each report.
    """
    parameters = parameters or {}
    if unknown_reports := parameters.keys() - {report.__name__ for report in REPORTS}:
        raise ValueError(f"parameters for unknown reports: {sorted(unknown_reports)}")
    jobs = {
        job.__name__: partial(job, spark, input_dir, **parameters.get(job.__name__, {}))
        for job in REPORTS
    }
    row_counts = publish_results(spark, output_dir or new_folder(spark, "output"), jobs)
    summary = [
        (report_no, *entry)
        for report_no, entry in enumerate(row_counts.items(), start=1)
    ]
    return literal_rows(
        spark, summary, "report_no int, report string, row_count bigint"
    )
