"""Queries on the film catalog and distributor offers."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    current_date,
    datediff,
    explode,
    expr,
    lit,
    lower,
    try_divide,
    upper,
)

from tablekeep.functions.text import validate_enum, map_value
from tablekeep.functions.values import coalesce_zero
from tablekeep.loading import filter_valid_rows, validate_rows
from tablekeep.operators.joins import resolve_ids, skew_join
from tablekeep.plans import RUN_TIME
from tablekeep.plans.rental import views
from tablekeep.plans.rental.catalog_loads import CATALOG_LANGUAGE, VALID_FEED_SPEC
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.tables import Tables

# (rental_duration, rental_rate) pairs that define a bargain film.
BARGAIN_TERMS = ((3, Decimal("0.99")), (5, Decimal("0.99")), (6, Decimal("2.99")))


def price_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each film's price, rental duration and price per day."""
    price_per_day = try_divide(col("rental_rate").cast("double"), "rental_duration")
    return Tables(spark, input_dir)["film"].select(
        "film_id",
        "title",
        col("rental_rate").alias("price"),
        col("rental_duration").alias("days"),
        price_per_day.alias("price_per_day"),
    )


def films_of_length(
    spark: SparkSession, input_dir: str, shortest: int = 90, longest: int = 120
) -> DataFrame:
    """Return films between `shortest` and `longest` minutes long, inclusive."""
    films = Tables(spark, input_dir)["film"]
    return films.filter(col("length").between(shortest, longest)).select(
        "film_id", "title", "length"
    )


def films_with_rating(
    spark: SparkSession, input_dir: str, ratings: Sequence[str] = ("G", "PG")
) -> DataFrame:
    """Return films whose rating is in `ratings`, which defaults to the family-friendly ones."""
    films = Tables(spark, input_dir)["film"]
    return films.filter(col("rating").isin(*ratings)).select(
        "film_id", "title", "rating"
    )


def films_on_terms(
    spark: SparkSession,
    input_dir: str,
    terms: Sequence[tuple[int, Decimal]] = BARGAIN_TERMS,
) -> DataFrame:
    """Return films that match one of the (rental_duration, rental_rate) pairs in `terms`."""
    terms_df = literal_rows(
        spark, terms, "rental_duration int, rental_rate decimal(18,2)"
    )
    films = Tables(spark, input_dir)["film"].join(
        terms_df, terms_df.columns, "left_semi"
    )
    return films.select("film_id", "title", *terms_df.columns)


def films_in_language(
    spark: SparkSession, input_dir: str, language: str = CATALOG_LANGUAGE
) -> DataFrame:
    """Return films in `language`, matched case-insensitively."""
    films = Tables(spark, input_dir)["film"]
    return films.filter(lower("language_name") == lower(lit(language))).select(
        "film_id", "title", "language_id"
    )


def film_audiences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each film's rating to an audience age, or null for an unknown rating."""
    age = map_value(upper("rating"), views.AUDIENCE_AGES)
    return Tables(spark, input_dir)["film"].select(
        "film_id", "rating", age.alias("audience_age")
    )


def films_per_audience(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the audience age and film count for each known rating, including ratings with no films."""
    audiences = literal_rows(
        spark, views.AUDIENCE_AGES.items(), "rating string, audience_age string"
    )
    film_counts = (
        Tables(spark, input_dir)["film"]
        .groupBy(upper("rating").alias("rating"))
        .count()
    )
    return audiences.join(film_counts, "rating", "left").select(
        *audiences.columns, coalesce_zero("count").alias("films")
    )


def catalog_facets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return distinct combinations of release year, rating and language as search facets. Nulls are kept."""
    return (
        Tables(spark, input_dir)["film"]
        .select("release_year", "rating", "language_name")
        .distinct()
    )


def listings_per_year_and_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count film listings by release year and case-insensitive category."""
    listings = Tables(spark, input_dir)["film"].select(
        "release_year", explode("categories").alias("name")
    )
    return listings.groupBy("release_year", lower("name").alias("category")).agg(
        count("*").alias("listings")
    )


def dearest_films_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the films with the highest rental rate in each release year, including ties."""
    films = Tables(spark, input_dir)["film"].select(
        "release_year", "rental_rate", "film_id", "title"
    )
    max_rates = films.groupBy("release_year").agg(
        F.max("rental_rate").alias("rental_rate")
    )
    return skew_join(films, max_rates, max_rates.columns, "left_semi")


def shelf_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each film's label as 'Title (year)', or null if the year is unknown so that no label is printed."""
    label = concat("title", lit(" ("), col("release_year").cast("string"), lit(")"))
    return Tables(spark, input_dir)["film"].select("film_id", label.alias("label"))


def search_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per film and distinct search term, taken from its title, language, rating and categories."""
    terms = concat(
        array("title", "language_name", "rating"), coalesce("categories", array())
    )
    films = Tables(spark, input_dir)["film"]
    return films.select(
        "film_id", explode(array_distinct(array_compact(terms))).alias("term")
    )


def film_fact_sheet(
    spark: SparkSession,
    input_dir: str,
    run_time: date = RUN_TIME,
    value_kept_per_year: float = 0.9,
) -> DataFrame:
    """Return each film's running time in hours and minutes, its age and its depreciated replacement cost."""
    age = run_time.year - col("release_year")
    return Tables(spark, input_dir)["film"].select(
        "film_id",
        expr("length DIV 60").cast("int").alias("hours"),
        (col("length") % 60).alias("minutes"),
        age.alias("age"),
        (col("replacement_cost") * F.pow(lit(value_kept_per_year), age)).alias(
            "book_value"
        ),
    )


def days_since_film_update(
    spark: SparkSession, input_dir: str, run_time: date | None = RUN_TIME
) -> DataFrame:
    """Return the days since each film was last updated. Uses the current date if `run_time` is None."""
    as_of_date = lit(run_time.isoformat()).cast("date") if run_time else current_date()
    days = datediff(as_of_date, col("last_update").cast("date"))
    return Tables(spark, input_dir)["film"].select(
        "film_id", as_of_date.alias("as_of"), days.alias("days_since_update")
    )


def offers_with_language(
    spark: SparkSession, input_dir: str, language: str = CATALOG_LANGUAGE
) -> DataFrame:
    """Return each offer with the catalog's id for `language`, or no rows if the catalog lacks that language."""
    tables = Tables(spark, input_dir)
    language_id = (
        tables["film"]
        .filter(col("language_name") == language)
        .agg(F.min("language_id"))
        .scalar()
    )
    offers = tables["film_feed"].select("feed_id", "title").distinct()
    return offers.withColumn("language_id", language_id).dropna(subset=["language_id"])


def films_behind_offers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each distinct offered title to all matching films, ignoring case. Unmatched titles are dropped."""
    tables = Tables(spark, input_dir)
    offered_titles = (
        tables["film_feed"]
        .select("title")
        .distinct()
        .withColumn("offered_as", col("title"))
    )
    return resolve_ids(offered_titles, tables["film"], ["title"], "film_id")


def offer_rating_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each valid offer's rating to an ordinal level, starting at 1 for the least restrictive."""
    ordered_ratings = list(views.AUDIENCE_AGES)
    offers = (
        filter_valid_rows(
            validate_rows(Tables(spark, input_dir)["film_feed"], VALID_FEED_SPEC)
        )
        .select("feed_id", "rating")
        .distinct()
    )
    level = array_position(
        lit(ordered_ratings), validate_enum(col("rating"), ordered_ratings)
    )
    return offers.withColumn("rating_level", level.cast("int"))
