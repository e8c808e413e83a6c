"""Distributor feed jobs: deduplicate and type-cast offers, read back loaded cast links, and truncate the feed."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, isnull, when

from tablekeep.functions.numbers import is_exact_numeric
from tablekeep.loading import load
from tablekeep.operators.changes import deduplicate_new_rows
from tablekeep.operators.conflicts import resolve_insert_conflicts
from tablekeep.operators.joins import anti_join_stored
from tablekeep.plans.rental import views
from tablekeep.plans.rental.catalog_loads import get_films_in_feed
from tablekeep.sources.tables import Tables
from tablekeep.specs import Field, TableSpec
from tablekeep.warehouse import Warehouse

_FEED_FIELDS = (
    Field("feed_id", "bigint"),
    Field("title", "string"),
    Field("description", "string"),
    Field("rental_rate", "decimal(18,2)"),
)
FIRST_OFFER = TableSpec(
    "first_offer", _FEED_FIELDS, ("feed_id",), unique_keys=(("title",),)
)
ORIGINAL_OFFER = TableSpec(
    "original_offer",
    _FEED_FIELDS,
    ("feed_id",),
    unique_keys=(("title",), ("description",)),
)
# Narrow storage types for an offer's numeric columns.
OFFER_NUMBER_TYPES = {
    "release_year": "smallint",
    "rental_duration": "smallint",
    "rental_rate": "decimal(3,2)",
    "length": "tinyint",
    "replacement_cost": "smallint",
}


def _get_unloaded_offers(db: Warehouse, spec: TableSpec) -> DataFrame:
    db.create(spec)
    return anti_join_stored(
        db["film_feed"].select(*spec.columns), db[spec.name], ["feed_id"]
    ).distinct()


def load_first_offers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the first offer per title and every offer with a null title; return the inserted rows."""
    db = Warehouse(spark, output_dir, input_dir)
    with db.transaction():
        offers = _get_unloaded_offers(db, FIRST_OFFER)
        return db.append(
            "first_offer",
            deduplicate_new_rows(offers, db["first_offer"], ["title"], ["feed_id"]),
        ).rows


def load_original_offers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert offers in arrival order, skipping conflicts on title or description; return the inserted rows."""
    db = Warehouse(spark, output_dir, input_dir)
    with db.transaction():
        offers = _get_unloaded_offers(db, ORIGINAL_OFFER)
        accepted = resolve_insert_conflicts(
            offers, ORIGINAL_OFFER.unique_keys, "feed_id", db["original_offer"]
        )
        return db.append(
            "original_offer", offers.join(accepted, "feed_id", "left_semi")
        ).rows


def load_within_numeric_bounds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    types: Mapping[str, str] = OFFER_NUMBER_TYPES,
    strict: bool = False,
) -> DataFrame:
    """Load the offers into `bounded_offer`, casting numeric columns to the given integer and decimal `types`.

    Values are rounded half away from zero. An offer with a value that overflows after rounding is quarantined, or
    fails the load if `strict` is set. Returns each offer's outcome, out-of-range columns and stored values.
    """
    db = Warehouse(spark, output_dir, input_dir)
    feed_spec = db.spec("film_feed")
    if not all(
        name in feed_spec.columns[1:] and is_exact_numeric(data_type)
        for name, data_type in types.items()
    ):
        raise ValueError(
            f"give integer or decimal types for some of {feed_spec.columns[1:]}"
        )
    fields = [
        *(field for field in feed_spec.fields if field.name not in types),
        *(Field(*item) for item in types.items()),
    ]
    spec = replace(
        feed_spec, name="bounded_offer", fields=tuple(fields), primary_key=("feed_id",)
    )
    with db.transaction():
        db.create(spec)
        if db.spec(spec.name).fields != spec.fields:
            raise ValueError(
                f"{spec.name} is already stored as {db.spec(spec.name).ddl}"
            )
        offers = load(db, spec.name, db["film_feed"], strict)
    is_loaded = isnull("reason")
    return offers.select(
        "feed_id",
        when(is_loaded, "loaded").otherwise("out_of_range").alias("outcome"),
        when(~is_loaded, array_join("bad_columns", ",")).alias("bad_columns"),
        *(when(is_loaded, col(name)).alias(name) for name in types),
    )


def offered_films_cast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the title and actor name of each stored cast link for the films in the feed."""
    tables = Tables(spark, input_dir)
    return (
        tables["film_actor"]
        .join(get_films_in_feed(tables).select("film_id", "title"), "film_id")
        .join(views.people_with_role(tables, "actor"), "actor_id")
        .select("title", *views.NAME_COLUMNS)
        .orderBy("title", "last_name", "first_name")
    )


def clear_film_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate the feed after loading, preserving its schema; return the row counts before and after.

    Only offers delivered so far are removed. Later deliveries to the same or another input directory are still read.
    """
    db = Warehouse(spark, output_dir, input_dir)
    count_before = db["film_feed"].agg(count("*").alias("rows_before"))
    with db.transaction():
        db.truncate("film_feed")
    return count_before.withColumn(
        "rows_after", db["film_feed"].agg(count("*")).scalar()
    )
