"""Load the distributor feed into the catalog. Loads are idempotent: each inserts only missing rows.

Each `add_*` function runs one step against an open warehouse and returns the inserted rows. The `load_*`
jobs run a single step standalone. With `avoid_links`, new ids also exceed every id referenced by other
tables, so an orphaned foreign key never resolves to a new row.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, inline, isnull, lit, lower

from tablekeep.functions.times import instant
from tablekeep.functions.values import coalesce_zero
from tablekeep.loading import filter_valid_rows, validate_rows, set_aside
from tablekeep.operators.changes import filter_new_rows, update_matching, with_new_ids
from tablekeep.operators.joins import (
    flag_matching,
    fold_case,
    semi_join,
    resolve_ids,
    skew_join,
    stack,
)
from tablekeep.operators.ranking import latest_per_key, lowest
from tablekeep.plans import RUN_TIME
from tablekeep.plans.rental import views
from tablekeep.plans.rental.rules import KNOWN_RATING
from tablekeep.plans.rental.views import NAME_COLUMNS
from tablekeep.session import run_concurrently
from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import Tables
from tablekeep.specs import Field, TableSpec
from tablekeep.warehouse import Warehouse

CATALOG_LANGUAGE = "English"

VALID_FEED_SPEC = TableSpec(
    "film_feed",
    (
        Field("title", "string", required=True),
        Field("rental_duration", "int", required=True),
        Field("rental_rate", "decimal(18,2)", required=True),
    ),
    checks=(KNOWN_RATING,),
)

# The (table, column) foreign keys that reference each table.
REFERENCING_COLUMNS = {
    "film": [("film_actor", "film_id"), ("inventory", "film_id")],
    "person": [
        ("film_actor", "actor_id"),
        ("rental", "customer_id"),
        ("rental", "staff_id"),
        ("payment", "customer_id"),
        ("payment", "staff_id"),
    ],
    "inventory": [("rental", "inventory_id")],
    "rental": [("payment", "rental_id")],
}


def ids_in_use(tables: Tables, name: str, with_links: bool) -> DataFrame:
    """Return a table's ids, plus the foreign key values that reference it if `with_links` is set."""
    id_columns = [
        (name, f"{name}_id"),
        *(REFERENCING_COLUMNS[name] if with_links else []),
    ]
    return stack(
        tables[table].select(col(column).alias(f"{name}_id"))
        for table, column in id_columns
    )


def get_films_in_feed(tables: Tables) -> DataFrame:
    """Return the stored films whose title exactly matches a title in the feed."""
    return semi_join(tables["film"], tables["film_feed"], ["title"])


def get_feed_cast(tables: Tables) -> DataFrame:
    """Explode the feed's cast lists into one row per entry with its title, dropping entries missing either name."""
    return (
        tables["film_feed"]
        .select("title", inline("actors"))
        .dropna(subset=NAME_COLUMNS)
    )


def with_last_update(db: Warehouse, df: DataFrame) -> DataFrame:
    return df.withColumn("last_update", instant(db.run_time))


def add_films(
    db: Warehouse, avoid_links: bool = False, language: str = CATALOG_LANGUAGE
) -> DataFrame:
    """Insert valid offers with a new title (case-insensitive) and quarantine the invalid ones.

    The language id is looked up from existing films; if no film has that language, nothing is inserted.
    """
    films = db["film"]
    offers = validate_rows(db["film_feed"], VALID_FEED_SPEC)
    language_id = lowest(films.filter(col("language_name") == language), "language_id")
    new_offers = filter_new_rows(
        filter_valid_rows(offers), films, ["title"], ignore_case=True
    )
    new_films = (
        new_offers.dropDuplicates(["feed_id"])
        .withColumns(
            {
                "language_id": lit(language_id).cast("bigint"),
                "language_name": lit(language),
            }
        )
        .dropna(subset=["language_id"])
    )
    new_films = with_last_update(
        db,
        with_new_ids(
            new_films, ids_in_use(db, "film", avoid_links), "film_id", ["feed_id"]
        ),
    )
    with db.transaction():
        run_concurrently(
            db.spark,
            [
                lambda: db.append("film", new_films),
                lambda: set_aside(db, "film", offers, ["feed_id"]),
            ],
        )
    return new_films


def add_actors(db: Warehouse, avoid_links: bool = False) -> DataFrame:
    """Insert each distinct spelling of a feed name that has no case-insensitive match among existing actors."""
    names = get_feed_cast(db).select(*NAME_COLUMNS).distinct()
    new_names = filter_new_rows(
        names, views.people_with_role(db, "actor"), NAME_COLUMNS, ignore_case=True
    )
    new_actors = with_new_ids(
        new_names, ids_in_use(db, "person", avoid_links), "person_id", NAME_COLUMNS
    )
    with db.transaction():
        return db.append(
            "person", with_last_update(db, new_actors).withColumn("role", lit("actor"))
        ).rows


def add_cast_links(db: Warehouse) -> DataFrame:
    """Insert missing film-actor links from the feed, matching titles and names case-insensitively."""
    feed_cast = fold_case(get_feed_cast(db), ["title", *NAME_COLUMNS]).distinct()
    # Filter out unknown titles first to limit join fan-out on names shared by many actors.
    feed_cast = semi_join(feed_cast, fold_case(db["film"], ["title"]), ["title"])
    actors = resolve_ids(
        feed_cast, views.people_with_role(db, "actor"), NAME_COLUMNS, "actor_id"
    )
    links = resolve_ids(actors, db["film"], ["title"], "film_id")
    new_links = filter_new_rows(links, db["film_actor"], ["actor_id", "film_id"])
    with db.transaction():
        return db.append("film_actor", with_last_update(db, new_links)).rows


def add_copies(db: Warehouse, avoid_links: bool = False) -> DataFrame:
    """Add one copy of each film in the feed to the store with the lowest id, unless already stocked there."""
    store_id = lit(lowest(db["store"], "store_id")).cast("bigint")
    store_inventory = db["inventory"].filter(col("store_id") == store_id)
    candidates = (
        get_films_in_feed(db).select("film_id", store_id.alias("store_id")).dropna()
    )
    missing_copies = filter_new_rows(candidates, store_inventory, ["film_id"])
    new_copies = with_new_ids(
        missing_copies,
        ids_in_use(db, "inventory", avoid_links),
        "inventory_id",
        ["film_id"],
    )
    with db.transaction():
        return db.append("inventory", with_last_update(db, new_copies)).rows


def load_films(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    language: str = CATALOG_LANGUAGE,
) -> DataFrame:
    """Insert and return the feed's films whose title is not yet in the catalog."""
    inserted = add_films(
        Warehouse(spark, output_dir, input_dir, run_time), language=language
    )
    return inserted.select(
        "feed_id",
        "film_id",
        "title",
        "release_year",
        "rental_rate",
        "rental_duration",
        "language_id",
        "last_update",
    )


def load_actors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert and return the feed's actors that are not yet in the catalog."""
    inserted = add_actors(Warehouse(spark, output_dir, input_dir, run_time))
    return inserted.select(
        col("person_id").alias("actor_id"), *NAME_COLUMNS, "last_update"
    )


def load_film_actor_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert and return the missing film-actor links, resolved from the feed by title and actor name."""
    return add_cast_links(Warehouse(spark, output_dir, input_dir, run_time))


def load_inventory(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert and return one copy of each film in the feed that the store with the lowest id does not stock."""
    return add_copies(Warehouse(spark, output_dir, input_dir, run_time))


def update_film_terms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update each film's rental rate and duration from its title's latest offer; return old and new values."""
    db = Warehouse(spark, output_dir, input_dir, run_time)
    films = db["film"]
    offers = db["film_feed"].selectExpr(
        "lower(title) AS title",
        "feed_id",
        "rental_rate AS new_rate",
        "rental_duration AS new_duration",
    )
    current_terms = films.selectExpr(
        "film_id",
        "lower(title) AS title",
        "rental_rate AS old_rate",
        "rental_duration AS old_duration",
    )
    changes = materialize(
        skew_join(
            current_terms,
            latest_per_key(offers.dropna(), ["title"], ["feed_id"]),
            ["title"],
        )
        .filter("old_rate <> new_rate OR old_duration <> new_duration")
        .select(
            "film_id", "feed_id", "old_rate", "new_rate", "old_duration", "new_duration"
        )
    )
    assignments = {
        "rental_rate": col("new_rate"),
        "rental_duration": col("new_duration"),
        "last_update": instant(run_time),
    }
    db.change(
        "film",
        partial(update_matching, news=changes, key=["film_id"], values=assignments),
    )
    return with_last_update(db, changes)


def assign_surrogate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each feed title to a film id: existing titles keep theirs, new ones get the next ids in arrival order."""
    tables = Tables(spark, input_dir)
    title_key = lower("title").alias("title_key")
    feed_titles = (
        tables["film_feed"]
        .groupBy(title_key)
        .agg(F.min("feed_id").alias("first_feed_id"))
        .dropna()
    )
    existing_titles = (
        tables["film"].groupBy(title_key).agg(F.min("film_id").alias("film_id"))
    )
    titles = feed_titles.join(existing_titles, "title_key", "left").withColumn(
        "is_new", isnull("film_id")
    )
    return with_new_ids(titles, tables["film"], "film_id", ["first_feed_id"])


def verify_catalog_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the stored films, cast links, copies and actors for each feed title, using exact matches."""
    tables = Tables(spark, input_dir)
    actors = views.people_with_role(tables, "actor")
    links = tables["film_actor"].join(actors, "actor_id", "left_semi")
    film_counts = (
        tables["film"]
        .select("film_id", "title", lit(1).alias("films"))
        .join(
            links.groupBy("film_id").agg(count("*").alias("cast_links")),
            "film_id",
            "left",
        )
        .join(
            tables["inventory"].groupBy("film_id").agg(count("*").alias("copies")),
            "film_id",
            "left",
        )
    )
    actor_counts = flag_matching(
        get_feed_cast(tables).distinct(), actors, NAME_COLUMNS, "found"
    ).selectExpr("title", "1 AS actors_expected", "int(found) AS actors_found")
    feed_titles = tables["film_feed"].selectExpr(
        "title", "title IS NOT NULL AS offered"
    )
    count_columns = ("films", "cast_links", "copies", "actors_expected", "actors_found")
    return (
        stack([feed_titles, film_counts, actor_counts])
        .groupBy("title")
        .agg(
            bool_or("offered").alias("offered"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in count_columns),
        )
        .filter("offered")
        .drop("offered")
    )


def ambiguous_natural_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the titles and person names that resolve to more than one id in a natural key lookup."""
    tables = Tables(spark, input_dir)
    films = tables["film"].selectExpr(
        "'film' AS table_name", "title AS name", "film_id AS id"
    )
    persons = tables["person"].selectExpr(
        "'person' AS table_name",
        "role",
        "last_name AS name",
        "first_name",
        "person_id AS id",
    )
    return (
        stack([films, persons])
        .groupBy("table_name", "role", "name", "first_name")
        .agg(
            count("*").alias("holders"),
            F.min("id").alias("lowest_id"),
            F.max("id").alias("highest_id"),
        )
        .groupBy(
            "table_name",
            "role",
            lower("name").alias("name_key"),
            lower("first_name").alias("first_name_key"),
        )
        .agg(
            F.sum("holders").alias("holders"),
            count("*").alias("spellings"),
            F.min("lowest_id").alias("lowest_id"),
            F.max("highest_id").alias("highest_id"),
        )
        .filter("holders > 1")
    )
