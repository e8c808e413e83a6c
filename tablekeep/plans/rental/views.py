"""Shared views and column expressions for the rental jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lead

from tablekeep.operators.joins import skew_join, stack
from tablekeep.sources.tables import Tables

# Expected audience age for each film rating.
AUDIENCE_AGES = {"G": "0+", "PG": "10+", "PG-13": "13+", "R": "17+", "NC-17": "18+"}
# Film categories included in reports by default.
TRACKED_CATEGORIES = ("drama", "travel", "documentary")

NAME_COLUMNS = ["first_name", "last_name"]


def people_with_role(tables: Tables, role: str) -> DataFrame:
    """Return people with the given role, renaming `person_id` to the join key used elsewhere, e.g. `actor_id`."""
    return (
        tables["person"]
        .filter(col("role") == role)
        .withColumnRenamed("person_id", f"{role}_id")
    )


def store_address() -> Column:
    return concat_ws(" ", "address", "address2")


def copies(tables: Tables) -> DataFrame:
    return tables["inventory"].select("inventory_id", "film_id", "store_id")


def rented_films(tables: Tables, *film_columns: str, how: str = "inner") -> DataFrame:
    """Return rentals enriched with their inventory item's `film_id` and `store_id` and the given film columns."""
    # Join inventory to film first so the much larger rental table is shuffled only once.
    inventory_films = skew_join(
        copies(tables),
        tables["film"].select("film_id", *film_columns),
        ["film_id"],
        how,
    )
    return tables["rental"].join(inventory_films, "inventory_id", how)


def with_rental_inventory(
    payments: DataFrame, tables: Tables, how: str = "inner", among: Column | None = None
) -> DataFrame:
    """Join payments to rentals and inventory, attributing each payment to the store that owns the inventory item.

    Payments with a null `rental_id` bypass the joins. `among` is an optional filter on the rentals read.
    """
    rentals = tables["rental"].select("rental_id", "rental_date", "inventory_id")
    rentals = rentals if among is None else rentals.filter(among)
    enriched = payments.dropna(subset=["rental_id"]).join(rentals, "rental_id", how)
    enriched = enriched.join(copies(tables), "inventory_id", how)
    return (
        enriched
        if how == "inner"
        else stack([enriched, payments.filter(isnull("rental_id"))])
    )


def paid_per_rental(payments: DataFrame) -> DataFrame:
    """Aggregate payments by `rental_id`. Joining the result to rentals needs no further shuffle and has no hot key."""
    return payments.groupBy("rental_id").agg(
        count("*").alias("payments"),
        F.sum("amount").alias("paid"),
        F.max("payment_date").alias("last_payment_date"),
    )


def appearances(tables: Tables) -> DataFrame:
    """Return actor-film pairs for existing films, with their `release_year`. The result may contain duplicates."""
    film_actors = tables["film_actor"].select("actor_id", "film_id")
    return skew_join(
        film_actors, tables["film"].select("film_id", "release_year"), ["film_id"]
    )


def years_to_next_film() -> Column:
    """Return the number of years until the actor's next release year. Expects one row per actor and release year.

    Each window partition holds only an actor's distinct years, so it stays small regardless of their film count.
    """
    actor_window = Window.partitionBy("actor_id").orderBy("release_year")
    return lead("release_year").over(actor_window) - col("release_year")
