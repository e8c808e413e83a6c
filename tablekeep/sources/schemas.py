"""Explicit schemas and constraints for the input tables, so that no job relies on schema inference."""

from dataclasses import replace

from pyspark.sql.types import StructType

from tablekeep.specs import ForeignKey, OnDelete, TableSpec

# Film columns shared by the catalog and the distributor feed.
FILM_TERMS_DDL = (
    "rental_duration int, rental_rate decimal(18,2), length int, replacement_cost decimal(18,2), "
    "rating string, special_features array<string>"
)

INPUT_SCHEMAS = {
    "film": (
        "film_id bigint, title string, description string, release_year int, language_id bigint, "
        f"language_name string, {FILM_TERMS_DDL}, categories array<string>, last_update timestamp_ntz"
    ),
    "person": (
        "person_id bigint, role string, first_name string, last_name string, email string, "
        "address_id bigint, store_id bigint, last_update timestamp_ntz"
    ),
    "film_actor": "actor_id bigint, film_id bigint, last_update timestamp_ntz",
    "store": "store_id bigint, address_id bigint, address string, address2 string",
    "address": "address_id bigint, address string, address2 string",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz",
    "rental": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz"
    ),
    "payment": (
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(18,2), "
        "payment_date timestamp_ntz"
    ),
    "film_feed": (
        f"feed_id bigint, title string, description string, release_year int, {FILM_TERMS_DDL}, "
        "actors array<struct<first_name: string, last_name: string>>"
    ),
    "user_account": (
        "user_id bigint, username string, email string, password_hash string, full_name string, "
        "date_of_birth date, status string, created_at timestamp_ntz, "
        "settings struct<language_code: string, timezone: string, is_private: boolean, allow_tagging: boolean>"
    ),
    "post": (
        "post_id bigint, user_id bigint, content string, visibility string, created_at timestamp_ntz, "
        "place struct<latitude: decimal(9,6), longitude: decimal(9,6), city: string, country: string>, "
        "hashtags array<string>, "
        "media array<struct<media_url: string, media_type: string, width: int, height: int>>"
    ),
    "post_comment": (
        "comment_id bigint, post_id bigint, user_id bigint, content string, parent_comment_id bigint, "
        "created_at timestamp_ntz"
    ),
    "user_action": (
        "action_id bigint, kind string, username string, post_id bigint, comment_id bigint, "
        "followed_username string, reaction string, status string, message string, created_at timestamp_ntz"
    ),
}
# A subsequent batch of social data. Its comments and actions share one table, with `kind` as the discriminator.
INPUT_SCHEMAS |= {
    "next_user_account": INPUT_SCHEMAS["user_account"],
    "next_post": INPUT_SCHEMAS["post"],
    "next_activity": (
        f"{INPUT_SCHEMAS['user_action'].replace('action_id', 'activity_id')}, "
        "user_id bigint, content string, parent_comment_id bigint"
    ),
}

# NOT NULL columns of the rental tables, in addition to the primary key `<table>_id` where there is one.
REQUIRED_COLUMNS = {
    "film": (
        "title",
        "language_id",
        "language_name",
        "rental_duration",
        "rental_rate",
        "last_update",
    ),
    "person": ("role", "first_name", "last_name"),
    "film_actor": ("actor_id", "film_id", "last_update"),
    "store": ("address_id", "address"),
    "address": ("address",),
    "inventory": ("film_id", "store_id", "last_update"),
    "rental": ("rental_date", "inventory_id", "customer_id", "staff_id", "last_update"),
    "payment": ("customer_id", "staff_id", "amount", "payment_date"),
}
# Foreign key columns of the rental tables, mapped to their parent tables.
FOREIGN_KEY_PARENTS = {
    "film_actor": {"film_id": "film", "actor_id": "person"},
    "inventory": {"film_id": "film", "store_id": "store"},
    "rental": {
        "inventory_id": "inventory",
        "customer_id": "person",
        "staff_id": "person",
    },
    "payment": {"rental_id": "rental", "customer_id": "person", "staff_id": "person"},
}
# Partitioning for the most frequently modified tables, chosen to co-locate the rows affected by a change.
PARTITIONING = {
    "person": ("kind", "role"),
    "rental": ("year", "year(rental_date)"),
    "payment": ("year", "year(payment_date)"),
}
# Clustering columns for tables that are queried by both ID and time.
CLUSTERING = {
    "rental": ("rental_id", "rental_date"),
    "payment": ("payment_id", "payment_date"),
}


def input_spec(name: str) -> TableSpec:
    """Build the spec for an input table. The feed and the social tables are raw data and have no constraints."""
    spec = TableSpec.from_schema(name, StructType.fromDDL(INPUT_SCHEMAS[name]))
    if name not in REQUIRED_COLUMNS:
        return spec
    primary_key = tuple(column for column in spec.columns if column == f"{name}_id")
    spec_with_keys = replace(
        spec,
        primary_key=primary_key,
        foreign_keys=soft_foreign_keys(FOREIGN_KEY_PARENTS.get(name, {})),
    )
    spec_with_layout = replace(
        spec_with_keys,
        partitioning=PARTITIONING.get(name),
        clustering=CLUSTERING.get(name, ()),
    )
    return spec_with_layout.requiring(REQUIRED_COLUMNS[name])


def soft_foreign_keys(parents: dict[str, str]) -> tuple[ForeignKey, ...]:
    """Build foreign keys to each parent's ID that are enforced only on new rows. Existing rows may be orphaned."""
    return tuple(
        ForeignKey(column, parent, f"{parent}_id", OnDelete.DANGLE)
        for column, parent in parents.items()
    )
