"""The rental data as thirteen normalized tables, for SQL that expects one table per entity and relationship."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, explode

from tablekeep.maintenance import row_counts
from tablekeep.operators.sequences import number_rows
from tablekeep.plans.rental import views
from tablekeep.plans.rental.views import NAME_COLUMNS
from tablekeep.sources.catalog import use_namespace
from tablekeep.sources.schemas import (
    CLUSTERING,
    PARTITIONING,
    REQUIRED_COLUMNS,
    soft_foreign_keys,
)
from tablekeep.sources.tables import Tables
from tablekeep.specs import TableSpec
from tablekeep.warehouse import Warehouse


def build_normalized_tables(tables: Tables) -> dict[str, DataFrame]:
    """Split languages, categories and the three person roles into separate tables; deduplicate junction tables."""
    films = tables["film"]
    cast_groups = tables["film_actor"].groupBy("actor_id", "film_id")
    film_categories = films.select(
        "film_id", explode(array_distinct(array_compact("categories"))).alias("name")
    )
    categories = number_rows(
        film_categories.select("name").distinct(), ["name"], "category_id"
    )
    return {
        "language": films.groupBy("language_id").agg(
            F.min("language_name").alias("name")
        ),
        "category": categories.select("category_id", "name"),
        "film": films.drop("language_name", "categories"),
        "film_category": film_categories.join(categories, "name").select(
            "film_id", "category_id"
        ),
        "actor": views.people_with_role(tables, "actor").select(
            "actor_id", *NAME_COLUMNS, "last_update"
        ),
        "film_actor": cast_groups.agg(F.max("last_update").alias("last_update")),
        "store": tables["store"].select("store_id", "address_id"),
        "staff": views.people_with_role(tables, "staff").select(
            "staff_id", *NAME_COLUMNS, "store_id"
        ),
        "customer": views.people_with_role(tables, "customer").select(
            "customer_id", *NAME_COLUMNS, "email", "address_id", "last_update"
        ),
        **{
            name: tables[name] for name in ("address", "inventory", "rental", "payment")
        },
    }


def _infer_table_spec(name: str, df: DataFrame) -> TableSpec:
    """Infer a table spec, treating `<name>_id` as the primary key and other `*_id` columns as foreign keys.

    A junction table uses its foreign keys as a composite primary key.
    """
    id_columns = [column for column in df.columns if column.endswith("_id")]
    foreign_keys = {
        column: column.removesuffix("_id")
        for column in id_columns
        if column != f"{name}_id"
    }
    primary_key = tuple(
        column for column in id_columns if column not in foreign_keys
    ) or tuple(foreign_keys)
    spec = TableSpec.from_schema(name, df.schema).requiring(
        REQUIRED_COLUMNS.get(name, ("name", *NAME_COLUMNS))
    )
    spec_with_layout = replace(
        spec, partitioning=PARTITIONING.get(name), clustering=CLUSTERING.get(name, ())
    )
    return replace(
        spec_with_layout,
        primary_key=primary_key,
        foreign_keys=soft_foreign_keys(foreign_keys),
    )


def create_rental_schema(
    spark: SparkSession,
    input_dir: str,
    namespace: str = "rental",
    output_dir: str | None = None,
) -> DataFrame:
    """Switch to `namespace`, write the normalized tables with their keys, expose them to SQL, and return row counts."""
    db = Warehouse(spark, use_namespace(spark, namespace, output_dir))
    normalized_tables = build_normalized_tables(Tables(spark, input_dir))
    with db.transaction():
        for name, df in normalized_tables.items():
            db.alter(_infer_table_spec(name, df))
        db.replace_all(normalized_tables)
        db.expose(namespace, normalized_tables)
    return row_counts(db, normalized_tables)


def create_film_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode `special_features` into one row per film and feature, write the table, and return it."""
    db = Warehouse(spark, output_dir, input_dir)
    feature = explode(array_distinct(array_compact("special_features")))
    with db.transaction():
        return db.create_as(
            "film_feature", db["film"].select("film_id", feature.alias("feature"))
        ).rows
