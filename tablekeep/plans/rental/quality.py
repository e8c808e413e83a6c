"""Data-quality reports on the rental tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tablekeep.functions.values import coalesce_zero
from tablekeep.maintenance import add_check
from tablekeep.operators import integrity
from tablekeep.operators.integrity import IntegrityError
from tablekeep.operators.joins import stack
from tablekeep.plans.rental import views
from tablekeep.plans.rental.rules import RENTAL_TABLES
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.tables import Tables
from tablekeep.warehouse import Warehouse

# The person roles that each table references.
REFERENCED_ROLES = {
    "film_actor": ("actor",),
    "rental": ("customer", "staff"),
    "payment": ("customer", "staff"),
}


def repeated_cast_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cast links that violate a primary key on (actor_id, film_id)."""
    return integrity.primary_key_violations(
        Tables(spark, input_dir)["film_actor"], ["actor_id", "film_id"]
    )


def find_duplicate_rentals(rentals: DataFrame) -> DataFrame:
    """Return rentals that share an inventory item, customer and timestamp, with each group's `first_rental_id`."""
    natural_key = ["inventory_id", "customer_id", "rental_date"]
    first_rental_id = F.min("rental_id").alias("first_rental_id")
    return integrity.unique_key_violations(
        rentals.select("rental_id", *natural_key), natural_key, first_rental_id
    )


def rentals_entered_twice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rentals duplicated under different ids, including the first occurrence."""
    return find_duplicate_rentals(Tables(spark, input_dir)["rental"])


def rental_rule_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one record per row and violated check constraint across the rental tables."""
    tables = Tables(spark, input_dir)
    reports = []
    for spec in filter(lambda spec: spec.checks, RENTAL_TABLES):
        violations = integrity.rule_violations(
            tables[spec.name], integrity.violation_conditions(spec.checks)
        )
        row_id = col(spec.primary_key[0]).alias("row_id")
        reports.append(
            violations.select(lit(spec.name).alias("table_name"), row_id, "rule_name")
        )
    return stack(reports)


def unknown_persons(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each foreign key to `person`, count the rows and distinct ids that match no person in the expected role."""
    tables = Tables(spark, input_dir)

    def count_orphans(table: str, role: str) -> DataFrame:
        column = f"{role}_id"
        return integrity.missing_parents(
            tables[table], column, views.people_with_role(tables, role), column
        ).agg(
            lit(f"{table}.{column}").alias("link"),
            coalesce_zero(F.sum("orphans")).alias("orphans"),
            count("*").alias("missing_ids"),
        )

    return stack(
        count_orphans(table, role)
        for table, roles in REFERENCED_ROLES.items()
        for role in roles
    )


def add_rental_checks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add each check constraint that existing rows satisfy, enforcing it on later writes; report which were added."""
    db = Warehouse(spark, output_dir, input_dir)
    outcomes = []
    for spec in RENTAL_TABLES:
        for check in spec.checks:
            try:
                add_check(db, spec.name, check)
                outcomes.append((spec.name, check.name, True))
            except IntegrityError:
                outcomes.append((spec.name, check.name, False))
    return literal_rows(
        spark, outcomes, "table_name string, rule_name string, attached boolean"
    )
