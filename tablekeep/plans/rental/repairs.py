"""One-off data fixes and deletions for the rental tables."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, localtimestamp, upper

from tablekeep.functions.times import Period, instant
from tablekeep.maintenance import apply_delete_plan
from tablekeep.operators.cascade import clear_links, delete_cascade, dependants
from tablekeep.operators.changes import (
    delete_ids,
    delete_where,
    update_matching,
    update_where,
)
from tablekeep.operators.integrity import violates, raise_on_violations
from tablekeep.operators.joins import flag_matching
from tablekeep.plans import RUN_TIME
from tablekeep.plans.rental import rules, views
from tablekeep.plans.rental.quality import find_duplicate_rentals
from tablekeep.plans.rental.reports import REVENUE_SINCE
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.scratch import materialize
from tablekeep.warehouse import Warehouse


def swap_reversed_rental_dates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Swap `rental_date` and `return_date` where the return precedes the rental; return the corrected rows."""
    db = Warehouse(spark, output_dir, input_dir)
    swapped_dates = {
        "rental_date": col("return_date"),
        "return_date": col("rental_date"),
    }
    assignments = swapped_dates | {"last_update": instant(run_time)}
    return db.change(
        "rental",
        partial(
            update_where,
            condition=violates(rules.RETURN_AFTER_START),
            values=assignments,
        ),
    )


def normalise_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = RUN_TIME,
) -> DataFrame:
    """Uppercase known ratings stored in the wrong case, and count the corrected films per rating.

    Counts come from the rows the update wrote. If `run_time` is None, `last_update` uses the current timestamp.
    """
    db = Warehouse(spark, output_dir, input_dir)
    has_wrong_case = violates(rules.KNOWN_RATING) & upper("rating").isin(
        *views.AUDIENCE_AGES
    )
    assignments = {
        "rating": upper("rating"),
        "last_update": instant(run_time) if run_time else localtimestamp(),
    }
    corrected = db.change(
        "film", partial(update_where, condition=has_wrong_case, values=assignments)
    )
    return corrected.groupBy("rating").agg(count("*").alias("films_corrected"))


def backfill_person_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill null `last_update` values in `person` with the run time, and return the table."""
    db = Warehouse(spark, output_dir, input_dir)
    assignments = {"last_update": instant(run_time)}
    db.change(
        "person",
        partial(update_where, condition=isnull("last_update"), values=assignments),
    )
    return db["person"]


def merge_duplicate_rentals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign payments from duplicate rentals to the first occurrence, then delete and return the duplicates.

    The delete sees the reassigned payments; if any still references a duplicate, the whole transaction rolls back.
    """
    db = Warehouse(spark, output_dir, input_dir)
    duplicates = find_duplicate_rentals(db["rental"]).filter(
        "rental_id <> first_rental_id"
    )
    duplicates = materialize(duplicates.select("rental_id", "first_rental_id"))
    assignments = {"rental_id": col("first_rental_id")}
    with db.transaction():
        db.change(
            "payment",
            partial(
                update_matching, news=duplicates, key=["rental_id"], values=assignments
            ),
        )
        raise_on_violations(
            dependants(db["payment"], rules.PAYMENT_RENTAL_FK, duplicates),
            "payments still point at double entries",
        )
        db.change(
            "rental",
            partial(delete_ids, doomed=duplicates, key=["rental_id"]),
            returning=False,
        )
    return duplicates


def void_impossible_rentals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete rentals returned before they began and set their payments' `rental_id` to null; return all payments."""
    db = Warehouse(spark, output_dir, input_dir)
    with db.transaction():
        deleted_rentals = db.change(
            "rental",
            partial(delete_where, condition=violates(rules.RETURN_AFTER_START)),
        )
        db.change(
            "payment",
            partial(clear_links, link=rules.PAYMENT_RENTAL_FK, gone=deleted_rentals),
        )
    return db["payment"]


def retire_old_films(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    released_before: int = 2000,
) -> DataFrame:
    """Delete old films and their cast links, skipping films still in inventory; return each old film's outcome."""
    db = Warehouse(spark, output_dir, input_dir)
    old_films = (
        db["film"]
        .filter(col("release_year") < released_before)
        .select("film_id", "title")
    )
    copy_counts = (
        db["inventory"].groupBy("film_id").agg(count("*").alias("blocking_copies"))
    )
    outcomes = old_films.join(copy_counts, "film_id", "left").withColumn(
        "deleted", isnull("blocking_copies")
    )
    outcomes = materialize(outcomes.fillna(0, ["blocking_copies"]))
    delete_by_film_id = partial(
        delete_ids, doomed=outcomes.filter("deleted"), key=["film_id"]
    )
    db.change_all(
        dict.fromkeys(("film", "film_actor"), delete_by_film_id), returning=False
    )
    return outcomes


def close_idle_stores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    idle_since: date = REVENUE_SINCE,
) -> DataFrame:
    """Delete stores with no rentals since `idle_since`, cascading to their inventory, rentals and payments.

    Returns the number of rows deleted per table.
    """
    db = Warehouse(spark, output_dir, input_dir)
    rented_ids = (
        db.during("rental", "rental_date", Period(first=idle_since))
        .select("inventory_id")
        .distinct()
    )
    active_copies = rented_ids.join(views.copies(db), "inventory_id")
    tables = {spec.name: db[spec.name] for spec in rules.RENTAL_TABLES}
    tables["store"] = materialize(
        flag_matching(db["store"], active_copies, ["store_id"], "trading")
    )
    delete_plan = delete_cascade(tables, rules.RENTAL_TABLES, "store", ~col("trading"))
    counts = [
        (name, delete_plan[name].rows_deleted)
        for name in apply_delete_plan(db, delete_plan)
    ]
    return literal_rows(spark, counts, "table_name string, rows_removed bigint")
