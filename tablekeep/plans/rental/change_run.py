"""The catalog change pipeline: seven restartable steps, from loading the feed to purging the trial rentals."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from enum import IntEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablekeep.operators.integrity import IntegrityError
from tablekeep.operators.joins import count_rows_by_name, bloom_semi_join
from tablekeep.plans import RUN_TIME
from tablekeep.plans.rental.catalog_loads import (
    add_actors,
    add_cast_links,
    add_copies,
    add_films,
)
from tablekeep.plans.rental.trial_bookings import (
    TEST_RENTER,
    add_trial_rentals,
    remove_trial_rentals,
    rename_most_active,
)
from tablekeep.runs import Run
from tablekeep.session import run_concurrently
from tablekeep.sources.literals import literal_rows
from tablekeep.warehouse import Warehouse

ROW_KEYS = {
    "film": ["film_id"],
    "person": ["person_id"],
    "film_actor": ["actor_id", "film_id"],
    "inventory": ["inventory_id"],
    "rental": ["rental_id"],
    "payment": ["payment_id"],
}


class ChangeType(IntEnum):
    """The type of a change; its value is the row count delta per changed row."""

    INSERT = 1
    UPDATE = 0
    DELETE = -1


@dataclass(frozen=True)
class Step:
    """A pipeline step. `apply` performs the change and returns the changed rows keyed by table name."""

    effect: ChangeType
    apply: Callable[[Warehouse], dict[str, DataFrame]]


STEPS = (
    Step(ChangeType.INSERT, lambda db: {"film": add_films(db, avoid_links=True)}),
    Step(ChangeType.INSERT, lambda db: {"person": add_actors(db, avoid_links=True)}),
    Step(ChangeType.INSERT, lambda db: {"film_actor": add_cast_links(db)}),
    Step(ChangeType.INSERT, lambda db: {"inventory": add_copies(db, avoid_links=True)}),
    Step(ChangeType.UPDATE, lambda db: {"person": rename_most_active(db, TEST_RENTER)}),
    Step(ChangeType.INSERT, lambda db: add_trial_rentals(db, TEST_RENTER)),
    Step(ChangeType.DELETE, remove_trial_rentals),
)


def _verify_table_changes(
    db: Warehouse,
    name: str,
    effect: ChangeType,
    before: DataFrame,
    older: set[str],
    changed: DataFrame,
) -> tuple[str, int, int]:
    """Reconcile a table with a step's reported changes; return its name, changed row count and total row count.

    The lookup of changed rows skips the `older` writes, which are only counted from their Parquet footers.
    """
    written = db.read(
        name, [path for path in db.paths(name) if db.write_of(path) not in older]
    )
    found = bloom_semi_join(written, changed, ROW_KEYS[name])
    counts = count_rows_by_name(
        {"before": before, "changed": changed, "after": db[name], "found": found}
    )
    rows_before, rows_changed, rows_after, rows_found = counts.first()
    expected = (
        rows_before + effect * rows_changed,
        0 if effect is ChangeType.DELETE else rows_changed,
    )
    if (rows_after, rows_found) != expected:
        raise IntegrityError(
            f"{name} reads back as {rows_after} rows with {rows_found} changed, not {expected}"
        )
    return name, rows_changed, rows_after


def _run_step(db: Warehouse, step: Step) -> list[tuple[str, int, int]]:
    before = {name: db[name] for name in ROW_KEYS}
    prior_writes = {write for name in db.manifest.folders for write in db.parts(name)}
    changed = step.apply(db)
    checks = [
        partial(
            _verify_table_changes,
            db,
            name,
            step.effect,
            before[name],
            prior_writes,
            changed[name],
        )
        for name in changed
    ]
    return run_concurrently(db.spark, [db.verify, *checks])[1:]


def run_catalog_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = RUN_TIME,
) -> DataFrame:
    """Load films, actors, cast and inventory, set up a test customer, then insert and purge trial rentals.

    Each step is verified by reading it back, then committed atomically with its result. A rerun with the
    same directories skips completed steps if `run_time` is unchanged, or if it is None and the last run
    is incomplete. Returns the changed and total row counts per step and table.
    """
    db = Warehouse(spark, output_dir, input_dir)
    run = Run(db, f"catalog changes from {db.manifest.source}", run_time)
    summary = []
    for step_no, step in enumerate(STEPS, start=1):
        table_counts = run.step(
            f"step {step_no}", partial(_run_step, db, step), last=step_no == len(STEPS)
        )
        summary += [(step_no, *row) for row in table_counts]
    return literal_rows(
        spark,
        summary,
        "step_no int, table_name string, rows_changed bigint, rows_after bigint",
    )
