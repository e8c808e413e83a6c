"""Validate incoming rows, write the valid ones and quarantine the rest.

The validation steps share a `reason` column, which stays null until a step rejects the row. Rejected rows
are written with that reason to a separate reject table.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tablekeep.functions.numbers import try_cast_sql
from tablekeep.functions.times import instant
from tablekeep.functions.values import first_matching_condition
from tablekeep.operators.bloom import bloom_prefilter
from tablekeep.operators.changes import (
    conform_to_spec,
    fill_defaults,
    update_matching,
    with_new_ids,
)
from tablekeep.operators.integrity import (
    violates,
    raise_on_violations,
    first_failed_check,
    format_rules,
    range_rules,
    row_rules,
)
from tablekeep.operators.joins import (
    bloom_semi_join,
    anti_join_stored,
    prefilter_rows,
    skew_join,
    stack,
)
from tablekeep.session import run_concurrently
from tablekeep.sources.scratch import materialize
from tablekeep.specs import TableSpec
from tablekeep.threads import get_current_labels
from tablekeep.warehouse import Warehouse

CAST_METADATA_COLUMNS = ("bad_columns", "_fed")


def insert(
    db: Warehouse,
    name: str,
    source_df: DataFrame,
    order_column: str,
    lookups: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Insert rows according to the table spec, generating their ids and quarantining invalid rows.

    `order_column` is an extra column that numbers the source rows. Null or missing columns get their defaults.
    `lookups` maps a foreign key column holding source-system values to a DataFrame with one row per value and its
    `stored_id`. A row is rejected if a value cannot be cast, it violates a constraint or it has no parent row, and
    then, key by key, if an existing or earlier row has the same natural key or unique key. Valid rows get ids above
    all existing ones, in `order_column` order. Returns every source row with its rejection `reason` or its new id.
    Only existing rows that pass a Bloom filter of the source keys are shuffled. A lookup is prefiltered only
    if it is much larger than the batch, because each filter recomputes `source_df`.
    """
    spec, target_df = db.spec(name), db[name]
    generated_columns = [field.name for field in spec.fields if field.generated]
    if (
        len(generated_columns) != 1
        or generated_columns[0] in source_df.columns
        or order_column in spec.columns
    ):
        raise ValueError(
            f"{name} needs one generated column, which the rows must lack, and no column named {order_column}"
        )
    typed_df = fill_defaults(cast_to_schema(source_df, spec), spec, db.run_time)
    rows = _validate_cast_rows(
        conform_to_spec(
            typed_df, spec, db.run_time, keep=[order_column, *CAST_METADATA_COLUMNS]
        ).drop(*generated_columns),
        spec,
    )
    for fk in (fk for fk in spec.foreign_keys if fk.column in source_df.columns):
        if fk.column in (lookups or {}):
            lookup_df = prefilter_rows(lookups[fk.column], fk.column, typed_df)
        else:
            lookup_df = (
                db[fk.parent]
                .select(fk.parent_column, fk.parent_column)
                .toDF(fk.column, "stored_id")
            )
            lookup_df = bloom_prefilter(lookup_df, typed_df, [fk.column])
        rows = skew_join(rows, lookup_df, [fk.column], "left")
        rows = reject_where(
            rows, isnotnull(fk.column) & isnull("stored_id"), f"{fk.column}_unknown"
        )
        rows = rows.withColumn(fk.column, col("stored_id")).drop("stored_id")
    conflict_reasons = {spec.natural_key: "duplicate"} | {
        key: f"{'_'.join(key)}_taken" for key in spec.unique_keys
    }
    for key in filter(None, conflict_reasons):
        hashed_df = materialize(_with_key_hash(rows, key))
        candidates_df = _with_key_hash(bloom_prefilter(target_df, hashed_df, key), key)
        rows = reject_key_conflicts(
            hashed_df, candidates_df, ["_key"], order_column, conflict_reasons[key]
        ).drop("_key")
    rows = materialize(rows)
    new_df = with_new_ids(
        filter_valid_rows(rows).drop(*CAST_METADATA_COLUMNS),
        target_df,
        generated_columns[0],
        [order_column],
    )
    with db.transaction():
        writes = [
            partial(db.append, name, new_df),
            partial(
                set_aside,
                db,
                f"{name}_insert",
                _restore_raw_values(rows),
                [order_column],
            ),
        ]
        run_concurrently(db.spark, writes)
        get_current_labels(db, [spec])
    return stack([new_df, rows.dropna(subset=["reason"]).drop(*CAST_METADATA_COLUMNS)])


def load(
    db: Warehouse, name: str, source_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Append rows whose primary key is not yet in the table. Rows that share a key must be exact duplicates.

    Rows that fail a cast or violate a row-level constraint are quarantined with their raw values, and the rest are
    loaded. With `strict`, any such row raises `IntegrityError` instead and nothing is written. Returns the
    deduplicated source rows, cast to the table's types, with their `reason` and the `bad_columns` that failed to cast.
    """
    spec = db.spec(name)
    key = list(db.spec(name).primary_key)
    if not key:
        raise ValueError(
            f"{name} needs a primary key, by which a row that comes again is known"
        )
    typed_df = cast_to_schema(source_df.dropDuplicates(key), spec)
    rows = materialize(
        _validate_cast_rows(
            conform_to_spec(typed_df, spec, db.run_time, keep=CAST_METADATA_COLUMNS),
            spec,
        )
    )
    if strict:
        raise_on_violations(
            _restore_raw_values(rows).select(*key, "reason").dropna(subset=["reason"]),
            f"rows do not fit {name}",
        )
    new_df = anti_join_stored(filter_valid_rows(rows), db[name], key)
    with db.transaction():
        run_concurrently(
            db.spark,
            [
                partial(db.append, name, new_df),
                partial(set_aside, db, name, _restore_raw_values(rows), key),
            ],
        )
        get_current_labels(db, [spec])
    return rows.drop("_fed")


def update(
    db: Warehouse, name: str, updates_df: DataFrame, stamp: str | None = None
) -> DataFrame:
    """Update rows by primary key with the values in `updates_df`, including nulls. Unmatched updates are ignored.

    An update is 'refused' and quarantined with its `reason` if a value cannot be cast, the result would violate a
    row-level constraint, or it conflicts with another update to the same row. It is 'unchanged' if the row already
    has those values. Only 'updated' rows are modified, and their `stamp` column is set to the run time. Returns the
    current state of each matched row with its `outcome`. A key or foreign key violation fails the whole transaction.
    """
    spec = db.spec(name)
    key = list(db.spec(name).primary_key)
    update_columns = [column for column in updates_df.columns if column not in key]
    if (
        not key
        or not update_columns
        or not {*update_columns, *filter(None, [stamp])} <= set(spec.columns)
    ):
        raise ValueError(
            f"edits need the primary key of {name} and other columns of it, and nothing else"
        )
    value_struct = struct(*update_columns)
    old_values = col("_old")
    deduped_df = updates_df.groupBy(*key).agg(
        F.min(value_struct).alias("_edit"),
        (F.min(value_struct) != F.max(value_struct)).alias("_torn"),
    )
    joined_df = (
        bloom_semi_join(db[name], updates_df, key)
        .withColumn("_old", value_struct)
        .join(deduped_df, key)
    )
    typed_df = cast_to_schema(
        joined_df.withColumns(
            {column: col("_edit")[column] for column in update_columns}
        ),
        spec,
    )
    digest = "sha2(to_json(_edit), 256) AS edit_digest"
    rows = _validate_cast_rows(
        conform_to_spec(
            typed_df,
            spec,
            db.run_time,
            keep=[*CAST_METADATA_COLUMNS, "_old", "_torn", digest],
        ),
        spec,
    )
    outcome = first_matching_condition(
        {
            "refused": isnotnull("reason"),
            "unchanged": value_struct == old_values,
            "updated": lit(True),
        }
    )
    rows = materialize(
        reject_where(rows, col("_torn"), "edits_disagree").withColumn(
            "outcome", outcome
        )
    )
    changes_df = rows.filter("outcome = 'updated'").select(
        *key, value_struct.alias("_new")
    )
    assignments = {column: col("_new")[column] for column in update_columns} | (
        {stamp: instant(db.run_time)} if stamp else {}
    )
    writes = [
        partial(
            db.change,
            name,
            partial(update_matching, news=changes_df, key=key, values=assignments),
        ),
        partial(
            set_aside,
            db,
            f"{name}_update",
            _restore_raw_values(rows).drop("_old", "_torn", "outcome"),
            [*key, "edit_digest"],
        ),
    ]
    with db.transaction():
        updated_df = run_concurrently(db.spark, writes)[0]
    skipped_df = rows.filter("outcome <> 'updated'").withColumns(
        {column: old_values[column] for column in update_columns}
    )
    return stack(
        [
            updated_df.withColumn("outcome", lit("updated")),
            skipped_df.select(*spec.columns, "outcome", "reason"),
        ]
    )


def cast_to_schema(source_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast numeric, date, time and boolean columns to their declared types, so a bad row cannot fail a later cast.

    Integers and decimals are rounded. Out-of-range or malformed values become null and their columns are listed in
    `bad_columns`. `_fed` holds the first range or format rule that the row violates, followed by the raw values
    of all these typed columns.
    """
    cast_rules = range_rules(spec, spec.columns) | format_rules(spec)
    types = {
        field.name: field.type for field in spec.fields if field.name in cast_rules
    }
    rules = {name: cast_rules[name] for name in types if name in source_df.columns}
    bad_columns = array_compact(
        array(*(when(violates(rule), name) for name, rule in rules.items()))
    )
    raw_values = (
        (col(name) if name in rules else lit(None)).cast("string").alias(name)
        for name in types
    )
    raw_struct = struct(
        first_failed_check(rules.values()).alias("_misfit"), *raw_values
    )
    cast_columns = {
        name: expr(try_cast_sql(f"`{name}`", types[name])) for name in rules
    }
    return source_df.withColumns(
        {
            "bad_columns": bad_columns.cast("array<string>"),
            "_fed": raw_struct,
            **cast_columns,
        }
    )


def _validate_cast_rows(typed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply `validate_rows`, giving the first cast failure precedence as the rejection reason."""
    return validate_rows(typed_df, spec).withColumn(
        "reason", coalesce("_fed._misfit", "reason")
    )


def _restore_raw_values(rows: DataFrame) -> DataFrame:
    """Restore the raw source values. They stay strings so the columns can hold any value from a later batch."""
    raw_columns = set(rows.schema["_fed"].dataType.names)
    return rows.withColumns(
        {name: col("_fed")[name] for name in rows.columns if name in raw_columns}
    ).drop("_fed")


def _with_key_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `_key`, a SHA-256 hash of the key, to avoid comparing long strings. It is null if any key column is null."""
    column_hashes = (sha2(col(column).cast("string"), 256) for column in key)
    return rows.withColumn("_key", unhex(sha2(concat(*column_hashes), 256)))


def validate_rows(source_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `reason`, the first not-null, length or check constraint that the row violates."""
    return source_df.withColumn(
        "reason", first_failed_check(row_rules(spec, source_df.columns))
    )


def reject_where(rows: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Reject rows that match `condition`, preserving any earlier rejection reason."""
    return rows.withColumn("reason", coalesce("reason", when(condition, reason)))


def reject_unknown_references(
    rows: DataFrame, parents: DataFrame, column: str
) -> DataFrame:
    """Reject rows as `<column>_unknown` if `column` has no match in `parents`, which must be unique on it."""
    joined_df = skew_join(
        rows, parents.select(column, lit(True).alias("_known")), [column], "left"
    )
    return reject_where(joined_df, isnull("_known"), f"{column}_unknown").drop("_known")


def reject_key_conflicts(
    rows: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    id_column: str,
    reason: str,
) -> DataFrame:
    """Reject rows whose key belongs to another id. Existing rows take precedence, then the lowest non-rejected id.

    If `target_df` has no `id_column`, every key match with it is treated as a conflict rather than a replayed row.
    """
    target_keys_df = target_df.select(
        *key, *{id_column}.intersection(target_df.columns), lit(True).alias("_stored")
    )
    all_keys_df = stack(
        [
            filter_valid_rows(rows).select(
                *key, id_column, lit(False).alias("_stored")
            ),
            target_keys_df,
        ]
    )
    is_stored = col("_stored")
    row_id = col(id_column)
    owner_id = when(bool_or(is_stored), F.min(when(is_stored, row_id))).otherwise(
        F.min(row_id)
    )
    has_conflict = (F.min(row_id) < F.max(row_id)) | count(row_id).between(
        1, count("*") - 1
    )
    conflicts_df = (
        all_keys_df.groupBy(*key)
        .agg(owner_id.alias("_owner"), has_conflict.alias("_contested"))
        .filter("_contested")
    )
    is_duplicate = col("_contested") & ~col("_owner").eqNullSafe(row_id)
    return reject_where(
        skew_join(rows, conflicts_df, key, "left"), is_duplicate, reason
    ).drop("_owner", "_contested")


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(isnull("reason")).drop("reason")


def reject_table_name(name: str) -> str:
    return f"{name}_refused"


def set_aside(
    db: Warehouse, name: str, rows: DataFrame, identity: Sequence[str]
) -> None:
    """Append rejected rows to `<name>_refused`, deduplicated by `identity` within and across batches."""
    rejected_df = rows.dropna(subset=["reason"]).dropDuplicates(list(identity))
    if reject_table_name(name) in db:
        # Struct comparison is null-safe, so rows with a null identity are also quarantined only once.
        join_inputs = (
            df.withColumn("_identity", struct(*identity))
            for df in (rejected_df, db[reject_table_name(name)])
        )
        rejected_df = anti_join_stored(*join_inputs, ["_identity"]).drop("_identity")
    db.append(reject_table_name(name), rejected_df)
