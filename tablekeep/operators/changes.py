"""Inserts, updates and deletes as DataFrame transformations. Writing the result is a separate step."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lit,
    lower,
    struct,
    when,
)

from tablekeep.functions.numbers import assignment_cast_sql
from tablekeep.functions.values import is_true
from tablekeep.operators.integrity import has_null
from tablekeep.operators.joins import (
    flag_matching,
    prefilter_keys,
    lookup_rows,
    bloom_semi_join,
    anti_join,
    anti_join_stored,
    nullable_key_join,
    split_join_candidates,
    stack,
)
from tablekeep.operators.ranking import first_per_key, highest
from tablekeep.operators.sequences import number_rows
from tablekeep.session import run_concurrently
from tablekeep.specs import LOAD_TIME, Field, TableSpec

# Flag columns that mark the rows affected by a delete or update.
REMOVED, CHANGED = "_removed", "_changed"


@dataclass(frozen=True)
class Deletion:
    """A delete result. Each row is in either `kept` or `removed`; `marked` has all rows with a `REMOVED` flag."""

    kept: DataFrame
    removed: DataFrame
    marked: DataFrame

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.kept, self.removed))


@dataclass(frozen=True)
class Update:
    """An update result. `marked` is the full table with a `CHANGED` flag; `columns` lists the assigned columns.

    `met` holds the matched rows with their pre-update values, found without shuffling the other rows.
    """

    marked: DataFrame
    columns: Collection[str]
    met: DataFrame

    @property
    def table(self) -> DataFrame:
        return self.marked.drop(CHANGED)

    @property
    def changed(self) -> DataFrame:
        """The updated rows, with their new values."""
        return self.marked.filter(CHANGED).drop(CHANGED)


# An update or delete that processes each row independently, so it can be applied to any subset of a table.
Change = Callable[[DataFrame], Update | Deletion]


@dataclass(frozen=True)
class LocatedChange:
    """A `change` known to affect only rows in `files`, as long as the table still consists of `paths`."""

    change: Change
    files: Sequence[str]
    paths: Sequence[str]

    def __call__(self, rows: DataFrame) -> Update | Deletion:
        return self.change(rows)


def filter_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    ignore_case: bool = False,
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing`, without deduplicating them.

    Shuffle size scales with `incoming`, regardless of the size of `existing`.
    """
    if not ignore_case:
        return anti_join_stored(incoming, existing, key)
    lowered = {f"_folded_{column}": lower(column) for column in key}
    return anti_join_stored(
        incoming.withColumns(lowered), existing.withColumns(lowered), list(lowered)
    ).drop(*lowered)


def deduplicate_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    nullable: bool = True,
) -> DataFrame:
    """Return the first incoming row by `order_by` for each key not in `existing`. Null keys never conflict.

    Keeping rows with null keys requires another scan of `incoming`, which is skipped if `nullable` is false.
    """
    deduplicated = first_per_key(incoming.filter(~has_null(key)), key, order_by)
    # Non-null keys are unique on both sides, so a plain join cannot be skewed.
    new_rows = deduplicated.join(
        prefilter_keys(existing, incoming, key), list(key), "left_anti"
    )
    return (
        new_rows.unionByName(incoming.filter(has_null(key))) if nullable else new_rows
    )


def with_new_ids(
    rows: DataFrame, existing: DataFrame, column: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive IDs, ordered by `order_by`, to rows without one. Supplied IDs are preserved.

    New IDs start after the maximum value of `column` across `rows` and `existing`.
    """
    has_ids = column in rows.columns
    numbering = partial(
        number_rows,
        rows,
        [asc_nulls_first(column), *order_by] if has_ids else order_by,
        "_place_no",
    )
    numbered, max_id = run_concurrently(
        rows.sparkSession, [numbering, partial(highest, existing, column)]
    )
    if not has_ids:
        return numbered.withColumn(column, col("_place_no") + (max_id or 0)).drop(
            "_place_no"
        )
    max_id = max(
        (value for value in (max_id, highest(numbered, column)) if value is not None),
        default=0,
    )
    return numbered.withColumn(
        column, coalesce(column, col("_place_no") + max_id)
    ).drop("_place_no")


def default_sql(field: Field, run_time: datetime) -> str:
    """Return the SQL expression for a column's default value."""
    return (
        f"TIMESTAMP_NTZ '{run_time.isoformat()}'"
        if field.default == LOAD_TIME
        else field.default or "NULL"
    )


def fill_defaults(rows: DataFrame, spec: TableSpec, run_time: datetime) -> DataFrame:
    """Replace nulls with column defaults, for sources where null means the value was omitted."""
    defaults = {
        field.name: F.expr(default_sql(field, run_time))
        for field in spec.fields
        if field.default
    }
    return rows.withColumns(
        {
            name: coalesce(name, value)
            for name, value in defaults.items()
            if name in rows.columns
        }
    )


def conform_to_spec(
    rows: DataFrame, spec: TableSpec, run_time: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match the table schema, pad fixed-width strings, and drop extras not in `keep`.

    Missing columns get their default or null; explicit nulls are preserved. Strings are never truncated,
    so an overlong value still violates its constraint. Numbers are rounded half away from zero.
    """
    source_types = dict(rows.dtypes)
    select_exprs = []
    for field in spec.fields:
        source_expr = (
            f"`{field.name}`"
            if field.name in source_types
            else default_sql(field, run_time)
        )
        expr = assignment_cast_sql(
            source_expr, source_types.get(field.name, field.type), field.type
        )
        if field.padded:
            expr = f"rpad({expr}, greatest(length({expr}), {field.max_length}))"
        select_exprs.append(f"{expr} AS `{field.name}`")
    return rows.selectExpr(*select_exprs, *keep)


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> Update:
    """Update columns where `condition` is true. The condition and all values are evaluated on the original row."""
    updates = {
        column: when(col(CHANGED), value).otherwise(col(column))
        for column, value in values.items()
    }
    return Update(
        rows.withColumn(CHANGED, condition).withColumns(updates),
        list(values),
        rows.filter(condition),
    )


def update_matching(
    rows: DataFrame, news: DataFrame, key: Sequence[str], values: Mapping[str, Column]
) -> Update:
    """Update the rows whose key is in `news`. `news` must have unique keys, and `values` may reference its columns."""
    unmatched, candidates = split_join_candidates(rows, news, key)
    joined = stack(
        [
            nullable_key_join(candidates, news.withColumn("_matched", lit(True)), key),
            unmatched,
        ]
    )
    marked = update_where(joined, col("_matched"), values).marked.select(
        *rows.columns, CHANGED
    )
    return Update(marked, list(values), bloom_semi_join(rows, news, key))


def delete_where(rows: DataFrame, condition: Column) -> Deletion:
    """Delete rows where `condition` is true. Rows where it is null are kept."""
    is_deleted = is_true(condition)
    return Deletion(
        rows.filter(~is_deleted),
        rows.filter(condition),
        rows.withColumn(REMOVED, is_deleted),
    )


def delete_matching(
    rows: DataFrame,
    doomed: DataFrame,
    key: Sequence[str],
    condition: Column | None = None,
) -> Deletion:
    """Delete rows that satisfy `condition` and whose key is in `doomed`. Rows that cannot match bypass the join."""
    kept, eligible = delete_where(
        rows, ~has_null(key) if condition is None else ~has_null(key) & condition
    )
    unmatched, candidates = split_join_candidates(eligible, doomed.select(*key), key)
    kept = kept.unionByName(unmatched)
    marked = kept.withColumn(REMOVED, lit(False)).unionByName(
        flag_matching(candidates, doomed, key, REMOVED)
    )
    return Deletion(
        kept.unionByName(anti_join(candidates, doomed, key)),
        bloom_semi_join(eligible, doomed, key),
        marked,
    )


def delete_ids(rows: DataFrame, doomed: DataFrame, key: Sequence[str]) -> Deletion:
    """Delete rows whose `key` is in `doomed`. Assumes the key is non-null and has few duplicates."""
    unmatched, candidates = split_join_candidates(rows, doomed.select(*key), key)
    kept = unmatched.unionByName(candidates.join(doomed, list(key), "left_anti"))
    marked = unmatched.withColumn(REMOVED, lit(False)).unionByName(
        flag_matching(candidates, doomed, key, REMOVED)
    )
    return Deletion(kept, lookup_rows(rows, doomed, key), marked)


def merge(existing: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `batch` into `existing`. Non-null keys must be unique within each input.

    Returns every key with its resulting values, its previous values as `old_<column>`, and a `change`
    of 'inserted', 'updated' or 'unchanged'.
    """
    value_columns = [column for column in existing.columns if column not in key]
    old, new = col("_old"), col("_new")
    joined = existing.select(*key, struct(*value_columns).alias("_old")).join(
        batch.select(*key, struct(*value_columns).alias("_new")), list(key), "full"
    )
    return joined.select(
        *key,
        *(old[column].alias(f"old_{column}") for column in value_columns),
        *(coalesce(new, old)[column].alias(column) for column in value_columns),
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
        .alias("change"),
    )
