"""Integrity constraints as Spark jobs. Checks return violations, and `raise_on_violations` turns them into an error.

Nulls follow relational database semantics: they violate only NOT NULL and primary key constraints,
and pass check, unique and foreign key constraints.
"""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)

from tablekeep.functions.numbers import try_cast_sql, is_exact_numeric
from tablekeep.operators.joins import prefilter_keys, anti_join_stored, skew_join
from tablekeep.specs import Check, TableSpec

MAX_ERROR_EXAMPLES = 5
# Types, other than integers and decimals, for which a cast from string can fail.
PARSED_TYPE_PATTERN = re.compile(
    r"date|timestamp(_[nl]tz)?|boolean|float|real|double", re.IGNORECASE
)


class IntegrityError(Exception):
    """Raised when rows violate a constraint, or a change would cause them to."""


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise `IntegrityError`, with a few examples, unless `violations` is empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def violates(check: Check) -> Column:
    """Return a predicate that is true for rows that fail `check`."""
    return expr(f"NOT ({check.condition})")


def row_rules(spec: TableSpec, columns: Collection[str] | None = None) -> list[Check]:
    """Build a table's row-level checks: required columns, maximum lengths and declared check constraints.

    Pass `columns` to skip the rules for other fields, such as an id that has not been generated yet.
    """
    rules = []
    for field in spec.fields:
        if columns is not None and field.name not in columns:
            continue
        if field.required or field.name in spec.primary_key:
            rules.append(Check(f"{field.name}_missing", f"`{field.name}` IS NOT NULL"))
        if field.max_length is not None:
            rules.append(
                Check(
                    f"{field.name}_too_long",
                    f"length(`{field.name}`) <= {field.max_length}",
                )
            )
    return [*rules, *spec.checks]


def range_rules(spec: TableSpec, columns: Collection[str]) -> dict[str, Check]:
    """Build a check for each integer or decimal column in `columns` that incoming values fit the declared type."""
    numeric_fields = (
        field
        for field in spec.fields
        if field.name in columns and is_exact_numeric(field.type)
    )
    can_cast = {
        field.name: f"{try_cast_sql(f'`{field.name}`', field.type)} IS NOT NULL"
        for field in numeric_fields
    }
    return {
        name: Check(f"{name}_out_of_range", f"`{name}` IS NULL OR {can_cast[name]}")
        for name in can_cast
    }


def format_rules(spec: TableSpec) -> dict[str, Check]:
    """Build a check for each date, timestamp, boolean or float column that values can be cast to the declared type."""
    parsed_fields = (
        field for field in spec.fields if PARSED_TYPE_PATTERN.fullmatch(field.type)
    )
    can_cast = {
        field.name: f"try_cast(`{field.name}` AS {field.type}) IS NOT NULL"
        for field in parsed_fields
    }
    return {
        name: Check(f"{name}_unreadable", f"`{name}` IS NULL OR {can_cast[name]}")
        for name in can_cast
    }


def violation_conditions(checks: Iterable[Check]) -> dict[str, Column]:
    """Map each check's name to a predicate that is true for rows that fail it."""
    return {check.name: violates(check) for check in checks}


def first_failed_check(checks: Iterable[Check]) -> Column:
    """Return the name of the first check that a row fails, or null if it passes them all."""
    cases = [f"WHEN NOT ({check.condition}) THEN {check.name!r}" for check in checks]
    return expr(f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS string)")


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per violated rule, with the `rule_name`. All rules are evaluated in a single scan."""
    rule_names = [when(is_violated, name) for name, is_violated in rules.items()]
    invalid_df = df.filter(coalesce(*rule_names).isNotNull())
    return invalid_df.withColumn("rule_name", explode(array(*rule_names))).dropna(
        subset=["rule_name"]
    )


def has_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def repeated_keys(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return duplicate key values with their row count as `holders`. Keys containing a null are ignored."""
    key_counts = (
        df.filter(~has_null(key))
        .groupBy(*key)
        .agg(count("*").alias("holders"), *aggregates)
    )
    return key_counts.filter("holders > 1")


def unique_key_violations(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return all rows with a duplicate key, along with that key's row count (`holders`) and `aggregates`."""
    return skew_join(df, repeated_keys(df, key, *aggregates), key)


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows whose key is duplicated or contains a null."""
    return (
        unique_key_violations(df, key)
        .drop("holders")
        .unionByName(df.filter(has_null(key)))
    )


def key_summary(df: DataFrame, violations: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row breakdown of `row_count` into null keys, distinct keys and surplus duplicate rows.

    The breakdown is derived from the output of `primary_key_violations`, so the table itself is only counted.
    """
    counts = violations.agg(
        count_if(has_null(key)).alias("null_key_rows"),
        count_distinct(*key).alias("repeated_keys"),
        (count_if(~has_null(key)) - count_distinct(*key)).alias("surplus_rows"),
    )
    return counts.withColumn("row_count", df.agg(count("*")).scalar()).selectExpr(
        "row_count",
        "null_key_rows",
        "row_count - null_key_rows - surplus_rows AS distinct_keys",
        "repeated_keys",
        "surplus_rows",
    )


def length_summary(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return one row per string column in `limits` with its non-null count, over-limit count and longest length."""
    summaries = [
        struct(
            lit(column).alias("column_name"),
            lit(limit).alias("max_length"),
            count(column).alias("values_checked"),
            count_if(length(column) > limit).alias("too_long"),
            F.max(length(column)).alias("longest"),
        )
        for column, limit in limits.items()
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def orphans(
    children: DataFrame,
    column: str,
    parents: DataFrame,
    parent_column: str,
    parents_unique: bool = False,
) -> DataFrame:
    """Return child rows whose non-null `column` matches no parent. `parents_unique` skips deduplicating parent keys."""
    parent_keys = parents.select(col(parent_column).alias(column))
    non_null_children = children.dropna(subset=[column])
    return skew_join(
        non_null_children,
        parent_keys if parents_unique else parent_keys.distinct(),
        [column],
        "left_anti",
    )


def missing_parents(
    children: DataFrame, column: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null value of `column` that matches no parent key, with its row count as `orphans`.

    Prefer this when the rows themselves are not needed: aggregating before the join eliminates key skew.
    """
    reference_counts = (
        children.dropna(subset=[column])
        .groupBy(column)
        .agg(count("*").alias("orphans"))
    )
    return reference_counts.join(
        parents.select(col(parent_key).alias(column)), column, "left_anti"
    )


def find_referenced_deleted_keys(
    children: DataFrame,
    column: str,
    parents: DataFrame,
    parent_key: str,
    old_parents: DataFrame,
) -> DataFrame:
    """Return the keys of `old_parents` that are no longer in `parents` but are still referenced by a child.

    Shuffle size scales with `old_parents`, regardless of the size of the parent and child tables.
    """
    old_keys, current_keys = (
        side.select(col(parent_key).alias(column)) for side in (old_parents, parents)
    )
    return skew_join(
        anti_join_stored(old_keys, current_keys, [column]),
        prefilter_keys(children, old_keys, [column]),
        [column],
        "left_semi",
    )
