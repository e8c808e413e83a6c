"""Data quality checks that report raw rows violating the target tables' constraints.

With `strict`, a check raises `IntegrityError` on any violation, so that it can gate a load.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    inline,
    isnull,
    length,
    lit,
    when,
)

from tablekeep.operators import integrity
from tablekeep.operators.integrity import (
    violation_conditions,
    violates,
    rule_violations,
    raise_on_violations,
)
from tablekeep.operators.joins import stack
from tablekeep.plans.rental.rules import RENTAL_TABLES
from tablekeep.plans.social import schema
from tablekeep.plans.social.raw import (
    RAW_TABLE_SPECS,
    ROW_ID_COLUMNS,
    is_kind,
    explode_media,
)
from tablekeep.session import run_concurrently
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.tables import Tables
from tablekeep.specs import Check, TableSpec
from tablekeep.warehouse import Warehouse

# Maps each conditionally required action column to the action kinds that require it.
REQUIRED_BY_KIND = {
    "post_id": ("post_reaction", "share"),
    "comment_id": ("comment_reaction",),
    "reaction": ("post_reaction", "comment_reaction"),
    "followed_username": ("follow",),
    "status": ("follow",),
}

# Maps each target of the minimum-date constraint to its raw table and row filter.
DATE_CHECK_TARGETS = {
    "comment": ("post_comment", "true"),
    "share": ("user_action", "kind = 'share'"),
    "follow": ("user_action", "kind = 'follow'"),
}


def _enforce_if_strict(violations: DataFrame, strict: bool, message: str) -> DataFrame:
    if strict:
        raise_on_violations(violations, message)
    return violations


def _find_violating_rows(
    rows: DataFrame, table: str, rules: Mapping[str, Column]
) -> DataFrame:
    violations = rule_violations(rows, rules)
    return violations.select(
        lit(table).alias("table_name"),
        col(ROW_ID_COLUMNS[table]).alias("row_id"),
        "rule_name",
    )


def check_not_null(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Return NOT NULL violations by raw row and required column, before defaults are applied."""
    raw = Tables(spark, input_dir)

    def get_required_columns(spec: TableSpec) -> list[str]:
        return [
            field.name
            for field in spec.fields
            if field.required and field.name not in spec.primary_key
        ]

    def build_null_rules(columns: list[str]) -> dict[str, Column]:
        return {column: isnull(column) for column in columns}

    media_columns = [
        column
        for column in get_required_columns(schema.POST_MEDIA)
        if column != "post_id"
    ]
    rules = {
        "user_account": build_null_rules(get_required_columns(schema.USER_ACCOUNT)),
        "post": build_null_rules(get_required_columns(schema.POST))
        | {
            column: exists(f"media.{column}", lambda value: value.isNull())
            for column in media_columns
        },
        "post_comment": build_null_rules(get_required_columns(schema.COMMENT)),
        "user_action": build_null_rules(["username", "created_at"])
        | {
            column: is_kind(*kinds) & isnull(column)
            for column, kinds in REQUIRED_BY_KIND.items()
        },
    }
    violations = stack(
        _find_violating_rows(raw[table], table, table_rules)
        for table, table_rules in rules.items()
    )
    return _enforce_if_strict(
        violations.withColumnRenamed("rule_name", "column_name").distinct(),
        strict,
        "required values are missing",
    )


def check_row_rules(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Return check constraint violations by raw row: minimum dates, allowed values, media sizes and blank text."""
    raw = Tables(spark, input_dir)
    # Raw actions reference a reaction by name, whereas the target table stores its ID.
    checks_by_kind = {
        spec.name: spec.checks
        for spec in (schema.COMMENT_REACTION, schema.FOLLOW, schema.SHARE)
    }
    checks_by_kind["post_reaction"] = (
        Check.one_of("reaction_type", "reaction", schema.REACTION_TYPES),
    )
    action_rules = {
        check.name: is_kind(kind) & violates(check)
        for kind, checks in checks_by_kind.items()
        for check in checks
    }
    violations = stack(
        [
            _find_violating_rows(
                raw["post"], "post", violation_conditions(schema.POST.checks)
            ),
            _find_violating_rows(
                explode_media(raw["post"]),
                "post",
                violation_conditions(schema.POST_MEDIA.checks),
            ),
            _find_violating_rows(
                raw["post_comment"],
                "post_comment",
                violation_conditions(schema.COMMENT.checks),
            ),
            _find_violating_rows(raw["user_action"], "user_action", action_rules),
        ]
    )
    return _enforce_if_strict(
        violations.select("rule_name", "row_id").distinct(), strict, "rows break checks"
    )


def check_primary_keys(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count nulls and duplicates for each primary key and write the violating rows to `<key>_key_violations`."""
    db = Warehouse(spark, output_dir, input_dir)
    action_keys = {
        "post_reaction": ["post_id", "username"],
        "comment_reaction": ["comment_id", "username"],
        "follow": ["username", "followed_username"],
    }
    key_checks = {
        table: (db[table], [ROW_ID_COLUMNS[table]])
        for table in ("user_account", "post", "post_comment")
    }
    key_checks["film_actor"] = (db["film_actor"], ["actor_id", "film_id"])
    key_checks |= {
        kind: (db["user_action"].filter(is_kind(kind)), key)
        for kind, key in action_keys.items()
    }

    def check_key(name: str, df: DataFrame, key: list[str]) -> DataFrame:
        violations = db.create_as(
            f"{name}_key_violations", integrity.primary_key_violations(df, key)
        ).rows
        return integrity.key_summary(df, violations, key).select(
            lit(name).alias("key_name"), "*"
        )

    with db.transaction():
        summary = stack(
            run_concurrently(
                spark,
                [partial(check_key, name, *args) for name, args in key_checks.items()],
            )
        )
    _enforce_if_strict(
        summary.filter("distinct_keys < row_count"),
        strict,
        "primary keys are null or repeated",
    )
    return summary


def check_unique_keys(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Return accounts with a duplicate username or email, and duplicate shares of a post by the same user."""
    raw = Tables(spark, input_dir)
    accounts = raw["user_account"].withColumnRenamed("user_id", "row_id")
    shares = (
        raw["user_action"]
        .filter(is_kind("share"))
        .withColumnRenamed("action_id", "row_id")
    )

    def find_duplicates(name: str, df: DataFrame, *key: str) -> DataFrame:
        row_keys = df.select("row_id", *key).distinct()
        violations = integrity.unique_key_violations(
            row_keys, key, F.min("row_id").alias("first_row_id")
        )
        return violations.select(
            lit(name).alias("key_name"), "row_id", "holders", "first_row_id"
        )

    duplicates = [
        find_duplicates("username", accounts, "username"),
        find_duplicates("email", accounts, "email"),
        find_duplicates("share", shares, "post_id", "username"),
    ]
    return _enforce_if_strict(stack(duplicates), strict, "unique keys are repeated")


def check_type_bounds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check strings against their maximum lengths and write the violating rows to `<table>_length_violations`.

    Coordinates and media sizes that are out of range for their declared types are written to `post_range_violations`.
    """
    db = Warehouse(spark, output_dir, input_dir)
    accounts, posts = db["user_account"], db["post"]

    def get_max_lengths(*specs: TableSpec) -> dict[str, int]:
        return {
            field.name: field.max_length
            for spec in specs
            for field in spec.fields
            if field.max_length
        }

    # Maps each raw table to its flattened DataFrames and their maximum column lengths.
    length_checks = {
        "user_account": [
            (
                accounts.select("*", "settings.*"),
                get_max_lengths(schema.USER_ACCOUNT, schema.USER_SETTINGS),
            )
        ],
        "post": [
            (
                posts.select("*", "place.*"),
                get_max_lengths(schema.POST, schema.LOCATION),
            ),
            (
                posts.select("*", explode("hashtags").alias("tag_text")),
                get_max_lengths(schema.HASHTAG),
            ),
            (posts.select("*", inline("media")), get_max_lengths(schema.POST_MEDIA)),
        ],
        "user_action": [
            (db["user_action"], get_max_lengths(schema.FOLLOW, schema.SHARE))
        ],
    }

    def find_length_violations(table: str) -> DataFrame:
        violation_dfs = (
            rule_violations(
                df,
                {
                    f"{column}_too_long": length(column) > limit
                    for column, limit in limits.items()
                },
            )
            for df, limits in length_checks[table]
        )
        return stack(violation_dfs).select(*db[table].columns, "rule_name")

    def find_range_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
        rules = violation_conditions(integrity.range_rules(spec, df.columns).values())
        return rule_violations(df, rules).select(*posts.columns, "rule_name")

    locations = posts.select("*", "place.*")
    media = posts.select("*", inline("media"))
    range_violations = stack(
        [
            find_range_violations(locations, schema.LOCATION),
            find_range_violations(media, schema.POST_MEDIA),
        ]
    )
    length_violations = {
        f"{table}_length_violations": find_length_violations(table)
        for table in length_checks
    }
    db.create_all(length_violations | {"post_range_violations": range_violations})
    _enforce_if_strict(
        db["post_range_violations"].select("post_id", "rule_name"),
        strict,
        "numbers are out of range",
    )
    summary = stack(
        integrity.length_summary(df, limits).select(lit(table).alias("table_name"), "*")
        for table, table_checks in length_checks.items()
        for df, limits in table_checks
    ).replace("tag_text", "hashtags", "column_name")
    _enforce_if_strict(summary.filter("too_long > 0"), strict, "values are too long")
    return summary


def check_foreign_keys(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Return orphaned rows in the raw social and rental tables, whose foreign keys have no matching parent."""
    raw = Tables(spark, input_dir)
    orphans = stack(
        integrity.orphans(
            raw[spec.name], fk.column, raw[fk.parent], fk.parent_column, parents_unique
        ).select(
            lit(f"{spec.name}.{fk.column}").alias("link"),
            col(spec.primary_key[0]).alias("row_id"),
            col(fk.column).cast("string").alias("missing_value"),
        )
        for specs, parents_unique in ((RAW_TABLE_SPECS, False), (RENTAL_TABLES, True))
        for spec in specs
        for fk in spec.foreign_keys
    )
    return _enforce_if_strict(
        orphans.distinct(), strict, "rows point at missing parents"
    )


def add_date_constraints(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the minimum-date constraint on comments, shares and follows, and add it where all rows pass.

    Added constraints are persisted in the output directory and enforced on all subsequent writes to it.
    """
    db = Warehouse(spark, output_dir, input_dir)
    results = []
    with db.transaction():
        for target, (table, row_filter) in DATE_CHECK_TARGETS.items():
            rule = schema.date_check(target)
            violation_id = when(violates(rule), col(ROW_ID_COLUMNS[table]))
            stats = (
                db[table]
                .filter(row_filter)
                .agg(count("*"), count(violation_id), F.min(violation_id))
            )
            row_count, violation_count, first_violation_id = stats.first()
            if not violation_count:
                db.alter(
                    db.spec(table).with_check(
                        Check(rule.name, f"NOT ({row_filter}) OR {rule.condition}")
                    )
                )
            results.append(
                (
                    target,
                    row_count,
                    violation_count,
                    first_violation_id,
                    not violation_count,
                )
            )
    result_schema = "target string, rows_checked bigint, violations bigint, first_violation_id bigint, attached boolean"
    return literal_rows(spark, results, result_schema)
