"""Inserts, merges and full-table updates on the raw social tables."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    expr,
    isnull,
    lit,
)

from tablekeep.functions.times import instant
from tablekeep.functions.values import coalesce_zero
from tablekeep.loading import reject_unknown_references, validate_rows
from tablekeep.maintenance import AUDIT_FIELD, add_column
from tablekeep.operators.changes import delete_ids, fill_defaults, merge, update_where
from tablekeep.operators.conflicts import resolve_insert_conflicts, with_blockers
from tablekeep.operators.joins import stack
from tablekeep.operators.ranking import first_per_key, latest_per_key
from tablekeep.plans import RUN_TIME
from tablekeep.plans.social import schema
from tablekeep.plans.social.raw import (
    ROW_ID_COLUMNS,
    explode_hashtags,
    is_kind,
    distinct_ids,
    explode_media,
)
from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import Tables
from tablekeep.warehouse import Warehouse

FOLLOW_BATCH_FROM = date(2020, 1, 1)


def publish_posts_atomically(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write each post atomically with its media and hashtags, skipping all of them if any fails validation.

    Returns every post with its first failed step or, on success, the number of rows written.
    """
    db = Warehouse(spark, output_dir, run_time=run_time)
    raw = Tables(spark, input_dir)
    posts = fill_defaults(raw["post"], schema.POST, run_time)
    steps = {
        "post": reject_unknown_references(
            validate_rows(posts, schema.POST),
            distinct_ids(raw, "user_account"),
            "user_id",
        ),
        "media": validate_rows(explode_media(posts), schema.POST_MEDIA),
        "hashtag": validate_rows(explode_hashtags(posts), schema.HASHTAG),
    }
    violations = stack(
        df.select(
            "post_id",
            "reason",
            lit(step_no).alias("step_no"),
            lit(step).alias("failed_step"),
        ).dropna()
        for step_no, (step, df) in enumerate(steps.items())
    )
    failed_posts = materialize(first_per_key(violations, ["post_id"], ["step_no"]))
    valid_posts = materialize(
        posts.dropDuplicates(["post_id"]).join(failed_posts, "post_id", "left_anti")
    )
    # Deduplicate within each post's arrays to avoid a shuffle.
    unique_media = expr(
        "filter(media, (entry, i) -> array_position(media.media_url, entry.media_url) = i + 1)"
    )
    valid_posts = valid_posts.withColumns(
        {"media": unique_media, "hashtags": array_distinct("hashtags")}
    )
    output_tables = {
        "published_post": valid_posts.drop("media", "hashtags"),
        "published_media": explode_media(valid_posts),
        "published_hashtag": explode_hashtags(valid_posts),
    }
    db.create_all(output_tables)
    row_count = (
        1 + coalesce_zero(array_size("media")) + coalesce_zero(array_size("hashtags"))
    )
    return stack(
        [valid_posts.select("post_id", row_count.alias("size")), failed_posts]
    ).select(
        "post_id",
        isnull("failed_step").alias("committed"),
        "failed_step",
        coalesce_zero("size").cast("bigint").alias("rows_written"),
    )


def insert_accounts_any_conflict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert sign-ups in id order, skipping any whose username or email conflicts with an inserted account.

    Returns every id with an `inserted` flag and, for skipped rows, the first conflicting account.
    """
    db = Warehouse(spark, output_dir)
    signups = Tables(spark, input_dir)["user_account"]
    keys = schema.USER_ACCOUNT.unique_keys
    accepted = resolve_insert_conflicts(signups, keys, "user_id")
    with db.transaction():
        db.create_as(
            "inserted_account",
            signups.dropDuplicates(["user_id"]).join(accepted, "user_id", "left_semi"),
        )
    outcome = with_blockers(
        signups.select(*accepted.columns).distinct(), accepted, keys, "user_id"
    )
    return outcome.select(
        "user_id", isnull("blocked_by").alias("inserted"), "blocked_by"
    )


def upsert_follow_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_from: date = FOLLOW_BATCH_FROM,
) -> DataFrame:
    """Upsert each user pair's latest follow status since `batch_from` into `follow_status`.

    If the table does not exist in the output directory, it is first initialized from earlier follows.
    Returns every pair with its old status, new status and change type.
    """
    db = Warehouse(spark, output_dir, input_dir)
    merge_key = ["username", "followed_username"]
    follows = db["user_action"].filter(
        is_kind("follow") & col("status").isin(*schema.FOLLOW_STATUSES)
    )
    follows = follows.select(*merge_key, "status", "created_at", "action_id").dropna()
    in_batch = col("created_at") >= instant(batch_from)

    def get_latest_status(df: DataFrame) -> DataFrame:
        return latest_per_key(df, merge_key, ["created_at", "action_id"]).select(
            *merge_key, "status"
        )

    if "follow_status" not in db:
        with db.transaction():
            db.create_as("follow_status", get_latest_status(follows.filter(~in_batch)))
    merged = materialize(
        merge(
            db["follow_status"], get_latest_status(follows.filter(in_batch)), merge_key
        )
    )
    with db.transaction():
        delete_outdated = partial(
            delete_ids, doomed=merged.filter("change = 'updated'"), key=merge_key
        )
        db.change("follow_status", delete_outdated, returning=False)
        db.append("follow_status", merged.filter("change <> 'unchanged'"))
    return merged


def backfill_created_at(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill null `created_at` values with the run time; return all actions with a `filled` flag."""
    db = Warehouse(spark, output_dir, input_dir, run_time)
    backfill = partial(
        update_where,
        condition=isnull("created_at"),
        values={"created_at": instant(run_time)},
    )
    actions = backfill(
        db["user_action"].withColumn("filled", isnull("created_at"))
    ).table
    db.change("user_action", backfill)
    return actions.select("action_id", "kind", "created_at", "filled")


def add_audit_column(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Add `record_ts` to the four raw tables and return each table's row counts and timestamp range.

    Existing rows get the run time; rows added later get their load time. Each table is committed
    separately, so a restart skips completed tables. For a table already in the output directory,
    this is a metadata-only change that reads and writes no data files.
    """
    db = Warehouse(spark, output_dir, input_dir, run_time)
    for table in ROW_ID_COLUMNS:
        add_column(db, table, AUDIT_FIELD)
    return stack(
        db[table].agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count(AUDIT_FIELD.name).alias("stamped_rows"),
            F.min(AUDIT_FIELD.name).alias("first_record_ts"),
            F.max(AUDIT_FIELD.name).alias("last_record_ts"),
        )
        for table in ROW_ID_COLUMNS
    )
