"""Routine maintenance jobs for the raw social tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tablekeep.maintenance import AUDIT_FIELD, plan_delete, apply_delete_plan
from tablekeep.operators.changes import (
    filter_new_rows,
    conform_to_spec,
    delete_matching,
    delete_where,
)
from tablekeep.operators.integrity import violates
from tablekeep.plans import RUN_TIME
from tablekeep.plans.social import schema
from tablekeep.plans.social.raw import RAW_COMMENTS, RAW_TABLE_SPECS, is_kind
from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import Tables
from tablekeep.specs import Field, TableSpec
from tablekeep.threads import refresh_labels
from tablekeep.warehouse import Warehouse

UNREGISTERED_NAME = TableSpec(
    "unregistered_name", (Field("username", "string"), AUDIT_FIELD), ("username",)
)
STATUS_HISTORY = TableSpec(
    "account_status_history",
    (Field("user_id", "bigint", required=True), Field("status", "string"), AUDIT_FIELD),
)


def log_account_statuses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append each account's current status and the run time to the history table, and return the appended rows."""
    db = Warehouse(spark, output_dir, input_dir, run_time)
    with db.transaction():
        db.create(STATUS_HISTORY)
        return db.append(
            STATUS_HISTORY.name,
            db["user_account"].select("user_id", "status").distinct(),
        ).rows


def list_unregistered_names(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append and return action usernames that match no account (ignoring case) and are not yet recorded."""
    db = Warehouse(spark, output_dir, input_dir, run_time)
    usernames_df = db["user_action"].select("username").dropna().distinct()
    unmatched_df = materialize(
        filter_new_rows(
            usernames_df, db["user_account"], ["username"], ignore_case=True
        )
    )
    with db.transaction():
        db.create(UNREGISTERED_NAME)
        return db.append(
            UNREGISTERED_NAME.name,
            filter_new_rows(unmatched_df, db[UNREGISTERED_NAME.name], ["username"]),
        ).rows


def default_settings(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return default settings for accounts that have none. Columns without a default are null."""
    missing_settings_df = (
        Tables(spark, input_dir)["user_account"]
        .filter(isnull("settings"))
        .select("user_id")
        .distinct()
    )
    return conform_to_spec(missing_settings_df, schema.USER_SETTINGS, run_time)


def delete_misdated_actions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete and return actions dated before the earliest allowed date. Actions with a null date are kept."""
    db = Warehouse(spark, output_dir, input_dir)
    return db.change(
        "user_action",
        partial(delete_where, condition=violates(schema.date_check("action"))),
    )


def delete_misdated_threads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete comments dated too early, cascading to their replies and reactions, and return the deleted comment IDs.

    Thread labels are computed once and stored in the output folder, so this and later deletes traverse only
    the affected threads.
    """
    db = Warehouse(spark, output_dir, input_dir)
    with db.transaction(verify=False):
        refresh_labels(db, RAW_COMMENTS)
        delete_plan = plan_delete(
            db, "post_comment", violates(schema.date_check("comment")), RAW_TABLE_SPECS
        )
        return apply_delete_plan(db, delete_plan)["post_comment"]


def withdraw_follow_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    kept_status: str = "active",
) -> DataFrame:
    """Delete and return pending follow requests sent by inactive accounts, matching on username."""
    db = Warehouse(spark, output_dir, input_dir)
    inactive_df = db["user_account"].filter(col("status") != kept_status)
    is_pending_follow = is_kind("follow") & (col("status") == "pending")
    return db.change(
        "user_action",
        partial(
            delete_matching,
            doomed=inactive_df,
            key=["username"],
            condition=is_pending_follow,
        ),
    )
