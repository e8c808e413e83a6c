"""The four raw tables as ingested, before constraints are enforced. Rows that share an id are exact duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import Tables
from tablekeep.specs import ForeignKey, OnDelete, TableSpec

RAW_COMMENTS = TableSpec(
    "post_comment",
    primary_key=("comment_id",),
    foreign_keys=(
        ForeignKey("user_id", "user_account", "user_id", OnDelete.CASCADE),
        ForeignKey("post_id", "post", "post_id", OnDelete.CASCADE),
        ForeignKey("parent_comment_id", "post_comment", "comment_id", OnDelete.CASCADE),
    ),
)
RAW_TABLE_SPECS = (
    TableSpec("user_account", primary_key=("user_id",)),
    TableSpec(
        "post",
        primary_key=("post_id",),
        foreign_keys=(
            ForeignKey("user_id", "user_account", "user_id", OnDelete.CASCADE),
        ),
    ),
    RAW_COMMENTS,
    TableSpec(
        "user_action",
        primary_key=("action_id",),
        foreign_keys=(
            ForeignKey("username", "user_account", "username", OnDelete.CASCADE),
            ForeignKey(
                "followed_username", "user_account", "username", OnDelete.CASCADE
            ),
            ForeignKey("post_id", "post", "post_id", OnDelete.CASCADE),
            ForeignKey("comment_id", "post_comment", "comment_id", OnDelete.CASCADE),
        ),
    ),
)

ROW_ID_COLUMNS = {spec.name: spec.primary_key[0] for spec in RAW_TABLE_SPECS}


def get_initial_batch(tables: Tables) -> dict[str, DataFrame]:
    return {name: tables[name] for name in ROW_ID_COLUMNS}


def get_incremental_batch(tables: Tables) -> dict[str, DataFrame]:
    """Return the incremental batch in the initial batch's schema, splitting activity into comments and actions."""
    activity = tables["next_activity"]
    comments = activity.filter(is_kind("comment")).withColumn(
        "comment_id", col("activity_id")
    )
    actions = activity.filter(~is_kind("comment")).withColumn(
        "action_id", col("activity_id")
    )
    return {
        "user_account": tables["next_user_account"],
        "post": tables["next_post"],
        "post_comment": comments.select(*tables.spec("post_comment").columns),
        "user_action": actions.select(*tables.spec("user_action").columns),
    }


def distinct_ids(tables: Tables, table_name: str, *extra_columns: str) -> DataFrame:
    """Return the distinct ids of a raw table, along with any `extra_columns`."""
    return (
        tables[table_name].select(ROW_ID_COLUMNS[table_name], *extra_columns).distinct()
    )


def first_user_per_username(tables: Tables) -> DataFrame:
    """Return the lowest `user_id` for each `username` in the raw accounts."""
    return materialize(
        tables["user_account"]
        .groupBy("username")
        .agg(F.min("user_id").alias("user_id"))
    )


def is_kind(*kinds: str) -> Column:
    """Check whether an action's `kind` is in `kinds`. Each kind is named after its target table."""
    return col("kind").isin(*kinds)


def explode_media(posts: DataFrame) -> DataFrame:
    """Explode `media` into one row per element, with its `position`. A null element yields null media fields."""
    entries = posts.select("post_id", posexplode("media").alias("position", "entry"))
    return entries.select("post_id", "position", "entry.*")


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Explode `hashtags` into one row per element, with its `position`."""
    return posts.select("post_id", posexplode("hashtags").alias("position", "tag_text"))


def follow_edges(actions: DataFrame) -> DataFrame:
    """Return accepted follows as edges from follower `src` to `dst`, excluding self-loops. May contain duplicates."""
    accepted = actions.filter(is_kind("follow") & (col("status") == "accepted"))
    return accepted.selectExpr("username AS src", "followed_username AS dst").filter(
        "src <> dst"
    )
