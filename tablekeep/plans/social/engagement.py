"""Post engagement metrics: comments, threads, reactions and hashtags."""

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    lower,
    transform,
    when,
)

from tablekeep.functions.values import coalesce_zero
from tablekeep.operators.hierarchy import TerminationReason, traverse_ancestors
from tablekeep.operators.joins import skew_join, stack
from tablekeep.plans.social.raw import is_kind
from tablekeep.sources.scratch import materialize, snapshot
from tablekeep.sources.tables import Tables


def post_engagement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count comments, replies, commenters, reactors, sharers and comment reactions for each post.

    Each source is pre-aggregated to one row per post and user, then unioned for a single final aggregation.
    """
    raw = Tables(spark, input_dir)
    actions = raw["user_action"].dropna(subset=["username"])
    per_comment = (
        actions.filter(is_kind("comment_reaction"))
        .groupBy("comment_id")
        .agg(count_distinct("username").alias("reactions"))
    )
    per_commenter = (
        raw["post_comment"]
        .drop("content")
        .distinct()
        .join(per_comment, "comment_id", "left")
        .groupBy("post_id", "user_id")
        .agg(
            count("*").alias("comments"),
            count("parent_comment_id").alias("replies"),
            F.sum("reactions").alias("comment_reactions"),
            F.max("created_at").alias("last_comment_at"),
        )
        .withColumn("commenters", isnotnull("user_id").cast("int"))
    )
    per_actor = (
        actions.filter(is_kind("post_reaction", "share"))
        .groupBy("post_id", "username")
        .agg(
            F.max(is_kind("post_reaction").cast("int")).alias("reactors"),
            F.max(is_kind("share").cast("int")).alias("sharers"),
        )
    )
    count_columns = (
        "comments",
        "replies",
        "commenters",
        "reactors",
        "sharers",
        "comment_reactions",
    )
    return (
        stack(
            [
                raw["post"].select("post_id", lit(True).alias("known")),
                per_commenter,
                per_actor,
            ]
        )
        .groupBy("post_id")
        .agg(
            bool_or("known").alias("known"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in count_columns),
            F.max("last_comment_at").alias("last_comment_at"),
        )
        .filter("known")
        .drop("known")
    )


def comment_threads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each comment as 'rooted', 'broken' or 'cyclic', with its root, depth and thread size if rooted."""
    links = materialize(
        Tables(spark, input_dir)["post_comment"]
        .select("comment_id", "parent_comment_id")
        .distinct()
    )
    is_rooted = col("ending") == TerminationReason.ROOTED
    ancestry = traverse_ancestors(links, "comment_id", "parent_comment_id").select(
        "comment_id",
        col("ending").alias("state"),
        when(is_rooted, col("top_id")).alias("root_id"),
        when(is_rooted, col("distance")).alias("depth"),
    )
    thread_sizes = ancestry.groupBy("root_id").agg(count("*").alias("thread_size"))
    return skew_join(ancestry, thread_sizes, ["root_id"], "left")


def approx_frequent_hashtags(
    spark: SparkSession, input_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return hashtags with at least `min_share` of all uses, counted case-insensitively and once per post.

    Partial aggregation before the shuffle prevents popular tags from causing skew, and
    `uses_estimate` is an exact count.
    """
    tags = array_distinct(transform(array_compact("hashtags"), lambda tag: lower(tag)))
    posts = Tables(spark, input_dir)["post"].filter(array_size("hashtags") > 0)
    tag_uses = (
        posts.select("post_id", tags.alias("tags"))
        .distinct()
        .select(explode("tags").alias("tag"))
    )
    counts = snapshot(
        tag_uses.groupBy("tag").agg(count("*").alias("uses_estimate")),
        all=coalesce_zero(F.sum("uses_estimate")),
    )
    frequent = counts.rows.filter(
        col("uses_estimate") >= ceil(Decimal(str(min_share)) * counts.figures["all"])
    )
    return frequent.withColumn("total_uses", lit(counts.figures["all"]).cast("bigint"))
