"""Queries on the raw social tables. Exact duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    length,
    lit,
    octet_length,
    replace,
    trim,
    year,
)

from tablekeep.functions.text import size_label
from tablekeep.functions.times import seconds_between
from tablekeep.functions.values import coalesce_zero
from tablekeep.operators.ranking import latest_per_key
from tablekeep.operators.sequences import successive_values
from tablekeep.plans.social.raw import is_kind
from tablekeep.sources.tables import Tables

ACTION_KINDS = ("post_reaction", "comment_reaction", "share", "follow")


def signups_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count sign-ups per calendar year. Null timestamps form their own group."""
    signups = Tables(spark, input_dir)["user_account"]
    return signups.groupBy(year("created_at").alias("signup_year")).agg(
        count_distinct("user_id").alias("signups")
    )


def writing_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the user, post and timestamp of each distinct post and comment, keeping identical output rows."""
    tables = Tables(spark, input_dir)
    columns = ["user_id", "post_id", "created_at"]
    comments = (
        tables["post_comment"]
        .select("comment_id", *columns)
        .distinct()
        .drop("comment_id")
    )
    return tables["post"].select(*columns).distinct().union(comments)


def single_line_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace each line break in post content with a space, for line-delimited formats."""
    posts = Tables(spark, input_dir)["post"].select("post_id", "content").distinct()
    content = col("content")
    for line_break in ("\r\n", "\r", "\n"):
        content = replace(content, lit(line_break), lit(" "))
    return posts.withColumn("content", content)


def comment_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each comment's length in code points after trimming spaces. Tabs and line breaks are not trimmed."""
    comments = Tables(spark, input_dir)["post_comment"]
    return comments.select(
        "comment_id", length(trim("content")).alias("characters")
    ).distinct()


def text_volume_per_author(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the total bytes of post content per author, with a human-readable size."""
    posts = Tables(spark, input_dir)["post"].select(
        "post_id", "user_id", octet_length("content").alias("size")
    )
    volumes = (
        posts.dropna()
        .distinct()
        .groupBy("user_id")
        .agg(F.sum("size").alias("total_bytes"))
    )
    return volumes.withColumn("size_label", size_label(col("total_bytes")))


def posting_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each author's distinct post timestamps with the seconds until the next one, or 0 for the last."""
    posts = Tables(spark, input_dir)["post"].dropna(subset=["user_id"])
    gap = coalesce_zero(seconds_between(col("created_at"), col("next_value")))
    post_times = successive_values(posts, ["user_id"], "created_at")
    return post_times.select("user_id", "created_at", gap.alias("gap_seconds"))


def action_mix_per_user(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count actions of each kind per username, with 0 for unused kinds."""
    actions = (
        Tables(spark, input_dir)["user_action"]
        .select("action_id", "username", "kind")
        .dropna()
        .distinct()
    )
    return actions.groupBy("username").agg(
        *(count_if(is_kind(kind)).alias(f"{kind}s") for kind in ACTION_KINDS)
    )


def current_reactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest reaction per user and post, ignoring null timestamps. Ties go to the highest action id."""
    reactions = Tables(spark, input_dir)["user_action"].filter(is_kind("post_reaction"))
    valid_reactions = reactions.select(
        "post_id", "username", "reaction", "created_at", "action_id"
    ).dropna()
    return latest_per_key(
        valid_reactions, ["post_id", "username"], ["created_at", "action_id"]
    )
