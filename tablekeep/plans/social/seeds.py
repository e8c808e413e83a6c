"""Seed individual social tables, resolving foreign keys against the raw tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tablekeep.functions.text import map_value
from tablekeep.operators.joins import skew_join, stack
from tablekeep.plans import RUN_TIME
from tablekeep.plans.social import loaders, schema
from tablekeep.plans.social.raw import first_user_per_username, distinct_ids
from tablekeep.session import run_concurrently
from tablekeep.sources.tables import Tables
from tablekeep.specs import TableSpec
from tablekeep.warehouse import Warehouse

# Maps each rejection reason to its reported outcome. Any other reason is reported as 'invalid'.
OUTCOME_BY_REASON = {
    "username_taken": "skipped",
    "email_taken": "email_clash",
    "user_id_unknown": "orphan",
    "post_id_unknown": "orphan",
    "duplicate": "duplicate",
    "parent_lost": "parent_lost",
}


def outcome() -> Column:
    """Map a row's rejection `reason` to its load outcome; a null reason means 'loaded'."""
    rejection_outcome = coalesce(
        map_value(col("reason"), OUTCOME_BY_REASON), lit("invalid")
    )
    return (
        when(isnull("reason"), "loaded").otherwise(rejection_outcome).alias("outcome")
    )


@contextmanager
def _load_transaction(
    spark: SparkSession, output_dir: str | None, run_time: datetime, *specs: TableSpec
) -> Iterator[Warehouse]:
    """Open a transaction and ensure the given tables exist, keeping only the foreign keys among them."""
    db = Warehouse(spark, output_dir, run_time=run_time)
    with db.transaction():
        for spec in specs:
            db.create(spec.linked_only_to([other.name for other in specs]))
        yield db


def seed_user_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load sign-ups; return each outcome: 'loaded', 'invalid', 'skipped' (username taken) or 'email_clash'."""
    with _load_transaction(spark, output_dir, run_time, schema.USER_ACCOUNT) as db:
        results = loaders.add_accounts(db, Tables(spark, input_dir)["user_account"])
    return results.select("user_id", "username", outcome(), "created_at")


def seed_user_settings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load each account's settings, with defaults filled in and the language code padded; return the table."""
    with _load_transaction(spark, output_dir, run_time, schema.USER_SETTINGS) as db:
        loaders.add_settings(db, Tables(spark, input_dir)["user_account"])
    return db["user_settings"]


def seed_locations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load one location per distinct city and country in the posts, with generated ids; return the table."""
    with _load_transaction(spark, output_dir, run_time, schema.LOCATION) as db:
        loaders.add_locations(db, Tables(spark, input_dir)["post"])
    return db["location"]


def seed_posts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load posts and their locations; return each post's outcome: 'loaded', 'invalid', 'orphan' or 'duplicate'."""
    raw = Tables(spark, input_dir)
    with _load_transaction(
        spark, output_dir, run_time, schema.LOCATION, schema.POST
    ) as db:
        loaders.add_locations(db, raw["post"])
        results = loaders.add_posts(db, raw["post"], distinct_ids(raw, "user_account"))
    results = results.withColumn(
        "location_id", when(isnull("reason"), col("location_id"))
    )
    has_location = isnotnull("location_id").alias("has_location")
    return results.select(
        "post_id", outcome(), "created_at", has_location, "location_id"
    )


def seed_post_media(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load valid media, deduplicated by post and URL, with generated ids; return the table."""
    with _load_transaction(spark, output_dir, run_time, schema.POST_MEDIA) as db:
        loaders.add_media(db, Tables(spark, input_dir)["post"])
    return db["post_media"]


def seed_post_hashtags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the hashtags, with generated ids, and their links to posts; return the links with their tag text."""
    with _load_transaction(
        spark, output_dir, run_time, schema.HASHTAG, schema.POST_HASHTAG
    ) as db:
        loaders.add_hashtags(db, Tables(spark, input_dir)["post"])
    return skew_join(db["post_hashtag"], db["hashtag"], ["hashtag_id"]).select(
        "post_id", "tag_text", "hashtag_id"
    )


def seed_comments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load comments; return each outcome: 'loaded', 'invalid', 'orphan', 'duplicate' or 'parent_lost'."""
    raw = Tables(spark, input_dir)
    with _load_transaction(spark, output_dir, run_time, schema.COMMENT) as db:
        results = loaders.add_comments(
            db,
            raw["post_comment"],
            distinct_ids(raw, "post"),
            distinct_ids(raw, "user_account"),
        )
    return results.select("comment_id", outcome())


def seed_reactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load reaction types and one reaction per user and target; return the union of post and comment reactions."""
    raw = Tables(spark, input_dir)
    targets = {
        schema.POST_REACTION: distinct_ids(raw, "post"),
        schema.COMMENT_REACTION: distinct_ids(raw, "post_comment"),
    }
    with _load_transaction(
        spark, output_dir, run_time, schema.REACTION_TYPE, *targets
    ) as db:
        accounts = first_user_per_username(raw)
        load_tasks = [
            partial(
                loaders.add_reactions,
                db,
                spec,
                raw["user_action"],
                target_ids,
                accounts,
            )
            for spec, target_ids in targets.items()
        ]
        run_concurrently(spark, [partial(loaders.add_reaction_types, db), *load_tasks])
    return stack(
        db[spec.name]
        .select(lit(spec.name).alias("kind"), "*")
        .withColumnRenamed(spec.primary_key[0], "target_id")
        for spec in targets
    )


def seed_follows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load one follow per (follower, followed) pair, resolving usernames to user ids; return the table."""
    raw = Tables(spark, input_dir)
    with _load_transaction(spark, output_dir, run_time, schema.FOLLOW) as db:
        loaders.add_follows(db, raw["user_action"], first_user_per_username(raw))
    return db["follow"]


def seed_shares(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load one share per post and user, with generated ids; return the table."""
    raw = Tables(spark, input_dir)
    with _load_transaction(spark, output_dir, run_time, schema.SHARE) as db:
        loaders.add_shares(
            db,
            raw["user_action"],
            distinct_ids(raw, "post"),
            first_user_per_username(raw),
        )
    return db["share"]
