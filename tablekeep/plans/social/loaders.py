"""Idempotent loaders from raw rows to the constrained tables, one step per table.

Each loader runs inside a transaction in which its target tables exist. It takes the deduplicated parent rows
that its input may reference, inserts new rows, and quarantines rejected rows with their rejection reason.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tablekeep.functions.text import map_value
from tablekeep.loading import (
    filter_valid_rows,
    reject_where,
    reject_key_conflicts,
    reject_unknown_references,
    validate_rows,
    set_aside,
)
from tablekeep.operators.bloom import bloom_prefilter
from tablekeep.operators.changes import (
    fill_defaults,
    deduplicate_new_rows,
    update_matching,
    with_new_ids,
)
from tablekeep.operators.hierarchy import TerminationReason, traverse_ancestors
from tablekeep.operators.joins import (
    prefilter_keys,
    bloom_semi_join,
    nullable_key_join,
    prefilter_rows,
    skew_join,
    stack,
)
from tablekeep.plans.social import schema
from tablekeep.plans.social.raw import explode_hashtags, is_kind, explode_media
from tablekeep.session import fits_broadcast, run_concurrently
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.scratch import materialize
from tablekeep.specs import TableSpec
from tablekeep.warehouse import Warehouse


def add_accounts(db: Warehouse, signups: DataFrame) -> DataFrame:
    """Load the first valid sign-up per username, unless its email is taken. Returns each id's rejection `reason`."""
    username_matches, email_matches = (
        bloom_prefilter(db["user_account"], signups, key)
        for key in schema.USER_ACCOUNT.unique_keys
    )
    results = _fill_defaults_and_validate(db, signups, schema.USER_ACCOUNT)
    results = results.select("user_id", "username", "email", "created_at", "reason")
    results = reject_key_conflicts(
        results, username_matches, ["username"], "user_id", "username_taken"
    )
    results = materialize(
        reject_key_conflicts(
            results, email_matches, ["email"], "user_id", "email_taken"
        ).distinct()
    )
    _store_by_verdict(
        db, schema.USER_ACCOUNT, signups, results.select("user_id", "reason")
    )
    return results


def add_settings(db: Warehouse, signups: DataFrame) -> None:
    """Load user settings from sign-ups with non-null `settings`."""
    incoming = signups.dropna(subset=["settings"]).select("user_id", "settings.*")
    settings = _fill_defaults_and_validate(db, incoming, schema.USER_SETTINGS)
    _store_deduplicated(
        db, schema.USER_SETTINGS, settings, key=["user_id"], origin=["user_id"]
    )


def add_reaction_types(db: Warehouse) -> None:
    type_rows = [(type_id, name) for name, type_id in schema.REACTION_TYPES.items()]
    incoming = literal_rows(db.spark, type_rows, schema.REACTION_TYPE.ddl)
    db.append(
        "reaction_type",
        incoming.join(db["reaction_type"], "reaction_type_id", "left_anti"),
    )


def add_locations(db: Warehouse, posts: DataFrame) -> None:
    """Load one location per city and country, using the coordinates from its first post."""
    places = validate_rows(
        posts.select("post_id", "place.*").dropna(subset=["city"]), schema.LOCATION
    )

    def build_new_locations() -> DataFrame:
        existing = _with_location_key(db["location"])
        new_rows = deduplicate_new_rows(
            _with_location_key(filter_valid_rows(places)),
            existing,
            ["town"],
            ["post_id"],
            nullable=False,
        )
        return with_new_ids(new_rows, existing, "location_id", ["post_id"])

    _append_and_quarantine(db, "location", build_new_locations, places, ["post_id"])


def add_posts(db: Warehouse, posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Load valid posts, deduplicated by author and content. Returns each id's rejection `reason` and `location_id`."""
    validated = _fill_defaults_and_validate(db, posts, schema.POST)
    results = _with_location_key(
        validated.select(
            "post_id", "user_id", "created_at", "place.city", "place.country", "reason"
        )
    )
    results = _reject_duplicates(
        db,
        schema.POST,
        validated,
        reject_unknown_references(results, accounts, "user_id"),
    )
    results = materialize(
        results.select("post_id", "created_at", "reason", "town").distinct()
    )
    locations = prefilter_rows(
        _with_location_key(db["location"]).select("town", "location_id"),
        "town",
        results,
    )
    results = nullable_key_join(results, locations, ["town"]).drop("town")
    _store_by_verdict(db, schema.POST, posts, results.drop("created_at"))
    return results


def add_media(db: Warehouse, posts: DataFrame) -> None:
    """Load valid media, deduplicated by post and URL."""
    entries = validate_rows(explode_media(posts), schema.POST_MEDIA)
    _store_deduplicated(
        db,
        schema.POST_MEDIA,
        entries,
        key=["post_id", "media_url"],
        origin=["post_id", "position"],
    )


def add_hashtags(db: Warehouse, posts: DataFrame) -> None:
    """Load distinct valid hashtags and link every post to its hashtags."""
    entries = validate_rows(explode_hashtags(posts), schema.HASHTAG)
    _store_deduplicated(
        db, schema.HASHTAG, entries, key=["tag_text"], origin=["post_id", "position"]
    )
    tags = prefilter_rows(
        db["hashtag"].select("tag_text", "hashtag_id"), "tag_text", entries
    )
    links = (
        skew_join(filter_valid_rows(entries), tags, ["tag_text"])
        .select("post_id", "hashtag_id")
        .distinct()
    )
    existing_links = prefilter_rows(
        db["post_hashtag"].select(*links.columns), "post_id", posts
    )
    db.append("post_hashtag", links.join(existing_links, links.columns, "left_anti"))


def add_comments(
    db: Warehouse, comments: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Load valid comments, deduplicated by post, author and content, rejecting orphaned replies.

    Returns each id's rejection `reason`. Replies that form a cycle are loaded together.
    """
    existing = db["comment"]
    validated = _fill_defaults_and_validate(db, comments, schema.COMMENT)
    results = validated.select(
        "comment_id", "parent_comment_id", "post_id", "user_id", "reason"
    )
    results = reject_unknown_references(
        reject_unknown_references(results, posts, "post_id"), accounts, "user_id"
    )
    results = _reject_duplicates(db, schema.COMMENT, validated, results)
    results = materialize(
        results.selectExpr(
            "comment_id", "parent_comment_id AS parent", "reason"
        ).distinct()
    )
    if db.paths("comment"):
        # A reply to an already loaded comment cannot be orphaned, so treat it as a root.
        existing_parents = prefilter_rows(
            existing.select(col("comment_id").alias("parent")), "parent", results
        )
        results = materialize(
            update_matching(
                results, existing_parents, ["parent"], {"parent": lit(None)}
            ).table
        )
    ancestry = traverse_ancestors(
        results, "comment_id", "parent", stop=isnotnull("reason")
    )
    has_rejected_ancestor = (col("ending") == TerminationReason.STOP) & (
        col("distance") > 0
    )
    orphans = ancestry.filter(
        has_rejected_ancestor | (col("ending") == TerminationReason.BROKEN)
    ).select("comment_id", "ending")
    results = results.dropna(subset=["comment_id"]).join(orphans, "comment_id", "left")
    results = reject_where(results, isnotnull("ending"), "parent_lost")
    results = materialize(results.select("comment_id", "reason"))
    _store_by_verdict(db, schema.COMMENT, comments, results)
    return results


def add_reactions(
    db: Warehouse,
    spec: TableSpec,
    actions: DataFrame,
    targets: DataFrame,
    accounts: DataFrame,
) -> None:
    """Load the first valid reaction per user and target. `targets` holds posts or comments, depending on `spec`."""
    target_column = spec.primary_key[0]
    reactions = actions.filter(is_kind(spec.name)).select(
        "action_id", target_column, "username", "reaction", "created_at"
    )
    reactions = reactions.withColumn(
        "reaction_type_id", map_value(col("reaction"), schema.REACTION_TYPES)
    )
    reactions = _fill_defaults_and_validate(
        db, _with_user_id(reactions, accounts, "username", "user_id"), spec
    )
    _store_deduplicated(
        db,
        spec,
        materialize(reject_unknown_references(reactions, targets, target_column)),
        spec.primary_key,
        ["action_id"],
    )


def add_follows(db: Warehouse, actions: DataFrame, accounts: DataFrame) -> None:
    """Load the first valid follow for each (follower, followed) pair."""
    follows = actions.filter(is_kind("follow"))
    follows = follows.select(
        "action_id", "username", "followed_username", "status", "created_at"
    )
    follows = _with_user_id(follows, accounts, "username", "follower_user_id")
    follows = _with_user_id(follows, accounts, "followed_username", "followed_user_id")
    follows = materialize(_fill_defaults_and_validate(db, follows, schema.FOLLOW))
    _store_deduplicated(
        db, schema.FOLLOW, follows, schema.FOLLOW.primary_key, ["action_id"]
    )


def add_shares(
    db: Warehouse, actions: DataFrame, posts: DataFrame, accounts: DataFrame
) -> None:
    """Load the first valid share per user and post."""
    shares = actions.filter(is_kind("share")).select(
        "action_id", "post_id", "username", "message", "created_at"
    )
    shares = _fill_defaults_and_validate(
        db, _with_user_id(shares, accounts, "username", "user_id"), schema.SHARE
    )
    shares = materialize(reject_unknown_references(shares, posts, "post_id"))
    _store_deduplicated(
        db, schema.SHARE, shares, key=["post_id", "user_id"], origin=["action_id"]
    )


def _fill_defaults_and_validate(
    db: Warehouse, incoming: DataFrame, spec: TableSpec
) -> DataFrame:
    return validate_rows(fill_defaults(incoming, spec, db.run_time), spec)


def _reject_duplicates(
    db: Warehouse, spec: TableSpec, validated: DataFrame, results: DataFrame
) -> DataFrame:
    """Mark `validated` rows as duplicates in `results` if an existing row or a lower id has the same natural key.

    A 64-bit hash of the key (parent ids and content) finds candidates, and only those are compared by digest.
    Duplicates share the same parents, so foreign key checks do not affect which row is kept.
    """
    [id_column], key = spec.primary_key, spec.natural_key
    sources = {
        False: filter_valid_rows(validated),
        True: bloom_prefilter(db[spec.name], validated, key),
    }
    key_rows = stack(
        df.select(id_column, *key, lit(is_existing).alias("held"))
        for is_existing, df in sources.items()
    )
    key_rows = key_rows.withColumn("mark", xxhash64(*key))
    duplicate_hashes = materialize(
        key_rows.groupBy("mark").count().filter("count > 1").select("mark")
    )
    candidates = materialize(
        bloom_semi_join(
            _with_digest(key_rows).drop("content"), duplicate_hashes, ["mark"]
        ).drop("mark")
    )
    incoming = candidates.filter("NOT held").withColumn(
        "reason", lit(None).cast("string")
    )
    digest_key = ["digest" if column == "content" else column for column in key]
    checked = reject_key_conflicts(
        incoming, candidates.filter("held"), digest_key, id_column, "duplicate"
    )
    duplicates = (
        checked.dropna(subset=["reason"])
        .select(id_column, lit(True).alias("repeat"))
        .distinct()
    )
    return reject_where(
        results.join(duplicates, id_column, "left"), col("repeat"), "duplicate"
    ).drop("repeat")


def _with_digest(df: DataFrame) -> DataFrame:
    """Add a SHA-256 `digest` of `content`, so rows can be compared without shuffling long text."""
    return df.withColumn("digest", unhex(sha2("content", 256)))


def _with_location_key(df: DataFrame) -> DataFrame:
    """Add a (city, country) struct as a join key, null if city is null. Null countries compare equal within it."""
    return df.withColumn("town", when(isnotnull("city"), struct("city", "country")))


def _with_user_id(
    actions: DataFrame, accounts: DataFrame, username_column: str, id_column: str
) -> DataFrame:
    """Look up the user id for `username_column`, null if unmatched. `accounts` must be unique by username."""
    return skew_join(
        actions,
        accounts.select("username", "user_id").toDF(username_column, id_column),
        [username_column],
        "left",
    )


def _append_and_quarantine(
    db: Warehouse,
    table_name: str,
    build_new_rows: Callable[[], DataFrame],
    validated: DataFrame,
    origin: Sequence[str],
) -> None:
    """Append new rows and quarantine rejected rows concurrently."""
    run_concurrently(
        db.spark,
        [
            lambda: db.append(table_name, build_new_rows()),
            partial(set_aside, db, table_name, validated, origin),
        ],
    )


def _store_deduplicated(
    db: Warehouse,
    spec: TableSpec,
    validated: DataFrame,
    key: Sequence[str],
    origin: Sequence[str],
) -> None:
    """Insert the first valid row for each new `key`, generating surrogate ids if the primary key column is absent.

    The `origin` columns identify each row's source record or array element and define its arrival order.
    """

    def build_new_rows() -> DataFrame:
        existing = db[spec.name]
        id_column = spec.primary_key[0]
        columns = [
            column
            for column in validated.columns
            if column in {*existing.columns, *origin}
        ]
        nullable = any(
            field.name in key and not field.required for field in spec.fields
        )
        new_rows = deduplicate_new_rows(
            filter_valid_rows(validated).select(*columns),
            existing,
            key,
            origin,
            nullable,
        )
        return (
            new_rows
            if id_column in new_rows.columns
            else with_new_ids(new_rows, existing, id_column, origin)
        )

    _append_and_quarantine(db, spec.name, build_new_rows, validated, origin)


def _store_by_verdict(
    db: Warehouse, spec: TableSpec, incoming: DataFrame, results: DataFrame
) -> None:
    """Insert or quarantine full rows using per-id validation results computed on a narrow projection."""
    key = list(spec.primary_key)

    def build_new_rows() -> DataFrame:
        to_insert = filter_valid_rows(results).join(
            prefilter_keys(db[spec.name], results, key), key, "left_anti"
        )
        return fill_defaults(
            incoming.dropDuplicates(key).join(to_insert, key), spec, db.run_time
        )

    rejected = materialize(results.dropna(subset=["reason"]))
    candidates = (
        incoming
        if fits_broadcast(rejected)
        else prefilter_rows(incoming, key[0], rejected)
    )
    _append_and_quarantine(
        db, spec.name, build_new_rows, candidates.join(rejected, key), key
    )
