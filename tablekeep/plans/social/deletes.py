"""Deletes on the raw social tables, covering each foreign key action: CASCADE, SET NULL and RESTRICT."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull, lit

from tablekeep.functions.text import is_blank
from tablekeep.functions.values import is_true, coalesce_zero
from tablekeep.maintenance import plan_delete, apply_delete_plan
from tablekeep.operators.changes import delete_ids, delete_matching, update_where
from tablekeep.operators.hierarchy import TerminationReason, traverse_ancestors
from tablekeep.operators.joins import stack
from tablekeep.plans.social import schema
from tablekeep.plans.social.raw import RAW_TABLE_SPECS, ROW_ID_COLUMNS, is_kind
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.scratch import materialize
from tablekeep.warehouse import Warehouse

# The active reaction types, plus one retired type.
CANDIDATE_REACTION_TYPES = {**schema.REACTION_TYPES, "angry": 4}


def delete_users_cascade(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    status: str = "closed",
) -> DataFrame:
    """Cascade-delete accounts with the given status; return each deleted id and its row count."""
    db = Warehouse(spark, output_dir, input_dir)
    deleted_keys = apply_delete_plan(
        db, plan_delete(db, "user_account", col("status") == status, RAW_TABLE_SPECS)
    )
    return stack(
        keys.select(
            lit(table).alias("table_name"),
            col(ROW_ID_COLUMNS[table]).alias("row_id"),
            "rows_removed",
        )
        for table, keys in deleted_keys.items()
    )


def delete_comment_subtrees(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete blank comments, their descendants and all reactions to the deleted comments.

    Returns each deleted comment with its nearest blank ancestor (or itself, if blank) and the distance to it.
    """
    db = Warehouse(spark, output_dir, input_dir)
    comments = db["post_comment"]
    blank = isnull("content") | is_blank(col("content"))
    nodes = materialize(
        comments.select(
            "comment_id", "post_id", "parent_comment_id", blank.alias("blank")
        ).distinct()
    )
    ancestry = traverse_ancestors(
        nodes, "comment_id", "parent_comment_id", stop=col("blank")
    )
    to_delete = materialize(
        ancestry.filter(col("ending") == TerminationReason.STOP).join(
            nodes, "comment_id"
        )
    )
    delete_kwargs = {"doomed": to_delete, "key": ["comment_id"]}
    deleted = db.change_all(
        {
            "post_comment": partial(delete_ids, **delete_kwargs),
            "user_action": partial(
                delete_matching, **delete_kwargs, condition=is_kind("comment_reaction")
            ),
        }
    )
    reactions = (
        deleted["user_action"]
        .groupBy("comment_id")
        .agg(count_distinct("action_id").alias("reactions"))
    )
    return to_delete.join(reactions, "comment_id", "left").select(
        "comment_id",
        "post_id",
        col("top_id").alias("target_id"),
        "distance",
        coalesce_zero("reactions").alias("reactions_deleted"),
    )


def delete_locations_set_null(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    country: str = "Velmoria",
) -> DataFrame:
    """Set `place` to null on posts from the given country; return all posts with a `cleared` flag."""
    db = Warehouse(spark, output_dir, input_dir)
    in_country = col("place.country") == country
    clear_place = partial(
        update_where, condition=in_country, values={"place": lit(None)}
    )
    posts = clear_place(db["post"].withColumn("cleared", is_true(in_country))).table
    db.change("post", clear_place)
    return posts.select("post_id", "user_id", "place.city", "place.country", "cleared")


def delete_reaction_types_restrict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reaction_types: Mapping[str, int] = CANDIDATE_REACTION_TYPES,
) -> DataFrame:
    """Delete unreferenced reaction types. Referenced types are kept and reported with the first blocking action id."""
    db = Warehouse(spark, output_dir, input_dir)
    types = literal_rows(
        spark,
        [(type_id, name) for name, type_id in reaction_types.items()],
        schema.REACTION_TYPE.ddl,
    )
    usage = (
        db["user_action"]
        .filter(
            is_kind("post_reaction", "comment_reaction")
            & col("reaction").isin(*reaction_types)
        )
        .select("action_id", "kind", col("reaction").alias("name"))
        .distinct()
        .groupBy("name")
        .agg(
            count_if(is_kind("post_reaction")).alias("post_reactions"),
            count_if(is_kind("comment_reaction")).alias("comment_reactions"),
            F.min("action_id").alias("first_blocker_id"),
        )
    )
    outcome = materialize(
        types.join(usage, "name", "left")
        .select(
            "reaction_type_id",
            *usage.columns,
            isnull("first_blocker_id").alias("deleted")
        )
        .fillna(0, ["post_reactions", "comment_reactions"])
    )
    with db.transaction():
        db.create(schema.REACTION_TYPE)
        db.replace("reaction_type", outcome.filter("NOT deleted"))
    return outcome
