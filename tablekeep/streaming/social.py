"""Streaming jobs for comments and user actions. Each job returns its stored result once the stream terminates."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, explode, lit, sequence, when

from tablekeep.functions.text import map_value
from tablekeep.loading import (
    filter_valid_rows,
    reject_unknown_references,
    validate_rows,
)
from tablekeep.operators.changes import fill_defaults
from tablekeep.operators.joins import prune_by_id_ranges
from tablekeep.plans.social import schema
from tablekeep.plans.social.raw import ROW_ID_COLUMNS, is_kind, distinct_ids
from tablekeep.sources.parquet import MaterializedTable
from tablekeep.sources.schemas import INPUT_SCHEMAS
from tablekeep.sources.scratch import short_lived
from tablekeep.sources.tables import Tables
from tablekeep.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_totals,
    apply_stream,
    read_input_stream,
    open_outputs,
    filter_unseen_keys,
)

# Maps a comment's rejection reason to its verdict. Any other reason is reported as "missing_value".
OUTCOME_BY_REASON = {
    "comment_blank": "blank",
    "comment_date": "too_early",
    "post_id_unknown": "unknown_post",
    "user_id_unknown": "unknown_user",
}


def _materialize_sorted_ids(
    tables: Tables, table_name: str
) -> AbstractContextManager[MaterializedTable]:
    """Materialize a static table's distinct ids once, sorted so that each batch can skip non-matching files."""
    return short_lived(
        distinct_ids(tables, table_name).orderBy(ROW_ID_COLUMNS[table_name])
    )


def stream_checked_comments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate each comment and write it exactly once to the accepted or quarantine table; return all verdicts.

    Parent references are not validated, since a reply may arrive before its parent comment.
    """
    tables = Tables(spark, input_dir)
    comment_schema = INPUT_SCHEMAS["post_comment"]
    output_schemas = {
        "accepted_comment": comment_schema,
        "quarantined_comment": f"{comment_schema}, verdict string",
    }
    db = open_outputs(spark, output_dir, **output_schemas)
    verdict = coalesce(
        map_value(col("reason"), OUTCOME_BY_REASON), lit("missing_value")
    )

    def process_batch(batch_df: DataFrame) -> None:
        comments_df = filter_unseen_keys(
            db,
            list(output_schemas),
            batch_df.dropDuplicates(["comment_id"]),
            ["comment_id"],
        )
        comments_df = validate_rows(
            fill_defaults(comments_df, schema.COMMENT, db.run_time), schema.COMMENT
        )
        comments_df = reject_unknown_references(
            comments_df,
            prune_by_id_ranges(post_ids.rows, batch_df, "post_id"),
            "post_id",
        )
        with short_lived(
            reject_unknown_references(
                comments_df,
                prune_by_id_ranges(user_ids.rows, batch_df, "user_id"),
                "user_id",
            )
        ) as validated:
            rejected_df = validated.rows.dropna(subset=["reason"]).withColumn(
                "verdict", verdict
            )
            db.append_all(
                {
                    "accepted_comment": filter_valid_rows(validated.rows),
                    "quarantined_comment": rejected_df,
                }
            )

    with _materialize_sorted_ids(tables, "post") as post_ids, _materialize_sorted_ids(
        tables, "user_account"
    ) as user_ids:
        apply_stream(
            db,
            "checked_comments",
            read_input_stream(tables, "post_comment", pace),
            process_batch,
            pace,
            replays=True,
        )
    accepted_df = db["accepted_comment"].withColumn("verdict", lit("accepted"))
    return accepted_df.unionByName(db["quarantined_comment"]).select(
        "comment_id", "post_id", "verdict"
    )


def stream_weekly_reactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    window_days: int = 7,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each post's like, love and laugh counts over sliding `window_days`-day windows starting each midnight.

    Processed action ids are committed with the counts, so a redelivered row is never counted twice.
    """
    reaction_indicators = {
        f"{name}s": when(col("reaction") == name, 1).otherwise(0)
        for name in schema.REACTION_TYPES
    }
    db = open_outputs(
        spark,
        output_dir,
        counted_reaction="action_id bigint, post_id bigint, reaction string, day date",
        weekly_reactions=f"post_id bigint, window_start date, {', '.join(f'{name} bigint' for name in reaction_indicators)}",
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_reactions_df = db.append(
            "counted_reaction",
            filter_unseen_keys(
                db, ["counted_reaction"], batch_df.distinct(), ["action_id"]
            ),
        ).rows
        # Pre-aggregate by day so that daily counts, rather than individual reactions, are exploded into windows.
        daily_counts_df = new_reactions_df.groupBy("post_id", "day").agg(
            *(
                F.sum(indicator).alias(name)
                for name, indicator in reaction_indicators.items()
            )
        )
        windowed_df = daily_counts_df.withColumn(
            "window_start", explode(sequence(date_sub("day", window_days - 1), "day"))
        )
        aggregations = dict.fromkeys(reaction_indicators, F.sum)
        upsert_totals(
            db,
            "weekly_reactions",
            windowed_df,
            ["post_id", "window_start"],
            aggregations,
            col("window_start"),
        )

    reaction_stream = (
        read_input_stream(Tables(spark, input_dir), "user_action", pace)
        .filter(is_kind("post_reaction") & col("reaction").isin(*schema.REACTION_TYPES))
        .selectExpr("action_id", "post_id", "reaction", "date(created_at) AS day")
        .dropna()
    )
    apply_stream(
        db, "weekly_reactions", reaction_stream, process_batch, pace, replays=True
    )
    return db["weekly_reactions"]
