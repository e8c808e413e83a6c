"""Test that a load shuffles text content once, and shuffles hashes only for potential duplicates."""

from tablekeep.plans.social import loaders, schema
from tablekeep.sources.scratch import materialize
from tablekeep.warehouse import Warehouse
from tests.comparison import sorted_tuples
from tests.helpers import NO_BROADCASTS, column, rows_moved, settings

COMMENTS, LENGTH = 4_000, 384


def test_rejecting_a_few_comments_does_not_reshuffle_valid_rows(spark, output):
    # Generate incompressible synthetic content. The last comment duplicates the first.
    content_expr = " || ".join(
        f"sha2('{salt}' || id % {COMMENTS - 1}, 512)" for salt in "abc"
    )
    key_exprs = (
        "id AS comment_id",
        "1L AS post_id",
        "if(id = 7, 9L, 1L) AS user_id",
        "bigint(NULL) AS parent_comment_id",
    )
    df = spark.range(COMMENTS).selectExpr(
        *key_exprs,
        f"{content_expr} AS content",
        "TIMESTAMP_NTZ '2020-01-01' AS created_at",
    )
    db = Warehouse(spark, output)
    comments = materialize(df)
    parent_ids = spark.range(2)
    with settings(spark, NO_BROADCASTS), rows_moved(spark) as metrics, db.transaction(
        verify=False
    ):
        db.create(schema.COMMENT)
        loaders.add_comments(
            db, comments, parent_ids.toDF("post_id"), parent_ids.toDF("user_id")
        )
    rejected_rows = sorted_tuples(db["comment_refused"].select("comment_id", "reason"))
    assert rejected_rows == [(7, "user_id_unknown"), (COMMENTS - 1, "duplicate")]
    assert column(db["comment"], "comment_id") == [
        comment_id for comment_id in range(COMMENTS - 1) if comment_id != 7
    ]
    assert 0 < metrics["bytes shuffled"] < 1.7 * COMMENTS * LENGTH
