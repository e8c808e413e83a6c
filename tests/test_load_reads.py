"""Test that loads do not rescan their input for results they have already computed."""

from pyspark.sql.functions import isnull, lit, nvl

from tablekeep.operators.changes import deduplicate_new_rows
from tablekeep.operators.hierarchy import traverse_ancestors
from tablekeep.plans.social import seeds
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.scratch import materialize
from tablekeep.specs import Field, ForeignKey, TableSpec
from tablekeep.warehouse import Warehouse
from tests.comparison import sorted_tuples
from tests.helpers import NO_BROADCASTS, column, rows_moved, settings
from tests.inputs import account, comment, post

ROW_COUNT = 20_000


def test_traversal_does_not_rescan_roots_on_every_iteration(spark):
    nodes = materialize(
        spark.range(ROW_COUNT).selectExpr(
            "id", "if(id BETWEEN 1 AND 100, id - 1, NULL) AS parent"
        )
    )
    with rows_moved(spark) as metrics:
        assert column(
            traverse_ancestors(nodes, "id", "parent").filter("distance > 0"), "distance"
        ) == list(range(1, 101))
    assert 0 < metrics["read"] < 5 * ROW_COUNT


def test_node_with_null_id_is_traversed_unless_its_parent_is_missing(spark):
    edges = [
        (1, None),
        (2, 1),
        (3, 9),
        (None, None),
        (None, 1),
        (None, 2),
        (None, 3),
        (None, 9),
    ]
    result = traverse_ancestors(
        literal_rows(spark, edges, "id bigint, parent bigint"), "id", "parent"
    )
    assert sorted_tuples(
        result.filter(isnull("id")).select("distance", "ending", nvl("top_id", lit(0)))
    ) == [
        (0, "rooted", 0),
        (1, "broken", 3),
        (1, "rooted", 1),
        (2, "rooted", 1),
    ]
    assert traverse_ancestors(
        literal_rows(spark, [], "id bigint, parent bigint"), "id", "parent"
    ).isEmpty()


def test_foreign_key_check_scans_equally_sized_tables_once_each(spark, output):
    db = Warehouse(spark, output)
    with db.transaction(verify=False):
        db.create(TableSpec("reader", (Field("id", "bigint"),), primary_key=("id",)))
        db.create(
            TableSpec(
                "loan",
                (Field("id", "bigint"),),
                foreign_keys=(ForeignKey("id", "reader", "id"),),
            )
        )
        db.append_all(
            {"reader": spark.range(ROW_COUNT), "loan": spark.range(ROW_COUNT)}
        )
    with settings(spark, NO_BROADCASTS), rows_moved(spark) as metrics:
        db.verify_tables(["loan"])
    assert metrics["read"] == 2 * ROW_COUNT


def test_deduplication_keeps_all_null_key_rows_when_key_is_nullable(spark):
    batch_df = literal_rows(
        spark, [(None, 1), (None, 1), ("a", 2), ("a", 3)], "name string, line int"
    )
    assert column(
        deduplicate_new_rows(batch_df, batch_df.limit(0), ["name"], ["line"]), "line"
    ) == [1, 1, 2]


def test_seed_comments_reports_outcomes_for_duplicate_and_incomplete_rows(
    spark, make_input
):
    comments = [
        comment(1, content=None),
        comment(2, parent=1),
        comment(3, parent=2),
        comment(4),
        comment(5, parent=9),
    ]
    comments += [
        comment(6, parent=4),
        comment(7, parent=7),
        comment(8, parent=5, user_id=None),
    ]
    input_dir = make_input(
        user_account=[account(1)], post=[post(1)], post_comment=comments * 2
    )
    expected = (
        "invalid",
        "parent_lost",
        "parent_lost",
        "loaded",
        "parent_lost",
        "loaded",
        "loaded",
        "invalid",
    )
    assert sorted_tuples(seeds.seed_comments(spark, input_dir)) == list(
        enumerate(expected, start=1)
    )
