"""A cascading delete scans a stored table once and rewrites only the files that contain matching rows."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, isnull

from tablekeep.maintenance import delete_rows, plan_delete, apply_delete_plan
from tablekeep.specs import Field, ForeignKey, OnDelete, TableSpec
from tablekeep.warehouse import Warehouse
from tests.comparison import sorted_tuples
from tests.helpers import NO_BROADCASTS, column, rows_moved, settings

PLAYERS, FILES = 40_000, 4
TEAM = TableSpec("team", (Field("team_id", "bigint"),), primary_key=("team_id",))
PLAYER = TableSpec(
    "player",
    (Field("player_id", "bigint"), Field("team_id", "bigint")),
    primary_key=("player_id",),
    foreign_keys=(ForeignKey("team_id", "team", "team_id", OnDelete.CASCADE),),
)


@pytest.fixture
def db(spark, tmp_path) -> Warehouse:
    """Create a warehouse with one team per 100 players, plus a final team with no players.

    The first player in each group of 100 has a null team_id.
    """
    warehouse = Warehouse(spark, str(tmp_path / "first league"))
    players_df = spark.range(0, PLAYERS, 1, FILES).selectExpr(
        "id player_id", "if(id % 100 > 0, id DIV 100, NULL) team_id"
    )
    with warehouse.transaction(verify=False):
        warehouse.create(TEAM)
        warehouse.create(PLAYER)
        warehouse.append_all(
            {
                "team": spark.range(PLAYERS // 100 + 1).toDF("team_id"),
                "player": players_df,
            }
        )
    return warehouse


@pytest.mark.parametrize("limits", [NO_BROADCASTS, {}], ids=["shuffled", "broadcast"])
def test_cascade_scans_child_table_once_and_rewrites_only_affected_file(
    spark, db, limits
):
    files_before = set(db["player"].inputFiles())
    with settings(spark, limits):
        with rows_moved(spark) as plan_metrics:
            delete_plan = plan_delete(db, "team", col("team_id") == 3)
        with rows_moved(spark) as apply_metrics:
            apply_delete_plan(db, delete_plan)
    assert column(db["player"], "player_id") == [*range(301), *range(400, PLAYERS)]
    assert len(files_before & set(db["player"].inputFiles())) == FILES - 1
    assert 0 < apply_metrics["read"] < 0.6 * PLAYERS
    assert plan_metrics["read"] < 1.1 * PLAYERS and plan_metrics["shuffled"] < 1_000


def test_unaffected_or_empty_table_is_not_rewritten(db):
    paths_before = db.paths("player")
    delete_rows(db, "team", col("team_id") == PLAYERS // 100)
    delete_rows(db, "team", isnull("team_id"))
    assert db.paths("player") == paths_before
    with db.transaction():
        db.truncate("player")
    assert delete_rows(db, "team", col("team_id") == 3)["player"].isEmpty()
    assert db["team"].count() == PLAYERS // 100 - 1


def test_deletes_rows_moved_to_other_files_after_planning(db):
    delete_plan = plan_delete(db, "team", col("team_id") == 3)
    db.replace_all({"player": db["player"]})
    apply_delete_plan(db, delete_plan)
    assert column(db["player"], "player_id") == [*range(301), *range(400, PLAYERS)]


def test_deletes_duplicate_id_from_all_files_of_table_without_primary_key(
    spark, output
):
    db = Warehouse(spark, output)
    with db.transaction():
        db.create(replace(PLAYER, primary_key=(), foreign_keys=()))
        for team_id in (1, 2):
            db.append(
                "player",
                spark.range(2).selectExpr("id AS player_id", f"{team_id}L AS team_id"),
            )
    condition = expr("player_id = 0 AND team_id = 1")
    apply_delete_plan(
        db, plan_delete(db, "player", condition, [replace(PLAYER, foreign_keys=())])
    )
    assert sorted_tuples(db["player"]) == [(1, 1), (1, 2)]
