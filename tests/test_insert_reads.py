"""Test that an insert evaluates its input batch once, regardless of the number of lookups."""

from unittest.mock import Mock

import pytest

from tablekeep import loading
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.scratch import materialize
from tablekeep.specs import Field, ForeignKey, TableSpec
from tablekeep.warehouse import Warehouse
from tests.comparison import tuples
from tests.helpers import NO_BROADCASTS, column, rows_moved, settings

TEAM_COUNT = 50_000
TEAM = TableSpec("team", (Field("team_id", "bigint"),), primary_key=("team_id",))
GAME = TableSpec(
    "game",
    (
        Field("game_id", "bigint", generated=True),
        Field("home", "bigint"),
        Field("away", "bigint"),
    ),
    primary_key=("game_id",),
    foreign_keys=(
        ForeignKey("home", "team", "team_id"),
        ForeignKey("away", "team", "team_id"),
    ),
)


@pytest.fixture
def db(spark, output) -> Warehouse:
    warehouse = Warehouse(spark, output)
    with warehouse.transaction(verify=False):
        warehouse.create(TEAM)
        warehouse.create(GAME)
        warehouse.append("team", spark.range(TEAM_COUNT).toDF("team_id"))
    return warehouse


@pytest.fixture
def lookups(spark) -> dict:
    """Return lookup tables that map each source ID (stored ID + 7) to its stored ID."""
    return {
        fk_col: spark.range(TEAM_COUNT).selectExpr(
            f"id + 7 AS {fk_col}", "id AS stored_id"
        )
        for fk_col in ("home", "away")
    }


def test_batch_as_large_as_its_lookups_is_scanned_once(spark, db, lookups, monkeypatch):
    batch_df = materialize(
        spark.range(TEAM_COUNT).selectExpr("id AS line", "id + 7 AS home", "7L AS away")
    )
    monkeypatch.setattr(
        loading, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    with settings(spark, NO_BROADCASTS):
        loading.insert(db, "game", batch_df, "line", lookups)
        assert (
            materialize_spy.call_args_list[0]
            .args[0]
            ._jdf.queryExecution()
            .sparkPlan()
            .toString()
            .count("FileScan")
            == 1
        )
    assert column(db["game"], "home") == list(range(TEAM_COUNT))


def test_small_batch_with_null_unknown_and_duplicate_foreign_keys_avoids_full_lookup_shuffle(
    spark, db, lookups
):
    games = [(1, 7, 8), (2, None, 8), (3, 0, 8), (4, 7, 0), (5, 7, 8)]
    batch_df = materialize(
        literal_rows(spark, games, "line int, home int, away int").coalesce(1)
    )
    with settings(spark, NO_BROADCASTS), rows_moved(spark) as metrics:
        result = loading.insert(db, "game", batch_df, "line", lookups)
    assert tuples(
        result.orderBy("line").select("game_id", "home", "away", "reason")
    ) == [
        (1, 0, 1, None),
        (2, None, 1, None),
        (None, None, 1, "home_unknown"),
        (None, 0, None, "away_unknown"),
        (3, 0, 1, None),
    ]
    assert 0 < metrics["shuffled"] < 500
    assert loading.insert(db, "game", batch_df.limit(0), "line", lookups).isEmpty()
