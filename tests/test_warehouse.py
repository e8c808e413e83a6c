from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, input_file_name, lit, when, xxhash64

from tablekeep import maintenance
from tablekeep.loading import insert
from tablekeep.operators.changes import delete_where, update_where
from tablekeep.operators.integrity import IntegrityError
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.scratch import shared_folder
from tablekeep.sources.tables import Tables
from tablekeep.specs import Check, Field, ForeignKey, TableSpec
from tablekeep.warehouse import Warehouse
from tests.comparison import sorted_tuples
from tests.helpers import column, list_data_files, read_published_tables
from tests.inputs import store

TEAM = TableSpec(
    "team",
    (Field("team_id", "smallint"), Field("code", "string", max_length=3)),
    primary_key=("team_id",),
    unique_keys=(("code",),),
    checks=(Check("positive", "team_id > 0"),),
)
PLAYER = TableSpec(
    "player",
    (Field("team_id", "smallint"),),
    foreign_keys=(ForeignKey("team_id", "team", "team_id"),),
)


def list_obsolete_folders(db: Warehouse) -> list[str]:
    return sorted(
        {
            path.rpartition("/")[0]
            for path in column(maintenance.obsolete_files(db), "path")
        }
    )


@pytest.fixture
def teams(spark):
    return lambda *rows: literal_rows(spark, rows, "team_id bigint, code string")


@pytest.fixture
def db(spark, output, teams) -> Warehouse:
    """Return a warehouse seeded with one team and one player on that team."""
    warehouse = Warehouse(spark, output)
    with warehouse.transaction():
        for spec in (TEAM, PLAYER):
            warehouse.create(spec)
            warehouse.append(spec.name, teams((1, "one")))
    return warehouse


def test_uncommitted_changes_are_visible_only_inside_transaction(
    spark, db, teams, output
):
    old_snapshot = Tables(spark, output)
    with db.transaction():
        db.append("team", teams((2, None), (3, None), (4, "ONE")))
        db.append("player", db["team"])
        assert column(Tables(spark, output)["player"], "team_id") == [1]
    assert column(Tables(spark, output)["player"], "team_id") == [1, 1, 2, 3, 4]
    assert column(old_snapshot["player"], "team_id") == [1]
    assert Tables(spark, output).manifest.specs == {"team": TEAM, "player": PLAYER}


@pytest.mark.parametrize(
    ("table", "rows", "complaint"),
    [
        ("team", [(None, "new")], "team_id_missing"),
        ("team", [(2, "long")], "code_too_long"),
        ("team", [(-2, "new")], "positive"),
        ("team", [(1, "new")], "key of team"),
        ("team", [(2, "new"), (3, "new")], "key of team"),
        ("player", [(2, None)], "link from player to team"),
    ],
)
def test_constraint_violation_rolls_back_transaction(
    spark, db, teams, output, table, rows, complaint
):
    before = read_published_tables(spark, output)
    with pytest.raises(IntegrityError, match=complaint), db.transaction():
        db.append("player", teams((1, None), (None, None)))
        db.append(table, teams(*rows))
    assert read_published_tables(spark, output) == before
    assert db["player"].count() == 1


def test_append_rejects_numeric_overflow(db, teams):
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"), db.transaction():
        db.append("team", teams((40_000, "big")))


def test_truncate_preserves_schema_and_enforces_foreign_keys(db):
    with pytest.raises(IntegrityError, match="link from player"), db.transaction():
        db.truncate("team")
    with db.transaction():
        db.truncate("team")
        db.truncate("player")
    assert db["team"].isEmpty()
    assert db["team"].dtypes == [("team_id", "smallint"), ("code", "string")]


def test_drop_cascade_removes_foreign_keys_and_keeps_child_rows(db):
    with pytest.raises(IntegrityError, match="cannot drop"), db.transaction():
        db.drop("team")
    with db.transaction():
        db.drop("team", cascade=True)
        db.drop("team")
    assert "team" not in db
    assert db.spec("player").foreign_keys == ()
    assert db["player"].count() == 1


def test_stale_writer_cannot_commit(spark, db, output):
    concurrent_writer = Warehouse(spark, output)
    for commit_index in range(5):
        with concurrent_writer.transaction():
            concurrent_writer.note("turn", commit_index)
        assert Warehouse(spark, output).noted("turn") == commit_index
    with pytest.raises(FileExistsError), db.transaction():
        db.note("turn", "late")
    assert Warehouse(spark, output).noted("turn") == 4


def test_cascading_delete_requires_declared_key(spark, awkward, output):
    with pytest.raises(ValueError, match="store is not declared"):
        maintenance.delete_rows(Warehouse(spark, output, awkward), "store", lit(True))


def test_writes_require_transaction(db):
    with pytest.raises(RuntimeError, match="inside transaction"):
        db.truncate("player")


def test_source_tables_are_copied_on_write(spark, make_input, output):
    source = make_input(store=[store(1)])
    files_before = sorted(Path(source).rglob("*"))
    db = Warehouse(spark, output, source)
    with db.transaction():
        db.append("store", Tables(spark, make_input(store=[store(2)]))["store"])
    reopened = Tables(spark, output)
    assert column(reopened["store"], "store_id") == [1, 2]
    assert all(path.startswith(output) for path in reopened.paths("store"))
    assert reopened["film"].isEmpty()
    with pytest.raises(ValueError, match="truncate it instead"), db.transaction():
        db.drop("store")
    assert sorted(Path(source).rglob("*")) == files_before


def test_add_check_validates_existing_rows_and_later_writes(spark, db, teams, output):
    with pytest.raises(IntegrityError):
        maintenance.add_check(db, "team", Check("short", "length(code) < 3"))
    maintenance.add_check(db, "team", Check("lower", "code = lower(code)"))
    new_writer = Warehouse(spark, output)
    assert [check.name for check in new_writer.spec("team").checks] == [
        "positive",
        "lower",
    ]
    with pytest.raises(IntegrityError, match="lower"), new_writer.transaction():
        new_writer.append("team", teams((2, "TWO")))


def test_compaction_reaches_target_size_and_skips_compact_partitions(spark, output):
    db = Warehouse(spark, output)
    df = spark.range(0, 60_000, numPartitions=12).select(
        "id", xxhash64("id").alias("noise")
    )
    with db.transaction():
        db.create_as(
            "numbers", df, {"kind": when(col("id") < 5, "a few").otherwise("the: rest")}
        )
    partitions_before = db.partitions("numbers")
    size = maintenance.table_sizes(db, ["numbers"]).first()
    maintenance.compact(db, "numbers", target_bytes=size.total_bytes // 3)
    assert (
        size.file_count,
        maintenance.table_sizes(db, ["numbers"]).first().file_count,
    ) == (13, 4)
    assert db.partitions("numbers").keys() == partitions_before.keys()
    assert (
        db.partitions("numbers")["kind", "a few"] == partitions_before["kind", "a few"]
    )
    assert maintenance.fingerprint(db["numbers"]) == maintenance.fingerprint(df)
    assert list_obsolete_folders(db) == partitions_before["kind", "the: rest"]


def test_compaction_merges_small_appends_without_rewriting_large_files(spark, tmp_path):
    db = Warehouse(spark, str(tmp_path / "with space é"))
    for start, end in [(0, 50_000), (50_000, 50_001), (50_001, 50_002)]:
        db.append_all({"numbers": spark.range(start, end, numPartitions=1)})
    large_path, *small_paths = db.paths("numbers")
    maintenance.compact(db, "numbers", target_bytes=200_000)
    assert db.paths("numbers")[:-1] == [large_path]
    assert list_obsolete_folders(db) == small_paths
    assert maintenance.fingerprint(db["numbers"]) == maintenance.fingerprint(
        spark.range(50_002)
    )


def test_fingerprint_detects_value_moved_between_columns(spark):
    left_df, right_df = (
        literal_rows(spark, [row], "a int, b int") for row in ((1, None), (None, 1))
    )
    assert maintenance.fingerprint(left_df) != maintenance.fingerprint(right_df)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_compaction_merges_small_files_when_file_sizes_are_skewed(spark, output):
    db = Warehouse(spark, output)
    db.create_all(
        {"numbers": spark.range(20, 50_000, 1, 1).union(spark.range(0, 20, 1, 20))}
    )
    large_file = max(list_data_files(output), key=lambda path: path.stat().st_size)
    maintenance.compact(db, "numbers", target_bytes=large_file.stat().st_size)
    assert sorted(
        path.endswith(large_file.name) for path in db["numbers"].inputFiles()
    ) == [False, True]
    assert maintenance.fingerprint(
        Tables(spark, output)["numbers"]
    ) == maintenance.fingerprint(spark.range(50_000))


def test_parallel_compaction_preserves_all_partitions(spark, output):
    db = Warehouse(spark, output)
    with db.transaction():
        db.create_as("numbers", spark.range(0, 160, 1, 2), {"kind": col("id") % 16})
    maintenance.compact(db, "numbers")
    assert (len(db["numbers"].inputFiles()), column(db["numbers"], "id")) == (
        16,
        list(range(160)),
    )


def test_compaction_splits_oversized_file_into_contiguous_ranges(spark, output):
    db = Warehouse(spark, output)
    db.create_all({"numbers": spark.range(0, 50_000, 1, 1)})
    maintenance.compact(
        db, "numbers", target_bytes=list_data_files(output).pop().stat().st_size // 4
    )
    file_stats = (
        db["numbers"]
        .groupBy(input_file_name())
        .agg(count("*"), F.max("id") - F.min("id") + 1)
        .collect()
    )
    assert [row_count == id_span for _, row_count, id_span in file_stats] == [True] * 4


def test_change_rewrites_only_affected_files(spark, tmp_path):
    folder = str(tmp_path / "with space é%")
    db = Warehouse(spark, folder)
    with db.transaction():
        db.create_as(
            "numbers",
            spark.range(0, 40, 1, 4).withColumn("mark", lit(0)),
            {"kind": lit("a: b")},
        )
    initial_files = set(db["numbers"].inputFiles())
    assert column(
        db.change("numbers", partial(delete_where, condition=expr("id IN (3, 4)"))),
        "id",
    ) == [3, 4]
    update_mark = partial(
        update_where, condition=expr("id = 39"), values={"mark": lit(1)}
    )
    assert sorted_tuples(db.change("numbers", update_mark)) == [(39, 1)]
    assert len(initial_files.intersection(db["numbers"].inputFiles())) == 2
    assert read_published_tables(spark, folder)["numbers"] == [
        (n, int(n == 39)) for n in range(40) if n not in (3, 4)
    ]
    files_before = list_data_files(folder)
    version_before = db.manifest.version
    assert db.change(
        "numbers", partial(delete_where, condition=expr("id = 3"))
    ).isEmpty()
    assert (list_data_files(folder), db.manifest.version) == (
        files_before,
        version_before,
    )


@pytest.mark.parametrize(
    ("table", "values", "complaint"),
    [
        ("team", None, "link from player"),
        ("team", {"team_id": 7}, "link from player"),
        ("team", {"code": "two"}, "key of team"),
        ("player", {"team_id": 7}, "link from player"),
    ],
)
def test_change_enforces_unique_and_foreign_keys(db, teams, table, values, complaint):
    db.append_all({"team": teams((2, "two"))})
    change = (
        partial(update_where, values={name: lit(values[name]) for name in values})
        if values
        else delete_where
    )
    with pytest.raises(IntegrityError, match=complaint):
        db.change(table, partial(change, condition=col("team_id") == 1))


def test_appended_rows_are_still_validated_after_file_rewrite(db, teams):
    with pytest.raises(IntegrityError, match="key of team"), db.transaction():
        db.append("team", teams((1, "dup"), (3, "x")).coalesce(1))
        db.change("team", partial(delete_where, condition=col("team_id") == 3))


def test_reclaim_deletes_only_obsolete_files_from_same_writer(spark, db, teams, output):
    files_before = list_data_files(output)
    new_writer = Warehouse(spark, output)
    for code in ("two", "ten"):
        new_writer.replace_all({"team": teams((1, code))})
    new_writer.reclaim()
    assert len(list_data_files(output) - files_before) == 1
    assert list_data_files(output) > files_before
    assert read_published_tables(spark, output)["team"] == [(1, "ten")]


def test_insert_applies_generated_ids_defaults_and_constraints_from_spec(spark, db):
    fields = (
        Field("coach_id", "bigint", generated=True),
        Field("team_id", "smallint"),
        Field("name", "string", max_length=5),
        Field("badge", "int"),
        Field("level", "int", required=True, default="1"),
    )
    spec = TableSpec(
        "coach",
        fields,
        ("coach_id",),
        (("badge",),),
        PLAYER.foreign_keys,
        (),
        ("team_id", "name"),
    )
    with db.transaction():
        db.create(spec)
        db.append("coach", literal_rows(spark, [(70, 1, "Ada", 5, 3)], spec.ddl))
    rows = [
        (1, 1, "Ada", 6),
        (2, 1, "Bo", 5),
        (3, 9, "Cy", 7),
        (4, 1, "Overlong", 7),
        (5, 1, "Di", 7),
        (6, 1, "Ed", 7),
    ]
    rows += [(7, None, "Flo", None), (8, None, "Flo", None)]
    input_df = literal_rows(
        spark, rows, "line int, team_id int, name string, badge int"
    )
    assert sorted_tuples(
        insert(db, "coach", input_df, "line").select("line", "reason", "coach_id")
    ) == [
        (1, "duplicate", None),
        (2, "badge_taken", None),
        (3, "team_id_unknown", None),
        (4, "name_too_long", None),
        (5, None, 71),
        (6, "badge_taken", None),
        (7, None, 72),
        (8, None, 73),
    ]
    assert sorted_tuples(db["coach"].select("coach_id", "level")) == [
        (70, 3),
        (71, 1),
        (72, 1),
        (73, 1),
    ]
    assert column(db["coach_insert_refused"], "line") == [1, 2, 3, 4, 6]


def test_exposed_views_reflect_all_commits_and_are_read_only(spark, db, teams, output):
    db.expose("league", ["team", "player"])
    new_writer = Warehouse(spark, output)
    new_writer.append_all({"team": teams((2, "two"), (3, "six"))})
    new_writer.change("team", partial(delete_where, condition=col("team_id") == 2))
    with new_writer.transaction():
        new_writer.truncate("player")
    assert sorted_tuples(spark.sql("SELECT * FROM team")) == [(1, "one"), (3, "six")]
    assert (spark.table("player").dtypes, spark.table("player").count()) == (
        [("team_id", "smallint")],
        0,
    )
    for statement in ("INSERT INTO team VALUES (1, 'dup')", "TRUNCATE TABLE team"):
        with pytest.raises(AnalysisException):
            spark.sql(statement)
    with new_writer.transaction():
        new_writer.drop("player")
    assert not spark.catalog.tableExists("league.player")


def test_expose_does_not_replace_catalog_table_with_view(spark, db):
    spark.sql("CREATE NAMESPACE occupied")
    spark.range(3).write.saveAsTable("occupied.player")
    with pytest.raises(AnalysisException):
        db.expose("occupied", ["player"])
    assert spark.table("occupied.player").count() == 3
