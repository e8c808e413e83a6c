"""Intermediate tables in the cluster's shared folder.

Materializing a DataFrame there truncates its lineage and freezes its contents, so that losing an
executor neither triggers recomputation nor changes a result. It also gives Spark accurate size
statistics for deciding whether to broadcast it.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tablekeep.sources import files
from tablekeep.sources.parquet import MaterializedTable, write_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders created by `snapshot`. Only these can be released.
_created_folders: set[str] = set()
# Tables to release when the current job's innermost `scratch_scope` exits.
_scoped_tables: ContextVar[list[MaterializedTable]] = ContextVar("intermediate tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablekeep-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, namespaced by application ID."""
    return f"{shared_folder(spark)}/tablekeep/{spark.sparkContext.applicationId}/{purpose}/{uuid4().hex}"


def snapshot(
    rows: DataFrame, supersedes: MaterializedTable | None = None, **figures: Column
) -> MaterializedTable:
    """Write an intermediate table to a new folder that is deleted on application exit, unless released earlier.

    The `supersedes` table, such as the previous iteration's result, is released once the write completes.
    """
    table = write_folder(rows, new_folder(rows.sparkSession, "scratch"), **figures)
    fs, path = files.locate(rows.sparkSession, table.folder)
    fs.deleteOnExit(path)
    _created_folders.add(table.folder)
    _scoped_tables.get([]).append(table)
    if supersedes:
        release(supersedes)
    return table


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to an intermediate table and read it back, so that it is computed only once."""
    return snapshot(rows).rows


def release(*tables: MaterializedTable) -> None:
    """Delete intermediate tables created by this application. They must no longer be in use."""
    for table in tables:
        _created_folders.remove(table.folder)
        fs, path = files.locate(table.rows.sparkSession, table.folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the intermediate tables created in this block. Other jobs' tables are unaffected."""
    tables = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        release(*(table for table in tables if table.folder in _created_folders))


def outcome_of(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and release all intermediate tables that it created."""
    with scratch_scope():
        result = snapshot(compute())
        _scoped_tables.get().pop()
    _scoped_tables.get([]).append(result)
    return result.rows


@contextmanager
def short_lived(rows: DataFrame, **figures: Column) -> Iterator[MaterializedTable]:
    """Yield an intermediate table that is released when the block exits."""
    table = snapshot(rows, **figures)
    try:
        yield table
    finally:
        release(table)
