"""Shared test helpers."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablekeep.sources import files
from tablekeep.sources.scratch import new_folder
from tablekeep.sources.tables import Tables
from tablekeep.warehouse import Warehouse
from tests.comparison import sorted_tuples

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class Stopped(Exception):
    """Raised to simulate a run being killed."""


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stop_at_write(monkeypatch, table: str, skip: int = 0) -> Iterator[None]:
    """Simulate a crash right after files are written for `table`, letting its first `skip` writes succeed."""
    original_write = Warehouse._write
    written_tables = []

    def write_then_crash(db, spec, rows, layout):
        result = original_write(db, spec, rows, layout)
        written_tables.append(spec.name)
        if spec.name == table and written_tables.count(table) > skip:
            raise Stopped(table)
        return result

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_write", write_then_crash)
        yield


def read_published_tables(spark: SparkSession, folder: str) -> dict[str, list[tuple]]:
    """Return the sorted rows of every published table in an output folder."""
    tables = Tables(spark, folder)
    return {name: sorted_tuples(tables[name]) for name in tables.manifest.folders}


def list_data_files(folder: str) -> set[Path]:
    """Recursively list the Parquet data files in a folder, including unreferenced ones."""
    return set(Path(folder).rglob("part-*.parquet"))


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the session's intermediate tables."""
    return set(
        files.list_subfolders(spark, new_folder(spark, "scratch").rpartition("/")[0])
    )


@contextmanager
def writing_plans(monkeypatch) -> Iterator[dict[str, list[str]]]:
    """Capture the physical plan of every warehouse write, grouped by table."""
    original_write = Warehouse._write
    plans = defaultdict(list)

    def capture_plan_then_write(db, spec, rows, layout):
        plans[spec.name].append(rows._jdf.queryExecution().executedPlan().toString())
        return original_write(db, spec, rows, layout)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_write", capture_plan_then_write)
        yield plans


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order."""
    return [value for (value,) in sorted_tuples(df.select(name))]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows `read` from files and `shuffled` in the block, filled from executor metrics on exit."""
    executor = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    metric_names = {
        "read": "recordsRead",
        "shuffled": "shuffleRecordsWritten",
        "bytes shuffled": "shuffleBytesWritten",
    }

    def read_metrics() -> Counter:
        return Counter(
            {
                key: executor.metricRegistry().counter(name).getCount()
                for key, name in metric_names.items()
            }
        )

    baseline, deltas = read_metrics(), Counter()
    yield deltas
    deltas.update(read_metrics() - baseline)


def count_files_read(df: DataFrame) -> int:
    """Run a query and return the number of files scanned. The query must not contain shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    file_metrics = (
        scans.apply(i).metrics().get("numFiles") for i in range(scans.size())
    )
    return sum(metric.get().value() for metric in file_metrics if metric.isDefined())
