"""Read the tables in a folder by name."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import cache, cached_property, lru_cache, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tablekeep.functions.times import Period
from tablekeep.sources import files
from tablekeep.sources.manifest import load_manifest
from tablekeep.sources.parquet import list_data_files, read_folders
from tablekeep.sources.schemas import INPUT_SCHEMAS, input_spec
from tablekeep.specs import TableSpec

MAX_CACHED_FOLDER_SETS = 64
# Field metadata key that Spark's Parquet reader uses to fill in a column missing from a file.
BACKFILL_KEY = "EXISTS_DEFAULT"

Partition = tuple[str, str] | None


class Tables:
    """Reader for the tables in an input folder (`<name>.parquet`) or another job's output folder.

    An output folder is read at the version that was current when it was opened. Later commits are not visible.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.manifest = load_manifest(spark, self.folder)
        # Listing a large table's files is slow, so cache the DataFrame for each set of folders.
        self._open_input = cache(
            lambda name, path: spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
        )
        self._open_folders = lru_cache(MAX_CACHED_FOLDER_SETS)(
            lambda spec, paths: read_folders(spark, _read_schema(spec), paths)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if self.stores(name) or name in self.manifest.consumed:
            return self.read(name, self.paths(name))
        return (
            self.source[name]
            if self.source
            else self._open_input(name, *self.paths(name))
        )

    def __contains__(self, name: str) -> bool:
        if self.stores(name):
            return True
        if self.source:
            return name in self.source
        return name in INPUT_SCHEMAS and files.exists(self.spark, *self.paths(name))

    @cached_property
    def source(self) -> Tables | None:
        """The upstream reader for tables that have not been modified in this folder."""
        return (
            Tables(self.spark, self.manifest.source) if self.manifest.source else None
        )

    def during(self, name: str, column: str, period: Period) -> DataFrame:
        """Return rows whose `column` falls in `period`, pruning partitions if the table is partitioned by it."""
        if self.source and not self.stores(name) and name not in self.manifest.consumed:
            return self.source.during(name, column, period)
        spec = self.spec(name)
        in_period = period.holds(col(column))
        if not self.stores(name) or spec.time_column != column:
            return self[name].filter(in_period)
        partition_col, partition_expr = spec.partitioning

        def to_partition_value(timestamp: date) -> Column:
            return expr(
                partition_expr.replace(f"({column}", f"(TIMESTAMP_NTZ '{timestamp}'")
            )

        return (
            self.with_partition(name)
            .filter(period.holds(col(partition_col), to_partition_value) & in_period)
            .drop(partition_col)
        )

    def with_partition(self, name: str) -> DataFrame:
        """Read a stored table with its partition column appended, to enable partition pruning.

        Files written with a different layout are always scanned, and the column is computed for their rows.
        """
        spec = self.spec(name)
        partition_col, partition_expr = spec.partitioning
        paths_by_layout = self.by_levels(name)
        scans = [
            self.read(name, paths_by_layout.pop((), [])).withColumn(
                partition_col, expr(partition_expr)
            )
        ]
        schema = _read_schema(spec).add(scans[0].schema[partition_col])
        for paths in paths_by_layout.values():
            scans.append(
                self.spark.read.schema(schema)
                .options(**self.discovery(name))
                .parquet(*paths)[schema.names]
            )
        return reduce(DataFrame.union, scans)

    def by_levels(self, name: str) -> dict[tuple[str, ...], list[str]]:
        """Group a partitioned table's paths by partition columns, using () if the declared column is not first."""
        grouped: dict[tuple[str, ...], list[str]] = {}
        for path in self.paths(name):
            partition_cols = tuple(
                segment.partition("=")[0]
                for segment in self._steps(path)
                if "=" in segment
            )
            grouped.setdefault(
                (
                    partition_cols
                    if partition_cols[:1] == self.spec(name).partitioning[:1]
                    else ()
                ),
                [],
            ).append(path)
        return grouped

    def discovery(self, name: str) -> dict[str, str]:
        """Return reader options that enable partition discovery across the separate folders of each write."""
        return {
            "basePath": f"{self.folder}/{name}",
            "ignoreInvalidPartitionPaths": "true",
        }

    def stores(self, name: str) -> bool:
        """Return whether a job has written the table to this folder."""
        return name in self.manifest.folders

    def spec(self, name: str) -> TableSpec:
        """Return the table's schema and constraints."""
        if name in self.manifest.specs:
            return self.manifest.specs[name]
        return self.source.spec(name) if self.source else input_spec(name)

    def declared(self) -> list[TableSpec]:
        """Return the specs registered in this folder or its source. Local specs take precedence."""
        inherited = self.source.declared() if self.source else []
        return list(
            ({spec.name: spec for spec in inherited} | self.manifest.specs).values()
        )

    def paths(self, name: str) -> list[str]:
        """Return the files or folders that contain the table's data."""
        if self.stores(name):
            return [
                f"{self.folder}/{relative_path}"
                for relative_path in self.manifest.folders[name]
            ]
        if name in self.manifest.consumed:
            consumed = set(self.manifest.consumed[name])
            return [
                path
                for fingerprint, path in self.source.file_marks(name).items()
                if fingerprint not in consumed
            ]
        return (
            self.source.paths(name)
            if self.source
            else [f"{self.folder}/{name}.parquet"]
        )

    def file_marks(self, name: str) -> dict[str, str]:
        """Return a table's file paths, keyed by a fingerprint that changes if the file is redelivered."""
        fingerprint_expr = "concat_ws(' ', path, length, unix_millis(modificationTime))"
        return dict(
            list_data_files(self.spark, self.paths(name))
            .selectExpr(fingerprint_expr, "path")
            .collect()
        )

    def parts(self, name: str) -> dict[str, list[str]]:
        """Group a table's paths by write if stored here, otherwise by file fingerprint. A group never gains rows."""
        if not self.stores(name):
            return {
                fingerprint: [path]
                for fingerprint, path in self.file_marks(name).items()
            }
        grouped: dict[str, list[str]] = {}
        for path in self.paths(name):
            grouped.setdefault(self.write_of(path), []).append(path)
        return grouped

    def write_of(self, path: str) -> str:
        """Return the folder of the write that produced `path`, relative to the output folder."""
        return "/".join(self._steps(path)[:2])

    def partition_of(self, path: str) -> Partition:
        """Return the partition column and value of a stored path, or None if it is unpartitioned."""
        partition_col, separator, value = "".join(self._steps(path)[2:3]).partition("=")
        return (
            (partition_col, unquote(value))
            if separator and not partition_col.startswith("_")
            else None
        )

    def partitions(self, name: str) -> dict[Partition, list[str]]:
        """Group a stored table's paths by partition."""
        grouped: dict[Partition, list[str]] = {}
        for path in self.paths(name):
            grouped.setdefault(self.partition_of(path), []).append(path)
        return grouped

    def partition_paths(self, name: str, predicate: Callable[[str], bool]) -> list[str]:
        """Return the paths whose partition value satisfies `predicate`, plus any unpartitioned paths."""
        path_groups = (
            paths
            for key, paths in self.partitions(name).items()
            if key is None or predicate(key[1])
        )
        return [path for paths in path_groups for path in paths]

    def read(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Read the given paths of a stored table."""
        return self._open_folders(self.spec(name), tuple(sorted(paths)))

    def _steps(self, path: str) -> list[str]:
        return path.removeprefix(f"{self.folder}/").split("/")


def _read_schema(spec: TableSpec) -> StructType:
    schema = StructType.fromDDL(spec.ddl)
    for field in spec.fields:
        if field.backfill:
            schema[field.name].metadata = {BACKFILL_KEY: field.backfill}
    return schema
