"""Atomic, constraint-checked writes to the tables of an output folder."""

import logging
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from itertools import takewhile
from threading import Lock
from typing import Any, TypeVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from tablekeep.functions.numbers import is_integer
from tablekeep.operators.bloom import max_filter_keys, should_prefilter
from tablekeep.operators.changes import (
    CHANGED,
    REMOVED,
    Change,
    Deletion,
    LocatedChange,
    Update,
    conform_to_spec,
)
from tablekeep.operators.integrity import (
    IntegrityError,
    raise_on_violations,
    first_failed_check,
    find_referenced_deleted_keys,
    missing_parents,
    repeated_keys,
    row_rules,
)
from tablekeep.operators.joins import prefilter_keys, bloom_semi_join, stack
from tablekeep.session import run_concurrently
from tablekeep.sources import files
from tablekeep.sources.catalog import refresh_view, use_namespace
from tablekeep.sources.manifest import Manifest, publish_manifest
from tablekeep.sources.parquet import MaterializedTable, list_data_files, write_folder
from tablekeep.sources.scratch import new_folder
from tablekeep.sources.tables import Tables
from tablekeep.specs import OnDelete, TableSpec

log = logging.getLogger(__name__)

T = TypeVar("T")
# Partition directory levels by name, outermost first. The outermost defines the table's partitions. A layout of None
# uses the declared partitioning. Leading levels may be constant strings, which avoids sorting by them on write.
Layout = Mapping[str, Column | str]
# Characters that Spark escapes in partition directory names.
ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
# Captures a data file's path relative to the output folder: table name, write directory, and remaining path.
DATA_FILE_PATTERN = re.compile(r".*/([^/]+/\d+-[0-9a-f]{32}/.+)")


@dataclass
class _UnvalidatedChanges:
    """Changes awaiting constraint validation: a transaction's `writes` by directory, and the `appends` among them.

    A table in `shrunk` may have lost any of its keys. Other tables can only have lost the keys of their `former` rows.
    """

    writes: set[str] = field(default_factory=set)
    appends: set[str] = field(default_factory=set)
    shrunk: set[str] = field(default_factory=set)
    former: dict[str, list[DataFrame]] = field(default_factory=dict)


class Warehouse(Tables):
    """An output folder of tables, modified by a single writer at a time inside `transaction()`.

    If `folder` is omitted, a new one is allocated in the shared folder. Unmodified tables are read
    from `source`, which is never written to. `run_time` is the fixed time used for all defaults and
    timestamps in this run. Files are never overwritten, so a DataFrame read before a change keeps
    returning the old snapshot. Opening the folder with its `source` ingests late-arriving files for
    tables that were already copied from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        source: str | None = None,
        run_time: datetime | None = None,
    ):
        super().__init__(
            spark, files.qualify_path(spark, str(folder or new_folder(spark, "output")))
        )
        if source and files.qualify_path(spark, str(source)) != self.folder:
            self.manifest.source = files.qualify_path(spark, str(source))
        self.run_time = run_time or datetime.now()
        self._in_transaction = False
        self._untested = _UnvalidatedChanges()
        self._own_writes: dict[str, MaterializedTable] = {}
        # Serializes updates to a table's folder list when several threads write to it concurrently.
        self._turn = Lock()
        self._copying: dict[str, Lock] = {}
        if source:
            self._take_in_late_files()

    @contextmanager
    def transaction(self, verify: bool = True) -> Iterator[None]:
        """Commit the block's changes if it succeeds and all key and foreign key constraints hold.

        Reads inside the block see its earlier writes. A nested block joins the outer transaction and
        is not rolled back independently. Changes that cannot violate these constraints, such as rewriting
        the same rows, can disable `verify` to avoid the validation shuffles.
        """
        if self._in_transaction:
            yield
            return
        snapshot = self.manifest
        self.manifest, self._in_transaction, self._untested = (
            deepcopy(snapshot),
            True,
            _UnvalidatedChanges(),
        )
        try:
            yield
            if self.manifest != snapshot:
                if verify:
                    self.verify()
                self.manifest = publish_manifest(self.spark, self.folder, self.manifest)
                log.info(
                    "published version %d of %s", self.manifest.version, self.folder
                )
        except BaseException:
            self.manifest = snapshot
            raise
        finally:
            self._in_transaction = False
        self._refresh_views(since=snapshot)

    def verify(self) -> None:
        """Raise `IntegrityError` if the transaction's changes so far violate a key or foreign key constraint."""
        self._test(self.declared(), self._untested)
        self._untested = _UnvalidatedChanges()

    def verify_tables(self, names: Collection[str]) -> None:
        """Raise `IntegrityError` if any row of the given stored tables violates a key or foreign key constraint."""
        self._test(
            map(self.spec, names),
            _UnvalidatedChanges(
                {write_id for name in names for write_id in self.parts(name)}
            ),
        )

    def create(self, spec: TableSpec) -> None:
        """Create an empty table unless one with that name is already stored."""
        if not self.stores(spec.name):
            self._set(spec, [])

    def alter(self, spec: TableSpec) -> None:
        """Set the schema and constraints for future writes. The caller must ensure that existing rows conform."""
        if self.stores(spec.name):
            added_columns = [
                column
                for column in spec.columns
                if column not in self.spec(spec.name).columns
            ]
            for write_id in self.parts(spec.name) if added_columns else []:
                self._draft.lacking[write_id] = [
                    *self._draft.lacking.get(write_id, []),
                    *added_columns,
                ]
        self._draft.specs[spec.name] = spec

    def drop(self, name: str, cascade: bool = False) -> None:
        """Drop a stored table if it exists. `cascade` drops foreign keys that reference it, but never child rows."""
        if self.source and name in self.source:
            raise ValueError(
                f"{name} would still be read from {self.source.folder}; truncate it instead"
            )
        for child in self.declared():
            parents = {fk.parent for fk in child.foreign_keys}
            if name in parents and child.name != name:
                if not cascade:
                    raise IntegrityError(
                        f"cannot drop {name} while {child.name} has a foreign key to it"
                    )
                self.alter(child.linked_only_to(parents - {name}))
        self._draft.specs.pop(name, None)
        self._draft.folders.pop(name, None)

    def truncate(self, name: str) -> None:
        """Remove all rows without reading the table, keeping its schema and constraints.

        For a table read from the source, only the files delivered so far are excluded. Later files are still read.
        """
        self._untested.shrunk.add(name)
        if self.source and not self.stores(name):
            self._draft.consumed[name] = sorted(self.source.file_marks(name))
        else:
            self._set(self.spec(name), [])

    def create_as(
        self, name: str, rows: DataFrame, layout: Layout | None = None
    ) -> MaterializedTable:
        """Create or replace a table from a query result, using the result's schema."""
        self.alter(TableSpec.from_schema(name, rows.schema))
        self._draft.folders[name] = []
        self._draft.copied.get(self.manifest.source, {}).pop(name, None)
        return self.replace(name, rows, layout)

    def replace(
        self, name: str, rows: DataFrame, layout: Layout | None = None
    ) -> MaterializedTable:
        """Replace a table's contents with `rows`, which may be derived from the table itself."""
        return self.replace_folders(name, None, rows, layout)

    def replace_folders(
        self,
        name: str,
        paths: Collection[str] | None,
        rows: DataFrame,
        layout: Layout | None = None,
    ) -> MaterializedTable:
        """Replace the given folders or files of a stored table with `rows`, leaving the rest unchanged."""
        written = self._put(name, paths, rows, layout)[0]
        self._untested.writes.add(self.write_of(written.folder))
        self._untested.shrunk.add(name)
        return written

    def append(
        self, name: str, rows: DataFrame, layout: Layout | None = None
    ) -> MaterializedTable:
        """Append rows without rewriting existing data, and return the appended rows.

        A source table is copied into the warehouse on its first write. A missing table is created.
        """
        if name not in self:
            return self.create_as(name, rows, layout)
        jobs = [partial(self._write, self.spec(name), rows, layout)]
        if not self.stores(name):
            jobs.append(partial(self._copy_once, name, layout))
        written, folders = run_concurrently(self.spark, jobs)[0]
        with self._turn:
            self._set(self.spec(name), self.paths(name) + folders)
        self._untested.writes.add(self.write_of(written.folder))
        self._untested.appends.add(self.write_of(written.folder))
        return written

    def change(
        self, name: str, change: Change, returning: bool = True
    ) -> DataFrame | None:
        """Apply an update or delete, and return the affected rows unless `returning` is False.

        Only files containing matching rows are rewritten, so a change with no matches writes nothing. The
        first change to a source table copies it into the warehouse, applying the change during the copy.

        The write that stores the result also captures the returned rows: updated rows are flagged by a marker column
        hidden from table readers, and deleted rows go to a sibling folder. They therefore match exactly what was stored
        or deleted, even if the change uses the current time or random values, and the old files are not scanned again.
        """
        with self.transaction():
            matched_files = self._files_hit(name, change) if self.stores(name) else None
            if matched_files == []:
                return self.read(name, []) if returning else None
            result = change(
                original_df := (
                    self[name]
                    if matched_files is None
                    else self.read(name, matched_files)
                )
            )
            is_update = isinstance(result, Update)
            written, deleted_paths = self._put(
                name,
                matched_files,
                result.marked if returning or is_update else result.kept,
            )
            preimage_df = (
                self.read(name, deleted_paths)
                if returning and not is_update
                else original_df
            )
            self._account_for(
                name,
                result,
                matched_files or [],
                self.write_of(written.folder),
                preimage_df,
            )
        if not returning:
            return None
        return written.rows.filter(CHANGED).drop(CHANGED) if is_update else preimage_df

    def create_all(
        self, dataframes: Mapping[str, DataFrame]
    ) -> dict[str, MaterializedTable]:
        """Run `create_as` for several tables concurrently in one transaction."""
        return self._side_by_side(self.create_as, dataframes)

    def replace_all(
        self, dataframes: Mapping[str, DataFrame]
    ) -> dict[str, MaterializedTable]:
        """Run `replace` for several tables concurrently in one transaction."""
        return self._side_by_side(self.replace, dataframes)

    def append_all(
        self, dataframes: Mapping[str, DataFrame]
    ) -> dict[str, MaterializedTable]:
        """Run `append` for several tables concurrently in one transaction."""
        return self._side_by_side(self.append, dataframes)

    def change_all(
        self, changes: Mapping[str, Change], returning: bool = True
    ) -> dict[str, DataFrame | None]:
        """Run `change` for several tables concurrently in one transaction."""
        return self._side_by_side(partial(self.change, returning=returning), changes)

    def expose(self, namespace: str, names: Iterable[str]) -> None:
        """Switch to a namespace and register the tables there as views that are refreshed after every change.

        Previously registered views that are not in `names` are left unchanged.
        """
        use_namespace(self.spark, namespace, self.folder)
        views = dict.fromkeys(names, namespace)
        if views == self.manifest.views and not self._in_transaction:
            self._refresh_views(since=Manifest())
        with self.transaction():
            self._draft.views = views

    def reclaim(self) -> None:
        """Vacuum folders and files written by this instance that no table references any more.

        DataFrames backed by the deleted files fail afterwards. Files written by other runs are never deleted.
        """
        if self._in_transaction:
            raise RuntimeError(
                "space can only be reclaimed once the transaction is published"
            )
        live_paths = {
            write_id: paths
            for name in self.manifest.folders
            for write_id, paths in self.parts(name).items()
        }
        stale_paths = [
            self._own_writes.pop(write_id).folder
            for write_id in self._own_writes.keys() - live_paths
        ]
        dirs_to_scan = {
            write_id: w.folder
            for write_id, w in self._own_writes.items()
            if live_paths[write_id] != [w.folder]
        }
        if dirs_to_scan:
            live_df = list_data_files(
                self.spark,
                [path for write_id in dirs_to_scan for path in live_paths[write_id]],
            )
            stale_df = list_data_files(self.spark, list(dirs_to_scan.values())).join(
                live_df, "path", "left_anti"
            )
            stale_paths += [file.path for file in stale_df.collect()]
        for path in stale_paths:
            fs, hadoop_path = files.locate(self.spark, path)
            fs.delete(hadoop_path, True)

    def note(self, key: str, value: Any) -> None:
        """Store a small JSON value as metadata with the commit, such as a step's completion marker."""
        self._draft.notes[key] = value

    def noted(self, key: str, default: Any = None) -> Any:
        return self.manifest.notes.get(key, default)

    @property
    def _draft(self) -> Manifest:
        if not self._in_transaction:
            raise RuntimeError("tables can only be changed inside transaction()")
        return self.manifest

    def _set(self, spec: TableSpec, paths: list[str]) -> None:
        self._draft.specs[spec.name] = spec
        self._draft.folders[spec.name] = [
            path.removeprefix(f"{self.folder}/") for path in paths
        ]

    def _side_by_side(
        self, write_fn: Callable[[str, Any], T], inputs: Mapping[str, Any]
    ) -> dict[str, T]:
        with self.transaction():
            results = run_concurrently(
                self.spark,
                [partial(write_fn, name, rows) for name, rows in inputs.items()],
            )
        return dict(zip(inputs, results, strict=True))

    def _write(
        self, spec: TableSpec, rows: DataFrame, layout: Layout | None
    ) -> tuple[MaterializedTable, list[str]]:
        """Write rows to a new folder, checking row constraints, and return the result and its non-empty folders."""
        if layout is None and spec.partitioning:
            layout = {spec.partitioning[0]: expr(spec.partitioning[1])}
        write_id = f"{spec.name}/{self._draft.version + 1}-{uuid4().hex}"
        partition_cols = dict(layout or {})
        if set(partition_cols) & set(spec.columns):
            raise ValueError(
                f"folder levels must not be named after columns of {spec.name}: {list(partition_cols)}"
            )
        failed_check = first_failed_check(row_rules(spec))
        marker_cols = [c for c in (CHANGED, REMOVED) if c in rows.columns]
        metrics = {"offenders": count(failed_check)} | _id_range_metrics(spec)
        if REMOVED in marker_cols:
            partition_cols[REMOVED], metrics["offenders"] = col(REMOVED), count(
                when(~col(REMOVED), failed_check)
            )
        static_partitions = dict(
            takewhile(lambda item: isinstance(item[1], str), partition_cols.items())
        )
        dynamic_partitions = {
            c: lit(value)
            for c, value in partition_cols.items()
            if c not in static_partitions
        }
        output_df = conform_to_spec(
            rows, spec, self.run_time, keep=marker_cols
        ).withColumns(dynamic_partitions)
        base_path = f"{self.folder}/{write_id}"
        written = write_folder(
            output_df,
            _partition_path(base_path, static_partitions),
            list(dynamic_partitions),
            **metrics,
        )
        self._own_writes[write_id] = written = replace(written, folder=base_path)
        log.info("wrote %d rows for %s", written.count, spec.name)
        if written.figures["offenders"]:
            violation_counts_df = (
                written.rows.groupBy(failed_check.alias("rule")).count().dropna()
            )
            raise_on_violations(
                violation_counts_df, f"rows written to {spec.name} break its rules"
            )
        return written, (
            files.list_leaf_folders(self.spark, written.folder, len(partition_cols))
            if written.count
            else []
        )

    def _put(
        self,
        name: str,
        paths: Collection[str] | None,
        rows: DataFrame,
        layout: Layout | None = None,
    ) -> tuple[MaterializedTable, list[str]]:
        """Replace the folders and files in `paths` with `rows`, or the whole table if `paths` is None.

        Also returns the folders of rows marked as removed, which are excluded from the table.
        """
        spec = self.spec(name)
        jobs = [partial(self._write, spec, rows, layout)]
        if self.source and not self.stores(name) and name in self.source:
            jobs.append(partial(self._record_copy, name))
        written, folders = run_concurrently(self.spark, jobs)[0]
        deleted_paths = {
            folder for folder in folders if folder.endswith(f"/{REMOVED}=true")
        }
        with self._turn:
            retained_paths = (
                [] if paths is None else self._paths_without(name, set(paths))
            )
            self._set(
                spec,
                retained_paths
                + [folder for folder in folders if folder not in deleted_paths],
            )
        return written, sorted(deleted_paths)

    def _copy_once(self, name: str, layout: Layout | None) -> None:
        """Copy a source table at most once. A second thread's copy would overwrite the first thread's appends."""
        with self._copying.setdefault(name, Lock()):
            if not self.stores(name):
                self._put(name, None, self[name], layout)

    def _record_copy(self, name: str) -> None:
        """Record the source files listed when the table was opened, since those are the files the copy reads."""
        input_paths = {
            _strip_scheme(unquote(uri)) for uri in self.source[name].inputFiles()
        }
        fingerprints = [
            fp
            for fp, path in self.source.file_marks(name).items()
            if _strip_scheme(path) in input_paths
        ]
        self._draft.copied.setdefault(self.manifest.source, {})[name] = sorted(
            fingerprints
        )

    def _take_in_late_files(self) -> None:
        """Append late-arriving source files to already copied tables in one transaction, enforcing constraints."""
        copied_by_table = self.manifest.copied.get(self.manifest.source, {})
        names = [
            name
            for name in copied_by_table
            if self.stores(name) and name in self.source
        ]

        def ingest_table(name: str) -> None:
            source_files = self.source.file_marks(name)
            copied = set(copied_by_table[name])
            late_paths = [path for fp, path in source_files.items() if fp not in copied]
            missing = copied - source_files.keys()
            if late_paths and missing:
                raise IntegrityError(
                    f"files of {name} in {self.source.folder} were replaced after they were copied"
                )
            if missing:
                log.warning(
                    "%d copied files of %s have left %s; their rows stay",
                    len(missing),
                    name,
                    self.source.folder,
                )
            if not late_paths:
                return
            written = self.append(name, self.source.read(name, late_paths))
            # As in the initial copy, these rows may have dangling foreign keys.
            self._untested.appends.remove(self.write_of(written.folder))
            self._draft.copied[self.manifest.source][name] = sorted(source_files)
            log.info("took in %d late files of %s", len(late_paths), name)

        with self.transaction():
            run_concurrently(
                self.spark, [partial(ingest_table, name) for name in names]
            )

    def _paths_without(self, name: str, gone: set[str]) -> list[str]:
        """Return a table's paths excluding `gone`, expanding partially removed folders into their remaining files."""
        ancestors = {
            path[:i]
            for path in gone
            for i in range(len(self.folder), len(path))
            if path[i] == "/"
        }
        intact_paths = [path for path in self.paths(name) if path not in ancestors]
        expanded_uris = self.read(
            name, ancestors.intersection(self.paths(name))
        ).inputFiles()
        return [
            path
            for path in (*intact_paths, *sorted(map(self._path_of, expanded_uris)))
            if path not in gone
        ]

    def _files_hit(self, name: str, change: Change) -> list[str]:
        """Return the files containing rows that match a change, reading only the columns needed for matching."""
        if not self.paths(name):
            return []
        if isinstance(change, LocatedChange) and change.paths == self.paths(name):
            return [self._path_of(uri) for uri in change.files]
        result = change(self[name].withColumn("_file", col("_metadata.file_path")))
        matched_df = result.met if isinstance(result, Update) else result.removed
        return [
            self._path_of(uri)
            for (uri,) in matched_df.select("_file").distinct().collect()
        ]

    def _path_of(self, uri: str) -> str:
        return f"{self.folder}/{DATA_FILE_PATTERN.fullmatch(unquote(uri))[1]}"

    def _account_for(
        self,
        name: str,
        result: Update | Deletion,
        matched_files: list[str],
        write_id: str,
        preimage_df: DataFrame,
    ) -> None:
        """Queue rewritten rows for validation only if already pending or a key or foreign key column was updated.

        `preimage_df` contains every key that the change may have removed from the table.
        """
        updated_cols = set(result.columns if isinstance(result, Update) else ())
        if updated_cols & _constraint_columns(
            self.spec(name)
        ) or self._untested.writes.intersection(map(self.write_of, matched_files)):
            self._untested.writes.add(write_id)
        if self._untested.appends.intersection(map(self.write_of, matched_files)):
            self._untested.appends.add(write_id)
        referencing_fks = (
            fk
            for child in self.declared()
            for fk in child.foreign_keys
            if fk.parent == name
        )
        if isinstance(result, Deletion) or any(
            fk.parent_column in updated_cols for fk in referencing_fks
        ):
            self._untested.former.setdefault(name, []).append(preimage_df)

    def _test(self, specs: Iterable[TableSpec], pending: _UnvalidatedChanges) -> None:
        def validate_table(spec: TableSpec) -> None:
            if violations := list(self._violations(spec, pending)):
                raise_on_violations(
                    stack(violations), "the change breaks a key or a foreign key"
                )

        run_concurrently(
            self.spark,
            [
                partial(validate_table, spec)
                for spec in specs
                if spec.keys or spec.foreign_keys
            ],
        )

    def _violations(
        self, spec: TableSpec, pending: _UnvalidatedChanges
    ) -> Iterator[DataFrame]:
        """Yield constraint violations, checking only new rows and rows whose parent table may have lost keys."""

        def format_violations(rows: DataFrame, constraint: str) -> DataFrame:
            return rows.selectExpr(
                f"{constraint!r} AS rule", "to_json(struct(*)) AS value"
            )

        all_paths = set(self.paths(spec.name))
        new_paths = {
            path for path in all_paths if self.write_of(path) in pending.writes
        }
        appended_paths = {
            path for path in new_paths if self.write_of(path) in pending.appends
        }
        for key in spec.keys if new_paths else []:
            new_df = self.read(spec.name, new_paths)
            yield format_violations(repeated_keys(new_df, key), f"key of {spec.name}")
            if all_paths - new_paths:
                existing_df = self.read(spec.name, all_paths - new_paths).filter(
                    self._in_range(new_paths, key[0], key[0])
                )
                yield format_violations(
                    bloom_semi_join(existing_df.select(*key), new_df, key),
                    f"key of {spec.name}",
                )
        for fk in spec.foreign_keys:
            constraint, paths_to_check = (
                f"link from {spec.name} to {fk.parent}",
                new_paths,
            )
            if fk.on_delete == OnDelete.DANGLE:
                paths_to_check = appended_paths
            elif fk.parent in pending.shrunk:
                paths_to_check = all_paths
            elif all_paths - new_paths and fk.parent in pending.former:
                old_keys_df = stack(
                    rows.select(fk.parent_column) for rows in pending.former[fk.parent]
                )
                old_child_df = self.read(spec.name, all_paths - new_paths)
                yield format_violations(
                    find_referenced_deleted_keys(
                        old_child_df,
                        fk.column,
                        self[fk.parent],
                        fk.parent_column,
                        old_keys_df,
                    ),
                    constraint,
                )
            if paths_to_check:
                child_df = self.read(spec.name, paths_to_check)
                parent_df = self[fk.parent].filter(
                    self._in_range(paths_to_check, fk.column, fk.parent_column)
                )
                parent_df = parent_df.select(col(fk.parent_column).alias(fk.column))
                fits_in_filter = (
                    0
                    < sum(w.count for w in self._own(paths_to_check))
                    <= max_filter_keys(parent_df)
                )
                if fits_in_filter and should_prefilter(
                    parent_df, child_df.select(fk.column)
                ):
                    parent_df = prefilter_keys(parent_df, child_df, [fk.column])
                yield format_violations(
                    missing_parents(child_df, fk.column, parent_df, fk.column),
                    constraint,
                )

    def _own(self, paths: Collection[str]) -> list[MaterializedTable]:
        """Return the write results for `paths`, or an empty list unless this instance wrote all of them."""
        write_ids = set(map(self.write_of, paths))
        return (
            [self._own_writes[write_id] for write_id in write_ids]
            if write_ids <= self._own_writes.keys()
            else []
        )

    def _in_range(
        self, paths: Collection[str], stats_col: str, filter_col: str
    ) -> Column:
        """Bound `filter_col` by the min/max of `stats_col` in `paths`, if known, so new ID lookups skip old files."""
        bounds = [
            bound
            for w in self._own(paths)
            for bound in w.figures.get(f"range of {stats_col}", [None])
        ]
        return (
            col(filter_col).between(min(bounds), max(bounds))
            if bounds and None not in bounds
            else lit(True)
        )

    def _refresh_views(self, since: Manifest) -> None:
        """Refresh the views of changed tables, skipping namespaces missing from this session's catalog."""

        def get_table_state(manifest: Manifest, name: str) -> tuple:
            return (
                manifest.views.get(name),
                manifest.specs.get(name),
                manifest.folders.get(name),
            )

        views = self.manifest.views
        stale_views = [
            name
            for name in views
            if get_table_state(self.manifest, name) != get_table_state(since, name)
        ]
        namespaces = set(
            filter(
                self.spark.catalog.databaseExists, {views[name] for name in stale_views}
            )
        )
        jobs = [
            partial(refresh_view, self, name, views[name])
            for name in stale_views
            if views[name] in namespaces
        ]
        run_concurrently(self.spark, jobs)


def _constraint_columns(spec: TableSpec) -> set[str]:
    return {
        *(column for key in spec.keys for column in key),
        *(fk.column for fk in spec.foreign_keys),
    }


def _id_range_metrics(spec: TableSpec) -> dict[str, Column]:
    """Build min/max metrics for each integer key or foreign key column, to be collected during a write."""
    id_cols = (
        field.name
        for field in spec.fields
        if field.name in _constraint_columns(spec) and is_integer(field.type)
    )
    return {
        f"range of {name}": expr(f"array(min(`{name}`), max(`{name}`))")
        for name in id_cols
    }


def _partition_path(base_path: str, values: Mapping[str, str]) -> str:
    escape = partial(ESCAPED_CHARS_PATTERN.sub, lambda match: f"%{ord(match[0]):02X}")
    return "/".join(
        [base_path, *(f"{column}={escape(value)}" for column, value in values.items())]
    )


def _strip_scheme(path: str) -> str:
    return path.partition(":")[2].lstrip("/")
