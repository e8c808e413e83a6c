"""Table maintenance: size statistics, compaction, cascading deletes, and adding constraints or columns."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    lit,
    regexp_extract,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tablekeep.functions.text import size_label, sql_string_literal
from tablekeep.functions.values import coalesce_zero
from tablekeep.operators.cascade import Effect, delete_cascade
from tablekeep.operators.changes import conform_to_spec, default_sql, delete_ids
from tablekeep.operators.clustering import clustered, sorted_in_pieces
from tablekeep.operators.integrity import (
    IntegrityError,
    violates,
    raise_on_violations,
    first_failed_check,
    row_rules,
)
from tablekeep.operators.joins import stack
from tablekeep.session import run_concurrently
from tablekeep.sources import files
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.parquet import MaterializedTable, list_data_files
from tablekeep.sources.scratch import materialize, scratch_scope, snapshot
from tablekeep.sources.tables import Tables
from tablekeep.specs import LOAD_TIME, Check, Field, TableSpec
from tablekeep.threads import adding_no_links, get_current_labels, label_table_name
from tablekeep.warehouse import DATA_FILE_PATTERN, Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Compaction skips files whose size is within this factor of the target.
SIZE_TOLERANCE = 2
# When writing a single output file, sort its rows in chunks of about this many input bytes.
SORT_PIECE_BYTES = 16 * 1024 * 1024
AUDIT_FIELD = Field("record_ts", "timestamp_ntz", required=True, default=LOAD_TIME)
# Types that round-trip through a string without loss, regardless of session settings.
LOSSLESS_STRING_TYPES = (
    BooleanType | DateType | NumericType | StringType | TimestampNTZType
)


def row_counts(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Return the `row_count` for each `table_name`."""
    return stack(
        tables[name].agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name in names
    )


def table_sizes(tables: Tables, names: Sequence[str]) -> DataFrame:
    """Return each table's row count, data file count, total bytes and human-readable size."""
    sizes = [
        list_data_files(tables.spark, tables.paths(name)).withColumn(
            "table_name", lit(name)
        )
        for name in names
    ]
    return (
        stack([row_counts(tables, names), *sizes])
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("length").alias("file_count"),
            coalesce_zero(F.sum("length")).alias("total_bytes"),
        )
        .withColumn("size_label", size_label(col("total_bytes")))
    )


def fingerprint(rows: DataFrame) -> tuple:
    """Return the row count and a checksum of all values that is independent of row order."""
    return tuple(rows.agg(*_checksums(rows.columns)).first())


def _checksums(columns: Sequence[str]) -> list[Column]:
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return [
        count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("checksum"),
    ]


def compact(
    db: Warehouse,
    name: str,
    target_bytes: int = TARGET_FILE_BYTES,
    cluster_by: Sequence[str] = (),
) -> None:
    """Compact each partition of a table into files of about `target_bytes`.

    Small files are merged and oversized files are split. Other files are skipped, so the cost scales with the data
    added since the last compaction. Rewritten rows are clustered by the declared clustering columns, falling back to
    the primary key, so a narrow range filter on any of them reads few files. With neither, row order is preserved.
    `cluster_by` overrides the columns and forces a full rewrite. A source table is copied into the warehouse once.
    New files replace the old ones only after their content has been read back and verified.
    """
    columns = cluster_by or db.spec(name).clustering or db.spec(name).primary_key
    needs_split = (
        lit(False) if columns else col("length") > target_bytes * SIZE_TOLERANCE
    )
    files_df = list_data_files(db.spark, db.paths(name)).withColumn(
        "large", needs_split
    )
    within_tolerance = col("length").between(
        target_bytes / SIZE_TOLERANCE, target_bytes * SIZE_TOLERANCE
    )

    def target_file_count(total_bytes: int) -> int:
        return max(1, round(total_bytes / target_bytes))

    with scratch_scope(), db.transaction(verify=False), adding_no_links(db, [name]):
        if not db.stores(name):
            total, split = files_df.agg(
                coalesce_zero(F.sum("length")), bool_or("large")
            ).first()
            _rewrite_and_verify(
                db[name],
                total,
                target_file_count(total),
                columns,
                split,
                partial(db.replace, name, layout={}),
            )
            return
        file_groups, rewrites = defaultdict(dict), []
        for file in (
            files_df if cluster_by else files_df.filter(~within_tolerance)
        ).collect():
            file_groups[db.partition_of(file.path), file.large][file.path] = file.length
        for (partition, split), sizes in file_groups.items():
            num_files = target_file_count(total := sum(sizes.values()))
            if cluster_by or num_files != len(sizes):
                store = partial(
                    db.replace_folders,
                    name,
                    sizes,
                    layout=dict([partition]) if partition else {},
                )
                rewrites.append(
                    partial(
                        _rewrite_and_verify,
                        db.read(name, sizes),
                        total,
                        num_files,
                        columns,
                        split,
                        store,
                    )
                )
        run_concurrently(db.spark, rewrites)


def _rewrite_and_verify(
    rows: DataFrame,
    total_bytes: int,
    file_count: int,
    columns: Sequence[str],
    split: bool,
    store: Callable[[DataFrame], MaterializedTable],
) -> None:
    """Rewrite `rows` into `file_count` files and verify that the output fingerprint matches the input."""
    if columns and file_count == 1 and total_bytes > SORT_PIECE_BYTES:
        output_df = sorted_in_pieces(rows, columns, total_bytes // SORT_PIECE_BYTES + 1)
    elif columns:
        output_df = clustered(rows, columns, file_count)
    elif split:
        indexed_df = rows.withColumn(
            "_place", struct("_metadata.file_path", "_metadata.row_index")
        )
        output_df = (
            indexed_df.repartitionByRange(file_count, "_place")
            .sortWithinPartitions("_place")
            .drop("_place")
        )
    else:
        output_df = rows.coalesce(file_count)
    written, expected = run_concurrently(
        rows.sparkSession, [partial(store, output_df), partial(fingerprint, rows)]
    )
    if fingerprint(written.rows) != expected:
        raise IntegrityError(
            f"the files in {written.folder} do not read back as the rows that were written"
        )


def disk_usage(tables: Tables, names: Sequence[str]) -> DataFrame:
    """Return each stored table's data `files` and `bytes` on disk (including superseded files) and `bytes_in_use`."""

    def list_file_sizes(paths: list[str], size_column: str) -> DataFrame:
        table_name = substring_index(
            regexp_extract("path", DATA_FILE_PATTERN.pattern, 1), "/", 1
        )
        return (
            list_data_files(tables.spark, paths)
            .select(table_name, "length")
            .toDF("table_name", size_column)
        )

    names_df = literal_rows(
        tables.spark, [(name,) for name in names], "table_name string"
    )
    used_df = list_file_sizes(
        [path for name in names for path in tables.paths(name)], "used"
    )
    aggs = count("held"), coalesce_zero(F.sum("held")), coalesce_zero(F.sum("used"))
    usage = (
        stack(
            [
                names_df,
                list_file_sizes(_existing_table_paths(tables, names), "held"),
                used_df,
            ]
        )
        .groupBy("table_name")
        .agg(*aggs)
    )
    return usage.toDF("table_name", "files", "bytes", "bytes_in_use")


def reclaim_space(
    db: Warehouse, names: Sequence[str] = (), target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact stored tables (all by default), then delete the unreferenced files written by this run.

    Nothing is deleted until every table is verified and committed, so an interruption leaves all tables intact.
    Returns each table's `row_count` and its files and bytes on disk before and after. Any excess of `bytes_after` over
    `bytes_in_use` comes from superseded files of other runs, which `obsolete_files` lists for manual cleanup.
    """
    names = list(names or db.manifest.folders)
    before = materialize(
        disk_usage(db, names)
        .drop("bytes_in_use")
        .toDF("table_name", "files_before", "bytes_before")
    )
    with db.transaction(verify=False):
        run_concurrently(
            db.spark, [partial(compact, db, name, target_bytes) for name in names]
        )
    db.reclaim()
    after = snapshot(
        disk_usage(db, names), left=F.sum(col("bytes") - col("bytes_in_use"))
    )
    if after.figures["left"]:
        log.warning(
            "keeping %d superseded bytes in %s that other runs wrote",
            after.figures["left"],
            db.folder,
        )
    sizes = before.join(
        after.rows.toDF("table_name", "files_after", "bytes_after", "bytes_in_use"),
        "table_name",
    )
    return row_counts(db, names).join(sizes, "table_name")


def _existing_table_paths(tables: Tables, names: Iterable[str]) -> list[str]:
    return [
        table_path
        for name in names
        if files.exists(tables.spark, table_path := f"{tables.folder}/{name}")
    ]


def obsolete_files(tables: Tables) -> DataFrame:
    """Return the `path` and `length` of the stored tables' superseded or uncommitted data files.

    Deleting them reclaims space, but is left to the operator because a reader of an older version
    or an in-progress writer may still need them.
    """
    spark = tables.spark
    names = list(tables.manifest.folders)
    used_df = list_data_files(
        spark, [path for name in names for path in tables.paths(name)]
    )
    return (
        list_data_files(spark, _existing_table_paths(tables, names))
        .select("path", "length")
        .join(used_df, "path", "left_anti")
    )


def delete_rows(db: Warehouse, name: str, condition: Column) -> dict[str, DataFrame]:
    """Delete rows, applying the declared foreign key actions, and return the deleted keys by table."""
    return apply_delete_plan(db, plan_delete(db, name, condition))


def plan_delete(
    db: Warehouse,
    name: str,
    condition: Column,
    specs: Sequence[TableSpec] | None = None,
) -> dict[str, Effect]:
    """Plan a cascading delete using `specs`, or the declared specs by default. Thread labels avoid most traversal."""
    specs = specs or db.declared()
    return delete_cascade(db, specs, name, condition, get_current_labels(db, specs))


def apply_delete_plan(
    db: Warehouse, effects: Mapping[str, Effect]
) -> dict[str, DataFrame]:
    """Apply a cascading delete to all affected tables in one transaction, and return the deleted keys by table.

    Raises `IntegrityError` if a RESTRICT foreign key still references a deleted row.
    """
    if blocking_tables := [
        name for name, effect in effects.items() if effect.rows_blocking
    ]:
        raise IntegrityError(
            f"{' and '.join(blocking_tables)} still points at the rows to delete"
        )
    changes = {name: effect.changes for name, effect in effects.items()}
    for name, effect in effects.items():
        if effect.nodes is not None and label_table_name(name) in db:
            changes[label_table_name(name)] = [
                partial(delete_ids, doomed=effect.nodes, key=["node"])
            ]
    # The cascade has followed every foreign key, so it cannot leave dangling references.
    with db.transaction(verify=False), adding_no_links(db, effects):
        for index in range(max(map(len, changes.values()))):
            db.change_all(
                {
                    name: steps[index]
                    for name, steps in changes.items()
                    if steps[index:]
                },
                returning=False,
            )
    return {
        name: effect.removed
        for name, effect in effects.items()
        if effect.removed is not None
    }


def add_check(db: Warehouse, name: str, check: Check) -> None:
    """Add a check constraint for future writes. Raises `IntegrityError` if an existing row violates it."""
    raise_on_violations(
        db[name].filter(violates(check)), f"rows of {name} break {check.name}"
    )
    with db.transaction():
        db.alter(db.spec(name).with_check(check))


def add_column(db: Warehouse, name: str, field: Field) -> None:
    """Append a column and backfill existing rows with its default. Does nothing if the column already exists.

    This is a metadata-only change if the table is stored and the default is a simple constant, such as the run
    time. The value is recorded in the table spec, and Spark supplies it when reading files that lack the column.
    Raises `IntegrityError` if existing rows would violate the column's constraints.
    """
    df, spec = db[name], db.spec(name)
    if field.name in df.columns:
        return
    with db.transaction(verify=False), adding_no_links(db, [name]):
        backfill = _backfill_literal(db, field) if db.stores(name) else None
        db.alter(spec.with_field(replace(field, backfill=backfill)))
        if not backfill:
            db.replace(name, df)


def _backfill_literal(db: Warehouse, field: Field) -> str | None:
    """Evaluate the default as a SQL literal, or None if it varies by row, fails a constraint or is lossy as text."""
    try:
        db.spark.sql(f"VALUES ({default_sql(field, db.run_time)})")
    except AnalysisException:
        return None
    single_column_spec = TableSpec(field.name, (field,))
    value = col(field.name)
    default_df = conform_to_spec(
        db.spark.sql("VALUES (0)"), single_column_spec, db.run_time
    )
    text, violation = default_df.select(
        value.cast("string"), first_failed_check(row_rules(single_column_spec))
    ).first()
    if violation or (
        text is not None
        and not isinstance(default_df.schema[0].dataType, LOSSLESS_STRING_TYPES)
    ):
        return None
    return (
        f"CAST({'NULL' if text is None else sql_string_literal(text)} AS {field.type})"
    )
