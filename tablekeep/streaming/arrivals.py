"""Read input tables as streams and apply each micro-batch to the output tables exactly once."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from tablekeep.maintenance import compact
from tablekeep.operators.joins import prune_by_id_ranges
from tablekeep.sources import files
from tablekeep.sources.schemas import INPUT_SCHEMAS
from tablekeep.sources.scratch import scratch_scope, short_lived
from tablekeep.sources.tables import Tables
from tablekeep.specs import TableSpec
from tablekeep.warehouse import Warehouse

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
# By default Spark ignores a new file whose modification time is a week behind the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and compaction settings for a streaming query.

    With an `interval` (such as '1 minute') the query runs until stopped; without one it processes the
    available data and terminates. A micro-batch reads up to `files_per_batch` files or, if that is unset,
    is sized by the cluster's parallelism. Small output files are compacted every `compact_every` batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    compact_every: int = 50


AVAILABLE_NOW = TriggerConfig()


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match the progress committed with its output tables."""


def read_input_stream(
    tables: Tables, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read an input table as a stream of the existing and future files at `<table_name>.parquet`."""
    if not files.exists(tables.spark, f"{tables.folder}/{table_name}.parquet"):
        raise FileNotFoundError(
            f"{tables.folder} has no input table {table_name}.parquet to stream from"
        )
    rate_limit = {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * tables.spark.sparkContext.defaultParallelism
    }
    if trigger_config.files_per_batch:
        rate_limit = {"maxFilesPerTrigger": trigger_config.files_per_batch}
    # A streaming source path cannot be a single file, but a glob can match either a file or a directory.
    path_glob = f"{tables.folder}/{{{table_name}.parquet}}"
    return (
        tables.spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .options(maxFileAge=UNLIMITED_FILE_AGE, **rate_limit)
        .parquet(path_glob)
    )


def open_outputs(
    spark: SparkSession, output_dir: str | None, **columns: str
) -> Warehouse:
    """Open the output warehouse and create any missing tables. `columns` maps table names to DDL schemas."""
    db = Warehouse(spark, output_dir)
    with db.transaction():
        for table_name, ddl in columns.items():
            db.create(TableSpec.from_schema(table_name, StructType.fromDDL(ddl)))
    return db


def apply_stream(
    db: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    trigger_config: TriggerConfig,
    replays: bool = False,
) -> None:
    """Run `process_batch` on each micro-batch inside a transaction, resuming from the checkpoint.

    The checkpoint id and batch id are committed with each batch's changes, so a redelivered batch is skipped.
    A new or rolled-back checkpoint replays old files under different batch ids. Set `replays` to accept these
    batches if `process_batch` is idempotent; otherwise `CheckpointMismatchError` is raised to avoid double counting.
    """
    progress_key = f"progress of {stream_name}"
    checkpoint_dir = f"{db.folder}/_checkpoints/{stream_name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        checkpoint_id = json.loads(
            files.read_text(db.spark, f"{checkpoint_dir}/metadata")
        )["id"]
        last_checkpoint_id, last_batch_id = db.noted(progress_key, [checkpoint_id, -1])
        if (last_checkpoint_id, last_batch_id) != (checkpoint_id, batch_id):
            expected_batch_id = (
                last_batch_id + 1 if last_checkpoint_id == checkpoint_id else 0
            )
            if batch_id > expected_batch_id or not (
                replays
                or (last_checkpoint_id, expected_batch_id) == (checkpoint_id, batch_id)
            ):
                raise CheckpointMismatchError(
                    f"{checkpoint_dir} does not fit the stored tables; restore it or use a new folder"
                )
            db.run_time = datetime.now()
            with scratch_scope(), db.transaction():
                process_batch(batch_df)
                db.note(progress_key, [checkpoint_id, batch_id])
        if (batch_id + 1) % trigger_config.compact_every == 0:
            for table_name in list(db.manifest.folders):
                compact(db, table_name)

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .trigger(**trigger_options)
        .start(checkpointLocation=checkpoint_dir)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def filter_unseen_keys(
    db: Warehouse, table_names: Sequence[str], batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in none of the given tables. The batch must already be deduplicated on `key`."""
    unseen_df = batch_df
    for table_name in filter(db.paths, table_names):
        unseen_df = unseen_df.join(
            prune_by_id_ranges(db[table_name], batch_df, key[0]), list(key), "left_anti"
        )
    return unseen_df.select(*batch_df.columns)


def upsert_totals(
    db: Warehouse,
    table_name: str,
    updates_df: DataFrame,
    key: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    partition_expr: Column,
) -> None:
    """Aggregate and upsert rows into a table with one row per `key`, rewriting only the affected partitions.

    `aggregations` maps each non-key column to its aggregate function, which must also be valid for
    merging partial aggregates.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            *(
                agg_func(column).alias(column)
                for column, agg_func in aggregations.items()
            )
        )

    def rebalance_by_period(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("period", partition_expr)
            .hint("rebalance", "period")
            .drop("period")
        )

    if not db.paths(table_name):
        db.replace(
            table_name,
            rebalance_by_period(aggregate_by_key(updates_df)),
            {"period": partition_expr},
        )
        return
    with short_lived(
        aggregate_by_key(updates_df), periods=collect_set(partition_expr.cast("string"))
    ) as batch_totals:
        affected_paths = db.partition_paths(
            table_name, lambda value: value in batch_totals.figures["periods"]
        )
        merged_df = aggregate_by_key(
            db.read(table_name, affected_paths).unionByName(batch_totals.rows)
        )
        db.replace_folders(
            table_name,
            affected_paths,
            rebalance_by_period(merged_df),
            {"period": partition_expr},
        )
