"""Helpers for running NumPy code in Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablekeep.llm import ragged
from tablekeep.sources import files
from tablekeep.sources.scratch import new_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
RESULT_BATCH_ROWS = 1 << 14

T = TypeVar("T")
Columns = Sequence[pa.Array | np.ndarray | list]


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid4().hex}"


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Columns],
    ddl: str,
    *inputs: Column,
    once: bool = False,
) -> DataFrame:
    """Add the columns declared in `ddl` by applying `compute` to `inputs` as an Arrow UDF.

    Only the inputs are serialized to Python; all other columns stay in the JVM. A downstream filter on a result
    column makes Spark evaluate the UDF twice, in two workers per task. `once` prevents this by marking the UDF
    nondeterministic, which also blocks all predicate pushdown past it.
    """
    _configure_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(ddl)
    result_column = temp_column_name()
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_struct(*columns: pa.Array) -> pa.Array:
        return _record_batch(compute(*columns), arrow_schema).to_struct_array()

    udf = arrow_udf(compute_struct, spark_schema)
    result_df = rows.withColumn(
        result_column, (udf.asNondeterministic() if once else udf)(*inputs)
    )
    return result_df.withColumns(
        {name: col(result_column)[name] for name in spark_schema.names}
    ).drop(result_column)


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply `compute` to each partition's Arrow batches. It must yield columns in the order declared in `ddl`."""
    _configure_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    return rows.mapInArrow(
        lambda batches: (
            _record_batch(columns, arrow_schema) for columns in compute(batches)
        ),
        spark_schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compute: Callable[
        [tuple, Iterator[pa.RecordBatch]], Iterable[Sequence[np.ndarray]]
    ],
    ddl: str,
) -> DataFrame:
    """Group by `keys`, which must be non-null, and apply `compute` to each group's key and rows.

    Rows are sorted by `order` and streamed in batches, so a whole group is only in memory if `compute` buffers it.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            offsets = ragged.run_offsets(
                ragged.run_starts(*(ragged.distinct(batch[key])[1] for key in keys))
            )
            key_values = zip(
                *(batch[key].take(offsets[:-1]).to_pylist() for key in keys),
                strict=True,
            )
            for key, start, stop in zip(
                key_values, offsets[:-1], offsets[1:], strict=True
            ):
                yield key, batch[start:stop]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        groups = groupby(split_by_key(batches), itemgetter(0))
        results = (
            result
            for key, group in groups
            for result in compute(key, map(itemgetter(1), group))
        )
        for result_batch in batch_by_size(
            results, lambda result: len(result[0]) + 1, RESULT_BATCH_ROWS
        ):
            yield [np.concatenate(column) for column in zip(*result_batch, strict=True)]

    return map_partitions(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        ddl,
    )


def batch_by_size(
    items: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, flushing each batch once its total size reaches `limit`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


@cache
def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if it is unset, and ship this package to the executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs, path = files.locate(spark, f"{new_folder(spark, 'code')}.zip")
    stream = fs.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(path)
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
