"""Helpers for comparing a job's output with the result of the equivalent SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tablekeep.sources.schemas import INPUT_SCHEMAS


def connect_database(input_dir: str):
    """Connect to an in-memory DuckDB database loaded with the input tables from `input_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(pattern)]
        )
    return connection


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `input_dir`."""
    with connect_database(input_dir) as connection:
        return pa.table(connection.sql(sql))


def tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in ascending order, nulls first. Floats go last in the sort key, as their rounding may differ."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (
                value is not None,
                repr(value) if isinstance(value, list | dict) else value,
            )
            for value in values
        ]

    return sorted(tuples(table), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(
    actual: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, data types and rows match."""
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    collect_rows = tuples if ordered else sorted_tuples
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert all(map(_values_match, left, right)), f"{left} is not {right}"
