"""Check that corpus jobs with a SQL equivalent match the result of running that SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from tablekeep.equivalent_sql import equivalent_sql
from tablekeep.llm import queries
from tests.comparison import assert_tables_equal


@pytest.mark.parametrize("job", [queries.substring_dedup, queries.benchmark_overlap])
def test_job_matches_equivalent_sql(spark, sample, job):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table_name}.parquet").create_view(
                table_name
            )
        assert_tables_equal(
            job(spark, sample), pa.table(connection.sql(equivalent_sql(job)))
        )
