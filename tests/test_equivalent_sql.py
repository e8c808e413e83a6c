"""Every job with an equivalent SQL query returns the same result as that query in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tablekeep.equivalent_sql import equivalent_sql
from tablekeep.jobs import all_jobs
from tests.comparison import assert_tables_equal, run_sql

JOBS = {name: job for name, job in all_jobs().items() if equivalent_sql(job)}
# Physical operators that evaluate all row pairs or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
INSPECT_WRITES = "tests.inspectWrites"


def assert_scalable(df: DataFrame) -> None:
    assert not UNSCALABLE_OPERATORS.search(
        df._jdf.queryExecution().sparkPlan().toString()
    )


def compare(spark, name: str, folder: str, inspect_writes: bool) -> None:
    # The threads and streams that a job starts inherit this property.
    spark.sparkContext.setLocalProperty(INSPECT_WRITES, "yes" if inspect_writes else "")
    sql = equivalent_sql(JOBS[name])
    result_df = JOBS[name](spark, folder)
    assert_scalable(result_df)
    assert_tables_equal(
        result_df,
        run_sql(sql, folder),
        ordered=sql.splitlines()[-1].startswith("ORDER BY"),
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since Spark overhead dominates on inputs this small.

    For the edge-case dataset (`awkward`), also check the physical plan of every DataFrame a job writes.
    """

    def check_plan_and_write(writer, *args, original_write=DataFrameWriter.parquet):
        if spark.sparkContext.getLocalProperty(INSPECT_WRITES):
            assert_scalable(writer._df)
        original_write(writer, *args)

    def submit_comparison(tables: str, name: str):
        return pool.submit(
            compare, spark, name, request.getfixturevalue(tables), tables == "awkward"
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {
            (params["tables"], params["name"]): submit_comparison(**params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_job_matches_equivalent_sql(comparisons, tables, name):
    comparisons[tables, name].result()
