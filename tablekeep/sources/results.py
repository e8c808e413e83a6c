"""Publish query results as folders that any Parquet reader can open."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablekeep.session import run_concurrently
from tablekeep.sources import files
from tablekeep.sources.parquet import write_folder

log = logging.getLogger(__name__)


def publish_results(
    spark: SparkSession, folder: str, queries: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, int]:
    """Overwrite `<folder>/<name>` with each query's result and return the row counts by name.

    All results are staged concurrently under `_runs` before being renamed into place, so no folder ever holds
    partial or duplicated output. Previous results are archived under `replaced` in the run's folder.
    """
    run_folder = f"{folder}/_runs/{datetime.now():%Y%m%dT%H%M%S}-{uuid4().hex}"

    def stage_result(name: str) -> int:
        return write_folder(queries[name](), f"{run_folder}/new/{name}").count

    counts = dict(
        zip(
            queries,
            run_concurrently(spark, [partial(stage_result, name) for name in queries]),
            strict=True,
        )
    )
    for name, count in counts.items():
        if files.exists(spark, f"{folder}/{name}"):
            files.move(spark, f"{folder}/{name}", f"{run_folder}/replaced/{name}")
        files.move(spark, f"{run_folder}/new/{name}", f"{folder}/{name}")
        log.info("published %d rows in %s/%s", count, folder, name)
    return counts
