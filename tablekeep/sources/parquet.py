"""Write DataFrames to new Parquet folders and read them back."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame read back from `folder`, with the row count and any metrics observed during the write."""

    rows: DataFrame
    folder: str
    count: int
    figures: dict[str, Any]


def read_folders(
    spark: SparkSession, schema: StructType | str, folders: Sequence[str]
) -> DataFrame:
    """Read `folders` recursively. If there are none, return a DataFrame that the optimizer knows is empty."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the `path`, `length` and `modificationTime` of each data file under `paths` without opening it."""
    if not paths:
        return read_folders(
            spark, "path string, modificationTime timestamp, length bigint", []
        )
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def write_folder(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **figures: Column
) -> MaterializedTable:
    """Write `rows` as Parquet to a folder that must not already exist.

    The row count and the metrics in `figures` are observed during the write, which avoids an extra pass.
    The `partition_by` columns become partition folders and are excluded from the DataFrame read back.
    """
    observation = Observation()
    aggregates = [
        metric.alias(name)
        for name, metric in {**figures, "count": F.count("*")}.items()
    ]
    rows.observe(observation, *aggregates).write.partitionBy(*partition_by).parquet(
        folder
    )
    metrics = dict(observation.get)
    stored_df = read_folders(
        rows.sparkSession, rows.drop(*partition_by).schema, [folder]
    )
    return MaterializedTable(stored_df, folder, metrics.pop("count"), metrics)
