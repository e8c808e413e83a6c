"""Tests that compaction produces sorted files without the write task having to buffer their rows."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col, when

from tablekeep import maintenance, warehouse
from tablekeep.specs import Field, TableSpec


def test_compacted_files_are_sorted_and_partitioned_without_sort_in_write_plan(
    spark, tmp_path, monkeypatch
):
    db = warehouse.Warehouse(spark, str(tmp_path / "it's 100% é"))
    fields = Field("id", "bigint"), Field("kind", "string")
    items_df = spark.range(40_000).withColumn(
        "kind", when(col("id") % 2 == 0, "a/b: 5% é")
    )
    with db.transaction():
        db.create(
            TableSpec(
                "item", fields, primary_key=("id",), partitioning=("part", "kind")
            )
        )
        db.append("item", items_df.repartition(6))
    partition_dirs = {Path(path).name for path in db.paths("item")}
    original_write = warehouse.write_folder
    writes = []

    def spy_write_folder(df, folder, partition_by, **kwargs):
        writes.append(
            ("Sort" in df._jdf.queryExecution().executedPlan().toString(), partition_by)
        )
        return original_write(df, folder, partition_by, **kwargs)

    monkeypatch.setattr(warehouse, "write_folder", spy_write_folder)
    monkeypatch.setattr(maintenance, "SORT_PIECE_BYTES", 8_000)
    maintenance.compact(db, "item")
    assert writes == [(False, [])] * 2
    assert {Path(path).name for path in db.paths("item")} == partition_dirs
    compacted_files = (
        file
        for path in db.paths("item")
        for file in Path(path.removeprefix("file:")).glob("part-*")
    )
    ids_per_file = sorted(
        pq.ParquetFile(file).read()["id"].to_pylist() for file in compacted_files
    )
    assert ids_per_file == [list(range(0, 40_000, 2)), list(range(1, 40_000, 2))]
