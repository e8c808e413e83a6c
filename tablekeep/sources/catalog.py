"""Expose stored tables to Spark SQL as read-only views in a session catalog namespace."""

import json
from itertools import starmap

from pyspark.sql import SparkSession

from tablekeep.functions.text import sql_string_literal
from tablekeep.sources import files
from tablekeep.sources.scratch import new_folder
from tablekeep.sources.tables import Tables
from tablekeep.specs import Field

RULES_PROPERTY = "tablekeep.rules"


def use_namespace(
    spark: SparkSession, namespace: str, folder: str | None = None
) -> str:
    """Create the namespace if needed, make it current, and return the folder for its tables.

    Returns `folder` if given, otherwise the namespace's location. By default, a new namespace is located
    under the shared folder.
    """
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :location",
        {
            "namespace": namespace,
            "location": files.qualify_path(
                spark, str(folder or new_folder(spark, "output"))
            ),
        },
    )
    spark.catalog.setCurrentDatabase(namespace)
    return folder or spark.catalog.getDatabase(namespace).locationUri


def refresh_view(tables: Tables, name: str, namespace: str) -> None:
    """Point the view `namespace.name` at the table's current files, or drop it if the table is no longer stored.

    Views are read-only, so SQL statements cannot bypass the table's constraints, which are saved in a view property.
    Spark refuses to replace a catalog table of the same name. A partitioned table also gets a
    `<name>_partitioned` view, which appends the partition column to enable partition pruning.
    """
    base_view, partitioned_view = (
        f"{namespace}.{_quote_identifier(view)}"
        for view in (name, f"{name}_partitioned")
    )
    if not tables.stores(name):
        for view in (base_view, partitioned_view):
            tables.spark.sql("DROP VIEW IF EXISTS IDENTIFIER(:view)", {"view": view})
        return
    spec = tables.spec(name)
    queries = {base_view: _build_scan_query(tables, name, tables.paths(name))}
    if spec.partitioning:
        partition_col = _quote_identifier(spec.partitioning[0])
        partition_expr = spec.partitioning[1]
        paths_by_layout = tables.by_levels(name)
        fallback_scan = f"SELECT *, {partition_expr} AS {partition_col} FROM ({_build_scan_query(tables, name, paths_by_layout.pop((), []))})"
        prunable_scans = (
            _build_scan_query(tables, name, paths, partition_col)
            for paths in paths_by_layout.values()
        )
        queries[partitioned_view] = " UNION ALL ".join([fallback_scan, *prunable_scans])
    for view, query in queries.items():
        tables.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER(:view) TBLPROPERTIES ('{RULES_PROPERTY}' = :rules) AS {query}",
            {"view": view, "rules": json.dumps(spec.to_json())},
        )


def _build_scan_query(
    tables: Tables, name: str, paths: list[str], *partition_cols: str
) -> str:
    """Build a query that reads `paths`, with one scan per distinct set of missing columns."""
    fields = tables.spec(name).fields
    options = (
        tables.discovery(name) if partition_cols else {"recursiveFileLookup": "true"}
    )
    paths_by_missing_cols: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        missing_cols = tuple(tables.manifest.lacking.get(tables.write_of(path), ()))
        paths_by_missing_cols.setdefault(missing_cols, []).append(
            path.removeprefix(f"{tables.folder}/")
        )

    def build_backfill_expr(field: Field) -> str:
        return f"CAST({field.backfill or 'NULL'} AS {field.type}) AS {_quote_identifier(field.name)}"

    def build_scan(missing_cols: tuple[str, ...], relative_paths: list[str]) -> str:
        columns = [
            *(
                (
                    build_backfill_expr(field)
                    if field.name in missing_cols
                    else _quote_identifier(field.name)
                )
                for field in fields
            ),
            *partition_cols,
        ]
        path_glob = _quote_identifier(f"{tables.folder}/{{{','.join(relative_paths)}}}")
        options_sql = ", ".join(
            f"{key} = {sql_string_literal(value)}" for key, value in options.items()
        )
        return (
            f"SELECT {', '.join(columns)} FROM parquet.{path_glob} WITH ({options_sql})"
        )

    empty_query = f"SELECT {', '.join(map(build_backfill_expr, fields))} WHERE false"
    return (
        " UNION ALL ".join(starmap(build_scan, paths_by_missing_cols.items()))
        or empty_query
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
