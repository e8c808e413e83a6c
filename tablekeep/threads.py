"""Persisted thread labels for self-referencing tables, so that a delete traverses only the affected threads.

The table `<name>_thread` assigns a `thread` to every `node` that has a parent or is referenced as one, even if its
row is missing. Nodes in the same connected component, whether a tree or cyclic, share a label. Warehouse metadata
tracks which table parts are labelled, so new rows are picked up regardless of how they were written. Labels merge
but never split: after a reply is reparented, a label may span two threads, which adds traversal work but never
changes a result.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tablekeep.operators.changes import update_matching
from tablekeep.operators.graphs import connected_components
from tablekeep.operators.joins import bloom_semi_join, skew_join
from tablekeep.session import run_concurrently
from tablekeep.sources.scratch import materialize, scratch_scope, snapshot
from tablekeep.specs import Field, TableSpec
from tablekeep.warehouse import Warehouse


def label_table_name(name: str) -> str:
    return f"{name}_thread"


def refresh_labels(db: Warehouse, spec: TableSpec) -> DataFrame:
    """Create or incrementally update a table's thread labels and return them.

    Only the table parts added since the last refresh are read.
    """
    label_table = label_table_name(spec.name)
    new_paths = _unlabelled_paths(db, spec.name)
    with db.transaction(verify=False):
        if label_table not in db:
            id_type = dict(db[spec.name].dtypes)[spec.own_links[0].parent_column]
            db.create(
                TableSpec(
                    label_table,
                    (Field("node", id_type), Field("thread", id_type)),
                    clustering=("thread",),
                )
            )
        if new_paths:
            _label_rows(db, spec, db.read(spec.name, new_paths))
            _mark_labelled(db, spec.name)
    return db[label_table]


def load_with_labels(
    db: Warehouse, spec: TableSpec, input_df: DataFrame, load: Callable[[], object]
) -> None:
    """Run `load`, which writes a subset of `input_df`, while concurrently labelling all of `input_df`."""
    with db.transaction():
        refresh_labels(db, spec)
        run_concurrently(db.spark, [load, partial(_label_rows, db, spec, input_df)])
        _mark_labelled(db, spec.name)


def get_current_labels(
    db: Warehouse, specs: Iterable[TableSpec]
) -> dict[str, DataFrame]:
    """Refresh and return the labels of each self-referencing table that already has a label table."""
    return {
        spec.name: refresh_labels(db, spec)
        for spec in specs
        if spec.own_links and label_table_name(spec.name) in db
    }


@contextmanager
def adding_no_links(db: Warehouse, names: Iterable[str]) -> Iterator[None]:
    """Mark files written in this context as labelled, for tables whose labels were up to date on entry.

    Use inside a transaction, around operations that add no parent links, such as a delete or compaction.
    """
    up_to_date_tables = [
        name
        for name in names
        if label_table_name(name) in db and not _unlabelled_paths(db, name)
    ]
    yield
    for name in up_to_date_tables:
        _mark_labelled(db, name)


def _label_rows(db: Warehouse, spec: TableSpec, rows: DataFrame) -> None:
    [foreign_key] = spec.own_links
    with scratch_scope():
        edges = snapshot(
            rows.select(foreign_key.parent_column, foreign_key.column)
            .toDF("src", "dst")
            .dropna()
        )
        if edges.count:
            _add_links(db, label_table_name(spec.name), edges.rows)


def _add_links(db: Warehouse, label_table: str, edges_df: DataFrame) -> None:
    """Label the new nodes in `edges_df` and merge any threads that its edges connect.

    Each existing thread is contracted to a single node, so the connected components input is bounded by the new edges.
    """
    if not db.paths(label_table):
        db.append(label_table, _components_to_labels(connected_components(edges_df)))
        return
    endpoints_df = edges_df.selectExpr("explode(array(src, dst)) AS node")
    existing_labels_df = materialize(
        bloom_semi_join(db[label_table], endpoints_df, ["node"])
    )
    new_nodes_df = endpoints_df.distinct().join(existing_labels_df, "node", "left_anti")
    for endpoint in ("src", "dst"):
        edges_df = skew_join(
            edges_df,
            existing_labels_df.withColumnRenamed("node", endpoint),
            [endpoint],
            "left",
        )
        edges_df = edges_df.withColumn(endpoint, coalesce("thread", endpoint)).drop(
            "thread"
        )
    contracted_edges = snapshot(
        edges_df.filter("src <> dst").union(new_nodes_df.select("node", "node"))
    )
    if contracted_edges.count:
        components_df = materialize(connected_components(contracted_edges.rows))
        merged_threads_df = components_df.filter("node <> component").selectExpr(
            "node AS thread", "component"
        )
        db.change(
            label_table,
            partial(
                update_matching,
                news=merged_threads_df,
                key=["thread"],
                values={"thread": col("component")},
            ),
        )
        db.append(
            label_table,
            _components_to_labels(
                components_df.join(new_nodes_df, "node", "left_semi")
            ),
        )


def _components_to_labels(components_df: DataFrame) -> DataFrame:
    """Convert components to labels, sorted within each file so lookups skip most Parquet pages even before compaction."""
    return components_df.withColumnRenamed("component", "thread").sortWithinPartitions(
        "thread", "node"
    )


def _unlabelled_paths(db: Warehouse, name: str) -> list[str]:
    labelled_parts = set(
        db.noted(_labelled_parts_key(name), []) if label_table_name(name) in db else []
    )
    return [
        path
        for part, paths in db.parts(name).items()
        if part not in labelled_parts
        for path in paths
    ]


def _mark_labelled(db: Warehouse, name: str) -> None:
    db.note(_labelled_parts_key(name), sorted(db.parts(name)))


def _labelled_parts_key(name: str) -> str:
    return f"labelled parts of {name}"
