"""Reduce the duplicate graph to at most one edge per node in each partition, preserving connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablekeep.llm.tasks import Columns, batch_by_size, map_partitions
from tablekeep.sources.scratch import materialize

LINKS_PER_TASK = 1 << 21
LINKS_DDL = "src bigint, dst bigint"


def contract_edges(edges: DataFrame, num_edges: int) -> DataFrame:
    """Contract edges within each partition to reduce the number of global passes. `num_edges` may be approximate."""

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in batch_by_size(batches, len, 2 * LINKS_PER_TASK):
            nodes, endpoints = np.unique(
                pa.Table.from_batches(chunk).columns, return_inverse=True
            )
            yield star_edges(nodes, union_components(np.arange(len(nodes)), *endpoints))

    return materialize(
        map_partitions(
            edges.coalesce(1 + num_edges // LINKS_PER_TASK),
            contract_partition,
            LINKS_DDL,
        )
    )


def star_edges(nodes: np.ndarray, roots: np.ndarray) -> Columns:
    """Return an edge from each non-root node to its root."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return nodes[non_roots], nodes[roots[non_roots]]


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find over the given edges and return the smallest node in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
