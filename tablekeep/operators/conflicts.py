"""Ordered inserts that skip rows conflicting on any of several unique keys.

A skipped row does not block later rows, so deduplicating one key at a time is incorrect: whether a
row is accepted can depend on a chain of earlier rows. A row with no earlier conflict is accepted, and
a row with exactly one is accepted if and only if that earlier row is rejected. Along a chain, the
parity of a row's depth therefore decides, and pointer jumping computes it in a logarithmic number of
steps. This is cheap and resolves most rows, regardless of key skew. If a pass fails to halve the
pending rows because they have multiple conflicts each, the next pass resolves them in blocks (see
`clash_blocks`). The two strategies then alternate, since the first removes rows throughout a large
component while the second only works from its start.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    flatten,
    get,
    least,
    nullif,
    size,
)

from tablekeep.operators.clash_blocks import BLOCK_ROWS, accepted_in_blocks
from tablekeep.operators.hierarchy import TerminationReason, traverse_ancestors
from tablekeep.operators.integrity import has_null
from tablekeep.operators.joins import prefilter_keys, anti_join, skew_join, stack
from tablekeep.operators.ranking import top_k_per_key
from tablekeep.sources.scratch import materialize, outcome_of, release, snapshot

Keys = Sequence[Sequence[str]]


def resolve_insert_conflicts(
    incoming: DataFrame,
    keys: Keys,
    order: str,
    existing: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the `order` and key columns of the rows accepted when inserted one at a time into `existing`.

    `order` is an integer column whose values only exact duplicates share. A key containing a null never conflicts.
    """
    rows = incoming.select(
        order, *dict.fromkeys(column for key in keys for column in key)
    ).distinct()
    for key in keys if existing is not None else []:
        rows = skew_join(
            rows, prefilter_keys(existing, incoming, key), key, "left_anti"
        )
    pending, accepted_dfs, use_blocks = snapshot(rows), [rows.limit(0)], False

    def run_pass() -> DataFrame:
        resolver = (
            partial(accepted_in_blocks, block_rows=block_rows)
            if use_blocks
            else _resolve_conflict_chains
        )
        return pending.rows.join(
            resolver(pending.rows, keys, order), order, "left_semi"
        )

    while pending.count:
        accepted_dfs.append(outcome_of(run_pass))
        unresolved = _exclude_conflicting(
            pending.rows.join(accepted_dfs[-1], order, "left_anti"),
            accepted_dfs[-1],
            keys,
        )
        previous_count, pending = pending.count, snapshot(
            unresolved, supersedes=pending
        )
        use_blocks = not use_blocks and 2 * pending.count > previous_count
    release(pending)
    return stack(accepted_dfs)


def with_blockers(
    incoming: DataFrame, accepted: DataFrame, keys: Keys, order: str
) -> DataFrame:
    """Add `blocked_by`: the `order` of the earliest conflicting accepted row, or null if the row was accepted."""
    rows = incoming.withColumn("blocked_by", col(order))
    for key in keys:
        accepted_keys = accepted.filter(~has_null(key)).select(
            *key, col(order).alias("_holder")
        )
        rows = skew_join(rows, accepted_keys, key, "left")
        rows = rows.withColumn("blocked_by", least("blocked_by", "_holder")).drop(
            "_holder"
        )
    return rows.withColumn("blocked_by", nullif(col("blocked_by"), col(order)))


def _exclude_conflicting(rows: DataFrame, accepted: DataFrame, keys: Keys) -> DataFrame:
    for key in keys:
        rows = anti_join(rows, accepted, key)
    return rows


def _resolve_conflict_chains(rows: DataFrame, keys: Keys, order: str) -> DataFrame:
    """Return the `order` of rows at even depth in a single-conflict chain whose root has no earlier conflict."""
    paths = traverse_ancestors(
        materialize(_find_earlier_conflicts(rows, keys, order)),
        order,
        "_rival",
        stop=col("_several"),
    )
    return paths.filter(
        (col("ending") == TerminationReason.ROOTED) & (col("distance") % 2 == 0)
    ).select(order)


def _find_earlier_conflicts(rows: DataFrame, keys: Keys, order: str) -> DataFrame:
    """Return each row's `order`, an earlier conflicting row if any (`_rival`), and whether there are `_several`.

    Only the first two rows per key value are needed, however many rows share it.
    """
    order_columns = [f"_holders_{i}" for i in range(len(keys))]
    annotated = rows
    for key, name in zip(keys, order_columns, strict=True):
        first_two = top_k_per_key(
            rows.filter(~has_null(key)).select(order, *key), key, [order], 2
        )
        first_orders = first_two.groupBy(*key).agg(
            array(F.min(order), F.max(order)).alias(name)
        )
        annotated = skew_join(
            annotated, first_orders.filter(col(name)[0] < col(name)[1]), key, "left"
        )
    earlier = array_distinct(
        F.filter(
            flatten(array_compact(array(*order_columns))), lambda x: x < col(order)
        )
    )
    return annotated.select(
        order, get(earlier, 0).alias("_rival"), (size(earlier) > 1).alias("_several")
    )
