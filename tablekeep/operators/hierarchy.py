"""Ancestor traversal for hierarchies of any depth, in O(log depth) passes."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from tablekeep.functions.values import first_matching_condition
from tablekeep.operators.joins import skew_join, stack
from tablekeep.sources.scratch import snapshot

JUMPS_PER_PASS = 4


class TerminationReason(StrEnum):
    """The reason an ancestor traversal ended."""

    STOP = "stop"
    ROOTED = "rooted"
    BROKEN = "broken"
    CYCLIC = "cyclic"


def traverse_ancestors(
    nodes: DataFrame, id_column: str, parent_column: str, stop: Column | None = None
) -> DataFrame:
    """Follow each node's parent links to a terminal node. Ids must be unique in `nodes`.

    Returns each id with an `ending`: the traversal reached a node where `stop` is true (including the
    start node), a root, a node whose parent is missing, or a cycle. `top_id` is the terminal node
    and `distance` is the number of hops to it; both are null for a cyclic path.

    Uses pointer jumping: each node extends its path with that of the ancestor it has reached, so each
    pass multiplies the depth covered, and only unfinished paths continue to the next. Initialization
    already checks whether the parent is terminal, so stop nodes and roots are excluded from all passes.
    """
    is_active = col("ending").isNull()
    terminals, unfinished = _init_pointers(
        nodes, id_column, parent_column, lit(False) if stop is None else stop
    )
    finished, covered_depth = [], 1
    while True:
        known_paths = stack([*finished, unfinished])
        for _ in range(JUMPS_PER_PASS):
            unfinished = _jump_pointers(unfinished, known_paths)
        covered_depth *= JUMPS_PER_PASS + 1
        state = snapshot(
            unfinished,
            walking=count_if(is_active),
            longest=F.max(when(~is_active, col("distance"))),
        )
        # All paths shorter than `covered_depth` have terminated. Any longer acyclic path would pass
        # through a node whose own path has length exactly `covered_depth - 1`.
        if (
            not state.figures["walking"]
            or (state.figures["longest"] or 0) < covered_depth - 1
        ):
            break
        finished.append(state.rows.filter(~is_active))
        unfinished = state.rows.filter(is_active)
    return stack([terminals, *finished, state.rows]).select(
        col("node").alias(id_column),
        coalesce("ending", lit(TerminationReason.CYCLIC)).alias("ending"),
        when(~is_active, col("top_id")).alias("top_id"),
        when(~is_active, col("distance")).cast("int").alias("distance"),
    )


def _init_pointers(
    nodes: DataFrame, id_column: str, parent_column: str, stop: Column
) -> tuple[DataFrame, DataFrame]:
    """Split stop nodes and roots from all other nodes. Each points to its parent, or to itself if it is terminal."""
    reason = first_matching_condition(
        {TerminationReason.STOP: stop, TerminationReason.ROOTED: isnull(parent_column)}
    )
    links = nodes.select(id_column, parent_column, reason).toDF(
        "node", "parent", "ending"
    )
    terminals = links.dropna(subset=["ending"]).selectExpr(
        "node", "node AS top_id", "0L AS distance", "ending"
    )
    parents = links.selectExpr("node AS parent", "node AS found", "ending")
    remaining = skew_join(
        links.filter("ending IS NULL").drop("ending"), parents, ["parent"], "left"
    ).select(
        "node",
        coalesce("found", "node").alias("top_id"),
        isnotnull("found").cast("bigint").alias("distance"),
        when(isnull("found"), TerminationReason.BROKEN)
        .otherwise(col("ending"))
        .alias("ending"),
    )
    return terminals, remaining.dropna(subset=["top_id"])


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with that of its last node, if any. All jumps in a pass reuse one shuffle of `known_paths`."""
    extensions = known_paths.selectExpr(
        "node AS top_id",
        "top_id AS next_top",
        "distance AS further",
        "ending AS next_ending",
    )
    return skew_join(paths, extensions, ["top_id"], "left").selectExpr(
        "node",
        "coalesce(next_top, top_id) AS top_id",
        "distance + coalesce(further, 0) AS distance",
        "coalesce(ending, next_ending) AS ending",
    )
