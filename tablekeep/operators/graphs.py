"""Graph algorithms implemented as iterative joins over an edge table (`src`, `dst`)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tablekeep.operators.joins import skew_join
from tablekeep.session import shuffle_partitions
from tablekeep.sources.parquet import MaterializedTable, read_folders
from tablekeep.sources.scratch import materialize, release, snapshot

LEADER_HOPS = 2
EDGES_PER_CHUNK = 50_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as `node` and `neighbour`, with `outward` marking the original one."""
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (node, neighbour, outward)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the smallest node in it) and `component_size`, ignoring direction.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): nodes merge into the neighbour with
    the lowest hash, so only a fraction of the graph remains for the next pass, regardless of topology.
    """
    merges, remaining_edges = [], None
    for seed in count():
        merges.append(snapshot(_find_leaders(edges, seed)))
        for endpoint in ("src", "dst"):
            with_leader = skew_join(
                edges, merges[-1].rows.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = with_leader.drop(endpoint).withColumnRenamed("leader", endpoint)
        undirected = edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        remaining_edges = snapshot(
            undirected.filter("src <> dst").distinct(), supersedes=remaining_edges
        )
        if not remaining_edges.count:
            break
        edges = remaining_edges.rows
    labels = merges[-1].rows
    for merge in reversed(merges[:-1]):
        joined = skew_join(
            merge.rows,
            labels.selectExpr("node AS leader", "leader AS final"),
            ["leader"],
            "left",
        )
        labels = joined.select("node", coalesce("final", "leader").alias("leader"))
    labels = materialize(labels)
    release(remaining_edges, *merges)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(labels, components, ["leader"]).drop("leader")


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a low-hash leader in its component by following the lowest-hash neighbour for a few hops.

    Such a walk eventually oscillates between two nodes, so the lower-hash of its last two nodes is chosen.
    """

    def hash_sort_key(column: str) -> Column:
        return struct(
            xxhash64(column, lit(seed)).alias("hash"), col(column).alias("id")
        )

    walks = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(hash_sort_key("neighbour"))["id"].alias("at"))
    )
    next_hops = walks.selectExpr("node AS at", "at AS onward")
    for _ in range(LEADER_HOPS):
        walks = skew_join(walks, next_hops, ["at"]).selectExpr(
            "node", "at AS before", "onward AS at"
        )
    return walks.select(
        "node",
        least(hash_sort_key("before"), hash_sort_key("at"))["id"].alias("leader"),
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from distinct edges. Dangling nodes distribute theirs uniformly.

    The edges are partitioned and sorted once, so each iteration shuffles only scores. A node's edges
    are split into chunks that each get a copy of its score, which avoids skew from high out-degrees.
    """
    spark = edges.sparkSession
    edge_snapshot = snapshot(edges)
    node_snapshot = snapshot(
        symmetrize_edges(edge_snapshot.rows)
        .groupBy("node")
        .agg(count_if("outward").alias("degree"))
        .withColumn("chunks", floor(col("degree") / edges_per_chunk).cast("int") + 1)
        .withColumn("id", monotonically_increasing_id())
    )
    nodes = node_snapshot.rows
    num_nodes = max(node_snapshot.count, 1)
    # Cached partitions are never coalesced, so scale the partition count to the size of the graph.
    num_partitions = min(
        shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism + edge_snapshot.count // EDGES_PER_CHUNK,
    )
    weighted_edges = (
        _build_weighted_edges(edge_snapshot.rows, nodes)
        .repartition(num_partitions, "id", "chunk")
        .sortWithinPartitions("id", "chunk")
    )
    weighted_edges.persist()
    # A node's score is the shared `base_score` plus the contributions from its incoming edges.
    base_score = 1 / num_nodes
    inflow = nodes.select("id", "chunks", lit(0.0).alias("inflow"))
    state = None
    try:
        for _ in range(iterations):
            scores = inflow.selectExpr(
                "id", "explode(sequence(0, chunks - 1)) AS chunk", "inflow"
            )
            damped_sum = damping * F.sum((col("inflow") + base_score) * col("weight"))
            contributions = (
                weighted_edges.join(scores, ["id", "chunk"])
                .groupBy("to_id", "chunks")
                .agg(damped_sum)
            )
            state = snapshot(
                contributions.toDF(*inflow.columns),
                supersedes=state,
                total=F.sum("inflow"),
            )
            base_score, inflow = (
                1 - (state.figures["total"] or 0.0)
            ) / num_nodes, state.rows
    finally:
        weighted_edges.unpersist()
    release(edge_snapshot)
    return nodes.join(inflow, "id").select(
        "node", (col("inflow") + base_score).alias("score")
    )


def _build_weighted_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return weighted edges between numeric ids, plus zero-weight self-loops that keep all nodes in every iteration."""
    sources = nodes.selectExpr("node AS src", "id", "degree", "chunks AS own_chunks")
    targets = nodes.selectExpr("node AS dst", "id AS to_id", "chunks")
    weighted = skew_join(
        skew_join(edges, sources, ["src"]), targets, ["dst"]
    ).selectExpr(
        "id",
        "pmod(hash(to_id), own_chunks) AS chunk",
        "to_id",
        "chunks",
        "1 / degree AS weight",
    )
    return weighted.unionByName(
        nodes.selectExpr("id", "0 AS chunk", "id AS to_id", "chunks", "0D AS weight")
    )


def bfs_distances(
    memberships: DataFrame, member: str, group: str, sources: DataFrame
) -> DataFrame:
    """Return the `distance` of each member reachable from `sources` through shared groups.

    The breadth-first search alternates between members and groups, so no group is ever expanded into
    pairs. Whenever half of the remaining members have been visited, they are pruned from the search.
    """
    edges = memberships.select(member, group)
    levels = [snapshot(sources.select(member, lit(0).alias("distance")))]
    num_members = edges.select(member).distinct().count()
    num_visited = 0

    def read_levels(tables: list[MaterializedTable]) -> DataFrame:
        return read_folders(
            edges.sparkSession,
            levels[0].rows.schema,
            [table.folder for table in tables],
        )

    while levels[-1].count:
        if 2 * num_visited > num_members:
            edges = materialize(
                edges.join(read_levels(levels[:-1]), member, "left_anti")
            )
            num_members = num_members - num_visited
            num_visited = 0
        num_visited += levels[-1].count
        groups = (
            edges.join(levels[-1].rows, member, "left_semi").select(group).distinct()
        )
        neighbours = (
            skew_join(edges, groups, [group], "left_semi").select(member).distinct()
        )
        # A neighbour is on the previous, current or next level, so excluding the last two levels is enough.
        frontier = neighbours.join(read_levels(levels[-2:]), member, "left_anti")
        levels.append(snapshot(frontier.withColumn("distance", lit(len(levels)))))
    return read_levels(levels)
