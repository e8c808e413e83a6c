"""Top-k two-hop neighbors by path count, without enumerating every path through a hub."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    conv,
    count,
    count_if,
    desc,
    least,
    sha2,
    substring,
)

from tablekeep.functions.values import coalesce_zero
from tablekeep.operators.graphs import symmetrize_edges
from tablekeep.operators.joins import skew_join
from tablekeep.operators.ranking import top_k_per_key
from tablekeep.operators.sequences import join_top_entries, rank_within_key
from tablekeep.sources.scratch import materialize

HUB_DEGREE = 256
# Number of 60-bit digest chunks used to fingerprint a set of hubs.
DIGEST_PARTS = 3


def top_two_hop_targets(
    edges: DataFrame, excluded: DataFrame, k: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """For each `src`, return the `k` other nodes (`dst`) with the most two-hop `paths`, with their `rank_no`.

    Ties go to the smaller node id. `edges` and `excluded` must contain distinct (`src`, `dst`) rows.

    A hub has in-degree and out-degree above `hub_degree`; the number of paths through it is their product.
    Nodes that point to the same set of hubs are grouped, and the hubs' targets are counted and ranked
    once per group. Each member then needs only the top of that ranking, with enough extra rows to cover
    its exclusions, plus a lookup for the targets it also reaches through non-hubs. The result is exact.
    """
    edges_by_node = symmetrize_edges(edges).groupBy(col("node").alias("via"))
    min_degrees = edges_by_node.agg(
        least(count_if("outward"), count_if(~col("outward"))).alias("degree")
    )
    hubs = materialize(min_degrees.filter(col("degree") > hub_degree).select("via"))
    first_hops = edges.selectExpr("src", "dst AS via")
    second_hops = edges.selectExpr("src AS via", "dst")
    non_hub_hops, hub_hops = (
        skew_join(first_hops, hubs, ["via"], how) for how in ("left_anti", "left_semi")
    )
    non_hub_paths = (
        skew_join(non_hub_hops, second_hops, ["via"])
        .groupBy("src", "dst")
        .agg(count("*").alias("paths"))
    )
    candidates = _add_hub_paths(non_hub_paths, hub_hops, second_hops, excluded, k)
    allowed = candidates.filter("src <> dst").join(
        excluded, ["src", "dst"], "left_anti"
    )
    return top_k_per_key(allowed, ["src"], [desc("paths"), "dst"], k)


def _group_by_hub_set(hub_hops: DataFrame) -> DataFrame:
    """Assign each `src` a group id (`circle`): the smallest `src` that points to the same set of hubs.

    Sets are compared by the XOR of their hubs' SHA-256 digests, which has a fixed size for any number of hubs.
    """
    digest = sha2(col("via").cast("string"), 256)
    parts = (
        conv(substring(digest, 15 * part + 1, 15), 16, 10).cast("bigint")
        for part in range(DIGEST_PARTS)
    )
    hub_sets = hub_hops.groupBy("src").agg(array(*map(bit_xor, parts)).alias("hubs"))
    return skew_join(
        hub_sets, hub_sets.groupBy("hubs").agg(F.min("src").alias("circle")), ["hubs"]
    ).drop("hubs")


def _add_hub_paths(
    non_hub_paths: DataFrame,
    hub_hops: DataFrame,
    second_hops: DataFrame,
    excluded: DataFrame,
    k: int,
) -> DataFrame:
    """Add hub path counts to `non_hub_paths`, and include hub-only pairs that could rank in the top `k`."""
    members = materialize(_group_by_hub_set(hub_hops))
    group_hops = skew_join(hub_hops, members.filter("src = circle"), ["src"])
    hub_paths = materialize(
        skew_join(group_hops, second_hops, ["via"])
        .groupBy("circle", "dst")
        .agg(count("*").alias("hub_paths"))
    )
    rankings = rank_within_key(
        hub_paths.withColumn("rarity", -col("hub_paths")), "circle", ["rarity", "dst"]
    )
    exclusion_counts = excluded.groupBy("src").agg(count("*").alias("exclusions"))
    requests = members.join(exclusion_counts, "src", "left").withColumn(
        "wanted", coalesce_zero("exclusions") + 1 + k
    )
    joined = skew_join(
        skew_join(non_hub_paths, members, ["src"], "left"),
        hub_paths,
        ["circle", "dst"],
        "left",
    )
    return (
        joined.select(
            "src", "dst", (col("paths") + coalesce_zero("hub_paths")).alias("paths")
        )
        .unionByName(
            join_top_entries(requests, rankings, "circle").selectExpr(
                "src", "dst", "hub_paths AS paths"
            )
        )
        .groupBy("src", "dst")
        .agg(F.max("paths").alias("paths"))
    )
