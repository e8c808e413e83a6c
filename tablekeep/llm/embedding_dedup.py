"""Cluster near-duplicate embeddings: cross-polytope LSH generates candidate pairs, and exact cosine verifies them.

Candidate pairs are never shuffled. For each member, a bucket emits a link count and a single edge that preserves
connectivity. A pair that collides in several buckets is counted only in the lowest one.

Three optimizations keep large duplicate clusters cheap. Identical vectors collapse into one weighted node. In an
oversized bucket, vectors within half the threshold angle of the centroid form a core, whose members are all linked
without pairwise comparison. The rest of the bucket is split into blocks, and each block pair is a bounded-size tile.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tablekeep.functions.values import is_true, coalesce_zero
from tablekeep.llm import ragged
from tablekeep.llm.cross_polytope import CrossPolytopeHash
from tablekeep.llm.documents import positions
from tablekeep.llm.links import contract_edges, union_components
from tablekeep.llm.tasks import Columns, map_groups, with_arrow_columns
from tablekeep.llm.vectors import is_finite, to_matrix, normalize_rows
from tablekeep.operators.bloom import BloomFilter
from tablekeep.operators.graphs import connected_components
from tablekeep.operators.joins import semi_join, skew_join
from tablekeep.operators.ranking import highest, latest_per_key, top_k_per_key
from tablekeep.sources.scratch import materialize, release, snapshot

MIN_COSINE = 0.93
RECALL = 0.95
BLOCK_SIZE = 2_048
# The target bucket size is a quarter of a block, so only dense clusters cause an overflow.
BUCKETS_PER_BLOCK = 4
STRIPE_ROWS = 256
VECTORS_PER_CENTRE = 64
# Shrinks the core radius slightly so that rounding error cannot put two members below the similarity threshold.
CORE_MARGIN = 1e-9

DIGEST = ["digest_high", "digest_low"]
BUCKET_KEY = ["space", "bucket"]
TILE_KEY = [*BUCKET_KEY, "low", "high"]


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    recall: float = RECALL,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster rows of `vec_id` and `embedding`. Return each row's number of links to other rows as `n_links`, and
    the smallest id in its connected component as `component_id`.

    Two rows are linked if they match on the `within` column (unless it is None) and their double-precision cosine
    similarity is at least `min_cosine`. There are no false positives. A pair exactly at the threshold is found with
    probability `recall` at any table size, more similar pairs with higher probability, and identical vectors always.

    A row has no links if its `within` value is null, or its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different dimensions are not compared. Duplicate rows are preserved and link to each
    other. A component whose ids are all null has a null `component_id`. Empty input gives empty output, and other
    columns are ignored regardless of their names.
    """
    if not 0 < min_cosine < 1 or not 0 < recall < 1 or block_size < BUCKETS_PER_BLOCK:
        raise ValueError(
            f"min_cosine and recall lie between 0 and 1, and a block holds {BUCKETS_PER_BLOCK} or more"
        )
    rows = _prepare_vectors(embeddings, within)
    members = snapshot(rows.drop("vector"))
    digest_counts = (
        members.rows.dropna(subset=["space"]).groupBy("space", *DIGEST).count()
    )
    max_space_size = highest(digest_counts.groupBy("space").count(), "count") or 0
    lsh = CrossPolytopeHash.sized_for(
        max_space_size, block_size // BUCKETS_PER_BLOCK, min_cosine, recall
    )
    hashed = snapshot(
        _with_buckets(
            _distinct_vectors(rows, materialize(digest_counts.filter("count > 1"))), lsh
        )
    )
    nodes, tiles = _assign_tiles(hashed.rows, min_cosine, block_size)
    compare = partial(_compare_tile, min_cosine=min_cosine)
    matches = snapshot(
        map_groups(
            tiles,
            TILE_KEY,
            ["block"],
            compare,
            "node bigint, root bigint, links bigint",
        )
    )
    components = materialize(
        _assign_components(
            nodes.drop("vector", "buckets"), matches.rows, matches.count + hashed.count
        )
    )
    release(hashed, matches)
    return skew_join(members.rows, components, DIGEST, "left").select(
        "vec_id",
        coalesce_zero("n_links").alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def _prepare_vectors(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Return each row's `vector`, its comparison `space` (null if ineligible), and a 128-bit digest of both."""
    vector = col("embedding")
    label = col(within).cast("string") if within else lit("")
    is_valid = is_finite(vector) & exists(vector, lambda value: value != 0)
    space = when(is_valid, concat(size(vector).cast("string"), lit(":"), label))
    rows = embeddings.select(
        col("vec_id").cast("bigint"), space.alias("space"), vector.alias("vector")
    )
    return rows.withColumns(
        {name: xxhash64(lit(name), "space", "vector") for name in DIGEST}
    )


def _distinct_vectors(rows: DataFrame, duplicate_digests: DataFrame) -> DataFrame:
    """Deduplicate to one `node` per digest, with `first_id` and `copies`. Only likely duplicates are shuffled."""
    valid_rows = rows.dropna(subset=["space"])
    bloom_filter = BloomFilter.of(duplicate_digests, DIGEST)
    aggregates = (
        first("vector").alias("vector"),
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
    )
    deduplicated = (
        bloom_filter.passing(valid_rows, DIGEST)
        .groupBy("space", *DIGEST)
        .agg(*aggregates)
    )
    singletons = bloom_filter.failing(valid_rows, DIGEST).selectExpr(
        "space", *DIGEST, "vector", "vec_id", "1L"
    )
    return deduplicated.union(singletons).withColumn(
        "node", monotonically_increasing_id()
    )


def _with_buckets(nodes: DataFrame, lsh: CrossPolytopeHash) -> DataFrame:
    def compute_buckets(vectors: pa.Array) -> Columns:
        bucket_ids = np.zeros((len(vectors), lsh.probes), np.int64)
        for indices in _group_indices_by_length(vectors):
            bucket_ids[indices] = lsh.buckets(
                normalize_rows(to_matrix(vectors.take(indices)))
            )
        return [
            ragged.to_lists(
                bucket_ids.ravel(), np.arange(len(vectors) + 1) * lsh.probes
            )
        ]

    return with_arrow_columns(
        nodes, compute_buckets, "buckets array<bigint>", col("vector")
    )


def _group_indices_by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    lengths = vectors.value_lengths().to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.drop(*DIGEST, "first_id").withColumn("bucket", explode("buckets"))


def _assign_tiles(
    nodes: DataFrame, min_cosine: float, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their `core`, and one row per node and tile (a bucket's block pair `low`, `high`).

    A bucket's largest core takes the last blocks, which are paired with the `loose` blocks but not with each other.
    """
    bucket_sizes = (
        _explode_buckets(nodes)
        .groupBy(*BUCKET_KEY)
        .count()
        .filter(col("count") > block_size)
    )
    # Core ids are negative so that each core can act as a virtual node connected to all of its members.
    oversized_buckets = snapshot(
        bucket_sizes.withColumn("core", -1 - monotonically_increasing_id())
    )
    if not oversized_buckets.count:
        nodes = nodes.withColumn("core", lit(None).cast("bigint"))
        return nodes, _explode_buckets(nodes).withColumns(
            dict.fromkeys(["block", "low", "high"], lit(0))
        )
    nodes = nodes.join(
        materialize(_find_cores(nodes, oversized_buckets.rows, min_cosine)),
        "node",
        "left",
    )
    exploded = _explode_buckets(nodes)
    core_sizes = (
        semi_join(exploded, oversized_buckets.rows, BUCKET_KEY)
        .groupBy(*BUCKET_KEY, "core")
        .count()
    )
    main_core = F.max(when(isnotnull("core"), struct("count", "core")))
    block_plans = core_sizes.groupBy(*BUCKET_KEY).agg(
        main_core["core"].alias("main_core"),
        ceil((F.sum("count") - coalesce_zero(main_core["count"])) / block_size)
        .cast("int")
        .alias("loose"),
        ceil(main_core["count"] / block_size).cast("int").alias("settled"),
    )
    loose_blocks = coalesce("loose", lit(1))
    core_blocks = coalesce_zero("settled")
    salt = F.hash("node")
    in_main_core = is_true(col("core") == col("main_core"))
    tiled = skew_join(exploded, materialize(block_plans), BUCKET_KEY, "left").select(
        *exploded.columns,
        when(in_main_core, loose_blocks + pmod(salt, core_blocks))
        .otherwise(pmod(salt, loose_blocks))
        .alias("block"),
        explode(
            positions(
                when(in_main_core, loose_blocks).otherwise(loose_blocks + core_blocks)
            )
        ).alias("other"),
    )
    block_pair = {"low": least("block", "other"), "high": greatest("block", "other")}
    return nodes, tiled.withColumns(block_pair).drop("other")


def _find_cores(
    nodes: DataFrame, oversized_buckets: DataFrame, min_cosine: float
) -> DataFrame:
    """Return `node` and `core` for vectors within half the threshold angle of their largest bucket's centroid.

    The centroid is estimated from a sample. It only affects how many comparisons are skipped, not the result.
    """
    min_core_cosine = math.cos(math.acos(min_cosine) / 2) + CORE_MARGIN

    def compute_centroids(samples: pa.Array) -> Columns:
        return [
            [
                _robust_centroid(normalize_rows(to_matrix(sample.values)), min_cosine)
                for sample in samples
            ]
        ]

    def is_in_core(vectors: pa.Array, centroids: pa.Array) -> Columns:
        in_core = np.zeros(len(vectors), bool)
        for indices in _group_indices_by_length(vectors):
            in_core[indices] = (
                np.vecdot(
                    normalize_rows(to_matrix(vectors.take(indices))),
                    to_matrix(centroids.take(indices)),
                )
                >= min_core_cosine
            )
        return [in_core]

    candidates = skew_join(
        _explode_buckets(nodes).select("node", *BUCKET_KEY),
        oversized_buckets,
        BUCKET_KEY,
    ).select("node", "count", "core")
    largest_buckets = latest_per_key(candidates, ["node"], ["count", "core"])
    assignments = materialize(
        nodes.select("node", "vector").join(largest_buckets, "node")
    )
    sampled_nodes = top_k_per_key(
        assignments, ["core"], [xxhash64("vector")], VECTORS_PER_CENTRE
    )
    samples = sampled_nodes.groupBy("core").agg(collect_list("vector").alias("sample"))
    centroids = materialize(
        with_arrow_columns(
            samples, compute_centroids, "centre array<double>", col("sample")
        ).drop("sample")
    )
    membership = skew_join(assignments, centroids, ["core"])
    membership = with_arrow_columns(
        membership, is_in_core, "central boolean", col("vector"), col("centre")
    )
    return membership.filter("central").select("node", "core")


def _robust_centroid(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the mean direction of the sample's densest neighbourhood, so that outliers do not bias the centroid."""
    adjacency = (sample @ sample.T >= min_cosine) | np.eye(len(sample), dtype=bool)
    return normalize_rows(
        sample[adjacency[adjacency.sum(axis=1).argmax()]].sum(axis=0, keepdims=True)
    )[0]


def _compare_tile(
    key: tuple, batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[Columns]:
    """Yield each node matched in this tile, with its local component `root` and the number of rows it links to."""
    _, bucket, low, high = key
    tile = pa.concat_batches(list(batches))
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    cores = tile["core"].fill_null(tile["node"]).to_numpy()
    vectors = normalize_rows(to_matrix(tile["vector"]))
    bucket_ids = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1)
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    split = np.searchsorted(blocks, low, "right")
    for row_start in range(0, split, STRIPE_ROWS):
        stripe = slice(row_start, min(row_start + STRIPE_ROWS, split))
        col_start = row_start if low == high else split
        is_match = (vectors[stripe] @ vectors[col_start:].T >= min_cosine) & (
            cores[stripe, None] != cores[col_start:]
        )
        left, right = np.argwhere(is_match).T + [[row_start], [col_start]]
        left, right = _filter_first_shared_bucket(
            left[left < right], right[left < right], bucket_ids, bucket
        )
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_components(roots, left, right)
    yield nodes[link_counts > 0], nodes[roots[link_counts > 0]], link_counts[
        link_counts > 0
    ]


def _filter_first_shared_bucket(
    left: np.ndarray, right: np.ndarray, bucket_ids: np.ndarray, bucket: int
) -> tuple[np.ndarray, ...]:
    """Drop pairs that also collide in a lower bucket, so that each pair is counted once."""
    for probe_buckets in bucket_ids.T:
        shares_lower_bucket = (probe_buckets[left] < bucket) & (
            probe_buckets[left, None] == bucket_ids[right]
        ).any(axis=1)
        left = left[~shares_lower_bucket]
        right = right[~shares_lower_bucket]
    return left, right


def _assign_components(nodes: DataFrame, found: DataFrame, max_edges: int) -> DataFrame:
    """Compute `n_links` and `component_id` for each digest with at least one link."""
    core_members = nodes.dropna(subset=["core"])
    edges = (
        found.select("node", "root")
        .filter("node <> root")
        .union(core_members.select("node", "core"))
    )
    components = connected_components(contract_edges(edges, max_edges)).select(
        "node", "component"
    )
    with_core_size = skew_join(
        core_members,
        core_members.groupBy("core").agg(F.sum("copies").alias("rows")),
        ["core"],
    )
    partial_counts = found.select("node", "links").union(
        with_core_size.selectExpr("node", "rows - copies")
    )
    link_counts = components.join(
        partial_counts.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    linked_nodes = (
        nodes.join(link_counts, "node", "left")
        .filter("copies > 1 OR links > 0")
        .withColumns(
            {
                "component": coalesce("component", "node"),
                "n_links": col("copies") - 1 + coalesce_zero("links"),
            }
        )
    )
    linked_nodes = materialize(
        linked_nodes.select(*DIGEST, "first_id", "component", "n_links")
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(linked_nodes, component_ids, ["component"]).select(
        *DIGEST, "n_links", "component_id"
    )
