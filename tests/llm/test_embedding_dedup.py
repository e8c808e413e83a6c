from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, sin, transform

from tablekeep.llm import embedding_dedup, queries
from tablekeep.llm.cross_polytope import CrossPolytopeHash, rotate
from tablekeep.llm.embedding_dedup import near_duplicate_vectors
from tablekeep.llm.vectors import normalize_rows
from tests.llm.corpus import to_multiset, read_table_rows
from tests.llm.embeddings import (
    COLUMNS,
    make_invalid_rows,
    make_clustered_embeddings,
    embeddings,
    with_conflicting_columns,
)


def expected_duplicate_groups(
    rows: list[tuple], lsh: CrossPolytopeHash | None = None
) -> list[tuple]:
    """Compute duplicate groups by brute force over all pairs, or only pairs sharing a bucket if `lsh` is given."""
    valid_indices = [
        i
        for i, (_, v, label) in enumerate(rows)
        if label is not None and v and None not in v and any(v)
    ]
    valid_indices = [i for i in valid_indices if np.isfinite(rows[i][1]).all()]
    adjacency = np.eye(len(rows), dtype=bool)
    for group_key in {(len(rows[i][1]), rows[i][2]) for i in valid_indices}:
        group_indices = [
            i for i in valid_indices if (len(rows[i][1]), rows[i][2]) == group_key
        ]
        vectors = np.array([rows[i][1] for i in group_indices])
        norms = np.linalg.norm(vectors, axis=1)
        is_similar = vectors @ vectors.T / np.outer(norms, norms) >= 0.93
        if lsh:
            buckets = lsh.buckets(normalize_rows(vectors))
            is_similar &= (buckets[:, None, :, None] == buckets[None, :, None, :]).any(
                axis=(2, 3)
            )
        adjacency[np.ix_(group_indices, group_indices)] = is_similar
    reachable = adjacency
    while not np.array_equal(
        next_reachable := reachable.astype(np.float32) @ reachable > 0, reachable
    ):
        reachable = next_reachable
    ids = np.array([row[0] for row in rows], object)
    component_ids = [
        min((vec_id for vec_id in ids[mask] if vec_id is not None), default=None)
        for mask in reachable
    ]
    return list(
        zip(ids, (adjacency.sum(axis=1) - 1).tolist(), component_ids, strict=True)
    )


def make_pairs_with_similarity(
    cosine: float, count: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    base, noise = np.random.default_rng(7).normal(size=(2, count, length))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    sizes = []
    original_map_groups = embedding_dedup.map_groups

    def spy_map_groups(tiles_df, keys, *args):
        sizes.extend(row["count"] for row in tiles_df.groupBy(*keys).count().collect())
        return original_map_groups(tiles_df, keys, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", spy_map_groups)
    return sizes


@pytest.mark.parametrize("length", [3, 64, 100])
def test_rotation_preserves_inner_products_and_spreads_basis_vectors(length):
    rotated = rotate(np.eye(length), seed=1)
    assert np.allclose(rotated @ rotated.T, np.eye(length), atol=1e-5)
    assert np.abs(rotated).max() < 0.6


@pytest.mark.parametrize(
    ("vectors", "length"), [(1_000, 8), (1_000, 64), (10**6, 64), (10**8, 384)]
)
def test_recall_at_threshold_holds_across_table_sizes(vectors, length):
    lsh = CrossPolytopeHash.sized_for(vectors, 512, 0.93, 0.95)
    left_buckets, right_buckets = map(
        lsh.buckets, make_pairs_with_similarity(0.93, 2_000, length)
    )
    assert (left_buckets[:, :, None] == right_buckets[:, None]).any(
        axis=(1, 2)
    ).mean() >= 0.93
    assert all(len(set(buckets)) == lsh.probes for buckets in left_buckets.tolist())
    assert vectors * lsh.probes / 2**lsh.bits <= 512


def test_links_pairs_just_above_threshold_but_not_below(spark):
    above_threshold = np.vstack(make_pairs_with_similarity(0.9301, 500, 64))
    below_threshold = -np.vstack(make_pairs_with_similarity(0.9299, 500, 64))
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in enumerate(np.vstack([above_threshold, below_threshold]))
    ]
    actual = dict(
        near_duplicate_vectors(embeddings(spark, rows, kind="double"))
        .drop("component_id")
        .collect()
    )
    expected = {
        vec_id: num_links for vec_id, num_links, _ in expected_duplicate_groups(rows)
    }
    assert sum(expected.values()) == 1_000
    assert all(actual[vec_id] <= num_links for vec_id, num_links in expected.items())
    assert sum(actual.values()) >= 950


def test_sample_with_injected_duplicates_matches_brute_force(spark, sample, tmp_path):
    rows = read_table_rows(sample, "embeddings", COLUMNS)
    rows += [
        (-vec_id - 1, [3 * value + 0.01 for value in vector], label)
        for vec_id, vector, label in rows[:60]
    ]
    rows += [
        (9_000 + vec_id, vector, (label + vec_id % 2) % 10)
        for vec_id, vector, label in rows[30:90]
    ]
    pq.write_table(embeddings(spark, rows).toArrow(), tmp_path / "embeddings.parquet")
    result_df = queries.embedding_groups(spark, tmp_path)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, row[0] == row[2]) for row in expected_duplicate_groups(rows)
    )


def test_handles_edge_cases_transitive_links_and_conflicting_columns(spark):
    chain_rows = [
        (20 - step, [np.cos(step * 0.25), np.sin(step * 0.25)], 0) for step in range(12)
    ]
    degenerate_rows = [
        (30, [0.0, -0.0], 0),
        (31, [0.0, -0.0], 0),
        (32, [], 0),
        (33, [], 0),
        (None, None, None),
    ]
    ones = [1.0] * 16
    duplicate_rows = [
        (40, ones, 0),
        (40, ones, 0),
        (40, [-1.0] * 16, 0),
        (None, ones, 0),
        (None, ones, 5),
        (41, ones[:9], 0),
    ]
    rows = [
        *chain_rows,
        *degenerate_rows,
        *duplicate_rows,
        (2**62, [1e30] * 16, 0),
        (-5, [1e-30] * 16, 0),
        *make_invalid_rows(100),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(embeddings(spark, rows)), recall=0.999
    )
    assert to_multiset(result_df) == to_multiset(expected_duplicate_groups(rows))


def test_handles_empty_input_and_cross_label_comparison(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []
    unlabelled_df = embeddings(spark, [(1, [1.0, 2.0], 0), (2, [2.0, 4.0], None)]).drop(
        "label"
    )
    assert to_multiset(
        near_duplicate_vectors(unlabelled_df, within=None)
    ) == to_multiset([(1, 1, 1), (2, 1, 1)])


def test_splits_skewed_buckets_into_tiles_without_losing_or_duplicating_links(
    spark, monkeypatch, tile_sizes
):
    lsh = CrossPolytopeHash(bits=7, probes=3)
    monkeypatch.setattr(CrossPolytopeHash, "sized_for", Mock(return_value=lsh))
    rows = make_clustered_embeddings(seed=1, count=900, centres=3, spread=0.2, labels=1)
    rows += [(1_000 + i, *rows[i % 5][1:]) for i in range(50)]
    assert to_multiset(
        near_duplicate_vectors(embeddings(spark, rows), block_size=40)
    ) == to_multiset(expected_duplicate_groups(rows, lsh))
    assert max(tile_sizes) <= 3 * 40


def test_links_large_near_duplicate_group_without_pairwise_comparison(
    spark, tile_sizes
):
    noisy_embedding = transform(
        sequence(lit(1), lit(16)), lambda i: sin(i) + F.hash("id", i) / 2.0**36
    )
    df = spark.range(30_000).select(
        col("id").alias("vec_id"),
        noisy_embedding.alias("embedding"),
        lit(1).alias("label"),
    )
    counts_df = (
        near_duplicate_vectors(df, block_size=500)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert to_multiset(counts_df) == to_multiset([(29_999, 0, 30_000)])
    assert sum(tile_sizes) < 30_000
