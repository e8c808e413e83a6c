"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Candidate pairs are pruned with pivot distance tables (Mico, Oncina and Vidal, 1994), which hold each
fingerprint's precomputed Hamming distances to a fixed set of pivots. By the triangle inequality, a pair whose
distances to any pivot differ by more than `max_distance` cannot match, so only the remaining pairs are verified.

The tables are built per cell. When the bits are partitioned into `max_distance + 1` bands, near-duplicate
fingerprints match exactly on at least one band. Fingerprints that share a band value form a cell. Oversized
cells are split recursively on the bits that still vary, which bounds the cell size without losing any edges.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tablekeep.llm import ragged
from tablekeep.llm.documents import KEY, key_columns, split_by_bitmap_filter, whole_text
from tablekeep.llm.links import LINKS_DDL, contract_edges, star_edges, union_components
from tablekeep.llm.tasks import Columns, map_partitions, with_arrow_columns
from tablekeep.operators.graphs import connected_components
from tablekeep.operators.joins import skew_join, stack
from tablekeep.sources.scratch import materialize, release, short_lived, snapshot

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_CELL_SIZE = 2048
BITS = 64
HASH_SEED = 42
PIVOTS = np.random.default_rng(0).integers(0, 2**BITS, 32, np.uint64)
# Packs two 32-bit counters into one 64-bit sum, so bits i and i + 32 are counted in a single pass.
PACKED_COUNTER_MASK = np.uint64(1 << 32 | 1)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `simhash` and `component_id`, the smallest ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. A text with fewer than
    `shingle_words` words is a single shingle; a null text or one with no words has fingerprint 0. A tied
    majority vote sets the bit to 0. `component_id` is null if every ID in the component is null.

    Texts are never truncated, duplicate rows are preserved, and empty input gives empty output. Other columns
    are ignored, regardless of their names.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    labelled = _with_group(
        fingerprints.groupBy("simhash").agg(F.min("doc_id").alias("first")),
        max_distance,
    )
    component_ids = labelled.groupBy("group").agg(F.min("first").alias("component_id"))
    components = skew_join(labelled, component_ids, ["group"]).select(
        "simhash", "component_id"
    )
    return skew_join(fingerprints.select("doc_id", "simhash"), components, ["simhash"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Exact duplicate rows are also dropped.

    Null IDs sort last, and ties on ID are broken by the lowest text hash. Null, empty and whitespace-only texts
    form one group. Empty input gives empty output. All columns pass through unchanged, regardless of their names.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    labelled = _with_group(
        fingerprints.groupBy("simhash").agg(F.min(struct(*KEY)).alias("first")),
        max_distance,
    )
    keep_keys = (
        labelled.groupBy("group")
        .agg(F.min("first").alias("first"))
        .select("first.*", lit(True).alias("stays"))
    )
    key_status = fingerprints.groupBy(*KEY).count().join(keep_keys, list(KEY), "left")
    # Most documents are kept and have no duplicate rows. Shuffle only the rest, plus the filter's false positives.
    duplicate_keys = materialize(key_status.filter("count > 1 OR stays IS NULL"))
    unique_docs, candidate_docs = split_by_bitmap_filter(docs, duplicate_keys)
    keyed_docs = candidate_docs.select(*key_columns(), struct("*").alias("row"))
    # Each task deduplicates locally first, and the join reuses the partitioning to avoid shuffling the texts again.
    dedup_window = Window.partitionBy(*KEY).orderBy(
        xxhash64(to_json(col("row").dropFields("text")))
    )
    deduped = keyed_docs.withColumn("copy", row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    return unique_docs.union(
        deduped.join(
            duplicate_keys.filter("stays IS NULL"), list(KEY), "left_anti"
        ).select("row.*")
    )


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a `simhash` column whose bits are those set in more than half of the text's XXH64 shingle hashes."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        hashes = [
            _shingle_hashes(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [
            _majority_bits(
                np.concatenate(hashes),
                ragged.lengths_to_offsets(list(map(len, hashes))),
            )
        ]

    return with_arrow_columns(
        docs, compute_fingerprints, "simhash bigint", whole_text()
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return edges (`src`, `dst`) that connect distinct `simhash` values into near-duplicate components.

    Instead of all matching pairs, each cell emits one edge per member, to the smallest fingerprint it is
    connected to. The resulting connected components are the same.
    """
    if not 0 <= max_distance < BITS or max_cell_size < 2**max_distance:
        raise ValueError(
            "a cell must have room for 2**max_distance fingerprints, and the distance be from 0 to 63"
        )
    members = fingerprints.select("simhash", lit(-1).cast("bigint").alias("varying"))
    levels = []
    leaf_cells = []
    while True:
        banded = members.select(
            "simhash", explode(_band_masks(max_distance + 1)).alias("mask")
        )
        assigned = banded.withColumn("bits", col("simhash").bitwiseAND(col("mask")))
        # Deduplicate after the first level, since different parent cells can produce the same child cell.
        assigned = assigned.distinct() if leaf_cells else assigned
        varying_bits = bit_or("simhash").bitwiseXOR(bit_and("simhash"))
        cells = assigned.groupBy("mask", "bits").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = col("size") > max_cell_size
        level = snapshot(
            skew_join(assigned, cells.filter("size > 1"), ["mask", "bits"]),
            large=count_if(oversized),
        )
        levels.append(level)
        small_cells = level.rows.filter(~oversized).groupBy("mask", "bits")
        leaf_cells.append(small_cells.agg(collect_list("simhash").alias("cell")))
        if not level.figures["large"]:
            break
        members = level.rows.filter(oversized)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_find_cell_edges(batch["cell"], max_distance) for batch in batches)

    with short_lived(
        map_partitions(stack(leaf_cells).select("cell"), find_edges, LINKS_DDL)
    ) as edges:
        release(*levels)
        return contract_edges(edges.rows, edges.count)


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        with_simhash(docs.select("doc_id", "text", *key_columns()), shingle_words).drop(
            "text"
        )
    )


def _with_group(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `group`, the smallest fingerprint in each row's connected component. `simhash` must be unique."""
    fingerprints = materialize(fingerprints)
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).selectExpr("node AS simhash", "component")
    return fingerprints.join(components, "simhash", "left").withColumn(
        "group", coalesce("component", "simhash")
    )


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash each word shingle. The text is bytes, so lowercasing and whitespace splitting are ASCII-only."""
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False,
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    thresholds = (np.diff(offsets) // 2).view(np.uint64)
    fingerprints = np.zeros(len(thresholds), np.uint64)
    for bit in range(BITS // 2):
        bit_counts = ragged.reduce_lists(
            np.add, hashes >> bit & PACKED_COUNTER_MASK, offsets, np.uint64
        )
        low, high = (
            (count > thresholds).astype(np.uint64)
            for count in (bit_counts & 0xFFFFFFFF, bit_counts >> 32)
        )
        fingerprints |= (high << 32 | low) << bit
    return fingerprints.view(np.int64)


def _band_masks(num_bands: int) -> Column:
    """Distribute the `varying` bits round-robin over `num_bands` masks. Each mask also includes all constant bits."""
    bits_sql = f"filter(transform(sequence(0, {BITS - 1}), at -> shiftleft(1L, at)), bit -> (varying & bit) != 0)"
    mask_sql = f"aggregate(filter({bits_sql}, (bit, turn) -> turn % {num_bands} = hand), ~varying, (mask, bit) -> mask | bit)"
    initial_values = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    initial_masks = array(
        *map(lit, np.array(initial_values, np.uint64).view(np.int64).tolist())
    )
    refined_masks = expr(f"transform(sequence(0, {num_bands - 1}), hand -> {mask_sql})")
    return when(col("varying") == -1, initial_masks).otherwise(refined_masks)


def _find_cell_edges(cells: pa.Array, max_distance: int) -> Columns:
    """Find edges by sorting each cell by first-pivot distance and sweeping all cells together at increasing lags."""
    members, offsets = ragged.from_lists(cells)
    fingerprints, nodes = np.unique(members.to_numpy(), return_inverse=True)
    unsigned = fingerprints.view(np.uint64)
    pivot_distances = np.stack(
        [np.bitwise_count(unsigned ^ pivot) for pivot in PIVOTS], axis=1
    ).view(np.int8)
    sort_keys = ragged.parent_indices(offsets) * 2 * BITS + pivot_distances[nodes, 0]
    order = np.argsort(sort_keys)
    nodes, sort_keys = nodes[order], sort_keys[order]
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + max_distance, "right"
    ) - np.arange(len(sort_keys))
    roots = np.arange(len(fingerprints))
    active = np.arange(len(sort_keys))
    for lag in range(1, window_sizes.max(initial=0)):
        active = active[window_sizes[active] > lag]
        left, right = nodes[active], nodes[active + lag]
        is_candidate = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
        roots = union_components(roots, left[is_match], right[is_match])
    return star_edges(fingerprints, roots)
