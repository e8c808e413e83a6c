"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

The search is exact. Anchors and candidate rows are hash-partitioned into blocks. Each task buffers one row block and
streams anchors in batches. Scores are computed from float32 products of residues. Each anchor keeps only a running
top-k per score window, so label skew and ties increase neither a task's memory use nor its output. Since only the
candidate rows must fit in memory, they are shuffled more than once only when there are more cores than row blocks.

The first pass finds the positives. The second finds negatives within score windows derived from those positives.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tablekeep.functions.values import is_true, coalesce_zero
from tablekeep.llm import ragged
from tablekeep.llm.residues import ResidueMatrix, max_row_norm
from tablekeep.llm.tasks import Columns, batch_by_size, map_groups
from tablekeep.llm.vectors import is_finite, to_matrix
from tablekeep.operators.joins import stack
from tablekeep.operators.ranking import top_k_per_key
from tablekeep.sources.scratch import materialize, snapshot

POSITIVES = 5
NEGATIVES = 10
PERCENT_RANGE = (30, 90)
SCALE = 256
# Memory budgets: the number of values per anchor batch, and the number of vector elements per row block.
ANCHOR_BATCH_VALUES = 1 << 22
ROW_BLOCK_VALUES = 1 << 25
# Anchors and rows per matrix multiplication, sized so that the scores fit in the CPU cache.
ANCHORS_PER_BATCH = 64
ROWS_PER_BATCH = 2_048

NO_SCORE, TOP_SCORE = -(2**63), 2**63 - 1
WINDOW_TYPE = (
    "struct<positive_id: bigint, positive_score: bigint, low: bigint, high: bigint>"
)
CANDIDATES_DDL = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = POSITIVES,
    num_negatives: int = NEGATIVES,
    percent_range: tuple[int, int] = PERCENT_RANGE,
    scale: int = SCALE,
    block_values: tuple[int, int] = (ANCHOR_BATCH_VALUES, ROW_BLOCK_VALUES),
) -> DataFrame:
    """Build training triplets from `vec_id`, `embedding` and `label`, using rows that match `is_anchor` as anchors.

    Elements are quantized to floor(`scale` * x), and a row's score is its integer inner product with the anchor. Rows
    rank by descending score, then ascending id. An anchor's positives are the top `num_positives` other rows with its
    label. Each positive gets the top `num_negatives` rows with other labels within `percent_range` of its score,
    inclusive. Returns `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    A row is excluded if its id, label or vector is null, or an element is null or non-finite. Rows are deduplicated
    by id, keeping the smallest label (as a string) and vector. Vectors of different dimensions are not compared.
    Anchors without positives or negatives produce no rows, empty input gives empty output, and other columns
    are ignored. Vectors large enough for a score to reach 2**62 raise an error instead of overflowing.
    """
    if min(num_positives, num_negatives, *block_values) < 1:
        raise ValueError("positives, negatives and the block sizes must be at least 1")
    values_per_row = F.size("vector") + 1
    results_per_anchor = 2 * num_positives * (num_negatives + 2)
    eligible = snapshot(
        _select_eligible_vectors(embeddings, is_anchor),
        anchor_values=coalesce_zero(
            F.sum(when(col("is_anchor"), values_per_row + results_per_anchor))
        ),
        row_values=coalesce_zero(F.sum(values_per_row)),
    )
    num_tasks = 2 * embeddings.sparkSession.sparkContext.defaultParallelism
    anchor_blocks, row_blocks = compute_block_counts(
        **eligible.figures, tasks=num_tasks, row_block_values=block_values[1]
    )
    anchors = eligible.rows.filter("is_anchor")

    def search_top_k(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        tile_search = _TileSearch(
            k, scale, same_label, block_values[0], results_per_anchor
        )
        buffered = _replicate_to_tiles(
            eligible.rows, "row_block", row_blocks, "anchor_block", anchor_blocks
        )
        streamed = _replicate_to_tiles(
            queries, "anchor_block", anchor_blocks, "row_block", row_blocks
        )
        tiles = stack([buffered, streamed]).withColumns(
            {"length": F.size("vector"), "streams": isnotnull("windows")}
        )
        candidates = map_groups(
            tiles,
            ["anchor_block", "row_block", "length"],
            ["streams", "label"],
            tile_search,
            CANDIDATES_DDL,
        )
        return top_k_per_key(
            candidates, ["anchor_id", "positive_id"], [desc("score"), "id"], k
        )

    unbounded_window = struct(*map(lit, (0, 0, NO_SCORE + 1, TOP_SCORE))).cast(
        WINDOW_TYPE
    )
    positives = search_top_k(
        anchors.withColumn("windows", array(unbounded_window)),
        num_positives,
        same_label=True,
    )
    low, high = (
        col("score").cast("decimal(19,0)") * percent / 100 for percent in percent_range
    )
    negative_window = struct("id", "score", ceil(low), floor(high)).cast(WINDOW_TYPE)
    windows = (
        positives.groupBy("anchor_id")
        .agg(collect_list(negative_window))
        .toDF("id", "windows")
    )
    negatives = search_top_k(
        materialize(anchors.join(windows, "id")), num_negatives, same_label=False
    )
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "rank_no AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def compute_block_counts(
    anchor_values: int, row_values: int, tasks: int, row_block_values: int
) -> tuple[int, int]:
    """Return the anchor and row block counts that give at least `tasks` tiles while bounding the row block size.

    Each side is shuffled once per block of the other, so equal block sizes minimize the total shuffle volume.
    """
    balanced_row_blocks = min(
        tasks, math.ceil(math.sqrt(tasks * row_values / max(anchor_values, 1)))
    )
    row_blocks = max(balanced_row_blocks, math.ceil(row_values / row_block_values), 1)
    return math.ceil(tasks / row_blocks), row_blocks


def _select_eligible_vectors(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Drop invalid rows and deduplicate by `id`, keeping `label`, `vector` and the `is_anchor` flag."""
    fields = {
        "label": col("label").cast("string"),
        "vector": col("embedding"),
        "is_anchor": is_true(is_anchor),
    }
    valid_rows = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite(col("embedding"))
    )
    rows = valid_rows.select(
        col("vec_id").cast("bigint"),
        struct(*(field.alias(name) for name, field in fields.items())),
    )
    return (
        rows.toDF("id", "row")
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each row to a block by hashing its id, and replicate it once per block of the other side."""
    other_block_ids = explode(sequence(lit(0), lit(num_other_blocks - 1)))
    return (
        df.drop("is_anchor")
        .withColumn(block_col, pmod(F.hash("id"), num_blocks))
        .withColumn(other_block_col, other_block_ids)
    )


@dataclass(frozen=True)
class _TileSearch:
    """Finds the top `wanted` rows for each anchor and score window within one tile."""

    wanted: int
    scale: int
    same_label: bool
    load_values: int
    results_per_anchor: int

    def __call__(
        self, tile_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        row_batches, anchor_batches = _split_rows_and_anchors(batches)
        batch_size = max(
            self.load_values // (tile_key[-1] + self.results_per_anchor), 1
        )
        for anchor_chunks in batch_by_size(
            _slice_batches(anchor_batches, min(batch_size, ANCHORS_PER_BATCH)),
            len,
            batch_size,
        ):
            yield from self._best_of(row_batches, pa.concat_batches(anchor_chunks))

    def _best_of(
        self, row_batches: list[pa.RecordBatch], anchors: pa.RecordBatch
    ) -> Iterator[Columns]:
        anchor_ids = anchors["id"].to_numpy()
        anchor_vectors = self._whole(anchors)
        distinct_labels, anchor_labels = ragged.distinct(anchors["label"])
        max_norm = max_row_norm(anchor_vectors)
        top_k = _WindowTopK(anchors["windows"], self.wanted)
        for rows in _slice_batches(row_batches, ROWS_PER_BATCH):
            residues = ResidueMatrix(self._whole(rows), max_norm)
            row_ids = rows["id"].to_numpy()
            row_labels = (
                pc.index_in(rows["label"], distinct_labels).fill_null(-1).to_numpy()
            )
            for anchor_slice in (
                slice(start, start + ANCHORS_PER_BATCH)
                for start in range(0, len(anchor_ids), ANCHORS_PER_BATCH)
            ):
                is_eligible = (
                    (anchor_labels[anchor_slice, None] == row_labels) == self.same_label
                ) & (anchor_ids[anchor_slice, None] != row_ids)
                # Both sides are sorted by label, so the search for positives multiplies only a narrow band of rows.
                if len(eligible_indices := np.flatnonzero(is_eligible.any(axis=0))):
                    band = slice(eligible_indices[0], eligible_indices[-1] + 1)
                    top_k.offer(
                        anchor_slice,
                        residues.inner_products(anchor_vectors[anchor_slice], band),
                        is_eligible[:, band],
                        row_ids[band],
                    )
        yield from top_k.results(anchor_ids)

    def _whole(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.floor(self.scale * to_matrix(batch["vector"]))


def _slice_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _split_rows_and_anchors(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Buffer the candidate rows at the start of a tile, and return them with an iterator over its anchor batches."""
    row_batches = []
    for batch in batches:
        row_batches.append(batch[: batch["streams"].false_count])
        if len(row_batches[-1]) < len(batch):
            return row_batches, chain([batch[len(row_batches[-1]) :]], batches)
    return row_batches, batches


class _WindowTopK:
    """Running top-k ids and scores, in rank order, for each score window and anchor."""

    def __init__(self, windows: pa.Array, k: int):
        flat_windows, offsets = ragged.from_lists(windows)
        anchor_indices = ragged.parent_indices(offsets)
        fields = np.zeros((4, np.diff(offsets).max(), len(windows)), np.int64)
        self.positive_ids, self.positive_scores, self.lows, self.highs = fields
        self.highs[:] = NO_SCORE
        fields[
            :, np.arange(len(flat_windows)) - offsets[anchor_indices], anchor_indices
        ] = [field.to_numpy() for field in flat_windows.flatten()]
        self.ids, self.scores = np.full((2, *self.lows.shape, k), NO_SCORE)
        self.wanted = k

    def offer(
        self,
        anchor_slice: slice,
        scores: np.ndarray,
        is_eligible: np.ndarray,
        row_ids: np.ndarray,
    ) -> None:
        states = (
            state[:, anchor_slice]
            for state in (self.lows, self.highs, self.ids, self.scores)
        )
        for low, high, top_ids, top_scores in zip(*states, strict=True):
            is_candidate = (
                is_eligible
                & (scores >= np.maximum(low, top_scores[:, -1])[:, None])
                & (scores <= high[:, None])
            )
            if np.count_nonzero(is_candidate) > 4 * top_ids.size:
                kth_score = np.partition(
                    np.where(is_candidate, scores, NO_SCORE), -self.wanted, axis=1
                )[:, [-self.wanted]]
                is_candidate &= scores >= kth_score
            anchor_indices, candidate_indices = np.divmod(
                np.flatnonzero(is_candidate), is_candidate.shape[1]
            )
            all_anchor_indices = np.append(
                np.arange(len(scores)).repeat(self.wanted), anchor_indices
            )
            all_ids = np.append(top_ids, row_ids[candidate_indices])
            all_scores = np.append(
                top_scores, scores[anchor_indices, candidate_indices]
            )
            order = np.lexsort((all_ids, ~all_scores, all_anchor_indices))
            top_indices = order[
                ragged.lengths_to_offsets(np.bincount(all_anchor_indices))[:-1, None]
                + np.arange(self.wanted)
            ]
            top_ids[:], top_scores[:] = all_ids[top_indices], all_scores[top_indices]

    def results(self, anchor_ids: np.ndarray) -> Iterator[Columns]:
        for window, scores in enumerate(self.scores):
            anchor_indices = np.nonzero(has_score := scores != NO_SCORE)[0]
            positive_columns = (
                self.positive_ids[window, anchor_indices],
                self.positive_scores[window, anchor_indices],
            )
            yield anchor_ids[anchor_indices], *positive_columns, self.ids[window][
                has_score
            ], scores[has_score]
