"""Exact substring deduplication: remove passages that occur earlier in the corpus.

Identical word windows must be shuffled to the same task, but shuffling each window separately would multiply
the data volume by the window length. As in k-mer counting (Deorowicz et al., "KMC 2", 2015), each window is
partitioned by its minimiser, the short phrase within it that has the lowest hash. Adjacent windows usually
share a minimiser and are shuffled as one packed string, a super-k-mer. Each bucket then sorts its windows by
their words, so hashes only affect partitioning and never decide whether a window is a duplicate.

Skew is mitigated in two ways. Super-k-mers are deduplicated map-side, so a task sends only one copy of each.
Common phrases also rank last as minimisers, and a window containing only common phrases is partitioned by its
own hash. These phrases are found by sampling, which can miss some, so bucket sizes are also checked at run time.
A bucket that overflows is abandoned, and a second shuffle repartitions all its windows by their own hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    octet_length,
    struct,
)
from zstandard import ZstdCompressor, ZstdDecompressor

from tablekeep.llm import ragged
from tablekeep.llm.documents import (
    KEY,
    join_on_doc_key,
    key_columns,
    split_by_bitmap_filter,
    whole_text,
)
from tablekeep.llm.tasks import (
    Columns,
    batch_by_size,
    map_partitions,
    temp_column_name,
    with_arrow_columns,
)
from tablekeep.session import shuffle_partitions
from tablekeep.sources.scratch import materialize, snapshot

WINDOW_WORDS = 20
MINIMISER_WORDS = 4
# Sizes of the input text per bucket, the super-k-mer buffer per task, and the text processed per batch.
BUCKET_BYTES = 6 << 20
MAX_BUFFER_BYTES = 12 << 20
BATCH_BYTES = 1 << 19
# Bucket capacity for distinct super-k-mers, as a multiple of BUCKET_BYTES. One minimiser may use a quarter of it.
BUCKET_CAPACITY_FACTOR = 8
# A phrase is common if its count reaches both bucket bytes / BYTES_PER_COMMON_PHRASE and MIN_COMMON_PHRASE_COUNT.
BYTES_PER_COMMON_PHRASE = 512
MIN_COMMON_PHRASE_COUNT = 512
SAMPLES_PER_COMMON_PHRASE = 16
MAX_COMMON_PHRASES = 1 << 18

HASH_BASE = 0x9E3779B97F4A7C15
LOW_BITS = np.uint64(0xFFFFFFFF)
POSITION_KEY = (*KEY, "start")
# Each row is either a run of duplicate windows, or the ID of an `overfull` bucket and the total `size` assigned to it.
REPEATS_DDL = "doc_order bigint, text_hash bigint, start int, windows int, overfull int, size bigint"
# Each row covers `windows` consecutive windows from word index `start`. An empty `packed` marks known duplicates.
SUPER_KMERS = pa.schema(
    {
        "doc_order": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "minimiser": pa.uint64(),
        "packed": pa.string(),
    }
)
# A shuffle block holds super-k-mers for one bucket: their headers (`labels`) and concatenated packed `strings`.
# An oversized block omits both payloads and reports only its `size`.
SHUFFLE_BLOCKS_DDL = "bucket int, size bigint, labels binary, strings binary"
KMER_HEADER_DTYPE = np.dtype(
    [
        *(
            (field.name, field.type.to_pandas_dtype())
            for field in list(SUPER_KMERS)[:-1]
        ),
        ("size", "i4"),
    ]
)


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove from `text` every word covered by a window that duplicates an earlier window in the input.

    Windows are ordered by document ID, then by start position. Adds `n_words` (the input word count),
    `n_removed` and `removed_spans` (word index ranges). Each word is removed with its trailing whitespace and
    everything else is preserved, so texts that are null, empty, shorter than a window or free of repeats are
    unchanged. Duplicate rows are treated as one document and do not count as repeats of each other.
    """
    spans_agg = collect_set(
        struct(
            "start", (col("start") + col("windows") + window_words - 1).alias("stop")
        )
    )
    spans_col = temp_column_name()
    cleaned_col = temp_column_name()
    doc_spans = materialize(
        find_repeated_windows(docs, window_words)
        .groupBy(*KEY)
        .agg(spans_agg.alias(spans_col))
    )
    ddl = f"{cleaned_col} string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"
    unaffected_docs, candidate_docs = split_by_bitmap_filter(docs, doc_spans)
    annotated = join_on_doc_key(candidate_docs, doc_spans).union(
        unaffected_docs.withColumn(spans_col, lit(None))
    )
    cleaned = with_arrow_columns(
        annotated, _remove_spans, ddl, whole_text(), col(spans_col), once=True
    )
    return cleaned.withColumn("text", coalesce(cleaned_col, "text")).drop(
        spans_col, cleaned_col
    )


def find_repeated_windows(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return runs of previously seen windows as the document key, `start` word index and number of `windows`."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    texts = docs.select(*key_columns(), whole_text().alias("text"))
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_partitions = shuffle_partitions(spark)
    phrase_words = min(MINIMISER_WORDS, window_words)

    def get_num_buckets(num_bytes: int) -> int:
        return num_partitions * math.ceil(num_bytes / BUCKET_BYTES / num_partitions)

    def shuffle_and_find_repeats(partitioner: _MinimiserPartitioner) -> DataFrame:
        partitioner_bc = spark.sparkContext.broadcast(partitioner)
        blocks = map_partitions(
            texts,
            lambda batches: _build_shuffle_blocks(batches, partitioner_bc.value),
            SHUFFLE_BLOCKS_DDL,
        )
        shuffled = blocks.repartitionById(
            num_partitions, col("bucket") % num_partitions
        ).sortWithinPartitions("bucket")
        return map_partitions(
            shuffled,
            lambda batches: _find_bucket_repeats(batches, partitioner_bc.value),
            REPEATS_DDL,
        )

    common_hashes = _common_phrases(
        texts, phrase_words, text_bytes // get_num_buckets(text_bytes)
    )
    partitioner = _MinimiserPartitioner(
        window_words,
        phrase_words,
        common_hashes,
        get_num_buckets(text_bytes),
        BUCKET_CAPACITY_FACTOR * BUCKET_BYTES,
    )
    first_pass = snapshot(shuffle_and_find_repeats(partitioner), overflow=F.sum("size"))
    repeats = first_pass.rows.where("overfull IS NULL")
    if overflow_bytes := first_pass.figures["overflow"]:
        overflow_mask = np.zeros(partitioner.buckets, bool)
        overflow_mask[
            first_pass.rows.select("overfull").dropna().toArrow()[0].to_numpy()
        ] = True
        # A super-k-mer has fewer than `window_words` windows, and whole-window hashes distribute evenly over buckets.
        retry_buckets = get_num_buckets(
            2 * overflow_bytes * window_words // BUCKET_CAPACITY_FACTOR + 1
        )
        repeats = repeats.union(
            shuffle_and_find_repeats(
                replace(
                    partitioner,
                    buckets=retry_buckets,
                    room=math.inf,
                    given_up=overflow_mask,
                )
            )
        )
    return repeats.drop("overfull", "size")


class _WordBuffer:
    """Tokenized texts with a single space after each word, so that equal passages are byte-identical."""

    def __init__(self, texts: pa.Array):
        words, self.offsets = ragged.split_words(texts)
        self.spaced = pc.binary_join_element_wise(
            words, *(pa.scalar(text, words.type) for text in ("", " "))
        )
        data, starts = ragged.utf8_bytes(self.spaced)
        powers = np.full(len(data), HASH_BASE, np.uint64).cumprod()
        self._sums = np.append(np.uint64(0), (powers * data).cumsum()[starts[1:] - 1])
        self._inverses = np.full(
            len(data), pow(HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()[starts[:-1]]

    def starts(self, length: int) -> np.ndarray:
        """Return the start index of every `length`-word window that fits within a single text."""
        return ragged.concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0)
        )

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = (self._sums[starts + length] - self._sums[starts]) * self._inverses[
            starts
        ]
        for _ in range(2):
            hashes = (hashes ^ hashes >> 32) * np.uint64(HASH_BASE)
        return hashes ^ hashes >> 32

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        data, offsets = ragged.utf8_bytes(
            self.spaced.take(ragged.concat_ranges(starts, lengths))
        )
        return ragged.to_strings(data, offsets[ragged.lengths_to_offsets(lengths)])


def _common_phrases(texts: DataFrame, phrase_words: int, bucket_bytes: int) -> pa.Array:
    """Return hashes of phrases frequent enough to overflow a bucket. Sampling error only affects load balancing."""

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _steps(batches):
            words = _WordBuffer(batch["text"])
            yield [
                words.hashes(words.starts(phrase_words), phrase_words).view(np.int64)
            ]

    fraction = SAMPLES_PER_COMMON_PHRASE / max(
        bucket_bytes / BYTES_PER_COMMON_PHRASE, MIN_COMMON_PHRASE_COUNT
    )
    counts = (
        map_partitions(
            texts.select("text").sample(fraction, 0), hash_phrases, "phrase bigint"
        )
        .groupBy("phrase")
        .count()
    )
    common = counts.where(col("count") >= SAMPLES_PER_COMMON_PHRASE).orderBy(
        desc("count"), "phrase"
    )
    return (
        common.limit(MAX_COMMON_PHRASES)
        .toArrow()["phrase"]
        .combine_chunks()
        .view(pa.uint64())
    )


@dataclass(frozen=True)
class _MinimiserPartitioner:
    """Partitions windows by minimiser, which depends only on a window's words. `room` is the bucket capacity in bytes.

    If set, `given_up` is a mask of the buckets that overflowed in the first shuffle. Only their windows are
    emitted, each keyed by its own hash.
    """

    window_words: int
    phrase_words: int
    common: pa.Array
    buckets: int
    room: float
    given_up: np.ndarray | None = None

    def super_kmers(self, docs: pa.RecordBatch) -> Iterator[pa.Table]:
        for word_offset, texts in _split_with_overlap(
            docs["text"], self.window_words - 1
        ):
            words = _WordBuffer(texts)
            windows, minimisers, run_offsets = self._runs(words)
            lengths = np.diff(run_offsets) + self.window_words - 1
            for start, stop in ragged.batch_ranges(
                ragged.lengths_to_offsets(lengths), BATCH_BYTES
            ):
                kmer_starts = windows[run_offsets[start:stop]]
                rows = np.searchsorted(words.offsets, kmer_starts, "right") - 1
                position_cols = [
                    *(docs[name].take(rows) for name in KEY),
                    word_offset + kmer_starts - words.offsets[rows],
                ]
                content_cols = [
                    minimisers[run_offsets[start:stop]],
                    words.passages(kmer_starts, lengths[start:stop]),
                ]
                yield pa.table(
                    [
                        *position_cols,
                        np.diff(run_offsets[start : stop + 1]),
                        *content_cols,
                    ],
                    schema=SUPER_KMERS,
                )

    def _runs(self, words: _WordBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows to shuffle, their minimisers, and the offsets that group them into super-k-mers."""
        windows = words.starts(self.window_words)
        if not len(windows):
            return windows, windows, np.zeros(1, np.int64)
        positions = np.arange(len(words.spaced) - self.phrase_words + 1)
        phrase_hashes = words.hashes(positions, self.phrase_words)
        ranks = np.where(
            pc.is_in(phrase_hashes, self.common), LOW_BITS, phrase_hashes >> 32
        )
        min_keys = _sliding_min(
            ranks << 32 | positions.view(np.uint64),
            self.window_words - self.phrase_words + 1,
        )[windows]
        minimisers = phrase_hashes[min_keys & LOW_BITS]
        all_common = min_keys >> 32 == LOW_BITS
        minimisers[all_common] = words.hashes(windows[all_common], self.window_words)
        if self.given_up is None:
            return (
                windows,
                minimisers,
                ragged.run_offsets(ragged.run_starts(min_keys) | all_common),
            )
        windows = windows[self.given_up[minimisers % len(self.given_up)]]
        return (
            windows,
            words.hashes(windows, self.window_words) >> 24,
            np.arange(len(windows) + 1),
        )


def _split_with_overlap(
    texts: pa.Array, overlap: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (word offset, texts), splitting a single oversized text into chunks that share `overlap` words."""
    data, offsets = ragged.utf8_bytes(texts)
    if len(texts) > 1 or len(data) <= BATCH_BYTES:
        yield 0, texts
        return
    starts = np.append(ragged.word_bounds(data, offsets)[0], len(data))
    stride = BATCH_BYTES // 8
    for word_idx in range(0, len(starts) - 1, stride):
        yield word_idx, ragged.to_strings(
            data, starts[[word_idx, min(word_idx + stride + overlap, len(starts) - 1)]]
        )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in ragged.batch_ranges(
            ragged.utf8_bytes(batch["text"])[1], BATCH_BYTES
        ):
            yield batch[start:stop]


def _build_shuffle_blocks(
    batches: Iterator[pa.RecordBatch], partitioner: _MinimiserPartitioner
) -> Iterator[Columns]:
    """Serialize a partition's super-k-mers into one compressed block per bucket on each buffer flush."""
    compress = ZstdCompressor().compress
    tables = (
        table for batch in _steps(batches) for table in partitioner.super_kmers(batch)
    )
    for buffered in batch_by_size(
        tables, pa.Table.get_total_buffer_size, MAX_BUFFER_BYTES
    ):
        kmers = pa.concat_tables(_deduplicate_super_kmers(pa.concat_tables(buffered)))
        bucket_ids = kmers["minimiser"].to_numpy() % partitioner.buckets
        order = np.argsort(bucket_ids, kind="stable")
        kmers, bounds = kmers.take(order), ragged.run_offsets(
            ragged.run_starts(bucket_ids[order])
        )
        strings, offsets = ragged.utf8_bytes(kmers["packed"].combine_chunks())
        headers = np.rec.fromarrays(
            [*(column.to_numpy() for column in kmers.columns[:-1]), np.diff(offsets)],
            KMER_HEADER_DTYPE,
        )
        byte_offsets = bounds * KMER_HEADER_DTYPE.itemsize, offsets[bounds]
        sizes = np.diff(sum(byte_offsets))
        # A block above this limit indicates a hot minimiser. Omit its payload to avoid overloading the receiving task.
        send_mask = sizes <= max(
            partitioner.room / 16,
            BUCKET_CAPACITY_FACTOR * sizes.sum() / partitioner.buckets,
        )
        payloads = (
            np.split(data, splits[1:-1])
            for data, splits in zip(
                (headers.view(np.uint8), strings), byte_offsets, strict=True
            )
        )
        compressed = (
            [
                compress(part) if send else None
                for part, send in zip(parts, send_mask, strict=True)
            ]
            for parts in payloads
        )
        yield bucket_ids[order[bounds[:-1]]], sizes, *compressed


def _decode_shuffle_blocks(blocks: list[tuple]) -> pa.Table:
    decompress = ZstdDecompressor().decompress
    headers, strings = (
        b"".join(map(decompress, parts))
        for parts in list(zip(*blocks, strict=True))[2:]
    )
    *columns, sizes = (
        np.frombuffer(headers, KMER_HEADER_DTYPE)[name].copy()
        for name in KMER_HEADER_DTYPE.names
    )
    return pa.table(
        [*columns, ragged.to_strings(strings, ragged.lengths_to_offsets(sizes))],
        schema=SUPER_KMERS,
    )


def _find_bucket_repeats(
    batches: Iterator[pa.RecordBatch], partitioner: _MinimiserPartitioner
) -> Iterator[Columns]:
    """Yield each bucket's duplicate windows. Only distinct super-k-mers are buffered, up to the bucket capacity."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for bucket, bucket_blocks in groupby(rows, itemgetter(0)):
        unique_kmers = SUPER_KMERS.empty_table()
        total_bytes = 0
        overflowed = False
        for blocks in batch_by_size(
            bucket_blocks, itemgetter(1), min(MAX_BUFFER_BYTES, partitioner.room)
        ):
            total_bytes += sum(map(itemgetter(1), blocks))
            overflowed = (
                overflowed
                or unique_kmers.nbytes > partitioner.room
                or None in map(itemgetter(2), blocks)
            )
            if not overflowed:
                kmers = _decode_shuffle_blocks(blocks)
                is_known_repeat = pc.equal(kmers["packed"], "")
                unique_kmers, duplicates = _deduplicate_super_kmers(
                    pa.concat_tables(
                        [unique_kmers, kmers.filter(pc.invert(is_known_repeat))]
                    )
                )
                repeats = pa.concat_tables([kmers.filter(is_known_repeat), duplicates])
                yield _to_result_columns(
                    [repeats[name].to_numpy() for name in (*POSITION_KEY, "windows")]
                )
        for group in [] if overflowed else _iter_minimiser_groups(unique_kmers):
            if overflowed := group.nbytes > max(partitioner.room / 4, 4 * BATCH_BYTES):
                break
            yield _to_result_columns(
                _find_duplicate_windows(group, partitioner.window_words)
            )
        if overflowed:
            yield *[[None]] * 4, [bucket], [total_bytes]


def _to_result_columns(repeats: Columns) -> Columns:
    return *repeats, *[pa.nulls(len(repeats[0]))] * 2


def _deduplicate_super_kmers(kmers: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the first occurrence of each super-k-mer, and its occurrences at other positions as known duplicates."""
    kmers = kmers.combine_chunks()
    order = pc.sort_indices(
        kmers, [(name, "ascending") for name in POSITION_KEY]
    ).to_numpy()
    *position_cols, windows = (
        kmers[name].to_numpy()[order] for name in (*POSITION_KEY, "windows")
    )
    kmer_ids = ragged.distinct(kmers["packed"].chunk(0))[1][order]
    first_indices = np.unique(kmer_ids, return_index=True)[1]
    is_duplicate = ragged.run_starts(*position_cols)
    is_duplicate[first_indices] = False
    doc_order, text_hash, start, windows = _merge_adjacent_runs(
        *(column[is_duplicate] for column in (*position_cols, windows))
    )
    partition_keys = (doc_order + text_hash + start).view(np.uint64)
    duplicates = pa.table(
        [
            doc_order,
            text_hash,
            start,
            windows,
            partition_keys,
            pa.repeat("", len(start)),
        ],
        schema=SUPER_KMERS,
    )
    return kmers.take(order[first_indices]), duplicates


def _iter_minimiser_groups(kmers: pa.Table) -> Iterator[pa.Table]:
    """Yield batches of complete minimiser groups. Singleton groups contain no duplicates and are skipped."""
    minimisers = kmers["minimiser"].to_numpy()
    order = np.argsort(minimisers)
    sizes = np.diff(ragged.run_offsets(ragged.run_starts(minimisers[order])))
    order = order[np.repeat(sizes > 1, sizes)]
    group_offsets = ragged.lengths_to_offsets(sizes[sizes > 1])
    text_offsets = ragged.lengths_to_offsets(
        pc.binary_length(kmers["packed"]).to_numpy()[order]
    )
    for start, stop in ragged.batch_ranges(text_offsets[group_offsets], BATCH_BYTES):
        yield kmers.take(order[group_offsets[start] : group_offsets[stop]])


def _find_duplicate_windows(kmers: pa.Table, window_words: int) -> Columns:
    """Unpack super-k-mers into windows, sort them by their words, and return all but the first occurrence of each."""
    kmers = kmers.sort_by([(name, "ascending") for name in POSITION_KEY])
    doc_order, text_hash, start, counts = (
        kmers[name].to_numpy() for name in (*POSITION_KEY, "windows")
    )
    words, offsets = ragged.split_words(kmers["packed"].combine_chunks())
    window_starts = ragged.concat_ranges(offsets[:-1], counts)
    windows = sliding_window_view(ragged.distinct(words)[1], window_words)[
        window_starts
    ]
    is_duplicate = np.ones(len(window_starts), bool)
    is_duplicate[
        np.unique(
            windows.view(f"S{windows.itemsize * window_words}").ravel(),
            return_index=True,
        )[1]
    ] = False
    rows = ragged.parent_indices(ragged.lengths_to_offsets(counts))[is_duplicate]
    positions = start[rows] + window_starts[is_duplicate] - offsets[rows]
    return _merge_adjacent_runs(
        doc_order[rows], text_hash[rows], positions, np.ones(len(rows), np.int32)
    )


def _merge_adjacent_runs(
    doc_order: np.ndarray, text_hash: np.ndarray, start: np.ndarray, windows: np.ndarray
) -> Columns:
    """Merge adjacent runs of windows within each document. The input must be sorted by position."""
    window_offsets = ragged.lengths_to_offsets(windows)
    is_start = ragged.run_starts(doc_order, text_hash, start - window_offsets[:-1])
    return (
        doc_order[is_start],
        text_hash[is_start],
        start[is_start],
        np.diff(window_offsets[ragged.run_offsets(is_start)]),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Return each text with its spans removed (null if it has none), total and removed word counts, and merged spans."""
    data, offsets = ragged.utf8_bytes(texts)
    word_starts = ragged.word_bounds(data, offsets)[0]
    word_offsets = np.searchsorted(word_starts, offsets)
    spans, span_offsets = ragged.from_lists(spans)
    base = word_offsets[ragged.parent_indices(span_offsets)]
    start_counts, stop_counts = (
        np.bincount(base + bound.to_numpy(), minlength=len(word_starts) + 1)
        for bound in spans.flatten()
    )
    removed = np.flatnonzero((start_counts - stop_counts).cumsum())
    rows = np.searchsorted(word_offsets, removed, "right") - 1
    n_removed = np.bincount(rows, minlength=len(texts))

    runs = ragged.run_offsets(
        ragged.run_starts(rows, removed - np.arange(len(removed)))
    )
    rows = rows[runs[:-1]]
    start = removed[runs[:-1]]
    stop = removed[runs[1:] - 1] + 1
    lengths = (
        np.minimum(np.append(word_starts, len(data))[stop], offsets[rows + 1])
        - word_starts[start]
    )
    run_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    cleaned_data = np.delete(data, ragged.concat_ranges(word_starts[start], lengths))
    cleaned = ragged.to_strings(
        cleaned_data, offsets - ragged.lengths_to_offsets(lengths)[run_offsets]
    )
    merged = pa.StructArray.from_arrays(
        [start - word_offsets[rows], stop - word_offsets[rows]], ["start", "stop"]
    )
    return (
        pc.if_else(n_removed > 0, cleaned, None),
        np.diff(word_offsets),
        n_removed,
        ragged.to_lists(merged, run_offsets),
    )
