"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each sliding window of words is kept as its fingerprint. A window shared by a
document and a benchmark item has the same minimum hash in both, so matching on fingerprints finds every
shared window with about two probes per seven words. Each candidate is then extended from its k-gram to the
full window and verified word by word. Only built-in Spark functions are used.

Two bounded-size Bloom filters, on the fingerprints and on the extended windows, are applied map-side.
Few false positives pass both, so shuffle size does not grow with the benchmark.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tablekeep.functions.values import coalesce_zero
from tablekeep.llm.documents import (
    KEY,
    ascii_lower,
    join_on_doc_key,
    key_columns,
    positions,
    whole_text,
    anti_join_on_doc_key,
    words,
)
from tablekeep.operators.bloom import BloomFilter
from tablekeep.operators.joins import skew_join
from tablekeep.sources.parquet import MaterializedTable
from tablekeep.sources.scratch import materialize, snapshot

WINDOW_WORDS = 10
# Matches runs of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# A fingerprint stores its k-gram's position in these low bits, so hash ties resolve to the leftmost k-gram.
POSITION_MASK = 2**31 - 1
BROADCAST_BYTES = 32 << 20
BYTES_PER_INDEX_ROW = 64
# Oversize the Bloom filters by this factor because lookups far outnumber their keys.
FILTER_SIZE_FACTOR = 4


def mark_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` and `item_ids` by matching against `benchmark_df` (`item_id`, `text`).

    A word is a hit if it is in a sequence matching `window_words` consecutive words of an item, or all of a
    shorter item. ASCII case and punctuation are ignored. `hit_spans` holds the matched word index ranges, and
    `item_ids` the distinct ids as sorted strings; an item with a null id can match but is not listed.
    Null and empty texts on either side have no words, and duplicate items count once.
    Text is never truncated, duplicate rows get identical results, and empty input produces empty output.
    Other columns pass through, including nulls, unless they share a name with an output column.
    """
    benchmark_windows = _build_benchmark_windows(benchmark_df, window_words)
    matches_df = materialize(
        _find_window_matches(docs, benchmark_windows, broadcast_bytes)
    )
    spans_df = matches_df.groupBy(*KEY).agg(
        sort_array(collect_set(struct("start", "stop"))).alias("hit_spans")
    )
    passage_items_df = benchmark_windows.rows.select(
        "passage", col("item_id").cast("string")
    ).distinct()
    matched_items_df = _join_index(
        matches_df.select(*KEY, "passage").distinct(),
        passage_items_df,
        ["passage"],
        benchmark_windows,
        broadcast_bytes,
    )
    item_ids_df = matched_items_df.groupBy(*KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts_df = docs.withColumn(
        "n_words", size(words(whole_text(), WORD_PATTERN)).cast("bigint")
    )
    joined_df = join_on_doc_key(
        word_counts_df, materialize(spans_df.join(item_ids_df, list(KEY)))
    )
    filled_df = joined_df.withColumns(
        {name: coalesce(name, array()) for name in ("hit_spans", "item_ids")}
    )
    return filled_df.withColumn("n_hit", _count_covered_words(col("hit_spans")))


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows that `mark_contamination` would not flag, unchanged. An empty benchmark drops no rows."""
    matches_df = _find_window_matches(
        docs, _build_benchmark_windows(benchmark_df, window_words), broadcast_bytes
    )
    return anti_join_on_doc_key(docs, materialize(matches_df.select(*KEY)))


def _words() -> Column:
    return words(ascii_lower(whole_text()), WORD_PATTERN)


def _with_winnowing_fingerprints(df: DataFrame, guarantees: Iterable[int]) -> DataFrame:
    """Add `minima`, the fingerprint of each sliding window of `guarantee` words, using k-grams half that length."""
    hashes = minima = lit(None).cast("array<bigint>")
    for guarantee in guarantees:
        gram_size = (guarantee + 1) // 2
        matches_guarantee = col("guarantee") == guarantee
        gram_hashes = _map_sliding_windows(
            "words",
            gram_size,
            lambda pos, gram: xxhash64(*gram).bitwiseAND(~POSITION_MASK) + pos,
        )
        min_hashes = _map_sliding_windows(
            "marks", guarantee - gram_size + 1, lambda _, window: reduce(least, window)
        )
        hashes = when(matches_guarantee, gram_hashes).otherwise(hashes)
        minima = when(matches_guarantee, min_hashes).otherwise(minima)
    return df.withColumn("marks", hashes).withColumn("minima", minima)


def _map_sliding_windows(
    array_col: str, window_size: int, func: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply `func` to the start position and elements of each sliding window, without copying the window."""
    starts = positions(size(array_col) - window_size + 1)
    return transform(
        starts,
        lambda pos: func(
            pos, [col(array_col)[pos + offset] for offset in range(window_size)]
        ),
    )


def _fingerprint(hash_col: str) -> tuple[Column, Column]:
    """Unpack a selected hash into its fingerprint join key and k-gram position."""
    key = col(hash_col).bitwiseAND(~POSITION_MASK).bitwiseOR(col("guarantee"))
    return xxhash64(key).alias("fingerprint"), col(hash_col).bitwiseAND(
        POSITION_MASK
    ).cast("int")


def _build_benchmark_windows(
    benchmark_df: DataFrame, window_words: int
) -> MaterializedTable:
    """Materialize each item's windows with their `passage`, `length`, `fingerprint` and k-gram offset (`lead`).

    Items shorter than a window need a lower guarantee threshold. Their `guarantee` is their length rounded down
    to a power of two, so documents are winnowed at only a few thresholds regardless of how many lengths occur.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    length = least(size("words"), lit(window_words))
    thresholds = sorted(
        {window_words, *(2**power for power in range(window_words.bit_length()))}
    )
    guarantee = array_max(
        F.filter(lit(thresholds), lambda threshold: threshold <= length)
    )
    items_df = benchmark_df.select("item_id", _words().alias("words")).filter(
        size("words") > 0
    )
    winnowed_df = _with_winnowing_fingerprints(
        items_df.withColumn("guarantee", guarantee), thresholds
    )
    windows_df = winnowed_df.select(
        "*",
        posexplode(F.slice("minima", 1, size("words") - length + 1)).alias(
            "at", "mark"
        ),
    )
    fingerprint, position = _fingerprint("mark")
    passage = array_join(F.slice("words", col("at") + 1, length), " ").alias("passage")
    gram_offset = (position - col("at")).alias("lead")
    return snapshot(
        windows_df.select(
            "item_id",
            "guarantee",
            fingerprint,
            gram_offset,
            length.alias("length"),
            passage,
        ),
        ways=collect_set(array("guarantee", "lead", "length")),
        bytes=coalesce_zero(F.sum(octet_length("passage") + BYTES_PER_INDEX_ROW)),
    )


def _find_window_matches(
    docs: DataFrame, benchmark_windows: MaterializedTable, broadcast_bytes: int
) -> DataFrame:
    """Return the document key, `start`, `stop` and `passage` for each occurrence of a benchmark window."""
    # Regardless of the window count, a fingerprint has only a few possible alignments (`lead` and `length`).
    alignments = sorted(benchmark_windows.figures["ways"])
    guarantees = sorted({guarantee for guarantee, _, _ in alignments})
    words_df = docs.select(*key_columns(), _words().alias("words"))
    words_df = words_df.withColumn(
        "guarantee", explode(lit(guarantees).cast("array<int>"))
    )
    winnowed_df = _with_winnowing_fingerprints(words_df, guarantees).withColumn(
        "minima", array_distinct("minima")
    )
    fingerprint, position = _fingerprint("mark")
    probes_df = winnowed_df.withColumn("mark", explode_outer("minima"))
    probes_df = probes_df.select(
        *KEY, "words", "guarantee", fingerprint, position.alias("position")
    )

    def apply_bloom_filter(df: DataFrame, *key_cols: str) -> DataFrame:
        return BloomFilter.of(
            benchmark_windows.rows,
            key_cols,
            FILTER_SIZE_FACTOR * benchmark_windows.count,
        ).passing(df, key_cols)

    window_guarantee, gram_offset, length = (col("way")[i] for i in range(3))
    start = col("position") - gram_offset
    alignments_array = lit(alignments).cast("array<array<int>>")
    is_valid = (window_guarantee == col("guarantee")) & start.between(
        0, size("words") - length
    )
    passage = concat_ws(" ", when(is_valid, F.slice("words", start + 1, length))).alias(
        "passage"
    )
    aligned_df = (
        apply_bloom_filter(probes_df, "fingerprint")
        .withColumn("way", explode(alignments_array))
        .filter(is_valid)
    )
    extended_df = aligned_df.select(
        *KEY,
        "fingerprint",
        start.alias("start"),
        (start + length).alias("stop"),
        passage
    )
    candidates_df = apply_bloom_filter(extended_df, "fingerprint", "passage").drop(
        "fingerprint"
    )
    return _join_index(
        candidates_df,
        benchmark_windows.rows.select("passage").distinct(),
        ["passage"],
        benchmark_windows,
        broadcast_bytes,
    )


def _join_index(
    df: DataFrame,
    index_df: DataFrame,
    join_keys: list[str],
    benchmark_windows: MaterializedTable,
    broadcast_bytes: int,
) -> DataFrame:
    """Join to a projection of `benchmark_windows`, broadcasting if its measured size allows and shuffling otherwise."""
    if benchmark_windows.figures["bytes"] <= broadcast_bytes:
        return df.join(broadcast(index_df), join_keys)
    return skew_join(df, index_df, join_keys)


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of `spans`, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        stop = greatest(acc["stop"], span["stop"])
        new_word_count = stop - greatest(acc["stop"], span["start"])
        return struct(
            (acc["total"] + new_word_count).alias("total"), stop.alias("stop")
        )

    return aggregate(
        spans,
        struct(lit(0).cast("bigint").alias("total"), lit(0).alias("stop")),
        merge_span,
    )["total"]
