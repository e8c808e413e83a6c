"""Bloom filters that reduce shuffle size by prefiltering a large table on a small table's join keys.

All bits for a key are stored in one 64-bit word (Putze, Sanders and Singler, 2007). Building the filter is
an aggregation by word, and probing it is a broadcast join in the task that scans the large table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tablekeep.session import estimated_bytes
from tablekeep.sources.scratch import release, snapshot

BITS_PER_KEY = 5
# This load factor gives a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
# Caps the broadcast size. Additional keys raise the false positive rate but never cause false negatives.
MAX_WORDS = 1 << 21
# A filter is rebroadcast for every join that uses it, and a single load has dozens of such joins. Allocate one word
# per this many bytes of the probed table, regardless of batch size, with a minimum of `MIN_WORDS`.
TABLE_BYTES_PER_WORD = 4096
MIN_WORDS = 1 << 15
# Above this load factor, most rows pass the filter and it is not worth building.
MAX_KEYS_PER_WORD = 32
# Building a filter rescans the batch, which only pays off if the table is this many times the size of the batch's keys.
MIN_SIZE_RATIO = 8

_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_bloom_hash, {6 * i}) & 63))"
    for i in range(BITS_PER_KEY)
)
_ALL_BITS_SET = f"(~_bloom_bits & ({_MASK})) = 0"

Keys = Sequence[Column | str]


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of `size` words. `words` stores only non-zero words, so it stays small for few keys.

    Probe keys must have the same types as the keys used to build the filter.
    """

    size: int
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keys: Keys, count: int | None = None) -> BloomFilter:
        """Build a filter from the keys of `rows`, sized for `count` keys if given."""
        return cls.of_size(
            rows,
            keys,
            MAX_WORDS if count is None else min(count // KEYS_PER_WORD + 1, MAX_WORDS),
        )

    @classmethod
    def of_size(cls, rows: DataFrame, keys: Keys, size: int) -> BloomFilter:
        """Build a filter of `size` words from the keys of `rows`."""
        return cls(
            size,
            _with_bloom_hash(rows, keys, size)
            .groupBy("_bloom_word")
            .agg(expr(f"bit_or({_MASK}) _bloom_bits")),
        )

    def passing(self, rows: DataFrame, keys: Keys) -> DataFrame:
        """Return all rows whose keys are in the filter, plus any false positives."""
        return self._select(rows, keys, "inner", _ALL_BITS_SET)

    def failing(self, rows: DataFrame, keys: Keys) -> DataFrame:
        """Return the complement of `passing`: rows whose keys are definitely not in the filter."""
        return self._select(rows, keys, "left", f"({_ALL_BITS_SET}) IS NOT TRUE")

    def _select(
        self, rows: DataFrame, keys: Keys, how: str, condition: str
    ) -> DataFrame:
        probed = _with_bloom_hash(rows, keys, self.size).join(
            broadcast(self.words), "_bloom_word", how
        )
        return probed.filter(condition).drop(
            "_bloom_hash", "_bloom_word", "_bloom_bits"
        )


def bloom_prefilter(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `table` whose keys are in `batch`, plus any false positives, without shuffling `table`.

    Joining `batch` to the result finds the same matches as joining it to the full table. `batch` is evaluated twice,
    so its keys must be deterministic. The false positive rate grows with the size of the batch relative to the table.
    """
    join_keys = _cast_keys_to_common_types(table, batch, keys)
    return BloomFilter.of_size(
        batch.select(*keys), join_keys, _filter_size_in_words(table)
    ).passing(table, join_keys)


def bloom_split(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `table` into rows whose keys are definitely not in `batch` and rows that may match.

    The filter is materialized first, so both outputs use the same filter and each row appears in exactly one. If the
    estimated false positive rate exceeds 50%, the first output is empty and `table` is scanned only once.
    """
    join_keys = _cast_keys_to_common_types(table, batch, keys)
    bloom_filter = BloomFilter.of_size(
        batch.select(*keys), join_keys, _filter_size_in_words(table)
    )
    words = snapshot(
        bloom_filter.words,
        leaks=expr(f"sum(pow(bit_count(_bloom_bits) / 64, {BITS_PER_KEY}))"),
    )
    if words.count and words.figures["leaks"] > bloom_filter.size / 2:
        release(words)
        return table.limit(0), table
    materialized_filter = BloomFilter(bloom_filter.size, words.rows)
    return materialized_filter.failing(table, join_keys), materialized_filter.passing(
        table, join_keys
    )


def max_filter_keys(table: DataFrame) -> int:
    """Return the maximum number of batch keys for which a filter on `table` is still selective."""
    return MAX_KEYS_PER_WORD * _filter_size_in_words(table)


def should_prefilter(table: DataFrame, lookup_keys: DataFrame) -> bool:
    """Return whether `lookup_keys` is small enough relative to `table` to justify building a filter."""
    return MIN_SIZE_RATIO * estimated_bytes(lookup_keys) < estimated_bytes(table)


def _filter_size_in_words(table: DataFrame) -> int:
    return min(
        max(estimated_bytes(table) // TABLE_BYTES_PER_WORD, MIN_WORDS), MAX_WORDS
    )


def _cast_keys_to_common_types(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> Keys:
    left = table.select(*keys)
    right = batch.select(*keys)
    if left.dtypes == right.dtypes:
        return keys
    return [
        col(key).cast(field.dataType)
        for key, field in zip(keys, left.union(right).schema, strict=True)
    ]


def _with_bloom_hash(rows: DataFrame, keys: Keys, size: int) -> DataFrame:
    hashed = rows.withColumn("_bloom_hash", xxhash64(*keys))
    return hashed.withColumn(
        "_bloom_word", expr(f"shiftrightunsigned(_bloom_hash, 32) % {size}")
    )
