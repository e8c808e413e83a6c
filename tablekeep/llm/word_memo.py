"""Word-level tokenization cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa

from tablekeep.llm import ragged

# The table has 2**SLOT_BITS slots. Each holds a word's bytes and length in two 64-bit integers, plus its token ids.
SLOT_BITS = 20
MAX_CACHED_WORD_BYTES = 15
IDS_PER_SLOT = 8
WORDS_PER_STEP = 1 << 16
BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Leading bytes of the two-byte and three-byte UTF-8 whitespace characters.
TWO_BYTE_SPACE_PREFIX = 0xC2
THREE_BYTE_SPACE_PREFIXES = (0xE1, 0xE2, 0xE3)
# A tokenizer must produce the same ids for these texts whether they are encoded whole or word by word.
VALIDATION_TEXTS = (
    "It's  one of the\n\nbest, isn't it? ",
    " In 2024:\tÉté \u00a0 naïve 漢字 🙂\r\n x",
    "So... a.b,c.",
    "",
)


class WordCache:
    """Fixed-size, per-worker cache of token ids by word. On a hash collision, the new word evicts the old one."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Arrays holding each slot's key, token count and token ids."""
        num_slots = 1 << SLOT_BITS
        return (
            np.zeros((2, num_slots), np.uint64),
            np.zeros(num_slots, np.uint8),
            np.zeros(num_slots * IDS_PER_SLOT, np.int32),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        words, text_offsets = _split_into_words(texts)
        batch_starts = range(0, len(words) + 1, WORDS_PER_STEP)
        ids_per_word = pa.concat_arrays(
            [
                self._look_up(words[start : start + WORDS_PER_STEP])
                for start in batch_starts
            ]
        )
        return ragged.to_lists(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[text_offsets]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding cache misses and caching those that fit in a slot."""
        cached_keys, cached_counts, cached_ids = self._table
        low, high, fits_in_key = _keys(words)
        low_hash = low * HASH_MULTIPLIER
        slots = (
            (low_hash ^ low_hash >> 32 ^ high) * HASH_MULTIPLIER >> 64 - SLOT_BITS
        ).view(np.int64)
        misses = np.flatnonzero(
            (cached_keys[0][slots] != low) | (cached_keys[1][slots] != high)
        )
        uncached_words, inverse_indices = ragged.distinct(words.take(misses))
        new_ids, new_offsets = ragged.from_lists(
            self._encode_words(uncached_words).take(inverse_indices)
        )

        counts = cached_counts[slots].astype(np.int64)
        counts[misses] = np.diff(new_offsets)
        offsets = ragged.lengths_to_offsets(counts)
        ids = cached_ids.take(
            ragged.concat_ranges(slots * IDS_PER_SLOT, counts), mode="clip"
        )
        ids[ragged.concat_ranges(offsets[misses], counts[misses])] = new_ids.to_numpy()

        cacheable = misses[fits_in_key[misses] & (counts[misses] <= IDS_PER_SLOT)]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        cached_keys[:, target_slots], cached_counts[target_slots] = (
            low[to_cache],
            high[to_cache],
        ), counts[to_cache]
        cached_ids[
            ragged.concat_ranges(target_slots * IDS_PER_SLOT, counts[to_cache])
        ] = ids[ragged.concat_ranges(offsets[to_cache], counts[to_cache])]
        return ragged.to_lists(ids, offsets)

    def require_agreement(
        self, encode_text: Callable[[str], list[int]], special_tokens: Iterable[str]
    ) -> None:
        """Raise unless word-by-word encoding matches `encode_text` on the validation texts and special tokens."""
        samples = [*VALIDATION_TEXTS, *(f"Some {token}" for token in special_tokens)]
        if WordCache(self._encode_words).encode(pa.array(samples)).to_pylist() != list(
            map(encode_text, samples)
        ):
            raise ValueError("this tokenizer cannot be applied word by word")


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the low and high halves of each word's cache key, and whether the whole word fits in the key."""
    data, offsets = ragged.utf8_bytes(words)
    padded = np.pad(data, (0, 16))
    lengths = np.minimum(np.diff(offsets), MAX_CACHED_WORD_BYTES + 1)
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    low = uint64_windows[offsets[:-1]] & BYTE_MASKS[np.minimum(lengths, 8)]
    high = (
        uint64_windows[offsets[:-1] + 8] & BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
        | lengths.view(np.uint64) << 56
    )
    return low, high, lengths <= MAX_CACHED_WORD_BYTES


def word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark the byte offsets where a whitespace run unambiguously starts or punctuation follows an ASCII letter.

    Splitting at these offsets keeps all leading whitespace attached to the word after it.
    """
    spaces = np.flatnonzero(
        ragged.is_space(data[3:])
        & (data[2:-1] > 0x20)
        & (data[1:-2] != TWO_BYTE_SPACE_PREFIX)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _in_char_range(data[:-1] | 0x20, "a", "z") & (
        _in_char_range(data[1:], "!", "&") | _in_char_range(data[1:], "(", "/")
    )
    is_boundary[spaces + 3] = ~np.isin(
        data[spaces], THREE_BYTE_SPACE_PREFIXES, kind="sort"
    )
    return is_boundary


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = ragged.utf8_bytes(texts)
    is_boundary = word_boundary_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_strings(data, boundaries), np.searchsorted(boundaries, offsets)
