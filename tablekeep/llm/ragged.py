"""Utilities for ragged arrays, stored as a flat NumPy array plus offsets, and conversion to and from Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=np.int64
) -> np.ndarray:
    """Reduce each list with `ufunc`, returning 0 for empty lists."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=dtype
    )
    return result


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def batch_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of consecutive lists totalling at most `max_size` elements. A longer list gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null strings, and their offsets."""
    _, offsets, data = (strings := strings.cast(pa.large_string())).buffers()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of non-null strings, and their offsets."""
    points = np.frombuffer(
        str(utf8_bytes(strings)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten an Arrow list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each whitespace-delimited word."""
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return a flat array of words with per-text offsets."""
    data, offsets = utf8_bytes(texts)
    starts, ends = word_bounds(data, offsets)
    return to_strings(
        data[~is_space(data)], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and the dictionary index of each input value."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
