"""Document fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

A single pass over a text hashes each of its prefixes modulo three primes. Any span can then be hashed in
constant time, so spans can be compared without rescanning them, and the longest common prefix of two texts
can be found by binary search. Positions are zero-based, and positions and lengths are in code points. Distinct
spans of equal length collide about once in 2**93 comparisons, assuming non-adversarial input.

A fingerprint stores the full-text hashes and samples of one prefix array, taken at regular intervals from both
ends. Differences between adjacent samples are hashes of spans that cover the text, so the similarity of two
texts can be computed from their fingerprints alone.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tablekeep.llm import ragged
from tablekeep.llm.documents import whole_text
from tablekeep.llm.tasks import Columns, with_arrow_columns

# (prime modulus, polynomial base) pairs.
MODULI = (
    (2_147_483_647, 1_103_515_245),
    (2_147_483_629, 1_664_525_011),
    (2_147_483_587, 1_812_433_253),
)
PRIMES = np.array([[prime] for prime, _ in MODULI])
BLOCK = 1 << 14
BATCH_BYTES = 1 << 19
# Number of spans sampled from each end. The span width is the smallest power of two at which they cover the text.
SPANS = 32
SPAN_INDICES = np.arange(SPANS + 1)


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add `fingerprint`: the text's length and hashes as 544 hex digits. Null or empty text gives all zeros."""
    return with_text_similarity(docs, {})


def with_text_similarity(docs: DataFrame, other_cols: Mapping[str, str]) -> DataFrame:
    """Add `fingerprint`, and compare `text` with other text columns, given as `{name: column}`.

    Each entry adds `<name>_fingerprint`, `near_<name>` (see `with_fingerprint_similarity`), and `common_<name>`,
    the exact length of the two texts' longest common prefix.
    Texts are never truncated, duplicate rows get identical results, and empty input gives empty output.
    Other columns pass through, including nulls, unless their name collides with an output column.
    """

    def compare_texts(*columns: pa.Array) -> Columns:
        sizes = sum(ragged.utf8_bytes(column)[1] for column in columns)
        batch_results = [
            _compare(*(PrefixHashes(column[start:stop]) for column in columns))
            for start, stop in ragged.batch_ranges(sizes, BATCH_BYTES)
        ]
        return [np.concatenate(chunks) for chunks in zip(*batch_results, strict=True)]

    comparison_fields = (
        f"{name}_fingerprint string, near_{name} double, common_{name} bigint"
        for name in other_cols
    )
    ddl = ", ".join(["fingerprint string", *comparison_fields])
    return with_arrow_columns(
        docs, compare_texts, ddl, whole_text(), *map(whole_text, other_cols.values())
    )


def with_fingerprint_similarity(
    df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Add `likeness`, the similarity of two stored fingerprint columns from 0 to 1. The source text is not needed.

    Similarity is the fraction of the longer text covered by matching spans, aligned from the start before a split
    point and from the end after it. Substitutions at any position therefore affect only their own spans, as does a
    single insertion or deletion. Identical texts score 1, even if empty. Null is treated as the empty text's fingerprint.
    """

    def compare_fingerprints(*columns: pa.Array) -> Columns:
        buffers = (bytes.fromhex("".join(column.to_pylist())) for column in columns)
        return [
            _fingerprint_similarity(
                *(
                    np.frombuffer(buffer, ">u4")
                    .reshape(len(columns[0]), -1)
                    .astype(int)
                    for buffer in buffers
                )
            )
        ]

    empty_fingerprint = lit("0" * 8 * (1 + len(MODULI) + 2 * SPANS))
    return with_arrow_columns(
        df,
        compare_fingerprints,
        "likeness double",
        coalesce(left_col, empty_fingerprint),
        coalesce(right_col, empty_fingerprint),
    )


def with_common_extensions(
    docs: DataFrame, other_col: str, starts: Column
) -> DataFrame:
    """Add `common_extensions`: the length of the match between `text` and `other_col` from each pair in `starts`.

    `starts` is an array of structs holding a position in each text. A null or out-of-bounds position gives 0,
    and a null array gives an empty array. Null text is treated as empty, and empty input gives empty output. Other
    columns pass through unless their name collides with the output column.
    """

    def compute_extensions(
        texts: pa.Array, other_texts: pa.Array, queries: pa.Array
    ) -> Columns:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        offsets, row_indices, (left_start, right_start) = _flatten_queries(queries)
        (left_pos, left_remaining), (right_pos, right_remaining) = left.locate(
            row_indices, left_start
        ), right.locate(row_indices, right_start)
        max_length = np.maximum(np.minimum(left_remaining, right_remaining), 0)
        return [
            ragged.to_lists(
                _longest_common_extension(left, left_pos, right, right_pos, max_length),
                offsets,
            )
        ]

    return with_arrow_columns(
        docs,
        compute_extensions,
        "common_extensions array<bigint>",
        whole_text(),
        whole_text(other_col),
        starts,
    )


def with_span_equality(docs: DataFrame, other_col: str, spans: Column) -> DataFrame:
    """Add `spans_equal`: whether `text` and `other_col` contain the same code points at each entry of `spans`.

    `spans` is an array of structs holding a start in each text and a length. A span that contains a null or is out
    of bounds gives false, and a null array gives an empty array. Null text is treated as empty, and empty input
    gives empty output. Other columns pass through unless their name collides with the output column.
    """

    def compare_spans(
        texts: pa.Array, other_texts: pa.Array, queries: pa.Array
    ) -> Columns:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        offsets, row_indices, (left_start, right_start, length) = _flatten_queries(
            queries
        )
        (left_pos, left_remaining), (right_pos, right_remaining) = left.locate(
            row_indices, left_start
        ), right.locate(row_indices, right_start)
        in_bounds = (length >= 0) & (
            length <= np.minimum(left_remaining, right_remaining)
        )
        is_equal = (
            left.span(left_pos, length * in_bounds)
            == right.span(right_pos, length * in_bounds)
        ).all(axis=0)
        return [ragged.to_lists(in_bounds & is_equal, offsets)]

    return with_arrow_columns(
        docs,
        compare_spans,
        "spans_equal array<boolean>",
        whole_text(),
        whole_text(other_col),
        spans,
    )


def _powers(exponent: int, count: int) -> np.ndarray:
    """For each modulus, return its base raised to the powers 0, `exponent`, 2 * `exponent` and so on."""
    powers = np.ones((len(MODULI), 1), np.int64)
    while powers.shape[1] < count:
        factors = np.array(
            [[pow(base, exponent * powers.shape[1], prime)] for prime, base in MODULI]
        )
        powers = np.hstack([powers, powers * factors % PRIMES])
    return powers


BLOCK_POWERS = _powers(1, BLOCK)
BLOCK_INVERSES = _powers(-1, BLOCK)


class PrefixHashes:
    """Prefix hash arrays, one per modulus, over a batch of concatenated texts."""

    def __init__(self, texts: pa.Array):
        code_points, self.offsets = ragged.code_points(texts)
        self.lengths = np.diff(self.offsets)
        num_blocks = len(code_points) // BLOCK + 1
        strides = _powers(BLOCK, num_blocks)
        self._inverse_strides = _powers(-BLOCK, num_blocks)
        self._prefixes = np.zeros((len(MODULI), len(code_points) + 1), np.int32)
        for block, start in enumerate(range(0, len(code_points), BLOCK)):
            chunk = code_points[start : start + BLOCK].astype(np.int64) + 1
            sums = (chunk * BLOCK_POWERS[:, : len(chunk)] % PRIMES).cumsum(
                axis=1
            ) % PRIMES
            carry = self._prefixes[:, start, None]
            self._prefixes[:, start + 1 : start + 1 + len(chunk)] = (
                carry + sums * strides[:, block, None]
            ) % PRIMES

    def span(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent span hashes, one row per modulus."""
        return self._between(starts, starts + lengths)

    def locate(
        self, row_indices: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map per-text positions to array offsets and remaining text lengths. The length is -1 if out of bounds."""
        in_bounds = (starts >= 0) & (starts <= self.lengths[row_indices])
        return self.offsets[row_indices] + starts * in_bounds, np.where(
            in_bounds, self.lengths[row_indices] - starts, -1
        )

    def fingerprints(self) -> np.ndarray:
        """Return one row per text: its length, full-text hashes, and prefix and suffix hashes at each span boundary."""
        starts = self.offsets[:-1, None]
        ends = self.offsets[1:, None]
        boundaries = _span_boundaries(self.lengths, self.lengths)[:, 1:]
        samples = (
            self._between(starts, starts + boundaries)[0],
            self._between(ends, ends - boundaries)[0],
        )
        return np.hstack(
            [
                self.lengths[:, None],
                self.span(self.offsets[:-1], self.lengths).T,
                *samples,
            ]
        )

    def _between(self, origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the difference of two prefix hashes, normalized so that exponents are relative to the origin."""
        inverses = (
            self._inverse_strides[:, origins // BLOCK]
            * BLOCK_INVERSES[:, origins % BLOCK]
        )
        primes = PRIMES.reshape(-1, *[1] * origins.ndim)
        return (
            (self._prefixes[:, targets] - self._prefixes[:, origins])
            * (inverses % primes)
            % primes
        )


def _span_width(lengths: np.ndarray) -> np.ndarray:
    return 1 << np.frexp(np.maximum(lengths - 1, 0) // SPANS)[1].astype(np.int64)


def _span_boundaries(lengths: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
    """Return span boundary offsets at the span width for `max_lengths`, clipped to `lengths`."""
    return np.minimum(
        SPAN_INDICES * _span_width(max_lengths)[:, None], lengths[:, None]
    )


def _fingerprint_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    min_lengths = np.minimum(left[:, 0], right[:, 0])
    max_lengths = np.maximum(left[:, 0], right[:, 0])
    boundaries = _span_boundaries(min_lengths, max_lengths)
    width = _span_width(max_lengths)[:, None]

    def get_span_hashes(fingerprints: np.ndarray, side: int) -> np.ndarray:
        """Return span hashes at the common width, merging the narrower spans of a shorter text."""
        samples = np.pad(
            np.split(fingerprints[:, -2 * SPANS :], 2, axis=1)[side], ((0, 0), (1, 0))
        )
        sample_indices = np.minimum(
            SPAN_INDICES * width // _span_width(fingerprints[:, :1]), SPANS
        )
        return (
            np.diff(np.take_along_axis(samples, sample_indices, 1), prepend=0)
            % PRIMES[0]
        )

    span_lengths = np.diff(boundaries, prepend=0)
    prefix_matches, suffix_matches = (
        (
            span_lengths * (get_span_hashes(left, side) == get_span_hashes(right, side))
        ).cumsum(axis=1)
        for side in (0, 1)
    )
    suffix_indices = np.where(
        boundaries == 0, SPANS, (min_lengths[:, None] - boundaries) // width
    )
    matched_lengths = (
        prefix_matches + np.take_along_axis(suffix_matches, suffix_indices, 1)
    ).max(axis=1)
    return np.where(max_lengths > 0, matched_lengths / np.maximum(max_lengths, 1), 1.0)


def _longest_common_extension(
    left: PrefixHashes,
    left_pos: np.ndarray,
    right: PrefixHashes,
    right_pos: np.ndarray,
    max_length: np.ndarray,
) -> np.ndarray:
    """Find the longest common extension from each pair of positions using a vectorized binary search."""
    low, high = np.zeros_like(max_length), max_length
    while (low < high).any():
        length = (low + high + 1) // 2
        is_equal = (left.span(left_pos, length) == right.span(right_pos, length)).all(
            axis=0
        )
        low = np.where(is_equal, length, low)
        high = np.where(is_equal, high, length - 1)
    return low


def _compare(reference: PrefixHashes, *others: PrefixHashes) -> list[np.ndarray]:
    def to_hex(fingerprints: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            fingerprints.astype(">u4").tobytes().hex().encode(),
            f"S{8 * fingerprints.shape[1]}",
        )

    columns = [to_hex(reference_fingerprints := reference.fingerprints())]
    for other in others:
        prefix_lengths = _longest_common_extension(
            reference,
            reference.offsets[:-1],
            other,
            other.offsets[:-1],
            np.minimum(reference.lengths, other.lengths),
        )
        columns += [
            to_hex(fingerprints := other.fingerprints()),
            _fingerprint_similarity(reference_fingerprints, fingerprints),
            prefix_lengths,
        ]
    return columns


def _flatten_queries(
    queries: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into list offsets, parent row indices and integer fields, with nulls filled as -1."""
    structs, offsets = ragged.from_lists(queries)
    fields = [
        field.cast(pa.int64()).fill_null(-1).to_numpy() for field in structs.flatten()
    ]
    return offsets, ragged.parent_indices(offsets), fields
