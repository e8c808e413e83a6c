"""Re-Pair compression of token ids (Larsson and Moffat, 1999), with random-access decoding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablekeep.llm import ragged

MAGIC = b"RPG1"
# Storing a rule costs three integers, so it only saves space when used at least four times.
MIN_PAIR_COUNT = 4
# Odd multiplier that breaks frequency ties pseudo-randomly, so that a pair is selected every few positions.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below `terminals` are token ids. Symbol `terminals + r` represents the pair
    `rules[r]`, which expands to `rule_lengths[r]` tokens. Expanding `sequence` restores the original token ids.
    """

    terminals: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> Grammar:
        """Replace frequent pairs with new symbols, many per pass, until no pair is frequent enough to save space.

        An infrequent pair cannot become frequent, even if its symbols are later merged into others. Its position is
        therefore deactivated permanently, and each pass scans only the symbols that belong to an active pair.
        """
        num_terminals = int(token_ids.max(initial=0)) + 1
        sequence = token_ids.astype(np.uint32)
        keep_mask = np.ones(len(token_ids), bool)
        rules = [np.zeros((0, 2), np.uint32)]
        symbols = sequence.copy()
        positions = np.arange(len(token_ids), dtype=np.int32)
        lengths = np.ones(num_terminals, np.uint32)
        is_active = positions < len(token_ids) - 1
        while is_active.any():
            new_rules, merge_starts, new_symbols, is_active = _choose_replacements(
                symbols, is_active, len(lengths)
            )
            symbols[merge_starts] = new_symbols
            sequence.put(positions.take(merge_starts), new_symbols)
            keep_mask.put(positions[1:].take(merge_starts), False)
            rules.append(new_rules)
            lengths = np.append(
                lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)
            )
            symbols, positions, is_active = _compact_active_symbols(
                symbols, positions, is_active, merge_starts
            )
        return cls(
            num_terminals,
            np.concatenate(rules),
            lengths[num_terminals:],
            sequence[keep_mask],
        )

    def expand(self) -> np.ndarray:
        """Decode all token ids. Each rule is expanded once from earlier rules, then copied to wherever it is used."""
        lengths = self._symbol_lengths()
        num_expanded = self.terminals
        offsets = ragged.lengths_to_offsets(lengths)
        max_dependency = np.maximum.accumulate(self.rules.max(axis=1))
        expansions = np.arange(offsets[-1], dtype=np.int32)
        while num_expanded < len(lengths):
            batch_end = max(
                num_expanded + 1,
                self.terminals + np.searchsorted(max_dependency, num_expanded),
            )
            children = self.rules[
                num_expanded - self.terminals : batch_end - self.terminals
            ].ravel()
            expansions[offsets[num_expanded] : offsets[batch_end]] = expansions[
                ragged.concat_ranges(offsets[children], lengths[children])
            ]
            num_expanded = batch_end
        return (
            ragged.to_lists(expansions, offsets).take(self.sequence).values.to_numpy()
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in `[start, stop)`, expanding only the symbols that overlap the range."""
        return self._expand(self.sequence, start, stop)

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.rule_lengths])

    def _expand(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        lengths, position = self._symbol_lengths(), 0
        while True:
            bounds = position + ragged.lengths_to_offsets(lengths[symbols])
            first = np.searchsorted(bounds[1:], start, "right")
            symbols = symbols[first : np.searchsorted(bounds[:-1], stop)]
            position = bounds[first]
            is_rule = symbols >= self.terminals
            if not is_rule.any():
                return symbols.astype(np.int32)
            children = self.rules[symbols[is_rule] - self.terminals]
            symbols = np.repeat(symbols, is_rule + 1)
            symbols[np.repeat(is_rule, is_rule + 1)] = children.ravel()

    def to_bytes(self) -> bytes:
        """Serialize as little-endian: `MAGIC`; the terminal count, rule count, sequence length and rule lengths as
        uint32; then the rules and sequence as one bit plane per symbol bit, least significant first.
        """
        header = np.array([self.terminals, len(self.rules), len(self.sequence)], "<u4")
        symbols = np.concatenate([self.rules.ravel(), self.sequence])
        bit_width = (self.terminals + len(self.rules) - 1).bit_length()
        planes = (
            np.packbits((symbols >> bit & 1).astype(bool), bitorder="little")
            for bit in range(bit_width)
        )
        return MAGIC + b"".join(
            part.tobytes()
            for part in (header, self.rule_lengths.astype("<u4"), *planes)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Grammar:
        if not content.startswith(MAGIC):
            raise ValueError("not a token grammar")
        header = np.frombuffer(content, "<u4", 3, len(MAGIC))
        num_terminals, num_rules, sequence_length = header.tolist()
        rule_lengths = np.frombuffer(
            content, "<u4", num_rules, len(MAGIC) + header.nbytes
        )
        planes = np.frombuffer(content, np.uint8)[
            len(MAGIC) + header.nbytes + rule_lengths.nbytes :
        ]
        symbols = np.zeros(2 * num_rules + sequence_length, np.uint32)
        for bit, plane in enumerate(
            planes.reshape(
                (num_terminals + num_rules - 1).bit_length(), (len(symbols) + 7) // 8
            )
        ):
            symbols |= (
                np.unpackbits(plane, count=len(symbols), bitorder="little").astype(
                    np.uint32
                )
                << bit
            )
        return cls(
            num_terminals,
            symbols[: 2 * num_rules].reshape(-1, 2),
            rule_lengths,
            symbols[2 * num_rules :],
        )


def _choose_replacements(
    symbols: np.ndarray, is_active: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Return one pass's new rules, merge positions, replacement symbols and updated mask of active pairs."""
    pairs, counts, pair_starts = _frequent_pairs(
        symbols, np.flatnonzero(is_active), vocab_size
    )
    # Frequent pairs get ids starting at 1; all other pairs get 0.
    pair_ids = np.zeros(len(symbols), np.int32)
    pair_ids[pair_starts] = np.arange(1, len(pairs) + 1, dtype=np.int32).repeat(counts)
    # Pairs overlap in a run of the same symbol, so only every other one can be replaced.
    run_positions = (
        np.flatnonzero((pair_ids[1:] == pair_ids[:-1]) & (pair_ids[1:] > 0)) + 1
    )
    run_lengths = np.diff(
        ragged.run_offsets(
            ragged.run_starts(run_positions - np.arange(len(run_positions)))
        )
    )
    overlaps = run_positions[
        ragged.concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
    ]
    frequencies = np.append(0, counts) - np.bincount(
        pair_ids[overlaps], minlength=len(pairs) + 1
    )
    # When two pairs overlap, the more frequent one takes priority.
    priorities = np.empty(len(frequencies), np.int32)
    priorities[
        np.argsort(
            frequencies << 32
            | np.arange(len(frequencies), dtype=np.uint32) * HASH_MULTIPLIER
        )
    ] = np.arange(len(frequencies))
    ranks = (priorities * (frequencies >= MIN_PAIR_COUNT)).take(pair_ids)
    is_active, ranks[overlaps] = ranks > 0, 0
    is_local_max = ranks[:-1] > ranks[1:]
    is_local_max[1:] &= ranks[1:-1] > ranks[:-2]
    # Defer pairs that are outranked at most of their positions. The most frequent pair is never outranked.
    candidate_starts = np.flatnonzero(is_local_max)
    candidate_ids = pair_ids.take(candidate_starts).astype(np.int64)
    is_selected = np.bincount(candidate_ids, minlength=len(frequencies)) >= np.maximum(
        frequencies // 2, MIN_PAIR_COUNT
    )
    rules = np.stack(np.divmod(pairs[is_selected[1:]], vocab_size), axis=1).astype(
        np.uint32
    )
    selected = np.flatnonzero(is_selected[candidate_ids])
    return (
        rules,
        candidate_starts[selected],
        (is_selected.cumsum(dtype=np.uint32) + (vocab_size - 1))[
            candidate_ids[selected]
        ],
        is_active,
    )


def _frequent_pairs(
    symbols: np.ndarray, pair_starts: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Return pairs found at `MIN_PAIR_COUNT` or more of `pair_starts`, their counts, and positions grouped by pair.

    If a pair and its position fit in 64 bits together, they are packed and sorted directly to avoid a slower argsort.
    """
    pairs = symbols.take(pair_starts) * np.uint64(vocab_size)
    position_bits = len(symbols).bit_length()
    pairs += symbols[1:].take(pair_starts)
    if vocab_size**2 << position_bits <= 2**64:
        packed = pairs << position_bits
        packed |= pair_starts.view(np.uint64)
        packed.sort()
        np.right_shift(packed, position_bits, out=pairs)
    else:
        order = np.argsort(pairs)
        pairs = pairs[order]
        packed = pair_starts[order].view(np.uint64)
    # Comparing the sorted pairs at a lag of MIN_PAIR_COUNT - 1 gives one run of True values per frequent pair.
    is_frequent = np.pad(pairs[MIN_PAIR_COUNT - 1 :] == pairs[: 1 - MIN_PAIR_COUNT], 1)
    starts, stops = np.flatnonzero(is_frequent[1:] != is_frequent[:-1]).reshape(-1, 2).T
    counts = stops - starts + MIN_PAIR_COUNT - 1
    return (
        pairs[starts],
        counts,
        (packed[ragged.concat_ranges(starts, counts)] & 2**position_bits - 1).view(
            np.int64
        ),
    )


def _compact_active_symbols(
    symbols: np.ndarray,
    positions: np.ndarray,
    is_active: np.ndarray,
    merge_starts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Filter the three arrays to symbols that still belong to an active pair after the merges at `merge_starts`."""
    is_active[merge_starts] = False
    prev_is_active = np.append(False, is_active[:-1])
    is_active[merge_starts], is_active[merge_starts + 1] = (
        is_active[merge_starts + 1],
        False,
    )
    active_indices = np.flatnonzero(prev_is_active | is_active)
    return (
        symbols.take(active_indices),
        positions.take(active_indices),
        is_active.take(active_indices),
    )
