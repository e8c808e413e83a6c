"""Count tokens for a SentencePiece BPE model without materializing them.

The vocabulary is compiled into a deterministic transducer. Each state is the suffix of the input whose
tokenization could still change with later characters, and each transition emits the number of tokens it finalizes.
The full transducer is far too large to enumerate, so, as in a lazy DFA regex engine, transitions are compiled
on first use and cached in a fixed-size table.

Texts are split into equal-length chunks that run through the table in parallel. Each chunk produces a map
from its possible entry states to an exit state and a count, and a doubling prefix scan composes the maps.
"""

import math
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tablekeep.llm import ragged
from tablekeep.llm.documents import whole_text
from tablekeep.llm.tasks import with_arrow_columns

# SentencePiece replaces spaces with this marker and also prepends it to every text.
SPACE_MARKER = "▁"
# End-of-text sentinel outside the Unicode range, and the bit width of a symbol.
END = 0x110000
SYMBOL_BITS = 21
START_STATE = 0
# A prime length makes chunks start at every phase of a long run of one repeated character.
CHUNK_SYMBOLS = 61
LOOK_BACK_SYMBOLS = 12
STATE_BITS = 32

TABLE_BITS = 22
MAX_TRANSITIONS = 1 << TABLE_BITS - 1
MAX_STATES = 600_000
MAX_LANES = 1 << 16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
EMPTY_SLOT = -1
# The transducer must match SentencePiece on these texts. A mismatch indicates an unsupported model type.
VALIDATION_TEXTS = (
    "It's  one of the\n\nbest, isn't it? ",
    " In 2024:\tÉté \u00a0 ﬁ① 漢字 🙂\r\n <s>",
    "unbelievability",
    "",
)


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full text excluding BOS and EOS. Null or empty text counts as 0.

    Raises `ValueError` unless the model is BPE with byte fallback and no text normalization.
    Texts are never truncated, duplicate rows get the same count, and empty input gives empty output.
    Other columns pass through unchanged, including nulls, but an existing `n_tokens` is overwritten.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(model_path))
    return with_arrow_columns(
        docs,
        lambda texts: [counter.value.count(texts)],
        "n_tokens bigint",
        whole_text(),
    )


class Vocabulary:
    """A model's pieces ranked by score, with support for incremental tokenization."""

    def __init__(self, scores: dict[str, float]):
        self._ranks = {piece: -score for piece, score in scores.items()}
        self._beginnings = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self._longest = max(map(len, scores))

    def settle(self, text: str, is_final: bool) -> tuple[str, int]:
        """Return the pending suffix of `text` and the number of finalized tokens before it.

        For any continuation, a token starts either at the end of `text` or at a suffix that is a prefix of a piece,
        and the preceding text is tokenized as it would be in isolation. Boundaries shared by all of these
        tokenizations are final.
        """
        boundaries = self._cuts(text)
        for start in (
            () if is_final else range(max(len(text) - self._longest, 0), len(text))
        ):
            if len(boundaries) > 1 and text[start:] in self._beginnings:
                boundaries &= self._cuts(text[:start])
        boundaries = sorted(boundaries)
        tokens = (
            text[start:stop]
            for start, stop in zip(boundaries, boundaries[1:], strict=False)
        )
        return text[boundaries[-1] :], sum(
            1 if token in self._ranks else len(token.encode()) for token in tokens
        )

    def _cuts(self, text: str) -> set[int]:
        """Return the token boundaries after applying all BPE merges in rank order, leftmost first on ties."""
        get_rank = self._ranks.get
        boundaries = list(range(len(text) + 1))
        ranks = [get_rank(text[i : i + 2], math.inf) for i in range(len(text) - 1)]
        while ranks and (best_rank := min(ranks)) < math.inf:
            i = ranks.index(best_rank)
            del boundaries[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank(
                    text[boundaries[i - 1] : boundaries[i + 1]], math.inf
                )
            if i < len(ranks):
                ranks[i] = get_rank(text[boundaries[i] : boundaries[i + 2]], math.inf)
        return set(boundaries)


class Transducer:
    """Lazily compiled transducer that caches transitions in an open-addressing hash table with vectorized probing."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._keys = np.empty(1 << TABLE_BITS, np.int64)
        self._targets, self._emitted = np.zeros((2, 1 << TABLE_BITS), np.int32)
        self.reset()

    def reset(self) -> None:
        """Clear all cached states and transitions."""
        self.pending, self._numbers = [SPACE_MARKER], {}
        self._forget_transitions()

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of `chunks` from its entry state and return the exit states and token counts."""
        states, counts = states.copy(), np.zeros(len(states), np.int64)
        for start in range(0, len(states), MAX_LANES):
            lanes = slice(start, start + MAX_LANES)
            for symbols in np.ascontiguousarray(chunks[lanes].T):
                slots = self._slots(states[lanes] << SYMBOL_BITS | symbols)
                states[lanes] = self._targets[slots]
                counts[lanes] += self._emitted[slots]
        return states, counts

    def _forget_transitions(self) -> None:
        self._keys.fill(EMPTY_SLOT)
        self._transitions = 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        if self._transitions > MAX_TRANSITIONS:
            self._forget_transitions()
        slots = (keys.view(np.uint64) * HASH_MULTIPLIER >> 64 - TABLE_BITS).view(
            np.int64
        )
        unresolved = np.flatnonzero(self._keys[slots] != keys)
        while len(unresolved):
            misses = unresolved[self._keys[slots[unresolved]] == EMPTY_SLOT]
            if len(misses):
                self._keys[slots[misses]] = keys[misses]
                new_slots = np.unique(slots[misses])
                compiled = [
                    self._compile(key) for key in self._keys[new_slots].tolist()
                ]
                self._targets[new_slots], self._emitted[new_slots] = zip(
                    *compiled, strict=True
                )
                self._transitions += len(new_slots)
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = (slots[unresolved] + 1) % len(self._keys)
        return slots

    def _compile(self, key: int) -> tuple[int, int]:
        state, symbol = divmod(key, 1 << SYMBOL_BITS)
        if symbol == END:
            return START_STATE, (
                0
                if state == START_STATE
                else self._vocabulary.settle(self.pending[state], True)[1]
            )
        pending, emitted = self._vocabulary.settle(
            self.pending[state] + chr(symbol).replace(" ", SPACE_MARKER), False
        )
        target = self._numbers.setdefault(pending, len(self.pending))
        if target == len(self.pending):
            self.pending.append(pending)
        return target, emitted


class TokenCounter:
    """Token counter backed by a transducer that is built lazily on each worker."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        )
        self._vocabulary = Vocabulary(
            {
                model.id_to_piece(piece_id): model.get_score(piece_id)
                for piece_id in normal_ids
            }
        )
        counts = _count_tokens(Transducer(self._vocabulary), pa.array(VALIDATION_TEXTS))
        if counts.tolist() != [len(model.encode(text)) for text in VALIDATION_TEXTS]:
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback that leaves texts as they are"
            )

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._vocabulary)

    def count(self, texts: pa.Array) -> np.ndarray:
        if len(self._transducer.pending) > MAX_STATES:
            self._transducer.reset()
        return _count_tokens(self._transducer, texts)


def _count_tokens(transducer: Transducer, texts: pa.Array) -> np.ndarray:
    chunks, offsets = _chunk_texts(texts)
    entries, exits, counts = _state_maps(transducer, chunks)
    # Each entry points to its successor in the next chunk, or to a terminal sentinel with a count of zero.
    sentinel = len(entries)
    successors = np.append(
        np.where(exits == EMPTY_SLOT, sentinel, np.searchsorted(entries, exits)),
        sentinel,
    )
    counts = np.append(counts, 0)
    while (successors != sentinel).any():
        counts = counts + counts[successors]
        successors = successors[successors]
    return counts[np.searchsorted(entries, offsets[:-1] << STATE_BITS | START_STATE)]


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with at least one `END` and return the fixed-length chunks and per-text chunk offsets."""
    code_points, offsets = ragged.code_points(texts)
    lengths = np.diff(offsets)
    padding = CHUNK_SYMBOLS - lengths % CHUNK_SYMBOLS
    chunks = np.insert(code_points, np.repeat(offsets[1:], padding), END).reshape(
        -1, CHUNK_SYMBOLS
    )
    return chunks, ragged.lengths_to_offsets(lengths // CHUNK_SYMBOLS + 1)


def _state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted entries of all chunks with their exits and counts. An entry packs a chunk index and a state.

    The transducer converges quickly from any start state, so the few symbols before a chunk almost always predict
    its entry state. Other exit states of the previous chunk are added until every exit has a matching entry.
    """
    start_states = np.full(len(chunks), START_STATE, np.int64)
    predicted_states = transducer.run(
        start_states, np.roll(chunks[:, -LOOK_BACK_SYMBOLS:], 1, axis=0)
    )[0]
    entries = np.arange(len(chunks)) << STATE_BITS | predicted_states
    maps = []
    while len(entries):
        chunk_indices = entries >> STATE_BITS
        states, counts = transducer.run(
            entries - (chunk_indices << STATE_BITS), chunks[chunk_indices]
        )
        exits = np.where(
            states == START_STATE, EMPTY_SLOT, chunk_indices + 1 << STATE_BITS | states
        )
        maps.append(np.stack([entries, exits, counts]))
        entries = np.setdiff1d(
            exits[exits != EMPTY_SLOT],
            np.concatenate([visited for visited, _, _ in maps]),
        )
    combined = np.hstack(maps)
    return tuple(combined[:, np.argsort(combined[0])])
