"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

The symbols of all uncached words in a batch are stored in one flat array. Each pass looks up the rank of every
adjacent pair by binary search over the sorted pair keys and merges the lowest-ranked pair of every word at once.
The `tokenizers` library only handles normalization and pre-tokenization, as configured in the tokenizer file.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablekeep.llm import ragged
from tablekeep.llm.documents import whole_text
from tablekeep.llm.tasks import Columns, with_arrow_columns
from tablekeep.llm.word_memo import WordCache

NO_MERGE = np.iinfo(np.int32).max


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `token_ids` by encoding `text` with a byte-level BPE file from the `tokenizers` library.

    Special tokens that appear in the text are mapped to their ids, but none are added. Null or empty text
    produces no ids. When a merge applies at multiple positions, the leftmost is merged first.
    Text is never truncated, duplicate rows get identical results, and empty input produces empty output.
    Other columns pass through, including nulls, unless they share a name with an output column.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    return with_arrow_columns(
        docs,
        lambda texts: [encoder.value.encode(texts)],
        "token_ids array<int>",
        whole_text(),
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `decoded_text` by decoding `token_ids`, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    decoder = df.sparkSession.sparkContext.broadcast(Decoder(tokenizer_path))
    return with_arrow_columns(
        df,
        lambda ids: [decoder.value.decode(ids)],
        "decoded_text string",
        col("token_ids"),
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply `encode` followed by `decode`, using one Python worker per task instead of two."""
    codec = docs.sparkSession.sparkContext.broadcast(
        (Encoder(tokenizer_path), Decoder(tokenizer_path))
    )

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoder, decoder = codec.value
        return (ids := encoder.encode(texts)), decoder.decode(ids)

    return with_arrow_columns(
        docs,
        encode_and_decode,
        "token_ids array<int>, decoded_text string",
        whole_text(),
    )


class MergeTable:
    """BPE merge rules, built from (left, right, merged) symbol rows in rank order."""

    def __init__(self, rules: np.ndarray):
        left, right, self._merged = rules.astype(np.int32).T
        rank_by_symbol = np.full(rules.max(initial=0) + 1, -1)
        rank_by_symbol[self._merged] = np.arange(len(rules))
        if (
            np.maximum(rank_by_symbol[left], rank_by_symbol[right])
            >= np.arange(len(rules))
        ).any():
            raise ValueError("a merge must rank after those that make its parts")
        keys = left.astype(np.int64) << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_MERGE).astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols until no rule applies, and return the tokens and word offsets."""
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, positions, word_ids = (
            symbols.copy(),
            np.arange(len(symbols)),
            ragged.parent_indices(offsets),
        )
        ranks, changed = np.empty(len(symbols), np.int32), np.ones(len(symbols), bool)
        while len(symbols):
            bounds = ragged.run_offsets(ragged.run_starts(word_ids))
            stale = np.flatnonzero(changed[:-1] | changed[1:])
            ranks[stale] = self._rank(symbols[stale], symbols[stale + 1])
            ranks[bounds[1:] - 1] = NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            active = min_ranks != NO_MERGE
            tokens[positions[~active]] = symbols[~active]
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            changed = np.zeros(len(symbols), bool)
            changed[merge_indices], active[merge_indices + 1] = True, False
            symbols, positions, word_ids, ranks, changed = (
                arr[active] for arr in (symbols, positions, word_ids, ranks, changed)
            )
        return tokens[tokens >= 0], ragged.lengths_to_offsets(tokens >= 0)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair position in each consecutive run (e.g. a repeated character), starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(ragged.run_starts(positions - np.arange(len(positions))), positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]


class Encoder:
    """Encodes text as token ids. Raises `ValueError` if the tokenizer file uses unsupported options."""

    def __init__(self, tokenizer_path: str):
        content = Path(tokenizer_path).read_text(encoding="utf-8")
        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
            or any(unsupported_options)
        ):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(rules, np.int32).reshape(-1, 3))
        self._inner, self._final = np.zeros(
            (2, ord(max(ByteLevel.alphabet())) + 1), np.int32
        )
        for char in ByteLevel.alphabet():
            self._inner[ord(char)], self._final[ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._memo = WordCache(self._encode_words)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._memo.require_agreement(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
            self._special_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._memo.encode(texts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        pre_tokens = []
        word_offsets = [0]
        special_ids_by_index = {}
        for word in words.to_pylist():
            for i, part in enumerate(self._specials.split(word)):
                if i % 2:
                    # A single-symbol pre-token is never merged, so it is a safe placeholder for the special token.
                    special_ids_by_index[len(pre_tokens)] = self._special_ids[part]
                    pre_tokens.append("!")
                else:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer is not None
                        else part
                    )
                    pre_tokens += [
                        pre_token
                        for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
                    ]
            word_offsets.append(len(pre_tokens))
        code_points, offsets = ragged.code_points(
            pa.array(pre_tokens, pa.large_string())
        )
        symbols = self._inner[code_points]
        symbols[offsets[1:] - 1] = self._final[code_points[offsets[1:] - 1]]
        symbols[offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        tokens, offsets = self._merges.apply(symbols, offsets)
        return ragged.to_lists(tokens, offsets[word_offsets])


class Decoder:
    """Decodes token ids to text, using byte-level decoding if configured and joining tokens with spaces otherwise."""

    def __init__(self, tokenizer_path: str):
        spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        self._as_bytes = spec["decoder"] is not None
        if self._as_bytes and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"{tokenizer_path} names a decoder other than the byte-level one"
            )
        # Printable bytes map to themselves; code points from 256 upward map to the remaining bytes in order.
        code_points = sorted(map(ord, ByteLevel.alphabet()))
        unprintable_bytes = dict(
            enumerate(sorted(set(range(256)).difference(code_points)), 256)
        )
        tokens = {
            token_id: (
                token.translate(unprintable_bytes).encode("latin-1")
                if self._as_bytes
                else token.encode()
            )
            for token, token_id in spec["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = ragged.from_lists(id_lists)
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = ragged.lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
        joined = pc.binary_join(
            ragged.to_lists(tokens.drop_null(), offsets),
            b"" if self._as_bytes else b" ",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
