"""Store a corpus as a single stream of token ids in grammar-compressed shards with random access.

A store is a directory of Parquet files with one row per shard. Each row holds the serialized `Grammar` for a few
megabytes of consecutive documents, their ids and lengths, and the shard's offset within its partition (`part`).
Partitions are id ranges that tasks write in parallel. `_parts.json` records each partition's offset in the stream
and is written last, so a directory without it is incomplete.
"""

import json
from collections.abc import Callable, Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, greatest, least, lit
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tablekeep.llm import ragged
from tablekeep.llm.documents import key_columns, whole_text
from tablekeep.llm.grammar import Grammar
from tablekeep.llm.tasks import Columns, map_partitions
from tablekeep.llm.word_memo import WordCache, word_boundary_mask
from tablekeep.sources import files

SHARD_TEXT_BYTES = 4 << 20
WORDS_PER_CALL = 128
PARTS_FILE = "_parts.json"
SHARDS_DDL = "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<int>, grammar binary"
# Rows are megabytes in size, so the writer must check the row group size after every row.
WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame,
    store_path: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each full text, append `end_id`, and write the token ids to a new directory in `doc_id` order.

    Duplicate rows are kept. A null or empty text is stored as just `end_id`, a text larger than the shard size
    gets its own shard, and empty input produces an empty store. Other columns are not stored.
    """
    if end_id < 0:
        raise ValueError("token ids cannot be negative")
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(_LibraryEncoder(tokenizer_path))

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard in _rebatch_into_shards(batches, shard_text_bytes):
            token_ids, doc_offsets = ragged.from_lists(
                encoder.value.memo.encode(shard["text"])
            )
            token_ids = np.insert(token_ids.to_numpy(), doc_offsets[1:], end_id)
            doc_columns = [shard["doc_id"].to_pylist()], [np.diff(doc_offsets) + 1]
            yield [partition_id], [offset], [len(token_ids)], *doc_columns, [
                Grammar.compress(token_ids).to_bytes()
            ]
            offset += len(token_ids)

    texts_df = docs.select("doc_id", whole_text().alias("text"))
    sorted_df = texts_df.repartitionByRange(*key_columns()).sortWithinPartitions(
        *key_columns()
    )
    map_partitions(sorted_df, encode_shards, SHARDS_DDL).write.options(
        **WRITE_OPTIONS
    ).parquet(store_path)
    part_sizes = dict(
        spark.read.schema(SHARDS_DDL)
        .parquet(store_path)
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    part_offsets = accumulate(
        (part_sizes.get(part, 0) for part in range(max(part_sizes, default=-1) + 1)),
        initial=0,
    )
    files.write_new_text(
        spark, f"{store_path}/{PARTS_FILE}", json.dumps(list(part_offsets))
    )


def read_documents(spark: SparkSession, store_path: str) -> DataFrame:
    """Return each document's `doc_id`, `start` offset in the stream, and `token_ids` including the end id."""
    return describe_documents(
        spark, store_path, lambda id_lists: [id_lists], "token_ids array<int>"
    )


def describe_documents(
    spark: SparkSession,
    store_path: str,
    describe: Callable[[pa.ListArray], Columns],
    ddl: str,
) -> DataFrame:
    """Return each document's `doc_id` and `start`, plus the `ddl` columns that `describe` derives from its token ids.

    `describe` runs in the task that decompresses the shard, which avoids transferring the token ids.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            doc_offsets = ragged.lengths_to_offsets(np.array(shard["doc_tokens"]))
            token_ids = Grammar.from_bytes(shard["grammar"]).expand()
            yield shard["doc_ids"], shard["start"] + doc_offsets[:-1], *describe(
                ragged.to_lists(token_ids, doc_offsets)
            )

    return map_partitions(
        _read_shards(spark, store_path),
        decode_documents,
        f"doc_id bigint, start bigint, {ddl}",
    )


def read_range(
    spark: SparkSession, store_path: str, start: int, stop: int
) -> DataFrame:
    """Return the token ids at positions `[start, stop)` as one row of `start` and `token_ids` per shard.

    Only partitions that overlap the range are read, and only overlapping grammar symbols are expanded.
    """

    def extract_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            token_ids = Grammar.from_bytes(shard["grammar"]).extract(
                start - shard["start"], stop - shard["start"]
            )
            yield [max(start, shard["start"])], [token_ids]

    first, last = np.searchsorted(
        _read_part_offsets(spark, store_path), [start, stop - 1], "right"
    ).tolist()
    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    shards_df = _read_shards(spark, store_path).filter(
        col("part").between(first - 1, last - 1) & overlaps
    )
    return map_partitions(
        shards_df.select("start", "grammar"),
        extract_slices,
        "start bigint, token_ids array<int>",
    )


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into shards of up to `max_bytes` of text, regardless of the input batch sizes."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        shards = [
            rows[start:stop]
            for start, stop in ragged.batch_ranges(
                ragged.utf8_bytes(rows["text"])[1], max_bytes
            )
        ]
        yield from shards[:-1]
        remainder = shards[-1:]
    yield from remainder


def _read_part_offsets(spark: SparkSession, store_path: str) -> list[int]:
    return json.loads(files.read_text(spark, f"{store_path}/{PARTS_FILE}"))


def _read_shards(spark: SparkSession, store_path: str) -> DataFrame:
    part_offsets = from_json(
        lit(json.dumps(_read_part_offsets(spark, store_path))), "array<bigint>"
    )
    return (
        spark.read.schema(SHARDS_DDL)
        .parquet(store_path)
        .withColumn("start", part_offsets[col("part")] + col("offset"))
    )


class _LibraryEncoder:
    """Encoder that calls the `tokenizers` library only for words missing from the worker's cache."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        tokenizer.no_padding()
        tokenizer.no_truncation()
        added_tokens = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        self._is_lossless = tokenizer.normalizer is None and isinstance(
            tokenizer.decoder, ByteLevel
        )
        self._token_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(
                token.encode() if token in added_tokens else token
            )
        self.memo = WordCache(self._encode_words)
        self.memo.require_agreement(self._encode_text, added_tokens)

    def _encode_text(self, text: str) -> list[int]:
        """Encode `text` as a batch of one, which skips offsets and starts no threads to compete with Spark tasks."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. If the tokenizer is lossless, concatenate words and split the result by byte length."""
        if not self._is_lossless:
            return pa.array(
                map(self._encode_text, words.to_pylist()), pa.list_(pa.int32())
            )
        data, offsets = ragged.utf8_bytes(words)
        split_mask = ~word_boundary_mask(data)[offsets]
        split_mask[::WORDS_PER_CALL] = True
        texts = ragged.to_strings(data, offsets[split_mask]).to_pylist()
        token_ids = np.fromiter(
            chain.from_iterable(map(self._encode_text, texts)), np.int32
        )
        return ragged.to_lists(
            token_ids,
            np.searchsorted(
                ragged.lengths_to_offsets(self._token_bytes[token_ids]), offsets
            ),
        )
