"""Helpers for reading corpus tables and identifying documents by key."""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from tablekeep.llm.tasks import temp_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1
# Composite key that identifies and orders documents, even when ids are null or duplicated.
KEY = ("doc_order", "text_hash")
# Maximum size of the broadcast key bitmap, in 64-bit words.
SIEVE_WORDS = 1 << 20


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def whole_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, using `lower` as a fast path for all-ASCII text."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def positions(count: Column, step: Column | int = 1) -> Column:
    """Return the integers from 0 to `count` (exclusive), or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `num_folds` equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def key_columns() -> list[Column]:
    """Derive the `KEY` columns from `doc_id` and `text`."""
    exprs = coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)), xxhash64(
        whole_text()
    )
    return [expr.alias(name) for expr, name in zip(exprs, KEY, strict=True)]


def join_on_doc_key(
    docs: DataFrame, right_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `docs` to `right_df`, which must have one row per `KEY`, and add its non-key columns.

    The join keys are computed before the join, so the text is only shuffled if it is used downstream.
    """
    temp_names = {name: temp_column_name() for name in right_df.columns}
    join_keys = dict(zip(map(temp_names.get, KEY), key_columns(), strict=True))
    joined_df = docs.withColumns(join_keys).join(
        right_df.withColumnsRenamed(temp_names), list(join_keys), how
    )
    added_cols = {
        name: col(temp_name)
        for name, temp_name in temp_names.items()
        if name not in KEY
    }
    return joined_df.withColumns(added_cols).drop(*temp_names.values())


def anti_join_on_doc_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `KEY` is not in `keys_df`, which may contain duplicates."""
    unmatched_df, candidates_df = split_by_bitmap_filter(docs, keys_df)
    return unmatched_df.union(
        join_on_doc_key(candidates_df, keys_df.select(*KEY).distinct(), "left_anti")
    )


def split_by_bitmap_filter(
    docs: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into documents whose `KEY` is definitely not in `keys_df` and possible matches.

    A fixed-size bitmap filter is applied map-side, so only the possible matches need a shuffle.
    """

    def hash_to_slot(*key_cols: Column | str) -> tuple[Column, Column]:
        key_hash = xxhash64(*key_cols)
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return shiftrightunsigned(key_hash, 6) % SIEVE_WORDS, mask

    index_col = temp_column_name()
    bits_col = temp_column_name()
    (key_index, key_mask), (doc_index, doc_mask) = hash_to_slot(*KEY), hash_to_slot(
        *key_columns()
    )
    bitmap_df = keys_df.groupBy(key_index.alias(index_col)).agg(
        bit_or(key_mask).alias(bits_col)
    )
    is_bit_set = (doc_index == col(index_col)) & (
        doc_mask.bitwiseAND(col(bits_col)) != 0
    )
    return docs.join(broadcast(bitmap_df), is_bit_set, "left_anti"), docs.join(
        broadcast(bitmap_df), is_bit_set, "left_semi"
    )
