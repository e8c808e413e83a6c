"""Jobs that each apply one corpus operator to an input table, usually `documents`, and return per-row results.

Texts and id lists are returned as digests, so results are cheap to store and compare across runs.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tablekeep.llm import bpe, ragged, token_store
from tablekeep.llm.contamination import mark_contamination
from tablekeep.llm.documents import (
    in_fold,
    read_table,
    tokenizer_file,
    whole_text,
    words,
)
from tablekeep.llm.embedding_dedup import near_duplicate_vectors
from tablekeep.llm.language import (
    ROWS_PER_LANGUAGE,
    identify_language,
    train_language_model,
)
from tablekeep.llm.licenses import read_templates, scan_licenses, build_template_table
from tablekeep.llm.quality import MAX_TRAINING_ROWS, score_quality, train_quality_model
from tablekeep.llm.simhash import near_duplicate_groups
from tablekeep.llm.substrings import remove_repeats
from tablekeep.llm.tasks import Columns
from tablekeep.llm.token_counts import with_token_counts
from tablekeep.sources.scratch import new_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages, returning per-document counts and a digest of the remaining words."""
    deduplicated = remove_repeats(read_table(spark, input_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        _digest(words(whole_text()), " ").alias("kept_sha256"),
    )


def bpe_encode_decode(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(read_table(spark, input_dir, "documents"), path).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(col("token_ids"), " ").alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def token_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents to a token store and read back each document's position, length and checksum."""

    def compute_checksums(id_lists: pa.Array) -> Columns:
        ids, offsets = ragged.from_lists(id_lists)
        return np.diff(offsets), list(
            map(zlib.crc32, np.split(ids.to_numpy().astype("<u4"), offsets[1:-1]))
        )

    folder = output_dir or new_folder(spark, "tokens")
    path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    token_store.write_tokens(
        read_table(spark, input_dir, "documents"), folder, path, end_id
    )
    return token_store.describe_documents(
        spark, folder, compute_checksums, "n_tokens bigint, ids_crc32 bigint"
    )


def license_scan(
    spark: SparkSession, input_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Return each document's best license match and its containment, along with all detected licenses.

    Any `<license>.txt` files in `template_dir` are used in addition to the built-in templates.
    """
    matches = col("license_matches")
    templates = build_template_table(spark)
    if template_dir:
        templates = templates.union(read_templates(spark, template_dir))
    return scan_licenses(read_table(spark, input_dir, "documents"), templates).select(
        "doc_id",
        get(matches, 0)["license"].alias("license"),
        coalesce(get(matches, 0)["containment"], lit(0.0)).alias("containment"),
        size(matches).cast("bigint").alias("n_licenses"),
        array_join(sort_array(matches["license"]), ",").alias("licenses"),
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3 per edge)."""
    groups = near_duplicate_groups(read_table(spark, input_dir, "documents"))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def language_id(
    spark: SparkSession, input_dir: str, rows_per_language: int = ROWS_PER_LANGUAGE
) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    model = train_language_model(docs.filter(~col("held_out")), rows_per_language)
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words that overlap passages in the `benchmark` table and summarize the matching items."""
    return mark_contamination(
        *(read_table(spark, input_dir, name) for name in ("documents", "benchmark"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(col("item_ids"), ",").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of `limit` tokens."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "n_bytes", octet_length(whole_text()).cast("bigint")
    )
    with_counts = with_token_counts(
        docs, tokenizer_file(PIECE_TOKENIZER, tokenizer_dir)
    )
    return with_counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def quality_scores(
    spark: SparkSession,
    input_dir: str,
    threshold: float = 0.3,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score each document's quality with a model trained on the `labels` table, holding out a fifth of the labels."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_quality_model(
        docs,
        read_table(spark, input_dir, "labels").filter(~held_out),
        max_training_rows,
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its component, and whether it is the representative."""
    groups = near_duplicate_vectors(read_table(spark, input_dir, "embeddings"))
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _digest(values: Column, separator: str) -> Column:
    """Return the SHA-256 digest of an array's values, cast to strings and joined with `separator`."""
    return sha2(concat_ws(separator, values.cast("array<string>")), 256)
