"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns, including any extra ones,
and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from tablekeep.llm import bpe
from tablekeep.llm.contamination import drop_contaminated
from tablekeep.llm.documents import read_table, tokenizer_file
from tablekeep.llm.language import filter_by_language_score, train_language_model
from tablekeep.llm.queries import WORD_TOKENIZER
from tablekeep.llm.simhash import drop_near_duplicates
from tablekeep.llm.substrings import remove_repeats
from tablekeep.sources.scratch import snapshot


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match a language in the `lang` column.

    Noise and unknown languages are dropped because too few of their words match the closest language. A document's
    `lang` may be null. If the column is missing or entirely null, only texts without letters are dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact copies, near-duplicates and repeated rows, keeping the row with the lowest id (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop documents that lose all their words.

    `n_chars` is recomputed for modified texts. All other rows are unchanged, including null and empty texts.
    """
    deduped_df = remove_repeats(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    row = col("row").withField("text", col("text"))
    is_unchanged = col("n_removed") == 0
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    return (
        deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text shares ten consecutive words with a benchmark item, or contains a shorter item in full.

    Null and empty texts have no words and are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `decoded_text`. Null text produces no token ids.

    Existing columns with these names are overwritten. All rows are kept, including duplicates.
    """
    decoded_df = bpe.round_trip(docs, tokenizer_file(WORD_TOKENIZER)).drop("text")
    return decoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_overlap),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        checkpoint = snapshot(stage(spark, docs, sf_dir), supersedes=checkpoint)
        docs = checkpoint.rows
    return docs
