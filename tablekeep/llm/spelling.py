"""Group rare spelling variants under a frequent word at edit distance 1.

Similar words are found with asymmetric signatures (Qin, Wang, Lu, Xiao and Lin, 2011). The signature of the
shorter (or equal-length) word is two disjoint chunks of q characters; that of the other word is all its
positional q-grams. A single edit changes at most one chunk and shifts the other by at most one position, so
joining chunks to q-grams within that shift finds every matching pair. Candidates are verified by edit distance.

Chunks shared by too many words are hot keys and are excluded from the join. A hot chunk is removed from the
words that contain it as a chunk or q-gram, and signatures are generated recursively from the remainder. This
limits the number of candidates per word without losing any pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    octet_length,
    overlay,
    shiftright,
    split,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tablekeep.functions.values import coalesce_zero
from tablekeep.llm.documents import ascii_lower, positions, whole_text, words
from tablekeep.operators.hierarchy import traverse_ancestors
from tablekeep.operators.joins import skew_join, stack
from tablekeep.sources.scratch import materialize, release, snapshot

# ASCII and Latin-1 letters.
LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10
WORDS_PER_CHUNK = 64
# Spark's `levenshtein` is quadratic in word length even with a threshold, so longer words use a different check.
LONG_WORD_LENGTH = 256


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of at least `min_length` letters, lowercasing only A-Z.

    Texts are never truncated. Null and empty texts produce no rows, and duplicate rows are not deduplicated.
    Other columns are ignored, regardless of their names.
    """
    tokens = docs.select(
        "doc_id",
        explode(words(whole_text(), f"{LETTER}{{{max(min_length, 1)},}}")).alias(
            "word"
        ),
    )
    return tokens.withColumn("word", ascii_lower(col("word")))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = RATIO,
    words_per_chunk: int = WORDS_PER_CHUNK,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and a count `n` of at least `min_count`.

    `n_near` is the number of qualifying words that differ by one code point insertion, deletion or substitution.
    The most frequent of them (ties broken by code point order) is the word's `form` if its count `form_n` is at
    least `ratio * n`; otherwise both are null. `root` is the end of the `form` chain and may be the word itself.

    Duplicate rows are counted. Null words and other columns are ignored, and empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variant, so the ratio must exceed 1"
        )
    word_counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize(word_counts.filter(col("n") >= min_count))
    symmetric_sql = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    top_neighbour = F.min(struct((-col("other_n")).alias("rank"), "other", "other_n"))
    form = when(top_neighbour["other_n"] >= ratio * col("n"), top_neighbour)
    neighbours = (
        find_similar_word_pairs(vocabulary, words_per_chunk)
        .selectExpr(symmetric_sql)
        .groupBy("word", "n")
    )
    forms = materialize(
        neighbours.agg(
            count("*").alias("n_near"),
            form["other"].alias("form"),
            form["other_n"].alias("form_n"),
        )
    )
    roots = traverse_ancestors(forms, "word", "form")
    return (
        vocabulary.join(forms.drop("n").join(roots, "word"), "word", "left")
        .withColumns(
            {"root": coalesce("top_id", "word"), "n_near": coalesce_zero("n_near")}
        )
        .select("word", "form", "root", "n", "n_near", "form_n")
    )


def find_similar_word_pairs(
    vocabulary: DataFrame, words_per_chunk: int = WORDS_PER_CHUNK
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, as `word`, `n`, `other` and `other_n`."""
    base_columns = "word", "n", "word AS rest"
    chunk_input = vocabulary.selectExpr(*base_columns, "bigint(length(word)) AS cell")
    # Compare each word with words of the same length (`extra` = 0) and words one character shorter (`extra` = 1).
    qgram_input = vocabulary.selectExpr(
        *base_columns, "explode(array(0, 1)) AS extra"
    ).filter("length(word) >= extra")
    qgram_input = qgram_input.withColumn("cell", expr("bigint(length(word) - extra)"))
    candidates, snapshots = [], []
    while True:
        chunks, qgrams = _explode_chunks(chunk_input), _explode_qgrams(qgram_input)
        cell_sizes = chunks.filter(length("rest") > 1).groupBy("cell").count()
        hot_keys = snapshot(
            cell_sizes.filter(col("count") > words_per_chunk).select("cell")
        )
        snapshots.append(hot_keys)
        cold_chunks = skew_join(
            chunks.drop("rest"), hot_keys.rows, ["cell"], "left_anti"
        )
        candidates.append(
            skew_join(
                qgrams.selectExpr("cell", "extra", "word AS other", "n AS other_n"),
                cold_chunks,
                ["cell"],
            )
        )
        if not hot_keys.count:
            break
        snapshots += [
            snapshot(skew_join(df, hot_keys.rows, ["cell"], "left_semi"))
            for df in (chunks, qgrams)
        ]
        chunk_input = snapshots[-2].rows
        qgram_input = snapshots[-1].rows
    word, other = col("word"), col("other")
    verified = stack(candidates).filter(
        ((col("extra") == 1) | (word < other)) & _one_edit_apart(word, other)
    )
    pairs = materialize(verified.select("word", "n", "other", "other_n").distinct())
    release(*snapshots)
    return pairs


def _explode_chunks(rows: DataFrame) -> DataFrame:
    """Emit a row for each of the first two q-character chunks of `rest`, where q is half its length, rounded down."""
    size = shiftright(length("rest"), 1)
    return _move_substring_to_cell_hash(
        rows.withColumn("slot", explode(lit([0, 1]))), col("slot") * size, size
    )


def _explode_qgrams(rows: DataFrame) -> DataFrame:
    """Emit each positional q-gram of `rest` once per chunk slot within the allowed shift of its position."""
    size = shiftright(length("rest") - col("extra"), 1)
    position = col("place")
    qgrams = rows.withColumn("size", size).withColumn(
        "place", explode(positions(length("rest") - size + 1))
    )
    shift = position - col("slot") * col("size")
    aligned_qgrams = qgrams.withColumn("slot", explode(lit([0, 1]))).filter(
        shift.between(0, col("extra"))
    )
    return _move_substring_to_cell_hash(aligned_qgrams, position, col("size")).drop(
        "place", "size"
    )


def _move_substring_to_cell_hash(
    rows: DataFrame, place: Column, size: Column
) -> DataFrame:
    """Remove a substring from `rest` and hash it into the `cell` join key. Hash collisions only add candidates."""
    cell_hash = xxhash64("cell", "slot", substring("rest", place + 1, size))
    return rows.withColumns(
        {"cell": cell_hash, "rest": overlay("rest", lit(""), place + 1, size)}
    ).drop("slot")


def _one_edit_apart(word: Column, other: Column) -> Column:
    """Check for edit distance 1. For long words, compare the suffixes after the first mismatch.

    The words must differ, and `other` must be the same length as `word` or one character longer.
    """
    char_matches = zip_with(
        split(word, ""), split(other, ""), lambda left, right: left.eqNullSafe(right)
    )
    suffix_length = length(other) - array_position(char_matches, False).cast("int")
    suffixes_match = F.right(word, suffix_length) == F.right(other, suffix_length)
    return when(octet_length(word) > LONG_WORD_LENGTH, suffixes_match).otherwise(
        levenshtein(word, other, 1) == 1
    )
