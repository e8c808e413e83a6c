"""Score document quality with boosted trees trained on text statistics."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tablekeep.llm import ragged
from tablekeep.llm.boosting import BoostingParams, Forest
from tablekeep.llm.documents import whole_text
from tablekeep.llm.tasks import Columns, with_arrow_columns

MAX_TRAINING_ROWS = 50_000
SHORT_WORD_CHARS = 3
SENTENCE_MARKS = ".,;:?'\"()-。，、"
CHAR_CLASS_FEATURES = (
    "lower_share",
    "upper_share",
    "digit_share",
    "space_share",
    "sentence_mark_share",
    "symbol_share",
)
STATISTICS = (
    "chars",
    *CHAR_CLASS_FEATURES,
    "doubled_char_share",
    "words",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "mean_word_chars",
    "longest_word_chars",
    "short_word_share",
    "lines",
    "distinct_line_share",
    "top_line_share",
    "doubled_line_share",
    "mean_line_chars",
    "longest_line_chars",
    "finished_line_share",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier for `labels.quality` (0 or 1) on the text of up to `max_rows` documents, sampled by id hash.

    Null ids and labels are ignored, multiple labels for an id are averaged, and documents are deduplicated.
    If there are no labelled documents, the model scores every text 0.5.
    """
    sample_key = xxhash64("doc_id")
    valid_labels = labels.select("doc_id", "quality").filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    examples = docs.select("doc_id", "text").join(
        broadcast(matched_labels.orderBy(sample_key).limit(max_rows)), "doc_id"
    )
    featurized = with_statistics(examples).drop("text").distinct()
    sample = featurized.orderBy(sample_key, "statistics").limit(max_rows).toArrow()
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return Forest.fit(features, sample["label"].to_numpy(), params)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add `score`, the probability of label 1, computed from the text only. Null texts are treated as empty.

    Texts are never truncated, duplicate rows get identical results, and empty input gives empty output.
    Other columns are preserved, including nulls, unless their names collide with an output column.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [model.predict(text_statistics(texts))],
        "score double",
        whole_text(),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add `statistics`, an array of the features listed in `STATISTICS`. All are 0 for a null or empty text."""

    def extract_features(texts: pa.Array) -> Columns:
        return [
            ragged.to_lists(
                text_statistics(texts).ravel(),
                np.arange(len(texts) + 1) * len(STATISTICS),
            )
        ]

    return with_arrow_columns(
        docs, extract_features, "statistics array<float>", whole_text()
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` features per text. Texts must be non-null."""
    code_points, offsets = ragged.code_points(texts)
    char_classes = _char_class_lookup()[code_points]
    words, word_offsets = ragged.split_words(texts)
    lines, line_offsets = ragged.from_lists(pc.split_pattern(texts, "\n"))
    lines = pc.ascii_trim_whitespace(lines)
    non_empty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(non_empty)
    line_offsets = ragged.lengths_to_offsets(non_empty)[line_offsets]
    ends_with_punctuation = pc.is_in(
        pc.utf8_slice_codeunits(lines, -1), pa.array(list(SENTENCE_MARKS))
    )
    columns = [
        np.diff(offsets),
        *(
            _mean(char_classes == char_class, offsets)
            for char_class in range(len(CHAR_CLASS_FEATURES))
        ),
        _adjacent_repeat_ratio(code_points, offsets),
        *_unit_statistics(words, word_offsets),
        _mean(pc.utf8_length(words).to_numpy() <= SHORT_WORD_CHARS, word_offsets),
        *_unit_statistics(lines, line_offsets),
        _mean(ends_with_punctuation.to_numpy(zero_copy_only=False), line_offsets),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


@cache
def _char_class_lookup() -> np.ndarray:
    """Map each code point to its index in `CHAR_CLASS_FEATURES`. Uncased letters count as lowercase."""
    lower, upper, digit, space, sentence_mark, symbol = range(len(CHAR_CLASS_FEATURES))
    by_category = {"L": lower, "M": lower, "N": digit, "Z": space}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    lookup = np.fromiter(
        (
            upper if name == "Lu" else by_category.get(name[0], symbol)
            for name in categories
        ),
        np.uint8,
    )
    lookup[list(b"\t\n\v\f\r")] = space
    lookup[list(map(ord, SENTENCE_MARKS))] = sentence_mark
    return lookup


def _mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return ragged.reduce_lists(np.add, values, offsets, np.int32) / np.maximum(
        np.diff(offsets), 1
    )


def _adjacent_repeat_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of values in each list that equal the previous value."""
    is_repeat = np.append(~ragged.run_starts(values), False)
    is_repeat[offsets] = False
    return _mean(is_repeat[:-1], offsets)


def _unit_statistics(units: pa.Array, offsets: np.ndarray) -> list[np.ndarray]:
    """Compute the count, repetition ratios, and mean and maximum length of each text's words or lines."""
    counts = np.diff(offsets)
    unit_ids = ragged.distinct(units)[1]
    lengths = pc.utf8_length(units).to_numpy()
    unique_keys, frequencies = np.unique(
        ragged.parent_indices(offsets) << 32 | unit_ids, return_counts=True
    )
    unique_offsets = np.searchsorted(unique_keys, np.arange(len(offsets)) << 32)
    return [
        counts,
        np.diff(unique_offsets) / np.maximum(counts, 1),
        ragged.reduce_lists(np.maximum, frequencies, unique_offsets)
        / np.maximum(counts, 1),
        _adjacent_repeat_ratio(unit_ids, offsets),
        _mean(lengths, offsets),
        ragged.reduce_lists(np.maximum, lengths, offsets),
    ]
