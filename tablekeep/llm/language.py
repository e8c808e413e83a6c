"""Word-based language identification with character n-gram backoff (Jauhiainen et al., "HeLI", 2016).

The cost of an in-vocabulary word is its negative log frequency in each language. An out-of-vocabulary word uses the
mean cost of its known n-grams at the longest length with a match. The language with the lowest total is predicted.

Even noise has a lowest-cost language, so the score also measures goodness of fit: the text's mean cost per word must
not be far above the expected cost for the predicted language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit, pmod, xxhash64

from tablekeep.llm import ragged
from tablekeep.llm.documents import whole_text
from tablekeep.llm.tasks import (
    Columns,
    map_partitions,
    temp_column_name,
    with_arrow_columns,
)
from tablekeep.sources.scratch import short_lived

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_NGRAM_LENGTH = 4
# Sentinel `length` that distinguishes whole-word features from n-grams.
WHOLE_WORD = 0
ROWS_PER_LANGUAGE = 2_000
# Size limits for the broadcast model. Each (language, feature) pair counts as one feature and takes about 25 bytes.
MAX_LANGUAGES = 1_000
MAX_FEATURES = 10_000_000
# A feature unseen in a language is treated as this many times rarer than the rarest feature in the model.
UNSEEN_FACTOR = 10
MIN_SCORE = 0.4
# The mean word cost may exceed a language's expected cost without penalty by this fraction of the gap to the
# unseen cost, or by this many standard errors, whichever is larger.
MIN_FIT_RATIO = 0.5
FIT_STANDARD_ERRORS = 3


@dataclass(frozen=True)
class CostTable:
    """Sparse costs for the `features` of one length. `offsets` delimits each feature's `languages` and `costs`."""

    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    costs: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Cost tables for whole words and each n-gram length, with a fallback cost for unseen features.

    `usual_costs` and `spreads` are the per-language mean and standard deviation of the word cost on unseen text.
    """

    languages: list[str]
    tables: list[CostTable]
    unseen_cost: float
    usual_costs: np.ndarray
    spreads: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        vocabulary, word_ids, offsets = _tokenize_words(texts)
        word_costs, in_vocabulary = self._look_up(vocabulary, WHOLE_WORD)
        costs, known = self._backed_off(vocabulary, word_costs.copy(), in_vocabulary)
        totals = np.array(
            [
                ragged.reduce_lists(np.add, row[word_ids], offsets, np.float64)
                for row in costs
            ]
        )
        known_counts = ragged.reduce_lists(np.add, known[word_ids], offsets)
        best_ids = totals.argmin(axis=0)
        word_counts = np.maximum(np.diff(offsets), 1)
        best_costs = ragged.reduce_lists(
            np.add,
            word_costs[best_ids.repeat(np.diff(offsets)), word_ids],
            offsets,
            np.float64,
        )
        # Words are not independent, so confidence grows only with the square root of the word count.
        odds = np.exp(
            (totals.min(axis=0) - totals) / np.sqrt(np.maximum(known_counts, 1))
        )
        scores = (
            known_counts
            / word_counts
            / odds.sum(axis=0)
            * self._fit(best_ids, best_costs / word_counts, word_counts)
        )
        has_letter = pc.match_substring_regex(texts, LETTER)
        predictions = pa.array(self.languages).take(best_ids)
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, scores, 0.0
        )

    def _look_up(
        self, features: pa.Array, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the language-by-feature cost matrix and a mask of the features found in any language."""
        table = self.tables[length]
        feature_ids = pc.index_in(features, table.features).fill_null(-1).to_numpy()
        counts = (table.offsets[feature_ids + 1] - table.offsets[feature_ids]) * (
            feature_ids >= 0
        )
        entries = ragged.concat_ranges(table.offsets[feature_ids], counts)
        costs = np.full(
            (len(self.languages), len(features)), self.unseen_cost, np.float32
        )
        costs[table.languages[entries], np.arange(len(features)).repeat(counts)] = (
            table.costs[entries]
        )
        return costs, feature_ids >= 0

    def _backed_off(
        self, words: pa.Array, costs: np.ndarray, known: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Back off to n-gram costs for out-of-vocabulary words, marking words with any matching n-gram as known."""
        for length in range(MAX_NGRAM_LENGTH, 0, -1):
            unseen = np.flatnonzero(~known)
            ngrams, offsets = _char_ngrams(words.take(unseen), length)
            ngram_costs, found = self._look_up(ngrams, length)
            hits = ragged.reduce_lists(np.add, found, offsets)
            sums = ragged.reduce_lists(
                np.add, (ngram_costs * found).T, offsets, np.float64
            )
            costs[:, unseen], known[unseen] = sums.T / np.maximum(hits, 1), hits > 0
        return costs, known

    def _fit(
        self, lang_ids: np.ndarray, mean_costs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return goodness of fit: 1 within the length-dependent tolerance, falling quadratically to 0 at `unseen_cost`."""
        expected = self.usual_costs[lang_ids]
        error_margin = (
            FIT_STANDARD_ERRORS * self.spreads[lang_ids] / np.sqrt(word_counts)
        )
        decay_range = (
            self.unseen_cost
            - expected
            - np.maximum(MIN_FIT_RATIO * (self.unseen_cost - expected), error_margin)
        )
        return (
            np.divide(
                self.unseen_cost - mean_costs,
                decay_range,
                np.ones(len(decay_range)),
                where=decay_range > 1e-6,
            ).clip(0, 1)
            ** 2
        )


def train_language_model(
    labelled: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    max_features: int = MAX_FEATURES,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows with a null `lang` or no letters.

    Languages with more than `rows_per_language` rows are hash-sampled down to about that many, and texts are
    deduplicated. Features are never pruned: raises `ValueError` if the sample has more than `max_features`.
    If the `lang` column is missing, returns a model with no languages.
    """
    lang = col("lang") if "lang" in labelled.columns else lit(None)
    examples = labelled.select(
        "doc_id", lang.cast("string").alias("lang"), whole_text().alias("text")
    )
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
    lang_counts = (
        examples.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel([], [], 0.0, np.zeros(0), np.zeros(0))
    languages = [lang for lang, _ in lang_counts]
    fractions = [rows_per_language / count for _, count in lang_counts]
    encoded = examples.withColumn(
        "lang", (array_position(lit(languages), col("lang")) - 1).cast("int")
    )
    sampled = encoded.filter(
        pmod(xxhash64("doc_id", "text"), lit(2**40)) / 2**40
        < lit(fractions)[col("lang")]
    )
    with short_lived(
        _feature_counts(sampled.select("lang", "text").distinct())
    ) as counts:
        if counts.count > max_features:
            raise ValueError(
                f"the sample has {counts.count} features; lower rows_per_language or raise max_features"
            )
        return _build_model(languages, counts.rows.toArrow())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` columns, computed from the text only.

    The score is the product of the predicted language's probability, the fraction of words with any known feature,
    and the goodness of fit. Noise, unknown scripts and languages absent from training therefore score near 0.
    Ties are broken by most labelled rows, then by language name. Null texts and texts without letters get `und`
    with score 0, as do all texts if the model has no languages.
    Texts are never truncated, duplicate rows get identical results, and empty input gives empty output.
    Other columns are preserved, including nulls, unless their names collide with an output column.
    """
    return _with_predictions(docs, model, "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unmodified rows that score at least `min_score` for one of the model's languages.

    Null texts and texts without letters are always dropped. A model with no languages keeps all other rows.
    """
    if not model.languages:
        return docs.filter(whole_text().rlike(LETTER))
    lang_col = temp_column_name()
    score_col = temp_column_name()
    accepted = (col(lang_col) != UNDETERMINED) & (col(score_col) >= min_score)
    return (
        _with_predictions(docs, model, lang_col, score_col)
        .filter(accepted)
        .drop(lang_col, score_col)
    )


def _with_predictions(
    docs: DataFrame, model: LanguageModel, lang_col: str, score_col: str
) -> DataFrame:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        docs,
        lambda text: model_bc.value.predict(text),
        f"{lang_col} string, {score_col} double",
        whole_text(),
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase runs of letters. Return the vocabulary, word ids and per-text offsets."""
    chunks, offsets = ragged.split_words(texts)
    chunks, chunk_ids = ragged.distinct(chunks)
    words, word_offsets = ragged.split_words(
        pc.replace_substring_regex(pc.utf8_lower(chunks), r"[^\p{L}\p{M}]+", " ")
    )
    vocabulary, word_ids = ragged.distinct(words)
    per_chunk = ragged.to_lists(word_ids, word_offsets).take(chunk_ids)
    return (
        vocabulary,
        per_chunk.values.to_numpy(),
        per_chunk.offsets.to_numpy()[offsets],
    )


def _char_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Pad each word with a space on both sides and return the character n-grams with per-word offsets."""
    padding, separator = (pa.scalar(text, words.type) for text in (" ", ""))
    data, offsets = ragged.utf8_bytes(
        pc.binary_join_element_wise(padding, words, padding, separator)
    )
    char_offsets = ragged.run_offsets(data & 0xC0 != 0x80)
    offsets = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = ragged.concat_ranges(offsets[:-1], counts)
    sizes = char_offsets[starts + length] - char_offsets[starts]
    ngrams = ragged.to_strings(
        data[ragged.concat_ranges(char_offsets[starts], sizes)],
        ragged.lengths_to_offsets(sizes),
    )
    return ngrams, ragged.lengths_to_offsets(counts)


def _feature_counts(examples: DataFrame) -> DataFrame:
    """Count words and n-grams per language, returning `lang`, `length`, `feature` and `count`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vocabulary, word_ids, offsets = _tokenize_words(batch["text"])
            lang_ids = np.repeat(
                batch["lang"].to_numpy().astype(np.int64), np.diff(offsets)
            )
            pairs, counts = np.unique(lang_ids << 32 | word_ids, return_counts=True)
            yield pairs >> 32, vocabulary.take(pairs & 0xFFFFFFFF), counts

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch["lang"], pa.repeat(WHOLE_WORD, len(batch)), batch[
                "word"
            ], batch["count"]
            for length in range(1, MAX_NGRAM_LENGTH + 1):
                ngrams, offsets = _char_ngrams(batch["word"], length)
                rows = pa.table(
                    batch.drop_columns("word")
                    .take(ragged.parent_indices(offsets))
                    .append_column("gram", ngrams)
                )
                summed = rows.group_by(["lang", "gram"], use_threads=False).aggregate(
                    [("count", "sum")]
                )
                lang, ngram, count = (
                    summed[name].combine_chunks()
                    for name in ("lang", "gram", "count_sum")
                )
                yield lang, pa.repeat(length, len(ngram)), ngram, count

    total = F.sum("count").alias("count")
    words = map_partitions(
        examples, count_words, "lang int, word string, count bigint"
    ).groupBy("lang", "word")
    features = map_partitions(
        words.agg(total),
        count_features,
        "lang int, length int, feature string, count bigint",
    )
    return (
        features.filter("feature != ' '")
        .groupBy("lang", "length", "feature")
        .agg(total)
    )


def _build_model(languages: list[str], feature_counts: pa.Table) -> LanguageModel:
    tables, counts_by_length = [], []
    for length in range(MAX_NGRAM_LENGTH + 1):
        rows = feature_counts.filter(pc.equal(feature_counts["length"], length))
        features, feature_ids = ragged.distinct(
            rows["feature"].combine_chunks().cast(pa.large_string())
        )
        lang_ids, counts = (
            rows[name].to_numpy()[np.argsort(feature_ids, kind="stable")]
            for name in ("lang", "count")
        )
        totals = np.bincount(lang_ids, counts, len(languages))[lang_ids]
        costs = np.log(totals / counts).astype(np.float32)
        tables.append(
            CostTable(
                features,
                ragged.lengths_to_offsets(np.bincount(feature_ids)),
                lang_ids.astype(np.int16),
                costs,
            )
        )
        counts_by_length.append((lang_ids, counts, totals))
    unseen_cost = float(
        max(table.costs.max(initial=0) for table in tables)
        + np.float32(math.log(UNSEEN_FACTOR))
    )
    # Estimate word costs on unseen text using leave-one-out counts.
    lang_ids, counts, totals = counts_by_length[WHOLE_WORD]
    held_out_costs = np.where(
        counts > 1, np.log(totals / np.maximum(counts - 1, 1)), unseen_cost
    )
    mean_costs = np.bincount(lang_ids, held_out_costs * counts / totals, len(languages))
    variance = np.bincount(
        lang_ids,
        (held_out_costs - mean_costs[lang_ids]) ** 2 * counts / totals,
        len(languages),
    )
    return LanguageModel(languages, tables, unseen_cost, mean_costs, np.sqrt(variance))
