"""Tests for grouping spelling variants. The data is synthetic, and the misspellings are intentional."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tablekeep.llm import spelling
from tablekeep.llm.spelling import (
    group_spellings,
    extract_words,
    find_similar_word_pairs,
)
from tablekeep.sources.literals import literal_rows
from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    documents,
    edge_case_rows,
    uses_python_execution,
)


def runs_of(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text))


def expected_spelling_groups(occurrences, min_length: int = 7) -> list[tuple]:
    """Compute spelling groups by brute force, enumerating every single-character edit of each word."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= 2
    }
    letters = ["", *set("".join(counts))]
    neighbors = {}
    corrections = {}
    for word, n in counts.items():
        edits = {
            word[:i] + char + word[i + skip :]
            for i in range(len(word) + 1)
            for skip in (0, 1)
            for char in letters
        }
        neighbors[word] = sorted(
            (edits - {word}) & counts.keys(), key=lambda other: (-counts[other], other)
        )
        if neighbors[word] and counts[neighbors[word][0]] >= 10 * n:
            corrections[word] = neighbors[word][0]

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def make_words_df(spark, occurrences):
    return literal_rows(spark, [(word,) for word in occurrences], "word string")


def test_corrections_ties_chains_and_thresholds_match_hand_computed_values(spark):
    counts = {
        "separate": 200,
        "seperate": 20,
        "seperat": 2,
        "sepparate": 21,
        "separat": 1,
        "eparat": 9,
        None: 3,
    }
    counts |= {"élégant": 30, "zlégant": 30, "alégant": 3, "sepaarte": 2}
    assert to_multiset(
        group_spellings(make_words_df(spark, Counter(counts).elements()))
    ) == to_multiset(
        [
            ("separate", None, "separate", 200, 2, None),
            ("seperate", "separate", "separate", 20, 2, 200),
            ("seperat", "seperate", "separate", 2, 1, 20),
            ("sepparate", None, "sepparate", 21, 1, None),
            ("sepaarte", None, "sepaarte", 2, 0, None),
            ("élégant", None, "élégant", 30, 2, None),
            ("zlégant", None, "zlégant", 30, 2, None),
            ("alégant", "zlégant", "zlégant", 3, 2, 30),
        ]
    )


@pytest.mark.parametrize("words_per_chunk", [2, 10_000])
def test_dense_vocabulary_matches_brute_force_regardless_of_chunk_size(
    spark, words_per_chunk
):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("aé𝒳", [5, 3, 1], k=rng.randrange(13)))
        for _ in range(1_500)
    ]
    occurrences = [word for word in words for _ in range(rng.choice([1, 2, 2, 25]))]
    groups_df = group_spellings(
        make_words_df(spark, occurrences), min_length=0, words_per_chunk=words_per_chunk
    )
    assert to_multiset(groups_df) == to_multiset(
        expected_spelling_groups(occurrences, min_length=0)
    )


def test_shared_prefix_does_not_generate_all_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_stack = spelling.stack
    monkeypatch.setattr(
        spelling,
        "stack",
        lambda dfs: candidate_counts.append(original_stack(dfs).count())
        or original_stack(dfs),
    )
    vocabulary = [
        ("common" + "".join(suffix), 2) for suffix in product("abcd", repeat=6)
    ]
    assert (
        find_similar_word_pairs(
            literal_rows(spark, vocabulary, "word string, n bigint"), 16
        ).count()
        == 4**6 * 18 // 2
    )
    # Each word is assigned to five cells of at most 16 words, rather than one cell of 4,096.
    assert candidate_counts[0] <= 5 * 16 * len(vocabulary)


def test_edit_distance_is_verified_over_full_length_of_long_words(spark):
    word = "".join(random.Random(2).choices("abcé", k=100_000))
    neighbors = [word[1:], word + "x", word[:70_000] + "x" + word[70_001:]]
    non_neighbors = [word[:-2] + "yy", word[:60_000] + "z" + word[60_000:-1] + "z"]
    groups_df = group_spellings(
        make_words_df(spark, [word] * 20 + (neighbors + non_neighbors) * 2)
    )
    expected = [
        (word, word, 3),
        *((other, word, 1) for other in neighbors),
        *((other, other, 0) for other in non_neighbors),
    ]
    assert to_multiset(groups_df.select("word", "root", "n_near")) == to_multiset(
        expected
    )


def test_handles_edge_case_documents_and_column_name_collisions(spark):
    rows = [
        *edge_case_rows(),
        (
            70,
            "ÉLÉPHANT Éléphant éléphant×éléphant, SPELLING;spelling9spellingĀspelling",
        ),
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["word", "n", "rest", "form"], lit(None).cast("int"))
    )
    groups_df = group_spellings(
        extract_words(docs_df).withColumns(
            dict.fromkeys(["n", "cell", "count"], lit("x"))
        )
    )
    assert not uses_python_execution(groups_df)
    assert to_multiset(groups_df) == to_multiset(
        expected_spelling_groups(word for _, text in rows for word in runs_of(text))
    )


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []
