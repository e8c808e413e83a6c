import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, transform

from tablekeep.llm import queries, substrings
from tablekeep.llm.substrings import remove_repeats
from tests.llm.corpus import (
    assert_preserves_other_columns,
    to_multiset,
    document_order,
    documents,
    edge_case_rows,
    generate_text,
    sha256,
    read_table_rows,
    split_words,
    write_tables,
)


def expected_deduplicated_words(rows, window: int) -> dict:
    """Scan the corpus in order and return each row's words after removing previously seen windows."""
    seen, retained_words = set(), {}
    for row in sorted(set(rows), key=document_order):
        words, removed_positions = split_words(row[1]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words[row] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return retained_words


def expected_report(rows) -> list[tuple]:
    retained_words = expected_deduplicated_words(rows, 20)
    return [
        (
            row[0],
            n := len(split_words(row[1])),
            n - len(retained_words[row]),
            sha256(" ".join(retained_words[row])),
        )
        for row in rows
    ]


def test_sample_matches_brute_force(spark, larger_sample):
    assert to_multiset(queries.substring_dedup(spark, larger_sample)) == to_multiset(
        expected_report(read_table_rows(larger_sample))
    )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "only null"]
)
def test_edge_case_documents_match_brute_force(spark, tmp_path, rows):
    assert to_multiset(
        queries.substring_dedup(spark, write_tables(spark, tmp_path, rows))
    ) == to_multiset(expected_report(rows))


@pytest.mark.parametrize("window", [1, 3, 9, 20])
def test_two_word_vocabulary_and_periodic_texts_match_brute_force(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 4096)
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(900)
    ]
    rows += [
        (900 + period, " ".join(list("vwxyz")[:period] * 40)) for period in range(1, 6)
    ]
    actual = {
        row.doc_id: split_words(row.text)
        for row in remove_repeats(documents(spark, rows, 5), window).collect()
    }
    assert actual == {
        doc_id: words
        for (doc_id, _), words in expected_deduplicated_words(rows, window).items()
    }


@pytest.mark.parametrize(
    "partitions", [1, 40], ids=["noticed by the sender", "noticed by the bucket"]
)
def test_bucket_sizes_stay_bounded_when_sampling_misses_a_hot_phrase(
    spark, monkeypatch, partitions
):
    bucket_sizes = []
    original_map_partitions = substrings.map_partitions

    def record_sizes_and_map(df, func, schema):
        if "labels" in df.columns:
            bucket_sizes.append(
                [size for _, size in df.groupBy("bucket").sum("size").collect()]
            )
        return original_map_partitions(df, func, schema)

    monkeypatch.setattr(substrings, "BUCKET_BYTES", 8192)
    monkeypatch.setattr(
        substrings, "_common_phrases", lambda *_: pa.array([], pa.uint64())
    )
    monkeypatch.setattr(substrings, "map_partitions", record_sizes_and_map)
    rng = random.Random(1)
    hot_phrase = "as was said before on this very page of ours"
    rows = [
        (n, " ".join(f"{hot_phrase} {rng.randrange(150)}" for _ in range(40)))
        for n in range(120)
    ]
    actual = {
        row.doc_id: split_words(row.text)
        for row in remove_repeats(documents(spark, rows, partitions)).collect()
    }
    assert actual == {
        doc_id: words
        for (doc_id, _), words in expected_deduplicated_words(rows, 20).items()
    }
    assert (
        max(bucket_sizes[1])
        < substrings.BUCKET_CAPACITY_FACTOR * 8192
        < max(bucket_sizes[0]) / 4
    )


def test_detects_repeated_windows_across_chunk_boundaries_in_long_text(spark):
    words = split_words(generate_text(7, 140_000))
    boundary = substrings.BATCH_BYTES // 8
    rows = [
        (1, " ".join(words[boundary - 19 : boundary + 1])),
        (2, " ".join(words)),
        (3, " ".join(words[2 * boundary - 40 :])),
    ]
    result_df = remove_repeats(documents(spark, rows)).select(
        "doc_id", "n_removed", "removed_spans.start"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 0, []), (2, 20, [boundary - 19]), (3, len(words) - 2 * boundary + 40, [0])]
    )


def test_keeps_only_first_occurrence_of_common_passage(spark):
    passage = generate_text(0, 60)
    rows = [
        (doc_id, f"head{doc_id} {passage} tail{doc_id}" if doc_id % 3 else passage)
        for doc_id in range(5, 3000)
    ]
    removed_counts = dict(
        remove_repeats(documents(spark, rows, 7))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert removed_counts == {doc_id: 60 * (doc_id > 5) for doc_id, _ in rows}


def test_preserves_remaining_whitespace_and_merges_removed_spans(spark):
    rows = [
        (1, " a  b\tc d\n"),
        (2, "\nx\t a b\n\nc d  y\r\nb c d"),
        (3, "a b c"),
        (4, None),
    ]
    spans = transform("removed_spans", lambda span: array(span["start"], span["stop"]))
    assert to_multiset(
        remove_repeats(documents(spark, rows), 3).select("doc_id", "text", spans)
    ) == to_multiset(
        [
            (1, " a  b\tc d\n", []),
            (2, "\nx\t y\r\n", [[1, 5], [6, 9]]),
            (3, "", [[0, 3]]),
            (4, None, []),
        ]
    )


def test_preserves_other_columns(spark):
    assert_preserves_other_columns(
        spark, remove_repeats, ["n_words", "n_removed", "removed_spans"]
    )
