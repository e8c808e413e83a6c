import random
from functools import cache
from itertools import accumulate
from os.path import commonprefix

from pyspark.sql.functions import col, expr, transform

from tablekeep.llm.fingerprints import (
    MODULI,
    SPANS,
    with_common_extensions,
    with_fingerprint,
    with_fingerprint_similarity,
    with_text_similarity,
    with_span_equality,
)
from tablekeep.sources.literals import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
)


def width(length: int) -> int:
    return next(2**power for power in range(40) if SPANS * 2**power >= length)


@cache
def fingerprint(text: str | None) -> str:
    """Compute the reference fingerprint by evaluating each polynomial hash term by term."""
    text, prefix_hashes = text or "", []
    for prime, base in MODULI:
        powers = accumulate(
            text,
            lambda power, _, base=base, prime=prime: power * base % prime,
            initial=1,
        )
        terms = (
            (ord(char) + 1) * power for char, power in zip(text, powers, strict=False)
        )
        prefix_hashes.append([total % prime for total in accumulate(terms, initial=0)])
    (prime, base), primary_hashes = MODULI[0], prefix_hashes[0]
    offsets = [min(step * width(len(text)), len(text)) for step in range(1, SPANS + 1)]
    suffix_hashes = [
        (primary_hashes[-1 - offset] - primary_hashes[-1])
        * pow(base, -len(text), prime)
        % prime
        for offset in offsets
    ]
    fields = [
        len(text),
        *(hashes[-1] for hashes in prefix_hashes),
        *(primary_hashes[offset] for offset in offsets),
        *suffix_hashes,
    ]
    return "".join(f"{field:08x}" for field in fields)


def likeness(left: str, right: str) -> float:
    """Compute the reference similarity from raw spans, trying every split between start- and end-aligned matching."""
    min_length, max_length = sorted((len(left), len(right)))
    span_width = width(max_length)

    def count_matched_chars(a: str, b: str, limit: int) -> int:
        starts = (
            i
            for i in range(0, min_length, span_width)
            if min(i + span_width, min_length) <= limit
        )
        return sum(
            len(a[i : i + span_width])
            for i in starts
            if a[i : i + span_width] == b[i : i + span_width]
        )

    split_points = [*range(0, min_length, span_width), min_length]
    reversed_texts = (left[::-1], right[::-1])
    max_matched = max(
        count_matched_chars(left, right, split)
        + count_matched_chars(*reversed_texts, min_length - split)
        for split in split_points
    )
    return max_matched / max_length if max_length else 1.0


def test_fingerprints_match_reference_polynomial_hashes(spark):
    rows = edge_case_rows()
    result_df = with_fingerprint(documents(spark, rows)).select("doc_id", "fingerprint")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, fingerprint(text)) for doc_id, text in rows
    )


def test_similarity_is_matching_span_fraction_and_requires_only_fingerprints(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 900,
        long_text,
        long_text[:70_001] + "🙂" + long_text[70_500:],
    ]
    pairs = [
        (pair_id, left, right)
        for pair_id, (left, right) in enumerate((a, b) for a in texts for b in texts)
    ]
    result_df = with_text_similarity(
        literal_rows(spark, pairs, "pair int, text string, draft string"),
        {"old": "draft"},
    )
    fingerprints_equal = col("fingerprint") == col("old_fingerprint")
    expected = [
        (pair_id, likeness(left or "", right or ""), (left or "") == (right or ""))
        for pair_id, left, right in pairs
    ]
    assert to_multiset(
        result_df.select("pair", "near_old", fingerprints_equal)
    ) == to_multiset(expected)
    assert to_multiset(result_df["pair", "common_old"]) == to_multiset(
        (pair_id, len(commonprefix([a or "", b or ""]))) for pair_id, a, b in pairs
    )
    fingerprints_df = literal_rows(
        spark,
        result_df["pair", "fingerprint", "old_fingerprint"].collect(),
        "n int, a string, b string",
    )
    assert to_multiset(
        with_fingerprint_similarity(fingerprints_df, "a", "b")["n", "likeness"]
    ) == to_multiset(row[:2] for row in expected)


def test_similarity_is_high_for_small_edits_and_zero_for_unrelated_text(spark):
    text = generate_text(1, 2_000)
    drafts = [
        f"#{text[1:-1]}#",
        f"New start. {text}",
        f"{text[:5_000]}inserted{text[5_000:-1]}#",
        generate_text(2, 2_000),
    ]
    df = literal_rows(
        spark, [(text, draft) for draft in drafts], "text string, draft string"
    )
    *edited_scores, unrelated_score = (
        row.near_old for row in with_text_similarity(df, {"old": "draft"}).collect()
    )
    assert all(0.85 < score < 1 for score in edited_scores)
    assert unrelated_score == 0


def test_common_extensions_and_span_equality_match_string_slicing(spark):
    rng = random.Random(2)
    text = "".join(rng.choices("aé", [30, 1], k=40_000))
    other_text = text[20_000:] + "漢" + text[:20_000]
    valid_spans = [
        (rng.randrange(39_000), rng.randrange(39_000), rng.randrange(40))
        for _ in range(300)
    ]
    valid_spans += [(20_000, 0, 20_000), (0, 20_001, 20_000), (40_000, 40_001, 0)]
    invalid_spans = [(-1, 0, 1), (0, 40_002, 0), (None, 0, 0), (39_999, 20_000, 2)]
    ddl = "text string, other string, asked array<struct<here: int, there: int, length: int>>"
    df = literal_rows(
        spark,
        [(text, other_text, valid_spans + invalid_spans), (None, None, None)],
        ddl,
    )
    start_offsets = transform("asked", lambda span: span.dropFields("length"))
    populated_row, null_row = with_span_equality(
        with_common_extensions(df, "other", start_offsets), "other", col("asked")
    ).collect()
    assert (
        populated_row.common_extensions
        == [len(commonprefix([text[a:], other_text[b:]])) for a, b, _ in valid_spans]
        + [0] * 4
    )
    assert (
        populated_row.spans_equal
        == [text[a : a + n] == other_text[b : b + n] for a, b, n in valid_spans]
        + [False] * 4
    )
    assert (null_row.common_extensions, null_row.spans_equal) == ([], [])


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_preserves_other_columns(spark):
    assert_preserves_other_columns(spark, with_fingerprint, ["fingerprint"])


def test_span_queries_handle_empty_input_and_conflicting_columns(spark):
    def apply_span_queries(df):
        extensions_df = with_common_extensions(df, "text", expr("array(struct(0, 1))"))
        return with_span_equality(extensions_df, "text", expr("array(struct(0, 0, 2))"))

    assert apply_span_queries(documents(spark, [])).collect() == []
    assert_preserves_other_columns(
        spark, apply_span_queries, ["common_extensions", "spans_equal"]
    )
