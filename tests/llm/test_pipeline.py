import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablekeep.llm.documents import read_table, tokenizer_file
from tablekeep.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    assert_preserves_other_columns,
    to_multiset,
    edge_case_rows,
    generate_text,
    write_tables,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    long_text = generate_text(1, 3000)
    passage = generate_text(2, 55)
    question = generate_text(3, 14)
    tail = f"Tail {generate_text(6, 200)}"
    clean_docs = {
        1: long_text,
        4: f"{generate_text(4, 200)}\n\n{passage}",
        9: f"  {generate_text(9, 100)}\n",
    }
    dirty_docs = {
        2: long_text,
        3: f"{long_text} one more line",
        5: f"Head\n{passage} {tail}",
        6: f"{generate_text(7, 100)} {question}?",
        7: "1234 !!!",
        8: None,
        10: passage,
    }
    rows = [
        (doc_id, text, None if doc_id == 9 else "xx")
        for doc_id, text in (clean_docs | dirty_docs).items()
    ]
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, [(1, question)])
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    expected = [
        (
            doc_id,
            len(text),
            ids := reference_tokenizer.encode(text).ids,
            len(ids),
            reference_tokenizer.decode(ids),
        )
        for doc_id, text in (clean_docs | {5: f"Head\n{tail}"}).items()
    ]
    assert to_multiset(
        result_df.select("doc_id", "n_chars", "token_ids", "n_tokens", "decoded_text")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [0, 1, 2, 3, 5, None]),
        ("simhash_near_dedup", [1, 2, 3, 50, None, None]),
        ("substring_dedup", [None]),
        ("benchmark_decontamination", [50, 50, None]),
        ("bpe_encode_decode", []),
    ],
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, name, dropped):
    input_dir = write_tables(
        spark,
        tmp_path,
        [(*row, "xx") for row in edge_case_rows()],
        [(1, generate_text(1, 60)), (2, None)],
    )
    docs_df = read_table(spark, input_dir, "documents")
    result_df = STAGES[name](spark, docs_df, input_dir)
    assert to_multiset(result_df.select("doc_id")) + to_multiset(
        (doc_id,) for doc_id in dropped
    ) == to_multiset(docs_df.select("doc_id"))
    assert name == "bpe_encode_decode" or result_df.dtypes == docs_df.dtypes
    assert (
        STAGES[name](spark, docs_df.filter("doc_id = 999"), input_dir).collect() == []
    )


@pytest.mark.parametrize("name", ["substring_dedup", "benchmark_decontamination"])
def test_preserves_other_columns(spark, sample, name):
    assert_preserves_other_columns(
        spark, lambda df: STAGES[name](spark, df, sample), []
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_preserves_columns_that_conflict_with_operator_outputs(spark, tmp_path, name):
    input_dir = write_tables(
        spark,
        tmp_path,
        [(doc_id, generate_text(doc_id, 40), "xx") for doc_id in range(3)],
    )
    conflicting_columns = [
        "score",
        "lang_pred",
        "component_id",
        "n_words",
        "n_removed",
        "removed_spans",
        "n_hit",
        "row",
    ]
    docs_df = read_table(spark, input_dir, "documents").selectExpr(
        "*", *(f"'mine' AS {column}" for column in conflicting_columns)
    )
    assert to_multiset(STAGES[name](spark, docs_df, input_dir)) == to_multiset(docs_df)


def test_language_id_drops_unlabelled_noise_and_handles_missing_lang_column(
    spark, tmp_path
):
    noise_row = (99, "qwpo zxmn lkjh vbfg " * 9, None)
    input_dir = write_tables(
        spark,
        tmp_path,
        [
            *((doc_id, generate_text(doc_id, 400), "xx") for doc_id in range(5)),
            noise_row,
            (7, "?!", None),
        ],
    )
    docs_df = read_table(spark, input_dir, "documents")
    assert to_multiset(
        STAGES["language_id"](spark, docs_df, input_dir).select("doc_id")
    ) == to_multiset(zip(range(5)))
    assert STAGES["language_id"](spark, docs_df.drop("lang"), input_dir).count() == 6


def test_bpe_stage_overwrites_existing_output_columns(spark, sample):
    output_columns = ["token_ids", "n_tokens", "decoded_text"]
    assert_preserves_other_columns(
        spark, lambda df: STAGES["bpe_encode_decode"](spark, df, sample), output_columns
    )


def test_substring_dedup_uses_one_python_worker_per_task(spark, sample):
    deduplicated_df = STAGES["substring_dedup"](
        spark, read_table(spark, sample, "documents"), sample
    )
    assert (
        deduplicated_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
