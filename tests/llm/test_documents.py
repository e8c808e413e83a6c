import re

import pytest

from tablekeep.llm import documents as helpers
from tablekeep.llm.documents import (
    join_on_doc_key,
    key_columns,
    read_table,
    anti_join_on_doc_key,
)
from tests.helpers import get_executed_plan, settings
from tests.llm.corpus import to_multiset, documents, edge_case_rows


@pytest.mark.parametrize("sieve_words", [1, helpers.SIEVE_WORDS])
def test_anti_join_is_exact_even_when_bitmap_is_saturated(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(helpers, "SIEVE_WORDS", sieve_words)
    rows = edge_case_rows() + [(doc_id, "text") for doc_id in range(100, 1100)]
    excluded_rows = rows[::2]
    remaining_df = anti_join_on_doc_key(
        documents(spark, rows),
        documents(spark, excluded_rows * 2).select(*key_columns()),
    )
    assert to_multiset(remaining_df) == to_multiset(
        row for row in rows if row not in excluded_rows
    )


def test_join_prunes_unused_text_column_before_shuffle(spark, sample):
    docs_df = read_table(spark, sample, "documents")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            join_on_doc_key(docs_df, docs_df.select(*key_columns(), "lang")).select(
                "doc_id", "lang"
            )
        )
    shuffle_projections = re.findall(r"Exchange .*\n.*Project \[(.*)\]", plan)
    assert len(shuffle_projections) == 2
    assert not any(
        re.search(r"(^|, )text#\d+(,|$)", columns) for columns in shuffle_projections
    )
