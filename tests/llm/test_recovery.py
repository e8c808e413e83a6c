"""Corpus jobs return the same rows when Spark recomputes stages, as it does after executor loss."""

import pytest

from tablekeep.llm import queries
from tablekeep.llm.documents import read_table
from tablekeep.llm.substrings import find_repeated_windows
from tests.helpers import settings
from tests.llm.corpus import to_multiset
from tests.test_recovery import MANY_SHUFFLES_CONF, simulate_shuffle_loss


def repeated_window_starts(spark, input_dir):
    runs_df = find_repeated_windows(read_table(spark, input_dir, "documents"))
    return runs_df.selectExpr(
        "doc_order", "explode(sequence(start, start + windows - 1))"
    ).distinct()


@pytest.mark.parametrize(
    "job", [repeated_window_starts, queries.simhash_groups, queries.benchmark_overlap]
)
def test_results_are_unchanged_after_losing_all_shuffle_output(spark, sample, job):
    with settings(spark, MANY_SHUFFLES_CONF):
        result_df = job(spark, sample)
        baseline = to_multiset(result_df)
        simulate_shuffle_loss(spark)
        assert baseline
        assert to_multiset(result_df) == baseline
