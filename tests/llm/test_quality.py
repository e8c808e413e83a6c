import zlib

import numpy as np
import pyarrow as pa
import pytest

from tablekeep.llm import queries
from tablekeep.llm.boosting import BoostingParams, Forest
from tablekeep.llm.quality import STATISTICS, score_quality, text_statistics
from tests.llm.corpus import (
    assert_preserves_other_columns,
    to_multiset,
    edge_case_rows,
    generate_text,
    read_table_rows,
    write_tables,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


@pytest.mark.parametrize(("max_rows", "accuracy"), [(50_000, 0.97), (150, 0.9)])
def test_held_out_accuracy_meets_threshold(spark, larger_sample, max_rows, accuracy):
    labels = dict(read_table_rows(larger_sample, "labels", ("doc_id", "quality")))
    scored_rows = queries.quality_scores(
        spark, larger_sample, max_training_rows=max_rows
    ).collect()
    assert len(scored_rows) == len(read_table_rows(larger_sample))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) / len(correct) >= accuracy


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    rows = [(n, generate_text(n, 30) if n % 2 else "$$$ " * n) for n in range(60)]

    def compute_scores(held_out_label: int):
        labels = [(n, held_out_label if is_held_out(n) else n % 2, 0) for n, _ in rows]
        input_dir = write_tables(
            spark, tmp_path_factory.mktemp("in"), rows, labels=labels
        )
        return to_multiset(queries.quality_scores(spark, input_dir))

    assert compute_scores(0) == compute_scores(1)


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "only null"]
)
def test_handles_edge_case_documents_and_labels(spark, tmp_path, rows):
    labels = [(n, n // 8, None) for n in range(15)] + [
        (50, 1, 0),
        (50, 0, 0),
        (51, None, 0),
        (None, 1, 0),
        (99, 1, 0),
    ]
    scored_rows = queries.quality_scores(
        spark, write_tables(spark, tmp_path, rows, labels=labels)
    ).collect()
    assert to_multiset((row.doc_id,) for row in scored_rows) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 < row.score < 1 and row.held_out is not None for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (0, 1)}) <= 1


def test_scores_default_to_one_half_without_labels(spark, tmp_path):
    scores_df = queries.quality_scores(
        spark, write_tables(spark, tmp_path, [(1, "text"), (2, None)])
    )
    assert to_multiset(scores_df.select("score")) == to_multiset([(0.5,), (0.5,)])


def test_text_statistics_match_hand_computed_values():
    empty_stats, stats = text_statistics(pa.array(["", "Go go go 42!\n\nFine.\nFine."]))
    assert not empty_stats.any()
    char_stats = [25, 11 / 25, 3 / 25, 2 / 25, 6 / 25, 2 / 25, 1 / 25, 1 / 25]
    word_stats = [6, 4 / 6, 2 / 6, 2 / 6, 19 / 6, 5, 4 / 6]
    line_stats = [3, 2 / 3, 2 / 3, 1 / 3, 22 / 3, 12, 2 / 3]
    assert stats.tolist() == pytest.approx(char_stats + word_stats + line_stats)


def test_forest_learns_xor_and_vectorized_predictions_match_tree_traversal():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(float)
    forest = Forest.fit(rows[:3000], labels[:3000], BoostingParams(trees=30, depth=3))
    assert np.mean((forest.predict(rows[3000:]) > 0.5) == labels[3000:]) > 0.97
    for row in rows[:20]:
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves, strict=True
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert forest.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_histogram_split_search_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    params = BoostingParams(trees=4, depth=2)
    rows = rng.integers(6, size=(300, 3)).astype(float)
    labels = (rows[:, 0] + rows[:, 1] * rng.random(300) > 4).astype(float)
    margins = np.full(300, np.log((labels.sum() + 1) / (301 - labels.sum())))

    def fit_predict_tree(
        node_mask: np.ndarray, scores: np.ndarray, depth: int
    ) -> np.ndarray:
        def sum_grad_hess(mask: np.ndarray) -> tuple[float, float]:
            return (labels - scores)[mask].sum(), (scores * (1 - scores))[
                mask
            ].sum() + params.ridge

        def score_split(*masks: np.ndarray) -> float:
            return sum(
                gradient**2 / hessian for gradient, hessian in map(sum_grad_hess, masks)
            )

        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in rows.T
            for threshold in range(5)
        ]
        splits = [
            masks
            for masks in splits
            if depth and min(map(np.sum, masks)) >= params.leaf_rows
        ]
        best_split = max([(node_mask,), *splits], key=lambda masks: score_split(*masks))
        if len(best_split) == 1:
            return (
                node_mask * params.learning_rate * np.divide(*sum_grad_hess(node_mask))
            )
        return sum(fit_predict_tree(mask, scores, depth - 1) for mask in best_split)

    for _ in range(params.trees):
        margins += fit_predict_tree(
            np.ones(300, bool), 1 / (1 + np.exp(-margins)), params.depth
        )
    assert Forest.fit(rows, labels, params).predict(rows) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_job_scores_match_locally_trained_forest(spark, sample):
    rows = read_table_rows(sample)
    labels = dict(read_table_rows(sample, "labels", ("doc_id", "quality")))
    features = text_statistics(pa.array([text for _, text in rows]))
    train_idx = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id in labels and not is_held_out(doc_id)
    ]
    forest = Forest.fit(
        features[train_idx],
        np.array([float(labels[rows[i][0]]) for i in train_idx]),
        BoostingParams(),
    )
    expected = dict(
        zip((doc_id for doc_id, _ in rows), forest.predict(features), strict=True)
    )
    actual = dict(
        queries.quality_scores(spark, sample).select("doc_id", "score").collect()
    )
    assert [actual[rows[i][0]] for i in train_idx] == pytest.approx(
        [expected[rows[i][0]] for i in train_idx], abs=1e-3
    )


def test_preserves_other_columns(spark):
    rows = np.random.default_rng(0).random((50, len(STATISTICS)))
    forest = Forest.fit(rows, rows[:, 1].round(), BoostingParams(trees=3))
    assert_preserves_other_columns(
        spark, lambda docs_df: score_quality(docs_df, forest), ["score"]
    )
