"""Tests for the pairwise quality ranker. Low-quality texts are deliberately corrupted."""

import numpy as np
import pytest

from driftmend.llm import queries
from driftmend.llm.quality import (
    RankingConfig,
    fit_bradley_terry,
    find_quantile_threshold,
    score_quality,
)
from tests.comparing import get_data_dir
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, load_sample_rows, random_text
from tests.samples import table, values

LABEL_SCHEMA = "doc_id bigint, quality int"
ROWS = [
    (n, random_text(n, 20 + n).replace(" ", " " if n % 4 else "$$$ "))
    for n in range(80)
]


def test_held_out_predictions_meet_minimum_recall(spark):
    true_labels = dict(load_sample_rows("labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, get_data_dir("sf0.01")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        held_out = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1, 0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), 1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_quantile_threshold_does_not_split_ties():
    scores = np.array([-3.0, 1, 2])
    counts = np.array([2, 6, 2])
    thresholds = [
        find_quantile_threshold(scores, counts, quantile)
        for quantile in (0, 0.2, 0.5, 0.8, 1)
    ]
    assert [counts[scores < threshold].sum() for threshold in thresholds] == [
        0,
        2,
        2,
        8,
        10,
    ]


def test_handles_edge_case_rows_and_labels(spark):
    valid_labels = [(n, int(n % 4 > 0)) for n in range(40)]
    edge_case_labels = [(1, 1), (2, 0), (41, None), (None, 0), (5000, 0), (907, 1)]
    labels_df = table(spark, LABEL_SCHEMA, *valid_labels, *edge_case_labels)
    scores_df = score_quality(make_corpus(spark, ROWS + EDGE_CASE_ROWS), labels_df)
    actual = values(scores_df, "doc_id", "score", "accepted")
    assert len(actual) == len(ROWS + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score, _ in actual
    )
    assert [doc_id for doc_id, _, accepted in actual[:80] if not accepted] == list(
        range(0, 80, 4)
    )
    assert actual[80][1] == actual[81][1]


def test_rejects_configured_fraction_of_corpus(spark):
    labels_df = table(spark, LABEL_SCHEMA, (0, 0), (1, 1))
    scores_df = score_quality(
        make_corpus(spark, ROWS), labels_df, RankingConfig(reject_share=0.25)
    )
    assert values(scores_df.filter("NOT accepted"), "doc_id") == list(range(0, 80, 4))


def test_accepts_all_rows_when_a_label_class_is_missing(spark):
    labels_df = table(spark, LABEL_SCHEMA, (0, 0))
    assert (
        values(score_quality(make_corpus(spark, ROWS[:3]), labels_df), "accepted")
        == [True] * 3
    )
    assert score_quality(make_corpus(spark, []), table(spark, LABEL_SCHEMA)).isEmpty()
