"""Tests for language identification."""

import numpy as np
import pytest

from driftmend.llm import queries
from driftmend.llm.language_id import (
    N_FEATURES,
    TrainingConfig,
    fit_language_model,
    fit_temperature,
    fit_ftrl,
    identify_languages,
    ngram_counts,
    softmax,
    tf_idf,
)
from tests.comparing import get_data_dir
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, load_sample_rows, random_text
from tests.samples import values

# Creates a second synthetic language by transliterating the first into Greek letters.
GREEK_TRANSLATION = str.maketrans("abdefghiklmnoprstuv", "αβδεφγηικλμνοπρστυω")


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    true_labels = dict(load_sample_rows("documents", "doc_id", "lang"))
    rows = queries.language_id(spark, get_data_dir("sf0.01")).collect()
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert len(rows) == len(true_labels) and len(held_out) == pytest.approx(
        len(rows) / 4, rel=0.1
    )
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)


def test_idf_uses_all_valid_texts_and_edge_case_rows_get_predictions(spark):
    labeled_rows = [(n, random_text(n), "aa") for n in range(30)]
    labeled_rows += [
        (n, random_text(n).translate(GREEK_TRANSLATION), "bb") for n in range(30, 60)
    ]
    invalid_rows = [(60, random_text(60), None), (61, None, "cc"), (62, "12 !", "cc")]
    training_df = make_corpus(
        spark, labeled_rows + labeled_rows[:5] + invalid_rows, ", lang string"
    )
    model = fit_language_model(training_df, TrainingConfig(examples_per_language=10))

    doc_freq = np.zeros(N_FEATURES)
    for _, text, _ in labeled_rows + labeled_rows[:5]:
        doc_freq[ngram_counts(text)[0]] += 1
    assert model.languages == ["aa", "bb"]
    assert np.allclose(model.idf, 1 + np.log(66 / (1 + doc_freq)))

    mostly_greek = (
        random_text(1, 40) + " " + random_text(2, 4000).translate(GREEK_TRANSLATION)
    )
    rows = [(1, mostly_greek), (2, "12 + 3"), *EDGE_CASE_ROWS]
    predictions = values(identify_languages(make_corpus(spark, rows), model))
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert predictions[0][1] == "bb"
    assert [doc_id for doc_id, lang, _ in predictions if lang == "und"] == [
        2,
        901,
        902,
        903,
        None,
    ]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_corpus(spark, [], ", lang string"))
    assert values(identify_languages(make_corpus(spark, [(1, "word")]), model)) == [
        (1, "und", 0.0)
    ]
    assert identify_languages(make_corpus(spark, []), model).isEmpty()


def test_l1_penalty_produces_sparse_weights():
    texts = [
        (random_text(n).translate(GREEK_TRANSLATION if n % 2 else {}), n % 2)
        for n in range(40)
    ]
    examples = [
        (tf_idf(ngram_counts(text), np.ones(N_FEATURES)), label)
        for text, label in texts
    ]
    dense, sparse = (fit_ftrl(examples, 2, TrainingConfig(l1=l1)) for l1 in (0, 0.1))
    assert 0 < np.count_nonzero(sparse) < np.count_nonzero(dense) / 3
    assert all(
        (x @ sparse[features]).argmax() == label for (features, x), label in examples
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = np.array([rng.choice(3, p=softmax(row)) for row in logits])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
