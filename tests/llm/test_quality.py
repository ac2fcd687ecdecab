"""Tests for the label model (votes of known accuracy) and quality classifier (held-out text)."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import create_documents_df, junk, edge_case_rows, prose
from tickertone.llm.labellers import LabelModel, MarkedWords
from tickertone.llm.quality import (
    fit_quality_classifier,
    filter_by_quality,
    score_quality,
)


def mixed_rows(seed: int, n_rows: int) -> list[tuple[int, str]]:
    """Generate ``(doc_id, text)`` rows where every fifth text is junk and the rest are prose."""
    rng = random.Random(seed)
    return [
        (i, (prose if i % 5 else junk)(rng, rng.randint(30, 200)))
        for i in range(n_rows)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_quality_classifier(
        create_documents_df(spark, mixed_rows(1, 400) + edge_case_rows())
    )


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    good_acc = np.array([0.99, 0.9, 0.95, 0.6, 0.8])
    bad_acc = np.array([0.5, 0.9, 0.7, 0.55, 0.95])
    y_true = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((len(y_true), 5)) < np.where(y_true > 0, good_acc, bad_acc)
    votes = np.where(is_correct, y_true, -y_true) * (rng.random(is_correct.shape) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(good_acc, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(bad_acc, abs=0.02)
    model_pred = model.posterior(votes) >= 0.5
    majority_pred = votes.sum(axis=1) >= 0
    assert np.mean(model_pred == (y_true[:, 0] > 0)) > np.mean(
        majority_pred == (y_true[:, 0] > 0)
    )


def test_repetition_ratios_are_computed_per_text():
    words = MarkedWords.of(pa.array(["a b c a b c", "c c", "", "a b c"]))
    assert words.share("word_seen_before").tolist() == [1 / 2, 1 / 2, 0, 0]
    assert words.share("same_as_previous").tolist() == [0, 1 / 2, 0, 0]
    assert words.share("trigram_seen_before").tolist() == [1 / 6, 0, 0, 0]


def test_classifier_separates_held_out_prose_from_junk(spark, classifier):
    actual = score_quality(create_documents_df(spark, mixed_rows(2, 200)), classifier)
    assert_rows_equal(actual.drop("score"), [(i, i % 5 > 0) for i in range(200)])


def test_filter_drops_document_with_junk_after_clean_prefix(spark, classifier):
    rng = random.Random(3)
    text = f"{prose(rng, 2000)} {'BUY!! $$$ ' * 10_000}"
    assert filter_by_quality(
        create_documents_df(spark, [(1, text)]), classifier
    ).isEmpty()


def test_filter_keeps_all_documents_in_clean_corpus(spark):
    docs = create_documents_df(spark, [row for row in mixed_rows(4, 100) if row[0] % 5])
    assert filter_by_quality(docs, fit_quality_classifier(docs)).count() == 80


def test_scores_edge_case_rows(odd_docs, classifier):
    actual = score_quality(odd_docs, classifier).selectExpr(
        "doc_id", "score = 0", "score <= 1"
    )
    assert_rows_equal(
        actual,
        [(i, not (text or "").encode().split(), True) for i, text in edge_case_rows()],
    )


def test_empty_training_set_produces_neutral_classifier(spark, no_docs):
    untrained = fit_quality_classifier(no_docs)
    assert_rows_equal(score_quality(no_docs, untrained), [])
    assert_rows_equal(
        score_quality(create_documents_df(spark, [(1, "Word")]), untrained),
        [(1, 0.5, True)],
    )
