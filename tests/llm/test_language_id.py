"""Tests for GRU gradients and language identification on unseen text."""

import random

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import SYLLABLES, create_documents_df, edge_case_rows, prose
from tickertone.llm import gru
from tickertone.llm.fitting import bounded_sample
from tickertone.llm.language_id import (
    LanguageIdTrainingConfig,
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)

FAST_TRAINING_CONFIG = LanguageIdTrainingConfig(n_steps=100)


def labelled_rows(seed: int, languages: list[str]) -> list[tuple]:
    rng = random.Random(seed)
    return [(i, prose(rng, 20, lang), lang) for i, lang in enumerate(languages)]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = labelled_rows(1, ["north"] * 300 + ["south", "east"] * 20)
    invalid_rows = [
        (None, None, "west"),
        (0, "123", "west"),
        (0, "No language given.", None),
    ]
    return fit_language_identifier(
        create_documents_df(spark, rows + invalid_rows), FAST_TRAINING_CONFIG
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: np.float64(array)
        for name, array in gru.initial_weights(3, 4, rng).items()
    }
    windows = rng.integers(0, 5, (6, 7))
    labels = rng.integers(0, 4, 7)
    windows[3:, :2] = gru.PADDING
    _, gradients = gru.loss_and_gradients(weights, windows, labels)
    for name, array in weights.items():
        step = 1e-6 * rng.normal(size=array.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradients(weights | {name: perturbed}, windows, labels)[0]
            for perturbed in (array + step, array - step)
        )
        assert (gradients[name] * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        ), name


def test_saturated_gates_give_finite_gradients():
    rng = np.random.default_rng(1)
    weights = gru.initial_weights(8, 3, rng)
    weights["inputs"] *= 10 ** rng.uniform(0, 8, weights["inputs"].shape)
    windows = rng.integers(0, 256, (16, 200))
    labels = rng.integers(0, 3, 200)
    loss, gradients = gru.loss_and_gradients(weights, windows, labels)
    assert np.isfinite(loss) and all(
        np.isfinite(array).all() for array in gradients.values()
    )


def test_gru_is_bidirectional_and_ignores_padding():
    weights = gru.initial_weights(8, 3, np.random.default_rng(0))
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    unpadded = gru.predict_positions(weights, windows)
    assert len(set(unpadded[1, 0])) == 3
    padded = gru.predict_positions(
        weights, np.vstack([windows, np.full((4, 3), gru.PADDING)])
    )
    assert padded[:3] == pytest.approx(unpadded) and not padded[3:].any()


def test_identifies_unseen_text_despite_class_imbalance(spark, identifier):
    assert identifier.languages == ("east", "north", "south")
    rows = labelled_rows(2, list(SYLLABLES) * 40)
    result = identify_languages(
        create_documents_df(spark, [row[:2] for row in rows], "wrong"), identifier
    )
    expected = [(doc_id, lang, True) for doc_id, _, lang in rows]
    assert_rows_equal(
        result.selectExpr("doc_id", "lang_pred", "score BETWEEN 0.8 AND 1"), expected
    )


def test_mixed_language_prediction_covers_every_byte(spark, identifier):
    rng = random.Random(3)
    prefix = prose(rng, 1000, "south")
    suffix = prose(rng, 3000, "north")
    docs = create_documents_df(spark, [(1, prefix + suffix), (2, None)])
    mixed, empty = (
        docs.sort("doc_id").select(identifier.predict(), identifier.spans()).collect()
    )
    assert mixed[0].lang_pred == "north" and mixed[0].score == pytest.approx(
        0.75, abs=0.05
    )
    labels = [span.lang for span in mixed[1] for _ in range(span.start, span.stop)]
    expected = ["south"] * len(prefix.encode()) + ["north"] * len(suffix.encode())
    assert np.mean(np.array(labels) == expected) > 0.98 and empty[1] == []


def test_identify_languages_handles_edge_cases(odd_docs, no_docs, identifier):
    result = identify_languages(odd_docs, identifier)
    no_letter_flags = [
        (i, not any(map(str.isalpha, text or ""))) for i, text in edge_case_rows()
    ]
    assert_rows_equal(
        result.selectExpr("doc_id", "lang_pred = 'und'", "score = 0", "score <= 1"),
        [
            (doc_id, undetermined, undetermined, True)
            for doc_id, undetermined in no_letter_flags
        ],
    )
    assert_rows_equal(identify_languages(no_docs, identifier), [])


def test_filter_keeps_only_requested_languages(spark, identifier):
    docs = create_documents_df(
        spark, [*labelled_rows(4, list(SYLLABLES)), (3, "?!", "north")]
    )
    assert_rows_equal(
        filter_by_language(docs, identifier).select("doc_id"), [(0,), (1,), (2,)]
    )
    assert_rows_equal(
        filter_by_language(docs, identifier, ["south"]).select("doc_id"), [(1,)]
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs = create_documents_df(spark, [(1, "Some text.")])
    assert_rows_equal(
        identify_languages(docs, fit_language_identifier(docs)), [(1, "und", 0.0)]
    )


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    df = spark.range(5000).selectExpr("if(id < 10, 'rare', 'usual') AS stratum", "id")
    first, second = (
        sorted(bounded_sample(input_df, 50, {"rare": 10, "usual": 4990}).collect())
        for input_df in (df, df.union(df).repartition(3))
    )
    assert (
        first == second
        and [row.stratum for row in first] == ["rare"] * 10 + ["usual"] * 50
    )
