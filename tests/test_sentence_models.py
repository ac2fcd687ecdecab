"""Test the trained sentence classifier and input handling for pretrained models."""

from types import SimpleNamespace

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.comparing import assert_rows_equal, assert_results_equal, create_df, run_sql
from tests.onnx_stand_in import write_stub_model
from tests.test_scaling import get_query_plan, steps
from tickertone.models import pretrained
from tickertone.models.sentences import SentenceModel
from tickertone.operators.sentiment import classify_sentences, score_texts
from tickertone.plans import sentences
from tickertone.plans.common_sql import text_scores


def test_holdout_accuracy_meets_threshold(spark, medium_folder):
    result = sentences.sentence_classifier(spark, medium_folder).toArrow()
    holdout_sql = "SELECT sentence_id, rating FROM rated_sentences WHERE held_out"
    assert_results_equal(
        result.drop_columns("predicted"), run_sql(holdout_sql, medium_folder)
    )
    assert set(result["predicted"].to_pylist()) == {0, 1, 2, 3, 4}
    labeled_pdf = result.to_pandas().dropna()
    assert (labeled_pdf.predicted == labeled_pdf.rating).mean() >= 0.8


def test_model_scores_correlate_with_lexicon_scores(spark, medium_folder):
    result = sentences.learned_post_sentiment(spark, medium_folder).toArrow()
    lexicon_sql = f"""
        SELECT doc_id, coalesce(n_sentences, 0) AS n_sentences, weighted_sentiment lexicon_sentiment
        FROM post_docs LEFT JOIN {text_scores("post_docs")} USING (text)"""
    assert_results_equal(
        result.drop_columns("model_sentiment"), run_sql(lexicon_sql, medium_folder)
    )
    scores_pdf = result.to_pandas()
    assert (scores_pdf.model_sentiment.isna() == (scores_pdf.n_sentences == 0)).all()
    assert scores_pdf.model_sentiment[scores_pdf.n_sentences == 1].isin(range(5)).all()
    assert scores_pdf.model_sentiment.corr(scores_pdf.lexicon_sentiment) >= 0.6


def test_model_without_valid_labels_predicts_neutral(spark):
    unlabeled_df = create_df(
        spark, {"sentence": "string", "rating": "int"}, [("good", None), ("", 7)]
    )
    classified_df = classify_sentences(unlabeled_df, SentenceModel.fit(unlabeled_df))
    assert_rows_equal(classified_df, [("good", None, 2), ("", 7, 2)])


def test_model_learns_rare_terms_and_scores_without_shuffle(spark):
    ratings = [("plain words", 2)] * 50 + [("moonshot", 4), ("not moonshot", 0)]
    model = SentenceModel.fit(
        create_df(spark, {"sentence": "string", "rating": "int"}, ratings)
    )
    texts_df = create_df(
        spark, {"text": "string"}, [("Moonshot! Not moonshot",), ("",), (None,)]
    )
    scored_df = score_texts(texts_df.coalesce(1), model)
    assert_rows_equal(
        scored_df.drop("text"),
        [(2, 4 * 9 / 21, 0), (0, None, None), (None, None, None)],
    )
    assert steps(get_query_plan(scored_df), "Exchange") == 0


def test_pretrained_model_scores_every_sentence(data, tmp_path):
    write_stub_model(tmp_path, data.lexicon())
    texts_df = (
        data.table("statuses").select("text").union(data.spark.sql("SELECT NULL"))
    )
    model = pretrained.PretrainedModel(str(tmp_path), max_tokens=None)
    assert_results_equal(
        score_texts(texts_df, model), score_texts(texts_df, data.lexicon())
    )


class FakeOnnxSession:
    """Fake ONNX session whose logit for class i is the fraction of unmasked tokens with ID i."""

    def get_inputs(self):
        return [
            SimpleNamespace(name="input_ids"),
            SimpleNamespace(name="attention_mask"),
        ]

    def run(self, _, inputs):
        ids = inputs["input_ids"]
        mask = inputs["attention_mask"]
        counts = np.stack(
            [((ids == class_id) * mask).sum(axis=1) for class_id in range(5)], axis=1
        )
        return [counts / mask.sum(axis=1, keepdims=True)]


def test_sentence_over_token_limit_is_not_truncated(monkeypatch):
    monkeypatch.setattr(pretrained, "TOKENS_PER_CALL", 8)
    vocabulary = ["awful", "poor", "plain", "fine", "great"]
    tokenizer = Tokenizer(
        models.WordLevel({word: i for i, word in enumerate(vocabulary)}, "plain")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(4)
    texts = ["poor " * 4 + "great " * 5, "fine", "", "awful awful fine"]
    assert pretrained.classify_batch(texts, tokenizer, FakeOnnxSession()).tolist() == [
        4,
        3,
        2,
        0,
    ]
