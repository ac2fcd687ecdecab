"""Queries that score text."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.publishing import (
    load_or_train_sentence_model,
    train_sentence_model,
)
from tickertone.operators import sentiment
from tickertone.sources.dataset import Dataset
from tickertone.workspace import new_folder


def sentence_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Split the stored posts into sentences and assign each a sentiment class from 0 to 4.

    Classes come from the lexicon; the stored sentiment is ignored. Blank texts produce no
    rows.
    """
    data = Dataset(spark, folder)
    docs = data.table("post_docs", spread=True)
    return sentiment.sentence_classes(docs, ["doc_id"], data.lexicon())


def post_sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each delivery's length-weighted sentiment and the class of its longest sentence.

    Covers the unfiltered feed, including duplicates. Both scores are null for a blank text.
    """
    data = Dataset(spark, folder)
    texts = data.table("statuses", spread=True).select("post_id", "received_at", "text")
    return sentiment.score_texts(texts, data.lexicon()).drop("text")


def lexicon_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of lexicon predictions against human ratings.

    Always 25 rows. ``share`` is the fraction of a rating's sentences assigned the predicted class.
    """
    data = Dataset(spark, folder)
    return sentiment.lexicon_confusion(
        data.table("rated_sentences", spread=True), data.lexicon()
    )


def sentence_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a sentence classifier, and return its predictions on the held-out set.

    Unlike the lexicon, the model captures slang and negation. Its accuracy is logged.
    """
    labelled_df = Dataset(spark, folder).table("rated_sentences")
    return train_sentence_model(labelled_df, new_folder(spark, "sentence_model"))


def learned_post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored post with both the saved sentence model and the lexicon.

    One row per document. The model is first trained and saved as in ``sentence_classifier``.
    """
    data = Dataset(spark, folder)
    model = load_or_train_sentence_model(
        data.table("rated_sentences"), new_folder(spark, "sentence_model")
    )
    lexicon_scores = sentiment.score_texts(
        data.table("post_docs", spread=True), data.lexicon()
    )
    texts = lexicon_scores.selectExpr(
        "doc_id", "text", "weighted_sentiment AS lexicon_sentiment"
    )
    return sentiment.score_texts(texts, model).selectExpr(
        "doc_id",
        "n_sentences",
        "lexicon_sentiment",
        "weighted_sentiment AS model_sentiment",
    )
