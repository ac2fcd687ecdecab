"""Sentence-level sentiment scoring with a lexicon or a model."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame

from tickertone.functions.sentences import (
    VERY_NEGATIVE,
    VERY_POSITIVE,
    dominant_sentiment,
    lexicon_class,
    split_sentences,
    weighted_sentiment,
)
from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.functions.text import text_length, word_tokens

IS_RATED = f"rating BETWEEN {VERY_NEGATIVE} AND {VERY_POSITIVE}"


class SentenceClassifier(Protocol):
    def classes(self, sentences: str) -> Column:
        """Return an array of classes (0 to 4), given a SQL expression for an array of sentences."""


# A classifier, or a lexicon that maps words to polarities.
Scorer = SentenceClassifier | Mapping[str, int]


def score_sentences(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add a ``sentences`` array with the length and class of each sentence in ``text``.

    Rows are scored independently, so this needs no shuffle and supports streaming DataFrames.
    """
    sentences_expr = split_sentences("text")
    length_expr = f"{text_length('sentence')} AS length"
    if isinstance(scorer, Mapping):
        score_expr = (
            f"struct({length_expr}, {lexicon_class('sentence', scorer)} AS label)"
        )
        return with_columns(
            df, sentences=f"transform({sentences_expr}, sentence -> {score_expr})"
        )
    labelled_df = with_columns(df, sentences=sentences_expr).withColumn(
        "_labels", scorer.classes("sentences")
    )
    zip_expr = f"zip_with(sentences, _labels, (sentence, label) -> struct({length_expr}, label AS label))"
    return with_columns(labelled_df, sentences=zip_expr).drop("_labels")


def score_texts(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``n_sentences``, ``weighted_sentiment`` and ``dominant_sentiment``."""
    return with_columns(
        score_sentences(df, scorer),
        n_sentences="array_size(sentences)",
        weighted_sentiment=weighted_sentiment("sentences"),
        dominant_sentiment=dominant_sentiment("sentences"),
    ).drop("sentences")


def sentence_classes(
    df: DataFrame, key_columns: Sequence[str], lexicon: Mapping[str, int]
) -> DataFrame:
    """Return one row per sentence with its 1-based index, length, token count and lexicon class."""
    sentences_df = df.selectExpr(
        *key_columns, f"posexplode({split_sentences('text')}) AS (place, sentence)"
    )
    return sentences_df.selectExpr(
        *key_columns,
        "place + 1 AS sentence_no",
        "sentence",
        f"{text_length('sentence')} AS sentence_length",
        f"array_size({word_tokens('sentence')}) AS n_tokens",
        f"{lexicon_class('sentence', lexicon)} AS sentence_class",
    )


def classify_sentences(df: DataFrame, model: SentenceClassifier) -> DataFrame:
    """Add the ``predicted`` class of each ``sentence``, without splitting it further."""
    return df.withColumn("predicted", model.classes("array(sentence)")[0])


def lexicon_confusion(rated_df: DataFrame, lexicon: Mapping[str, int]) -> DataFrame:
    """Return the full 5x5 confusion matrix of human ratings vs lexicon classes, with row shares."""
    n_classes = VERY_POSITIVE + 1
    zero_counts_df = rated_df.sparkSession.range(
        0, n_classes**2, numPartitions=1
    ).selectExpr(
        f"int(id div {n_classes}) AS rating",
        f"int(id % {n_classes}) AS predicted",
        "0 AS n",
    )
    observed_df = rated_df.filter(IS_RATED).selectExpr(
        "rating", f"{lexicon_class('sentence', lexicon)} AS predicted", "1 AS n"
    )
    counts_df = (
        observed_df.unionByName(zero_counts_df)
        .groupBy("rating", "predicted")
        .agg(*to_aliased_columns(n="sum(n)"))
    )
    return with_columns(
        counts_df, share="try_divide(n, sum(n) OVER (PARTITION BY rating))"
    )
