"""Language identification with a byte-level bidirectional recurrent network.

As in Kocmi and Bojar (2017), a text is split into consecutive windows, and the network predicts
language probabilities for every byte. A document's probabilities are the mean over all its bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, array, col, expr

from tickertone.llm import gru
from tickertone.llm.fitting import Adam, Weights, bounded_sample
from tickertone.llm.ragged import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from tickertone.llm.texts import compute_text_column, whole_text

UNDETERMINED = "und"
MIN_SCORE = 0.4

_LETTER = r"\p{L}"

# Sized so that the gate activations of a batch fit in the CPU cache.
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageIdTrainingConfig:
    """Sampling settings and hyperparameters for training the language identifier.

    The sample has at most ``max_documents`` labelled rows, split equally among the languages. Each
    row contributes an excerpt of at most ``excerpt_bytes``, at an offset derived from its hash.
    """

    max_documents: int = 8192
    excerpt_bytes: int = 1024
    max_languages: int = 512
    window_bytes: int = 64
    n_units: int = 16
    n_steps: int = 400
    batch_windows: int = 64
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    weights: Weights
    window_bytes: int

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted language ``lang_pred`` and its probability ``score``."""
        undetermined = expr(f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score)")
        if not self.languages:
            return undetermined
        return compute_text_column(
            self._predict, "lang_pred string, score double", text
        )

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array of byte spans, from ``start`` to ``stop``, each with one ``lang``."""
        schema = "array<struct<start: long, stop: long, lang: string>>"
        return (
            compute_text_column(self._spans, schema, text)
            if self.languages
            else array().cast(schema)
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        data = Ragged.of_bytes(texts)
        totals = np.zeros((len(data), len(self.languages)))
        for rows, probabilities in self._label(data):
            np.add.at(totals, rows, probabilities.sum(axis=0).T)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        names = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=names.take(
                np.where(has_letter, totals.argmax(axis=1), len(self.languages))
            ),
            score=has_letter * totals.max(axis=1) / np.maximum(totals.sum(axis=1), 0.5),
        )

    def _spans(self, texts: pa.Array) -> pa.Array:
        data = Ragged.of_bytes(texts)
        labels = [np.empty(0, np.int16)]
        for _, probabilities in self._label(data):
            predictions = probabilities.argmax(axis=1).astype(np.int16)
            labels.append(predictions.T[probabilities.any(axis=1).T])
        labels = np.concatenate(labels)
        bounds = np.union1d(np.flatnonzero(labels[1:] != labels[:-1]) + 1, data.offsets)
        n_spans = np.diff(np.searchsorted(bounds, data.offsets))
        text_starts = np.repeat(data.offsets[:-1], n_spans)
        lang = pa.array(self.languages).take(labels[bounds[:-1]])
        spans = to_struct_array(
            start=bounds[:-1] - text_starts, stop=bounds[1:] - text_starts, lang=lang
        )
        return to_list_array(spans, lengths_to_offsets(n_spans))

    def _label(self, texts: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and predicted probabilities of each batch of windows, in order."""
        n_windows = -(-texts.lengths // self.window_bytes)
        rows = np.repeat(np.arange(len(texts)), n_windows)
        starts = texts.offsets[rows] + concat_ranges(0, n_windows) * self.window_bytes
        stops = texts.offsets[rows + 1]
        for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _windows(
                texts.values, starts[batch], stops[batch], self.window_bytes
            )
            yield rows[batch], gru.predict_positions(self.weights, windows)


def fit_language_identifier(
    labelled_df: DataFrame,
    config: LanguageIdTrainingConfig = LanguageIdTrainingConfig(),
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, skipping rows with no language or no letters.

    If no rows remain, the identifier labels every text as undetermined.
    """
    valid_df = labelled_df.select(
        expr("string(lang) AS stratum"), whole_text().alias("text")
    )
    valid_df = valid_df.filter(col("stratum").isNotNull() & col("text").rlike(_LETTER))
    counts_df = valid_df.groupBy("stratum").agg(approx_count_distinct("text", 0.02))
    sizes = dict(counts_df.take(config.max_languages + 1))
    if len(sizes) > config.max_languages:
        raise ValueError(f"There are more than {config.max_languages} languages")
    if not sizes:
        return LanguageIdentifier((), {}, config.window_bytes)
    n_starts = f"greatest(octet_length(text) - {config.excerpt_bytes} + 1, 1)"
    excerpt = f"substring(binary(text), 1 + pmod(hash(text), {n_starts}), {config.excerpt_bytes})"
    excerpts_df = valid_df.selectExpr("stratum", f"{excerpt} AS excerpt")
    sample = bounded_sample(
        excerpts_df, max(1, config.max_documents // len(sizes)), sizes
    )
    sample = sample.toArrow().sort_by([("stratum", "ascending"), ("lot", "ascending")])
    labels = sample["stratum"].combine_chunks().dictionary_encode()
    texts = Ragged.of_bytes(sample["excerpt"].combine_chunks())
    weights = _train(texts, np.bincount(labels.indices), config)
    return LanguageIdentifier(
        tuple(labels.dictionary.to_pylist()), weights, config.window_bytes
    )


def identify_languages(docs_df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, predicted from its text alone.

    A text that is null or has no letters gets ``und`` with score 0. Ties go to the language that
    sorts first. Duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    return docs_df.select("doc_id", identifier.predict().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs_df: DataFrame,
    identifier: LanguageIdentifier,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return, unchanged, the rows predicted to be in ``languages`` with at least ``min_score``.

    By default any known language is allowed. In that case an untrained identifier, which can't
    make predictions, keeps every text that contains a letter.
    """
    if languages is None and not identifier.languages:
        return docs_df.filter(whole_text().rlike(_LETTER))
    prediction = identifier.predict()
    allowed = list(identifier.languages) if languages is None else languages
    return docs_df.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _train(
    texts: Ragged, n_texts: np.ndarray, config: LanguageIdTrainingConfig
) -> Weights:
    """Train on texts sorted by language, sampling languages uniformly."""
    rng = np.random.default_rng(config.seed)
    width = config.window_bytes
    weights = gru.initial_weights(config.n_units, len(n_texts), rng)
    optimiser = Adam(weights, config.rate, config.n_steps)
    language_offsets = lengths_to_offsets(n_texts)
    lengths = texts.lengths
    for _ in range(config.n_steps):
        labels = rng.integers(len(n_texts), size=config.batch_windows)
        rows = language_offsets[labels] + rng.integers(n_texts[labels])
        # Some windows are truncated at the end of their text, like the last window of a document.
        starts = texts.offsets[rows] + rng.integers(lengths[rows])
        windows = _windows(texts.values, starts, texts.offsets[rows + 1], width)
        optimiser.step(gru.loss_and_gradients(weights, windows, labels)[1])
    return weights


def _windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> np.ndarray:
    indices = starts + np.arange(width)[:, None]
    return np.where(
        indices < stops, data.take(indices, mode="clip"), np.int16(gru.PADDING)
    )
