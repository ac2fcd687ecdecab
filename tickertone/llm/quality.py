"""A weakly supervised document quality classifier that needs no labelled data.

Heuristic labellers vote on every document, and Spark counts each distinct vote pattern. A label
model estimates each labeller's accuracy from these counts. Its posteriors serve as soft labels for
a logistic regression on hashed features, which generalises to texts the heuristics don't cover.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tickertone.functions.sql import to_aliased_columns
from tickertone.llm.fitting import Adam, Weights, bounded_sample, sigmoid
from tickertone.llm.labellers import (
    LABELLERS,
    HASH_MULTIPLIER,
    WORD_FEATURES,
    Labeller,
    LabelModel,
    MarkedWords,
    apply_labellers,
)
from tickertone.llm.ragged import Ragged, to_struct_array
from tickertone.llm.texts import compute_text_column, whole_text
from tickertone.models.arrays import from_matrix

MIN_SCORE = 0.5

_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings for the classifier. The label model is always fitted on all documents.

    The classifier trains on a sample of at most ``max_documents`` distinct texts, or fewer if that
    many texts of average size would exceed ``max_bytes``.
    """

    labellers: Sequence[Labeller] = LABELLERS
    max_documents: int = 8192
    max_bytes: int = 16 << 20
    hash_bits: int = 16
    n_steps: int = 400
    batch_documents: int = 64
    rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    weights: Weights
    hash_bits: int

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, or 0 if it has no words."""
        return compute_text_column(self._score, "double", text, _BLOCK_BYTES)

    def _score(self, texts: pa.Array) -> pa.Array:
        words = MarkedWords.of(texts)
        word_scores = sum(
            self.weights["features"][indices]
            for indices in _extract_features(words, self.hash_bits)
        )
        n_words = words.marks.lengths
        logits = words.marks.with_values(word_scores).sums(np.float64) / np.maximum(
            n_words, 1
        )
        return pa.array(sigmoid(logits + self.weights["bias"]) * (n_words > 0))


def fit_quality_classifier(
    docs: DataFrame, config: QualityTrainingConfig = QualityTrainingConfig()
) -> QualityClassifier:
    """Fit on unlabelled texts. Without training data, every text with words scores 0.5."""
    labellers = config.labellers

    def compute_votes(texts: pa.Array) -> pa.Array:
        return from_matrix(apply_labellers(MarkedWords.of(texts), labellers))

    texts_df = docs.select(whole_text().alias("text"))
    votes_df = texts_df.select(
        compute_text_column(
            compute_votes, "array<tinyint>", block_bytes=_BLOCK_BYTES
        ).alias("votes"),
        *to_aliased_columns(n_bytes="octet_length(text)", digest="xxhash64(text)"),
    )
    aggregations = to_aliased_columns(
        n="count(*)", n_bytes="sum(n_bytes)", n_distinct="approx_count_distinct(digest)"
    )
    # Safe to collect: each labeller has three possible votes, which bounds the number of groups.
    vote_stats = votes_df.groupBy("votes").agg(*aggregations).toArrow()
    votes = Ragged.of_lists(vote_stats["votes"].combine_chunks()).values.reshape(
        -1, len(labellers)
    )
    counts, n_bytes, n_distinct = (
        column.to_numpy() for column in vote_stats.columns[1:]
    )
    label_model = LabelModel.fit(votes, counts)

    n_docs_in_budget = (
        config.max_bytes * int(counts.sum()) // max(int(n_bytes.sum()), 1)
    )
    sample_limit = min(config.max_documents, n_docs_in_budget + 1)
    stratum_sizes = {"all": int(n_distinct.sum())}
    sample_df = bounded_sample(
        texts_df.withColumn("stratum", lit("all")), sample_limit, stratum_sizes
    )
    weights = _train(_build_soft_label_examples(sample_df, label_model, config), config)
    return QualityClassifier(label_model, weights, config.hash_bits)


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``keep`` (``score >= min_score``) for each row.

    Null, empty and whitespace-only texts score 0. Duplicate rows and null ids are preserved, and
    empty input produces empty output.
    """
    scored_df = docs.select("doc_id", classifier.score().alias("score"))
    return scored_df.withColumn("keep", col("score") >= min_score)


def filter_by_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the input rows that ``score_quality`` flags as ``keep``, unchanged."""
    return docs.filter(classifier.score() >= min_score)


def _extract_features(words: MarkedWords, hash_bits: int) -> list[np.ndarray]:
    """Hash three features per word: the word, its flags, and the (previous, current) flag pair."""
    flags = words.marks.values.astype(np.uint64)
    prev_flags = np.roll(flags, 1)
    prev_flags[words.marks.offsets[:-1][words.marks.lengths > 0]] = 0
    flag_bigrams = (prev_flags + 1) << len(WORD_FEATURES) | flags
    keys = (words.hashes, flags, flag_bigrams)
    return [(key * HASH_MULTIPLIER >> (64 - hash_bits)).view(np.int64) for key in keys]


def _build_soft_label_examples(
    sample_df: DataFrame, label_model: LabelModel, config: QualityTrainingConfig
) -> pa.Table:
    """Collect the soft ``label`` and sparse ``features`` and ``values`` of each text with words."""
    hash_bits = config.hash_bits

    def build_examples(texts: pa.Array) -> pa.Array:
        words = MarkedWords.of(texts)
        flat_indices = words.marks.row_numbers() << hash_bits | np.stack(
            _extract_features(words, hash_bits)
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, features = np.divmod(flat_indices, 1 << hash_bits)
        features_by_text = Ragged(
            features.astype(np.int32), rows.searchsorted(np.arange(len(texts) + 1))
        )
        values = (counts / words.marks.lengths[rows]).astype(np.float32)
        return to_struct_array(
            label=label_model.posterior(apply_labellers(words, config.labellers)),
            features=features_by_text.to_lists(),
            values=features_by_text.with_values(values).to_lists(),
        )

    schema = "label double, features array<int>, values array<float>"
    examples_df = sample_df.select(
        "lot",
        compute_text_column(build_examples, schema, block_bytes=_BLOCK_BYTES).alias(
            "e"
        ),
    )
    return examples_df.select("lot", "e.*").toArrow()


def _train(examples: pa.Table, config: QualityTrainingConfig) -> Weights:
    weights = {"features": np.zeros(1 << config.hash_bits), "bias": np.zeros(1)}
    labels = examples["label"].to_numpy()
    features = Ragged.of_lists(examples["features"].combine_chunks())
    values = Ragged.of_lists(examples["values"].combine_chunks())
    train_rows = np.argsort(examples["lot"].to_numpy())
    train_rows = train_rows[features.lengths[train_rows] > 0]
    rng = np.random.default_rng(config.seed)
    # A large epsilon (``floor``) keeps updates for rare words small, to avoid overfitting them.
    optimiser = Adam(weights, config.rate, config.n_steps, floor=1e-4)
    for _ in range(config.n_steps if len(train_rows) else 0):
        batch_rows = rng.choice(train_rows, config.batch_documents)
        feature_indices = features.take(batch_rows).values
        batch = values.take(batch_rows)
        logits = batch.with_values(
            weights["features"][feature_indices] * batch.values
        ).sums(np.float64)
        errors = (sigmoid(logits + weights["bias"]) - labels[batch_rows]) / len(
            batch_rows
        )
        gradient_terms = np.repeat(errors, batch.lengths) * batch.values
        gradient = np.bincount(
            feature_indices, gradient_terms, len(weights["features"])
        )
        optimiser.step({"features": gradient, "bias": errors.sum(keepdims=True)})
    return weights
