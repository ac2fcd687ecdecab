"""Score documents with a causal self-attention language model trained on the corpus.

The model's input is the subword ids of a text's lowercased words, followed by an end-of-sequence
(EOS) token. Texts are split into sliding windows, each scoring only the tokens not yet scored.

Training runs for one epoch. Documents are hash-partitioned into a few phases of increasing size.
In each phase, every task trains a replica of the network on its own partition, and the replicas
are averaged, weighted by token count (McDonald, Hall and Mann 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tickertone.functions.sql import to_aliased_columns
from tickertone.llm.attention import NO_TARGET, Network
from tickertone.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from tickertone.llm.texts import Units, map_text_blocks, compute_text_column
from tickertone.llm.token_counts import MergeEncoder
from tickertone.llm.word_counts import (
    PARTIAL_SCORES_SCHEMA,
    WordCounts,
    count_words,
    split_lowercase_words,
)
from tickertone.llm.word_list import WordIndex
from tickertone.models.arrays import from_matrix, to_matrix

# Number of windows scored per batch, which bounds memory usage on long texts.
_WINDOWS_PER_BATCH = 1024

# Replica weights are aggregated in slices of this size, grouped by slice id.
_SLICE_SIZE = 1024
_SLICE_SCHEMA = "slice int, n_tokens long, weights array<float>"


@dataclass(frozen=True)
class LanguageModelTrainingConfig:
    """Network dimensions and training hyperparameters, all independent of corpus size.

    Each window holds ``window`` tokens and scores the last ``stride`` of them. ``phases`` lists
    each phase's relative share of the documents and its learning rate. Within a task, the batch
    size ramps up by one window per step from ``first_batch`` to ``last_batch``.
    """

    width: int = 16
    window: int = 32
    stride: int = 24
    phases: tuple[tuple[int, float], ...] = ((1, 0.2), (7, 0.15), (24, 0.1))
    first_batch: int = 16
    last_batch: int = 384
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A network and its vocabulary: ``numbers`` maps subword ids and EOS to vocabulary indices.

    Ids unseen in training map to the last (unknown) index and split its probability equally. The
    ``frequent`` words recur in every text block, so their encodings are cached in ``spellings``.
    """

    encoder: MergeEncoder
    numbers: np.ndarray
    network: Network
    window: int
    stride: int
    frequent: WordIndex
    spellings: Ragged

    def score(self, words: Units) -> dict[str, np.ndarray]:
        """Return each text's log10 probability ``score`` and ``n_subwords``, including EOS."""
        tokens = self.tokens(words)
        inputs, targets, n_windows = self.windows(tokens)
        log_probs = np.empty(len(inputs))
        for start in range(0, len(inputs), _WINDOWS_PER_BATCH):
            rows = slice(start, start + _WINDOWS_PER_BATCH)
            log_probs[rows] = self.network.log_probabilities(
                inputs[rows], targets[rows]
            ).sum(axis=1)
        unk_index = self.network.class_offsets[-1] - 1
        n_unk_ids = max(1, np.count_nonzero(self.numbers == unk_index))
        unk_penalty = tokens.with_values(
            tokens.values == unk_index
        ).sums() * math.log10(n_unk_ids)
        score = (
            Ragged.of_lengths(log_probs, n_windows).sums(np.float64) / math.log(10)
            - unk_penalty
        )
        return {"score": score, "n_subwords": tokens.lengths}

    def tokens(self, words: Units) -> Ragged:
        rows = self.frequent.places(words.distinct)
        uncached = np.flatnonzero(rows < 0)
        rows[uncached] = len(self.spellings) + np.arange(len(uncached))
        new_encodings = _encode_words(
            self.encoder, self.numbers, words.distinct.take(uncached)
        )
        encodings = self.spellings.extended(new_encodings).take(rows)
        return encodings.expand(words.codes).followed_by(self.numbers[-1])

    def windows(self, tokens: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return inputs and targets (one row per window) and the window count of each text.

        Each token is a target exactly once. The first window of a text is left-padded with EOS.
        """
        n_windows = -(-tokens.lengths // self.stride)
        context_len = self.window - self.stride + 1
        offsets = lengths_to_offsets(context_len + n_windows * self.stride)
        padded = np.full(offsets[-1], NO_TARGET, np.int32)
        padded[concat_ranges(offsets[:-1] + context_len, tokens.lengths)] = (
            tokens.values
        )
        starts = (
            np.repeat(offsets[:-1], n_windows)
            + concat_ranges(0, n_windows) * self.stride
        )
        spans = np.lib.stride_tricks.sliding_window_view(padded, self.window + 1)
        targets = spans[starts, context_len:]
        padded[padded == NO_TARGET] = self.numbers[-1]
        return spans[starts, :-1], targets, n_windows


@dataclass(frozen=True)
class LanguageModel:
    subwords: SubwordModel
    word_counts: WordCounts


def fit_language_model(
    docs: DataFrame,
    config: LanguageModelTrainingConfig = LanguageModelTrainingConfig(),
    tokenizer_path: str | None = None,
) -> LanguageModel:
    """Train a language model on all rows, including duplicates. Null or empty text is just EOS.

    Empty input produces an untrained model. A retried task produces the same replica, but the
    weights depend on how the input is partitioned.
    """
    encoder = MergeEncoder.load(tokenizer_path)
    word_counts = count_words(docs)
    counts = _count_subwords(word_counts, encoder)
    seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_index = np.full(len(counts), len(seen_ids), np.int32)
    id_to_index[seen_ids] = np.arange(len(seen_ids))
    # Good-Turing: estimate the count of unseen tokens as the number of singletons (Good 1953).
    expected_counts = np.append(counts[seen_ids], max(1, np.count_nonzero(counts == 1)))
    network = Network.initial(expected_counts, config.width, config.window, config.seed)
    frequent = word_counts.frequent.words
    encodings = _encode_words(encoder, id_to_index, frequent.words)
    model = SubwordModel(
        encoder, id_to_index, network, config.window, config.stride, frequent, encodings
    )

    bounds = [0, *accumulate(share for share, _ in config.phases)]
    bucket = pmod(xxhash64("doc_id", lit(config.seed)), lit(bounds[-1]))
    for low, high, (_, learning_rate) in zip(bounds, bounds[1:], config.phases):
        phase_docs = docs.filter((bucket >= low) & (bucket < high))
        model = replace(
            model, network=_train_phase(phase_docs, model, learning_rate, config)
        )
    return LanguageModel(model, word_counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document with the language model and a unigram baseline.

    ``score`` is the log10 probability of ``n_subwords`` tokens, and ``perplexity`` is per subword.
    ``base_score`` is the smoothed unigram log10 probability of ``n_tokens`` words, ``n_known`` of
    which were seen in training. Counts include EOS, so null or empty text has one token. Duplicate
    rows and null ids are preserved, and empty input returns no rows.
    """
    subwords = model.subwords
    frequent = model.word_counts.frequent

    def score_texts(texts: pa.Array) -> pa.Array:
        words = split_lowercase_words(texts)
        return to_struct_array(**frequent.score(words), **subwords.score(words))

    scores = compute_text_column(
        score_texts, f"{PARTIAL_SCORES_SCHEMA}, score double, n_subwords long"
    )
    partial_scores = docs.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*"
    )
    return model.word_counts.complete(partial_scores).selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "n_subwords",
        "pow(10, -score / n_subwords) AS perplexity",
    )


def _subword_ids(encoder: MergeEncoder, words: pa.Array) -> Ragged:
    return encoder.encode(pc.binary_replace_slice(words, 0, 0, " "))


def _encode_words(
    encoder: MergeEncoder, id_to_index: np.ndarray, words: pa.Array
) -> Ragged:
    """Encode each word as the vocabulary indices of its subwords."""
    ids = _subword_ids(encoder, words)
    return ids.with_values(id_to_index[ids.values])


def _count_subwords(word_counts: WordCounts, encoder: MergeEncoder) -> np.ndarray:
    """Count occurrences of each subword id, with EOS last. Each distinct word is encoded once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(encoder.n_ids, np.int64)
        for batch in batches:
            ids = _subword_ids(encoder, batch["word"])
            np.add.at(
                totals, ids.values, np.repeat(batch["count"].to_numpy(), ids.lengths)
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = word_counts.table.filter("word <> ''").mapInArrow(
        count_partition, "id long, count long"
    )
    aggregated = (
        partial_counts.groupBy("id")
        .agg(*to_aliased_columns(count="sum(count)"))
        .toArrow()
    )
    counts = np.zeros(encoder.n_ids + 1, np.int64)
    counts[aggregated["id"].to_numpy()] = aggregated["count"].to_numpy()
    counts[-1] = max(1, word_counts.frequent.n_documents)
    return counts


def _train_phase(
    docs: DataFrame,
    model: SubwordModel,
    learning_rate: float,
    config: LanguageModelTrainingConfig,
) -> Network:
    initial_weights = model.network.as_vector()

    def train_partition(blocks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        network, n_tokens = _train_replica(model, blocks, learning_rate, config)
        if n_tokens:
            weights = network.as_vector()
            slices = np.pad(weights, (0, -len(weights) % _SLICE_SIZE)).reshape(
                -1, _SLICE_SIZE
            )
            yield _to_slice_batch(
                np.arange(len(slices)), np.full(len(slices), n_tokens), slices
            )

    replicas = map_text_blocks(docs, train_partition, _SLICE_SCHEMA)
    averaged = (
        replicas.repartition("slice")
        .mapInArrow(_average_weights, _SLICE_SCHEMA)
        .toArrow()
        .sort_by("slice")
    )
    if not averaged.num_rows:
        return model.network
    return model.network.with_vector(
        to_matrix(averaged["weights"]).ravel()[: len(initial_weights)]
    )


def _train_replica(
    model: SubwordModel,
    blocks: Iterator[pa.Array],
    learning_rate: float,
    config: LanguageModelTrainingConfig,
) -> tuple[Network, int]:
    """Run one epoch of row-wise AdaGrad and return the trained replica and its token count."""
    network = model.network.with_vector(model.network.as_vector())
    grad_sq_sums = {
        name: np.ones(len(array), np.float32) for name, array in network.weights.items()
    }
    rng = np.random.default_rng(config.seed)
    batch_size = config.first_batch
    n_tokens = 0
    for texts in blocks:
        tokens = model.tokens(split_lowercase_words(texts))
        inputs, targets, _ = model.windows(tokens)
        remaining = rng.permutation(len(inputs))
        while len(remaining):
            batch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            for name, gradient in network.gradients(
                inputs[batch], targets[batch]
            ).items():
                grad_sq_sums[name] += (
                    np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
                )
                gradient *= (learning_rate / np.sqrt(grad_sq_sums[name]))[:, None]
                network.weights[name] -= gradient
            batch_size = min(batch_size + 1, config.last_batch)
        n_tokens += len(tokens.values)
    return network, n_tokens


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each slice's token-weighted mean across replicas, storing only running sums."""
    sums: dict[int, np.ndarray] = {}
    token_totals: dict[int, int] = {}
    for batch in filter(len, batches):
        slice_ids = batch["slice"].to_pylist()
        counts = batch["n_tokens"].to_pylist()
        for slice_id, n_tokens, weights in zip(
            slice_ids, counts, to_matrix(batch["weights"])
        ):
            sums[slice_id] = sums.get(slice_id, 0) + n_tokens * weights.astype(
                np.float64
            )
            token_totals[slice_id] = token_totals.get(slice_id, 0) + n_tokens
    if sums:
        means = np.array(
            [sums[slice_id] / n_tokens for slice_id, n_tokens in token_totals.items()]
        )
        yield _to_slice_batch(
            np.array(list(token_totals)), np.array(list(token_totals.values())), means
        )


def _to_slice_batch(
    slice_ids: np.ndarray, n_tokens: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    columns = [
        slice_ids.astype(np.int32),
        n_tokens,
        from_matrix(weights.astype(np.float32)),
    ]
    return pa.record_batch(columns, ["slice", "n_tokens", "weights"])
