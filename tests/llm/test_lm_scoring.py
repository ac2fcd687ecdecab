"""Tests for the attention network and LM scores against token-by-token and unigram references."""

import math
import pickle
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import create_documents_df, edge_case_rows, prose
from tickertone.llm.attention import NO_TARGET, Network
from tickertone.llm.lm_scoring import LanguageModel, fit_language_model, score_documents
from tickertone.llm.word_counts import count_words, split_lowercase_words
from tickertone.llm.word_list import WordIndex

ANIMALS = "cat dog fox hen owl pig rat bee".split()


def make_repeated_word_text(
    rng: random.Random, n_sentences: int, faithful: bool = True
) -> str:
    """Generate sentences whose last word repeats the first, so predicting it requires attention.

    If ``faithful`` is false, the last words are shuffled across sentences.
    """
    first_words = rng.choices(ANIMALS, k=n_sentences)
    last_words = first_words if faithful else rng.sample(first_words, n_sentences)
    return " ".join(
        f"{first} sees another {last} ." for first, last in zip(first_words, last_words)
    )


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(0)
    return [
        (100 + i, make_repeated_word_text(rng, 200)) for i in range(400)
    ] + edge_case_rows()[:9]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_language_model(create_documents_df(spark, training_rows))


def reference_next_token_probs(network: Network, context: list[int]) -> np.ndarray:
    """Compute the next-token distribution for a context with a simple, unbatched forward pass."""

    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits - np.logaddexp.reduce(logits))

    weights = {
        name: array.astype(np.float64) for name, array in network.weights.items()
    }
    embeds = weights["embedding"][context[::-1]]
    attention = softmax(
        embeds @ (embeds[0] @ weights["query"]) + weights["distance"][: len(embeds), 0]
    )
    residual = embeds[0] + attention @ embeds @ weights["mix"]
    hidden = (
        residual + np.maximum(residual @ weights["expand"], 0) @ weights["contract"]
    )
    class_probs = softmax(weights["class"] @ hidden + weights["class_bias"][:, 0])
    logits = weights["token"] @ hidden + weights["token_bias"][:, 0]
    logits_by_class = np.split(logits, network.class_offsets[1:-1])
    return np.concatenate(
        [prob * softmax(x) for prob, x in zip(class_probs, logits_by_class)]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = Network.initial(1 / np.arange(1.0, 60), 4, 6, seed=0)
    weights = {name: rng.normal(array, 0.3) for name, array in initial.weights.items()}
    inputs = rng.integers(0, 59, (9, 6))
    targets = rng.integers(0, 59, (9, 4))
    targets[0, 2:] = NO_TARGET

    def loss(**overrides: np.ndarray) -> float:
        network = Network(weights | overrides, initial.class_offsets)
        return -network.log_probabilities(inputs, targets).sum()

    gradients = Network(weights, initial.class_offsets).gradients(inputs, targets)
    for name, array in weights.items():
        step = 1e-6 * rng.normal(size=array.shape)
        finite_diff = (loss(**{name: array + step}) - loss(**{name: array - step})) / 2
        assert (gradients[name] * step).sum() == pytest.approx(
            finite_diff, rel=1e-5
        ), name


@pytest.mark.parametrize("huge", ["query", "class", "token"])
def test_network_is_numerically_stable_with_large_logits(huge):
    rng = np.random.default_rng(1)
    initial = Network.initial(1 / np.arange(1.0, 60), 4, 6, seed=0)
    weights = {name: rng.normal(array, 0.7) for name, array in initial.weights.items()}
    weights[huge] *= 100 if huge == "query" else 10
    reference = Network(weights, initial.class_offsets)
    network = initial.with_vector(reference.as_vector())
    inputs = rng.integers(0, 59, (9, 6))
    targets = rng.integers(0, 59, (9, 4))
    expected = [
        math.log(
            reference_next_token_probs(reference, window[: 3 + pos].tolist())[token]
        )
        for window, tokens in zip(inputs, targets)
        for pos, token in enumerate(tokens)
    ]
    actual = network.log_probabilities(inputs, targets).ravel()
    assert actual == pytest.approx(expected, rel=1e-3, abs=1e-3)
    gradients = network.gradients(inputs, targets)
    for name, gradient in reference.gradients(inputs, targets).items():
        assert gradients[name] == pytest.approx(
            gradient, abs=1e-3 * np.abs(gradient).max()
        ), name


def test_batch_state_does_not_leak_into_later_batches_or_pickles():
    rng = np.random.default_rng(2)
    network = Network.initial(1 / np.arange(1.0, 900), 16, 32, 0)
    inputs = rng.integers(0, 899, (150, 32))
    targets = rng.integers(-1, 899, (150, 24))
    initial_pickle_size = len(pickle.dumps(network))
    full_grads = network.gradients(inputs, targets)
    scores = network.log_probabilities(inputs, targets)
    batches = [slice(0, 1), slice(1, 131), slice(131, 150)]
    batch_grads = [
        network.gradients(inputs[batch], targets[batch]) for batch in batches
    ]
    for name, gradient in full_grads.items():
        assert sum(grads[name] for grads in batch_grads) == pytest.approx(
            gradient, abs=1e-2
        ), name
    batch_scores = [
        network.log_probabilities(inputs[batch], targets[batch]) for batch in batches
    ]
    assert np.concatenate(batch_scores) == pytest.approx(scores, rel=1e-5)
    assert len(pickle.dumps(network)) < initial_pickle_size + 1000


def test_windows_score_each_token_once_from_earlier_tokens_only(model):
    subwords, rng = model.subwords, random.Random(1)
    texts = [
        "",
        "cat " * 22 + "dog",
        "cat " * 24,
        make_repeated_word_text(rng, 30),
        "Cat zebra",
    ]
    words = split_lowercase_words(pa.array(texts))
    tokens = subwords.tokens(words)
    scores = subwords.score(words)["score"]
    eos_id = subwords.numbers[-1]
    unk_id = subwords.numbers.max()
    n_padding = subwords.window - subwords.stride + 1
    for row, score in enumerate(scores):
        sequence = [eos_id] * n_padding + tokens.row(row).tolist()
        expected = 0.0
        for pos, token in enumerate(tokens.row(row)):
            context = sequence[pos - pos % subwords.stride : n_padding + pos]
            probs = reference_next_token_probs(subwords.network, context)
            assert probs.sum() == pytest.approx(1)
            expected += math.log10(probs[token] / np.sum(subwords.numbers == token))
        assert sequence[-1] == eos_id and score == pytest.approx(expected, rel=1e-4)
    assert unk_id in tokens.row(4)


def test_frequent_words_use_cached_encodings(model, monkeypatch):
    subwords = model.subwords
    encode = model.subwords.encoder.encode
    encoded_words = []

    def encode_spy(words: pa.Array):
        encoded_words.extend(words.to_pylist())
        return encode(words)

    monkeypatch.setattr(type(subwords.encoder), "encode", staticmethod(encode_spy))
    tokens = subwords.tokens(
        split_lowercase_words(pa.array(["Cat sees zebra sees dog"]))
    )
    ids = encode(pa.array([" cat sees zebra sees dog"])).values
    assert tokens.values.tolist() == subwords.numbers[[*ids, -1]].tolist()
    assert encoded_words == [" zebra"]


def test_word_index_distinguishes_words_with_same_prefix_and_suffix():
    similar_words = [f"same-start-{middle}-same-end" for middle in "abcd"]
    vocabulary = ["", "a", "a\0", "né", *similar_words[:3]]
    queries = pa.array(["skipped", *vocabulary, similar_words[3], "b"])[1:]
    assert WordIndex(pa.array(vocabulary)).places(queries).tolist() == [
        *range(7),
        -1,
        -1,
    ]
    assert WordIndex(queries[:0]).places(queries).tolist() == [-1] * 9
    assert WordIndex(queries).places(queries[:0]).tolist() == []


def test_model_learns_dependencies_that_unigram_counts_miss(spark, model):
    rng = random.Random(2)
    docs = create_documents_df(
        spark,
        [
            (1, make_repeated_word_text(rng, 300)),
            (2, make_repeated_word_text(rng, 300, faithful=False)),
        ],
    )
    repeated, shuffled = score_documents(docs, model).sort("doc_id").collect()
    assert repeated.base_score == pytest.approx(shuffled.base_score, rel=0.01)
    # The log loss per sentence is log10(8) if only the first word is random, and double if both are.
    assert (
        repeated.score
        > -1.5 * 300 * math.log10(8)
        > -2 * 300 * math.log10(8)
        > shuffled.score
    )


@pytest.mark.parametrize("max_frequent", [0, 5, 1000])
def test_base_scores_match_unigram_reference(spark, model, training_rows, max_frequent):
    def tokenize(text: str | None) -> list[bytes | None]:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    rows = [*edge_case_rows(), *training_rows[:3], (7, prose(random.Random(3), 50))]
    expected = [
        (
            doc_id,
            len(freqs),
            sum(n > 0 for n in freqs),
            sum(math.log10((n + 0.1) / total) for n in freqs),
        )
        for doc_id, text in rows
        for freqs in [[counts[token] for token in tokenize(text)]]
    ]
    word_counts = count_words(create_documents_df(spark, training_rows), max_frequent)
    assert word_counts.n_tokens == counts.total()
    assert len(word_counts.frequent.words) <= max_frequent
    result = score_documents(
        create_documents_df(spark, rows), LanguageModel(model.subwords, word_counts)
    )
    assert_rows_equal(
        result.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert result.filter(
        "score < 0 AND score > -1e9 AND perplexity > 1"
    ).count() == len(rows)


def test_empty_corpus_produces_untrained_model(spark, no_docs):
    untrained = fit_language_model(no_docs)
    assert_rows_equal(score_documents(no_docs, untrained), [])
    (row,) = score_documents(
        create_documents_df(spark, [(1, "two words")]), untrained
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -20 < row.score < 0
