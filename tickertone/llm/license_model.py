"""Licence scanner training: sparse logistic regressions on a paragraph's word n-grams.

There is one regression per family, so a paragraph can be dual-licensed, and one for notices of any
kind, which detects licences outside the known families. The examples are notices generated from
the templates and background paragraphs. All regressions are Platt-scaled on held-out examples.
"""

import random
import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickertone.llm.fitting import Adam, sigmoid
from tickertone.llm.license_notices import (
    NOTICE_TEMPLATES,
    NOTICE_PREFIXES,
    MENTION_TEMPLATES,
    NOTICE_SUFFIXES,
    LicenseFamily,
)

UNKNOWN = "unknown"

_HELD_OUT_SHARE = 0.25
_MIN_EXAMPLES_PER_GRAM = 5


@dataclass(frozen=True)
class LicenseTrainingConfig:
    """Sampling settings and hyperparameters for training the licence scanner.

    The background sample takes one paragraph from each of at most ``max_paragraphs`` documents.
    Paragraphs longer than ``max_paragraph_chars`` characters are dropped.
    """

    max_paragraphs: int = 2000
    max_paragraph_chars: int = 4000
    examples_per_class: int = 400
    sparsity: float = 2e-5
    n_steps: int = 800
    batch_examples: int = 256
    rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class LicenseModel:
    """The ``bias`` and per-n-gram ``weights`` as calibrated log odds: one per family, then one for
    any notice. ``templates`` holds the word bigrams of each family's templates."""

    bias: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]


def train_license_model(
    background: Sequence[str],
    families: Mapping[str, LicenseFamily],
    config: LicenseTrainingConfig,
) -> LicenseModel:
    """Train the family classifiers with ``background`` paragraphs, if any, as negative examples."""
    phrases, contexts, classes = zip(*_build_examples(background, families, config))
    ngram_counts = Counter(ngram for ngrams in phrases for ngram in ngrams)
    vocabulary = sorted(
        ngram for ngram, n in ngram_counts.items() if n >= _MIN_EXAMPLES_PER_GRAM
    )
    ngram_index = {ngram: column for column, ngram in enumerate(vocabulary)}
    features = np.zeros((len(classes), len(ngram_index)), bool)
    for row, phrase, context in zip(features, phrases, contexts):
        row[
            [ngram_index[ngram] for ngram in ngram_index.keys() & (phrase | context)]
        ] = True
    labels = np.array(
        [
            [*(name in label_set for name in families), bool(label_set)]
            for label_set in classes
        ]
    )

    n_held_out = int(len(labels) * _HELD_OUT_SHARE)
    weights, bias = _fit_sparse(features[n_held_out:], labels[n_held_out:], config)
    slope, intercept = _platt_scaling(
        features[:n_held_out] @ weights + bias, labels[:n_held_out]
    )
    weights = np.round(weights * slope, 2)
    return LicenseModel(
        bias=np.round(bias * slope + intercept, 2).tolist(),
        weights={
            ngram: row.tolist() for ngram, row in zip(vocabulary, weights) if row.any()
        },
        templates={
            name: [
                sorted(_pairs(_tokenize(template))) for template in family.templates()
            ]
            for name, family in families.items()
        },
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def _pairs(words: list[str]) -> set[str]:
    return set(map(" ".join, pairwise(words)))


def _extract_ngrams(text: str) -> set[str]:
    words = _tokenize(text)
    return _pairs(words).union(words)


def _build_examples(
    background: Sequence[str],
    families: Mapping[str, LicenseFamily],
    config: LicenseTrainingConfig,
) -> list[tuple[set[str], set[str], set[str]]]:
    """Return shuffled examples as tuples of (phrase n-grams, context n-grams, classes)."""
    rng = random.Random(config.seed)
    names = [name for family in families.values() for name in family.names] or [""]
    contexts = [_extract_ngrams(paragraph) for paragraph in background] or [set()]

    def generate_notice(label: str) -> str:
        if label == UNKNOWN:
            random_name = "".join(rng.choices(string.ascii_lowercase, k=7))
            family = LicenseFamily(
                (f"{random_name} License", f"{random_name} Public License")
            )
        else:
            family = families[label]
        phrase = rng.choice(family.names + family.passages)
        if phrase in family.passages:
            return phrase
        return f"{rng.choice(NOTICE_PREFIXES)} {rng.choice(NOTICE_TEMPLATES).format(phrase)} {rng.choice(NOTICE_SUFFIXES)}"

    examples = []
    for _ in range(config.examples_per_class):
        for label in (*families, UNKNOWN):
            labels = [label]
            if label != UNKNOWN and rng.random() < 0.15:
                labels.append(rng.choice(list(families)))
            context = rng.choice(contexts) if rng.random() < 0.5 else set()
            examples.append(
                (
                    _extract_ngrams(" or ".join(map(generate_notice, labels))),
                    context,
                    set(labels),
                )
            )
        for mention in MENTION_TEMPLATES:
            examples.append(
                (_extract_ngrams(mention.format(rng.choice(names))), set(), set())
            )
            examples.append((set(), rng.choice(contexts), set()))
    rng.shuffle(examples)
    return examples


def _fit_sparse(
    features: np.ndarray, labels: np.ndarray, config: LicenseTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases with L1 regularisation, then set near-zero weights to zero."""
    weights = np.zeros((features.shape[1], labels.shape[1]), np.float32)
    bias = np.log(labels.mean(axis=0, dtype=np.float32))
    optimiser = Adam(
        {"weights": weights, "bias": bias}, config.rate, config.n_steps, 1e-3
    )
    rng = np.random.default_rng(config.seed)
    for rows in rng.integers(
        len(features), size=(config.n_steps, config.batch_examples)
    ):
        batch = features[rows].astype(np.float32)
        errors = (sigmoid(batch @ weights + bias) - labels[rows]) / len(rows)
        gradient = batch.T @ errors + config.sparsity * np.sign(weights)
        optimiser.step({"weights": gradient, "bias": errors.sum(axis=0)})
    return np.where(np.abs(weights) < 0.1, 0, weights).astype(np.float64), bias.astype(
        np.float64
    )


def _platt_scaling(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a slope and intercept for each column of logits to Platt's (1999) smoothed targets."""
    n_true = labels.sum(axis=0)
    targets = np.where(
        labels, (n_true + 1) / (n_true + 2), 1 / (len(labels) - n_true + 2)
    )
    slope = np.ones(len(n_true))
    intercept = np.zeros(len(n_true))
    n_steps = 200
    optimiser = Adam({"slope": slope, "shift": intercept}, 0.05, n_steps)
    for _ in range(n_steps):
        errors = sigmoid(logits * slope + intercept) - targets
        optimiser.step(
            {"slope": (errors * logits).mean(axis=0), "shift": errors.mean(axis=0)}
        )
    return slope, intercept
