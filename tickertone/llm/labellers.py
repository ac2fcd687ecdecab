"""Heuristic labellers that vote on whether a text is prose, and a label model that weights them.

The heuristics follow those published for web corpora (Raffel et al. 2020, Rae et al. 2021), but use
no word list. They suit scripts that separate words with spaces. They overlap on purpose: their
agreement is used to estimate their accuracies without labels (Dawid and Skene 1979).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickertone.llm.fitting import sigmoid
from tickertone.llm.ragged import Ragged, concat_ranges
from tickertone.llm.texts import split_words

GOOD, ABSTAIN, BAD = 1, 0, -1

# Features derived from a word's spelling.
WORD_PATTERNS = {
    "has_letter": r"\pL",
    "plain": r"^[\p{Ps}\p{Pi}\"'¿¡]?[\pL\pM]+([-'’][\pL\pM]+)*[.,;:!?]?[\p{Pe}\p{Pf}\"']?[.,]?$",
    "short_lower_case": r"^[\p{Ll}\p{Lo}]{1,4}$",
    "capitals": r"\p{Lu}\p{Lu}",
    "symbol": r"[\pS#%&*@\\_•]",
    "marks_in_a_row": r"[\pP\pS]{2}",
    "ends_sentence": r"[\pL\pM\pN][.!?؟।][\p{Pe}\p{Pf}\"']?$",
}
# Features derived from the preceding words in the same text.
REPETITION_FEATURES = ("same_as_previous", "word_seen_before", "trigram_seen_before")
WORD_FEATURES = (*WORD_PATTERNS, *REPETITION_FEATURES)

# Priors for labeller accuracy and class balance, and their strength as a pseudo-count of votes.
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_VOTES = 20

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MarkedWords:
    """The hash and feature bitmask (``marks``) of each word in a batch of texts."""

    hashes: np.ndarray
    marks: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "MarkedWords":
        words = split_words(texts)
        pattern_flags = np.zeros(len(words.distinct), np.uint16)
        for bit, pattern in enumerate(WORD_PATTERNS.values()):
            matches = pc.match_substring_regex(words.distinct, pattern)
            pattern_flags |= matches.cast(pa.uint16()).to_numpy() << bit
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        hashes = words.look_up(hashes).values
        flags = words.look_up(pattern_flags)

        position = concat_ranges(0, flags.lengths)
        word_keys = hashes + flags.row_numbers().astype(np.uint64)
        previous = np.roll(word_keys, 1)
        trigrams = (
            np.roll(previous, 1) * HASH_MULTIPLIER + previous
        ) * HASH_MULTIPLIER + word_keys
        trigrams[position < 2] = 0
        repetition_masks = (
            (word_keys == previous) & (position >= 1),
            pd.Series(word_keys).duplicated().to_numpy(),
            pd.Series(trigrams).duplicated().to_numpy() & (position >= 2),
        )
        for bit, is_repeated in enumerate(repetition_masks, len(WORD_PATTERNS)):
            flags.values[:] |= is_repeated.astype(np.uint16) << bit
        return cls(hashes, flags)

    def share(self, feature: str) -> np.ndarray:
        """Return the fraction of each text's words that have the feature."""
        has_feature = self.marks.with_values(
            self.marks.values >> WORD_FEATURES.index(feature) & 1
        )
        return has_feature.sums() / np.maximum(has_feature.lengths, 1)


@dataclass(frozen=True)
class Labeller:
    """A labelling function that thresholds the fraction of words with the feature ``trait``.

    It votes at or beyond the ``good`` and ``bad`` thresholds. It abstains between the two, and on
    texts of fewer than ``min_words`` words.
    """

    trait: str
    good: float
    bad: float
    min_words: int = 1

    def vote(self, words: MarkedWords) -> np.ndarray:
        score = (words.share(self.trait) - self.bad) / (self.good - self.bad)
        too_short = words.marks.lengths < self.min_words
        return np.select(
            [too_short, score >= 1, score <= 0], [ABSTAIN, GOOD, BAD], ABSTAIN
        )


LABELLERS = (
    Labeller("has_letter", good=0.8, bad=0.7),
    Labeller("plain", good=0.75, bad=0.6),
    Labeller("short_lower_case", good=0.15, bad=0.1, min_words=20),
    Labeller("capitals", good=0.2, bad=0.4, min_words=3),
    Labeller("symbol", good=0.1, bad=0.3),
    Labeller("marks_in_a_row", good=0.1, bad=0.3),
    Labeller("ends_sentence", good=0.02, bad=0.005, min_words=50),
    Labeller("same_as_previous", good=0.1, bad=0.3, min_words=5),
    Labeller("word_seen_before", good=0.7, bad=0.85, min_words=10),
    Labeller("trigram_seen_before", good=0.3, bad=0.6, min_words=8),
)


def apply_labellers(words: MarkedWords, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.stack([labeller.vote(words) for labeller in labellers], axis=1).astype(
        np.int8
    )


@dataclass(frozen=True)
class LabelModel:
    """A model of each labeller's accuracy on good and bad texts, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, n_iterations: int = 100
    ) -> "LabelModel":
        """Fit by expectation-maximisation on distinct vote patterns and their text counts."""

        def smoothed_rate(
            weights: np.ndarray, hits: np.ndarray, trials: np.ndarray, prior: float
        ):
            return (weights @ hits + _PRIOR_VOTES * prior) / (
                weights @ trials + _PRIOR_VOTES
            )

        voted = votes != ABSTAIN
        p_good = np.zeros(len(votes))
        p_bad = np.zeros(len(votes))
        for _ in range(n_iterations + 1):
            model = cls(
                float(smoothed_rate(counts, p_good, p_good + p_bad, _PRIOR_GOOD_SHARE)),
                smoothed_rate(counts * p_good, votes == GOOD, voted, _PRIOR_ON_GOOD),
                smoothed_rate(counts * p_bad, votes == BAD, voted, _PRIOR_ON_BAD),
            )
            p_good = model.posterior(votes)
            p_bad = 1 - p_good
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        good_evidence = (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
        bad_evidence = (votes == BAD) @ np.log(specificity / (1 - sensitivity))
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + good_evidence
            - bad_evidence
        )
