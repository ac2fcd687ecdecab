"""Expressions for sentence splitting, five-class sentiment and text-level scores."""

from collections.abc import Mapping

from tickertone.functions.sql import is_in, literal
from tickertone.functions.text import word_tokens

VERY_NEGATIVE, NEUTRAL, VERY_POSITIVE = 0, 2, 4

SENTENCE_BREAK = r"\s(?<=[.!?]\s)"
WHITE_SPACE = " \t\n\x0b\f\r"


def split_sentences(text: str) -> str:
    """Split text on whitespace after '.', '!' or '?' into trimmed, non-empty sentences."""
    sentences = f"split({text}, {literal(SENTENCE_BREAK)})"
    trimmed = f"transform({sentences}, piece -> btrim(piece, {literal(WHITE_SPACE)}))"
    return f"array_remove({trimmed}, '')"


def clamp_class(score: str) -> str:
    """Clamp an integer score to the range of the five sentiment classes."""
    return f"int(least({VERY_POSITIVE}, greatest({VERY_NEGATIVE}, {score})))"


def lexicon_class(sentence: str, lexicon: Mapping[str, int]) -> str:
    """Classify a sentence by adding its token polarities to neutral and clamping the result.

    Words are grouped by polarity into ``IN`` lists, which Spark turns into hash sets. A map literal
    would require a linear scan.
    """
    words_by_polarity: dict[int, list[str]] = {}
    for word, polarity in lexicon.items():
        if polarity:
            words_by_polarity.setdefault(polarity, []).append(word)
    if not words_by_polarity:
        return str(NEUTRAL)
    is_polar = is_in(
        "lower(token)", (word for word, polarity in lexicon.items() if polarity)
    )
    cases = " ".join(
        f"WHEN {is_in('lower(token)', words)} THEN {polarity}"
        for polarity, words in sorted(words_by_polarity.items())
    )
    polar_tokens = f"filter({word_tokens(sentence)}, token -> {is_polar})"
    return clamp_class(
        f"aggregate({polar_tokens}, {NEUTRAL}L, (score, token) -> score + CASE {cases} END)"
    )


def weighted_sentiment(sentences: str) -> str:
    """Return the length-weighted mean class of ``array<struct<length, label>>``; null if empty."""
    weighted_sum = (
        f"aggregate({sentences}, 0L, (total, s) -> total + s.label * bigint(s.length))"
    )
    return f"try_divide({weighted_sum}, aggregate({sentences}, 0L, (total, s) -> total + s.length))"


def dominant_sentiment(sentences: str) -> str:
    """Return the class of the longest scored sentence (the first on a tie), or null if empty."""
    sort_keys = (
        f"transform({sentences}, (s, i) -> struct(s.length, -i AS earliness, s.label))"
    )
    return f"array_max({sort_keys}).label"
