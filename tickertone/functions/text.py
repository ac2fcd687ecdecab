"""Expressions for matching and tokenizing post text and extracting tags."""

from collections.abc import Iterable

from tickertone.functions.sql import literal

# Java's Alnum class matches only ASCII letters and digits.
TOKEN = r"\p{Alnum}++"
PLAIN_WORD = f"(?<![^ ]){TOKEN}(?![^ ])"
HASHTAG = "#(?<![^ ]#)[^ ]*+"
CASHTAG = r"\$([A-Za-z]+(?:\.[A-Za-z]+)?)"
MENTION = "@([A-Za-z0-9_]+)"


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check whether the text contains any of the substrings, ignoring word boundaries."""
    predicate = " OR ".join(
        f"contains({text}, {literal(substring)})" for substring in substrings
    )
    return f"({predicate or 'false'})"


def string_or_empty(text: str) -> str:
    """Replace null with an empty string."""
    return f"coalesce({text}, '')"


def text_length(text: str) -> str:
    """Return the length in UTF-16 code units, to match stored posts. Most emoji count as two."""
    code_units = f"int(octet_length(encode({text}, 'UTF-16BE')) div 2)"
    return (
        f"if(octet_length({text}) = length({text}), octet_length({text}), {code_units})"
    )


def extract_hashtags(text: str) -> str:
    """Extract space-separated tokens that start with '#', preserving order, case and duplicates."""
    tags = f"regexp_extract_all({text}, {literal(HASHTAG)}, 0)"
    return f"if(NOT contains({text}, '#'), array(), {tags})"


def only_words(text: str) -> str:
    """Keep only the space-separated words made up entirely of ASCII letters and digits."""
    words = f"regexp_extract_all({text}, {literal(PLAIN_WORD)}, 0)"
    return string_or_empty(f"array_join({words}, ' ')")


def word_tokens(text: str) -> str:
    """Tokenize text into runs of ASCII letters and digits, preserving case.

    Lowercase the tokens rather than the text: some non-ASCII letters become ASCII when lowercased.
    """
    return f"regexp_extract_all({text}, {literal(TOKEN)}, 0)"


def extract_cashtags(text: str) -> str:
    """Extract distinct uppercase symbols from cashtags such as '$qv' or '$KRZ.B'."""
    matches = f"regexp_extract_all({text}, {literal(CASHTAG)}, 1)"
    return f"array_distinct(transform({matches}, name -> upper(name)))"


def extract_mentions(text: str) -> str:
    """Extract distinct lowercase account names from '@name' mentions."""
    matches = f"regexp_extract_all({text}, {literal(MENTION)}, 1)"
    return f"array_distinct(transform({matches}, name -> lower(name)))"
