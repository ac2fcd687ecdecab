"""Expressions for numeric parsing, ratios and binning."""

from collections.abc import Sequence
from itertools import pairwise

from tickertone.functions.text import full_match

# The cast validates the syntax, but on its own it would also accept ' 1', '1f' or '0x1p1'.
_DECIMAL = "[0-9.eE+-]++"


def finite_or_null(number: str) -> str:
    """Return the number, or null if it is NaN or infinite.

    Modulo infinity yields the number itself or NaN, so an expensive argument is evaluated once.
    """
    return f"nanvl(({number}) % double('infinity'), NULL)"


def to_double(text: str) -> str:
    """Parse a decimal string as a finite double, or return null, e.g. for '', 'NaN' or '1f'."""
    return finite_or_null(
        f"CASE WHEN {full_match(text, _DECIMAL)} THEN try_cast({text} AS DOUBLE) END"
    )


def sentiment_to_int(text: str) -> str:
    """Truncate a decimal string toward zero; null if invalid, non-finite or outside int32 range."""
    return f"try_cast({to_double(text)} AS INT)"


def follower_ratio(followers: str, friends: str) -> str:
    """Return the ratio of followers to accounts followed, or null if the account follows nobody."""
    return f"try_divide({followers}, {friends})"


def bin_right_closed(value: str, edges: Sequence[float]) -> str:
    """Return the zero-based index of the value's ``(lo, hi]`` bin, or null if out of range."""
    if len(edges) < 2 or any(lo >= hi for lo, hi in pairwise(edges)):
        raise ValueError(
            f"Bin edges must be two or more increasing numbers, not {edges}"
        )
    cases = " ".join(
        f"WHEN {value} > {float(lo)}D AND {value} <= {float(hi)}D THEN {bin_index}"
        for bin_index, (lo, hi) in enumerate(pairwise(edges))
    )
    return f"CASE {cases} END"


def dot(left: str, right: str) -> str:
    """Return the dot product of two arrays of equal length."""
    products = f"zip_with({left}, {right}, (a, b) -> a * b)"
    return f"aggregate({products}, 0D, (total, product) -> total + product)"
