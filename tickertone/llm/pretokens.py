r"""Vectorized pre-tokenization for byte-level BPE, which encodes each pre-token independently.

Uses array operations on a whole block of texts to reproduce the splits of the standard regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import os
import re
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tiktoken

from tickertone.llm.ragged import Ragged, concat_ranges
from tickertone.llm.texts import SPACE, Units

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the path of {name}, or set TOKENIZER_DIR to the folder holding it"
        )
    return os.path.join(directory, name)


class PreTokenizer:
    """Splits texts by the regex above, after extracting ``special_tokens`` as whole pre-tokens."""

    def __init__(self, special_tokens: Sequence[bytes] = ()):
        self._range_starts, self._range_kinds = _character_ranges()
        ascii_classes = self._kinds_of(np.arange(0x80)).tobytes()
        self._byte_kinds = ascii_classes.ljust(0x100, bytes([_OTHER]))
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def split(self, texts: pa.Array) -> Units:
        data = Ragged.of_bytes(texts)
        boundaries = np.flatnonzero(self.cuts(data))
        pretokens = Ragged(data.values, boundaries).to_binary()
        return Units.of(pretokens, np.searchsorted(boundaries, data.offsets))

    def cuts(self, texts: Ragged) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, plus a trailing True for the end."""
        data = texts.values
        special_starts, special_stops = self._find_specials(texts)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[
            np.concatenate([texts.offsets, special_starts, special_stops])
        ] = True
        char_classes = self._kinds(data)
        class_changes = char_classes[1:] != char_classes[:-1]
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= class_changes & (data[:-1] != SPACE)
        # Split off the last whitespace character before non-whitespace. If it is a space, it
        # becomes the prefix of the next pre-token.
        last_whitespace = np.flatnonzero(
            class_changes & (char_classes[:-1] == _BLANK) & ~is_hard_boundary[1:-1]
        )
        is_boundary[_character_starts(data, last_whitespace)] = True
        _split_contractions(data, is_boundary, is_hard_boundary)
        is_boundary[
            concat_ranges(special_starts + 1, special_stops - special_starts - 1)
        ] = False
        return is_boundary

    def _find_specials(self, texts: Ragged) -> np.ndarray:
        spans = []
        if self._specials and self._specials.search(data := texts.values.data):
            for start, stop in zip(texts.offsets[:-1], texts.offsets[1:]):
                spans += [
                    match.span() for match in self._specials.finditer(data, start, stop)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._byte_kinds), np.uint8
        )
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        multibyte_positions = concat_ranges(lead_positions, widths)
        multibyte_classes = self._kinds_of(
            _code_points(data[multibyte_positions].tobytes().decode())
        )
        char_classes[multibyte_positions] = np.repeat(multibyte_classes, widths)
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        return self._range_kinds[
            np.searchsorted(self._range_starts, code_points, "right") - 1
        ]


def _character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    while (is_continuation := (data[positions] & 0xC0) == 0x80).any():
        positions = positions - is_continuation
    return positions


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            starts = starts[~is_hard_boundary[starts + offset]]
            starts = starts[data[starts + offset] == byte]
        is_boundary[starts + 1] = False
        is_boundary[starts + len(contraction)] = True


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _character_ranges() -> tuple[np.ndarray, np.ndarray]:
    """Return the first code point and the class of each contiguous character-class range.

    What counts as a letter depends on the Unicode version, which differs between Python and the
    tokenizer libraries, so every character is classified with tiktoken's regex engine.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "ignore")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_BLANK, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "characters", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            _code_points(bytes(matcher.encode_ordinary(characters)).decode())
        ] = char_class
    starts = np.flatnonzero(np.diff(char_classes, prepend=-1))
    return starts, char_classes[starts]
