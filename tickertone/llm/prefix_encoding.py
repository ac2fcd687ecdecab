"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible,
meaning that it re-encodes to the same two tokens in isolation. Each prefix therefore has one valid
last token: the token ending there that is compatible with the last token of the preceding prefix.
Backtracking through a table of these tokens recovers the ids. The table stays valid when bytes are
appended, and an edit only requires recomputing nearby entries.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from tickertone.llm.pretokens import PreTokenizer, get_tokenizer_path
from tickertone.llm.ragged import (
    Ragged,
    iter_batch_slices,
    concat_ranges,
    to_struct_array,
)
from tickertone.llm.texts import compute_text_column, whole_text

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

_BLOCK_BYTES = 8 << 20
_BLOCK_IDS = 1 << 17
_MAX_CACHED_PAIRS = 1 << 19


def encode(docs: DataFrame, encoder: "PrefixEncoder") -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching tiktoken without special tokens.

    Null or empty text produces no ids. Duplicate rows and null ids are preserved, and empty input
    returns no rows.
    """
    ids = compute_text_column(encoder.encode, "array<int>", block_bytes=_BLOCK_BYTES)
    return docs.select("doc_id", ids.alias("ids"))


def decode(ids: Column | str, encoder: "PrefixEncoder") -> Column:
    """Decode token ids to bytes. Null decodes to empty bytes, and an unknown id raises an error."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in iter_batch_slices(
                Ragged.of_lists(id_lists).lengths, _BLOCK_IDS
            ):
                yield encoder.decode(id_lists[rows])

    return arrow_udf(decode_batches, "binary")(ids)


def build_prefix_tables(docs: DataFrame, encoder: "PrefixEncoder") -> DataFrame:
    """Return ``doc_id`` and ``last_tokens`` (one entry per byte) for incremental re-encoding."""
    tables = compute_text_column(encoder.tabulate, "array<int>", block_bytes=_BLOCK_IDS)
    return docs.select("doc_id", tables.alias("last_tokens"))


def append_texts(tables: DataFrame, encoder: "PrefixEncoder") -> DataFrame:
    """Append text via ``apply_edits``, given rows of ``doc_id``, ``last_tokens`` and ``suffix``."""
    edit_exprs = ("size(last_tokens) AS start", "NULL AS stop", "suffix AS replacement")
    return apply_edits(tables.selectExpr("doc_id", "last_tokens", *edit_exprs), encoder)


def apply_edits(edits: DataFrame, encoder: "PrefixEncoder") -> DataFrame:
    """Replace bytes ``start`` to ``stop`` of each text with ``replacement`` and re-encode it.

    Texts are represented by their ``last_tokens``. Returns ``doc_id``, the updated ``last_tokens``,
    the ``ids`` of the edited text and ``n_recomputed``, the number of table entries recomputed.
    Out-of-range offsets are clamped, and offsets inside a multi-byte character move to its first
    byte. A null ``start`` defaults to 0, and a null or smaller ``stop`` is set to ``start``.
    """

    def edit_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_batch_slices(
                Ragged.of_lists(batch.field(0)).lengths, _BLOCK_IDS
            ):
                yield encoder.edit(*batch[rows].flatten())

    edit = struct(
        "last_tokens",
        expr("nvl(bigint(start), 0) AS start"),
        expr("nvl(bigint(stop), 0) AS stop"),
        whole_text("replacement").alias("replacement"),
    )
    result = arrow_udf(
        edit_batches, "last_tokens array<int>, ids array<int>, n_recomputed long"
    )(edit)
    return edits.select("doc_id", result.alias("result")).select("doc_id", "result.*")


class PrefixEncoder:
    """A BPE encoder whose token ids are ranks: the 256 single bytes, then the merges in order."""

    def __init__(self, tokens: Sequence[bytes]):
        if sorted(tokens[:256]) != [bytes([byte]) for byte in range(256)]:
            raise ValueError("The first 256 ranks must be the single bytes")
        self._splitter = PreTokenizer()
        self._spellings = Ragged.of_bytes(pa.array(tokens, pa.binary()))
        self._lengths = [len(token) for token in tokens]
        self._longest = max(self._lengths)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._find_merges(tokens)
        self._known_pairs: dict[int, bool] = {}
        self._endings = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self._endings.add_word(token.decode("latin-1"), rank)
        self._endings.make_automaton()

    @classmethod
    def load(cls, path: str | None = None) -> "PrefixEncoder":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            Path(path or get_tokenizer_path(DEFAULT_RANKS)).read_bytes().splitlines()
        )
        tokens = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, lines)
        }
        if tokens.keys() != set(range(len(lines))):
            raise ValueError("The ranks must count up from 0 without gaps")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokens = self._splitter.split(texts).sorted()
        ids = _to_ragged(map(self._read_back, self._tables(pretokens.distinct)))
        return ids.expand(pretokens.codes).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = Ragged.of_lists(id_lists)
        if ((ids.values < 0) | (ids.values >= len(self._lengths))).any():
            raise ValueError("A token id is not in the vocabulary")
        return self._spellings.expand(ids).to_binary()

    def tabulate(self, texts: pa.Array) -> pa.Array:
        pretokens = self._splitter.split(texts).sorted()
        return (
            _to_ragged(self._tables(pretokens.distinct))
            .expand(pretokens.codes)
            .to_lists()
        )

    def edit(
        self,
        last_tokens: pa.Array,
        starts: pa.Array,
        stops: pa.Array,
        replacements: pa.Array,
    ) -> pa.Array:
        old_tables = Ragged.of_lists(last_tokens)
        replacement_bytes = Ragged.of_bytes(replacements)
        results = [
            self._edit(old_tables.row(row), start, stop, replacement_bytes.row(row))
            for row, (start, stop) in enumerate(
                zip(starts.to_pylist(), stops.to_pylist())
            )
        ]
        return to_struct_array(
            last_tokens=_to_ragged([table for table, _ in results]).to_lists(),
            ids=_to_ragged([self._read_back(table) for table, _ in results]).to_lists(),
            n_recomputed=np.array(
                [n_recomputed for _, n_recomputed in results], np.int64
            ),
        )

    def _tables(self, pretokens: pa.Array) -> Iterator[list[int]]:
        """Yield each pre-token's table, reusing the previous table for their common prefix."""
        table = []
        prefix_lengths = _common_prefix_lengths(Ragged.of_bytes(pretokens)).tolist()
        for pretoken, n_shared in zip(
            pretokens.to_numpy(zero_copy_only=False), prefix_lengths
        ):
            yield (table := self._extend(table[:n_shared], pretoken))

    def _extend(self, table: list[int], pretoken: bytes) -> list[int]:
        """Extend a partial prefix table in place to cover every byte of the pre-token."""
        lengths = self._lengths
        pair_cache = self._known_pairs
        vocab_size = len(self._lengths)
        n_filled = len(table)
        for end, token in self._endings.iter(pretoken.decode("latin-1")):
            if end < n_filled:
                continue
            if (prev_end := end - lengths[token]) >= 0:
                pair_key = table[prev_end] * vocab_size + token
                if (is_compatible := pair_cache.get(pair_key)) is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        table[prev_end], token
                    )
                if not is_compatible:
                    continue
            table.append(token)
            n_filled += 1
        return table

    def _read_back(self, table: list[int]) -> list[int]:
        ids, end, lengths = [], len(table), self._lengths
        while end:
            ids.append(token := table[end - 1])
            end -= lengths[token]
        ids.reverse()
        return ids

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Merges are undone in reverse rank order. The check fails if the two parts at the boundary
        ever have a merge that precedes the one just undone. Equal ranks merge left to right.
        """
        rank_limit = len(self._lengths)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _find_merges(self, tokens: Sequence[bytes]) -> None:
        """Recover the merge rules by splitting each token into a compatible lower-ranked pair."""
        ranks = {token: rank for rank, token in enumerate(tokens[:256])}
        for rank, token in enumerate(tokens[256:], 256):
            for split in range(1, len(token)):
                pair = ranks.get(token[:split]), ranks.get(token[split:])
                if None not in pair and self._stay_apart(*pair):
                    break
            else:
                raise ValueError(
                    f"No merge of earlier tokens gives the token of rank {rank}"
                )
            self._halves[rank], self._merges[pair], ranks[token] = pair, rank, rank

    def _edit(
        self, old_table: np.ndarray, start: int, stop: int, replacement: np.ndarray
    ) -> tuple[list[int], int]:
        old_text = self._spellings.values[self._spellings.offsets[old_table + 1] - 1]
        start = _character_start(old_text, start)
        stop = max(start, _character_start(old_text, stop))

        def splice(old: np.ndarray, new: np.ndarray) -> np.ndarray:
            return np.concatenate([old[:start], new, old[stop:]])

        text = splice(old_text, replacement)
        placeholders = np.full(len(replacement), -1)
        table = splice(old_table, placeholders).tolist()
        boundaries = self._cuts(text)
        changed = np.append(
            np.flatnonzero(boundaries != splice(self._cuts(old_text), placeholders)),
            start,
        )
        first = int(changed.min())
        last = int(changed.max())
        window_start = int(np.flatnonzero(boundaries[: first + 1])[-1])
        n_unchanged = 0
        for position in range(first, len(text)):
            # An entry depends only on its own pre-token and looks back at most one token.
            if position > last and (
                boundaries[position] or n_unchanged >= self._longest
            ):
                return table, position - first
            window_start = (
                position
                if boundaries[position]
                else max(window_start, position - self._longest)
            )
            entry = self._extend(
                table[window_start:position],
                text[window_start : position + 1].tobytes(),
            )[-1]
            n_unchanged = (
                n_unchanged + 1 if position > last and entry == table[position] else 0
            )
            table[position] = entry
        return table, len(text) - first

    def _cuts(self, text: np.ndarray) -> np.ndarray:
        return self._splitter.cuts(Ragged(text, np.array([0, len(text)])))


def _common_prefix_lengths(rows: Ragged) -> np.ndarray:
    """Return each row's common prefix length with the previous row. Rows must be non-empty."""
    prev_lengths = np.repeat(np.append(0, rows.lengths)[:-1], rows.lengths)
    positions = concat_ranges(0, rows.lengths)
    matches = (positions < prev_lengths) & (
        rows.values == rows.values[np.arange(len(positions)) - prev_lengths]
    )
    ends = np.where(matches, np.repeat(rows.lengths, rows.lengths), positions)
    return np.minimum.reduceat(ends, rows.offsets[:-1])


def _character_start(text: np.ndarray, position: int) -> int:
    position = min(max(position, 0), len(text))
    while position < len(text) and text[position] & 0xC0 == 0x80:
        position -= 1
    return position


def _to_ragged(rows: Iterable[list[int]]) -> Ragged:
    values, offsets = [], [0]
    for row in rows:
        values += row
        offsets.append(len(values))
    return Ragged(np.array(values, np.int32), np.array(offsets))
