"""Token counting with vectorized byte-level BPE merges.

The distinct pre-tokens of a block of texts are concatenated into one symbol array. Each pass merges
the lowest-ranked pair of every pre-token simultaneously and removes the pre-tokens that have no
merges left. Their remaining symbols are the output tokens.
"""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickertone.llm.pretokens import PreTokenizer, get_tokenizer_path
from tickertone.llm.ragged import (
    Ragged,
    iter_batch_slices,
    concat_ranges,
    to_struct_array,
)
from tickertone.llm.texts import compute_text_column

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Merge pre-tokens in groups of this many bytes, so that the working arrays fit in the CPU cache.
_GROUP_BYTES = 1 << 17


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizers library.

    No special tokens are added, and one that appears in a text counts as a single token. Null and
    empty texts have zero tokens. Duplicate rows and null ids are preserved, and empty input
    produces empty output.
    """
    encoder = MergeEncoder.load(tokenizer_path)

    def compute_counts(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            n_bytes=Ragged.of_bytes(texts).lengths, n_tokens=encoder.count(texts)
        )

    counts = compute_text_column(compute_counts, "n_bytes long, n_tokens long")
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


class MergeEncoder:
    """A byte-level BPE encoder that processes a block of texts at a time."""

    def __init__(
        self,
        ids: dict[str, int],
        merges: list[tuple[str, str]],
        special_tokens: dict[bytes, int],
    ):
        self.n_ids = max([*ids.values(), *special_tokens.values()]) + 1
        self._splitter = PreTokenizer(list(special_tokens))
        self._specials = pa.array(list(special_tokens), pa.binary())
        self._special_ids = np.array(list(special_tokens.values()), np.int32)
        self._byte_ids = np.array([ids[char] for char in _bytes_to_unicode()], np.int32)
        self._pairs = pd.Index(
            [ids[left] * self.n_ids + ids[right] for left, right in merges]
        )
        self._merged = np.array([ids[left + right] for left, right in merges], np.int32)
        # Sentinel ranks, above all merge ranks, for an unmergeable pair and the end of a sequence.
        self._no_merge = len(merges)
        self._end = len(merges) + 1
        self._byte_pair_ranks = self._rank_byte_pairs(merges)

    @classmethod
    def load(cls, path: str | None = None) -> "MergeEncoder":
        """Read a tokenizer file in the JSON format of the tokenizers library."""
        config = json.loads(
            Path(path or get_tokenizer_path(DEFAULT_TOKENIZER)).read_bytes()
        )
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalisation"
            )
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        return cls(model["vocab"], merges, special_tokens)

    def count(self, texts: pa.Array) -> np.ndarray:
        pretokens = self._splitter.split(texts)
        return pretokens.look_up(
            self._encode_pretokens(pretokens.distinct).lengths
        ).sums()

    def encode(self, texts: pa.Array) -> Ragged:
        pretokens = self._splitter.split(texts)
        return self._encode_pretokens(pretokens.distinct).expand(pretokens.codes)

    def _encode_pretokens(self, pretokens: pa.Array) -> Ragged:
        data = Ragged.of_bytes(pretokens)
        tokens = np.empty(len(data.values), np.int32)
        for group in iter_batch_slices(data.lengths, _GROUP_BYTES):
            start, stop = data.offsets[[group.start, group.stop]]
            tokens[start:stop] = self._merge(Ragged.of_bytes(pretokens[group]))
        special_indices = (
            pc.index_in(pretokens, self._specials).fill_null(-1).to_numpy()
        )
        special_rows = np.flatnonzero(special_indices >= 0)
        tokens[
            concat_ranges(data.offsets[special_rows], data.lengths[special_rows])
        ] = -1
        tokens[data.offsets[special_rows]] = self._special_ids[
            special_indices[special_rows]
        ]
        token_starts = np.flatnonzero(tokens >= 0)
        return Ragged(tokens[token_starts], np.searchsorted(token_starts, data.offsets))

    def _merge(self, sequences: Ragged) -> np.ndarray:
        """Apply the merges and return the id of the token starting at each byte, or -1 if none."""
        data = sequences.values
        tokens = np.full(len(data), -1, np.int32)
        symbols = self._byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        ranks = np.empty(len(data), np.int32)
        ranks[:-1] = self._byte_pair_ranks[data[:-1].astype(np.intp) << 8 | data[1:]]
        ranks[sequences.offsets[1:] - 1] = self._end
        while len(symbols):
            stops = np.flatnonzero(ranks == self._end) + 1
            starts = np.append(0, stops[:-1])
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), stops - starts)
            is_active = min_ranks < self._no_merge
            finished = np.flatnonzero(~is_active)
            tokens[positions[finished]] = symbols[finished]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            ranks[pair_starts] = ranks[pair_starts + 1]
            is_active[pair_starts + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[pair_starts] = True

            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            ranks = ranks[active]
            is_merged = is_merged[active]
            changed = np.flatnonzero(
                (is_merged[:-1] | is_merged[1:]) & (ranks[:-1] != self._end)
            )
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return tokens

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            left_ids.astype(np.int64) * self.n_ids + right_ids
        )
        return np.where(ranks < 0, self._no_merge, ranks).astype(np.int32)

    def _rank_byte_pairs(self, merges: list[tuple[str, str]]) -> np.ndarray:
        """Build a lookup table of the merge rank of every byte pair.

        Byte pairs that no merge ever joins are marked as sequence boundaries. This doesn't change
        the tokens, but it splits long runs of letters that would otherwise take one pass per rank.
        """
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        is_mergeable = np.zeros(1 << 16, bool)
        is_mergeable[
            [
                char_to_byte[left[-1]] << 8 | char_to_byte[right[0]]
                for left, right in merges
            ]
        ] = True
        ranks = self._rank(np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256))
        ranks[~is_mergeable] = self._end
        return ranks


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaaa``), leftmost first."""
    overlaps = np.diff(pair_starts, prepend=-2) == 1
    if not overlaps.any():
        return pair_starts
    run_starts = np.maximum.accumulate(np.where(overlaps, 0, pair_starts))
    return pair_starts[(pair_starts - run_starts) % 2 == 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next from U+0100."""
    replacements = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(replacements)
        for char in chars
    ]


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
