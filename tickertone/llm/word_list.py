"""A reusable hash index for batched word lookups in a large vocabulary."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.llm.ragged import Ragged

_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordIndex:
    """An index of distinct words, hashed once. Arrow's ``index_in`` rehashes on every call."""

    def __init__(self, words: pa.Array):
        hashes = pd.Index(_keys(words))
        is_collision = hashes.duplicated()
        self.words = words
        self._keys = hashes[~is_collision]
        self._firsts = np.append(np.flatnonzero(~is_collision), -1).astype(np.int32)
        self._others = np.append(np.flatnonzero(is_collision), -1).astype(np.int32)

    def __len__(self) -> int:
        return len(self.words)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is not found."""
        indices = self._firsts[self._keys.get_indexer(_keys(words))]
        candidates = self.words.take(pa.array(indices, mask=indices < 0))
        mismatches = pc.indices_nonzero(pc.not_equal(candidates, words)).to_numpy()
        collision_indices = pc.index_in(
            words.take(mismatches), self.words.take(self._others[:-1])
        )
        indices[mismatches] = self._others[collision_indices.fill_null(-1).to_numpy()]
        return indices


def _keys(words: pa.Array) -> np.ndarray:
    """Hash each word using its length and its first and last eight bytes."""
    word_bytes = Ragged.of_bytes(words)
    padded = np.pad(word_bytes.values, (0, 8))
    uint64_windows = np.ndarray(len(word_bytes.values) + 1, "<u8", padded, strides=(1,))
    n_bytes = np.minimum(word_bytes.lengths, 8)
    starts = np.stack([word_bytes.offsets[:-1], word_bytes.offsets[1:] - n_bytes])
    prefix, suffix = uint64_windows[starts] & _BYTE_MASKS[n_bytes]
    return (
        prefix * _HASH_MULTIPLIER + suffix
    ) * _HASH_MULTIPLIER + word_bytes.lengths.astype(np.uint64)
