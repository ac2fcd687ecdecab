"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from tickertone.functions.sql import to_aliased_columns
from tickertone.llm.hot_keys import look_up
from tickertone.llm.pigeonhole import N_BITS, link_fingerprints
from tickertone.llm.ragged import Ragged, concat_ranges
from tickertone.llm.texts import compute_text_column, split_space_prefixed_words
from tickertone.operators.graphs import connected_components
from tickertone.workspace import write_intermediate

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_BLOCK_BYTES = 512 << 10


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of a text's XXH64 shingle hashes.

    Shingles are consecutive ASCII-lowercased words joined by a space, and repeats are counted.
    A text shorter than ``shingle_words`` forms one shingle, and one without words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = _shingle_hashes(pc.ascii_lower(texts), shingle_words)
        fingerprints = np.zeros(len(texts), np.uint64)
        majority_threshold = hashes.lengths // 2
        for bit in range(N_BITS):
            n_set = hashes.with_values(hashes.values >> bit & 1).sums(np.uint64)
            fingerprints |= (n_set > majority_threshold).astype(np.uint64) << bit
        return pa.array(fingerprints.view(np.int64))

    return compute_text_column(compute_fingerprints, "long", text, _BLOCK_BYTES)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component, and null only if all its ids are null. Null,
    empty and whitespace-only texts have fingerprint 0, which is linked like any other. Duplicate
    rows are preserved, and empty input produces empty output.
    """
    fingerprints_df = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints_df, max_distance)


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Cluster precomputed ``doc_id`` and ``fingerprint`` rows as in ``find_near_duplicates``.

    Fingerprints are deduplicated before the search.
    """
    fingerprints_df = write_intermediate(
        fingerprints_df.select("doc_id", "fingerprint")
    )
    distinct_df = write_intermediate(
        fingerprints_df.groupBy("fingerprint").agg(
            *to_aliased_columns(first="min(doc_id)")
        )
    )
    # Materialize the edges first, so that no task needs a Python worker for each of the two steps.
    roots_df = connected_components(
        write_intermediate(link_fingerprints(distinct_df, max_distance))
    )
    with_root_df = distinct_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    ).select("fingerprint", "first", *to_aliased_columns(root="nvl(root, fingerprint)"))
    with_root_df = write_intermediate(with_root_df)
    min_ids_df = with_root_df.groupBy("root").agg(
        *to_aliased_columns(component_id="min(first)")
    )
    components_df = look_up(with_root_df, min_ids_df, "root").drop("root", "first")
    clustered_df = look_up(fingerprints_df, components_df, "fingerprint")
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def _shingle_hashes(texts: pa.Array, shingle_words: int) -> Ragged:
    words, text_offsets = split_space_prefixed_words(texts)
    n_words = np.diff(text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = concat_ranges(text_offsets[:-1], n_shingles)
    shingle_stops = np.minimum(
        shingle_starts + shingle_words, np.repeat(text_offsets[1:], n_shingles)
    )
    byte_spans = zip(
        (words.offsets[shingle_starts] + 1).data, words.offsets[shingle_stops].data
    )
    data = words.values.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = (hash_fn(data[start:stop], SEED) for start, stop in byte_spans)
    return Ragged.of_lengths(
        np.fromiter(hashes, np.uint64, len(shingle_starts)), n_shingles
    )
