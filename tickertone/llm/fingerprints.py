"""Lempel-Ziv phrase fingerprints (Raff and Nicholas 2017).

Text is parsed into LZ78 phrases: each is the shortest prefix of the remaining text that isn't yet
in the dictionary. Texts that compress well together have similar dictionaries, so the Jaccard
similarity of their phrase sets is a proxy for compression distance. A fingerprint is a MinHash
signature of the set, built with one-permutation hashing: hashes are assigned to bins, and each bin
keeps 16 bits of its minimum hash (Li, Owen and Zhang 2012).
"""

from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tickertone.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tickertone.llm.texts import limit_batch_size, ensure_valid_utf8, whole_text

N_BINS = 256

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_NO_HASH = np.iinfo(np.uint64).max


def fingerprint_documents(docs: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row.

    Duplicate rows and rows with null ids are preserved. Empty input returns no rows.
    """
    return docs.select("doc_id", fingerprint("text", n_bins).alias("fingerprint"))


def fingerprint(text: Column | str, n_bins: int = N_BINS) -> Column:
    """Compute the MinHash signature of a text column, with two bytes per bin.

    Empty bins are zero, so null or empty text produces an all-zero signature.
    """
    return version_fingerprints([text], n_bins)[0]


def version_fingerprints(
    versions: Sequence[Column | str], n_bins: int = N_BINS
) -> Column:
    """Return an array column with the ``fingerprint`` of each version of a text.

    A prefix shared with the previous version isn't parsed again.
    """

    def compute_signatures(*columns: pa.Array) -> pa.Array:
        rows = zip(
            *(
                map(pa.StringScalar.as_py, ensure_valid_utf8(column))
                for column in columns
            )
        )
        return pa.array(
            [list(_signatures(row, n_bins)) for row in rows], pa.list_(pa.binary())
        )

    limit_batch_size(SparkSession.active())
    return arrow_udf(compute_signatures, "array<binary>")(*map(whole_text, versions))


def estimate_jaccard(left_col: Column | str, right_col: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints.

    Two empty sets have similarity 1. Returns null if either fingerprint is null or their sizes
    differ.
    """

    def estimate(left_sigs: pa.Array, right_sigs: pa.Array) -> pa.Array:
        comparable = pc.equal(
            pc.binary_length(left_sigs), pc.binary_length(right_sigs)
        ).fill_null(False)
        left, right = (
            Ragged.of_bytes(sigs.filter(comparable)) for sigs in (left_sigs, right_sigs)
        )
        a = left.values.view(np.uint16)
        b = right.values.view(np.uint16)
        offsets = left.offsets // 2
        n_used = Ragged((a | b) > 0, offsets).sums()
        n_differing = Ragged(a != b, offsets).sums()
        similarity = pa.array(1 - n_differing / np.maximum(n_used, 1))
        return pc.replace_with_mask(
            pa.nulls(len(left_sigs), pa.float64()), comparable, similarity
        )

    return arrow_udf(estimate, "double")(left_col, right_col)


def extract_lz78_phrases(
    text: str, dictionary: dict[str, None] | None = None
) -> Collection[str]:
    """Return a text's LZ78 phrases in order, extending the ``dictionary`` of any preceding text.

    A trailing partial phrase isn't added because it is already in the dictionary.
    """
    dictionary, phrase = dictionary or {}, ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary[phrase] = None
            phrase = ""
    return dictionary


def _signatures(versions: Sequence[str], n_bins: int) -> Iterator[bytes]:
    prev_text, phrases, offsets = "", (), [0]
    for text in versions:
        n_shared = (
            bisect_left(
                offsets, True, key=lambda end: not text.startswith(prev_text[:end])
            )
            - 1
        )
        phrases = extract_lz78_phrases(
            text[offsets[n_shared] :], dict.fromkeys(islice(phrases, n_shared))
        )
        prev_text, offsets = text, lengths_to_offsets(
            np.fromiter(map(len, phrases), np.int64, len(phrases))
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        yield _min_hashes(Ragged(code_points[: offsets[-1]], offsets), n_bins)


def _min_hashes(phrases: Ragged, n_bins: int) -> bytes:
    """Build a MinHash signature from the code points of each phrase.

    Each phrase is hashed with a polynomial hash followed by the SplitMix64 finaliser.
    """
    lengths = phrases.lengths
    bin_minima = np.full(n_bins, _NO_HASH)
    terms = (
        np.full(lengths.max(initial=0), _HASH_BASE)
        .cumprod()
        .take(concat_ranges(0, lengths))
    )
    terms *= phrases.values + 1
    hashes = _splitmix64_mix(np.add.reduceat(terms, phrases.offsets[:-1]))
    np.minimum.at(bin_minima, ((hashes >> 32) * n_bins >> 32).view(np.int64), hashes)
    signature = np.where(bin_minima == _NO_HASH, 0, np.maximum(bin_minima & 0xFFFF, 1))
    return signature.astype(">u2").tobytes()


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood 2014)."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
