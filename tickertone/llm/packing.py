"""Bin-pack documents into training sequences: pair large chunks, then best-fit the small ones.

Chunks of equal length are interchangeable, so the packing plan for the whole corpus is computed
from the length histogram, which has at most ``capacity`` entries. The plan assigns a position to
the n-th chunk of each length. Spark ranks the chunks within each length and joins them to the plan.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    inline,
    row_number,
    struct,
    when,
    xxhash64,
)

from tickertone.functions.sql import identifier, to_aliased_columns
from tickertone.llm.hot_keys import find_hot_keys, row_position_hash, salt_column
from tickertone.llm.ragged import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from tickertone.llm.texts import compute_text_column
from tickertone.llm.token_counts import MergeEncoder
from tickertone.workspace import write_intermediate

CAPACITY = 2048
END_ID = 0

_CHUNKS_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"

# Window partition key: chunks that share these values are ranked by a single task.
_PARTITION_COLUMNS = ["length", "flood", "salt"]


class Placement(NamedTuple):
    """A run of equal-length chunks assigned to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    eos_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_id`` is appended to each document, so null or empty text produces one chunk of length 1.
    Only documents longer than ``capacity`` are split: the first chunk holds the remainder and the
    rest are full. ``ids`` stores the token ids as little-endian uint32 values. Duplicate rows and
    rows with null ids each produce their own chunks.
    """
    encoder = MergeEncoder.load(tokenizer_path)

    def chunk_texts(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts).followed_by(eos_id)
        n_chunks = -(-ids.lengths // capacity)
        chunk_index = concat_ranges(0, n_chunks)
        stop = (
            np.repeat(ids.lengths - (n_chunks - 1) * capacity, n_chunks)
            + chunk_index * capacity
        )
        start = np.maximum(stop - capacity, 0)
        tokens = Ragged.of_lengths(ids.values.astype("<u4"), stop - start)
        chunks = to_struct_array(
            piece=chunk_index.astype(np.int32),
            start=start,
            length=tokens.lengths,
            ids=tokens.to_binary(),
        )
        return to_list_array(chunks, lengths_to_offsets(n_chunks))

    return docs.select("doc_id", inline(compute_text_column(chunk_texts, _CHUNKS_TYPE)))


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Raises ``ValueError`` if any ``length`` is null or outside 1 to ``capacity``. All other columns
    are preserved. Sequence ids start at 0, and sequences have no gaps. Ties are broken by row hash,
    duplicate rows each get their own position, and empty input returns no rows.
    """
    chunks = write_intermediate(chunks.drop("sequence_id", "offset"))
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"The length of a piece must be from 1 to {capacity}")
    plan = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = chunks.sparkSession.createDataFrame(
        pa.table(list(plan.T), Placement._fields)
    )
    salted = salt_chunks(chunks, sum(histogram.values()))
    partition_window = Window.partitionBy(*_PARTITION_COLUMNS).orderBy(xxhash64("row"))
    return (
        salted.withColumn("number", row_number().over(partition_window))
        .join(_placements_by_partition(salted, placements), _PARTITION_COLUMNS)
        .withColumn("nth", expr("before + number - 1 - first_rank"))
        .filter("nth >= 0 AND nth < n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + nth div per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``input_ids`` and the chunks' ``doc_ids`` and ``offsets`` for each ``sequence_id``."""

    def unpack_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for data in map(Ragged.of_bytes, batches):
            yield Ragged(data.values.view("<i4"), data.offsets // 4).to_lists()

    sorted_chunks = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    concatenated_ids = expr(
        "aggregate(pieces.ids, X'', (front, ids) -> concat(front, ids))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(*to_aliased_columns(pieces=sorted_chunks))
        .select(
            "sequence_id",
            arrow_udf(unpack_ids, "array<int>")(concatenated_ids).alias("input_ids"),
            *to_aliased_columns(doc_ids="pieces.doc_id", offsets="pieces.offset"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute chunk placements from a histogram of chunk lengths.

    A sequence fits at most two chunks longer than a third of the capacity. The longest of these is
    repeatedly paired with the longest that still fits, which maximizes the number of pairs. The
    shorter chunks are then placed using best-fit decreasing.

    Each length adds at most three sequence groups, and every placement except a length's last
    halves its group's free space, so any corpus needs O(capacity log capacity) placements.
    """
    pool = _SequencePool(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        is_singleton = pool.waiting(longest) == 1
        n_fitting = bisect_right(
            large_lengths, capacity - longest, hi=len(large_lengths) - is_singleton
        )
        lengths = [longest, *large_lengths[n_fitting - 1 : n_fitting]]
        pool.start_with(lengths)
        for length in set(lengths):
            if not pool.waiting(length):
                del large_lengths[bisect_left(large_lengths, length)]
    for length in sorted(histogram, reverse=True):
        while pool.waiting(length):
            pool.fill_tightest(length)
    return pool.placements


class _SequencePool:
    """Open sequences, stored as sorted ``(free_space, first_id, count)`` groups of equal fill."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed: Counter[int] = Counter()
        self._groups: list[tuple[int, int, int]] = []
        self._n_opened = 0

    def waiting(self, length: int) -> int:
        return self._histogram[length] - self._placed[length]

    def start_with(self, lengths: list[int]) -> None:
        """Open as many sequences as possible that start with chunks of the given lengths."""
        count = min(self.waiting(length) // lengths.count(length) for length in lengths)
        free_space, first_id, _ = self._open(count)
        for length in lengths:
            free_space = self._place(length, 1, free_space, first_id, count)
        insort(self._groups, (free_space, first_id, count))

    def fill_tightest(self, length: int) -> None:
        n_remaining = self.waiting(length)
        if (best_fit := bisect_left(self._groups, (length,))) < len(self._groups):
            free_space, first_id, count = self._groups.pop(best_fit)
        else:
            free_space, first_id, count = self._open(
                -(-n_remaining // (self._capacity // length))
            )
        per_sequence = min(free_space // length, n_remaining)
        n_filled = min(count, n_remaining // per_sequence)
        insort(
            self._groups,
            (
                self._place(length, per_sequence, free_space, first_id, n_filled),
                first_id,
                n_filled,
            ),
        )
        if n_filled < count:
            insort(self._groups, (free_space, first_id + n_filled, count - n_filled))

    def _open(self, count: int) -> tuple[int, int, int]:
        self._n_opened += count
        return self._capacity, self._n_opened - count, count

    def _place(
        self, length: int, per_sequence: int, free_space: int, first_id: int, count: int
    ) -> int:
        rank = self._placed[length]
        n_chunks = per_sequence * count
        offset = self._capacity - free_space
        self.placements.append(
            Placement(length, rank, n_chunks, first_id, per_sequence, offset)
        )
        self._placed[length] += n_chunks
        return free_space - per_sequence * length


def salt_chunks(chunks: DataFrame, n_chunks: int) -> DataFrame:
    """Wrap each chunk of a Parquet scan in a ``row`` struct with ``length``, ``flood`` and ``salt``.

    Lengths can be heavily skewed, so each length is salted by row hash. A row with too many
    duplicates for one task is a hot key (``flood``) and is salted by storage position instead. Its
    duplicates get consecutive ranks, so storage order does not affect any other chunk's placement.
    """
    hash_columns = [
        name
        for name, dtype in chunks.dtypes
        if not dtype.startswith(("binary", "array"))
    ]
    row_hash = xxhash64(*map(identifier, hash_columns))
    is_hot_key = row_hash.isin(find_hot_keys(chunks, row_hash, n_chunks))
    return chunks.select(
        struct("*").alias("row"),
        "length",
        when(is_hot_key, row_hash).otherwise(0).alias("flood"),
        salt_column(
            chunks, when(is_hot_key, row_position_hash(chunks)).otherwise(row_hash)
        ),
    )


def _placements_by_partition(salted: DataFrame, placements: DataFrame) -> DataFrame:
    """Return each partition's rank offset within its length (``before``) and overlapping placements.

    A short length can have thousands of placements, so chunks join only those of their partition.
    """
    cumulative_window = Window.partitionBy("length").orderBy("flood", "salt")
    partition_counts = salted.groupBy(*_PARTITION_COLUMNS).count()
    return (
        partition_counts.withColumn(
            "before", F.sum("count").over(cumulative_window) - col("count")
        )
        .join(broadcast(placements), "length")
        .filter("first_rank < before + count AND before < first_rank + n_pieces")
    )
