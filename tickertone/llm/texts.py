"""Handing whole texts to NumPy in blocks of bounded size, and cutting them into words there."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tickertone.llm.ragged import Ragged, iter_batch_slices

BLOCK_BYTES = 4 << 20
SPACE = 0x20

# Spark holds several copies of each batch that it sends to Python, outside its heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Units:
    """The words or other units of some texts. Most repeat, so each is spelled out only once."""

    distinct: pa.Array
    codes: Ragged

    @classmethod
    def of(cls, units: pa.Array, text_offsets: np.ndarray) -> "Units":
        encoded = units.dictionary_encode()
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), text_offsets))

    def sorted(self) -> "Units":
        """The same units, with the distinct ones in byte order."""
        order = pc.sort_indices(self.distinct).to_numpy()
        return Units(
            self.distinct.take(order), self.look_up(order.argsort().astype(np.int32))
        )

    def look_up(self, of_distinct: np.ndarray) -> Ragged:
        """Given a value for each distinct unit, those of each text's units in order."""
        return self.codes.with_values(of_distinct[self.codes.values])


def whole_text(text: Column | str = "text") -> Column:
    """A text, empty for null."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("string"), lit(""))


def limit_batch_size(spark: SparkSession) -> None:
    """Have texts sent to Python in small batches, unless the session has its own limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def compute_text_column(
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    text: Column | str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """A column that ``compute`` fills for a block of texts at a time, without a shuffle."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(compute, iter_text_blocks(batches, block_bytes))

    limit_batch_size(SparkSession.active())
    run.__name__ = compute.__name__
    return arrow_udf(run, returns)(whole_text(text))


def map_text_blocks(
    docs: DataFrame,
    compute: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows, such as partial counts, that ``compute`` makes of each task's blocks of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compute(
            iter_text_blocks((batch["text"] for batch in batches), block_bytes)
        )

    limit_batch_size(docs.sparkSession)
    return docs.select(whole_text().alias("text")).mapInArrow(run, schema)


def iter_text_blocks(
    batches: Iterable[pa.Array], block_bytes: int
) -> Iterator[pa.Array]:
    for texts in batches:
        for rows in iter_batch_slices(pc.binary_length(texts).to_numpy(), block_bytes):
            yield ensure_valid_utf8(texts[rows])
    _release_unused_memory()


def split_space_prefixed_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """All words, each with one space before it, and the offsets of each text's words.

    A word is a run of anything but the space and the characters from tab to carriage return.
    """
    data = Ragged.of_bytes(texts)
    padded = np.insert(data.values, data.offsets[:-1], SPACE)
    blank = (padded == SPACE) | ((padded >= 0x09) & (padded <= 0x0D))
    leads = np.flatnonzero(blank[:-1] & ~blank[1:])
    padded[leads], blank[leads] = SPACE, False
    spaced = padded[~blank]
    word_offsets = np.append(np.flatnonzero(spaced == SPACE), len(spaced))
    text_offsets = np.searchsorted(leads, data.offsets + np.arange(len(data.offsets)))
    return Ragged(spaced, word_offsets), text_offsets


def split_words(texts: pa.Array) -> Units:
    """The words of ``spaced_words``, without their spaces."""
    words, text_offsets = split_space_prefixed_words(texts)
    spaced = Units.of(words.to_binary(), text_offsets)
    bare = pc.binary_replace_slice(spaced.distinct, 0, 1, b"")
    return Units(bare.cast(pa.string()), spaced.codes)


def ensure_valid_utf8(texts: pa.Array) -> pa.Array:
    """Spark passes on whatever bytes a file holds. Checking them here is far cheaper than there."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in texts.cast("binary").to_pylist()]
        )
    return texts


def _release_unused_memory() -> None:
    """Python workers outlive their tasks, and idle ones would each hold on to their peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)
