"""Exact corpus word counts and the unigram baseline scores used to evaluate a language model.

Tokens are ASCII-lowercased words plus one end-of-document token per document. The counts table
grows with the corpus. Its most frequent words are shipped with the tasks, so hot keys are looked
up without a shuffle; the remaining words are resolved with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from tickertone.functions.sql import to_aliased_columns
from tickertone.llm.ragged import to_list_array
from tickertone.llm.texts import Units, map_text_blocks, split_words
from tickertone.llm.word_list import WordIndex
from tickertone.workspace import write_intermediate

SMOOTHING = 0.1

# Limits on the lookup table shipped with each task: number of words and bytes per word.
MAX_FREQUENT_WORDS = 1 << 18
MAX_FREQUENT_WORD_BYTES = 64

# Output schema of ``FrequentWords.score`` and input schema of ``WordCounts.complete``.
PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, gain double, other_words array<string>"
)

_COUNTING_BLOCK_BYTES = 8 << 20


def split_lowercase_words(texts: pa.Array) -> Units:
    return split_words(pc.ascii_lower(texts))


@dataclass(frozen=True)
class FrequentWords:
    """In-memory counts of the most frequent words, for map-side lookups."""

    words: WordIndex
    counts: np.ndarray
    n_documents: int

    def score(self, words: Units) -> dict[str, np.ndarray | pa.Array]:
        """Score each text's frequent words and end-of-document token.

        Returns the ``PARTIAL_SCORES_SCHEMA`` columns, with unscored words in ``other_words``.
        """
        counts = np.append(self.counts, 0)[self.words.places(words.distinct)]
        is_frequent = words.look_up(counts > 0)
        other_indices = np.flatnonzero(~is_frequent.values)
        other_words = words.distinct.take(words.codes.values[other_indices])
        gains = words.look_up(np.log10(1 + counts / SMOOTHING)).sums(np.float64)
        return {
            "n_tokens": words.codes.lengths + 1,
            "n_known": is_frequent.sums() + (self.n_documents > 0),
            "gain": gains + math.log10(1 + self.n_documents / SMOOTHING),
            "other_words": to_list_array(
                other_words, np.searchsorted(other_indices, words.codes.offsets)
            ),
        }


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of ``word`` and ``count``, with totals that include end-of-document tokens."""

    table: DataFrame
    frequent: FrequentWords
    n_tokens: int
    n_distinct: int

    def complete(self, partial_scores: DataFrame) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and ``base_score`` from ``PARTIAL_SCORES_SCHEMA`` rows.

        A token's score is the unseen-token log probability plus a gain based only on its count.
        """
        indexed_df = write_intermediate(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        matched_df = indexed_df.selectExpr("row", "explode(other_words) AS word").join(
            self.table, "word"
        )
        other_scores_df = matched_df.groupBy("row").agg(
            *to_aliased_columns(
                n_others="count(*)", other_gain=f"sum(log10(1 + count / {SMOOTHING}D))"
            )
        )
        unseen_log_prob = math.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        )
        score_columns = {
            "n_known": expr("n_known + nvl(n_others, 0)"),
            "base_score": expr(
                f"n_tokens * {unseen_log_prob!r}D + gain + nvl(other_gain, 0)"
            ),
        }
        joined_df = indexed_df.drop("other_words").join(other_scores_df, "row", "left")
        return joined_df.withColumns(score_columns).drop(
            "row", "gain", "n_others", "other_gain"
        )


def count_words(docs: DataFrame, max_frequent: int = MAX_FREQUENT_WORDS) -> WordCounts:
    """Count the words in all rows, including duplicate rows.

    A null or empty text contributes only its end-of-document token.
    """
    block_counts_df = map_text_blocks(
        docs, _count_words_in_blocks, "word string, count long", _COUNTING_BLOCK_BYTES
    )
    counts_df = write_intermediate(
        block_counts_df.groupBy("word").agg(*to_aliased_columns(count="sum(count)"))
    )
    # The end-of-document token is stored as the empty string, which can't collide with a real word.
    total_exprs = ("sum(count)", "count(*)", "sum(count) FILTER (WHERE word = '')")
    n_tokens, n_distinct, n_documents = (
        n or 0 for n in counts_df.selectExpr(*total_exprs).first()
    )
    frequent_words = _collect_frequent_words(counts_df, max_frequent)
    word_index = WordIndex(frequent_words["word"].combine_chunks())
    counts = frequent_words["count"].to_numpy()
    return WordCounts(
        counts_df, FrequentWords(word_index, counts, n_documents), n_tokens, n_distinct
    )


def _count_words_in_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
    for texts in blocks:
        words = split_lowercase_words(texts)
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes.values)}
        )
        yield pa.record_batch({"word": [""], "count": [len(texts)]})


def _collect_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent words within ``MAX_FREQUENT_WORD_BYTES``.

    Words with the same count are all excluded if including them would exceed ``limit``.
    """
    short_words_df = counts_df.filter(
        f"octet_length(word) <= {MAX_FREQUENT_WORD_BYTES}"
    )
    histogram = short_words_df.groupBy("count").agg(
        *to_aliased_columns(n_words="count(*)")
    )
    histogram = histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n_words"].to_numpy()) > limit
    ]
    return short_words_df.filter(
        col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
