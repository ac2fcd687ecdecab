"""Keyword search: an inverted index in Parquet, ranked by BM25 (Robertson et al. 1994)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.sql import (
    with_columns,
    with_column_evaluated_once,
    to_aliased_columns,
)
from tickertone.functions.text import string_or_empty, word_tokens
from tickertone.operators.rows import top_per_key
from tickertone.workspace import broadcast_if_small, materialize, write_intermediate

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

NUM_SHARDS = 16

# Sum the term scores in ``found`` for a query's ``terms``. A fixed summation order ensures that
# identical documents get exactly the same floating-point score.
_TERM_SCORES_EXPR = "flatten(transform(terms, one -> filter(found, posting -> posting.word = one).gain))"
_SCORE_EXPR = (
    f"aggregate(sort_array({_TERM_SCORES_EXPR}), 0D, (total, gain) -> total + gain)"
)


def write_search_index(docs: DataFrame, path: str, shards: int = NUM_SHARDS) -> None:
    """Write an inverted index from lowercased ``text`` tokens to ``doc_id`` in a new directory.

    Postings are sharded by term and sorted, so a query can skip most unrelated postings.
    A shard skewed by a very common term is written by multiple tasks.
    """
    tokenized = docs.select("doc_id", *to_aliased_columns(words=_tokenize("text")))
    postings = (
        tokenized.selectExpr(
            "doc_id", "size(words) AS length", "explode(words) AS word"
        )
        .groupBy("word", "doc_id", "length")
        .agg(*to_aliased_columns(n_uses="int(count(*))"))
    )
    sharded = with_columns(postings, shard=_shard_expr(shards)).hint(
        "rebalance", "shard"
    )
    sharded.sortWithinPartitions("shard", "word").write.partitionBy("shard").parquet(
        f"{path}/postings"
    )
    corpus_aggs = to_aliased_columns(
        n_docs="count(*)", mean_length="nvl(avg(size(words)), 0)", shards=str(shards)
    )
    tokenized.agg(*corpus_aggs).write.parquet(f"{path}/totals")


def search(
    path: str, searches: DataFrame, key: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the top hits for each row of ``searches``, which needs a unique key and a ``query``.

    A document matching any query term is a hit. Returns the key, ``rank``, ``doc_id``, ``score``
    and ``n_hits`` (the total hit count). Ties are broken by ascending ``doc_id``.

    Ranks and counts are exact without materializing every query-hit pair. A single-term match can
    only be a top hit if it is among that term's top documents, which all queries share. Only those
    documents and multi-term matches are therefore scored.
    """
    spark = searches.sparkSession
    n_docs, mean_length, shards = spark.read.parquet(f"{path}/totals").first()
    term_columns = to_aliased_columns(
        word=f"explode(array_distinct({_tokenize('query')}))"
    )
    query_tokens = materialize(searches.select(*key, *term_columns))
    distinct_terms = broadcast_if_small(query_tokens.select("word").distinct())
    required_shards = [
        shard
        for (shard,) in query_tokens.selectExpr(_shard_expr(shards))
        .distinct()
        .collect()
    ]
    schema = "word string, doc_id bigint, length int, n_uses int, shard int"
    postings = spark.read.schema(schema).parquet(f"{path}/postings")
    postings = postings.filter(postings.shard.isin(required_shards))

    idf_expr = f"ln(1 + ({n_docs} - count(*) + 0.5D) / (count(*) + 0.5D))"
    term_aggs = to_aliased_columns(n_postings="count(*)", rarity=idf_expr)
    term_stats = write_intermediate(
        postings.join(distinct_terms, "word").groupBy("word").agg(*term_aggs)
    )
    length_norm = f"1 - {LENGTH_WEIGHT}D + {LENGTH_WEIGHT}D * length / {mean_length!r}D"
    bm25_expr = f"rarity * {SATURATION + 1}D * n_uses / (n_uses + {SATURATION}D * ({length_norm}))"
    term_scores = postings.join(broadcast_if_small(term_stats), "word").selectExpr(
        "doc_id", "n_postings", "word", f"{bm25_expr} AS gain"
    )
    query_terms = _with_query_words(query_tokens.join(term_stats, "word"), key)

    top_postings = with_columns(
        top_per_key(term_scores, ["word"], "gain DESC, doc_id", limit),
        found="array(struct(word, gain))",
    )
    single_term_hits = top_postings.join(_with_terms(query_terms), "word").select(
        *key, "doc_id", *to_aliased_columns(score=_SCORE_EXPR)
    )
    multi_term_hits = write_intermediate(
        _score_multi_term_matches(term_scores, query_terms, key)
    )
    order = "score DESC, doc_id"
    candidates = single_term_hits.unionByName(
        top_per_key(multi_term_hits, key, order, limit).select(single_term_hits.columns)
    )
    # A term's top document may match other terms too. Its full score is then either also a
    # candidate or too low to rank.
    scores = candidates.groupBy(*key, "doc_id").agg(
        *to_aliased_columns(score="max(score)")
    )

    overcount_corrections = multi_term_hits.selectExpr(
        *key, "1 - n_found AS n_postings"
    )
    partial_counts = query_terms.select(*key, "n_postings").unionByName(
        overcount_corrections
    )
    hit_counts = partial_counts.groupBy(*key).agg(
        *to_aliased_columns(n_hits="sum(n_postings)")
    )
    top_hits = top_per_key(scores, key, order, limit)
    return top_hits.join(hit_counts, list(key)).select(
        *key, "rank", "doc_id", "score", "n_hits"
    )


def _with_query_words(query_terms: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pair each query ``word`` with ``words``: all its query's terms, space-separated, rarest first."""
    terms_by_query = query_terms.groupBy(*key).agg(
        *to_aliased_columns(terms="sort_array(collect_list(struct(n_postings, word)))")
    )
    words_expr = "array_join(terms.word, ' ') AS words"
    return write_intermediate(
        terms_by_query.selectExpr(*key, words_expr, "inline(array_distinct(terms))")
    )


def _with_terms(query_terms: DataFrame) -> DataFrame:
    """Split ``words`` into ``terms``. It stays a string until now so broadcast size is measurable."""
    return with_columns(query_terms, terms="split(words, ' ')")


def _score_multi_term_matches(
    term_scores: DataFrame, query_terms: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Score query-document pairs with at least two matching postings, counted in ``n_found``.

    Each pair is matched on its rarest shared term. That is never the query's most common term,
    unless the term ``repeats`` because multiple texts were indexed under the same ID.
    """
    postings_by_doc = term_scores.groupBy("doc_id").agg(
        *to_aliased_columns(
            held="sort_array(collect_list(struct(n_postings, word, gain)))"
        )
    )
    doc_terms = postings_by_doc.filter("size(held) > 1").selectExpr(
        "*", "posexplode(held.word) AS (place, word)"
    )
    is_join_term = "place < size(held) - 1 AND NOT word <=> get(held, place - 1).word"
    doc_join_terms = with_columns(
        doc_terms.filter(is_join_term), repeats="word <=> get(held, place + 1).word"
    )
    repeats_expr = (
        "if(word = substring_index(words, ' ', -1), array(true), array(true, false))"
    )
    query_join_terms = broadcast_if_small(
        with_columns(query_terms.drop("n_postings"), repeats=f"explode({repeats_expr})")
    )
    joined = doc_join_terms.join(_with_terms(query_join_terms), ["word", "repeats"])
    matches_expr = "filter(held, posting -> array_contains(terms, posting.word))"
    matched = with_column_evaluated_once(joined, "found", matches_expr)
    return matched.filter("size(found) > 1 AND found[0].word = word").selectExpr(
        *key, "doc_id", f"{_SCORE_EXPR} AS score", "size(found) AS n_found"
    )


def _tokenize(text: str) -> str:
    return f"transform({word_tokens(string_or_empty(text))}, token -> lower(token))"


def _shard_expr(shards: int) -> str:
    return f"int(pmod(xxhash64(word), {shards}))"
