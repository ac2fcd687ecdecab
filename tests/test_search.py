"""Test keyword search against brute-force BM25 and check how many rows it ranks."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.comparing import assert_rows_equal, create_df
from tickertone.operators import search


def run_search(spark, path, docs: list[tuple], queries: list[str], limit: int):
    search.write_search_index(
        create_df(spark, {"doc_id": "bigint", "text": "string"}, docs), str(path)
    )
    queries_df = create_df(spark, {"query": "string"}, zip(queries))
    return search.search(str(path), queries_df, ["query"], limit)


def reference_search(docs: list[tuple], queries: list[str], limit: int):
    corpus = [(doc_id, Counter(text.split())) for doc_id, text in docs]
    doc_freqs = Counter(term for _, term_freqs in corpus for term in term_freqs)
    avg_doc_length = sum(term_freqs.total() for _, term_freqs in corpus) / len(corpus)
    for query in queries:
        scores_by_doc = defaultdict(list)
        for doc_id, term_freqs in corpus:
            for term in term_freqs.keys() & query.split():
                idf = math.log(
                    1 + (len(corpus) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
                )
                length_norm = 0.25 + 0.75 * term_freqs.total() / avg_doc_length
                scores_by_doc[doc_id].append(
                    idf
                    * 2.2
                    * term_freqs[term]
                    / (term_freqs[term] + 1.2 * length_norm)
                )
        ranked = sorted(
            (-math.fsum(term_scores), doc_id)
            for doc_id, term_scores in scores_by_doc.items()
        )
        for rank, (neg_score, doc_id) in enumerate(ranked[:limit], 1):
            yield query, rank, doc_id, -neg_score, len(scores_by_doc)


@pytest.mark.parametrize("limit", [3, 40])
def test_ranks_and_hit_counts_match_brute_force_search(spark, tmp_path, limit):
    rng = random.Random(0)
    vocabulary = list("abcdefghijkl")
    weights = [1 / rank**2 for rank in range(1, len(vocabulary) + 1)]
    token_lists = (
        rng.choices(vocabulary, weights, k=rng.randrange(9)) for _ in range(300)
    )
    docs = [
        *enumerate(map(" ".join, token_lists)),
        (300, "a"),
        (300, "a a"),
        (300, "a k k"),
    ]
    queries = {
        " ".join(rng.sample([*vocabulary, "z"], rng.randint(1, 5))) for _ in range(60)
    }
    queries = sorted({*queries, "a", "a k", "z"})
    result_df = run_search(spark, tmp_path, docs, queries, limit)
    assert_rows_equal(result_df, list(reference_search(docs, queries, limit)))


def test_term_shared_by_all_queries_is_ranked_once(spark, tmp_path, monkeypatch):
    original_top_per_key = search.top_per_key
    row_counts = []

    def spy_top_per_key(df, *args):
        row_counts.append(df.count())
        return original_top_per_key(df, *args)

    monkeypatch.setattr(search, "top_per_key", spy_top_per_key)
    docs = [(i, f"gold w{i}") for i in range(1000)]
    queries = [f"gold w{i}" for i in range(50)]
    assert_rows_equal(
        run_search(spark, tmp_path, docs, queries, 2),
        list(reference_search(docs, queries, 2)),
    )
    assert sum(row_counts) < 2 * len(docs)
