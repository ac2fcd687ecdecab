"""Tests for LZ78 phrase fingerprints against the exact Jaccard similarity of the phrase sets."""

import random

import pytest
from pyspark.sql.functions import array

from tests.comparing import assert_rows_equal, create_df
from tests.llm.corpora import edge_case_rows, prose
from tickertone.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_jaccard,
    extract_lz78_phrases,
    version_fingerprints,
)

PAIR_SCHEMA = {"id": "int", "one": "string", "other": "string"}


def estimate_similarities(spark, pairs: list[tuple]) -> list[float]:
    df = create_df(
        spark, PAIR_SCHEMA, [(i, *pair) for i, pair in enumerate(pairs)]
    ).coalesce(1)
    result = df.select("id", estimate_jaccard(fingerprint("one"), fingerprint("other")))
    return [estimate for _, estimate in sorted(result.collect())]


def test_each_lz78_phrase_is_the_shortest_unseen_prefix():
    assert list(extract_lz78_phrases("abababéab")) == ["a", "b", "ab", "abé"]


def test_estimate_approximates_exact_jaccard_similarity(spark):
    rng = random.Random(0)
    text = prose(rng, 3000)
    unrelated = prose(rng, 3000)
    half = len(text) // 2
    candidates = [text, f"{text[:-500]}!", text[:half] + unrelated[:half], unrelated]
    candidates.append(prose(rng, 3000, "east"))
    phrases = set(extract_lz78_phrases(text))
    exact = [
        len(phrases.intersection(extract_lz78_phrases(t)))
        / len(phrases.union(extract_lz78_phrases(t)))
        for t in candidates
    ]
    actual = estimate_similarities(
        spark, [(text, candidate) for candidate in candidates]
    )
    assert actual == pytest.approx(exact, abs=0.08) and actual == sorted(
        actual, reverse=True
    )
    assert actual[0] == 1 > actual[1]


def test_reusing_common_prefix_parse_preserves_fingerprints(spark):
    text = prose(random.Random(1), 40)
    edits = [
        (pos, text, text[:pos] + suffix)
        for pos in range(300)
        for suffix in ("", "é", text)
    ]
    df = create_df(spark, PAIR_SCHEMA, [*edits, (0, None, text)]).coalesce(1)
    expected = array(fingerprint("one"), fingerprint("other"))
    assert df.filter(version_fingerprints(["one", "other"]) != expected).isEmpty()


def test_empty_text_is_similar_only_to_empty_text(spark):
    assert estimate_similarities(spark, [(None, ""), ("", "a"), ("a", "b")]) == [
        1,
        0,
        0,
    ]


def test_similarity_is_null_for_null_or_different_length_fingerprints(spark):
    df = spark.sql("VALUES (X'0001', NULL), (X'0001', X'00010002'), (X'0001', X'0001')")
    assert_rows_equal(
        df.select(estimate_jaccard("col1", "col2")), [(None,), (None,), (1.0,)]
    )


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(odd_docs, no_docs):
    actual = fingerprint_documents(odd_docs).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in edge_case_rows()]
    pairs = {
        (text or "", bytes(row.fingerprint))
        for (_, text), row in zip(edge_case_rows(), actual)
    }
    assert len(pairs) == len(dict(pairs)) == len({signature for _, signature in pairs})
    assert dict(pairs)[""] == bytes(512)
    assert_rows_equal(fingerprint_documents(no_docs), [])
