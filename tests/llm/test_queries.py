"""Tests for the built-in queries against reference SQL, libraries and ground-truth labels."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, assert_results_equal, run_sql
from tests.llm.test_duplicates import expected_component_ids, plain_simhash
from tests.llm.test_packing import validated_sequence_lengths
from tickertone.llm import queries, queries_sql


@pytest.fixture(scope="module")
def small_folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(small_folder) -> dict[int, str]:
    table = pq.read_table(f"{small_folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def beside(df, folder: str, table_name: str):
    source_pdf = pq.read_table(f"{folder}/{table_name}.parquet").to_pandas()
    return df.toArrow().to_pandas().merge(source_pdf, on="doc_id")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(spark, small_folder, texts, library_ids):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in texts.items()}
    expected = [(i, len(texts[i].encode()), n, n > 512) for i, n in counts.items()]
    assert_rows_equal(queries.token_counts(spark, small_folder), expected)


def test_token_round_trip(spark, small_folder, texts, tiktoken_ids):
    ids = {doc_id: tiktoken_ids(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(texts[doc_id]),
        )
        for doc_id, token_ids in ids.items()
    ]
    assert_rows_equal(queries.token_round_trip(spark, small_folder), expected)


def test_packed_pieces(spark, small_folder, texts, library_ids):
    ids = {
        doc_id: np.array([*library_ids(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_pieces(spark, small_folder).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.length == 2048 or chunk.piece == chunk.start == 0
    seq_lengths = validated_sequence_lengths(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    assert (
        sum(seq_lengths) == sum(map(len, ids.values())) > 0.98 * 2048 * len(seq_lengths)
    )
    assert max(seq_lengths) == 2048


def test_document_languages(spark, medium_folder):
    actual = beside(
        queries.document_languages(spark, medium_folder), medium_folder, "documents"
    )
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in actual.doc_id
    ]
    assert (actual.lang_pred == actual.lang)[actual.held_out].mean() > 0.98


def test_document_quality(spark, medium_folder):
    actual = beside(
        queries.document_quality(spark, medium_folder), medium_folder, "labels"
    )
    assert actual.keep[actual.quality == 1].mean() > 0.99
    assert actual.keep[actual.quality == 0].mean() < 0.08


def test_language_model_scores(spark, medium_folder):
    actual = queries.language_model_scores(spark, medium_folder).toArrow()
    expected = run_sql(queries_sql.WORD_COUNT_SCORES, medium_folder)
    assert_results_equal(actual.select(expected.column_names), expected)
    held_out = actual.to_pandas().query("held_out")
    assert held_out.score.sum() > 1.1 * held_out.base_score.sum()


def test_document_licenses(spark, medium_folder):
    actual = beside(
        queries.document_licenses(spark, medium_folder), medium_folder, "documents"
    )
    phrases = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General Public License": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "All-Rights-Reserved",
    }
    expected = [
        sorted(name for phrase, name in phrases.items() if phrase in t)
        for t in actual.text
    ]
    assert list(map(list, actual.licenses)) == expected and any(expected)


def test_exact_copies(spark, medium_folder):
    expected = run_sql(queries_sql.EXACT_COPIES, medium_folder)
    assert_results_equal(queries.exact_copies(spark, medium_folder), expected)


def test_document_fingerprints(spark, small_folder, texts):
    fingerprints = dict(queries.document_fingerprints(spark, small_folder).collect())
    assert len({(text, fingerprints[i]) for i, text in texts.items()}) == len(
        set(texts.values())
    )


def test_near_copies(spark, small_folder, texts):
    ids = list(texts)
    fingerprints = list(map(plain_simhash, texts.values()))
    components = [
        ids[root_index] for root_index in expected_component_ids(fingerprints, 3)
    ]
    hex_hashes = [f"{value % 2**64:016x}" for value in fingerprints]
    assert_rows_equal(
        queries.near_copies(spark, small_folder), zip(ids, hex_hashes, components)
    )
