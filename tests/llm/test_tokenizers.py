"""Tests for token counting, encoding, decoding and editing against the tokenizer libraries."""

import random
import string
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpora import create_documents_df, edge_case_rows, prose
from tickertone.llm import prefix_encoding
from tickertone.llm.prefix_encoding import PrefixEncoder
from tickertone.llm.pretokens import get_tokenizer_path
from tickertone.llm.token_counts import MergeEncoder, count_tokens

TEXT_FRAGMENTS = [
    *"' \n\tstmdrevl1.aé日😀  ",
    "  ",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=20
)


@pytest.fixture(scope="module")
def merger():
    return MergeEncoder.load()


@pytest.fixture(scope="module")
def encoder():
    return PrefixEncoder.load()


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=12))
def test_encoders_match_reference_libraries(
    merger, encoder, library_ids, tiktoken_ids, texts
):
    batch = pa.array(texts, pa.string())
    assert merger.encode(batch).to_lists().to_pylist() == list(map(library_ids, texts))
    assert encoder.encode(batch).to_pylist() == list(map(tiktoken_ids, texts))


def test_character_classes_match_reference_across_unicode_planes(merger, library_ids):
    code_points = [*range(0, 0xD800, 3), *range(0xE000, 0x34000, 7), sys.maxunicode]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert merger.encode(pa.array([text])).values.tolist() == library_ids(text)


@pytest.mark.parametrize("letters", [string.ascii_lowercase, "ACGT", "=", " "])
def test_very_long_pretoken_matches_reference(merger, encoder, library_ids, letters):
    text = "".join(random.Random(1).choices(letters, k=50_001))
    assert merger.encode(pa.array([text])).values.tolist() == library_ids(text)
    assert encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_count_tokens_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, library_ids
):
    expected = [
        (i, len((text or "").encode()), len(library_ids(text)))
        for i, text in edge_case_rows()
    ]
    assert_rows_equal(count_tokens(odd_docs), expected)
    assert_rows_equal(count_tokens(no_docs), [])


def test_invalid_utf8_counts_as_replacement_character(spark, library_ids):
    # Deliberately corrupted text.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert_rows_equal(count_tokens(malformed_df), [(1, 5, len(library_ids("a�b")))])


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        MergeEncoder.load(get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="No merge"):
        PrefixEncoder([*(bytes([byte]) for byte in range(256)), b"abc"])


def test_round_trip_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, encoder, tiktoken_ids
):
    def round_trip(docs):
        encoded = prefix_encoding.encode(docs, encoder)
        return encoded.withColumn("decoded", prefix_encoding.decode("ids", encoder))

    expected = [
        (i, tiktoken_ids(text), (text or "").encode()) for i, text in edge_case_rows()
    ]
    assert_rows_equal(round_trip(odd_docs), expected)
    assert_rows_equal(round_trip(no_docs), [])


def test_decode_returns_empty_for_null_and_rejects_unknown_ids(encoder):
    assert encoder.decode(pa.array([None, [64]], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"a",
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        encoder.decode(pa.array([[50256]]))


def apply_single_edit(
    encoder: PrefixEncoder, prefix: str, old: str, suffix: str, new: str
) -> dict:
    table = encoder.tabulate(pa.array([prefix + old + suffix]))
    start = len(prefix.encode())
    stop = len((prefix + old).encode())
    return encoder.edit(table, pa.array([start]), pa.array([stop]), pa.array([new]))[
        0
    ].as_py()


@settings(max_examples=400, deadline=None)
@given(front=TEXTS, old=TEXTS, back=TEXTS, new=TEXTS)
def test_incremental_edit_matches_full_reencoding(
    encoder, tiktoken_ids, front, old, back, new
):
    result = apply_single_edit(encoder, front, old, back, new)
    text = front + new + back
    assert result["ids"] == tiktoken_ids(text)
    assert result["last_tokens"] == encoder.tabulate(pa.array([text]))[0].as_py()


@pytest.mark.parametrize(("blank", "most"), [(" ", 20), ("", 160)])
def test_edit_recomputation_is_bounded_even_in_long_pretoken(
    encoder, tiktoken_ids, blank, most
):
    context = blank.join(prose(random.Random(2), 1000).replace(".", "").split())
    result = apply_single_edit(encoder, context, "old", context, "newer")
    assert result["ids"] == tiktoken_ids(f"{context}newer{context}")
    assert result["n_recomputed"] <= most


def test_prefix_tables_support_appends_and_edge_case_edits(
    spark, encoder, tiktoken_ids
):
    docs = create_documents_df(spark, [(1, "we'"), (2, None), (3, "né")])
    tables = prefix_encoding.build_prefix_tables(docs, encoder)
    appended = prefix_encoding.append_texts(
        tables.selectExpr("*", "'ll go' AS suffix"), encoder
    )
    expected_appended = enumerate(
        map(tiktoken_ids, ["we'll go", "ll go", "néll go"]), 1
    )
    assert_rows_equal(appended.select("doc_id", "ids"), expected_appended)

    edits = tables.selectExpr("*", "2 AS start", "99 AS stop", "NULL AS replacement")
    expected_truncated = enumerate(map(tiktoken_ids, ["we", "", "n"]), 1)
    assert_rows_equal(
        prefix_encoding.apply_edits(edits, encoder).select("doc_id", "ids"),
        expected_truncated,
    )
