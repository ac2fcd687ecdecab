"""Fixtures for reference tokenizers and shared test DataFrames."""

import base64
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, edge_case_rows
from tickertone.llm.pretokens import get_tokenizer_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def tiktoken_ids():
    lines = Path(get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents_df(spark, edge_case_rows(), "north")


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture
def configured(spark):
    """Yield a setter for Spark session config, restoring the original values after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
