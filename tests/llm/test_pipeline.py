"""Tests that each corpus pipeline stage drops the expected rows and preserves the rest."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    junk,
    edge_case_rows,
    prose,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_packs_only_clean_deduplicated_docs(
    spark, tmp_path, monkeypatch, library_ids
):
    rng = random.Random(0)
    languages = list(SYLLABLES) * 30
    sizes = [1500] * 3 + [80] * 87
    clean_rows = [
        (i, prose(rng, sizes[i], lang), lang) for i, lang in enumerate(languages)
    ]
    clean_rows[9] = (*clean_rows[9][:2], None)
    rows_to_drop = [
        *((100 + i, junk(rng, 100), "north") for i in range(15)),
        *(
            (200 + i, text.replace(". ", ".", 1), lang)
            for i, text, lang in clean_rows[3:9]
        ),
        *((300 + i, f"{text} Ne.", lang) for i, text, lang in clean_rows[:3]),
        (400, None, None),
    ]
    docs = create_documents_df(spark, clean_rows + rows_to_drop).select(
        "doc_id", "text", "lang"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"])

    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(
        range(len(clean_rows))
    )
    tokens = Counter(token for row in sequences for token in row.input_ids)
    assert tokens == Counter(
        token for _, text, _ in clean_rows for token in [*library_ids(text), 0]
    )
    assert len(sequences) <= tokens.total() // 2048 + 2


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, name):
    result = STAGES[name](spark, odd_docs, "unused")
    empty_result = STAGES[name](spark, no_docs, "unused")
    assert empty_result.columns == result.columns and empty_result.isEmpty()
    if name == "packing":
        assert result.filter("piece = 0").count() == len(edge_case_rows())
    else:
        assert result.columns == odd_docs.columns
        assert Counter() < Counter(result.collect()) < Counter(odd_docs.collect())


def test_language_stage_drops_only_texts_without_letters_when_unlabelled(spark):
    docs = create_documents_df(spark, [(1, "Some text."), (2, "1 + 1"), (3, None)])
    assert [
        row.doc_id for row in STAGES["language"](spark, docs, "unused").collect()
    ] == [1]
