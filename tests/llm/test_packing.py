"""Tests for chunking and sequence packing against a naive reference implementation."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpora import edge_case_rows
from tickertone.llm.packing import (
    assemble_sequences,
    chunk_documents,
    salt_chunks,
    pack_chunks,
    plan_packing,
)
from tickertone.workspace import write_intermediate


def reference_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    large = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large:
        seq_lengths.append(large.pop())
        if candidates := [
            length for length in large if seq_lengths[-1] + length <= capacity
        ]:
            large.remove(candidates[-1])
            seq_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max(
            (used for used in seq_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            seq_lengths.remove(best_fit)
        seq_lengths.append(best_fit + length)
    return sorted(seq_lengths)


def validated_sequence_lengths(placements) -> list[int]:
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30) | st.sampled_from([1, 7, 10, 11, 15]), max_size=80))
def test_packing_plan_matches_reference(lengths):
    plan = plan_packing(Counter(lengths), 30)
    placements = [
        (first_sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, _, n_chunks, first_sequence, per_sequence, offset in plan
        for i in range(n_chunks)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert validated_sequence_lengths(placements) == reference_sequence_lengths(
        lengths, 30
    )


def test_plan_size_is_bounded_for_a_trillion_chunks():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert len(plan_packing(dict(enumerate(counts, 1)), 2048)) < 3 * 2048 * 11


def test_packing_handles_skewed_lengths(spark):
    chunks = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 17, id * 7 % 100 + 1) AS length"
    )
    packed = pack_chunks(
        chunks.selectExpr("*", "0 AS offset", "0 AS rank", "0 AS row"), 100
    )
    assert packed.columns == ["id", "length", "rank", "row", "sequence_id", "offset"]
    rows = packed.collect()
    assert sorted(row.id for row in rows) == list(range(3000))
    seq_lengths = validated_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert seq_lengths == reference_sequence_lengths([row.length for row in rows], 100)


@pytest.mark.parametrize("doc_id", ["7L", "bigint(NULL)"])
def test_heavily_duplicated_rows_are_salted_and_packed_deterministically(spark, doc_id):
    chunks = spark.range(3000).selectExpr(
        f"if(id % 3 = 0, {doc_id}, id) AS doc_id",
        "if(id % 3 = 0, 3, id * 7 % 100 + 1) AS length",
        *(f"0 AS {name}" for name in ("_metadata", "flood", "salt", "key", "count")),
    )
    groups = salt_chunks(write_intermediate(chunks), 3000).groupBy(
        "length", "flood", "salt"
    )
    assert max(group["count"] for group in groups.count().collect()) < 250
    rows = pack_chunks(chunks, 100).collect()
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, chunks.collect()))
    seq_lengths = validated_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert seq_lengths == reference_sequence_lengths([row.length for row in rows], 100)
    assert Counter(pack_chunks(chunks.repartition(5), 100).collect()) == Counter(rows)


def test_edge_case_rows_round_trip_through_chunking_and_packing(odd_docs, library_ids):
    expected = []
    for doc_id, text in edge_case_rows():
        ids = [*library_ids(text), 0]
        stops = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append((doc_id, chunk_index, start, stop - start, ids[start:stop]))
    packed = pack_chunks(chunk_documents(odd_docs, 64), 64)
    expected_binary = [(*row, np.array(ids, "<u4").tobytes()) for *row, ids in expected]
    assert_rows_equal(packed.drop("sequence_id", "offset"), expected_binary)

    actual = Counter()
    for _, ids, doc_ids, offsets in assemble_sequences(packed).collect():
        assert len(ids) <= 64
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], None]):
            actual[doc_id, *ids[start:stop]] += 1
    assert actual == Counter((doc_id, *ids) for doc_id, *_, ids in expected)


def test_empty_input_produces_no_sequences(no_docs):
    assert_rows_equal(assemble_sequences(pack_chunks(chunk_documents(no_docs))), [])


@pytest.mark.parametrize("length", ["0", "11", "bigint(NULL)"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(spark.sql(f"SELECT {length} AS length"), 10)
