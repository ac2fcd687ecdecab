"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_rows_equal, create_df
from tests.llm.corpora import create_documents_df, edge_case_rows, prose
from tickertone.llm import pigeonhole
from tickertone.llm.exact_dedup import find_exact_duplicates, sort_by_content
from tickertone.llm.simhash import group_fingerprints, find_near_duplicates
from tickertone.llm.survivors import drop_exact_duplicates, drop_near_duplicates
from tickertone.operators.graphs import connected_components


def expected_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        content = b"".join((text or "").encode().split())
        groups[content].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return [
        (
            member[-1],
            min(group)[-1],
            len(group),
            rank == 0,
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    ]


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    votes = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return to_signed_int64(sum(vote << bit for bit, vote in enumerate(votes)))


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def expected_component_ids(fingerprints: list[int], max_distance: int) -> list[int]:
    values = np.array(fingerprints).view(np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = None
    next_labels = np.arange(len(fingerprints))
    while not np.array_equal(labels, next_labels):
        labels = next_labels
        next_labels = np.where(adjacency, next_labels, len(fingerprints)).min(axis=1)
    return labels.tolist()


def make_clustered_fingerprints(rng: random.Random) -> list[int]:
    """Generate a dense cluster, chains of 1- to 5-bit flips, and values sharing their low bits."""

    def flip_bits(value: int, n_bits: int, bits: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, n_bits))

    centre = rng.getrandbits(64)
    fingerprints = [
        flip_bits(centre, rng.randint(0, 7), range(0, 64, 3)) for _ in range(500)
    ]
    for _ in range(500):
        fingerprints.append(flip_bits(fingerprints[-1], rng.randint(1, 5)))
    fingerprints += [rng.getrandbits(18) << 46 for _ in range(300)] + [0, 7, 15 << 4]
    return [
        to_signed_int64(value) for value in rng.sample(fingerprints, len(fingerprints))
    ]


def test_exact_duplicates_match_reference_on_edge_cases(spark, no_docs):
    rows = [
        *edge_case_rows(),
        (None, "a b"),
        (21, "a\nb"),
        (20, "a\tb"),
        (22, "ab"),
        (23, "a b"),
    ]
    assert_rows_equal(
        find_exact_duplicates(create_documents_df(spark, rows)),
        expected_duplicate_groups(rows),
    )
    assert_rows_equal(find_exact_duplicates(no_docs), [])


def test_duplicate_groups_can_span_batches_and_partitions(spark, configured):
    configured("spark.sql.adaptive.coalescePartitions.enabled", False)
    configured("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    prefix = "a common opening " * 10
    suffixes = ["hot"] * 400 + [str(rng.randrange(150)) for _ in range(400)]
    texts = [prefix + " " * rng.randrange(9) + suffix for suffix in suffixes]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result = find_exact_duplicates(create_documents_df(spark, rows))
    assert_rows_equal(result, expected_duplicate_groups(rows))
    rows_per_file = (
        spark.read.parquet(*result.inputFiles()).groupBy("_metadata.file_name").count()
    )
    assert max(n_rows for _, n_rows in rows_per_file.collect()) < 150


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicates_with_same_id_are_split_across_partitions(spark, configured, doc_id):
    configured("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(doc_id, "the same") if i % 2 else (i, str(i)) for i in range(1600)]
    docs = create_documents_df(spark, rows).repartition(16)
    sizes = (
        sort_by_content(docs)
        .selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
    )
    assert max(n_rows for _, n_rows in sizes.collect()) < 400
    assert_rows_equal(find_exact_duplicates(docs), expected_duplicate_groups(rows))


def test_keeps_smallest_id_when_prefer_longest_is_false(spark):
    result = find_exact_duplicates(
        create_documents_df(spark, [(1, "ab"), (2, "a b")]), prefer_longest=False
    )
    assert_rows_equal(result.select("doc_id", "keep_id"), [(1, 1), (2, 1)])


def test_near_duplicates_match_reference_on_edge_cases(spark, no_docs):
    original = prose(random.Random(1), 2000)
    rows = [
        *edge_case_rows()[:-1],
        (30, original),
        (31, f"{original} More."),
        (32, original.upper()),
    ]
    rows = [
        *sorted(rows, key=lambda row: row[0]),
        (None, "alone without an id"),
        (None, "X"),
    ]
    fingerprints = [plain_simhash(text) for _, text in rows]
    components = [
        rows[root_index][0] for root_index in expected_component_ids(fingerprints, 3)
    ]
    assert components[-5:] == [30, 30, 30, None, 3]
    result = find_near_duplicates(create_documents_df(spark, rows))
    assert_rows_equal(
        result, zip((doc_id for doc_id, _ in rows), fingerprints, components)
    )
    assert_rows_equal(find_near_duplicates(no_docs), [])


def test_grouping_skewed_fingerprints_matches_brute_force(spark):
    fingerprints = make_clustered_fingerprints(random.Random(2))
    fingerprints += fingerprints[7:8] * 700
    df = create_df(
        spark, {"doc_id": "bigint", "fingerprint": "bigint"}, enumerate(fingerprints)
    )
    expected = zip(
        itertools.count(), fingerprints, expected_component_ids(fingerprints, 3)
    )
    assert_rows_equal(group_fingerprints(df), expected)


@pytest.mark.parametrize("doc_id", [7, None])
def test_near_duplicates_with_same_id_are_split_across_partitions(
    spark, configured, doc_id
):
    configured("spark.sql.adaptive.coalescePartitions.enabled", False)
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(doc_id, 0)] * 1600 + [(3, 1), (4, -1)]
    result = group_fingerprints(
        create_df(spark, {"doc_id": "bigint", "fingerprint": "bigint"}, rows)
    )
    actual = result.selectExpr("*", "spark_partition_id() AS task").collect()
    assert max(Counter(row.task for row in actual).values()) < 800
    assert Counter(row[:3] for row in actual) == {
        (doc_id, 0, 3): 1600,
        (3, 1, 3): 1,
        (4, -1, 4): 1,
    }


@pytest.mark.parametrize(
    ("max_distance", "n_parts"), [(3, 2), (3, 3), (3, 6), (1, None), (5, 4)]
)
def test_components_match_brute_force_with_small_tiles(
    spark, monkeypatch, max_distance, n_parts
):
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1)
    fingerprints = sorted(set(make_clustered_fingerprints(random.Random(3))))
    df = create_df(spark, {"fingerprint": "bigint"}, zip(fingerprints)).coalesce(2)
    edges = pigeonhole.link_fingerprints(df, max_distance, n_parts, tile=16)
    roots = [
        fingerprints[i] for i in expected_component_ids(fingerprints, max_distance)
    ]
    assert_rows_equal(
        connected_components(edges),
        [(a, b) for a, b in zip(fingerprints, roots) if a != b],
    )


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(4).random((200, 3, 5)).cumsum(axis=2)
    thresholds = pigeonhole.allocate_thresholds(costs)
    feasible = [
        choice
        for choice in itertools.product(range(-1, 4), repeat=3)
        if sum(choice) == 1
    ]
    for row_costs, chosen in zip(costs, thresholds):
        assert tuple(chosen) == min(
            feasible, key=lambda ts: row_costs[range(3), np.add(ts, 1)].sum()
        )


def test_probe_plan_groups_correlated_bits_into_a_skipped_part(spark):
    fixed_bits = sum(1 << bit for bit in range(0, 64, 4))
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        f"xxhash64(id) | {fixed_bits} AS fingerprint"
    )
    plan = pigeonhole.ProbePlan.fit(df, 3, n_parts=4)
    assert sorted(np.concatenate(plan.parts[0])) == list(range(0, 64, 4))
    thresholds = pigeonhole.allocate_thresholds(plan.costs(df.toArrow()[0].to_numpy()))
    assert (thresholds[:, 0] == -1).all() and (thresholds.max(axis=1) == 1).all()


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_keeps_one_complete_row_per_group(spark, drop):
    expected = [
        (1, "one two three"),
        (2, "repeated row"),
        (3, None),
        (None, "no id"),
        (4, "same id"),
    ]
    duplicates = [
        (4, "one two three"),
        (None, "one two three"),
        (2, "repeated row"),
        (5, ""),
    ]
    docs = create_documents_df(spark, duplicates + expected)
    result = drop(docs)
    assert result.columns == docs.columns
    assert Counter(result.collect()) == Counter(
        create_documents_df(spark, expected).collect()
    )
