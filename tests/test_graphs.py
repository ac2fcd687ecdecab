"""Test graph algorithms and hashtag pairs against brute force, on input shapes that are hard to scale."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np

from tests.comparing import assert_rows_equal, create_df
from tickertone import workspace
from tickertone.operators import cooccurrence
from tickertone.operators.graphs import connected_components, page_rank, shortest_hops

EDGE_SCHEMA = {"source": "string", "target": "string"}


def test_page_rank_without_broadcast_matches_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    edges = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "a"), ("d", "c"), ("e", None)]
    nodes = "abcde"
    adjacency = np.array(
        [[(source, target) in edges for target in nodes] for source in nodes], float
    )
    in_degrees = adjacency.sum(axis=0).astype(int).tolist()
    adjacency[~adjacency.any(axis=1)] = 1
    ranks = np.full(5, 0.2)
    for _ in range(7):
        ranks = 0.15 / 5 + 0.85 * ranks @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    assert_rows_equal(
        page_rank(create_df(spark, EDGE_SCHEMA, edges), 7),
        zip(nodes, ranks.tolist(), in_degrees),
    )


def test_connected_components_span_partitions(spark):
    chain = [f"n{i:02d}" for i in range(24)]
    random.Random(1).shuffle(chain)
    star = [("hub", f"leaf{i}") for i in range(12)]
    edges = create_df(
        spark, EDGE_SCHEMA, [*pairwise(chain), *star, ("self", "self")]
    ).repartition(3)
    expected = [(node, "n00") for node in chain if node != "n00"]
    assert_rows_equal(
        connected_components(edges), expected + [(leaf, hub) for hub, leaf in star]
    )


def test_shortest_hops_respects_edge_direction_on_long_chain(spark):
    chain = list("abcdefghijklm")
    edges = create_df(spark, EDGE_SCHEMA, [*pairwise(chain), ("m", "b"), ("z", "a")])
    start_nodes = create_df(
        spark, {"origin": "string", "node": "string"}, [("one", "a"), ("two", "alone")]
    )
    expected = [("one", node, hops) for hops, node in enumerate(chain)]
    assert_rows_equal(
        shortest_hops(edges, start_nodes), [*expected, ("two", "alone", 0)]
    )


def test_hashtag_pairs_match_brute_force_on_large_tag_sets(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "SHORT_SET", 3)
    rng, tags = random.Random(2), [f"#t{i}" for i in range(40)]
    tag_sets = [rng.sample(tags, rng.randint(1, 12)) for _ in range(25)]
    tag_sets += [tag_sets[0], tag_sets[1], [*tags, "#once"]]
    schema = {"hashtags": "string", "sentiment": "double"}
    posts = create_df(
        spark, schema, [(" ".join(tags), float(i)) for i, tags in enumerate(tag_sets)]
    )
    counts, sums = Counter(), Counter()
    for score, tag_set in enumerate(tag_sets):
        for pair in combinations(sorted(tag_set), 2):
            counts[pair] += 1
            sums[pair] += score
    assert_rows_equal(
        cooccurrence.hashtag_pairs(posts).select(
            "tag_a", "tag_b", "n_posts", "mean_sentiment"
        ),
        [(*pair, n, sums[pair] / n) for pair, n in counts.items() if n >= 2],
    )
