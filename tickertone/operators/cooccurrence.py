"""Hashtag co-occurrence: pairs, topics, and tags related to a company."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.operators.companies import Company, tag_companies
from tickertone.operators.graphs import connected_components, shortest_hops
from tickertone.operators.hashtags import TAGS_EXPR
from tickertone.workspace import materialize

# Tag sets up to this size are exploded directly into pairs. Longer sets use this as the block size.
SHORT_SET = 32

_TOTAL_AGGS = {
    "n_posts": "sum(n_posts)",
    "n_scored": "sum(n_scored)",
    "score_sum": "sum(score_sum)",
}


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Return the tag pairs that share at least two posts, with Jaccard index and mean sentiment."""
    tag_sets = _tag_sets(posts)
    return _pairs(tag_sets, _tag_counts(tag_sets)).selectExpr(
        "tag_a",
        "tag_b",
        "n_posts",
        "n_a",
        "n_b",
        "n_posts / (n_a + n_b - n_posts) AS jaccard",
        "try_divide(score_sum, n_scored) AS mean_sentiment",
    )


def hashtag_topics(posts: DataFrame, min_jaccard: float = 0.1) -> DataFrame:
    """Group tags into topics: the connected components of pairs that meet ``min_jaccard``."""
    tag_sets = _tag_sets(posts)
    tag_counts = _tag_counts(tag_sets)
    edges = _pairs(tag_sets, tag_counts).filter(
        f"n_posts >= {min_jaccard} * (n_a + n_b - n_posts)"
    )
    components = connected_components(
        edges.selectExpr("tag_a AS source", "tag_b AS target")
    )
    members = components.selectExpr("node AS hashtag", "root AS topic")
    sizes = materialize(
        members.groupBy("topic").agg(*to_aliased_columns(topic_size="count(*) + 1"))
    )
    tags = with_columns(
        tag_counts.join(members, "hashtag", "left"), topic="nvl(topic, hashtag)"
    )
    return tags.join(sizes, "topic", "left").selectExpr(
        "hashtag", "topic", "nvl(topic_size, 1) AS topic_size", "n_posts"
    )


def company_tag_expansion(
    posts: DataFrame, companies: Sequence[Company], min_share: float = 0.2
) -> DataFrame:
    """Return the tags reachable from each company's own tags, with the minimum hop count.

    There is an edge from tag A to tag B if A appears in at least ``min_share`` of B's posts.
    """
    tag_sets = _tag_sets(posts)
    tag_counts = _tag_counts(tag_sets)
    directed_pairs = _pairs(tag_sets, tag_counts).selectExpr(
        "n_posts",
        "stack(2, tag_a, tag_b, n_b, tag_b, tag_a, n_a) AS (source, target, n_target)",
    )
    edges = directed_pairs.filter(f"n_posts >= {min_share} * n_target").select(
        "source", "target"
    )
    seed_tags = tag_companies(tag_counts.selectExpr("hashtag AS hashtags"), companies)
    reachable = shortest_hops(
        edges, seed_tags.selectExpr("company AS origin", "hashtags AS node")
    )
    return (
        reachable.toDF("company", "hashtag", "hops")
        .join(tag_counts, "hashtag")
        .select("company", "hashtag", "hops", "n_posts")
    )


def _tag_sets(posts: DataFrame) -> DataFrame:
    """Aggregate posts by sorted tag set, so that pairs are generated once per distinct set."""
    tag_set_expr = f"sort_array(array_except({TAGS_EXPR}, array('', '#')))"
    return materialize(
        posts.filter("hashtags <> ''")
        .groupBy(*to_aliased_columns(tags=tag_set_expr))
        .agg(
            *to_aliased_columns(
                n_posts="count(*)",
                n_scored="count(sentiment)",
                score_sum="sum(sentiment)",
            )
        )
    )


def _tag_counts(tag_sets: DataFrame) -> DataFrame:
    members = tag_sets.selectExpr("explode(tags) AS hashtag", "n_posts")
    return materialize(
        members.groupBy("hashtag").agg(*to_aliased_columns(n_posts="sum(n_posts)"))
    )


def _pairs(tag_sets: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Aggregate pairs with at least two posts and add per-tag post counts ``n_a`` and ``n_b``."""
    occurrences = _short_set_pairs(
        tag_sets.filter(f"size(tags) BETWEEN 2 AND {SHORT_SET}")
    )
    long_sets = tag_sets.filter(f"size(tags) > {SHORT_SET}")
    if not long_sets.isEmpty():
        occurrences = _add_long_set_pairs(occurrences, long_sets)
    pairs = (
        occurrences.groupBy("tag_a", "tag_b")
        .agg(*to_aliased_columns(**_TOTAL_AGGS))
        .filter("n_posts >= 2")
    )
    repeated_tags = tag_counts.filter("n_posts >= 2")
    return pairs.join(repeated_tags.toDF("tag_a", "n_a"), "tag_a").join(
        repeated_tags.toDF("tag_b", "n_b"), "tag_b"
    )


def _short_set_pairs(tag_sets: DataFrame) -> DataFrame:
    exploded = tag_sets.selectExpr("*", "posexplode(tags) AS (place, tag_a)")
    return exploded.selectExpr(
        "tag_a", "explode(slice(tags, place + 2, size(tags))) tag_b", *_TOTAL_AGGS
    )


def _add_long_set_pairs(occurrences: DataFrame, long_sets: DataFrame) -> DataFrame:
    """Add the pair occurrences from long tag sets without enumerating all of their pairs.

    A pair needs at least two posts, so each tag can skip one of its posts and still generate every
    qualifying pair. Each tag skips its longest single-post set, which is then probed only for the
    candidate pairs found elsewhere. One post with thousands of tags therefore produces thousands of
    rows, not millions. The remaining long sets are paired block by block, across many tasks.
    """
    members = materialize(
        long_sets.selectExpr(
            "unhex(sha2(array_join(tags, ' '), 256)) AS set_id",
            "size(tags) AS n_tags",
            "*",
        ).selectExpr(
            "set_id", "n_tags", "posexplode(tags) AS (place, tag_a)", *_TOTAL_AGGS
        )
    )
    right_tags = members.selectExpr(
        "set_id", f"place div {SHORT_SET} AS block", "tag_a AS tag_b", *_TOTAL_AGGS
    )
    skipped_sets = materialize(
        members.filter("n_posts = 1")
        .groupBy("tag_a")
        .agg(*to_aliased_columns(set_id="max(struct(n_tags, set_id)).set_id"))
    )
    block_range_expr = f"sequence(place div {SHORT_SET}, (n_tags - 1) div {SHORT_SET})"
    long_set_pairs = (
        members.join(skipped_sets, ["tag_a", "set_id"], "left_anti")
        .selectExpr("set_id", "tag_a", f"explode({block_range_expr}) AS block")
        .join(right_tags, ["set_id", "block"])
        .filter("tag_a < tag_b")
    )
    combined = occurrences.unionByName(long_set_pairs.drop("set_id", "block"))
    candidates = materialize(
        combined.groupBy("tag_a", "tag_b").agg(*to_aliased_columns(**_TOTAL_AGGS))
    )
    lookup_keys = candidates.select("tag_a", "tag_b").join(skipped_sets, "tag_a")
    skipped_set_pairs = lookup_keys.join(right_tags, ["set_id", "tag_b"])
    return candidates.unionByName(skipped_set_pairs.drop("set_id", "block"))
