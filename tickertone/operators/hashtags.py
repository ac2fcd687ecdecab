"""Hashtag volume and sentiment over time."""

from pyspark.sql import DataFrame

from tickertone.functions.sql import (
    with_column_evaluated_once,
    is_in,
    to_aliased_columns,
)
from tickertone.functions.times import BUCKET_MINUTES, time_bucket, utc_date
from tickertone.operators.rows import filter_not_null, top_per_key

TAGS_EXPR = "split(lower(hashtags), ' ')"
TRAILING_BUCKETS = 12

# 2 ** 12 HyperLogLog registers give the distinct counts a standard error of 1.6%.
_SKETCH_BITS = 12


def drop_empty_tags(occurrences: DataFrame) -> DataFrame:
    """Drop rows whose ``hashtag`` is empty or a bare '#'."""
    return occurrences.filter("hashtag NOT IN ('', '#')")


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per lower-cased ``hashtag`` occurrence, including repeats within a post."""
    tagged_posts = posts.filter("hashtags <> ''")
    return drop_empty_tags(
        tagged_posts.selectExpr("*", f"explode({TAGS_EXPR}) AS hashtag")
    )


def with_bucket(posts: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Add each post's time ``bucket``, dropping posts with a null ``created_at``."""
    valid_posts = filter_not_null(
        with_column_evaluated_once(posts, "created_at", "created_at"), "created_at"
    )
    return valid_posts.selectExpr(
        "*", f"{time_bucket('created_at', minutes)} AS bucket"
    )


def hashtag_sentiment(posts: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Compute mean sentiment and the scored occurrence count ``n`` per hashtag and bucket."""
    return hashtag_means(explode_hashtags(with_bucket(posts, minutes)))


def hashtag_means(occurrences: DataFrame) -> DataFrame:
    """Compute ``hashtag_sentiment`` from rows that already have ``hashtag`` and ``bucket``."""
    return occurrences.groupBy("hashtag", "bucket").agg(
        *to_aliased_columns(mean_sentiment="avg(sentiment)", n="count(sentiment)")
    )


def hashtag_totals(
    posts: DataFrame, minutes: int = BUCKET_MINUTES, **extra_aggs: str
) -> DataFrame:
    """Aggregate ``n_uses``, the scored count ``n`` and ``score_sum`` per hashtag and bucket.

    Unlike means, totals are additive across batches. ``extra_aggs`` adds further named aggregates.
    """
    return (
        explode_hashtags(with_bucket(posts, minutes))
        .groupBy("hashtag", "bucket")
        .agg(
            *to_aliased_columns(
                n_uses="count(*)",
                n="count(sentiment)",
                score_sum="sum(sentiment)",
                **extra_aggs,
            )
        )
    )


def totals_to_means(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert ``hashtag_totals`` to the ``hashtag_sentiment`` schema, appending ``extra_cols``."""
    mean_expr = "try_divide(score_sum, n) AS mean_sentiment"
    return totals.selectExpr("hashtag", "bucket", mean_expr, "n", *extra_cols)


def rolling_hashtag_sentiment(
    posts: DataFrame, n_buckets: int = TRAILING_BUCKETS, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Compute each tag's rolling mean sentiment over its occurrences in a trailing window.

    The window spans ``n_buckets`` consecutive time buckets, including the current one.
    """
    window = _trailing_window(n_buckets - 1, 0, minutes)
    return hashtag_totals(posts, minutes).selectExpr(
        "hashtag",
        "bucket",
        f"try_divide(sum(score_sum) {window}, sum(n) {window}) AS rolling_sentiment",
        f"sum(n) {window} AS rolling_n",
        f"int(count(score_sum) {window}) AS n_buckets",
    )


def trending_hashtags(
    posts: DataFrame,
    min_uses: int = 5,
    min_ratio: int = 3,
    n_buckets: int = TRAILING_BUCKETS,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Return buckets where a tag's volume is at least ``min_ratio`` times its trailing average."""
    with_prior_uses = hashtag_totals(posts, minutes).selectExpr(
        "hashtag",
        "bucket",
        "n_uses",
        f"nvl(sum(n_uses) {_trailing_window(n_buckets, 1, minutes)}, 0) AS prior_uses",
        "try_divide(score_sum, n) AS mean_sentiment",
    )
    is_trending = f"n_uses * {n_buckets} >= prior_uses * {min_ratio}"
    return with_prior_uses.filter(f"n_uses >= {min_uses} AND {is_trending}")


def top_hashtags(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's most used tags, with distinct author count and mean sentiment."""
    daily_stats = (
        explode_hashtags(with_bucket(posts))
        .groupBy(*to_aliased_columns(post_date=utc_date("created_at")), "hashtag")
        .agg(
            *to_aliased_columns(
                n_uses="count(*)",
                n_authors="count(DISTINCT user_id)",
                mean_sentiment="avg(sentiment)",
            )
        )
    )
    return top_per_key(
        daily_stats, ["post_date"], "n_uses DESC, hashtag", limit
    ).selectExpr(
        "post_date", "rank", "hashtag", "n_uses", "n_authors", "mean_sentiment"
    )


def approx_hashtag_reach(posts: DataFrame) -> DataFrame:
    """Count each tag's occurrences and approximate distinct authors, per day and for period 'all'.

    The posts are read once: the daily HyperLogLog sketches are merged into the overall one.
    """
    daily_sketches = (
        explode_hashtags(with_bucket(posts))
        .groupBy("hashtag", *to_aliased_columns(post_date=utc_date("created_at")))
        .agg(
            *to_aliased_columns(
                n_uses="count(*)", authors=f"hll_sketch_agg(user_id, {_SKETCH_BITS})"
            )
        )
    )
    periods = daily_sketches.selectExpr(
        "*", "explode(array(string(post_date), 'all')) AS period"
    )
    return periods.groupBy("hashtag", "period").agg(
        *to_aliased_columns(
            n_uses="sum(n_uses)",
            approx_authors="hll_sketch_estimate(hll_union_agg(authors))",
        )
    )


def frequent_hashtags(posts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the tags that make up at least ``min_share`` of all occurrences, in bounded memory.

    The first pass keeps ``2 / min_share`` counters per task (Karp et al. 2003) and has no false
    negatives. The second pass counts only those candidates, so the reported counts are exact.
    """
    tags = explode_hashtags(posts).select("hashtag")
    candidates = tags.freqItems(["hashtag"], min_share / 2).first()[0]
    candidate_expr = f"if({is_in('hashtag', candidates)}, hashtag, NULL)"
    counts = tags.groupBy(*to_aliased_columns(hashtag=candidate_expr)).agg(
        *to_aliased_columns(approx_uses="count(*)")
    )
    summary = counts.selectExpr(
        "collect_list(struct(*)) AS tags", "sum(approx_uses) AS total_uses"
    )
    return summary.selectExpr("inline(tags)", "total_uses").filter(
        f"hashtag IS NOT NULL AND approx_uses >= {min_share} * total_uses"
    )


def _trailing_window(start_lag: int, end_lag: int, minutes: int) -> str:
    """Build a per-hashtag range window from ``start_lag`` to ``end_lag`` time buckets back."""
    return f"""
        OVER (PARTITION BY hashtag ORDER BY unix_seconds(bucket)
              RANGE BETWEEN {start_lag * minutes * 60} PRECEDING
                        AND {end_lag * minutes * 60} PRECEDING)"""
