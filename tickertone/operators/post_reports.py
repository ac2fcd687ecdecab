"""Reports on typed posts: sentiment distribution, geography, authors and ingestion lag."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from tickertone.functions.numbers import bin_right_closed
from tickertone.functions.sql import with_column_evaluated_once, to_aliased_columns
from tickertone.functions.text import extract_mentions
from tickertone.functions.times import (
    BUCKET_MINUTES,
    add_minutes,
    time_bucket,
    utc_date,
)
from tickertone.operators.graphs import page_rank
from tickertone.operators.rows import filter_not_null, running_total
from tickertone.workspace import materialize

SENTIMENT_EDGES = (0, 1, 2, 3, 4, 5)

# Lags are ranked in bands of this many milliseconds to limit the number of values each task sorts.
_LAG_BAND_MS = 1 << 18


def sentiment_histogram(
    posts: DataFrame, edges: Sequence[float] = SENTIMENT_EDGES
) -> DataFrame:
    """Count the posts with ``lo < sentiment <= hi`` in each bin, including empty bins."""
    binned = posts.selectExpr(f"{bin_right_closed('sentiment', edges)} AS bin")
    bin_structs = ", ".join(
        f"struct({float(lo)}D AS lo, {float(hi)}D AS hi, count_if(bin = {index}) AS n)"
        for index, (lo, hi) in enumerate(pairwise(edges))
    )
    return binned.selectExpr(f"inline(array({bin_structs}))")


def geo_sentiment(posts: DataFrame) -> DataFrame:
    """Compute post count, author count and mean sentiment per one-degree grid cell."""
    geotagged = posts.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    return geotagged.groupBy(
        *to_aliased_columns(
            lat_cell="int(floor(latitude))", lon_cell="int(floor(longitude))"
        )
    ).agg(
        *to_aliased_columns(
            n_posts="count(*)",
            n_authors="count(DISTINCT user_id)",
            mean_sentiment="avg(sentiment)",
        )
    )


def author_profiles(posts: DataFrame) -> DataFrame:
    """Return each author's latest profile, activity, follower growth and mean sentiment."""
    timestamped = filter_not_null(
        with_column_evaluated_once(posts, "seen", "ingested_at"), "seen"
    )
    authors = timestamped.groupBy("user_id").agg(
        *to_aliased_columns(
            earliest="min(struct(seen, doc_id, followers_count))",
            latest="max(struct(seen, doc_id, followers_count, user_screen_name, user_verified))",
            n_docs="count(*)",
            n_posts="count(DISTINCT post_id)",
            mean_sentiment="avg(sentiment)",
        )
    )
    return authors.selectExpr(
        "user_id",
        "earliest.seen AS first_seen",
        "latest.seen AS last_seen",
        "latest.user_screen_name",
        "latest.user_verified",
        "latest.followers_count",
        "bigint(latest.followers_count) - earliest.followers_count AS follower_gain",
        "n_docs",
        "n_posts",
        "mean_sentiment",
    )


def author_influence(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank in the mention graph and how many accounts mention it."""
    mentions = posts.filter("user_screen_name <> ''").selectExpr(
        "lower(user_screen_name) AS source",
        f"explode_outer(if(contains(text, '@'), {extract_mentions('text')}, NULL)) AS target",
    )
    edges = mentions.selectExpr("source", "nullif(target, source) AS target")
    return page_rank(edges, iterations).selectExpr(
        "node AS account", "rank AS influence", "in_degree AS n_mentioners"
    )


def ingest_lag_report(posts: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Report exact lag quantiles and counts of posts arriving after their bucket, per ingest date.

    Lags are counted by value and ranked within bands, so no single task collects a whole day.
    """
    timestamps = with_column_evaluated_once(
        posts, "times", "struct(ingested_at, created_at)"
    ).select("times.*")
    bucket_end = add_minutes(time_bucket("created_at", minutes), minutes)
    lag_counts = (
        timestamps.dropna()
        .groupBy(
            *to_aliased_columns(
                ingest_date=utc_date("ingested_at"),
                lag="unix_millis(ingested_at) - unix_millis(created_at)",
            )
        )
        .agg(
            *to_aliased_columns(
                n="count(*)", n_late=f"count_if(ingested_at >= {bucket_end})"
            )
        )
    )
    band_expr = f"lag div {_LAG_BAND_MS}"
    ranked = running_total(
        materialize(lag_counts), "n", "lag", band_expr, by=["ingest_date"]
    )
    return ranked.groupBy("ingest_date").agg(
        *to_aliased_columns(
            n_posts="sum(n)",
            median_lag_ms="min(if(running_total * 100 >= grand_total * 50, lag, NULL))",
            p99_lag_ms="min(if(running_total * 100 >= grand_total * 99, lag, NULL))",
            max_lag_ms="max(lag)",
            n_late="sum(n_late)",
        )
    )
