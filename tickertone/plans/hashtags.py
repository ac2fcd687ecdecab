"""Queries on the hashtags of the stored posts."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.hashtag_series import IS_LATE, merge_documents, read_totals
from tickertone.operators import cooccurrence, hashtags
from tickertone.sources.dataset import Dataset
from tickertone.workspace import new_folder


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the main report: mean sentiment and volume per hashtag and half-hour bucket.

    Posts are bucketed by creation time. ``n`` counts the uses that have a score, so a hashtag
    used only in unscored posts has ``n`` 0 and a null mean.
    """
    return hashtags.hashtag_sentiment(Dataset(spark, folder).posts())


def rolling_hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hashtag's rolling mean sentiment over a trailing six-hour window.

    The mean is taken over individual uses, so buckets are weighted by volume.
    """
    return hashtags.rolling_hashtag_sentiment(Dataset(spark, folder).posts())


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Find the half-hour buckets in which a hashtag's volume spikes.

    A spike is at least five uses and at least three times the average of the previous six hours.
    """
    return hashtags.trending_hashtags(Dataset(spark, folder).posts())


def top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most used hashtags per day.

    Ties are broken by hashtag, ascending. ``n_authors`` shows whether one account drove the trend.
    """
    return hashtags.top_hashtags(Dataset(spark, folder).posts())


def approx_hashtag_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct authors for each hashtag, per day and overall.

    ``period`` is a date or 'all'. Use counts are exact; author counts are within a few percent.
    """
    return hashtags.approx_hashtag_reach(Dataset(spark, folder).posts())


def approx_frequent_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Find the archive's heavy-hitter hashtags using a low-memory approximation.

    A heavy hitter accounts for at least 0.5% of all uses.
    """
    return hashtags.frequent_hashtags(Dataset(spark, folder).table("post_docs"))


def hashtag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their Jaccard similarity and mean sentiment.

    One row per pair that shares at least two posts. Hashtags are deduplicated within each post.
    """
    return cooccurrence.hashtag_pairs(Dataset(spark, folder).posts())


def hashtag_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster hashtags into topics by co-occurrence.

    Two hashtags are linked if they share at least two posts and their Jaccard similarity is at
    least 0.1. Each topic is a connected component, named after the hashtag that sorts first.
    """
    return cooccurrence.hashtag_topics(Dataset(spark, folder).posts())


def company_tag_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest related hashtags for each company by traversing the co-occurrence graph.

    ``hops`` is 0 for a hashtag that contains an alias. Fewer hops mean a more reliable suggestion.
    """
    data = Dataset(spark, folder)
    return cooccurrence.company_tag_expansion(data.posts(), data.companies())


def late_post_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Save the hashtag series from on-time posts, then merge in the late-arriving posts.

    The means equal those of ``hashtag_sentiment``. ``action`` indicates whether the merge kept,
    updated or inserted each row.
    """
    posts = Dataset(spark, folder).posts()
    series_path = new_folder(spark, "hashtag_series")
    merge_documents(posts.filter(f"NOT ({IS_LATE})"), series_path)
    merge_documents(posts.filter(IS_LATE), series_path)
    action = "CASE n_late_uses WHEN 0 THEN 'kept' WHEN n_uses THEN 'inserted' ELSE 'updated' END"
    return hashtags.totals_to_means(
        read_totals(spark, series_path), "n_late", f"{action} AS action"
    )
