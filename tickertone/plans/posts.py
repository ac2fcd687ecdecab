"""Queries on the stored posts."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import post_reports, search, versions
from tickertone.operators.companies import companies_array_literal
from tickertone.operators.posts import filter_watchlist
from tickertone.plans.defaults import WATCHLIST
from tickertone.sources.dataset import Dataset
from tickertone.sources.documents import audit_post_docs
from tickertone.workspace import new_folder


def post_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the stored posts into typed columns and list the fields that failed to parse.

    No rows are dropped. ``bad_fields`` excludes fields that were null or empty in the source.
    """
    return audit_post_docs(Dataset(spark, folder).table("post_docs"))


def watchlist_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored posts whose hashtags contain a watchlist symbol.

    Symbols are matched as substrings of hashtags. The post text is not searched.
    """
    return filter_watchlist(Dataset(spark, folder).posts(), WATCHLIST).selectExpr(
        "doc_id", "post_id", "lower(hashtags) AS hashtags", "created_at", "sentiment"
    )


def sentiment_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored posts in each sentiment bin.

    The five bins run from (0, 1] to (4, 5], so a score of exactly 0 is excluded.
    """
    return post_reports.sentiment_histogram(Dataset(spark, folder).posts())


def geo_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the volume and sentiment of geotagged posts on a one-degree grid.

    Cells are keyed by their south-west corner. Out-of-range coordinates are dropped; (0, 0) is kept.
    """
    return post_reports.geo_sentiment(Dataset(spark, folder).posts())


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build an author table from the profile snapshots on stored posts.

    One row per author. Profile fields come from the most recently ingested post, including nulls.
    """
    return post_reports.author_profiles(Dataset(spark, folder).posts())


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Score author influence by running PageRank on the mention graph.

    One row per lower-cased account name that posts or is mentioned. Influence sums to 1.
    """
    return post_reports.author_influence(Dataset(spark, folder).table("post_docs"))


def ingest_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily ingestion lag and the number of posts that arrived after their bucket ended.

    The quantiles are exact. They show how long a live report should wait before closing a bucket.
    """
    return post_reports.ingest_lag_report(Dataset(spark, folder).posts())


def replica_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that differ between the export and the current serving replica.

    Raw values are compared, so '2' differs from '2.0' and null differs from an empty string.
    """
    data = Dataset(spark, folder)
    return versions.replica_drift(data.table("post_docs"), data.table("post_oplog"))


def post_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most relevant current posts for each company name and keyword pair.

    Indexes the serving replica, then queries the saved index and ranks the results by BM25.
    """
    data = Dataset(spark, folder)
    index_path = new_folder(spark, "search_index")
    docs = data.table("post_docs", spread=True)
    changes = data.table("post_oplog")
    search.write_search_index(versions.apply_change_log(docs, changes), index_path)
    company_expr = (
        f"explode({companies_array_literal(data.companies())}.company) AS company"
    )
    company_terms = data.table("track_terms").selectExpr(company_expr, "term")
    queries = company_terms.selectExpr("*", "concat_ws(' ', company, term) AS query")
    return search.search(index_path, queries, company_terms.columns)
