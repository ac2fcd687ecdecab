"""Incremental updates to a stored hashtag time series, with no cutoff for late-arriving posts."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.functions.times import BUCKET_MINUTES, add_minutes, time_bucket
from tickertone.operators.hashtags import hashtag_totals
from tickertone.sources.staging import BatchId
from tickertone.sources.tables import (
    Table,
    TableSpec,
    partition_by_utc_date,
    read_table,
)
from tickertone.workspace import cached

_TOTALS_SCHEMA = {
    "n_uses": "bigint",
    "n": "bigint",
    "score_sum": "double",
    "n_late_uses": "bigint",
    "n_late": "bigint",
}

SERIES_TABLE = TableSpec(
    {"hashtag": "string", "bucket": "timestamp", **_TOTALS_SCHEMA},
    key=("hashtag", "bucket"),
    partitioning=partition_by_utc_date("bucket"),
)

# Documents already merged, with only the columns needed to recompute the series.
MERGED_TABLE = TableSpec(
    {
        "doc_id": "bigint",
        "created_at": "timestamp",
        "ingested_at": "timestamp",
        "hashtags": "string",
        "sentiment": "double",
    },
    partitioning=partition_by_utc_date("created_at"),
)

_BUCKET_END = add_minutes(time_bucket("created_at"), BUCKET_MINUTES)

# A post is late unless it was ingested before its bucket ended. A null timestamp counts as late.
IS_LATE = f"(ingested_at < {_BUCKET_END}) IS NOT TRUE"


def merge_documents(posts: DataFrame, table: str) -> None:
    """Merge stored posts into the series, deduplicating by ``doc_id`` across runs.

    Only the partitions for these posts' creation dates are recomputed.
    """
    series = Table(posts.sparkSession, table, SERIES_TABLE)
    merged_posts = Table(
        posts.sparkSession, f"{series.path}/_loaded/posts", MERGED_TABLE
    )
    tagged_posts = posts.filter("hashtags <> '' AND created_at IS NOT NULL")
    with cached(tagged_posts.select(*MERGED_TABLE.schema)) as incoming_posts:
        merged_posts.insert_missing(incoming_posts, ["doc_id"])
        affected_partitions = merged_posts.partitions_of(incoming_posts)
    series.replace(
        affected_partitions, _aggregate_posts(merged_posts.read(affected_partitions))
    )


def add_deliveries(series: Table, posts: DataFrame, batch: BatchId) -> None:
    """Merge a feed batch without deduplicating its posts. Replaying a batch is a no-op."""
    series.merge(_aggregate_posts(posts), _sum_totals, batch)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """Read totals per hashtag and bucket; ``n_late_uses`` and ``n_late`` cover only late posts."""
    return read_table(spark, table, SERIES_TABLE)


def _aggregate_posts(posts: DataFrame) -> DataFrame:
    return hashtag_totals(
        with_columns(posts, is_late=IS_LATE),
        n_late_uses="count_if(is_late)",
        n_late="count(if(is_late, sentiment, NULL))",
    )


def _sum_totals(totals: DataFrame) -> DataFrame:
    sums = to_aliased_columns(**{name: f"sum({name})" for name in _TOTALS_SCHEMA})
    return totals.groupBy("hashtag", "bucket").agg(*sums)
