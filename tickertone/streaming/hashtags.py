"""Live hashtag reports from a stream of posts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.functions.times import BUCKET_MINUTES, add_minutes
from tickertone.jobs.hashtag_series import SERIES_TABLE, add_deliveries, read_totals
from tickertone.operators.hashtags import explode_hashtags, totals_to_means, with_bucket
from tickertone.operators.rows import top_per_key
from tickertone.sources.readers import read_parquet
from tickertone.sources.staging import BatchId
from tickertone.sources.tables import (
    Table,
    TableSpec,
    partition_by_utc_date,
    read_table,
)
from tickertone.streaming.batches import (
    TRIGGER_INTERVAL,
    for_each_batch,
    build_stream_writer,
)
from tickertone.workspace import cached

CLOSED_BUCKET_SCHEMA = {
    "hashtag": "string",
    "bucket": "timestamp",
    "mean_sentiment": "double",
    "n": "bigint",
    "n_future_dated": "bigint",
}

WINDOW_COUNT_TABLE = TableSpec(
    {"window_start": "timestamp", "hashtag": "string", "n_uses": "bigint"},
    key=("window_start", "hashtag"),
    partitioning=partition_by_utc_date("window_start"),
)

RANKING_TABLE = TableSpec(
    {
        "window_start": "timestamp",
        "rank": "int",
        "hashtag": "string",
        "n_uses": "bigint",
    },
    key=("window_start", "rank"),
    partitioning=partition_by_utc_date("window_start"),
)


def run_hashtag_sentiment(
    posts: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain the hashtag series. Posts count toward their event-time bucket, however late."""
    series = Table(posts.sparkSession, table, SERIES_TABLE)
    projected = posts.select("hashtags", "created_at", "ingested_at", "sentiment")
    tagged = projected.filter("hashtags <> ''")
    return for_each_batch(tagged, partial(add_deliveries, series), checkpoint, interval)


def read_hashtag_sentiment(spark: SparkSession, table: str) -> DataFrame:
    """Read the report maintained by ``run_hashtag_sentiment``."""
    return totals_to_means(read_totals(spark, table))


def run_closed_buckets(
    posts: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
    grace_minutes: int = 60,
) -> StreamingQuery:
    """Emit each hashtag bucket once, when event time is ``grace_minutes`` past its end.

    The watermark drops later arrivals, so only open buckets are kept in state. A post dated more
    than the grace period after its ingestion time would close buckets early. It is instead counted
    in ``n_future_dated`` of its ingestion-time bucket, and its sentiment score is excluded.
    """
    is_future = f"created_at > {add_minutes('ingested_at', grace_minutes)}"
    uses = explode_hashtags(with_columns(posts, is_future=is_future)).selectExpr(
        "hashtag",
        "is_future",
        "if(is_future, ingested_at, created_at) AS used_at",
        "if(is_future, NULL, sentiment) AS score",
    )
    aggregates = to_aliased_columns(
        mean_sentiment="avg(score)", n="count(score)", n_future="count_if(is_future)"
    )
    closed_buckets = (
        uses.withWatermark("used_at", f"{grace_minutes} minutes")
        .groupBy("hashtag", window("used_at", f"{BUCKET_MINUTES} minutes"))
        .agg(*aggregates)
        .select("hashtag", "window.start", "mean_sentiment", "n", "n_future")
        .toDF(*CLOSED_BUCKET_SCHEMA)
    )
    return build_stream_writer(closed_buckets, checkpoint, interval).start(
        table, format="parquet"
    )


def read_closed_buckets(spark: SparkSession, table: str) -> DataFrame:
    """Read the buckets emitted by ``run_closed_buckets``."""
    return read_parquet(spark, table, CLOSED_BUCKET_SCHEMA)


def run_popular_hashtags(
    posts: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
    limit: int = 10,
    window_buckets: int = 2,
) -> StreamingQuery:
    """Maintain the top ``limit`` hashtags per sliding window, with a slide of one bucket.

    Counts only increase, so a window's new top hashtags must come from its previous top hashtags
    or from the current batch. Only those candidates are ranked.
    """
    spark = posts.sparkSession
    counts = Table(spark, f"{output}/counts", WINDOW_COUNT_TABLE)
    ranking = Table(spark, f"{output}/ranking", RANKING_TABLE)
    window_starts = ", ".join(
        add_minutes("bucket", -i * BUCKET_MINUTES) for i in range(window_buckets)
    )

    def process_batch(uses: DataFrame, batch: BatchId) -> None:
        windowed = with_columns(
            uses, window_start=f"explode(array({window_starts}))", n_uses="1"
        )
        with cached(_sum_hashtag_counts(windowed)) as batch_counts:
            counts.merge(batch_counts, _sum_hashtag_counts, batch)
            previous_top = ranking.lookup(batch_counts, ["window_start"])
            candidates = (
                previous_top.unionByName(
                    counts.lookup(batch_counts), allowMissingColumns=True
                )
                .groupBy("window_start", "hashtag")
                .agg(*to_aliased_columns(n_uses="max(n_uses)"))
            )
            ranked = top_per_key(
                candidates, ["window_start"], "n_uses DESC, hashtag", limit
            )
            with cached(ranked):
                ranking.upsert(ranked, batch)

    uses = explode_hashtags(with_bucket(posts)).select("hashtag", "bucket")
    return for_each_batch(uses, process_batch, checkpoint, interval)


def read_popular_hashtags(spark: SparkSession, output: str) -> DataFrame:
    """Read the ranking maintained by ``run_popular_hashtags``."""
    return read_table(spark, f"{output}/ranking", RANKING_TABLE)


def _sum_hashtag_counts(uses: DataFrame) -> DataFrame:
    return uses.groupBy("window_start", "hashtag").agg(
        *to_aliased_columns(n_uses="sum(n_uses)")
    )
