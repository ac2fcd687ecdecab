"""Registry of streaming jobs and the dataset tables they read."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertone.jobs.post_loading import read_post_table
from tickertone.operators.posts import select_tracked
from tickertone.sources.dataset import Dataset
from tickertone.streaming import bursts, hashtags, posts, prices, replication
from tickertone.streaming.batches import TRIGGER_INTERVAL


@dataclass(frozen=True)
class LiveJob:
    """A streaming job's entry point, input provider and output reader."""

    run: Callable[..., StreamingQuery]
    inputs: Callable[[Dataset], Sequence]
    read: Callable[[SparkSession, str], DataFrame]
    reads_charts: bool = False

    @property
    def name(self) -> str:
        return self.run.__name__.removeprefix("run_")

    def start(
        self,
        data: Dataset,
        output: str,
        checkpoint: str,
        interval: str | None = TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        options = {"zone": data.zone} if self.reads_charts else {}
        return self.run(*self.inputs(data), output, checkpoint, interval, **options)


def _stream_scored_posts(data: Dataset) -> DataFrame:
    return data.enrichment().apply(data.stream("statuses", spread=True))


def _export_and_log(data: Dataset) -> list[DataFrame]:
    return [data.table("post_docs"), data.stream("post_oplog")]


POST_INGEST = LiveJob(
    posts.run_post_ingest,
    lambda data: [data.stream("statuses", spread=True), data.enrichment()],
    read_post_table,
)

POST_DEDUP = LiveJob(
    posts.run_post_dedup,
    lambda data: [data.stream("statuses")],
    posts.read_unique_posts,
)

AUTHOR_BURSTS = LiveJob(
    bursts.run_author_bursts,
    lambda data: [data.stream("statuses")],
    bursts.read_author_bursts,
)

HASHTAG_SENTIMENT = LiveJob(
    hashtags.run_hashtag_sentiment,
    lambda data: [_stream_scored_posts(data)],
    hashtags.read_hashtag_sentiment,
)

CLOSED_BUCKETS = LiveJob(
    hashtags.run_closed_buckets,
    lambda data: [_stream_scored_posts(data)],
    hashtags.read_closed_buckets,
)

POPULAR_HASHTAGS = LiveJob(
    hashtags.run_popular_hashtags,
    lambda data: [
        select_tracked(data.stream("statuses", spread=True), data.keywords())
    ],
    hashtags.read_popular_hashtags,
)

PRICE_BUCKETS = LiveJob(
    prices.run_price_buckets,
    lambda data: [data.stream("chart_payloads", spread=True)],
    prices.read_price_buckets,
    reads_charts=True,
)

SENTIMENT_PRICE_JOIN = LiveJob(
    prices.run_sentiment_price_join,
    lambda data: [
        _stream_scored_posts(data),
        data.stream("chart_payloads"),
        data.companies(),
    ],
    prices.read_aligned_series,
    reads_charts=True,
)

POST_REPLICATION = LiveJob(
    replication.run_post_replication,
    _export_and_log,
    replication.read_replica,
)

REPLICA_HASHTAG_SENTIMENT = LiveJob(
    replication.run_replica_hashtag_sentiment,
    _export_and_log,
    replication.read_replica_report,
)

LIVE_JOBS = {
    job.name: job
    for job in (
        POST_INGEST,
        POST_DEDUP,
        AUTHOR_BURSTS,
        HASHTAG_SENTIMENT,
        CLOSED_BUCKETS,
        POPULAR_HASHTAGS,
        PRICE_BUCKETS,
        SENTIMENT_PRICE_JOIN,
        POST_REPLICATION,
        REPLICA_HASHTAG_SENTIMENT,
    )
}
