"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.models.autoregression import fit_symbol_models
from tickertone.operators.samples import symbol_samples
from tickertone.sources.dataset import Dataset
from tickertone.sources.tables import save_table
from tickertone.streaming import live_jobs
from tickertone.streaming.live_jobs import LiveJob
from tickertone.streaming.prices import read_live_forecasts, run_forecast_scoring
from tickertone.workspace import new_folder


def post_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Filter, flatten, score and spam-flag the feed, and return the resulting post table.

    English posts with a tracked keyword are stored, including duplicates and spam.
    """
    return _run_stream_to_completion(live_jobs.POST_INGEST, Dataset(spark, folder))


def stream_post_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered posts in the feed.

    The earliest delivery is kept even if it is read last. ``n_deliveries`` counts all deliveries.
    """
    return _run_stream_to_completion(live_jobs.POST_DEDUP, Dataset(spark, folder))


def stream_author_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts: per-author sessions of five or more posts with gaps of at most ten minutes."""
    return _run_stream_to_completion(live_jobs.AUTHOR_BURSTS, Dataset(spark, folder))


def stream_hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate sentiment per hashtag and half-hour bucket directly from the feed.

    Late posts are never dropped, so any row may still be updated.
    """
    return _run_stream_to_completion(
        live_jobs.HASHTAG_SENTIMENT, Dataset(spark, folder)
    )


def stream_popular_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's top ten hashtags per one-hour sliding window.

    The slide interval is 30 minutes, so each post falls into two windows.
    """
    return _run_stream_to_completion(live_jobs.POPULAR_HASHTAGS, Dataset(spark, folder))


def stream_price_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the half-hour price series as chart payloads arrive.

    Unlike ``price_buckets``, this deduplicates each minute, keeping its latest fetch.
    """
    return _run_stream_to_completion(live_jobs.PRICE_BUCKETS, Dataset(spark, folder))


def stream_forecast_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Generate forecasts from incoming chart payloads using models fitted on the stored bars.

    Each prediction uses the current bucket and the previous ten, with a horizon of two rows.
    """
    data = Dataset(spark, folder)
    models_path = new_folder(spark, "models")
    save_table(fit_symbol_models(symbol_samples(data.price_series())), models_path)
    inputs = [data.stream("chart_payloads", spread=True), models_path]
    return _run_stream_to_completion(
        LiveJob(run_forecast_scoring, lambda _: inputs, read_live_forecasts), data
    )


def stream_sentiment_price_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join company sentiment from the post feed with prices from the chart feed by half hour.

    This is a full outer join: a row appears as soon as either side has data, with no imputation.
    """
    return _run_stream_to_completion(
        live_jobs.SENTIMENT_PRICE_JOIN, Dataset(spark, folder)
    )


def post_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the post collection's change log and return the serving replica.

    The change with the highest log position takes precedence, regardless of arrival order.
    """
    return _run_stream_to_completion(live_jobs.POST_REPLICATION, Dataset(spark, folder))


def stream_replica_hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hashtag report after retracting deleted posts and superseded scores."""
    return _run_stream_to_completion(
        live_jobs.REPLICA_HASHTAG_SENTIMENT, Dataset(spark, folder)
    )


def _run_stream_to_completion(job: LiveJob, data: Dataset) -> DataFrame:
    run_dir = new_folder(data.spark, job.name)
    job.start(
        data, f"{run_dir}/output", f"{run_dir}/checkpoint", interval=None
    ).awaitTermination()
    return job.read(data.spark, f"{run_dir}/output")
