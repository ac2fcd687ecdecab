"""End-to-end job that ingests the post and price feeds and produces a forecast."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.times import EXCHANGE_ZONE
from tickertone.jobs.forecasting import (
    ForecastConfig,
    build_feature_rows,
    forecast,
    build_sentiment_samples,
)
from tickertone.jobs.post_loading import read_post_table, seed_posts
from tickertone.jobs.price_loading import BAR_TABLE, ingest_prices, seed_bars
from tickertone.operators.companies import Company, company_sentiment
from tickertone.operators.posts import EnrichmentConfig
from tickertone.operators.prices import resample_prices
from tickertone.sources.tables import read_table, save_table
from tickertone.streaming.posts import run_post_ingest
from tickertone.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class Collections:
    """The post and bar tables under one directory. Every step is idempotent."""

    spark: SparkSession
    folder: str

    def posts(self) -> DataFrame:
        return read_post_table(self.spark, f"{self.folder}/posts")

    def bars(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/bars", BAR_TABLE)

    def add_archive(self, posts: DataFrame, bars: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: seed_posts(posts, f"{self.folder}/posts"),
            lambda: seed_bars(bars, f"{self.folder}/bars"),
        )

    def catch_up(
        self,
        statuses: DataFrame,
        enrichment: EnrichmentConfig,
        payloads: DataFrame,
        zone: str = EXCHANGE_ZONE,
    ) -> None:
        """Ingest new records from a stream of statuses and a table of chart payloads."""
        posts_path = f"{self.folder}/posts"
        checkpoint_path = f"{self.folder}/post_checkpoint"
        bars_path = f"{self.folder}/bars"
        rejects_path = f"{self.folder}/rejects"
        run_concurrently(
            self.spark,
            run_post_ingest(
                statuses, enrichment, posts_path, checkpoint_path, None
            ).awaitTermination,
            lambda: ingest_prices(payloads, bars_path, rejects_path, zone),
        )

    def forecast(
        self, companies: Sequence[Company], config: ForecastConfig, output: str
    ) -> DataFrame:
        """Save the features and predictions, and return the saved tables left-joined on bucket.

        All stored rows are used, including spam, duplicate posts and refetched minute bars.
        """
        sentiment, series = run_concurrently(
            self.spark,
            lambda: materialize(
                company_sentiment(self.posts(), companies, config.bucket_minutes)
            ),
            lambda: materialize(resample_prices(self.bars(), config.bucket_minutes)),
        )
        features = save_table(
            build_feature_rows(sentiment, series, config), f"{output}/features"
        )
        predictions = forecast(
            build_sentiment_samples(features, series, config), config
        )
        saved_predictions = save_table(predictions, f"{output}/predictions")
        return features.join(saved_predictions.drop("actual"), "bucket", "left")
