"""Access to a directory of input tables stored under their standard names."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickertone import schemas
from tickertone.functions.times import BUCKET_MINUTES, EXCHANGE_ZONE
from tickertone.operators.companies import Company
from tickertone.operators.posts import EnrichmentConfig
from tickertone.operators.sentiment import SentenceClassifier
from tickertone.sources import documents, settings
from tickertone.sources.readers import underutilizes_cores, read_parquet, stream_parquet

TABLES = {
    "statuses": schemas.STATUS,
    "feed_lines": schemas.FEED_LINE,
    "post_docs": schemas.POST_DOC,
    "post_oplog": schemas.POST_CHANGE,
    "chart_payloads": schemas.CHART_PAYLOAD,
    "bar_docs": schemas.BAR_DOC,
    "rated_sentences": schemas.RATED_SENTENCE,
    "lexicon": schemas.LEXICON,
    "track_terms": schemas.TRACK_TERM,
    "tickers": schemas.TICKER,
    "companies": schemas.COMPANY,
}

# Up to these sizes, a single task is faster than a shuffle. Raw JSON costs more per byte.
SMALL_TABLE_BYTES = 4 << 20
SMALL_JSON_BYTES = 512 << 10
_RAW_JSON_TABLES = ("feed_lines", "chart_payloads")


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<table>.parquet``, which may be a single file or a directory.

    ``zone`` is the exchange's time zone, in which bar times are recorded.
    """

    spark: SparkSession
    folder: str
    zone: str = field(default=EXCHANGE_ZONE, kw_only=True)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table. Set ``spread`` before expensive per-row work, such as scoring or parsing.

        This repartitions only if the scan has too few non-empty partitions to keep the cores busy.
        """
        df = read_parquet(self.spark, self.path(name), TABLES[name])
        return self._spread(df, name) if spread else df

    def stream(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table as a stream, including files that are added later."""
        df = stream_parquet(self.spark, self.path(name), TABLES[name])
        return self._spread(df, name) if spread else df

    def posts(self) -> DataFrame:
        return documents.read_posts(self.spark, self.path("post_docs"))

    def bars(self) -> DataFrame:
        return documents.read_bars(self.spark, self.path("bar_docs"), zone=self.zone)

    def price_series(self, minutes: int = BUCKET_MINUTES) -> DataFrame:
        path = self.path("bar_docs")
        return documents.read_price_series(
            self.spark, path, minutes=minutes, zone=self.zone
        )

    def keywords(self) -> list[str]:
        return settings.read_keywords(self.spark, self.path("track_terms"))

    def lexicon(self) -> dict[str, int]:
        return settings.read_lexicon(self.spark, self.path("lexicon"))

    def enrichment(self, model: SentenceClassifier | None = None) -> EnrichmentConfig:
        """Build a config from the tracked keywords and ``model``, falling back to the lexicon."""
        return EnrichmentConfig(self.keywords(), model or self.lexicon())

    def symbols(self) -> list[str]:
        return settings.read_symbols(self.spark, self.path("tickers"))

    def companies(self) -> list[Company]:
        return settings.read_companies(self.spark, self.path("companies"))

    def _spread(self, rows: DataFrame, name: str) -> DataFrame:
        min_bytes = SMALL_JSON_BYTES if name in _RAW_JSON_TABLES else SMALL_TABLE_BYTES
        if underutilizes_cores(self.table(name), min_bytes):
            return rows.repartition(self.spark.sparkContext.defaultParallelism)
        return rows
