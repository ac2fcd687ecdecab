"""Live price series, forecasts and sentiment-price joins from a stream of chart payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.functions.times import BUCKET_MINUTES, EXCHANGE_ZONE, time_bucket
from tickertone.jobs.price_loading import BAR_TABLE, REJECT_TABLE
from tickertone.models.autoregression import PREDICTION_EXPR
from tickertone.operators.charts import chart_bars, chart_rejects, parse_charts
from tickertone.operators.companies import Company, symbols_to_companies, tag_companies
from tickertone.operators.hashtags import with_bucket
from tickertone.operators.prices import (
    FETCH_ORDER,
    get_latest_fetched_bars,
    resample_prices,
)
from tickertone.operators.samples import Lookback, with_lag_features
from tickertone.sources.staging import BatchId
from tickertone.sources.tables import (
    Table,
    TableSpec,
    partition_by_utc_date,
    read_table,
)
from tickertone.streaming.batches import TRIGGER_INTERVAL, write_noop, for_each_batch
from tickertone.workspace import cached

BUCKET_TABLE = TableSpec(
    {
        "symbol": "string",
        "bucket": "timestamp",
        "price_change": "double",
        "n_bars": "bigint",
    },
    key=("symbol", "bucket"),
    partitioning=partition_by_utc_date("bucket"),
)

# A row is appended when a symbol is first seen, and again whenever an earlier bucket arrives.
FIRST_SEEN_TABLE = TableSpec({"symbol": "string", "debut": "timestamp"})

PREDICTION_TABLE = TableSpec(
    {"symbol": "string", "bucket": "timestamp", "prediction": "double"},
    key=("symbol", "bucket"),
    partitioning=partition_by_utc_date("bucket"),
)

ALIGNED_TABLE = TableSpec(
    {
        "company": "string",
        "bucket": "timestamp",
        "mean_sentiment": "double",
        "n": "bigint",
        "price_change": "double",
    },
    key=("company", "bucket"),
    partitioning=partition_by_utc_date("bucket"),
)


class LivePriceTables:
    """The reject, bar and bucket tables that a chart stream maintains under one directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.rejects = Table(spark, f"{output}/rejects", REJECT_TABLE)
        self.bars = Table(spark, f"{output}/bars", BAR_TABLE)
        self.buckets = Table(spark, f"{output}/buckets", BUCKET_TABLE)
        self._debuts = Table(spark, f"{output}/debuts", FIRST_SEEN_TABLE)

    def add(self, charts: DataFrame, batch: BatchId) -> None:
        """Store cached, parsed charts and recompute buckets for the affected trading sessions."""
        bars = chart_bars(charts)
        self.rejects.append(chart_rejects(charts), batch)
        self.bars.append(bars, batch)
        sessions = bars.select("symbol", "trade_date").distinct()
        latest_bars = get_latest_fetched_bars(
            self.bars.lookup(sessions, sessions.columns)
        )
        with cached(resample_prices(latest_bars)) as series:
            self.buckets.upsert(series, batch)
            self._note_debuts(
                self.buckets.read() if self._debuts.is_empty() else series
            )

    def series_around(self, start_buckets: DataFrame, n_lags: int) -> DataFrame:
        """Return each symbol's rows from its start bucket (``since``) onward, plus lookback rows.

        The lookback expands only while a symbol has fewer than ``n_lags`` earlier price changes
        and still has older rows, so a newly listed symbol doesn't trigger a scan of the history.
        """
        days = self.buckets.entries()
        affected_days = self.buckets.partitions_of(start_buckets)
        start_idx = days.index(affected_days[0]) if affected_days else len(days)
        first_seen = (
            self._debuts.read()
            .groupBy("symbol")
            .agg(*to_aliased_columns(debut="min(debut)"))
        )
        bounds = start_buckets.withColumnRenamed("bucket", "since").join(
            first_seen, "symbol"
        )
        n_earlier = "count_if(bucket < since AND price_change IS NOT NULL)"
        needs_history = to_aliased_columns(
            lacks_rows=f"{n_earlier} < {n_lags} AND min(bucket) > min(debut)"
        )
        lookback_days = 1
        while True:
            df = self.buckets.read(days[max(0, start_idx - lookback_days) :]).join(
                bounds, "symbol"
            )
            incomplete_symbols = (
                df.groupBy("symbol").agg(*needs_history).filter("lacks_rows")
            )
            if lookback_days >= start_idx or incomplete_symbols.isEmpty():
                return df.drop("debut")
            lookback_days *= 2

    def _note_debuts(self, series: DataFrame) -> None:
        first_seen = series.groupBy("symbol").agg(
            *to_aliased_columns(debut="min(bucket)")
        )
        known = self._debuts.read().toDF("known_symbol", "known_debut")
        is_known = expr("symbol <=> known_symbol AND debut >= known_debut")
        if not (new_df := first_seen.join(known, is_known, "left_anti")).isEmpty():
            self._debuts.append(new_df.hint("rebalance"))


def run_price_buckets(
    payloads: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
    zone: str = EXCHANGE_ZONE,
) -> StreamingQuery:
    """Maintain ``LivePriceTables`` from each minute's latest fetch, regardless of arrival order."""
    prices = LivePriceTables(payloads.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(parse_charts(batch_df, zone)) as charts:
            prices.add(charts, batch)

    return for_each_batch(payloads, process_batch, checkpoint, interval)


def read_price_buckets(spark: SparkSession, output: str) -> DataFrame:
    """Read the series maintained by ``run_price_buckets``."""
    return read_table(spark, f"{output}/buckets", BUCKET_TABLE)


def run_forecast_scoring(
    payloads: DataFrame,
    model_table: str,
    output: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
    lookback: Lookback = Lookback(),
    zone: str = EXCHANGE_ZONE,
) -> StreamingQuery:
    """Maintain ``LivePriceTables`` and per-bucket forecasts for each symbol with a saved model.

    Each symbol is rescored from the earliest bucket affected by the batch. A forecast is deleted
    if its bucket no longer has a price change or enough preceding history.
    """
    spark = payloads.sparkSession
    prices = LivePriceTables(spark, output)
    predictions = Table(spark, f"{output}/predictions", PREDICTION_TABLE)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(parse_charts(batch_df, zone)) as charts:
            prices.add(charts, batch)
            models = spark.read.parquet(model_table)
            scorable_bars = chart_bars(charts).join(models, "symbol", "left_semi")
            earliest_bucket = to_aliased_columns(
                bucket=f"min({time_bucket('bar_time')})"
            )
            with cached(
                scorable_bars.groupBy("symbol").agg(*earliest_bucket)
            ) as start_buckets:
                series = prices.series_around(start_buckets, lookback.steps - 1)
                with cached(_recompute_predictions(series, models, lookback)) as scored:
                    predictions.upsert(scored, batch, delete="x IS NULL")

    return for_each_batch(payloads, process_batch, checkpoint, interval)


def read_live_forecasts(spark: SparkSession, output: str) -> DataFrame:
    """Read the forecasts maintained by ``run_forecast_scoring``."""
    return read_table(spark, f"{output}/predictions", PREDICTION_TABLE)


def run_sentiment_price_join(
    posts: DataFrame,
    payloads: DataFrame,
    companies: Sequence[Company],
    table: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
    zone: str = EXCHANGE_ZONE,
) -> StreamingQuery:
    """Maintain each company's sentiment and price change per bucket, whichever arrives first.

    A stream-stream outer join would require a watermark, so this aggregates the union instead.
    The state per company and bucket is the mean sentiment and the latest fetch of each minute.
    """
    aligned = Table(posts.sparkSession, table, ALIGNED_TABLE)
    sentiment = tag_companies(with_bucket(posts), companies).select(
        "company", "bucket", "sentiment"
    )
    bars = chart_bars(
        parse_charts(symbols_to_companies(payloads, companies), zone)
    ).selectExpr(
        "company",
        f"{time_bucket('bar_time')} AS bucket",
        f"bar_minute % {BUCKET_MINUTES} AS slot",
        f"struct({FETCH_ORDER}, price_change) AS fetched",
    )
    latest_per_slot = ", ".join(
        f"max(if(slot = {slot}, fetched, NULL))" for slot in range(BUCKET_MINUTES)
    )
    price_change = f"""
        aggregate(array({latest_per_slot}).price_change, double(NULL),
                  (total, change) -> coalesce(total + change, total, change))"""
    aggregated = (
        sentiment.unionByName(bars, allowMissingColumns=True)
        .groupBy("company", "bucket")
        .agg(
            *to_aliased_columns(
                mean_sentiment="avg(sentiment)",
                n="count(sentiment)",
                price_change=price_change,
            )
        )
    )

    def upsert_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if aligned.has_batch(batch):
            write_noop(batch_df)
        else:
            with cached(batch_df):
                aligned.upsert(batch_df, batch)

    return for_each_batch(aggregated, upsert_batch, checkpoint, interval, "update")


def read_aligned_series(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by ``run_sentiment_price_join``."""
    return read_table(spark, table, ALIGNED_TABLE)


def _recompute_predictions(
    series: DataFrame, models: DataFrame, lookback: Lookback
) -> DataFrame:
    null_changes = series.filter("price_change IS NULL")
    features = with_lag_features(series, lookback.steps - 1, 0).unionByName(
        null_changes, True
    )
    return with_columns(
        features.filter("bucket >= since").join(models, "symbol"),
        prediction=PREDICTION_EXPR,
    )
