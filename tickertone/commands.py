"""CLI commands that run the jobs on input and output paths."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tickertone import schemas
from tickertone.functions.times import BUCKET_MINUTES, EXCHANGE_ZONE
from tickertone.jobs import (
    forecasting,
    maintenance,
    post_loading,
    price_loading,
    publishing,
)
from tickertone.jobs.analysis import run_analysis
from tickertone.jobs.collection import Collections
from tickertone.jobs.compaction import compact_table
from tickertone.jobs.forecasting import ForecastConfig
from tickertone.models.pretrained import PretrainedModel
from tickertone.models.recurrent import TrainingConfig
from tickertone.models.sentences import SentenceModel
from tickertone.operators import search
from tickertone.operators.companies import Company, company_sentiment
from tickertone.operators.sentiment import SentenceClassifier, score_texts
from tickertone.plans.catalog import all_queries
from tickertone.sources import charts, documents, layout
from tickertone.sources.dataset import Dataset
from tickertone.sources.documents import read_bars, read_posts, read_price_series
from tickertone.sources.feed import read_post_stream
from tickertone.sources.readers import read_parquet, stream_lines, stream_parquet
from tickertone.sources.settings import read_companies
from tickertone.sources.tables import Table, save_table
from tickertone.streaming import replication
from tickertone.streaming.batches import TRIGGER_INTERVAL, BatchQuarantine
from tickertone.streaming.live_jobs import LIVE_JOBS
from tickertone.streaming.posts import run_line_quarantine, run_post_ingest
from tickertone.workspace import materialize


def list_queries(spark: SparkSession) -> None:
    """List the built-in queries and their descriptions."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a built-in query on a data directory, and show the result or write it as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}. Choose one of: {', '.join(sorted(queries))}"
        )
    _show_or_write(queries[name](spark, data), output)


def ingest_posts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    settings: str,
    source_format: str = "parquet",
    quarantine: str | None = None,
    model: str | None = None,
    ratings: str | None = None,
    onnx: bool = False,
    interval: str = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Filter, score and store a stream of posts from 'parquet' or 'json' files.

    The settings directory contains track_terms.parquet and lexicon.parquet. A sentence model, if
    given, replaces the lexicon. If the model isn't saved yet and ratings are given, it is trained
    first. With --once, the job stops after processing all available data.
    """
    statuses = read_post_stream(spark, source, source_format)
    classifier = _load_sentence_model(spark, model, onnx, ratings) if model else None
    enrichment = Dataset(spark, settings).enrichment(classifier)
    run_post_ingest(
        statuses, enrichment, table, checkpoint, None if once else interval, quarantine
    ).awaitTermination()


def quarantine_lines(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    interval: str = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Quarantine the lines of a JSON stream that ingest-posts rejects, with the reason."""
    run_line_quarantine(
        stream_lines(spark, source), table, checkpoint, None if once else interval
    ).awaitTermination()


def replay_posts(spark: SparkSession, table: str, quarantine: str) -> None:
    """Replay the batches quarantined by ingest-posts. Stop the ingest job first."""
    BatchQuarantine(quarantine, Table(spark, table, post_loading.POST_TABLE)).replay()


def backfill_posts(
    spark: SparkSession, source: str, table: str, quarantine: str, settings: str
) -> None:
    """Load JSON Lines feed files into the post table, and quarantine invalid lines."""
    enrichment = Dataset(spark, settings).enrichment()
    post_loading.backfill_posts(spark, source, table, quarantine, enrichment)


def fetch_charts(
    spark: SparkSession, symbols: str, url_template: str, date: str, payloads: str
) -> None:
    """Fetch one date's charts for a table of symbols, and append them to a Parquet directory.

    The URL template has {symbol} and {date} placeholders. Use an ISO date, such as 2023-11-28.
    """
    date_df = spark.range(1).select(
        lit(datetime.date.fromisoformat(date)).alias("fetch_date")
    )
    requests = charts.build_chart_requests(
        read_parquet(spark, symbols, schemas.TICKER), date_df
    )
    charts.to_chart_payloads(charts.read_charts(requests, url_template)).write.parquet(
        payloads, "append"
    )


def ingest_prices(
    spark: SparkSession,
    payloads: str,
    table: str,
    rejects: str,
    zone: str = EXCHANGE_ZONE,
) -> None:
    """Append the minute bars from new chart payloads to the bar table."""
    payloads_df = read_parquet(spark, payloads, schemas.CHART_PAYLOAD)
    price_loading.ingest_prices(payloads_df, table, rejects, zone)


def upsert_prices(
    spark: SparkSession,
    payloads: str,
    table: str,
    rejects: str,
    stored_bars: str | None = None,
    zone: str = EXCHANGE_ZONE,
) -> None:
    """Upsert chart payloads into a per-minute price table, optionally seeded from stored bars."""
    if stored_bars:
        price_loading.seed_prices(read_bars(spark, stored_bars, zone=zone), table)
    payloads_df = read_parquet(spark, payloads, schemas.CHART_PAYLOAD)
    price_loading.upsert_prices(payloads_df, table, rejects, zone)


def copy_posts(spark: SparkSession, source: str, destination: str) -> None:
    """Copy the post documents that are missing from the destination table."""
    maintenance.copy_table(read_parquet(spark, source, schemas.POST_DOC), destination)


def migrate_sentiment(spark: SparkSession, source: str, destination: str) -> None:
    """Copy the post documents to a table and convert its sentiment values to integers."""
    maintenance.migrate_sentiment(
        read_parquet(spark, source, schemas.POST_DOC), destination
    )


def back_up_sentiment(spark: SparkSession, source: str, destination: str) -> None:
    """Back up the post documents that have a sentiment, converting it to an integer."""
    maintenance.back_up_sentiment(
        read_parquet(spark, source, schemas.POST_DOC), destination
    )


def replicate_posts(
    spark: SparkSession,
    source: str,
    changes: str,
    destination: str,
    checkpoint: str,
    interval: str = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Replicate the post documents to a serving table by applying their change log."""
    docs = read_parquet(spark, source, schemas.POST_DOC)
    change_log = stream_parquet(spark, changes, schemas.POST_CHANGE)
    replication.run_post_replication(
        docs, change_log, destination, checkpoint, None if once else interval
    ).awaitTermination()


def replicate_bars(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    interval: str = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Replicate the append-only bar documents to a serving table."""
    bars = stream_parquet(spark, source, schemas.BAR_DOC)
    replication.replicate_table(
        bars, destination, checkpoint, None if once else interval
    ).awaitTermination()


def follow(
    spark: SparkSession,
    job: str,
    data: str,
    output: str,
    checkpoint: str,
    interval: str = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Update a live report as new files arrive in a data directory's feed tables."""
    if job not in LIVE_JOBS:
        raise SystemExit(
            f"There is no job {job!r}. Choose one of: {', '.join(LIVE_JOBS)}"
        )
    LIVE_JOBS[job].start(
        Dataset(spark, data), output, checkpoint, None if once else interval
    ).awaitTermination()


def train_sentence_model(spark: SparkSession, ratings: str, model: str) -> None:
    """Train a sentence model on rated sentences, save it, and report its held-out accuracy."""
    publishing.train_sentence_model(
        read_parquet(spark, ratings, schemas.RATED_SENTENCE), model
    )


def score_posts(
    spark: SparkSession, posts: str, model: str, output: str, onnx: bool = False
) -> None:
    """Score the post documents with a trained sentence model or a pretrained ONNX model."""
    scored = score_texts(
        read_posts(spark, posts), _load_sentence_model(spark, model, onnx)
    )
    scores = scored.selectExpr(
        "doc_id", "n_sentences", "weighted_sentiment AS model_sentiment"
    )
    save_table(scores, output)


def forecast(
    spark: SparkSession,
    bars: str,
    target: str,
    output: str,
    posts: str | None = None,
    companies: str | None = None,
    anchor: str | None = None,
    input_format: str = "parquet",
    bucket_minutes: int = BUCKET_MINUTES,
    zone: str = EXCHANGE_ZONE,
    epochs: int = TrainingConfig.epochs,
    seed: int = TrainingConfig.seed,
) -> None:
    """Forecast a symbol from prices, adding sentiment features if posts and companies are given.

    The input format is 'parquet' or 'json' for collections, or 'table' for tables maintained by
    other commands.
    """
    if bool(posts) != bool(companies):
        raise SystemExit("Give both --posts and --companies, or neither")
    tracked_companies = read_companies(spark, companies) if companies else []
    config = _build_forecast_config(
        target, anchor, tracked_companies, bucket_minutes, epochs, seed
    )
    series = materialize(
        read_price_series(spark, bars, input_format, bucket_minutes, zone)
    )
    if posts:
        posts_df = read_posts(spark, posts, input_format)
        sentiment = materialize(
            company_sentiment(posts_df, tracked_companies, bucket_minutes)
        )
        features = forecasting.build_feature_rows(sentiment, series, config)
        samples = forecasting.build_sentiment_samples(features, series, config)
    else:
        samples = forecasting.build_price_samples(series, config)
    save_table(forecasting.forecast(samples, config), output)


def next_moves(
    spark: SparkSession,
    bars: str,
    model: str,
    table: str,
    input_format: str = "parquet",
    zone: str = EXCHANGE_ZONE,
) -> None:
    """Publish each symbol's forecast for the next half hour, training the model if needed."""
    series = read_price_series(spark, bars, input_format, zone=zone)
    publishing.publish_next_moves(series, model, table)


def analyse(
    spark: SparkSession,
    posts: str,
    bars: str,
    companies: str,
    target: str,
    anchor: str,
    output: str,
    input_format: str = "parquet",
    bucket_minutes: int = BUCKET_MINUTES,
    zone: str = EXCHANGE_ZONE,
    epochs: int = TrainingConfig.epochs,
    seed: int = TrainingConfig.seed,
) -> None:
    """Write the time series, feature table, both forecasts and both reports to one directory."""
    tracked_companies = read_companies(spark, companies)
    config = _build_forecast_config(
        target, anchor, tracked_companies, bucket_minutes, epochs, seed
    )
    series = read_price_series(spark, bars, input_format, bucket_minutes, zone)
    run_analysis(
        read_posts(spark, posts, input_format),
        series,
        tracked_companies,
        config,
        output,
    ).show()


def collect_and_forecast(
    spark: SparkSession,
    data: str,
    tables: str,
    target: str,
    anchor: str,
    output: str,
    bucket_minutes: int = BUCKET_MINUTES,
    zone: str = EXCHANGE_ZONE,
    epochs: int = TrainingConfig.epochs,
    seed: int = TrainingConfig.seed,
) -> None:
    """Ingest a data directory's archive and feeds into the post and bar tables, then forecast."""
    dataset = Dataset(spark, data, zone=zone)
    collections = Collections(spark, tables)
    tracked_companies = dataset.companies()
    payloads = dataset.table("chart_payloads", spread=True)
    config = _build_forecast_config(
        target, anchor, tracked_companies, bucket_minutes, epochs, seed
    )
    collections.add_archive(dataset.posts(), dataset.bars())
    collections.catch_up(
        dataset.stream("statuses", spread=True), dataset.enrichment(), payloads, zone
    )
    collections.forecast(tracked_companies, config, output)


def compact(spark: SparkSession, table: str) -> None:
    """Compact a partitioned table's small files. Stop its writer first."""
    compact_table(spark, table)


def export_documents(spark: SparkSession, table: str, output: str) -> None:
    """Export an ingested post or bar table as JSON Lines with the document store's field names."""
    df = spark.read.parquet(table)
    if "post_id" in df.columns:
        documents.export_posts(documents.parse_post_docs(df), output)
    else:
        documents.export_bars(df, output)


def shard(
    spark: SparkSession, source: str, output: str, shards: int = layout.SHARDS
) -> None:
    """Write post or bar documents to a new table, partitioned by date and sharded by id."""
    docs = spark.read.parquet(source)
    write_layout = (
        layout.write_post_layout
        if "post_id" in docs.columns
        else layout.write_bar_layout
    )
    write_layout(docs, output, shards)


def look_up(
    spark: SparkSession, table: str, ids: str, output: str | None = None
) -> None:
    """Look up rows in a sharded table by comma-separated post or bar ids."""
    ids_df = spark.range(1).select(explode(lit(ids.split(","))))
    _show_or_write(layout.look_up_ids(table, ids_df), output)


def index_posts(
    spark: SparkSession, posts: str, index: str, shards: int = search.NUM_SHARDS
) -> None:
    """Write a search index of post documents, or of their serving table, to a new directory."""
    search.write_search_index(
        read_parquet(spark, posts, schemas.POST_DOC), index, shards
    )


def search_posts(
    spark: SparkSession,
    index: str,
    searches: str,
    limit: int = 10,
    output: str | None = None,
) -> None:
    """Find the most relevant posts for each comma-separated search query."""
    queries = (
        spark.range(1)
        .select(explode(lit(searches.split(","))).alias("query"))
        .distinct()
    )
    _show_or_write(
        search.search(index, queries, ["query"], limit).sort("query", "rank"), output
    )


def _show_or_write(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _load_sentence_model(
    spark: SparkSession, path: str, onnx: bool, ratings: str | None = None
) -> SentenceClassifier:
    if onnx:
        return PretrainedModel(path)
    if ratings:
        ratings_df = read_parquet(spark, ratings, schemas.RATED_SENTENCE)
        return publishing.load_or_train_sentence_model(ratings_df, path)
    return SentenceModel.load(spark, path)


def _build_forecast_config(
    target: str,
    anchor: str | None,
    companies: list[Company],
    minutes: int,
    epochs: int,
    seed: int,
) -> ForecastConfig:
    names = [company.name for company in companies]
    return ForecastConfig(
        target,
        anchor or target,
        names,
        minutes,
        TrainingConfig(epochs=epochs, seed=seed),
    )


COMMANDS = (
    list_queries,
    query,
    ingest_posts,
    quarantine_lines,
    replay_posts,
    backfill_posts,
    fetch_charts,
    ingest_prices,
    upsert_prices,
    copy_posts,
    migrate_sentiment,
    back_up_sentiment,
    replicate_posts,
    replicate_bars,
    follow,
    train_sentence_model,
    score_posts,
    forecast,
    next_moves,
    analyse,
    collect_and_forecast,
    compact,
    export_documents,
    shard,
    look_up,
    index_posts,
    search_posts,
)
