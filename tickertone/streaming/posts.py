"""Streaming ingestion, counting and deduplication of the post feed."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.jobs.post_loading import POST_TABLE, to_post_rows
from tickertone.operators.posts import EnrichmentConfig, is_tracked
from tickertone.sources.feed import select_rejected_lines, parse_feed_lines
from tickertone.sources.files import HadoopFileSystem
from tickertone.sources.staging import BatchId
from tickertone.sources.tables import (
    Table,
    TableSpec,
    partition_by_id_range,
    read_table,
)
from tickertone.streaming.batches import (
    TRIGGER_INTERVAL,
    BatchQuarantine,
    for_each_batch,
    build_stream_writer,
)
from tickertone.workspace import cached

log = logging.getLogger(__name__)

TOTALS_TABLE = TableSpec({"n_received": "bigint", "n_stored": "bigint"})

UNIQUE_POST_TABLE = TableSpec(
    {
        "post_id": "bigint",
        "user_id": "bigint",
        "created_at": "timestamp",
        "text": "string",
        "received_at": "timestamp",
        "last_received_at": "timestamp",
        "n_deliveries": "bigint",
    },
    key=("post_id",),
    partitioning=partition_by_id_range("post_id"),
)


def run_post_ingest(
    statuses: DataFrame,
    enrichment: EnrichmentConfig,
    table: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Append the feed's tracked posts to the post table and log the running total.

    A failed write stops the stream, unless a ``quarantine`` path is given for failed batches.
    """
    posts = Table(statuses.sparkSession, table, POST_TABLE)
    fs = HadoopFileSystem(statuses.sparkSession, checkpoint)
    counter_path = f"{checkpoint}/n_stored"

    def append_batch(batch_df: DataFrame, batch: BatchId) -> None:
        n_batches, n_stored = map(int, (fs.marker(counter_path) or "0-0").split("-"))
        if batch.number >= n_batches:
            n_stored += posts.append_and_count(batch_df, batch)
            fs.set_marker(counter_path, f"{batch.number + 1}-{n_stored}")
        log.info("%d posts stored after batch %d", n_stored, batch.number)

    write_batch = (
        BatchQuarantine(quarantine, posts).guard(append_batch)
        if quarantine
        else append_batch
    )
    return for_each_batch(
        to_post_rows(statuses, enrichment), write_batch, checkpoint, interval
    )


def run_line_quarantine(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Quarantine JSON feed lines that can't be ingested, along with the rejection reason."""
    rejects = select_rejected_lines(parse_feed_lines(lines))
    return build_stream_writer(rejects, checkpoint, interval).start(
        table, format="parquet"
    )


def run_running_count(
    statuses: DataFrame,
    keywords: Sequence[str],
    table: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Log and store running totals of received and tracked posts after each batch."""
    history = Table(statuses.sparkSession, table, TOTALS_TABLE)

    def record_totals(totals: DataFrame, batch: BatchId) -> None:
        with cached(totals):
            log.info("%d posts received, %d stored", *totals.collect()[0])
            history.append(totals, batch)

    n_stored = f"count_if({is_tracked(keywords)})"
    counts = statuses.agg(*to_aliased_columns(n_received="count(*)", n_stored=n_stored))
    return for_each_batch(counts, record_totals, checkpoint, interval, "complete")


def read_running_count(spark: SparkSession, table: str) -> DataFrame:
    """Return the latest totals as one row, or zeros before the first batch."""
    history = read_table(spark, table, TOTALS_TABLE)
    return history.selectExpr(
        *(f"nvl(max({name}), 0) AS {name}" for name in TOTALS_TABLE.schema)
    )


def run_post_dedup(
    statuses: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Deduplicate posts by ID, keeping the earliest delivery, however late duplicates arrive."""
    posts = Table(statuses.sparkSession, table, UNIQUE_POST_TABLE)
    deliveries = with_columns(
        statuses, last_received_at="received_at", n_deliveries="1L"
    )

    def merge_batch(batch_df: DataFrame, batch: BatchId) -> None:
        posts.merge(_deduplicate_deliveries(batch_df), _deduplicate_deliveries, batch)

    projected = deliveries.selectExpr(*UNIQUE_POST_TABLE.schema)
    return for_each_batch(projected, merge_batch, checkpoint, interval)


def read_unique_posts(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by ``run_post_dedup``."""
    return read_table(spark, table, UNIQUE_POST_TABLE)


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    merged = deliveries.groupBy("post_id").agg(
        *to_aliased_columns(
            earliest="min_by(struct(user_id, created_at, text, received_at), received_at)",
            last_received_at="max(last_received_at)",
            n_deliveries="sum(n_deliveries)",
        )
    )
    return merged.selectExpr(
        "post_id", "earliest.*", "last_received_at", "n_deliveries"
    )
