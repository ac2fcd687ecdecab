"""Serving replicas of the collections, and a hashtag report driven by change data capture (CDC)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.sql import with_columns
from tickertone.functions.times import time_bucket
from tickertone.jobs.maintenance import BY_DOC_ID, COPY_TABLE
from tickertone.operators.hashtags import explode_hashtags, hashtag_means
from tickertone.operators.versions import snapshot_to_inserts, filter_unapplied_changes
from tickertone.sources.documents import parse_post_docs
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

# Last applied log position per document, including deletes, so that stale changes are ignored.
_LOG_POSITION_SCHEMA = {"doc_id": "bigint", "log_pos": "bigint", "shard": "string"}
LOG_POSITION_TABLE = TableSpec(_LOG_POSITION_SCHEMA, ("doc_id",), BY_DOC_ID)

# Log position plus the document's current bucket, which is needed to retract its contribution.
DOC_BUCKET_TABLE = TableSpec(
    {**_LOG_POSITION_SCHEMA, "bucket": "timestamp"}, ("doc_id",), BY_DOC_ID
)

HASHTAG_USAGE_TABLE = TableSpec(
    {
        "doc_id": "bigint",
        "hashtag": "string",
        "bucket": "timestamp",
        "sentiment": "double",
    },
    partitioning=partition_by_utc_date("bucket"),
)

REPORT_TABLE = TableSpec(
    {
        "hashtag": "string",
        "bucket": "timestamp",
        "mean_sentiment": "double",
        "n": "bigint",
    },
    partitioning=partition_by_utc_date("bucket"),
)

INITIAL_SNAPSHOT_BATCH = BatchId("initial copy", 0)


def replicate_table(
    rows: DataFrame,
    destination: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Replicate an append-only stream to a Parquet table, exactly once when read through Spark."""
    return build_stream_writer(rows, checkpoint, interval).start(
        destination, format="parquet"
    )


def run_post_replication(
    docs: DataFrame,
    changes: DataFrame,
    destination: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Load the collection's snapshot on the first run, then apply its change log incrementally.

    Each batch rewrites only the affected ID range partitions.
    """
    replica = Table(docs.sparkSession, destination, COPY_TABLE)
    positions = Table(
        docs.sparkSession, f"{replica.path}/_loaded/positions", LOG_POSITION_TABLE
    )
    if positions.is_empty():
        replica.overwrite(docs, INITIAL_SNAPSHOT_BATCH)

    def apply_changes(batch_df: DataFrame, batch: BatchId) -> None:
        # Write log positions last, so that a retried batch finds the same unapplied changes.
        with cached(
            filter_unapplied_changes(batch_df, positions.beside(batch_df))
        ) as unapplied:
            replica.upsert(unapplied, batch, delete="op = 'd'")
            positions.upsert(unapplied, batch)

    return for_each_batch(
        changes.drop("logged_at"), apply_changes, checkpoint, interval
    )


def read_replica(spark: SparkSession, destination: str) -> DataFrame:
    """Read the replica maintained by ``run_post_replication``."""
    return read_table(spark, destination, COPY_TABLE)


def run_replica_hashtag_sentiment(
    docs: DataFrame,
    changes: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Keep the hashtag report in sync with the collection by applying its change log.

    The old and new date partitions of each changed document are recomputed from the hashtag usage
    table. Unlike subtracting replaced scores, this leaves no residual floating-point error.
    """
    spark = docs.sparkSession
    snapshot = _placed(snapshot_to_inserts(docs))
    doc_buckets = Table(spark, f"{output}/places", DOC_BUCKET_TABLE)
    usage = Table(spark, f"{output}/uses", HASHTAG_USAGE_TABLE)
    report = Table(spark, f"{output}/report", REPORT_TABLE)
    if doc_buckets.is_empty():
        usage.overwrite(_extract_hashtag_usage(snapshot), INITIAL_SNAPSHOT_BATCH)
        report.overwrite(hashtag_means(usage.read()), INITIAL_SNAPSHOT_BATCH)
        doc_buckets.overwrite(snapshot)

    def apply_changes(batch_df: DataFrame, batch: BatchId) -> None:
        # Write document buckets last, so that a retried batch finds the same date partitions.
        with cached(doc_buckets.lookup(batch_df)) as existing, cached(
            filter_unapplied_changes(batch_df, existing)
        ) as unapplied:
            superseded = existing.join(unapplied, "doc_id", "left_semi")
            days = usage.partitions_of(
                superseded.select("bucket").union(unapplied.select("bucket"))
            )
            unchanged = usage.read(days).join(unapplied, "doc_id", "left_anti")
            usage.replace(
                days, unchanged.unionByName(_extract_hashtag_usage(unapplied)), batch
            )
            report.replace(days, hashtag_means(usage.read(days)), batch)
            doc_buckets.upsert(unapplied, batch)

    return for_each_batch(_placed(changes), apply_changes, checkpoint, interval)


def read_replica_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the report maintained by ``run_replica_hashtag_sentiment``."""
    return read_table(spark, f"{output}/report", REPORT_TABLE)


def _placed(changes: DataFrame) -> DataFrame:
    """Assign each change to a time bucket and select the columns the report needs.

    The bucket is null for deletes and for versions without hashtags or a timestamp.
    """
    bucket = f"if(op <> 'd' AND hashtags <> '', {time_bucket('created_at')}, NULL)"
    versions = with_columns(parse_post_docs(changes), bucket=bucket)
    return versions.select(*DOC_BUCKET_TABLE.schema, "op", "hashtags", "sentiment")


def _extract_hashtag_usage(versions: DataFrame) -> DataFrame:
    return explode_hashtags(versions.filter("bucket IS NOT NULL")).select(
        *HASHTAG_USAGE_TABLE.schema
    )
