"""Load landed feed files into the post table."""

from pyspark.sql import DataFrame, SparkSession

from tickertone import schemas
from tickertone.functions.sql import with_columns
from tickertone.operators.posts import EnrichmentConfig
from tickertone.operators.spam import flag_spam
from tickertone.sources.feed import (
    select_rejected_lines,
    select_statuses,
    parse_feed_lines,
)
from tickertone.sources.readers import read_lines
from tickertone.sources.staging import BatchId
from tickertone.sources.tables import (
    Table,
    TableSpec,
    partition_by_utc_date,
    read_table,
)
from tickertone.workspace import cached

# ``file_name`` is the post's source JSON-lines file, or null if it wasn't loaded from one.
POST_TABLE = TableSpec(
    {**schemas.POST, "is_spam": "boolean", "file_name": "string"},
    partitioning=partition_by_utc_date("ingested_at", "ingest_date"),
)

LINE_QUARANTINE = TableSpec(
    {"file_name": "string", "raw_line": "string", "reason": "string"}
)

LOADED_FILES = TableSpec({"file_name": "string"})


def to_post_rows(statuses: DataFrame, enrichment: EnrichmentConfig) -> DataFrame:
    """Convert a batch or streaming DataFrame of statuses to enriched post table rows."""
    if "file_name" not in statuses.columns:
        statuses = with_columns(statuses, file_name="string(NULL)")
    return enrichment.apply(statuses, keep=["file_name"])


def read_post_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the post table without the columns used only for load tracking."""
    return read_table(spark, path, POST_TABLE).drop("file_name")


def seed_posts(stored_posts: DataFrame, table: str) -> None:
    """Idempotently seed a post table from the stored collection, preserving existing scores."""
    archive_df = with_columns(flag_spam(stored_posts), file_name="NULL")
    Table(stored_posts.sparkSession, table, POST_TABLE).append(
        archive_df, BatchId("archive", 0)
    )


def backfill_posts(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    enrichment: EnrichmentConfig,
) -> None:
    """Append posts from the JSON-lines files under ``source`` and quarantine invalid lines.

    Files are marked as loaded in the final step and never parsed again, so landed files must be
    immutable. If a run stops before that step, the retry detects posts already written by checking
    the date partitions that the file covers.
    """
    post_table = Table(spark, table, POST_TABLE)
    quarantine_table = Table(spark, quarantine, LINE_QUARANTINE)
    loaded_files = Table(spark, f"{post_table.path}/_loaded/files", LOADED_FILES)
    new_lines_df = loaded_files.missing(read_lines(spark, source), ["file_name"])
    with cached(parse_feed_lines(new_lines_df)) as parsed_df:
        quarantine_table.insert_missing(select_rejected_lines(parsed_df), ["file_name"])
        post_table.insert_missing(
            to_post_rows(select_statuses(parsed_df), enrichment), ["file_name"]
        )
        loaded_files.append(parsed_df.select("file_name").distinct())
