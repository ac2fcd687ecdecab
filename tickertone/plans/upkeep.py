"""Queries that copy, migrate and partition the collections. Each reads back its output table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.numbers import to_double
from tickertone.functions.sql import with_columns
from tickertone.jobs import maintenance
from tickertone.jobs.collection import Collections
from tickertone.operators.versions import deduplicate_posts
from tickertone.sources import documents
from tickertone.sources.dataset import Dataset
from tickertone.sources.layout import look_up_ids, write_bar_layout, write_post_layout
from tickertone.sources.readers import read_lines
from tickertone.sources.tables import save_table
from tickertone.workspace import new_folder


def post_table_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the full post collection as the first step of a migration.

    Values are copied unchanged, including invalid ones.
    """
    docs = Dataset(spark, folder).table("post_docs")
    return maintenance.copy_table(docs, new_folder(spark, "post_copy")).read()


def sentiment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate a working copy of the posts to integer sentiment in place.

    Scores are truncated toward zero. Non-numeric values become null, and their documents are kept.
    """
    docs = Dataset(spark, folder).table("post_docs")
    return maintenance.migrate_sentiment(docs, new_folder(spark, "migrated_posts"))


def sentiment_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the posts with a non-null sentiment, casting it to an integer."""
    docs = Dataset(spark, folder).table("post_docs")
    return maintenance.back_up_sentiment(docs, new_folder(spark, "post_backup"))


def post_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing or invalid sentiment in a working copy of the posts.

    A valid sentiment is a number from 0 through 4. Other posts get the lexicon score of their text.
    """
    dataset = Dataset(spark, folder)
    output_path = new_folder(spark, "rescored_posts")
    return maintenance.rescore_posts(
        dataset.table("post_docs"), dataset.lexicon(), output_path
    ).selectExpr(
        "doc_id", "post_id", f"{to_double('sentiment')} AS sentiment", "is_rescored"
    )


def post_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the post collection by post id.

    The earliest ingested copy is kept, and ``n_copies`` is the count before deduplication.
    """
    docs = Dataset(spark, folder).table("post_docs")
    return save_table(deduplicate_posts(docs), new_folder(spark, "unique_posts"))


def post_document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the posts in the document store's JSON format and reimport them.

    The columns match those of ``post_table_scan``, and ``document`` is the exported line.
    """
    dataset = Dataset(spark, folder)
    export_path = new_folder(spark, "post_export")
    documents.export_posts(
        documents.parse_post_docs(dataset.table("post_docs", spread=True)), export_path
    )
    return documents.read_posts(spark, export_path, "json")


def ingest_document_export(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both feeds and export them in the document store's JSON format.

    Returns one row per exported line, with its id, date and sentiment score or price change.
    """
    dataset = Dataset(spark, folder)
    run_dir = new_folder(spark, "ingest_export")
    ingested = Collections(spark, run_dir)
    payloads = dataset.table("chart_payloads", spread=True)
    ingested.catch_up(
        dataset.stream("statuses", spread=True), dataset.enrichment(), payloads
    )
    documents.export_posts(ingested.posts(), f"{run_dir}/export/posts")
    documents.export_bars(ingested.bars(), f"{run_dir}/export/bars")

    def read_export(
        name: str, json_keys: Mapping[str, str], *source_columns: str
    ) -> DataFrame:
        lines = read_lines(spark, f"{run_dir}/export/{name}").selectExpr(
            "raw_line AS document"
        )
        output_keys = dict(
            zip(("record_id", "date_text", "value"), map(json_keys.get, source_columns))
        )
        parsed = documents.from_documents(
            lines, dict.fromkeys(output_keys, "string"), output_keys
        )
        return with_columns(parsed, value=to_double("value")).selectExpr(
            f"'{name}' collection", "*"
        )

    posts = read_export(
        "posts", documents.POST_KEYS, "post_id", "ingested_at", "sentiment"
    )
    bars = read_export(
        "bars", documents.BAR_KEYS, "bar_id", "trade_date", "market_change"
    )
    return posts.unionByName(bars)


def post_table_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the posts by ingest date and post id shard, and return each post's partition."""
    docs = Dataset(spark, folder).table("post_docs")
    output_path = new_folder(spark, "post_layout")
    return write_post_layout(docs, output_path).select(
        "doc_id", "post_id", "ingest_date", "shard"
    )


def post_id_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the change log's post ids in the sharded table and return their documents.

    A missing post yields one row with its id and ``found`` set to false.
    """
    dataset = Dataset(spark, folder)
    table_path = new_folder(spark, "post_layout")
    write_post_layout(dataset.table("post_docs"), table_path)
    requested_ids = dataset.table("post_oplog").select("post_id")
    return look_up_ids(table_path, requested_ids).drop("ingest_date", "shard")


def bar_table_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the bars by trade date and bar id shard, and return each bar's partition."""
    docs = Dataset(spark, folder).table("bar_docs")
    output_path = new_folder(spark, "bar_layout")
    table = write_bar_layout(docs, output_path)
    return table.select("doc_id", "bar_id", "symbol", "trade_date", "shard")
