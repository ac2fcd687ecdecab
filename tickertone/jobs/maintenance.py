"""Maintenance jobs to copy, migrate, back up and rescore the post collection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickertone import schemas
from tickertone.functions.numbers import sentiment_to_int, to_double
from tickertone.functions.sentences import VERY_NEGATIVE, VERY_POSITIVE
from tickertone.functions.sql import with_columns
from tickertone.operators.rows import filter_not_null
from tickertone.operators.sentiment import score_texts
from tickertone.sources.tables import Table, TableSpec, partition_by_id_range
from tickertone.workspace import cached

# The source store assigns dense document ids, so use fine-grained range partitions.
BY_DOC_ID = partition_by_id_range("doc_id", leading_bits=14)

_KEY = ("doc_id",)
_CONVERTED_SCHEMA = {**schemas.POST_DOC, "sentiment": "int"}

COPY_TABLE = TableSpec(schemas.POST_DOC, _KEY, BY_DOC_ID)
BACKUP_TABLE = TableSpec(_CONVERTED_SCHEMA, _KEY, BY_DOC_ID)
RESCORE_TABLE = TableSpec(
    {**schemas.POST_DOC, "is_rescored": "boolean"}, _KEY, BY_DOC_ID
)

# A column can't mix types, so ``sentiment_text`` holds the legacy score until a row is migrated.
MIGRATION_TABLE = TableSpec(
    {**_CONVERTED_SCHEMA, "sentiment_text": "string"}, _KEY, BY_DOC_ID
)


def copy_table(
    docs: DataFrame, destination: str, spec: TableSpec = COPY_TABLE
) -> Table:
    """Insert documents missing from the destination table without modifying them."""
    table = Table(docs.sparkSession, destination, spec)
    table.insert_missing(docs, spec.key)
    return table


def migrate_sentiment(docs: DataFrame, working_table: str) -> DataFrame:
    """Copy the collection to a working table and convert its scores to integers in place."""
    pending_df = with_columns(docs, sentiment_text="sentiment", sentiment="NULL")
    table = copy_table(pending_df, working_table, MIGRATION_TABLE)
    scored_df = filter_not_null(table.read(), "sentiment_text")
    int_sentiment = sentiment_to_int("sentiment_text")
    table.upsert(
        with_columns(scored_df, sentiment=int_sentiment, sentiment_text="NULL")
    )
    return table.read().drop("sentiment_text")


def back_up_sentiment(docs: DataFrame, backup_table: str) -> DataFrame:
    """Back up scored documents with integer scores, upserting only new or changed rows."""
    table = Table(docs.sparkSession, backup_table, BACKUP_TABLE)
    converted_df = with_columns(
        filter_not_null(docs, "sentiment"), sentiment=sentiment_to_int("sentiment")
    )
    if not table.is_empty():
        with cached(
            converted_df.selectExpr(*_CONVERTED_SCHEMA).subtract(table.read())
        ) as changed_df:
            table.upsert(changed_df)
    else:
        table.upsert(converted_df)
    return table.read()


def rescore_posts(
    docs: DataFrame, lexicon: Mapping[str, int], working_table: str
) -> DataFrame:
    """Copy the collection to a working table and recompute missing or invalid scores from text."""
    table = copy_table(
        with_columns(docs, is_rescored="false"), working_table, RESCORE_TABLE
    )
    has_valid_score = (
        f"{to_double('sentiment')} BETWEEN {VERY_NEGATIVE} AND {VERY_POSITIVE}"
    )
    unscored_df = table.read().filter(
        f"NOT is_rescored AND ({has_valid_score}) IS NOT TRUE"
    )
    update_exprs = {"sentiment": "string(weighted_sentiment)", "is_rescored": "true"}
    table.upsert(with_columns(score_texts(unscored_df, lexicon), **update_exprs))
    return table.read()
