"""Deduplicate full document rows using the results of exact and near-duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from tickertone.functions.sql import to_aliased_columns
from tickertone.llm.exact_dedup import find_exact_duplicates
from tickertone.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, find_near_duplicates
from tickertone.workspace import broadcast_if_small, write_intermediate


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row that ``find_exact_duplicates`` selects from each group, with all its columns."""
    return _select_surviving_rows(docs, find_exact_duplicates(_with_row_key(docs)))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``find_near_duplicates`` component."""
    components_df = find_near_duplicates(
        _with_row_key(docs), shingle_words, max_distance
    )
    return _select_surviving_rows(
        docs, components_df.withColumn("kept", expr("doc_id = component_id"))
    )


def _row_key() -> Column:
    """Build a composite key that sorts by id and distinguishes texts with equal or null ids."""
    return expr(
        "struct(isnull(doc_id) AS no_id, doc_id AS id, xxhash64(text) AS digest)"
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key().alias("doc_id"), "text")


def _select_surviving_rows(docs: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    """Return one row per ``kept`` key. Among rows with equal id and text, keep the lowest hash."""
    key_stats_df = keep_flags_df.groupBy(*to_aliased_columns(key="doc_id")).agg(
        *to_aliased_columns(kept="any(kept)", n="count(*)")
    )
    duplicate_keys_df = write_intermediate(
        key_stats_df.filter("NOT kept OR n > 1").select("key.*", "kept")
    )
    keyed_df = docs.select(struct("*").alias("row"), _row_key().alias("key"))
    join_condition = expr("key.id <=> id AND key.digest = digest")
    survivors_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df), join_condition, "left_anti"
    )
    if not (tied_keys_df := duplicate_keys_df.filter("kept")).isEmpty():
        tied_rows_df = keyed_df.join(
            broadcast_if_small(tied_keys_df), join_condition, "left_semi"
        )
        deduplicated_df = tied_rows_df.groupBy("key").agg(
            *to_aliased_columns(row="min_by(row, xxhash64(to_json(row)))")
        )
        survivors_df = survivors_df.unionByName(deduplicated_df)
    return survivors_df.select("row.*")
