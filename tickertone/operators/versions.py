"""Deduplication and change data capture (CDC) for stored post documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickertone import schemas
from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.functions.times import parse_instant
from tickertone.operators.rows import first_per_key, upsert_rows
from tickertone.workspace import broadcast_if_small, materialize

_CONTENT_COLUMNS = [name for name in schemas.POST_DOC if name != "doc_id"]


def deduplicate_posts(docs_df: DataFrame) -> DataFrame:
    """Keep each post's first ingested document and add ``n_copies``; invalid times sort last."""
    ingested_micros_expr = (
        f"nvl(unix_micros({parse_instant('ingested_at')}), {2**63 - 1}L)"
    )
    keyed_df = docs_df.selectExpr(
        "post_id",
        f"struct({ingested_micros_expr} AS stored_at, doc_id) AS seniority",
        "struct(*) AS doc",
    )
    return (
        keyed_df.groupBy("post_id")
        .agg(*to_aliased_columns(doc="min_by(doc, seniority)", n_copies="count(*)"))
        .select("doc.*", "n_copies")
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return each document's latest change by log position, regardless of arrival order."""
    valid_df = changes_df.filter("op IN ('i', 'u', 'd')")
    return first_per_key(valid_df, ["doc_id"], "log_pos DESC, shard DESC")


def filter_unapplied_changes(changes_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return each document's latest change, unless it or a newer one is in ``applied_df``."""
    applied_positions_df = applied_df.selectExpr(
        "doc_id AS seen_id", "struct(log_pos, shard) AS seen_at"
    )
    is_stale = expr("doc_id = seen_id AND struct(log_pos, shard) <= seen_at")
    return get_latest_changes(changes_df).join(
        applied_positions_df, is_stale, "left_anti"
    )


def snapshot_to_inserts(snapshot_df: DataFrame) -> DataFrame:
    """Convert a snapshot to inserts with a null log position, so logged changes take precedence."""
    return with_columns(
        snapshot_df, log_pos="bigint(NULL)", shard="string(NULL)", op="'i'"
    )


def apply_change_log(snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply the change log's upserts and deletes to a snapshot of the collection."""
    return upsert_rows(
        snapshot_df, get_latest_changes(changes_df), ["doc_id"], delete="op = 'd'"
    )


def replica_drift(snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the documents 'added', 'removed' or 'changed' by the change log since a snapshot.

    Only documents in the log can differ, so the current state is never built in full. When the
    log is small, its IDs are broadcast to avoid shuffling the other documents.
    """
    content_expr = f"struct({', '.join(_CONTENT_COLUMNS)})"
    current_df = get_latest_changes(changes_df).selectExpr(
        "doc_id", f"if(op = 'd', NULL, {content_expr}) AS new"
    )
    changed_ids_df = broadcast_if_small(
        materialize(changes_df.select("doc_id").distinct())
    )
    affected_df = snapshot_df.join(changed_ids_df, "doc_id", "left_semi")
    joined_df = current_df.join(
        affected_df.selectExpr("doc_id", f"{content_expr} AS old"), "doc_id", "left"
    )
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted(_CONTENT_COLUMNS)
    )
    drift_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changed_fields_expr = f"if(drift = 'changed', concat_ws(',', {diff_exprs}), NULL)"
    drifted_df = with_columns(joined_df.filter("NOT old <=> new"), drift=drift_expr)
    return drifted_df.selectExpr(
        "doc_id", "drift", f"{changed_fields_expr} AS changed_fields"
    )
