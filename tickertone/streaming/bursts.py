"""Sessionize posts by author to detect posting bursts, which per-post checks can't catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.functions.times import add_minutes, utc_date
from tickertone.operators.rows import upsert_rows
from tickertone.sources.staging import BatchId
from tickertone.sources.tables import (
    Table,
    TableSpec,
    partition_by_utc_date,
    read_table,
)
from tickertone.streaming.batches import TRIGGER_INTERVAL, for_each_batch
from tickertone.workspace import cached

GAP_MINUTES = 10
MIN_BURST_POSTS = 5

SEEN_POST_TABLE = TableSpec(
    {"user_id": "bigint", "post_id": "bigint", "created_at": "timestamp"},
    partitioning=partition_by_utc_date("created_at"),
)

# Sessions of every length are stored, since a late post can extend one or merge two. They are
# partitioned by end date so that a batch reads only the partitions its posts can affect.
SESSION_TABLE = TableSpec(
    {
        "user_id": "bigint",
        "burst_start": "timestamp",
        "burst_end": "timestamp",
        "n_posts": "bigint",
    },
    key=("user_id", "burst_end"),
    partitioning=partition_by_utc_date("burst_end"),
)

_POST_COLUMNS = ["user_id", "post_id", "created_at"]
_SESSION_AGGREGATES = {
    "burst_start": "min(burst_start)",
    "burst_end": "max(burst_end)",
    "n_posts": "sum(n_posts)",
}


def run_author_bursts(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = TRIGGER_INTERVAL,
    gap_minutes: int = GAP_MINUTES,
) -> StreamingQuery:
    """Maintain per-author sessions of consecutive posts at most ``gap_minutes`` apart."""
    seen = Table(statuses.sparkSession, f"{output}/seen", SEEN_POST_TABLE)
    sessions = Table(statuses.sparkSession, f"{output}/runs", SESSION_TABLE)
    cutoff_agg = to_aliased_columns(since=add_minutes("min(created_at)", -gap_minutes))

    def update_sessions(posts: DataFrame, batch: BatchId) -> None:
        with cached(posts.groupBy("user_id").agg(*cutoff_agg)) as author_cutoffs:
            first_date = author_cutoffs.selectExpr(utc_date("min(since)")).first()[0]
            partitions = [
                day for day in sessions.entries() if day >= f"day={first_date}"
            ]
            candidates = sessions.read(partitions).join(author_cutoffs, "user_id")
            existing = candidates.filter("burst_end >= since").select(
                "user_id", *_SESSION_AGGREGATES
            )
            merged = merge_sessions(
                existing.unionByName(build_partial_sessions(posts, gap_minutes)),
                gap_minutes,
            )
            with cached(
                upsert_rows(
                    with_columns(existing, n_posts="0L"), merged, SESSION_TABLE.key
                )
            ) as changes:
                sessions.upsert(changes, batch, delete="n_posts = 0")

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        # Mark posts as seen last, so that a retried batch finds the same new posts.
        with (
            cached(batch_df.distinct()) as posts,
            cached(
                posts.join(seen.beside(posts), _POST_COLUMNS, "left_anti")
            ) as new_posts,
        ):
            update_sessions(new_posts, batch)
            seen.append(new_posts, batch)

    return for_each_batch(
        statuses.select(*_POST_COLUMNS), process_batch, checkpoint, interval
    )


def read_author_bursts(
    spark: SparkSession, output: str, min_posts: int = MIN_BURST_POSTS
) -> DataFrame:
    """Read sessions with at least ``min_posts`` posts, including those still open."""
    return read_table(spark, f"{output}/runs", SESSION_TABLE).filter(
        f"n_posts >= {min_posts}"
    )


def build_partial_sessions(posts: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each author's posts into tumbling windows of ``gap_minutes``.

    Posts in one window always share a session. The number of rows left to sort is then bounded by
    the time range, however much an author posts.
    """
    post_sessions = with_columns(
        posts, burst_start="created_at", burst_end="created_at", n_posts="1"
    )
    window_id = f"floor(unix_seconds(burst_start) / {gap_minutes * 60})"
    return (
        post_sessions.groupBy("user_id", *to_aliased_columns(span=window_id))
        .agg(*to_aliased_columns(**_SESSION_AGGREGATES))
        .drop("span")
    )


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each author's sessions that overlap or are at most ``gap_minutes`` apart."""
    window_spec = "PARTITION BY user_id ORDER BY burst_start, burst_end"
    window_prefix = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING"
    merge_cutoff = add_minutes(
        f"max(burst_end) OVER ({window_prefix} AND 1 PRECEDING)", gap_minutes
    )
    flagged = with_columns(
        sessions, is_first=f"(burst_start <= {merge_cutoff}) IS NOT TRUE"
    )
    numbered = with_columns(
        flagged, run=f"count_if(is_first) OVER ({window_prefix} AND CURRENT ROW)"
    )
    return (
        numbered.groupBy("user_id", "run")
        .agg(*to_aliased_columns(**_SESSION_AGGREGATES))
        .drop("run")
    )
