"""DuckDB reference SQL for the final results of the streaming queries."""

from tickertone import schemas
from tickertone.plans.common_sql import (
    FLAT_STATUSES,
    company_posts,
    half_hour,
    spam_tests,
    tag_uses,
    text_scores,
    tokens,
    typed_posts,
    utf16_length,
)
from tickertone.plans.posts_sql import CURRENT_DOCS
from tickertone.plans.prices_sql import FETCHED_MINUTES


def ingested_posts(flat_statuses: str) -> str:
    """Build the SQL that transforms flattened statuses into post table rows."""
    return f"""
        WITH tracked AS MATERIALIZED (
            SELECT *, received_at AS ingested_at, {utf16_length("text")} AS text_length,
                   coalesce(array_to_string(regexp_extract_all(' ' || text, ' (#[^ ]*)', 1), ' '),
                            '') AS hashtags,
                   followers_count / nullif(friends_count, 0) AS follower_ratio
            FROM {flat_statuses}
            WHERE lang = 'en'
              AND list_has_any({tokens("text")}, (SELECT list(lower(term)) FROM track_terms)))
        SELECT {", ".join(schemas.POST)}, is_spam
        FROM {spam_tests("tracked", "received_at")}
        LEFT JOIN (SELECT text, weighted_sentiment AS sentiment FROM {text_scores("tracked")})
        USING (text)"""


POST_INGEST_STREAM = ingested_posts(FLAT_STATUSES)

_LIVE_POSTS = (
    f"(SELECT *, {half_hour('created_at')} AS bucket FROM ({POST_INGEST_STREAM}))"
)

_REPORT_COLUMNS = (
    "hashtag, bucket, avg(sentiment) AS mean_sentiment, count(sentiment) AS n"
)

STREAM_HASHTAG_SENTIMENT = (
    f"SELECT {_REPORT_COLUMNS} FROM {tag_uses(_LIVE_POSTS)} GROUP BY ALL"
)

STREAM_POPULAR_HASHTAGS = f"""
    SELECT window_start,
           (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, hashtag))::INT
               AS rank,
           hashtag, count(*) AS n_uses
    FROM (SELECT hashtag, unnest([bucket, bucket - INTERVAL 30 MINUTE]) AS window_start
          FROM {tag_uses(_LIVE_POSTS)})
    GROUP BY window_start, hashtag QUALIFY rank <= 10"""

STREAM_POST_DEDUP = f"""
    SELECT post_id, user_id, created_at, text, received_at,
           max(received_at) OVER post AS last_received_at, count(*) OVER post AS n_deliveries
    FROM {FLAT_STATUSES} WINDOW post AS (PARTITION BY post_id)
    QUALIFY row_number() OVER (post ORDER BY received_at) = 1"""

STREAM_AUTHOR_BURSTS = f"""
    WITH posts AS (
        SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) gap
        FROM (SELECT DISTINCT user_id, post_id, created_at FROM {FLAT_STATUSES})),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE)
                      OVER (PARTITION BY user_id ORDER BY created_at) AS burst
        FROM posts)
    SELECT user_id, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) n_posts
    FROM numbered GROUP BY user_id, burst HAVING count(*) >= 5"""

STREAM_PRICE_BUCKETS = f"""
    SELECT symbol, {half_hour("bar_time")} AS bucket, sum(price_change) AS price_change,
           count(*) AS n_bars
    FROM {FETCHED_MINUTES} GROUP BY ALL"""

STREAM_SENTIMENT_PRICE_JOIN = f"""
    SELECT company, bucket, mean_sentiment, coalesce(n, 0) AS n, price_change
    FROM (SELECT company, bucket, avg(sentiment) AS mean_sentiment, count(sentiment) AS n
          FROM {company_posts(_LIVE_POSTS)} GROUP BY ALL)
    FULL JOIN (SELECT * FROM ({STREAM_PRICE_BUCKETS}) JOIN companies USING (symbol))
    USING (company, bucket)"""

POST_REPLICATION = CURRENT_DOCS

STREAM_REPLICA_HASHTAG_SENTIMENT = f"""
    SELECT {_REPORT_COLUMNS} FROM {tag_uses(typed_posts(f"({CURRENT_DOCS})"))}
    WHERE bucket IS NOT NULL GROUP BY ALL"""
