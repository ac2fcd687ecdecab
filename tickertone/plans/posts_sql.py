"""DuckDB reference SQL for the queries on stored posts."""

from tickertone import schemas
from tickertone.plans.common_sql import POSTS, tokens

_INVALID_FIELDS = ", ".join(
    f"if(d.{name} <> '' AND p.{name} IS NULL, '{name}', NULL)"
    for name in sorted(schemas.STRING_ENCODED_FIELDS)
)

POST_TABLE_SCAN = f"""
    SELECT p.* EXCLUDE (bucket), concat_ws(',', {_INVALID_FIELDS}) AS bad_fields
    FROM {POSTS} p JOIN post_docs d USING (doc_id)"""

WATCHLIST_POSTS = f"""
    SELECT doc_id, post_id, lower(hashtags) AS hashtags, created_at, sentiment
    FROM {POSTS} WHERE regexp_matches(lower(hashtags), 'tvrx|orln|qv')"""

SENTIMENT_HISTOGRAM = f"""
    SELECT lo::DOUBLE AS lo, (lo + 1)::DOUBLE AS hi, count(sentiment) AS n
    FROM range(5) bins(lo) LEFT JOIN {POSTS} ON ceil(sentiment) = lo + 1 GROUP BY bins.lo"""

GEO_SENTIMENT = f"""
    SELECT floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell, count(*) AS n_posts,
           count(DISTINCT user_id) AS n_authors, avg(sentiment) AS mean_sentiment
    FROM {POSTS} WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL"""

AUTHOR_PROFILES = f"""
    SELECT user_id, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
           last(user_screen_name ORDER BY ingested_at, doc_id) AS user_screen_name,
           last(user_verified ORDER BY ingested_at, doc_id) AS user_verified,
           last(followers_count ORDER BY ingested_at, doc_id) AS followers_count,
           last(followers_count::BIGINT ORDER BY ingested_at, doc_id)
               - first(followers_count ORDER BY ingested_at, doc_id) AS follower_gain,
           count(*) AS n_docs, count(DISTINCT post_id) AS n_posts, avg(sentiment) AS mean_sentiment
    FROM {POSTS} WHERE ingested_at IS NOT NULL GROUP BY user_id"""

AUTHOR_INFLUENCE = """
    WITH RECURSIVE authored AS (
        SELECT lower(user_screen_name) AS author, text FROM post_docs WHERE user_screen_name <> ''),
    links AS (
        SELECT DISTINCT author, lower(name) AS mentioned
        FROM (SELECT author, unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)) AS name
              FROM authored)
        WHERE lower(name) <> author),
    accounts AS MATERIALIZED (
        SELECT account, count(*) OVER () AS n,
               (SELECT count(*) FROM links WHERE author = account) AS n_links,
               (SELECT count(*) FROM links WHERE mentioned = account) AS n_mentioners
        FROM (SELECT author AS account FROM authored UNION SELECT mentioned FROM links)),
    ranks AS (
        SELECT 0 AS step, *, 1 / n AS influence FROM accounts
        UNION ALL
        SELECT step + 1, account, n, n_links, n_mentioners,
               0.15 / n + 0.85 * (coalesce(received, 0)
                                  + sum(if(n_links = 0, influence, 0)) OVER () / n)
        FROM ranks LEFT JOIN (
            SELECT mentioned AS account, sum(influence / n_links) AS received
            FROM ranks JOIN links ON author = account GROUP BY mentioned) USING (account)
        WHERE step < 20)
    SELECT account, influence, n_mentioners FROM ranks WHERE step = 20"""

INGEST_LAG_REPORT = f"""
    WITH lags AS (
        SELECT ingested_at::DATE AS ingest_date, epoch_ms(ingested_at) - epoch_ms(created_at) AS ms,
               ingested_at >= bucket + INTERVAL 30 MINUTE AS is_late
        FROM {POSTS} WHERE ms IS NOT NULL)
    SELECT ingest_date, count(*) AS n_posts,
           list(ms ORDER BY ms)[(count(*) + 1) // 2] AS median_lag_ms,
           list(ms ORDER BY ms)[(count(*) * 99 + 99) // 100] AS p99_lag_ms,
           max(ms) AS max_lag_ms, count(*) FILTER (is_late) AS n_late
    FROM lags GROUP BY ingest_date"""

CURRENT_DOCS = """
    WITH deciding AS (
        SELECT * FROM post_oplog WHERE op IN ('i', 'u', 'd')
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY log_pos DESC, shard DESC) = 1)
    SELECT * FROM post_docs ANTI JOIN deciding USING (doc_id)
    UNION ALL
    SELECT * EXCLUDE (log_pos, shard, logged_at, op) FROM deciding WHERE op <> 'd'"""

_CHANGED_FIELDS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM c.{name}, '{name}', NULL)"
    for name in sorted(schemas.POST_DOC)
)

REPLICA_DRIFT = f"""
    SELECT coalesce(o.doc_id, c.doc_id) AS doc_id,
           CASE WHEN o.doc_id IS NULL THEN 'added' WHEN c.doc_id IS NULL THEN 'removed'
                ELSE 'changed' END AS drift,
           if(drift = 'changed', concat_ws(',', {_CHANGED_FIELDS}), NULL) AS changed_fields
    FROM post_docs o FULL JOIN ({CURRENT_DOCS}) c ON o.doc_id = c.doc_id
    WHERE changed_fields IS DISTINCT FROM ''"""

POST_SEARCH = f"""
    WITH docs AS MATERIALIZED (
        SELECT doc_id, {tokens("coalesce(text, '')")} AS words FROM ({CURRENT_DOCS})),
    totals AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean_length FROM docs),
    postings AS (
        SELECT *, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
        FROM (SELECT doc_id, len(words) AS length, unnest(words) AS word FROM docs)
        GROUP BY doc_id, length, word),
    asked AS (
        SELECT DISTINCT company, term, unnest({tokens("company || ' ' || term")}) AS word
        FROM companies, track_terms),
    hits AS (
        SELECT company, term, doc_id,
               list_sum(list_sort(list(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f
                                       / (f + 1.2 * (0.25 + 0.75 * length / mean_length))))) score
        FROM asked JOIN postings USING (word), totals GROUP BY ALL)
    SELECT company, term, (row_number() OVER (own ORDER BY score DESC, doc_id))::INT AS rank,
           doc_id, score, count(*) OVER own AS n_hits
    FROM hits WINDOW own AS (PARTITION BY company, term) QUALIFY rank <= 10"""
