"""DuckDB reference SQL for the hashtag queries."""

from tickertone.plans.common_sql import POSTS, TIMED_POSTS, company_posts, tag_uses

_TAG_USES = tag_uses(TIMED_POSTS)

HASHTAG_SENTIMENT = f"""
    SELECT hashtag, bucket, avg(sentiment) AS mean_sentiment, count(sentiment) AS n
    FROM {_TAG_USES} GROUP BY ALL"""

ROLLING_HASHTAG_SENTIMENT = f"""
    SELECT s.hashtag, s.bucket, avg(sentiment) AS rolling_sentiment, count(sentiment) AS rolling_n,
           (count(DISTINCT u.bucket) FILTER (sentiment IS NOT NULL))::INT AS n_buckets
    FROM ({HASHTAG_SENTIMENT}) s JOIN {_TAG_USES} u
      ON u.hashtag = s.hashtag AND u.bucket BETWEEN s.bucket - INTERVAL 330 MINUTE AND s.bucket
    GROUP BY ALL"""

TRENDING_HASHTAGS = f"""
    WITH series AS (
        SELECT hashtag, bucket, count(*) AS n_uses, avg(sentiment) AS mean_sentiment
        FROM {_TAG_USES} GROUP BY ALL)
    SELECT s.hashtag, s.bucket, s.n_uses, coalesce(sum(e.n_uses), 0)::BIGINT AS prior_uses,
           s.mean_sentiment
    FROM series s LEFT JOIN series e
      ON e.hashtag = s.hashtag AND e.bucket < s.bucket AND e.bucket >= s.bucket - INTERVAL 6 HOUR
    WHERE s.n_uses >= 5 GROUP BY ALL HAVING 4 * s.n_uses >= prior_uses"""

TOP_HASHTAGS = f"""
    SELECT post_date,
           (row_number() OVER (PARTITION BY post_date ORDER BY n_uses DESC, hashtag))::INT AS rank,
           hashtag, n_uses, n_authors, mean_sentiment
    FROM (SELECT created_at::DATE AS post_date, hashtag, count(*) AS n_uses,
                 count(DISTINCT user_id) AS n_authors, avg(sentiment) AS mean_sentiment
          FROM {_TAG_USES} GROUP BY ALL)
    QUALIFY rank <= 10"""

EXACT_HASHTAG_REACH = f"""
    SELECT hashtag, coalesce(post_date::VARCHAR, 'all') AS period, count(*) AS n_uses,
           count(DISTINCT user_id) AS n_authors
    FROM (SELECT *, created_at::DATE AS post_date FROM {_TAG_USES})
    GROUP BY hashtag, ROLLUP (post_date)"""

APPROX_FREQUENT_HASHTAGS = f"""
    SELECT hashtag, count(*) AS approx_uses, (sum(count(*)) OVER ())::BIGINT AS total_uses
    FROM {tag_uses("post_docs")} GROUP BY hashtag QUALIFY approx_uses * 200 >= total_uses"""

_POST_TAGS = f"(SELECT DISTINCT doc_id, hashtag, sentiment FROM {tag_uses(POSTS)})"

_TAG_COUNTS = (
    f"(SELECT hashtag, count(*) AS n_posts FROM {_POST_TAGS} GROUP BY hashtag)"
)

HASHTAG_PAIRS = f"""
    WITH members AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY hashtag) AS n FROM {_POST_TAGS})
    SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS n_posts, a.n AS n_a, b.n AS n_b,
           count(*) / (a.n + b.n - count(*)) AS jaccard, avg(a.sentiment) AS mean_sentiment
    FROM members a JOIN members b ON a.doc_id = b.doc_id AND a.hashtag < b.hashtag
    GROUP BY a.hashtag, b.hashtag, a.n, b.n HAVING count(*) >= 2"""

HASHTAG_TOPICS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([tag_a, tag_b]) AS hashtag, unnest([tag_b, tag_a]) AS other
        FROM ({HASHTAG_PAIRS}) WHERE 10 * n_posts >= n_a + n_b - n_posts),
    counts AS MATERIALIZED {_TAG_COUNTS},
    reach AS (
        SELECT hashtag AS origin, hashtag FROM counts
        UNION SELECT origin, other FROM reach JOIN links USING (hashtag))
    SELECT hashtag, min(origin) AS topic, count(*) OVER (PARTITION BY min(origin)) AS topic_size,
           n_posts
    FROM reach JOIN counts USING (hashtag) GROUP BY hashtag, n_posts"""

COMPANY_TAG_EXPANSION = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({HASHTAG_PAIRS}),
    leads AS MATERIALIZED (
        SELECT tag_a AS hashtag, tag_b AS other FROM pairs WHERE 5 * n_posts >= n_b
        UNION ALL SELECT tag_b, tag_a FROM pairs WHERE 5 * n_posts >= n_a),
    counts AS MATERIALIZED {_TAG_COUNTS},
    reach (company, hashtag, hops) USING KEY (company, hashtag) AS (
        SELECT company, hashtags, 0 FROM {company_posts("(SELECT hashtag hashtags FROM counts)")}
        UNION ALL
        SELECT r.company, other, r.hops + 1 FROM reach r JOIN leads USING (hashtag)
        ANTI JOIN recurring.reach known ON known.company = r.company AND known.hashtag = other)
    SELECT company, hashtag, hops, n_posts FROM reach JOIN counts USING (hashtag)"""

LATE_POST_MERGE = f"""
    SELECT hashtag, bucket, avg(sentiment) AS mean_sentiment, count(sentiment) AS n,
           count(sentiment) FILTER (is_late) AS n_late,
           CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated'
                ELSE 'kept' END AS action
    FROM (SELECT *, coalesce(ingested_at >= bucket + INTERVAL 30 MINUTE, true) AS is_late
          FROM {_TAG_USES})
    GROUP BY hashtag, bucket"""
