"""DuckDB SQL equivalents of the table maintenance queries in ``upkeep``."""

from tickertone.plans.common_sql import POSTS, parse_timestamp, number, text_scores

_INTEGER_SENTIMENT = f"try_cast(trunc({number('sentiment')}) AS INT) AS sentiment"

POST_TABLE_COPY = "SELECT * FROM post_docs"

SENTIMENT_MIGRATION = f"SELECT * REPLACE ({_INTEGER_SENTIMENT}) FROM post_docs"

SENTIMENT_BACKUP = f"{SENTIMENT_MIGRATION} WHERE post_docs.sentiment IS NOT NULL"

POST_RESCORE = f"""
    SELECT doc_id, post_id, if(is_usable, sentiment, weighted_sentiment) AS sentiment,
           NOT is_usable AS is_rescored
    FROM (SELECT *, coalesce(sentiment BETWEEN 0 AND 4, false) AS is_usable FROM {POSTS})
    LEFT JOIN {text_scores("post_docs")} USING (text)"""

POST_DEDUP = f"""
    SELECT *, count(*) OVER (PARTITION BY post_id) AS n_copies FROM post_docs
    QUALIFY row_number() OVER (PARTITION BY post_id
                               ORDER BY {parse_timestamp("ingested_at")} NULLS LAST, doc_id) = 1"""

POST_ID_LOOKUP = """
    SELECT docs.* REPLACE (asked.post_id AS post_id), doc_id IS NOT NULL AS found
    FROM (SELECT DISTINCT post_id FROM post_oplog WHERE post_id IS NOT NULL) asked
    LEFT JOIN post_docs docs ON docs.post_id = asked.post_id"""
