"""DuckDB reference SQL for the feed queries."""

from tickertone.plans.common_sql import (
    FLAT_STATUSES,
    parse_timestamp,
    spam_tests,
    tokens,
)


def json_field(path: str, *json_types: str) -> str:
    """Extract a field of ``object`` as a string; null unless its type is in ``json_types``."""
    quoted_types = ", ".join(f"'{name}'" for name in json_types)
    return f"CASE WHEN json_type(object, '$.{path}') IN ({quoted_types}) THEN (object ->> '$.{path}') END"


def _plain_text(expr: str) -> str:
    words_expr = (
        f"list_filter(string_split({expr}, ' '), lambda w: w SIMILAR TO '[A-Za-z0-9]+')"
    )
    return f"coalesce(array_to_string({words_expr}, ' '), '')"


PARSED_LINES = rf"""(
    WITH objects AS (
        SELECT *, regexp_full_match(raw_line, '[\s\v\pZ]*') AS is_blank,
               CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{{')
                    THEN raw_line END AS object
        FROM feed_lines),
    fields AS (
        SELECT *, try_cast({json_field("id", "BIGINT", "UBIGINT")} AS BIGINT) AS post_id,
               try_cast({json_field("user.id", "BIGINT", "UBIGINT")} AS BIGINT) AS user_id,
               {json_field("text", "VARCHAR")} AS text,
               {parse_timestamp(json_field("created_at", "VARCHAR"))} AS created_at,
               {parse_timestamp(json_field("received_at", "VARCHAR"))} AS received_at
        FROM objects)
    SELECT *, concat_ws(', ', if(post_id IS NULL, 'post_id', NULL),
                        if(user_id IS NULL, 'user_id', NULL), if(text IS NULL, 'text', NULL),
                        if(created_at IS NULL, 'created_at', NULL),
                        if(received_at IS NULL, 'received_at', NULL)) AS lacking
    FROM fields)"""

KEYWORD_YIELD = f"""
    WITH deliveries AS MATERIALIZED (
        SELECT row_number() OVER () AS delivery, lang, {tokens("text")} AS words FROM statuses),
    hits AS (
        SELECT term, lang, count(*) OVER (PARTITION BY delivery) AS n_terms
        FROM deliveries JOIN track_terms ON list_contains(words, lower(term)))
    SELECT term, count(n_terms) AS n_matches, count(*) FILTER (lang = 'en') AS n_english,
           count(*) FILTER (lang = 'en' AND n_terms = 1) AS n_sole
    FROM track_terms LEFT JOIN hits USING (term) GROUP BY term"""

SPAM_RULES = f"""
    SELECT post_id, received_at, age_ok, activity_ok, audience_ok, description_ok, tags_ok,
           length_ok, bait_ok, is_spam
    FROM {spam_tests(FLAT_STATUSES, "received_at")}"""

PLAIN_WORDS = f"""
    SELECT post_id, {_plain_text("text")} AS plain_text,
           {_plain_text("profile.user_description")} AS plain_description
    FROM statuses"""

FEED_LINE_AUDIT = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_blank) AS n_blank,
           count(*) FILTER (object IS NULL AND NOT is_blank) AS n_malformed,
           count(*) FILTER (lacking = '') AS n_statuses,
           count(object) FILTER (lacking <> '') AS n_other,
           count(DISTINCT post_id) FILTER (lacking = '') AS n_posts
    FROM {PARSED_LINES} GROUP BY file_name"""

FEED_LINE_REJECTS = f"""
    SELECT file_name, raw_line,
           if(object IS NULL, 'not a JSON object', 'no usable ' || lacking) AS reason
    FROM {PARSED_LINES} WHERE lacking <> '' AND NOT is_blank"""
