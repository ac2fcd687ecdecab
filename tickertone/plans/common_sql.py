"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The statements read each input table from a view of the same name and return timestamps in UTC.
"""


def number(expr: str) -> str:
    """Parse a decimal string as a double; null if it is invalid or not finite."""
    return rf"""
        CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def parse_timestamp(expr: str) -> str:
    """Parse a timestamp string with milliseconds and an offset to UTC; null if it is invalid."""
    return rf"""
        CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}[+-]\d{{4}}')
              AND right({expr}, 4) <= '1800' AND right({expr}, 2) < '60'
             THEN try_strptime(left({expr}, 23), '%Y-%m-%dT%H:%M:%S.%g')
                  - to_minutes(if(substr({expr}, 24, 1) = '-', -1, 1)
                               * (substr({expr}, 25, 2)::INT * 60 + right({expr}, 2)::INT)) END"""


def to_utc(expr: str) -> str:
    """Convert a timezone-aware timestamp to UTC."""
    return f"make_timestamp(epoch_us({expr}))"


def parse_exchange_time(expr: str) -> str:
    """Parse exchange-local 'yyyyMMdd HH:mm' to UTC; earliest if ambiguous, null if invalid."""
    local_time = rf"""
        CASE WHEN regexp_full_match({expr}, '\d{{8}} \d\d:\d\d')
             THEN try_strptime({expr}, '%Y%m%d %H:%M') END"""
    return f"""
        list_min(list_filter([{local_time} + INTERVAL 4 HOUR, {local_time} + INTERVAL 5 HOUR],
                 lambda t: timezone('America/New_York', timezone('UTC', t)) = {local_time}))"""


def half_hour(expr: str) -> str:
    """Truncate a timestamp to the start of its half-hour bucket."""
    return f"time_bucket(INTERVAL 30 MINUTE, {expr})"


def utf16_length(expr: str) -> str:
    """Compute a string's length in UTF-16 code units."""
    return (
        rf"length(regexp_replace({expr}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))::INT"
    )


def tokens(expr: str) -> str:
    """Split a string into lowercase ASCII alphanumeric tokens."""
    return f"list_transform(regexp_extract_all({expr}, '[A-Za-z0-9]+'), lambda t: lower(t))"


def typed_posts(docs: str) -> str:
    """Build a subquery that parses stored posts' timestamps and numbers and adds ``bucket``."""
    timestamp_columns = ("ingested_at", "created_at", "user_created_at")
    numeric_columns = ("sentiment", "latitude", "longitude", "follower_ratio")
    cast_exprs = [f"{parse_timestamp(c)} AS {c}" for c in timestamp_columns] + [
        f"{number(c)} AS {c}" for c in numeric_columns
    ]
    return f"""(
        SELECT *, {half_hour("created_at")} AS bucket
        FROM (SELECT * REPLACE ({", ".join(cast_exprs)}) FROM {docs}))"""


def tag_uses(posts: str) -> str:
    """Build a subquery with one row per ``hashtag`` occurrence."""
    return f"""(
        SELECT * FROM (SELECT *, unnest(string_split(lower(hashtags), ' ')) hashtag FROM {posts})
        WHERE hashtag NOT IN ('', '#'))"""


def company_posts(posts: str) -> str:
    """Build a subquery with one row per post and matching ``company``."""
    return f"""(
        SELECT p.*, company FROM {posts} p JOIN companies
        ON len(list_filter(aliases, lambda a: a <> '' AND contains(lower(hashtags), a))) > 0)"""


def sentences(relation: str) -> str:
    """Build a subquery with one row per sentence of each distinct ``text``."""
    return rf"""(
        WITH cut AS (
            SELECT text, list_filter(
                list_transform(
                    string_split(regexp_replace(text, '([.!?])[\s\v]', '\1' || chr(1), 'g'),
                                 chr(1)),
                    lambda piece: regexp_replace(piece, '^[\s\v]+|[\s\v]+$', '', 'g')),
                lambda piece: piece <> '') AS pieces
            FROM (SELECT DISTINCT text FROM {relation})),
        listed AS (
            SELECT text, generate_subscripts(pieces, 1)::INT sentence_no, unnest(pieces) sentence
            FROM cut),
        words AS (SELECT text, sentence_no, unnest({tokens("sentence")}) AS word FROM listed),
        sums AS (
            SELECT text, sentence_no, count(*) AS n_tokens, sum(polarity) AS polarity
            FROM words LEFT JOIN lexicon USING (word) GROUP BY ALL)
        SELECT text, sentence_no, sentence, {utf16_length("sentence")} AS sentence_length,
               coalesce(n_tokens, 0)::INT AS n_tokens,
               least(4, greatest(0, 2 + coalesce(polarity, 0)))::INT AS sentence_class
        FROM listed LEFT JOIN sums USING (text, sentence_no))"""


def text_scores(relation: str) -> str:
    """Build a subquery that scores each distinct ``text`` with at least one sentence."""
    return f"""(
        SELECT text, count(*)::INT AS n_sentences,
               sum(sentence_class * sentence_length) / sum(sentence_length) AS weighted_sentiment,
               first(sentence_class ORDER BY sentence_length DESC, sentence_no) dominant_sentiment
        FROM {sentences(relation)} GROUP BY text)"""


def spam_tests(relation: str, as_of: str) -> str:
    """Build a subquery that adds the seven spam rule results and ``is_spam`` to flattened posts."""
    return rf"""(
        SELECT *, NOT (age_ok AND activity_ok AND audience_ok AND description_ok AND tags_ok
                       AND length_ok AND bait_ok) AS is_spam
        FROM (
            SELECT *,
                coalesce({as_of} >= user_created_at + INTERVAL 48 HOUR, false) AS age_ok,
                coalesce(statuses_count > 50, false) AS activity_ok,
                coalesce(CASE WHEN friends_count = 0 THEN followers_count > 0
                              ELSE followers_count / friends_count > 0.01 END, false) audience_ok,
                coalesce({utf16_length("user_description")} > 20, false) AS description_ok,
                len(regexp_extract_all(' ' || text, ' #')) < 5 AS tags_ok,
                {utf16_length("text")} > 20 AS length_ok,
                NOT regexp_matches(lower(text), 'rt( and | & |\+)follow|follow( and | & |\+)rt')
                    AS bait_ok
            FROM {relation}))"""


POSTS = typed_posts("post_docs")

TIMED_POSTS = f"(SELECT * FROM {POSTS} WHERE created_at IS NOT NULL)"

FLAT_STATUSES = f"""(
    SELECT * REPLACE ({to_utc("received_at")} AS received_at, {to_utc("created_at")} AS created_at,
                      {to_utc("user_created_at")} AS user_created_at)
    FROM (SELECT * EXCLUDE (geo, profile), unnest(geo), unnest(profile) FROM statuses))"""
