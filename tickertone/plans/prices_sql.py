"""DuckDB reference SQL for the price queries."""

from tickertone.plans.common_sql import parse_exchange_time, half_hour, number, to_utc

BAR_TABLE_SCAN = f"""
    SELECT doc_id, bar_id, symbol,
           {parse_exchange_time("trade_date || ' ' || bar_hour || ':' || bar_minute")} AS bar_time,
           {half_hour("bar_time")} AS bucket, {number("market_change")} AS price_change
    FROM bar_docs"""

TIMED_BARS = f"""(
    SELECT *, timezone('America/New_York', timezone('UTC', bar_time))::DATE AS trade_date
    FROM ({BAR_TABLE_SCAN}) WHERE bar_time IS NOT NULL)"""

PRICED_MINUTES = f"""(
    SELECT * FROM {TIMED_BARS} WHERE price_change IS NOT NULL
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY symbol, bar_time))"""

PRICE_BUCKETS = f"""
    SELECT symbol, bucket, sum(price_change) AS price_change, count(*) AS n_bars
    FROM {TIMED_BARS} GROUP BY ALL"""

DAILY_PRICE_SUMMARY = f"""
    SELECT symbol, trade_date, count(*) AS n_minutes, min(bar_time) AS first_time,
           max(bar_time) AS last_time, arg_min(price_change, bar_time) AS open_change,
           arg_max(price_change, bar_time) AS close_change, max(price_change) AS high_change,
           min(price_change) AS low_change, max(peak - price_change) AS max_drawdown
    FROM (SELECT *, max(price_change) OVER (PARTITION BY symbol, trade_date ORDER BY bar_time) peak
          FROM {PRICED_MINUTES})
    GROUP BY ALL"""

BAR_QUALITY_REPORT = f"""
    WITH minutes AS (
        SELECT symbol, trade_date, count(*) AS n, count(price_change) AS n_priced,
               count(DISTINCT price_change) AS n_values,
               date_diff('minute',
                         lag(bar_time) OVER (PARTITION BY symbol, trade_date ORDER BY bar_time),
                         bar_time) AS gap
        FROM {TIMED_BARS} GROUP BY symbol, trade_date, bar_time)
    SELECT symbol, trade_date, sum(n)::BIGINT AS n_bars, count(*) AS n_minutes,
           sum(n - n_priced)::BIGINT AS n_null, count(*) FILTER (n_values > 1) AS n_conflicts,
           max(gap)::INT AS longest_gap
    FROM minutes GROUP BY ALL"""

_FETCHES = r"""(
    SELECT *, CASE WHEN payload IS NULL THEN 'failed'
                   WHEN len(entries) = 0 THEN 'empty'
                   WHEN list_bool_and(list_transform(
                            entries, lambda e: coalesce(json_type(e) = 'OBJECT', false))) THEN 'ok'
                   ELSE 'malformed' END AS status
    FROM (SELECT *, json_extract(CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\[')
                                      THEN payload END, '$[*]') AS entries
          FROM chart_payloads))"""

_ENTRIES = f"""(
    SELECT fetch_id, symbol, fetched_at, entry_no, entry ->> 'date' AS day,
           entry ->> 'minute' AS clock, {parse_exchange_time("day || ' ' || clock")} AS bar_time,
           NOT json_exists(entry, '$.marketChangeOverTime') AS is_defaulted,
           if(is_defaulted, 0, {number("(entry ->> 'marketChangeOverTime')")}) AS price_change
    FROM (SELECT fetch_id, symbol, fetched_at, generate_subscripts(entries, 1)::INT AS entry_no,
                 unnest(entries) AS entry
          FROM {_FETCHES} WHERE status = 'ok'))"""

FETCHED_MINUTES = f"""(
    SELECT symbol, bar_time, price_change FROM {_ENTRIES} WHERE bar_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time
                               ORDER BY fetched_at DESC, fetch_id DESC, entry_no DESC) = 1)"""

PRICE_INGEST = f"""
    SELECT fetch_id, entry_no, symbol || left(clock, 2) || right(clock, 2) AS bar_id, symbol,
           strptime(day, '%Y%m%d')::DATE AS trade_date, left(clock, 2)::INT AS bar_hour,
           right(clock, 2)::INT AS bar_minute, bar_time, price_change, is_defaulted
    FROM {_ENTRIES} WHERE bar_time IS NOT NULL"""

PRICE_UPSERT = f"""
    WITH stored AS (
        SELECT * FROM {TIMED_BARS}
        QUALIFY doc_id = max(doc_id) OVER (PARTITION BY symbol, bar_time))
    SELECT symbol, bar_time, if(f.symbol IS NULL, s.price_change, f.price_change) AS price_change,
           CASE WHEN f.symbol IS NULL THEN 'kept' WHEN s.symbol IS NULL THEN 'inserted'
                ELSE 'updated' END AS action
    FROM stored s FULL JOIN {FETCHED_MINUTES} f USING (symbol, bar_time)"""

CHART_LOAD_AUDIT = f"""
    SELECT fetch_id, symbol, status, count(entry_no) AS n_entries,
           count(entry_no) FILTER (bar_time IS NULL) AS n_rejected, count(bar_time) AS n_loaded,
           count(bar_time) FILTER (is_defaulted) AS n_defaulted,
           count(bar_time) FILTER (price_change IS NULL) AS n_null
    FROM {_FETCHES} LEFT JOIN {_ENTRIES} USING (fetch_id, symbol) GROUP BY ALL"""

CHART_REJECTS = f"""
    SELECT fetch_id, symbol, {to_utc("fetched_at")} AS fetched_at, entry_no,
           if({parse_exchange_time("day || ' 12:00'")} IS NULL, 'no valid date', 'no valid minute') reason
    FROM {_ENTRIES} WHERE bar_time IS NULL
    UNION ALL
    SELECT fetch_id, symbol, {to_utc("fetched_at")}, NULL,
           if(status = 'failed', 'fetch failed', 'not a JSON array of objects')
    FROM {_FETCHES} WHERE status IN ('failed', 'malformed')"""
