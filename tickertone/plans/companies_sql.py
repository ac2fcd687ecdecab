"""DuckDB reference SQL for the company and cashtag queries."""

from tickertone.plans.common_sql import TIMED_POSTS, company_posts, spam_tests
from tickertone.plans.prices_sql import (
    DAILY_PRICE_SUMMARY,
    PRICE_BUCKETS,
    PRICED_MINUTES,
    TIMED_BARS,
)

_COMPANY_POSTS = company_posts(TIMED_POSTS)

_CASHTAG_POSTS = rf"""(
    SELECT DISTINCT doc_id, created_at, ingested_at, bucket, sentiment, upper(name) AS symbol
    FROM (SELECT *, unnest(regexp_extract_all(text, '\$([A-Za-z]+(\.[A-Za-z]+)?)', 1)) AS name
          FROM {TIMED_POSTS}))"""

COMPANY_SENTIMENT = f"""
    SELECT company, bucket, avg(sentiment) AS mean_sentiment, count(sentiment) AS n,
           count(*) AS n_posts
    FROM {_COMPANY_POSTS} GROUP BY ALL"""

WEIGHTED_COMPANY_SENTIMENT = f"""
    SELECT company, bucket, count(*) AS n_authors, avg(opinion) AS author_sentiment,
           sum(opinion * weight) / nullif(sum(weight), 0) AS audience_sentiment
    FROM (SELECT company, bucket, user_id, avg(sentiment) AS opinion,
                 max(if(followers_count > 0, followers_count, 0)) AS weight
          FROM {_COMPANY_POSTS} WHERE sentiment IS NOT NULL GROUP BY ALL)
    GROUP BY ALL"""

SPAM_EFFECT = f"""
    SELECT company, created_at::DATE AS post_date, count(*) AS n_posts,
           count(*) FILTER (is_spam) AS n_spam, avg(sentiment) AS all_sentiment,
           avg(sentiment) FILTER (NOT is_spam) AS clean_sentiment,
           avg(sentiment) FILTER (is_spam) AS spam_sentiment
    FROM {spam_tests(_COMPANY_POSTS, "ingested_at")} GROUP BY ALL"""

SENTIMENT_GAP_FILL = f"""
    SELECT bucket, coalesce(own, avg(own) OVER ()) AS sentiment, own IS NULL AS is_filled
    FROM (SELECT bucket, max(mean_sentiment) FILTER (company = 'Orlune') AS own
          FROM ({COMPANY_SENTIMENT}) WHERE company IN ('Orlune', 'Quvio') AND n > 0 GROUP BY ALL)"""

CASHTAG_SENTIMENT_PRICES = f"""
    SELECT symbol, bucket, price_change, count(doc_id) AS n_posts, avg(sentiment) AS mean_sentiment
    FROM ({PRICE_BUCKETS}) LEFT JOIN {_CASHTAG_POSTS} USING (symbol, bucket) GROUP BY ALL"""

POST_PRICE_REACTION = f"""
    WITH bars AS MATERIALIZED {PRICED_MINUTES}
    SELECT p.doc_id, p.symbol, sentiment, b.bar_time AS before_time, a.bar_time AS after_time,
           b.price_change AS change_before, a.price_change AS change_after,
           a.price_change - b.price_change AS move
    FROM {_CASHTAG_POSTS} p
    ASOF JOIN bars b ON b.symbol = p.symbol AND b.bar_time <= created_at
    ASOF JOIN bars a ON a.symbol = p.symbol AND a.bar_time <= created_at + INTERVAL 30 MINUTE
    WHERE b.bar_time >= created_at - INTERVAL 30 MINUTE AND a.bar_time > created_at"""

SENTIMENT_PRICE_LAGS = f"""
    WITH shifts AS (SELECT company, symbol, unnest(range(-12, 13))::INT AS shift FROM companies),
    pairs AS (
        SELECT company, shift, mean_sentiment AS mood, price_change AS price
        FROM shifts JOIN ({COMPANY_SENTIMENT}) m USING (company) JOIN ({PRICE_BUCKETS}) p
          ON p.symbol = shifts.symbol AND p.bucket = m.bucket + to_minutes(30 * shift)
        WHERE mood IS NOT NULL AND price IS NOT NULL)
    SELECT company, shift, count(mood) AS n_pairs,
           CASE WHEN count(mood) >= 3 AND count(DISTINCT mood) > 1 AND count(DISTINCT price) > 1
                THEN corr(mood, price) END AS correlation
    FROM shifts LEFT JOIN pairs USING (company, shift) GROUP BY company, shift"""

OVERNIGHT_SENTIMENT = f"""
    WITH nights AS (
        SELECT *, lag(last_time) OVER (PARTITION BY company ORDER BY trade_date) AS closed_at
        FROM ({DAILY_PRICE_SUMMARY}) JOIN companies USING (symbol) QUALIFY closed_at IS NOT NULL)
    SELECT n.company, trade_date, count(doc_id) AS n_posts, avg(sentiment) AS mean_sentiment,
           close_change
    FROM nights n LEFT JOIN {_COMPANY_POSTS} p
      ON p.company = n.company AND created_at > closed_at AND created_at < first_time
    GROUP BY ALL"""

SENTIMENT_TRADING_BACKTEST = f"""
    WITH stakes AS (
        SELECT symbol, bucket, avg(sentiment) - 2 AS stake FROM {_CASHTAG_POSTS}
        WHERE sentiment IS NOT NULL AND ingested_at < bucket + INTERVAL 30 MINUTE GROUP BY ALL),
    levels AS MATERIALIZED (
        SELECT symbol, trade_date, bucket, 1 + last(price_change ORDER BY bar_time, doc_id) AS level
        FROM {TIMED_BARS}
        WHERE price_change IS NOT NULL
          AND doc_id IN (SELECT doc_id FROM bar_docs WHERE market_change <> '0')
        GROUP BY ALL),
    trades AS (
        SELECT now.symbol, now.trade_date, stake, later.level / now.level - 1 AS gain
        FROM levels now JOIN stakes USING (symbol, bucket)
        JOIN levels later ON later.symbol = now.symbol AND later.trade_date = now.trade_date
                         AND later.bucket = now.bucket + INTERVAL 30 MINUTE
        WHERE now.level > 0 AND later.level > 0)
    SELECT *, sum(profit) OVER (PARTITION BY symbol ORDER BY trade_date) AS cumulative_profit
    FROM (SELECT symbol, trade_date, count(*) AS n_trades, sum(abs(stake)) AS staked,
                 sum(stake * gain) AS profit, sum(abs(stake) * gain) AS long_profit
          FROM trades GROUP BY ALL)"""
