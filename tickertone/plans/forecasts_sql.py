"""DuckDB reference SQL for the forecast queries, excluding model output."""

from tickertone.plans.common_sql import TIMED_POSTS, company_posts
from tickertone.plans.panels_sql import ALL_SYMBOL_SAMPLES
from tickertone.plans.prices_sql import PRICE_INGEST, TIMED_BARS
from tickertone.plans.streams_sql import POST_INGEST_STREAM

FORECAST_BASELINES = f"""
    WITH samples AS MATERIALIZED ({ALL_SYMBOL_SAMPLES}),
    means AS (SELECT symbol, avg(label) AS mean FROM samples WHERE split = 'train' GROUP BY symbol),
    guesses AS (
        SELECT symbol, label, unnest(['zero', 'latest', 'train_mean']) AS baseline,
               label - unnest([0, x11, mean]) AS miss
        FROM samples JOIN means USING (symbol) WHERE split = 'test')
    SELECT symbol, baseline, count(*) AS n_test, avg(abs(label)) AS mean_abs_target,
           avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse
    FROM guesses GROUP BY ALL"""

_COMPANIES = ("Orlune", "Tavrex", "Quvio")

_FILLED_SENTIMENTS = ", ".join(f"""coalesce(max(mood) FILTER (company = '{name}'),
                 (SELECT avg(mood) FROM moods m WHERE company = '{name}' AND m.width = p.width))
        AS {name.lower()}_sentiment""" for name in _COMPANIES)

# Feature rows and train/test splits for the combined archive and feed data.
GROWN_FEATURES = f"""
    WITH posts AS (
        SELECT created_at, hashtags, sentiment FROM {TIMED_POSTS}
        UNION ALL SELECT created_at, hashtags, sentiment FROM ({POST_INGEST_STREAM})),
    bars AS (
        SELECT symbol, bar_time, price_change FROM {TIMED_BARS}
        UNION ALL SELECT symbol, bar_time, price_change FROM ({PRICE_INGEST})),
    widths AS (SELECT unnest([30, 60]) AS width),
    moods AS MATERIALIZED (
        SELECT width, time_bucket(to_minutes(width), created_at) AS bucket, company,
               avg(sentiment) AS mood
        FROM {company_posts("posts")}, widths WHERE company IN {_COMPANIES} GROUP BY ALL),
    prices AS (
        SELECT width, time_bucket(to_minutes(width), bar_time) AS bucket,
               sum(price_change) FILTER (symbol = 'QV') AS target_change,
               count(DISTINCT symbol) FILTER (price_change IS NOT NULL) AS n_prices
        FROM bars, widths GROUP BY ALL HAVING count(price_change) FILTER (symbol = 'WXB') > 0),
    features AS (
        SELECT p.width AS width_minutes, bucket, {_FILLED_SENTIMENTS},
               (3 - count(mood))::INT AS n_imputed, target_change, n_prices,
               row_number() OVER (PARTITION BY p.width ORDER BY bucket) > 360 // p.width
                   AND target_change IS NOT NULL AS is_sample
        FROM prices p LEFT JOIN moods USING (width, bucket)
        GROUP BY p.width, bucket, target_change, n_prices)
    SELECT * EXCLUDE (is_sample),
           CASE WHEN is_sample
                THEN if(row_number() OVER (own ORDER BY bucket)
                        <= round_even(0.9 * count(*) OVER own, 0), 'train', 'test') END AS split
    FROM features WINDOW own AS (PARTITION BY width_minutes, is_sample)"""
