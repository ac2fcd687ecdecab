"""DuckDB reference SQL for the panel and sample queries."""

from tickertone.plans.companies_sql import COMPANY_SENTIMENT
from tickertone.plans.prices_sql import PRICE_BUCKETS

_SERIES_CTES = f"""
    series AS MATERIALIZED ({PRICE_BUCKETS}),
    axis AS (
        SELECT bucket, (rank() OVER (ORDER BY bucket))::INT AS row_no FROM series GROUP BY bucket),
    symbols AS (
        SELECT symbol, (rank() OVER (ORDER BY symbol))::INT AS column_no
        FROM series GROUP BY symbol)"""

_ANCHOR_AXIS = """(
    SELECT bucket, rank() OVER (ORDER BY bucket) AS row_no
    FROM series WHERE symbol = 'WXB' AND price_change IS NOT NULL)"""

_SPLIT_EXPR = """
    if(row_number() OVER (PARTITION BY symbol ORDER BY bucket)
       <= round_even(0.9 * count(*) OVER (PARTITION BY symbol), 0), 'train', 'test')"""


def _cells(time_axis: str) -> str:
    grid = f"SELECT *, unnest((SELECT list(symbol) FROM symbols)) AS symbol FROM {time_axis}"
    return f"""(
        SELECT bucket, symbol, row_no, column_no, price_change
        FROM ({grid}) JOIN symbols USING (symbol) LEFT JOIN series USING (symbol, bucket))"""


def _labels(time_axis: str) -> str:
    return f"""(
        SELECT bucket, row_no, price_change AS label, {_SPLIT_EXPR} AS split
        FROM series JOIN {time_axis} USING (bucket)
        WHERE symbol = 'QV' AND price_change IS NOT NULL AND row_no > 12)"""


def _feature_rows(imputation_filter: str) -> str:
    companies = ("Orlune", "Tavrex", "Quvio")
    sentiment_exprs = {
        name: f"(SELECT mean_sentiment FROM moods WHERE company = '{name}' AND bucket = p.bucket)"
        for name in companies
    }
    imputed_exprs = (f"""coalesce({sentiment_exprs[name]},
                     (SELECT avg(mean_sentiment) FROM moods
                      WHERE company = '{name}' AND {imputation_filter}))
            AS {name.lower()}_sentiment""" for name in companies)
    return f"""
        SELECT bucket, {", ".join(imputed_exprs)},
               (3 - list_count([{", ".join(sentiment_exprs.values())}]))::INT AS n_imputed,
               target_change, anchor_change, n_prices
        FROM (SELECT bucket, max(price_change) FILTER (symbol = 'QV') AS target_change,
                     max(price_change) FILTER (symbol = 'WXB') AS anchor_change,
                     count(price_change) AS n_prices
              FROM series GROUP BY bucket) p
        WHERE anchor_change IS NOT NULL"""


_SERIES_AND_SENTIMENT_CTES = (
    f"{_SERIES_CTES}, moods AS MATERIALIZED ({COMPANY_SENTIMENT})"
)

PRICE_PANEL = f"WITH {_SERIES_CTES} SELECT * FROM {_cells('axis')}"

PANEL_COVERAGE = f"""
    WITH {_SERIES_CTES},
    cells AS (
        SELECT symbol, row_no, price_change,
               count(price_change) OVER (PARTITION BY symbol ORDER BY row_no) AS run
        FROM (SELECT symbol, unnest((SELECT list(bucket) FROM axis)) AS bucket
              FROM (SELECT symbol FROM symbols UNION SELECT symbol FROM tickers))
        JOIN axis USING (bucket) LEFT JOIN series USING (symbol, bucket)),
    runs AS (
        SELECT symbol, count(price_change) AS present, count(*) - count(price_change) AS missing
        FROM cells GROUP BY symbol, run
        UNION ALL SELECT symbol, 0, 0 FROM tickers)
    SELECT symbol, symbol IN (SELECT symbol FROM tickers) AS is_listed,
           sum(present)::BIGINT n_present, sum(missing)::BIGINT n_missing, max(missing) longest_gap
    FROM runs GROUP BY symbol"""

FEATURE_PANEL = f"WITH {_SERIES_AND_SENTIMENT_CTES} {_feature_rows('true')}"

FEATURE_PANEL_TRAIN_MEANS = f"""
    WITH {_SERIES_AND_SENTIMENT_CTES},
    cut AS (SELECT max(bucket) FROM {_labels(_ANCHOR_AXIS)} WHERE split = 'train')
    {_feature_rows("bucket <= (SELECT * FROM cut)")}"""

PRICE_SAMPLES = f"""
    WITH {_SERIES_CTES}
    SELECT s.bucket, (c.row_no - s.row_no + 13)::INT AS step, symbol AS feature,
           coalesce(price_change, 0) AS value, label, split
    FROM {_labels("axis")} s JOIN {_cells("axis")} c
      ON c.row_no BETWEEN s.row_no - 12 AND s.row_no - 2"""

SENTIMENT_SAMPLES = f"""
    WITH {_SERIES_AND_SENTIMENT_CTES},
    cells AS (
        SELECT row_no, column_no + 3 AS feature_no, symbol AS feature, price_change AS value
        FROM {_cells(_ANCHOR_AXIS)}
        UNION ALL
        SELECT row_no, unnest([1, 2, 3]),
               unnest(['orlune_sentiment', 'tavrex_sentiment', 'quvio_sentiment']),
               unnest([orlune_sentiment, tavrex_sentiment, quvio_sentiment])
        FROM ({_feature_rows("true")}) JOIN {_ANCHOR_AXIS} USING (bucket))
    SELECT s.bucket, (c.row_no - s.row_no + 13)::INT AS step, feature_no, feature,
           coalesce(value, 0) AS value, label, split
    FROM {_labels(_ANCHOR_AXIS)} s JOIN cells c
      ON c.row_no BETWEEN s.row_no - 12 AND s.row_no - 2"""

_LAGS = ", ".join(
    f"lag(price_change, {13 - step}) OVER own AS x{step}" for step in range(1, 12)
)

ALL_SYMBOL_SAMPLES = f"""
    SELECT *, {_SPLIT_EXPR} AS split
    FROM (SELECT symbol, bucket, {_LAGS}, price_change AS label
          FROM ({PRICE_BUCKETS}) WHERE price_change IS NOT NULL
          WINDOW own AS (PARTITION BY symbol ORDER BY bucket) QUALIFY row_number() OVER own > 12)"""
