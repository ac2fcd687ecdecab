"""End-to-end analysis job that writes the time series, feature table, forecasts and reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tickertone.functions.sql import literal
from tickertone.jobs.forecasting import (
    ForecastConfig,
    build_feature_rows,
    forecast,
    build_price_samples,
    build_sentiment_samples,
)
from tickertone.operators.companies import Company, company_sentiment
from tickertone.operators.hashtags import hashtag_sentiment
from tickertone.operators.post_reports import sentiment_histogram
from tickertone.sources.tables import save_table
from tickertone.workspace import run_concurrently


def run_analysis(
    posts: DataFrame,
    price_series: DataFrame,
    companies: Sequence[Company],
    config: ForecastConfig,
    output: str,
) -> DataFrame:
    """Write seven tables under ``output`` and return each saved table's row count and time range.

    Later steps read the tables written by earlier ones. Each table is fully overwritten, so a
    rerun produces the same seven tables, even after an interrupted run.
    """
    tables: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        tables[name] = save_table(df, f"{output}/{name}")
        return tables[name]

    def forecast_with_sentiment() -> DataFrame:
        features = save(
            "feature_panel", build_feature_rows(company_series, series, config)
        )
        return save(
            "sentiment_forecast",
            forecast(build_sentiment_samples(features, series, config), config),
        )

    sentiment = company_sentiment(posts, companies, config.bucket_minutes)
    series, company_series = run_concurrently(
        posts.sparkSession,
        lambda: save("price_buckets", price_series),
        lambda: save("company_sentiment", sentiment),
    )
    run_concurrently(
        posts.sparkSession,
        forecast_with_sentiment,
        lambda: save(
            "price_forecast", forecast(build_price_samples(series, config), config)
        ),
        lambda: save("sentiment_histogram", sentiment_histogram(posts)),
        lambda: save(
            "hashtag_sentiment", hashtag_sentiment(posts, config.bucket_minutes)
        ),
    )
    return reduce(
        DataFrame.unionByName,
        (_summarize_table(name, tables[name]) for name in sorted(tables)),
    )


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    bucket_expr = "bucket" if "bucket" in df.columns else "timestamp(NULL)"
    return df.selectExpr(
        f"{literal(name)} AS output",
        "count(*) AS n_rows",
        f"min({bucket_expr}) AS first_bucket",
        f"max({bucket_expr}) AS last_bucket",
    )
