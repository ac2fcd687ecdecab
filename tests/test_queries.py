"""Test every built-in query that can be expressed in SQL against its reference SQL."""

import pytest

from tests.comparing import assert_results_equal, run_sql
from tickertone.plans import (
    companies,
    companies_sql,
    feed,
    feed_sql,
    forecasts,
    forecasts_sql,
    hashtags,
    hashtags_sql,
    panels,
    panels_sql,
    posts,
    posts_sql,
    prices,
    prices_sql,
    sentences,
    sentences_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)

REFERENCE_SQL = {
    feed.keyword_yield: feed_sql.KEYWORD_YIELD,
    feed.spam_rules: feed_sql.SPAM_RULES,
    feed.plain_words: feed_sql.PLAIN_WORDS,
    feed.feed_line_audit: feed_sql.FEED_LINE_AUDIT,
    feed.feed_line_rejects: feed_sql.FEED_LINE_REJECTS,
    sentences.sentence_classes: sentences_sql.SENTENCE_CLASSES,
    sentences.post_sentiment_scores: sentences_sql.POST_SENTIMENT_SCORES,
    sentences.lexicon_confusion: sentences_sql.LEXICON_CONFUSION,
    posts.post_table_scan: posts_sql.POST_TABLE_SCAN,
    posts.watchlist_posts: posts_sql.WATCHLIST_POSTS,
    posts.sentiment_histogram: posts_sql.SENTIMENT_HISTOGRAM,
    posts.geo_sentiment: posts_sql.GEO_SENTIMENT,
    posts.author_profiles: posts_sql.AUTHOR_PROFILES,
    posts.author_influence: posts_sql.AUTHOR_INFLUENCE,
    posts.ingest_lag_report: posts_sql.INGEST_LAG_REPORT,
    posts.replica_drift: posts_sql.REPLICA_DRIFT,
    posts.post_search: posts_sql.POST_SEARCH,
    hashtags.hashtag_sentiment: hashtags_sql.HASHTAG_SENTIMENT,
    hashtags.rolling_hashtag_sentiment: hashtags_sql.ROLLING_HASHTAG_SENTIMENT,
    hashtags.trending_hashtags: hashtags_sql.TRENDING_HASHTAGS,
    hashtags.top_hashtags: hashtags_sql.TOP_HASHTAGS,
    hashtags.approx_frequent_hashtags: hashtags_sql.APPROX_FREQUENT_HASHTAGS,
    hashtags.hashtag_pairs: hashtags_sql.HASHTAG_PAIRS,
    hashtags.hashtag_topics: hashtags_sql.HASHTAG_TOPICS,
    hashtags.company_tag_expansion: hashtags_sql.COMPANY_TAG_EXPANSION,
    hashtags.late_post_merge: hashtags_sql.LATE_POST_MERGE,
    companies.company_sentiment: companies_sql.COMPANY_SENTIMENT,
    companies.weighted_company_sentiment: companies_sql.WEIGHTED_COMPANY_SENTIMENT,
    companies.spam_effect: companies_sql.SPAM_EFFECT,
    companies.sentiment_gap_fill: companies_sql.SENTIMENT_GAP_FILL,
    companies.cashtag_sentiment_prices: companies_sql.CASHTAG_SENTIMENT_PRICES,
    companies.post_price_reaction: companies_sql.POST_PRICE_REACTION,
    companies.sentiment_price_lags: companies_sql.SENTIMENT_PRICE_LAGS,
    companies.overnight_sentiment: companies_sql.OVERNIGHT_SENTIMENT,
    companies.sentiment_trading_backtest: companies_sql.SENTIMENT_TRADING_BACKTEST,
    prices.price_ingest: prices_sql.PRICE_INGEST,
    prices.price_upsert: prices_sql.PRICE_UPSERT,
    prices.chart_load_audit: prices_sql.CHART_LOAD_AUDIT,
    prices.chart_rejects: prices_sql.CHART_REJECTS,
    prices.bar_table_scan: prices_sql.BAR_TABLE_SCAN,
    prices.price_buckets: prices_sql.PRICE_BUCKETS,
    prices.daily_price_summary: prices_sql.DAILY_PRICE_SUMMARY,
    prices.bar_quality_report: prices_sql.BAR_QUALITY_REPORT,
    panels.price_panel: panels_sql.PRICE_PANEL,
    panels.panel_coverage: panels_sql.PANEL_COVERAGE,
    panels.feature_panel: panels_sql.FEATURE_PANEL,
    panels.feature_panel_train_means: panels_sql.FEATURE_PANEL_TRAIN_MEANS,
    panels.price_samples: panels_sql.PRICE_SAMPLES,
    panels.sentiment_samples: panels_sql.SENTIMENT_SAMPLES,
    panels.all_symbol_samples: panels_sql.ALL_SYMBOL_SAMPLES,
    forecasts.forecast_baselines: forecasts_sql.FORECAST_BASELINES,
    upkeep.post_table_copy: upkeep_sql.POST_TABLE_COPY,
    upkeep.sentiment_migration: upkeep_sql.SENTIMENT_MIGRATION,
    upkeep.sentiment_backup: upkeep_sql.SENTIMENT_BACKUP,
    upkeep.post_rescore: upkeep_sql.POST_RESCORE,
    upkeep.post_dedup: upkeep_sql.POST_DEDUP,
    upkeep.post_id_lookup: upkeep_sql.POST_ID_LOOKUP,
    streams.post_ingest_stream: streams_sql.POST_INGEST_STREAM,
    streams.stream_post_dedup: streams_sql.STREAM_POST_DEDUP,
    streams.stream_author_bursts: streams_sql.STREAM_AUTHOR_BURSTS,
    streams.stream_hashtag_sentiment: streams_sql.STREAM_HASHTAG_SENTIMENT,
    streams.stream_popular_hashtags: streams_sql.STREAM_POPULAR_HASHTAGS,
    streams.stream_price_buckets: streams_sql.STREAM_PRICE_BUCKETS,
    streams.stream_sentiment_price_join: streams_sql.STREAM_SENTIMENT_PRICE_JOIN,
    streams.post_replication: streams_sql.POST_REPLICATION,
    streams.stream_replica_hashtag_sentiment: streams_sql.STREAM_REPLICA_HASHTAG_SENTIMENT,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    expected = run_sql(REFERENCE_SQL[query], folder)
    assert expected.num_rows > 0
    assert_results_equal(query(spark, folder), expected)


def test_wide_panel_has_one_column_per_listed_symbol(data, tmp_path, monkeypatch):
    monkeypatch.setattr(panels, "new_folder", lambda *_: f"{tmp_path}/wide")
    long_panel = panels.price_panel(data.spark, data.folder)
    wide_panel = data.spark.read.parquet(f"{tmp_path}/wide")
    assert wide_panel.columns == ["bucket", *data.symbols()]
    expected = long_panel.filter("symbol = 'QV'").selectExpr(
        "bucket", "price_change AS QV"
    )
    assert_results_equal(wide_panel.select("bucket", "QV"), expected)


def test_feature_table_joins_all_symbols_with_sentiment(data, tmp_path, monkeypatch):
    monkeypatch.setattr(panels, "new_folder", lambda *_: str(tmp_path))
    panels.feature_panel(data.spark, data.folder)
    sql = f"""
        SELECT * EXCLUDE (n_bars)
        FROM ({panels_sql.FEATURE_PANEL}) JOIN ({prices_sql.PRICE_BUCKETS}) USING (bucket)"""
    assert_results_equal(
        data.spark.read.parquet(str(tmp_path)), run_sql(sql, data.folder)
    )
