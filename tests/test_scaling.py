"""Test physical plan constraints and the storage of intermediate results."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest

from tickertone import workspace
from tickertone.plans.catalog import all_queries
from tickertone.sources import dataset, settings
from tickertone.sources.dataset import Dataset

QUERIES = all_queries()

MAX_SHUFFLES = {
    "spam_rules": 0,
    "plain_words": 0,
    "post_sentiment_scores": 0,
    "sentence_classes": 0,
    "post_table_scan": 0,
    "watchlist_posts": 0,
    "chart_rejects": 0,
    "hashtag_sentiment": 1,
    "company_sentiment": 1,
    "sentiment_histogram": 1,
    "spam_effect": 1,
    "price_buckets": 1,
    "chart_load_audit": 1,
    "approx_change_quantiles": 1,
    "rolling_hashtag_sentiment": 2,
    "daily_price_summary": 2,
    "bar_quality_report": 2,
    "all_symbol_samples": 2,
    "forecast_baselines": 2,
    "author_profiles": 2,
    "replica_drift": 2,
    "top_hashtags": 3,
    "cashtag_sentiment_prices": 3,
}


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_plans_run_in_jvm_within_shuffle_limit(spark, folder, name):
    plan = get_query_plan(QUERIES[name](spark, folder))
    assert steps(plan, "Exchange") <= MAX_SHUFFLES[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_hashtag_sentiment_prunes_columns_and_parses_each_once(spark, folder):
    plan = get_query_plan(QUERIES["hashtag_sentiment"](spark, folder))
    assert (
        "ReadSchema: struct<created_at:string,hashtags:string,sentiment:string>" in plan
    )
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(hashtags,\)\)", plan)
    assert plan.count("RLIKE") == 2


def test_chart_payload_is_parsed_once(spark, folder):
    assert (
        get_query_plan(QUERIES["chart_rejects"](spark, folder)).count("from_json") == 1
    )


def test_company_symbol_filter_is_pushed_down(spark, folder):
    plan = get_query_plan(QUERIES["sentiment_price_lags"](spark, folder))
    assert re.search(r"PushedFilters: .*In\(symbol", plan)


@pytest.mark.parametrize("name", ["top_hashtags", "replica_drift"])
def test_rankings_apply_partial_limit_before_shuffle(spark, folder, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(QUERIES[name](spark, folder))
    )


def test_single_partition_table_is_repartitioned_only_when_large(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(dataset, "SMALL_TABLE_BYTES", 1 << 20)

    def is_repartitioned(scale_factor: str) -> bool:
        df = Dataset(spark, str(data_root / scale_factor)).table(
            "statuses", spread=True
        )
        return steps(get_query_plan(df), "Exchange") == 1

    assert not is_repartitioned("sf0.001")
    assert is_repartitioned("sf0.1") == (spark.sparkContext.defaultParallelism > 1)


def test_only_small_tables_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1000)
    small_df, large_df = (
        spark.range(5).selectExpr(f"repeat('x', {n}) AS text") for n in (10, 1000)
    )
    assert workspace.broadcast_if_small(small_df) is not small_df
    assert workspace.broadcast_if_small(large_df) is large_df


def test_repeated_self_joins_keep_size_estimate_small(spark):
    df = spark.range(10)
    for _ in range(3):
        df = workspace.write_intermediate(df.join(df, "id"))
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", stdout.getvalue())


def test_oversized_settings_list_is_rejected(data, monkeypatch):
    monkeypatch.setattr(settings, "MAX_ENTRIES", 10)
    with pytest.raises(ValueError, match="settings list"):
        data.lexicon()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
