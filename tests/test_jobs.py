"""Test batch job output, recovery from interruptions, and idempotency."""

import json
from collections import Counter
from datetime import UTC, date, datetime
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    create_df,
    to_sorted_rows,
    run_sql,
)
from tickertone import schemas
from tickertone.jobs import maintenance, price_loading
from tickertone.jobs.hashtag_series import merge_documents, read_totals
from tickertone.jobs.post_loading import backfill_posts, read_post_table
from tickertone.operators.hashtags import totals_to_means
from tickertone.plans import (
    feed_sql,
    hashtags_sql,
    posts_sql,
    prices_sql,
    upkeep,
    upkeep_sql,
)
from tickertone.plans.streams_sql import POST_INGEST_STREAM, STREAM_PRICE_BUCKETS
from tickertone.sources import charts
from tickertone.sources.documents import read_posts, read_price_series
from tickertone.sources.feed import select_statuses, parse_feed_lines
from tickertone.sources.layout import write_bar_layout


def test_rerun_completes_partial_copy(data, tmp_path):
    docs = data.table("post_docs")
    maintenance.copy_table(docs.filter("hashtags <> ''"), str(tmp_path))
    table = maintenance.copy_table(docs, str(tmp_path))
    assert_results_equal(table.read(), docs)
    assert data.spark.read.parquet(str(tmp_path)).count() == docs.count()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (maintenance.migrate_sentiment, upkeep_sql.SENTIMENT_MIGRATION),
        (maintenance.back_up_sentiment, upkeep_sql.SENTIMENT_BACKUP),
    ],
    ids=["migration", "backup"],
)
def test_conversions_are_restartable_and_idempotent(
    data, tmp_path, despite_stops, job, sql
):
    docs = data.table("post_docs")
    despite_stops(lambda: job(docs, str(tmp_path)))
    written = data.spark.read.parquet(str(tmp_path))
    assert_results_equal(job(docs, str(tmp_path)), run_sql(sql, data.folder))
    assert_results_equal(written.select(*docs.columns), run_sql(sql, data.folder))


def test_rescoring_preserves_other_columns_and_is_idempotent(data, tmp_path):
    docs = data.table("post_docs")
    lexicon = data.lexicon()
    first_run = maintenance.rescore_posts(docs, lexicon, str(tmp_path)).toArrow()
    assert_results_equal(
        first_run.drop_columns(["sentiment", "is_rescored"]), docs.drop("sentiment")
    )
    assert_results_equal(
        maintenance.rescore_posts(docs, lexicon, str(tmp_path)), first_run
    )


def test_price_ingest_rerun_adds_only_new_fetches(data, tmp_path, despite_stops):
    payloads = data.table("chart_payloads")
    paths = (f"{tmp_path}/bars", f"{tmp_path}/rejects")
    price_loading.ingest_prices(payloads.filter("symbol <> 'QV'"), *paths)
    bars = despite_stops(lambda: price_loading.ingest_prices(payloads, *paths))
    assert_results_equal(
        bars.drop("fetched_at"), run_sql(prices_sql.PRICE_INGEST, data.folder)
    )
    rejects = data.spark.read.parquet(paths[1]).drop("day")
    assert_results_equal(
        rejects.drop("content"), run_sql(prices_sql.CHART_REJECTS, data.folder)
    )
    assert rejects.filter("content IS NULL AND reason <> 'fetch failed'").isEmpty()


def test_price_upsert_rewrites_only_fetched_dates(data, tmp_path, despite_stops):
    def seed_and_upsert():
        price_loading.seed_prices(data.bars(), f"{tmp_path}/prices")
        payloads = data.table("chart_payloads")
        return price_loading.upsert_prices(
            payloads, f"{tmp_path}/prices", f"{tmp_path}/rejects"
        )

    merged = despite_stops(seed_and_upsert).select(
        "symbol", "bar_time", "price_change", "action"
    )
    assert_results_equal(merged, run_sql(prices_sql.PRICE_UPSERT, data.folder))
    assert len(list(tmp_path.rglob("trade_date=2023-10-12"))) == 1


def test_price_upsert_ignores_late_arriving_stale_fetch(spark, tmp_path):
    for fetch_id, day, change in [(1, 30, 2.0), (2, 29, 1.0)]:
        entry = {"date": "20231128", "minute": "10:00", "marketChangeOverTime": change}
        payload = (
            fetch_id,
            "QV",
            datetime(2023, 11, day, tzinfo=UTC),
            json.dumps([entry]),
        )
        payloads = create_df(spark, schemas.CHART_PAYLOAD, [payload])
        merged = price_loading.upsert_prices(
            payloads, f"{tmp_path}/prices", f"{tmp_path}/rejects"
        )
    assert_rows_equal(merged.select("price_change", "action"), [(2.0, "inserted")])


def test_copied_posts_and_upserted_prices_are_valid_analysis_inputs(data, tmp_path):
    maintenance.copy_table(data.table("post_docs"), f"{tmp_path}/posts")
    assert_results_equal(
        read_posts(data.spark, f"{tmp_path}/posts", "table"), data.posts()
    )
    price_loading.upsert_prices(
        data.table("chart_payloads"), f"{tmp_path}/a", f"{tmp_path}/b"
    )
    series = read_price_series(data.spark, f"{tmp_path}/a", "table")
    assert_results_equal(series, run_sql(STREAM_PRICE_BUCKETS, data.folder))


def test_backfill_rerun_adds_only_new_files(data, tmp_path, despite_stops):
    lines = data.table("feed_lines")
    enrichment = data.enrichment()
    paths = [str(tmp_path / name) for name in ("landed", "posts", "quarantine")]
    lines.filter("line_id >= 100").select("raw_line").write.text(f"{paths[0]}/first")
    backfill_posts(data.spark, *paths, enrichment)
    lines.filter("line_id < 100").select("raw_line").write.text(f"{paths[0]}/second")
    despite_stops(lambda: backfill_posts(data.spark, *paths, enrichment))

    expected = enrichment.apply(select_statuses(parse_feed_lines(lines)))
    assert_results_equal(read_post_table(data.spark, paths[1]), expected)
    assert_results_equal(
        data.spark.read.parquet(paths[2]).drop("file_name"),
        run_sql(feed_sql.FEED_LINE_REJECTS, data.folder).drop_columns("file_name"),
    )


def test_optional_status_fields_with_wrong_types_become_null(data):
    statuses = select_statuses(parse_feed_lines(data.table("feed_lines")))
    mistyped_user, mistyped_place = (
        statuses.filter("line_id IN (9, 10)").sort("line_id").collect()
    )
    assert (
        mistyped_user.post_id == 2**62 + 1 and mistyped_user.text == "Good fund 😀 #Öl"
    )
    assert set(mistyped_user.profile) == set(mistyped_user.geo) == {None}
    assert tuple(mistyped_place.geo) == (1.0, None)


def test_merge_documents_is_idempotent(data, tmp_path, despite_stops):
    posts, series_path = data.posts(), str(tmp_path)
    merge_documents(posts.filter("user_id <> 7"), series_path)
    despite_stops(lambda: merge_documents(posts.filter("user_id = 7"), series_path))
    merge_documents(posts.filter("user_id = 7 OR doc_id % 50 = 0"), series_path)
    expected = run_sql(hashtags_sql.HASHTAG_SENTIMENT, data.folder)
    assert_results_equal(
        totals_to_means(read_totals(data.spark, series_path)), expected
    )


def test_ingested_rows_export_as_documents_without_id_field(spark, folder):
    exported = upkeep.ingest_document_export(spark, folder).toArrow()
    sql = f"""
        SELECT 'posts' AS collection, post_id::VARCHAR AS record_id,
               strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%g+0000') AS date_text, sentiment AS value
        FROM ({POST_INGEST_STREAM})
        UNION ALL
        SELECT 'bars', bar_id, strftime(trade_date, '%Y%m%d'), price_change
        FROM ({prices_sql.PRICE_INGEST})"""
    assert_results_equal(exported.drop_columns("document"), run_sql(sql, folder))
    documents = list(map(json.loads, exported["document"].to_pylist()))
    bars = [doc for doc in documents if "hour" in doc]
    assert not any("_id" in doc for doc in documents)
    assert {(len(bar), len(bar["hour"]), len(bar["minute"])) for bar in bars} == {
        (6, 2, 2)
    }
    changes = {bar["marketChangeOverTime"] for bar in bars}
    assert "null" in changes and {c for c in changes if not isinstance(c, str)} == {0}


def test_document_round_trip_preserves_posts(spark, folder):
    imported = upkeep.post_document_round_trip(spark, folder).toArrow()
    expected = run_sql(posts_sql.POST_TABLE_SCAN, folder)
    assert_results_equal(
        imported.drop_columns("document"), expected.drop_columns("bad_fields")
    )
    documents = {
        doc["_id"]: doc for doc in map(json.loads, imported["document"].to_pylist())
    }
    assert documents[1]["StatusCreatedAt"] == "2023-10-12T14:15:00.000+0000"
    assert (documents[1]["Sentiment"], documents[1]["GeoLatitude"]) == ("1.0", "")
    assert -0.5 in {doc["GeoLatitude"] for doc in documents.values()}


def test_post_layout_assigns_each_post_id_to_one_shard(spark, folder):
    sharded_posts = upkeep.post_table_layout(spark, folder).toArrow()
    sql = f"""
        SELECT doc_id, post_id, ingested_at::DATE AS ingest_date
        FROM ({posts_sql.POST_TABLE_SCAN})"""
    assert_results_equal(sharded_posts.drop_columns("shard"), run_sql(sql, folder))
    shard_assignments = set(to_sorted_rows(sharded_posts.select(["post_id", "shard"])))
    assert len(shard_assignments) == len(dict(shard_assignments))
    shard_sizes = Counter(shard for _, shard in shard_assignments)
    assert all(
        0.15 < shard_sizes[shard] / len(shard_assignments) < 0.35 for shard in range(4)
    )


def test_bar_layout_assigns_each_bar_id_to_one_shard(spark, market_folder):
    sharded_bars = upkeep.bar_table_layout(spark, market_folder).toArrow()
    sql = """
        SELECT doc_id, bar_id, symbol, try_strptime(trade_date, '%Y%m%d')::DATE AS trade_date
        FROM bar_docs"""
    assert_results_equal(
        sharded_bars.drop_columns("shard"), run_sql(sql, market_folder)
    )
    shard_assignments = set(to_sorted_rows(sharded_bars.select(["bar_id", "shard"])))
    assert len(shard_assignments) == len(dict(shard_assignments))


def test_bar_layout_is_sorted_and_pruned_by_date(data, tmp_path):
    docs = data.table("bar_docs").filter(
        "trade_date < '20231005' OR trade_date > '20231130'"
    )
    table = write_bar_layout(docs, f"{tmp_path}/bars")
    restored = table.withColumn("trade_date", table.trade_date_text).select(
        *docs.columns
    )
    assert_results_equal(restored, docs)
    for file in tmp_path.glob("bars/*/*/*.parquet"):
        bar_times = pq.ParquetFile(file).read(["bar_hour", "bar_minute"])
        assert bar_times == bar_times.sort_by(
            [("bar_hour", "ascending"), ("bar_minute", "ascending")]
        )
        if "2023-10-03" not in str(file):
            # Deliberately corrupt this file: a query for another date must prune its partition.
            file.write_bytes(b"not Parquet")
    one_day = table.filter("trade_date = '2023-10-03'")
    assert one_day.count() == docs.filter("trade_date = '20231003'").count() > 0


def test_read_charts_returns_raw_payloads_and_records_failures(spark, tmp_path):
    day = date(2023, 11, 28)
    url_template = tmp_path.as_uri() + "/{symbol}-{date:%Y%m%d}.json"
    (tmp_path / "KRZ.B-20231128.json").write_text('[{"cut')
    (tmp_path / "A%2FB-20231128.json").write_text("")
    symbols = create_df(
        spark, {"symbol": "string"}, [("KRZ.B",), ("KRZ.B",), ("A/B",), ("QV",)]
    )
    requests = charts.build_chart_requests(
        symbols, create_df(spark, {"fetch_date": "date"}, [(day,)])
    )
    assert_rows_equal(
        charts.read_charts(requests, url_template, tasks=2),
        [
            ("KRZ.B", day, '[{"cut', None),
            ("A/B", day, "", None),
            ("QV", day, None, "not_found"),
        ],
    )


@pytest.mark.parametrize(
    ("answers", "outcome"),
    [
        ([503, TimeoutError(), b"[]"], ("[]", None)),
        ([429, 429, 429], (None, "http_429")),
        ([403], (None, "http_403")),
        ([404], (None, "not_found")),
    ],
)
def test_fetch_retries_only_transient_errors(monkeypatch, answers, outcome):
    pending_responses = list(answers)

    def fake_download(url: str) -> bytes:
        response = pending_responses.pop(0)
        if isinstance(response, bytes):
            return response
        raise (
            HTTPError(url, response, "", None, None)
            if isinstance(response, int)
            else response
        )

    monkeypatch.setattr(charts, "_download", fake_download)
    monkeypatch.setattr(charts, "RETRY_WAIT_SECONDS", (0, 0))
    assert charts.fetch("https://prices.example/QV") == outcome
    assert not pending_responses
