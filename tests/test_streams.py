"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import logging
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal, assert_results_equal, create_df, run_sql
from tests.landing import START, make_status
from tickertone import schemas
from tickertone.jobs.post_loading import POST_TABLE, read_post_table
from tickertone.plans import streams_sql
from tickertone.sources.readers import read_parquet
from tickertone.sources.tables import Table, save_table
from tickertone.streaming import bursts, hashtags, posts, prices, replication
from tickertone.streaming.batches import BatchQuarantine
from tickertone.streaming.live_jobs import LIVE_JOBS

STREAM_CASES = {
    "post_ingest": (["statuses"], streams_sql.POST_INGEST_STREAM),
    "post_dedup": (["statuses"], streams_sql.STREAM_POST_DEDUP),
    "author_bursts": (["statuses"], streams_sql.STREAM_AUTHOR_BURSTS),
    "hashtag_sentiment": (["statuses"], streams_sql.STREAM_HASHTAG_SENTIMENT),
    "popular_hashtags": (["statuses"], streams_sql.STREAM_POPULAR_HASHTAGS),
    "price_buckets": (["chart_payloads"], streams_sql.STREAM_PRICE_BUCKETS),
    "sentiment_price_join": (
        ["statuses", "chart_payloads"],
        streams_sql.STREAM_SENTIMENT_PRICE_JOIN,
    ),
    "post_replication": (["post_oplog"], streams_sql.POST_REPLICATION),
    "replica_hashtag_sentiment": (
        ["post_oplog"],
        streams_sql.STREAM_REPLICA_HASHTAG_SENTIMENT,
    ),
}


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    spark, landing, despite_stops, name
):
    job, (feeds, sql) = LIVE_JOBS[name], STREAM_CASES[name]
    for feed in feeds:
        landing.land_random_half(feed, 0)
    inputs = job.inputs(landing)
    landing.run(job.run, *inputs)
    for feed in feeds:
        landing.land_random_half(feed, 1)
    despite_stops(lambda: landing.run(job.run, *inputs))
    assert_results_equal(job.read(spark, landing.output), run_sql(sql, landing.folder))


def test_stale_update_does_not_restore_deleted_row(spark, landing):
    job = LIVE_JOBS["post_replication"]
    for log_pos, op in [(9, "d"), (3, "u")]:
        landing.land(
            "post_oplog", [{"log_pos": log_pos, "shard": "a", "op": op, "doc_id": 1}]
        )
        landing.run(job.run, *job.inputs(landing))
    assert_rows_equal(
        job.read(spark, landing.output).filter("doc_id < 3").select("doc_id"),
        [(0,), (2,)],
    )


def test_running_count_survives_restarts(spark, landing, despite_stops):
    def run_job() -> None:
        landing.run(posts.run_running_count, landing.stream("statuses"), ["fund"])

    assert_rows_equal(posts.read_running_count(spark, landing.output), [(0, 0)])
    landing.land(
        "statuses", [make_status(1, 0), make_status(1, 0), make_status(2, 0, "other")]
    )
    landing.land("statuses", [])
    run_job()
    landing.land("statuses", [make_status(3, 0), make_status(4, 0)])
    despite_stops(run_job)
    assert_rows_equal(posts.read_running_count(spark, landing.output), [(5, 4)])


def test_ingest_skips_empty_batches_and_replays_failed_ones(
    spark, landing, monkeypatch, caplog
):
    quarantine_path = str(landing.root / "quarantine")

    def ingest(*statuses: dict) -> None:
        landing.land("statuses", list(statuses))
        inputs = landing.stream("statuses"), landing.enrichment()
        landing.run(posts.run_post_ingest, *inputs, quarantine=quarantine_path)

    def simulate_outage(*_):
        raise OSError("staged outage")

    ingest(make_status(1, 0, "nothing tracked"))
    assert not any(path.is_file() for path in Path(landing.output).rglob("*"))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "append_and_count", simulate_outage)
        ingest(make_status(2, 0), make_status(2, 0))
    with caplog.at_level(logging.INFO, "tickertone"):
        ingest(make_status(3, 0))
    assert "1 posts stored after batch 2" in caplog.text

    quarantine = BatchQuarantine(
        quarantine_path, Table(spark, landing.output, POST_TABLE)
    )
    assert_rows_equal(
        quarantine.held.read().select("batch_id", "error"),
        [(1, "OSError('staged outage')")] * 2,
    )
    quarantine.replay()
    quarantine.replay()
    assert_rows_equal(
        read_post_table(spark, landing.output).select("post_id"), [(2,), (2,), (3,)]
    )


def test_closed_bucket_is_emitted_once_and_ignores_late_posts(spark, landing):
    batches = [
        [make_status(1, 0), make_status(2, 80), make_status(3, 9000, late_by=-9000)],
        [make_status(4, 10, "bad fund #a", late_by=75), make_status(5, 95)],
        [make_status(6, 20, late_by=80), make_status(7, 100)],
    ]
    for batch in batches:
        landing.land("statuses", batch)
        landing.run(
            hashtags.run_closed_buckets, *LIVE_JOBS["closed_buckets"].inputs(landing)
        )
    assert_rows_equal(
        hashtags.read_closed_buckets(spark, landing.output), [("#a", START, 2.0, 2, 1)]
    )


def test_late_post_merges_adjacent_bursts(spark, landing):
    for minutes in ([0, 5, 25, 30], [15, 5]):
        landing.land("statuses", [make_status(minute, minute) for minute in minutes])
        landing.run(bursts.run_author_bursts, landing.stream("statuses"))
    bursts_df = bursts.read_author_bursts(spark, landing.output, min_posts=1)
    assert_rows_equal(bursts_df, [(1, START, START + timedelta(minutes=30), 5)])


def test_bucket_update_recomputes_dependent_forecasts(spark, landing):
    def make_chart_payload(fetch_id: int, changes_by_hour: dict[int, str]) -> dict:
        entries = ",".join(
            f'{{"date":"20231128","minute":"{10 + hour}:00","marketChangeOverTime":{change}}}'
            for hour, change in changes_by_hour.items()
        )
        payload = f"[{entries}]"
        return {
            "fetch_id": fetch_id,
            "symbol": "QV",
            "fetched_at": START,
            "payload": payload,
        }

    def ingest_and_forecast(chart_payload: dict):
        landing.land("chart_payloads", [chart_payload])
        landing.run(
            prices.run_forecast_scoring, landing.stream("chart_payloads"), models_path
        )
        return prices.read_live_forecasts(spark, landing.output)

    def timestamp_at_hour(hour: int) -> datetime:
        return START + timedelta(hours=hour)

    models_path = str(landing.root / "models")
    schema = {"symbol": "string", "intercept": "double", "weights": "array<double>"}
    save_table(
        create_df(spark, schema, [("QV", 0.5, [100.0, *[0.0] * 9, 1.0])]), models_path
    )
    initial_df = ingest_and_forecast(
        make_chart_payload(1, {hour: str(hour) for hour in range(12)})
    )
    assert_rows_equal(
        initial_df,
        [("QV", timestamp_at_hour(10), 10.5), ("QV", timestamp_at_hour(11), 111.5)],
    )
    assert_rows_equal(
        ingest_and_forecast(make_chart_payload(2, {3: "null"})),
        [("QV", timestamp_at_hour(11), 11.5)],
    )


def test_append_only_replication_copies_each_row_exactly_once(spark, landing):
    for half in (0, 1, None):
        if half is not None:
            landing.land_random_half("bar_docs", half)
        landing.run(replication.replicate_table, landing.stream("bar_docs"))
    replica_df = read_parquet(spark, landing.output, schemas.BAR_DOC)
    assert_results_equal(replica_df, landing.table("bar_docs"))
