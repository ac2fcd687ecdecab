"""Test partition pruning: with several days stored, a small batch reads only affected partitions."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal, create_df
from tests.landing import START, make_status
from tickertone import schemas
from tickertone.jobs import price_loading
from tickertone.jobs.hashtag_series import merge_documents
from tickertone.jobs.post_loading import backfill_posts
from tickertone.sources.layout import look_up_ids, write_bar_layout, write_post_layout
from tickertone.sources.tables import save_table
from tickertone.streaming.live_jobs import LIVE_JOBS
from tickertone.streaming.prices import run_forecast_scoring

MINUTES_PER_DAY = 24 * 60


def corrupt_partitions(root: Path, *excluded_suffixes: str) -> None:
    """Deliberately corrupt the files in every partition whose name has no excluded suffix."""
    files = [
        file
        for file in root.rglob("*=*/*.parquet")
        if not file.parent.name.endswith(excluded_suffixes)
    ]
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def fetch(fetch_id: int, days: list[int], hours: int = 1, change: float = 1.0) -> dict:
    entries = [
        {
            "date": f"202311{day}",
            "minute": f"{10 + hour}:00",
            "marketChangeOverTime": change,
        }
        for day in days
        for hour in range(hours)
    ]
    fetched_at = START + timedelta(days=fetch_id)
    return dict(
        zip(schemas.CHART_PAYLOAD, (fetch_id, "QV", fetched_at, json.dumps(entries)))
    )


@pytest.mark.parametrize(
    "load", [price_loading.ingest_prices, price_loading.upsert_prices]
)
def test_price_load_prunes_partitions(spark, tmp_path, load):
    def run_load(*records: dict):
        payloads = create_df(spark, schemas.CHART_PAYLOAD, map(dict.values, records))
        return load(payloads, f"{tmp_path}/bars", f"{tmp_path}/rejects")

    run_load(fetch(1, [20, 21, 22]))
    corrupt_partitions(tmp_path, "2023-11-22")
    new_bars = run_load(fetch(2, [22], change=2.0)).filter(
        "trade_date = '2023-11-22' AND fetch_id = 2"
    )
    assert_rows_equal(new_bars.select("price_change"), [(2.0,)])


def test_backfill_prunes_partitions(data, tmp_path):
    def run_backfill(file_name: str, days: list[int]) -> None:
        timestamps = [f"2023-11-{day}T10:00:00.000+0000" for day in days]
        post = {"id": 1, "user": {"id": 1}, "text": "fund", "lang": "en"}
        lines = (
            json.dumps(post | {"created_at": ts, "received_at": ts})
            for ts in timestamps
        )
        (tmp_path / "landed" / file_name).write_text("\n".join(lines))
        paths = (str(tmp_path / folder) for folder in ("landed", "posts", "bad"))
        backfill_posts(data.spark, *paths, data.enrichment())

    (tmp_path / "landed").mkdir()
    run_backfill("first.jsonl", [20, 21, 22])
    corrupt_partitions(tmp_path, "2023-11-22")
    run_backfill("second.jsonl", [22])
    assert (
        data.spark.read.parquet(f"{tmp_path}/posts/ingest_date=2023-11-22").count() == 2
    )


def test_late_post_merge_prunes_partitions(data, tmp_path):
    date_filter = "created_at BETWEEN '2023-10-10 00:00:00Z' AND '2023-10-12 23:00:00Z'"
    posts = data.posts().filter(date_filter)
    merge_documents(posts.filter("doc_id % 2 = 0"), str(tmp_path))
    corrupt_partitions(tmp_path, "2023-10-12")
    merge_documents(posts.filter("created_at > '2023-10-12 00:00:00Z'"), str(tmp_path))


@pytest.mark.parametrize(
    "name",
    [
        "post_ingest",
        "post_dedup",
        "author_bursts",
        "hashtag_sentiment",
        "popular_hashtags",
    ],
)
def test_feed_micro_batch_prunes_partitions(landing, name):
    job = LIVE_JOBS[name]
    landing.land(
        "statuses", [make_status(day << 20, day * MINUTES_PER_DAY) for day in range(3)]
    )
    landing.run(job.run, *job.inputs(landing))
    corrupt_partitions(landing.root, "2023-11-30", f"={2 << 20}")
    landing.land(
        "statuses",
        [
            make_status(2 << 20, 2 * MINUTES_PER_DAY),
            make_status((2 << 20) + 1, 2 * MINUTES_PER_DAY + 1),
        ],
    )
    landing.run(job.run, *job.inputs(landing))


@pytest.mark.parametrize("name", ["post_replication", "replica_hashtag_sentiment"])
def test_old_post_update_prunes_partitions(landing, name):
    def apply_update(log_pos: int) -> None:
        change = {
            "log_pos": log_pos,
            "shard": "a",
            "op": "u",
            "doc_id": 1,
            "hashtags": "#new",
        }
        landing.land(
            "post_oplog", [change | {"created_at": "2023-10-12T14:15:00.000+0000"}]
        )
        docs, changes = LIVE_JOBS[name].inputs(landing)
        landing.run(
            LIVE_JOBS[name].run, docs.filter("created_at LIKE '2023-10-1%'"), changes
        )

    apply_update(1)
    corrupt_partitions(landing.root, "2023-10-12", "id_range=0")
    apply_update(2)


def test_scoring_new_trading_session_prunes_partitions(spark, landing):
    def run_scoring(payload: dict) -> None:
        landing.land("chart_payloads", [payload])
        landing.run(run_forecast_scoring, landing.stream("chart_payloads"), models_path)

    models_path = str(landing.root / "models")
    save_table(
        spark.sql("SELECT 'QV' symbol, 0D intercept, array_repeat(1D, 11) weights"),
        models_path,
    )
    run_scoring(fetch(1, [20, 21, 22, 23], hours=6))
    corrupt_partitions(landing.root, "2023-11-22", "2023-11-23")
    run_scoring(fetch(2, [24], change=5.0))
    latest_predictions = spark.read.parquet(
        f"{landing.output}/predictions/day=2023-11-24"
    )
    assert_rows_equal(latest_predictions.select("prediction"), [(15.0,)])


def test_scoring_newly_listed_symbol_prunes_partitions(spark, landing):
    def run_scoring(payload: dict) -> None:
        landing.land("chart_payloads", [payload])
        landing.run(run_forecast_scoring, landing.stream("chart_payloads"), models_path)

    models_path = str(landing.root / "models")
    save_table(
        spark.sql("SELECT 'NEW' symbol, 0D intercept, array_repeat(1D, 11) weights"),
        models_path,
    )
    run_scoring(fetch(1, [20, 21, 22, 23]))
    corrupt_partitions(landing.root, "2023-11-23")
    run_scoring(fetch(2, [24], hours=11) | {"symbol": "NEW"})
    predictions = spark.read.parquet(f"{landing.output}/predictions")
    assert_rows_equal(predictions.select("symbol", "prediction"), [("NEW", 11.0)])


@pytest.mark.parametrize(
    ("name", "write", "id_column", "early"),
    [
        ("post_docs", write_post_layout, "post_id", "ingested_at LIKE '2023-10-03%'"),
        (
            "bar_docs",
            write_bar_layout,
            "bar_id",
            "trade_date IN ('20231003', '20231004')",
        ),
    ],
)
def test_id_lookup_reads_only_matching_shard(
    data, tmp_path, name, write, id_column, early
):
    table = write(data.table(name).filter(early), f"{tmp_path}/table")
    lookup_id, shard = table.select(id_column, "shard").first()
    expected = (
        table.filter(table[id_column] == lookup_id).selectExpr("*", "true").collect()
    )
    corrupt_partitions(tmp_path, f"shard={shard}")
    ids = create_df(
        data.spark, {"id": "string"}, [(str(lookup_id),), (None,), (str(lookup_id),)]
    )
    assert_rows_equal(look_up_ids(f"{tmp_path}/table", ids), expected)
