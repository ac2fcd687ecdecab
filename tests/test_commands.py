"""End-to-end CLI tests, from raw file ingestion to a saved forecast."""

import json
import math
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_results_equal, run_sql
from tickertone.cli import build_parser
from tickertone.plans import feed_sql, posts_sql


@pytest.fixture
def run(spark):
    def run_command(command_line: str) -> None:
        options = vars(build_parser().parse_args(command_line.split()))
        del options["master"]
        options.pop("command")(spark, **options)

    return run_command


@pytest.fixture
def feed_file(folder, tmp_path):
    lines = pq.read_table(f"{folder}/feed_lines.parquet")["raw_line"].to_pylist()
    (tmp_path / "feed.jsonl").write_text("\n".join(lines))
    return tmp_path / "feed.jsonl"


def test_runs_query_by_name(spark, run, folder, tmp_path):
    run(f"query --name sentiment_histogram --data {folder} --output {tmp_path}/bands")
    actual = spark.read.parquet(f"{tmp_path}/bands")
    assert_results_equal(actual, run_sql(posts_sql.SENTIMENT_HISTOGRAM, folder))
    with pytest.raises(SystemExit, match="hashtag_sentiment"):
        run(f"query --name nonsense --data {folder}")


def test_quarantines_invalid_feed_lines_exactly_once(
    spark, run, folder, feed_file, tmp_path
):
    for _ in range(2):
        run(f"""quarantine-lines --source {feed_file} --table {tmp_path}/bad
                --checkpoint {tmp_path}/checkpoint --once""")
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/bad").drop("file_name"),
        run_sql(feed_sql.FEED_LINE_REJECTS, folder).drop_columns("file_name"),
    )


def test_end_to_end_forecast_from_charts_and_json_feed(
    spark, run, folder, feed_file, tmp_path
):
    chart = [
        {
            "date": "20231128",
            "minute": f"{hour:02d}:00",
            "marketChangeOverTime": math.sin(hour),
        }
        for hour in range(24)
    ]
    (tmp_path / "QV-2023-11-29.json").write_text(json.dumps(chart))
    pq.write_table(pa.table({"symbol": ["QV", "GONE"]}), tmp_path / "symbols.parquet")

    root = tmp_path
    for _ in range(2):
        run(
            f"""fetch-charts --symbols {root}/symbols.parquet --date 2023-11-29
                --url-template {root}/{{symbol}}-{{date}}.json --payloads {root}/payloads"""
        )
    run(
        f"ingest-prices --payloads {root}/payloads --table {root}/bars --rejects {root}/rejects"
    )
    run(f"""ingest-posts --source {feed_file} --source-format json --settings {folder}
            --table {root}/posts --checkpoint {root}/checkpoint --once""")
    run(f"compact --table {root}/posts")
    run(
        f"""forecast --bars {root}/bars --posts {root}/posts --input-format table --target QV
            --companies {folder}/companies.parquet --epochs 2 --output {root}/forecast"""
    )
    for _ in range(2):
        run(f"export-documents --table {root}/bars --output {root}/documents")

    assert pq.read_table(root / "bars").num_rows == 48
    assert spark.read.json(f"{root}/documents").count() == 48
    assert pq.read_table(root / "rejects").num_rows == 2
    assert pq.read_table(root / "posts").num_rows > 0
    forecast = pq.read_table(root / "forecast").sort_by("bucket")
    assert forecast["actual"].to_pylist() == [math.sin(hour) for hour in range(12, 24)]
    assert all(map(math.isfinite, forecast["prediction"].to_pylist()))


def test_forecast_accepts_bucket_width_and_time_zone(run, market_folder, tmp_path):
    run(f"""forecast --bars {market_folder}/bar_docs.parquet --target QV --epochs 1
            --bucket-minutes 60 --zone Asia/Tokyo --output {tmp_path}""")
    buckets = pq.read_table(tmp_path)["bucket"].to_pylist()
    # Trading sessions run six hours from 10:00; the first only fills the initial lookback window.
    assert len(buckets) == 15 * 6 and min(buckets) == datetime(
        2023, 10, 3, 1, tzinfo=UTC
    )


def test_post_lookup_by_id_and_keyword_search(run, tmp_path):
    docs = {"doc_id": [1, 2], "post_id": [10, 2**62 + 1], "text": ["gold", "oil"]}
    pq.write_table(pa.table(docs | {"ingested_at": ["", ""]}), tmp_path / "docs")
    run(f"shard --source {tmp_path}/docs --output {tmp_path}/sharded --shards 7")
    run(
        f"look-up --table {tmp_path}/sharded --ids 11,{2**62 + 1} --output {tmp_path}/by_id"
    )
    run(f"index-posts --posts {tmp_path}/docs --index {tmp_path}/index")
    run(
        f"search-posts --index {tmp_path}/index --searches Gold,tin --output {tmp_path}/by_word"
    )
    assert pq.read_table(tmp_path / "by_id").sort_by("post_id")[
        "doc_id"
    ].to_pylist() == [None, 2]
    assert pq.read_table(tmp_path / "by_word")["doc_id"].to_pylist() == [1]
