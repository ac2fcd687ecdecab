"""Test reports on small inputs against hand-calculated results."""

import json
import math
from datetime import UTC, date, datetime, timedelta

from tests.comparing import assert_rows_equal, create_df
from tickertone import schemas
from tickertone.operators import charts, reactions, search, trading
from tickertone.operators.companies import Company
from tickertone.operators.post_reports import ingest_lag_report
from tickertone.operators.spam import RULE_COLUMNS, spam_rules
from tickertone.sources.feed import parse_feed_lines

MONDAY, DAY = date(2023, 10, 2), 24 * 60
BAR_SCHEMA = {
    "doc_id": "bigint",
    "symbol": "string",
    "trade_date": "date",
    "bar_time": "timestamp",
    "price_change": "double",
}


def timestamp_at_minute(minute: float) -> datetime:
    return datetime(2023, 10, 2, 14) + timedelta(minutes=minute)


def posts(spark, *rows: dict):
    def localize_utc(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    values = (
        [i, *(localize_utc(row.get(name)) for name in schemas.POST)]
        for i, row in enumerate(rows)
    )
    return create_df(spark, {"doc_id": "bigint", **schemas.POST}, values)


def bars(spark, *price_changes: tuple[float, float | None]):
    rows = (
        (
            doc_id,
            "QV",
            timestamp_at_minute(minute).date(),
            timestamp_at_minute(minute).replace(tzinfo=UTC),
            change,
        )
        for doc_id, (minute, change) in enumerate(price_changes)
    )
    return create_df(spark, BAR_SCHEMA, rows)


def test_spam_rule_boundary_values(spark):
    borderline_valid_post = {
        "ingested_at": timestamp_at_minute(2 * DAY),
        "user_created_at": timestamp_at_minute(0),
        "statuses_count": 51,
        "followers_count": 11,
        "friends_count": 1000,
        "user_description": "d" * 21,
        "text": "#a #a #b # and filler",
    }
    cases = [
        ({}, None),
        ({"user_created_at": timestamp_at_minute(0.001)}, "age_ok"),
        ({"user_created_at": None}, "age_ok"),
        ({"statuses_count": 50}, "activity_ok"),
        ({"followers_count": 10}, "audience_ok"),
        ({"followers_count": 1, "friends_count": 0}, None),
        ({"followers_count": 0, "friends_count": 0}, "audience_ok"),
        ({"user_description": "d" * 20}, "description_ok"),
        ({"user_description": "d" * 19 + "😀"}, None),
        ({"user_description": None}, "description_ok"),
        ({"text": "#a #a #b # #c and filler"}, "tags_ok"),
        ({"text": "#a #a #b # and\n#c filler"}, None),
        ({"text": "t" * 20}, "length_ok"),
        ({"text": "t" * 19 + "😀"}, None),
        ({"text": "Please RT & Follow this one"}, "bait_ok"),
        ({"text": "Make a start and follow up"}, "bait_ok"),
        ({"text": "Please rt and then follow"}, None),
    ]
    result_df = spam_rules(
        posts(spark, *(borderline_valid_post | overrides for overrides, _ in cases))
    )
    expected = [
        (
            doc_id,
            *(rule != failed_rule for rule in RULE_COLUMNS),
            failed_rule is not None,
        )
        for doc_id, (_, failed_rule) in enumerate(cases)
    ]
    assert_rows_equal(result_df.select("doc_id", *RULE_COLUMNS, "is_spam"), expected)


def test_price_reaction_uses_latest_bars_within_30_minutes(spark):
    posts_df = posts(
        spark,
        *(
            {"text": "$qv $QV", "created_at": timestamp_at_minute(m)}
            for m in (0, 30, 60.5, 70)
        ),
    )
    bars_df = bars(
        spark, (0, 0.5), (0, 1.0), (30, 3.0), (45, None), (61, 7.0), (100, 8.0)
    )
    assert_rows_equal(
        reactions.post_price_reaction(posts_df, bars_df).drop("symbol", "sentiment"),
        [
            (0, timestamp_at_minute(0), timestamp_at_minute(30), 1.0, 3.0, 2.0),
            (3, timestamp_at_minute(61), timestamp_at_minute(100), 7.0, 8.0, 1.0),
        ],
    )


def test_overnight_window_excludes_both_boundaries(spark):
    scores = {60: 0.0, 61: 1.0, DAY: None, 2 * DAY: 4.0, 3 * DAY: 0.0}
    rows = (
        {"hashtags": "#QV", "created_at": timestamp_at_minute(m), "sentiment": s}
        for m, s in scores.items()
    )
    bars_df = bars(
        spark, (0, 1.0), (60, 2.0), (3 * DAY, 3.0), (3 * DAY + 9, 4.0), (4 * DAY, 5.0)
    )
    company = Company("Quvio", "QV", ("qv",))
    assert_rows_equal(
        reactions.overnight_sentiment(posts(spark, *rows), bars_df, [company]),
        [
            ("Quvio", date(2023, 10, 5), 3, 2.5, 4.0),
            ("Quvio", date(2023, 10, 6), 0, None, 5.0),
        ],
    )


def test_ingest_lag_percentiles_are_not_interpolated(spark):
    times = [(10, 9), (28, 29), (28, 30), (0, 29.5)]
    rows = [
        {
            "created_at": timestamp_at_minute(created),
            "ingested_at": timestamp_at_minute(ingested),
        }
        for created, ingested in times
    ]
    result_df = ingest_lag_report(
        posts(spark, *rows, {"created_at": timestamp_at_minute(0)})
    )
    assert_rows_equal(result_df, [(MONDAY, 4, 60_000, 1_770_000, 1_770_000, 1)])


def test_backtest_uses_on_time_posts_and_next_bucket_returns(spark):
    scores = [(5, 29, 4.0), (6, 30, 0.0), (35, 36, 1.0), (65, 66, 4.0), (DAY, DAY, 2.0)]
    rows = (
        {
            "text": "$QV",
            "created_at": timestamp_at_minute(created),
            "ingested_at": timestamp_at_minute(ingested),
            "sentiment": score,
        }
        for created, ingested, score in scores
    )
    price_changes = [
        (0, 9.0),
        (29, 0.0),
        (30, 0.25),
        (60, 0.0),
        (120, 1.0),
        (DAY, 0.0),
        (DAY + 30, 1.0),
    ]
    positions_df = trading.sentiment_positions(posts(spark, *rows))
    assert_rows_equal(
        trading.backtest(
            positions_df, trading.forward_returns(bars(spark, *price_changes))
        ),
        [
            ("QV", MONDAY, 2, 3.0, 0.7, 0.3, 0.7),
            ("QV", date(2023, 10, 3), 1, 0.0, 0.0, 0.0, 0.7),
        ],
    )


def test_search_ranks_by_bm25_score(spark, tmp_path):
    texts = ["Gold gold", "gold oil", "gold, OIL!", "tin tin tin tin", None]
    search.write_search_index(
        posts(spark, *({"text": text} for text in texts)), str(tmp_path)
    )
    queries_df = create_df(
        spark, {"query": "string"}, [("gold oil oil",), ("lead",), ("",)]
    )
    expected_score = math.log(1 + 2.5 / 3.5) + math.log(1 + 3.5 / 2.5)
    assert_rows_equal(
        search.search(str(tmp_path), queries_df, ["query"], limit=2),
        [
            ("gold oil oil", 1, 1, expected_score, 3),
            ("gold oil oil", 2, 2, expected_score, 3),
        ],
    )


def test_feed_parser_accepts_duplicate_keys_and_rejects_non_finite_numbers(spark):
    timestamp = "2023-11-28T10:00:00.000+0000"
    json_prefix = json.dumps(
        {"id": 1, "text": "t", "created_at": timestamp, "received_at": timestamp}
    )[:-1]
    expected_kinds = {
        json_prefix + ', "user": {"id": 7, "x": 1, "x": 2}}': "status",
        json_prefix + ', "user": {"id": 7}, "lang": {"x": 1, "x": 2}}': "status",
        json_prefix + ', "user": {"id": 7}, "geo": {"latitude": NaN}}': "malformed",
        json_prefix + ', "user": {"id": 7}, "unknown": -Infinity}': "malformed",
    }
    parsed_df = parse_feed_lines(
        create_df(spark, {"raw_line": "string"}, zip(expected_kinds))
    )
    assert_rows_equal(parsed_df.select("raw_line", "kind"), expected_kinds.items())


def test_price_change_with_duplicate_key_affects_only_its_entry(spark):
    entry_template = (
        '{"date": "20231128", "minute": "10:00", "marketChangeOverTime": %s}'
    )
    payload = "[%s, %s]" % (entry_template % "0.5", entry_template % '{"x": 1, "x": 2}')
    payloads_df = create_df(spark, schemas.CHART_PAYLOAD, [(1, "QV", None, payload)])
    assert_rows_equal(
        charts.audit_charts(payloads_df), [(1, "QV", "ok", 2, 0, 2, 0, 1)]
    )
