"""Synthetic edge-case rows for the input tables used in tests."""

import json
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickertone.sources.dataset import TABLES

NOON = datetime(2023, 11, 28, 17, 0, tzinfo=UTC)
TIMESTAMP_TEXT = "2023-10-12T10:15:00.000-0400"

TEXTS = [
    "",
    " \t\n ",
    "fund",
    "Good day. Bad, bad day! #Fund #fund # #QVIX",
    "GOOD fund!!  \n\n Toxic toxic toxic... ok? still one. 😀😀 . ! ?",
    "weaK weaK fund\n#hidden  #shown, #z\n#w #ÖL #öl",
    "start and follow the fund $krz.b $QV. $qv $QV.x @Someone @someone @odd_author",
    "#a #b #c #d #e fund",
    "fundraiser " * 2000 + "superb fund",
]

PROFILE = {
    "user_screen_name": "Odd_Author",
    "user_description": "x" * 19 + "😀",
    "user_created_at": NOON - timedelta(hours=48),
    "followers_count": 2,
    "friends_count": 100,
    "statuses_count": 51,
}


def write_with_edge_cases(source: Path, target: Path) -> str:
    """Copy a dataset, writing each table as a directory with its original and edge-case files."""
    edge_cases = {
        "statuses": _statuses(),
        "feed_lines": _feed_lines(),
        "post_docs": _post_docs(),
        "post_oplog": _post_changes(),
        "chart_payloads": _chart_payloads(),
        "bar_docs": _bar_docs(),
        "rated_sentences": _rated_sentences(),
        "track_terms": [{"term": "FUND"}, {"term": "it's ${odd}"}],
        "companies": [
            {"company": "O'Twin", "symbol": "QV", "aliases": ["", None, "öl"]},
            {"company": "Nameless", "symbol": "NONE", "aliases": []},
        ],
    }
    for name in TABLES:
        source_file = source / f"{name}.parquet"
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        shutil.copyfile(source_file, table_dir / "given.parquet")
        edge_table = pa.Table.from_pylist(
            edge_cases.get(name, []), pq.read_schema(source_file)
        )
        pq.write_table(edge_table, table_dir / "odd.parquet")
    return str(target)


def _statuses() -> list[dict]:
    defaults = {
        "user_id": 7,
        "received_at": NOON,
        "created_at": NOON,
        "text": "A solid fund, and a long enough text. #QV",
        "lang": "en",
        "profile": PROFILE,
    }
    profile_variants = [
        {"user_created_at": NOON - timedelta(hours=48, microseconds=-1)},
        {"statuses_count": 50},
        {"followers_count": 1},
        {"followers_count": 5, "friends_count": 0},
        {"followers_count": 0, "friends_count": 0},
        {"friends_count": None},
        {"user_description": "x" * 20},
    ]
    burst_minutes = [0, 10, 20, 30, 40, 50.001, 51, 52, 53]
    variants = [
        *({"text": text} for text in TEXTS),
        *({"profile": PROFILE | overrides} for overrides in profile_variants),
        *(
            {"user_id": 8, "created_at": NOON + timedelta(minutes=m)}
            for m in burst_minutes
        ),
        {"profile": None, "geo": {"latitude": 0.0, "longitude": None}},
        {"lang": None},
        {"lang": "EN"},
        {"created_at": NOON - timedelta(days=400)},
        {"created_at": NOON + timedelta(days=400)},
    ]
    rows = [defaults | {"post_id": i} | variant for i, variant in enumerate(variants)]
    return [
        *rows,
        rows[3],
        rows[3],
        rows[4] | {"received_at": NOON + timedelta(days=3)},
    ]


def _feed_lines() -> list[dict]:
    status = {
        "id": 2**62 + 1,
        "received_at": TIMESTAMP_TEXT,
        "created_at": TIMESTAMP_TEXT,
        "text": "Good fund 😀 #Öl",
        "lang": "en",
        "user": {"id": 7},
    }
    mistyped_user = {
        "id": 7,
        "name": 5,
        "description": {"a": 1},
        "verified": "true",
        "created_at": "yesterday",
        "followers_count": "12",
        "friends_count": 2**40,
        "statuses_count": 1.5,
    }
    variants = [
        {},
        {"id": 2**62 + 2},
        {"id": "12"},
        {"id": 1.5},
        {"id": 2**64},
        {"text": 5},
        {"lang": ["en"]},
        {"created_at": "2023-02-30T10:15:00.000-0400"},
        {"user": "someone"},
        {"user": mistyped_user, "geo": [1, 2]},
        {"geo": {"latitude": 1, "longitude": "2.5"}},
    ]
    valid = json.dumps(status)
    # Deliberately malformed lines.
    malformed = [
        valid[:-1],
        valid + " x",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
    ]
    lines = [
        *(json.dumps(status | v) for v in variants),
        *malformed,
        f" {valid}\r",
        valid,
    ]
    lines += ["", " \t", "null", "42", '"text"', "{}", "{'id': 1}"]
    return [
        {"line_id": i, "file_name": "odd feed.jsonl", "raw_line": line}
        for i, line in enumerate(lines)
    ]


def _post_doc(doc_id: int, **overrides) -> dict:
    defaults = {
        "doc_id": doc_id,
        "post_id": doc_id,
        "user_id": 7,
        "ingested_at": TIMESTAMP_TEXT,
        "created_at": TIMESTAMP_TEXT,
        "text": "A solid fund at $QV, and a long enough text.",
        "hashtags": "#QV #odd",
        "sentiment": "2.5",
        **PROFILE,
        "user_created_at": "2023-10-10T10:15:00.000-0400",
    }
    return defaults | overrides


def _post_docs() -> list[dict]:
    scores = ["0", "1", "5", "5.01", "-2.7", "1.5E-4", "3e9"]
    scores += ["1e999", " 2", "2f", "0x1p1", "1-2", "1e", "-", ".", "", None]
    timestamps = [
        "2023-10-12T20:14:59.999+0545",
        "2023-10-12T14:30:00.000+0000",
        "1969-12-31T23:59:59.999+0000",
        "2023-02-29T10:15:00.000-0400",
        "2023-10-12T24:00:00.000+0000",
        "2023-10-12T10:15:00.000Z",
        "2023-10-12T10:15:00.0-0400",
        TIMESTAMP_TEXT + "\n",
        None,
    ]
    many_tags = " ".join(f"#many{i}" for i in range(70))
    tags = [
        None,
        "",
        " ",
        "#",
        "#A  #a #",
        "#ÖL #öl #Orlune\t#x",
        many_tags,
        many_tags[:300],
        many_tags[200:],
    ]
    coordinates = [
        ("-0.5", "180"),
        ("90", "-180"),
        ("0", "0"),
        ("90.1", "0"),
        ("NaN", "1"),
    ]
    variants = [
        *({"sentiment": score} for score in scores),
        *({"created_at": ts} for ts in timestamps),
        *({"ingested_at": ts, "post_id": 1} for ts in timestamps),
        *({"hashtags": text} for text in tags),
        *({"text": text, "sentiment": "NaN"} for text in TEXTS),
        *(
            {"latitude": latitude, "longitude": longitude}
            for latitude, longitude in coordinates
        ),
        {"user_id": 8, "followers_count": -(2**31), "user_screen_name": ""},
        {"user_id": 8, "followers_count": 2**31 - 1, "user_screen_name": None},
    ]
    return [_post_doc(i, **variant) for i, variant in enumerate(variants)]


def _post_changes() -> list[dict]:
    entries = [
        (9, "a", "d", {"doc_id": 1}),
        (3, "a", "u", _post_doc(1, sentiment="4")),
        (4, "a", "d", {"doc_id": 2}),
        (5, "a", "u", _post_doc(2, hashtags="#back", user_name="")),
        (6, "a", "u", _post_doc(3, sentiment="1")),
        (6, "b", "u", _post_doc(3, sentiment="1.0")),
        (7, "a", "u", _post_doc(0, sentiment="0")),
        (8, "a", "x", {"doc_id": 4}),
        (10, "a", "i", _post_doc(900, hashtags="#fleeting", sentiment="1e300")),
        (11, "a", "d", {"doc_id": 900}),
        (12, "a", "d", {"doc_id": 901}),
        (13, "a", "u", _post_doc(6, created_at="2023-11-20T10:15:00.000-0400")),
    ]
    rows = [
        {"log_pos": position, "shard": shard, "logged_at": NOON, "op": op, **doc}
        for position, shard, op, doc in entries
    ]
    return rows + rows[:3]


def _chart_payloads() -> list[dict]:
    def make_entry(minute="09:30", date="20231128", **fields) -> dict:
        return {"date": date, "minute": minute, **fields}

    changes = [0.5, "0.25", "1e-3", None, "n/a", True, [1], 7]
    entries = [
        *(
            make_entry(f"10:0{i}", marketChangeOverTime=change)
            for i, change in enumerate(changes)
        ),
        *(
            make_entry(minute)
            for minute in ("10:00", "9:30", "24:00", "09:60", "09-30", "09:301", None)
        ),
        *(make_entry(date=date) for date in ("20230229", "2023-11-28", None)),
        make_entry("01:30", "20231105", marketChangeOverTime=1),
        make_entry("02:30", "20230312", marketChangeOverTime=1),
        {},
    ]
    valid = json.dumps([make_entry(marketChangeOverTime=0.1)])
    null_change = json.dumps([make_entry("10:00", marketChangeOverTime=None)])
    # Deliberately malformed payloads.
    malformed = [
        valid[:-1],
        valid + " x",
        valid + valid,
        valid[1:-1],
        "[1]",
        "[null]",
        f"[{valid}]",
        "null",
        "",
    ]
    payloads = [json.dumps(entries), valid, null_change, " [ ] ", None, *malformed]
    rows = [
        {"fetch_id": i, "symbol": "QV", "fetched_at": NOON, "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    edge_case_symbols = ["qv", "A/B %20", "..", "_X"]
    return rows + [
        rows[1] | {"fetch_id": 100 + i, "symbol": symbol}
        for i, symbol in enumerate(edge_case_symbols)
    ]


def _bar_docs() -> list[dict]:
    bars = [
        *(
            ("QV", "20231012", "10", "15", change)
            for change in ("0", "-0.0", "0.5", "null")
        ),
        ("QV", "20231012", "10", "45", "0.25"),
        ("qv", "20231012", "10", "29", "1"),
        ("qv", "20231012", "10", "30", "2"),
        ("NIGHT", "20231105", "01", "30", "1"),
        ("NIGHT", "20231105", "02", "30", "1"),
        ("NIGHT", "20230312", "02", "30", "1"),
        ("NIGHT", "20231012", "23", "59", "1e999"),
        ("VOID", "20231012", "10", "00", "NaN"),
        ("Ünï 😀", "20231012", "10", "00", "1.5E-4"),
        ("BAD", "20231012", "24", "00", "1"),
        ("BAD", "20231012", "010", "0", "1"),
        ("BAD", "2023101", "21", "00", "1"),
        ("BAD", "20231012", "10", "+5", "1"),
    ]
    columns = ("symbol", "trade_date", "bar_hour", "bar_minute", "market_change")
    return [
        {"doc_id": i, "bar_id": bar[0] + bar[2] + bar[3], **dict(zip(columns, bar))}
        for i, bar in enumerate(bars)
    ]


def _rated_sentences() -> list[dict]:
    cases = [(text, 2, held_out) for text in TEXTS for held_out in (True, False)]
    cases += [("good", 9, False), ("good", -1, True), ("never seen zzz", None, True)]
    return [
        {"sentence_id": i, "sentence": text, "rating": rating, "held_out": held_out}
        for i, (text, rating, held_out) in enumerate(cases)
    ]
