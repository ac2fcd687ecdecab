"""A small synthetic market dataset with known patterns, used by the model tests.

The target QV tracks post sentiment about its company with a lag of two buckets. WXB is a sine wave,
WILD is the same wave at 1000x the amplitude, STILL is constant and RARE has only three bars.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickertone.schemas import STRING_ENCODED_FIELDS

DAYS, BUCKETS_PER_DAY = 16, 12


def write_market_data(folder: Path, last_day_shock: float = 0) -> str:
    """Write bars, posts and companies, adding ``last_day_shock`` to the last day's changes."""
    rng = random.Random(7)
    timestamps = [
        datetime(2023, 10, 2, 10) + timedelta(days=day, minutes=30 * bucket)
        for day in range(DAYS)
        for bucket in range(BUCKETS_PER_DAY)
    ]
    sentiments = [rng.uniform(0, 4) for _ in timestamps]
    bars = [
        _make_bar("QV", timestamps[0], "null"),
        _make_bar("QV", timestamps[0], 9) | {"trade_date": "20231131"},
    ]
    for i, ts in enumerate(timestamps):
        wave = math.sin(i / 3)
        lagged_signal = sentiments[i - 2] - 2
        changes = {
            "QV": lagged_signal / 100,
            "WXB": wave / 100,
            "WILD": wave * 10,
            "STILL": 0,
        }
        shock = last_day_shock * (ts.date() == timestamps[-1].date())
        bars += [
            _make_bar(symbol, ts, change + shock) for symbol, change in changes.items()
        ]
    bars += [_make_bar("RARE", ts, rng.random()) for ts in timestamps[:3]]
    posts = [
        {
            "created_at": f"{ts:%FT%T}.000-0400",
            "hashtags": "#Quvio",
            "sentiment": str(sentiment),
        }
        for ts, sentiment in zip(timestamps, sentiments)
    ]
    posts += [posts[0] | {"sentiment": "NaN"}, posts[0] | {"created_at": None}]
    defaults = dict.fromkeys(STRING_ENCODED_FIELDS, "")
    tables = {
        "bar_docs": [bar | {"doc_id": doc_id} for doc_id, bar in enumerate(bars)],
        "post_docs": [
            defaults | post | {"doc_id": doc_id} for doc_id, post in enumerate(posts)
        ],
        "companies": [{"company": "Quvio", "symbol": "QV", "aliases": ["quvio"]}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
    return str(folder)


def _make_bar(symbol: str, ts: datetime, change: object) -> dict:
    return {
        "bar_id": f"{symbol}{ts:%H%M}",
        "symbol": symbol,
        "trade_date": f"{ts:%Y%m%d}",
        "bar_hour": f"{ts:%H}",
        "bar_minute": f"{ts:%M}",
        "market_change": str(change),
    }
