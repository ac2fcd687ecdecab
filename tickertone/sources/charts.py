"""Fetch minute charts from a price service on the executors."""

import time
from collections.abc import Iterator
from datetime import date
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from tickertone.sources.files import qualify_path, read_bytes

TIMEOUT_SECONDS = 30
RETRY_WAIT_SECONDS = (0.5, 2.0)
PAYLOADS_PER_BATCH = 256

_TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)


def build_chart_requests(symbols: DataFrame, dates: DataFrame) -> DataFrame:
    """Build one request per distinct ``symbol`` and ``fetch_date``.

    The number of distinct dates is bounded by the calendar, so they fit in a single array.
    """
    fetch_dates = dates.select(collect_set("fetch_date")).scalar()
    symbol_dates = symbols.select("symbol").distinct().withColumn("dates", fetch_dates)
    return symbol_dates.selectExpr("symbol", "explode(dates) AS fetch_date")


def read_charts(
    requests: DataFrame, url_template: str, tasks: int | None = None
) -> DataFrame:
    """Fetch the chart for each ``symbol`` and ``fetch_date``; either payload or error is null.

    The template takes ``{symbol}`` and ``{date}`` placeholders, as in
    ``https://prices.example/{symbol}/{date:%Y%m%d}``, and may also be a file system path.
    ``tasks`` limits the number of concurrent requests. Failures are recorded rather than raised.
    Every action on the result repeats the requests, so write it once and use the stored output.
    """
    url_template = qualify_path(requests.sparkSession, url_template)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, PAYLOADS_PER_BATCH):
                chunk = batch.slice(offset, PAYLOADS_PER_BATCH)
                urls = (
                    build_chart_url(url_template, **request)
                    for request in chunk.to_pylist()
                )
                payloads, errors = zip(*map(fetch, urls))
                chunk = chunk.append_column("payload", pa.array(payloads, pa.string()))
                yield chunk.append_column("error", pa.array(errors, pa.string()))

    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    return (
        requests.select("symbol", "fetch_date")
        .repartition(tasks, "symbol", "fetch_date")
        .mapInArrow(
            fetch_batches,
            "symbol string, fetch_date date, payload string, error string",
        )
    )


def to_chart_payloads(charts: DataFrame) -> DataFrame:
    """Convert charts to the price loaders' input schema, adding ``fetch_id`` and ``fetched_at``."""
    return charts.selectExpr(
        "xxhash64(symbol, fetch_date, current_timestamp()) AS fetch_id",
        "symbol",
        "current_timestamp() AS fetched_at",
        "payload",
        "error",
    )


def build_chart_url(url_template: str, symbol: str, fetch_date: date) -> str:
    """Build a chart URL, percent-encoding the symbol so that it stays a single path segment."""
    encoded_symbol = (
        quote(symbol, safe="") if symbol.strip(".") else "%2E" * len(symbol)
    )
    return url_template.format(symbol=encoded_symbol, date=fetch_date)


def fetch(url: str) -> tuple[str | None, str | None]:
    """Fetch a URL, returning ``(content, None)`` on success or ``(None, error_code)`` on failure.

    Transient HTTP errors and connection failures are retried with backoff.
    """
    error = None
    for delay in (0, *RETRY_WAIT_SECONDS):
        time.sleep(delay)
        try:
            return _download(url).decode(errors="replace"), None
        except FileNotFoundError:
            return None, "not_found"
        except HTTPError as exc:
            error = "not_found" if exc.code == 404 else f"http_{exc.code}"
            if exc.code not in _TRANSIENT_STATUSES:
                break
        except (OSError, HTTPException):
            error = "unreachable"
    return None, error


def _download(url: str) -> bytes:
    if urlsplit(url).scheme in ("http", "https"):
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.read()
    return read_bytes(url)
