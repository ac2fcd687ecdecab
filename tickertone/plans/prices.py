"""Queries that load and summarise prices."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.times import time_bucket
from tickertone.jobs.price_loading import ingest_prices, seed_prices, upsert_prices
from tickertone.operators import charts, prices
from tickertone.sources.dataset import Dataset
from tickertone.sources.documents import export_bar_docs, read_bars
from tickertone.workspace import new_folder


def price_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the chart payloads into the bar table, quarantining invalid records.

    One row per entry with a valid date and minute, including refetches. A missing price change
    defaults to 0 and sets ``is_defaulted``; an unparseable one becomes null.
    """
    payloads = _load_chart_payloads(spark, folder)
    output_dir = new_folder(spark, "price_ingest")
    return ingest_prices(payloads, f"{output_dir}/bars", f"{output_dir}/rejects").drop(
        "fetched_at"
    )


def price_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fetched charts into the stored prices, keyed by symbol and minute.

    The latest fetch for each key takes precedence. ``action`` indicates whether the bar was kept,
    updated or inserted.
    """
    data = Dataset(spark, folder)
    output_dir = new_folder(spark, "price_upsert")
    seed_prices(data.bars(), f"{output_dir}/prices")
    merged = upsert_prices(
        _load_chart_payloads(spark, folder),
        f"{output_dir}/prices",
        f"{output_dir}/rejects",
    )
    return merged.select("symbol", "bar_time", "price_change", "action")


def chart_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each fetch's status and its counts of loaded, defaulted and rejected entries.

    One row per fetch. ``status`` is 'ok', 'empty', 'malformed' or 'failed'.
    """
    return charts.audit_charts(_load_chart_payloads(spark, folder))


def chart_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payloads and entries that a load would reject, with the rejection reason."""
    entries = charts.parse_charts(_load_chart_payloads(spark, folder))
    return charts.chart_rejects(entries).drop("content")


def bar_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Export the price collection as JSON Lines and read it back as typed bars.

    No rows are dropped: unparseable timestamps and price changes become null.
    """
    export_path = new_folder(spark, "bar_export")
    export_bar_docs(Dataset(spark, folder).table("bar_docs"), export_path)
    return read_bars(spark, export_path, "json").selectExpr(
        "doc_id",
        "bar_id",
        "symbol",
        "bar_time",
        f"{time_bucket('bar_time')} AS bucket",
        "price_change",
    )


def price_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Sum price changes per symbol and half-hour bucket.

    This series feeds every panel and forecast. Bars for the same minute are not deduplicated.
    """
    return Dataset(spark, folder).price_series()


def daily_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute open, close, high and low change and maximum drawdown per symbol and trading day.

    Each minute is deduplicated to the last stored bar with a non-null price change.
    """
    return prices.daily_price_summary(Dataset(spark, folder).bars())


def bar_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate, conflicting and missing minutes per symbol and day.

    ``longest_gap`` is in minutes, so 1 means that no minute is missing between first and last bar.
    """
    return prices.bar_quality_report(Dataset(spark, folder).bars())


def approx_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the central and tail quantiles of each symbol's per-minute price changes.

    Each estimate is a value observed for that symbol. Use them to scale features or detect outliers.
    """
    return prices.approx_change_quantiles(Dataset(spark, folder).bars())


def _load_chart_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("chart_payloads", spread=True)
