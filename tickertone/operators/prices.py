"""Minute bars: parsing, deduplication, resampling and daily reports."""

from pyspark.sql import DataFrame

from tickertone.functions.numbers import to_double
from tickertone.functions.sql import (
    with_columns,
    with_column_evaluated_once,
    to_aliased_columns,
)
from tickertone.functions.times import (
    BUCKET_MINUTES,
    EXCHANGE_ZONE,
    bar_timestamp,
    parse_hour,
    parse_minute,
    parse_trade_date,
    time_bucket,
)
from tickertone.operators.rows import filter_not_null

# When deduplicating fetched bars for the same minute, keep the one that sorts last by these columns.
FETCH_ORDER = "fetched_at, fetch_id, entry_no"

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

_TRADING_DAY_WINDOW = "OVER (PARTITION BY symbol, trade_date ORDER BY bar_time)"


def parse_bar_docs(docs: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Parse stored bars. ``bar_time`` and ``price_change`` are null where the input is invalid."""
    parsed = docs.selectExpr(
        "doc_id",
        "bar_id",
        "symbol",
        f"{parse_trade_date('trade_date')} AS trade_date",
        f"{parse_hour('bar_hour')} AS bar_hour",
        f"{parse_minute('bar_minute')} AS bar_minute",
        f"{to_double('market_change')} AS price_change",
    )
    return with_columns(
        parsed, bar_time=bar_timestamp("trade_date", "bar_hour", "bar_minute", zone)
    )


def filter_valid_time_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a valid timestamp."""
    packed = with_column_evaluated_once(
        bars, "bar", "struct(trade_date, bar_time, price_change)"
    )
    unpacked = packed.selectExpr(
        "* EXCEPT (trade_date, bar_time, price_change, bar)", "bar.*"
    )
    return filter_not_null(unpacked, "bar_time")


def get_latest_stored_bars(bars: DataFrame) -> DataFrame:
    """Return the latest stored bar per symbol and minute."""
    return bars.groupBy("symbol", "trade_date", "bar_time").agg(
        *to_aliased_columns(price_change="max_by(price_change, doc_id)")
    )


def get_latest_fetched_bars(bars: DataFrame) -> DataFrame:
    """Return the latest fetched bar per symbol and minute, even if its price change is null."""
    return bars.groupBy("symbol", "trade_date", "bar_time").agg(
        *to_aliased_columns(price_change=f"max_by(price_change, struct({FETCH_ORDER}))")
    )


def get_latest_priced_bars(bars: DataFrame) -> DataFrame:
    """Return the latest stored bar with a non-null price change per symbol and minute."""
    return get_latest_stored_bars(
        filter_not_null(filter_valid_time_bars(bars), "price_change")
    )


def resample_prices(bars: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Sum price changes and count bars per symbol and bucket. The sum is not a financial return."""
    return (
        filter_not_null(bars, "bar_time")
        .groupBy("symbol", *to_aliased_columns(bucket=time_bucket("bar_time", minutes)))
        .agg(*to_aliased_columns(price_change="sum(price_change)", n_bars="count(*)"))
    )


def resample_bar_docs(
    docs: DataFrame, minutes: int = BUCKET_MINUTES, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Resample unparsed stored bars like ``resample_prices``, bucketing by exchange local time.

    Bars are aggregated by their raw date and hour strings, so these are parsed and converted to
    UTC once per bucket instead of once per bar.
    """
    if not 1 <= minutes <= 60:
        raise ValueError(f"A bucket lasts 1 to 60 minutes, not {minutes}")
    first_minute = f"{parse_minute('bar_minute')} div {minutes} * {minutes}"
    aggregated = docs.groupBy(
        "symbol",
        "trade_date",
        "bar_hour",
        *to_aliased_columns(first_minute=first_minute),
    ).agg(
        *to_aliased_columns(
            price_change=f"sum({to_double('market_change')})", n_bars="count(*)"
        )
    )
    parsed = with_columns(
        aggregated,
        trade_date=parse_trade_date("trade_date"),
        bar_hour=parse_hour("bar_hour"),
    )
    bucket_start = bar_timestamp("trade_date", "bar_hour", "first_minute", zone)
    series = filter_not_null(
        with_column_evaluated_once(parsed, "bucket", bucket_start), "bucket"
    )
    return series.selectExpr("symbol", "bucket", "price_change", "n_bars")


def daily_price_summary(bars: DataFrame) -> DataFrame:
    """Compute open, high, low and close price changes and maximum drawdown per symbol and day."""
    minute_bars = with_columns(
        get_latest_priced_bars(bars),
        fall=f"max(price_change) {_TRADING_DAY_WINDOW} - price_change",
    )
    return minute_bars.groupBy("symbol", "trade_date").agg(
        *to_aliased_columns(
            n_minutes="count(*)",
            first_time="min(bar_time)",
            last_time="max(bar_time)",
            open_change="min_by(price_change, bar_time)",
            close_change="max_by(price_change, bar_time)",
            high_change="max(price_change)",
            low_change="min(price_change)",
            max_drawdown="max(fall)",
        )
    )


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Report duplicates, nulls, conflicting minutes and the longest gap per symbol and day."""
    minute_stats = (
        filter_valid_time_bars(bars)
        .groupBy("symbol", "trade_date", "bar_time")
        .agg(
            *to_aliased_columns(
                n_bars="count(*)",
                n_null="count_if(price_change IS NULL)",
                is_conflict="min(price_change) < max(price_change)",
            )
        )
    )
    gap_expr = f"(unix_seconds(bar_time) - unix_seconds(lag(bar_time) {_TRADING_DAY_WINDOW})) div 60"
    return (
        with_columns(minute_stats, gap=gap_expr)
        .groupBy("symbol", "trade_date")
        .agg(
            *to_aliased_columns(
                n_bars="sum(n_bars)",
                n_minutes="count(*)",
                n_null="sum(n_null)",
                n_conflicts="count_if(is_conflict)",
                longest_gap="int(max(gap))",
            )
        )
    )


def approx_change_quantiles(bars: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each symbol's minute-change ``QUANTILES``, with rank error at most ``n / accuracy``.

    Each task builds quantile sketches of its own rows, so only bounded-size sketches are shuffled.
    """
    probabilities = ", ".join(f"{probability}D" for probability in QUANTILES.values())
    summaries = bars.groupBy("symbol").agg(
        *to_aliased_columns(
            n="count(price_change)",
            quantiles=f"percentile_approx(price_change, array({probabilities}), {accuracy})",
        )
    )
    return summaries.filter("n > 0").selectExpr(
        "symbol",
        "n",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )
