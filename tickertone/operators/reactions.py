"""Join posts to prices to relate a symbol's sentiment to its price moves around the same time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.functions.text import extract_cashtags
from tickertone.functions.times import BUCKET_MINUTES, add_minutes, utc_date
from tickertone.operators.companies import (
    Company,
    companies_array_literal,
    symbols_to_companies,
    tag_companies,
)
from tickertone.operators.hashtags import with_bucket
from tickertone.operators.prices import daily_price_summary, get_latest_priced_bars
from tickertone.workspace import broadcast_if_small, materialize

NUM_SALTS = 256


def explode_cashtags(posts: DataFrame) -> DataFrame:
    """Return one row per post and ``symbol`` mentioned as a cashtag in its text."""
    candidates = posts.filter("contains(text, '$')")
    return candidates.selectExpr("*", f"explode({extract_cashtags('text')}) AS symbol")


def cashtag_sentiment(posts: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Compute post count and mean sentiment per mentioned symbol and bucket."""
    return (
        explode_cashtags(with_bucket(posts, minutes))
        .groupBy("symbol", "bucket")
        .agg(*to_aliased_columns(n_posts="count(*)", mean_sentiment="avg(sentiment)"))
    )


def cashtag_sentiment_prices(
    posts: DataFrame, series: DataFrame, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Left-join the price series to cashtag post counts and mean sentiment on symbol and bucket."""
    return series.join(
        cashtag_sentiment(posts, minutes), ["symbol", "bucket"], "left"
    ).selectExpr(
        "symbol",
        "bucket",
        "price_change",
        "nvl(n_posts, 0) AS n_posts",
        "mean_sentiment",
    )


def post_price_reaction(
    posts: DataFrame, bars: DataFrame, minutes: int = 30
) -> DataFrame:
    """Compute each mentioned symbol's price move between the last bars before and after a post.

    Both bars must be within ``minutes`` of the post. They are looked up once per distinct symbol,
    minute and salt. Salting the join key spreads high-volume minutes across tasks to reduce skew.
    """
    mentions = materialize(
        explode_cashtags(with_bucket(posts)).selectExpr(
            "doc_id",
            "symbol",
            "sentiment",
            "created_at",
            f"{_epoch_minute('created_at')} AS minute",
            f"pmod(xxhash64(doc_id), {NUM_SALTS}) AS salt",
        )
    )
    join_keys = ["symbol", "minute", "salt"]
    matched_bars = _asof_join_bars(
        mentions.select(*join_keys).distinct(), get_latest_priced_bars(bars), minutes
    )
    return (
        mentions.join(matched_bars.dropna(), join_keys)
        .filter(f"before.bar_time >= {add_minutes('created_at', -minutes)}")
        .selectExpr(
            "doc_id",
            "symbol",
            "sentiment",
            "before.bar_time AS before_time",
            "after.bar_time AS after_time",
            "before.price_change AS change_before",
            "after.price_change AS change_after",
            "after.price_change - before.price_change AS move",
        )
    )


def sentiment_price_lags(
    company_series: DataFrame,
    price_series: DataFrame,
    companies: Sequence[Company],
    max_shift: int = 12,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Cross-correlate each company's sentiment with its price change ``shift`` buckets later.

    The correlation is null if there are fewer than three pairs or either series is constant.
    """
    shift_expr = f"explode(sequence({-max_shift}, {max_shift})) AS shift"
    sentiment = company_series.selectExpr(
        "company", "bucket", "mean_sentiment AS mood", shift_expr
    )
    prices = symbols_to_companies(price_series, companies).selectExpr(
        "company", "bucket", "price_change AS price"
    )
    pairs = (
        with_columns(sentiment, bucket=add_minutes("bucket", f"shift * {minutes}"))
        .join(prices, ["company", "bucket"])
        .dropna()
    )
    all_shifts = company_series.sparkSession.sql(
        f"SELECT company, {shift_expr} FROM inline({companies_array_literal(companies)})"
    )
    correlation_expr = """
        CASE WHEN count(mood) >= 3 AND min(mood) < max(mood) AND min(price) < max(price)
             THEN try_divide(covar_pop(mood, price), stddev_pop(mood) * stddev_pop(price)) END"""
    return (
        pairs.unionByName(all_shifts, allowMissingColumns=True)
        .groupBy("company", "shift")
        .agg(*to_aliased_columns(n_pairs="count(mood)", correlation=correlation_expr))
    )


def overnight_sentiment(
    posts: DataFrame, bars: DataFrame, companies: Sequence[Company]
) -> DataFrame:
    """Aggregate posts made between the previous close and the open, per company and session.

    Each overnight interval is exploded into the dates it spans, which turns the range join into an
    equi-join with only a few candidate intervals per post.
    """
    sessions = symbols_to_companies(daily_price_summary(bars), companies)
    intervals = materialize(
        sessions.selectExpr(
            "company",
            "trade_date",
            "close_change",
            "lag(last_time) OVER (PARTITION BY company ORDER BY trade_date) AS closed_at",
            "first_time AS opened_at",
        ).filter("closed_at IS NOT NULL")
    )
    dates_expr = f"sequence(unix_date({utc_date('closed_at')}), unix_date({utc_date('opened_at')}))"
    company_posts = tag_companies(with_bucket(posts), companies).selectExpr(
        "company",
        "created_at",
        "sentiment",
        f"unix_date({utc_date('created_at')}) AS day",
    )
    intervals_by_day = broadcast_if_small(
        intervals.selectExpr("*", f"explode({dates_expr}) AS day")
    )
    sentiment = (
        company_posts.join(intervals_by_day, ["company", "day"])
        .filter("created_at > closed_at AND created_at < opened_at")
        .groupBy("company", "trade_date")
        .agg(*to_aliased_columns(n_posts="count(*)", mean_sentiment="avg(sentiment)"))
    )
    return intervals.join(sentiment, ["company", "trade_date"], "left").selectExpr(
        "company",
        "trade_date",
        "nvl(n_posts, 0) AS n_posts",
        "mean_sentiment",
        "close_change",
    )


def _asof_join_bars(lookup_keys: DataFrame, bars: DataFrame, minutes: int) -> DataFrame:
    """Add the symbol's last bars at or ``before`` and ``after`` each minute, within ``minutes``.

    Bars are grouped into spans of ``minutes``, one small array per span. Each lookup key joins to
    its own span and the two adjacent ones, so the as-of join runs as an equi-join.
    """

    def last_bar_expr(min_offset: int, max_offset: int) -> str:
        in_range = f"{_epoch_minute('bar.bar_time')} - minute BETWEEN {min_offset} AND {max_offset}"
        return f"max(array_max(filter(bars, bar -> {in_range})))"

    bar_span = f"floor({_epoch_minute('bar_time')} / {minutes})"
    bars_by_span = bars.groupBy("symbol", *to_aliased_columns(span=bar_span)).agg(
        *to_aliased_columns(bars="collect_list(struct(bar_time, price_change))")
    )
    lookup_span = f"floor(minute / {minutes})"
    return (
        with_columns(
            lookup_keys, span=f"explode(sequence({lookup_span} - 1, {lookup_span} + 1))"
        )
        .join(bars_by_span, ["symbol", "span"])
        .groupBy(*lookup_keys.columns)
        .agg(
            *to_aliased_columns(
                before=last_bar_expr(-minutes, 0), after=last_bar_expr(1, minutes)
            )
        )
    )


def _epoch_minute(timestamp: str) -> str:
    return f"floor(unix_seconds({timestamp}) / 60)"
