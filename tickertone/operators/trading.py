"""Backtesting a trading strategy based on cashtag sentiment."""

from pyspark.sql import DataFrame

from tickertone.functions.sentences import NEUTRAL
from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.functions.times import BUCKET_MINUTES, add_minutes, time_bucket
from tickertone.operators.hashtags import with_bucket
from tickertone.operators.prices import get_latest_priced_bars
from tickertone.operators.reactions import explode_cashtags


def sentiment_positions(
    posts_df: DataFrame, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Compute each symbol's position (``stake``) at bucket end as mean sentiment minus neutral.

    Only cashtag posts ingested before the bucket ends are included, to avoid look-ahead bias.
    """
    is_on_time = f"ingested_at < {add_minutes('bucket', minutes)}"
    on_time_df = explode_cashtags(with_bucket(posts_df, minutes)).filter(is_on_time)
    positions_df = on_time_df.groupBy("symbol", "bucket").agg(
        *to_aliased_columns(stake=f"avg(sentiment) - {NEUTRAL}")
    )
    return positions_df.filter("stake IS NOT NULL")


def forward_returns(bars_df: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Compute ``next_return``, the close-to-close return to the next bucket in the same session.

    A bar's change is relative to the open, so one plus the change is proportional to the price.
    """
    price_levels_df = (
        get_latest_priced_bars(bars_df)
        .groupBy(
            "symbol",
            "trade_date",
            *to_aliased_columns(bucket=time_bucket("bar_time", minutes)),
        )
        .agg(*to_aliased_columns(level="1 + max_by(price_change, bar_time)"))
    )
    lead_expr = "lead(struct(bucket, level)) OVER (PARTITION BY symbol, trade_date ORDER BY bucket)"
    return (
        with_columns(price_levels_df, next=lead_expr)
        .filter(
            f"next.bucket = {add_minutes('bucket', minutes)} AND level > 0 AND next.level > 0"
        )
        .selectExpr(
            "symbol", "trade_date", "bucket", "next.level / level - 1 AS next_return"
        )
    )


def backtest(positions_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Compute the profit per symbol and session from holding each position for one bucket.

    ``long_profit`` is a long-only benchmark with the same position sizes. Costs are excluded.
    """
    sessions_df = (
        positions_df.join(returns_df, ["symbol", "bucket"])
        .groupBy("symbol", "trade_date")
        .agg(
            *to_aliased_columns(
                n_trades="count(*)",
                staked="sum(abs(stake))",
                profit="sum(stake * next_return)",
                long_profit="sum(abs(stake) * next_return)",
            )
        )
    )
    running_total_expr = "sum(profit) OVER (PARTITION BY symbol ORDER BY trade_date)"
    return with_columns(sessions_df, cumulative_profit=running_total_expr)
