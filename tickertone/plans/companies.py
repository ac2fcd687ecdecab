"""Queries on company and symbol sentiment and the associated price reactions."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.sql import literal
from tickertone.operators import companies, reactions, trading
from tickertone.operators.prices import parse_bar_docs
from tickertone.operators.series import fill_gaps
from tickertone.plans.defaults import GUIDE_COMPANY, SPARSE_COMPANY
from tickertone.sources.dataset import Dataset
from tickertone.workspace import materialize


def company_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's mean sentiment per half-hour bucket.

    A post counts once for every company that has an alias somewhere in its hashtags.
    """
    dataset = Dataset(spark, folder)
    return companies.company_sentiment(dataset.posts(), dataset.companies())


def weighted_company_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate company sentiment by author so that a high-volume account can't dominate it.

    Posts are first averaged per author and half-hour bucket. ``author_sentiment`` weights authors
    equally and ``audience_sentiment`` weights them by follower count.
    """
    dataset = Dataset(spark, folder)
    return companies.weighted_company_sentiment(dataset.posts(), dataset.companies())


def spam_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the effect of spam on each company's daily sentiment.

    The spam rules are evaluated as of each stored post's ingestion time.
    """
    dataset = Dataset(spark, folder)
    return companies.spam_effect(dataset.posts(), dataset.companies())


def sentiment_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute one company's mean sentiment in the buckets that only a reference company has.

    The mean is taken over buckets rather than posts, so imputation leaves it unchanged.
    """
    sentiment_df = materialize(company_sentiment(spark, folder).filter("n > 0"))
    series_df, reference_df = (
        sentiment_df.filter(f"company = {literal(name)}").selectExpr(
            "bucket", "mean_sentiment sentiment"
        )
        for name in (SPARSE_COMPANY, GUIDE_COMPANY)
    )
    return fill_gaps(series_df, reference_df, "sentiment")


def cashtag_sentiment_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Join each symbol's price series with the sentiment of the posts that mention it.

    Cashtags such as '$QV' need no alias lookup, so this covers all symbols. Half-hour buckets
    without bars are excluded.
    """
    dataset = Dataset(spark, folder)
    return reactions.cashtag_sentiment_prices(dataset.posts(), dataset.price_series())


def post_price_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price move of each mentioned symbol in the half hour after a post.

    Returns one row per post and symbol with a bar in both the half hour before and the half hour
    after the post.
    """
    dataset = Dataset(spark, folder)
    return reactions.post_price_reaction(dataset.posts(), dataset.bars())


def sentiment_price_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-correlate each company's sentiment and price change at lags of up to six hours.

    Returns one row per company and ``shift`` in half hours. A positive shift means sentiment leads.
    """
    dataset = Dataset(spark, folder)
    tracked_companies = dataset.companies()
    sentiment_df = companies.company_sentiment(dataset.posts(), tracked_companies)
    return reactions.sentiment_price_lags(
        sentiment_df, dataset.price_series(), tracked_companies
    )


def overnight_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Join each company's overnight sentiment with its price change in the next session.

    The window runs from one session's last bar to the next's first, across weekends and holidays.
    """
    dataset = Dataset(spark, folder)
    return reactions.overnight_sentiment(
        dataset.posts(), dataset.bars(), dataset.companies()
    )


def sentiment_trading_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest trading on each symbol's cashtag sentiment with a half-hour holding period.

    Returns one row per symbol and session with a trade. Excludes posts ingested too late to trade
    on and bars whose change is the placeholder '0'.
    """
    dataset = Dataset(spark, folder)
    bars_df = parse_bar_docs(
        dataset.table("bar_docs").filter("market_change <> '0'"), dataset.zone
    )
    return trading.backtest(
        trading.sentiment_positions(dataset.posts()), trading.forward_returns(bars_df)
    )
