"""Company sentiment, with posts matched to companies by hashtag."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickertone.functions.sql import is_in, literal, to_aliased_columns
from tickertone.functions.text import contains_any
from tickertone.functions.times import BUCKET_MINUTES, utc_date
from tickertone.operators.hashtags import with_bucket
from tickertone.operators.spam import flag_spam


class Company(NamedTuple):
    """A company, its stock symbol, and the lower-case aliases used to match its hashtags."""

    name: str
    symbol: str
    aliases: tuple[str, ...]


def tag_companies(posts: DataFrame, companies: Sequence[Company]) -> DataFrame:
    """Return one row per post and matching ``company``.

    A company matches if any of its aliases is a substring of the post's lower-cased hashtags.
    """
    aliases = sorted({alias for company in companies for alias in company.aliases})
    matched_posts = posts.filter(contains_any("lower(hashtags)", aliases))
    matches_alias = "exists(c.aliases, word -> contains(lower(hashtags), word))"
    return _explode_matching_companies(matched_posts, companies, matches_alias)


def symbols_to_companies(df: DataFrame, companies: Sequence[Company]) -> DataFrame:
    """Return one row per input row and ``company`` with a matching ``symbol``."""
    matched_rows = df.filter(is_in("symbol", (company.symbol for company in companies)))
    return _explode_matching_companies(matched_rows, companies, "c.symbol = symbol")


def company_sentiment(
    posts: DataFrame, companies: Sequence[Company], minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Compute mean sentiment per company and bucket.

    ``n`` counts the scored posts and ``n_posts`` counts all posts.
    """
    return (
        tag_companies(with_bucket(posts, minutes), companies)
        .groupBy("company", "bucket")
        .agg(
            *to_aliased_columns(
                mean_sentiment="avg(sentiment)",
                n="count(sentiment)",
                n_posts="count(*)",
            )
        )
    )


def weighted_company_sentiment(
    posts: DataFrame, companies: Sequence[Company], minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Average per-author sentiment by company and bucket, unweighted and follower-weighted."""
    author_means = (
        tag_companies(with_bucket(posts, minutes), companies)
        .filter("sentiment IS NOT NULL")
        .groupBy("company", "bucket", "user_id")
        .agg(
            *to_aliased_columns(
                opinion="avg(sentiment)", weight="greatest(max(followers_count), 0)"
            )
        )
    )
    return author_means.groupBy("company", "bucket").agg(
        *to_aliased_columns(
            n_authors="count(*)",
            author_sentiment="avg(opinion)",
            audience_sentiment="try_divide(sum(opinion * weight), sum(weight))",
        )
    )


def spam_effect(posts: DataFrame, companies: Sequence[Company]) -> DataFrame:
    """Compute each company's daily mean sentiment for all, non-spam and spam posts."""
    return (
        flag_spam(tag_companies(with_bucket(posts), companies))
        .groupBy("company", *to_aliased_columns(post_date=utc_date("created_at")))
        .agg(
            *to_aliased_columns(
                n_posts="count(*)",
                n_spam="count_if(is_spam)",
                all_sentiment="avg(sentiment)",
                clean_sentiment="avg(if(is_spam, NULL, sentiment))",
                spam_sentiment="avg(if(is_spam, sentiment, NULL))",
            )
        )
    )


def companies_array_literal(companies: Sequence[Company]) -> str:
    """Render the companies as a SQL array-of-structs literal."""
    structs = ", ".join(
        f"struct({literal(name)}, {literal(symbol)}, array({', '.join(map(literal, aliases))}))"
        for name, symbol, aliases in companies
    )
    fields = "company: string, symbol: string, aliases: array<string>"
    return f"CAST(array({structs}) AS array<struct<{fields}>>)"


def _explode_matching_companies(
    df: DataFrame, companies: Sequence[Company], condition: str
) -> DataFrame:
    matches_expr = f"filter({companies_array_literal(companies)}, c -> {condition})"
    return df.selectExpr("*", f"explode({matches_expr}.company) AS company")
