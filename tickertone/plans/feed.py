"""Queries on the post feed."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.text import only_words
from tickertone.operators import posts, spam
from tickertone.sources.dataset import Dataset
from tickertone.sources.feed import (
    audit_feed_lines,
    select_rejected_lines,
    parse_feed_lines,
)


def keyword_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count each tracked keyword's total and exclusive matches.

    Returns one row per keyword, including those with no matches. A keyword whose ``n_sole`` is 0
    can be dropped from the filter without losing a post.
    """
    dataset = Dataset(spark, folder)
    return posts.keyword_yield(
        dataset.table("statuses", spread=True), dataset.keywords()
    )


def spam_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven spam rule results and the ``is_spam`` flag for each received status.

    The rules check the account's age, activity, audience and description, and the text's hashtags,
    length and follow bait. Use this to see how many posts each rule flags before tuning it.
    """
    statuses_df = Dataset(spark, folder).table("statuses", spread=True)
    flattened_df = statuses_df.selectExpr("post_id", "received_at", "text", "profile.*")
    return spam.spam_rules(flattened_df, as_of="received_at").selectExpr(
        "post_id", "received_at", *spam.RULE_COLUMNS, "is_spam"
    )


def plain_words(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only the alphanumeric words in each status's text and author description.

    Tokens containing punctuation are dropped entirely, which removes hashtags, mentions and links.
    """
    statuses_df = Dataset(spark, folder).table("statuses", spread=True)
    return statuses_df.selectExpr(
        "post_id",
        f"{only_words('text')} AS plain_text",
        f"{only_words('profile.user_description')} AS plain_description",
    )


def feed_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the post, notice, blank and malformed lines in each raw feed file.

    Returns one row per file. ``n_posts`` below ``n_statuses`` means the feed delivered duplicates.
    """
    return audit_feed_lines(Dataset(spark, folder).table("feed_lines", spread=True))


def feed_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw feed lines that a load would quarantine, with the rejection reason."""
    return select_rejected_lines(
        parse_feed_lines(Dataset(spark, folder).table("feed_lines", spread=True))
    )
