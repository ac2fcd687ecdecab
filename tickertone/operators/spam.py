"""Rule-based spam detection. A post is spam if it fails any of the seven rules."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickertone.functions.numbers import follower_ratio
from tickertone.functions.sql import with_columns
from tickertone.functions.text import contains_any, extract_hashtags, text_length
from tickertone.functions.times import account_age_days

# Phrases that solicit reposts and follows.
FOLLOW_BAIT = (
    "rt and follow",
    "rt & follow",
    "rt+follow",
    "follow and rt",
    "follow & rt",
    "follow+rt",
)


@dataclass(frozen=True)
class SpamThresholds:
    """Thresholds for the spam rules. A value equal to its threshold fails the rule."""

    account_days: int = 1
    statuses: int = 50
    follower_ratio: float = 0.01
    description_length: int = 20
    hashtags: int = 5
    text_length: int = 20
    bait: tuple[str, ...] = FOLLOW_BAIT


def spam_rules(
    posts_df: DataFrame,
    as_of: str = "ingested_at",
    thresholds: SpamThresholds = SpamThresholds(),
) -> DataFrame:
    """Add one boolean column per rule (true if passed) and the overall ``is_spam`` flag.

    A rule fails when a required value is null. Account age is computed as of the ``as_of`` column.
    """
    rules = _rule_exprs(as_of, thresholds)
    return with_columns(
        with_columns(posts_df, **rules), is_spam=f"NOT ({' AND '.join(rules)})"
    )


def flag_spam(
    posts_df: DataFrame,
    as_of: str = "ingested_at",
    thresholds: SpamThresholds = SpamThresholds(),
) -> DataFrame:
    """Add only the ``is_spam`` flag. No rows are dropped."""
    return with_columns(
        posts_df,
        is_spam=f"NOT ({' AND '.join(_rule_exprs(as_of, thresholds).values())})",
    )


def _rule_exprs(as_of: str, thresholds: SpamThresholds) -> dict[str, str]:
    ratio_expr = follower_ratio("followers_count", "friends_count")
    has_audience = f"{ratio_expr} > {thresholds.follower_ratio}D"
    rules = {
        "age_ok": f"{account_age_days('user_created_at', as_of)} > {thresholds.account_days}",
        "activity_ok": f"statuses_count > {thresholds.statuses}",
        "audience_ok": f"if(friends_count = 0, followers_count > 0, {has_audience})",
        "description_ok": f"{text_length('user_description')} > {thresholds.description_length}",
        "tags_ok": f"array_size({extract_hashtags('text')}) < {thresholds.hashtags}",
        "length_ok": f"{text_length('text')} > {thresholds.text_length}",
        "bait_ok": f"NOT {contains_any('lower(text)', thresholds.bait)}",
    }
    return {name: f"(({predicate}) IS TRUE)" for name, predicate in rules.items()}


RULE_COLUMNS = tuple(_rule_exprs("ingested_at", SpamThresholds()))
