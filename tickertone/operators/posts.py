"""Transform feed statuses into posts for storage. Enrichment supports batch and streaming."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickertone import schemas
from tickertone.functions.numbers import follower_ratio
from tickertone.functions.sentences import weighted_sentiment
from tickertone.functions.sql import (
    with_columns,
    with_column_evaluated_once,
    is_in,
    literal,
    to_aliased_columns,
)
from tickertone.functions.text import (
    contains_any,
    extract_hashtags,
    text_length,
    word_tokens,
)
from tickertone.operators.sentiment import Scorer, score_sentences
from tickertone.operators.spam import SpamThresholds, flag_spam

LANGUAGE = "en"


def filter_language(statuses: DataFrame, lang: str = LANGUAGE) -> DataFrame:
    """Keep statuses written in ``lang``, regardless of the author's profile language."""
    return statuses.filter(f"lang = {literal(lang)}")


def filter_keywords(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep statuses with a token equal to a keyword, ignoring case: '#Fund' matches 'fund'."""
    flagged = with_column_evaluated_once(
        statuses, "has_keyword", _has_keyword(keywords)
    )
    return flagged.filter("has_keyword").drop("has_keyword")


def filter_watchlist(posts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Keep posts whose lowercased hashtags contain any of the terms as a substring."""
    return posts.filter(contains_any("lower(hashtags)", terms))


def with_ingest_time(statuses: DataFrame, now: str = "received_at") -> DataFrame:
    """Add ``ingested_at`` from the collector's arrival time, so replays are deterministic.

    Pass ``now='current_timestamp()'`` for a feed without arrival times.
    """
    return with_columns(statuses, ingested_at=now)


def flatten_posts(statuses: DataFrame) -> DataFrame:
    """Flatten the geo and profile structs, and add text length, hashtags and follower ratio."""
    return statuses.selectExpr(
        "* EXCEPT (geo, profile)",
        "geo.*",
        "profile.*",
        f"{text_length('text')} AS text_length",
        f"array_join({extract_hashtags('text')}, ' ') AS hashtags",
        f"{follower_ratio('profile.followers_count', 'profile.friends_count')} AS follower_ratio",
    )


def select_tracked(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return flattened, unscored English posts that match a keyword."""
    return flatten_posts(
        with_ingest_time(filter_keywords(filter_language(statuses), keywords))
    )


def is_tracked(keywords: Sequence[str]) -> str:
    """Return a SQL predicate matching the statuses that ``select_tracked`` keeps."""
    return f"(lang = {literal(LANGUAGE)} AND {_has_keyword(keywords)})"


@dataclass(frozen=True)
class EnrichmentConfig:
    """Enrichment settings: tracked keywords, a lexicon or model scorer, and spam thresholds."""

    keywords: Sequence[str]
    scorer: Scorer
    spam: SpamThresholds = SpamThresholds()

    def apply(self, statuses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Filter, flatten, score and spam-flag statuses, passing through the ``keep`` columns."""
        scored = score_sentences(select_tracked(statuses, self.keywords), self.scorer)
        posts = with_columns(scored, sentiment=weighted_sentiment("sentences"))
        return flag_spam(posts, thresholds=self.spam).selectExpr(
            *schemas.POST, "is_spam", *keep
        )


def keyword_yield(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count each keyword's total matches, English matches and English matches exclusive to it."""
    keyword_tokens = f"filter({word_tokens('text')}, token -> {_is_keyword(keywords)})"
    matched = with_column_evaluated_once(
        statuses, "words", f"array_distinct(transform({keyword_tokens}, t -> lower(t)))"
    )
    counts = (
        matched.selectExpr(
            f"lang = {literal(LANGUAGE)} AS is_english",
            "size(words) = 1 AS is_alone",
            "explode(words) AS word",
        )
        .groupBy("word")
        .agg(
            *to_aliased_columns(
                n_matches="count(*)",
                n_english="count_if(is_english)",
                n_sole="count_if(is_english AND is_alone)",
            )
        )
    )
    # Keywords that differ only in case match the same statuses, so neither has exclusive matches.
    keyword_counts = Counter(keyword.lower() for keyword in keywords)
    is_duplicate = is_in("word", (word for word, n in keyword_counts.items() if n > 1))
    keywords_expr = f"CAST(array({', '.join(map(literal, keywords))}) AS array<string>)"
    terms = statuses.sparkSession.sql(
        f"SELECT col term, lower(col) word FROM explode({keywords_expr})"
    )
    return terms.join(counts, "word", "left").selectExpr(
        "term",
        "nvl(n_matches, 0) AS n_matches",
        "nvl(n_english, 0) AS n_english",
        f"if({is_duplicate}, 0, nvl(n_sole, 0)) AS n_sole",
    )


def _has_keyword(keywords: Sequence[str]) -> str:
    return f"exists({word_tokens('text')}, token -> {_is_keyword(keywords)})"


def _is_keyword(keywords: Sequence[str]) -> str:
    return is_in("lower(token)", (keyword.lower() for keyword in keywords))
