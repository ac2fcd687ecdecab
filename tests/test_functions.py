"""Tests for row-level functions on edge cases and against Python reference implementations."""

import re
from datetime import UTC, date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tickertone.functions import json, numbers, sentences, text, times
from tickertone.functions.sql import identifier, literal
from tickertone.operators.sentiment import score_texts

LEXICON = {"good": 1, "bad": -1, "superb": 2, "flat": 0}
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression: str, values: list) -> list:
    """Evaluate a SQL expression over ``values``, exposed as column ``v``."""
    df = spark.createDataFrame(pa.table({"v": values}))
    return df.selectExpr(f"{expression} AS result").toArrow()["result"].to_pylist()


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


_BAR_TIME_EXPRS = (
    times.parse_trade_date("split(v, ' ')[0]"),
    times.parse_hour("split(v, ' ')[1]"),
    times.parse_minute("split(v, ' ')[2]"),
)

CASES = {
    "extract_hashtags": (
        text.extract_hashtags("v"),
        {
            "a\n#x  #y, # #z\n#w ": ["#y,", "#", "#z\n#w"],
            "none": [],
            "": [],
            None: None,
        },
    ),
    "only_words": (
        text.only_words("v"),
        {"buy $QV now! at  150": "buy at 150", "end\n café a\tb": "", None: ""},
    ),
    "text_length": (text.text_length("v"), {"a😀": 3, "é": 1, "": 0, None: None}),
    "cashtags": (
        text.extract_cashtags("v"),
        {"$krz.b $QV. $qv $5": ["KRZ.B", "QV"], "$a.b.c": ["A.B"]},
    ),
    "mentions": (
        text.extract_mentions("v"),
        {"RT @A_1: hi @a_1, me@b @": ["a_1", "b"]},
    ),
    "to_double": (
        numbers.to_double("v"),
        {"1.0E-4": 0.0001, "-2": -2.0, "+1e308": 1e308}
        | dict.fromkeys(
            ["null", "NaN", "Infinity", "1e999", "", " 1", "1\n", "1d", None]
        ),
    ),
    "sentiment_to_int": (
        numbers.sentiment_to_int("v"),
        {
            "2.7": 2,
            "-1.5": -1,
            "2147483647.9": 2**31 - 1,
            "2147483648": None,
            "NaN": None,
        },
    ),
    "follower_ratio": (numbers.follower_ratio("3", "v"), {2: 1.5, 0: None, None: None}),
    "bin_right_closed": (
        numbers.bin_right_closed("v", [0, 1, 2]),
        {0.0: None, 1.0: 0, 1.5: 1, 2.0: 1, 2.1: None},
    ),
    "parse_instant": (
        times.parse_instant("v"),
        {"2018-12-03T08:31:05.000-0600": utc(2018, 12, 3, 14, 31, 5)}
        | dict.fromkeys(
            [
                "2018-11-31T08:31:05.000-0600",
                "2018-12-03T08:31:60.000-0600",
                "2018-12-03T08:31:05.000+1801",
                "2018-12-03T08:31:05-0600",
                "",
            ]
        ),
    ),
    "half_hour": (
        times.time_bucket("v"),
        {
            utc(2023, 1, 1, 10, 29, 59): utc(2023, 1, 1, 10, 0),
            utc(2023, 1, 1, 10, 30): utc(2023, 1, 1, 10, 30),
            utc(1969, 12, 31, 23, 59, 59, 5): utc(1969, 12, 31, 23, 30),
        },
    ),
    "uneven_bucket": (
        times.time_bucket("v", 45),
        {utc(2023, 1, 1, 10, 50): utc(2023, 1, 1, 10, 45)},
    ),
    "utc_week": (
        times.utc_week("v"),
        {
            utc(2023, 10, 8, 23, 59): date(2023, 10, 2),
            utc(2023, 10, 9): date(2023, 10, 9),
        },
    ),
    "account_age_days": (
        times.account_age_days("v", "timestamp'2023-01-03 12:00:00Z'"),
        {utc(2023, 1, 1, 12, 1): 1, utc(2023, 1, 1, 12, 0): 2},
    ),
    "bar_timestamp": (
        times.bar_timestamp(*_BAR_TIME_EXPRS),
        {
            "20181203 09 31": utc(2018, 12, 3, 14, 31),
            "20231002 09 31": utc(2023, 10, 2, 13, 31),
            "20231105 01 30": utc(2023, 11, 5, 5, 30),
        }
        | dict.fromkeys(
            ["20230312 02 30", "20231131 10 00", "20231002 9 31", "20231002 09 60"]
        ),
    ),
    "bar_id": (times.bar_key("'QV'", "v")["bar_id"], {"09:30": "QV0930"}),
    "split_sentences": (
        sentences.split_sentences("v"),
        {
            " Up 1.5%.  Really?!\nYes ": ["Up 1.5%.", "Really?!", "Yes"],
            " \n": [],
            "a.\xa0b": ["a.\xa0b"],
        },
    ),
    "lexicon_class": (
        sentences.lexicon_class("v", LEXICON),
        {
            "GOOD, good": 4,
            "superb superb": 4,
            "bad bad bad": 0,
            "goodness flat": 2,
            "": 2,
        },
    ),
    "empty_lexicon": (sentences.lexicon_class("v", {}), {"good": 2}),
    "parse_strictly": (
        json.parse_strictly("v", "array<struct<a: int>>"),
        {' [{"a": 1}] ': [{"a": 1}], "[]": []}
        | dict.fromkeys(
            ['[{"a": 1}] x', '[{"a": 1}', '{"a": 1}', "[], []", "[{'a': 1}]"]
        )
        | dict.fromkeys(["", None]),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_function_on_edge_cases(spark, name):
    expression, expected = CASES[name]
    assert dict(zip(expected, evaluate(spark, expression, list(expected)))) == expected


def test_sql_quoting_preserves_special_characters(spark):
    special_chars = 'it\'s \\n \\ ${env:HOME} `x` "y" %_ \n 😀'
    result = spark.sql(f"SELECT {literal(special_chars)} AS {identifier('a.`b`')}")
    assert result.first().asDict() == {"a.`b`": special_chars}


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError, match="increasing"):
        numbers.bin_right_closed("v", [1, 1])
    with pytest.raises(ValueError, match="60 minutes"):
        times.time_bucket("v", 90)


def test_sentiment_is_weighted_by_sentence_length(spark):
    texts = ["Good day. Bad, bad day!", "So good. Bad day.", ""]
    assert_rows_equal(
        score_texts(spark.createDataFrame(pa.table({"text": texts})), LEXICON),
        [(texts[0], 2, 27 / 22, 0), (texts[1], 2, 2.0, 3), ("", 0, None, None)],
    )


TEXT_FRAGMENTS = st.sampled_from(
    [*LEXICON, "BAD", "x", "😀", ".", "!", "?", " ", " ", "\n", "\xa0"]
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, min_size=5, max_size=25).map("".join),
        min_size=40,
        max_size=40,
    )
)
def test_weighted_sentiment_matches_python_reference(spark, texts):
    def reference_score(post: str) -> float | None:
        total = length = 0
        for sentence in re.split(r"(?<=[.!?])[ \n]", post):
            code_units = len(sentence.strip(" \n").encode("utf-16-le")) // 2
            polarity = sum(
                LEXICON.get(word, 0)
                for word in re.findall("[a-z0-9]+", sentence.lower())
            )
            total = total + code_units * min(4, max(0, 2 + polarity))
            length = length + code_units
        return total / length if length else None

    result = score_texts(spark.createDataFrame(pa.table({"text": texts})), LEXICON)
    assert_rows_equal(
        result.select("text", "weighted_sentiment"),
        [(t, reference_score(t)) for t in texts],
    )


OFFSETS = st.integers(-18 * 60, 18 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
INSTANTS = st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=OFFSETS)


@HYPOTHESIS_SETTINGS
@given(st.lists(INSTANTS, min_size=40, max_size=40))
def test_timestamp_parsing_and_formatting_match_python(spark, instants):
    def format_instant(instant: datetime) -> str:
        return (
            f"{instant:%Y-%m-%dT%H:%M:%S}.{instant.microsecond // 1000:03d}{instant:%z}"
        )

    round_trip_expr = times.format_timestamp(times.parse_instant("v"))
    expected = [format_instant(instant.astimezone(UTC)) for instant in instants]
    assert (
        evaluate(
            spark, round_trip_expr, [format_instant(instant) for instant in instants]
        )
        == expected
    )
