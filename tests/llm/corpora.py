"""Synthetic test documents: prose in artificial languages, low-quality text and edge cases."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import create_df

SYLLABLES = {
    "north": "ka ri to sk vo ul en dr ak ne".split(),
    "south": "la mi ño ra do sa que te lo ne".split(),
    "east": "ши да но ре ка ту ми ло зо не".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "content key row salt score kept keep fingerprint component_id ids length offset piece start"
    " rank position place run id digest words paragraph stratum lot counts found n_tokens votes"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's we'll they're I'M o'clock 's ''s",
    "tabs\tand  two spaces \n\n and a trailing one ",
    "no break em\u0085next\x1cseparator\x00null",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ 日本語のテキスト 😀👍🏽 é ½²٣",
    "before<|endoftext|>after <|endoftext|> <|endoftext",
    "12345 67.89 !!!??? ------",
    "a" * 5001,
]


def prose(chance: random.Random, n_words: int, language: str = "north") -> str:
    """Generate sentences of random one- to four-syllable words. Short words repeat often."""
    words = []
    for i in range(n_words):
        word = "".join(
            chance.choices(SYLLABLES[language], k=chance.choice([1, 1, 2, 3, 3, 4]))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + ("." if i == n_words - 1 or chance.random() < 0.1 else ""))
    return " ".join(words)


def junk(chance: random.Random, n_words: int) -> str:
    """Generate low-quality text: a nav menu, all-caps spam, symbol noise or repeated words."""
    words = prose(chance, n_words).split()
    return chance.choice(
        [
            " | ".join(word for word in words if len(word) > 4),
            " ".join(f"{word.upper()}!!" for word in words[:10] * (n_words // 10)),
            " ".join(word + chance.choice(["###", "$$", "**"]) for word in words),
            " ".join(word for word in words[:4] for _ in range(n_words // 4)),
        ]
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(random.Random(0), 30_000)]))
    return [
        *rows,
        rows[4],
        (5, "Another text with a taken id."),
        (None, "A text without an id."),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], lang: str | None = None
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) rows, plus columns with conflicting names."""
    schema = {"doc_id": "bigint", "text": "string", "lang": "string"}
    docs = create_df(spark, schema, [(*row, lang)[:3] for row in rows])
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))).coalesce(
        2
    )
