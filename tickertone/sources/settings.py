"""The short, hand-kept lists that steer the jobs: keywords, word polarities, companies, symbols.

They become constants in the plans, so that filters and scores need no join and no shuffle, in
batch and in streams. Each is read behind a limit on its length.
"""

from pyspark.sql import Row, SparkSession

from tickertone import schemas
from tickertone.operators.companies import Company
from tickertone.schemas import Schema
from tickertone.sources.readers import read_parquet

MAX_ENTRIES = 100_000


def read_keywords(spark: SparkSession, path: str) -> list[str]:
    """Read the keywords used to filter the post feed."""
    return sorted(
        row.term for row in _collect_config_rows(spark, path, schemas.TRACK_TERM)
    )


def read_lexicon(spark: SparkSession, path: str) -> dict[str, int]:
    """Read the lexicon as a mapping from lowercase word to polarity."""
    return {
        row.word: row.polarity
        for row in _collect_config_rows(spark, path, schemas.LEXICON)
    }


def read_symbols(spark: SparkSession, path: str) -> list[str]:
    """Read the listed stock symbols."""
    return sorted(
        row.symbol for row in _collect_config_rows(spark, path, schemas.TICKER)
    )


def read_companies(spark: SparkSession, path: str) -> list[Company]:
    """Read the tracked companies, dropping empty aliases because they would match every post."""
    return sorted(
        Company(row.company, row.symbol, tuple(filter(None, row.aliases)))
        for row in _collect_config_rows(spark, path, schemas.COMPANY)
    )


def _collect_config_rows(spark: SparkSession, path: str, schema: Schema) -> list[Row]:
    rows = read_parquet(spark, path, schema).take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ValueError(
            f"{path} is a settings list and may have {MAX_ENTRIES} rows at most"
        )
    return rows
