"""Read the document store's post and price collections, and export them as JSON Lines.

Readers take a format: 'parquet' for a copy of the collection, 'json' for its export, or 'table'
for a table maintained by one of this library's jobs.
"""

from collections.abc import Mapping
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession

from tickertone import schemas
from tickertone.functions.numbers import to_double
from tickertone.functions.sql import with_columns, literal
from tickertone.functions.times import (
    BUCKET_MINUTES,
    EXCHANGE_ZONE,
    format_timestamp,
    parse_instant,
)
from tickertone.operators.prices import (
    get_latest_fetched_bars,
    parse_bar_docs,
    resample_bar_docs,
    resample_prices,
)
from tickertone.schemas import Schema
from tickertone.sources.readers import read_lines, read_parquet
from tickertone.sources.staging import OutputFolder

# Maps each post column to its JSON key in the document store.
POST_KEYS = {
    "doc_id": "_id",
    "post_id": "tweet_id",
    "user_id": "UserID",
    "ingested_at": "date",
    "created_at": "StatusCreatedAt",
    "text": "Text",
    "text_length": "TextLength",
    "hashtags": "HashTags",
    "sentiment": "Sentiment",
    "latitude": "GeoLatitude",
    "longitude": "GeoLongitude",
    "follower_ratio": "UserFollowersRatio",
    "user_name": "UserName",
    "user_screen_name": "UserScreenName",
    "user_description": "UserDescription",
    "user_location": "UserLocation",
    "user_lang": "UserLang",
    "user_verified": "UserVerification",
    "user_created_at": "UserCreated",
    "followers_count": "UserFollowersCount",
    "friends_count": "UserFriendsCount",
    "favourites_count": "UserFavouritesCount",
    "statuses_count": "UserStatusCount",
}

# Maps each bar column to its JSON key in the document store.
BAR_KEYS = {
    "doc_id": "_id",
    "bar_id": "ticker_scrap_id",
    "symbol": "ticker_scrape_symbol",
    "trade_date": "date",
    "bar_hour": "hour",
    "bar_minute": "minute",
    "market_change": "marketChangeOverTime",
}


def parse_post_docs(docs: DataFrame) -> DataFrame:
    """Parse the posts' string-encoded timestamps and numbers. Invalid values become null."""
    parsers = {"timestamp": parse_instant, "double": to_double}
    string_columns = {name for name, dtype in docs.dtypes if dtype == "string"}
    return with_columns(
        docs,
        **{
            name: parsers[dtype](name)
            for name, dtype in schemas.STRING_ENCODED_FIELDS.items()
            if name in string_columns
        },
    )


def audit_post_docs(docs: DataFrame) -> DataFrame:
    """Parse posts and add ``bad_fields``, listing the non-empty fields that failed to parse."""
    columns = sorted(schemas.STRING_ENCODED_FIELDS)
    posts = parse_post_docs(with_columns(docs, stored=f"struct({', '.join(columns)})"))
    bad_field_exprs = ", ".join(
        f"if(stored.{c} <> '' AND {c} IS NULL, '{c}', NULL)" for c in columns
    )
    return with_columns(posts, bad_fields=f"concat_ws(',', {bad_field_exprs})").drop(
        "stored"
    )


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read all posts with typed columns. Invalid values never fail the read."""
    if fmt == "table":
        return parse_post_docs(spark.read.parquet(path).drop("id_range"))
    return parse_post_docs(
        _read_collection(spark, path, fmt, schemas.POST_DOC, POST_KEYS)
    )


def read_bars(
    spark: SparkSession, path: str, fmt: str = "parquet", zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Read all minute bars with typed columns. Invalid values never fail the read."""
    if fmt == "table":
        return spark.read.parquet(path)
    return parse_bar_docs(
        _read_collection(spark, path, fmt, schemas.BAR_DOC, BAR_KEYS), zone
    )


def read_price_series(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    minutes: int = BUCKET_MINUTES,
    zone: str = EXCHANGE_ZONE,
) -> DataFrame:
    """Return the summed price change per symbol and time bucket.

    For an ingested table, only the latest fetch of each minute bar is used.
    """
    if fmt == "table":
        bars = read_bars(spark, path, fmt)
        has_fetch_id = "fetch_id" in bars.columns
        return resample_prices(
            get_latest_fetched_bars(bars) if has_fetch_id else bars, minutes
        )
    docs = _read_collection(spark, path, fmt, schemas.BAR_DOC, BAR_KEYS)
    return resample_bar_docs(docs, minutes, zone)


def export_posts(posts: DataFrame, path: str) -> None:
    """Export typed posts, stored or newly ingested, with the store's field names and encodings."""
    time_columns = [
        name
        for name, dtype in schemas.STRING_ENCODED_FIELDS.items()
        if dtype == "timestamp"
    ]
    encoded = with_columns(
        posts,
        sentiment="string(sentiment)",
        **{name: format_timestamp(name) for name in time_columns},
        **{
            name: f"nvl(CAST({name} AS VARIANT), CAST('' AS VARIANT))"
            for name in schemas.GEO
        },
    )
    _write_json_lines(to_documents(encoded, POST_KEYS), path)


def export_bar_docs(docs: DataFrame, path: str) -> None:
    """Export the price collection with the store's field names."""
    _write_json_lines(to_documents(docs, BAR_KEYS), path)


def export_bars(bars: DataFrame, path: str) -> None:
    """Export ingested bars with the store's field names and encodings.

    All values are strings, with 'null' for an unparseable price change. The only exception is a
    defaulted change, which is written as the number 0.
    """
    change_string_expr = "CAST(nvl(string(price_change), 'null') AS VARIANT)"
    encoded = with_columns(
        bars,
        trade_date="replace(string(trade_date), '-')",
        bar_hour="lpad(bar_hour, 2, '0')",
        bar_minute="lpad(bar_minute, 2, '0')",
        market_change=f"if(is_defaulted, CAST(0 AS VARIANT), {change_string_expr})",
    )
    export_bar_docs(encoded, path)


def to_documents(df: DataFrame, json_keys: Mapping[str, str]) -> DataFrame:
    """Serialize each row to a JSON ``document``, omitting nulls. ``doc_id`` is optional."""
    columns = [
        column for column in json_keys if column != "doc_id" or column in df.columns
    ]
    fields = ", ".join(f"{column} AS `{json_keys[column]}`" for column in columns)
    return df.selectExpr(f"to_json(struct({fields})) AS document")


def from_documents(
    documents: DataFrame, schema: Schema, json_keys: Mapping[str, str]
) -> DataFrame:
    """Parse each JSON ``document`` into columns, keeping the raw document as the last column."""
    json_schema = schemas.sql_type(
        {key: schema[column] for column, key in json_keys.items()}
    )
    parsed = with_columns(
        documents, fields=f"from_json(document, {literal(json_schema)})"
    )
    return parsed.selectExpr(
        *(f"fields.`{key}` AS {column}" for column, key in json_keys.items()),
        "document",
    )


def _write_json_lines(documents: DataFrame, path: str) -> None:
    """Write JSON Lines files, replacing any previous export in the same directory."""
    output = OutputFolder(documents.sparkSession, path)
    previous_files = [name for name in output.entries() if fnmatch(name, "part-*.txt")]
    output.change(documents.write.text, replacing=previous_files)


def _read_collection(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: Schema,
    json_keys: Mapping[str, str],
) -> DataFrame:
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    if fmt == "json":
        lines = read_lines(spark, path).filter("trim(raw_line) <> ''")
        return from_documents(
            lines.selectExpr("raw_line AS document"), schema, json_keys
        )
    raise ValueError(f"A collection is 'parquet', 'json' or 'table', not {fmt!r}")
