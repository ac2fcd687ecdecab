"""Explicit input schemas, as ordered mappings from column name to type.

A nested mapping represents a struct. Schemas are never inferred from the data.
"""

from collections.abc import Mapping

Schema = Mapping[str, "str | Schema"]


def sql_type(dtype: str | Schema) -> str:
    """Return the Spark SQL type string for a type name or nested schema."""
    if isinstance(dtype, str):
        return dtype
    fields = ", ".join(
        f"`{name}`: {sql_type(field_type)}" for name, field_type in dtype.items()
    )
    return f"struct<{fields}>"


def ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type(dtype)}" for name, dtype in schema.items())


GEO = {"latitude": "double", "longitude": "double"}

PROFILE = {
    "user_name": "string",
    "user_screen_name": "string",
    "user_description": "string",
    "user_location": "string",
    "user_lang": "string",
    "user_verified": "boolean",
    "user_created_at": "timestamp",
    "followers_count": "int",
    "friends_count": "int",
    "favourites_count": "int",
    "statuses_count": "int",
}

# One message from the post feed.
STATUS = {
    "post_id": "bigint",
    "user_id": "bigint",
    "received_at": "timestamp",
    "created_at": "timestamp",
    "text": "string",
    "lang": "string",
    "geo": GEO,
    "profile": PROFILE,
}

# The same message as written to a JSON Lines file by a collector.
STATUS_JSON = {
    "id": "bigint",
    "received_at": "timestamp",
    "created_at": "timestamp",
    "text": "string",
    "lang": "string",
    "geo": GEO,
    "user": {
        "id": "bigint",
        "name": "string",
        "screen_name": "string",
        "description": "string",
        "location": "string",
        "lang": "string",
        "verified": "boolean",
        "created_at": "timestamp",
        "followers_count": "int",
        "friends_count": "int",
        "favourites_count": "int",
        "statuses_count": "int",
    },
}

FEED_LINE = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}

# A flattened, scored post. Hashtags are delimited by single spaces.
POST = {
    "post_id": "bigint",
    "user_id": "bigint",
    "ingested_at": "timestamp",
    "created_at": "timestamp",
    "text": "string",
    "text_length": "int",
    "hashtags": "string",
    "sentiment": "double",
    **GEO,
    "follower_ratio": "double",
    **PROFILE,
}

# Post fields that the document store encodes as strings.
STRING_ENCODED_FIELDS = {
    name: dtype for name, dtype in POST.items() if dtype in ("timestamp", "double")
}

POST_DOC = {
    "doc_id": "bigint",
    **POST,
    **dict.fromkeys(STRING_ENCODED_FIELDS, "string"),
}

# One entry of the document store's change log: i(nsert), u(pdate) or d(elete).
POST_CHANGE = {
    "log_pos": "bigint",
    "shard": "string",
    "logged_at": "timestamp",
    "op": "string",
    **POST_DOC,
}

CHART_PAYLOAD = {
    "fetch_id": "bigint",
    "symbol": "string",
    "fetched_at": "timestamp",
    "payload": "string",
}

# One minute bar in a chart payload. The variant type distinguishes a missing key from a JSON null.
CHART_ENTRY = {"date": "string", "minute": "string", "marketChangeOverTime": "variant"}

BAR_DOC = {
    "doc_id": "bigint",
    "bar_id": "string",
    "symbol": "string",
    "trade_date": "string",
    "bar_hour": "string",
    "bar_minute": "string",
    "market_change": "string",
}

RATED_SENTENCE = {
    "sentence_id": "bigint",
    "sentence": "string",
    "rating": "int",
    "held_out": "boolean",
}

LEXICON = {"word": "string", "polarity": "int"}
TRACK_TERM = {"term": "string"}
TICKER = {"symbol": "string"}
COMPANY = {"company": "string", "symbol": "string", "aliases": "array<string>"}
