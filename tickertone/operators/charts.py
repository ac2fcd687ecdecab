"""Parse a price service's JSON chart payloads into minute bars and rejected records."""

from pyspark.sql import DataFrame

from tickertone import schemas
from tickertone.functions.json import (
    allow_duplicate_keys,
    variant_to_number,
    parse_strictly,
)
from tickertone.functions.sql import (
    with_columns,
    with_column_evaluated_once,
    to_aliased_columns,
)
from tickertone.functions.times import (
    EXCHANGE_ZONE,
    bar_key,
    bar_timestamp,
    parse_trade_date,
)

_STATUS_EXPR = """
    CASE WHEN payload IS NULL THEN 'failed'
         WHEN entries IS NULL OR exists(entries, entry -> entry IS NULL) THEN 'malformed'
         WHEN size(entries) = 0 THEN 'empty'
         ELSE 'ok' END"""


def explode_charts(payloads: DataFrame) -> DataFrame:
    """Explode each payload into one row per ``entry``, keeping one row if it has no entries.

    ``status`` is 'ok' or 'empty' for a JSON array of objects, 'failed' for a null payload and
    'malformed' for anything else. The raw text of a malformed payload is kept in ``bad_payload``.
    """
    allow_duplicate_keys(payloads.sparkSession)
    entries_expr = parse_strictly(
        "payload", f"array<{schemas.sql_type(schemas.CHART_ENTRY)}>"
    )
    with_status = with_columns(
        with_column_evaluated_once(payloads, "entries", entries_expr),
        status=_STATUS_EXPR,
    )
    pruned = with_status.selectExpr(
        "* EXCEPT (payload)", "if(status = 'malformed', payload, NULL) AS bad_payload"
    )
    return pruned.selectExpr(
        "* EXCEPT (entries)",
        "posexplode_outer(if(status = 'ok', entries, NULL)) AS (place, entry)",
    ).selectExpr("* EXCEPT (place)", "place + 1 AS entry_no")


def change_or_default(entry: str, default: float = 0.0) -> dict[str, str]:
    """Build the ``price_change`` and ``is_defaulted`` expressions for an entry.

    The price change is ``default`` if the key is missing, and null if its value is not numeric.
    """
    change_expr = f"{entry}.marketChangeOverTime"
    return {
        "price_change": f"nvl2({change_expr}, {variant_to_number(change_expr)}, {float(default)}D)",
        "is_defaulted": f"{change_expr} IS NULL",
    }


def normalize_bars(entries: DataFrame, timezone: str = EXCHANGE_ZONE) -> DataFrame:
    """Add the bar columns to exploded charts; ``bar_time`` is null for invalid entries."""
    with_fields = with_columns(
        entries,
        trade_date=parse_trade_date("entry.date"),
        **bar_key("symbol", "entry.minute"),
        **change_or_default("entry"),
    )
    bar_time_expr = bar_timestamp("trade_date", "bar_hour", "bar_minute", timezone)
    return with_column_evaluated_once(with_fields, "bar_time", bar_time_expr)


def parse_charts(payloads: DataFrame, timezone: str = EXCHANGE_ZONE) -> DataFrame:
    """Explode and normalise payloads for use by ``chart_bars`` and ``chart_rejects``."""
    entries = normalize_bars(explode_charts(payloads), timezone)
    content_expr = "if(bar_time IS NULL, nvl(to_json(entry), bad_payload), NULL)"
    return entries.selectExpr(
        "* EXCEPT (entry, bad_payload)", f"{content_expr} AS content"
    )


def chart_bars(parsed: DataFrame) -> DataFrame:
    """Return the entries whose date and minute form a valid timestamp."""
    return parsed.filter("bar_time IS NOT NULL").drop("status", "content")


def chart_rejects(parsed: DataFrame) -> DataFrame:
    """Return the rejected payloads and entries with their ``reason`` and ``content``."""
    reason_expr = """
        CASE WHEN status = 'failed' THEN 'fetch failed'
             WHEN status = 'malformed' THEN 'not a JSON array of objects'
             WHEN trade_date IS NULL THEN 'no valid date'
             ELSE 'no valid minute' END"""
    return parsed.filter("bar_time IS NULL AND status <> 'empty'").selectExpr(
        "fetch_id",
        "symbol",
        "fetched_at",
        "entry_no",
        f"{reason_expr} AS reason",
        "content",
    )


def audit_charts(payloads: DataFrame, timezone: str = EXCHANGE_ZONE) -> DataFrame:
    """Return each fetch's status and its counts of rejected, loaded, defaulted and null entries."""
    is_loaded = "bar_time IS NOT NULL"
    return (
        parse_charts(payloads, timezone)
        .groupBy("fetch_id", "symbol", "status")
        .agg(
            *to_aliased_columns(
                n_entries="count(entry_no)",
                n_rejected="count(entry_no) - count(bar_time)",
                n_loaded="count(bar_time)",
                n_defaulted=f"count_if({is_loaded} AND is_defaulted)",
                n_null=f"count_if({is_loaded} AND price_change IS NULL)",
            )
        )
    )
