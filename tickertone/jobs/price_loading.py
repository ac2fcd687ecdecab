"""Load fetched chart payloads into the price tables."""

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.functions.times import EXCHANGE_ZONE
from tickertone.operators.charts import chart_bars, chart_rejects, parse_charts
from tickertone.operators.prices import (
    FETCH_ORDER,
    get_latest_stored_bars,
    filter_valid_time_bars,
)
from tickertone.sources.staging import BatchId
from tickertone.sources.tables import (
    Table,
    TableSpec,
    partition_by_date,
    partition_by_utc_date,
)
from tickertone.workspace import cached, run_concurrently

_FETCH_SCHEMA = {"fetched_at": "timestamp", "fetch_id": "bigint", "entry_no": "int"}

# Seeded bars have null fetch metadata, so any fetched bar sorts as newer.
_NULL_FETCH_COLUMNS = dict.fromkeys(_FETCH_SCHEMA, "NULL")

# All valid entries from every fetch, including duplicates for the same minute.
BAR_TABLE = TableSpec(
    {
        "fetch_id": "bigint",
        "entry_no": "int",
        "bar_id": "string",
        "symbol": "string",
        "trade_date": "date",
        "bar_hour": "int",
        "bar_minute": "int",
        "bar_time": "timestamp",
        "price_change": "double",
        "is_defaulted": "boolean",
        "fetched_at": "timestamp",
    },
    partitioning=partition_by_date("trade_date"),
)

# One price per symbol and minute, with its fetch metadata. ``action`` is 'kept', 'updated' or
# 'inserted', relative to the stored collection that seeded the table.
PRICE_TABLE = TableSpec(
    {
        "symbol": "string",
        "bar_time": "timestamp",
        "price_change": "double",
        "action": "string",
        **_FETCH_SCHEMA,
        "trade_date": "date",
    },
    key=("symbol", "bar_time"),
    partitioning=partition_by_date("trade_date"),
)

# ``entry_no`` is null when the entire payload was rejected.
REJECT_TABLE = TableSpec(
    {
        "fetch_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp",
        "entry_no": "int",
        "reason": "string",
        "content": "string",
    },
    partitioning=partition_by_utc_date("fetched_at"),
)

LOADED_FETCHES = TableSpec({"fetch_id": "bigint"})


def ingest_prices(
    payloads: DataFrame, table: str, rejects: str, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Append bars from fetches that haven't been loaded yet and return the updated table.

    Fetches are marked as loaded in the final step and never parsed again. If a run stops before
    that step, the retry detects bars already written by checking the date partitions that the
    fetch covers.
    """
    spark = payloads.sparkSession
    bar_table = Table(spark, table, BAR_TABLE)
    reject_table = Table(spark, rejects, REJECT_TABLE)
    loaded_fetches = Table(spark, f"{bar_table.path}/_loaded/fetches", LOADED_FETCHES)
    new_payloads_df = loaded_fetches.missing(payloads, ["fetch_id"])
    with cached(parse_charts(new_payloads_df, zone)) as parsed_df:
        run_concurrently(
            spark,
            lambda: reject_table.insert_missing(chart_rejects(parsed_df), ["fetch_id"]),
            lambda: bar_table.insert_missing(chart_bars(parsed_df), ["fetch_id"]),
        )
    loaded_fetches.append(new_payloads_df.select("fetch_id").hint("rebalance"))
    return bar_table.read()


def seed_bars(stored_bars: DataFrame, table: str) -> None:
    """Idempotently seed a bar table from the stored collection."""
    archive_df = with_columns(stored_bars, **_NULL_FETCH_COLUMNS, is_defaulted="NULL")
    Table(stored_bars.sparkSession, table, BAR_TABLE).append(
        archive_df, BatchId("archive", 0)
    )


def seed_prices(stored_bars: DataFrame, table: str) -> None:
    """Idempotently merge the latest stored bar per symbol and minute into a price table."""
    archive_df = with_columns(
        get_latest_stored_bars(filter_valid_time_bars(stored_bars)),
        **_NULL_FETCH_COLUMNS,
        action="'kept'",
    )
    price_table = Table(stored_bars.sparkSession, table, PRICE_TABLE)
    price_table.merge(archive_df, _get_latest_prices, BatchId("archive", 0))


def upsert_prices(
    payloads: DataFrame, table: str, rejects: str, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Upsert the latest price per symbol and minute and return the updated table.

    The most recent fetch takes precedence regardless of load order. Only the date partitions that
    the payloads cover are read or written.
    """
    spark = payloads.sparkSession
    price_table = Table(spark, table, PRICE_TABLE)
    with cached(parse_charts(payloads, zone)) as parsed_df:
        Table(spark, rejects, REJECT_TABLE).insert_missing(
            chart_rejects(parsed_df), ["fetch_id"]
        )
        fetched_df = with_columns(chart_bars(parsed_df), action="'inserted'")
        price_table.merge(_get_latest_prices(fetched_df), _get_latest_prices)
    return price_table.read()


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    latest_df = prices.groupBy("symbol", "trade_date", "bar_time").agg(
        *to_aliased_columns(
            latest=f"max(struct({FETCH_ORDER}, price_change))",
            action="if(min(action) = max(action), min(action), 'updated')",
        )
    )
    return latest_df.selectExpr("* EXCEPT (latest)", "latest.*")
