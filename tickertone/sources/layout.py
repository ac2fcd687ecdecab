"""Plain Parquet layouts for the collections: partitioned by date and hash-sharded by id."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns
from tickertone.functions.times import parse_instant, parse_trade_date, utc_date
from tickertone.sources.files import HadoopFileSystem
from tickertone.workspace import broadcast_if_small, materialize

SHARDS = 4

# Metadata file in the table directory that records the id column, shard count and schema.
_LAYOUT_FILE = "_layout.json"


def write_clustered(
    df: DataFrame,
    path: str,
    id_column: str,
    date_column: str,
    sort_columns: Sequence[str],
    shards: int = SHARDS,
) -> DataFrame:
    """Write a new table partitioned by date and ``shard``, and read it back.

    The shard is a hash of the id, so it is evenly distributed and stable across dates and runs.
    Date filters benefit from partition pruning. Skewed partitions are split across several tasks
    and files, each sorted by ``sort_columns``.
    """
    partition_columns = [date_column, "shard"]
    sharded = with_columns(df, shard=_shard_expr(id_column, shards))
    clustered = sharded.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, *sort_columns
    )
    clustered.write.parquet(path, partitionBy=partition_columns)
    fs = HadoopFileSystem(df.sparkSession, path)
    fs.write_text(
        f"{path}/{_LAYOUT_FILE}",
        json.dumps([id_column, shards, sharded.schema.toDDL()]),
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def write_post_layout(docs: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write post documents partitioned by ``ingest_date`` and post id shard."""
    dated_docs = with_columns(docs, ingest_date=utc_date(parse_instant("ingested_at")))
    return write_clustered(
        dated_docs, path, "post_id", "ingest_date", ["post_id"], shards
    )


def write_bar_layout(docs: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write bar documents partitioned by ``trade_date`` and bar id shard, sorted by time.

    The raw date string, valid or not, is preserved in ``trade_date_text``.
    """
    dated_docs = with_columns(
        docs, trade_date_text="trade_date", trade_date=parse_trade_date("trade_date")
    )
    sort_columns = ["bar_hour", "bar_minute", "symbol"]
    return write_clustered(
        dated_docs, path, "bar_id", "trade_date", sort_columns, shards
    )


def look_up_ids(path: str, ids: DataFrame) -> DataFrame:
    """Return the rows of a sharded table that match ``ids``, scanning only the relevant shards.

    ``ids`` has one column; nulls and duplicates are ignored. An id missing from the table yields
    one row with ``found`` set to false and nulls in the remaining columns.
    """
    spark = ids.sparkSession
    id_column, shards, schema = json.loads(
        HadoopFileSystem(spark, path).read_text(f"{path}/{_LAYOUT_FILE}")
    )
    table = spark.read.schema(schema).parquet(path)
    typed_ids = ids.select(
        ids[0].cast(table.schema[id_column].dataType).alias(id_column)
    )
    lookup_ids = materialize(typed_ids.dropna().distinct())
    pruning_exprs = (
        f"collect_set({_shard_expr(id_column, shards)})",
        f"min({id_column})",
        f"max({id_column})",
    )
    target_shards, min_id, max_id = lookup_ids.selectExpr(*pruning_exprs).first()
    pruned = table.filter(
        table["shard"].isin(target_shards) & table[id_column].between(min_id, max_id)
    )
    matched = with_columns(
        pruned.join(broadcast_if_small(lookup_ids), id_column, "left_semi"),
        found="true",
    )
    result = lookup_ids.join(matched, id_column, "left")
    return result.selectExpr(*table.columns, "found IS NOT NULL AS found")


def _shard_expr(id_column: str, shards: int) -> str:
    return f"int(pmod(xxhash64({id_column}), {shards}))"
