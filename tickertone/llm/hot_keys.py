"""Helpers for handling data skew caused by hot keys in joins and window functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def salt_column(df: DataFrame, hash_col: Column) -> Column:
    """Build a ``salt`` column from a per-row hash to spread a key over all shuffle partitions.

    The salt is deterministic, so a retried task partitions its rows the same way.
    """
    return pmod(hash_col, lit(_get_shuffle_partitions(df))).alias("salt")


def row_position_hash(parquet_df: DataFrame) -> Column:
    """Hash each row's file name and row index in a Parquet scan to distinguish duplicate rows."""
    metadata = parquet_df.metadataColumn("_metadata")
    return xxhash64(metadata["file_name"], metadata["row_index"])


def find_hot_keys(df: DataFrame, key: Column, n_rows: int) -> list:
    """Return the keys that have more rows than an average shuffle partition.

    There are always fewer such keys than partitions, so the result is safe to collect.
    """
    counts_df = df.groupBy(key.alias("key")).count()
    return [
        row.key
        for row in counts_df.filter(
            f"count > {n_rows // _get_shuffle_partitions(df)}"
        ).collect()
    ]


def look_up(parquet_df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table to a Parquet scan with hot keys, using a salted join.

    The lookup table can be any size but must have one row per key. Its rows are replicated only
    for the salts that occur with their key, so rare keys add no overhead.
    """
    salted_df = parquet_df.select(
        "*", salt_column(parquet_df, row_position_hash(parquet_df))
    )
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], "left").drop("salt")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
