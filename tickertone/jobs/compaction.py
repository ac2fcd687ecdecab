"""Compaction of the small files created by frequent appends."""

import math

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.sql import with_columns, literal, to_aliased_columns
from tickertone.sources.files import HadoopFileSystem
from tickertone.sources.staging import OutputFolder

SMALL_FILE_BYTES = 16 << 20
TARGET_FILE_BYTES = 128 << 20

_PARTITION_EXPR = "element_at(split(_metadata.file_path, '/'), -2)"


def partition_sizes(spark: SparkSession, table: str) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` per ``partition`` directory without opening any files."""
    files = spark.read.load(table, format="binaryFile")
    return files.groupBy(*to_aliased_columns(partition=_PARTITION_EXPR)).agg(
        *to_aliased_columns(n_files="count(*)", n_bytes="sum(length)")
    )


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact the partitions that have multiple small files, leaving the others unchanged.

    The table must be partitioned by a single column and have no concurrent writers.
    """
    if HadoopFileSystem(spark, table).exists(f"{table}/_spark_metadata"):
        raise ValueError(
            f"The files of {table} are listed by a stream's sink and have to stay"
        )
    output = OutputFolder(spark, table)
    if not (partitions := set(output.entries())):
        return
    needs_compaction = f"n_files > 1 AND n_bytes < n_files * {SMALL_FILE_BYTES}"
    target_file_counts = {
        name: math.ceil(n_bytes / TARGET_FILE_BYTES)
        for name, _, n_bytes in partition_sizes(spark, table)
        .filter(needs_compaction)
        .collect()
        if name in partitions
    }
    if not target_file_counts:
        return
    df = spark.read.option("basePath", table).parquet(
        *(f"{table}/{name}" for name in target_file_counts)
    )
    map_entries = ", ".join(
        f"{literal(name)}, {n}" for name, n in target_file_counts.items()
    )
    file_index = (
        f"pmod(xxhash64(_metadata.file_path), map({map_entries})[{_PARTITION_EXPR}])"
    )
    keyed = with_columns(df, output_file=f"struct({_PARTITION_EXPR}, {file_index})")
    repartitioned = keyed.repartition(
        sum(target_file_counts.values()), "output_file"
    ).drop("output_file")
    # Cast the partition column to string so it has a type even if only the null partition was read.
    column = min(target_file_counts).partition("=")[0]
    writer = with_columns(
        repartitioned, **{column: f"string({column})"}
    ).write.partitionBy(column)
    output.change(writer.parquet, replacing=list(target_file_counts))
