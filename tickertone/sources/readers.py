"""Batch and streaming readers for Parquet and JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickertone.schemas import Schema, ddl
from tickertone.sources.files import HadoopFileSystem

# Process a backlog in micro-batches of this size to limit reprocessing after a failure.
MAX_BATCH_BYTES = 64 << 30

# Typical Parquet row group size. A table with this many bytes per core has a row group for each.
ROW_GROUP_BYTES = 128 << 20

_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_LINE_COLUMNS = ("_metadata.file_path AS file_name", "value AS raw_line")


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(ddl(schema)).parquet(path)


def underutilizes_cores(scan: DataFrame, min_bytes: int) -> bool:
    """Return whether a Parquet scan larger than ``min_bytes`` uses at most half of the cores.

    Row groups aren't splittable, so expensive per-row work on a medium-sized table would run in one
    or two tasks. Large tables are ruled out by size alone, without running a job.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    n_bytes = int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if not min_bytes < n_bytes < cores * ROW_GROUP_BYTES:
        return False
    non_empty_partitions = (
        scan.selectExpr("spark_partition_id()").distinct().take(cores)
    )
    return len(non_empty_partitions) * 2 <= cores


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files at ``path``."""
    reader = _stream_reader(spark, files_per_batch).schema(ddl(schema))
    return reader.parquet(_to_stream_path(spark, path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the text files under ``path`` as ``file_name`` and ``raw_line``."""
    return spark.read.text(path, **_LINE_OPTIONS).selectExpr(*_LINE_COLUMNS)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files with the same columns as ``read_lines``."""
    lines = _stream_reader(spark, files_per_batch).text(
        _to_stream_path(spark, path), **_LINE_OPTIONS
    )
    return lines.selectExpr(*_LINE_COLUMNS)


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, as file streams accept only directories and globs."""
    if not HadoopFileSystem(spark, path).is_file(path):
        return path
    directory, separator, file_name = path.rpartition("/")
    return f"{directory}{separator}{{{file_name}}}"
