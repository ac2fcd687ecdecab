"""Compute intermediate results and persist them to shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickertone.sources.files import qualify_path

MAX_BROADCAST_BYTES = 16 << 20

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickertone-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return qualify_path(spark, shared_dir)


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for one run's output."""
    return f"{get_shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_intermediate(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its source plan's size estimate. A small result of a large input is then
    not broadcast, and iterative self-joins square the estimate until query planning stalls.
    """
    spark = df.sparkSession
    path = new_folder(spark, "intermediate")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is at most ``MAX_BROADCAST_BYTES``.

    Expects materialized string and numeric columns. Without the hint, Spark uses a shuffle join.
    """
    string_sizes = (
        f"nvl(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = " + ".join([f"{16 * len(df.columns)}L", *string_sizes])
    n_bytes = df.selectExpr(f"nvl(sum({row_bytes}), 0)").first()[0]
    return df.hint("broadcast") if n_bytes <= MAX_BROADCAST_BYTES else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small stages don't leave the cluster idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
